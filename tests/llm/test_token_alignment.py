"""Token alignment against a loop over all pairs of tokens, on small texts made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spokewise.llm.token_alignment import align_document_tokens, align_tokenizers, overlaps
from spokewise.llm.vocabularies import printable_bytes

FOLDER = os.environ["TOKENIZER_DIR"]
# Columns named like the operator's own work columns.
SCHEMA = "doc_id long, text string, pairs string, row int"
TEXTS = [None, "", " ", "a", "Hello, world!", "Hello, world!", "  two  blanks\n\n\tand lines \n", "naïve café — 東京 🚲🚲 Ünïcödé", "<|endoftext|> and <s> </s> <unk> <0x41>",
         "▁ the mark of a piece ▁▁", "it's 12345 o'clock\r\n", " odd blanks　", "﻿mark é \x00 zero", "x" * 3000, "the cat and the dog " * 2000]


def token_bytes(text: str) -> tuple[list[int], list[int], list[bytes], list[bytes]]:
    """Ids and bytes of both tokenizers, taken from the libraries token by token."""
    tokenizer, processor, byte_of = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model"), printable_bytes()
    tokenizer.encode_special_tokens = True
    a, b = tokenizer.encode(" " + text, add_special_tokens=False), processor.encode(text)
    names = [processor.id_to_piece(i) for i in b]
    return (a.ids, b, [bytes(byte_of[c] for c in t) for t in a.tokens],
            [bytes([int(n[3:5], 16)]) if processor.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names, strict=True)])


def brute_force(rows: list[tuple]) -> list[tuple]:
    documents, out = defaultdict(int), []
    seen = {}
    for doc_id, text in rows:
        if text not in seen:
            ids_a, ids_b, a, b = token_bytes(text) if text else ([], [], [], [])
            if b"".join(a) != f" {text}".encode() or b"".join(b) != f" {text}".encode():
                ids_a, ids_b, a, b = [], [], [], []
            ends_a, ends_b = np.cumsum([len(t) for t in a]).tolist(), np.cumsum([len(t) for t in b]).tolist()
            links, groups, k = Counter(), [], 0
            for i, end in enumerate(ends_a):
                while k < len(b) and ends_b[k] <= end - len(a[i]):
                    k += 1
                j = k
                while j < len(b) and ends_b[j] - len(b[j]) < end:
                    links[ids_a[i], ids_b[j]] += 1
                    j += 1
            at_a = at_b = 0
            after_a, after_b = ({end: i + 1 for i, end in enumerate(ends)} for ends in (ends_a, ends_b))
            for end in sorted(after_a.keys() & after_b.keys()):
                to_a, to_b = after_a[end], after_b[end]
                groups.append(",".join(map(str, ids_a[at_a:to_a])) + "|" + ",".join(map(str, ids_b[at_b:to_b])))
                at_a, at_b = to_a, to_b
            seen[text] = links, (len(a), len(b), len(groups), sum(links.values())), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        for pair in seen[text][0]:
            documents[pair] += 1
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    for doc_id, text in rows:
        links, sizes, digest = seen[text]
        best = sum(n for pair, n in links.items() if documents[pair] == most[pair[0]])
        out.append((doc_id, *sizes, best, sum(n * documents[pair] for pair, n in links.items()), digest))
    return sorted(out, key=repr)


def test_pieces_of_any_length_give_the_same_overlaps():
    rng = np.random.default_rng(6)
    for _ in range(200):
        a, b = (np.append(np.flatnonzero(rng.random(39) < p), 39) + 1 for p in rng.random(2))
        starts_a, starts_b = np.append(0, a[:-1]), np.append(0, b[:-1])
        expected = {(i, j) for i in range(a.size) for j in range(b.size) if max(starts_a[i], starts_b[j]) < min(a[i], b[j])}
        for piece in (1, 2, 5, 1000):
            links_a, links_b, shared_a, shared_b = overlaps(a, b, piece)
            assert sorted(zip(links_a, links_b, strict=True)) == sorted(expected)
            assert a[shared_a].tolist() == b[shared_b].tolist() == sorted(set(a) & set(b))


def test_alignment_equals_comparing_all_tokens(spark):
    rng = random.Random(8)
    pool = ["the", " ", "cat's", "\n", "Straße", "42", "🚲", "…", "zzz", "\t", "ing"]
    texts = TEXTS + ["".join(rng.choices(pool, k=rng.randint(1, 60))) for _ in range(60)]
    rows = [*enumerate(texts), (4, texts[4]), (None, "Hello, world!")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(3)
    expected = brute_force(rows)
    # With few broadcast counts, most are found by a shuffle.
    for broadcast_pairs in (1 << 20, 20, 0):
        assert sorted((tuple(r) for r in align_tokenizers(docs, FOLDER, broadcast_pairs).collect()), key=repr) == expected


def test_an_empty_table_gives_no_rows(spark):
    assert align_tokenizers(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_of_the_smallest_test_table(spark, data_root):
    root = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in align_document_tokens(spark, root).collect()), key=repr) == brute_force(rows)
