"""Passages that share a minimizer without being equal, in texts made up for the tests."""

import random
from dataclasses import replace

import pandas as pd
import pytest

from spokewise.llm.repeated_bytes import BYTES
from spokewise.llm.repeated_words import WORDS
from spokewise.llm.repeats import Repeats, remove_repeats, shards


def texts_around_one_phrase(by_word: bool) -> list[str]:
    """60 unequal texts, all with one phrase a little shorter than a window, some with a longer passage of another text."""
    rng = random.Random(12)

    def own(n: int) -> list[str]:
        return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]

    phrase, texts = own(48 if by_word else 8), []
    for i in range(60):
        around = own(45) + phrase + own(45)
        texts.append(around if i % 7 else around[:20] + (texts[i - 3][15:85] if i else []) + around[20:])
    return [" ".join(t) for t in texts]


def without_repeats(texts: list[str], by_word: bool) -> list[tuple]:
    seen, want = {}, []
    for doc, text in enumerate(texts):
        units = text.encode().split() if by_word else text.encode()
        gone = [False] * len(units)
        for k in range(len(units) - 49):
            window = tuple(units[k : k + 50]) if by_word else units[k : k + 50]
            if seen.setdefault(window, doc) < doc:
                gone[k : k + 50] = [True] * 50
        left = [u for u, g in zip(units, gone, strict=True) if not g]
        want.append((doc, sum(gone), b" ".join(left) if by_word else bytes(left)))
    return want


@pytest.mark.parametrize("kind", [BYTES, WORDS])
def test_one_phrase_in_many_texts_is_dealt_by_longer_runs(spark, kind: Repeats):
    texts = texts_around_one_phrase(kind.by_word)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # Shards this small make the phrase's minimizers crowded, and most of those of the next longer runs too.
    found = remove_repeats(docs, replace(kind, shard_bytes=100)).collect()
    want = without_repeats(texts, kind.by_word)
    assert sorted((r.doc_id, r.n_removed, bytes(r.kept)) for r in found) == want
    assert sum(removed > 0 for _, removed, _ in want) >= 8


@pytest.mark.parametrize("kind", [BYTES, WORDS])
def test_what_only_copies_share_is_not_searched(spark, kind: Repeats):
    def refuse(passages: list[bytes], documents: object) -> list:
        raise AssertionError(f"{len(passages)} passages of a text and its copies were searched")

    text, other = (" ".join(f"{name}{i}" for i in range(90)) for name in ("word", "other"))
    docs = spark.createDataFrame(list(enumerate([text, other, text, text])), "doc_id long, text string")
    found = remove_repeats(docs, replace(kind, first_documents=refuse)).collect()
    assert sorted((r.doc_id, r.n - r.n_removed) for r in found if r.n_removed) == [(2, 0), (3, 0)]


def test_longer_runs_spread_a_crowded_minimizer():
    texts = [t.encode() for t in texts_around_one_phrase(by_word=False)]
    largest = []
    kind = BYTES
    while True:
        groups: dict[int, set] = {}
        for text in texts:
            for _, least, content in kind.passages(text):
                groups.setdefault(least, set()).add(content)
        largest.append(max(len(g) for g in groups.values()))
        if kind.run == kind.window:
            break
        kind = kind.finer()
    assert largest[0] > 50 and largest[-1] == 1


def test_shards_keep_minimizers_together_and_set_crowded_ones_aside():
    least = [1] * 3 + [2] * 30 + [3] * 2 + [4] * 2 + [5] * 12
    table = pd.DataFrame({"least": least, "content": [b"x" * 10] * len(least), "row": range(len(least))})
    for step in (1, 4, 7, 49):
        parts = list(shards((table[i : i + step] for i in range(0, len(table), step)), 40, 100))
        assert pd.concat([p for p, _ in parts])["row"].tolist() == list(range(len(least)))
        whole = [set(p["least"]) for p, together in parts if together]
        assert sorted(x for p in whole for x in p) == [1, 3, 4]
        assert {x for p, together in parts if not together for x in p["least"]} == {2, 5}
