"""Which tokens of two tokenizers cover the same bytes of a text, and how often they do so in a corpus.

The ends of both tokenizers' tokens are two rising lists.  Merged, each end closes
one overlap of an A token and a B token, and ends that both lists hold cut the text
into groups.  The merge is divided along its diagonals: a binary search on each
finds where the two lists stand there, so the pieces are equally long whatever the
texts are, and need only the one end before them to be joined to their neighbours.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.tables import read_table, written
from spokewise.llm.vocabularies import Vocabulary, byte_level, pieces

A_FILE, B_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Ends that one piece of a merge takes, and bytes of text that a task aligns at once.
PIECE = 1 << 16
SLICE_BYTES = 1 << 20
# Pairs of ids whose counts are broadcast, about 50 MB; the counts of rarer pairs are found by a shuffle.
BROADCAST_PAIRS = 1 << 20


def path_splits(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of `a` and `b` come before each piece of their merge; an end in both comes from `a` first."""
    diagonals = np.minimum(np.arange(0, a.size + b.size + piece, piece), a.size + b.size)
    low, high = np.maximum(diagonals - b.size, 0), np.minimum(diagonals, a.size)
    while (low < high).any():
        open_ = low < high
        middle = (low + high) // 2
        a_first = open_ & (a[np.minimum(middle, a.size - 1)] <= b[np.clip(diagonals - 1 - middle, 0, b.size - 1)])
        low, high = np.where(a_first, middle + 1, low), np.where(open_ & ~a_first, middle, high)
    return low, diagonals - low


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens as positions in `a` and `b`, the tokens' ends, and for each end of `a` and `b` whether both have it."""
    links_a, links_b = [], []
    shared_a, shared_b = np.zeros(a.size, dtype=bool), np.zeros(b.size, dtype=bool)
    splits = np.stack(path_splits(a, b, piece), axis=1)
    for (a0, b0), (a1, b1) in zip(splits[:-1], splits[1:], strict=True):
        own_a, own_b = a[a0:a1], b[b0:b1]
        covering_b = b0 + np.searchsorted(own_b, own_a)
        covering_a = a0 + np.searchsorted(own_a, own_b)
        # An end of `b` may repeat the last end of `a` before the piece.
        before = np.maximum(a0 - 1, 0)
        shared_b[b0:b1] = (a[np.minimum(covering_a, a.size - 1)] == own_b) | (a[before] == own_b)
        shared_a[a0:a1] = b[np.minimum(covering_b, b.size - 1)] == own_a
        alone = ~shared_b[b0:b1]
        links_a += [np.arange(a0, a1), covering_a[alone]]
        links_b += [covering_b, np.arange(b0, b1)[alone]]
    return np.concatenate(links_a), np.concatenate(links_b), shared_a, shared_b


class _Side:
    """One tokenizer's tables for whole batches of texts."""

    def __init__(self, vocabulary: Vocabulary, group_end: str):
        self.encode = vocabulary.encode
        self.size = len(vocabulary.tokens)
        self.lengths = np.array([len(t) for t in vocabulary.tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(vocabulary.tokens), dtype=np.uint8)
        # The written form of an id inside a group, then at its end.
        self.written = np.array([f"{i}{mark}" for mark in (",", group_end) for i in range(self.size)], dtype=object)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        lengths = self.lengths[ids]
        first = np.cumsum(lengths) - lengths
        return self.bytes[np.repeat(self.starts[ids] - first, lengths) + np.arange(lengths.sum())]


@cache
def _sides(folder: str) -> tuple[_Side, _Side]:
    return _Side(byte_level(os.path.join(folder, A_FILE)), "|"), _Side(pieces(os.path.join(folder, B_FILE)), ";")


@dataclass
class Aligned:
    """The alignment of several texts; each list has one entry for every text."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray  # overlapping tokens
    groups_sha256: list[str]
    n_pairs: np.ndarray  # distinct pairs of ids
    pairs: np.ndarray  # the pairs of all texts, a * (size of B) + b
    times: np.ndarray  # links of each pair


def align(texts: Sequence[str | None], a: _Side, b: _Side, piece: int = PIECE) -> Aligned:
    """Aligns the tokens of `texts`; a text that is null, empty, or not restored by both tokenizers has none."""
    spaced = [f" {t}" if t else "" for t in texts]
    ids_a, ids_b = a.encode(spaced), b.encode([t or "" for t in texts])
    for k, text in enumerate(spaced):
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        if not all(side.lengths[ids].sum() == raw.size and np.array_equal(side.joined(ids), raw) for side, ids in ((a, ids_a[k]), (b, ids_b[k]))):
            ids_a[k] = ids_b[k] = np.zeros(0, dtype=np.uint32)
    n_a, n_b = (np.array([i.size for i in ids], dtype=np.int64) for ids in (ids_a, ids_b))
    all_a, all_b = (np.concatenate(ids).astype(np.int64) for ids in (ids_a, ids_b))
    zeros = np.zeros(len(texts), dtype=np.int64)
    if not all_a.size:
        return Aligned(n_a, n_b, zeros, zeros, [""] * len(texts), zeros, zeros[:0], zeros[:0])
    link_a, link_b, shared_a, shared_b = overlaps(np.cumsum(a.lengths[all_a]), np.cumsum(b.lengths[all_b]), piece)
    text_of_a = np.repeat(np.arange(len(texts)), n_a)
    # Group by group, the A tokens and then the B tokens.
    last_a, last_b = np.flatnonzero(shared_a), np.flatnonzero(shared_b)
    in_order = np.empty(all_a.size + all_b.size, dtype=object)
    in_order[np.arange(all_a.size) + np.append(0, last_b + 1)[np.cumsum(shared_a) - shared_a]] = a.written[all_a + a.size * shared_a]
    in_order[np.arange(all_b.size) + (last_a + 1)[np.cumsum(shared_b) - shared_b]] = b.written[all_b + b.size * shared_b]
    names, ends = in_order.tolist(), np.cumsum(n_a + n_b)
    hashes = [hashlib.sha256("".join(names[e - n : e])[:-1].encode()).hexdigest() if n else "" for e, n in zip(ends, n_a + n_b, strict=True)]
    per_text = a.size * b.size
    keys, times = np.unique(text_of_a[link_a] * per_text + all_a[link_a] * b.size + all_b[link_b], return_counts=True)
    return Aligned(n_a, n_b, np.bincount(text_of_a[last_a], minlength=len(texts)), np.bincount(text_of_a[link_a], minlength=len(texts)), hashes,
                   np.bincount(keys // per_text, minlength=len(texts)), keys % per_text, times)


def _slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring texts of about `SLICE_BYTES` characters each."""
    start = size = 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size >= SLICE_BYTES:
            yield start, k + 1
            start, size = k + 1, 0
    if start < len(texts):
        yield start, len(texts)


def linked_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """(row, doc_id, n_a, n_b, n_groups, n_links, groups_sha256, b_size, pairs, times) of every document, written once.

    `pairs` holds each pair of ids linked in the text once, as a * b_size + b, and
    `times` its number of links.  `folder` holds the vocabulary files on every
    worker; it defaults to the environment variable TOKENIZER_DIR there.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _sides(folder or os.environ["TOKENIZER_DIR"])
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in _slices(texts):
                found = align(texts[start:end], a, b)
                offsets = pa.array(np.append(0, np.cumsum(found.n_pairs)), pa.int32())
                given = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [given.column("row"), given.column("doc_id"), *(pa.array(n, pa.int64()) for n in (found.n_a, found.n_b, found.n_groups, found.n_links)),
                     pa.array(found.groups_sha256, pa.string()), pa.array(np.full(end - start, b.size), pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(found.pairs, pa.int64())), pa.ListArray.from_arrays(offsets, pa.array(found.times, pa.int64()))],
                    names)

    schema = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, b_size long, "
              "pairs array<long>, times array<long>")
    names = [column.split()[0] for column in schema.split(", ")]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return written(rows.mapInArrow(aligned, schema), "linked-tokens")


def pair_counts(linked: DataFrame) -> DataFrame:
    """(pair, documents, best): how many documents link each pair, and whether no other pair of its A id is in more."""
    counts = linked.select("b_size", F.explode("pairs").alias("pair")).groupBy("b_size", "pair").agg(F.count(F.lit(1)).alias("documents"))
    # An A id has at most as many pairs as there are B ids.
    same_a = Window.partitionBy(F.floor(F.col("pair") / F.col("b_size")))
    return written(counts.select("pair", "documents", (F.col("documents") == F.max("documents").over(same_a)).alias("best")), "pair-counts")


def _totals(links: DataFrame, counts: DataFrame) -> DataFrame:
    return links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))


def align_tokenizers(docs: DataFrame, folder: str | None = None, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """How two tokenizers' tokens overlap in every text of `docs` (doc_id, text).

    Returns doc_id, n_a and n_b (tokens), n_groups (runs between ends that both
    share), n_links (overlapping tokens), n_best (links whose pair of ids is in
    the most documents of all pairs of its A id), count_sum (the documents of each
    link's pair, summed) and groups_sha256 (a hash of the ids, group by group).
    A text that is null, empty or not restored by both tokenizers has no tokens:
    zeros and an empty hash.  Repeated rows count as documents of their own.
    """
    linked = linked_tokens(docs, folder)
    counts = pair_counts(linked)
    # The most frequent pairs, cut where the number of documents doubles, so that at most `broadcast_pairs` are taken.
    level = F.floor(F.log2("documents")).cast("int")
    cut, taken = 64, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        taken += row["count"]
        if taken > broadcast_pairs:
            break
        cut = row["level"]
    frequent, rare = F.broadcast(counts.where(level >= cut)), counts.where(level < cut)
    links = linked.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times").toDF("row", "pair", "times")
    totals = _totals(links, frequent)
    if not rare.isEmpty():
        both = totals.unionByName(_totals(links.join(frequent, "pair", "left_anti"), rare))
        totals = both.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return linked.join(totals, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256")


def align_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The overlaps of both tokenizers' tokens in every document."""
    return align_tokenizers(read_table(spark, root, "documents"))
