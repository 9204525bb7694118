"""Substring dedup with suffix arrays: drops byte strings that an earlier document has."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.repeats import PASSAGE_WINDOWS, Repeats, remove_repeats
from spokewise.llm.suffix_array import common_prefixes, suffix_array
from spokewise.llm.tables import read_table

WINDOW = 50


def first_documents(passages: list[bytes], documents: np.ndarray) -> list[np.ndarray]:
    """For every window of every passage the least document among all passages that hold it.

    Windows that share their bytes are neighbours in the suffix array of the
    joined passages, with common prefixes of at least the window's length.
    """
    # Symbol 1 ends a passage and 0 the array; no UTF-8 byte exceeds 0xF4, so all others still fit a byte.
    joined = np.frombuffer(b"\xff".join(passages) + b"\xff\xfe", dtype=np.uint8) + np.uint8(2)
    sizes = np.array([len(p) for p in passages])
    starts = np.cumsum(sizes + 1) - sizes - 1
    suffixes = suffix_array(joined)
    # Distinct passages agree at most from within one over its end to the end of the next.
    shared = common_prefixes(joined, suffixes, 2 * (WINDOW + PASSAGE_WINDOWS))
    same = shared[suffixes] >= WINDOW
    # Only windows with an equal neighbour can have another first document than their own passage's.
    grouped = np.flatnonzero(same | np.append(same[1:], False))
    suffixes, groups = suffixes[grouped], np.flatnonzero(~same[grouped])
    first = np.append(np.repeat(documents, sizes + 1), np.iinfo(np.int64).max)
    least = np.minimum.reduceat(first[suffixes], groups)
    first[suffixes] = np.repeat(least, np.diff(np.append(groups, suffixes.size)))
    return [first[a : a + n - WINDOW + 1] for a, n in zip(starts, sizes, strict=True)]


BYTES = Repeats(by_word=False, window=WINDOW, run=20, first_documents=first_documents, shard_bytes=400_000)


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Per document its bytes without every 50-byte string that an earlier document has; see remove_repeats."""
    return remove_repeats(docs, BYTES)


def strip_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """For every document how much of it repeats earlier ones, and the hash of what is left."""
    return remove_repeated_bytes(read_table(spark, root, "documents")).select(
        "doc_id", F.col("n").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
