"""Substring dedup with suffix automata: drops word passages that an earlier document has."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.repeats import Repeats, remove_repeats
from spokewise.llm.suffix_automaton import SuffixAutomaton
from spokewise.llm.tables import read_table

WINDOW = 50


def first_documents(passages: list[bytes], documents: np.ndarray) -> list[np.ndarray]:
    """For every window of every passage the least document among all passages that hold it.

    One automaton holds the shard's passages; each is then streamed through it
    for its matching statistics.
    """
    index, words = SuffixAutomaton(), [p.split() for p in passages]
    for i, (passage, document) in enumerate(zip(words, documents.tolist(), strict=True)):
        index.extend(passage, document)
        index.extend([i], document)  # a number is no word, so no match crosses passages
    index.close()
    return [np.array(index.least_labels(p, WINDOW), dtype=np.int64) for p in words]


WORDS = Repeats(by_word=True, window=WINDOW, run=10, first_documents=first_documents, shard_bytes=400_000)


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """Per document its words without every 50-word passage that an earlier document has; see remove_repeats."""
    return remove_repeats(docs, WORDS)


def strip_repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """For every document how many words repeat earlier ones, and the hash of the words left."""
    return remove_repeated_words(read_table(spark, root, "documents")).select(
        "doc_id", F.col("n").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
