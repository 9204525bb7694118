"""Exact duplicates among documents that arrive in batches.

Texts are equal when they are identical after every run of white space has
become one space.  What a batch brings for the first time becomes an immutable
snapshot: its distinct digests, and binary fuse filters that screen for them.
The distinct digests of a later batch pass the filters of all earlier snapshots;
only those that may be known are joined with the snapshot's digests, and their
texts are compared.  Copies inside a batch are grouped on their own, combined
before the shuffle, so a text that fills a third of the batch is one row by then.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.fuse_filter import build_filter, may_contain
from spokewise.llm.tables import read_table, text_or_empty, written

# White space that is not already a single space.
UNEVEN_BLANKS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
# Digests in one filter, about 75 kB, and digests that a task screens at once.
FILTER_KEYS = 65_536
SCREENED_KEYS = 1_000_000
# Batches in which a whole table of documents is taken in.
BATCHES = 3
# A group with at least this share of all rows is joined by broadcast; there are at most 1000 of them.
HOT_SHARE = 0.001


@dataclass(frozen=True)
class Snapshot:
    """The texts that one batch brought for the first time."""

    firsts: DataFrame  # digest, row: the first document of every distinct text
    texts: DataFrame  # row, text: the texts of the batch, white space evened out
    filters: DataFrame  # bucket, filter
    buckets: int


def tagged(docs: DataFrame) -> DataFrame:
    """(row, doc_id, digest, text) of every document, written once; `row` tells repeated rows apart.  A null text is empty."""
    even = F.regexp_replace(text_or_empty(), UNEVEN_BLANKS, " ")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), even.alias("text"))
    return written(rows.select("row", "doc_id", F.sha2("text", 256).alias("digest"), "text"), "digests")


def take_snapshot(firsts: DataFrame, texts: DataFrame) -> Snapshot:
    """The snapshot of `firsts` (digest, row), whose texts are among `texts` (row, text)."""
    buckets = firsts.count() // FILTER_KEYS + 1

    def build(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": [key[0]], "filter": [build_filter(part["key"].to_numpy().view(np.uint64))]})

    keys = firsts.select(F.xxhash64("digest").alias("key")).withColumn("bucket", F.pmod("key", F.lit(buckets)))
    filters = written(keys.groupBy("bucket").applyInPandas(build, "bucket long, filter binary"), "digest-filters")
    return Snapshot(firsts.select("digest", "row"), texts.select("row", "text"), filters, buckets)


def screen(firsts: DataFrame, snapshot: Snapshot, size: int) -> DataFrame:
    """The rows of `firsts` (digest, row), `size` in all, that the snapshot's filters take for known."""
    parts = size // (snapshot.buckets * SCREENED_KEYS) + 1

    def pick(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if filters.empty:
            return keys.iloc[:0][["digest", "row"]]
        return keys.loc[may_contain(filters["filter"].iloc[0], keys["key"].to_numpy().view(np.uint64)), ["digest", "row"]]

    keys = firsts.select("digest", "row", F.xxhash64("digest").alias("key"))
    keys = keys.withColumn("bucket", F.pmod("key", F.lit(snapshot.buckets))).withColumn("part", F.pmod(F.hash("key"), F.lit(parts)))
    filters = snapshot.filters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return keys.groupBy("bucket", "part").cogroup(filters.groupBy("bucket", "part")).applyInPandas(pick, "digest string, row long")


def known_texts(firsts: DataFrame, texts: DataFrame, snapshot: Snapshot, size: int) -> DataFrame:
    """The digests of `firsts` whose text the snapshot holds, byte for byte."""
    bucket = snapshot.firsts.select("digest", F.col("row").alias("old"))
    pairs = written(screen(firsts, snapshot, size).join(bucket, "digest"), "known-digests")
    new = texts.select("row", F.col("text").alias("new_text"))
    old = snapshot.texts.select(F.col("row").alias("old"), F.col("text").alias("old_text"))
    return pairs.join(new, "row").join(old, "old").where("new_text = old_text").select("digest")


def take_in(batch: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    """(digest, row, doc_id, copies, fresh) for every distinct text of `batch`, a result of `tagged`.

    `row` and `doc_id` are those of its first document in the batch, the one
    with the smallest id, documents without an id last; `copies` counts its
    documents in the batch, and `fresh` says that no snapshot holds it.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    firsts = batch.groupBy("digest").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("copies"))
    firsts = written(firsts.select("digest", "first.row", "first.doc_id", "copies"), "batch-texts")
    size = firsts.count()
    known = [known_texts(firsts, batch, s, size) for s in snapshots]
    if not known:
        return firsts.withColumn("fresh", F.lit(True))
    seen = reduce(DataFrame.union, known).withColumn("seen", F.lit(True))
    return written(firsts.join(seen, "digest", "left").withColumn("fresh", F.col("seen").isNull()).drop("seen"), "batch-texts")


def group_copies(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Every document of `docs` with its group of equal texts: doc_id, keep_id, group_size, kept, text_sha256.

    The documents are taken in by rising id in `batches` batches, so the first
    copy that arrives is the one with the smallest id.  Exactly one row of each
    group is kept: of repeated rows with one id only one, and a row without an
    id only where no copy has one.
    """
    rows = tagged(docs)
    edges = rows.agg(F.percentile_approx("doc_id", [k / batches for k in range(1, batches)])).first()[0] or []
    batch = reduce(lambda c, edge: c + F.when(F.col("doc_id") > edge, 1).otherwise(0), edges, F.lit(0))
    rows = rows.withColumn("batch", F.when(F.col("doc_id").isNull(), batches - 1).otherwise(batch))
    snapshots: list[Snapshot] = []
    taken = []
    for k in range(batches):
        arrived = rows.where(F.col("batch") == k)
        texts = take_in(arrived, snapshots)
        taken.append(texts)
        if k + 1 < batches:
            snapshots.append(take_snapshot(texts.where("fresh"), arrived))
    fresh = F.when(F.col("fresh"), F.struct("doc_id", "row"))
    groups = reduce(DataFrame.union, taken).groupBy("digest").agg(F.max(fresh).alias("first"), F.sum("copies").alias("size")).where("size > 1")
    groups = written(groups, "copy-groups")
    hot = F.col("size") >= F.lit(HOT_SHARE * rows.count())
    return _with_group(_with_group(rows.select("row", "doc_id", "digest", F.lit(None).cast(groups.schema["first"].dataType).alias("first"),
                                               F.lit(1).cast("long").alias("size")), F.broadcast(groups.where(hot))), groups.where(~hot)).select(
        "doc_id", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"), F.col("size").alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"), F.col("digest").alias("text_sha256"))


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """`rows` with first and size taken from `groups` where their digest is listed there."""
    found = groups.select("digest", F.col("first").alias("found"), F.col("size").alias("found_size"))
    return rows.join(found, "digest", "left").select("row", "doc_id", "digest", F.coalesce("found", "first").alias("first"),
                                                     F.when(F.col("found_size").isNull(), F.col("size")).otherwise(F.col("found_size")).alias("size"))


def group_equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of equal texts that it belongs to."""
    return group_copies(read_table(spark, root, "documents"))
