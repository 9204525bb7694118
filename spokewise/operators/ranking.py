"""Top-k with global ranks, without a window over every group.

A rank over all groups with no PARTITION BY would run in one task.  Two
facts avoid that.  When the cut and the rank use the same measure, the top
k rows are a prefix of the ranking order, so their rank among themselves is
their global rank: the top k are taken with a distributed top-k (each
partition keeps k rows) and ranked within those k.  For a rank on another
measure, each winner's rank is one plus the number of groups ahead of it,
counted by joining a histogram of the measure against the k winners, a side
whose size is bounded by k and therefore safe to broadcast.

Ranks order descending with NULL first, share a rank on ties and leave gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(measure: str) -> Column:
    return F.rank().over(Window.orderBy(F.desc_nulls_first(measure)))


def top_k_ranked(
    groups: DataFrame, measure: str, k: int, tiebreak: Sequence[str], rank_col: str
) -> DataFrame:
    """The first k groups by `measure` descending (NULL first, ties by `tiebreak`), with their global rank."""
    order = [F.desc_nulls_first(measure), *[F.asc_nulls_first(t) for t in tiebreak]]
    winners = groups.orderBy(*order).limit(k)
    return winners.withColumn(rank_col, rank_desc(measure))


def rank_among_all(
    winners: DataFrame, groups: DataFrame, keys: Sequence[str], measure: str, rank_col: str
) -> DataFrame:
    """Add to a k-row `winners` frame its global rank of `measure` over all `groups`."""
    hist = groups.groupBy(measure).agg(F.count("*").alias("_n")).withColumnRenamed(measure, "_value")
    w = F.broadcast(winners.select(*keys, F.col(measure).alias("_mine")))
    ahead = (F.col("_value").isNull() & F.col("_mine").isNotNull()) | (F.col("_value") > F.col("_mine"))
    counts = hist.join(w, ahead, "inner").groupBy(*keys).agg(F.sum("_n").alias("_ahead"))
    return winners.join(counts, list(keys), "left").withColumn(
        rank_col, (F.lit(1) + F.coalesce(F.col("_ahead"), F.lit(0))).cast("int")
    ).drop("_ahead")
