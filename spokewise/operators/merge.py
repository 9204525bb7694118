"""Latest-state and upsert operators.

Both are expressed as aggregations or joins on the key so that Spark shuffles
by key once.  The latest state uses `max_by`, which aggregates partially on
the map side: a key holding a large share of the rows is reduced to one row
per input partition before the shuffle, so a hot key never lands whole on one
task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], order: str | Column = "modifieddate") -> DataFrame:
    """One row per key: the row with the greatest `order` (ties must be copies)."""
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    order_col = F.col(order) if isinstance(order, str) else order
    packed = (
        df.groupBy(*key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in rest]), order_col).alias("_row"))
        .select(*key, *[F.col("_row")[c].alias(c) for c in rest])
    )
    return packed.select(*df.columns)


def earliest_per_key(df: DataFrame, key: Sequence[str], order: str | Column = "modifieddate") -> DataFrame:
    """One row per key: the row with the least `order`."""
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    order_col = F.col(order) if isinstance(order, str) else order
    packed = (
        df.groupBy(*key)
        .agg(F.min_by(F.struct(*[F.col(c) for c in rest]), order_col).alias("_row"))
        .select(*key, *[F.col("_row")[c].alias(c) for c in rest])
    )
    return packed.select(*df.columns)


def duplicate_keys(batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys held by two or more different rows of a batch (exact repeats are one row)."""
    return batch.distinct().groupBy(*key).count().where(F.col("count") > 1).drop("count")


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str], defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Insert new keys and overwrite the batch's columns of existing ones; never delete.

    The batch wins for every column it carries, NULLs included, whatever its
    modifieddate.  Target columns the batch lacks (such as a first-load
    `created_at`) keep their stored value; in new rows they take their value in
    `defaults`, or NULL.  A NULL that the batch carries never becomes a default.  The caller rejects a batch that
    holds one key in two different rows (see `duplicate_keys`) before calling.
    """
    key = list(key)
    batch_cols = [c for c in batch.columns if c not in key]
    defaults = defaults or {}
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    b = batch.dropDuplicates().withColumn("_in_batch", F.lit(True)).alias("b")
    joined = t.join(b, on=key, how="full")
    out = []
    for c in target.columns:
        if c in key:
            out.append(F.col(c))
        elif c in batch_cols:
            out.append(F.when(F.col("b._in_batch"), F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            default = defaults.get(c, F.lit(None)).cast(target.schema[c].dataType)
            out.append(F.when(F.col("t._in_target"), F.col(f"t.{c}")).otherwise(default).alias(c))
    return joined.select(*out)
