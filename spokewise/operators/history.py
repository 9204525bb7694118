"""Type-2 history (slowly changing dimension) for tables whose checked columns matter.

A key first seen opens a version.  When a checked column of a key's state
differs (NULL-safely) from its open version, the open version closes and a
new one opens; other changes and keys that vanish leave the open version as
it is.  A version holds the state that opened it and is valid over
[valid_from, valid_to), valid_to NULL while open.

`replay_history` rebuilds the whole history from a change log in one pass,
as if a snapshot had been taken at the end of every day; `extend_history`
applies one more snapshot to a stored history.  Folding `extend_history`
over the days gives `replay_history`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.time import ntz
from spokewise.operators.merge import latest_per_key


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def replay_history(
    changes: DataFrame,
    key: Sequence[str],
    check_cols: Sequence[str],
    ts_col: str = "modifieddate",
) -> DataFrame:
    """History from daily snapshots of a change log: the input's columns plus valid_from, valid_to.

    A key's state at the end of day D is its latest row modified before D+1;
    it only changes on days the key has rows, so only those days are examined.
    The open version always carries the previous day's checked values, so a
    version opens exactly where a checked column differs from the previous
    examined day.  The windows partition by key, and the per-day reduction
    before them aggregates partially, so a hot key's rows are combined early.
    """
    key = list(key)
    daily = latest_per_key(changes.withColumn("_day", F.to_date(ts_col)), [*key, "_day"], ts_col)
    by_day = Window.partitionBy(*key).orderBy("_day")
    changed = F.lit(False)
    for c in check_cols:
        changed = changed | _differs(F.col(c), F.lag(c).over(by_day))
    opened = daily.withColumn("_opens", F.lag("_day").over(by_day).isNull() | changed).where("_opens")
    versions = opened.withColumn(
        "valid_from", F.date_add("_day", 1).cast("timestamp_ntz")
    ).withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(*key).orderBy("valid_from")))
    return versions.drop("_day", "_opens")


def extend_history(
    history: DataFrame,
    snapshot: DataFrame,
    key: Sequence[str],
    check_cols: Sequence[str],
    snapshot_day: dt.date,
) -> DataFrame:
    """Apply the state at the end of `snapshot_day` to a stored history.

    `snapshot` holds one row per key (its state at the end of that day) with
    the history's data columns.  Rows with valid_to set pass through; open rows
    join the snapshot by key, and a changed checked column closes the open row
    and opens a new one valid from the next midnight.
    """
    key = list(key)
    data_cols = [c for c in history.columns if c not in ("valid_from", "valid_to")]
    valid_from = ntz(snapshot_day + dt.timedelta(days=1))
    closed = history.where(F.col("valid_to").isNotNull())
    open_rows = history.where(F.col("valid_to").isNull()).alias("h")
    snap = snapshot.select(*data_cols).withColumn("_in_snapshot", F.lit(True)).alias("s")
    changed = F.lit(False)
    for c in check_cols:
        changed = changed | _differs(F.col(f"h.{c}"), F.col(f"s.{c}"))
    marked = open_rows.join(snap, on=key, how="full").select(
        "*",
        F.col("h.valid_from").isNotNull().alias("_known"),
        F.coalesce(F.col("s._in_snapshot"), F.lit(False)).alias("_present"),
    )
    marked = marked.withColumn("_changed", F.col("_present") & F.col("_known") & changed)
    # Open rows stay open, or close at the snapshot when a checked column changed.
    kept = marked.where("_known").select(
        *[F.col(c) if c in key else F.col(f"h.{c}").alias(c) for c in data_cols],
        F.col("h.valid_from").alias("valid_from"),
        F.when(F.col("_changed"), valid_from).cast("timestamp_ntz").alias("valid_to"),
    )
    # New versions: keys first seen, and keys whose checked columns changed.
    opened = marked.where(F.col("_present") & (~F.col("_known") | F.col("_changed"))).select(
        *[F.col(c) if c in key else F.col(f"s.{c}").alias(c) for c in data_cols],
        valid_from.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    return closed.select(*history.columns).unionByName(kept).unionByName(opened)
