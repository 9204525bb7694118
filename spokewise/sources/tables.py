"""Reading source tables and taking their state at a point in time.

Change-log tables hold every extracted state of a row; the state of a key at
a moment is its row with the greatest modifieddate before that moment.  The
modifieddate filters are half-open timestamp ranges, so they reach the
Parquet scan as pushed filters and skip row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.time import as_date, day_bounds, ntz
from spokewise.operators.merge import latest_per_key
from spokewise.specs import TABLES, TableSpec


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A source table with its declared columns in declared order."""
    df = spark.read.parquet(table_path(root, name))
    spec = TABLES.get(name)
    if spec is None:
        return df
    return df.select(*[F.col(f"`{c}`") for c in spec.columns])


def current_state(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Per key, the row with the greatest modifieddate; plain tables are already one row per key."""
    if not spec.change_log:
        return df
    return latest_per_key(df, spec.key)


def state_as_of(df: DataFrame, spec: TableSpec, as_of: dt.date | str) -> DataFrame:
    """Full extract as of the end of `as_of`: rows modified before the next day, latest per key."""
    if not spec.change_log:
        return df
    _, end = day_bounds(as_date(as_of))
    return latest_per_key(df.where(F.col("modifieddate") < ntz(end)), spec.key)


def day_slice(df: DataFrame, spec: TableSpec, day: dt.date | str) -> DataFrame:
    """Rows modified on one calendar day, latest of that day per key."""
    start, end = day_bounds(as_date(day))
    sliced = df.where(
        (F.col("modifieddate") >= ntz(start))
        & (F.col("modifieddate") < ntz(end))
    )
    return latest_per_key(sliced, spec.key)


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    return current_state(read_source(spark, root, name), TABLES[name])


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    day: dt.date | str | None = None,
) -> DataFrame:
    """A database table (whole, or the rows modified on `day`) read in parallel over JDBC.

    With a numeric partition column and its bounds, the read splits into
    `num_partitions` range queries run by the executors.  The day filter is a
    half-open range on modifieddate, which Spark pushes into the database
    query, so only that day's rows cross the network.
    """
    reader = spark.read.options(**(properties or {})).option("preferTimestampNTZ", "true")
    if partition_column is not None:
        df = reader.jdbc(url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
                         numPartitions=num_partitions)
    else:
        df = reader.jdbc(url, table)
    if day is None:
        return df
    start, end = day_bounds(as_date(day))
    return df.where((F.col("modifieddate") >= ntz(start)) & (F.col("modifieddate") < ntz(end)))
