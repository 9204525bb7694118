"""Extracts and their manifest.

A full extract takes each key's latest state up to the end of a day; a daily
extract takes the rows modified on one day.  The manifest records, per source
table and day, whether there is anything to land (`success`) or not
(`skipped`); skipped tables are neither landed nor loaded.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.time import as_date, day_bounds, ntz
from spokewise.sources.landed import csv_records, parse_currency_feed
from spokewise.sources.tables import read_source
from spokewise.specs import TABLES, TYPED_TABLES


def keys_modified_on(df: DataFrame, key: list[str], day: dt.date) -> DataFrame:
    start, end = day_bounds(day)
    return df.where(
        (F.col("modifieddate") >= ntz(start))
        & (F.col("modifieddate") < ntz(end))
    ).select(*key).distinct()


def landed_row_counts(landed: DataFrame, day: dt.date) -> DataFrame:
    """Data rows of each landed table's objects dated `day`: CSV records after the header,
    or JSON array elements; tables with no object that day count 0."""
    tables = landed.select("table_name").distinct()
    todays = landed.where(F.col("data_date") == F.lit(day))
    csv_rows = csv_records(todays.where(F.col("table_name") != "currency").select(
        "object_key", "data_date", "content"))
    csv_counts = csv_rows.join(todays.select("object_key", "table_name"), "object_key").groupBy(
        "table_name").agg(F.count("*").alias("row_count"))
    json_counts = parse_currency_feed(todays).agg(F.count("*").alias("row_count")).select(
        F.lit("currency").alias("table_name"), "row_count")
    counts = csv_counts.unionByName(json_counts)
    return tables.join(counts, "table_name", "left").select(
        "table_name", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))


def extract_manifest(spark: SparkSession, root: str, day: dt.date | str) -> DataFrame:
    """One row per source table: table_name, data_date, row_count and success/skipped."""
    day = as_date(day)
    frames = []
    for t in TYPED_TABLES:
        keys = keys_modified_on(read_source(spark, root, t), list(TABLES[t].key), day)
        frames.append(keys.agg(F.count("*").cast("bigint").alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"))
    landed = spark.read.parquet(f"{root.rstrip('/')}/landed_objects.parquet")
    frames.append(landed_row_counts(landed, day))
    counts = reduce(DataFrame.unionByName, frames)
    return counts.select(
        "table_name",
        F.lit(day).alias("data_date"),
        "row_count",
        F.when(F.col("row_count") > 0, "success").otherwise("skipped").alias("status"),
    )
