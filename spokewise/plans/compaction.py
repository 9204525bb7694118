"""Staging maintenance: every table's daily batches, and folding them into one current batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.merge import latest_per_key
from spokewise.sources.batches import BATCH, BatchLog
from spokewise.sources.landed import EARLIEST_DAY, accepted_currencies, landed_rows, parse_currency_feed
from spokewise.sources.tables import read_source, table_path
from spokewise.specs import LANDED_TABLES, STAGING_TABLES, TABLES, TYPED_TABLES


def daily_batches(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Every batch that staging receives for `table`: its rows, each key once a day, with the day in `batch`.

    Source tables give the rows modified on each day, landed tables the rows of
    each object, the full load first, and the currency feed its accepted payloads.
    """
    spec = TABLES[table]
    if table in TYPED_TABLES:
        rows, order = read_source(spark, root, table).withColumn(BATCH, F.to_date("modifieddate")), "modifieddate"
    else:
        landed = spark.read.parquet(table_path(root, "landed_objects"))
        rows = landed_rows(landed, table) if table in LANDED_TABLES else accepted_currencies(parse_currency_feed(landed))
        order = "record_no" if table in LANDED_TABLES else "modifieddate"
        rows = rows.withColumn(BATCH, F.coalesce("data_date", F.lit(EARLIEST_DAY).cast("date")))
    return latest_per_key(rows, [*spec.key, BATCH], F.struct(order)).select(*[f"`{c}`" for c in spec.columns], BATCH)


def staging_log(spark: SparkSession, root: str) -> BatchLog:
    return BatchLog(spark, root, {t: TABLES[t].key for t in STAGING_TABLES})


def compact_staging(log: BatchLog) -> DataFrame:
    """Compact every staging table; return table_name, appended_rows, current_rows and removed_rows."""
    counts = [(t, *log.compact(t)) for t in STAGING_TABLES]
    return log.spark.createDataFrame([(t, before, after, before - after) for t, before, after in counts],
                                     "table_name string, appended_rows bigint, current_rows bigint, removed_rows bigint")
