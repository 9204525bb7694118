"""Finding and repairing what missed nightly loads left wrong in staging.

Each table is compared with its source in one join on the key.  Only the rows
that differ are written, once, and both the repair and the report read them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.time import DEFAULT_RUN_TS, local_wall_time
from spokewise.plans.staging import load_batch
from spokewise.sources.landed import landed_rows, stage_rows
from spokewise.sources.store import TableStore, write_once
from spokewise.sources.tables import current_state, read_source
from spokewise.specs import LANDED_TABLES, TABLES, TYPED_TABLES

# Cart items last changed before this day have been deleted at the source.
CARTS_KEPT_SINCE = dt.date(2021, 1, 1)


def source_states(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """What staging should hold: the current rows of every database table."""
    landed = spark.read.parquet(f"{root.rstrip('/')}/landed_objects.parquet")
    states = {t: current_state(read_source(spark, root, t), TABLES[t]) for t in TYPED_TABLES}
    states["shoppingcartitem"] = states["shoppingcartitem"].where(F.col("modifieddate") >= F.lit(CARTS_KEPT_SINCE))
    return states | {t: stage_rows(landed_rows(landed, t), TABLES[t]) for t in LANDED_TABLES}


def stage_without(spark: SparkSession, root: str, store: TableStore, missed: Column, run_ts: dt.datetime = DEFAULT_RUN_TS) -> None:
    """Write staging as the nightly loads leave it when those of the `missed` days never ran; `missed` reads the column `day`."""
    landed = spark.read.parquet(f"{root.rstrip('/')}/landed_objects.parquet")

    def loaded(df: DataFrame, day: str) -> DataFrame:
        return df.withColumn("day", F.col(day).cast("date")).where(~F.coalesce(missed, F.lit(False))).drop("day")

    for t in TYPED_TABLES:
        state = current_state(loaded(read_source(spark, root, t), "modifieddate"), TABLES[t])
        store.write(t, state.withColumn("created_at", local_wall_time(run_ts)))
    for t in LANDED_TABLES:
        state = stage_rows(landed_rows(loaded(landed, "data_date"), t), TABLES[t])
        store.write(t, state.withColumn("created_at", local_wall_time(run_ts)))


def differences(source: DataFrame, staged: DataFrame, table: str) -> DataFrame:
    """The source's row of every key that differs, with row_key, difference and changed_columns; surplus keys have no source row."""
    spec = TABLES[table]
    key, rest = list(spec.key), sorted(c for c in spec.columns if c not in spec.key)
    both = (source.select(*key, F.struct(*rest).alias("wanted"))
            .join(staged.select(*key, F.struct(*rest).alias("found")), key, "full"))
    changed = F.array_compact(F.array(*[F.when(~F.col(f"wanted.{c}").eqNullSafe(F.col(f"found.{c}")), F.lit(c)) for c in rest]))
    difference = (F.when(F.col("found").isNull(), "missing").when(F.col("wanted").isNull(), "surplus")
                  .when(F.size(changed) > 0, "outdated"))
    return both.select(
        *key, "wanted", F.concat_ws(",", *[F.col(k).cast("string") for k in key]).alias("row_key"), difference.alias("difference"),
        F.when(difference == "outdated", F.concat_ws(",", changed)).alias("changed_columns")).where("difference is not null")


def reconcile_staging(sources: dict[str, DataFrame], store: TableStore, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Load missing and outdated rows into staging and report them, with the surplus rows, which stay."""
    reports = []
    for table, source in sources.items():
        found = write_once(differences(source, store.read(table), table), f"differences-{table}")
        repair = found.where("difference != 'surplus'").select(*TABLES[table].key, "wanted.*")
        if not repair.isEmpty():
            load_batch(store, table, repair, run_ts)
        reports.append(found.select(F.lit(table).alias("table_name"), "row_key", "difference", "changed_columns"))
    return reduce(DataFrame.unionAll, reports)
