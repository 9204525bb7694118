"""Staging loads: full, daily and resumed.

A full load stages every table's current state; a daily load stages one data
day's changes.  Tables load parents before children.  Each batch is checked
row by row against the staging rules (required columns, unique keys, text
lengths, ranges, code lists, date order, clock bounds and foreign keys to the
parent's content); a batch with any violating row fails and its staging
table keeps its previous content.  A daily batch that passes is landed as a
write-once CSV object and upserted by key; only the batch's rows are written.
Every load records its manifest: the rows that each table had for the day.

The loop over tables runs on the driver and issues one small job per table
(its counts and its write); the rows themselves never leave the executors.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.text import normalized_code, text_length
from spokewise.functions.time import DEFAULT_RUN_TS, as_date, data_date_for_run, day_bounds, local_wall_time, ntz
from spokewise.operators.merge import upsert
from spokewise.operators.quality import clock_violation, passes, range_violation
from spokewise.sources.landed import landed_rows, parse_currency_feed, stage_currency, stage_rows
from spokewise.sources.landing import land_csv
from spokewise.sources.store import TableStore
from spokewise.sources.tables import current_state, day_slice, read_source, state_as_of
from spokewise.specs import (
    CLOCK_RULES,
    COLUMN_DEFAULTS,
    DATE_ORDER_RULES,
    DOMAIN_RULES,
    FOREIGN_KEYS,
    LANDED_TABLES,
    LENGTH_LIMITS,
    NOW,
    RANGE_RULES,
    STAGING_TABLES,
    TABLES,
    TYPED_TABLES,
)

# The currency code is a three-character column.
CURRENCY_CODE_LENGTH = 3


def row_rule_violation(table: str, run_ts: dt.datetime) -> Column:
    """True for a row breaking any row rule of `table` (NULL, length, range, domain, date order, clock)."""
    spec = TABLES[table]
    required = ["currencycode", "name"] if table == "currency" else spec.required
    conds = [F.col(f"`{c}`").isNull() for c in required]
    conds += [F.coalesce(text_length(F.col(f"`{c}`")) > n, F.lit(False)) for t, c, n in LENGTH_LIMITS if t == table]
    if table == "currency":
        conds.append(F.coalesce(text_length("currencycode") > CURRENCY_CODE_LENGTH, F.lit(False)))
    conds += [range_violation(r) for r in RANGE_RULES if r.table == table]
    conds += [~passes(normalized_code(c).isin(list(v))) for t, c, v in DOMAIN_RULES if t == table]
    conds += [~passes(F.col(late) >= F.col(early)) for t, early, late in DATE_ORDER_RULES if t == table]
    conds += [clock_violation(c, floor, off, run_ts) for t, c, floor, off in CLOCK_RULES if t == table]
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def flag_batch(batch: DataFrame, table: str, parents: dict[str, DataFrame], run_ts: dt.datetime) -> DataFrame:
    """Distinct batch rows with `_bad`: the row breaks a row rule, shares its key with a
    different row, or references a parent key that `parents[parent]` lacks."""
    spec = TABLES[table]
    cols = [c for c in spec.columns if c in batch.columns]
    rows = batch.select(*[F.col(f"`{c}`") for c in cols]).distinct()
    key = list(spec.key)
    per_key = rows.groupBy(*key).agg(F.count("*").alias("_same_key"))
    rows = rows.join(per_key, key, "left")
    bad = row_rule_violation(table, run_ts) | F.coalesce(F.col("_same_key") > 1, F.lit(False))
    for i, fk in enumerate(fk for fk in FOREIGN_KEYS if fk.child == table):
        parent = parents[fk.parent].select(
            *[F.col(p).alias(c) for p, c in zip(fk.parent_key, fk.columns)]).distinct().withColumn(f"_p{i}", F.lit(True))
        rows = rows.join(parent, list(fk.columns), "left")
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in fk.columns])
        bad = bad | (complete & F.col(f"_p{i}").isNull())
    return rows.withColumn("_bad", bad).select(*cols, "_bad")


def batch_summary(flagged: DataFrame, table: str) -> tuple[int, int]:
    """(keys in the batch, violating rows), from one aggregation."""
    key = list(TABLES[table].key)
    r = flagged.agg(
        F.count_distinct(F.struct(*key)).alias("keys"), F.count_if("_bad").alias("violations")).first()
    return int(r["keys"]), int(r["violations"])


# ---- batches -----------------------------------------------------------------


def full_batches(spark: SparkSession, root: str, as_of: dt.date | None = None) -> dict[str, DataFrame]:
    """Every staging table's content as of the end of `as_of` (everything when None)."""
    out: dict[str, DataFrame] = {}
    landed = spark.read.parquet(f"{root.rstrip('/')}/landed_objects.parquet")
    if as_of is not None:
        landed = landed.where(F.col("data_date").isNull() | (F.col("data_date") <= F.lit(as_of)))
    for t in STAGING_TABLES:
        if t in TYPED_TABLES:
            spec = TABLES[t]
            src = read_source(spark, root, t)
            if as_of is None:
                out[t] = current_state(src, spec)
            elif spec.change_log:
                out[t] = state_as_of(src, spec, as_of)
            else:
                _, end = day_bounds(as_of)
                out[t] = src.where(F.col("modifieddate") < ntz(end))
        elif t in LANDED_TABLES:
            out[t] = stage_rows(landed_rows(landed, t), TABLES[t])
        else:
            out[t] = stage_currency(parse_currency_feed(landed))
    return out


def daily_batch(spark: SparkSession, root: str, table: str, day: dt.date) -> DataFrame:
    """The rows a daily load of `table` receives for `day`."""
    if table in TYPED_TABLES:
        return day_slice(read_source(spark, root, table), TABLES[table], day)
    landed = spark.read.parquet(f"{root.rstrip('/')}/landed_objects.parquet").where(
        F.col("data_date") == F.lit(day))
    if table in LANDED_TABLES:
        return landed_rows(landed, table).select(*TABLES[table].columns)
    return parse_currency_feed(landed).select(
        F.rtrim("currencycode").alias("currencycode"), "name", "modifieddate")


# ---- loads -----------------------------------------------------------------------

MANIFEST = "extract_manifest"


def staging_store(spark: SparkSession, root: str) -> TableStore:
    """The staging tables under `root`, each with its primary key."""
    keys = {t: TABLES[t].key for t in STAGING_TABLES}
    return TableStore(spark, root, keys | {MANIFEST: ("table_name", "data_date")})


def record_manifest(store: TableStore, day: dt.date, results: list[TableResult]) -> None:
    """Note per table and day whether there was anything to load; a repeated load replaces its entries."""
    rows = store.spark.createDataFrame(
        [(r.table_name, day, r.batch_rows, "success" if r.batch_rows else "skipped") for r in results],
        "table_name string, data_date date, row_count bigint, status string").coalesce(1)
    if store.exists(MANIFEST):
        store.load(MANIFEST, rows)
    else:
        store.write(MANIFEST, rows)



@dataclass
class TableResult:
    table_name: str
    status: str
    batch_rows: int
    staged_rows: int
    violations: int


def column_defaults(table: str, load_time: Column) -> dict[str, Column]:
    """What a new row of `table` takes in columns that its batch lacks."""
    declared = {c: load_time if v == NOW else F.lit(v) for c, v in COLUMN_DEFAULTS.get(table, {}).items()}
    return {"modifieddate": load_time, "created_at": load_time} | declared


def load_batch(store: TableStore, table: str, batch: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Upsert `batch` into the staging table by key and return the table; only the batch's rows are written.

    The batch may lack columns: known rows keep their stored value there, new rows
    take the column's default.  A NULL that the batch carries stays NULL.
    """
    spec, target = TABLES[table], store.read(table)
    rows = batch.select(*[F.col(f"`{c}`") for c in spec.columns if c in batch.columns])
    known = target.join(rows.select(*spec.key), list(spec.key), "left_semi").select(*[f"`{c}`" for c in target.columns])
    return store.load(table, upsert(known, rows, spec.key, column_defaults(table, local_wall_time(run_ts))))


def _with_created_at(df: DataFrame, load_time: Column) -> DataFrame:
    return df.withColumn("created_at", load_time)


def stage_full_load(
    spark: SparkSession, root: str, store: TableStore, run_ts: dt.datetime = DEFAULT_RUN_TS,
    as_of: dt.date | None = None,
) -> list[TableResult]:
    """Stage every table's current state; a table breaking any rule fails and keeps its previous content."""
    batches = full_batches(spark, root, as_of)
    load_time = local_wall_time(run_ts)
    results = []
    for t in STAGING_TABLES:
        flagged = flag_batch(batches[t], t, batches, run_ts)
        keys, violations = batch_summary(flagged, t)
        if violations == 0:
            written = store.write(t, _with_created_at(
                batches[t].sortWithinPartitions(*TABLES[t].key), load_time))
            results.append(TableResult(t, "loaded", keys, written.count(), 0))
        else:
            staged = store.read(t).count() if store.exists(t) else 0
            results.append(TableResult(t, "failed", keys, staged, violations))
    record_manifest(store, as_of or data_date_for_run(run_ts), results)
    return results


def seed_staging(spark: SparkSession, root: str, store: TableStore, as_of: dt.date,
                 run_ts: dt.datetime = DEFAULT_RUN_TS) -> None:
    """Write every table's state as of the end of `as_of` as its staging table, unchecked."""
    load_time = local_wall_time(run_ts)
    for t, df in full_batches(spark, root, as_of).items():
        store.write(t, _with_created_at(df, load_time))


def stage_daily_load(
    spark: SparkSession,
    root: str,
    store: TableStore,
    landing_root: str,
    day: dt.date | None = None,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> list[TableResult]:
    """Land, check and upsert one data day's batch of every table, parents first."""
    day = as_date(day) if day is not None else data_date_for_run(run_ts)
    content: dict[str, DataFrame] = {}
    results = []
    for t in STAGING_TABLES:
        spec = TABLES[t]
        target = store.read(t)
        content[t] = target
        batch = daily_batch(spark, root, t, day)
        flagged = flag_batch(batch, t, content, run_ts)
        keys, violations = batch_summary(flagged, t)
        if keys == 0:
            results.append(TableResult(t, "skipped", 0, target.count(), 0))
            continue
        if t in TYPED_TABLES:
            land_csv(batch, landing_root, spec, day)
        if violations:
            results.append(TableResult(t, "failed", keys, target.count(), violations))
            continue
        content[t] = load_batch(store, t, batch, run_ts)
        results.append(TableResult(t, "loaded", keys, content[t].count(), 0))
    record_manifest(store, day, results)
    return results


def fail_on_failed_tables(results: list[TableResult]) -> list[TableResult]:
    """Raise when any table of a load failed, so a scheduled run stops before the warehouse build."""
    failed = [r.table_name for r in results if r.status == "failed"]
    if failed:
        raise RuntimeError(f"staging failed for {', '.join(failed)}")
    return results


@dataclass
class DayResult:
    data_date: dt.date
    tables_loaded: int
    tables_skipped: int
    tables_failed: int
    completed: bool


def resume_daily_loads(
    spark: SparkSession,
    root: str,
    store: TableStore,
    landing_root: str,
    last_completed: dt.date,
    target: dt.date,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> list[DayResult]:
    """Run the daily load for each day after `last_completed` up to `target`, stopping at a failed day."""
    out = []
    day = last_completed + dt.timedelta(days=1)
    while day <= target:
        res = stage_daily_load(spark, root, store, landing_root, day, run_ts)
        counts = {s: sum(r.status == s for r in res) for s in ("loaded", "skipped", "failed")}
        done = counts["failed"] == 0
        out.append(DayResult(day, counts["loaded"], counts["skipped"], counts["failed"], done))
        if not done:
            break
        day += dt.timedelta(days=1)
    return out
