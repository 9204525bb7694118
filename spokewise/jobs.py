"""Runnable jobs: each takes a SparkSession and the folder of source tables.

Every function here reads the source tables under `root` (one Parquet file
or folder per table), runs one job of the warehouse and returns its result
as a DataFrame.  Optional parameters default to the values documented on
each function.  Jobs that write (landing, staging, the warehouse build) return
what they wrote or their report.  They write to the folders given as
`staging_root`, `landing_root` and `warehouse_root`, where the next run continues;
without these, to a fresh folder in the session's shared work folder
(`spark.checkpoint.dir`), with the state that the previous run would have left.
With `strict`, a run that found a failure raises once its report is complete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.time import DEFAULT_RUN_TS, as_date, data_date_for_run, ntz
from spokewise.operators.merge import upsert
from spokewise.operators.quality import fail_on_violations
from spokewise.plans import analysis as A
from spokewise.plans import checks as C
from spokewise.plans import reports as R
from spokewise.plans import sales_totals as T
from spokewise.plans.build import StoredInputs
from spokewise.plans.build import build_warehouse as _build_warehouse
from spokewise.plans.build import nightly_run as _nightly_run
from spokewise.plans.compaction import compact_staging as _compact_staging
from spokewise.plans.compaction import daily_batches, staging_log
from spokewise.plans.dimensions import product_history
from spokewise.plans.inputs import StagedInputs
from spokewise.plans.nightly_history import NIGHTS, compare_histories, extend_nightly, last_change
from spokewise.plans.quarantine import quarantined_rules, stage_sound_rows
from spokewise.plans.reconciliation import reconcile_staging as _reconcile_staging
from spokewise.plans.reconciliation import source_states, stage_without
from spokewise.plans.refresh import FACT_GROUPS, refresh_fact_order
from spokewise.plans.staging import fail_on_failed_tables, seed_staging, staging_store
from spokewise.plans.staging import resume_daily_loads as _resume
from spokewise.plans.staging import stage_daily_load as _stage_daily
from spokewise.plans.staging import stage_full_load as _stage_full
from spokewise.plans.warehouse import Warehouse
from spokewise.session import run_dir
from spokewise.sources import extract as X
from spokewise.sources.landed import parse_currency_feed as _parse_feed
from spokewise.sources.landed import stage_landed
from spokewise.sources.landing import land_csv, path_exists, read_landed_csv
from spokewise.sources.store import TableStore, write_once
from spokewise.sources.tables import day_slice, read_source, state_as_of
from spokewise.specs import STAGING_TABLES, TABLES

LAST_DAY = dt.date(2025, 12, 31)  # last day of the order span
SLICE_DAY = dt.date(2025, 12, 30)  # default day of a single daily extract


def _inputs(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> StagedInputs:
    return StagedInputs(spark, root, run_ts)


def _warehouse(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> Warehouse:
    return Warehouse(_inputs(spark, root, run_ts), run_ts)


# ---- reports ---------------------------------------------------------------


def monthly_sales_growth(spark: SparkSession, root: str) -> DataFrame:
    w = _warehouse(spark, root)
    return R.monthly_sales_growth(w.fact_order, w.dim_date)


def monthly_sales_growth_order_grain(spark: SparkSession, root: str) -> DataFrame:
    w = _warehouse(spark, root)
    return R.monthly_sales_growth_order_grain(w.fact_order, w.dim_date)


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    w = _warehouse(spark, root)
    return R.top_customers(w.fact_order, w.customer_names)


def top_customers_order_grain(spark: SparkSession, root: str) -> DataFrame:
    w = _warehouse(spark, root)
    return R.top_customers_order_grain(w.fact_order, w.customer_names)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    w = _warehouse(spark, root)
    return R.top_products(w.fact_order, w.dim_product)


def top_products_current_version(spark: SparkSession, root: str) -> DataFrame:
    w = _warehouse(spark, root)
    return R.top_products_current_version(w.fact_order_corrected, w.dim_product)


def top_sales_people(spark: SparkSession, root: str) -> DataFrame:
    w = _warehouse(spark, root)
    return R.top_sales_people(w.fact_order, w.dim_sales_person, w.dim_sales_territory)


def top_sales_people_order_grain(spark: SparkSession, root: str) -> DataFrame:
    w = _warehouse(spark, root)
    return R.top_sales_people_order_grain(w.fact_order, w.dim_sales_person, w.dim_sales_territory)


# ---- warehouse models ---------------------------------------------------------


def _model(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return _warehouse(spark, root).model(name)

    job.__name__ = name
    job.__doc__ = f"The {name} model built from the staged sources."
    return job


dim_currency = _model("dim_currency")
dim_currency_rate = _model("dim_currency_rate")
dim_sales_territory = _model("dim_sales_territory")
dim_ship_method = _model("dim_ship_method")
dim_special_offer = _model("dim_special_offer")
dim_sales_reason = _model("dim_sales_reason")
dim_sales_person = _model("dim_sales_person")
dim_store = _model("dim_store")
dim_customer = _model("dim_customer")
dim_product = _model("dim_product")
fact_order = _model("fact_order")
fact_order_corrected = _model("fact_order_corrected")
fact_order_reason = _model("fact_order_reason")
fact_sales_quota_history = _model("fact_sales_quota_history")
fact_sales_territory_history = _model("fact_sales_territory_history")


# ---- checks -----------------------------------------------------------------


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return C.check_not_null(_inputs(spark, root))


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return C.check_primary_keys(_inputs(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return C.check_foreign_keys(_inputs(spark, root))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    return C.check_ranges(_inputs(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return C.check_domains(_inputs(spark, root))


def check_date_order(spark: SparkSession, root: str) -> DataFrame:
    return C.check_date_order(_inputs(spark, root))


def check_clock_ranges(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return C.check_clock_ranges(_inputs(spark, root), run_ts)


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    return C.conform_types(_inputs(spark, root))


def run_quality_checks(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                       strict: bool = False) -> DataFrame:
    report = C.run_quality_checks(_inputs(spark, root, run_ts), run_ts)
    return fail_on_violations(write_once(report, "quality-report")) if strict else report


def _models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    w = _warehouse(spark, root)
    return {m: w.model(m) for m in Warehouse.MODELS}


def warehouse_not_null_tests(spark: SparkSession, root: str) -> DataFrame:
    from spokewise.operators.quality import warehouse_not_null_tests as run

    return run(_models(spark, root))


def warehouse_key_tests(spark: SparkSession, root: str) -> DataFrame:
    from spokewise.operators.quality import warehouse_key_tests as run

    return run(_models(spark, root))


def warehouse_foreign_key_tests(spark: SparkSession, root: str) -> DataFrame:
    from spokewise.operators.quality import warehouse_foreign_key_tests as run

    return run(_models(spark, root))


# ---- analyses -----------------------------------------------------------------


def territory_attribution_asof(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return A.territory_attribution_asof(i["salesorderheader"], i["salesterritoryhistory"])


def sales_reason_mix(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return A.sales_reason_mix(i["salesorderheader"], i["salesorderheadersalesreason"], i["salesreason"])


def offer_discount_impact(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return A.offer_discount_impact(i["salesorderheader"], i["salesorderdetail"], i["specialoffer"])


def ship_method_lead_times(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return A.ship_method_lead_times(i["salesorderheader"], i["shipmethod"])


def customer_lifetime(spark: SparkSession, root: str) -> DataFrame:
    return A.customer_lifetime(_inputs(spark, root)["salesorderheader"])


def revenue_by_product_version(spark: SparkSession, root: str) -> DataFrame:
    w = _warehouse(spark, root)
    i = w.inputs
    return A.revenue_by_product_version(i["salesorderheader"], i["salesorderdetail"], w.dim_product)


def salesperson_monthly_ranking(spark: SparkSession, root: str) -> DataFrame:
    return A.salesperson_monthly_ranking(_inputs(spark, root)["salesorderheader"])


def sales_by_territory_month(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return A.sales_by_territory_month(i["salesorderheader"], i["salesterritory"])


def quota_attainment(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return A.quota_attainment(i["salesorderheader"], i["salespersonquotahistory"])


def approx_monthly_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_monthly_distinct_customers(_inputs(spark, root)["salesorderheader"])


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_order_value_quantiles(_inputs(spark, root)["salesorderheader"])


def cart_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return A.cart_late_arrivals(read_source(spark, root, "shoppingcartitem"))


def product_history_integrity(spark: SparkSession, root: str) -> DataFrame:
    return A.product_history_integrity(_warehouse(spark, root).dim_product)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return A.products_bought_together(i["salesorderheader"], i["salesorderdetail"])


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return A.customer_cohort_retention(_inputs(spark, root)["salesorderheader"])


def sales_cube(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Write the sales cube as a table of the warehouse and return it."""
    i = _inputs(spark, root)
    store = TableStore(spark, warehouse_root or run_dir(spark, "cube"))
    orders = i.columns("salesorderheader", "salesorderid", "customerid", "territoryid", "onlineorderflag", "orderdate")
    lines = i.columns("salesorderdetail", *T.LINE_KEY, "productid", "orderqty", "unitprice", "unitpricediscount")
    return store.write("sales_cube", T.sales_cube(orders, lines, i.columns("product", "productid", "productsubcategoryid")))


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    return T.revenue_restatements(read_source(spark, root, "salesorderheader"), read_source(spark, root, "salesorderdetail"))


def order_totals_audit(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return T.order_totals_audit(i["salesorderheader"], i["salesorderdetail"])


def sales_by_currency(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return T.sales_by_currency(i["salesorderheader"], i["currencyrate"])


def fact_order_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Lines that the order fact leaves out, their revenue, and the fact's rows, by failed lookup."""
    return _warehouse(spark, root).fact_order_losses


def daily_product_snapshot_history(spark: SparkSession, root: str, first: dt.date | str | None = None, last: dt.date | str | None = None,
                                   warehouse_root: str | None = None) -> DataFrame:
    """Extend the product history night by night from `first` to `last` and compare it with the one-pass replay.

    The default is the 31 days up to the last change of a product.
    """
    changes = read_source(spark, root, "product")
    last = as_date(last) if last is not None else last_change(changes)
    first = as_date(first) if first is not None else last - dt.timedelta(days=NIGHTS - 1)
    extended = extend_nightly(TableStore(spark, warehouse_root or run_dir(spark, "history")), changes, first, last)
    return compare_histories(extended, product_history(changes.where(F.col("modifieddate") < ntz(last + dt.timedelta(days=1)))), first)


# ---- extracts, landing and staging ---------------------------------------------


def extract_full_table(spark: SparkSession, root: str, as_of: dt.date | str = LAST_DAY,
                       table: str = "salesorderheader") -> DataFrame:
    """Each key's latest state up to the end of `as_of` (default 2025-12-31)."""
    return state_as_of(read_source(spark, root, table), TABLES[table], as_of)


def extract_day_slice(spark: SparkSession, root: str, day: dt.date | str = SLICE_DAY,
                      table: str = "salesorderheader") -> DataFrame:
    """The rows modified on `day` (default 2025-12-30), latest of the day per key."""
    return day_slice(read_source(spark, root, table), TABLES[table], day)


def extract_manifest(spark: SparkSession, root: str, day: dt.date | str = SLICE_DAY) -> DataFrame:
    return X.extract_manifest(spark, root, day)


def land_slice_csv(spark: SparkSession, root: str, day: dt.date | str = SLICE_DAY,
                   landing_root: str | None = None) -> DataFrame:
    """Land the order header slice of `day` as a write-once CSV object and read it back."""
    day = as_date(day)
    spec = TABLES["salesorderheader"]
    landing_root = landing_root or run_dir(spark, "landing")
    path, _ = land_csv(extract_day_slice(spark, root, day), landing_root, spec, day)
    if not path_exists(spark, path):
        return spark.createDataFrame([], spec.ddl)
    return read_landed_csv(spark, path, spec)


def upsert_staging(spark: SparkSession, root: str, day: dt.date | str = LAST_DAY) -> DataFrame:
    """Upsert the order header slice of `day` into the state as of the day before."""
    day = as_date(day)
    spec = TABLES["salesorderheader"]
    source = read_source(spark, root, "salesorderheader")
    target = state_as_of(source, spec, day - dt.timedelta(days=1))
    return upsert(target, day_slice(source, spec, day), spec.key)


def staged_currency_rates(spark: SparkSession, root: str) -> DataFrame:
    return stage_landed(spark.read.parquet(f"{root.rstrip('/')}/landed_objects.parquet"), "currencyrate")


def parse_currency_feed(spark: SparkSession, root: str) -> DataFrame:
    return _parse_feed(spark.read.parquet(f"{root.rstrip('/')}/landed_objects.parquet"))


def stage_full_load(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                    staging_root: str | None = None, strict: bool = False) -> DataFrame:
    res = _stage_full(spark, root, staging_store(spark, staging_root or run_dir(spark, "staging")), run_ts)
    if strict:
        fail_on_failed_tables(res)
    return spark.createDataFrame(
        [(r.table_name, r.batch_rows, r.violations, r.status) for r in res],
        "table_name string, rows bigint, violations bigint, status string")


def stage_with_quarantine(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS, staging_root: str | None = None) -> DataFrame:
    """Stage every sound row and set the others aside; return one row for each rule that a row set aside breaks."""
    area = staging_root or run_dir(spark, "quarantine")
    return quarantined_rules(stage_sound_rows(spark, root, staging_store(spark, area), TableStore(spark, f"{area}/quarantine"), run_ts))


def reconcile_staging(spark: SparkSession, root: str, staging_root: str | None = None) -> DataFrame:
    """Repair staging after missed loads and return every row that differed from its source.

    Without `staging_root`, staging is first written as if no Sunday had ever been loaded.
    """
    store = staging_store(spark, staging_root or run_dir(spark, "staging"))
    if staging_root is None:
        stage_without(spark, root, store, F.dayofweek("day") == 1)
    return _reconcile_staging(source_states(spark, root), store)


def compact_staging(spark: SparkSession, root: str, staging_root: str | None = None) -> DataFrame:
    """Fold each staging table's batches into one; staging that holds none is first given every daily batch of the sources."""
    log = staging_log(spark, staging_root or run_dir(spark, "batches"))
    for table in STAGING_TABLES:
        if not log.exists(table) and not log.loads(table):
            log.append(table, daily_batches(spark, root, table))
    return _compact_staging(log)


def stage_daily_load(spark: SparkSession, root: str, day: dt.date | str | None = None,
                     run_ts: dt.datetime = DEFAULT_RUN_TS, staging_root: str | None = None,
                     landing_root: str | None = None, strict: bool = False) -> DataFrame:
    """Daily load of `day` (default: the local day before run_ts) on staging as of the day before."""
    day = as_date(day) if day is not None else data_date_for_run(run_ts)
    area = run_dir(spark, "daily")
    store = staging_store(spark, staging_root or f"{area}/staging")
    if not store.exists("salesorderheader"):
        seed_staging(spark, root, store, day - dt.timedelta(days=1), run_ts)
    res = _stage_daily(spark, root, store, landing_root or f"{area}/landing", day, run_ts)
    if strict:
        fail_on_failed_tables(res)
    return spark.createDataFrame(
        [(r.table_name, r.status, r.batch_rows, r.staged_rows) for r in res],
        "table_name string, status string, batch_rows bigint, staged_rows bigint")


def resume_daily_loads(spark: SparkSession, root: str, last_completed: dt.date | str = dt.date(2025, 12, 26),
                       target: dt.date | str = LAST_DAY, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Daily loads from the day after `last_completed` to `target`, stopping at the first failed day."""
    last_completed, target = as_date(last_completed), as_date(target)
    area = run_dir(spark, "resume")
    store = staging_store(spark, f"{area}/staging")
    seed_staging(spark, root, store, last_completed, run_ts)
    res = _resume(spark, root, store, f"{area}/landing", last_completed, target, run_ts)
    return spark.createDataFrame(
        [(r.data_date, r.tables_loaded, r.tables_skipped, r.tables_failed, r.completed) for r in res],
        "data_date date, tables_loaded int, tables_skipped int, tables_failed int, completed boolean")


def build_warehouse(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS, initial: bool = True,
                    warehouse_root: str | None = None, strict: bool = False) -> DataFrame:
    """Build every model and return the warehouse tests.

    With initial=False and a `warehouse_root` that holds an earlier build, the
    calendar is kept and the product history extended by the day's snapshot.
    """
    store = TableStore(spark, warehouse_root or run_dir(spark, "warehouse"))
    report = _build_warehouse(_inputs(spark, root, run_ts), store, run_ts, initial=initial)
    return fail_on_violations(report) if strict else report


def nightly_run(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS, staging_root: str | None = None,
                landing_root: str | None = None, warehouse_root: str | None = None, strict: bool = False) -> DataFrame:
    """The scheduled run for `run_ts`, on the staging tables and the warehouse that the night before left."""
    day = data_date_for_run(run_ts)
    area = run_dir(spark, "nightly")
    staging = staging_store(spark, staging_root or f"{area}/staging")
    warehouse = TableStore(spark, warehouse_root or f"{area}/warehouse")
    if not staging.exists("salesorderheader"):
        seed_staging(spark, root, staging, day - dt.timedelta(days=1), run_ts)
    if not warehouse.exists("dim_date"):
        # The previous night's build ran on the day before, as of the end of day - 1.
        prior = run_ts - dt.timedelta(days=1)
        _build_warehouse(StoredInputs(spark, root, staging, prior), warehouse, prior, initial=True,
                         snapshot_day=day - dt.timedelta(days=1))
    res = _nightly_run(spark, root, staging, warehouse, landing_root or f"{area}/landing", run_ts)
    report = spark.createDataFrame(
        [(r.stage, r.data_date, r.status, r.failures) for r in res],
        "stage string, data_date date, status string, failures bigint")
    return fail_on_violations(report, "failures") if strict else report


def fact_order_incremental(spark: SparkSession, root: str, day: dt.date | str = LAST_DAY, run_ts: dt.datetime = DEFAULT_RUN_TS,
                           warehouse_root: str | None = None) -> DataFrame:
    """Refresh the stored order fact by the orders that `day` changed; return the whole fact, these orders marked as rebuilt."""
    store = TableStore(spark, warehouse_root or run_dir(spark, "refresh"), groups=FACT_GROUPS)
    return refresh_fact_order(spark, root, store, as_date(day), run_ts)


# ---- streams -------------------------------------------------------------------


def stream_stage_orders(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order header change log into a staging table and return the final table."""
    from spokewise.streaming import jobs as S

    area = run_dir(spark, "stream-orders")
    q = S.stage_orders_stream(S.read_table_stream(spark, root, "salesorderheader"), f"{area}/staging",
                              f"{area}/checkpoint")
    q.awaitTermination()
    return S.read_staged_orders(spark, f"{area}/staging")


def stream_cart_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Stream the shopping-cart events, keep one row per item, and return what was emitted."""
    from spokewise.streaming import jobs as S

    area = run_dir(spark, "stream-cart")
    q = S.dedup_cart_stream(S.read_table_stream(spark, root, "shoppingcartitem"), f"{area}/sink",
                            f"{area}/checkpoint")
    q.awaitTermination()
    return S.read_deduplicated_cart(spark, f"{area}/sink")


def stream_cart_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly cart additions per product with the seven-day lateness bound applied per arrival."""
    from spokewise.streaming import jobs as S

    area = run_dir(spark, "stream-counts")
    q = S.cart_item_counts_stream(S.read_table_stream(spark, root, "shoppingcartitem"), f"{area}/sink",
                                  f"{area}/checkpoint")
    q.awaitTermination()
    return S.read_cart_item_counts(spark, f"{area}/sink", ended=True)
