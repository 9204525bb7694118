"""The warehouse build and the nightly run.

`build_warehouse` writes every model as the next version of its table, in
dependency order, then runs the warehouse tests over the written tables and keeps their report.
The calendar is generated on the initial build only; later builds keep it.
The product history is replayed from the change log on the initial build and
afterwards extended by the day's snapshot, never rebuilt.  Later models read
the written tables, so each model is computed once.

`nightly_run` stages the previous local day's changes and, when no table
failed, builds the warehouse; a failed step fails the run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.time import DEFAULT_RUN_TS, data_date_for_run, day_bounds, ntz
from spokewise.operators.history import extend_history
from spokewise.operators.quality import warehouse_tests
from spokewise.plans import dimensions as D
from spokewise.plans.inputs import StagedInputs
from spokewise.plans.staging import stage_daily_load
from spokewise.plans.warehouse import Warehouse
from spokewise.sources.store import TableStore

PRODUCT_HISTORY = "product_history"


class StoredInputs(StagedInputs):
    """Staged inputs read from a staging store instead of the sources."""

    def __init__(self, spark: SparkSession, sources_root: str, staging: TableStore,
                 run_ts: dt.datetime = DEFAULT_RUN_TS):
        super().__init__(spark, sources_root, run_ts)
        self.staging = staging

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self.staging.read(name)
            self._cache[name] = df.drop("created_at") if "created_at" in df.columns else df
        return self._cache[name]

    def columns(self, name: str, *columns: str) -> DataFrame:
        return self.table(name).select(*columns)


def _product_history(inputs: StagedInputs, store: TableStore, initial: bool, snapshot_day: dt.date | None):
    if initial or not store.exists(PRODUCT_HISTORY):
        source = inputs.source("product")
        if snapshot_day is not None:
            _, end = day_bounds(snapshot_day)
            source = source.where(F.col("modifieddate") < ntz(end))
        return D.product_history(source)
    snapshot = inputs["product"]
    return extend_history(store.read(PRODUCT_HISTORY), snapshot, ["productid"], ["standardcost"], snapshot_day)


def build_warehouse(
    inputs: StagedInputs,
    store: TableStore,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    initial: bool = True,
    snapshot_day: dt.date | None = None,
) -> DataFrame:
    """Write every model, then return the warehouse tests as (family, table_name, rule, violations)."""
    spark = inputs.spark
    day = snapshot_day or data_date_for_run(run_ts)
    if initial or not store.exists("dim_date"):
        store.write("dim_date", D.dim_date(spark))
    calendar = store.read("dim_date")
    history_day = snapshot_day if initial else day
    history = store.write(PRODUCT_HISTORY, _product_history(inputs, store, initial, history_day))
    product_dim = store.write("dim_product", D.product_dimension_columns(history))
    wh = Warehouse(inputs, run_ts, calendar=calendar, product_dim=product_dim)
    written: dict[str, DataFrame] = {"dim_date": calendar, "dim_product": product_dim}
    for name in Warehouse.MODELS:
        if name in written:
            continue
        written[name] = store.write(name, wh.model(name))
        # Later models read the written table rather than recomputing it.
        wh.__dict__[name] = written[name]
    return store.write("warehouse_tests", warehouse_tests(written))


@dataclass
class StageResult:
    stage: str
    data_date: dt.date
    status: str
    failures: int


def nightly_run(
    spark: SparkSession,
    sources_root: str,
    staging: TableStore,
    warehouse: TableStore,
    landing_root: str,
    run_ts: dt.datetime,
) -> list[StageResult]:
    """Stage the previous local day, then build and test the warehouse unless staging failed."""
    day = data_date_for_run(run_ts)
    staged = stage_daily_load(spark, sources_root, staging, landing_root, day, run_ts)
    failed_tables = sum(r.status == "failed" for r in staged)
    out = [StageResult("staging", day, "failed" if failed_tables else "succeeded", failed_tables)]
    if failed_tables:
        out.append(StageResult("warehouse", day, "not run", 0))
        return out
    inputs = StoredInputs(spark, sources_root, staging, run_ts)
    tests = build_warehouse(inputs, warehouse, run_ts, initial=False, snapshot_day=day)
    failing = tests.where(F.col("violations") > 0).count()
    out.append(StageResult("warehouse", day, "failed" if failing else "succeeded", failing))
    return out
