"""Nightly refresh of the order fact: only the orders that a day changed are built anew.

An order changes when one of its header or line rows was modified that day, or
when a product on one of its lines gains a version from that day's snapshot,
since every version of a product repeats the line.  The changed orders go
through the same joins as a whole build, behind a semi join that cuts header and
lines down before anything else is done with them, and replace their stored rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.time import DEFAULT_RUN_TS, day_bounds, ntz
from spokewise.operators.merge import latest_per_key
from spokewise.plans.dimensions import product_history
from spokewise.plans.inputs import StagedInputs
from spokewise.plans.warehouse import Warehouse
from spokewise.sources.store import TableStore, write_once
from spokewise.specs import TABLES

FACT = "fact_order"
FACT_GROUPS = {FACT: ("nk_sales_order",)}
ORDER_TABLES = ("salesorderheader", "salesorderdetail")


class InputsAsOf(StagedInputs):
    """Staged inputs with orders, lines and products as of the end of a day, optionally only those of some orders."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date, run_ts: dt.datetime = DEFAULT_RUN_TS, orders: DataFrame | None = None):
        super().__init__(spark, root, run_ts)
        self.end = ntz(day_bounds(as_of)[1])
        self.orders = orders

    def source(self, name: str) -> DataFrame:
        df = super().source(name)
        if name in (*ORDER_TABLES, "product"):
            df = df.where(F.col("modifieddate") < self.end)
        if self.orders is not None and name in ORDER_TABLES:
            df = df.join(self.orders, "salesorderid", "left_semi")
        return df


def changed_orders(inputs: InputsAsOf, day: dt.date) -> DataFrame:
    """(salesorderid) of every order whose fact rows `day` may have changed; `inputs` are as of the end of that day."""
    start = ntz(day_bounds(day)[0])
    touched = [inputs.source(t).where(F.col("modifieddate") >= start).select("salesorderid") for t in ORDER_TABLES]
    # A version opened by the day's snapshot is valid from the next midnight.
    products = product_history(inputs.source("product")).where(F.col("valid_from") == inputs.end).select("productid")
    # Lines that ever held such a product; their current row decides.
    lines, key = inputs.source("salesorderdetail"), list(TABLES["salesorderdetail"].key)
    held = lines.join(products, "productid", "left_semi").select(*key).distinct()
    current = latest_per_key(lines.select(*key, "productid", "modifieddate").join(held, key, "left_semi"), key)
    repriced = current.join(products, "productid", "left_semi").select("salesorderid")
    return touched[0].union(touched[1]).union(repriced).distinct()


def refresh_fact_order(spark: SparkSession, root: str, store: TableStore, day: dt.date, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Bring the stored fact from the end of the day before to the end of `day`; return it with `rebuilt`, true for changed orders.

    A store without the fact gets it as of the day before first.  Rows of
    unchanged orders stay as stored, their load times included.
    """
    if not store.exists(FACT):
        before = day - dt.timedelta(days=1)
        earlier = run_ts - dt.timedelta(days=1)
        store.write(FACT, Warehouse(InputsAsOf(spark, root, before, earlier), earlier).fact_order)
    orders = write_once(changed_orders(InputsAsOf(spark, root, day, run_ts), day), "changed-orders")
    rows = Warehouse(InputsAsOf(spark, root, day, run_ts, orders), run_ts).fact_order
    load = store.replace_groups(FACT, orders.withColumnRenamed("salesorderid", "nk_sales_order"), rows)
    return store.read_with_load(FACT).withColumn("rebuilt", F.col("load") == load).drop("load")
