"""The nightly refresh of the order fact against whole builds."""

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spokewise import jobs
from spokewise.functions.time import ntz
from spokewise.plans.refresh import InputsAsOf
from spokewise.plans.warehouse import Warehouse

LOAD_TIMES = ("created_at", "updated_at")


def whole_fact(spark, root, day):
    return Warehouse(InputsAsOf(spark, root, day)).fact_order.drop(*LOAD_TIMES)


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def changed_root(spark, data_root, tmp_path_factory):
    """The smallest tables with changes made up for 30 and 31 December 2025 to three orders that the fact holds."""
    source, root = f"{data_root}/sf0.001", str(tmp_path_factory.mktemp("changed"))
    for path in Path(source).iterdir():
        (shutil.copytree if path.is_dir() else shutil.copy)(path, f"{root}/{path.name}")
    fact = Warehouse(InputsAsOf(spark, source, dt.date(2025, 12, 29))).fact_order
    orders = [r[0] for r in fact.select("nk_sales_order").distinct().orderBy("nk_sales_order").limit(3).collect()]
    lost, repriced, cheaper = orders

    def add(table, rows):
        whole = spark.read.parquet(f"{source}/{table}.parquet")
        shutil.rmtree(f"{root}/{table}.parquet") if Path(f"{root}/{table}.parquet").is_dir() else Path(f"{root}/{table}.parquet").unlink()
        whole.unionByName(rows(whole)).write.parquet(f"{root}/{table}.parquet")

    def modified(df, day):
        return df.withColumn("modifieddate", ntz(dt.datetime(2025, 12, day, 9)))

    # An order loses its salesperson and with it all its rows; a line changes its price; a product changes its cost.
    header = jobs.extract_full_table(spark, source)
    add("salesorderheader", lambda _: modified(header.where(F.col("salesorderid") == lost).withColumn("salespersonid", F.lit(None).cast("long")), 31))
    lines = jobs.extract_full_table(spark, source, table="salesorderdetail")
    add("salesorderdetail", lambda _: modified(lines.where(F.col("salesorderid") == cheaper).withColumn("unitprice", F.lit(1).cast("decimal(19,4)")), 30))
    product = lines.where(F.col("salesorderid") == repriced).agg(F.min("productid")).first()[0]
    products = jobs.extract_full_table(spark, source, table="product")
    add("product", lambda _: modified(products.where(F.col("productid") == product).withColumn("standardcost", F.col("standardcost") + 1), 31))
    return root, lost, repriced, cheaper


def test_each_night_equals_a_whole_build_and_keeps_the_other_rows(spark, changed_root, scratch_dir):
    root, lost, repriced, cheaper = changed_root
    first = jobs.fact_order_incremental(spark, root, "2025-12-30", dt.datetime(2025, 12, 31), scratch_dir)
    assert same(first.drop("rebuilt", *LOAD_TIMES), whole_fact(spark, root, dt.date(2025, 12, 30)))
    assert {r[0] for r in first.where("rebuilt").select("nk_sales_order").distinct().collect()} >= {cheaper}
    assert not first.where(F.col("nk_sales_order") == lost).isEmpty()
    for _ in range(2):  # repeating a night changes nothing
        second = jobs.fact_order_incremental(spark, root, dt.date(2025, 12, 31), dt.datetime(2026, 1, 1), scratch_dir)
        assert same(second.drop("rebuilt", *LOAD_TIMES), whole_fact(spark, root, dt.date(2025, 12, 31)))
    rebuilt = {r[0] for r in second.where("rebuilt").select("nk_sales_order").distinct().collect()}
    assert repriced in rebuilt and cheaper not in rebuilt and second.where(F.col("nk_sales_order") == lost).isEmpty()
    # Load times: the first build, the first night, the second night, each in local wall time.
    times = {r[0]: r[1] for r in second.select("nk_sales_order", "created_at").distinct().collect()}
    assert times[cheaper] == dt.datetime(2025, 12, 31, 7) and times[repriced] == dt.datetime(2026, 1, 1, 7)
    assert set(times.values()) == {dt.datetime(2025, 12, 30, 7), dt.datetime(2025, 12, 31, 7), dt.datetime(2026, 1, 1, 7)}
