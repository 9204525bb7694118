"""Compaction of staging, nightly history, and the order fact's losses."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from spokewise import jobs
from spokewise.plans.compaction import staging_log
from spokewise.plans.facts import fact_order_losses
from spokewise.sources.batches import BatchLog
from spokewise.sources.tables import read_current
from spokewise.specs import STAGING_TABLES, TYPED_TABLES

DAY = dt.datetime(2025, 1, 5)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_the_latest_batch_of_a_key_wins_with_its_nulls(spark, scratch_dir):
    log = BatchLog(spark, scratch_dir, {"t": ["id"]})
    schema = "id int, name string, batch date"
    log.append("t", spark.createDataFrame([(1, "a", dt.date(2025, 1, 1)), (1, None, dt.date(2025, 1, 3)), (2, "b", dt.date(2025, 1, 1))], schema))
    log.append("t", spark.createDataFrame([(2, "c", dt.date(2025, 1, 2)), (3, "d", dt.date(2025, 1, 2))], schema))
    before = rows(log.read("t"))
    assert before == [(1, None), (2, "c"), (3, "d")]
    assert log.compact("t") == (5, 3) and rows(log.read("t")) == before
    assert log.compact("t") == (3, 3) and log.loads("t") == [] and len(log.versions("t")) == 1
    # Another object deletes nothing that it has not written.
    other = BatchLog(spark, scratch_dir, {"t": ["id"]})
    assert other.compact("t") == (3, 3) and len(other.versions("t")) == 2


def test_compacted_staging_equals_the_current_state(spark, data_root, scratch_dir):
    root = f"{data_root}/sf0.001"
    report = {r.table_name: r for r in jobs.compact_staging(spark, root, scratch_dir).collect()}
    assert list(report) == STAGING_TABLES and report["product"].removed_rows > 0
    log = staging_log(spark, scratch_dir)
    for table in TYPED_TABLES:
        current, stored = read_current(spark, root, table), log.read(table)
        assert current.exceptAll(stored).isEmpty() and report[table].current_rows == current.count()
    assert jobs.compact_staging(spark, root, scratch_dir).where("removed_rows != 0").isEmpty()


def test_nightly_history_equals_the_replay(spark, data_root, scratch_dir):
    root = f"{data_root}/sf0.001"
    first = jobs.daily_product_snapshot_history(spark, root, "2025-06-01", "2025-08-31", scratch_dir)
    assert first.where("NOT matches").isEmpty() and not first.where("nightly").isEmpty()
    before = rows(first)
    assert rows(jobs.daily_product_snapshot_history(spark, root, "2025-06-01", "2025-08-31", scratch_dir)) == before


def test_losses_name_every_lookup_that_fails(spark):
    complete = dict(customerid=1, orderdate=DAY, duedate=DAY, shipdate=DAY)
    header = spark.createDataFrame([
        complete | {"salesorderid": 1},
        complete | {"salesorderid": 2, "shipdate": None, "customerid": None},
        complete | {"salesorderid": 3, "orderdate": DAY + dt.timedelta(hours=1)},
    ], "salesorderid long, customerid long, orderdate timestamp_ntz, duedate timestamp_ntz, shipdate timestamp_ntz")
    detail = spark.createDataFrame(
        [(i, product, offer, 2, Decimal("1.5"), Decimal("0.1")) for i, product, offer in [(1, 7, 1), (1, 7, 1), (1, 8, 1), (1, 7, 9), (2, 7, 1), (3, 7, 1), (4, 99, 9)]],
        "salesorderid long, productid long, specialofferid long, orderqty short, unitprice decimal(19,4), unitpricediscount decimal(19,4)")
    products = spark.createDataFrame([(7,), (7,), (7,)], "nk_product long")
    customers, offers = spark.createDataFrame([(1,)], "nk_customer long"), spark.createDataFrame([(1,)], "nk_special_offer long")
    report = fact_order_losses(header, detail, products, {"customer": ("customerid", customers, "nk_customer")}, offers)
    line = Decimal("2.7")
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == {
        "order": (1, 1, line, 0), "order_date": (1, 1, line, 0), "due_date": (0, 0, 0, 0), "ship_date": (1, 0, line, 0),
        "customer": (1, 0, line, 0), "special_offer": (1, 1, line, 0), "product": (1, 1, line, 0), "none": (2, 2, 2 * line, 6)}


def test_rows_without_failure_are_the_fact(spark, sf001):
    report = {r.failed_lookup: r for r in jobs.fact_order_reconciliation(spark, sf001).collect()}
    assert report["none"].fact_rows == jobs.fact_order(spark, sf001).count() > 0
    lines = read_current(spark, sf001, "salesorderdetail")
    assert report["order"].lines == lines.join(read_current(spark, sf001, "salesorderheader"), "salesorderid", "left_anti").agg(F.count("*")).first()[0]
