"""The order fact and its reports on a few orders with known rows."""

import datetime as dt
from decimal import Decimal

from spokewise.operators.quality import count_orphans
from spokewise.plans.dimensions import dim_date
from spokewise.plans.facts import fact_order

DAY = dt.datetime(2025, 1, 5)
HEADER = (
    "salesorderid long, revisionnumber short, status short, onlineorderflag string, purchaseordernumber string, "
    "accountnumber string, customerid long, salespersonid long, territoryid long, billtoaddressid long, "
    "shiptoaddressid long, shipmethodid long, creditcardid long, creditcardapprovalcode string, currencyrateid long, "
    "subtotal decimal(19,4), taxamt decimal(19,4), freight decimal(19,4), totaldue decimal(19,4), comment string, "
    "orderdate timestamp_ntz, duedate timestamp_ntz, shipdate timestamp_ntz"
)
DETAIL = (
    "salesorderid long, salesorderdetailid long, carriertrackingnumber string, orderqty short, productid long, "
    "specialofferid long, unitprice decimal(19,4), unitpricediscount decimal(19,4), modifieddate timestamp_ntz"
)


def _fact_table(spark, corrected):
    complete = dict(customerid=1, salespersonid=1, territoryid=1, shipmethodid=1, currencyrateid=1,
                    totaldue=Decimal(10), orderdate=DAY, duedate=DAY, shipdate=DAY)
    header = spark.createDataFrame([
        complete | {"salesorderid": 1},
        complete | {"salesorderid": 2, "orderdate": DAY + dt.timedelta(hours=10)},
        complete | {"salesorderid": 3, "salespersonid": None},
        complete | {"salesorderid": 4, "shipdate": None, "currencyrateid": None},
        complete | {"salesorderid": 5, "customerid": 99},
    ], HEADER)
    detail = spark.createDataFrame([
        dict(salesorderid=i, salesorderdetailid=1, orderqty=2, productid=7, specialofferid=1, modifieddate=DAY)
        for i in range(1, 6)
    ], DETAIL)

    def keys(natural, surrogate):
        return spark.createDataFrame([(1, "k")], f"{natural} long, {surrogate} string")

    products = spark.createDataFrame(
        [(7, "p", DAY), (7, "p", None)], "nk_product long, product_id string, valid_to timestamp_ntz")
    return fact_order(
        header, detail, dim_date(spark, dt.date(2025, 1, 1), dt.date(2025, 1, 31)), keys("nk_customer", "customer_id"),
        keys("nk_sales_person", "sales_person_id"), keys("nk_territory", "sales_teritory_id"),
        keys("nk_ship_method", "ship_method_id"), keys("nk_currency_rate", "currency_rate_id"),
        keys("nk_special_offer", "special_offer_id"), products, corrected=corrected)


def _fact(spark, corrected):
    rows = _fact_table(spark, corrected).select("nk_sales_order", "order_date", "ship_date", "sales_person_id", "currency_rate_id").collect()
    return sorted(map(tuple, rows), key=lambda r: r[0])


def test_order_lines_need_midnight_dates_and_every_key_and_repeat_per_version(spark):
    assert _fact(spark, corrected=False) == [(1, 20250105, 20250105, "k", "k")] * 2


def test_corrected_lines_keep_missing_optional_keys_and_count_once(spark):
    assert _fact(spark, corrected=True) == [
        (1, 20250105, 20250105, "k", "k"),
        (2, 20250105, 20250105, "k", "k"),
        (3, 20250105, 20250105, None, "k"),
        (4, 20250105, None, "k", None),
    ]


def test_orphans_are_counted_per_row_and_incomplete_references_are_exempt(spark):
    tables = {
        "child": spark.createDataFrame([(1, 1), (1, 2), (1, 2), (None, 2), (5, None)], "a int, b int"),
        "parent": spark.createDataFrame([(1, 1), (1, 1), (2, 2)], "x long, y long"),
    }
    report = count_orphans(tables, [
        ("child", ["a", "b"], "parent", ["x", "y"]), ("child", ["a"], "parent", ["x"]), ("child", ["b"], "parent", ["y"]),
    ])
    assert {r["child_columns"]: r["orphans"] for r in report.collect()} == {"a,b": 2, "a": 1, "b": 0}


def test_orders_look_up_their_customers_before_their_lines_join(spark):
    plan = _fact_table(spark, corrected=True)._jdf.queryExecution().analyzed().toString()
    # Plans are printed from the result down to what is read.
    assert plan.index("Join Inner, (salesorderid#") < plan.index("Join Inner, (customerid#")
