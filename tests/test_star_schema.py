"""Dimensions, small facts and their reports on a few staged rows with known results."""

import datetime as dt
import re
from decimal import Decimal
from hashlib import md5

from spokewise.operators import quality
from spokewise.plans import dimensions, facts
from spokewise.specs import DATE_ORDER_RULES, TABLES

DAY, NOON = dt.datetime(2025, 1, 5), dt.datetime(2025, 1, 5, 12)
# The default run time as wall time of the warehouse.
BUILT = dt.datetime(2026, 1, 2, 7)


def key(*parts):
    return md5("-".join(map(str, parts)).encode()).hexdigest()


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def calendar(spark):
    return dimensions.dim_date(spark, dt.date(2025, 1, 1), dt.date(2025, 1, 31))


def keys(spark, natural, surrogate):
    return spark.createDataFrame([(1, "k1"), (2, "k2")], f"{natural} long, {surrogate} string")


def test_small_dimensions_rename_their_columns_and_hash_their_keys(spark):
    rate = spark.createDataFrame([(7, DAY, "USD", "EUR", Decimal("1.1"), NOON)], "currencyrateid long, currencyratedate timestamp_ntz, "
                                 "fromcurrencycode string, tocurrencycode string, averagerate decimal(19,4), modifieddate timestamp_ntz")
    assert rows(dimensions.dim_currency_rate(rate)) == [(key(7), 7, DAY, "USD", "EUR", NOON, BUILT, BUILT)]
    ship = spark.createDataFrame([(3, "SEA", Decimal("1.5"), None, NOON)],
                                 "shipmethodid long, name string, shipbase decimal(19,4), shiprate decimal(19,4), modifieddate timestamp_ntz")
    assert rows(dimensions.dim_ship_method(ship)) == [(key(3), 3, "SEA", Decimal("1.5"), None, NOON, BUILT, BUILT)]
    offer = spark.createDataFrame([(4, "Sale", Decimal("0.2"), "Season", "Reseller", DAY, NOON, 1, None, NOON)],
                                  "specialofferid long, description string, discountpct decimal(10,4), type string, category string, "
                                  "startdate timestamp_ntz, enddate timestamp_ntz, minqty int, maxqty int, modifieddate timestamp_ntz")
    assert rows(dimensions.dim_special_offer(offer)) == [(key(4), 4, "Sale", Decimal("0.2"), "Season", "Reseller", DAY, NOON, 1, None, NOON, BUILT, BUILT)]
    reason = spark.createDataFrame([(5, "Price", "Other", NOON)], "salesreasonid long, name string, reasontype string, modifieddate timestamp_ntz")
    assert rows(dimensions.dim_sales_reason(reason)) == [(key(5), 5, "Other", NOON, BUILT, BUILT)]


def test_sales_people_without_employee_row_have_no_name(spark):
    people = spark.createDataFrame([(1, 1, 100), (2, 9, None), (3, None, 5)], "businessentityid long, territoryid long, salesquota int")
    people = people.selectExpr("*", "0 as bonus", "0 as commissionpct", "0 as salesytd", "0 as saleslastyear")
    staff = [c for c in TABLES["employee"].columns if c not in ("businessentityid", "modifieddate")]
    employee = spark.createDataFrame([(1,), (3,)], "businessentityid long").selectExpr("*", *(f"'e' as {c}" for c in staff))
    named = [c for c in TABLES["person"].columns if c not in ("businessentityid", "firstname", "modifieddate")]
    person = spark.createDataFrame([(1, "Ann", DAY), (2, "Bo", DAY)], "businessentityid long, firstname string, modifieddate timestamp_ntz")
    person = person.selectExpr("*", *(f"'p' as {c}" for c in named))
    found = dimensions.dim_sales_person(people, employee, person, keys(spark, "nk_territory", "sales_teritory_id"))
    assert rows(found, "nk_sales_person", "sales_person_id", "sales_teritory_id", "job_title", "first_name", "sales_quota", "modified_date") == [
        (1, key(1), "k1", "e", "Ann", 100, DAY), (2, key(2), None, None, None, None, None), (3, key(3), None, "e", None, 5, None)]


def test_order_reasons_need_their_order_reason_and_a_midnight_date(spark):
    bridge = spark.createDataFrame([(10, 1, NOON), (10, 2, NOON), (10, 9, NOON), (11, 1, NOON), (12, 1, NOON)],
                                   "salesorderid long, salesreasonid long, modifieddate timestamp_ntz")
    header = spark.createDataFrame([(10, DAY), (11, NOON)], "salesorderid long, orderdate timestamp_ntz")
    found = facts.fact_order_reason(bridge, header, keys(spark, "nk_sales_reason", "sales_reason_id"), calendar(spark))
    assert rows(found) == [(key(10), 10, k, 20250105, NOON, BUILT, BUILT) for k in ("k1", "k2")]


def test_quotas_are_all_kept_and_territory_spans_need_a_start(spark):
    people = keys(spark, "nk_sales_person", "sales_person_id")
    quota = spark.createDataFrame([("A-1", 1, 5, DAY, DAY), ("b-2", 9, 6, NOON, DAY)],
                                  "rowguid string, businessentityid long, salesquota int, quotadate timestamp_ntz, modifieddate timestamp_ntz")
    found = facts.fact_sales_quota_history(quota, people, calendar(spark))
    assert rows(found) == sorted([(key("a-1"), "a-1", "k1", 20250105, 5, DAY, BUILT, BUILT), (key("b-2"), "b-2", None, None, 6, DAY, BUILT, BUILT)], key=repr)
    spans = spark.createDataFrame([("A", 1, 2, DAY, None, DAY), ("B", 2, 1, DAY, DAY, DAY), ("C", 1, 1, NOON, None, DAY), ("D", 1, 9, DAY, None, DAY)],
                                  "rowguid string, businessentityid long, territoryid long, startdate timestamp_ntz, enddate timestamp_ntz, modifieddate timestamp_ntz")
    found = facts.fact_sales_territory_history(spans, people, keys(spark, "nk_territory", "sales_teritory_id"), calendar(spark))
    assert rows(found, "nk_sales_territory_history", "sales_person_id", "sales_teritory_id", "start_date", "end_date") == [
        ("a", "k1", "k2", 20250105, None), ("b", "k2", "k1", 20250105, 20250105)]


def test_missing_values_and_reversed_dates_are_counted(spark):
    required = TABLES["salesreason"].required
    table = spark.createDataFrame([("x",) * len(required), (None,) * len(required)], ", ".join(f"`{c}` string" for c in required))
    found = quality.check_not_null({"salesreason": table}, ["salesreason"]).collect()
    assert {r.column_name: r.violations for r in found} == dict.fromkeys(required, 1)

    # Every pair of dates: in order, equal, one missing, and reversed.
    spans = [(DAY, NOON), (DAY, DAY), (None, DAY), (DAY, None), (NOON, DAY)]
    tables = {}
    for name in {r[0] for r in DATE_ORDER_RULES}:
        first = {r[1] for r in DATE_ORDER_RULES if r[0] == name}
        columns = sorted(first | {r[2] for r in DATE_ORDER_RULES if r[0] == name})
        tables[name] = spark.createDataFrame([tuple(a if c in first else b for c in columns) for a, b in spans], ", ".join(f"{c} timestamp_ntz" for c in columns))
    found = quality.check_date_order(tables).collect()
    assert len(found) == len(DATE_ORDER_RULES) and {r.violations for r in found} == {1}
