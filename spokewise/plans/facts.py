"""Fact models.

`fact_order` has one row per current order line and eleven inner lookups.
Its reference form keeps three quirks that change results: timestamps match
the calendar only at midnight, a NULL optional key drops the line, and every
product version matches, repeating the line once per version.  The corrected
form matches calendar days, keeps lines with missing optional lookups and
uses only the product's open version.

Dates are looked up by a yyyyMMdd key computed on the fact side, so every
calendar lookup is an equi-join against a calendar whose size is fixed by
its span; that calendar is broadcast.  Header and lines join on salesorderid
with a shuffle on that key; the large dimensions (customer) shuffle, the
small fixed ones are broadcast by adaptive execution once measured.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.keys import surrogate_key
from spokewise.functions.time import DEFAULT_RUN_TS, day_start
from spokewise.plans.dimensions import CALENDAR_END, CALENDAR_START, audit, date_key

FACT_ORDER_COLUMNS = [
    "sales_order_id", "nk_sales_order", "nk_sales_order_detail", "revision_number", "order_date", "due_date",
    "ship_date", "status", "onlineorderflag", "purchaseordernumber", "accountnumber", "customer_id",
    "sales_person_id", "sales_teritory_id", "bill_to_address_id", "ship_to_address_id", "ship_method_id",
    "credit_card_id", "credit_card_approval_code", "currency_rate_id", "sub_total", "tax_amount", "freight",
    "total_due", "comment", "carrier_tracking_number", "order_qty", "product_id", "special_offer_id",
    "unit_price", "unit_price_discount", "modified_date", "created_at", "updated_at",
]


# What the fact takes from orders and their lines.
ORDER_COLUMNS = [
    "salesorderid", "revisionnumber", "status", "onlineorderflag", "purchaseordernumber", "accountnumber",
    "customerid", "salespersonid", "territoryid", "billtoaddressid", "shiptoaddressid", "shipmethodid",
    "creditcardid", "creditcardapprovalcode", "currencyrateid", "subtotal", "taxamt", "freight", "totaldue",
    "comment", "orderdate", "duedate", "shipdate",
]
LINE_COLUMNS = [
    "salesorderid", "salesorderdetailid", "carriertrackingnumber", "orderqty", "productid", "specialofferid",
    "unitprice", "unitpricediscount", "modifieddate",
]


def _calendar_key(c: Column) -> Column:
    """Date key of a day; a day outside the calendar is an error, since its rows would vanish from the facts."""
    outside = F.raise_error(F.concat(F.lit("outside the calendar: "), c.cast("string")))
    day = F.to_date(c)
    return F.when((day < F.lit(CALENDAR_START)) | (day > F.lit(CALENDAR_END)), outside.cast("int")).otherwise(date_key(c))


def midnight_date_key(ts: str | Column) -> Column:
    """Date key of a timestamp that falls exactly on midnight, else NULL (matches nothing)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.when(c == day_start(c), _calendar_key(c))


def day_date_key(ts: str | Column) -> Column:
    """Date key of a timestamp's calendar day."""
    return _calendar_key(F.col(ts) if isinstance(ts, str) else ts)


def _lookup(df: DataFrame, dim: DataFrame, nk: str, sk: str, fact_col: str, out: str, how: str) -> DataFrame:
    d = dim.select(F.col(nk).alias(f"_nk_{out}"), F.col(sk).alias(out))
    return df.join(d, df[fact_col] == d[f"_nk_{out}"], how).drop(f"_nk_{out}")


def _date_lookup(df: DataFrame, calendar: DataFrame, key_col: str, out: str, how: str) -> DataFrame:
    d = F.broadcast(calendar.select(F.col("date_id").alias(out)))
    return df.join(d, df[key_col] == d[out], how)


def fact_order(
    header: DataFrame,
    detail: DataFrame,
    calendar: DataFrame,
    customer_dim: DataFrame,
    sales_person_dim: DataFrame,
    sales_territory_dim: DataFrame,
    ship_method_dim: DataFrame,
    currency_rate_dim: DataFrame,
    special_offer_dim: DataFrame,
    product_dim: DataFrame,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    corrected: bool = False,
) -> DataFrame:
    """Order-line fact from current orders and current lines.

    corrected=False reproduces the reference build; corrected=True keeps
    lines whose ship date, salesperson, territory or currency rate is missing,
    matches dates by calendar day and joins only the open product version.
    """
    dkey = day_date_key if corrected else midnight_date_key
    optional = "left" if corrected else "inner"
    h = header.select(
        "salesorderid", "revisionnumber", "status", "onlineorderflag", "purchaseordernumber", "accountnumber",
        "customerid", "salespersonid", "territoryid", "billtoaddressid", "shiptoaddressid", "shipmethodid",
        "creditcardid", "creditcardapprovalcode", "currencyrateid", "subtotal", "taxamt", "freight", "totaldue",
        "comment",
        dkey("orderdate").alias("_order_key"),
        dkey("duedate").alias("_due_key"),
        dkey("shipdate").alias("_ship_key"),
    )
    lines = detail.select(
        "salesorderid", "salesorderdetailid", "carriertrackingnumber", "orderqty", "productid", "specialofferid",
        "unitprice", "unitpricediscount", F.col("modifieddate").alias("_line_modified"),
    )
    # The order's own lookups come before its lines: these would only repeat them on wider rows.
    f = _date_lookup(h, calendar, "_order_key", "order_date", "inner")
    f = _date_lookup(f, calendar, "_due_key", "due_date", "inner")
    f = _date_lookup(f, calendar, "_ship_key", "ship_date", optional)
    f = _lookup(f, customer_dim, "nk_customer", "customer_id", "customerid", "customer_id", "inner")
    f = _lookup(f, sales_person_dim, "nk_sales_person", "sales_person_id", "salespersonid", "sales_person_id",
                optional)
    f = _lookup(f, sales_territory_dim, "nk_territory", "sales_teritory_id", "territoryid", "sales_teritory_id",
                optional)
    f = _lookup(f, ship_method_dim, "nk_ship_method", "ship_method_id", "shipmethodid", "ship_method_id", "inner")
    f = _lookup(f, currency_rate_dim, "nk_currency_rate", "currency_rate_id", "currencyrateid", "currency_rate_id",
                optional)
    f = f.join(lines, "salesorderid", "inner")
    f = _lookup(f, special_offer_dim, "nk_special_offer", "special_offer_id", "specialofferid",
                "special_offer_id", "inner")
    products = product_dim.where(F.col("valid_to").isNull()) if corrected else product_dim
    f = _lookup(f, products, "nk_product", "product_id", "productid", "product_id", "inner")
    out = f.select(
        surrogate_key("salesorderid", "salesorderdetailid").alias("sales_order_id"),
        F.col("salesorderid").alias("nk_sales_order"),
        F.col("salesorderdetailid").alias("nk_sales_order_detail"),
        F.col("revisionnumber").alias("revision_number"),
        "order_date", "due_date", "ship_date", "status", "onlineorderflag", "purchaseordernumber",
        "accountnumber", "customer_id", "sales_person_id", "sales_teritory_id",
        F.col("billtoaddressid").alias("bill_to_address_id"),
        F.col("shiptoaddressid").alias("ship_to_address_id"),
        "ship_method_id",
        F.col("creditcardid").alias("credit_card_id"),
        F.col("creditcardapprovalcode").alias("credit_card_approval_code"),
        "currency_rate_id",
        F.col("subtotal").alias("sub_total"),
        F.col("taxamt").alias("tax_amount"),
        "freight",
        F.col("totaldue").alias("total_due"),
        "comment",
        F.col("carriertrackingnumber").alias("carrier_tracking_number"),
        F.col("orderqty").alias("order_qty"),
        "product_id", "special_offer_id",
        F.col("unitprice").alias("unit_price"),
        F.col("unitpricediscount").alias("unit_price_discount"),
        F.col("_line_modified").alias("modified_date"),
    )
    return audit(out, run_ts).select(*FACT_ORDER_COLUMNS)


def fact_order_reason(
    bridge: DataFrame,
    header: DataFrame,
    sales_reason_dim: DataFrame,
    calendar: DataFrame,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """One row per current order and sales reason, with the order date key.

    The key hashes only the order id, so an order with two reasons has two rows
    with the same key.
    """
    b = bridge.select("salesorderid", "salesreasonid", F.col("modifieddate").alias("modified_date"))
    h = header.select("salesorderid", midnight_date_key("orderdate").alias("_order_key"))
    f = b.join(h, "salesorderid", "inner")
    f = _lookup(f, sales_reason_dim, "nk_sales_reason", "sales_reason_id", "salesreasonid", "sales_reason_id",
                "inner")
    f = _date_lookup(f, calendar, "_order_key", "order_date", "inner")
    return audit(
        f.select(
            surrogate_key("salesorderid").alias("sales_order_reason_id"),
            F.col("salesorderid").alias("nk_sales_order"),
            "sales_reason_id",
            "order_date",
            "modified_date",
        ),
        run_ts,
    )


def fact_sales_quota_history(
    quota: DataFrame,
    sales_person_dim: DataFrame,
    calendar: DataFrame,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """One row per staged quota; both lookups are optional, so no row is ever dropped."""
    q = quota.select(
        F.lower("rowguid").alias("_guid"), "businessentityid", "salesquota", "modifieddate",
        midnight_date_key("quotadate").alias("_quota_key"),
    )
    f = _lookup(q, sales_person_dim, "nk_sales_person", "sales_person_id", "businessentityid", "sales_person_id",
                "left")
    f = _date_lookup(f, calendar, "_quota_key", "quota_date", "left")
    return audit(
        f.select(
            surrogate_key("_guid").alias("sales_quota_history_id"),
            F.col("_guid").alias("nk_sales_quota_history"),
            "sales_person_id",
            "quota_date",
            F.col("salesquota").alias("sales_quota"),
            F.col("modifieddate").alias("modified_date"),
        ),
        run_ts,
    )


def fact_sales_territory_history(
    history: DataFrame,
    sales_person_dim: DataFrame,
    sales_territory_dim: DataFrame,
    calendar: DataFrame,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """One row per salesperson-territory assignment; an open assignment has a NULL end_date."""
    h = history.select(
        F.lower("rowguid").alias("_guid"), "businessentityid", "territoryid", "modifieddate",
        midnight_date_key("startdate").alias("_start_key"),
        midnight_date_key("enddate").alias("_end_key"),
    )
    f = _lookup(h, sales_person_dim, "nk_sales_person", "sales_person_id", "businessentityid", "sales_person_id",
                "inner")
    f = _lookup(f, sales_territory_dim, "nk_territory", "sales_teritory_id", "territoryid", "sales_teritory_id",
                "inner")
    f = _date_lookup(f, calendar, "_start_key", "start_date", "inner")
    f = _date_lookup(f, calendar, "_end_key", "end_date", "left")
    return audit(
        f.select(
            surrogate_key("_guid").alias("sales_quota_history_id"),
            F.col("_guid").alias("nk_sales_territory_history"),
            "sales_person_id",
            "sales_teritory_id",
            "start_date",
            "end_date",
            F.col("modifieddate").alias("modified_date"),
        ),
        run_ts,
    )


def fact_order_losses(
    header: DataFrame,
    detail: DataFrame,
    product_dim: DataFrame,
    header_keys: dict[str, tuple[str, DataFrame, str]],
    special_offer_dim: DataFrame,
) -> DataFrame:
    """Which lookups of `fact_order` leave lines out: failed_lookup, lines, sole_lines, revenue, fact_rows.

    No join here drops a line.  Every failed lookup sets one bit; header and lines are
    grouped by their bits, and the few groups are then summed for each lookup.
    `header_keys` names, per lookup, the header's column, the dimension and its key.
    """
    names = ["order", "order_date", "due_date", "ship_date", *header_keys, "special_offer", "product"]
    bit = {name: 1 << i for i, name in enumerate(names)}

    def failing(df: DataFrame, name: str, column: str, keys: DataFrame, key: str) -> DataFrame:
        known = keys.select(F.col(key).alias("_known")).distinct()
        return df.join(known, F.col(column) == F.col("_known"), "left").withColumn(
            "_failed", F.col("_failed") + F.when(F.col("_known").isNull(), bit[name]).otherwise(0)).drop("_known")

    dates = (("order_date", "orderdate"), ("due_date", "duedate"), ("ship_date", "shipdate"))
    # The calendar has every day that a date key can stand for.
    orders = header.withColumn("_failed", sum((F.when(midnight_date_key(c).isNull(), bit[name]).otherwise(0) for name, c in dates), F.lit(0)))
    for name, (column, dim, key) in header_keys.items():
        orders = failing(orders, name, column, dim, key)
    orders = orders.select("salesorderid", F.col("_failed").alias("_order_failed"))
    lines = failing(detail.withColumn("_failed", F.lit(0)), "special_offer", "specialofferid", special_offer_dim, "nk_special_offer")
    versions = product_dim.groupBy(F.col("nk_product").alias("productid")).agg(F.count(F.lit(1)).alias("_versions"))
    lines = lines.join(orders, "salesorderid", "left").join(versions, "productid", "left")
    failed = F.col("_order_failed") + F.col("_failed") + F.when(F.col("_versions").isNull(), bit["product"]).otherwise(0)
    # Few enough digits that the product keeps all its decimals.
    revenue = (F.col("unitprice") * F.col("orderqty")).cast("decimal(24,4)") * (1 - F.col("unitpricediscount")).cast("decimal(12,4)")
    groups = lines.groupBy(F.coalesce(failed, F.lit(bit["order"])).alias("failed")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(revenue).alias("revenue"), F.sum("_versions").alias("versions"))
    rules = [F.struct(F.lit(i).alias("place"), F.lit(name).alias("failed_lookup"), F.lit(b).alias("bit")) for i, (name, b) in enumerate([*bit.items(), ("none", 0)])]
    found = (F.col("failed").bitwiseAND(F.col("bit")) != 0) | ((F.col("bit") == 0) & (F.col("failed") == 0))

    def total(value: Column, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0))

    # A group of zeros makes every lookup appear, also where there are no lines.
    nothing = header.sparkSession.createDataFrame([(-1, 0, None, 0)], groups.schema)
    return groups.unionByName(nothing).select("*", F.inline(F.array(*rules))).groupBy("place", "failed_lookup").agg(
        total(F.col("lines"), found & (F.col("failed") >= 0)).cast("bigint").alias("lines"),
        total(F.col("lines"), F.col("failed") == F.col("bit")).cast("bigint").alias("sole_lines"),
        total(F.col("revenue"), found & (F.col("failed") >= 0)).cast("decimal(38,8)").alias("revenue"),
        total(F.col("versions"), (F.col("bit") == 0) & (F.col("failed") == 0)).cast("bigint").alias("fact_rows")).drop("place")
