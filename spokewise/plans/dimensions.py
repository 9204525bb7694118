"""Dimension models of the star schema.

Each dimension is a function of staged tables.  Keys are hashed natural keys
(`surrogate_key`), natural keys are kept as nk_* columns, and every model but
the calendar and the product history ends with the staged modified date and
the build's audit columns (the run time as warehouse wall time).

Lookups between dimensions are left joins on one equality.  The small fixed
dimensions are left for adaptive execution to broadcast once their measured
size is known; customer and person grow with the data and are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.keys import surrogate_key
from spokewise.functions.time import DEFAULT_RUN_TS, local_wall_time
from spokewise.operators.history import replay_history

# Calendar span generated when no other is given.
CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2035, 12, 31)


def audit(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    now = local_wall_time(run_ts)
    return df.withColumns({"created_at": now, "updated_at": now})


def keys_of(staged: DataFrame, column: str, natural: str, surrogate: str) -> DataFrame:
    """The natural and surrogate keys of the dimension built from `staged`, without its attributes."""
    return staged.select(F.col(column).alias(natural), surrogate_key(column).alias(surrogate))


def date_key(c: str | Column) -> Column:
    """yyyyMMdd integer key of a date or a midnight timestamp."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per calendar day: date_id (yyyyMMdd), date_actual, year_actual, month_actual.

    Generated from a range, so its size is fixed by the span, not by the data.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(
        date_key(d).alias("date_id"),
        d.alias("date_actual"),
        F.year(d).alias("year_actual"),
        F.month(d).alias("month_actual"),
        F.quarter(d).alias("quarter_actual"),
        F.dayofmonth(d).alias("day_of_month"),
    )


def dim_currency(currency: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Currencies keyed by the staged code itself."""
    return audit(
        currency.select(
            F.col("currencycode").alias("currency_code"), "name", F.col("modifieddate").alias("modified_date")
        ),
        run_ts,
    )


def dim_currency_rate(currencyrate: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Rate dates and currency pairs; the rates are not kept."""
    return audit(
        currencyrate.select(
            surrogate_key("currencyrateid").alias("currency_rate_id"),
            F.col("currencyrateid").alias("nk_currency_rate"),
            F.col("currencyratedate").alias("currency_rate_date"),
            F.col("fromcurrencycode").alias("from_currency_code"),
            F.col("tocurrencycode").alias("to_currency_code"),
            F.col("modifieddate").alias("modified_date"),
        ),
        run_ts,
    )


def dim_sales_territory(salesterritory: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return audit(
        salesterritory.select(
            surrogate_key("territoryid").alias("sales_teritory_id"),
            F.col("territoryid").alias("nk_territory"),
            "name",
            F.col("countryregioncode").alias("country_region_code"),
            F.col("`group`").alias("group"),
            F.col("modifieddate").alias("modified_date"),
        ),
        run_ts,
    )


def dim_ship_method(shipmethod: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return audit(
        shipmethod.select(
            surrogate_key("shipmethodid").alias("ship_method_id"),
            F.col("shipmethodid").alias("nk_ship_method"),
            "name",
            F.col("shipbase").alias("ship_base"),
            F.col("shiprate").alias("ship_rate"),
            F.col("modifieddate").alias("modified_date"),
        ),
        run_ts,
    )


def dim_special_offer(specialoffer: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return audit(
        specialoffer.select(
            surrogate_key("specialofferid").alias("special_offer_id"),
            F.col("specialofferid").alias("nk_special_offer"),
            "description",
            F.col("discountpct").alias("discount_pct"),
            "type",
            "category",
            F.col("startdate").alias("start_date"),
            F.col("enddate").alias("end_date"),
            F.col("minqty").alias("min_qty"),
            F.col("maxqty").alias("max_qty"),
            F.col("modifieddate").alias("modified_date"),
        ),
        run_ts,
    )


def dim_sales_reason(salesreason: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Reason keys and types; the reason's name is not kept."""
    return audit(
        salesreason.select(
            surrogate_key("salesreasonid").alias("sales_reason_id"),
            F.col("salesreasonid").alias("nk_sales_reason"),
            F.col("reasontype").alias("reason_type"),
            F.col("modifieddate").alias("modified_date"),
        ),
        run_ts,
    )


def dim_sales_person(
    salesperson: DataFrame,
    employee: DataFrame,
    person: DataFrame,
    sales_territory_dim: DataFrame,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Salespeople with HR fields, name fields and quota fields.

    The person is reached through the employee row, so a salesperson without
    an employee row has no name; modified_date is the person's.
    """
    sp = salesperson.alias("sp")
    e = employee.alias("e")
    p = person.alias("p")
    t = sales_territory_dim.select("sales_teritory_id", "nk_territory").alias("t")
    joined = (
        sp.join(e, F.col("sp.businessentityid") == F.col("e.businessentityid"), "left")
        .join(p, F.col("e.businessentityid") == F.col("p.businessentityid"), "left")
        .join(t, F.col("sp.territoryid") == F.col("t.nk_territory"), "left")
    )
    return audit(
        joined.select(
            surrogate_key(F.col("sp.businessentityid")).alias("sales_person_id"),
            F.col("sp.businessentityid").alias("nk_sales_person"),
            F.col("t.sales_teritory_id"),
            F.col("e.nationalidnumber").alias("national_id_number"),
            F.col("e.loginid").alias("login_id"),
            F.col("p.persontype").alias("person_type"),
            F.col("p.namestyle").alias("name_style"),
            F.col("p.title").alias("title"),
            F.col("p.firstname").alias("first_name"),
            F.col("p.middlename").alias("middle_name"),
            F.col("p.lastname").alias("last_name"),
            F.col("p.suffix").alias("suffix"),
            F.col("e.jobtitle").alias("job_title"),
            F.col("e.birthdate").alias("birth_date"),
            F.col("p.demographics").alias("demographics"),
            F.col("e.maritalstatus").alias("marital_status"),
            F.col("e.gender").alias("gender"),
            F.col("e.salariedflag").alias("salaried_flag"),
            F.col("e.vacationhours").alias("vacation_hours"),
            F.col("e.sickleavehours").alias("sick_leave_hours"),
            F.col("e.currentflag").alias("current_flag"),
            F.col("e.organizationnode").alias("organization_node"),
            F.col("sp.salesquota").alias("sales_quota"),
            F.col("sp.bonus").alias("bonus"),
            F.col("sp.commissionpct").alias("commission_pct"),
            F.col("sp.salesytd").alias("sales_ytd"),
            F.col("sp.saleslastyear").alias("sales_last_year"),
            F.col("p.modifieddate").alias("modified_date"),
        ),
        run_ts,
    )


def dim_store(store: DataFrame, sales_person_dim: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    s = store.alias("s")
    sp = sales_person_dim.select("sales_person_id", "nk_sales_person").alias("sp")
    joined = s.join(sp, F.col("s.salespersonid") == F.col("sp.nk_sales_person"), "left")
    return audit(
        joined.select(
            surrogate_key(F.col("s.businessentityid")).alias("store_id"),
            F.col("s.businessentityid").alias("nk_store"),
            F.col("s.name").alias("name"),
            F.col("sp.sales_person_id"),
            F.col("s.demographics").alias("demographics"),
            F.col("s.modifieddate").alias("modified_date"),
        ),
        run_ts,
    )


def dim_customer(
    customer: DataFrame,
    person: DataFrame,
    sales_territory_dim: DataFrame,
    store_dim: DataFrame,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Customers with optional store, territory and contact person; modified_date is the customer's."""
    c = customer.alias("c")
    p = person.alias("p")
    t = sales_territory_dim.select("sales_teritory_id", "nk_territory").alias("t")
    st = store_dim.select("store_id", "nk_store").alias("st")
    joined = (
        c.join(st, F.col("c.storeid") == F.col("st.nk_store"), "left")
        .join(t, F.col("c.territoryid") == F.col("t.nk_territory"), "left")
        .join(p, F.col("c.personid") == F.col("p.businessentityid"), "left")
    )
    return audit(
        joined.select(
            surrogate_key(F.col("c.customerid")).alias("customer_id"),
            F.col("c.customerid").alias("nk_customer"),
            F.col("st.store_id"),
            F.col("t.sales_teritory_id"),
            F.col("p.persontype").alias("person_type"),
            F.col("p.namestyle").alias("name_style"),
            F.col("p.title").alias("title"),
            F.col("p.firstname").alias("first_name"),
            F.col("p.middlename").alias("middle_name"),
            F.col("p.lastname").alias("last_name"),
            F.col("p.suffix").alias("suffix"),
            F.col("p.emailpromotion").alias("email_promotion"),
            F.col("p.additionalcontactinfo").alias("additional_contact_info"),
            F.col("p.demographics").alias("demographics"),
            F.col("c.modifieddate").alias("modified_date"),
        ),
        run_ts,
    )


# Product columns as the dimension names them.
PRODUCT_COLUMNS = [
    ("name", "name"), ("productnumber", "product_number"), ("makeflag", "make_flag"),
    ("finishedgoodsflag", "finished_goods_flag"), ("color", "color"),
    ("safetystocklevel", "safety_stock_level"), ("reorderpoint", "reorder_point"),
    ("standardcost", "standard_cost"), ("listprice", "list_price"), ("size", "size"),
    ("sizeunitmeasurecode", "size_unit_measure_code"), ("weightunitmeasurecode", "weight_unit_measure_code"),
    ("weight", "weight"), ("daystomanufacture", "days_to_manufacture"), ("productline", "product_line"),
    ("class", "class"), ("style", "style"), ("productsubcategoryid", "product_subcategory_id"),
    ("productmodelid", "product_model_id"), ("sellstartdate", "sell_start_date"),
    ("sellenddate", "sell_end_date"), ("discontinueddate", "discontinued_date"),
    ("modifieddate", "modified_date"),
]


def product_dimension_columns(history: DataFrame) -> DataFrame:
    """Rename a product history (source column names) to the dimension's columns."""
    return history.select(
        surrogate_key("productid").alias("product_id"),
        F.col("productid").alias("nk_product"),
        *[F.col(src).alias(dst) for src, dst in PRODUCT_COLUMNS],
        "valid_from",
        "valid_to",
    )


def product_history(product_changes: DataFrame) -> DataFrame:
    """Type-2 product history, in source column names, versioned on standard cost alone."""
    return replay_history(product_changes, ["productid"], ["standardcost"])


def dim_product(product_changes: DataFrame) -> DataFrame:
    """Type-2 product dimension replayed from the product change log, one snapshot per day."""
    return product_dimension_columns(product_history(product_changes))
