"""Staging table specifications.

Each staging table has a declared schema, a primary key, the columns that may
not be NULL and the rules its rows must satisfy.  The source database keeps
its tables in five schemas; `schema` names the folder a landed object of the
table lives in (<schema>/<table>/<yyyy-MM-dd>.csv).

Typed tables arrive as Parquet with these types.  Change-log tables may hold
several states of one key (the current state is the row with the greatest
modifieddate); the others hold one row per key.  Landed tables arrive as CSV
objects and are staged object by object.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

MONEY = "decimal(19,4)"
RATE = "decimal(19,8)"
TS = "timestamp_ntz"


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: str  # source schema, the folder of its landed objects
    ddl: str  # declared columns, "name type, ..."
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()  # columns that may be NULL
    change_log: bool = False  # several states per key, latest modifieddate wins
    landed: bool = False  # arrives as CSV objects in landed_objects

    @property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        parts = re.split(r",\s*(?![^()]*\))", self.ddl)
        return [p.strip().split(" ", 1)[0].strip("`") for p in parts]

    @property
    def types(self) -> dict[str, str]:
        parts = re.split(r",\s*(?![^()]*\))", self.ddl)
        return {p.strip().split(" ", 1)[0].strip("`"): p.strip().split(" ", 1)[1].strip() for p in parts}

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.optional]


@dataclass(frozen=True)
class RangeRule:
    table: str
    column: str
    low: float | None = None
    high: float | None = None
    strict_low: bool = False  # '>' instead of '>='


@dataclass(frozen=True)
class ForeignKey:
    child: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...] = field(default=())

    @property
    def parent_key(self) -> tuple[str, ...]:
        return self.parent_columns or self.columns


def _t(name, schema, ddl, key, optional=(), change_log=False, landed=False) -> TableSpec:
    return TableSpec(name, schema, ddl, tuple(key), tuple(optional), change_log, landed)


# Tables in load order: parents before children, the JSON-fed currency last.
TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in [
        _t(
            "person", "person",
            f"businessentityid bigint, persontype string, namestyle string, title string, firstname string, "
            f"middlename string, lastname string, suffix string, emailpromotion int, additionalcontactinfo string, "
            f"demographics string, rowguid string, modifieddate {TS}",
            ["businessentityid"],
            ["title", "middlename", "suffix", "additionalcontactinfo", "demographics"],
        ),
        _t(
            "employee", "humanresources",
            f"businessentityid bigint, nationalidnumber string, loginid string, jobtitle string, birthdate date, "
            f"maritalstatus string, gender string, hiredate date, salariedflag string, vacationhours smallint, "
            f"sickleavehours smallint, currentflag string, organizationnode string, rowguid string, modifieddate {TS}",
            ["businessentityid"],
            ["organizationnode"],
        ),
        _t(
            "product", "production",
            f"productid bigint, name string, productnumber string, makeflag string, finishedgoodsflag string, "
            f"color string, safetystocklevel smallint, reorderpoint smallint, standardcost {MONEY}, listprice {MONEY}, "
            f"size string, sizeunitmeasurecode string, weightunitmeasurecode string, weight decimal(8,2), "
            f"daystomanufacture int, productline string, class string, style string, productsubcategoryid bigint, "
            f"productmodelid bigint, sellstartdate {TS}, sellenddate {TS}, discontinueddate {TS}, rowguid string, "
            f"modifieddate {TS}",
            ["productid"],
            ["color", "size", "sizeunitmeasurecode", "weightunitmeasurecode", "weight", "productline", "class",
             "style", "productsubcategoryid", "productmodelid", "sellenddate", "discontinueddate"],
            change_log=True,
        ),
        _t(
            "shipmethod", "purchasing",
            f"shipmethodid bigint, name string, shipbase {MONEY}, shiprate {MONEY}, rowguid string, modifieddate {TS}",
            ["shipmethodid"], landed=True,
        ),
        _t(
            "currencyrate", "sales",
            f"currencyrateid bigint, currencyratedate {TS}, fromcurrencycode string, tocurrencycode string, "
            f"averagerate {RATE}, endofdayrate {RATE}, modifieddate {TS}",
            ["currencyrateid"], landed=True,
        ),
        _t(
            "salesreason", "sales",
            f"salesreasonid bigint, name string, reasontype string, modifieddate {TS}",
            ["salesreasonid"], landed=True,
        ),
        _t(
            "salesterritory", "sales",
            f"territoryid bigint, name string, countryregioncode string, `group` string, salesytd {MONEY}, "
            f"saleslastyear {MONEY}, costytd {MONEY}, costlastyear {MONEY}, rowguid string, modifieddate {TS}",
            ["territoryid"],
        ),
        _t(
            "specialoffer", "sales",
            f"specialofferid bigint, description string, discountpct {MONEY}, type string, category string, "
            f"startdate {TS}, enddate {TS}, minqty int, maxqty int, rowguid string, modifieddate {TS}",
            ["specialofferid"], ["maxqty"], landed=True,
        ),
        _t(
            "salesperson", "sales",
            f"businessentityid bigint, territoryid bigint, salesquota {MONEY}, bonus {MONEY}, commissionpct {MONEY}, "
            f"salesytd {MONEY}, saleslastyear {MONEY}, rowguid string, modifieddate {TS}",
            ["businessentityid"], ["territoryid", "salesquota"],
        ),
        _t(
            "store", "sales",
            f"businessentityid bigint, name string, salespersonid bigint, demographics string, rowguid string, "
            f"modifieddate {TS}",
            ["businessentityid"], ["salespersonid", "demographics"],
        ),
        _t(
            "sales_customer", "sales",
            f"customerid bigint, personid bigint, storeid bigint, territoryid bigint, accountnumber string, "
            f"rowguid string, modifieddate {TS}",
            ["customerid"], ["personid", "storeid", "territoryid", "accountnumber"],
        ),
        _t(
            "specialofferproduct", "sales",
            f"specialofferid bigint, productid bigint, rowguid string, modifieddate {TS}",
            ["specialofferid", "productid"], landed=True,
        ),
        _t(
            "salespersonquotahistory", "sales",
            f"businessentityid bigint, quotadate {TS}, salesquota {MONEY}, rowguid string, modifieddate {TS}",
            ["businessentityid", "quotadate"], landed=True,
        ),
        _t(
            "salesterritoryhistory", "sales",
            f"businessentityid bigint, territoryid bigint, startdate {TS}, enddate {TS}, rowguid string, "
            f"modifieddate {TS}",
            ["businessentityid", "territoryid", "startdate"], ["enddate"], landed=True,
        ),
        _t(
            "shoppingcartitem", "sales",
            f"shoppingcartitemid bigint, shoppingcartid string, quantity int, productid bigint, datecreated {TS}, "
            f"modifieddate {TS}",
            ["shoppingcartitemid"], change_log=True,
        ),
        _t(
            "salesorderheader", "sales",
            f"salesorderid bigint, revisionnumber smallint, orderdate {TS}, duedate {TS}, shipdate {TS}, "
            f"status smallint, onlineorderflag string, purchaseordernumber string, accountnumber string, "
            f"customerid bigint, salespersonid bigint, territoryid bigint, billtoaddressid bigint, "
            f"shiptoaddressid bigint, shipmethodid bigint, creditcardid bigint, creditcardapprovalcode string, "
            f"currencyrateid bigint, subtotal {MONEY}, taxamt {MONEY}, freight {MONEY}, totaldue {MONEY}, "
            f"comment string, rowguid string, modifieddate {TS}",
            ["salesorderid"],
            ["shipdate", "purchaseordernumber", "accountnumber", "salespersonid", "territoryid", "creditcardid",
             "creditcardapprovalcode", "currencyrateid", "totaldue", "comment"],
            change_log=True,
        ),
        _t(
            "salesorderdetail", "sales",
            f"salesorderid bigint, salesorderdetailid bigint, carriertrackingnumber string, orderqty smallint, "
            f"productid bigint, specialofferid bigint, unitprice {MONEY}, unitpricediscount {MONEY}, "
            f"rowguid string, modifieddate {TS}",
            ["salesorderid", "salesorderdetailid"], ["carriertrackingnumber"], change_log=True,
        ),
        _t(
            "salesorderheadersalesreason", "sales",
            f"salesorderid bigint, salesreasonid bigint, modifieddate {TS}",
            ["salesorderid", "salesreasonid"], change_log=True,
        ),
        _t(
            "currency", "sales",
            f"currencycode string, name string, modifieddate {TS}",
            ["currencycode"], ["modifieddate"],
        ),
    ]
}

TYPED_TABLES = [
    "salesorderheader", "salesorderdetail", "salesorderheadersalesreason", "sales_customer", "person", "store",
    "employee", "salesperson", "salesterritory", "product", "shoppingcartitem",
]
LANDED_TABLES = [
    "shipmethod", "currencyrate", "salesreason", "specialoffer", "specialofferproduct",
    "salespersonquotahistory", "salesterritoryhistory",
]
STAGING_TABLES = list(TABLES)  # 19 tables in load order

# Values that a new row takes in columns its extract lacks; NOW stands for the load time.
NOW = "now"
COLUMN_DEFAULTS: dict[str, dict[str, int | str]] = {
    "shipmethod": {"shipbase": 0, "shiprate": 0},
    "person": {"emailpromotion": 0},
    "employee": {"vacationhours": 0, "sickleavehours": 0, "organizationnode": "/"},
    "shoppingcartitem": {"quantity": 1, "datecreated": NOW},
    "specialoffer": {"discountpct": 0, "minqty": 0},
    "salesorderdetail": {"unitpricediscount": 0},
    "salesorderheader": {"revisionnumber": 0, "orderdate": NOW, "status": 1, "subtotal": 0, "taxamt": 0, "freight": 0},
    "salesperson": {"bonus": 0, "commissionpct": 0, "salesytd": 0, "saleslastyear": 0},
    "salesterritory": {"salesytd": 0, "saleslastyear": 0, "costytd": 0, "costlastyear": 0},
}

# Longest text each limited staging column holds, counted after trailing blanks.
LENGTH_LIMITS: list[tuple[str, str, int]] = [
    ("person", "persontype", 2), ("person", "title", 8), ("person", "suffix", 10),
    ("employee", "nationalidnumber", 15), ("employee", "loginid", 256), ("employee", "jobtitle", 50),
    ("employee", "maritalstatus", 1), ("employee", "gender", 1),
    ("product", "productnumber", 25), ("product", "color", 15), ("product", "size", 5),
    ("product", "sizeunitmeasurecode", 3), ("product", "weightunitmeasurecode", 3),
    ("product", "productline", 2), ("product", "class", 2), ("product", "style", 2),
    ("salesterritory", "countryregioncode", 3), ("salesterritory", "group", 50),
    ("salesorderheader", "creditcardapprovalcode", 15), ("salesorderheader", "comment", 128),
    ("salesorderdetail", "carriertrackingnumber", 25),
    ("shoppingcartitem", "shoppingcartid", 50),
]

# The staging schema's numeric bounds (inclusive unless strict_low).
RANGE_RULES: list[RangeRule] = [
    RangeRule("person", "emailpromotion", 0, 2),
    RangeRule("employee", "sickleavehours", 0, 120),
    RangeRule("employee", "vacationhours", -40, 240),
    RangeRule("product", "daystomanufacture", 0),
    RangeRule("product", "listprice", 0),
    RangeRule("product", "standardcost", 0),
    RangeRule("product", "reorderpoint", 0, strict_low=True),
    RangeRule("product", "safetystocklevel", 0, strict_low=True),
    RangeRule("product", "weight", 0, strict_low=True),
    RangeRule("shipmethod", "shipbase", 0, strict_low=True),
    RangeRule("shipmethod", "shiprate", 0, strict_low=True),
    RangeRule("salesterritory", "salesytd", 0),
    RangeRule("salesterritory", "saleslastyear", 0),
    RangeRule("salesterritory", "costytd", 0),
    RangeRule("salesterritory", "costlastyear", 0),
    RangeRule("specialoffer", "discountpct", 0),
    RangeRule("specialoffer", "minqty", 0),
    RangeRule("specialoffer", "maxqty", 0),
    RangeRule("salesperson", "bonus", 0),
    RangeRule("salesperson", "commissionpct", 0),
    RangeRule("salesperson", "salesytd", 0),
    RangeRule("salesperson", "saleslastyear", 0),
    RangeRule("salesperson", "salesquota", 0, strict_low=True),
    RangeRule("salespersonquotahistory", "salesquota", 0, strict_low=True),
    RangeRule("shoppingcartitem", "quantity", 1),
    RangeRule("salesorderheader", "status", 0, 8),
    RangeRule("salesorderheader", "subtotal", 0),
    RangeRule("salesorderheader", "taxamt", 0),
    RangeRule("salesorderheader", "freight", 0),
    RangeRule("salesorderdetail", "orderqty", 0, strict_low=True),
    RangeRule("salesorderdetail", "unitprice", 0),
    RangeRule("salesorderdetail", "unitpricediscount", 0),
]

# Allowed code lists, compared upper-case without trailing blanks.
DOMAIN_RULES: list[tuple[str, str, tuple[str, ...]]] = [
    ("person", "persontype", ("SC", "VC", "IN", "EM", "SP", "GC")),
    ("employee", "gender", ("M", "F")),
    ("employee", "maritalstatus", ("M", "S")),
    ("product", "class", ("L", "M", "H")),
    ("product", "productline", ("S", "T", "M", "R")),
    ("product", "style", ("W", "M", "U")),
]

# (table, earlier column, later column): the later may not precede the earlier.
DATE_ORDER_RULES: list[tuple[str, str, str]] = [
    ("product", "sellstartdate", "sellenddate"),
    ("specialoffer", "startdate", "enddate"),
    ("salesorderheader", "orderdate", "duedate"),
    ("salesorderheader", "orderdate", "shipdate"),
    ("salesterritoryhistory", "startdate", "enddate"),
]

# Employee dates bounded by a fixed floor and an offset from the run time.
CLOCK_RULES: list[tuple[str, str, str, str]] = [
    # (table, column, floor date, upper bound as an interval added to the run time)
    ("employee", "birthdate", "1930-01-01", "-18 years"),
    ("employee", "hiredate", "1996-07-01", "1 day"),
]

# The staging schema's 22 foreign keys, one composite.
FOREIGN_KEYS: list[ForeignKey] = [
    ForeignKey("employee", ("businessentityid",), "person"),
    ForeignKey("salesperson", ("businessentityid",), "employee"),
    ForeignKey("salesperson", ("territoryid",), "salesterritory"),
    ForeignKey("store", ("salespersonid",), "salesperson", ("businessentityid",)),
    ForeignKey("sales_customer", ("personid",), "person", ("businessentityid",)),
    ForeignKey("sales_customer", ("territoryid",), "salesterritory"),
    ForeignKey("sales_customer", ("storeid",), "store", ("businessentityid",)),
    ForeignKey("specialofferproduct", ("productid",), "product"),
    ForeignKey("specialofferproduct", ("specialofferid",), "specialoffer"),
    ForeignKey("salespersonquotahistory", ("businessentityid",), "salesperson"),
    ForeignKey("salesterritoryhistory", ("businessentityid",), "salesperson"),
    ForeignKey("salesterritoryhistory", ("territoryid",), "salesterritory"),
    ForeignKey("shoppingcartitem", ("productid",), "product"),
    ForeignKey("salesorderheader", ("currencyrateid",), "currencyrate"),
    ForeignKey("salesorderheader", ("customerid",), "sales_customer"),
    ForeignKey("salesorderheader", ("salespersonid",), "salesperson", ("businessentityid",)),
    ForeignKey("salesorderheader", ("territoryid",), "salesterritory"),
    ForeignKey("salesorderheader", ("shipmethodid",), "shipmethod"),
    ForeignKey("salesorderdetail", ("salesorderid",), "salesorderheader"),
    ForeignKey("salesorderdetail", ("specialofferid", "productid"), "specialofferproduct"),
    ForeignKey("salesorderheadersalesreason", ("salesorderid",), "salesorderheader"),
    ForeignKey("salesorderheadersalesreason", ("salesreasonid",), "salesreason"),
]
