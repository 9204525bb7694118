"""Landed objects: CSV slices of the small reference tables and the currency feed.

An object is one row of `landed_objects` whose `content` is the object's
whole text.  CSV objects are parsed with Spark expressions only, row by row
with no shuffle: one linear regular expression cuts the text into records
(a line break inside a quoted field stays in its record), and each record is
parsed by `from_csv`.  Columns are matched to the header line by name and
converted to their declared types; text that does not convert is an error,
never a silent NULL.

Staging applies objects in order (the full extract first, then the daily
objects by date), a later row replacing an earlier row with the same key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.operators.merge import latest_per_key
from spokewise.specs import TABLES, TableSpec

# CSV dialect of landed objects: header line, comma separated, double quotes
# doubled inside quoted fields, \N for NULL, blanks kept as written.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# Sort position of the full extract, which applies before every daily object.
EARLIEST_DAY = "0001-01-01"


# One CSV record: runs of unquoted text without line breaks, and quoted fields
# (which may hold line breaks and doubled quotes).  Possessive quantifiers keep
# matching linear and never backtrack into a field.
RECORD_PATTERN = '(?:[^"\n]++|"[^"]*+(?:""[^"]*+)*+")++'


def csv_records(objects: DataFrame) -> DataFrame:
    """Each object's CSV records: (object_key, data_date, record_no, text, header).

    record_no counts from 2 for the first data record (the header is record 1);
    `header` is the object's header record, carried on every row so that
    parsing needs no join.  Blank lines between records are skipped.
    """
    recs = objects.select(
        "object_key", "data_date", F.regexp_extract_all("content", F.lit(RECORD_PATTERN), 0).alias("_recs")
    ).select(
        "object_key",
        "data_date",
        F.get(F.col("_recs"), 0).alias("header"),
        F.slice("_recs", 2, F.greatest(F.size("_recs") - 1, F.lit(0))).alias("_body"),
    )
    # Only the body feeds the generator, so an exploded row carries its own record
    # and the header, never the whole object.
    return recs.select(
        "object_key",
        "data_date",
        "header",
        F.posexplode_outer("_body").alias("_pos", "text"),
    ).where(F.col("text").isNotNull()).select(
        "object_key", "data_date", (F.col("_pos") + 2).alias("record_no"), "text", "header")


def _convert(raw: Column, dtype: str, name: str) -> Column:
    if dtype == "string":
        return raw
    value = raw.try_cast(dtype)
    return F.when(raw.isNotNull() & value.isNull(), F.raise_error(F.concat(
        F.lit(f"cannot read {name} as {dtype}: "), raw))).otherwise(value)


# Undeclared columns that an object may have beside the declared ones.  A declared
# column that is not found, also behind more of them, is an error.  Every field costs
# time on every record, so there are few.
SPARE_COLUMNS = 4


def parse_csv_objects(objects: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows of a table's CSV objects, with object_key, data_date and record_no."""
    records = csv_records(objects)
    width = len(spec.columns) + SPARE_COLUMNS
    field_schema = ", ".join(f"c{i} string" for i in range(width))

    # Each record and header is parsed once into a struct; the fields are read from it afterwards.
    parsed = records.select(
        "object_key",
        "data_date",
        "record_no",
        F.from_csv("text", field_schema, CSV_OPTIONS).alias("_f"),
        F.from_csv("header", field_schema, CSV_OPTIONS).alias("_h"),
    ).select(
        "object_key",
        "data_date",
        "record_no",
        # As a generated row the two arrays stay columns; as plain expressions the optimizer
        # would repeat them, with all their fields, in every use below.
        F.inline(F.array(F.struct(
            F.array(*[F.col(f"_f.c{i}") for i in range(width)]).alias("fields"),
            F.transform(F.array(*[F.col(f"_h.c{i}") for i in range(width)]), lambda h: F.lower(F.trim(h))).alias("header"),
        ))),
    )
    types = spec.types
    cols = []
    for c in spec.columns:
        place = F.array_position(F.col("header"), c).cast("int")
        absent = F.raise_error(F.concat(F.lit(f"no column {spec.name}.{c} in the header of "), F.col("object_key")))
        raw = F.when(place > 0, F.get(F.col("fields"), place - 1)).otherwise(absent.cast("string"))
        cols.append(_convert(raw, types[c], f"{spec.name}.{c}").alias(c))
    return parsed.select("object_key", "data_date", "record_no", *cols)


def landed_objects_of(landed: DataFrame, table: str) -> DataFrame:
    return landed.where(F.col("table_name") == table).select("object_key", "data_date", "content")


def landed_rows(landed: DataFrame, table: str) -> DataFrame:
    """Every typed row of a landed table's objects, with its object's data_date and position."""
    return parse_csv_objects(landed_objects_of(landed, table), TABLES[table])


def stage_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply parsed object rows in order; one row per key, the last applied winning."""
    order = F.struct(F.coalesce(F.col("data_date"), F.lit(EARLIEST_DAY).cast("date")), F.col("record_no"))
    latest = latest_per_key(rows.withColumn("_order", order), spec.key, "_order")
    return latest.select(*spec.columns)


def stage_landed(landed: DataFrame, table: str) -> DataFrame:
    """Staged content of a landed table: its objects applied in order, latest row per key."""
    return stage_rows(landed_rows(landed, table), TABLES[table])


# Element schema of the currency feed's JSON arrays.
CURRENCY_FEED_SCHEMA = "array<struct<currencycode:string,name:string,modifieddate:string>>"


def parse_currency_feed(landed: DataFrame) -> DataFrame:
    """One row per element of each currency payload: data_date, currencycode, name, modifieddate."""
    payloads = landed.where(F.col("table_name") == "currency")
    parsed = F.from_json("content", CURRENCY_FEED_SCHEMA)
    unreadable = F.raise_error(F.concat(F.lit("not a JSON array of currencies: "), F.col("object_key")))
    elements = payloads.select("data_date", F.explode(F.when(parsed.isNull(), unreadable).otherwise(parsed)).alias("e"))
    return elements.select(
        "data_date",
        F.col("e.currencycode").alias("currencycode"),
        F.col("e.name").alias("name"),
        _convert(F.col("e.modifieddate"), "timestamp_ntz", "currency.modifieddate").alias("modifieddate"),
    )


def currency_payload_checks(feed: DataFrame) -> DataFrame:
    """Per payload, whether it may be staged: no NULL code or name, codes of at most
    three characters after trailing blanks, and no code in two different elements."""
    trimmed = feed.withColumn("code", F.rtrim("currencycode"))
    # Elements are compared as they came: codes that differ in trailing blanks only are two elements with one code.
    distinct_rows = trimmed.select("data_date", "code", "currencycode", "name", "modifieddate").distinct()
    per_code = distinct_rows.groupBy("data_date", "code").agg(F.count("*").alias("n"))
    conflicts = per_code.groupBy("data_date").agg(F.sum((F.col("n") > 1).cast("int")).alias("conflicts"))
    bad = trimmed.groupBy("data_date").agg(
        F.sum(
            (F.col("currencycode").isNull() | F.col("name").isNull() | (F.char_length("code") > 3)).cast("int")
        ).alias("bad_elements")
    )
    return bad.join(conflicts, "data_date", "left").select(
        "data_date",
        ((F.col("bad_elements") == 0) & (F.coalesce(F.col("conflicts"), F.lit(0)) == 0)).alias("accepted"),
    )


def accepted_currencies(feed: DataFrame) -> DataFrame:
    """The elements of accepted payloads, their codes without trailing blanks."""
    accepted = currency_payload_checks(feed).where("accepted").select("data_date")
    return feed.join(accepted, "data_date", "left_semi").select(F.rtrim("currencycode").alias("currencycode"), "name", "modifieddate", "data_date")


def stage_currency(feed: DataFrame) -> DataFrame:
    """Staged currencies: accepted payloads applied in data_date order, keyed by the trimmed code."""
    latest = latest_per_key(accepted_currencies(feed), ["currencycode"], "data_date")
    return latest.select("currencycode", "name", "modifieddate")
