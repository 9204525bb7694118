"""Imperfect input is kept whole or refused, never dropped in silence.  All rows are made up for the tests."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spokewise.functions.text import text_length
from spokewise.plans.facts import midnight_date_key
from spokewise.sources.landed import currency_payload_checks, parse_currency_feed, stage_landed
from spokewise.sources.landing import land_csv, object_path
from spokewise.specs import TABLES

LANDED = "object_key string, table_name string, data_date date, content string"


def test_undeclared_columns_do_not_push_declared_ones_out(spark):
    content = "extra,salesreasonid,name,reasontype,modifieddate\nx,1,Price,Other,2018-11-27 00:00:00\n"
    row = stage_landed(spark.createDataFrame([("a", "salesreason", None, content)], LANDED), "salesreason").first()
    assert (row.salesreasonid, row.reasontype, row.modifieddate) == (1, "Other", dt.datetime(2018, 11, 27))


def test_a_renamed_column_is_refused(spark):
    content = "salesreasonid,name,reason_type,modifieddate\n1,Price,Other,2018-11-27 00:00:00\n"
    with pytest.raises(Exception, match="no column salesreason.reasontype"):
        stage_landed(spark.createDataFrame([("a", "salesreason", None, content)], LANDED), "salesreason").collect()


def test_an_unreadable_currency_payload_is_refused(spark):
    with pytest.raises(Exception, match="not a JSON array"):
        parse_currency_feed(spark.createDataFrame([("a", "currency", dt.date(2025, 1, 1), "<html>")], LANDED)).collect()


def test_codes_that_differ_in_trailing_blanks_conflict(spark):
    element = '{"currencycode":"%s","name":"US Dollar","modifieddate":"2025-01-01 00:00:00"}'
    content = f"[{element % 'USD'},{element % 'USD '}]"
    feed = parse_currency_feed(spark.createDataFrame([("a", "currency", dt.date(2025, 1, 1), content)], LANDED))
    assert not currency_payload_checks(feed).first().accepted


def test_a_half_written_object_is_refused(spark, scratch_dir):
    spec = TABLES["salesreason"]
    Path(object_path(scratch_dir, spec, None)).mkdir(parents=True)
    with pytest.raises(RuntimeError, match="half-written"):
        land_csv(spark.createDataFrame([], spec.ddl), scratch_dir, spec)


def test_a_date_outside_the_calendar_is_refused(spark):
    late = spark.createDataFrame([(dt.datetime(2040, 1, 1),)], "d timestamp_ntz")
    with pytest.raises(Exception, match="outside the calendar"):
        late.select(midnight_date_key("d")).collect()


def test_blanks_before_a_final_line_break_count(spark):
    assert spark.range(1).select(text_length(F.lit("ab  \n")), text_length(F.lit("ab  "))).first() == (5, 2)
