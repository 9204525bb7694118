import datetime as dt

import pytest

from spokewise.sources.landed import (
    csv_records,
    currency_payload_checks,
    parse_currency_feed,
    stage_currency,
    stage_landed,
)

LANDED_DDL = "object_key string, table_name string, data_date date, content string"

# Made-up landed objects for the test: quoting, line breaks, NULL markers and a
# header-only daily object.
REASONS_FULL = (
    "salesreasonid,name,reasontype,modifieddate\n"
    '1,"Price, ""best""",Other,2018-11-27 00:00:00\n'
    '2,"Two\nlines","",2018-11-27 00:00:00\n'
    "3,Third,\\N,2018-11-27 00:00:00.5\n"
)
REASONS_DAY = (
    "reasontype,salesreasonid,name,modifieddate\n"  # columns in another order
    "Marketing ,3,Third v2,2025-12-29 09:00:00\n"
)
REASONS_EMPTY = "salesreasonid,name,reasontype,modifieddate\n"


def _landed(spark, rows):
    return spark.createDataFrame(rows, LANDED_DDL)


def test_records_keep_quoted_line_breaks(spark):
    objects = _landed(spark, [("a", "salesreason", None, REASONS_FULL)]).select("object_key", "data_date", "content")
    recs = sorted(csv_records(objects).collect(), key=lambda r: r.record_no)
    assert [r.record_no for r in recs] == [2, 3, 4]
    assert recs[1].text == '2,"Two\nlines","",2018-11-27 00:00:00'


def test_stage_applies_objects_in_order_and_matches_header_names(spark):
    landed = _landed(spark, [
        ("db/sales/salesreason/full_data.csv", "salesreason", None, REASONS_FULL),
        ("db/sales/salesreason/2025-12-29.csv", "salesreason", dt.date(2025, 12, 29), REASONS_DAY),
        ("db/sales/salesreason/2025-12-30.csv", "salesreason", dt.date(2025, 12, 30), REASONS_EMPTY),
    ])
    rows = {r.salesreasonid: r for r in stage_landed(landed, "salesreason").collect()}
    assert rows[1].name == 'Price, "best"'
    assert rows[2].name == "Two\nlines" and rows[2].reasontype == ""
    assert rows[3].name == "Third v2" and rows[3].reasontype == "Marketing "
    assert rows[3].modifieddate == dt.datetime(2025, 12, 29, 9, 0)
    assert len(rows) == 3


def test_text_that_does_not_parse_is_an_error(spark):
    bad = "salesreasonid,name,reasontype,modifieddate\nx1,A,B,2018-11-27 00:00:00\n"
    landed = _landed(spark, [("k", "salesreason", None, bad)])
    with pytest.raises(Exception, match="cannot read salesreason.salesreasonid"):
        stage_landed(landed, "salesreason").collect()


# Made-up currency payloads: a clean one, one with case noise, one rejected for a NULL name.
FEED_1 = '[{"currencycode": "USD", "name": "US Dollar", "modifieddate": "2025-10-01T00:00:00"},' \
         ' {"currencycode": "CHF ", "name": "Swiss Franc", "modifieddate": "2025-10-01T00:00:00"}]'
FEED_2 = '[{"currencycode": "chf", "name": "Swiss Franc", "modifieddate": "2025-11-01T00:00:00"},' \
         ' {"currencycode": "USD", "name": "US Dollar", "modifieddate": "2025-11-01T00:00:00"},' \
         ' {"currencycode": "USD", "name": "US Dollar", "modifieddate": "2025-11-01T00:00:00"}]'
FEED_3 = '[{"currencycode": "USD", "name": null, "modifieddate": "2025-12-01T00:00:00"}]'


def test_currency_feed_staging(spark):
    landed = _landed(spark, [
        ("api/currency/2025-10-01.json", "currency", dt.date(2025, 10, 1), FEED_1),
        ("api/currency/2025-11-01.json", "currency", dt.date(2025, 11, 1), FEED_2),
        ("api/currency/2025-12-01.json", "currency", dt.date(2025, 12, 1), FEED_3),
    ])
    feed = parse_currency_feed(landed)
    assert feed.count() == 6
    accepted = {r.data_date: r.accepted for r in currency_payload_checks(feed).collect()}
    assert accepted == {dt.date(2025, 10, 1): True, dt.date(2025, 11, 1): True, dt.date(2025, 12, 1): False}
    staged = {r.currencycode: r for r in stage_currency(feed).collect()}
    assert set(staged) == {"USD", "CHF", "chf"}
    assert staged["USD"].modifieddate == dt.datetime(2025, 11, 1)
