import datetime as dt
from decimal import Decimal

from spokewise.sources.landing import land_csv, read_landed_csv
from spokewise.specs import TABLES

D = dt.datetime


def _header_rows():
    base = dict(revisionnumber=1, orderdate=D(2025, 12, 30), duedate=D(2026, 1, 11), shipdate=None, status=1,
                onlineorderflag="true", purchaseordernumber=None, accountnumber=None, customerid=7,
                salespersonid=None, territoryid=None, billtoaddressid=1, shiptoaddressid=1, shipmethodid=1,
                creditcardid=None, creditcardapprovalcode=None, currencyrateid=None, subtotal=Decimal("1.0000"),
                taxamt=Decimal("0.1000"), freight=Decimal("0.0100"), totaldue=Decimal("1.1100"), comment=None,
                rowguid="ABC-DEF", modifieddate=D(2025, 12, 30, 1, 2, 3, 456789))
    # Made-up comments that exercise the CSV dialect: NULL, empty, NA, padding, quotes, commas, line breaks, \N text.
    comments = [None, "", "NA", "  padded  ", 'say "hi", then\nleave', "007", "\\N", "\\\\N", "x\\N", "<x a=\"1,2\">\n</x>"]
    return [dict(base, salesorderid=i, comment=c) for i, c in enumerate(comments)]


def test_csv_landing_round_trips_and_is_write_once(spark, scratch_dir):
    spec = TABLES["salesorderheader"]
    df = spark.createDataFrame([tuple(r[c] for c in spec.columns) for r in _header_rows()], spec.ddl)
    path, written = land_csv(df, scratch_dir, spec, dt.date(2025, 12, 30))
    assert written and path.endswith("sales/salesorderheader/2025-12-30.csv")
    back = read_landed_csv(spark, path, spec)
    assert sorted(back.collect()) == sorted(df.collect())
    other = df.limit(1)
    _, again = land_csv(other, scratch_dir, spec, dt.date(2025, 12, 30))
    assert not again and read_landed_csv(spark, path, spec).count() == df.count()
    _, empty = land_csv(df.limit(0), scratch_dir, spec, dt.date(2025, 12, 31))
    assert not empty


def _write_part(spark, folder, rows, spec, n):
    spark.createDataFrame(rows, spec.ddl).coalesce(1).write.parquet(f"{folder}/part-{n}")
