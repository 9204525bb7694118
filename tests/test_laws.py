import datetime as dt

from spokewise import jobs
from spokewise.operators.merge import upsert
from spokewise.sources.tables import day_slice, read_source, state_as_of
from spokewise.specs import TABLES


def test_upsert_of_a_day_equals_full_extract_and_is_idempotent(spark, sf001):
    day = dt.date(2025, 12, 31)
    upserted = jobs.upsert_staging(spark, sf001, day)
    full = jobs.extract_full_table(spark, sf001, day)
    assert upserted.exceptAll(full).isEmpty() and full.exceptAll(upserted).isEmpty()
    spec = TABLES["salesorderheader"]
    batch = day_slice(read_source(spark, sf001, "salesorderheader"), spec, day)
    again = upsert(upserted, batch, spec.key)
    assert again.exceptAll(upserted).isEmpty() and upserted.exceptAll(again).isEmpty()


def test_applying_daily_slices_in_order_gives_the_full_extract(spark, sf001):
    spec = TABLES["salesorderheader"]
    source = read_source(spark, sf001, "salesorderheader")
    start, end = dt.date(2025, 12, 26), dt.date(2025, 12, 31)
    state = state_as_of(source, spec, start - dt.timedelta(days=1))
    day = start
    while day <= end:
        state = upsert(state, day_slice(source, spec, day), spec.key)
        day += dt.timedelta(days=1)
    full = state_as_of(source, spec, end)
    assert state.exceptAll(full).isEmpty() and full.exceptAll(state).isEmpty()
