"""Loads into staging, on small batches made up for the tests."""

import datetime as dt

import pytest

from spokewise.plans.staging import load_batch, staging_store

STAGED = ("businessentityid long, nationalidnumber string, vacationhours short, sickleavehours short, organizationnode string, "
          "modifieddate timestamp_ntz, created_at timestamp_ntz")
FIRST, LOADED = dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 2, 7)


@pytest.fixture()
def store(spark, scratch_dir):
    store = staging_store(spark, scratch_dir)
    store.write("employee", spark.createDataFrame([(1, "a", 5, 6, None, FIRST, FIRST), (2, "b", 7, 8, "/2/", FIRST, FIRST)], STAGED))
    return store


def test_absent_columns_keep_stored_values_and_new_rows_take_defaults(spark, store):
    # Row 2 and the new row 3 carry NULL hours, which is a value and no absence.
    batch = spark.createDataFrame([(2, None, None), (3, "c", None), (3, "c", None)], "businessentityid long, nationalidnumber string, vacationhours short")
    expected = [(1, "a", 5, 6, None, FIRST, FIRST), (2, None, None, 8, "/2/", FIRST, FIRST), (3, "c", None, 0, "/", LOADED, LOADED)]
    for _ in range(2):
        assert sorted(tuple(r) for r in load_batch(store, "employee", batch).collect()) == expected
