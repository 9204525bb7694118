"""Tables that take loads of changed rows."""

import os

import pytest

from spokewise.sources import store as store_module
from spokewise.sources.store import TableStore


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def store(spark, scratch_dir):
    store = TableStore(spark, scratch_dir, {"t": ["id"]})
    store.write("t", spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string"))
    return store


def test_a_load_replaces_rows_by_key_and_writes_only_its_rows(spark, store):
    store.load("t", spark.createDataFrame([(2, "c"), (3, None)], "id int, name string"))
    table = store.load("t", spark.createDataFrame([(2, None)], "id int, name string"))
    assert sorted(_rows(table), key=lambda r: r[0]) == [(1, "a"), (2, None), (3, None)]
    assert store.versions("t") == [1] and store.loads("t") == [2, 3]
    assert sorted(_rows(store.compact("t")), key=lambda r: r[0]) == [(1, "a"), (2, None), (3, None)]
    assert store.loads("t") == []


def test_half_written_folders_are_ignored_and_block_nothing(spark, store):
    os.makedirs(f"{store.root}/t/load=2")
    os.makedirs(f"{store.root}/t/v=3")
    assert _rows(store.read("t")) == [(1, "a"), (2, "b")]
    assert _rows(store.load("t", spark.createDataFrame([(1, "z")], "id int, name string"))) == [(1, "z"), (2, "b")]


def test_many_loads_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "COMPACT_AFTER", 2)
    for name in "xy":
        store.load("t", spark.createDataFrame([(1, name)], "id int, name string"))
    assert store.loads("t") == [] and _rows(store.read("t")) == [(1, "y"), (2, "b")]
