import datetime as dt
import itertools

from pyspark.sql import functions as F

from spokewise.operators.history import extend_history, replay_history
from spokewise.operators.intervals import overlapping_pairs
from spokewise.operators.merge import duplicate_keys, latest_per_key, upsert
from spokewise.plans.inputs import StagedInputs
from spokewise.specs import TABLES

D = dt.datetime


def test_latest_per_key_takes_greatest_modifieddate(spark):
    df = spark.createDataFrame(
        [(1, "a", D(2020, 1, 1)), (1, "b", D(2020, 1, 2)), (1, "b", D(2020, 1, 2)), (2, None, D(2020, 1, 1))],
        "id bigint, v string, modifieddate timestamp_ntz")
    assert sorted(latest_per_key(df, ["id"]).collect()) == [(1, "b", D(2020, 1, 2)), (2, None, D(2020, 1, 1))]


def test_upsert_batch_wins_nulls_included_and_keeps_absent_columns(spark):
    target = spark.createDataFrame(
        [(1, "old", D(2020, 1, 1), D(2019, 1, 1)), (2, "keep", D(2020, 1, 1), D(2019, 1, 1))],
        "id bigint, v string, modifieddate timestamp_ntz, created_at timestamp_ntz")
    # The batch carries an older modifieddate and a NULL value: it still wins.
    batch = spark.createDataFrame([(1, None, D(2010, 1, 1)), (3, "new", D(2020, 1, 2))],
                                  "id bigint, v string, modifieddate timestamp_ntz")
    out = {r.id: r for r in upsert(target, batch, ["id"]).collect()}
    assert out[1].v is None and out[1].modifieddate == D(2010, 1, 1) and out[1].created_at == D(2019, 1, 1)
    assert out[2].v == "keep"
    assert out[3].v == "new" and out[3].created_at is None
    again = upsert(upsert(target, batch, ["id"]), batch, ["id"])
    assert sorted(again.collect()) == sorted(upsert(target, batch, ["id"]).collect())


def test_duplicate_keys_ignore_exact_repeats(spark):
    batch = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, "b")], "id bigint, v string")
    assert [r.id for r in duplicate_keys(batch, ["id"]).collect()] == [2]


PRODUCT_DDL = "productid bigint, name string, standardcost int, modifieddate timestamp_ntz"


def _changes(spark):
    # Product 1: cost change, then a name-only change; product 2 appears later;
    # product 3 vanishes from nothing (a change log never deletes).
    return spark.createDataFrame([
        (1, "A", 10, D(2024, 1, 1, 8)),
        (1, "A", 11, D(2024, 1, 1, 9)),  # same day: only the day's last state counts
        (1, "A", 12, D(2024, 1, 3)),
        (1, "A2", 12, D(2024, 1, 5)),
        (2, "B", None, D(2024, 1, 4)),
        (2, "B", None, D(2024, 1, 6)),
        (2, "B", 5, D(2024, 1, 7)),
        (3, "C", 1, D(2024, 1, 2)),
    ], PRODUCT_DDL)


def test_replay_history_versions(spark):
    hist = replay_history(_changes(spark), ["productid"], ["standardcost"])
    rows = sorted(((r.productid, r.name, r.standardcost, r.valid_from, r.valid_to) for r in hist.collect()),
                  key=lambda t: (t[0], t[3]))
    assert rows == [
        (1, "A", 11, D(2024, 1, 2), D(2024, 1, 4)),
        (1, "A", 12, D(2024, 1, 4), None),
        (2, "B", None, D(2024, 1, 5), D(2024, 1, 8)),
        (2, "B", 5, D(2024, 1, 8), None),
        (3, "C", 1, D(2024, 1, 3), None),
    ]


def test_folding_daily_snapshots_equals_replay(spark):
    changes = _changes(spark)
    hist = spark.createDataFrame([], PRODUCT_DDL + ", valid_from timestamp_ntz, valid_to timestamp_ntz")
    for day in (dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(8)):
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        state = latest_per_key(changes.where(F.col("modifieddate") < F.lit(end)), ["productid"])
        hist = extend_history(hist, state, ["productid"], ["standardcost"], day)
        hist = spark.createDataFrame(hist.collect(), hist.schema)  # cut the lineage of the loop
    replay = replay_history(changes, ["productid"], ["standardcost"])
    def by_version(r):
        return (r.productid, r.valid_from)

    assert sorted(hist.collect(), key=by_version) == sorted(replay.select(*hist.columns).collect(), key=by_version)


def test_overlapping_pairs_against_brute_force(spark):
    intervals = [
        (1, 1, 5), (1, 3, 8), (1, 8, None), (1, 2, 2),  # an empty interval overlaps nothing
        (2, 1, 2), (2, 2, 3), (2, 1, None), (2, 1, None),
    ]
    df = spark.createDataFrame(intervals, "k int, s int, e int")
    got = {r.k: r.overlaps for r in overlapping_pairs(df, "k", "s", "e").collect()}

    def meets(a, b):
        inf = float("inf")
        (s1, e1), (s2, e2) = (a[1], a[2] if a[2] is not None else inf), (b[1], b[2] if b[2] is not None else inf)
        return e1 > s1 and e2 > s2 and s1 < e2 and s2 < e1

    for k in (1, 2):
        rows = [i for i in intervals if i[0] == k]
        assert got[k] == sum(meets(a, b) for a, b in itertools.combinations(rows, 2))


def test_columns_of_a_change_log_are_read_alone(spark, scratch_dir):
    states = "salesorderid bigint, customerid bigint, rowguid string, modifieddate timestamp_ntz"
    rows = spark.createDataFrame([(1, 5, "a", D(2020, 1, 1)), (1, 6, "a", D(2020, 1, 2)), (2, None, "b", D(2020, 1, 1))], states)
    empty = spark.createDataFrame([], TABLES["salesorderheader"].ddl)
    rows.unionByName(empty, allowMissingColumns=True).select(empty.columns).write.parquet(f"{scratch_dir}/salesorderheader.parquet")
    found = StagedInputs(spark, scratch_dir).columns("salesorderheader", "salesorderid", "customerid")
    assert sorted(map(tuple, found.collect())) == [(1, 6), (2, None)]
    assert "rowguid" not in found._jdf.queryExecution().executedPlan().toString()
