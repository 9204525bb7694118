import datetime as dt

from spokewise.operators import quality as Q
from spokewise.plans.staging import flag_batch


def _counts(df, key="column_name", value="violations"):
    return {r[key]: r[value] for r in df.collect()}


def test_ranges_pass_null_and_count_breaks(spark):
    emp = spark.createDataFrame(
        [(1, 0, -40), (2, 121, None), (3, None, 241)], "businessentityid bigint, sickleavehours int, vacationhours int")
    tables = {"employee": emp}
    rules = [r for r in Q.RANGE_RULES if r.table == "employee"]
    out = _counts(Q.count_rule_violations(emp, "employee", [(r.column, Q.range_violation(r)) for r in rules]))
    assert out == {"sickleavehours": 1, "vacationhours": 1}
    assert tables


def test_domains_ignore_case_and_trailing_blanks(spark):
    product = spark.createDataFrame([("l ",), (None,), ("X",), (" m",)], "class string")
    out = _counts(Q.count_rule_violations(product, "product", [("class", Q.domain_violation("class", ["L", "M", "H"]))]))
    assert out == {"class": 2}


def test_clock_range_relative_to_run_time(spark):
    emp = spark.createDataFrame(
        [(dt.date(1929, 12, 31), dt.date(1996, 7, 1)), (dt.date(2008, 1, 2), dt.date(2026, 1, 3)),
         (dt.date(2008, 1, 3), dt.date(2026, 1, 4))], "birthdate date, hiredate date")
    out = _counts(Q.check_clock_ranges({"employee": emp}, dt.datetime(2026, 1, 2)))
    assert out == {"birthdate": 2, "hiredate": 1}


def test_key_violations_count_different_rows_per_batch(spark):
    rows = [("d1", 1, "a"), ("d1", 1, "a"), ("d1", 1, "b"), ("d2", 1, "c"), ("d1", None, "x")]
    df = spark.createDataFrame(rows, "_batch string, id bigint, v string")
    r = Q.key_violations(df, ["id"], ["_batch"]).first()
    assert (r.duplicate_keys, r.null_keys) == (1, 1)


def test_unique_key_test_counts_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    assert Q.unique_key_violations(df, "t", "k").first().violations == 3


def test_batch_flags_orphans_but_exempts_null_references(spark):
    parent = spark.createDataFrame([(1,)], "businessentityid bigint")
    child = spark.createDataFrame(
        [(10, "Store", 1, None, "g", dt.datetime(2024, 1, 1)), (11, "Store", 2, None, "g", dt.datetime(2024, 1, 1)),
         (12, "Store", None, None, "g", dt.datetime(2024, 1, 1))],
        "businessentityid bigint, name string, salespersonid bigint, demographics string, rowguid string, "
        "modifieddate timestamp_ntz")
    flagged = {r.businessentityid: r._bad for r in flag_batch(child, "store", {"salesperson": parent},
                                                                dt.datetime(2026, 1, 2)).collect()}
    assert flagged == {10: False, 11: True, 12: False}


def test_fail_on_violations_raises_only_on_non_zero(spark):
    import pytest

    ok = spark.createDataFrame([("a", 0)], "rule string, violations bigint")
    assert Q.fail_on_violations(ok) is ok
    bad = spark.createDataFrame([("a", 0), ("b", 2)], "rule string, violations bigint")
    with pytest.raises(Q.QualityCheckFailed):
        Q.fail_on_violations(bad)


def test_values_of_references_are_grouped_in_as_many_tasks_as_are_set(spark):
    tables = {"lines": spark.createDataFrame([(1,), (2,), (2,), (None,)], "order_id long"), "orders": spark.createDataFrame([(1,)], "id long")}
    found = Q.count_orphans(tables, [("lines", ["order_id"], "orders", ["id"])])
    assert [tuple(r) for r in found.collect()] == [("lines", "order_id", "orders", 2)]
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
