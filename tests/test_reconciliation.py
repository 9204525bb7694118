from pyspark.sql import functions as F

from spokewise.plans.reconciliation import reconcile_staging, source_states, stage_without
from spokewise.plans.staging import staging_store


def test_a_second_run_finds_only_surplus_rows(spark, data_root, scratch_dir):
    root, store = f"{data_root}/sf0.001", staging_store(spark, scratch_dir)
    stage_without(spark, root, store, F.dayofweek("day") == 1)
    sources = {t: df for t, df in source_states(spark, root).items() if t in ("salesorderheader", "shoppingcartitem", "currencyrate")}
    first = reconcile_staging(sources, store).collect()
    assert {r.difference for r in first} == {"missing", "outdated", "surplus"}
    assert len({(r.table_name, r.row_key) for r in first}) == len(first)
    assert all((r.changed_columns is not None) == (r.difference == "outdated") for r in first)
    second = reconcile_staging(sources, store).collect()
    assert sorted(second) == sorted(r for r in first if r.difference == "surplus")
