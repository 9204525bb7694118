"""Staging that sets bad rows aside."""

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import functions as F

from spokewise.operators.quality import check_foreign_keys, check_row_rules
from spokewise.plans.quarantine import quarantined_rules, stage_sound_rows, with_broken_rules
from spokewise.plans.staging import full_batches, staging_store
from spokewise.sources.store import TableStore
from spokewise.specs import STAGING_TABLES, TABLES

HISTORY = TABLES["salesterritoryhistory"].ddl


def test_a_row_lists_every_rule_it_breaks(spark):
    day, later = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2, 0, 0, 0, 500)
    parents = {"salesperson": spark.createDataFrame([(1,)], "businessentityid long"), "salesterritory": spark.createDataFrame([(7,)], "territoryid long")}
    batch = spark.createDataFrame([(1, 7, day, None, "g", day), (1, 7, day, None, "g", day), (2, 7, later, day, None, day), (None, 8, day, later, "g", day)], HISTORY)
    rows = quarantined_rules({"salesterritoryhistory": with_broken_rules(batch, "salesterritoryhistory", parents)}).collect()
    assert sorted(tuple(r)[1:] for r in rows) == [
        ("2,7,2025-01-02 00:00:00.000500", "date_order", "enddate"),
        ("2,7,2025-01-02 00:00:00.000500", "foreign_key", "businessentityid"),
        ("2,7,2025-01-02 00:00:00.000500", "not_null", "rowguid"),
        ("\\N,8,2025-01-01 00:00:00", "foreign_key", "territoryid"),
        ("\\N,8,2025-01-01 00:00:00", "not_null", "businessentityid"),
    ]


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_every_row_is_loaded_or_set_aside_and_loaded_rows_break_no_rule(spark, data_root, scratch_dir, folder):
    root = f"{data_root}/{folder}"
    staging = staging_store(spark, scratch_dir)
    aside = stage_sound_rows(spark, root, staging, TableStore(spark, f"{scratch_dir}/aside"))
    loaded = {t: staging.read(t) for t in STAGING_TABLES}
    counts = [df.agg(F.lit(t).alias("t"), F.count("*").alias("n")) for t, df in full_batches(spark, root).items()]
    for row in reduce(lambda a, b: a.union(b), counts).collect():
        assert row.n == loaded[row.t].count() + (aside[row.t].count() if row.t in aside else 0)
    assert check_row_rules(loaded, STAGING_TABLES).where("violations > 0").isEmpty()
    assert check_foreign_keys(loaded).where("orphans > 0").isEmpty()
    # Orders set aside take their lines with them.
    lost = aside["salesorderheader"].select("salesorderid")
    lines = aside["salesorderdetail"].where(F.exists("broken_rules", lambda r: r.rule == "salesorderid"))
    assert not lines.join(lost, "salesorderid", "left_semi").isEmpty()
