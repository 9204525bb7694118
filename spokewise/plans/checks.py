"""Staging rule checks over the staged inputs.

Row rules run on the staged content (current state of typed tables, staged
landed tables); key checks run per batch (a day of changes, one landed
object, one currency payload); length checks run on every distinct version.
`run_quality_checks` unions all families into one report that fails the run
on any non-zero count.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.time import DEFAULT_RUN_TS
from spokewise.operators import quality as Q
from spokewise.plans.inputs import StagedInputs
from spokewise.sources.landed import landed_rows
from spokewise.specs import FOREIGN_KEYS, LANDED_TABLES, LENGTH_LIMITS, STAGING_TABLES, TABLES, TYPED_TABLES


class _StagedWithFeed(dict):
    """Staged tables, with the currency feed's elements standing for currency."""

    def __init__(self, inputs: StagedInputs):
        super().__init__()
        self.inputs = inputs

    def __missing__(self, name: str) -> DataFrame:
        df = self.inputs.currency_feed if name == "currency" else self.inputs[name]
        self[name] = df
        return df


def check_not_null(inputs: StagedInputs) -> DataFrame:
    return Q.check_not_null(_StagedWithFeed(inputs), STAGING_TABLES)


def check_ranges(inputs: StagedInputs) -> DataFrame:
    return Q.check_ranges(inputs)


def check_domains(inputs: StagedInputs) -> DataFrame:
    return Q.check_domains(inputs)


def check_date_order(inputs: StagedInputs) -> DataFrame:
    return Q.check_date_order(inputs)


def check_clock_ranges(inputs: StagedInputs, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return Q.check_clock_ranges(inputs, run_ts)


def check_foreign_keys(inputs: StagedInputs) -> DataFrame:
    used: dict[str, list[str]] = {}
    for fk in FOREIGN_KEYS:
        used.setdefault(fk.child, []).extend(fk.columns)
        used.setdefault(fk.parent, []).extend(fk.parent_key)
    return Q.check_foreign_keys({t: inputs.columns(t, *dict.fromkeys(columns)) for t, columns in used.items()})


def key_batches(inputs: StagedInputs, table: str) -> tuple[DataFrame, list[str]]:
    """A table's batches for key checks, and the columns naming the batch."""
    spec = TABLES[table]
    if table in TYPED_TABLES:
        rows = inputs.source(table)
        if spec.change_log:  # rows equal in key and modifieddate are copies
            rows = rows.select(*spec.key, "modifieddate")
        return rows.withColumn("_batch", F.to_date("modifieddate")), ["_batch"]
    if table in LANDED_TABLES:
        rows = landed_rows(inputs.landed, table)
        return rows.select(F.col("object_key").alias("_batch"), *spec.columns), ["_batch"]
    feed = inputs.currency_feed
    return feed.select(
        F.col("data_date").alias("_batch"),
        F.rtrim("currencycode").alias("currencycode"),
        F.col("currencycode").alias("_element_code"),  # codes that differ in trailing blanks are different elements
        "name",
        "modifieddate",
    ), ["_batch"]


def check_primary_keys(inputs: StagedInputs, tables: list[str] | None = None) -> DataFrame:
    frames = []
    for t in tables or STAGING_TABLES:
        batches, batch_cols = key_batches(inputs, t)
        frames.append(Q.key_violations(batches, TABLES[t].key, batch_cols).select(
            F.lit(t).alias("table_name"), "duplicate_keys", "null_keys"))
    return reduce(DataFrame.unionByName, frames)


def length_versions(inputs: StagedInputs) -> dict[str, DataFrame]:
    """Distinct rows of each length-limited table, all versions included.

    Rows equal in key and modifieddate are copies, so distinct (key,
    modifieddate, checked columns) is the set of distinct rows; tables with one
    row per key are distinct already.
    """
    out = {}
    for t in dict.fromkeys(t for t, _, _ in LENGTH_LIMITS):
        spec = TABLES[t]
        src = inputs.source(t)
        cols = [c for tt, c, _ in LENGTH_LIMITS if tt == t]
        if spec.change_log:
            src = src.select(*spec.key, "modifieddate", *[F.col(f"`{c}`") for c in cols]).distinct()
        out[t] = src
    return out


def conform_types(inputs: StagedInputs) -> DataFrame:
    """Over-long text per limited column, counted over every distinct version."""
    return Q.check_lengths(length_versions(inputs))


def run_quality_checks(inputs: StagedInputs, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Every staging rule family as (family, table_name, rule, violations, failed)."""

    def fam(df: DataFrame, family: str, table: str, rule: str, violations: str) -> DataFrame:
        return df.select(
            F.lit(family).alias("family"), F.col(table).alias("table_name"), F.col(rule).alias("rule"),
            F.col(violations).cast("bigint").alias("violations"))

    keys = check_primary_keys(inputs).withColumn(
        "rule", F.coalesce(*[F.when(F.col("table_name") == t, F.lit(",".join(TABLES[t].key)))
                             for t in STAGING_TABLES])
    ).withColumn("violations", F.col("duplicate_keys") + F.col("null_keys"))
    parts = [
        Q.check_row_rules(_StagedWithFeed(inputs), STAGING_TABLES, run_ts).select(
            "family", "table_name", F.col("column_name").alias("rule"), "violations"),
        fam(keys, "primary_key", "table_name", "rule", "violations"),
        fam(check_foreign_keys(inputs), "foreign_key", "child_table", "child_columns", "orphans"),
        fam(conform_types(inputs), "length", "table_name", "column_name", "violations"),
    ]
    return reduce(DataFrame.unionByName, parts).withColumn("failed", F.col("violations") > 0)
