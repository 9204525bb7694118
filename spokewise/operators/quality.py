"""Data-quality checks that count violating rows.

Staging rules (NOT NULL, keys, foreign keys, numeric ranges, code lists,
date order, clock-relative bounds and text lengths) and the warehouse tests
(not-null, unique key, foreign key) each return one row per rule with its
violation count, zeros included, so a caller can fail a run on any non-zero
count.  A rule whose checked value is NULL passes, as a CHECK constraint does.

Row rules of one table are evaluated together in a single aggregation
(`count_if` per rule) and unpivoted.  Key checks group by the key; foreign keys
of all tables are counted per value and grouped with the parents' keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.text import normalized_code, text_length
from spokewise.functions.time import DEFAULT_RUN_TS, ntz
from spokewise.specs import (
    CLOCK_RULES,
    DATE_ORDER_RULES,
    DOMAIN_RULES,
    FOREIGN_KEYS,
    LENGTH_LIMITS,
    RANGE_RULES,
    TABLES,
    RangeRule,
)

Tables = Mapping[str, DataFrame]


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def count_rule_violations(df: DataFrame, table: str, rules: Sequence[tuple[str, Column]],
                          families: Sequence[str] | None = None) -> DataFrame:
    """(table_name, column_name, violations) for each (name, violated) rule, from one aggregation.

    With `families`, one for each rule, the result has the column family too.
    """
    labels = [[F.lit(f).alias("family")] for f in families] if families else [[] for _ in rules]
    aliases = [f"r{i}" for i in range(len(rules))]
    counts = df.agg(*[F.count_if(cond).cast("bigint").alias(a) for a, (_, cond) in zip(aliases, rules)])
    stacked = F.inline(
        F.array(*[F.struct(*label, F.lit(name).alias("column_name"), F.col(a).alias("violations"))
                  for label, a, (name, _) in zip(labels, aliases, rules)])
    )
    return counts.select(F.lit(table).alias("table_name"), stacked)


def passes(pred: Column) -> Column:
    """A CHECK-style predicate holds unless it is false; NULL passes."""
    return F.coalesce(pred, F.lit(True))


# ---- staging rule families -------------------------------------------------


def not_null_rules(table: str, currency_required: Sequence[str] = ("currencycode", "name")) -> list[str]:
    if table == "currency":
        return list(currency_required)
    return TABLES[table].required


def check_not_null(tables: Tables, names: Sequence[str]) -> DataFrame:
    """NULLs in required columns, one row per required column."""
    frames = []
    for t in names:
        cols = not_null_rules(t)
        frames.append(count_rule_violations(tables[t], t, [(c, F.col(f"`{c}`").isNull()) for c in cols]))
    return _union(frames)


def range_violation(rule: RangeRule) -> Column:
    c = F.col(rule.column)
    ok = F.lit(True)
    if rule.low is not None:
        ok = ok & ((c > F.lit(rule.low)) if rule.strict_low else (c >= F.lit(rule.low)))
    if rule.high is not None:
        ok = ok & (c <= F.lit(rule.high))
    return ~passes(ok)


def _by_table(rules, table_of=lambda r: r[0]):
    grouped: dict[str, list] = {}
    for r in rules:
        grouped.setdefault(table_of(r), []).append(r)
    return grouped


def check_ranges(tables: Tables) -> DataFrame:
    """Rows breaking each numeric bound of the staging schema."""
    frames = []
    for t, rules in _by_table(RANGE_RULES, lambda r: r.table).items():
        frames.append(count_rule_violations(tables[t], t, [(r.column, range_violation(r)) for r in rules]))
    return _union(frames)


def domain_violation(column: str, allowed: Sequence[str]) -> Column:
    return ~passes(normalized_code(column).isin(list(allowed)))


def check_domains(tables: Tables) -> DataFrame:
    """Rows whose code is outside its list, ignoring case and trailing blanks."""
    frames = []
    for t, rules in _by_table(DOMAIN_RULES).items():
        frames.append(count_rule_violations(tables[t], t, [(c, domain_violation(c, vals)) for _, c, vals in rules]))
    return _union(frames)


def check_date_order(tables: Tables) -> DataFrame:
    """Rows whose later date precedes its earlier date; named by the later column."""
    frames = []
    for t, rules in _by_table(DATE_ORDER_RULES).items():
        frames.append(count_rule_violations(
            tables[t], t, [(later, ~passes(F.col(later) >= F.col(earlier))) for _, earlier, later in rules]))
    return _union(frames)


def clock_violation(column: str, floor: str, offset: str, run_ts: dt.datetime) -> Column:
    upper = F.to_date(ntz(run_ts) + F.expr(f"INTERVAL {offset}"))
    c = F.col(column)
    return ~passes((c >= F.lit(floor).cast("date")) & (c <= upper))


def check_clock_ranges(tables: Tables, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Employee birth and hire dates between a fixed floor and a bound relative to the run time."""
    frames = []
    for t, rules in _by_table(CLOCK_RULES).items():
        frames.append(count_rule_violations(
            tables[t], t, [(c, clock_violation(c, floor, off, run_ts)) for _, c, floor, off in rules]))
    return _union(frames)


def row_rules(table: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> list[tuple[str, str, Column]]:
    """(family, column, violated) of every rule on single rows of `table`, text lengths aside."""
    rules = [("not_null", c, F.col(f"`{c}`").isNull()) for c in not_null_rules(table)]
    rules += [("range", r.column, range_violation(r)) for r in RANGE_RULES if r.table == table]
    rules += [("domain", c, domain_violation(c, allowed)) for t, c, allowed in DOMAIN_RULES if t == table]
    rules += [("date_order", late, ~passes(F.col(late) >= F.col(early))) for t, early, late in DATE_ORDER_RULES if t == table]
    rules += [("clock_range", c, clock_violation(c, floor, off, run_ts)) for t, c, floor, off in CLOCK_RULES if t == table]
    return rules


def length_rules(table: str) -> list[tuple[str, str, Column]]:
    """(family, column, violated) of every text limit of `table`."""
    return [("length", c, F.coalesce(text_length(F.col(f"`{c}`")) > n, F.lit(False))) for t, c, n in LENGTH_LIMITS if t == table]


def check_row_rules(tables: Tables, names: Sequence[str], run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Every rule on single rows, as (family, table_name, column_name, violations), each table read once."""
    frames = []
    for t in names:
        rules = row_rules(t, run_ts)
        frames.append(count_rule_violations(tables[t], t, [r[1:] for r in rules], [r[0] for r in rules]))
    return _union(frames)


def check_lengths(versions: Tables) -> DataFrame:
    """Text longer than its column's limit (counted without trailing blanks); NULL never violates.

    `versions` holds, per table, the distinct rows to check (all versions of a change log).
    """
    frames = []
    for t, rules in _by_table(LENGTH_LIMITS).items():
        counted = count_rule_violations(
            versions[t], t, [(c, F.coalesce(text_length(F.col(f"`{c}`")) > n, F.lit(False))) for _, c, n in rules])
        limits = versions[t].sparkSession.createDataFrame(
            [(c, n) for _, c, n in rules], "column_name string, max_length int")
        frames.append(counted.join(F.broadcast(limits), "column_name").select(
            "table_name", "column_name", "max_length", "violations"))
    return _union(frames)


def key_violations(batches: DataFrame, key: Sequence[str], batch_cols: Sequence[str]) -> DataFrame:
    """(duplicate_keys, null_keys) over distinct batch rows: keys held by several different
    rows within one batch, and rows with a NULL key part.  One grouping, one aggregation."""
    has_null = reduce(lambda a, b: a | b, [F.col(f"`{k}`").isNull() for k in key])
    per_key = (
        batches.distinct()
        .groupBy(*batch_cols, *[F.col(f"`{k}`") for k in key])
        .agg(F.count("*").alias("_rows"))
    )
    return per_key.agg(
        F.count_if(~has_null & (F.col("_rows") > 1)).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(has_null, F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
    )


def count_orphans(tables: Tables, references: Sequence[tuple[str, Sequence[str], str, Sequence[str]]]) -> DataFrame:
    """(child_table, child_columns, parent_table, orphans) per (child, columns, parent, key columns).

    Each child table is read once for all of its references, which are counted
    per value before they meet the parents' keys, so a value that most rows
    share is one row by then.  Both sides go through one grouping, in which
    orphans are the values without a parent; a join would read the parents
    again for every child table.  The values are dealt out evenly before that
    grouping: millions of keys shuffle as a few megabytes, and adaptive execution
    would group them in one task.  A reference with a NULL part is exempt.
    """
    def keyed(df: DataFrame, wanted: list[tuple[int, Sequence[str]]]) -> DataFrame:
        keys = [F.struct(F.lit(i).alias("ref"), F.array(*[F.col(c).cast("string") for c in cols]).alias("key"))
                for i, cols in wanted]
        return df.select(F.inline(F.array(*keys))).where(F.size(F.array_compact("key")) == F.size("key"))

    numbered = list(enumerate(references))
    children = _by_table(numbered, lambda r: r[1][0])
    parents = _by_table(numbered, lambda r: r[1][2])
    used = _union([keyed(tables[t], [(i, r[1]) for i, r in refs]).groupBy("ref", "key").agg(F.count("*").alias("n"))
                   for t, refs in children.items()])
    known = _union([keyed(tables[t], [(i, r[3]) for i, r in refs]) for t, refs in parents.items()])
    values = used.withColumn("known", F.lit(False)).unionByName(known.withColumn("n", F.lit(0).cast("bigint")).withColumn("known", F.lit(True)))
    tasks = int(used.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = values.repartition(tasks, "ref", "key").groupBy("ref", "key").agg(F.sum("n").alias("n"), F.max("known").alias("known"))
    orphans = values.where(~F.col("known")).groupBy("ref").agg(F.sum("n").alias("n"))
    names = used.sparkSession.createDataFrame(
        [(i, child, ",".join(cols), parent) for i, (child, cols, parent, _) in numbered],
        "ref int, child_table string, child_columns string, parent_table string")
    return names.join(orphans, "ref", "left").select(
        "child_table", "child_columns", "parent_table", F.coalesce("n", F.lit(0)).cast("bigint").alias("orphans"))


def check_foreign_keys(tables: Tables) -> DataFrame:
    """Child rows whose reference has no parent; a reference with a NULL part is exempt."""
    return count_orphans(tables, [(fk.child, fk.columns, fk.parent, fk.parent_key) for fk in FOREIGN_KEYS])


# ---- warehouse tests -------------------------------------------------------

WAREHOUSE_NOT_NULL = [
    ("dim_date", "date_id"), ("dim_currency", "currency_code"),
    ("dim_currency_rate", "currency_rate_id"), ("dim_currency_rate", "nk_currency_rate"),
    ("dim_sales_territory", "sales_teritory_id"), ("dim_sales_territory", "nk_territory"),
    ("dim_ship_method", "ship_method_id"), ("dim_ship_method", "nk_ship_method"),
    ("dim_special_offer", "special_offer_id"), ("dim_special_offer", "nk_special_offer"),
    ("dim_sales_reason", "sales_reason_id"),
    ("dim_sales_person", "sales_person_id"), ("dim_sales_person", "nk_sales_person"),
    ("dim_store", "store_id"), ("dim_store", "nk_store"),
    ("dim_customer", "customer_id"), ("dim_customer", "nk_customer"),
    ("fact_order", "sales_order_id"),
]

WAREHOUSE_KEYS = [
    ("dim_date", "date_id"), ("dim_currency", "currency_code"), ("dim_currency_rate", "currency_rate_id"),
    ("dim_sales_territory", "sales_teritory_id"), ("dim_ship_method", "ship_method_id"),
    ("dim_special_offer", "special_offer_id"), ("dim_sales_reason", "sales_reason_id"),
    ("dim_sales_person", "sales_person_id"), ("dim_store", "store_id"), ("dim_customer", "customer_id"),
    ("fact_order", "sales_order_id"),
]

# (child table, child column, parent table, parent key)
WAREHOUSE_FOREIGN_KEYS = [
    ("fact_order", "order_date", "dim_date", "date_id"),
    ("fact_order", "due_date", "dim_date", "date_id"),
    ("fact_order", "ship_date", "dim_date", "date_id"),
    ("fact_order", "customer_id", "dim_customer", "customer_id"),
    ("fact_order", "sales_person_id", "dim_sales_person", "sales_person_id"),
    ("fact_order", "sales_teritory_id", "dim_sales_territory", "sales_teritory_id"),
    ("fact_order", "ship_method_id", "dim_ship_method", "ship_method_id"),
    ("fact_order", "product_id", "dim_product", "product_id"),
    ("fact_order", "special_offer_id", "dim_special_offer", "special_offer_id"),
    ("dim_currency_rate", "from_currency_code", "dim_currency", "currency_code"),
    ("dim_currency_rate", "to_currency_code", "dim_currency", "currency_code"),
    ("dim_sales_person", "sales_teritory_id", "dim_sales_territory", "sales_teritory_id"),
    ("dim_store", "sales_person_id", "dim_sales_person", "sales_person_id"),
    ("dim_customer", "store_id", "dim_store", "store_id"),
    ("dim_customer", "sales_teritory_id", "dim_sales_territory", "sales_teritory_id"),
]


def warehouse_not_null_tests(models: Tables) -> DataFrame:
    frames = []
    for t, rules in _by_table(WAREHOUSE_NOT_NULL).items():
        frames.append(count_rule_violations(models[t], t, [(c, F.col(c).isNull()) for _, c in rules]))
    return _union(frames)


def unique_key_violations(df: DataFrame, table: str, column: str) -> DataFrame:
    """Rows whose key is NULL plus rows whose key value occurs on more than one row."""
    per_key = df.groupBy(column).count()
    bad = F.when(F.col(column).isNull() | (F.col("count") > 1), F.col("count")).otherwise(F.lit(0))
    return per_key.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "violations")


def warehouse_key_tests(models: Tables) -> DataFrame:
    return _union([unique_key_violations(models[t], t, c) for t, c in WAREHOUSE_KEYS])


def warehouse_foreign_key_tests(models: Tables) -> DataFrame:
    references = [(child, [column], parent, [key]) for child, column, parent, key in WAREHOUSE_FOREIGN_KEYS]
    return count_orphans(models, references).withColumnRenamed("child_columns", "child_column")


def warehouse_tests(models: Tables) -> DataFrame:
    """All warehouse tests as (family, table_name, rule, violations)."""
    nn = warehouse_not_null_tests(models).select(
        F.lit("not_null").alias("family"), "table_name", F.col("column_name").alias("rule"), "violations")
    pk = warehouse_key_tests(models).select(
        F.lit("primary_key").alias("family"), "table_name", F.col("column_name").alias("rule"), "violations")
    fk = warehouse_foreign_key_tests(models).select(
        F.lit("foreign_key").alias("family"), F.col("child_table").alias("table_name"),
        F.col("child_column").alias("rule"), F.col("orphans").alias("violations"))
    return nn.unionByName(pk).unionByName(fk)


class QualityCheckFailed(RuntimeError):
    """A run stopped because checks found violations."""


def fail_on_violations(report: DataFrame, column: str = "violations") -> DataFrame:
    """Raise QualityCheckFailed when any row of a check report has a non-zero count; else return it."""
    failing = report.where(F.col(column) > 0)
    if not failing.isEmpty():
        rows = [r.asDict() for r in failing.limit(20).collect()]
        raise QualityCheckFailed(f"{failing.count()} checks failed, for example {rows}")
    return report
