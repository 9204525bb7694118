"""A full staging load that sets bad rows aside instead of failing their table.

Tables load parents before children, and references are checked against the rows
that the parent has loaded.  So a row set aside takes its children with it, down
the whole chain, and what is loaded breaks no rule.  The rows set aside are kept
with all their columns and the rules they break, to be mended and loaded later.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.time import DEFAULT_RUN_TS, local_wall_time
from spokewise.operators.quality import length_rules, row_rules
from spokewise.plans.staging import full_batches
from spokewise.sources.store import TableStore, write_once
from spokewise.specs import FOREIGN_KEYS, TABLES

RULES = "broken_rules"
# The currency feed is accepted or rejected payload by payload before it gets here.
CHECKED_AS_A_WHOLE = "currency"


def landed_text(column: str) -> Column:
    """A value as landed CSV objects write it: \\N for NULL, and six digits for fractions of a second, if there are any."""
    text = F.col(column).cast("string")
    fraction = F.col(column).cast("string").rlike(r"^\d{4}-\d\d-\d\d .*\.")
    return F.coalesce(F.when(fraction, F.rpad(text, 26, "0")).otherwise(text), F.lit("\\N"))


def with_broken_rules(batch: DataFrame, table: str, loaded: dict[str, DataFrame], run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The distinct rows of `batch` with the rules they break, as an array of (family, rule).

    `loaded` holds the loaded rows of every parent.  A reference with a NULL part is exempt.
    """
    rows, rules = batch.distinct(), row_rules(table, run_ts) + length_rules(table)
    for i, fk in enumerate(fk for fk in FOREIGN_KEYS if fk.child == table):
        names = [f"_parent{i}_{k}" for k in range(len(fk.columns))]
        parent = loaded[fk.parent].select(*[F.col(c).alias(n) for c, n in zip(fk.parent_key, names, strict=True)]).distinct()
        rows = rows.join(parent, [F.col(c) == F.col(n) for c, n in zip(fk.columns, names, strict=True)], "left")
        complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in fk.columns])
        rules.append(("foreign_key", ",".join(fk.columns), complete & F.col(names[0]).isNull()))
    broken = [F.when(violated, F.struct(F.lit(family).alias("family"), F.lit(rule).alias("rule"))) for family, rule, violated in rules]
    return rows.select(*[f"`{c}`" for c in batch.columns], F.array_compact(F.array(*broken)).alias(RULES))


def stage_sound_rows(spark: SparkSession, root: str, staging: TableStore, aside: TableStore, run_ts: dt.datetime = DEFAULT_RUN_TS,
                     as_of: dt.date | None = None) -> dict[str, DataFrame]:
    """Write every table's sound rows to `staging` and the others to `aside`; return the latter per table."""
    loaded, found = {}, {}
    for table, batch in full_batches(spark, root, as_of).items():
        if table != CHECKED_AS_A_WHOLE:
            judged = write_once(with_broken_rules(batch, table, loaded, run_ts), f"judged-{table}")
            found[table] = aside.write(table, judged.where(F.size(RULES) > 0))
            batch = judged.where(F.size(RULES) == 0).drop(RULES)
        loaded[table] = staging.write(table, batch.withColumn("created_at", local_wall_time(run_ts)))
    return found


def quarantined_rules(aside: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_key, family, rule) for every rule that a row set aside breaks."""
    frames = []
    for table, rows in aside.items():
        spec = TABLES[table]
        key = F.concat_ws(",", *[landed_text(c) for c in spec.key])
        frames.append(rows.select(F.lit(table).alias("table_name"), key.alias("row_key"), F.inline(RULES)))
    return reduce(DataFrame.unionByName, frames)
