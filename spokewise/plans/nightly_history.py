"""The product history as nightly runs extend it, and its comparison with the one-pass replay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.time import day_bounds, ntz
from spokewise.operators.history import extend_history
from spokewise.plans.dimensions import product_dimension_columns, product_history
from spokewise.sources.store import TableStore
from spokewise.sources.tables import state_as_of
from spokewise.specs import TABLES

HISTORY = "product_history"
NIGHTS = 31


def extend_nightly(store: TableStore, changes: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Extend the stored history by the snapshot of each day from `first` to `last`, and return it.

    Every night starts from what the night before has written, so a stopped run
    goes on from its last night and no plan grows with the number of nights.  A
    store without a history gets the one before `first`.  Days without changed
    rows leave the history as it is, and so do days before its newest version,
    which it has seen already.
    """
    if not store.exists(HISTORY):
        store.write(HISTORY, product_history(changes.where(F.col("modifieddate") < ntz(first))))
    newest = store.read(HISTORY).agg(F.max("valid_from")).first()[0]
    if newest is not None:
        first = max(first, newest.date() - dt.timedelta(days=1))
    span = (F.col("modifieddate") >= ntz(first)) & (F.col("modifieddate") < ntz(day_bounds(last)[1]))
    days = [r[0] for r in changes.where(span).select(F.to_date("modifieddate").alias("day")).distinct().orderBy("day").collect()]
    for day in days:
        snapshot = state_as_of(changes, TABLES["product"], day)
        store.write(HISTORY, extend_history(store.read(HISTORY), snapshot, ["productid"], ["standardcost"], day))
        store.sweep(HISTORY)
    return store.read(HISTORY)


def compare_histories(extended: DataFrame, replayed: DataFrame, first: dt.date) -> DataFrame:
    """One row per version in either history, with whether both hold it with equal values in every column."""
    key = ["nk_product", "valid_from"]
    a, b = (product_dimension_columns(h) for h in (extended, replayed))
    row = F.struct(*[c for c in a.columns if c not in key])
    both = a.select(*key, row.alias("a")).join(b.select(*key, row.alias("b")), key, "full")
    return both.select(*key, "a.valid_to", "a.standard_cost", (F.col("valid_from") > ntz(first)).alias("nightly"),
                       (F.col("a").isNotNull() & F.col("a").eqNullSafe(F.col("b"))).alias("matches"))


def last_change(changes: DataFrame) -> dt.date:
    return changes.agg(F.to_date(F.max("modifieddate"))).first()[0]
