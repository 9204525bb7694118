"""The staged inputs of the warehouse, read from a folder of source tables.

`StagedInputs` presents every staging table as a DataFrame: the current state
of each typed source table, each landed table staged object by object, and
the currency feed.  Nothing is computed until a job uses a table.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from spokewise.functions.time import DEFAULT_RUN_TS
from spokewise.sources.landed import parse_currency_feed, stage_currency, stage_landed
from spokewise.sources.tables import current_state, read_source
from spokewise.specs import LANDED_TABLES, TABLES, TYPED_TABLES


class StagedInputs:
    def __init__(self, spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS):
        self.spark = spark
        self.root = root
        self.run_ts = run_ts
        self._cache: dict[str, DataFrame] = {}

    def source(self, name: str) -> DataFrame:
        """The raw source table (every row state)."""
        return read_source(self.spark, self.root, name)

    @cached_property
    def landed(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/landed_objects.parquet")

    @cached_property
    def currency_feed(self) -> DataFrame:
        return parse_currency_feed(self.landed)

    def table(self, name: str) -> DataFrame:
        """The staged (current) content of a staging table."""
        if name not in self._cache:
            if name in TYPED_TABLES:
                df = current_state(self.source(name), TABLES[name])
            elif name in LANDED_TABLES:
                df = stage_landed(self.landed, name)
            elif name == "currency":
                df = stage_currency(self.currency_feed)
            else:
                raise KeyError(name)
            self._cache[name] = df
        return self._cache[name]

    def columns(self, name: str, *columns: str) -> DataFrame:
        """Some columns of a staging table's content.  Of a change log, the others are not read, shuffled or sorted."""
        if name not in TYPED_TABLES:
            return self.table(name).select(*columns)
        spec = TABLES[name]
        read = dict.fromkeys([*spec.key, *columns, "modifieddate"])
        return current_state(self.source(name).select(*read), spec).select(*columns)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)
