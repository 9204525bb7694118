"""Versioned Parquet tables with appended changes.

A table lives in <root>/<name>/.  A whole write creates the folder v=<n>, a load
of changed rows the folder load=<n>; numbers only grow, and a folder counts once
its _SUCCESS marker exists.  The table is its newest version with the later
loads applied: a changed row replaces the stored row of its key.  So a load costs
what its batch costs, readers never see a half-written folder, and a failed load
leaves the table as it was.  After `COMPACT_AFTER` loads the table is written
whole again, which bounds what a reader has to merge.  Superseded folders stay
for running readers; the platform's retention rules remove them, or `sweep`
those that the same store object has written.

Tables named in `groups` are replaced group by group: such a load has a second
folder, changed=<n>, with the keys of the groups, and all stored rows of these
groups give way to the load's rows, which may be none or repeat.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.merge import latest_per_key
from spokewise.session import run_dir

COMPACT_AFTER = 30


def write_once(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written to the shared work folder and read back, so that several uses compute it once."""
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TableStore:
    """Tables under `root`; `keys` names the key columns of tables that take loads of changed rows.

    `groups` names the columns whose values form the groups of tables that are replaced group by group.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Mapping[str, Sequence[str]] | None = None,
                 groups: Mapping[str, Sequence[str]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys or {}
        self.groups = groups or {}
        self._made: list[tuple[str, int, str]] = []  # table, number and path of every folder written by this object

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _numbers(self, name: str, kind: str, complete: bool = True) -> list[int]:
        p, fs = self._fs(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            base = status.getPath().getName()
            if base.startswith(f"{kind}=") and (not complete or fs.exists(status.getPath().suffix("/_SUCCESS"))):
                out.append(int(base[len(kind) + 1 :]))
        return sorted(out)

    def _next(self, name: str) -> int:
        # Folders of writes that died count too, so they never block a later write.
        return max([0, *(n for kind in ("v", "load", "changed") for n in self._numbers(name, kind, False))]) + 1

    def _save(self, df: DataFrame, name: str, kind: str, number: int) -> str:
        path = f"{self.root}/{name}/{kind}={number}"
        df.write.mode("errorifexists").parquet(path)
        self._made.append((name, number, path))
        return path

    def versions(self, name: str) -> list[int]:
        return self._numbers(name, "v")

    def loads(self, name: str) -> list[int]:
        """The loads that are not yet part of the newest version."""
        newest = max(self.versions(name), default=0)
        return [n for n in self._numbers(name, "load") if n > newest]

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def path(self, name: str) -> str:
        v = self.versions(name)
        if not v:
            raise KeyError(f"no table {name} in {self.root}")
        return f"{self.root}/{name}/v={v[-1]}"

    def read(self, name: str) -> DataFrame:
        if name in self.groups:
            return self.read_with_load(name).drop("load")
        stored, loads = self.spark.read.parquet(self.path(name)), self.loads(name)
        if not loads:
            return stored
        key, table = list(self.keys[name]), f"{self.root}/{name}"
        changes = self.spark.read.option("basePath", table).parquet(*[f"{table}/load={n}" for n in loads])
        changes = latest_per_key(changes, key, "load")
        kept = stored.join(changes.select(*key), key, "left_anti")
        columns = [f"`{c}`" for c in stored.columns]
        return kept.select(*columns).union(changes.select(*columns))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as the next version of `name` and return the written table."""
        return self.spark.read.parquet(self._save(df, name, "v", self._next(name)))

    def load(self, name: str, rows: DataFrame) -> DataFrame:
        """Store changed or new rows, one per key and with every column, and return the table."""
        self._save(rows, name, "load", self._next(name))
        return self.compact(name) if len(self.loads(name)) >= COMPACT_AFTER else self.read(name)

    def compact(self, name: str) -> DataFrame:
        """Write the table with all its loads as one new version."""
        return self.write(name, self.read(name))

    def sweep(self, name: str) -> int:
        """Delete the folders of `name` that its newest version has superseded and this object has written; return how many."""
        newest = max(self.versions(name), default=0)
        superseded = [entry for entry in self._made if entry[0] == name and entry[1] < newest]
        for entry in superseded:
            path, fs = self._fs(entry[2])
            fs.delete(path, True)
            self._made.remove(entry)
        return len(superseded)

    # ---- tables replaced group by group ----

    def read_with_load(self, name: str) -> DataFrame:
        """The rows of a table that is replaced by group, with the number of the load that brought them, 0 for its version."""
        stored, loads = self.spark.read.parquet(self.path(name)).withColumn("load", F.lit(0)), self.loads(name)
        if not loads:
            return stored
        key, table = list(self.groups[name]), f"{self.root}/{name}"
        reader = self.spark.read.option("basePath", table)
        changed = reader.parquet(*[f"{table}/changed={n}" for n in loads]).groupBy(*key).agg(F.max("changed").alias("load"))
        rows = reader.schema(stored.schema).parquet(*[f"{table}/load={n}" for n in loads])
        kept = stored.join(changed, key, "left_anti").select(*[f"`{c}`" for c in stored.columns])
        return kept.unionByName(rows.join(changed, [*key, "load"], "left_semi"))

    def replace_groups(self, name: str, changed: DataFrame, rows: DataFrame) -> int:
        """Replace the groups listed in `changed` by `rows` and return the load's number; all other rows stay as stored."""
        if len(self.loads(name)) >= COMPACT_AFTER:
            self.compact(name)
        number = self._next(name)
        # The keys are complete before the rows make the load count.
        self._save(changed.select(*self.groups[name]).distinct(), name, "changed", number)
        self._save(rows, name, "load", number)
        return number
