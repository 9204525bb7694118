"""Tables that keep every batch they were given until they are compacted.

Rows carry the day of their batch in the column `batch`; a folder may hold many
batches.  A key reads as its row from the latest batch that has it, whichever
columns are NULL there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokewise.operators.merge import latest_per_key
from spokewise.sources.store import TableStore

BATCH = "batch"


class BatchLog(TableStore):
    def append(self, name: str, rows: DataFrame) -> None:
        """Add batches to a table; `rows` hold each key once in each batch."""
        self._save(rows, name, "load", self._next(name))

    def batches(self, name: str) -> DataFrame:
        """The rows of all batches since the last compaction, and of its result."""
        paths = [self.path(name)] if self.versions(name) else []
        paths += [f"{self.root}/{name}/load={n}" for n in self.loads(name)]
        return self.spark.read.parquet(*paths)

    def read(self, name: str) -> DataFrame:
        return latest_per_key(self.batches(name), self.keys[name], BATCH).drop(BATCH)

    def compact(self, name: str) -> tuple[int, int]:
        """Fold all batches into one; return the rows before and after.

        Readers keep to the old folders until the new one is complete, then those
        that this object has written are deleted.
        """
        before = self.batches(name)
        appended = before.count()
        current = self.write(name, latest_per_key(before, self.keys[name], BATCH)).count()
        self.sweep(name)
        return appended, current
