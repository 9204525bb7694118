"""Contiguous shards of nearly equal size, with equal texts kept together.

Documents are ordered by the hash of their text.  The hash space is cut into a
fixed number of cells, so all copies of a text share a cell and the table of
cell sizes has a fixed length at any corpus size.  The smallest capacity for
which a greedy left-to-right filling needs no more shards than there are is
found by binary search over the cell sizes; the cuts respect it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.tables import read_table, text_or_empty, unused_name

CELL_BITS = 18
SLOT_CELLS = 512


def _ends_of_greedy_fill(prefix: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Where each shard ends when every shard takes as many groups as fit; prefix[i] is the size of the first i groups."""
    ends, start = [], 0
    for _ in range(shards):
        start = int(np.searchsorted(prefix, prefix[start] + capacity, side="right")) - 1
        ends.append(start)
    return ends


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least possible size of the largest of `shards` contiguous runs of the groups."""
    prefix = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    low = max(int(np.max(sizes, initial=0)), -(-int(prefix[-1]) // shards))
    high = int(prefix[-1])
    while low < high:
        middle = (low + high) // 2
        if _ends_of_greedy_fill(prefix, middle, shards)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return low


def contiguous_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Ends of `shards` contiguous runs of groups whose largest is as small as possible.

    Among the cuts that the capacity allows, each is placed where the groups
    left are shared most evenly, so one huge group does not leave others empty.
    """
    sizes = np.asarray(sizes, dtype=np.int64)
    prefix = np.concatenate([[0], np.cumsum(sizes)])
    capacity = smallest_capacity(sizes, shards)
    backwards = _ends_of_greedy_fill(np.concatenate([[0], np.cumsum(sizes[::-1])]), capacity, shards)
    earliest = [len(sizes) - e for e in reversed(backwards[:-1])] + [len(sizes)]
    cuts, start = [], 0
    for k in range(shards):
        latest = int(np.searchsorted(prefix, prefix[start] + capacity, side="right")) - 1
        aim = prefix[start] + (prefix[-1] - prefix[start]) / (shards - k)
        near = int(np.searchsorted(prefix, aim))
        if near > 0 and aim - prefix[near - 1] < prefix[min(near, len(sizes))] - aim:
            near -= 1
        start = max(start, earliest[k], min(near, latest))
        cuts.append(start)
    return cuts


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """`docs` with columns size, shard (0 to shards - 1) and slot (gapless from 0 within a shard).

    Size is the UTF-8 length of the text plus 1.  A null text counts as an
    empty one.  Repeated rows and ties take different slots.  Existing columns
    with the three names are replaced.  An empty table gives an empty result.
    """
    cell, part = unused_name(docs, "text_cell"), unused_name(docs, "slot_cell")
    sized = docs.withColumns({
        "size": F.octet_length(text_or_empty()).cast("long") + 1,
        cell: F.shiftrightunsigned(F.xxhash64(text_or_empty()), 64 - CELL_BITS).cast("int"),
    })
    # At most 2 ** CELL_BITS rows of two numbers reach the driver, whatever the corpus.
    cells = sized.groupBy(cell).agg(F.sum("size").alias("size")).toArrow()
    sizes = np.zeros(1 << CELL_BITS, dtype=np.int64)
    sizes[cells.column(0).to_numpy()] = cells.column(1).to_numpy()
    cuts = contiguous_cuts(sizes, shards)

    shard = sum((F.col(cell) >= end).cast("int") for end in cuts[:-1]) if shards > 1 else F.lit(0)
    # Slots are numbered within small cells of documents, spread by id, and
    # shifted by the rows of the cells before, so no task sorts a whole shard.
    placed = sized.withColumns({"shard": shard, part: F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_CELLS)).cast("int")})
    counts = placed.groupBy("shard", part).agg(F.count(F.lit(1)).alias("slot"))
    before = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    first, s, p = unused_name(placed, "first_slot"), unused_name(placed, "of_shard"), unused_name(placed, "of_cell")
    starts = counts.select(F.col("shard").alias(s), F.col(part).alias(p),
                           F.coalesce(F.sum("slot").over(before), F.lit(0)).alias(first))
    within = Window.partitionBy("shard", part).orderBy("doc_id", cell)
    numbered = placed.withColumn("slot", F.row_number().over(within).cast("long") - 1)
    joined = numbered.join(F.broadcast(starts), (F.col("shard") == F.col(s)) & (F.col(part) == F.col(p)))
    return joined.withColumn("slot", F.col("slot") + F.col(first)).drop(cell, part, first, s, p)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document goes: eight shards of nearly equal bytes, equal texts together."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    narrow = assign_shards(docs.withColumn("text_crc32", F.crc32(text_or_empty().cast("binary"))))
    return narrow.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
