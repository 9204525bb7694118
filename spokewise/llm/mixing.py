"""Mixing sources to target weights through a hypergeometric splitting tree.

Every source is cut into blocks of documents by a hash of their id.  A source's
target decides how many of its blocks the mix draws, repeats included.  The
drawn block counts of all sources are split between the output shards by
recursive multivariate-hypergeometric draws, so each shard holds a random but
exact quota of every source, as if the whole mix had been shuffled.  Each
source's blocks are then dealt to the shards in a permuted order without
overlap, and documents are shuffled inside their shard only.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.tables import count_words, read_table, unused_name, written

BLOCKS = 1024
MAX_PASSES = 3
# Draws of at most this many blocks are broadcast; more are joined by a shuffle.
BROADCAST_DRAWS = 1_000_000


def source_targets(sizes: Sequence[int], weights: Sequence[float] = (1, 2, 3), most: float = MAX_PASSES) -> list[float]:
    """Target size per source: weights repeat along the sources and share the total of all sizes.

    No target exceeds `most` times its source's size; what is cut off is shared
    again by weight among the other sources until none is above its limit.
    """
    size = np.asarray(sizes, dtype=float)
    weight = np.resize(np.asarray(weights, dtype=float), size.size)
    target, full = np.zeros(size.size), size <= 0
    while not full.all():
        left = size.sum() - (most * size[full]).sum()
        target = np.where(full, most * size, left * weight / weight[~full].sum())
        above = ~full & (target > most * size)
        if not above.any():
            return target.tolist()
        full |= above
    return (most * size).tolist()


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks per shard and source: halve the shards recursively, drawing each half's share without replacement."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def choose_blocks(sizes: np.ndarray, target: float, order: np.ndarray) -> np.ndarray:
    """How often each block is drawn so that the words taken come near `target`.

    Every block is drawn as often as the target holds the whole source; blocks
    in permuted order that still fit fill up the rest, and one more is drawn if
    that brings the sum nearer.
    """
    total = int(sizes.sum())
    if total == 0:
        return np.zeros(len(sizes), dtype=np.int64)
    passes = int(target / total + 1e-9)
    draws, rest = np.full(len(sizes), passes, dtype=np.int64), target - passes * total
    for i in order:
        if sizes[i] <= rest:
            draws[i] += 1
            rest -= sizes[i]
    unused = np.flatnonzero((draws == passes) & (sizes > 0))
    if passes < MAX_PASSES and unused.size:
        i = unused[np.argmin(sizes[unused])]
        if abs(rest - sizes[i]) < rest:
            draws[i] += 1
    return draws


def _source_key():
    """Text key of a source that keeps a null apart from every value and sorts it last."""
    return F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col("source").cast("string")))


def plan_mix(docs: DataFrame, shards: int = 8, weights: Sequence[float] = (1, 2, 3), seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """(blocks, draws): every block with its source's size and target, and one row per draw of a block with the shard that takes it.

    The driver holds one row per source.  Block tables stay on the executors,
    at most `BLOCKS` rows per source whatever the source's share of the corpus.
    """
    spark = docs.sparkSession
    blocks = written(
        docs.select(_source_key().alias("source_key"), F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).alias("block"),
                    count_words().alias("words"))
        .groupBy("source_key", "block").agg(F.sum("words").alias("words")), "mix-blocks")
    sizes = blocks.groupBy("source_key").agg(F.sum("words").alias("source_size")).orderBy("source_key").toPandas()
    sizes["target"] = source_targets(sizes["source_size"].tolist(), weights)
    schema = "source_key string, source_size long, target double"
    sources = spark.createDataFrame(sizes.values.tolist(), schema)

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        rng = np.random.default_rng([seed, *rows["source_key"].iloc[0].encode()])
        order = rng.permutation(len(rows))
        draws = choose_blocks(rows["words"].to_numpy(), float(rows["target"].iloc[0]), order)
        return rows[["source_key", "block", "source_size", "target"]].assign(draws=draws)

    drawn = written(blocks.join(sources, "source_key").groupBy("source_key")
                    .applyInPandas(draw, "source_key string, block long, source_size long, target double, draws long"), "mix-draws")
    counts = drawn.groupBy("source_key").agg(F.sum("draws").alias("n")).orderBy("source_key").toPandas()
    quotas = split_quotas(counts["n"].to_numpy(dtype=np.int64), shards, np.random.default_rng(seed))
    dealt = spark.createDataFrame([(k, quotas[:, i].tolist()) for i, k in enumerate(counts["source_key"])],
                                  "source_key string, quotas array<long>")

    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        rng = np.random.default_rng([seed + 1, *rows["source_key"].iloc[0].encode()])
        block = rng.permutation(np.repeat(rows["block"].to_numpy(), rows["draws"].to_numpy()))
        shard = np.repeat(np.arange(shards), np.asarray(rows["quotas"].iloc[0]))
        copy = pd.Series(block).groupby(block).cumcount()
        return pd.DataFrame({"source_key": rows["source_key"].iloc[0], "block": block, "mix_copy": copy, "mix_shard": shard})

    draws = drawn.select("source_key", "block", "draws").join(dealt, "source_key").groupBy("source_key").applyInPandas(
        deal, "source_key string, block long, mix_copy int, mix_shard int")
    draws = written(draws, "mix-deal")
    return drawn.drop("draws"), F.broadcast(draws) if int(counts["n"].sum()) <= BROADCAST_DRAWS else draws


def _with_block(docs: DataFrame, key: str, block: str, seed: int) -> DataFrame:
    return docs.withColumns({key: _source_key(), block: F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS))})


def mix_sources(docs: DataFrame, shards: int = 8, weights: Sequence[float] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """The mixed corpus: a row of `docs` for each time it is drawn, with mix_copy, mix_shard and mix_order.

    Rows are partitioned by output shard and shuffled inside it by mix_order.
    Reruns give the same mix.  Null sources form one source, which sorts last;
    a source without words is left out; an empty table gives an empty mix.
    """
    _, draws = plan_mix(docs, shards, weights, seed)
    docs = docs.drop("mix_copy", "mix_shard", "mix_order")
    key, block = unused_name(docs, "mix_source"), unused_name(docs, "mix_block")
    draws = draws.withColumnsRenamed({"source_key": key, "block": block})
    mixed = _with_block(docs, key, block, seed).join(draws, [key, block]).drop(key, block)
    mixed = mixed.withColumn("mix_order", F.xxhash64("doc_id", "mix_copy", F.lit(seed + 2)))
    return (mixed.repartition("mix_shard", F.pmod("mix_order", F.lit(256)))
            .sortWithinPartitions("mix_shard", "mix_order"))


def words_taken(docs: DataFrame, shards: int = 8, weights: Sequence[float] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """(doc_id, size, source_size, target, taken, shard_words): the words that the mix takes of every row of `docs`.

    shard_words holds the words that each output shard takes, as the splitting
    tree dealt them; taken is their sum, repeats included.  Null texts have no
    words.  Repeated rows are taken alike.  Other columns are ignored.
    """
    blocks, draws = plan_mix(docs, shards, weights, seed)
    dealt = draws.groupBy("source_key", "block").agg(
        F.array(*(F.count(F.when(F.col("mix_shard") == i, 1)) for i in range(shards))).alias("times"))
    # One join by source and block: a source with much of the corpus is spread over its blocks.
    blocks = blocks.join(dealt, ["source_key", "block"], "left")
    sized = _with_block(docs, "source_key", "block", seed).select("doc_id", "source_key", "block", count_words().alias("size"))
    times = F.coalesce("times", F.array_repeat(F.lit(0).cast("long"), shards))
    return (sized.join(blocks, ["source_key", "block"])
            .withColumn("shard_words", F.transform(times, lambda n: n * F.col("size")))
            .select("doc_id", "size", "source_size", "target",
                    F.aggregate("shard_words", F.lit(0).cast("long"), lambda a, b: a + b).alias("taken"), "shard_words"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes, in all and for each of eight shards."""
    return words_taken(read_table(spark, root, "documents").select("doc_id", "source", "text"))
