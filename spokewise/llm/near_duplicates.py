"""Near-duplicate documents by BagMinHash signatures.

A text is a bag of five-word shingles.  Each shingle throws points of Poisson
processes, one for each doubling of its weight, onto the slots of a signature,
and every slot keeps its earliest point.  Two bags share a slot's point with a
probability equal to their weighted Jaccard similarity.  Later points than the
signature's worst slot are never drawn, which is what makes this fast.  Bands of
slots propose pairs; the overlap of the two bags is then counted exactly.
Members of large bands are compared in blocks, so that the number of rows stays
far below the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.components import connected_components
from spokewise.llm.tables import read_table, text_or_empty, unused_name, written
from spokewise.llm.words import mix, run_hashes, word_hashes

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# 26 bands of 5 slots propose a pair of similarity 0.8 with probability 0.99997.
BANDS, BAND_SLOTS = 26, 5
SLOTS = BANDS * BAND_SLOTS
# Shingles of several texts are drawn together up to this many, so short texts cost few numpy calls.
CHUNK = 100_000
# Texts whose fingerprints a task holds at once.
SLICE = 500
# Bands with at most this many texts are finished pair by pair, larger ones block by block.
SMALL_BAND = 32
# Bag elements in one side of a block, 4 MB.
BLOCK_ELEMENTS = 1_000_000
# Ids of compared documents broadcast at once, 8 MB; beyond that their bags are found by a shuffle.
BROADCAST_IDS = 1_000_000


def shingle_bag(text: str) -> np.ndarray:
    """Hashes of all runs of five words, repeats included; a shorter text is one shingle."""
    words = word_hashes(text.encode("utf-8", "surrogatepass"))
    return mix(run_hashes(words, min(SHINGLE_WORDS, max(words.size, 1))))


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """One row of slots per bag, given as (distinct shingles, counts)."""
    earliest = np.full((len(bags), SLOTS), np.inf)
    shingles = np.concatenate([b[0] for b in bags])
    weights = np.concatenate([b[1] for b in bags])
    owner = np.repeat(np.arange(len(bags)), [len(b[0]) for b in bags])
    # Level k covers the weights from 2 ** (k - 1) to 2 ** k, level 0 those up to 1.
    levels = np.ceil(np.log2(weights)).astype(np.int64) + 1
    of = np.repeat(np.arange(weights.size), levels)
    level = np.arange(of.size) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width, weight, owner = np.maximum(low, 1.0), weights[of].astype(np.float64), owner[of]
    state = mix(shingles[of] + level.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    time = np.zeros(of.size)
    while state.size:
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(_uniform(state)) / width
        place = mix(state ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        slot = (place >> np.uint64(32)) % np.uint64(SLOTS)
        # A point above the shingle's weight belongs to heavier bags only.
        hit = low + width * ((place & np.uint64(0xFFFFFFFF)).astype(np.float64) * 2.0**-32) < weight
        np.minimum.at(earliest.reshape(-1), owner[hit] * SLOTS + slot[hit].astype(np.int64), time[hit])
        going = time < earliest.max(axis=1)[owner]
        state, time, low, width, weight, owner = (x[going] for x in (state, time, low, width, weight, owner))
    return earliest


def _fingerprints(texts: pd.Series) -> pd.DataFrame:
    """Band hashes, and the bag with every repeat of a shingle as an element of its own, as 32-bit hashes."""
    bands: list = [None] * len(texts)
    elements: list = [None] * len(texts)
    waiting: list[tuple[int, np.ndarray, np.ndarray]] = []

    def sign() -> None:
        slots = signatures([(s, c) for _, s, c in waiting]).view(np.uint64).reshape(len(waiting), BANDS, BAND_SLOTS)
        hashes = np.zeros(slots.shape[:2], dtype=np.uint64)
        for k in range(BAND_SLOTS):
            hashes = mix(hashes * np.uint64(31) + slots[:, :, k])
        hashes = mix(hashes + np.arange(BANDS, dtype=np.uint64))
        for (i, _, _), row in zip(waiting, hashes, strict=True):
            bands[i] = row.view(np.int64)
        waiting.clear()

    size = 0
    for i, text in enumerate(texts):
        bag = shingle_bag(text) if text else np.zeros(0, dtype=np.uint64)
        if bag.size:
            found, counts = np.unique(bag, return_counts=True)
            repeat = np.arange(bag.size) - np.repeat(np.cumsum(counts) - counts, counts)
            elements[i] = np.sort((mix(np.repeat(found, counts) + repeat.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32).view(np.int32))
            waiting.append((i, found, counts))
            size += found.size
            if size > CHUNK:
                sign()
                size = 0
    if waiting:
        sign()
    return pd.DataFrame({"bands": bands, "bag": elements})


def _judge(pairs: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """`pairs` (a, b) with the column similar: whether the bags' weighted Jaccard similarity reaches the limit."""
    pairs = written(pairs, "candidate-pairs")
    compared = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    if compared.count() <= BROADCAST_IDS:
        bags = bags.join(F.broadcast(compared), "doc_id", "left_semi")
    for side in ("b", "a"):
        pairs = pairs.join(bags.select(F.col("doc_id").alias(side), F.col("bag").alias(f"bag_{side}")), side)
    less, more = F.least(F.size("bag_a"), F.size("bag_b")), F.greatest(F.size("bag_a"), F.size("bag_b"))
    shared = F.size(F.array_intersect("bag_a", "bag_b"))
    # Bags of too different size cannot reach the limit and are not compared.
    similar = F.when(less >= similarity * more, shared >= similarity * (less + more - shared)).otherwise(False)
    return pairs.select("a", "b", similar.alias("similar"))


def links_in_block(ids: np.ndarray, bags: list[np.ndarray], unlike: np.ndarray, left: np.ndarray, right: np.ndarray,
                   similarity: float) -> list[tuple[int, int]]:
    """Links that connect the unlike texts of `left` with all texts of `right` they resemble, directly or through others.

    The texts that are not `unlike` are known to be connected with each other.
    """
    sizes = np.array([b.size for b in bags])
    order = np.argsort(sizes, kind="stable")
    ids, sizes, unlike, left, right = (x[order] for x in (ids, sizes, unlike, left, right))
    elements = np.unique(np.concatenate([bags[i] for i in order]), return_inverse=True)[1]
    owner = np.repeat(np.arange(ids.size), sizes)
    # A text whose elements are mostly its own resembles no other; without it, others may stand alone too.
    while True:
        common = np.bincount(elements)[elements] > 1 if elements.size else np.zeros(0, dtype=bool)
        elements, owner = elements[common], owner[common]
        possible = np.bincount(owner, minlength=ids.size) >= similarity * sizes
        if possible[owner].all():
            break
        elements, owner = elements[possible[owner]], owner[possible[owner]]
    compared = np.flatnonzero(right & possible)
    of_right = right[owner]
    elements_right, ends = elements[of_right], np.cumsum(np.bincount(owner[of_right], minlength=ids.size)[compared])
    ends, sizes_right = np.append(0, ends), sizes[compared]
    starts = np.searchsorted(owner, np.arange(ids.size + 1))
    group = np.where(unlike, np.arange(ids.size), -1)
    held = np.zeros(elements.max(initial=0) + 1, dtype=bool)
    links = []
    for i in np.flatnonzero(left & unlike & possible):
        # Bags of too different size cannot reach the limit.
        low, high = np.searchsorted(sizes_right, similarity * sizes[i]), np.searchsorted(similarity * sizes_right, sizes[i], side="right")
        if (group[compared[low:high]] == group[i]).all():
            continue
        own = elements[starts[i] : starts[i + 1]]
        held[own] = True
        counts = np.append(0, np.cumsum(held[elements_right[ends[low] : ends[high]]]))
        held[own] = False
        shared = np.diff(counts[ends[low : high + 1] - ends[low]])
        similar = compared[low:high][shared >= similarity * (sizes[i] + sizes_right[low:high] - shared)]
        groups, at = np.unique(group[similar], return_index=True)
        for other, k in zip(groups, similar[at], strict=True):
            if other != group[i]:
                links.append((int(ids[i]), int(ids[k])))
        group[np.isin(group, groups)] = group[i]
    return links


def _links_of_large_bands(led: DataFrame, unlike: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between members of large bands that are unlike their band's first document and all other members.

    Bands with the same first document are searched as one.  Members are dealt
    to parts of limited size, and each pair of parts is compared in a task.
    """
    members = led.select("a", "doc_id").distinct().join(unlike.withColumn("unlike", F.lit(True)), ["a", "doc_id"], "left")
    members = written(members.select("a", "doc_id", F.coalesce("unlike", F.lit(False)).alias("unlike"))
                      .join(bags.select("doc_id", F.size("bag").alias("size")).distinct(), "doc_id"), "large-bands")
    parts = (members.groupBy("a").agg(F.ceil(F.sum("size") / BLOCK_ELEMENTS).cast("int").alias("parts"), F.max("unlike").alias("open"))
             .where("open").select("a", "parts"))
    dealt = members.drop("size").join(parts, "a").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    as_right = F.transform(every, lambda k: F.struct(k.alias("i"), F.col("part").alias("j")))
    as_left = F.transform(every, lambda k: F.struct(F.col("part").alias("i"), k.alias("j")))
    cells = F.when(F.col("unlike"), F.array_union(as_right, as_left)).otherwise(as_right)

    def links(key: tuple, cell: pd.DataFrame) -> pd.DataFrame:
        part = cell["part"].to_numpy()
        found = links_in_block(cell["doc_id"].to_numpy(), list(cell["bag"]), cell["unlike"].to_numpy(), part == key[1], part == key[2], similarity)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return (dealt.join(bags, "doc_id").select("a", "doc_id", "unlike", "part", "bag", F.explode(cells).alias("cell"))
            .groupBy("a", "cell.i", "cell.j").applyInPandas(links, "a long, b long"))


def near_duplicate_classes(docs: DataFrame, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(doc_id, class_id) for every document that repeats or resembles one with a smaller id.

    A class is everything connected by equal texts or by weighted Jaccard
    similarities of at least `similarity`; class_id is its smallest doc_id.
    Documents alone in their class have no row, and texts without a word or an
    id are never in one.  Repeated rows count as one document.
    """
    known = docs.where(F.col("doc_id").isNotNull()).select("doc_id", text_or_empty().alias("text"))
    hashed = known.select("doc_id", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"), "text")

    def fingerprint(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch[at : at + SLICE].reset_index(drop=True)
                yield pd.concat([part[["doc_id", "h1", "h2"]], _fingerprints(part["text"])], axis=1)

    table = written(hashed.mapInPandas(fingerprint, "doc_id long, h1 long, h2 long, bands array<long>, bag array<int>")
                    .where(F.col("bands").isNotNull()), "fingerprints")
    first = table.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"))
    copies = written(table.select("doc_id", "h1", "h2").join(first, ["h1", "h2"]).where("doc_id > first")
                     .select(F.col("doc_id").alias("b"), F.col("first").alias("a")).distinct(), "exact-copies")
    # Copies are represented by the first of them; only different texts are compared.
    texts = table.join(copies.select(F.col("b").alias("doc_id")), "doc_id", "left_anti")
    bags, members = table.select("doc_id", "bag"), texts.select("doc_id", F.explode("bands").alias("band"))
    # Each member of a band is compared with the band's first document.
    lead = members.groupBy("band").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    led = written(members.join(lead, "band"), "bands")
    pairs = led.where("doc_id > a").select("a", F.col("doc_id").alias("b")).distinct()
    judged = written(_judge(pairs, bags, similarity), "judged-pairs")
    # Members unlike it meet all others of the band, those that matched it included.
    unlike = judged.where("not similar").select("a", F.col("b").alias("doc_id"))
    small = led.where(F.col("n") <= SMALL_BAND)
    pairs = (small.join(unlike, ["a", "doc_id"], "left_semi").join(small.select("band", F.col("doc_id").alias("other")), "band")
             .where("doc_id != other").select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()
             .join(judged.select("a", "b"), ["a", "b"], "left_anti"))
    linked = (copies.select("a", "b").unionByName(judged.where("similar").select("a", "b"))
              .unionByName(_judge(pairs, bags, similarity).where("similar").select("a", "b"))
              .unionByName(_links_of_large_bands(led.where(F.col("n") > SMALL_BAND), unlike, bags, similarity)))
    return connected_components(linked).select(F.col("node").alias("doc_id"), F.col("root").alias("class_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each class of near duplicates, the one with the smallest id; columns unchanged."""
    name, text_hash = unused_name(docs, "near_copy"), unused_name(docs, "text_hash")
    copies = near_duplicate_classes(docs).select(F.col("doc_id").alias(name))
    return (docs.join(copies, F.col("doc_id") == F.col(name), "left_anti")
            .withColumn(text_hash, F.xxhash64(text_or_empty())).dropDuplicates(["doc_id", text_hash]).drop(text_hash))


def classify_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the class of near duplicates that it belongs to, its own where it is alone."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    classes = near_duplicate_classes(docs)
    return docs.select("doc_id").join(classes, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
