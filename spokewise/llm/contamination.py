"""Benchmark decontamination: short test items found inside long documents.

Test items are grouped into classes by size.  An item's MinHash sketch is made
of its smallest shingle hashes, as many as its size class needs: a document with
the required share of the item's shingles can miss fewer of them than the sketch
holds, so it shares at least one, however long it is.  Shingles that many items
share, such as those of a common template, are taken last, so a document with
the template alone does not become a candidate for every item.  Candidates are
then verified by counting the item's shingles in the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.tables import read_table, unused_name, written

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Letters of scripts that put no spaces between words.
UNSPACED = "".join(rf"\p{{Is{name}}}" for name in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
# Shingles of test items broadcast at once, about 32 MB; larger benchmarks are searched in blocks of items.
BLOCK_SHINGLES = 1_000_000


def _words(text: Column) -> Column:
    """Runs of letters and digits in lower case; scripts written without spaces give a word per character."""
    return F.regexp_extract_all(F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(f"[{UNSPACED}]|[\\p{{L}}\\p{{N}}&&[^{UNSPACED}]]+"), F.lit(0))


def _runs(w: Column, n: int) -> Column:
    return F.transform(F.slice(w, 1, F.greatest(F.size(w) - (n - 1), F.lit(0))),
                       lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, n))))


def shingles(text: Column, short: list[int]) -> Column:
    """Hashes of all runs of five words, and of as many as each number in `short`."""
    # The words are bound once by an outer transform; naming them again would split the text again.
    return F.get(F.transform(F.array(_words(text)), lambda w: F.concat(*(_runs(w, n) for n in [SHINGLE_WORDS, *short]))), F.lit(0))


def item_shingles(text: Column) -> Column:
    """Hashes of all runs of five words; a shorter item is one run of all its words."""
    whole = lambda w: F.coalesce(*(F.when(F.size(w) == n, _runs(w, n)) for n in range(1, SHINGLE_WORDS)), _runs(w, SHINGLE_WORDS))
    return F.get(F.transform(F.array(_words(text)), whole), F.lit(0))


def item_sketches(items: DataFrame, containment: float = MIN_CONTAINMENT) -> DataFrame:
    """(item_id, shingle, n_shingles, in_sketch): the distinct shingles of each item and which of them are searched for."""
    each = items.select("item_id", F.explode(F.array_distinct(item_shingles(F.col("text")))).alias("shingle")).distinct()
    each = each.join(each.groupBy("shingle").agg(F.floor(F.log2(F.count(F.lit(1)))).alias("commonness")), "shingle")
    of_item = Window.partitionBy("item_id")
    sized = each.withColumn("n_shingles", F.count(F.lit(1)).over(of_item))
    size_class = F.ceil(F.log2("n_shingles"))
    sketch_length = F.floor((1 - containment) * F.pow(F.lit(2), size_class) + 1e-9) + 1
    rank = F.row_number().over(of_item.orderBy("commonness", F.xxhash64("shingle", F.lit(1)), "shingle"))
    return sized.withColumn("in_sketch", rank <= sketch_length).drop("commonness")


def find_contamination(docs: DataFrame, items: DataFrame, containment: float = MIN_CONTAINMENT,
                       block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Pairs (doc_id, item_id, n_shingles, n_shared) in which the document holds the share `containment` of the item.

    Items of fewer than five words must occur as a whole.  Null texts match
    nothing.  Repeated rows and repeated passages count once.  Other columns are ignored.
    """
    sketches = written(item_sketches(items, containment), "benchmark-sketches")
    size = F.size(_words(F.col("text")))
    short = [r.n for r in items.select(size.alias("n")).where(F.col("n").between(1, SHINGLE_WORDS - 1)).distinct().collect()]
    blocks = -(-sketches.count() // block_shingles) or 1
    found = None
    for block in range(blocks):
        part = sketches.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        known = part.select("shingle").distinct()
        # What a document shares with no item at all never leaves its task.
        shared = written(docs.select("doc_id", F.explode(shingles(F.col("text"), short)).alias("shingle"))
                         .join(F.broadcast(known), "shingle", "left_semi"), "benchmark-shingles").distinct()
        candidates = shared.join(F.broadcast(part.where("in_sketch")), "shingle").select("doc_id", "item_id").distinct()
        # Only candidates are paired with an item's shingles, so a common shingle costs nothing for the other items.
        verified = (candidates.join(F.broadcast(part), "item_id").join(shared, ["doc_id", "shingle"], "left_semi")
                    .groupBy("doc_id", "item_id", "n_shingles").agg(F.count(F.lit(1)).alias("n_shared"))
                    .where(F.col("n_shared") >= containment * F.col("n_shingles")))
        found = verified if found is None else found.unionByName(verified)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, min_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of `docs` that hold no test item of at least `min_words` words; columns unchanged.

    A shorter item, such as a one-word answer, occurs in documents that never saw
    the benchmark.  find_contamination reports it, but it removes nothing here.
    """
    name = unused_name(docs, "leaking_doc")
    leaking = find_contamination(docs, items.where(F.size(_words(F.col("text"))) >= min_words)).select(F.col("doc_id").alias(name)).distinct()
    return docs.join(leaking, F.col("doc_id") == F.col(name), "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the number of shared shingles."""
    return find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
