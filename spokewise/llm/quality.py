"""Quality rules: hard limits plus robust multivariate outliers per language and source.

Each text becomes a small vector of transformed word statistics.  For every
language and source a minimum-covariance-determinant estimate finds the centre
and spread of the tightest three quarters of the vectors, so junk cannot shift
them, and a text is rejected when its Mahalanobis distance is too large for a
text of its length.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.tables import read_table, unused_name, written

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Share of a group's vectors that its estimate rests on.
COVERAGE = 0.75
MAX_STEPS = 6
# Groups with fewer texts get no estimate of their own and share the one of all texts.
MIN_GROUP = 100
# Least standard deviation of each statistic.  The mean word length of 50 words
# varies by 0.07 from text to text.  Most texts have no symbols and no repeats at
# all, so the spread of these says little, and a first one must not make an outlier.
LEAST_SPREAD = np.array([0.10, 0.07, 0.50, 0.50, 0.60])
# Repeated words that any text may have, such as a title given twice.
FREE_REPEATS = 20
# Squared distance that one in 100,000 normal vectors of four statistics exceeds.
MAX_DISTANCE = 28.5

STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def text_stats(text: str) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, repeated lines, words in repeated 3-word windows) of a text."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # bytes split at the six ASCII white-space characters only
    blanks = sum(text.count(c) for c in " \t\n\x0b\x0c\r")
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > 3:
        windows = list(zip(words, words[1:], words[2:], strict=False))
        counts = Counter(windows)
        if len(counts) < len(windows):
            end = 0
            for i, window in enumerate(windows):
                if counts[window] > 1:
                    repeated += i + 3 - max(i, end)
                    end = i + 3
    return len(words), len(text) - blanks, sum(text.count(c) for c in SYMBOLS), len(lines) - len(set(lines)), repeated


def _stats_of(texts: pd.Series) -> pd.DataFrame:
    rows = [text_stats(t or "") for t in texts]
    return pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"], dtype="int64")


def _stats(text: str = "text") -> Column:
    return F.pandas_udf(_stats_of, STATS)(F.col(text).cast("string"))


def _vector(stats: str) -> list[Column]:
    """Length first, then what is judged given the length; shares are per 100 words, on a log scale."""
    s = F.col(stats)
    words = F.greatest(s["n_words"], F.lit(1)).cast("double")
    share = lambda count: F.log1p(100 * count / words)
    return [F.log(words), F.log(F.greatest(s["word_chars"], F.lit(1)) / words), share(s["n_symbols"]), share(s["n_dup_lines"]),
            share(F.greatest(s["n_repeat_words"] - FREE_REPEATS, F.lit(0)))]


def _group() -> Column:
    """Language and source as one text; a null part is a value of its own."""
    return F.to_json(F.struct(F.col("lang").cast("string").alias("l"), F.col("source").cast("string").alias("s")))


def _base_failed(stats: str) -> Column:
    s = F.col(stats)
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])


def _distance(x: list[Column], centre: Column, root: Column) -> Column:
    """Squared length of the lower-triangular `root` times (x - centre)."""
    d, total, at = [x[i] - centre[i] for i in range(len(x))], F.lit(0.0), 0
    for i in range(len(x)):
        row = F.lit(0.0)
        for j in range(i + 1):
            row = row + root[at] * d[j]
            at += 1
        total = total + row * row
    return total


def _moments(x: list[Column]) -> list[Column]:
    n = len(x)
    return [F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(f"s{i}") for i, c in enumerate(x)),
            *(F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(n) for j in range(i + 1))]


def _estimates(moments: pd.DataFrame, scale: dict[str, float]) -> dict[str, tuple[list[float], list[float]]]:
    """Per group its centre and the inverse Cholesky factor of its covariance, as flat lists.

    With length first, the factor's first row gives the part of the distance
    that length alone explains; the other rows are distances given the length.
    """
    k, out = len(LEAST_SPREAD), {}
    for row in moments.to_dict("records"):
        mean = np.array([row[f"s{i}"] for i in range(k)]) / row["n"]
        cov = np.zeros((k, k))
        for i in range(k):
            for j in range(i + 1):
                cov[i, j] = cov[j, i] = row[f"p{i}_{j}"] / row["n"] - mean[i] * mean[j]
        cov = cov * scale.get(row["g"], 1.0) + np.diag(LEAST_SPREAD**2)
        inverse = np.linalg.inv(np.linalg.cholesky(cov))
        out[row["g"]] = (mean.tolist(), inverse[np.tril_indices(k)].tolist())
    return out


def _model_table(spark: SparkSession, models: dict) -> DataFrame:
    return spark.createDataFrame([(g, c, r) for g, (c, r) in models.items()], "g string, centre array<double>, root array<double>")


def fit_outlier_models(stats: DataFrame) -> DataFrame:
    """One estimate per group from a table (g, x0 ... x4) of group names and vectors.

    Concentration steps: measure every vector against the current estimate,
    keep each group's nearest three quarters, estimate again.  Each step is an
    aggregation; the driver sees one row per language and source.  The empty
    group name holds the estimate of all texts, for groups too small for one.
    """
    spark, k = stats.sparkSession, len(LEAST_SPREAD)
    x = [F.col(f"x{i}") for i in range(k)]
    # The start is as robust as the rest: coordinates within 2 robust deviations of the group's medians.
    groups = stats.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    large = groups.where(F.col("n") >= MIN_GROUP).select("g")
    both = stats.join(large, "g").unionByName(stats.withColumn("g", F.lit("")))
    quartiles = both.groupBy("g").agg(*(F.percentile_approx(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(1000)).alias(f"q{i}")
                                        for i, c in enumerate(x)))
    models = {}
    for row in quartiles.collect():
        q = np.array([row[f"q{i}"] for i in range(k)])
        spread = np.sqrt(((q[:, 2] - q[:, 0]) / 1.349) ** 2 + LEAST_SPREAD**2)
        models[row["g"]] = (q[:, 1].tolist(), np.diag(1 / spread)[np.tril_indices(k)].tolist())
    last: dict[str, int] = {}
    for _ in range(MAX_STEPS if models else 0):
        measured = both.join(_model_table(spark, models), "g").withColumn("d", _distance(x, F.col("centre"), F.col("root")))
        limits = spark.createDataFrame(
            measured.groupBy("g").agg(F.percentile_approx("d", F.lit(COVERAGE), F.lit(1000)).alias("most")).collect(), "g string, most double")
        near = measured.join(limits, "g").where(F.col("d") <= F.col("most")).groupBy("g").agg(*_moments(x)).toPandas()
        # A normal sample cut to its nearest three quarters has a smaller covariance; 1.6 restores five dimensions.
        models = _estimates(near, dict.fromkeys(near["g"], 1.6))
        now = {g: tuple(np.round(c, 3)) for g, (c, _) in models.items()}
        if now == last:
            break
        last = now
    return _model_table(spark, models)


def judge_quality(docs: DataFrame) -> DataFrame:
    """`docs` with a column quality: the five statistics, base_failed, distance and kept.

    Null and empty texts have no words and fail the hard limits.  Repeated rows
    and ties get equal verdicts.  An empty table gives an empty result.
    """
    stats, group = unused_name(docs, "text_stats"), unused_name(docs, "text_group")
    # The statistics of all texts are written once: every step reads a few numbers per text, never the texts.
    vectors = written(docs.select(_group().alias("g"), _stats().alias("s"))
                      .where(~_base_failed("s")).select("g", *(c.alias(f"x{i}") for i, c in enumerate(_vector("s")))), "quality")
    # A later filter on the verdict must not make Spark count every text twice, which it does for deterministic functions.
    counted = F.pandas_udf(_stats_of, STATS).asNondeterministic()(F.col("text").cast("string"))
    return _judged(docs.withColumns({group: _group(), stats: counted}), group, stats,
                   fit_outlier_models(vectors)).drop(group, stats)


def _judged(docs: DataFrame, group: str, stats: str, models: DataFrame) -> DataFrame:
    """Adds the column quality from the columns named by `group` and `stats`."""
    m, own, common = (unused_name(docs, n) for n in ("model_group", "own_model", "common_model"))
    docs = docs.drop("quality")
    # One row per language and source, as counted by fit_outlier_models on the driver.
    named = models.select(F.col("g").alias(m), F.struct("centre", "root").alias(own))
    shared = named.where(F.col(m) == "").select(F.col(own).alias(common))
    x = _vector(stats)
    joined = docs.join(F.broadcast(named), F.col(group) == F.col(m), "left").join(F.broadcast(shared), F.lit(True), "left")
    model = F.coalesce(own, common)
    whole = _distance(x, model["centre"], model["root"])
    by_length = F.pow(model["root"][0] * (x[0] - model["centre"][0]), 2)
    distance = F.coalesce(whole - by_length, F.lit(0.0))
    failed = _base_failed(stats)
    return joined.withColumn("quality", F.struct(F.col(f"{stats}.*"), failed.alias("base_failed"), distance.alias("distance"),
                                                 (~failed & (distance <= MAX_DISTANCE)).alias("kept"))).drop(m, own, common)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that pass the quality rules, with their columns unchanged."""
    verdict = unused_name(docs, "quality_verdict")
    judged = judge_quality(docs.withColumnRenamed("quality", verdict) if "quality" in docs.columns else docs)
    kept = judged.where(F.col("quality.kept")).drop("quality")
    return kept.withColumnRenamed(verdict, "quality") if "quality" in docs.columns else kept


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document, computed from each text once."""
    docs = read_table(spark, root, "documents").select("doc_id", "lang", "source", "text")
    stats = written(docs.select("doc_id", _group().alias("g"), _stats().alias("s")), "quality")
    models = fit_outlier_models(stats.where(~_base_failed("s")).select("g", *(c.alias(f"x{i}") for i, c in enumerate(_vector("s")))))
    return _judged(stats, "g", "s", models).select("doc_id", "quality.*")
