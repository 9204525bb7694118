"""Language identification by averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its character runs, which are hashed
into a fixed number of buckets.  The model is trained in numpy by stochastic
gradient descent on a bounded sample, its scores are calibrated on texts kept
out of training, and a text whose score is below the calibrated limit is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.tables import read_table, unused_name

UNKNOWN = "und"
BUCKETS = 1 << 14
DIMENSIONS = 16
# Training texts: at most this many, as evenly as possible over the languages.
SAMPLE_TEXTS = 3000
EPOCHS = 6
# Accepted texts should be right this often, as measured on the calibration texts.
PRECISION = 0.99


@cache
def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def subword_buckets(text: str | None) -> np.ndarray:
    """Bucket of every run of two to four characters that lies in one word, word ends included."""
    code = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[code]
    code = np.where(letter, code, 0).astype(np.uint64)
    found = []
    for n in (2, 3, 4):
        if len(code) < n:
            break
        last = len(code) - n + 1
        value = np.zeros(last, dtype=np.uint64)
        for k in range(n):
            value = (value + code[k : k + last] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        # Only the ends of a run may lie outside a word.
        inside = letter[:last] | letter[1 : 1 + last] if n == 2 else np.logical_and.reduce([letter[k : k + last] for k in range(1, n - 1)])
        found.append((value[inside] >> np.uint64(50)).astype(np.int64))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.int64)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # bucket by language: embeddings times softmax weights
    temperature: float
    least_score: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score, accepted); a text without letters is of unknown language with score 0."""
        buckets = subword_buckets(text)
        if not buckets.size or not self.languages:
            return UNKNOWN, 0.0, False
        counts = np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        logits = counts[used] @ self.weights[used] / buckets.size / self.temperature
        shares = np.exp(logits - logits.max())
        best = int(np.argmax(shares))
        score = float(shares[best] / shares.sum())
        return self.languages[best], score, score >= self.least_score


def train(features: list[tuple[np.ndarray, np.ndarray]], labels: list[str], seed: int = 5) -> LanguageModel:
    """A model from (buckets, shares) of each text and its language; every fifth text calibrates the scores."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), 1.0, 1.0)
    target = np.array([languages.index(x) for x in labels])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    held, used = (order[::5], np.setdiff1d(order, order[::5])) if len(labels) >= 50 else (order, order)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax = np.zeros((DIMENSIONS, len(languages)))
    steps, step = EPOCHS * len(used), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(used):
            buckets, shares = features[i]
            rate = 1.0 * (1 - step / steps)
            step += 1
            hidden = shares @ embeddings[buckets]
            logits = hidden @ softmax
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[target[i]] -= 1
            back = softmax @ error
            softmax -= rate * np.outer(hidden, error)
            # Shares are small; scaling by the number of buckets keeps embedding steps of useful size.
            embeddings[buckets] -= rate * np.outer(shares * len(buckets) ** 0.5, back)
    weights = embeddings @ softmax
    logits = np.array([features[i][1] @ weights[features[i][0]] for i in held])

    def scores(temperature: float) -> np.ndarray:
        shares = np.exp((logits - logits.max(axis=1, keepdims=True)) / temperature)
        return shares / shares.sum(axis=1, keepdims=True)

    rows = np.arange(len(held))
    grid = np.geomspace(0.02, 20, 60)
    temperature = float(min(grid, key=lambda t: -np.log(scores(t)[rows, target[held]] + 1e-9).mean()))
    shares = scores(temperature)
    best, right = shares.max(axis=1), shares.argmax(axis=1) == target[held]
    falling = np.argsort(-best, kind="stable")
    precise = np.flatnonzero(np.cumsum(right[falling]) >= PRECISION * np.arange(1, len(held) + 1))
    least = float(best[falling[precise[-1]]]) if precise.size else 1.0
    return LanguageModel(languages, weights, temperature, least)


def _features_of(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        found, counts = np.unique(subword_buckets(text), return_counts=True)
        rows.append((found.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)))
    return pd.DataFrame(rows, columns=["buckets", "shares"])


def fit_language_model(docs: DataFrame, usable: Column, sample: int = SAMPLE_TEXTS) -> LanguageModel:
    """A model learned from the text and lang of a bounded sample of the rows where `usable` holds.

    The driver receives at most `sample` sets of hashed features, never texts.
    """
    spread = F.xxhash64("doc_id", F.lit(1))
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", spread.alias("h"))
    # A hash limit leaves a few times the sample per language, so ranking costs the same whatever a language's share.
    limits = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).select("lang", (4.0 * sample / F.col("n")).alias("most"))
    labelled = labelled.join(F.broadcast(limits), "lang").where(F.pmod("h", F.lit(1 << 40)) < F.col("most") * (1 << 40))
    first = Window.partitionBy("lang").orderBy("h", "doc_id")
    chosen = (labelled.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= sample)
              .orderBy("rank", "h", "doc_id").limit(sample).select("doc_id", F.lit(True).alias("chosen")).distinct())
    texts = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").limit(sample)
    rows = texts.select("lang", F.pandas_udf(_features_of, "buckets array<int>, shares array<float>")("text").alias("f")).toArrow()
    found = rows.column("f").combine_chunks()
    features = [(np.asarray(f["buckets"].values), np.asarray(f["shares"].values, dtype=np.float64)) for f in found]
    keep = [i for i, f in enumerate(features) if len(f[0])]
    labels = rows.column("lang").to_pylist()
    return train([features[i] for i in keep], [labels[i] for i in keep])


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` with a column language: lang_pred, score (0 to 1) and accepted, from the column text alone.

    Null texts and texts without a letter are `und`.  Equal texts get equal results.
    """
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "accepted"])

    return docs.withColumn("language", F.pandas_udf(predict, "lang_pred string, score double, accepted boolean")(F.col("text").cast("string")))


def identify_document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held = unused_name(docs, "held_out")
    docs = docs.withColumn(held, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    model = fit_language_model(docs, ~F.col(held))
    return identify_language(docs.drop("lang"), model).select("doc_id", "held_out", "language.*")
