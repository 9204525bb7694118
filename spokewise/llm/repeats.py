"""Passages that repeat across documents: where they are, and texts without them.

A window is a fixed number of consecutive symbols, bytes or words.  A window of a
document is a repeat if it also starts in a document with a smaller id.  Every
window is routed by its minimizer, the least hash of the short runs inside it, so
equal windows meet in one shard.  Only passages whose minimizer occurs in several
documents travel, equal ones once, and each shard decides for its passages in
which document each window occurs first.  Where too many different passages share
a minimizer, their windows are dealt again by the minimizers of longer runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.tables import written
from spokewise.llm.words import byte_run_hashes, mix, run_hashes, word_hashes

# Windows of one passage at most; longer stretches with one minimizer are cut.
PASSAGE_WINDOWS = 64
# Documents whose passages a task holds at once.
SLICE = 1000

# A minimizer with more passages than this many shards hold is dealt again by longer runs.
CROWDED_SHARDS = 8


def _stretches(values: np.ndarray) -> np.ndarray:
    """Where each stretch of equal values begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: values.size])


# From distinct passages and the first document of each: the first document of every window of every passage.
FirstDocuments = Callable[[list[bytes], np.ndarray], list[np.ndarray]]


@dataclass(frozen=True)
class Repeats:
    """What a window is made of, and how a shard finds repeated ones."""

    by_word: bool
    window: int
    # Symbols in the runs that minimizers are chosen from.
    run: int
    first_documents: FirstDocuments
    # Bytes of passages that a shard's index holds at once.
    shard_bytes: int

    def minimizers(self, raw: bytes) -> np.ndarray:
        """The minimizer of every window."""
        least = mix(run_hashes(word_hashes(raw), self.run)) if self.by_word else byte_run_hashes(raw, self.run)
        width, length = self.window - self.run + 1, 1
        if least.size < width:
            return np.zeros(0, dtype=np.int64)
        while length < width:
            step = min(length, width - length)
            least = np.minimum(least[:-step], least[step:])
            length += step
        return least.view(np.int64)

    def finer(self) -> Repeats:
        """The same windows dealt by longer runs; in the end a window is its own minimizer."""
        return replace(self, run=(self.run + self.window) // 2 if 2 * self.run < self.window else self.window)

    def passages(self, raw: bytes, wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, bytes]]:
        """(first window, minimizer, content) of every stretch of windows with one of the wanted minimizers, or with any."""
        least = self.minimizers(raw)
        begins = _stretches(least)
        chosen = zip(begins.tolist(), [*begins[1:].tolist(), least.size], least[begins].tolist(), strict=False)
        if wanted is not None:
            among = set(wanted.tolist())
            chosen = [c for c in chosen if c[2] in among]
        units = raw.split() if self.by_word else raw
        for begin, close, minimizer in chosen:
            for start in range(begin, close, PASSAGE_WINDOWS):
                end = min(start + PASSAGE_WINDOWS, close) + self.window - 1
                yield start, minimizer, b" ".join(units[start:end]) if self.by_word else units[start:end]

    def without(self, raw: bytes, starts: Iterable[int], ends: Iterable[int]) -> tuple[int, int, int, bytes]:
        """(symbols, removed symbols, removed stretches, what is left) when windows starting in the spans are removed."""
        units = raw.split() if self.by_word else np.frombuffer(raw, dtype=np.uint8)
        cover = np.zeros(len(units) + 1, dtype=np.int64)
        np.add.at(cover, np.asarray(starts, dtype=np.int64), 1)
        np.add.at(cover, np.asarray(ends, dtype=np.int64) + self.window - 1, -1)
        gone = np.cumsum(cover[:-1]) > 0
        stretches = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
        kept = b" ".join(units[i] for i in np.flatnonzero(~gone)) if self.by_word else units[~gone].tobytes()
        return len(units), int(gone.sum()), stretches, kept


def _shared_minimizers(texts: DataFrame, kind: Repeats) -> DataFrame:
    """(doc_id, wanted): per document the minimizers that other documents have too."""

    def distinct(least: np.ndarray) -> np.ndarray:
        heads = np.sort(least[_stretches(least)])
        return heads[_stretches(heads)]

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("doc_id")  # neighbours with one id compress well in the shuffle
            found = [distinct(kind.minimizers(t.encode("utf-8", "surrogatepass"))) for t in batch["text"]]
            docs = np.repeat(batch["doc_id"].to_numpy(), [len(f) for f in found])
            least = np.concatenate(found) if found else np.zeros(0, dtype=np.int64)
            order = np.argsort(least, kind="stable")
            again = np.zeros(least.size, dtype=bool)
            again[1:] = (least[order][1:] == least[order][:-1]) & (docs[order][1:] != docs[order][:-1])
            shared = again.copy()
            shared[:-1] |= again[1:]
            repeats, known = np.empty_like(again), np.empty_like(again)
            repeats[order], known[order] = again, shared
            # One document per batch speaks for a minimizer that the batch repeats; the others are known to
            # share it and are spread over all tasks, so no passage, however common, gathers its documents.
            yield pd.DataFrame({"least": least, "doc_id": docs, "spread": np.where(repeats, docs, -1), "known": known})

    rows = texts.mapInPandas(gather, "least long, doc_id long, spread long, known boolean")
    spoken = F.expr("min(doc_id) over (partition by least, spread) < max(doc_id) over (partition by least, spread)")
    return rows.withColumn("met", spoken).where("known or met").groupBy("doc_id").agg(F.collect_set("least").alias("wanted"))


def shards(batches: Iterable[pd.DataFrame], size: int, most: float) -> Iterator[tuple[pd.DataFrame, bool]]:
    """The rows of `batches` (least, content), sorted by minimizer, cut into parts of about `size` bytes of content.

    Passages with one minimizer stay together, also where they go on in the next
    batch, and their part is True.  A minimizer with more than `most` bytes is
    crowded: its passages come alone, in any number of parts that are False.
    """
    waiting, crowded = None, None
    for batch in batches:
        if crowded is not None:
            more = batch["least"].to_numpy() == crowded
            if more.any():
                yield batch[more], False
                batch = batch[~more]
            if not len(batch):
                continue
            crowded = None
        waiting = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
        least, start = waiting["least"].to_numpy(), 0
        before = np.append(0, np.cumsum(waiting["content"].map(len).to_numpy(dtype=np.int64)))
        edges = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1, [least.size]])
        for edge, end in zip(edges[:-1], edges[1:], strict=True):
            alone = before[end] - before[edge] > most
            if edge > start and (alone or before[edge] - before[start] >= size):
                yield waiting[start:edge], True
                start = edge
            if alone:
                yield waiting[edge:end], False
                start = end
                crowded = least[edge] if end == least.size else None
        waiting = waiting[start:] if start < least.size else None
    if waiting is not None:
        yield waiting, True


def _first_windows(passages: DataFrame, kind: Repeats) -> DataFrame:
    """(p1, p2, start, end, first): stretches of windows of a passage, named by two hashes, and their first document.

    `passages` (least, content, low, high) holds each passage with the first and last document of a batch that has it.
    """
    # A window that is its own minimizer has one content, so nothing is left to deal.
    most = CROWDED_SHARDS * kind.shard_bytes if kind.run < kind.window else np.inf

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def decide(part: pd.DataFrame) -> pd.DataFrame:
            contents = part["content"].tolist()
            found = kind.first_documents(contents, part["low"].to_numpy())
            sizes = np.array([len(f) for f in found])
            first, of = np.concatenate(found), np.repeat(np.arange(len(found)), sizes)
            place = np.arange(first.size) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            begin = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (of[1:] != of[:-1])]))
            last = np.append(begin[1:], first.size) - 1
            out = pd.DataFrame({"p1": part["p1"].to_numpy()[of[begin]], "p2": part["p2"].to_numpy()[of[begin]],
                                "start": place[begin], "end": place[last] + 1, "first": first[begin]})
            return out[out["first"].to_numpy() < part["high"].to_numpy()[of[begin]]].assign(content=None, high=None)

        for part, together in shards(batches, kind.shard_bytes, most):
            if together:
                yield decide(part)
            else:
                yield part.assign(start=0, end=0, first=part["low"])[["p1", "p2", "start", "end", "first", "content", "high"]]

    distinct = passages.repartition("least").groupBy("least", "content").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    named = distinct.select("least", "content", "low", "high", F.xxhash64("content").alias("p1"), F.hash("content").alias("p2"))
    indexed = written(named.sortWithinPartitions("least").mapInPandas(
        index, "p1 long, p2 int, start int, end int, first long, content binary, high long"), "first-windows")
    decided, crowded = indexed.where("content is null").drop("content", "high"), indexed.where("content is not null")
    if crowded.isEmpty():
        return decided
    finer = kind.finer()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(p1, p2, at, least, content, low, high)
                    for p1, p2, whole, low, high in zip(batch["p1"], batch["p2"], batch["content"], batch["first"], batch["high"], strict=True)
                    for at, least, content in finer.passages(whole)]
            yield pd.DataFrame(rows, columns=["p1", "p2", "at", "least", "content", "low", "high"])

    pieces = crowded.mapInPandas(cut, "p1 long, p2 int, at int, least long, content binary, low long, high long")
    first = _first_windows(pieces.select("least", "content", "low", "high"), finer).withColumnsRenamed({"p1": "q1", "p2": "q2"})
    placed = pieces.select("p1", "p2", "at", F.xxhash64("content").alias("q1"), F.hash("content").alias("q2"))
    return decided.unionByName(placed.join(first, ["q1", "q2"]).select(
        "p1", "p2", (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end"), "first"))


def remove_repeats(docs: DataFrame, kind: Repeats) -> DataFrame:
    """(doc_id, n, n_removed, n_spans, kept) for every row of `docs`: its text without repeated windows.

    `kept` holds the remaining bytes, or the remaining words joined by a space.
    Windows are judged on the input.  A null text is empty.  Rows that repeat a
    doc_id with the same text do not count against each other; rows without a
    doc_id stay whole.  Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # Of equal texts only the first is searched; the others repeat it from start to end.
    hashes = [F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2")]
    firsts = texts.select("doc_id", *hashes).groupBy("h1", "h2").agg(F.min("doc_id").alias("first_copy"), F.max("doc_id").alias("last_copy"))
    copies = (texts.select("doc_id", *hashes).join(firsts.where("first_copy < last_copy"), ["h1", "h2"]).where("doc_id > first_copy")
              .select("doc_id", F.lit(True).alias("copied")).distinct())
    copies = written(copies, "text-copies")
    known = texts.where("doc_id is not null")
    # What only a text and its copies share needs no search.
    wanted = written(_shared_minimizers(known.join(copies, "doc_id", "left_anti"), kind), "shared-minimizers")
    # The texts are dealt by id once; the search and the result read the same shuffle.
    dealt = known.repartition("doc_id")
    searched = dealt.join(wanted, "doc_id")

    def found(part: pd.DataFrame) -> Iterator[tuple[int, int, int, bytes]]:
        for doc, text, least in zip(part["doc_id"], part["text"], part["wanted"], strict=True):
            for at, minimizer, content in kind.passages(text.encode("utf-8", "surrogatepass"), least):
                yield doc, at, minimizer, content

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                yield pd.DataFrame(list(found(batch[at : at + SLICE])), columns=["doc_id", "at", "least", "content"])

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                seen: dict[tuple[int, bytes], list[int]] = {}
                for doc, _, least, content in found(batch[at : at + SLICE]):
                    ends = seen.setdefault((least, content), [doc, doc])
                    ends[:] = min(ends[0], doc), max(ends[1], doc)
                yield pd.DataFrame([(*key, *ends) for key, ends in seen.items()], columns=["least", "content", "low", "high"])

    first = _first_windows(searched.mapInPandas(combine, "least long, content binary, low long, high long"), kind)
    named = (searched.mapInPandas(locate, "doc_id long, at int, least long, content binary")
             .select("doc_id", "at", F.xxhash64("content").alias("p1"), F.hash("content").alias("p2")))
    spans = (named.join(first, ["p1", "p2"]).where("first < doc_id").groupBy("doc_id")
             .agg(F.collect_list(F.col("at") + F.col("start")).alias("starts"), F.collect_list(F.col("at") + F.col("end")).alias("ends")))

    def strip(text: pd.Series, starts: pd.Series, ends: pd.Series, copied: pd.Series) -> pd.DataFrame:
        rows = []
        for t, s, e, whole in zip(text, starts, ends, copied, strict=True):
            raw = t.encode("utf-8", "surrogatepass")
            if whole:
                size = len(raw.split()) if kind.by_word else len(raw)
                s, e = ([0], [size - kind.window + 1]) if size >= kind.window else ([], [])
            rows.append(kind.without(raw, [] if s is None else s, [] if e is None else e))
        return pd.DataFrame(rows, columns=["n", "n_removed", "n_spans", "kept"])

    stripped = F.pandas_udf(strip, "n long, n_removed long, n_spans long, kept binary")
    marked = dealt.join(spans, "doc_id", "left").join(copies, "doc_id", "left")
    unnamed = texts.where("doc_id is null").select("*", *(F.lit(None).cast(marked.schema[c].dataType).alias(c) for c in ("starts", "ends", "copied")))
    return (marked.unionByName(unnamed)
            .select("doc_id", stripped("text", "starts", "ends", F.coalesce("copied", F.lit(False))).alias("r")).select("doc_id", "r.*"))
