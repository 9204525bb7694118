"""Exact duplicates against a dictionary of whole texts, on small documents made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from spokewise.llm.exact_duplicates import group_copies, group_equal_documents, tagged, take_in, take_snapshot
from spokewise.llm.fuse_filter import build_filter, may_contain

# Columns named like the operator's own work columns.
SCHEMA = "doc_id long, text string, digest string, batch int, row string"


def brute_force(rows) -> list[tuple]:
    """(doc_id, keep_id, group_size, kept, text_sha256) of rows (doc_id, text), sorted."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        even = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups[hashlib.sha256(even.encode()).hexdigest()].append(doc_id)
    out = []
    for digest, ids in groups.items():
        ids.sort(key=lambda i: (i is None, i))
        out += [(i, ids[0], len(ids), k == 0, digest) for k, i in enumerate(ids)]
    return sorted(out, key=repr)


def test_filters_hold_their_keys_and_few_others():
    rng = np.random.default_rng(5)
    others = rng.integers(0, 2**64, 50_000, dtype=np.uint64)
    for size in (0, 1, 2, 7, 300, 20_000):
        keys = rng.integers(0, 2**64, size, dtype=np.uint64)
        built = build_filter(np.concatenate([keys, keys[: size // 2]]))
        assert may_contain(built, keys).all()
        assert may_contain(built, others).mean() < 0.006
    assert len(built) * 8 / size < 10


def test_groups_equal_a_dictionary_of_texts(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a\n\tb", " a b", "a b", "long " * 50_000, *[f"text {k}" for k in range(60)]]
    rows = [(i, rng.choice(texts)) for i in rng.sample(range(10_000), 400)]
    rows += [(20_000 + i, "a b") for i in range(300)]  # a group that holds a third of all rows
    rows += [rows[0], rows[0], (None, "a b"), (None, "only without id"), (None, "only without id")]
    docs = spark.createDataFrame([(i, t, "x", 7, "y") for i, t in rows], SCHEMA).repartition(5)
    for batches in (1, 4):
        found = group_copies(docs, batches)
        assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
        assert sorted((tuple(r) for r in found.collect()), key=repr) == brute_force(rows)


def test_later_batches_are_screened_by_every_snapshot(spark):
    days = [["a", "b", "b"], ["b", "c"], ["a", "c", "d", "d"]]
    snapshots, fresh = [], []
    for k, day in enumerate(days):
        batch = tagged(spark.createDataFrame([(10 * k + i, t) for i, t in enumerate(day)], "doc_id long, text string"))
        texts = take_in(batch, snapshots)
        fresh.append(sorted((r.doc_id, r.copies) for r in texts.where("fresh").collect()))
        snapshots.append(take_snapshot(texts.where("fresh"), batch))
    assert fresh == [[(0, 1), (1, 2)], [(11, 1)], [(22, 2)]]


def test_an_empty_table_gives_no_rows(spark):
    assert group_copies(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_documents_of_the_test_tables(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in group_equal_documents(spark, root).collect()), key=repr) == brute_force(rows)
