"""The whole corpus pipeline on a small corpus made up for the test."""

import random

import corpus_pipeline


def test_stages_remove_junk_copies_and_test_items_and_shard_the_rest(spark, scratch_dir):
    rng = random.Random(1)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))
    clean = [text(rng.randint(80, 300)) for _ in range(150)]
    item = text(40)
    odd = ["", None, "too short", clean[0], clean[1] + " end", text(100) + " " + item, " ".join(["# | $"] * 100)]
    rows = [(i, t, "en", "ab"[i % 2]) for i, t in enumerate(clean + odd)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    ids = {r.doc_id for r in found}
    # The mix takes source a once or less and source b more often, so only removals are certain.
    assert ids <= set(range(150)) and len(ids) > 100
    for shard in range(8):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
