"""The corpus operators against brute force, on small documents made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from spokewise.llm import contamination, html, lines, mixing, near_duplicates, quality, repeated_bytes, repeated_words, sharding
from spokewise.llm.language import UNKNOWN, fit_language_model, identify_language
from spokewise.llm.suffix_array import common_prefixes, suffix_array
from spokewise.llm.suffix_automaton import SuffixAutomaton

SCHEMA = "doc_id long, text string, lang string, source string, size int, shard string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def rows() -> list[tuple]:
    """Copies, near copies, a shared passage, nulls, empty and one-word texts, a repeated row and clashing column names."""
    base, other = words(1, 300), words(2, 200)
    near = base[:100] + ["changed"] + base[101:]
    texts = [" ".join(base), " ".join(near), " ".join(base), " ".join(other), " ".join(words(3, 80) + other[20:90] + words(4, 80)),
             None, "", "word", " ".join(words(5, 4000))]
    out = [(i, t, "en" if i % 2 else None, "a" if i < 6 else None, 7, "x") for i, t in enumerate(texts)]
    return [*out, out[3]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_suffix_array_and_common_prefixes_equal_sorting():
    rng = np.random.default_rng(3)
    for _ in range(150):
        text = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(1, 60)), 0).astype(np.uint8)
        found = suffix_array(text)
        assert found.tolist() == sorted(range(text.size), key=lambda i: text[i:].tolist())
        shared = common_prefixes(text, found, 80)
        for k in range(1, text.size):
            a, b = text[found[k] :].tolist(), text[found[k - 1] :].tolist()
            assert shared[found[k]] == next(i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y)


def test_windows_of_periodic_passages_get_their_first_document():
    rng = random.Random(7)
    for _ in range(40):
        # Two pairs of neighbours agree from the second byte of one passage to nearly the end of the next.
        p, q = ((("".join(rng.choices("abc-", k=rng.randint(1, 60))) * 112)[:112]).encode() for _ in range(2))
        passages, order = list(dict.fromkeys([b"x" + p, q + b"x", b"y" + p, q + b"y"])), rng.sample(range(9), 4)
        first: dict[bytes, int] = {}
        for passage, doc in zip(passages, order, strict=True):
            for k in range(len(passage) - 49):
                first[passage[k : k + 50]] = min(doc, first.get(passage[k : k + 50], doc))
        found = repeated_bytes.first_documents(passages, np.array(order))
        assert [f.tolist() for f in found] == [[first[p[k : k + 50]] for k in range(len(p) - 49)] for p in passages]


def test_automaton_finds_the_least_label_of_every_window():
    rng = np.random.default_rng(4)
    for _ in range(100):
        known, index = [rng.integers(1, 4, 8).tolist() for _ in range(5)], SuffixAutomaton()
        for i, symbols in enumerate(known):
            index.extend(symbols, i)
            index.extend([-1 - i], i)
        index.close()
        query = rng.integers(1, 4, 9).tolist()
        for at, label in enumerate(index.least_labels(query, 3)):
            window = query[at : at + 3]
            assert label == next((i for i, s in enumerate(known) if any(s[k : k + 3] == window for k in range(6))), None)


@pytest.mark.parametrize("remove, by_word", [(repeated_bytes.remove_repeated_bytes, False), (repeated_words.remove_repeated_words, True)])
def test_repeats_equal_a_window_by_window_search(docs, empty, remove, by_word):
    seen, want = {}, {}
    for doc, text, *_ in sorted(rows()[:-1]):
        units = (text or "").encode().split() if by_word else (text or "").encode()
        gone = [False] * len(units)
        for k in range(len(units) - 49):
            window = tuple(units[k : k + 50]) if by_word else units[k : k + 50]
            if seen.setdefault(window, doc) < doc:
                gone[k : k + 50] = [True] * 50
        left = [u for u, g in zip(units, gone, strict=True) if not g]
        want[doc] = (len(units), sum(gone), b" ".join(left) if by_word else bytes(left))
    found = remove(docs).collect()
    assert len(found) == len(rows())
    assert all(want[r.doc_id] == (r.n, r.n_removed, bytes(r.kept)) for r in found)
    assert remove(empty).count() == 0


def test_near_copies_share_a_class_and_others_do_not(docs, empty):
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes == {1: 0, 2: 0}
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 6, 7, 8]
    assert near_duplicates.keep_one_of_each(empty).count() == 0


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_ELEMENTS, 30_000])
def test_large_group_of_unequal_near_copies_has_the_classes_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_ELEMENTS", block)
    rng, base, texts = random.Random(6), words(6, 400), []
    for i in range(300):
        text = list(base)
        for k in rng.sample(range(400), 5 if i == 0 else rng.randint(0, 12)):
            text[k] = f"edit{i}"
        texts.append(text)
    bags = [Counter(zip(*(t[k:] for k in range(5)), strict=False)) for t in texts]
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            shared = sum((bags[a] & bags[b]).values())
            if root[a] != root[b] and shared >= 0.8 * (2 * 396 - shared):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: r for i, r in enumerate(root) if r != i}


def test_signature_estimates_weighted_similarity():
    a, b = Counter({i: 1 + i % 5 for i in range(500)}), Counter({i: 1 + i % 3 for i in range(60, 560)})
    exact = sum((a & b).values()) / sum((a | b).values())
    bags = [(np.array(list(c), dtype=np.uint64), np.array(list(c.values()))) for c in (a, b)]
    slots = near_duplicates.signatures(bags)
    assert abs((slots[0] == slots[1]).mean() - exact) < 0.15


def test_shards_keep_equal_texts_together_and_number_rows_without_gaps(docs, empty):
    found = sharding.assign_shards(docs, shards=3).collect()
    for shard in {r.shard for r in found}:
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    assert len({r.shard for r in found if r.doc_id in (0, 2)}) == 1
    assert sharding.assign_shards(empty).count() == 0


def test_cuts_have_the_least_possible_largest_run():
    rng = np.random.default_rng(5)
    for _ in range(100):
        sizes = rng.integers(0, 20, rng.integers(1, 9))
        cuts = sharding.contiguous_cuts(sizes, 3)
        largest = lambda a, b: max(sizes[:a].sum(), sizes[a:b].sum(), sizes[b:].sum())
        assert cuts[-1] == len(sizes)
        assert largest(*cuts[:2]) == min(largest(a, b) for b in range(len(sizes) + 1) for a in range(b + 1))


def test_targets_share_all_words_and_respect_the_limit():
    assert mixing.source_targets([100, 100, 100]) == pytest.approx([50, 100, 150])
    assert mixing.source_targets([10, 1000, 10]) == pytest.approx([30, 960, 30])
    quotas = mixing.split_quotas(np.array([10, 3, 7]), 4, np.random.default_rng(1))
    assert quotas.sum(axis=0).tolist() == [10, 3, 7] and quotas.sum(axis=1).tolist() == [5, 5, 5, 5]


def test_mix_repeats_itself_and_keeps_columns(docs, empty):
    mixed = [sorted((r.doc_id, r.mix_copy, r.mix_shard) for r in mixing.mix_sources(docs).collect()) for _ in range(2)]
    assert mixed[0] == mixed[1] and max(Counter(r[0] for r in set(mixed[0])).values()) <= 3
    assert mixing.mix_sources(empty).count() == 0


def test_words_taken_add_up_to_the_targets_and_are_shared_by_the_splitting_tree(spark, docs, empty):
    table = [(i, " ".join(["word"] * (1 + i % 7)), "ab"[i % 3 == 0] if i % 5 else None, i) for i in range(6000)]
    found = mixing.words_taken(spark.createDataFrame(table, "doc_id long, text string, source string, times int")).collect()
    sources = {r[0]: r[2] for r in table}
    shares = np.zeros(8)
    for source, weight in (("a", 1), ("b", 2), (None, 3)):
        rows_of = [r for r in found if sources[r.doc_id] == source]
        size = sum(r.size for r in rows_of)
        assert {r.source_size for r in rows_of} == {size}
        assert sum(r.taken for r in rows_of) == pytest.approx(rows_of[0].target, rel=0.01)
        assert rows_of[0].target <= 3 * size
    for r in found:
        assert r.taken == sum(r.shard_words) <= 3 * r.size
        shares += r.shard_words
    assert len(found) == 6000 and shares.max() < 1.2 * shares.min()
    assert mixing.words_taken(docs).count() == len(rows()) and mixing.words_taken(empty).count() == 0


def test_quality_statistics_and_rules(docs, empty):
    assert quality.text_stats("a b c a b c\n#x\n\n#x") == (8, 10, 2, 1, 6)
    assert quality.text_stats("") == (0, 0, 0, 0, 0)
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns and {0, 3} <= {r.doc_id for r in kept.collect()} <= {0, 1, 2, 3, 4, 8}
    assert quality.keep_good_documents(empty).count() == 0


def test_each_kind_of_junk_is_rejected_and_clean_text_is_not(spark):
    # All texts are made up for the test: clean ones, letter-spaced ones, encoded dumps and ones that repeat a part.
    rng = random.Random(8)
    clean = [" ".join(words(100 + i, rng.randint(60, 400))) for i in range(200)]
    titled = [" ".join(words(i, 8)) + "\n" + " ".join(words(i, 8) + words(400 + i, 60)) for i in range(5)]
    spaced = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=100)) for _ in range(5)]
    dumps = [" ".join("".join(rng.choices("0123456789abcdef", k=rng.randint(20, 70))) for _ in range(80)) for _ in range(5)]
    repeating = [" ".join(words(600 + i, 300) + words(600 + i, 300)[:80]) for i in range(5)]
    texts = clean + titled + spaced + dumps + repeating
    judged = quality.judge_quality(spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string"))
    found = {r.doc_id: r.quality for r in judged.select("doc_id", "quality").collect()}
    assert not any(q.base_failed for q in found.values())
    assert [i for i, q in sorted(found.items()) if not q.kept] == list(range(205, 220))


def test_items_are_found_inside_long_documents(spark, docs, empty):
    item = rows()[8][1].split()[2000:2030]
    items = spark.createDataFrame([(1, " ".join(item).upper()), (2, " ".join(words(9, 30))), (3, None), (4, "too short")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in contamination.find_contamination(docs, items).collect()] == [(8, 1)]
    assert [(r.doc_id, r.item_id) for r in contamination.find_contamination(docs, items, block_shingles=20).collect()] == [(8, 1)]
    assert contamination.drop_contaminated(docs, items).count() == len(rows()) - 1
    assert contamination.find_contamination(empty, items).count() == 0


def test_short_items_and_scripts_without_spaces_are_found(spark):
    docs = spark.createDataFrame([(1, "We ask: who wrote Faust? Nobody knew."), (2, "他说今天天气很好我们去公园吧。"), (3, "Who else wrote Faust")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Who wrote Faust?"), (2, "今天天气很好我们去公园"), (3, "公园")], "item_id long, text string")
    found = contamination.find_contamination(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 2), (2, 3)]


def test_items_of_one_template_are_searched_by_what_sets_them_apart(spark):
    template = words(20, 30)
    items = spark.createDataFrame([(i, " ".join(template + words(30 + i, 30))) for i in range(40)], "item_id long, text string")
    sketches = contamination.item_sketches(items).where("in_sketch")
    shared = sketches.groupBy("shingle").count().where("count > 1").count()
    docs = spark.createDataFrame([(1, " ".join(template)), (2, " ".join(words(21, 50) + template + words(33, 30)))], "doc_id long, text string")
    assert shared == 0
    assert [(r.doc_id, r.item_id) for r in contamination.find_contamination(docs, items).collect()] == [(2, 3)]


def test_contamination_equals_counting_every_pair(spark):
    rng = random.Random(11)
    items = {i: words(50 + i, rng.randint(5, 40)) for i in range(15)}
    docs = {}
    for d in range(60):
        text = list(items[d % 15])
        for _ in range(rng.randint(0, 2)):
            text[rng.randrange(len(text))] = "edited"
        docs[d] = words(100 + d, rng.randint(0, 200)) + text + words(200 + d, 20)
    grams = lambda w: {tuple(w[k : k + 5]) for k in range(len(w) - 4)}
    want = {(d, i) for d, text in docs.items() for i, item in items.items() if len(grams(item) & grams(text)) >= 0.8 * len(grams(item))}
    tables = [spark.createDataFrame([(i, " ".join(w)) for i, w in t.items()], f"{key} long, text string") for t, key in ((docs, "doc_id"), (items, "item_id"))]
    assert 15 <= len(want) < 60
    assert {(r.doc_id, r.item_id) for r in contamination.find_contamination(*tables).collect()} == want


def test_items_of_a_word_or_two_are_reported_but_remove_no_document(spark):
    docs = spark.createDataFrame([(1, "It lies in Paris today"), (2, "Nothing here")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Paris")], "item_id long, text string")
    assert contamination.find_contamination(docs, items).count() == 1
    assert contamination.drop_contaminated(docs, items).count() == 2
    assert contamination.drop_contaminated(docs, items, min_words=1).count() == 1


def test_lines_of_a_small_site_and_character_references(spark):
    pages = [(i, "http://two.org/", f"<p>Same &amp; same</p><p>Own {i} &#233;&#x1F600;&nbsp;&nbsp;&lt;b&gt; &unheard; R&D &#xD800;</p>") for i in range(2)]
    pages += [(5, "http://one.org/", "<p>Alone</p>")]
    schema = "page_id long, url string, html string, host int, lines int, n int"
    df = spark.createDataFrame([(*p, 1, 2, 3) for p in pages], schema)
    found = {r.page_id: r.text for r in lines.drop_site_boilerplate(df).collect()}
    assert found == {0: "Own 0 é😀 <b> &unheard; R&D \ufffd", 1: "Own 1 é😀 <b> &unheard; R&D \ufffd", 5: "Alone"}
    assert lines.drop_site_boilerplate(df.limit(0)).count() == 0


def test_site_lines_are_dropped_and_single_ones_stay(spark):
    pages = [(i, f"http://a.org/{i}", f"<nav>Menu</nav><p>Text {i}</p><script>x</script>") for i in range(5)]
    pages += [(5, None, "<nav>Menu</nav>"), (6, "http://b.org", None)]
    found = {r.page_id: r.text for r in lines.drop_site_boilerplate(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Text {i}" for i in range(5)}, 5: "Menu", 6: ""}


def test_main_text_leaves_out_page_furniture():
    page = ("<head><title>T</title></head><body><nav><li>Home</li></nav><div class='ad'>Buy!</div><article><h1>A &amp; B</h1><p><b>One\n two<br>"
            "<p>Three.</article><div id='comments'>Nice</div><footer>(c)</footer></body>")
    assert html.main_text(page) == "A & B One two Three."
    assert html.main_text(None) == html.main_text("<nav>x") == ""


def test_main_text_follows_the_scores_and_not_the_names_of_elements():
    story = "<p>The river rose in the night, and the town woke to water. Nobody had seen it so high; the old bridge held.</p>" * 6
    want = " ".join(["The river rose in the night, and the town woke to water. Nobody had seen it so high; the old bridge held."] * 6)
    teasers = "<article><a>More news</a></article><article><a>Sport today</a></article>"
    assert html.main_text(f"<body><div class='story'>{story}</div>{teasers}</body>") == want
    assert html.main_text(f"<body><div class='content-sidebar-wrap'><main>{story}</main></div><div class='ad'>Buy now.</div></body>") == want
    assert html.main_text(f"<body><main><h2 id='search-algorithms'>Search</h2><div id='navier-stokes'>{story}</div></main></body>") == f"Search {want}"


@pytest.mark.parametrize("start", ["<body>", "<div>", ""])
def test_main_text_of_a_page_without_the_end_of_its_head(start):
    assert html.main_text(f"<html><head><title>T</title>{start}<p>One, two.</p>") == "One, two."


def test_language_is_learned_from_text_alone(spark):
    texts = [(i, " ".join(random.Random(i).choices(["the", "house", "with", "thing"] if i % 2 else ["der", "haus", "und", "ding"], k=20)),
              "en" if i % 2 else "de") for i in range(120)]
    docs = spark.createDataFrame([*texts, (200, None, "en"), (201, "123", None)], "doc_id long, text string, lang string")
    model = fit_language_model(docs, docs.doc_id < 80)
    found = {r.doc_id: r.language for r in identify_language(docs, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in texts)
    assert found[200].lang_pred == found[201].lang_pred == UNKNOWN
