"""Main text of pages whose stories, comments and broken markup are made up for the tests."""

import random
import tracemalloc

import pytest

from spokewise.llm.html import extract_main_text, main_text

MENU = "<nav><a>Home</a> <a>News</a></nav>"


def sentences(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(9)) + "." for _ in range(n))


@pytest.mark.parametrize("mark", ["<![foo[bar]]>", "<![]>", "<![if IE]>", "<![endif]>", "<![ x", "<!x>", "<![CDATA[ a > b ]]>", "<!>", "<![", "<!"])
def test_unknown_declarations_end_no_page(mark):
    story = sentences(1, 4)
    assert main_text(f"<body>{MENU}<p>{story}</p>{mark}</body>").startswith(story)


@pytest.mark.parametrize("list_", ['<ol class="commentlist">', '<div id="comment-list">', '<section class="comments-area">', '<div id="comments">', '<ul class="post_comments">'])
@pytest.mark.parametrize(("paragraphs", "comments"), [(2, 10), (2, 100), (10, 30)])
def test_reader_comments_are_left_out(list_, paragraphs, comments):
    story = [sentences(k, 3) for k in range(paragraphs)]
    tag = list_[1:].split()[0]
    item = "li" if tag in ("ol", "ul") else "div"
    said = "".join(f'<{item} class="c{k}"><p>{sentences(100 + k, 2)}</p></{item}>' for k in range(comments))
    for open_, close in (("<article>", "</article>"), ("<div>", "</div>")):
        page = f"<body>{MENU}{open_}{''.join(f'<p>{p}</p>' for p in story)}{close}{list_}{said}</{tag}></body>"
        assert main_text(page) == " ".join(story)


@pytest.mark.parametrize("name", ["has-comments-open", "commentary"])
def test_names_that_only_mention_comments_keep_their_text(name):
    story = sentences(1, 5)
    assert main_text(f'<body>{MENU}<div class="{name}"><p>{story}</p></div></body>') == story


def test_memory_grows_with_the_page():
    peaks = []
    for n in (4_000, 16_000):
        tracemalloc.start()
        assert main_text("<div><i>" * n + sentences(1, 5)) == sentences(1, 5)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 6 * peaks[0]


def test_odd_tables(spark):
    schema = "page_id long, html string, text int, n_chars string"
    assert extract_main_text(spark.createDataFrame([], schema)).count() == 0
    pages = spark.createDataFrame([(1, None, 1, "a"), (1, "", 1, "a"), (None, f"<p>{sentences(2, 3)}", 1, "a")], schema)
    assert [(r.text, r.n_chars) for r in extract_main_text(pages).collect()] == [("", 0), ("", 0), (sentences(2, 3), len(sentences(2, 3)))]
