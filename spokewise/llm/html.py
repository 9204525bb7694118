"""Main text of web pages by tag-path ratios.

Text nodes are grouped by their path of tags and classes from the root.  A path
that carries much text and punctuation per node is prose; menus, buttons and
labels are many nodes of little text.  The scores of paths are smoothed over the
section that holds them, so a heading or a one-word paragraph stands or falls with
its article.  What an element is called, such as article, nav or "sidebar", weighs
its section's score but never decides alone.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.tables import read_table

# Elements whose text is not part of the page's running text.
SKIPPED = frozenset("button embed head iframe noscript object script select style svg template textarea".split())
# Elements that a head can hold; any other ends it.
OF_HEAD = frozenset("base link meta noscript object script style template title".split())
# Elements that start and end a block of text.
BLOCKS = frozenset(("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
                    " header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul").split())
SECTIONS = frozenset("article body div main section td".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Names in a class, id or role that speak for page furniture.
FURNITURE = re.compile(
    r"(?i)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|masthead|menu|nav|navbar|navigation"
    r"|newsletter|notices?|popup|promo\w*|related|respond|search|share|sidebar|social|sponsor\w*|subscribe|toolbar|widget)")
# Names of readers' comments as a whole, in one word or several; "comments-open" or "commentary" are none.
COMMENTS = re.compile(
    r"(?i)(?:(?:post|reader|the|user)[_-]?)?comments?(?:[_-]?(?:area|block|body|box|container|content|form|items?|list|replies|section|text|threads?|wrap(?:per)?|\d+))*")
FURNITURE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Factors on a section's score: for an article or main element, for furniture by tag, by a whole name and by a part of a class name.
ARTICLE, BY_TAG, BY_NAME, BY_PART = 8.0, 1 / 20_000, 1 / 200, 1 / 4
PUNCTUATION = re.compile(r"[.,;:!?…。，、؟।]")
# Share of the best section's score below which a path is not main text.
LEAST_SHARE = 0.3
# Score of one neutral character; a page whose best section has less is all furniture.
LEAST_SCORE = 1.0


def _name_weight(tag: str, attrs: list[tuple[str, str | None]]) -> float:
    """What the class, id and role of a grouping element say about its text."""
    if tag not in BLOCKS or tag in ("html", "body", "article", "main", "p", "h1", "h2", "h3", "h4", "h5", "h6"):
        return 1.0
    weight = 1.0
    for key, value in attrs:
        if value and key in ("class", "id", "role"):
            for name in value.split():
                if FURNITURE.fullmatch(name) or COMMENTS.fullmatch(name):
                    return BY_NAME
                if key == "class" and any(map(FURNITURE.fullmatch, re.split("[_-]", name))):
                    weight = BY_PART
    return weight


class _Element(NamedTuple):
    tag: str
    path: int  # the number of its tag path
    section: tuple[int, float]  # path and weight of the section that holds its text
    in_article: bool
    skipped: bool


ROOT = _Element("", 0, (0, 1.0), False, False)


class _Nodes(HTMLParser):
    """Collects (block number, section, tag path, text) of every text node that is not skipped."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.block = 0
        self.nodes: list[tuple[int, tuple[int, float], int, str]] = []
        # Each path is its parent's number and one more tag, so that deep pages take no more room than their markup.
        self.paths: dict[tuple[int, str], int] = {}

    def parse_html_declaration(self, i):
        # As browsers do, "<![" is a comment up to the next ">", but for CDATA, which ends with "]]>".
        if self.rawdata.startswith("<![", i) and not self.rawdata.startswith("<![CDATA[", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def _close(self, depth: int) -> None:
        del self.open[depth:]
        self.block += 1

    def _end_head(self) -> None:
        tags = [e.tag for e in self.open]
        if "head" in tags:
            self._close(tags.index("head"))

    def handle_starttag(self, tag, attrs):
        if tag == "body" or tag not in OF_HEAD and self.open and self.open[-1].tag == "head":
            self._end_head()
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            self.block += tag == "hr"
            return
        if tag in BLOCKS:
            self.block += 1
            # A block ends an open paragraph; an item or cell ends the one before it.
            ends = ("p", tag) if tag in ("li", "dd", "dt", "tr", "td", "th") else ("p",)
            for depth in range(len(self.open) - 1, -1, -1):
                name = self.open[depth].tag
                if name in ends:
                    self._close(depth)
                    break
                if name in BLOCKS:
                    break
        above = self.open[-1] if self.open else ROOT
        step = tag + "".join(f".{v}" for k, v in attrs if k == "class" and v)
        path = self.paths.setdefault((above.path, step), len(self.paths) + 1)
        weight = _name_weight(tag, attrs)
        if tag in FURNITURE_TAGS or tag == "header" and not above.in_article:
            weight = BY_TAG
        article = tag in ("article", "main") and not above.in_article
        # The outermost article holds its own sections, but not the furniture in it; elsewhere the innermost section counts.
        own = article or weight < BY_PART or not above.in_article and (tag in SECTIONS or weight < 1)
        section = (path, above.section[1] * weight * (ARTICLE if article else 1.0)) if own else above.section
        self.open.append(_Element(tag, path, section, above.in_article or article, above.skipped or tag in SKIPPED))

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                break
            if self.open[depth].tag in SECTIONS and tag not in BLOCKS:
                break
        self.block += tag in BLOCKS

    def handle_data(self, data):
        if self.open and self.open[-1].tag == "head" and data.strip():
            self._end_head()
        within = self.open[-1] if self.open else ROOT
        if not within.skipped:
            self.nodes.append((self.block, within.section, within.path, data))


def main_text(html: str | None) -> str:
    """The page's main text: blocks in page order joined by one space; empty if there is none."""
    if not html:
        return ""
    parser = _Nodes()
    parser.feed(html)
    parser.close()
    stats: dict[tuple[tuple[int, float], int], list[int]] = defaultdict(lambda: [0, 0, 0])
    for _, section, path, text in parser.nodes:
        if text.strip():
            of_path = stats[section, path]
            of_path[0] += 1
            of_path[1] += len(text)
            of_path[2] += len(PUNCTUATION.findall(text))
    # Text ratio times punctuation ratio of each path, and their mean by text over the section.
    ratio = {key: chars / n * (1 + marks / n) for key, (n, chars, marks) in stats.items()}
    total: dict[tuple[int, float], float] = defaultdict(float)
    length: dict[tuple[int, float], int] = defaultdict(int)
    for (section, path), (_, chars, _) in stats.items():
        total[section] += chars * ratio[section, path]
        length[section] += chars
    mean = {s: total[s] / length[s] for s in total}
    scale = {s: s[1] * length[s] ** 0.5 for s in total}
    best = max((mean[s] * scale[s] for s in total), default=0.0)
    if best < LEAST_SCORE:
        return ""
    chosen = {(s, path) for (s, path), own in ratio.items() if scale[s] * (own + mean[s]) / 2 >= LEAST_SHARE * best}
    # White space between chosen nodes keeps their words apart.
    blocks: dict[int, list[str]] = defaultdict(list)
    for block, section, path, text in parser.nodes:
        if (section, path) in chosen or not text.strip():
            blocks[block].append(text)
    return " ".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks.values())))


def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`pages` with the columns text and n_chars (code points) made from the column html.

    A null or empty page and one without prose give an empty text.  Broken
    markup is read as far as it goes.  Existing text and n_chars are replaced.
    """
    return (pages.withColumn("text", F.pandas_udf(_main_texts, "string")(F.col("html").cast("string")))
            .withColumn("n_chars", F.length("text").cast("long")))


def extract_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html")).select("page_id", "url", "text", "n_chars")
