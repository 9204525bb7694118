"""Boilerplate removal by site-relative line frequency.

A line of visible text that a large share of a site's pages repeats is a menu,
notice or footer rather than content.  Lines are counted per host, compared with
the host's number of pages, and dropped where their share is too large.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.tables import read_table, written

MAX_SHARE = 0.2

_UNSEEN = r"(?is)<!--.*?-->|<(script|style|template|noscript)\b.*?</\1\s*>"
_BREAKS = (r"(?i)</?(address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|head"
           r"|header|hr|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>")
_REFERENCE = r"&(#[xX][0-9a-fA-F]{1,6}|#[0-9]{1,7}|[a-zA-Z][a-zA-Z0-9]{1,7});"


def _character(name: Column) -> Column:
    """The character that a reference such as amp, #233 or #xE9 stands for; an unknown name stays as written."""
    number = F.when(F.lower(name).startswith("#x"), F.conv(F.substr(name, F.lit(3)), 16, 10)).when(name.startswith("#"), F.substr(name, F.lit(2))).cast("int")
    valid = number.between(1, 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
    named = F.create_map(*(F.lit(x) for n, point in name2codepoint.items() for x in (n, chr(point))))
    return (F.when(valid, F.decode(F.unhex(F.lpad(F.hex(number), 8, "0")), "UTF-32")).when(number.isNotNull(), F.lit("\ufffd"))
            .otherwise(F.coalesce(F.try_element_at(named, name), F.concat(F.lit("&"), name, F.lit(";")))))


def decoded(text: Column) -> Column:
    """`text` with its character references replaced by their characters."""
    pieces = F.zip_with(F.split(text, _REFERENCE), F.regexp_extract_all(text, F.lit(_REFERENCE), F.lit(1)),
                        lambda piece, name: F.concat(piece, F.when(name.isNull(), "").otherwise(_character(name))))
    return F.when(text.contains("&"), F.array_join(pieces, "")).otherwise(text)


def visible_lines(html: Column) -> Column:
    """The lines that a page shows, in order: text between block tags or line breaks, trimmed, without empty ones."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), F.lit(_UNSEEN), F.lit("\n"))
    text = F.regexp_replace(text, F.lit(_BREAKS), F.lit("\n"))
    text = F.regexp_replace(text, F.lit(r"<[a-zA-Z/!?][^>]*>"), F.lit(""))
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(F.regexp_replace(decoded(line), r"[\s\u00a0]+", " "))), lambda line: line != "")


def drop_site_boilerplate(pages: DataFrame, max_share: float = MAX_SHARE) -> DataFrame:
    """Per page its text without the lines that more than `max_share` of its host's pages share.

    A line that only one page has repeats nothing and stays, however few pages the host has.

    Returns page_id, url, host, n_lines, n_removed and text (kept lines joined by
    line breaks).  Pages without a readable host keep every line; a null page has
    none.  A line repeated on one page counts once for that page.  Repeated rows
    count as pages of their own.  Other columns are left out.
    """
    # Markup is read once; the counts and the result both start from the lines.
    read = written(pages.select("page_id", "url", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"),
                                visible_lines(F.col("html")).alias("lines")), "page-lines")
    hashed = read.where(F.col("host").isNotNull()).select("page_id", "host", F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"))
    totals = hashed.groupBy("host").agg(F.count(F.lit(1)).alias("n_pages"))
    frequent = (hashed.select("host", F.explode(F.array_distinct("hashes")).alias("line"))
                .groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    boilerplate = frequent.join(totals, "host").where(F.col("n") > max_share * F.col("n_pages")).select("host", "line")
    # Only line hashes travel to the counts and only hits travel back; each text moves once.
    dropped = (hashed.select("page_id", "host", F.explode(F.array_distinct("hashes")).alias("line")).join(boilerplate, ["host", "line"])
               .groupBy("page_id").agg(F.collect_set("line").alias("dropped")))
    kept = F.filter("lines", lambda x: ~F.array_contains(F.coalesce("dropped", F.array().cast("array<bigint>")), F.xxhash64(x)))
    return (read.join(dropped, "page_id", "left").withColumn("kept", kept)
            .select("page_id", "url", "host", F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).cast("long").alias("n_removed"), F.array_join("kept", "\n").alias("text")))


def dedup_page_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every page's text without its site's boilerplate lines."""
    return drop_site_boilerplate(read_table(spark, root, "pages"))
