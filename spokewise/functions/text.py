"""Text expressions: names, code lists and length limits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column, middle: str | Column, last: str | Column) -> Column:
    """first, middle and last joined by single spaces, a NULL part counting as empty.

    No middle name therefore leaves two spaces, and no parts at all gives two spaces.
    """
    parts = [F.coalesce(_col(p), F.lit("")) for p in (first, middle, last)]
    return F.concat(parts[0], F.lit(" "), parts[1], F.lit(" "), parts[2])


def rtrim_blanks(c: str | Column) -> Column:
    """Drop trailing blanks, as a fixed-width character column does."""
    return F.rtrim(_col(c))


def normalized_code(c: str | Column) -> Column:
    """A code upper-cased without trailing blanks; leading blanks are kept."""
    return F.upper(rtrim_blanks(c))


def text_length(c: str | Column) -> Column:
    """Length in Unicode code points after dropping trailing blanks."""
    return F.char_length(rtrim_blanks(c))
