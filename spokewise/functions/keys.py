"""Deterministic surrogate keys.

A warehouse key is the lower-case hex MD5 of the natural key's parts written
as text and joined by '-'.  A NULL part is written as a fixed marker so that
a NULL never collapses two different keys into one.  Integers hash as plain
decimal text, so a key stored as int or bigint gives the same hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a NULL key part before hashing.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: str | Column) -> Column:
    """md5 of the parts as text joined by '-', NULL parts replaced by a marker."""
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_KEY_TEXT))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))
