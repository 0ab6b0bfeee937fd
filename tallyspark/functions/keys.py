"""Deterministic surrogate keys.

A surrogate key is the lower-case hex MD5 digest of the key columns rendered
as text and joined by ``-``; a NULL value is replaced by a fixed sentinel text
first, so NULL still hashes to a stable key. With one column this is simply
``md5(coalesce(value, sentinel))``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text hashed in place of a NULL key value, so NULL keys still get a stable key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def key_text(col: Column | str) -> Column:
    """The text that the surrogate key of one column hashes."""
    return F.coalesce((F.col(col) if isinstance(col, str) else col).cast("string"), F.lit(SURROGATE_NULL))


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 surrogate key of one or more columns; NULLs hash as the sentinel."""
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    parts = [key_text(c) for c in cols]
    text = parts[0] if len(parts) == 1 else F.concat_ws("-", *parts)
    return F.md5(text)
