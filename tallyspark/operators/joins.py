"""Joins that stay balanced when one key holds a large share of the rows.

:func:`key_salts` counts the rows of each key in one partially aggregated pass
over that column and says over how many join partitions each large key should
spread, so that no part of it exceeds half of an even partition.
:func:`salted_join` then gives each row of such a key a salt from a hash of its
values and repeats the other side's rows of that key once per salt; all other
keys join with salt 0. Rows without a key match nothing and are always spread
over all partitions. Every left row still meets exactly the right rows of its
key, so the result equals the plain join, with one shuffle per side.

Where only the presence of a key matters, :func:`odd_keys` gives the few keys
that a table does not hold exactly once, and where only the number of its rows
matters, :func:`repeated_keys` those that it holds more than once. Joined with
those, most rows need no partner, and the large side is not shuffled at all.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.keys import SURROGATE_NULL

SALT = "__salt"

#: Odd keys that every executor can hold; more are joined by shuffle.
MOST_BROADCAST = 1_000_000


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def key_salts(df: DataFrame, key: str) -> dict:
    """Salts for each non-NULL value of ``key`` with more than half of an even partition's rows.

    The number is a power of two that follows the key's share. Fewer than twice
    as many keys as there are shuffle partitions can qualify.
    """
    width = 2 * _partitions(df)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n")).scalar()
    parts = F.col("__n") * F.lit(width) / total
    # NULL is left out only here: filtered in the query, the counts would differ from those in the total and be computed twice
    rows = counts.select(key, parts.alias("__parts")).where("__parts > 1").collect()
    return {value: 1 << (int(n - 1e-9)).bit_length() for value, n in rows if value is not None}


def with_missing_key(df: DataFrame, salts: dict | None) -> dict:
    """The same salts for keys whose NULL is replaced by :data:`SURROGATE_NULL`, which spreads over all partitions."""
    return {**(salts or {}), SURROGATE_NULL: _partitions(df)}


def md5_keys(salts: dict) -> dict:
    """The same salts by surrogate key (MD5 hex of the natural key's UTF-8 text)."""
    return {hashlib.md5(str(v).encode("utf-8")).hexdigest(): n for v, n in salts.items()}


def odd_keys(rows: DataFrame, key: str, table: DataFrame, table_key: str, known: str) -> DataFrame:
    """The keys of ``rows`` that ``table`` does not hold exactly once, in the column ``key``.

    A key that is missing there has one row, where ``known`` is false; a repeated
    one has as many as the table, where it is true. So a left join with them
    repeats rows as one with the table would. Only distinct keys are shuffled.
    """
    held = table.groupBy(F.col(table_key).alias(key)).agg(F.count(F.lit(1)).alias("__n"))
    used = rows.select(key).where(F.col(key).isNotNull()).distinct()
    odd = used.join(held, key, "left").where("__n IS NULL OR __n > 1")
    copies = F.explode(F.sequence(F.lit(1), F.coalesce("__n", F.lit(1)))).alias("__copy")
    return _for_every_executor(odd.select(key, F.col("__n").isNotNull().alias(known), copies).drop("__copy"))


def repeated_keys(table: DataFrame, key: str) -> DataFrame:
    """The keys that ``table`` holds more than once, as often as it holds them.

    A left join with them repeats rows as one with the table would, but looks up
    none of its attributes.
    """
    counts = table.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    return _for_every_executor(counts.select(key, F.explode(F.sequence(F.lit(1), "__n")).alias("__copy")).drop("__copy"))


def _for_every_executor(keys: DataFrame) -> DataFrame:
    """The same keys, computed once and to be broadcast unless they are too many."""
    if keys.sparkSession.sparkContext.getCheckpointDir():
        keys = keys.checkpoint()  # else they are computed once more for the join
    return F.broadcast(keys) if keys.count() <= MOST_BROADCAST else keys


def _salts_of(key: str, salts: dict) -> Column:
    """The number of salts of a row's key; one set lookup for each of the few different numbers."""
    found = F.lit(1)
    for n in sorted(set(salts.values())):
        found = F.when(F.col(key).isin([v for v, m in salts.items() if m == n]), F.lit(n)).otherwise(found)
    return found


def salted_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, salts: dict | None = None, how: str = "left", spread_by=()
) -> DataFrame:
    """``left`` joined with ``right`` ON left_key = right_key, with large keys and rows without a key spread out.

    ``how`` is ``left``, ``left_semi`` or ``left_anti``. ``salts`` comes from
    :func:`key_salts`. ``spread_by`` names columns of ``left`` that tell the rows
    of one key apart (default: all), so that no others are read for it. The right
    key column is kept under its own name unless both names are equal.
    """
    salts = salts or {}
    row = F.xxhash64(*[F.col(c) for c in (spread_by or left.columns)])
    n = F.when(F.col(left_key).isNull(), F.lit(_partitions(left))).otherwise(_salts_of(left_key, salts))
    left = left.withColumn(SALT, F.pmod(row, n).cast("int"))
    # always exploded: Spark would fold a constant salt, and with it the spreading, out of the join's keys
    right = right.withColumn(SALT, F.explode(F.sequence(F.lit(0), _salts_of(right_key, salts) - 1)))
    if left_key == right_key:
        return left.join(right, [left_key, SALT], how).drop(SALT)
    right = right.withColumnRenamed(SALT, "__rsalt")
    cond = (left[left_key] == right[right_key]) & (left[SALT] == right["__rsalt"])
    return left.join(right, cond, how).drop(SALT, "__rsalt")
