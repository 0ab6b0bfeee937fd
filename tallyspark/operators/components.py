"""Connected components of a graph given as a table of links.

Every round links each node's neighbours straight to the smallest node that it
sees, first from the larger neighbours and then from the smaller ones. Paths
halve about every round, so long chains take few rounds, and the rounds go on
until the links stop changing. Each round's links are checkpointed to the
shared folder, which keeps plans short and survives a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(links: DataFrame) -> DataFrame:
    """Each ``a`` with the smallest of its neighbours and itself."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that it reaches, itself included) for all nodes of ``links``.

    ``links`` has two columns of one orderable type, in any order and
    direction. Rows with a null are ignored; a node linked only with itself is
    a component of its own.
    """
    pairs = links.toDF("a", "b").dropna().select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    alone = pairs.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    links = pairs.where("a <> b")
    before = None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.hash("b", "a"))).first()) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _lowest(large)
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = small.unionByName(low.toDF("a", "b")).distinct().checkpoint()
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return found.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
