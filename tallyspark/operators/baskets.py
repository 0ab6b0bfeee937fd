"""Products that many of the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.marts import not_cancelled
from tallyspark.operators.staging import STAGING_CTES, with_ctes

#: Products of a customer that are paired at once, about.
BLOCK = 200


def products_bought_together(stg_orders: DataFrame, one_in: int = 500) -> DataFrame:
    """Pairs of products that at least one of ``one_in`` buyers bought both, with their lift.

    A pair is never bought by more customers than either of its products, so
    rarer products are dropped first. What a customer bought is cut into blocks;
    every two blocks are paired in a row of their own, so the largest accounts
    spread over many tasks and none is left out.
    """
    bought = stg_orders.where(F.col("customer_nk_id").isNotNull() & F.col("product_nk_id").isNotNull() & not_cancelled(F.col("order_status")))
    bought = bought.select(F.col("customer_nk_id").alias("customer"), F.col("product_nk_id").alias("product")).distinct()
    buyers = bought.select("customer").distinct().count()
    common = bought.groupBy("product").agg(F.count("*").alias("n")).where(F.col("n") * one_in >= buyers)
    items = bought.join(common.select("product"), "product")
    blocks = items.groupBy("customer").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    items = items.join(blocks, "customer").withColumn("block", F.pmod(F.xxhash64("product"), F.col("blocks")).cast("int"))
    parts = items.groupBy("customer", "block").agg(F.collect_list("product").alias("products"))
    other = parts.select("customer", F.col("block").alias("other_block"), F.col("products").alias("others"))
    cells = parts.join(other, "customer").where("block <= other_block").repartition("customer", "block", "other_block")
    pairs = cells.select("block", "other_block", F.explode("products").alias("a"), "others").select("block", "other_block", "a", F.explode("others").alias("b"))
    pairs = pairs.where("block < other_block or a < b").groupBy(F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b"))
    found = pairs.agg(F.count("*").alias("customers")).where(F.col("customers") * one_in >= buyers)
    for side in ("product_a", "product_b"):
        found = found.join(common.select(F.col("product").alias(side), F.col("n").alias(f"n_{side}")), side)
    lift = F.col("customers").cast("double") * buyers / (F.col("n_product_a").cast("double") * F.col("n_product_b"))
    return found.select("product_a", "product_b", "customers", lift.alias("lift"))


# Reference SQL (DuckDB, over the raw tables registered under their names)
PRODUCTS_BOUGHT_TOGETHER_SQL = with_ctes(
    {
        **STAGING_CTES,
        "b": "SELECT DISTINCT customer_nk_id AS c, product_nk_id AS p FROM stg_orders WHERE customer_nk_id IS NOT NULL AND product_nk_id IS NOT NULL AND order_status <> 'cancelled'",
        "t": "SELECT count(DISTINCT c) AS total FROM b",
        "n": "SELECT p, count(*) AS n FROM b GROUP BY p",
        "j": "SELECT x.p AS pa, y.p AS pb, count(*) AS k FROM b x JOIN b y ON x.c = y.c AND x.p < y.p GROUP BY ALL",
    },
    "SELECT pa AS product_a, pb AS product_b, k AS customers, CAST(k AS DOUBLE) * total / (CAST(na.n AS DOUBLE) * nb.n) AS lift "
    "FROM j, t, n na, n nb WHERE na.p = pa AND nb.p = pb AND 500 * k >= total",
)
