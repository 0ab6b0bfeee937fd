"""Identity resolution: customer ids linked through shared e-mail addresses.

Every id is linked to the smallest id that shares an address with it; the
connected components of these links are the identities, however long the
chains of addresses between their ids are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.components import connected_components


def normalized_email(c):
    """Address with surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def resolve_identities(stg_customers: DataFrame) -> DataFrame:
    """One row per customer id with an address: its identity (smallest linked id) and the group size."""
    links = stg_customers.where(
        F.col("customer_nk_id").isNotNull() & F.col("email_address").isNotNull()
    ).select("customer_nk_id", normalized_email(F.col("email_address")).alias("email")).distinct()
    first = links.groupBy("email").agg(F.min("customer_nk_id").alias("first"))
    labels = connected_components(links.join(first, "email").select("customer_nk_id", "first")).toDF("customer_nk_id", "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("identity_size"))
    return labels.join(sizes, "label").select(
        "customer_nk_id", F.col("label").alias("identity_id"), F.col("identity_size").cast("bigint").alias("identity_size")
    )


def revenue_by_identity(identities: DataFrame, orders_prep: DataFrame) -> DataFrame:
    """Lifetime orders and revenue per resolved identity (marts rules: distinct non-cancelled orders).

    Orders are joined to the id-to-identity map and aggregated per identity;
    an order counts once per identity even when its rows repeat. A customer id
    without an address is an identity of its own; orders without a customer id
    are left out.
    """
    o = orders_prep.select("customer_nk_id", "order_nk_id", "order_status", "revenue_usd", "created_at")
    j = o.where("customer_nk_id is not null").join(identities.select("customer_nk_id", "identity_id", "identity_size"), "customer_nk_id", "left")
    j = j.withColumns({"identity_id": F.coalesce("identity_id", "customer_nk_id"), "identity_size": F.coalesce("identity_size", F.lit(1))})
    kept = F.col("order_status").isNotNull() & (F.col("order_status") != "cancelled")
    g = j.groupBy("identity_id").agg(
        F.max("identity_size").alias("identity_size"),
        F.count_distinct(F.when(kept, F.col("order_nk_id"))).alias("total_orders"),
        F.sum("revenue_usd").alias("total_spend_usd"),
        F.max("created_at").alias("last_order_at"),
    )
    return g.select(
        "identity_id",
        F.col("identity_size").cast("bigint").alias("identity_size"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.coalesce(F.col("total_spend_usd"), F.lit(0)).cast("decimal(28,2)").alias("total_spend_usd"),
        "last_order_at",
    )
