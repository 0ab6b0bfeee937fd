"""The quality gate of the change feed.

Every change record is judged once, by all declared order checks in one pass.
Records that break none are accepted as they are, the others are held back with
their reasons. Both go to one table, in partitions by run and verdict, so a
single write decides where a record stays. A run that was stopped is repeated
with the same batches and replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.joins import key_salts, salted_join
from tallyspark.operators.quality import CHANNELS, ORDER_STATUSES
from tallyspark.sinks.incremental import pending_batches
from tallyspark.sinks.journal import SWAP, Journal
from tallyspark.sources.changes import CHANGE_COLUMNS

ACCEPTED, HELD_BACK = "accepted", "quarantined"


def judge(changes: DataFrame, stg_customers: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Every change record once, unchanged, with the ``rules`` that it breaks. NULL breaks only the not-null rules."""
    rows = changes.dropDuplicates(["change_id"])
    for column, known in (("customer_id", stg_customers.select(F.col("customer_nk_id").alias("customer_id"))), ("product_id", stg_products.select(F.col("product_nk_id").alias("product_id")))):
        rows = salted_join(rows, known.distinct().withColumn(f"known_{column}", F.lit(True)), column, column, key_salts(changes, column), spread_by=["change_id"])
    broken = {f"{c} not_null": F.col(c).isNull() for c in ("order_id", "customer_id", "product_id")}
    for column, values in (("status", ORDER_STATUSES), ("channel", CHANNELS)):
        broken[f"{column} accepted_values"] = ~F.lower(column).isin(*values)
    for column in ("customer_id", "product_id"):
        broken[f"{column} relationships"] = F.col(column).isNotNull() & F.col(f"known_{column}").isNull()
    return rows.select(*CHANGE_COLUMNS, F.array_compact(F.array(*[F.when(test, F.lit(rule)) for rule, test in broken.items()])).alias("rules"))


def quarantine_changes(spark: SparkSession, changes: DataFrame, stg_customers: DataFrame, stg_products: DataFrame, path: str) -> DataFrame:
    """Judges the batches that are new to the table at ``path``; returns the whole table with ``run`` and ``verdict``."""
    journal, delivered = Journal(spark, path), [r[0] for r in changes.select("batch_id").distinct().collect()]
    while journal.open or pending_batches(journal, delivered):
        run = journal.open or journal.start(SWAP, pending_batches(journal, delivered))
        judged = judge(changes.where(F.col("batch_id").isin(*run.batches)), stg_customers, stg_products)
        rows = judged.withColumn("run", F.lit(run.number)).withColumn("verdict", F.when(F.size("rules") == 0, ACCEPTED).otherwise(HELD_BACK))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run", "verdict").parquet(path)
        journal.finish()
    return spark.read.parquet(path)


def broken_rules(judged: DataFrame) -> DataFrame:
    """One row for each change record held back and rule that it breaks."""
    return judged.where(F.col("verdict") == HELD_BACK).select("change_id", F.explode("rules").alias("rule"), "batch_id")


# Reference SQL (DuckDB, over the raw tables registered under their names)
_LISTED = lambda values: ", ".join(f"'{v}'" for v in values)
QUARANTINED_CHANGES_SQL = "WITH c AS (SELECT DISTINCT * FROM order_changes)\n" + "\nUNION ALL ".join(
    f"SELECT change_id, '{rule}' AS rule, batch_id FROM c WHERE {test}"
    for rule, test in {
        **{f"{x} not_null": f"{x} IS NULL" for x in ("order_id", "customer_id", "product_id")},
        "status accepted_values": f"lower(status) NOT IN ({_LISTED(ORDER_STATUSES)})",
        "channel accepted_values": f"lower(channel) NOT IN ({_LISTED(CHANNELS)})",
        "customer_id relationships": "customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers s WHERE s.customer_id = c.customer_id)",
        "product_id relationships": "product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products s WHERE s.product_id = c.product_id)",
    }.items()
)
