"""Exactly-once ingestion of the daily order change extracts.

Each extract batch lands in its own ``batch_id`` partition of a raw table.
Redelivered records (same ``change_id``, identical rows) are dropped within
the batch, in the tasks that write it; a batch partition is written with dynamic partition overwrite, so
re-ingesting it replaces it with the same rows, and stored batches are
journaled after their write, so a restarted run skips them. Grouping batches
into runs does not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sinks.incremental import pending_batches
from tallyspark.sinks.journal import Journal
from tallyspark.sinks.tables import COMPRESSION, layout, spread
from tallyspark.sources.schemas import RAW_ORDER_CHANGES

CHANGE_COLUMNS = [f.name for f in RAW_ORDER_CHANGES.fields]


def ingest_change_batches(
    spark: SparkSession, changes: DataFrame, path: str, batches_per_run: int | None = None
) -> DataFrame:
    """Append pending change batches to the ``batch_id``-partitioned raw table at ``path``.

    ``changes`` is the extract source read with its declared schema; only
    the batch ids of a run are selected from it (pushed to the scan).
    Returns the raw table read back, columns in declared order.
    """
    sizes = {r[0]: r[1] for r in changes.groupBy("batch_id").count().collect()}
    journal = Journal(spark, path)
    pending = pending_batches(journal, list(sizes))
    step = batches_per_run or max(len(pending), 1)
    for i in range(0, len(pending), step):
        group = pending[i : i + step]
        rows = sum(sizes[b] for b in group)
        shares = F.create_map(*[F.lit(v) for b in group for v in (b, sizes[b] / rows)])
        batch = changes.where(F.col("batch_id").isin(group)).withColumn("part", spread(changes, "change_id", shares[F.col("batch_id")]))
        batch = batch.repartition("batch_id", "part").dropDuplicates(["batch_id", "part", "change_id"]).drop("part")
        arranged, _ = layout(batch, "batch_id", cluster_by=("change_id",), balance="kept")
        (
            arranged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path, compression=COMPRESSION)
        )
        journal.note(group)
    stored = spark.read.parquet(path)  # folder names give batch_id the narrowest type that fits
    return stored.withColumn("batch_id", stored["batch_id"].cast("bigint")).select(*CHANGE_COLUMNS)


# Reference SQL (DuckDB): one row per change record; redelivered copies are identical rows.
INGESTED_CHANGES_SQL = "SELECT DISTINCT * FROM order_changes"
