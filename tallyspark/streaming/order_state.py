"""Streaming current state of every order, and daily revenue that follows it.

The change table (one ``batch_id`` partition per extract) is read with
``readStream``; each micro-batch is merged into a keyed state table in
``foreachBatch``:

* the state table holds the current version of every order, partitioned by
  a hash bucket of the order id, so a micro-batch rewrites only the buckets
  its orders fall in (staged first, then swapped with dynamic partition
  overwrite);
* the merge keeps the greater version per order, which makes it idempotent:
  a micro-batch replayed after a failure, or a redelivered record, changes
  nothing, so the checkpointed file stream plus this sink is exactly-once;
* optionally a day-partitioned daily revenue table is kept current: the days
  an update touches (the old and the new day of each changed order) are
  recomputed from the state and only those day partitions are replaced;
* optionally a lateness bound drops versions whose change time falls more
  than the bound behind the largest change time of earlier extract batches
  (an event-time watermark); dropped versions are kept in a report table
  with the watermark they missed.

A micro-batch first journals the days to refresh and stages the new state, then
swaps the state, then the days. The watermark after it is part of the state's
journal. Whatever a stop leaves open is completed before anything else, and a
micro-batch that comes again after its state was swapped is skipped.

The initial state is the order snapshot.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.keys import surrogate_key
from tallyspark.functions.time import timestamp_literal, utc_date
from tallyspark.operators import history
from tallyspark.operators.staging import STG_ORDER_COLUMNS, stg_orders
from tallyspark.plans.models import ShopModels
from tallyspark.sinks.incremental import apply_batches, places_of_keys
from tallyspark.sinks.journal import CREATE, NOTE, SWAP, Journal, finish_open_swap, stage_rows
from tallyspark.sinks.tables import COMPRESSION, spread, write_table
from tallyspark.sources.schemas import RAW_ORDER_CHANGES

log = logging.getLogger(__name__)

BUCKET = "key_bucket"

#: The keys that the revenue table's files are sorted by.
CLUSTER = ("channel", "country")


def _bucket(col: str, n: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(n)).cast("int")


@dataclass
class OrderStateStream:
    """Keeps ``state_path`` (and optionally ``revenue_path``) current from a change table.

    ``models`` supplies the snapshot and the customer and product tables the
    revenue joins; ``lateness_micros`` enables the watermark.
    """

    spark: SparkSession
    models: ShopModels
    changes_path: str
    state_path: str
    checkpoint_path: str
    revenue_path: str | None = None
    late_path: str | None = None
    lateness_micros: int | None = None
    buckets: int = 16
    files_per_trigger: int | None = None

    # -- initial state -------------------------------------------------
    def _initialise(self) -> None:
        """Stores the snapshot's state and revenue, unless both are complete."""
        state = Journal(self.spark, self.state_path)
        if not state.complete:
            state.start(CREATE)
            snap = self._current(history.versions(self.models.stg_orders, None))
            snap.write.mode("overwrite").partitionBy(BUCKET).parquet(self.state_path, compression=COMPRESSION)
            # the snapshot's latest change time is the first watermark base
            state.finish(self.models.stg_orders.agg(F.max(F.unix_micros(history.change_time()))).first()[0])
        if self.revenue_path is not None and not (revenue := Journal(self.spark, self.revenue_path)).complete:
            revenue.start(CREATE)
            rows = self.spark.read.parquet(self.state_path).select(*STG_ORDER_COLUMNS)
            write_table(self.models.with_orders(rows).mart_daily_revenue, self.revenue_path, "date_day", cluster_by=CLUSTER)
            revenue.finish()

    # -- one micro-batch -----------------------------------------------
    def _split_late(self, staged: DataFrame, prior: int | None, epoch_id: int) -> DataFrame:
        """Reports versions behind the watermark and returns the others; a repeated micro-batch replaces its own report."""
        annotated = apply_batches(staged, prior, history.change_time())
        watermark = F.timestamp_micros(F.unix_micros(F.col("mark")) - F.lit(self.lateness_micros))
        annotated = annotated.withColumn("watermark", watermark).withColumn("late", F.coalesce(history.change_time() < watermark, F.lit(False)))
        if self.late_path is not None:
            annotated.where("late").select(
                "change_id", "batch_id", "order_nk_id", "order_status", "created_at", "updated_at",
                history.change_time().alias("change_time"), "watermark", F.lit(epoch_id).alias("micro_batch"),
            ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("micro_batch").parquet(self.late_path)
        return annotated.where(~F.col("late")).drop("mark", "loads", "watermark", "late")

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        """Merges one micro-batch into the state and refreshes the days that it touches."""
        spark = self.spark
        self._complete()
        journal = Journal(spark, self.state_path)
        if epoch_id in journal.batches:
            return
        staged, mark = stg_orders(batch, keep=("change_id", "batch_id")), journal.mark
        latest = staged.agg(F.max(F.unix_micros(history.change_time()))).first()[0]
        if latest is None:
            return
        if self.lateness_micros is not None:
            staged = self._split_late(staged, mark, epoch_id)
        updates = history.versions(None, staged)
        touched = sorted(r[0] for r in updates.select(_bucket("order_nk_id", self.buckets)).distinct().collect())
        old = spark.read.parquet(self.state_path).where(F.col(BUCKET).isin(touched))
        if self.revenue_path is not None:
            # the old and the new day of every changed order, taken before the swap
            days = places_of_keys(old, updates, "order_nk_id", utc_date("created_at")).union(updates.select(utc_date("created_at"))).distinct()
            Journal(spark, self.revenue_path).start(NOTE, [epoch_id], partitions=sorted(r[0] for r in days.collect() if r[0] is not None))
        stage_rows(journal, self._current(old.drop(BUCKET).unionByName(updates)), BUCKET, balance="kept")
        journal.start(SWAP, [epoch_id], max(latest, mark if mark is not None else latest), touched)
        self._complete()
        log.info("micro-batch %d merged %d buckets", epoch_id, len(touched))

    def _complete(self) -> None:
        """Carries out what the journals of the state and the revenue have open, in this order."""
        finish_open_swap(Journal(self.spark, self.state_path), self.state_path, BUCKET)
        if self.revenue_path is None:
            return
        journal = Journal(self.spark, self.revenue_path)
        if journal.open and journal.open.kind == NOTE:
            epoch, days = journal.open.batches, [date.fromisoformat(d) for d in journal.open.partitions]
            if days and set(epoch) <= Journal(self.spark, self.state_path).batches:  # else the micro-batch comes again and names its days anew
                stage_rows(journal, self._revenue_of(days), "date_day", CLUSTER, "hash")
                journal.start(SWAP, epoch, partitions=days)
        finish_open_swap(journal, self.revenue_path, "date_day", CLUSTER)

    def _current(self, versions: DataFrame) -> DataFrame:
        """The current version of every order with its bucket; all versions of an order meet in the task that writes it.

        The surrogate key follows from the order id, so it is hashed when the state is read.
        """
        rows = versions.withColumn(BUCKET, _bucket("order_nk_id", self.buckets)).withColumn("part", spread(versions, "order_nk_id", 1 / self.buckets))
        return history.latest_versions(rows.repartition(BUCKET, "part"), (BUCKET, "part")).drop("order_sk_id", "part")

    def _revenue_of(self, days: list[date]) -> DataFrame:
        """Daily revenue of some days by the current state; the range of days reaches the scan as bounds on the creation time."""
        first, last = (timestamp_literal(datetime.combine(d, time(0), tzinfo=timezone.utc)) for d in (min(days), max(days) + timedelta(days=1)))
        state = self.spark.read.parquet(self.state_path).select(*STG_ORDER_COLUMNS).where((F.col("created_at") >= first) & (F.col("created_at") < last))
        return self.models.with_orders(state.where(utc_date("created_at").isin(days))).mart_daily_revenue

    # -- run ---------------------------------------------------------------
    def run(self) -> None:
        """Process every change file available now, then stop (restartable from the checkpoint)."""
        self._initialise()
        self._complete()
        reader = self.spark.readStream.schema(RAW_ORDER_CHANGES)
        if self.files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.files_per_trigger)
        stream = reader.parquet(self.changes_path)
        q = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

    def state(self) -> DataFrame:
        stored = self.spark.read.parquet(self.state_path)
        return stored.withColumn("order_sk_id", surrogate_key("order_nk_id")).select(*history.STATE_COLUMNS)

    def revenue(self) -> DataFrame:
        return self.spark.read.parquet(self.revenue_path).select(
            "date_day", "channel", "country", "order_count", "total_revenue_usd", "avg_order_value_usd"
        )
