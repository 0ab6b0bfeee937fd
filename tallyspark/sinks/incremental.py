"""Incremental loading: high-water marks and partition-level merges.

* :func:`new_rows` keeps source rows whose cursor is strictly above the
  target's largest cursor (all rows on a first run or an empty target).
* :func:`apply_batches` decides, for a run of ordered batches at once, which
  rows a batch-by-batch high-water-mark load would take. The mark before
  batch ``b`` is the larger of the target's mark and the largest cursor of
  every earlier batch: a row that did not load never raises the mark, so the
  sequential rule collapses into one windowed maximum over the (tiny)
  per-batch maxima, and the whole run needs one pass instead of one job
  chain per batch.
* :func:`merge_table` upserts by key into a partitioned Parquet table. It
  rewrites only the partitions holding loaded rows or matched keys and drops
  those that a moved key leaves empty. Their new content is staged, and the
  batches and the mark after them are journaled, before the table changes
  (:mod:`tallyspark.sinks.journal`), so a merge stopped at any point is
  completed by the next run with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.sinks.journal import SWAP, Journal, finish_open_swap, stage_rows
from tallyspark.sinks.tables import COMPRESSION
from tallyspark.sinks.workspace import remove_own_path, run_directory


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_mark(rows: DataFrame, cursor: Column | str) -> tuple[DataFrame, Observation]:
    """The same rows, and where :func:`high_water_mark` finds their largest cursor once they are written."""
    mark = Observation()
    return rows.observe(mark, F.max(F.unix_micros(_col(cursor))).alias("m")), mark


def high_water_mark(target: DataFrame | Observation | None, cursor: Column | str | None = None) -> int | None:
    """Largest cursor of the target as epoch microseconds; None when absent or empty.

    For rows from :func:`with_mark` that have been written, nothing is read.
    """
    if target is None:
        return None
    if isinstance(target, Observation):
        return target.get["m"]
    row = target.agg(F.max(F.unix_micros(_col(cursor))).alias("m")).first()
    return None if row is None else row["m"]


def new_rows(
    source: DataFrame,
    target: DataFrame | None,
    cursor: Column | str = "created_at",
    lookback_micros: int | None = None,
    target_cursor: Column | str | None = None,
) -> DataFrame:
    """Source rows strictly newer than the target's high-water mark.

    The mark is one scalar (computed once); the comparison is against a
    folded literal, so it is pushed to the source scan. ``lookback_micros``
    lowers the mark to reload a trailing window.
    """
    mark = high_water_mark(target, target_cursor if target_cursor is not None else cursor)
    if mark is None:
        return source
    if lookback_micros:
        mark -= lookback_micros
    return source.where(_col(cursor) > F.timestamp_micros(F.lit(mark)))


def apply_batches(
    rows: DataFrame,
    target_mark: int | None,
    cursor: Column | str,
    batch_col: str = "batch_id",
    offered: DataFrame | None = None,
) -> DataFrame:
    """Annotate candidate rows of several batches with their batch's mark and whether they load.

    Adds ``mark`` (timestamp, NULL when nothing precedes) and ``loads``
    (cursor strictly above the mark, or no mark at all). ``offered`` are
    exactly the rows each batch offers to the load (after any per-batch
    deduplication); by default these are ``rows``.
    """
    cur_micros = F.unix_micros(_col(cursor))
    per_batch = (rows if offered is None else offered).groupBy(batch_col).agg(F.max(cur_micros).alias("__batch_max"))
    earlier = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    prior = F.max("__batch_max").over(earlier)
    mark = prior if target_mark is None else F.greatest(F.lit(target_mark), prior)
    marks = F.broadcast(per_batch.select(batch_col, mark.alias("__mark")))  # one row per delivered extract
    if target_mark is not None:
        # Batches absent from ``rows`` still see the target's mark.
        fill = F.coalesce(F.col("__mark"), F.lit(target_mark))
    else:
        fill = F.col("__mark")
    out = rows.join(marks, batch_col, "left").withColumn("__mark", fill)
    loads = F.col("__mark").isNull() | (cur_micros > F.col("__mark"))
    return out.withColumn("mark", F.timestamp_micros(F.col("__mark"))).withColumn("loads", loads).drop("__mark")


def latest_batch_rows(loaded: DataFrame, key: str, batch_col: str = "batch_id") -> DataFrame:
    """Of loaded rows, keep for each key only those of the last batch that loaded it."""
    w = Window.partitionBy(key)
    return loaded.withColumn("__last", F.max(batch_col).over(w)).where(F.col(batch_col) == F.col("__last")).drop("__last")


def places_of_keys(target: DataFrame, rows: DataFrame, key: str, place: Column | str) -> DataFrame:
    """Distinct values of ``place`` among the target rows whose key occurs in ``rows``.

    Keys are compared by a 64-bit hash, which is all that the whole target has to
    shuffle. So a place without such a key can be among them, but none is missing.
    """
    hashed = F.xxhash64(key).alias("__key")
    found = target.select(hashed, _col(place).alias("place")).join(rows.select(hashed).distinct(), "__key", "left_semi")
    return found.select("place").distinct()


def merge_table(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    key: str,
    partition_by: str,
    cluster_by=(),
    cursor: Column | str | None = None,
    batches=(),
    mark: int | None = None,
) -> int | None:
    """Upsert ``batch`` into the partitioned Parquet table at ``path`` by ``key``.

    Every target row whose key occurs in the batch is replaced by the batch's
    rows of that key; other rows stay; nothing else is deleted. The batch is
    computed once and staged, so its plan is not re-run for each use.
    ``batches`` are journaled as applied. Returns the high-water mark after the
    merge: the larger of ``mark`` and the batch's largest ``cursor``, in epoch
    microseconds.
    """
    journal = Journal(spark, path)
    finish_open_swap(journal, path, partition_by, cluster_by)
    target = spark.read.parquet(path)
    stage = run_directory(spark, "merge-batch")
    try:
        batch, noted = batch.select(*target.columns), None
        if cursor is not None:
            batch, noted = with_mark(batch, cursor)
        batch.write.parquet(stage, compression=COMPRESSION)
        rows = spark.read.parquet(stage)
        mark = max((m for m in (mark, high_water_mark(noted)) if m is not None), default=None)
        hit = places_of_keys(target, rows, key, partition_by)
        touched = sorted(r[0] for r in rows.select(partition_by).union(hit).distinct().collect())
        kept = target.where(F.col(partition_by).isin(touched)).join(rows.select(key).distinct(), key, "left_anti")
        stage_rows(journal, kept.unionByName(rows), partition_by, cluster_by)
    finally:
        remove_own_path(spark, stage)
    journal.start(SWAP, batches, mark, touched)
    finish_open_swap(journal, path, partition_by, cluster_by)
    return mark


def pending_batches(journal: Journal, available: list[int]) -> list[int]:
    """Available batch ids not yet applied, ascending."""
    return sorted(set(available) - journal.batches)
