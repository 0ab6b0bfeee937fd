"""Named views and stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sinks.workspace import path_exists

#: Compression of stored tables: hashed keys, most of what they hold, take half the room that Spark's default gives them.
COMPRESSION = "zstd"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model under a name without storing it (a session temp view)."""
    df.createOrReplaceTempView(name)
    return df


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table (a folder with data) exists at ``path``."""
    return path_exists(spark, path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def _width(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, key: str, share: float | Column) -> Column:
    """A number that deals the rows of a group by ``key`` over as many tasks as its ``share`` of all rows calls for."""
    parts = F.ceil(F.lit(2 * _width(df)) * share)
    return F.pmod(F.shiftright(F.xxhash64(key), 16), parts).cast("int")


def layout(
    df: DataFrame, partition_by: str | None = None, granularity: str = "day", cluster_by=(), balance: str = "hash"
) -> tuple[DataFrame, str | None]:
    """Arrange rows for a partitioned, clustered write.

    ``balance='hash'`` (for aggregated tables whose partitions are small)
    sends each partition value to one of a fixed number of tasks, so every
    partition folder gets one file and all tasks write in parallel.
    ``balance='rebalance'`` (for large tables) hash-partitions by the
    partition column and lets adaptive execution split partitions above the
    advisory size and merge small ones, so a heavy day spans several tasks
    and no sampling pass re-runs the input. ``balance='kept'`` leaves each row
    in its task, for rows that already lie together. Rows are then sorted by the
    partition column and the cluster keys within each task, so every file is
    clustered. Granularity ``month`` or ``year`` partitions by the first day
    of the period in an added ``<column>_<granularity>`` column.
    """
    if partition_by is None:
        if cluster_by:
            df = df.sortWithinPartitions(*cluster_by)
        return df, None
    part_col = partition_by
    if granularity != "day":
        part_col = f"{partition_by}_{granularity}"
        df = df.withColumn(part_col, F.trunc(F.col(partition_by), granularity))
    if balance == "rebalance":
        df = df.hint("rebalance", part_col)
    elif balance == "hash":
        df = df.repartition(_width(df), part_col)
    elif balance != "kept":
        raise ValueError(f"unknown balance {balance!r}")
    return df.sortWithinPartitions(part_col, *cluster_by), part_col


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    granularity: str = "day",
    cluster_by=(),
    mode: str = "overwrite",
    fmt: str = "parquet",
    balance: str = "hash",
) -> str:
    """Store a model at ``path``, fully replacing what was there (``mode='overwrite'``).

    Returns the path. See :func:`layout` for partitioning and clustering.
    """
    arranged, part_col = layout(df, partition_by, granularity, cluster_by, balance)
    writer = arranged.write.mode(mode).format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", COMPRESSION)
    if part_col is not None:
        writer = writer.partitionBy(part_col)
    writer.save(path)
    return path
