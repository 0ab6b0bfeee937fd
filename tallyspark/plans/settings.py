"""Session settings sized for a given input volume.

Shuffle partitions are sized so one partition of the largest shuffle fits
comfortably in an executor task's share of memory, and scans split files
into tasks of a bounded size. Adaptive execution then coalesces small
partitions and splits skewed ones at run time, so the initial number only
has to be an upper bound.
"""

from __future__ import annotations

GIB = 1 << 30
MIB = 1 << 20


def recommended_settings(
    input_bytes: int,
    executor_memory_bytes: int = 16 * GIB,
    cores_per_executor: int = 4,
    executors: int = 1000,
    shuffle_ratio: float = 0.5,
) -> dict[str, str]:
    """Spark SQL settings for jobs reading about ``input_bytes`` of Parquet.

    ``shuffle_ratio`` is the share of the input the largest shuffle carries
    (after column pruning and partial aggregation). Each shuffle partition
    targets at most a quarter of a task's memory share, and at least
    enough partitions for three waves over all cores.
    """
    task_memory = executor_memory_bytes // max(cores_per_executor, 1)
    target = max(64 * MIB, min(512 * MIB, task_memory // 4))
    shuffle_bytes = int(input_bytes * shuffle_ratio)
    cores = executors * cores_per_executor
    partitions = max(3 * cores, -(-shuffle_bytes // target))
    split = max(128 * MIB, min(1 * GIB, task_memory // 4))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target),
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MIB),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(min(cores, 10000)),
    }


def apply_settings(spark, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on a session."""
    for k, v in settings.items():
        spark.conf.set(k, v)
