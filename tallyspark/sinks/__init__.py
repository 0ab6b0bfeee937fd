"""Sinks: named views, replaced tables, partitioned and clustered layout,
high-water-mark selection, and partition-level merges that survive a stop."""

from tallyspark.sinks.tables import publish_view, read_table, table_exists, write_table
from tallyspark.sinks.incremental import apply_batches, merge_table, new_rows, pending_batches
from tallyspark.sinks.workspace import run_directory, shared_directory

__all__ = [
    "publish_view",
    "read_table",
    "table_exists",
    "write_table",
    "apply_batches",
    "merge_table",
    "new_rows",
    "pending_batches",
    "run_directory",
    "shared_directory",
]
