"""Changing stored tables so that a stopped job can be completed.

A Parquet table has no transactions: a job that stops while it replaces
partitions leaves some of them old and some new. So before a table changes, the
complete new content of its partitions is staged beside it, and the table's
journal says what is about to happen. A later run first carries out what the
journal still has open (:func:`finish_open_swap`), which gives the same table
as if nothing had stopped. Journal and staged rows lie beside the table, in
``_journal/<table>`` and ``_staged/<table>``; one writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from tallyspark.sinks import tables
from tallyspark.sinks.tables import COMPRESSION, layout
from tallyspark.sinks.workspace import path_exists

ENTRY = "number bigint, done boolean, kind string, batches array<bigint>, mark_micros bigint, partitions array<string>"

#: Kinds of entries: the table is created or rebuilt whole, some partitions are replaced, or something is only noted.
CREATE, REFRESH, SWAP, NOTE = "create", "refresh", "swap", "note"
WHOLE = (CREATE, REFRESH)


@dataclass(frozen=True)
class Entry:
    """A change of a table: the batches it applies, the high-water mark after it and the partitions it replaces."""

    number: int
    kind: str
    batches: tuple[int, ...] = ()
    mark_micros: int | None = None
    partitions: tuple[str, ...] = field(default=())


class Journal:
    """The changes of the table at ``path``, in order."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, (folder, name) = spark, path.rstrip("/").rsplit("/", 1)
        self.log, self.staged = f"{folder}/_journal/{name}", f"{folder}/_staged/{name}"
        self.done: list[Entry] = []
        self.open: Entry | None = None
        if path_exists(spark, self.log):
            rows = sorted(spark.read.schema(ENTRY).parquet(self.log).collect(), key=lambda r: (r.number, r.done))
            entries = {r.number: Entry(r.number, r.kind, tuple(r.batches), r.mark_micros, tuple(r.partitions)) for r in rows}
            finished = {r.number for r in rows if r.done}
            self.done = [entries[n] for n in sorted(finished)]
            # only the last change can be open: each run completes it before starting another
            self.open = next((entries[n] for n in sorted(entries, reverse=True)[:1] if n not in finished), None)

    @property
    def complete(self) -> bool:
        """Whether the table has been written whole and no such change is open."""
        return any(e.kind in WHOLE for e in self.done) and not (self.open and self.open.kind in WHOLE)

    @property
    def batches(self) -> set[int]:
        """Batches that the table holds; a whole rewrite starts anew."""
        last = max((i for i, e in enumerate(self.done) if e.kind in WHOLE), default=0)
        return {b for e in self.done[last:] for b in e.batches}

    @property
    def mark(self) -> int | None:
        """The high-water mark after the last change, in epoch microseconds."""
        return self.done[-1].mark_micros if self.done else None

    def _append(self, entry: Entry, done: bool) -> None:
        values = (entry.number, done, entry.kind, list(entry.batches), entry.mark_micros, list(entry.partitions))
        fields = [F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, _parse_datatype_string(ENTRY))]
        self.spark.range(1).coalesce(1).select(*fields).write.mode("append").parquet(self.log)

    def start(self, kind: str, batches=(), mark_micros: int | None = None, partitions=()) -> Entry:
        """Notes a change before the table is touched."""
        last = max([e.number for e in self.done] + [self.open.number if self.open else 0])
        self.open = Entry(last + 1, kind, tuple(batches), mark_micros, tuple(map(str, partitions)))
        self._append(self.open, False)
        return self.open

    def finish(self, mark_micros: int | None = None) -> None:
        """Notes that the open change is complete; ``mark_micros`` if it became known only now."""
        entry = self.open
        if mark_micros is not None:
            entry = Entry(entry.number, entry.kind, entry.batches, mark_micros, entry.partitions)
        self._append(entry, True)
        self.done.append(entry)
        self.open = None

    def note(self, batches) -> None:
        """Notes batches whose rows are already stored."""
        self.start(NOTE, batches)
        self.finish()


def drop_partitions(spark: SparkSession, path: str, partition_by: str, values) -> None:
    """Remove partitions through Spark: a static-partition overwrite with no rows."""
    data = spark.read.parquet(path)
    prefix, columns = "DATE" if data.schema[partition_by].dataType.simpleString() == "date" else "", ", ".join(f"`{c}`" for c in data.columns if c != partition_by)
    name = f"tallyspark_{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([], data.drop(partition_by).schema).createOrReplaceTempView(f"{name}_empty")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        for v in values:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition_by}` = {prefix}'{v}') SELECT {columns} FROM {name}_empty")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(f"{name}_empty")


def stage_rows(journal: Journal, rows: DataFrame, partition_by: str, cluster_by=(), balance: str = "rebalance") -> DataFrame:
    """The complete new content of the partitions that are to be replaced, stored beside the table.

    It is arranged here as the table is, so that the replacement needs no shuffle.
    """
    arranged, _ = tables.layout(rows, partition_by, cluster_by=cluster_by, balance=balance)
    arranged.write.mode("overwrite").parquet(journal.staged, compression=COMPRESSION)
    return journal.spark.read.parquet(journal.staged)


def finish_open_swap(journal: Journal, path: str, partition_by: str, cluster_by=()) -> bool:
    """Carries out the open partition replacement, if any, from its staged rows; doing so again changes nothing.

    Partitions named in the journal that have no staged rows are dropped.
    Afterwards the staged rows are replaced by an empty table.
    """
    if not journal.open or journal.open.kind != SWAP:
        return False
    spark, staged = journal.spark, journal.spark.read.parquet(journal.staged)
    text = F.col(partition_by).cast("string")
    present = {r[0] for r in staged.select(text).distinct().collect()}
    if present:
        arranged, _ = layout(staged, partition_by, cluster_by=cluster_by, balance="kept")
        writer = arranged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
        writer.parquet(path, compression=COMPRESSION)
    gone = [p for p in journal.open.partitions if p not in present]
    if gone:
        stored = {r[0] for r in spark.read.parquet(path).where(text.isin(gone)).select(text).distinct().collect()}
        if stored:
            drop_partitions(spark, path, partition_by, sorted(stored))
    journal.finish()
    spark.range(0).write.mode("overwrite").parquet(journal.staged)
    return True
