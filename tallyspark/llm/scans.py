"""Streaming a table's texts through a Python worker, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from tallyspark.sinks.workspace import run_directory

#: A worker sees at most so many bytes of text at once, or one text if that is longer.
SLICE_BYTES = 4 << 20


class Kept:
    """What a worker process keeps from task to task: the state of its last scan only, so that memory stays bounded."""

    key = state = None
    used = False

    @classmethod
    def get(cls, build: Callable, *args: object):
        """``build(*args)``, or what it made for the last scan."""
        if cls.key != (build, args):
            cls.key = cls.state = None
            cls.state, cls.key = build(*args), (build, args)
        cls.used = True
        return cls.state


#: Bytes outside words become spaces, and A-Z become a-z; all bytes beyond ASCII belong to words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased runs of letters and digits in a text, as UTF-8."""
    return (text or "").encode(errors="surrogatepass").translate(WORD_BYTES).split()


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` whose texts hold about ``limit`` bytes at most."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if i > start and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def scan_texts(docs: DataFrame, key: str, text: str, fields: str, make: Callable[[], Callable[..., Iterable]], kind: str = "string", *beside: str) -> DataFrame:
    """One row per document: ``key`` and the ``fields`` that a worker finds in its text.

    ``make`` runs once per task and returns the worker, a function from a list
    of texts (null: None) to one column (list or Arrow array) per field. Other
    columns of ``docs`` are not read, so their names cannot clash. ``kind`` is
    "string", or "binary" for texts given as bytes. The worker also gets a list
    for each column ``beside`` the text.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).cast(kind).alias("text"), *beside)
    types = StructType([docs.schema["key"], *_parse_datatype_string(fields).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        Kept.used = False
        out, work = to_arrow_schema(types), make()
        if not Kept.used:
            Kept.key = Kept.state = None
        for batch in batches:
            for part in text_slices(batch, "text"):
                columns = [part.column("key"), *work(*(part.column(c).to_pylist() for c in ("text", *beside)))]
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, out, strict=True)], schema=out
                )

    return docs.mapInArrow(run, types).withColumnRenamed("key", key)


def gather_texts(docs: DataFrame, text: str, fields: str, work: Callable[[Iterator[list[list]]], Iterable[list]], *beside: str) -> DataFrame:
    """What tasks gather from all their texts: rows of ``fields`` that ``work`` yields, as one column for each field.

    ``work`` takes a task's slices, each the list of texts (null: None) and a
    list for each column ``beside``, and may yield rows at any time.
    """
    docs = docs.select(F.col(text).cast("string").alias("text"), *beside)
    types = _parse_datatype_string(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = ([part.column(c).to_pylist() for c in ("text", *beside)] for batch in batches for part in text_slices(batch, "text"))
        for columns in work(slices):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=types.names)

    return docs.mapInArrow(run, types)


def word_portions(text: str | None, limit: int = 1 << 20) -> Iterator[bytes]:
    """A text for splitting into words: UTF-8 in lower case, a space for each byte outside words, in portions that cut no word.

    Portions hold about ``limit`` bytes, or one word if that is longer.
    """
    data = (text or "").encode(errors="surrogatepass").translate(WORD_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + limit) if start + limit < len(data) else -1
        yield data[start : end if end >= 0 else len(data)]
        start = end if end >= 0 else len(data)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written once as a table below the session's shared folder."""
    path = run_directory(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def runs_of(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """The rows of each value of ``column``, a long by which the batches are sorted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch.column(column).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        if held and held[0].column(column)[0].as_py() != values[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(cuts, cuts[1:]):
            part = batch.slice(start, end - start)
            if end < len(values):
                yield pa.Table.from_batches([*held, part])
                held = []
            else:
                held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def in_cells(rows: DataFrame, weight: Column, most: int, *group: str) -> DataFrame:
    """Deals the rows of each group to tasks so that any two of them meet in one ``cell``, of twice ``most`` at the most.

    ``weight`` is the group's total weight. A group that fits is one cell; the
    rows of a larger one are cut into blocks, and every two blocks make a cell.
    Each row also gets the number of its own ``block``.
    """
    blocks = F.ceil(weight / most).cast("int")
    rows = rows.withColumns({"_blocks": F.greatest(blocks, F.lit(1)), "block": F.pmod(F.xxhash64(*rows.columns), F.greatest(blocks, F.lit(1))).cast("int")})
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    cell = F.xxhash64(*group, F.least("block", "_other"), F.greatest("block", "_other"))
    return rows.withColumn("cell", cell).drop("_blocks", "_other").repartition("cell").sortWithinPartitions("cell")
