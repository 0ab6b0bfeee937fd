"""Line deduplication: later copies of repeated runs of lines go.

Documents are sequences of line ids. Prefix doubling names the runs of 1, 2,
4, ... lines that occur more than once in all documents: a run's name joins
the names of its halves, and only names that are still shared go on to the
next level. Like the ranks of a suffix array, two such names, which may
overlap, tell whether runs of any length are equal, and the first place of a
name is the leftmost suffix of its common-prefix interval.

A repeated run counts from ``min_words`` words on. Every such run is covered by
its shortest parts that reach so many words, going forward or back from each of
its lines. So these parts are looked up instead of all pairs of copies, and the
lines of those that stand somewhere earlier as well are deleted.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.scans import scan_texts


def line_runs(text: str, min_words: int) -> list[dict]:
    """For each line its ``name`` (a hash) and the lengths of the shortest runs from it on with ``min_words`` words."""
    lines = text.split("\n")
    before = np.cumsum([0, *(len(x.split()) for x in lines)])
    ahead = np.searchsorted(before, before[:-1] + min_words)
    back = np.searchsorted(before, before[1:] - min_words, side="right") - 1
    runs: list[set] = [{int(end) - i} if end <= len(lines) else set() for i, end in enumerate(ahead)]
    for last, start in enumerate(back):
        if start >= 0:
            runs[start].add(last + 1 - int(start))
    return [{"name": xxhash.xxh3_64_intdigest(x.encode(errors="surrogatepass")) - (1 << 63), "runs": sorted(r)} for x, r in zip(lines, runs)]


def _ahead(value: str, lines: int) -> Column:
    """``value`` of the row that stands ``lines`` further down in the same document; null without one."""
    return F.first(value).over(Window.partitionBy("doc").orderBy("line").rangeBetween(lines, lines))


def _shared(rows: DataFrame, *name: str) -> DataFrame:
    """The rows whose name others have as well, with the ``first`` place of each name."""
    known = rows.groupBy(*name).agg(F.min(F.struct("doc", "line")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(known, list(name))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """``key``, ``line`` (from 0) of every line that belongs to a later copy of a run of ``min_words`` words or more.

    Copies are ordered by key and line; keys must be unique. Lines are equal if
    all their characters are. Null and empty texts have no such runs.
    """
    found = scan_texts(docs, key, text, "lines array<struct<name:long,runs:array<int>>>", lambda: lambda texts: [[line_runs(x or "", min_words) for x in texts]])
    lines = found.select(F.col(key).alias("doc"), F.posexplode("lines").alias("line", "at")).select("doc", "line", "at.name", "at.runs")
    level, size, gone = _shared(lines, "name").drop("first").checkpoint(), 1, []
    while True:
        some = level.select("doc", "line", "name", F.explode("runs").alias("run")).where((F.col("run") >= size) & (F.col("run") < 2 * size))
        ends = level.select("doc", F.col("line").alias("last"), F.col("name").alias("end"))
        runs = some.withColumn("last", F.col("line") + F.col("run") - size).join(ends, ["doc", "last"])
        later = _shared(runs.drop("last"), "name", "end", "run").where(F.col("first") < F.struct("doc", "line"))
        gone.append(later.select("doc", F.explode(F.sequence("line", F.col("line") + F.col("run") - 1)).alias("line")))
        if level.where(F.exists("runs", lambda r: r >= 2 * size)).isEmpty():
            break
        longer = level.withColumn("next", _ahead("name", size)).where("next is not null").withColumn("name", F.xxhash64("name", "next")).drop("next")
        level, size = _shared(longer, "name").drop("first").checkpoint(), 2 * size
    lines = gone[0]
    for more in gone[1:]:
        lines = lines.unionByName(more)
    return lines.distinct().withColumnRenamed("doc", key)


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds, and their number in ``lines_dropped``.

    All columns and rows stay; a text that has lost every line is empty. A
    column ``lines_dropped`` of the input is replaced.
    """
    gone = repeated_lines(docs, key, text, min_words).groupBy(F.col(key).alias("doc")).agg(F.collect_list("line").alias("gone"))
    joined = docs.select(F.struct(*docs.columns).alias("row")).join(gone, F.col("row").getField(key) == F.col("doc"), "left")
    value, whole = F.col("row").getField(text), F.col("gone").isNull()

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    shorter = F.transform(F.array(F.split(value, "\n")), rest)[0]  # bound to a variable, the text is split once, not for every line
    columns = [F.when(whole, value).otherwise(shorter).alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns if c != "lines_dropped"]
    return joined.select(*columns, F.coalesce(F.size("gone"), F.lit(0)).alias("lines_dropped"))
