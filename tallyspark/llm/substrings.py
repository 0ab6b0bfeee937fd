"""Repeated substrings across whole texts, found by a merge sort of sampled suffixes.

A byte goes if a string of ``LENGTH`` bytes over it stands earlier too. Sorting
every suffix would take many times the corpus, so suffixes are sampled by
content: every window of ``LENGTH`` bytes names an anchor, the start of its
``CONTEXT`` bytes with the least hash. Equal windows name the same anchor in
themselves, and neighbouring windows mostly share theirs.

1. The windows of one anchor and the text under them form a stretch. Stretches
   with equal text are settled by hashes: all but the first are repeats. What
   stands under an anchor whose context occurs nowhere else is unique.
2. Where different stretches share a context, copies begin or end. The
   suffixes from these anchors are sorted in each task, and the sorted runs are
   exchanged in front coding: each entry holds only what differs from the one
   before. A loser tree merges the runs. It knows how far each entry agrees
   with the last output, so bytes known to be equal are never compared again.
3. The common prefixes of the merged suffixes, with the few bytes before the
   anchors, tell exactly which windows stand earlier.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.scans import runs_of, scan_texts, text_slices
from tallyspark.llm.shingles import Powers, mixed
from tallyspark.sinks.workspace import run_directory

LENGTH, CONTEXT = 100, 32

#: Windows that are hashed at a time, and the bits that number them.
PIECE, PLACE = (1 << 20) - LENGTH, np.uint64((1 << 20) - 1)


def stretches(data: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """Rows of context hash, text hash, first window, number of windows, and anchor; ``starts`` are those of the texts in ``data``."""
    Powers.reach(PIECE + LENGTH + 1)
    for at in range(0, len(data) - LENGTH + 1, PIECE):
        part = data[at : at + PIECE + LENGTH - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * Powers.up[: len(part)], out=sums[1:])
        context = mixed((sums[CONTEXT:] - sums[:-CONTEXT]) * Powers.down[: len(sums) - CONTEXT])
        least = context & ~PLACE | np.arange(len(context), dtype=np.uint64)
        size, wanted = 1, LENGTH - CONTEXT + 1
        while size < wanted:
            step = min(size, wanted - size)
            least, size = np.minimum(least[:-step], least[step:]), size + step
        anchor = (least & PLACE).astype(np.int64)
        text = np.searchsorted(starts, [at, at + len(part)], side="right")
        edges = starts[text[0] : text[1]] - at  # no window may reach over these
        inside = np.zeros(len(anchor) + LENGTH, np.int32)
        np.add.at(inside, np.maximum(edges - LENGTH + 1, 0), 1)
        np.add.at(inside, np.minimum(edges, len(anchor)), -1)
        whole = np.cumsum(inside[: len(anchor)]) == 0
        same = whole[1:] & whole[:-1] & (anchor[1:] == anchor[:-1])
        first, last = np.flatnonzero(whole & ~np.r_[False, same]), np.flatnonzero(whole & ~np.r_[same, False])
        under = mixed((sums[last + LENGTH] - sums[first]) * Powers.down[first]) + (last - first).astype(np.uint64)
        yield np.stack([context[anchor[first]].view(np.int64), under.view(np.int64), first + at, last - first + 1, anchor[first] + at])


def _stretch_rows(docs: DataFrame, parts: int) -> DataFrame:
    """The stretches of all documents, packed in one row for each of ``parts`` cells and slice of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = [x or b"" for x in part.column("text").to_pylist()]
                starts = np.cumsum([0, *map(len, texts)])
                data = np.frombuffer(b"".join(texts), np.uint8)
                rows = np.concatenate([np.empty((5, 0), np.int64), *stretches(data, starts)], axis=1)
                owner = np.searchsorted(starts, rows[2], side="right") - 1
                doc, start = part.column("doc").to_numpy()[owner], rows[2] - starts[owner]
                cell = rows[0] % parts
                by_cell = np.argsort(cell, kind="stable")
                bounds = np.searchsorted(cell[by_cell], np.arange(parts + 1))
                for c in range(parts):
                    if len(own := by_cell[bounds[c] : bounds[c + 1]]):
                        packed = [rows[0][own], rows[1][own], doc[own], start[own].astype(np.int32), rows[3][own].astype(np.int8), (rows[4] - rows[2])[own].astype(np.int8)]
                        yield pa.RecordBatch.from_arrays([pa.array([c], pa.int64()), *(pa.array([x.tobytes()], pa.binary()) for x in packed)], names=NAMES)

    return docs.mapInArrow(run, "cell long, " + ", ".join(f"{n} binary" for n in NAMES[1:]))


NAMES = ["cell", "context", "content", "doc", "start", "windows", "anchor"]
KINDS = [np.int64, np.int64, np.int64, np.int32, np.int8, np.int8]


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches that repeat an earlier one whole, and those that share their context with different ones (``open``)."""
    for group in runs_of(batches, "cell"):
        context, content, doc, start, windows, anchor = (np.frombuffer(b"".join(group[n].to_pylist()), k) for n, k in zip(NAMES[1:], KINDS))
        order = np.lexsort((start, doc, content, context))
        context, content = context[order], content[order]
        new_context = np.r_[True, context[1:] != context[:-1]]
        first = new_context | np.r_[True, content[1:] != content[:-1]]
        number = np.cumsum(new_context) - 1
        contested = first & (np.bincount(number[first])[number] > 1)
        keep = np.flatnonzero(~first | contested)
        rows = order[keep]
        for at in range(0, len(keep), 100_000):
            some, row = keep[at : at + 100_000], rows[at : at + 100_000]
            columns = [doc[row], start[row], windows[row].astype(np.int32), anchor[row].astype(np.int32), context[some], contested[some]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc", "start", "windows", "anchor", "context", "open"])


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """How many bytes agree, from the ``known`` equal ones on."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    while end - known > 1:
        half = (known + end) // 2
        if a[known:half] == b[known:half]:
            known = half
        else:
            end = half
    return known


def merge_runs(runs: list[Iterable[tuple]]) -> Iterator[tuple[int, bytes, tuple]]:
    """Merges sorted, front-coded runs by a loser tree.

    An entry is how many bytes it shares with the one before it in its run, the
    bytes after these, and what belongs to it. Yields each entry's common prefix
    with the one before it in the output, its string, and what belongs to it.
    """
    runs = [iter(r) for r in runs]
    leaves = 1 << max(len(runs) - 1, 0).bit_length()
    text: list[bytes] = [b""] * leaves
    rest: list[tuple] = [()] * leaves

    def advance(i: int) -> int:
        """The run's next entry and its common prefix with the last one; -1 at the end."""
        entry = next(runs[i], None) if i < len(runs) else None
        if entry is None:
            return -1
        text[i], rest[i] = text[i][: entry[0]] + entry[1], entry[2]
        return entry[0]

    losers = [(0, -1)] * leaves  # run and its common prefix with the last output

    def play(a: tuple[int, int], b: tuple[int, int]) -> tuple[tuple[int, int], tuple[int, int]]:
        """Winner and loser; the longer common prefix with the last output is the smaller string."""
        if a[1] != b[1]:
            return (a, b) if a[1] > b[1] else (b, a)
        if a[1] < 0:
            return a, b
        x, y = text[a[0]], text[b[0]]
        shared = common_prefix(x, y, a[1])
        if x[shared : shared + 1] <= y[shared : shared + 1]:
            return a, (b[0], shared)
        return b, (a[0], shared)

    level = [(i, advance(i)) for i in range(leaves)]
    node = leaves // 2
    while node:
        played = [play(level[2 * i], level[2 * i + 1]) for i in range(node)]
        losers[node : 2 * node] = [loser for _, loser in played]
        level, node = [winner for winner, _ in played], node // 2
    best = level[0]
    while best[1] >= 0:
        i = best[0]
        yield best[1], text[i], rest[i]
        best, node = (i, advance(i)), (i + leaves) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def repeated_windows(prefixes: list[int], entries: list[tuple[bytes, int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Document, start and end of what stands earlier, among sorted suffixes with a common context.

    An entry is the text from the stretch's first window to its anchor, the
    number of windows, the document and the first window's start.
    """
    gone: dict[int, list[int]] = {}
    for back in range(LENGTH - CONTEXT + 1):  # the windows that start so many bytes before their anchors
        first: dict[tuple[int, bytes], tuple] = {}
        held, equal = [], 0
        for i, (before, windows, doc, start) in enumerate(entries):
            if prefixes[i] < LENGTH - back:
                equal = i
            if len(before) - windows < back <= len(before):
                key, place = (equal, before[len(before) - back :]), (doc, start + len(before) - back)
                held.append((i, key, place))
                if key not in first or place < first[key]:
                    first[key] = place
        for i, key, place in held:
            if first[key] < place:
                gone.setdefault(i, []).append(place[1])
    for i, starts in gone.items():
        doc = entries[i][2]
        end = begin = max(starts)
        for s in sorted(starts, reverse=True)[1:]:
            if s != begin - 1:
                yield doc, begin, end + LENGTH
                end = s
            begin = s
        yield doc, begin, end + LENGTH


def _sorted_runs(docs: DataFrame, parts: int) -> DataFrame:
    """The suffixes from the anchors in ``open``, sorted and front-coded for each of ``parts`` cells and slice of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                cells: dict[int, list] = {}
                for doc, text, anchors in zip(*(part.column(n).to_pylist() for n in ("doc", "text", "open"))):
                    for x in anchors:
                        at = x["start"] + x["anchor"]
                        entry = text[at : x["start"] + x["windows"] - 1 + LENGTH], text[x["start"] : at], x["windows"], doc, x["start"]
                        cells.setdefault(x["context"] % parts, []).append(entry)
                for cell, entries in cells.items():
                    entries.sort()
                    shared = [0, *(common_prefix(a[0], b[0], 0) for a, b in zip(entries, entries[1:]))]
                    suffix, before, windows, doc, start = zip(*entries)
                    columns = [shared, [s[n:] for s, n in zip(suffix, shared)], before, windows, doc, start]
                    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.int64(), pa.int32()]
                    yield pa.RecordBatch.from_arrays([pa.array([cell], pa.int64()), *(pa.array([c], pa.list_(k)) for c, k in zip(columns, kinds))], names=RUN)

    return docs.mapInArrow(run, "cell long, shared array<int>, suffix array<binary>, before array<binary>, windows array<int>, doc array<long>, start array<int>")


RUN = ["cell", "shared", "suffix", "before", "windows", "doc", "start"]


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges the runs of each cell and gives the spans that stand earlier."""

    def spans(group: pa.Table) -> Iterator[tuple[int, int, int]]:
        runs = [zip(*r[:2], zip(*r[2:])) for r in zip(*(group[n].to_pylist() for n in RUN[1:]))]
        prefixes, entries = [], []
        for shared, _, rest in merge_runs(runs):
            if shared < CONTEXT and entries:
                yield from repeated_windows(prefixes, entries)
                prefixes, entries = [], []
            prefixes.append(shared)
            entries.append(rest)
        yield from repeated_windows(prefixes, entries)

    for group in runs_of(batches, "cell"):
        if found := list(spans(group)):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["doc", "begin", "end"])


def cut(texts: list[bytes | None], spans: list[list[dict] | None]) -> tuple[list, list]:
    """What is left of each text, and the maximal spans that are gone."""
    kept, removed = [], []
    for text, own in zip(texts, spans):
        text, joined = text or b"", []
        for s in sorted((s["begin"], s["end"]) for s in own or ()):
            if joined and s[0] <= joined[-1]["end"]:
                joined[-1]["end"] = max(joined[-1]["end"], s[1])
            else:
                joined.append({"begin": s[0], "end": s[1]})
        edges = [0, *(e for s in joined for e in (s["begin"], s["end"])), len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        removed.append(joined)
    return kept, removed


def drop_repeated_substrings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``key``, the bytes that are ``kept``, and the spans of bytes that were ``removed``.

    Texts count as UTF-8. A byte is removed if a string of 100 bytes over it
    also starts earlier: in a document with a smaller key, or further up in the
    same one. Strings never reach over documents. A null text is empty. ``key``
    is an integer column without nulls and with unique values.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").cast("binary").alias("text"))
    packed = _stretch_rows(texts, parts).repartition(parts, "cell").sortWithinPartitions("cell")
    stored = run_directory(spark, "stretches")
    packed.mapInArrow(_settle, "doc long, start int, windows int, anchor int, context long, open boolean").write.parquet(stored)
    found = spark.read.parquet(stored)

    contested = found.where("open").groupBy("doc").agg(F.collect_list(F.struct("start", "windows", "anchor", "context")).alias("open"))
    runs = _sorted_runs(texts.join(contested, "doc").select("doc", "text", "open"), parts)
    partly = runs.repartition(parts, "cell").sortWithinPartitions("cell").mapInArrow(_merge, "doc long, begin long, end long")
    wholly = found.where("not open").select("doc", F.col("start").cast("long").alias("begin"), (F.col("start") + F.col("windows") - 1 + LENGTH).cast("long").alias("end"))
    spans = wholly.unionByName(partly).groupBy("doc").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    joined = texts.join(spans, "doc", "left")
    result = scan_texts(joined, "doc", "text", "kept binary, removed array<struct<begin:long,end:long>>", lambda: cut, "binary", "spans")
    return result.withColumnRenamed("doc", key)
