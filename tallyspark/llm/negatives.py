"""Hard negatives for contrastive training: rows of another label that are nearly as close to an anchor as its positives.

Scores are exact inner products of whole numbers. Anchors and candidates are
dealt to cells in blocks, so that each anchor meets every candidate once. A
cell multiplies its tiles by Strassen's recursion and keeps a short heap for
each anchor; the heaps of all cells merge into the final lists. The first pass
finds the positives, whose scores set the windows in which the second one looks
for negatives.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.scans import stored

#: Anchors or candidates of a cell, about.
BLOCK = 8192

#: Anchors and candidates multiplied at once.
TILE = (512, 2048)

#: Matrices with a side up to this are multiplied directly.
LEAF = 32

#: Stands for a candidate that does not count.
NONE = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by seven products of their quarters; odd sides get a row or column of zeros."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = (m + 1) // 2, (k + 1) // 2, (n + 1) // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1, p2 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11)
    p3, p4 = strassen(a11, b12 - b22), strassen(a22, b21 - b11)
    p5, p6 = strassen(a11 + a12, b22), strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Packed vectors as rows; shorter ones are filled up with zeros."""
    rows = [np.frombuffer(x, np.int64) for x in column.to_pylist()]
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out


def first(scores: np.ndarray, count: int) -> list[np.ndarray]:
    """Columns of the ``count`` highest scores of each row, one array for each place; of equal scores the first goes first."""
    rows, found = np.arange(len(scores)), []
    for _ in range(min(count, scores.shape[1])):
        found.append(at := scores.argmax(1))
        found[-1] = np.where(scores[rows, at] > NONE, at, -1)
        scores[rows, at] = NONE
    return found


class Heaps:
    """The ``count`` best (score, id) of each anchor so far; of equal scores the smaller id stays."""

    def __init__(self, anchors: int, count: int):
        self.count, self.heaps = count, [[] for _ in range(anchors)]

    def offer(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Takes a tile: ``scores`` of the given ``anchors`` with the candidates ``ids``, in ascending order; the scores are used up."""
        values = scores.copy()
        for at in first(scores, self.count):
            for i in np.flatnonzero(at >= 0).tolist():
                heap, item = self.heaps[anchors[i]], (int(values[i, at[i]]), -int(ids[at[i]]))
                if len(heap) < self.count:
                    heapq.heappush(heap, item)
                else:
                    heapq.heappushpop(heap, item)

    def rows(self) -> list[tuple[int, int, int]]:
        """(anchor, id, score) of everything kept."""
        return [(i, -key, score) for i, heap in enumerate(self.heaps) for score, key in heap]


def meet(anchors: DataFrame, rows: DataFrame, fields: str, work: Callable[[dict, dict], list]) -> DataFrame:
    """What ``work`` makes of the blocks of anchors and rows, given as columns in the order of their keys.

    Every anchor meets each row in exactly one cell. Blocks are dealt by a hash
    of the keys, so neither a common label nor equal vectors fill one.
    """
    blocks = [-(-x.count() // BLOCK) or 1 for x in (anchors, rows)]
    names = [f.split()[0] for f in fields.split(", ")]

    def dealt(x: DataFrame, own: int) -> DataFrame:
        block = F.pmod(F.xxhash64("key"), F.lit(blocks[own])).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1)))
        return x.withColumn("_own", block).withColumn("_other", other).withColumnsRenamed({"_own": f"_{own}", "_other": f"_{1 - own}"})

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        sides = [x.sort_by("key") for x in (left, right)]
        found = work(*sides) if all(map(len, sides)) else []
        columns = list(zip(*found)) or [[] for _ in names]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})

    return dealt(anchors, 0).groupBy("_0", "_1").cogroup(dealt(rows, 1).groupBy("_0", "_1")).applyInArrow(run, fields)


def tiles(a: np.ndarray, b: np.ndarray):
    """The product of all rows of both, in tiles with the places of their rows."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    for i in range(0, len(a), TILE[0]):
        for j in range(0, len(b), TILE[1]):
            yield np.arange(i, min(i + TILE[0], len(a))), slice(j, j + TILE[1]), strassen(a[i : i + TILE[0]], b[j : j + TILE[1]].T)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives the best rows of other labels that are ``least`` to ``most`` percent as close.

    Components are multiplied by ``scale`` and rounded down; a score is the
    inner product of two rows. An anchor's positives are the ``positives`` other
    rows of its label with the highest scores. Of equal scores the smaller key
    goes first. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. Rows take no
    part if their key, label or vector is null or a component is null or not
    finite. Missing components of shorter vectors count as 0. Of several rows
    with one key the smallest by label and vector stays. Scores must fit 64
    bits a hundredfold. Anchors without positives or negatives have no rows.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = vectors.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("anchor"), finite.alias("finite"))
    usable = usable.where("finite and key is not null and label is not null")
    rows = usable.groupBy("key").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("key", "row.*")

    def pack(batches):
        for b in batches:
            packed = [np.array(x, np.int64).tobytes() for x in b.column("vector").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("key"), b.column("label"), pa.array(packed, pa.binary()), b.column("anchor")], names=["key", "label", "vector", "anchor"])

    rows = stored(rows.mapInArrow(pack, "key long, label long, vector binary, anchor boolean"), "vectors")
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    def find_positives(left: pa.Table, right: pa.Table) -> list[tuple]:
        a, b, heaps = matrix(left["vector"]), matrix(right["vector"]), Heaps(len(left), positives)
        names, ids = left["key"].to_numpy(), right["key"].to_numpy()
        labels, others = left["label"].to_numpy(), right["label"].to_numpy()
        for same in np.intersect1d(labels, others):
            mine, theirs = np.flatnonzero(labels == same), np.flatnonzero(others == same)
            for i, j, scores in tiles(a[mine], b[theirs]):
                i, j = mine[i], theirs[j]
                scores[names[i][:, None] == ids[j]] = NONE
                heaps.offer(i, scores, ids[j])
        return [(int(names[i]), key, score) for i, key, score in heaps.rows()]

    best = lambda found, count, *group: found.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(found.columns[-1]), F.asc(found.columns[-2])))
    ).where(F.col("rank") <= count)
    near = best(meet(anchors, rows, "anchor_id long, positive_id long, positive_score long", find_positives), positives, "anchor_id")
    near = near.groupBy(F.col("anchor_id").alias("key")).agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("near"))
    aimed = stored(anchors.join(near, "key").select("key", "label", "vector", F.col("near.positive_id").alias("ids"), F.col("near.positive_score").alias("scores")), "anchors")

    def find_negatives(left: pa.Table, right: pa.Table) -> list[tuple]:
        a, b = matrix(left["vector"]), matrix(right["vector"])
        names, ids = left["key"].to_numpy(), right["key"].to_numpy()
        labels, others = left["label"].to_numpy(), right["label"].to_numpy()
        close, scores_of = left["ids"].to_pylist(), left["scores"].to_pylist()
        heaps = [Heaps(len(left), negatives) for _ in range(positives)]
        for i, j, scores in tiles(a, b):
            other = labels[i][:, None] != others[j]
            for n, kept in enumerate(heaps):
                has = np.array([len(scores_of[x]) > n for x in i])
                goal = np.array([scores_of[x][n] if h else 0 for x, h in zip(i, has)])[:, None]
                fits = other & has[:, None] & (100 * scores >= least * goal) & (100 * scores <= most * goal)
                kept.offer(i, np.where(fits, scores, NONE), ids[j])
        return [(int(names[i]), close[i][n], scores_of[i][n], key, score) for n, kept in enumerate(heaps) for i, key, score in kept.rows()]

    far = meet(aimed, rows, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long", find_negatives)
    return best(far, negatives, "anchor_id", "positive_id").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
