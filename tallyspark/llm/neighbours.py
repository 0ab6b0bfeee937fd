"""Near-duplicate vectors by cosine similarity, found by NN-descent.

Random hyperplanes put similar vectors into common groups, where each finds its
first neighbours. Every round then compares the neighbours of each vector with
one another, since neighbours of neighbours are likely to be neighbours, and
keeps the best. There are at least so many rounds that the hyperplanes alone
would bring nearly all pairs together. After these an audit compares one vector
of each of many groups with all others, and the rounds go on until nearly all
links that it sees are connected.

A list holds a vector's best links and, beside them, its best other neighbours,
so a vector with many copies still sees past these. No link that is found is
lost when lists are cut: what the links of a group connect is kept apart from
the lists. Links are then counted exactly among all vectors that they connect,
in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tallyspark.llm.scans import in_cells, runs_of
from tallyspark.operators.components import connected_components

#: Links and other neighbours listed per vector while searching; vectors compared at once; groupings by hyperplanes in every round.
LIST, GROUP, PLANES = 8, 512, 6

#: Columns of the pairs that a search finds.
EDGES = "a long, b long, cosine double, joined boolean"

#: The share of links that must be connected, on average over the audited vectors that have any.
RECALL = 0.995

#: Vectors audited at first, how many of them should have links, and how many are audited at most to find these.
AUDITED, LINKED, MOST = 500, 200, 8000


def unit_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one dimension as rows of length 1."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    x = x / np.abs(x).max(1, keepdims=True)  # squares of very large or small numbers would be lost
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _per_cell(cells: DataFrame, fields: str, work: Callable[[pa.Table], list[np.ndarray]]) -> DataFrame:
    """The columns that ``work`` makes of each cell's rows."""
    names = [f.split()[0] for f in fields.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs_of(batches, "cell"):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in work(group)], names=names)

    return cells.mapInArrow(run, fields)


def _lowest(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The smallest id that each vector reaches by links within the group."""
    low = ids.copy()
    some = np.flatnonzero(linked.any(1))
    links = linked[np.ix_(some, some)]
    while len(some):
        new = np.minimum(low[some], np.where(links, low[some], np.iinfo(np.int64).max).min(1))
        if (new == low[some]).all():
            break
        low[some] = new
    return low


def _nearest(least: float) -> Callable[[pa.Table], list[np.ndarray]]:
    def work(group: pa.Table) -> list[np.ndarray]:
        """Each vector's best links and best other neighbours within the group, and (``joined``) the smallest vector that links reach there."""
        ids, x = group["id"].to_numpy(), unit_vectors(group["vector"])
        cosine = x @ x.T
        cosine[ids[:, None] == ids] = -2
        linked = cosine >= least
        low = _lowest(ids, linked)
        apart = low != ids
        a, b, found = [ids[apart]], [low[apart]], [np.full(apart.sum(), -2.0)]
        k = min(LIST, len(ids) - 1)
        for part in (np.where(linked, cosine, -2), np.where(linked, -2, cosine)) if k else ():
            best = np.argpartition(-part, k - 1, axis=1)[:, :k]
            value = np.take_along_axis(part, best, 1).ravel()
            real = value > -2
            a.append(np.repeat(ids, k)[real])
            b.append(ids[best.ravel()][real])
            found.append(value[real])
        joined = np.arange(sum(map(len, a))) < len(a[0])
        return [np.concatenate(a), np.concatenate(b), np.concatenate(found), joined]

    return work


def _grouped(rows: DataFrame, seed: int, *key: str) -> DataFrame:
    """Deals the vectors of each key to groups of about ``GROUP`` at most, at random if there are more."""
    sizes = rows.groupBy(*key).agg(F.count("*").alias("_n"))
    part = F.pmod(F.xxhash64("id", F.lit(seed)), F.ceil(F.col("_n") / GROUP))
    cells = rows.join(sizes, list(key)).select(F.xxhash64(*key, part).alias("cell"), "id", "vector")
    return cells.repartition("cell").sortWithinPartitions("cell")


def _best(edges: DataFrame, least: float) -> DataFrame:
    """The ``LIST`` best links and the ``LIST`` best other neighbours of each vector, and all pairs that links join."""
    rank = F.row_number().over(Window.partitionBy("a", F.col("cosine") >= least).orderBy(F.desc("cosine"), "b"))
    pairs = edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.max("joined").alias("joined"))
    return pairs.withColumn("listed", (rank <= LIST) & (F.col("cosine") > -2)).where("listed or joined")


def _by_planes(vectors: DataFrame, bits: int, seed: int, least: float) -> DataFrame:
    """Neighbours among vectors on the same side of ``bits`` random hyperplanes, for several sets of these."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimension = batch.column("dimension").to_numpy()
            for d in np.unique(dimension):
                part = batch.filter(pa.array(dimension == d))
                planes = np.random.default_rng([seed, d]).normal(size=(d, PLANES * bits))
                sides = (unit_vectors(part.column("vector")) @ planes > 0).reshape(len(part), PLANES, bits)
                codes = sides @ (1 << np.arange(bits)) * PLANES + np.arange(PLANES)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(list(codes.astype(np.int64)), pa.list_(pa.int64()))], names=["id", "codes"])

    codes = vectors.mapInArrow(run, "id long, codes array<long>").select("id", F.explode("codes").alias("code"))
    return _per_cell(_grouped(codes.join(vectors, "id"), seed, "code", "dimension"), EDGES, _nearest(least))


def _descend(edges: DataFrame, vectors: DataFrame, seed: int, least: float) -> DataFrame:
    """Neighbours among the neighbours of each vector, in either direction."""
    forth, back = edges.select(F.col("a").alias("hub"), F.col("b").alias("id")), edges.select(F.col("b").alias("hub"), F.col("a").alias("id"))
    near = forth.unionByName(back).distinct()
    return _per_cell(_grouped(near.join(vectors, "id"), seed, "hub"), EDGES, _nearest(least))


def _rounds(bits: int, least: float) -> int:
    """Rounds after which a pair of cosine ``least`` was on the same side of all planes of a set with probability ``RECALL``."""
    together = (1 - np.arccos(min(max(least, 0.0), 1.0)) / np.pi) ** bits
    return 1 if together >= RECALL else int(np.ceil(np.log(1 - RECALL) / np.log1p(-together) / PLANES))


def _audit(vectors: DataFrame, components: DataFrame, least: float) -> float:
    """The average share of a vector's links that lie within its component, over one vector of each of many components.

    The vectors are compared with all others. Those without links do not count,
    so more are taken if few have any. A large component counts as one vector,
    whatever its number of links.
    """
    inner = components.where("node <> component").select(F.col("node").alias("id"))
    first = vectors.join(inner, "id", "left_anti").orderBy(F.xxhash64("id"))
    one, two = components.toDF("a", "one"), components.toDF("b", "two")
    connected = F.coalesce((F.col("one") == F.col("two")).cast("double"), F.lit(0.0))
    size = AUDITED
    while True:
        some = first.limit(size).toArrow()
        links = _links_of(some, vectors, least).join(one, "a", "left").join(two, "b", "left")
        seen, share = links.groupBy("b").agg(F.avg(connected).alias("share")).agg(F.count("*"), F.avg("share")).first()
        if seen >= LINKED or len(some) < size or size >= MOST:
            return 1.0 if share is None else share
        size = MOST


def _links_of(some: pa.Table, vectors: DataFrame, least: float) -> DataFrame:
    """The links between all vectors ``a`` and a few, ``b``."""
    dimension = some["dimension"].to_numpy()
    sample = []
    for d in np.unique(dimension):
        part = some.filter(pa.array(dimension == d))
        ids, x = part["id"].to_numpy(), unit_vectors(part["vector"])
        sample += [(int(d), ids[at : at + AUDITED], x[at : at + AUDITED]) for at in range(0, len(ids), AUDITED)]
    shared = vectors.sparkSession.sparkContext.broadcast(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimension = batch.column("dimension").to_numpy()
            own = {int(d): batch.filter(pa.array(dimension == d)) for d in np.unique(dimension)}
            own = {d: (part.column("id").to_numpy(), unit_vectors(part.column("vector"))) for d, part in own.items()}
            for d, ids, x in shared.value:
                if d in own:
                    others, y = own[d]
                    i, j = np.nonzero(y @ x.T >= least + 1e-9)  # rounding may decide otherwise elsewhere on the very edge
                    apart = others[i] != ids[j]
                    yield pa.RecordBatch.from_arrays([pa.array(others[i][apart]), pa.array(ids[j][apart])], names=["a", "b"])

    return vectors.mapInArrow(run, "a long, b long")


def _counts(least: float) -> Callable[[pa.Table], list[np.ndarray]]:
    def work(group: pa.Table) -> list[np.ndarray]:
        """How many links each vector has in the cell; in a cell of two blocks, those between the blocks."""
        ids, block, x = group["id"].to_numpy(), group["block"].to_numpy(), unit_vectors(group["vector"])
        total = np.zeros(len(ids), np.int64)
        two = (block != block[0]).any()
        for at in range(0, len(ids), 1024):
            part = slice(at, at + 1024)
            linked = (x[part] @ x.T >= least) & (ids[part, None] != ids)
            total[part] = (linked & (block[part, None] != block) if two else linked).sum(1)
        return [ids, total]

    return work


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, no infinite or undefined component, and one that is not 0."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(finite(x), F.lit(False))) & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.9) -> DataFrame:
    """Each vector's ``key``, its number of links ``n_links``, and its ``component_id``, the smallest key that links reach.

    Vectors are linked if their cosine is ``least`` or more. Vectors without a
    direction (null, all 0, or with null or non-finite components) and vectors
    of different lengths are not linked. ``key`` is an integer column without
    nulls; of rows that repeat a key one is used.
    """
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).dropDuplicates(["id"])
    vectors = rows.where(usable(F.col("vector"))).withColumn("dimension", F.size("vector").cast("long")).checkpoint()
    bits = max(1, round(np.log2(max(vectors.count(), 2) / GROUP * 2)))

    edges = _best(_by_planes(vectors, bits, 0, least), least).checkpoint()
    rounds, seed = _rounds(bits, least), 1
    while True:
        found = edges.drop("listed").unionByName(_by_planes(vectors, bits, seed, least)).unionByName(_descend(edges.where("listed"), vectors, seed, least))
        edges = _best(found, least).checkpoint()
        seed += 1
        if seed < rounds:
            continue
        components = connected_components(edges.where("joined").select("a", "b")).checkpoint()
        if _audit(vectors, components, least) >= RECALL:
            break

    sizes = components.groupBy("component").agg(F.count("*").alias("n"))
    linked = components.join(sizes, "component").join(vectors, F.col("node") == F.col("id")).select("id", "vector", "component", "n")
    cells = in_cells(linked, F.col("n"), 4096, "component").select("cell", "block", "id", "vector")
    counts = _per_cell(cells, "id long, links long", _counts(least)).groupBy("id").agg(F.sum("links").alias("links"))
    result = rows.select("id").join(components, F.col("id") == F.col("node"), "left").join(counts, "id", "left")
    return result.select(F.col("id").alias(key), F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
