"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Equal shingle sets are joined first. Of the others, two can only be similar if
they share one of their first shingles in hash order (the prefix filter).
Documents with a shingle in common there are compared by sketches, which hold
the parity of the shingles in each of many bins: the sketches of two sets never
differ in more bins than the sets differ in shingles, so no similar pair is
lost, and hardly any dissimilar one remains.

The groups that are left are searched exactly by T-occurrence: an inverted
index lists the documents of each shingle. Of a document's lists the longest
are set aside, the short ones are merged, and those that occur often enough in
them are looked up in the long lists by binary search until they reach or miss
the required overlap (DivideSkip). Documents that are already in one component
are not compared again, so groups of copies take about linear time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.scans import in_cells, scan_texts, stored, text_slices
from tallyspark.operators.components import connected_components

#: Rows in one block of a shingle's documents, and shingles in one block of a group.
SKETCHES, SHINGLES = 20_000, 4_000_000

#: Cost of merging an entry of a short list against probing a long one.
MERGE_COST = 0.02

BASE = 0x9E3779B97F4A7C15
STEP = np.uint64(0xD6E8FEB86659FD93)


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, as far as texts have needed them."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if n > len(cls.up):
            size = max(n, 2 * len(cls.up))
            cls.up, cls.down = (np.cumprod(np.r_[np.uint64(1), np.full(size, x, np.uint64)]) for x in (BASE, pow(BASE, -1, 1 << 64)))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * STEP
    x = (x ^ x >> np.uint64(29)) * STEP
    return x ^ x >> np.uint64(32)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a text with fewer words is one shingle."""
    data = np.frombuffer(text.lower(), np.uint8)
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = (data == 32) | (data - np.uint8(9) < 5)
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    if not len(edges):
        return np.empty(0, np.uint64)
    Powers.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * Powers.up[: len(data)], out=sums[1:])
    word = mixed((sums[edges[1::2]] - sums[edges[::2]]) * Powers.down[edges[::2]])
    words = min(words, len(word))
    found = word[: len(word) - words + 1]
    for i in range(1, words):
        found = mixed(found) + word[i : len(word) - words + 1 + i]
    return np.unique(mixed(found))


def sketch(hashes: np.ndarray, percent: int) -> bytes:
    """The parity of the number of hashes in each bin; there are five to ten times as many bins as similar sets may differ in."""
    bins = 1 << max(6, (10 * len(hashes) * (100 - percent) // (100 + percent)).bit_length())
    return np.packbits(np.bincount((hashes & np.uint64(bins - 1)).astype(np.int64), minlength=bins).astype(np.uint8) & 1, bitorder="little").tobytes()


def two_similar(sizes: Sequence[int], sketches: Sequence[bytes], percent: int) -> bool:
    """Whether the sketches of two sets allow a similarity of ``percent``."""
    if 100 * min(sizes) < percent * max(sizes):
        return False
    one, two = sorted(sketches, key=len)
    bits = int.from_bytes(two, "little")
    if len(two) > len(one):
        bits = (bits ^ bits >> 8 * len(one)) & (1 << 8 * len(one)) - 1
    return (bits ^ int.from_bytes(one, "little")).bit_count() * (100 + percent) <= sum(sizes) * (100 - percent)


def maybe_similar(sizes: Sequence[int], sketches: Sequence[bytes], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all whose sketches allow a similarity of ``percent``."""
    if len(sizes) <= 6:  # most groups; arrays would take longer
        pairs = ((i, j) for i in range(len(sizes)) for j in range(i))
        yield from ((i, j) for i, j in pairs if two_similar((sizes[i], sizes[j]), (sketches[i], sketches[j]), percent))
        return
    sizes = np.array(sizes)
    width = np.array([len(s) for s in sketches])
    for w in np.unique(width):
        rows = np.flatnonzero((width == w) | (width == 2 * w))
        rows = rows[np.argsort(sizes[rows], kind="stable")]
        bits = np.empty((len(rows), w // 8), np.uint64)
        for i, r in enumerate(rows):
            own = np.frombuffer(sketches[r], np.uint64)
            bits[i] = own if len(own) == w // 8 else own[: w // 8] ^ own[w // 8 :]
        size, left = sizes[rows], np.arange(len(rows))
        while len(left):
            near, left = [left[0]], left[1:]
            while near and len(left):
                i = near.pop()
                low, high = np.searchsorted(size[left], [-(-percent * size[i] // 100), 100 * size[i] // percent + 1])
                some = left[low:high]
                differ = np.bitwise_count(bits[some] ^ bits[i]).sum(1, dtype=np.int64)
                close = differ * (100 + percent) <= (size[some] + size[i]) * (100 - percent)
                yield from ((int(rows[i]), int(rows[j])) for j in some[close])
                near += some[close].tolist()
                left = np.concatenate([left[:low], some[~close], left[high:]])


def similar(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets with a Jaccard similarity of ``percent`` or more."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    size = np.array([len(sets[i]) for i in order])
    token = np.concatenate([sets[i] for i in order])
    owner = np.repeat(np.arange(len(order)), size)
    by_token = np.argsort(token, kind="stable")
    listed, token = owner[by_token], token[by_token]  # the lists, one after another; each names smaller sets first
    start = np.maximum.accumulate(np.where(np.r_[True, token[1:] != token[:-1]], np.arange(len(token)), 0))
    place = np.empty_like(by_token)
    place[by_token] = np.arange(len(token))
    label, ends = np.arange(len(order)), np.cumsum(size)
    for x in range(1, len(order)):
        at = place[ends[x] - size[x] : ends[x]]
        first, length = start[at], at - start[at]
        by_length = np.argsort(length, kind="stable")
        least = -(-percent * size[x] // 100)
        need = -(-percent * (size[x] + least) // (100 + percent))
        longest = int(length[by_length[-1]])
        aside = min(need - 1, int(need / (MERGE_COST * math.log(longest + 1) + 1)))
        short, long = np.split(by_length, [len(by_length) - aside])
        merged = np.concatenate([listed[first[i] : at[i]] for i in short if length[i]] or [np.empty(0, np.int64)])
        found, seen = np.unique(merged, return_counts=True)
        keep = (seen >= need - aside) & (size[found] >= least)
        found, seen = found[keep], seen[keep]
        by_seen = np.argsort(-seen, kind="stable")
        found, seen = found[by_seen], seen[by_seen]
        while len(found):
            some, count = found[:64], seen[:64].copy()
            goal = -(-percent * (size[x] + size[some]) // (100 + percent))
            for probed, i in enumerate(long):
                entries = listed[first[i] : at[i]]
                if len(entries):
                    spot = np.minimum(np.searchsorted(entries, some), len(entries) - 1)
                    count += entries[spot] == some
                if probed % 16 == 15:
                    hopeful = count + len(long) - 1 - probed >= goal
                    some, count, goal = some[hopeful], count[hopeful], goal[hopeful]
                    if not len(some):
                        break
            for y in some[count >= goal].tolist():
                if label[y] != label[x]:
                    yield order[x], order[y]
                    label[label == label[y]] = label[x]
            found, seen = found[64:], seen[64:]
            apart = label[found] != label[x]
            found, seen = found[apart], seen[apart]


def _links(cells: DataFrame, compare: Callable[..., Iterable[tuple[int, int]]]) -> DataFrame:
    """Pairs of ``doc`` that ``compare`` finds in each cell; it gets a list for each column after ``cell`` and ``doc``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in text_slices(batch, batch.schema.names[-1]) for row in zip(*(c.to_pylist() for c in part.columns)))
        found = []
        for _, group in groupby(rows, itemgetter(0)):
            _, doc, *columns = zip(*group)
            if len(doc) > 1:
                found += [(doc[i], doc[j]) for i, j in compare(*columns)]
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["a", "b"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["a", "b"])

    return cells.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Each document's ``key``, the number of its distinct shingles ``n_shingles``, and its ``component_id``.

    Documents are linked if the Jaccard similarity of their sets of
    ``words``-word shingles is ``percent`` per cent or more; the component is
    the smallest key that links reach. Words are separated by ASCII white space, and
    A-Z count as a-z. A text with fewer words is one shingle; a null or blank
    text has none and is linked with nothing. ``key`` is an integer column
    without nulls; rows that repeat a key count as copies of one document if
    their texts are equal.
    """

    def sets():
        def work(texts):
            found = [shingle_set(x or b"", words) for x in texts]
            first = [h[: len(h) - -(-percent * len(h) // 100) + 1].view(np.int64) for h in found]
            return [len(h) for h in found], [xxhash.xxh3_128_digest(h.tobytes()) for h in found], first, [sketch(h, percent) for h in found]

        return work

    read = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").cast("binary").alias("text"))
    scanned = stored(scan_texts(read, "doc", "text", "size long, signature binary, first array<long>, sketch binary", sets, "binary"), "shingles")
    distinct = scanned.where("size > 0").groupBy("signature").agg(F.min_by(F.struct("size", "first", "sketch"), "doc").alias("set"), F.min("doc").alias("doc"))
    distinct = stored(distinct.select("signature", "doc", "set.*"), "shingle-sets")

    postings = distinct.select("doc", F.explode("first").alias("shingle"))
    shared = postings.groupBy("shingle").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc")).alias("x"), F.bit_xor(F.xxhash64("doc", F.lit(1))).alias("y")).where("n > 1")
    lists = shared.groupBy("n", "x", "y").agg(F.min("shingle").alias("shingle"))  # one of those with the same documents is enough
    listed = postings.join(lists.select("shingle", "n"), "shingle").join(distinct.select("doc", "size", "sketch"), "doc")
    cells = in_cells(listed, F.col("n"), SKETCHES, "shingle").select("cell", "doc", "size", "sketch")
    maybe = connected_components(_links(cells, lambda sizes, sketches: maybe_similar(sizes, sketches, percent)))

    weight = maybe.join(distinct.select(F.col("doc").alias("node"), "size"), "node").groupBy("component").agg(F.sum("size").alias("weight"))
    groups = maybe.join(weight, "component").select(F.col("node").alias("doc"), "component", "weight")
    packed = scan_texts(read, "doc", "text", "packed binary", lambda: lambda texts: [[zstandard.compress(x or b"") for x in texts]], "binary")
    cells = in_cells(packed.join(groups, "doc"), F.col("weight"), SHINGLES, "component").select("cell", "doc", "packed")
    links = connected_components(_links(cells, lambda packed: similar([shingle_set(zstandard.decompress(x), words) for x in packed], percent)))

    known = distinct.select("signature", "doc").join(links.withColumnRenamed("node", "doc"), "doc", "left").select("signature", F.coalesce("component", "doc").alias("component"))
    return scanned.join(known, "signature", "left").select(F.col("doc").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))
