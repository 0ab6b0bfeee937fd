"""Benchmark passages in training documents, by rare shingles and exact checks.

A passage counts if a window of the document, as long as the item, has a
weighted similarity of five-word shingles of ``least`` or more. Such a window
can lack only a small part of the item's weight. So of each item a few shingles
are indexed that together weigh more than that part: every such window holds
one of them. All windows around a shingle that is found are then compared
exactly, and no passage is missed, wherever words were changed, added or lost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.scans import Kept, scan_texts, words_of

SHINGLE = 5

#: Items that are broadcast at once; a larger benchmark is searched in several passes.
ITEMS = 20_000

#: Words whose hashes a worker remembers; a full memory starts anew.
CACHE = 500_000

#: Bits of a hash by which most shingles of a document are ruled out.
FILTER = 22


class Words(dict):
    """The hash of each word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = xxhash.xxh3_64_intdigest(word)
        return n


def shingle_weights(words: list[bytes]) -> Counter:
    """How much each shingle weighs: the letters in it, as often as it occurs."""
    total: Counter = Counter()
    for i in range(max(len(words) - SHINGLE + 1, min(len(words), 1))):
        shingle = tuple(words[i : i + SHINGLE])
        total[shingle] += sum(map(len, shingle))
    return total


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity."""
    common = sum((a & b).values())
    return common / (a.total() + b.total() - common) if common else 0.0


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, given the words' hashes."""
    n = max(len(words) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return total ^ (total >> np.uint64(29))


class Item:
    """A benchmark item; its shingles have five words, or all words of a shorter item."""

    def __init__(self, key: object, words: list[bytes]):
        self.key, self.length, self.size = key, len(words), min(len(words), SHINGLE)
        self.weights = shingle_weights(words)
        self.total = self.weights.total()

    def telling(self, held: Counter, least: float) -> list[tuple]:
        """Shingles, those of few items first, one of which is in any window of similarity ``least``."""
        chosen, weight = [], 0
        for shingle in sorted(self.weights, key=lambda s: (held[s], -self.weights[s], s)):
            if weight > (1 - least) * self.total + 1e-6:
                break
            chosen.append(shingle)
            weight += self.weights[shingle]
        return chosen

    def best_window(self, doc: list[bytes], first: int, last: int, least: float) -> tuple[float, int]:
        """The highest similarity of the windows that start from ``first`` to ``last``, and minus the first such start."""
        span = self.length - self.size + 1
        shingles = [tuple(doc[i : i + self.size]) for i in range(first, min(last + span, len(doc) - self.size + 1))]
        sizes = [sum(map(len, s)) for s in shingles]
        if sum(n for s, n in zip(shingles, sizes) if s in self.weights) < least * self.total - 1e-6:
            return 0.0, -first
        held: Counter = Counter()
        common = total = 0
        best = 0.0, -first
        for i, (shingle, n) in enumerate(zip(shingles + [()] * (span - 1), sizes + [0] * (span - 1))):
            total += n
            if shingle in self.weights:
                held[shingle] += n
                common += n if held[shingle] <= self.weights[shingle] else 0
            start = i - span + 1
            if start < 0:
                continue
            if start > last - first:
                break
            best = max(best, (common / (self.total + total - common), -first - start))
            gone = shingles[start]
            total -= sizes[start]
            if gone in self.weights:
                common -= sizes[start] if held[gone] <= self.weights[gone] else 0
                held[gone] -= sizes[start]
        return best


class ItemIndex:
    """Finds benchmark items in word lists."""

    def __init__(self, items: tuple[tuple[object, str], ...], least: float):
        self.least, self.words = least, Words()
        self.items = [Item(k, w) for k, w in ((k, words_of(x)) for k, x in items) if w]
        held = Counter(s for item in self.items for s in item.weights)
        self.tables = {}
        for size in {item.size for item in self.items}:
            found = [(s, n) for n, item in enumerate(self.items) if item.size == size for s in item.telling(held, least)]
            hashes = np.concatenate([shingle_hashes(self.hashes(s), size) for s, _ in found])
            order = np.argsort(hashes, kind="stable")
            some = np.zeros(1 << FILTER, bool)
            some[hashes >> np.uint64(64 - FILTER)] = True
            self.tables[size] = some, hashes[order], np.array([n for _, n in found])[order]

    def hashes(self, words: list[bytes] | tuple[bytes, ...]) -> np.ndarray:
        return np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))

    def places(self, doc: list[bytes]) -> Iterator[tuple[int, int]]:
        """Items and places in the document where one of their indexed shingles stands, in order."""
        words = self.hashes(doc)
        for size, (some, hashes, owners) in self.tables.items():
            own = shingle_hashes(words, size)
            at = np.flatnonzero(some[own >> np.uint64(64 - FILTER)])
            first, end = np.searchsorted(hashes, own[at]), np.searchsorted(hashes, own[at], side="right")
            for i in np.flatnonzero(end > first):
                for n in owners[first[i] : end[i]]:
                    yield int(n), int(at[i])

    def scan(self, texts: list[str | None]) -> list[list[dict]]:
        """The items found in each text."""
        return [self.scan_words(words_of(x)) for x in texts]

    def scan_words(self, doc: list[bytes]) -> list[dict]:
        if len(self.words) > CACHE:
            self.words = Words()
        ranges: dict[int, list[list[int]]] = {}  # by item: first and last starts of windows to compare
        for n, at in self.places(doc):
            first, known = max(at - self.items[n].length + self.items[n].size, 0), ranges.setdefault(n, [])
            if known and first <= known[-1][1] + 1:
                known[-1][1] = at
            else:
                known.append([first, at])
        best: dict = {}
        for n, known in ranges.items():
            item = self.items[n]
            found = max(item.best_window(doc, first, last, self.least) for first, last in known)
            if found[0] >= self.least:
                best[item.key] = max(best.get(item.key, (0.0, 0)), found)
        return [{"item": k, "similarity": s, "word": -at} for k, (s, at) in sorted(best.items())]


def _scans(docs: DataFrame, benchmark: DataFrame, item: str, item_text: str, least: float) -> Iterator[Callable[[DataFrame, str, str], DataFrame]]:
    """One scan for each part of the benchmark that is broadcast; it takes documents, their key and text, and adds the items ``found``."""
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).cast("string").alias("text")).where("item is not null and text is not null").dropDuplicates()
    kind, parts = items.schema["item"].dataType.simpleString(), max(-(-items.count() // ITEMS), 1)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted((r.item, r.text) for r in rows)))

        def make(shared=shared):
            index = Kept.get(ItemIndex, shared.value, least)
            return lambda texts: [index.scan(texts)]

        yield lambda docs, key, text, make=make: scan_texts(docs, key, text, f"found array<struct<item:{kind},similarity:double,word:long>>", make)


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", least: float = 0.8
) -> DataFrame:
    """``key``, ``item``, ``similarity`` and first ``word`` of each benchmark item in each document, at its best place.

    Words are runs of letters and digits, whatever their case. Items of up to
    five words match exactly; null texts and items without words match nothing.
    Repeated documents give repeated rows.
    """
    found = reduce(DataFrame.unionByName, (scan(docs, key, text) for scan in _scans(docs, benchmark, item, item_text, least)))
    return found.select(key, F.explode("found").alias("found")).select(key, F.col("found.item").alias(item), "found.similarity", "found.word")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", least: float = 0.8) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which ``find_benchmark_items`` finds nothing."""
    for scan in _scans(docs, benchmark, item, item_text, least):
        docs = scan(docs.select(F.struct("*").alias("row"), F.col(text).alias("text")), "row", "text").where(F.size("found") == 0).select("row.*")
    return docs
