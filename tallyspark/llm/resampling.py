"""Importance resampling: documents drawn so that their words resemble a target's.

An untrained regular-expression split of the tokenizers library cuts ASCII
lower-cased text into words with their offsets. Windows over consecutive
offsets are the features, and the CRC-32 of a feature's words picks its bucket.
A bucket's gain is how much more frequent it is in the target than in the
documents; a document's weight is the mean gain of its features. Documents are
then drawn without replacement by adding Gumbel noise to their weights and
keeping the highest sums.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from tallyspark.llm.scans import Kept, gather_texts, scan_texts, stored, word_portions

#: A word: what lies between ASCII characters other than digits and lower-case letters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Runs of text that a worker remembers the words of; a full memory starts anew.
CACHE = 300_000


class Features:
    """Buckets of a text's features, which are all runs of ``shortest`` to ``longest`` words joined by one space."""

    def __init__(self, buckets: int, shortest: int, longest: int):
        self.buckets, self.shortest, self.longest = buckets, shortest, longest
        self.split = pre_tokenizers.Split(Regex(WORD), "removed", invert=True)
        self.known: dict[bytes, tuple[bytes, ...]] = {}

    def learn(self, runs: list[bytes]) -> None:
        """Splits runs without white space all at once; a word's offset tells which run it stands in."""
        text = "\n".join(r.decode(errors="replace") for r in runs)
        words: list[list[bytes]] = [[] for _ in runs]
        at, end = 0, text.find("\n")
        for word, (start, _) in self.split.pre_tokenize_str(text):
            while end >= 0 and start > end:
                at, end = at + 1, text.find("\n", end + 1)
            words[at].append(word.encode())
        self.known.update(zip(runs, map(tuple, words)))

    def __call__(self, text: str | None) -> Iterator[tuple[np.ndarray, int]]:
        """The buckets of each portion's features, and how many words it has."""
        before: list[bytes] = []
        for portion in word_portions(text):
            runs = portion.split()
            if len(self.known) > CACHE:
                self.known.clear()
            if new := set(runs).difference(self.known):
                self.learn(list(new))
            words = [w for r in runs for w in self.known[r]]
            yield self.windows(before + words, len(before)), len(words)
            before = (before + words)[-(self.longest - 1) :] if self.longest > 1 else []

    def windows(self, words: list[bytes], old: int) -> np.ndarray:
        """Buckets of the windows that end behind the first ``old`` words; a window's checksum goes on from that of the shorter one."""
        found, sums = [], [zlib.crc32(w) for w in words]
        for length in range(1, self.longest + 1):
            if length > 1:
                sums = [zlib.crc32(b" " + w, c) for c, w in zip(sums, words[length - 1 :])]
            if length >= self.shortest:
                found.append(np.array(sums[max(old - length + 1, 0) :], np.int64))
        return np.concatenate(found) % self.buckets


def bucket_counts(texts: DataFrame, text: str, buckets: int, shortest: int = 1, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Every task sums its own texts first, so only ``buckets`` numbers a task are shuffled.
    """

    def work(slices: Iterator[list[list]]) -> Iterator[list]:
        features, total = Kept.get(Features, buckets, shortest, longest), np.zeros(buckets, np.int64)
        for (some,) in slices:
            for x in some:
                for found, _ in features(x):
                    total += np.bincount(found, minlength=buckets)
        at = np.flatnonzero(total)
        yield [at, total[at]]

    rows = gather_texts(texts, text, "bucket long, n long", work).groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for r in rows:
        counts[r.bucket] = r.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's frequency in the target over that in the source, one added to every count."""
    s, t, n = source.astype(float), target.astype(float), len(source)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def gumbel_noise(key: str, seed: int) -> Column:
    """Noise in thousandths that depends on the seed and the row's key alone, so every run draws alike."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``rank`` in the given order, from 1.

    Sorted ranges are stored with each row's place in its range; adding the
    sizes of the ranges before needs one small row for each range.
    """
    place = F.monotonically_increasing_id()  # the range's number in the upper bits, the row's place below
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place)
    placed = stored(placed.withColumns({"_range": F.shiftright("_place", 33), "_place": F.col("_place").bitwiseAND((1 << 33) - 1)}), "ranked")
    sizes = sorted((r[0], r[1]) for r in placed.groupBy("_range").agg(F.max("_place") + 1).collect())
    starts = dict(zip([r for r, _ in sizes], np.cumsum([0, *[n for _, n in sizes]]).tolist()))
    before = placed.sparkSession.createDataFrame(list(starts.items()), "_range long, _before long")
    return placed.join(F.broadcast(before), "_range").withColumn("rank", F.col("_before") + F.col("_place") + 1).drop("_range", "_place", "_before")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, key: str = "doc_id", text: str = "text", buckets: int = 10_000,
    shortest: int = 1, longest: int = 1, least_words: int = 20, seed: int = 2024,
) -> DataFrame:
    """Draws ``percent`` of the documents with ``least_words`` or more, those like ``target`` with a higher chance.

    Returns every document's ``key``, ``n_features``, ``weight``, ``score``
    (weight and noise), ``rank`` (from 1 by score, ties to the smaller key;
    null for documents not drawn) and ``n_words``. A null or empty text has no
    features and weight 0. Repeated rows stay, each with its own rank. The
    target's text column must be called like that of the documents; without a
    target all buckets differ by the documents' own frequencies only.
    """
    found = bucket_gains(bucket_counts(docs, text, buckets, shortest, longest), bucket_counts(target, text, buckets, shortest, longest))
    gains = docs.sparkSession.sparkContext.broadcast(found)

    def make():
        features = Kept.get(Features, buckets, shortest, longest)

        def weigh(texts: list[str | None]) -> list[list[int]]:
            rows = []
            for x in texts:
                parts = [(len(f), int(gains.value[f].sum()), n) for f, n in features(x)]
                count, total, words = (sum(p[i] for p in parts) for i in range(3))
                rows.append((count, total // count if count else 0, words))
            return [list(c) for c in zip(*rows)]

        return weigh

    weighed = scan_texts(docs, key, text, "n_features long, weight long, n_words long", make)
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(key, seed)), "resampling")
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    placed = ranked(scored, enough.desc(), F.col("score").desc(), F.col(key).asc())
    return placed.select(key, "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"), "n_words")
