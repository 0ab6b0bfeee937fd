"""Toxicity of whole texts by two Kneser-Ney models, one of toxic and one of ordinary texts.

Both models predict the bytes of a word from those before them. Where a class
has rarely or never seen an expression, it falls back on lower orders whose
counts both classes share, so a rare word speaks for neither of them. A text is
compared passage by passage: the difference of the two log-likelihoods for each
byte of the passage says how much likelier a toxic author is, and the most
toxic passage decides, however long the text around it.

The counts come from all labelled texts. A small table of n-grams remains,
which is sent to the workers that score. Bytes are read without the bits that
tell capitals from small letters and other alphabets from the Latin one, so that
the table stays small however many texts there are, and is made alike for all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.scans import Kept, gather_texts, scan_texts, word_portions

#: Bytes of the longest n-grams. With the 64 symbols that bytes are read as, there are at most 2 ** 24 of them, and few occur.
ORDER = 4

#: The bits of a byte that are read.
READ = 0b01011111

#: Words of a passage, its least length in bytes (so that a few letters weigh little), and bytes after which a longer word is cut.
PASSAGE, SHORTEST, LONGEST = 2, 12, 256

#: Words that a worker gathers or remembers at once.
CACHE = 200_000


def words_in(portion: bytes) -> list[bytes]:
    """The words of a portion; very long ones are cut."""
    words = portion.split()
    if len(portion) > LONGEST and max(map(len, words), default=0) > LONGEST:
        return [w[i : i + LONGEST] for w in words for i in range(0, len(w), LONGEST)]
    return words


def grams(words: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that end at each byte of each word and at its end, packed into integers, and the words' numbers."""
    data = np.frombuffer(b"".join([b" " * (order - 1) + w + b" " for w in words]), np.uint8).astype(np.int64) & READ
    packed = np.zeros(max(len(data) - order + 1, 0), np.int64)
    for i in range(order):
        packed = packed << 8 | data[i : len(packed) + i]
    lengths = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(lengths + order)
    owner = np.repeat(np.arange(len(words)), lengths + 1)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(lengths + 1) - lengths - 1, lengths + 1)
    return packed[(ends - lengths - order)[owner] + within], owner


def discount(counts: np.ndarray) -> float:
    """Kneser and Ney's discount, from the n-grams seen once and twice."""
    once, twice = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
    return once / (once + 2 * twice) if once else 0.5


def shared_backoff(packed: np.ndarray, order: int) -> np.ndarray:
    """The probability of each n-gram's last byte after its context without the first byte.

    It rests on how many different bytes precede an expression in texts of either class.
    """
    if order == 1:
        return np.full(len(packed), 1 / 256)
    shorter, at, counts = np.unique(packed & ((1 << 8 * (order - 1)) - 1), return_inverse=True, return_counts=True)
    _, context = np.unique(shorter >> 8, return_inverse=True)
    total, kinds, less = np.bincount(context, counts), np.bincount(context), discount(counts)
    found = (np.maximum(counts - less, 0) + less * kinds[context] * shared_backoff(shorter, order - 1)) / total[context]
    return found[at]


@dataclass(eq=False)
class ToxicityModel:
    """What every n-gram (and every context whose next byte is new) adds to the difference of the log-likelihoods."""

    order: int
    grams: np.ndarray
    gains: np.ndarray
    contexts: np.ndarray
    context_gains: np.ndarray
    slope: float = 1.0
    middle: float = 0.0

    def word_gains(self, words: list[bytes]) -> np.ndarray:
        """The difference of the log-likelihoods of each word."""
        packed, owner = grams(words, self.order)
        if not len(self.grams):
            return np.zeros(len(words))
        at = np.minimum(np.searchsorted(self.grams, packed), len(self.grams) - 1)
        before = np.minimum(np.searchsorted(self.contexts, packed >> 8), len(self.contexts) - 1)
        new = np.where(self.contexts[before] == packed >> 8, self.context_gains[before], 0.0)
        return np.bincount(owner, np.where(self.grams[at] == packed, self.gains[at], new), len(words))

    def probability(self, evidence):
        """How likely a text with this evidence is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.slope * (evidence - self.middle), -500, 500)))


class Evidence:
    """The evidence of whole texts: the highest gain for each byte of a passage, or of the whole text if that is shorter."""

    def __init__(self, model: ToxicityModel):
        self.model, self.known = model, {}

    def __call__(self, text: str | None) -> float:
        best, before, passage = -np.inf, [], np.ones(PASSAGE)
        for portion in word_portions(text):
            words = before + words_in(portion)
            if len(self.known) > CACHE:
                self.known.clear()
            if new := list(set(words).difference(self.known)):
                self.known.update(zip(new, self.model.word_gains(new).tolist()))
            if len(words) >= PASSAGE:
                gains = np.convolve([self.known[w] for w in words], passage, "valid")
                sizes = np.convolve([len(w) + 1 for w in words], passage, "valid")
                best = max(best, float((gains / np.maximum(sizes, SHORTEST)).max()))
            before = words[-(PASSAGE - 1) :]
        if best == -np.inf:
            best = sum(self.known[w] for w in before) / max(sum(len(w) + 1 for w in before), SHORTEST)
        return best


def gram_counts(labelled: DataFrame, text: str, label: str) -> DataFrame:
    """How often every n-gram stands in ordinary and in toxic texts."""

    def work(slices: Iterator[list[list]]) -> Iterator[list]:
        seen: tuple[Counter, Counter] = Counter(), Counter()

        def flush() -> list:
            words = list(seen[0].keys() | seen[1].keys())
            packed, owner = grams(words, ORDER)
            distinct, at = np.unique(packed, return_inverse=True)
            sums = [np.bincount(at, np.array([s[w] for w in words], float)[owner], len(distinct)).astype(np.int64) for s in seen]
            seen[0].clear(), seen[1].clear()
            return [distinct, *sums]

        for texts, labels in slices:
            for x, toxic in zip(texts, labels):
                for portion in word_portions(x):
                    seen[toxic].update(words_in(portion))
                    if len(seen[0]) + len(seen[1]) > CACHE:
                        yield flush()
        if seen[0] or seen[1]:
            yield flush()

    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("toxic"))
    return gather_texts(rows, "text", "gram long, ordinary long, toxic long", work, "toxic").groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def fit(packed: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray, order: int) -> ToxicityModel:
    """Both models' log-probabilities of the counted n-grams, as differences."""
    place = np.argsort(packed)
    packed, counts = packed[place], (toxic[place], ordinary[place])
    contexts, context = np.unique(packed >> 8, return_inverse=True)
    lower, found, missed = shared_backoff(packed, order), [], []
    for own in counts:
        total, kinds, less = np.bincount(context, own, len(contexts)), np.bincount(context, own > 0, len(contexts)), discount(own)
        left = np.where(total > 0, less * kinds / np.maximum(total, 1), 1.0)  # a context that the class never saw leaves all to the shared counts
        found.append(np.log(np.maximum(own - less, 0) / np.maximum(total, 1)[context] + left[context] * lower))
        missed.append(np.log(left))
    return ToxicityModel(order, packed, found[0] - found[1], contexts, missed[0] - missed[1])


def calibrate(model: ToxicityModel, evidence: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> None:
    """Sets slope and middle of the probability by logistic regression on ``n`` texts each with this evidence and label."""
    if not n[toxic == 1].sum() or not n[toxic == 0].sum():
        model.middle = np.inf if not n[toxic == 1].sum() else -np.inf
        return
    x, w = np.stack([evidence, np.ones(len(evidence))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -500, 500)))
        curve = (x * (n * p * (1 - p))) @ x.T + np.diag([1e-1, 1e-3])  # keeps classes that never overlap from an endless slope
        w += np.linalg.solve(curve, x @ (n * (toxic - p)) - np.array([1e-1, 1e-3]) * w)
    if w[0] > 0:
        model.slope, model.middle = float(w[0]), float(-w[1] / w[0])


def train(labelled: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learns from all texts labelled 0 or 1; other labels and null texts are left out.

    Every fifth text, by a hash of its content, only sets the probabilities.
    If one class is missing, all texts get the probability of the other.
    """
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(label).cast("int").alias("toxic")).where("text is not null and toxic in (0, 1)")
    apart = F.pmod(F.xxhash64("text"), F.lit(5)) == 4
    found = gram_counts(rows.where(~apart), "text", "toxic").toArrow()
    model = fit(*[found[c].to_numpy() for c in ("gram", "ordinary", "toxic")], ORDER)
    seen = evidence(rows.where(apart), model, "toxic", "text").groupBy(F.round("evidence", 3).alias("evidence"), "toxic").count().toArrow()
    calibrate(model, *[seen[c].to_numpy().astype(float) for c in ("evidence", "toxic", "count")])
    return model


def evidence(docs: DataFrame, model: ToxicityModel, key: str, text: str) -> DataFrame:
    """Each document's ``key`` and its ``evidence``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        find = Kept.get(Evidence, shared.value)
        return lambda texts: [[find(x) for x in texts]]

    return scan_texts(docs, key, text, "evidence double", make)


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``key``, its ``score`` (0 to 1, higher: likelier toxic) and ``predicted``, 1 from a score of 0.5.

    A null or empty text holds no evidence and gets the score of neutral words.
    Repeated rows stay.
    """
    found = evidence(docs, model, key, text)
    score = 1 / (1 + F.exp(-F.greatest(F.least(F.lit(model.slope) * (F.col("evidence") - model.middle), F.lit(500.0)), F.lit(-500.0))))
    return found.select(key, score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
