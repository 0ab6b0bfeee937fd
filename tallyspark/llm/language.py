"""Language of whole texts by averaged subword embeddings.

A text is the mean of the embeddings of its subwords (hashed runs of three and
four bytes), which a linear softmax maps to languages. Both are trained
together by stochastic gradient descent on a bounded sample of labelled texts.

The softmax only compares the learned languages with one another, so a text in
none of them may still get a high score. The model therefore also keeps how
often each subword stood in the learned languages, and rejects a text whose
subwords are on average too rare in all of them; one that mixes learned
languages stays. Some of the sample is held back to set the temperature of the
probabilities and both limits of rejection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.scans import scan_texts

#: The language of texts without a letter.
UNKNOWN = "und"

BUCKET_BITS, WIDTH = 16, 8

#: Subwords that are scored at once.
PORTION = 1 << 19

#: Up to about so many subwords, chance decides how rare a text's subwords are on average; beyond, its topic does.
STEADY = 500

#: By how much a text may exceed the rarity of those held back.
SLACK = 1.5

LETTER = regex.compile(r"\p{L}")

#: All bytes but letters become spaces, which subwords may begin or end with.
LETTER_BYTES = bytes(b if 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def subwords(texts: list[str]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Buckets of the subwords of all texts in portions: which texts each is of, where these start in it, and the buckets in two rows (three and four bytes)."""
    raw = [b"   " + x.lower().encode(errors="surrogatepass").translate(LETTER_BYTES) for x in texts]
    starts = np.cumsum([0, *map(len, raw)])
    whole = np.frombuffer(b"".join([*raw, b"   "]), np.uint8)
    shift = np.uint32(32 - BUCKET_BITS)
    for start in range(0, int(starts[-1]), PORTION):
        end = min(start + PORTION, int(starts[-1]))
        data = whole[start : end + 3].astype(np.uint32)
        three = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16)
        four = three | data[3:] << np.uint32(24)
        part = slice(int(np.searchsorted(starts, start, side="right")) - 1, int(np.searchsorted(starts, end)))
        yield part, np.maximum(starts[part] - start, 0), np.stack([three * np.uint32(2654435761) >> shift, four * np.uint32(2246822519) >> shift])


#: The bucket of four bytes without a letter.
BLANK = 0x20202020 * 2246822519 % (1 << 32) >> 32 - BUCKET_BITS


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    """``logits`` holds what each bucket adds to each language, ``rarity`` how rare it is in the language that has most of it (minus the logarithm of its share).

    A prediction is rejected if its score is under ``least``, or if the text's
    subwords are rarer than ``usual`` by more than ``most``.
    Short texts may exceed it by more, as chance weighs more in them.
    """

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    rarity: np.ndarray
    usual: float = np.inf
    temperature: float = 1.0
    least: float = 0.0
    most: float = np.inf

    def scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text the probability of every language, how rare its subwords are on average, and how much that average tells."""
        sums = np.zeros((len(texts), len(self.languages)))
        rare, lengths, letters = np.zeros((3, len(texts)))
        for part, starts, (three, four) in subwords(texts):
            for row in (three, four):
                sums[part] += np.add.reduceat(self.logits[row], starts, axis=0)
            rare[part] += np.add.reduceat(self.rarity[four], starts)
            lengths[part] += np.diff([*starts, len(four)])
            letters[part] += np.add.reduceat(four != BLANK, starts, dtype=np.int64)
        letters = np.maximum(letters, 1)
        return softmax((sums / (2 * np.maximum(lengths, 1)[:, None]) + self.bias) / self.temperature), rare / letters, np.sqrt(letters * STEADY / (letters + STEADY))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float], list[bool]]:
        """Languages, scores, and whether each prediction is accepted."""
        known = [i for i, x in enumerate(texts) if x and LETTER.search(x)]
        languages, found, accepted = [UNKNOWN] * len(texts), [0.0] * len(texts), [False] * len(texts)
        for i, p, rare, weight in zip(known, *self.scores([texts[i] for i in known])):
            best = p.argmax()
            languages[i], found[i] = self.languages[best], float(p[best])
            accepted[i] = bool(found[i] >= self.least and (rare - self.usual) * weight <= self.most)
        return languages, found, accepted


def fit(texts: list[str], labels: list[str], epochs: int = 5, rate: float = 0.5, reject: float = 0.001, seed: int = 7) -> LanguageModel:
    """Trains on four fifths of the texts and calibrates on the rest; ``reject`` is the share of right predictions that rejection may cost."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    table, out = rng.normal(0, 0.1, (1 << BUCKET_BITS, WIDTH)), np.zeros((WIDTH, len(languages)))
    bias, want = np.zeros(len(languages)), np.array([languages.index(x) for x in labels], int)
    held = np.arange(len(texts)) % 5 == 4
    bags, seen = [], np.zeros((len(languages), 1 << BUCKET_BITS))
    for x, h, language in zip(texts, held, want):
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for _, _, rows in () if h else subwords([x]):
            total += np.bincount(rows.ravel(), minlength=len(total))
            seen[language] += np.bincount(rows[1], minlength=len(total))
        bags.append((found := np.flatnonzero(total), total[found]))
    train = np.flatnonzero(~held)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(train):
            buckets, counts = bags[i]
            share = counts / counts.sum()
            mean = share @ table[buckets]
            error = softmax(mean @ out + bias)
            error[want[i]] -= 1
            table[buckets] -= step * np.minimum(share * len(share), 4)[:, None] * (out @ error)
            out -= 0.1 * step * np.outer(mean, error)
            bias -= 0.01 * step * error
    seen[:, BLANK] = 0
    share = (seen + 0.5) / (seen + 0.5).sum(1, keepdims=True)
    rarity = -np.log(share.max(0))
    rarity[BLANK] = 0
    model = LanguageModel(languages, (table @ out).astype(np.float32), bias, rarity)
    check = np.flatnonzero(held)
    if len(check):
        p, rare, weight = model.scores([texts[i] for i in check])
        p, own = np.log(np.maximum(p, 1e-12)), want[check]
        loss = lambda t: -np.log(np.maximum(softmax(p / t)[np.arange(len(check)), own], 1e-12)).mean()
        model.temperature = min(np.geomspace(0.1, 100, 31), key=loss)
        sure = softmax(p / model.temperature)
        right = sure.argmax(1) == own
        if right.any():
            model.least = float(min(np.quantile(sure.max(1)[right], reject), 0.5))
            model.usual = float(np.median(rare[right]))
            model.most = SLACK * float(np.quantile(((rare - model.usual) * weight)[right], 1 - reject))
    return model


def train(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", per_language: int = 1000) -> LanguageModel:
    """Fits on about ``per_language`` texts of each language, picked by a hash of their keys; rows with a null text or language are left out.

    Without any labelled row every text stays unknown.
    """
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(language).cast("string").alias("lang"), F.pmod(F.xxhash64(key), F.lit(1 << 30)).alias("at"))
    rows = rows.where("text is not null and lang is not null")
    pick = [(F.col("lang") == r.lang) & (F.col("at") < int((1 << 30) * min(1.0, per_language / r.n))) for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()]
    if not pick:
        return LanguageModel([UNKNOWN], np.zeros((1 << BUCKET_BITS, 1), np.float32), np.zeros(1), np.zeros(1 << BUCKET_BITS))
    some = pick[0]
    for p in pick[1:]:
        some |= p
    sample = sorted((r.at, r.text, r.lang) for r in rows.where(some).collect())
    return fit([x[1] for x in sample], [x[2] for x in sample])


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``key``, its language ``lang_pred``, the ``score`` of that (0 to 1), and whether it is ``accepted``.

    A text that is null or has no letter is "und" with score 0 and is not
    accepted, nor is one in a language that the model has not learned. Repeated
    rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return scan_texts(docs, key, text, "lang_pred string, score double, accepted boolean", lambda: shared.value.predict)
