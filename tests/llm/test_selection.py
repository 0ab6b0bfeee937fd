"""Resampling, hard negatives and toxicity against plain versions of themselves, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import negatives, queries, resampling, scans, toxicity

#: The second and third column clash with names used inside.
SCHEMA = "doc_id long, text string, score string, n long"


def made_up(n: int, seed: int) -> list[str | None]:
    """Made-up texts with nulls, empty and blank ones, odd separators and a very long one."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcDEé9") for _ in range(rng.randint(1, 4)))
    texts = [rng.choice([" ", "\n", ", ", "-\x00", "_"]).join(word() for _ in range(rng.randint(1, 60))) for _ in range(n)]
    return [*texts, *texts[:5], None, "", " \n\t.", "x", "日本 — ÀÉ ª", "ab,Cd " * 200_000]


def plain_words(text: str | None) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_features(text, shortest, longest, buckets):
    w = plain_words(text)
    return [zlib.crc32(" ".join(w[i : i + k]).encode()) % buckets for k in range(shortest, longest + 1) for i in range(len(w) - k + 1)]


@pytest.mark.parametrize("shortest,longest", [(1, 1), (1, 3), (2, 2)])
def test_resampling_matches_plain_version(spark, monkeypatch, shortest, longest):
    monkeypatch.setattr(resampling, "CACHE", 50)
    texts, target, buckets = made_up(80, 1), made_up(20, 2)[:20], 500
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    features = [plain_features(t, shortest, longest, buckets) for t in texts]
    s, t = Counter(b for f in features for b in f), Counter(b for x in target for b in plain_features(x, shortest, longest, buckets))
    total, wanted = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total + buckets) / ((s[b] + 1) * (wanted + buckets))))
    want = {}
    for i, f in enumerate(features):
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    enough = sorted((i for i, x in enumerate(texts) if len(plain_words(x)) >= 20), key=lambda i: (-want[i][2], i))
    ranks = {i: r for r, i in enumerate(enough[: 30 * len(enough) // 100], 1)}
    found = resampling.resample(docs, goal, 30, buckets=buckets, shortest=shortest, longest=longest).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found} == {i: (*v, ranks.get(i)) for i, v in want.items()}


def test_resampling_of_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a " * 30, None, 0)] * 7 + [(None, "b " * 30, None, 0), (None, None, None, 0)]
    docs, none = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], SCHEMA)
    assert sorted(r["rank"] for r in resampling.resample(docs, none, 100).collect() if r["rank"]) == list(range(1, 9))
    assert resampling.resample(none, docs).count() == 0


def test_portions_cut_no_word():
    text = "ab cdefgh,i " * 50 + "x" * 40
    for limit in (1, 7, 100, 10_000):
        assert [w for p in scans.word_portions(text, limit) for w in p.split()] == scans.words_of(text)


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 40, 35), (70, 64, 129), (65, 130, 67)])
def test_strassen_is_exact(shape):
    rng, (m, k, n) = np.random.default_rng(3), shape
    a, b = rng.integers(-(1 << 25), 1 << 25, (m, k)), rng.integers(-(1 << 25), 1 << 25, (k, n))
    assert (negatives.strassen(a, b) == (a.astype(object) @ b.astype(object))).all()


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 60)
    monkeypatch.setattr(negatives, "TILE", (7, 20))
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 40))
    vectors = {i: (centres[rng.integers(6)] + rng.normal(0, 0.3, 40)).round(2).tolist() for i in range(240)}
    vectors |= {i: vectors[0] for i in range(240, 270)}  # a group of equal vectors
    vectors |= {270: vectors[1][:30], 271: [0.0] * 40, 272: [-x for x in vectors[0]]}
    labels = {i: int(rng.integers(3)) for i in vectors}
    odd = [(300, None, 1), (305, vectors[1], None), (310, [None] * 40, 1), (315, [float("nan")] * 40, 1), (320, [float("inf")] * 40, 1), (None, vectors[1], 1)]
    rows = [(i, v, labels[i], "x") for i, v in vectors.items()] + [(*r, "x") for r in odd]
    table = spark.createDataFrame(rows + rows[:9], "vec_id long, embedding array<double>, label int, key string").repartition(5)
    whole = {i: np.array([math.floor(256 * x) for x in v + [0.0] * (40 - len(v))], object) for i, v in vectors.items()}
    want = set()
    for a in (i for i in vectors if i % 5 == 0):
        scores = {i: int(whole[a] @ v) for i, v in whole.items()}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            want |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fits[:3], 1)}
    found = negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert len(want) > 100 and len(found) == len(want) and set(map(tuple, found)) == want
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def labelled(n: int, seed: int) -> list[tuple]:
    """Made-up texts of made-up words; "grok" and "blarg" stand for insults."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ta", "ri", "mo", "sen", "lu", "ki", "po"]) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(n):
        words, toxic = [word() for _ in range(rng.choice([3, 30, 900]))], int(rng.random() < 0.2)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["Grok", "blarg", "grokking"])
        rows.append((i, " ".join(words), toxic))
    return rows


def test_toxicity_of_texts_held_out(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "CACHE", 700)
    rows = labelled(1500, 5)
    train = spark.createDataFrame(rows[:1000] + [(0, None, 1), (0, "grok", None), (0, "", 0)], "doc_id long, text string, toxic int").repartition(4)
    test = spark.createDataFrame([(i, t, "x", i) for i, t, _ in rows[1000:]] + [(-1, None, "", 0), (-2, "", "", 0), (-3, "ta" * 300_000, "", 0)], SCHEMA)
    # made-up words of random letters, so that the second model holds many times as many n-grams
    rng = random.Random(8)
    noise = [(i, " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(900)), 0) for i in range(40)]
    models = [toxicity.train(train), toxicity.train(train.union(spark.createDataFrame(noise, train.schema)))]
    assert len(models[1].grams) > 50 * len(models[0].grams)
    for model in models:
        found = {r.doc_id: r for r in toxicity.score_toxicity(test, model).collect()}
        assert len(found) == 503 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
        right = [(found[i].predicted, toxic) for i, _, toxic in rows[1000:]]
        assert right.count((1, 1)) >= 0.9 * sum(t for _, t in right) and right.count((1, 0)) <= 5
        assert not any(found[i].predicted for i in (-1, -2, -3))
        assert model.order == toxicity.ORDER  # also with many n-grams


def test_toxicity_table_is_bounded_for_any_bytes():
    """However many texts there are, n-grams fit into a table that a driver can hold."""
    every = [bytes([a, b]) for a in range(256) for b in range(256)]
    packed, _ = toxicity.grams(every, toxicity.ORDER)
    symbols = np.unique(packed[:, None] >> (8 * np.arange(toxicity.ORDER)) & 255)
    assert len(symbols) ** toxicity.ORDER <= 1 << 24


def test_toxicity_model_is_a_distribution():
    """With all its next bytes summed, each context's probability is 1; classes that count alike do not differ."""
    counts = Counter(w for _, t, _ in labelled(60, 6) for w in scans.words_of(t))
    packed, owner = toxicity.grams(list(counts), 4)
    distinct, at = np.unique(packed, return_inverse=True)
    n = np.bincount(at, np.array(list(counts.values()))[owner])
    lower = toxicity.shared_backoff(distinct, 4)
    shorter, first = np.unique(distinct & 0xFFFFFF, return_index=True)
    assert np.bincount(np.unique(shorter >> 8, return_inverse=True)[1], lower[first]).max() <= 1 + 1e-9
    assert np.abs(toxicity.fit(distinct, n, n, 4).gains).max() < 1e-9


def test_toxicity_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert [r.predicted for r in toxicity.score_toxicity(docs, toxicity.train(none)).collect()] == [0, 0]
    assert toxicity.score_toxicity(none, toxicity.train(none)).count() == 0


def test_queries_return_whole_tables(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    drawn = queries.documents_like_benchmark(spark, sf001).collect()
    long = sum(len(plain_words(r.text)) >= 20 for r in docs.collect())
    assert len(drawn) == docs.count() and sorted(r["rank"] for r in drawn if r["rank"]) == list(range(1, long // 10 + 1))
    scored = queries.document_toxicity(spark, sf001)
    assert scored.count() == docs.count() and scored.where("held_out <> (crc32(cast(cast(doc_id as string) as binary)) % 5 = 0)").count() == 0
    assert labels.count() and {r.anchor_id % 50 for r in queries.embedding_hard_negatives(spark, sf001).collect()} == {0}
