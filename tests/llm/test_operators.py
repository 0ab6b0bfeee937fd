"""The corpus operators against plain versions of themselves, on small made-up rows with odd ones among them."""

from __future__ import annotations

import base64
import bz2
import gzip
import lzma
import os
import random
import tracemalloc
import zlib
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tallyspark.llm import byte_bpe, decontaminate, language, licenses, lines, neighbours, secrets, shingles, substrings, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, key string, found int"  # the last two clash with names used inside


def made_up(n: int, seed: int) -> list[str | None]:
    """Made-up texts that share passages, with nulls, empty, blank and long ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    passages = [" ".join(word() for _ in range(rng.randint(20, 70))) for _ in range(8)]
    part = lambda: rng.choice([rng.choice(passages), " ".join(word() for _ in range(rng.randint(1, 40))), "a" * rng.randint(1, 250)])
    texts = [rng.choice(["\n", " "]).join(part() for _ in range(rng.randint(1, 6))) for _ in range(n)]
    near = [" ".join(w if rng.random() > 0.01 else word() for w in rng.choice(texts).split(" ")) for _ in range(n // 3)]
    return [*texts, *near, *texts[:5], None, "", "  \n\t ", "x", "y z", "ab " * 20_000, "<|endoftext|> it's  1²　日本\x85\n\n "]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = list(enumerate(made_up(90, 5)))
    return rows, spark.createDataFrame([(i, t, None, i) for i, t in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_token_counts_and_ids(corpus, empty):
    rows, docs = corpus
    folder = Path(os.environ["TOKENIZER_DIR"])
    library = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows}
    for chunk in (token_counts.CHUNK, 50):
        found = token_counts.token_counts(docs, str(folder / "byte_bpe_50k.json"), chunk=chunk)
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in found.collect()} == want
    ranks = str(folder / "byte_bpe_50k.tiktoken")
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.parse_ranks(byte_bpe.read_bytes(ranks)), special_tokens={})
    ids = {i: np.array(encoding.encode_ordinary(t or ""), "<u4").tobytes() for i, t in rows}
    text = {i: (t or "").encode() for i, t in rows}
    for found in (byte_bpe.round_trip(docs, ranks), byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)):
        found = found.collect()
        assert {r.doc_id: bytes(r.token_ids) for r in found} == ids and {r.doc_id: bytes(r.decoded) for r in found} == text
    assert {r.doc_id: (bytes(r.token_ids), r.exact) for r in byte_bpe.encode_checked(docs, ranks).collect()} == {i: (x, True) for i, x in ids.items()}
    assert byte_bpe.round_trip(empty, ranks).count() == 0


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(corpus, empty, words, percent):
    rows, docs = corpus
    sets = {}
    for i, t in rows:
        w = (t or "").encode().split()  # ASCII white space only
        sets[i] = {tuple(w[j : j + words]) for j in range(max(len(w) - words + 1, 1))} if w else set()
    linked = lambda a, b: a and b and 100 * len(a & b) >= percent * len(a | b)
    want = roots(sets, [(a, b) for a in sets for b in sets if b < a and linked(sets[a], sets[b])])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingles.near_duplicates(docs, words=words, percent=percent).collect()}
    assert found == {i: (len(sets[i]), want[i]) for i in sets}
    assert shingles.near_duplicates(empty).count() == 0


def test_repeated_substrings_match_all_windows(corpus, empty):
    rows, docs = corpus
    seen, want = set(), {}
    for i, t in rows:
        text = (t or "").encode()
        gone = bytearray(len(text))
        for at in range(len(text) - 99):
            if (window := text[at : at + 100]) in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(window)
        want[i] = bytes(b for b, g in zip(text, gone) if not g)
    assert {r.doc_id: bytes(r.kept) for r in substrings.drop_repeated_substrings(docs).collect()} == want
    assert substrings.drop_repeated_substrings(empty).count() == 0


def test_repeated_lines_match_all_runs(corpus, empty):
    rows, docs = corpus
    seen, want = set(), set()
    for i, t in rows:
        text = (t or "").split("\n")
        for a in range(len(text)):
            for b in range(a + 1, len(text) + 1):
                if sum(len(x.split()) for x in text[a:b]) >= 50:
                    if (run := tuple(text[a:b])) in seen:
                        want |= {(i, line) for line in range(a, b)}
                    seen.add(run)
    assert {tuple(r) for r in lines.repeated_lines(docs).collect()} == want and want
    rest = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert rest == {i: t if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in want) for i, t in rows}
    assert lines.drop_repeated_lines(empty).count() == 0


def test_near_duplicate_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    x = np.concatenate([c + rng.normal(0, 0.3, (n, 16)) for c, n in zip(rng.normal(0, 1, (12, 16)), [1, 2, 30] * 4)])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    table = spark.createDataFrame([*enumerate(x.tolist()), *enumerate(odd, len(x))], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in neighbours.near_duplicate_vectors(table).collect()}
    root = roots(range(len(x)), np.argwhere(linked).tolist())
    assert found == {i: (int(linked[i].sum()), root[i]) for i in root} | {len(x) + i: (0, len(x) + i) for i in range(len(odd))}
    assert neighbours.near_duplicate_vectors(table.limit(0)).count() == 0


def test_links_between_groups_of_copies(spark):
    rng = np.random.default_rng(4)
    one, two = np.linalg.qr(rng.normal(size=(16, 2)))[0].T
    other = 0.92 * one + np.sqrt(1 - 0.92**2) * two
    x = np.concatenate([np.tile(one, (12, 1)), np.tile(other, (12, 1)), rng.normal(size=(40, 16))])
    table = spark.createDataFrame([*enumerate(x.tolist())], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in neighbours.near_duplicate_vectors(table).collect()}
    assert all(found[i] == (23, 0) for i in range(24))


def test_audit_sees_missed_pairs_beside_a_large_group(spark):
    rng = np.random.default_rng(6)
    pairs = np.repeat(rng.normal(size=(20, 32)), 2, axis=0)
    x = np.concatenate([np.tile(rng.normal(size=32), (300, 1)), pairs])
    vectors = spark.createDataFrame([(i, v, 32) for i, v in enumerate(x.tolist())], "id long, vector array<double>, dimension long")
    large = [(i, 0) for i in range(300)]
    missed = spark.createDataFrame(large, "node long, component long")
    assert neighbours._audit(vectors, missed, 0.9) == pytest.approx(1 / 41)
    whole = spark.createDataFrame(large + [(i, i - i % 2) for i in range(300, 340)], "node long, component long")
    assert neighbours._audit(vectors, whole, 0.9) == 1.0


def test_secrets_in_layers():
    # All credentials here are made up for the test.
    secret = "password = hunter2hunter2"
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    nested = quote(base64.b64encode(secret.encode()).decode() + "é")
    for text in (secret, packed, nested, secret.replace("p", "\\u0070").replace(" ", "%20")):
        found = secrets.scan_layers(f"see {text} there")
        assert [s["kind"] for s in found] == ["assign"] and found[0]["hidden"] == (text != secret)
        assert 4 <= found[0]["start"] < found[0]["end"] <= 4 + len(text)
    assert secrets.scan_layers("token=short AKIA123 deadbeef") == []


def test_secrets_beside_escapes_and_in_wrapped_lines():
    # All credentials here are made up for the test.
    for text in ("token = ab%2Bcdefghijklmn", '"token": "ab\\u002Fcdefghijklmn"'):
        found = [s for s in secrets.scan_layers(f"see {text}") if s["hidden"]]
        assert [(s["kind"], s["end"]) for s in found] == [("assign", 4 + len(text.rstrip('"')))]
    rng = random.Random(1)
    plain = " ".join("".join(rng.choices("ghijklmnop", k=15)) for _ in range(9)) + " password = hunter2hunter2 " + "so it goes on " * 9
    for raw in (plain.encode(), gzip.compress(plain.encode())):
        for width in (64, 76):
            code = base64.b64encode(raw).decode()
            lines = "\n".join(code[i : i + width] for i in range(0, len(code), width))
            for text in (lines, f"see\n{lines}\nthere", f"internationalisation\n{lines}\n"):
                found = secrets.scan_layers(text)
                assert [(s["kind"], s["hidden"]) for s in found] == [("assign", True)]


def test_repeated_encoded_secrets_are_all_listed():
    # The credential here is made up for the test.
    code = base64.b64encode(b"password = hunter2hunter2").decode()
    found = secrets.scan_layers(f"{code} and {quote(code)} and {code}")
    assert len(found) == 3 and len({s["start"] for s in found}) == 3


def test_licences(spark):
    texts = ["Released under the MIT License.", "Licensed under CC BY-NC 4.0.", "mit; LICENSE", None, "", "no licence here"]
    found = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert [(p.label, p.word) for p in found[0].phrases] == [("mit", 3)] and found[1].notices == ["cc"] and found[2].phrases[0].word == 0
    assert all(found[i].score == 0 and not found[i].phrases for i in (3, 4, 5)) and found[3].n_words == 0


def test_benchmark_items(spark, corpus):
    items = [(1, " ".join(f"word{i}" for i in range(30))), (2, "too short"), (3, None), (4, " ".join(f"other{i}" for i in range(12)))]
    docs = [(n, "x " * n + items[0][1].upper() + " y" * 9, None, 0) for n in range(9)] + [(20, items[3][1], None, 0), (21, None, None, 0)]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    table = spark.createDataFrame(docs, SCHEMA)
    found = {(r.doc_id, r.item_id, r.word, r.similarity) for r in decontaminate.find_benchmark_items(table, benchmark).collect()}
    assert found == {(n, 1, n, 1.0) for n in range(9)} | {(20, 4, 0, 1.0)}
    kept = decontaminate.drop_contaminated(table, benchmark)
    assert [r.doc_id for r in kept.collect()] == [21] and kept.columns == table.columns
    assert decontaminate.drop_contaminated(corpus[1], benchmark).count() == corpus[1].count()


def test_variants_of_licence_notices(spark):
    texts = {
        "Licensed under CC BY 4.0.": "cc",
        "Licensed under CC BY-SA 4.0": "cc",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc",
        "Redistribution and use of this in source and binary forms, with or without any modification, are permitted provided that the following conditions are met": "bsd",
        "Permission is hereby granted, free of charge, to any person obtaining copy of this software and the associated documentation files": "mit",
    }
    rows = [*enumerate([*texts, *["nothing is licensed under this"] * 20])]
    found = {r.doc_id: r.notices for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [found[i] for i in range(len(rows))] == [[x] for x in texts.values()] + [[]] * 20


def test_edited_benchmark_items_match_all_windows():
    # The edits are made up for the test.
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 8)))
    items = [(n, " ".join(word() for _ in range(size))) for n, size in enumerate([1, 3, 5, 6, 9, 20, 40, 59, 59, 90] * 2)] + [(20, "ab cd " * 20)]
    docs = []
    for _ in range(600):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(words) + 1)
            words[at : at + rng.randint(0, 2)] = [word() for _ in range(rng.randint(0, 2))]
        words = words[rng.choice([0, 0, 5]) :]
        docs.append(" ".join([word() for _ in range(rng.randint(0, 9))] + words + [word() for _ in range(rng.randint(0, 9))]))
    weights = [(n, len(x.split()), decontaminate.shingle_weights(x.encode().split())) for n, x in items]
    found = decontaminate.ItemIndex(tuple(items), 0.8).scan(docs)
    for doc, own in zip(docs, found):
        w, want = doc.encode().split(), []
        for n, size, item in weights:
            share, at = max(((decontaminate.similarity(item, decontaminate.shingle_weights(w[i : i + size])), -i) for i in range(len(w))), default=(0, 0))
            want += [{"item": n, "similarity": share, "word": -at}] if share >= 0.8 else []
        assert own == want
    assert sum(x["similarity"] < 1 for own in found for x in own) > 50


def test_language_on_held_out_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = language.train(docs.where("doc_id % 4 <> 2"))
    found = language.identify_languages(docs.where("doc_id % 4 = 2"), model).join(docs, "doc_id")
    assert found.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.95
    assert model.predict([None, "", "12 !"]) == (["und"] * 3, [0.0] * 3, [False] * 3)
    assert language.train(docs.limit(0)).predict(["text"])[0] == ["und"]


def test_secrets_in_deep_and_odd_layers(spark):
    """The credentials are made up for the test."""
    secret = "password = hunter2hunter2"
    packed = lambda raw: base64.b64encode(raw).decode()
    deep = "".join("%" + "25" * 100_000 + f"{b:02x}" if c == "=" else c for c, b in zip(secret, secret.encode()))
    escaped = secret.replace("=", "\\" + "u005c" * 100_000 + "u003d")
    for text in (deep, escaped, packed(f"\u00a0\f{secret}".encode()), packed(secret.encode("utf-16-le")), packed(secret.encode("utf-16"))):
        found = [s for s in secrets.scan_layers(text) if s["kind"] == "assign"]
        assert found and all(s["hidden"] and 0 <= s["start"] < s["end"] <= len(text) for s in found)
    rows = [(1, secret, "x"), (1, secret, "x"), (2, None, "y"), (3, "", "z")]
    table = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    assert sorted((r.doc_id, len(r.secrets)) for r in secrets.find_secrets(table).collect()) == [(1, 1), (1, 1), (2, 0), (3, 0)]
    assert secrets.find_secrets(table.limit(0)).count() == 0


def test_data_that_unpacks_to_itself(monkeypatch):
    monkeypatch.setattr(secrets, "unpacked", lambda pieces: pieces)
    assert secrets.scan_layers(base64.b64encode(gzip.compress(b"plain text, no secret")).decode()) == []
    monkeypatch.undo()
    for start in ("x", "x^ ", "BZh"):  # as compressed data starts
        code = base64.b64encode(f"{start} password = hunter2hunter2".encode())  # made up for the test
        assert [s["kind"] for s in secrets.scan_layers(code.decode())] == ["assign"]


def test_deleting_lines_keeps_columns_of_any_name(spark):
    passage = "\n".join(f"line {i} " + "word " * 10 for i in range(8))
    table = spark.createDataFrame([(1, passage, "a", 1), (2, "own\n" + passage + "\nend", "b", 2), (3, None, "c", 3)], "doc_id long, text string, doc string, gone int")
    found = {r.doc_id: r for r in lines.drop_repeated_lines(table).collect()}
    assert (found[1].text, found[2].text, found[3].text) == (passage, "own\nend", None)
    assert [(r.doc, r.gone, r.lines_dropped) for _, r in sorted(found.items())] == [("a", 1, 0), ("b", 2, 8), ("c", 3, 0)]


def test_secrets_in_large_compressed_data(monkeypatch):
    """The credentials are made up for the test."""
    monkeypatch.setattr(secrets, "WINDOW", 1 << 20)
    monkeypatch.setattr(secrets, "OVERLAP", 1 << 16)
    filler, secret = "so it goes on\n" * 200_000, "password = hunter2hunter2"
    for pack in (gzip.compress, zlib.compress, bz2.compress, lzma.compress, lambda raw: gzip.compress(bz2.compress(raw))):
        code = base64.b64encode(pack((filler + secret).encode())).decode()
        assert [(s["kind"], s["start"], s["end"]) for s in secrets.scan_layers(f"see {code} there")] == [("assign", 4, 4 + len(code))]
    zeros = base64.b64encode(gzip.compress(bytes(40 << 20))).decode()
    tracemalloc.start()
    assert secrets.scan_layers(zeros) == []
    assert tracemalloc.get_traced_memory()[1] < 20 << 20
    tracemalloc.stop()


def test_other_languages_are_rejected(sf01, spark):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("text is not null")
    model = language.train(docs)
    others = [
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью.",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem.",
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki.",
        'for (int i = 0; i < n; i++) { if (buf[i] == NULL) { free(ptr); return -1; } printf("%d", x->y); }',
        "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz ", k=120)),
    ]
    assert model.predict(others)[2] == [False] * 5
    texts = [r.text for r in docs.select("text").collect()]
    assert np.mean(model.predict(texts)[2]) > 0.995
    assert np.mean(model.predict([f"{a} {b}" for a, b in zip(texts, texts[1:])])[2]) > 0.995  # languages may mix


def test_language_scores_do_not_depend_on_portions(monkeypatch):
    texts = ["the cat and the dog", "der Hund und die Katze", "the end " * 50, "das Ende " * 50] * 10
    model = language.fit(texts, ["en", "de"] * 20)
    whole = model.predict(texts)
    monkeypatch.setattr(language, "PORTION", 7)
    assert np.allclose(model.predict(texts)[1], whole[1]) and np.allclose([model.predict([x])[1][0] for x in texts], whole[1])
