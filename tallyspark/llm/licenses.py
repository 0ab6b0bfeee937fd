"""Licence notices in whole texts, by a positional index of rare words.

Each template is a known notice. The words of all templates are weighed by how
few documents hold them. A file is searched for every template's rarest words
only; where they stand, their distances from the template's start are
intersected, and a place where enough of them nearly agree is a candidate. There
the template's share of words that match in order is measured, a few words more
or less between them allowed, and its key phrases are verified.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.scans import scan_texts, words_of

#: Phrases that name a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices as their licences give them, each with the phrase that must stand in it.
NOTICES = [
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "the mit license", "released under the mit license"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("apache", "apache 2 0", "licensed under apache 2 0"),
    ("gpl", "gnu general public license", "licensed under the gnu general public license"),
    ("gpl", "gnu general public license", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "gnu general public license", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "gnu lesser general public license", "licensed under the gnu lesser general public license version"),
    ("lgpl", "gnu lesser general public license", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("bsd", "bsd license", "released under the bsd license"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    *(("cc", f"cc {kind}", f"licensed under cc {kind} 4 0") for kind in ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")),
    *(
        ("cc", "creative commons", f"licensed under a creative commons attribution {kind}4 0 international license")
        for kind in ("", "sharealike ", "noderivatives ", "noncommercial ", "noncommercial sharealike ", "noncommercial noderivatives ")
    ),
    ("cc", "cc0", "licensed under cc0 1 0"),
    ("mpl", "mozilla public license", "licensed under the mozilla public license version 2 0"),
    ("isc", "isc license", "released under the isc license"),
    ("isc", "permission to use", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "public domain", "this is free and unencumbered software released into the public domain"),
]

#: Words of a notice that are looked up, and the share of a notice's weight that must match.
RARE, LEAST = 4, 0.8

#: Places by which a notice's words may be out of step.
DRIFT = 3


def matched(notice: list[bytes], there: list[bytes], weights: dict[bytes, float]) -> float:
    """The greatest weight of words of ``notice`` that stand in ``there`` in the same order."""
    best = [0.0] * (len(there) + 1)
    for word in notice:
        before = 0.0
        for i, other in enumerate(there, 1):
            before, best[i] = best[i], before + weights[word] if word == other else max(best[i], best[i - 1])
    return best[-1]


def document_frequencies(docs: DataFrame, text: str) -> dict[bytes, int]:
    """How many documents hold each word of the notices."""
    wanted = frozenset(w for _, _, notice in NOTICES for w in notice.encode().split())
    held = scan_texts(docs.select(F.lit(0).alias("one"), text), "one", text, "words array<binary>", lambda: lambda texts: [[list(wanted.intersection(words_of(x))) for x in texts]])
    return {bytes(r.word): r.n for r in held.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}


class NoticeIndex:
    """Finds notices in word lists; ``weights`` gives each of their words its weight."""

    def __init__(self, weights: dict[bytes, float]):
        self.weights = weights
        self.notices = [(label, need.encode().split(), notice.encode().split()) for label, need, notice in NOTICES]
        self.phrases = [(label, phrase.encode().split()) for phrase, label in PHRASES.items()]
        self.postings = defaultdict(list)  # by rare word: notice and the word's place in it
        self.least = []
        for n, (_, _, words) in enumerate(self.notices):
            rare = sorted(range(len(words)), key=lambda i: (-weights[words[i]], i))[:RARE]
            self.least.append(len(rare) // 2)
            for i in rare:
                self.postings[words[i]].append((n, i))
        self.wanted = {*self.postings, *(p[-1] for _, p in self.phrases)}

    def scan(self, text: str | None) -> tuple[int, list[dict], list[str], float]:
        """Number of words, places of phrases, labels of notices and the best notice's share."""
        words = words_of(text)
        if self.wanted.isdisjoint(words):
            return len(words), [], [], 0.0
        phrases, votes = [], Counter()
        for at, word in enumerate(words):
            if word in self.wanted:
                for label, phrase in self.phrases:
                    start = at + 1 - len(phrase)
                    if word == phrase[-1] and start >= 0 and words[start : at + 1] == phrase:
                        phrases.append({"label": label, "word": start})
                votes.update((n, at - i) for n, i in self.postings.get(word, ()))
        best, labels = float(bool(phrases)), set()
        for n, start in votes:
            label, need, notice = self.notices[n]
            if sum(votes[n, start + i] for i in range(-DRIFT, DRIFT + 1)) < self.least[n]:
                continue
            there = words[max(start - DRIFT, 0) : max(start + len(notice) + DRIFT, 0)]
            share = matched(notice, there, self.weights) / sum(self.weights[w] for w in notice)
            if share >= LEAST and any(there[i : i + len(need)] == need for i in range(len(there))):
                labels.add(label)
                best = max(best, share)
        return len(words), sorted(phrases, key=lambda p: (p["word"], p["label"])), sorted(labels), min(best, 1.0)


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``key``, ``n_words``, ``phrases`` (label and first word of each licence name), ``notices`` (labels) and ``score``.

    Words are runs of letters and digits, counted from 0, whatever their case.
    ``score`` is the matched share of the best notice, 1 where a licence is
    named, and 0 without either. A null or empty text has no words; repeated
    rows stay and count as documents of their own.
    """
    held, total = document_frequencies(docs, text), docs.count()
    weights = {w: math.log((total + 1) / (held.get(w, 0) + 1)) + 0.1 for _, _, notice in NOTICES for w in notice.encode().split()}

    def make():
        index = NoticeIndex(weights)
        return lambda texts: zip(*map(index.scan, texts))

    return scan_texts(docs, key, text, "n_words long, phrases array<struct<label:string,word:long>>, notices array<string>, score double", make)
