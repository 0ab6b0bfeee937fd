"""Byte-level BPE encoding and decoding of whole texts.

Merges are replayed over many words at once instead of word by word. Each task
collects the distinct words of the texts in its hands and an inverted index
from every pair of neighbouring tokens to the positions where it stands. The
merges are then applied in rank order, each at all of its positions, and only
the index entries of the neighbours that a merge touches are renewed. Texts
take their ids from the finished words, so no text is shuffled.
"""

from __future__ import annotations

import base64
import heapq
import re

import numpy as np
import regex
from pyspark.sql import DataFrame

from tallyspark.llm.scans import Kept, scan_texts
from tallyspark.llm.token_counts import RUNS, SPACE, WORDS

#: Text pieces that a worker remembers the ids of; a full memory starts anew.
CACHE = 200_000


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token ids by their bytes, from lines "base64 rank"."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line.strip())}


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


class MergeReplay:
    """Applies all merges to many words at once; ``ranks`` gives each token's id, which is also its merge's rank."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                if (a := ranks.get(token[:i])) is not None and (b := ranks.get(token[i:])) is not None:
                    pairs[a << 32 | b] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merges = np.array([pairs[p] for p in sorted(pairs)], np.int32)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge that joins each pair of tokens; -1 where there is none or a word ends between them."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.merges[at], np.int32(-1))

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and where each word's ids end."""
        lengths = np.array([len(w) for w in words])
        ends = np.cumsum(lengths + 1) - 1  # a -1 stands after each word
        tokens = np.full(ends[-1] + 1, -1, np.int32)
        inside = np.ones(len(tokens), bool)
        inside[ends] = False
        tokens[inside] = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        after, before = np.arange(1, len(tokens) + 1, dtype=np.int32), np.arange(-1, len(tokens) - 1, dtype=np.int32)
        merge = np.append(self.rank(tokens[:-1], tokens[1:]), np.int32(-1))  # by the position of a pair's left token

        order = np.argsort(merge, kind="stable")[np.count_nonzero(merge < 0) :].astype(np.int32)
        starts = np.flatnonzero(np.diff(merge[order], prepend=-1))
        index = {int(merge[x[0]]): x for x in np.split(order, starts[1:]) if len(x)}
        added: dict[int, list[int]] = {}  # entries that merges bring
        queue = sorted(index)
        while queue:
            rank = heapq.heappop(queue)
            places = index.pop(rank, order[:0])
            if more := added.pop(rank, None):
                places = np.sort(np.append(places, more))
            places = places[merge[places] == rank]  # elsewhere an earlier merge has taken one of the two
            if (merge[after[places]] == rank).any():  # pairs that overlap: the left one goes first
                taken, chosen = -1, []
                for i in places.tolist():
                    if i != taken:
                        chosen.append(i)
                        taken = after[i]
                places = np.array(chosen)
            if not len(places):
                continue
            gone = after[places]
            follows = after[gone]
            tokens[places], tokens[gone], merge[gone] = rank, -2, -1
            after[places], before[follows] = follows, places
            touched = np.concatenate([places, (left := before[places])[left >= 0]])
            merge[touched] = ranks = self.rank(tokens[touched], tokens[after[touched]])
            for new, i in zip(ranks.tolist(), touched.tolist()):
                if new in added:
                    added[new].append(i)
                elif new >= 0:
                    added[new] = [i]
                    if new not in index:
                        heapq.heappush(queue, new)
        return tokens[tokens >= 0], np.cumsum(np.add.reduceat(tokens >= 0, np.append(0, ends[:-1])))


class Encoder:
    """Encodes lists of texts to ids, packed as little-endian unsigned 32-bit integers, by the content of a rank file."""

    def __init__(self, content: bytes):
        ranks = parse_ranks(content)
        self.replay, self.known = MergeReplay(ranks), {}
        self.names = {rank: token for token, rank in ranks.items()}
        self.runs, self.uneven, self.split = re.compile(RUNS), re.compile(rf" [{SPACE}]|[{SPACE}] "), regex.compile(WORDS)

    def pieces(self, text: str) -> list[str]:
        """The text in pieces that tokens never cross."""
        if self.uneven.search(text):
            return self.runs.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + x for x in rest]]

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > CACHE:
            self.known.clear()
        new: set[str] = set()
        for x in texts:
            new.update(self.pieces(x))
        new.difference_update(self.known)
        if new:
            words = {p: [p] if p[1:].isalpha() and (p[0] == " " or p[0].isalpha()) else self.split.findall(p) for p in new}
            distinct = list({w for ws in words.values() for w in ws if w})
            if distinct:
                found, ends = self.replay([w.encode() for w in distinct])
                packed, ends = found.astype("<u4").tobytes(), (4 * ends).tolist()
                ids = {w: packed[a:b] for w, a, b in zip(distinct, [0, *ends], ends)}
            for piece, ws in words.items():
                self.known[piece] = ids[piece] if len(ws) == 1 else b"".join([ids[w] for w in ws])
        return [b"".join(map(self.known.__getitem__, self.pieces(x))) for x in texts]

    def decode(self, packed: list[bytes | None]) -> list[bytes]:
        """The bytes that packed ids stand for."""
        return [b"".join(map(self.names.__getitem__, memoryview(x or b"").cast("I"))) for x in packed]


def encode(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``key`` and its ``token_ids``, packed as little-endian unsigned 32-bit integers.

    ``ranks`` is the path of a rank file, read where the driver runs. Special
    tokens spelled out in a text are ordinary text. A null or empty text has no
    ids; repeated rows stay.
    """
    table = docs.sparkSession.sparkContext.broadcast(read_bytes(ranks))

    def make():
        encoder = Kept.get(Encoder, table.value)
        return lambda texts: [encoder([x or "" for x in texts])]

    return scan_texts(docs, key, text, "token_ids binary", make)


def decode(encoded: DataFrame, ranks: str, key: str = "doc_id", ids: str = "token_ids") -> DataFrame:
    """Each row's ``key``, its packed ``ids`` and the bytes that they stand for, ``decoded``; null ids decode to no bytes.

    An id outside the vocabulary fails the job.
    """
    table = encoded.sparkSession.sparkContext.broadcast(read_bytes(ranks))

    def make():
        encoder = Kept.get(Encoder, table.value)
        return lambda packed: [packed, encoder.decode(packed)]

    return scan_texts(encoded, key, ids, "token_ids binary, decoded binary", make, kind="binary")


def round_trip(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``encode`` and ``decode`` in one pass: each document's ``key``, its ``token_ids`` and the bytes ``decoded`` from them."""
    table = docs.sparkSession.sparkContext.broadcast(read_bytes(ranks))

    def make():
        encoder = Kept.get(Encoder, table.value)
        return lambda texts: [ids := encoder([x or "" for x in texts]), encoder.decode(ids)]

    return scan_texts(docs, key, text, "token_ids binary, decoded binary", make)


def encode_checked(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``encode``, and whether the ids decode to ``exact``ly the text's bytes; the texts themselves stay in the workers."""
    table = docs.sparkSession.sparkContext.broadcast(read_bytes(ranks))

    def make():
        encoder = Kept.get(Encoder, table.value)

        def work(texts: list[str | None]) -> list[list]:
            ids = encoder([x or "" for x in texts])
            return [ids, [encoder.decode([i])[0] == (x or "").encode() for i, x in zip(ids, texts)]]

        return work

    return scan_texts(docs, key, text, "token_ids binary, exact boolean", make)
