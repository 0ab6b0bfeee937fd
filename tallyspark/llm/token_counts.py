"""Token counts without token ids, by a compiled finite-state transducer.

A byte-level BPE encoding can be read off from left to right: the last token
of a prefix is the only vocabulary entry that ends there and stands next to
the token before it in a stable pair (a pair that encoding leaves as it is).
What later bytes can change reaches back no further than the longest vocabulary
entry that may still be open, so finitely many states suffice. Each transition
carries by how much the number of tokens changes. States and transitions are
compiled when a text first needs them.

Long texts are cut into chunks anywhere. A chunk's map says what it does to
any state that it is entered in: the text before its first break still depends
on that state, the tokens between its first and last break are a plain number,
and the text after its last break is the state that it leaves. Such maps
compose associatively, so chunks are counted in parallel and a scan over a
document's few maps joins them.
"""

from __future__ import annotations

import json
import re

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.scans import Kept, scan_texts

#: Characters per chunk.
CHUNK = 1 << 20

#: White space as Unicode defines it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: How byte-level BPE splits text into words before merging.
WORDS = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"

#: A run of white space and the run of other characters after it; encoding never joins tokens across two of them.
RUNS = rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+"

#: Entries that a worker keeps in each of its caches; a full cache starts anew.
CACHE = 1_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself where printable, else the next one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenTransducer:
    """Counts the tokens of one word; ``spec`` is the content of a byte-level BPE tokenizer.json."""

    def __init__(self, spec: str):
        model, letter = json.loads(spec)["model"], byte_letters()
        raw = lambda token: bytes(letter[c] for c in token)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(raw(a), raw(b)): i for i, (a, b) in enumerate(pairs)}
        self.tokens = {raw(t) for t in model["vocab"]}
        self.open = {t[:i] for t in self.tokens for i in range(len(t))}
        self.made = {a + b: (a, b) for a, b in reversed(self.ranks)}
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self.stable: dict[tuple[bytes, bytes], bool] = {}
        self.reset()

    def reset(self) -> None:
        start = (b"", ((0, b"", 0),))
        self.ids, self.states, self.moves = {start: 0}, [start], [{}]

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """What stands at the left (0) or right (1) edge of a token while it is merged, each with the rank of the merge that takes it up."""
        if (known := self.edges.get((token, side))) is None:
            known, part, taken = [], token, len(self.ranks)
            while True:
                known.append((part, taken))
                if part not in self.made:
                    break
                taken, part = self.ranks[self.made[part]], self.made[part][side]
            self.edges[token, side] = known
        return known

    def follows(self, before: bytes, token: bytes) -> bool:
        """Whether encoding leaves the two tokens as they are: no merge across their border comes before those within them."""
        if not before:
            return True
        if (known := self.stable.get((before, token))) is None:
            if len(self.stable) > CACHE:
                self.stable.clear()
            ranks, none = self.ranks, len(self.ranks)
            known = self.stable[before, token] = not any(
                (rank := ranks.get((x, y), none)) < none and rank < x_taken and rank <= y_taken
                for x, x_taken in self.edge(before, 1)
                for y, y_taken in self.edge(token, 0)
            )
        return known

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition for ``byte``: the next state, and by how much the token count changes.

        A state lists the suffixes of the bytes so far that a longer token may
        still take up: their lengths, the token that ends before each, and how
        many tokens fewer the encoding has up to there.
        """
        text, places = self.states[state]
        text += bytes([byte])
        grown = [(text[-1 - size :], size, before, fewer) for size, before, fewer in places]
        token, change = next((t, 1 - fewer) for t, _, before, fewer in reversed(grown) if t in self.tokens and self.follows(before, t))
        still = ((0, token, 0), *((size + 1, before, fewer + change) for t, size, before, fewer in grown if t in self.open))
        after = (text[len(text) - still[-1][0] :], still)
        if (number := self.ids.get(after)) is None:
            number = self.ids[after] = len(self.states)
            self.states.append(after)
            self.moves.append({})
        move = self.moves[state][byte] = (number, change)
        return move

    def count(self, word: bytes) -> int:
        if len(self.states) > CACHE:
            self.reset()
        state, total, moves = 0, 0, self.moves
        for byte in word:
            state, change = moves[state].get(byte) or self.compile(state, byte)
            total += change
        return total


class TextCounter(dict):
    """Token counts of whole texts; remembers those of the pieces that it has met."""

    def __init__(self, spec: str):
        self.transducer = TokenTransducer(spec)
        special = [t["content"] for t in json.loads(spec).get("added_tokens", [])]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.runs, self.uneven, self.breaks = re.compile(RUNS), re.compile(rf" [{SPACE}]|[{SPACE}] "), re.compile(BREAK)
        self.split = regex.compile(WORDS)

    def __missing__(self, piece: str) -> int:
        words = [piece] if piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha()) else self.split.findall(piece)
        total = self.transducer.count(piece.encode()) if len(words) == 1 else sum(map(self.__getitem__, words))
        if len(self) > CACHE:
            self.clear()
        if len(piece) < 64:
            self[piece] = total
        return total

    def plain(self, text: str) -> int:
        if self.uneven.search(text):
            return sum(map(self.__getitem__, self.runs.findall(text)))
        # Each space stands alone between two words, so tokens never cross it.
        first, *rest = text.split(" ")
        return self[first] + sum(map(self.__getitem__, [" " + x for x in rest]))

    def count(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(map(self.plain, parts))


#: A break: white space after another character.
BREAK = rf"(?<=[^{SPACE}])(?=[{SPACE}])"


def chunk_map(counter: TextCounter, text: str) -> tuple[str, int, str | None]:
    """What a chunk does to the state that it is entered in.

    The text up to its first break, the tokens from there to its last break,
    and the text after it; without a break, all text and None.
    """
    first = counter.breaks.search(text)
    if not first:
        return text, 0, None
    end = len(text)
    while True:  # the last break, searched from the end in growing steps
        start = max(first.start(), 2 * end - len(text) - 256)
        if found := [m.start() for m in counter.breaks.finditer(text, start)]:
            return text[: first.start()], counter.count(text[first.start() : found[-1]]), text[found[-1] :]
        end = start


def token_counts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", chunk: int = CHUNK) -> DataFrame:
    """Each document's ``key``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer.json, read where
    the driver runs. Tokens are counted as that tokenizer does, without tokens
    put around the text; special tokens spelled out in a text count as one. A
    null or empty text has no bytes and no tokens. Repeated rows with one key
    count as parts of one document; keys must be unique.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    pieces = F.when(F.length(content) <= chunk, F.array(content)).otherwise(
        F.transform(F.sequence(F.lit(0), F.floor((F.length(content) - 1) / chunk).cast("int")), lambda i: F.substring(content, i * chunk + 1, F.lit(chunk)))
    )
    chunks = docs.select(F.struct(F.col(key).alias("doc"), F.octet_length(content).cast("long").alias("n_bytes")).alias("doc"), (F.length(content) <= chunk).alias("whole"), F.posexplode(pieces).alias("pos", "piece"))

    def maps():
        counter = Kept.get(TextCounter, spec.value)
        return lambda texts: zip(*(chunk_map(counter, x) for x in texts))

    def counts():
        counter = Kept.get(TextCounter, spec.value)
        return lambda texts: [[counter.count(x or "") for x in texts]]

    short = scan_texts(chunks.where("whole"), "doc", "piece", "n_tokens long", counts)
    found = scan_texts(chunks.where("not whole").select(F.struct("doc", "pos").alias("at"), "piece"), "at", "piece", "head string, inner long, tail string", maps)
    # The scan over a document's maps: what one leaves open and what the next one starts with are counted together.
    begun = F.struct(F.lit("").alias("open"), F.array().cast("array<string>").alias("closed"))
    step = lambda at, x: F.when(x.tail.isNull(), F.struct(F.concat(at.open, x.head).alias("open"), at.closed.alias("closed"))).otherwise(
        F.struct(x.tail.alias("open"), F.concat(at.closed, F.array(F.concat(at.open, x.head))).alias("closed"))
    )
    ordered = F.array_sort(F.collect_list(F.struct("at.pos", "head", "tail")))
    joined = found.groupBy("at.doc").agg(F.sum("inner").alias("inner"), F.aggregate(ordered, begun, step, lambda at: F.concat(at.closed, F.array(at.open))).alias("seams"))
    seams = scan_texts(joined.select(F.struct("doc", "inner").alias("at"), F.explode("seams").alias("seam")), "at", "seam", "n_tokens long", counts)
    long = seams.groupBy("at.doc", "at.inner").agg(F.sum("n_tokens").alias("n_tokens")).select("doc", (F.col("inner") + F.col("n_tokens")).alias("n_tokens"))
    return short.unionByName(long).select(F.col("doc.doc").alias(key), "doc.n_bytes", "n_tokens")
