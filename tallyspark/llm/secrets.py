"""Secrets in whole texts, also behind layers of encoding.

A worklist holds the layers of a text still to be read, at first the text
itself. Each layer is scanned for secrets and for encoded runs: URL escapes,
Unicode escapes, base64, and compressed data inside base64. Every run that
decodes to text joins the worklist as a layer of its own, until no new layer
appears; a layer seen before at the same place is not read again, so cycles
end. Each layer maps its positions back to the text, so a secret is reported
where it stands in the document.

Layers are decoded one after the other, and compressed data in windows, so a
small text that unpacks to a very large one takes little memory.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import codecs
import lzma
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import accumulate, chain

from pyspark.sql import DataFrame

from tallyspark.llm.scans import scan_texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KEYWORDS = ("password", "passwd", "secret", "token", "api")

#: Kinds of secrets in the order in which they are listed at one position.
KINDS = ("assign", "access", "hex")

#: Escapes; one that was itself escaped again and again is decoded to its end at once.
URL = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+")
URL_BYTE = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})")
UNICODE = re.compile(r"\\(?:u005[cC])*u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#[xX]([0-9A-Fa-f]{1,5});|&#([0-9]{1,6});")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")

NEXT_LINE = re.compile(r"[ \t]*\r?\n[ \t]*([A-Za-z0-9+/_-]+={0,2})(?![^\s\"'<,;)])")

#: Unpacked data is read in windows of so many bytes, each with the last characters of the one before.
WINDOW, OVERLAP = 8 << 20, 1 << 20

Spans = Callable[[int, int], tuple[int, int]]


def secrets_in(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, number of the kind, and end of each secret that stands plainly in ``text``."""
    low = text.lower()
    if any(word in low for word in KEYWORDS):
        yield from ((m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12)
    if "AKIA" in text:
        yield from ((m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18)
    yield from ((m.start(), 2, m.end()) for m in HEX.finditer(text))


def url_piece(m: re.Match) -> tuple[str, list[int]]:
    """The characters of escaped bytes, and how many source characters each takes."""
    escapes = list(URL_BYTE.finditer(m[0]))
    raw, widths = bytes(int(e[1], 16) for e in escapes), [len(e[0]) for e in escapes]
    try:
        chars = raw.decode()
    except UnicodeDecodeError:
        return raw.decode("latin-1"), widths
    ends = list(accumulate(len(c.encode()) for c in chars))
    return chars, [sum(widths[a:b]) for a, b in zip([0, *ends], ends)]


def unicode_piece(m: re.Match) -> tuple[str, list[int]]:
    code = int(m[4]) if m[4] else int(m[1] or m[2] or m[3], 16)
    return chr(min(code, 0x10FFFF)), [len(m[0])]


def unescaped(text: str, escapes: re.Pattern, piece: Callable) -> Iterator[tuple[str, Spans]]:
    """The whole text with its escapes decoded, so that names stay beside their values; nothing if it has none."""
    out, edges, at = [], array("q"), 0
    for m in escapes.finditer(text):
        out.append(text[at : m.start()])
        edges.extend(range(at, m.start()))
        chars, widths = piece(m)
        out.append(chars)
        at = m.start()
        for width in widths:
            edges.append(at)
            at += width
    if out:
        out.append(text[at:])
        edges.extend(range(at, len(text) + 1))
        yield "".join(out), lambda a, b: (edges[a], edges[b])


def unpacked(pieces: Iterator[bytes]) -> Iterator[bytes] | None:
    """The content of gzip, zlib, bzip2 or xz data in pieces of bounded size; None if it is neither. Broken data ends where it breaks."""
    first = next(pieces, b"")
    if first[:2] == b"\x1f\x8b" or first[:1] == b"\x78":
        unpack = zlib.decompressobj(47)
    elif first[:3] == b"BZh":
        unpack = bz2.BZ2Decompressor()
    elif first[:6] == b"\xfd7zXZ\0":
        unpack = lzma.LZMADecompressor()
    else:
        return None

    def content() -> Iterator[bytes]:
        for piece in chain([first], pieces):
            while not unpack.eof:
                try:
                    found = unpack.decompress(piece, WINDOW)
                except (zlib.error, OSError, EOFError, ValueError, lzma.LZMAError):
                    return
                if found:
                    yield found
                piece = getattr(unpack, "unconsumed_tail", b"")  # the other formats keep what is left themselves
                if len(found) < WINDOW and not piece:
                    break

    return content()


def text_windows(pieces: Iterator[bytes], encoding: str) -> Iterator[str]:
    """The text in ``pieces`` in windows that overlap; it ends where it is no text."""
    decoder, before = codecs.getincrementaldecoder(encoding)(), ""
    for piece in pieces:
        try:
            window = before + decoder.decode(piece)
        except UnicodeDecodeError:
            return
        yield window
        before = window[-OVERLAP:]


def wrapped_lines(text: str, first: re.Match) -> list[tuple[int, int]]:
    """Where the lines of a base64 run stand that starts with ``first``: all between the first and the last are equally long."""
    spans, width = [first.span()], 0
    while text[spans[-1][1] - 1] != "=" and (m := NEXT_LINE.match(text, spans[-1][1])):
        length = m.end(1) - m.start(1)
        if width and length > width:
            break
        spans.append(m.span(1))
        if width and length < width:
            break
        width = length
    return spans


def encoding_of(raw: bytes) -> str:
    """UTF-16 has many zero bytes on one side of its pairs."""
    if 3 * raw.count(0) <= len(raw):
        return "utf-8"
    return "utf-16-le" if raw[1::2].count(0) >= raw[::2].count(0) else "utf-16-be"


def is_text(piece: bytes) -> bool:
    """Whether ``piece`` is the start of a text; compressed data practically never is."""
    try:
        codecs.getincrementaldecoder(encoding_of(piece))().decode(piece)
    except UnicodeDecodeError:
        return False
    return True


def decode_run(text: str, spans: list[tuple[int, int]]) -> Iterator[tuple[str, Spans]] | None:
    """The text, or the windows of compressed text, in a base64 run of one or more lines; None if it holds neither."""
    code = "".join(text[a:b] for a, b in spans).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        raw = base64.b64decode(code[: len(code) - (len(code) % 4 == 1)] + "=" * (-len(code) % 4 % 3))
    except binascii.Error:
        return None
    first, rest, seen = raw, iter(()), set()
    while not is_text(first):
        seen.add(sha256(first).digest())
        if (inner := unpacked(chain([first], rest))) is None or not (first := next(inner, b"")) or sha256(first).digest() in seen:  # data can unpack to itself
            return None
        rest = inner
    encoding = encoding_of(first)
    if seen:
        return ((window, lambda a, b: (spans[0][0], spans[-1][1])) for window in text_windows(chain([first], rest), encoding))
    try:
        layer = raw.decode(encoding)
    except UnicodeDecodeError:
        return None
    at = array("q", [0])
    for c in layer:
        at.append(at[-1] + len(c.encode(encoding)))
    places = array("q")
    for a, b in spans:
        places.extend(range(a, b))
    return iter([(layer, lambda a, b: (places[min(at[a] * 4 // 3, len(places) - 1)], places[max(min(-(-at[b] * 4 // 3), len(places)) - 1, 0)] + 1))])


def decoded_base64(text: str) -> Iterator[tuple[str, Spans]]:
    """The layers of each base64 run that holds text or compressed text; a run may be wrapped over lines."""
    done = tried = 0
    for run in BASE64.finditer(text):
        if run.start() < done:
            continue
        found = None
        if run.start() >= tried:
            spans = wrapped_lines(text, run)
            tried = spans[-1][0]
            # A long word before the run, or a short one after it, may look like one of its lines.
            for part in (spans, spans[:-1], spans[1:], spans[1:-1]):
                if len(part) > 1 and (found := decode_run(text, part)):
                    done = part[-1][1]
                    break
        if found := found or decode_run(text, [run.span()]):
            yield from found


def layers_in(text: str) -> Iterator[tuple[str, Spans]]:
    """Texts encoded in ``text``, each with a function from its spans to those of ``text``."""
    if "%" in text:
        yield from unescaped(text, URL, url_piece)
    if "\\" in text or "&#" in text:
        yield from unescaped(text, UNICODE, unicode_piece)
    yield from decoded_base64(text)


def _mark(start: int, end: int, layer: str) -> tuple[int, int, bytes]:
    """Tells a layer at its place from all others."""
    return start, end, sha256(layer.encode(errors="surrogatepass")).digest()


def scan_layers(text: str) -> list[dict]:
    """All secrets of a text and of the layers in it, by place; ``hidden`` is false for those that stand plainly."""
    plain, hidden, seen = set(secrets_in(text)), set(), {_mark(0, len(text), text)}
    work: list[tuple[Iterator[tuple[str, Spans]], tuple[Spans, ...]]] = [(layers_in(text), ())]
    while work:
        layers, around = work[-1]
        inner, inside = next(layers, (None, None))
        if inner is None:
            work.pop()
            continue
        places = (inside, *around)

        def outer(a: int, b: int, places=places) -> tuple[int, int]:
            for place in places:
                a, b = place(a, b)
            return a, b

        if not inner or (mark := _mark(*outer(0, len(inner)), inner)) in seen:
            continue
        seen.add(mark)
        for start, kind, end in secrets_in(inner):
            a, b = outer(start, end)
            hidden.add((a, kind, b))
        work.append((layers_in(inner), places))
    found = sorted([(*x, False) for x in plain] + [(*x, True) for x in hidden - plain])
    return [{"kind": KINDS[kind], "start": a, "end": b, "hidden": h} for a, kind, b, h in found]


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``key`` and its ``secrets``: kind, start and end in code points (end exclusive), and whether encoding hides it.

    Secrets are passwords and tokens given to a name, cloud access keys and
    long hexadecimal strings. One that is hidden in an encoded run is placed at
    the characters that encode it, or at the whole run if that is compressed. A
    null or empty text has none; repeated rows stay.
    """
    return scan_texts(
        docs, key, text, "secrets array<struct<kind:string,start:long,end:long,hidden:boolean>>", lambda: lambda texts: [[scan_layers(x or "") for x in texts]]
    )
