"""Finding secrets in texts, also under layers of encoding.

A worklist starts with the text itself. Every layer is scanned, then unwrapped:
percent escapes, character codes as programs and HTML write them, UTF-16, base64 runs, and
compressed data in those. What
comes out is a new layer, until nothing new does; a layer already seen in the same place is
not opened again. Each layer knows where its characters lie in the text, so every finding has a
span there. Decoded bytes become one character each, whatever they are: secrets are ASCII,
so they stand out between bytes that aren't text.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
PLACEHOLDER = "[secret]"
#: Compressed layers are opened in pieces of about this many bytes, so that a small text can't fill a worker's memory.
PIECE_BYTES = 1 << 20

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
#: Character codes as in \\u0070, \\u{70}, \\U00000070 and \\x70, and as in %u0070.
_CODES = re.compile(r"(?:\\(?:u[0-9A-Fa-f]{4}|u\{[0-9A-Fa-f]{1,6}\}|U[0-9A-Fa-f]{8}|x[0-9A-Fa-f]{2}))+")
_PERCENT_CODES = re.compile(r"(?:%u[0-9A-Fa-f]{4})+")
_ENTITIES = re.compile(r"(?:&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});)+")
#: The zero bytes between ASCII characters in UTF-16.
_ZERO = re.compile(r"(?<!\0)\0(?!\0)")
_RUN = "[A-Za-z0-9+/_-]"
#: A line break inside an encoded block, also as it is written in JSON.
_BREAK = re.compile(r"[ \t]*\r?\n[ \t]*|(?:\\r)?\\n")
#: Encoders that wrap their output mostly make lines of this many characters or more.
_WRAPPED = 60
#: A line below a shorter one belongs to its block only if no other words follow in it.
_BASE64 = re.compile(
    rf"{_RUN}{{16,}}(?:(?<={_RUN}{{{_WRAPPED}}})(?:{_BREAK.pattern}){_RUN}+|(?:{_BREAK.pattern}){_RUN}+(?!{_RUN}|[ \t]+\w))*={{0,2}}"
)
_URL_SAFE = str.maketrans("-_", "+/")
#: The first bytes of gzip and zlib data in base64.
_PACKED = re.compile("H4sI|eA[E-H]|eF[4-7]|eJ[w-z]|eN[o-r]")
#: Up to the last place that no pattern above reaches across: a character of none, or a space between two words.
_PARTED = re.compile(rb"""[\s\S]*(?:[^\sA-Za-z0-9+/_.=%\\"':&#;{}\0-]|\0\0|(?<=[^\s:=])\x20(?=[A-Za-z0-9]))""")


class Span(NamedTuple):
    """A finding; spans sort by start, then kind."""

    start: int
    kind: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


class _Layer(NamedTuple):
    """A text with the start and end in the document of each of its characters; None for the document itself."""

    text: str
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def span(self, start: int, end: int) -> tuple[int, int]:
        return (start, end) if self.starts is None else (int(self.starts[start]), int(self.ends[end - 1]))


def scan(text: str) -> list[Span]:
    """The secrets that stand in a text as it is."""
    found = []
    folded = text.lower()
    if any(name in folded for name in _NAMES):
        found += [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [Span(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _unpacked(data: bytes) -> Iterator[tuple[bytes, int]]:
    """Pieces of compressed data opened, and the bytes read up to each; gzip and zlib streams may follow one another."""
    opener, left, piece = zlib.decompressobj(47), data, b""
    while left or len(piece) == PIECE_BYTES:
        try:
            piece = opener.decompress(left, PIECE_BYTES)
        except zlib.error:
            return
        left = opener.unconsumed_tail
        if opener.eof:
            left = opener.unused_data
        if piece:
            yield piece, len(data) - len(left)
        if opener.eof:
            opener, left, piece = zlib.decompressobj(47), left.lstrip(b"\0"), b""


def _between_secrets(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """The same bytes, parted only where neither a secret nor an encoded run can go on."""
    held: list[bytes] = []
    for piece in pieces:
        if cut := _PARTED.match(piece):
            yield b"".join([*held, piece[: cut.end()]])
            held, piece = [], piece[cut.end() :]
        held.append(piece)
    if any(held):
        yield b"".join(held)


def _unescaped(layer: _Layer, pattern: re.Pattern, decode) -> _Layer | None:
    """The whole layer with its escapes decoded, each decoded run mapped to where it stood."""
    parts, starts, ends, at = [], [], [], 0
    own = np.arange(len(layer.text)) if layer.starts is None else layer.starts
    own_ends = own + 1 if layer.ends is None else layer.ends
    for m in pattern.finditer(layer.text):
        text = decode(m[0])
        parts += [layer.text[at : m.start()], text]
        starts += [own[at : m.start()], np.full(len(text), own[m.start()])]
        ends += [own_ends[at : m.start()], np.full(len(text), own_ends[m.end() - 1])]
        at = m.end()
    if not parts:
        return None
    return _Layer("".join([*parts, layer.text[at:]]), np.concatenate([*starts, own[at:]]), np.concatenate([*ends, own_ends[at:]]))


def _from_percent(run: str) -> str:
    return unquote_to_bytes(run).decode("latin-1")


def _from_codes(run: str) -> str:
    """Two codes may be the halves of one character."""
    codes = (int(code, 16) for code in re.findall("[0-9A-Fa-f]+", run))
    text = "".join(chr(code) if code <= 0x10FFFF else "\ufffd" for code in codes)
    return text.encode("utf-16-be", "surrogatepass").decode("utf-16-be", "replace")


def _from_base64(run: str) -> bytes:
    """The whole bytes in a run without padding."""
    return base64.b64decode(run + "A" * (-len(run) % 4))[: len(run) * 6 // 8]


def _decoded(run: str) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """What a base64 run may hold, and the first and last character in the run of every byte.

    Other characters of the alphabet can stand before the encoded part, such as a path
    before it in a URL. Text is found from any of four starts, compressed data from its
    first bytes on.
    """
    run = run.translate(_URL_SAFE)
    for i in range(4):
        data = _from_base64(run[i:])
        bits = np.arange(len(data)) * 8
        yield data, i + bits // 6, i + (bits + 7) // 6
    for m in _PACKED.finditer(run):
        packed, size = _from_base64(run[m.start() :]), 0
        for _, size in _unpacked(packed):
            pass
        last = m.start() + (size * 8 - 1) // 6
        for data in _between_secrets(piece for piece, _ in _unpacked(packed)):
            yield data, np.broadcast_to(m.start(), len(data)), np.broadcast_to(last, len(data))


def _from_blocks(layer: _Layer) -> Iterator[_Layer]:
    """What base64 runs hold, each joined over line breaks.

    Lines of one width are one encoded block, and all of it is the place of what it holds.
    Other runs may just stand below each other: there it is the lines that hold it.
    """
    for m in _BASE64.finditer(layer.text):
        breaks = [x for b in _BREAK.finditer(layer.text, *m.span()) for x in b.span()]
        cuts = [m.start(), *breaks, m.end()]
        lines = list(zip(cuts[::2], cuts[1::2], strict=True))
        parts = [layer.text[a:b].rstrip("=") for a, b in lines]
        widths = [len(p) for p in parts]
        if len(set(widths[:-1])) == 1 and widths[0] >= max(_WRAPPED, widths[-1]):
            lines, widths = [m.span()], [sum(widths)]
        starts, ends = np.array([layer.span(a, b) for a, b in lines]).T
        limits = np.cumsum(widths)
        for data, first, last in _decoded("".join(parts)):
            yield _Layer(data.decode("latin-1"), starts[np.searchsorted(limits, first, "right")], ends[np.searchsorted(limits, last, "right")])


_ESCAPES = (
    ("%", _PERCENT, _from_percent),
    ("\\", _CODES, _from_codes),
    ("%u", _PERCENT_CODES, _from_codes),
    ("&", _ENTITIES, html.unescape),
    ("\0", _ZERO, lambda zero: ""),
)


def _unwrapped(layer: _Layer) -> Iterator[_Layer]:
    for mark, pattern, decode in _ESCAPES:
        if mark in layer.text and (inner := _unescaped(layer, pattern, decode)):
            yield inner
    yield from _from_blocks(layer)


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """The spans found in the text as it is, and all spans with those under encodings."""
    plain = scan(text)
    # One layer is open at each depth, so that pieces of compressed data don't pile up.
    found, seen, work = set(plain), set(), [_unwrapped(_Layer(text))]
    while work:
        inner = next(work[-1], None)
        if inner is None:
            work.pop()
            continue
        key = hashlib.sha256(inner.text.encode("utf-8", "surrogatepass")).digest(), *inner.span(0, len(inner.text))
        if key not in seen:
            seen.add(key)
            work.append(_unwrapped(inner))
            found.update(Span(s, x.kind, e) for x in scan(inner.text) for s, e in [inner.span(x.start, x.end)])
    return plain, sorted(found)


def _merged(spans: list[Span]) -> Iterator[tuple[int, int]]:
    last = None
    for start, _, end in spans:
        if last and start <= last[1]:
            last = last[0], max(last[1], end)
            continue
        if last:
            yield last
        last = start, end
    if last:
        yield last


def _rows(redact: bool, names: list[str]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value in batch.column("text"):
                text = value.as_py()
                plain, spans = find_secrets(text or "")
                if redact:
                    for start, end in reversed(list(_merged(spans))):
                        text = f"{text[:start]}{PLACEHOLDER}{text[end:]}"
                    out.append(text)
                else:
                    kinds, listed = [s.kind for s in plain], ",".join(map(str, plain))
                    out.append((*map(kinds.count, range(3)), hashlib.sha256(listed.encode()).hexdigest(), ",".join(map(str, spans))))
            if redact:
                columns = [pa.array(out, pa.string()) if n == "text" else batch.column(n) for n in names]
            else:
                columns = [batch.column("doc_id"), *map(pa.array, zip(*out, strict=True))] if out else [batch.column("doc_id")] + [pa.array([])] * 5
            yield pa.record_batch(columns, names)

    return rows


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets in every text of ``docs(doc_id, text)``.

    Returns doc_id; n_assign, n_access and n_hex, the secrets of each kind that stand in
    the text as it is; base_sha256, the SHA-256 of those spans' list; and spans, all spans
    with those found under encodings, as ``kind:start:end`` in code points, joined by
    commas. A null text counts as an empty one; every row is judged by itself.
    """
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    names = [part.split()[0] for part in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_rows(False, names), schema)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a placeholder; null texts and other columns stay."""
    return docs.mapInArrow(_rows(True, docs.columns), docs.schema)
