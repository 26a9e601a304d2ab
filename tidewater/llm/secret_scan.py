"""Finding credentials in text, confirmed by their structure.

Two kinds of spans come out of a text (positions in code points, end
exclusive):

* *Patterns*: ``assign`` (a value given to a name such as ``password`` or
  ``api_key``), ``access`` (cloud access key ids) and ``hex`` (long hexadecimal
  strings).  Each is matched from left to right without overlap; matches that
  are too short count as read, not as found.
* *Structures*: base64 or hexadecimal candidates are decoded and must parse
  as what they claim to be.  ``jwt``: a signed token whose header is JSON with
  an algorithm.  ``der``: a private key in ASN.1, all nested lengths adding up.
  ``ssh``: an OpenSSH private key file with its length-prefixed fields.
  Lines of base64 may be parted by line breaks, also escaped ones as in JSON, and
  be indented.

Null and empty texts have no spans.  Whole texts are read, one row at a time.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import small_batches

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "jwt", "der", "ssh")
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
REDACTED = "[SECRET]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"e(?:yJ|(?<![A-Za-z0-9_-]e)[wy])[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
_BREAK = r"(?:(?:[\r\n]|\\+[rn])[\x20\t]*)"
_BREAKS = re.compile(_BREAK + "+")
_LINE_64 = re.compile(r"[A-Za-z0-9+/]+")
_KEY_64 = re.compile(rf"M[A-P](?=((?:[A-Za-z0-9+/]|{_BREAK}){{38}}))")
_KEY_HEX = re.compile(r"30(?=[0-9A-Fa-f]{62})")
_RUN_HEX = re.compile(r"[0-9A-Fa-f]+")
_SSH_64 = re.compile(rf"b3BlbnNzaC1rZXktdjEA(?:{_BREAK}*[A-Za-z0-9+/]){{40,}}[\r\n]*={{0,2}}")
_SSH_MAGIC = b"openssh-key-v1\0"
_INTEGER, _OCTETS, _OBJECT_ID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30


def _unpad(text: str, alphabet: bytes | None = None) -> bytes:
    """Bytes of base64 text as far as whole bytes go; empty if it is none."""
    text = text.rstrip("=")
    text = text[: len(text) - (len(text) % 4 == 1)]
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), altchars=alphabet, validate=True)
    except (binascii.Error, ValueError):
        return b""


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """(tag, start, end) of the ASN.1 element at ``at``, or None if its length
    is malformed."""
    if at + 2 > len(data):
        return None
    size, start = data[at + 1], at + 2
    if size & 0x80:
        n = size & 0x7F
        if not 1 <= n <= 4 or start + n > len(data) or data[start] == 0:
            return None
        size, start = int.from_bytes(data[start : start + n]), start + n
    return data[at], start, start + size


def private_key_length(data: bytes) -> int:
    """Bytes of the private key in ASN.1 that ``data`` begins with, or 0."""
    outer = _element(data, 0)
    if outer is None or outer[0] != _SEQUENCE or outer[2] > len(data):
        return 0
    inner, at = [], outer[1]
    while at < outer[2]:
        part = _element(data, at)
        if part is None or part[2] > outer[2]:
            return 0
        inner.append(part)
        at = part[2]
    tags = [p[0] for p in inner]
    version = data[inner[0][1] : inner[0][2]] if inner else b""
    plain = tags[0:1] == [_INTEGER] and len(version) == 1 and version[0] <= 1
    if plain and len(tags) >= 6 and set(tags) == {_INTEGER}:  # RSA or DSA numbers
        return outer[2]
    if plain and tags[1:2] == [_OCTETS] and len(tags) <= 4:  # elliptic curve
        return outer[2]
    wrapped = tags[1:] if plain else tags
    if wrapped[:2] == [_SEQUENCE, _OCTETS]:  # any algorithm, named by an object id; encrypted without a version
        named = _element(data, inner[len(tags) - len(wrapped)][1])
        return outer[2] if named is not None and named[0] == _OBJECT_ID else 0
    return 0


def ssh_key_length(data: bytes) -> int:
    """Bytes of the OpenSSH private key that ``data`` begins with, or 0: cipher,
    key derivation and its options, the number of keys, the public keys, then
    the private part, all within."""
    if not data.startswith(_SSH_MAGIC):
        return 0

    def skip(at: int, fields: int) -> int:
        for _ in range(fields):
            at += 4 + int.from_bytes(data[at : at + 4])
        return at

    at = skip(len(_SSH_MAGIC), 3)
    keys = int.from_bytes(data[at : at + 4])
    at = skip(at + 4, keys) if 1 <= keys <= 64 else len(data)
    end = skip(at, 1)
    return end if at + 4 < end <= len(data) else 0


def is_token_header(text: str) -> bool:
    """Whether base64url ``text`` is the JSON header of a signed token."""
    try:
        header = json.loads(_unpad(text, b"-_"))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _digits(text: str, start: int, most: int) -> tuple[str, int]:
    """Up to ``most`` base64 digits from ``start`` without the breaks between
    them, and the position after the last one, padding included."""
    lines, at, end = [], start, start
    while most and (line := _LINE_64.match(text, at, at + most)):
        lines.append(line[0])
        most -= len(line[0])
        at = end = line.end()
        if gap := _BREAKS.match(text, at):
            at = gap.end()
    while end < len(text) and text[end] == "=":
        end += 1
    return "".join(lines), end


def find(text: str | None) -> list[tuple[str, int, int]]:
    """All (kind, start, end) in ``text``, by start and then in the order of
    ``KINDS``."""
    if not text:
        return []
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    found += [("jwt", *m.span()) for m in _TOKEN.finditer(text) if is_token_header(m[0].partition(".")[0])]
    end = 0
    for m in _KEY_64.finditer(text):
        outer = _element(_unpad(_BREAKS.sub("", m[0] + m[1])[:8]), 0)
        if m.start() < end or outer is None or outer[0] != _SEQUENCE:
            continue
        most = -(-outer[2] * 4 // 3)
        if m.start() + most > len(text):
            continue
        digits, after = _digits(text, m.start(), most)
        if private_key_length(_unpad(digits)):
            end = after
            found.append(("der", m.start(), end))
    end = 0
    for m in _KEY_HEX.finditer(text):
        outer = _element(bytes.fromhex(text[m.start() : m.start() + 12]), 0)
        if m.start() < end or outer is None or m.start() + 2 * outer[2] > len(text):
            continue
        run = _RUN_HEX.match(text, m.start(), m.start() + 2 * outer[2])[0]
        if size := private_key_length(bytes.fromhex(run[: len(run) // 2 * 2])):
            end = m.start() + 2 * size
            found.append(("der", m.start(), end))
    for m in _SSH_64.finditer(text):
        if size := ssh_key_length(_unpad(_BREAKS.sub("", m[0]))):
            found.append(("ssh", m.start(), _digits(text, m.start(), -(-size * 4 // 3))[1]))
    found.sort(key=lambda x: (x[1], KINDS.index(x[0]), x[2]))
    return found


def scan(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``key`` and ``spans`` (kind, start, end) for every row of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in small_batches(batches, 1):
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find(t)] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=[key, "spans"])

    return df.select(F.col(key), F.col(text)).mapInArrow(run, f"`{key}` {df.schema[key].dataType.simpleString()}, spans {SPANS_TYPE}")


def blank_out(text: str | None) -> str | None:
    """``text`` with every found span, overlapping ones as one, replaced."""
    out, at = [], 0
    for _, start, end in find(text):
        if end <= at:
            continue
        if start >= at:
            out += [text[at:start], REDACTED]
        at = end
    return "".join([*out, text[at:]]) if out else text


def redact(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the secrets in column ``text`` blanked out; all rows and
    other columns stay."""
    place = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, place):
            column = batch.column(place)
            clean = pa.array([blank_out(t) for t in column.to_pylist()], column.type)
            yield batch.set_column(place, text, clean)

    return df.mapInArrow(run, df.schema)
