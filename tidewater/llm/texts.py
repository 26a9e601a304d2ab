"""Text batches as numpy arrays: hashed character n-grams and words.

The hashed-feature models (language identification, quality) see a batch of
texts as one array of code points.  Texts are set apart by two spaces and
n-grams never have a space inside, so no n-gram spans two words or two
texts, and a long text may be cut at any white space without changing its
features.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = 32
PIECE_CHARS = 1 << 18
_MIX = np.uint32(0x9E3779B1)
_STEP = np.uint32(0x01000193)
_POWERS = np.cumprod(np.full(64, 0x2C1B3C6D, dtype=np.uint32), dtype=np.uint32)


@lru_cache(maxsize=3)
def fold_table(keep: str) -> np.ndarray:
    """Code point → folded code point: letters in lower case, white space as a
    space.  Of the other characters, ``keep="all"`` lets all stay, ``"digits"``
    only numbers and ``"letters"`` none; the rest become spaces."""
    table = np.full(0x110000, SPACE, dtype=np.uint32)
    for cp in range(0x110000):
        ch = chr(cp)
        if ch.isalpha():
            low = ch.lower()
            table[cp] = ord(low) if len(low) == 1 else cp
        elif keep == "all" and not (ch.isspace() and not 0x1C <= cp <= 0x1F) or keep == "digits" and ch.isnumeric():
            table[cp] = cp
    return table


def small_batches(batches: Iterable[pa.RecordBatch], column: int | str, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes in a text or binary
    column, so that what a task makes of a batch stays small."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, side="right")))
            yield batch.slice(at, end - at)
            at = end
    pa.default_memory_pool().release_unused()  # Python workers live on between tasks


def pieces(texts: Iterable[str | None], size: int = PIECE_CHARS) -> Iterator[tuple[list[int], list[str]]]:
    """Groups of (text numbers, texts) of about ``size`` characters, so that
    arrays stay small.  A longer text is cut at white space into several
    pieces with the same number; null counts as empty."""
    ids: list[int] = []
    held: list[str] = []
    chars = 0
    for i, text in enumerate(texts):
        text = text or ""
        at = 0
        while True:
            end = len(text)
            if end - at > size:
                end = at + size
                cut = max(text.rfind(" ", at + 1, end), text.rfind("\n", at + 1, end))
                end = cut if cut > at else end
            ids.append(i)
            held.append(text[at:end])
            chars += end - at + 2
            at = end
            if chars >= size:
                yield ids, held
                ids, held, chars = [], [], 0
            if at >= len(text):
                break
    if ids:
        yield ids, held


def code_points(texts: list[str], keep: str) -> tuple[np.ndarray, np.ndarray]:
    """Folded code points of all texts, each between two spaces of its own,
    and the offset where each text starts."""
    joined = " " + "  ".join(texts) + " "
    raw = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    sizes = np.fromiter((len(t) + 2 for t in texts), dtype=np.int64, count=len(texts))
    starts = np.zeros(len(texts), dtype=np.int64)
    np.cumsum(sizes[:-1], out=starts[1:])
    return fold_table(keep)[raw], starts


def char_grams(cp: np.ndarray, order: int, bits: int) -> np.ndarray:
    """Bucket (``bits`` wide) of the ``order``-gram starting at each position;
    ``2**bits`` where none starts: grams with a space inside or only spaces."""
    n = len(cp)
    out = np.full(n, 1 << bits, dtype=np.int64)
    m = n - order + 1
    if m <= 0:
        return out
    space = cp == SPACE
    h = np.full(m, order * 0x85EBCA6B & 0xFFFFFFFF, dtype=np.uint32)
    for k in range(order):
        h *= _STEP
        h ^= cp[k : k + m]
        h *= _MIX
    h ^= h >> np.uint32(15)
    h *= _MIX
    bad = space[:m] & space[order - 1 :] if order < 3 else np.zeros(m, dtype=bool)
    for k in range(1, order - 1):
        bad |= space[k : k + m]
    h >>= np.uint32(32 - bits)
    out[:m] = h
    out[:m][bad] = 1 << bits
    return out


def word_hashes(cp: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of non-spaces, and the number of its text."""
    inside = cp != SPACE
    edge = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0))
    begins, ends = edge[::2], edge[1::2]
    if len(begins) == 0:
        return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
    place = np.arange(len(cp), dtype=np.int64)
    first = np.zeros(len(cp), dtype=np.int64)
    first[begins] = begins
    place -= np.maximum.accumulate(first)
    values = (cp ^ (cp << np.uint32(7))) * _POWERS[place & 63]
    values[~inside] = 0
    sums = np.add.reduceat(values, begins, dtype=np.uint32)
    sums ^= sums >> np.uint32(13)
    return sums * _MIX + (ends - begins).astype(np.uint32), np.searchsorted(starts, begins, side="right") - 1


def word_sequences(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (letters and digits) of all texts in order, and the
    offsets that bound each text's words."""
    hashes, counts, total = [], [], 0
    for ids, group in pieces(texts):
        words, owner = word_hashes(*code_points(group, "digits"))
        hashes.append(words)
        counts.append((np.asarray(ids), np.bincount(owner, minlength=len(group))))
        total = ids[-1] + 1
    sizes = np.zeros(total, dtype=np.int64)
    for ids, n in counts:
        np.add.at(sizes, ids, n)
    return np.concatenate([np.zeros(0, dtype=np.uint32), *hashes]), np.concatenate([[0], np.cumsum(sizes)])


def bounded_sample(df: DataFrame, text: str, max_chars: int, by: str | None = None) -> DataFrame:
    """Rows of ``df`` chosen by a hash of their text so that they hold about
    ``max_chars`` characters, shared evenly between the values of ``by``.
    The same rows come out however the table is split."""
    size = F.length(text) + 1
    if by is None:
        total = df.agg(F.sum(size)).first()[0] or 0
        share: Column = F.lit(min(1.0, max_chars / max(total, 1)))
    else:
        totals = {r[0]: r[1] for r in df.groupBy(by).agg(F.sum(size)).collect()}
        each = max_chars / max(len(totals), 1)
        share = F.lit(0.0)
        for value, total in totals.items():
            share = F.when(F.col(by) == F.lit(value), F.lit(min(1.0, each / max(total or 1, 1)))).otherwise(share)
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(text)), F.lit(1 << 20)) < share * F.lit(1 << 20))
