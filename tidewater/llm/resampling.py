"""Choosing documents that resemble a target text collection.

*Features.*  A text's features are its runs of one to three words, words being
ASCII letters in lower case, digits and all characters beyond ASCII.  A feature
counts in the bucket that the CRC-32 of its bytes names.

*Checksums.*  Within a batch equal words, then equal features are found first, so
that each distinct feature is summed once.  Distinct features of one length form a
matrix of bytes, whose rows' checksums advance together, one column at a time.
The buckets are then scattered back to all places of the features.

*Weights.*  Each bucket gains by how much more often it occurs in the target than
in the documents; both histograms cover all texts.  A document's weight is the sum
of the gains of its features.  Adding Gumbel noise to the weights and taking the
highest scores draws documents without replacement in proportion to their weight's
exponential.  The noise comes from a hash of the id, so a run can be repeated.

Defined results: a null or empty text has no features, weight 0, and is never
drawn; ties in score go to the smaller id; repeated rows each take part.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import small_batches
from tidewater.operators.numbering import number_rows
from tidewater.workspace import stored

BUCKETS = 10_000
ORDERS = 3
_WINDOW = 1 << 16  # words whose features are held at once
_MATRIX_BYTES = 1 << 22
_SPACE = 0x20


def _crc_table() -> np.ndarray:
    """CRC-32 of every single byte (reflected polynomial 0xEDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table.astype(np.uint32)


def _word_bytes() -> np.ndarray:
    """Byte → its lower-case form inside a word, 0 for bytes between words."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 0
    for first, last in ("09", "az"):
        table[ord(first) : ord(last) + 1] = np.arange(ord(first), ord(last) + 1)
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    return table


_CRC = _crc_table()
_FOLD = _word_bytes()


def crc32_rows(matrix: np.ndarray) -> np.ndarray:
    """CRC-32 of every row of a matrix of bytes."""
    crc = np.full(len(matrix), 0xFFFFFFFF, dtype=np.uint32)
    for column in matrix.T:
        crc = _CRC[(crc ^ column) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))
    return ~crc


def _distinct_buckets(text: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Bucket of each of the features that lie at ``begins`` in ``text``."""
    out = np.empty(len(begins), dtype=np.int64)
    order = np.argsort(lengths, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        length = int(lengths[rows[0]])
        step = max(1, _MATRIX_BYTES // length)
        for at in range(0, len(rows), step):
            some = rows[at : at + step]
            out[some] = crc32_rows(sliding_window_view(text, length)[begins[some]]) % np.uint32(BUCKETS)
    return out


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, buckets) of all features of a column of texts, in parts."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    if raw is None or ends[-1] == ends[0]:
        return
    folded = _FOLD[np.frombuffer(raw, dtype=np.uint8)[ends[0] : ends[-1]]]
    inside = np.concatenate([[False], folded != 0, [False]])
    # A text's first byte starts a new word even if the text before ends in one.
    edges = np.unique(ends[1:-1] - ends[0])
    edges = edges[edges < len(folded)]
    starts = inside[1:-1] & ~inside[:-2]
    starts[edges] |= inside[1:-1][edges]
    stops = inside[1:-1] & ~inside[2:]
    stops[edges[edges > 0] - 1] |= inside[1:-1][edges[edges > 0] - 1]
    begins, stops = np.flatnonzero(starts), np.flatnonzero(stops) + 1
    if not len(begins):
        return
    owner = np.searchsorted(ends[1:] - ends[0], begins, side="right")
    for at in range(0, len(begins), _WINDOW):
        near = slice(at, at + _WINDOW + ORDERS - 1)
        b, s, o = begins[near], stops[near], owner[near]
        # The words once more, one space after each: every feature is one piece of it.
        run = folded[b[0] : s[-1]]
        run, sizes = run[run != 0], s - b
        offsets = np.concatenate([[0], np.cumsum(sizes + 1)])
        text = np.full(offsets[-1], _SPACE, dtype=np.uint8)
        text[np.arange(len(run)) + np.repeat(np.arange(len(b)), sizes)] = run
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(b), [None, pa.py_buffer(offsets), pa.py_buffer(text)])
        number = words.dictionary_encode().indices.to_numpy().astype(np.int64)
        for n in range(1, ORDERS + 1):
            first = np.arange(min(_WINDOW, len(b) - n + 1))
            first = first[o[first] == o[first + n - 1]]
            if not len(first):
                continue
            key = number[first]
            for k in range(1, n):
                key = key << 20 | number[first + k]
            place = pa.array(key).dictionary_encode().indices.to_numpy()
            one = np.empty(place.max() + 1, dtype=np.int64)
            one[place] = first  # one occurrence of each distinct feature
            yield o[first], _distinct_buckets(text, offsets[one], offsets[one + n] - offsets[one] - 1)[place]


def feature_counts(texts: DataFrame) -> dict[int, int]:
    """How many features of all texts in ``text`` fall into each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in small_batches(batches, 0):
            for _, buckets in features(batch.column(0)):
                total += np.bincount(buckets, minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    counts = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    return {r["bucket"]: r["n"] for r in counts.collect()}  # at most one row a bucket


def bucket_gains(documents: dict[int, int], target: dict[int, int]) -> np.ndarray:
    """1000 times the log of each bucket's smoothed share in the target over
    that in the documents, rounded down."""
    s_all, t_all = (float(sum(counts.values()) + BUCKETS) for counts in (documents, target))
    ratios = (((target.get(b, 0) + 1.0) * s_all) / ((documents.get(b, 0) + 1.0) * t_all) for b in range(BUCKETS))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def weigh(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_features`` and ``weight`` of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in small_batches(batches, 1):
            rows = batch.num_rows
            found, weight = np.zeros(rows, dtype=np.int64), np.zeros(rows, dtype=np.int64)
            for owner, buckets in features(batch.column(1)):
                found += np.bincount(owner, minlength=rows)
                weight += np.bincount(owner, gain[buckets], minlength=rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found), pa.array(weight)], names=["doc_id", "n_features", "weight"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_features long, weight long")


def _noise(seed: int) -> Column:
    """1000 times a Gumbel variate drawn by the id, rounded down."""
    head = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(head, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents that have ``min_words`` words, favouring
    those whose features are common in ``target`` (``text``).

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every
    document; ``rank`` counts the drawn ones from 1 and is null for the others."""
    # Stored, since numbering reads its rows twice: once to find even slices.
    weighed = stored(weigh(documents, bucket_gains(feature_counts(documents), feature_counts(target))), "resampling")
    # Fewer than ``min_words`` words give fewer features than this.
    enough = F.col("n_features") >= sum(max(min_words - n, 0) for n in range(ORDERS))
    scored = weighed.withColumn("score", F.col("weight") + _noise(seed)).withColumn("_enough", enough)
    ranked = number_rows(scored, ["_enough"], [F.desc("score"), F.asc("doc_id")], "_place")
    drawn = percent * (ranked.where("_enough").count()) // 100
    rank = F.when(F.col("_enough") & (F.col("_place") < drawn), F.col("_place") + 1)
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
