"""Text quality: a supervised subword-embedding classifier.

Every hashed word, pair of neighbouring words and character n-gram owns a
small vector.  A text is the mean of its vectors, and a softmax layer on top
tells label 0 from label 1.  Vectors and layer are learned together by
stochastic gradient descent, one text a step, on a bounded sample of labelled
texts.

A linear layer over a mean is the mean of per-feature values, so scoring
needs only one number per bucket: ``score`` broadcasts that column (1 MB) and
each task averages it over a text's features.  Whole texts are read.

Null, empty and blank texts have no features and get the share of label 1 in
the training sample.  With no or one-sided training labels, so does every
text (0.5 with none).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import bounded_sample, char_grams, code_points, pieces, small_batches, word_hashes
from tidewater.workspace import cut_lineage

ORDERS = (3, 4)


@dataclass(frozen=True)
class QualityModel:
    bits: int
    values: np.ndarray  # logit of label 1 that a feature adds, by bucket; last entry 0
    bias: float
    prior: float


def features(texts: list[str], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bucket, text number) arrays for each kind of feature; positions
    without one hold bucket ``2**bits``.  A word repeated at once is the same
    feature for every word."""
    cp, starts = code_points(texts, "all")
    where = np.repeat(np.arange(len(texts)), np.diff(starts, append=len(cp)))
    for order in ORDERS:
        yield char_grams(cp, order, bits), where
    words, owner = word_hashes(cp, starts)
    yield (words >> np.uint32(32 - bits)).astype(np.int64), owner
    if len(words) > 1:
        pairs = words[:-1] * np.uint32(0x2545F491) + words[1:]
        pairs = (pairs * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
        pairs = pairs.astype(np.int64)
        pairs[words[:-1] == words[1:]] = 0
        pairs[owner[:-1] != owner[1:]] = 1 << bits
        yield pairs, owner[1:]


def _bag(text: str, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their shares of its features."""
    found = [b for _, group in pieces([text]) for b, _ in features(group, bits)]
    buckets, counts = np.unique(np.concatenate(found), return_counts=True)
    keep = buckets < 1 << bits
    counts = counts[keep].astype(np.float32)
    return buckets[keep], counts / max(counts.sum(), 1)


def train(
    labelled: DataFrame,
    text: str = "text",
    label: str = "quality",
    max_chars: int = 12_000_000,
    bits: int = 17,
    size: int = 8,
    epochs: int = 6,
    rate: float = 0.5,
    seed: int = 7,
) -> QualityModel:
    """Learn from rows of ``labelled`` with a text and a label of 0 or 1.
    ``max_chars`` bounds the characters read, half of them for each label;
    texts weigh by how common their label is, so scores stay calibrated."""
    known = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("text is not null and label in (0, 1)")
    totals = {r[0]: r[1] for r in known.groupBy("label").count().collect()}
    prior = totals.get(1, 0) / sum(totals.values()) if totals else 0.5
    if len(totals) < 2:
        return QualityModel(bits, np.zeros((1 << bits) + 1), _logit(prior), prior)
    sample = bounded_sample(known, "text", max_chars, by="label").toArrow()
    labels = np.array(sample.column("label").to_pylist())
    bags = [_bag(t, bits) for t in sample.column("text").to_pylist()]
    order = np.array([i for i in range(len(labels)) if len(bags[i][0])], dtype=np.int64)
    weight = {x: totals[x] / sum(totals.values()) / max((labels == x).mean(), 1e-9) for x in (0, 1)}

    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-0.5 / size, 0.5 / size, (1 << bits, size)).astype(np.float32)
    layer = np.zeros((size, 2), dtype=np.float32)
    bias = np.log(np.array([1 - prior, prior]) + 1e-9).astype(np.float32)
    steps, done = epochs * len(order), 0
    for _ in range(epochs):
        for i in rng.permutation(order):
            buckets, share = bags[i]
            own = vectors[buckets]
            mean = share @ own
            logits = mean @ layer + bias
            chances = np.exp(logits - logits.max())
            wrong = chances / chances.sum()
            wrong[labels[i]] -= 1
            wrong *= np.float32(rate * (1 - done / steps) * weight[int(labels[i])])
            back = layer @ wrong
            layer -= np.outer(mean, wrong)
            bias -= np.float32(0.1) * wrong
            vectors[buckets] = own - np.outer(share * np.float32(min(len(share), 200)), back)
            done += 1
    values = np.append(vectors @ (layer[:, 1] - layer[:, 0]), 0.0)
    return QualityModel(bits, values.astype(np.float64), float(bias[1] - bias[0]), prior)


def labelled_texts(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str, max_rows: int = 20_000) -> DataFrame:
    """``text`` and ``label`` of about ``max_rows`` labelled documents, chosen by
    a hash of their key.  The bound lets the labels be broadcast, so that no
    text is shuffled."""
    known = labels.select(key, label).dropna()
    share = min(1.0, max_rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64(F.lit("label"), key), F.lit(1 << 20)) < share * (1 << 20))
    return cut_lineage(documents.select(key, text).join(F.broadcast(chosen), key).select(text, label))


def _logit(p: float) -> float:
    p = min(max(p, 1e-6), 1 - 1e-6)
    return float(np.log(p / (1 - p)))


def probabilities(model: QualityModel, texts: list[str | None]) -> np.ndarray:
    """Probability of label 1 for each text."""
    total, number = np.zeros(len(texts)), np.zeros(len(texts))
    for ids, group in pieces(texts):
        ids = np.asarray(ids)
        for buckets, where in features(group, model.bits):
            total += np.bincount(ids[where], model.values[buckets], minlength=len(texts))
            number += np.bincount(ids[where], buckets < 1 << model.bits, minlength=len(texts))
    logits = np.where(number > 0, total / np.maximum(number, 1) + model.bias, _logit(model.prior))
    return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def score(df: DataFrame, model: QualityModel, key: str, text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) for every row of ``df``."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def rate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            found = probabilities(shared.value, batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], names=[key, "score"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(F.col(key), F.col(text)).mapInArrow(rate_batches, f"`{key}` {kind}, score double")
