"""Language identification: multinomial naive Bayes over hashed character
n-grams.

``train`` counts the n-grams of a bounded sample of labelled texts and keeps
one matrix of log-probabilities (bucket × language), a few MB whatever the
corpus size.  ``predict`` broadcasts it; each task adds up the matrix rows of
a text's n-grams.  Whole texts are read; every row of the input gives one row.

Null texts and texts without any letter are ``und`` with score 0.  With no
training text at all every text is ``und``.  Equally likely languages: the
first in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import SPACE, bounded_sample, char_grams, code_points, pieces, small_batches

UNKNOWN = "und"
ORDERS = (1, 2, 3)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    bits: int
    log_probs: np.ndarray  # (orders * buckets + 1, languages); the last row is 0
    log_priors: np.ndarray


def _rows(cp: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """For each n-gram order the matrix row at each position."""
    for k, order in enumerate(ORDERS):
        grams = char_grams(cp, order, bits)
        none = grams == 1 << bits
        grams += k << bits
        grams[none] = len(ORDERS) << bits
        yield grams


def train(
    labelled: DataFrame, text: str = "text", lang: str = "lang", max_chars: int = 12_000_000, bits: int = 16, smoothing: float = 0.1
) -> LanguageModel:
    """Fit on the rows of ``labelled`` whose text and language are known.
    ``max_chars`` bounds the characters read, shared evenly by the languages."""
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sample = bounded_sample(known, "text", max_chars, by="lang").toArrow()
    texts, labels = sample.column("text").to_pylist(), sample.column("lang").to_pylist()
    languages = sorted(set(labels))
    counts = np.zeros(((len(ORDERS) << bits) + 1, len(languages)))
    documents = np.zeros(len(languages))
    for j, language in enumerate(languages):
        own = [t for t, x in zip(texts, labels) if x == language]
        documents[j] = len(own)
        for _, group in pieces(own):
            cp, _ = code_points(group, "letters")
            for rows in _rows(cp, bits):
                counts[:, j] += np.bincount(rows, minlength=len(counts))
    for k in range(len(ORDERS)):
        part = counts[k << bits : (k + 1) << bits]
        part += smoothing
        part /= part.sum(axis=0)
    counts[-1] = 1
    return LanguageModel(languages, bits, np.log(counts), np.log(documents / max(documents.sum(), 1)))


def log_likelihoods(model: LanguageModel, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(texts × languages) log-probabilities, and the letters of each text."""
    scores = np.tile(model.log_priors, (len(texts), 1))
    letters = np.zeros(len(texts), dtype=np.int64)
    for ids, group in pieces(texts):
        cp, starts = code_points(group, "letters")
        np.add.at(letters, ids, np.add.reduceat((cp != SPACE).astype(np.int64), starts))
        for rows in _rows(cp, model.bits):
            np.add.at(scores, ids, np.add.reduceat(model.log_probs[rows], starts, axis=0))
    return scores, letters


def predict(df: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of every row of ``df``, with ``lang_pred`` and ``score``
    (posterior probability of that language, 0 to 1).  Kept columns of these
    names give way to the new ones."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    keep = [c for c in keep if c not in ("lang_pred", "score")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in small_batches(batches, place):
            texts = batch.column(place).to_pylist()
            if fitted.languages and texts:
                scores, letters = log_likelihoods(fitted, texts)
                best = scores.argmax(axis=1)
                odds = np.exp(scores - scores.max(axis=1, keepdims=True))
                share = np.where(letters > 0, 1 / odds.sum(axis=1), 0.0)
                names = [fitted.languages[b] if n else UNKNOWN for b, n in zip(best, letters)]
            else:
                names, share = [UNKNOWN] * len(texts), np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(names, pa.string()), pa.array(share)], names=[*keep, "lang_pred", "score"])

    place = keep.index(text) if text in keep else len(keep)  # a kept text isn't sent twice
    schema = df.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    return df.select(*keep, *([] if text in keep else [text])).mapInArrow(score, schema)
