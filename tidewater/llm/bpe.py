"""BPE encoding and decoding with reuse of repeated text.

``encode`` gives the token ids that the tokenizers library gives for each
whole text, but calls the library only for text it has not met yet:

1. Texts are cut into *chunks* where a rolling hash of the last 16 characters
   says so.  The cuts depend on content alone, so a passage that many
   documents share falls into the same chunks everywhere; a chunk a task
   remembers is not encoded again.
2. A new chunk is put together from its *runs* (white space and the word after
   it), remembered in the same way.
3. Putting ids side by side is right only where the tokenizer itself parts the
   text.  Every kind of join (the characters on both sides of it) is tested by
   encoding the two runs together.  Where that disagrees with encoding them
   apart, the join is repaired: the runs are merged and encoded as one, and
   the wider run's joins are tested in their turn.

What a task remembers is bounded (``REMEMBER_RUNS``, ``REMEMBER_CHARS``,
``REMEMBER_JOINS``), and
long texts are worked through in groups of runs, so memory does not grow with
the data.  Null counts as empty and gives no ids.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from tidewater.llm.texts import SPACE, fold_table, small_batches

CHUNK_BITS = 7  # a cut at one word start in 2**7, so chunks of some 800 characters
REMEMBER_RUNS = 300_000
REMEMBER_CHARS = 8_000_000
REMEMBER_JOINS = 100_000
GROUP_CHARS = 1 << 18
_GEAR = np.random.default_rng(20).integers(0, 1 << 32, 4096, dtype=np.uint32)


def rolling_hash(cp: np.ndarray) -> np.ndarray:
    """Gear hash of the 16 code points that end before each position."""
    h = np.zeros(len(cp) + 1, dtype=np.uint32)
    h[1:] = _GEAR[cp & 4095]
    for shift in (1, 2, 4, 8):
        h[shift:] = h[shift:] + (h[:-shift] << np.uint32(shift))
    return h[: len(cp)]


class ReusingEncoder:
    """Encodes texts to little-endian 32-bit ids, remembering chunks and runs."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.runs: dict[str, bytes] = {}
        self.older_runs: dict[str, bytes] = {}
        self.run_chars = 0
        self.chunks: dict[str, bytes] = {}
        self.chunk_chars = 0
        self._forget_joins()

    def _forget_joins(self) -> None:
        self.join_kinds = np.zeros(1, dtype=np.uint64)
        self.join_safe = np.zeros(1, dtype=bool)

    def _library(self, texts: list[str]) -> list[bytes]:
        out: list[bytes] = []
        for at in range(0, len(texts), 5000):  # the library's results are large
            found = self.tokenizer.encode_batch_fast(texts[at : at + 5000], add_special_tokens=False)
            out += [array("I", e.ids).tobytes() for e in found]
        return out

    def _safe_cuts(self, text: str, cp: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Positions where the text may be cut: starts of texts (the mask
        ``first``), and starts of white space whose kind of join the tokenizer
        was seen to part at."""
        if len(self.join_kinds) > REMEMBER_JOINS:  # scripts with many characters have many kinds
            self._forget_joins()
        space = fold_table("all")[cp] == SPACE
        before = np.zeros(len(cp), dtype=bool)
        before[1:] = space[:-1]
        gaps = np.flatnonzero(space & ~before & ~first)
        words = np.flatnonzero(~space & before)
        cuts = first.copy()
        if len(gaps) and len(words):
            ends = words[np.minimum(np.searchsorted(words, gaps), len(words) - 1)]
            mix = np.uint64(0x9E3779B97F4A7C15)
            kind = np.zeros(len(gaps), dtype=np.uint64)
            for part in (cp[gaps - 1], cp[gaps], cp[ends - 1], cp[ends], np.minimum(np.abs(ends - gaps), 2)):
                kind = (kind ^ part.astype(np.uint64)) * mix
                kind ^= kind >> np.uint64(29)
            at = np.searchsorted(self.join_kinds, kind)
            new = np.flatnonzero(self.join_kinds[np.minimum(at, len(self.join_kinds) - 1)] != kind)
            if len(new):
                example = dict(zip(kind[new].tolist(), new.tolist()))
                kinds = np.array(list(example), dtype=np.uint64)
                self._test_joins(text, kinds, np.array(list(example.values())), gaps, first)
                at = np.searchsorted(self.join_kinds, kind)
            cuts[gaps[self.join_safe[at]]] = True
        return np.flatnonzero(cuts)

    def _test_joins(self, text: str, kinds: np.ndarray, examples: np.ndarray, gaps: np.ndarray, first: np.ndarray) -> None:
        """Encode one example of each new kind of join in one piece and in two."""
        edges = first.copy()
        edges[gaps] = True
        edges = np.append(np.flatnonzero(edges), len(text))
        trial = []
        for at in np.searchsorted(edges, gaps[examples]).tolist():
            low, cut, high = edges[at - 1 : at + 2].tolist()
            trial += [text[low:high], text[low:cut], text[cut:high]]
        ids = self._library(trial)
        safe = [ids[n] == ids[n + 1] + ids[n + 2] for n in range(0, len(ids), 3)]
        kinds, safe = np.append(self.join_kinds, kinds), np.append(self.join_safe, safe)
        order = np.argsort(kinds)
        self.join_kinds, self.join_safe = kinds[order], safe[order]

    def _run_ids(self, runs: list[str]) -> list[bytes]:
        """Ids of each run.  Runs met lately are remembered, in two generations:
        when the younger one is full it takes the older one's place."""
        found = list(map(self.runs.get, runs))
        missing = [n for n, ids in enumerate(found) if ids is None]
        fresh = {}
        for n in missing:
            run = runs[n]
            if run not in fresh:
                fresh[run] = self.older_runs.get(run)
        unknown = [run for run, ids in fresh.items() if ids is None]
        fresh.update(zip(unknown, self._library(unknown)))
        for n in missing:
            found[n] = fresh[runs[n]]
        if len(self.runs) + len(fresh) > REMEMBER_RUNS or self.run_chars > REMEMBER_CHARS:
            self.older_runs, self.runs, self.run_chars = self.runs, {}, 0
        self.run_chars += sum(map(len, fresh))
        self.runs.update(fresh)
        return found

    def _group(self, texts: list[str]) -> list[bytes]:
        text = "".join(texts)
        if not text:
            return [b""] * len(texts)
        cp = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        ends = np.cumsum(sizes)
        first = np.zeros(len(cp), dtype=bool)
        first[(ends - sizes)[sizes > 0]] = True
        cuts = self._safe_cuts(text, cp, first)
        heads = np.flatnonzero(first[cuts] | (rolling_hash(cp)[cuts] & np.uint32((1 << CHUNK_BITS) - 1) == 0))
        edges = np.append(cuts, len(text)).tolist()
        spans = list(zip(heads.tolist(), np.append(heads[1:], len(cuts)).tolist()))

        ids: list[bytes | None] = []
        runs: list[str] = []  # of the new chunks
        new: list[tuple[int, str, int]] = []  # number and text of each new chunk, and the end of its runs
        for a, b in spans:
            chunk = text[edges[a] : edges[b]]
            ids.append(self.chunks.get(chunk))
            if ids[-1] is None:
                runs += [text[x:y] for x, y in zip(edges[a:b], edges[a + 1 : b + 1])]
                new.append((len(ids) - 1, chunk, len(runs)))
        found = self._run_ids(runs)
        begin = 0
        for n, chunk, end in new:
            ids[n] = self.chunks[chunk] = b"".join(found[begin:end])
            self.chunk_chars += len(chunk)
            begin = end
        if self.chunk_chars > REMEMBER_CHARS:
            self.chunks, self.chunk_chars = {}, 0
        low = np.searchsorted(cuts[heads], ends - sizes).tolist()
        high = np.searchsorted(cuts[heads], ends).tolist()
        return [b"".join(ids[a:b]) for a, b in zip(low, high)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each whole text."""
        out: list[bytes] = []
        held: list[str] = []
        chars = 0
        for text in texts:
            held.append(text or "")
            chars += len(held[-1])
            if chars >= GROUP_CHARS:
                out += self._group(held)
                held, chars = [], 0
        return out + self._group(held) if held else out


_ENCODERS: dict[int, ReusingEncoder] = {}


def _encoder(tokenizer_json: str) -> ReusingEncoder:
    """This worker's encoder; what it remembers serves its later tasks too."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = ReusingEncoder(tokenizer_json)
    return _ENCODERS[key]


def read_tokenizer(path: str) -> str:
    """Definition of a tokenizer (a .json file of the tokenizers library, a
    few MB), to be sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_batches(batches: Iterable[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    """``batches`` with the column ``ids`` in place of ``text``."""
    encoder = _encoder(tokenizer_json)
    for batch in small_batches(batches, "text"):
        ids = pa.array(encoder.encode(batch.column("text").to_pylist()), pa.binary())
        yield batch.drop_columns("text").append_column("ids", ids)


def decode_batches(batches: Iterable[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    """``batches`` with the column ``decoded`` beside ``ids``."""
    tokenizer = _encoder(tokenizer_json).tokenizer
    pieces = None
    if tokenizer.decoder is None:  # such a tokenizer joins its pieces by spaces
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        pieces = np.array([tokenizer.id_to_token(i) or "" for i in range(size)], dtype=object)
    for batch in small_batches(batches, "ids"):
        texts = []
        for value in batch.column("ids").to_pylist():
            ids = np.frombuffer(value or b"", dtype="<u4")
            texts.append(" ".join(pieces[ids].tolist()) if pieces is not None else tokenizer.decode(ids.tolist(), skip_special_tokens=False))
        yield batch.append_column("decoded", pa.array(texts, pa.string()))


def encode(df: DataFrame, tokenizer_json: str, key: str, text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (binary: the text's token ids as little-endian
    unsigned 32-bit integers) for every row of ``df``."""
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)
    kind = df.schema[key].dataType.simpleString()
    return df.select(F.col(key), F.col(text).alias("text")).mapInArrow(lambda b: encode_batches(b, shared.value), f"`{key}` {kind}, ids binary")


def decode(df: DataFrame, tokenizer_json: str) -> DataFrame:
    """``df`` (as from ``encode``) with the column ``decoded``: the text the
    library decodes the ids to, special tokens included."""
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)
    return df.mapInArrow(lambda b: decode_batches(b, shared.value), StructType([*df.schema, StructField("decoded", StringType())]))
