"""Log-probability of whole documents under a gated recurrent language model.

Tokens are the words of a text (cut at ASCII white space, A-Z in lower case)
and one end token.

*Counts.*  Every word of the training documents is counted exactly, in a
shuffle that grows with the corpus.  Words with at least one token in
``2**HEAD_BITS`` can't be more than that many; tasks hold their counts in
memory.  The others meet the count table in a join.

*Network.*  A gated recurrent network in numpy predicts the next token from all
before it.  It is trained by truncated backpropagation: first on a sample, then
every task trains a copy on its share of all documents, and the copies are averaged.
The output is factored: first the class of the word, then the word within its class.
Words rarer than one in ``2**MODEL_BITS`` share one output; which of them it is
is left to their counts, ``(count + 1) / (tokens + distinct + 1)`` among them.

*Scoring.*  Documents run through the network side by side in windows.  The
state is carried from window to window, so each token sees its whole document
and memory depends on the window only.

A null text counts as empty: one end token.
"""

from __future__ import annotations

import copy
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import bounded_sample, small_batches
from tidewater.workspace import cut_lineage

HEAD_BITS = 18
MODEL_BITS = 13
END = b""  # no word is empty
COUNTED_AT_ONCE = 400_000
_WINDOW_STATES = 1 << 16
LEARNED = ("inputs", "gates", "class_out", "class_bias", "word_out", "word_bias")
SLOTS = 64


def words(text: str | None) -> list[bytes]:
    """Words of a text: ``bytes`` methods know ASCII only."""
    return (text or "").encode().lower().split()


def count_words(documents: DataFrame, text: str) -> DataFrame:
    """``word`` (its 64-bit hash), ``token`` (only if frequent in a task) and
    ``n``, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def take() -> pa.RecordBatch:
            columns = [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, names=["token", "n"])

        for batch in batches:
            for value in batch.column(0):
                found.update(words(value.as_py()))
                found[END] += 1
                if len(found) > COUNTED_AT_ONCE:
                    yield take()
        yield take()

    return documents.select(text).mapInArrow(count, "token binary, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


@dataclass
class Network:
    """Weights; tokens are numbered by falling frequency, the last one stands
    for all rarer words.  ``bounds`` parts the tokens into classes."""

    inputs: np.ndarray  # (tokens, 3 * size): update, reset and candidate gates
    gates: np.ndarray  # (size, 3 * size)
    class_out: np.ndarray
    class_bias: np.ndarray
    word_out: np.ndarray
    word_bias: np.ndarray
    bounds: np.ndarray

    def step(self, state: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        size = state.shape[1]
        fed, back = self.inputs[tokens], state @ self.gates
        both = 1 / (1 + np.exp(-(fed[:, : 2 * size] + back[:, : 2 * size])))
        update, reset = both[:, :size], both[:, size:]
        new = np.tanh(fed[:, 2 * size :] + reset * back[:, 2 * size :])
        return new + update * (state - new), update, reset, new, back[:, 2 * size :]

    def by_class(self, tokens: np.ndarray) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, int, int]]]:
        """Class of each token, and for each class with several words the
        places of its tokens and its range of words."""
        classes = np.searchsorted(self.bounds, tokens, side="right") - 1
        order = np.argsort(classes.astype(np.int16), kind="stable")
        edges = np.searchsorted(classes[order], np.arange(len(self.bounds)))
        spans = (
            (order[edges[c] : edges[c + 1]], int(self.bounds[c]), int(self.bounds[c + 1]))
            for c in range(len(self.bounds) - 1)
            if edges[c + 1] > edges[c] and self.bounds[c + 1] - self.bounds[c] > 1
        )
        return classes, spans

    def log_probs(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Natural log-probability of each token after its state."""
        classes, spans = self.by_class(tokens)
        out = _log_softmax(states @ self.class_out + self.class_bias, classes)
        for places, low, high in spans:
            out[places] += _log_softmax(states[places] @ self.word_out[low:high].T + self.word_bias[low:high], tokens[places] - low)
        return out


def _log_softmax(logits: np.ndarray, picked: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    own = logits[np.arange(len(logits)), picked]
    return own - np.log(np.exp(logits, out=logits).sum(axis=1))


def _new_network(counts: np.ndarray, size: int, classes: int, rng: np.random.Generator) -> Network:
    """A network that starts as the word frequencies."""
    share = np.cumsum(np.sqrt(counts[:-1])) / max(np.sqrt(counts[:-1]).sum(), 1e-9)
    cuts = np.searchsorted(share, np.arange(1, classes) / classes) + 1 if len(counts) > 1 else []
    bounds = np.unique(np.concatenate([[0], cuts, [len(counts) - 1, len(counts)]])).astype(np.int64)
    mass = np.add.reduceat(counts, bounds[:-1])
    small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    return Network(
        small(len(counts), 3 * size),
        small(size, 3 * size),
        small(size, len(mass)) * 0,
        np.log(mass / mass.sum()).astype(np.float32),
        small(len(counts), size) * 0,
        np.log(counts / np.repeat(mass, np.diff(bounds))).astype(np.float32),
        bounds,
    )


def train_network(texts: list[np.ndarray], counts: np.ndarray, size: int = 32, classes: int = 40, lanes: int = 64, epochs: int = 2, seed: int = 3) -> tuple[Network, dict[str, np.ndarray]]:
    """A new network after ``epochs`` passes over ``texts``, and the sums that
    ``learn`` goes on from."""
    rng = np.random.default_rng(seed)
    net = _new_network(np.maximum(counts, 1).astype(float), size, classes, rng)
    seen = {name: np.full_like(getattr(net, name), 1e-3) for name in LEARNED}
    for _ in range(epochs if texts else 0):
        learn(net, seen, [texts[i] for i in rng.permutation(len(texts))], lanes)
    return net, seen


def learn(net: Network, seen: dict[str, np.ndarray], texts: list[np.ndarray], lanes: int = 64, span: int = 16, rate: float = 0.05) -> None:
    """One pass of truncated backpropagation over ``texts`` (token numbers, each
    text ending in its end token) laid in ``lanes``; gradients go back ``span``
    steps, the state goes on.  ``seen`` holds the sums of squared gradients."""
    stream = np.concatenate(texts)
    begins = np.zeros(len(stream), dtype=bool)
    begins[np.cumsum([0, *map(len, texts[:-1])])] = True
    width = min(lanes, len(stream))
    steps = len(stream) // width
    stream, begins = (x[: steps * width].reshape(width, steps).T for x in (stream, begins))
    state = np.zeros((width, net.gates.shape[0]), dtype=np.float32)
    for at in range(0, steps, span):
        state, grads = _backpropagate(net, stream[at : at + span], begins[at : at + span], state)
        for name in LEARNED:
            grad = np.clip(grads[name], -5, 5)
            seen[name] += grad * grad
            getattr(net, name)[...] -= np.float32(rate) * grad / np.sqrt(seen[name])


def _weighted_mean(copies: pd.DataFrame) -> pd.DataFrame:
    """One row for the rows of a slot: their mean weights, by tokens."""
    tokens = copies["tokens"].sum()
    total = sum(np.frombuffer(w, dtype=np.float32) * (n / tokens) for w, n in zip(copies["weights"], copies["tokens"]))
    return pd.DataFrame({"slot": copies["slot"].iloc[:1], "copy": copies["copy"].iloc[:1], "tokens": tokens, "weights": [total.astype(np.float32).tobytes()]})


def learn_from_all(documents: DataFrame, text: str, head: dict[bytes, int], net: Network, seen: dict[str, np.ndarray]) -> Network:
    """``net`` after a pass over all ``documents``: every task trains a copy on its
    texts, and the copies are averaged.  Their weights travel in slots, so that
    averaging is spread over tasks, in two steps."""
    shared = documents.sparkSession.sparkContext.broadcast((head, net, seen))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, net, seen = shared.value
        net, seen = copy.deepcopy(net), copy.deepcopy(seen)  # the worker keeps the broadcast for later tasks
        own, tokens = len(net.inputs) - 1, 0
        for batch in small_batches(batches, 0, 8 << 20):
            texts = [np.minimum(_numbers(head, words(t.as_py()), len(head)), own) for t in batch.column(0)]
            learn(net, seen, texts, lanes=512)
            tokens += sum(map(len, texts))
        if tokens:
            parts = np.array_split(np.concatenate([getattr(net, name).ravel() for name in LEARNED]), SLOTS)
            number = TaskContext.get().partitionId()
            columns = [pa.array(range(SLOTS), pa.int32()), pa.array([number] * SLOTS, pa.int32()), pa.array([float(tokens)] * SLOTS), pa.array([p.tobytes() for p in parts])]
            yield pa.RecordBatch.from_arrays(columns, names=["slot", "copy", "tokens", "weights"])

    schema = "slot int, copy int, tokens double, weights binary"
    copies = documents.where(F.col(text).isNotNull()).select(text).mapInArrow(run, schema)
    means = copies.groupBy("slot", F.col("copy") % SLOTS).applyInPandas(_weighted_mean, schema).groupBy("slot").applyInPandas(_weighted_mean, schema)
    found = sorted((r["slot"], r["weights"]) for r in means.collect())  # the size of one network
    if not found:
        return net
    flat, at, net = np.concatenate([np.frombuffer(w, dtype=np.float32) for _, w in found]), 0, copy.deepcopy(net)
    for name in LEARNED:
        weights = getattr(net, name)
        weights[...] = flat[at : at + weights.size].reshape(weights.shape)
        at += weights.size
    return net


def _backpropagate(net: Network, tokens: np.ndarray, begins: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The state after a window of (steps × lanes) tokens, and the gradients of
    its loss."""
    states, parts = [], []
    for row, new in zip(tokens, begins):
        state = state * ~new[:, None]
        states.append(state)
        state, *gates = net.step(state, row)
        parts.append(gates)
    flat, targets = np.concatenate(states), tokens.ravel()
    grads = {name: np.zeros_like(getattr(net, name)) for name in ("inputs", "word_out", "word_bias")}
    fed = np.empty((*tokens.shape, net.inputs.shape[1]), dtype=net.inputs.dtype)

    classes, spans = net.by_class(targets)
    wrong = _softmax_error(flat @ net.class_out + net.class_bias, classes)
    grads["class_out"], grads["class_bias"] = flat.T @ wrong, wrong.sum(axis=0)
    pulls = wrong @ net.class_out.T
    for places, low, high in spans:
        wrong = _softmax_error(flat[places] @ net.word_out[low:high].T + net.word_bias[low:high], targets[places] - low)
        grads["word_out"][low:high] = wrong.T @ flat[places]
        grads["word_bias"][low:high] = wrong.sum(axis=0)
        pulls[places] += wrong @ net.word_out[low:high]

    grads["gates"] = np.zeros_like(net.gates)
    pulls = pulls.reshape(*tokens.shape, -1)
    later = np.zeros_like(state)
    for t in range(len(tokens) - 1, -1, -1):
        before, (update, reset, new, back) = states[t], parts[t]
        to_new = later * (1 - update) * (1 - new * new)
        to_update = later * (before - new) * update * (1 - update)
        to_reset = to_new * back * reset * (1 - reset)
        fed[t] = np.concatenate([to_update, to_reset, to_new], axis=1)
        to_gates = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
        grads["gates"] += before.T @ to_gates
        later = (later * update + to_gates @ net.gates.T + pulls[t]) * ~begins[t][:, None]
    order = np.argsort(targets, kind="stable")
    first = np.flatnonzero(np.diff(targets[order], prepend=-1))
    grads["inputs"][targets[order[first]]] = np.add.reduceat(fed.reshape(len(targets), -1)[order], first, axis=0)
    return state, grads


def _softmax_error(logits: np.ndarray, picked: np.ndarray) -> np.ndarray:
    logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    logits /= logits.sum(axis=1, keepdims=True)
    logits[np.arange(len(logits)), picked] -= 1
    return logits


def text_log_probs(net: Network, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log-probability of each text (token numbers)."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    sizes = np.array([len(texts[i]) for i in order])
    joined = np.concatenate([texts[i] for i in order]) if len(texts) else np.zeros(0, dtype=np.int32)
    starts = np.cumsum(sizes) - sizes
    total = np.zeros(len(texts))
    state = np.zeros((len(texts), net.gates.shape[0]), dtype=np.float32)
    at = 0
    while len(sizes) and at < sizes[0]:
        going = int(np.searchsorted(-sizes, -at, side="left"))  # texts longer than ``at``
        states, tokens, owners = [], [], []
        for step in range(at, min(int(sizes[0]), at + max(1, _WINDOW_STATES // going))):
            going = int(np.searchsorted(-sizes, -step, side="left"))
            row = joined[starts[:going] + step]
            states.append(state[:going])
            tokens.append(row)
            owners.append(np.arange(going))
            state = net.step(state[:going], row)[0]
            at = step + 1
        found = net.log_probs(np.concatenate(states), np.concatenate(tokens))
        total += np.bincount(np.concatenate(owners), found, minlength=len(texts))
    out = np.empty(len(texts))
    out[order] = total
    return out


@dataclass
class LanguageModel:
    counts: DataFrame  # word (hash) and n, for the whole training corpus
    tokens: int
    distinct: int
    head: dict[bytes, int]  # frequent words by falling count
    head_counts: np.ndarray
    network: Network
    rare_total: float  # tokens and distinct words outside the network's own, plus 1


def train(documents: DataFrame, text: str = "text", max_chars: int = 3_000_000, **network: int) -> LanguageModel:
    """Count the words of all ``documents`` and train the network on all of them.
    It starts from a sample of about ``max_chars`` characters."""
    all_counts = cut_lineage(count_words(documents, text))
    tokens, distinct = (int(x or 0) for x in all_counts.agg(F.sum("n"), F.count(F.lit(1))).first())
    frequent = all_counts.where(F.col("n") >= tokens / (1 << HEAD_BITS)).toArrow().to_pydict()
    ranked = sorted(zip(frequent["n"], frequent["token"]), key=lambda x: (-x[0], x[1]))
    head = {token: i for i, (_, token) in enumerate(ranked)}
    head_counts = np.array([n for n, _ in ranked], dtype=np.int64)
    own = int((head_counts >= tokens / (1 << MODEL_BITS)).sum())
    rare_tokens = tokens - int(head_counts[:own].sum())
    sample = bounded_sample(documents.where(F.col(text).isNotNull()), text, max_chars).select(text).toArrow()
    texts = [np.minimum(_numbers(head, words(t), len(head)), own) for t in sample.column(0).to_pylist()]
    net = learn_from_all(documents, text, head, *train_network(texts, np.append(head_counts[:own], rare_tokens), **network))
    counts = all_counts.select(F.xxhash64("token").alias("word"), "n")
    return LanguageModel(counts, tokens, distinct, head, head_counts, net, rare_tokens + distinct - own + 1)


def _numbers(head: dict[bytes, int], found: list[bytes], missing: int) -> np.ndarray:
    """Numbers of the words and of the end token after them."""
    return np.fromiter(map(head.get, [*found, END], repeat(missing)), dtype=np.int32, count=len(found) + 1)


def score(documents: DataFrame, model: LanguageModel, key: str, text: str = "text") -> DataFrame:
    """For every row ``key``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``base_score`` (log10-probability by smoothed word counts) and
    ``score`` (log10-probability by the network)."""
    shared = documents.sparkSession.sparkContext.broadcast((model.head, model.head_counts, model.network, model.rare_total))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, counts, net, rare_total = shared.value
        own = len(net.inputs) - 1
        logs = np.append(np.log10(counts + 1.0), 0.0)  # the last is for words that the join looks up
        for batch in small_batches(batches, 1, 16 << 20):
            numbers, rest, base, known, rare = [], [], [], [], []
            for value in batch.column(1):
                found = words(value.as_py())
                ids = _numbers(head, found, len(head))
                unknown = np.flatnonzero(ids == len(head))
                rest.append([found[i] if i < len(found) else END for i in unknown])
                base.append(logs[ids].sum())
                known.append(len(ids) - len(unknown))
                is_rare = ids >= own
                rare.append(logs[ids[is_rare]].sum() - is_rare.sum() * np.log10(rare_total))
                numbers.append(np.minimum(ids, own))
            scores = text_log_probs(net, numbers) / np.log(10) + np.array(rare)
            sizes = [len(x) for x in numbers]
            columns = [pa.array(x, t) for x, t in ((sizes, pa.int64()), (known, pa.int64()), (base, pa.float64()), (scores, pa.float64()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.StructArray.from_arrays([batch.column(2), *columns], names=["key", "tokens", "known", "base", "score"]), pa.array(rest, pa.list_(pa.binary()))],
                names=["row", "own", "rest"],
            )

    kind = documents.schema[key].dataType.simpleString()
    schema = f"row bigint, own struct<key:{kind},tokens:bigint,known:bigint,base:double,score:double>, rest array<binary>"
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(text), F.col(key)).mapInArrow(run, schema)
    # The first entry of each document carries its own figures through the join, spread over the tasks.
    spread = rows.select("row", "own", F.posexplode(F.array_prepend("rest", F.lit(b"")))).select(
        "row", F.when(F.col("pos") == 0, F.col("own")).alias("own"), F.when(F.col("pos") == 0, F.xxhash64("row", F.lit(1))).otherwise(F.xxhash64("col")).alias("word")
    )
    met = spread.join(model.counts, "word", "left").groupBy("row").agg(
        F.max("own").alias("own"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rest"), F.count("n").alias("rest_known")
    )
    total = float(np.log10(model.tokens + model.distinct + 1))
    return met.select(
        F.col("own.key").alias(key),
        F.col("own.tokens").alias("n_tokens"),
        (F.col("own.known") + F.col("rest_known")).alias("n_known"),
        (F.col("own.base") + F.col("rest") - F.col("own.tokens") * total).alias("base_score"),
        (F.col("own.score") + F.col("rest")).alias("score"),
    )
