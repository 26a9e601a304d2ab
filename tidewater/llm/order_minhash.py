"""Near-duplicate texts by Order MinHash and banded alignment.

*Sketches.*  A text's k-mers are its runs of five words, each labelled with
how often it has occurred before.  Every one of ``sketches`` hash functions
picks the ``picks`` labelled k-mers with the smallest hashes and keeps them in
the order in which the text has them.  Two texts agree on a sketch only if they
share these k-mers in the same order, which makes it likely for texts few edits
apart, and not for texts that only use the same phrases.

*Candidates.*  Texts that agree on a sketch fall into one bucket and are
compared with its first member.  A bucket that still holds several classes then
goes to one task, or to several if it is crowded, which compares the texts of
different classes with each other, the most alike first, and reports only links
that join two classes: fewer than the texts it was given.  How alike two texts can
be at most is judged by the words they share; only pairs that this rules out are
never aligned.  So the classes are those that comparing all pairs in every bucket
would give.

*Verification.*  The word sequences are aligned within a band that is as wide as
the allowed number of edits.  Texts are linked if
``1 - edits / longer length >= threshold``; linked texts form classes.

*Recall.*  Two texts meet in a bucket with a chance of 0.6 if four fifths of their
words agree in order, 0.85 at 0.85, 0.94 at 0.88 and 0.99 from 0.9 on.  Texts that
share 0.8 of their five-word runs are above that.  More ``sketches`` find more.

Equal texts are one node from the start, however many copies there are.  Texts
under five words are only linked to equal ones.  A null text is a class of its
own; a class is named by its smallest id.  Texts are told apart by a 64-bit
hash (a chance of 3 in 100 for one mix-up in 10**9 distinct texts).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import small_batches, word_sequences
from tidewater.operators.joins import measured_size
from tidewater.workspace import cut_lineage

WORDS = 5
BROADCAST_BYTES = 8 << 20
_GROUP_WORDS = 1 << 17
_BINS = (512, 2048)  # a quick look, then a closer one
_LOT, _LOT_BYTES = 512, 1 << 20  # members of a bucket in one block, and bytes of their words
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _M2
    return x ^ (x >> np.uint64(29))


def _labelled_kmers(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each five-word run together with its number of earlier
    occurrences in the text, and the text's number."""
    n = len(words) - WORDS + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    kmers = np.zeros(n, dtype=np.uint64)
    for k in range(WORDS):
        kmers = (kmers ^ words[k : k + n]) * _M1
        kmers ^= kmers >> np.uint64(32)
    whole = owner[:n] == owner[WORDS - 1 :]
    kmers, owner = kmers[whole], owner[:n][whole]
    key = _mix(kmers ^ (owner.astype(np.uint64) * _M1))
    order = np.argsort(key, kind="stable")
    new = np.diff(key[order], prepend=~key[order[:1]]) != 0
    place = np.arange(len(key))
    earlier = np.empty(len(key), dtype=np.uint64)
    earlier[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return _mix(kmers + earlier * _M1), owner


def sketch(texts: list[str | None], sketches: int, picks: int) -> np.ndarray:
    """(texts × sketches) array of sketch hashes; 0 for texts without k-mers."""
    words, bounds = word_sequences(texts)
    out = np.zeros((len(texts), sketches), dtype=np.uint64)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + _GROUP_WORDS, side="right")) - 1)
        sizes = np.diff(bounds[begin : end + 1])
        kmers, owner = _labelled_kmers(words[bounds[begin] : bounds[end]], np.repeat(np.arange(begin, end), sizes))
        if len(kmers):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            which = owner[first]
            places = np.arange(len(kmers), dtype=np.uint64)
            for s in range(sketches):
                ranks = (_mix(kmers ^ np.uint64((s + 1) * 0x632BE59BD9B4E019 & (1 << 64) - 1)) & np.uint64(0xFFFFFFFF00000000)) | places
                chosen = np.empty((picks, len(first)), dtype=np.uint64)
                for p in range(picks):
                    chosen[p] = np.minimum.reduceat(ranks, first)
                    taken = chosen[p] != np.uint64(0xFFFFFFFFFFFFFFFF)
                    ranks[(chosen[p][taken] & np.uint64(0xFFFFFFFF)).astype(np.int64)] = np.uint64(0xFFFFFFFFFFFFFFFF)
                spots = np.sort(chosen & np.uint64(0xFFFFFFFF), axis=0).astype(np.int64)
                value = np.full(len(first), s + 1, dtype=np.uint64)
                for p in range(picks):
                    none = spots[p] == 0xFFFFFFFF
                    value = _mix((value + _M1) * _M1 ^ np.where(none, np.uint64(0), kmers[np.where(none, 0, spots[p])]))
                out[which, s] = value
        begin = end
    return out


def _pairs_apart(a: np.ndarray, b: np.ndarray) -> float:
    """The fewest edits that can lead from ``a`` to ``b``, judged by the pairs
    of neighbouring words they share: one edit breaks at most two."""
    def pairs(x: np.ndarray) -> np.ndarray:
        return np.sort(x[:-1].astype(np.uint64) << np.uint64(32) | x[1:])

    p, q = pairs(a), pairs(b)
    distinct = np.unique(p)
    in_p = np.searchsorted(p, distinct, side="right") - np.searchsorted(p, distinct)
    in_q = np.searchsorted(q, distinct, side="right") - np.searchsorted(q, distinct)
    return (max(len(p), len(q)) - np.minimum(in_p, in_q).sum()) / 2


def _edits_in_band(a: list[int], b: list[int], most: int) -> int | None:
    """Edits between ``a`` and ``b`` if they are no more than ``most``, from the
    diagonals up to ``most`` off the main one.

    A column of the alignment is held as bits, one for each of its cells: where
    the cost rises or falls from the cell above (Hyyrö 2003).  The column moves
    down by one cell with every word of ``b``."""
    n, m = len(a), len(b)
    if abs(n - m) > most:
        return None
    last = 1 << 2 * most
    cells = 2 * last - 1
    rise, fall, cost = cells & -(1 << most), 0, most  # cost: of the column's last cell
    places: dict[int, tuple[int, int]] = {}  # word of a → column when it was set, its cells
    give_up = 2 * most + m - n
    for j in range(-most, m):
        if j + most < n:
            word = a[j + most]
            set_at, held = places.get(word, (j, 0))
            places[word] = (j, held >> (j - set_at) | last)
        if j < 0:
            continue
        set_at, held = places.get(b[j], (j, 0))
        equal = held >> (j - set_at)
        free = (((equal & rise) + rise) ^ rise | equal | fall) & cells  # no dearer than the cell diagonally before
        right_up = fall | cells & ~(free | rise)
        right_down = free & rise
        if not free & last:
            cost += 1
            if cost > give_up:
                return None
        free >>= 1
        rise, fall = right_down | cells & ~(free | right_up), free & right_up
    below = (last - 1) & -(1 << n - m + most)  # cells after the end of a
    cost += (fall & below).bit_count() - (rise & below).bit_count()
    return cost if cost <= most else None


def edits_within(a: np.ndarray, b: np.ndarray, most: int) -> int | None:
    """Edits (insert, delete, replace) between two sequences, or None if there
    are more than ``most``.  A narrow band is tried first."""
    if abs(len(a) - len(b)) > most:
        return None
    short = min(len(a), len(b))
    apart = np.flatnonzero(a[:short] != b[:short])
    start = int(apart[0]) if len(apart) else short
    a, b, short = a[start:], b[start:], short - start
    apart = np.flatnonzero(a[len(a) - short :][::-1] != b[len(b) - short :][::-1])
    end = int(apart[0]) if len(apart) else short
    a, b = a[: len(a) - end], b[: len(b) - end]
    if not len(a) or not len(b):
        return len(a) + len(b)
    if _pairs_apart(a, b) > most:
        return None
    one, two, band = a.tolist(), b.tolist(), min(most, 32)
    while (edits := _edits_in_band(one, two, band)) is None and band < most:
        band = min(most, 8 * band)
    return edits


def _allowed(threshold: float, words: np.ndarray | int) -> np.ndarray:
    """Edits that still link two texts, the longer of which has ``words``."""
    return np.floor((1 - threshold) * np.asarray(words) + 1e-9).astype(np.int64)


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as the 32-bit hashes of its words."""
    for batch in small_batches(batches, 1):
        words, bounds = word_sequences(batch.column(1).to_pylist())
        rows = [words[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["node", "words"])


def _verify(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column("words_1"), batch.column("words_2")):
                a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint32) for x in (one, two))
                keep.append(edits_within(a, b, int(_allowed(threshold, max(len(a), len(b))))) is not None)
            yield batch.select(["node_1", "node_2"]).filter(pa.array(keep, pa.bool_()))

    return run


def _joining_links(lot: pa.StructArray, bucket: int, threshold: float) -> Iterator[tuple[int, int]]:
    """Links between texts of different classes in a lot, as few as are needed
    to join all classes that any link joins.  Texts that meet in several buckets
    are compared in the first of them."""
    words = [np.frombuffer(x.as_buffer(), dtype=np.uint32) for x in lot.field("words")]
    order = np.argsort([len(w) for w in words], kind="stable")
    words = [words[i] for i in order]
    sizes = np.array([len(w) for w in words])
    node, group, block = (lot.field(name).to_numpy()[order] for name in ("node", "class", "block"))
    sketches = lot.field("sketch").flatten().to_numpy().reshape(len(words), -1)[order]
    before = sketches[:, : int(np.argmax(sketches[0] == bucket))]
    bins = [np.stack([np.minimum(np.bincount(w % np.uint32(n), minlength=n), 255).astype(np.uint8) for w in words]) for n in _BINS]
    two_blocks = block.min() != block.max()  # either block is compared within itself elsewhere
    maybe = [np.zeros((3, 0), dtype=np.int64)]
    for i in range(len(words)):
        near = slice(i + 1, int(np.searchsorted(sizes, sizes[i] / threshold + 1e-6, side="right")))
        fresh = (group[near] != group[i]) & ~(before[near] == before[i]).any(axis=1)
        if two_blocks:
            fresh &= block[near] != block[i]
        other = np.flatnonzero(fresh) + i + 1
        for table in bins:  # an edit takes away one word at most and adds one at most
            unlike = np.maximum(table[other], table[i]) - np.minimum(table[other], table[i])
            spare = 2 * _allowed(threshold, sizes[other]) - (sizes[other] - sizes[i]) - unlike.sum(axis=1, dtype=np.int64)
            other, spare = other[spare >= 0], spare[spare >= 0]
        maybe.append(np.stack([np.full(len(other), i), other, spare]))
    one, two, spare = np.concatenate(maybe, axis=1)
    group = group.copy()
    for k in np.argsort(-spare, kind="stable"):
        i, j = one[k], two[k]
        if group[i] != group[j] and edits_within(words[i], words[j], int(_allowed(threshold, sizes[j]))) is not None:
            yield node[i], node[j]
            group[group == group[j]] = group[i]


def _join_lots(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, lot in zip(batch.column(0).to_pylist(), batch.column(1)):
                links = np.array(list(_joining_links(lot.values, bucket, threshold)), dtype=np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["node_1", "node_2"])

    return run


def classes(links: DataFrame) -> DataFrame:
    """``node`` and ``class`` (its smallest node) of the connected parts of
    ``links`` (``node_1``, ``node_2``).  Every round takes the smallest class
    among the neighbours and then that class's own, so the rounds grow with the
    logarithm of a chain's length."""
    one, two = F.col("node_1"), F.col("node_2")
    ways = F.array(F.struct(one.alias("node"), two.alias("other")), F.struct(two.alias("node"), one.alias("other")))
    both = cut_lineage(links.select(F.inline(ways)))
    now = cut_lineage(both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("class")))
    while True:
        around = both.join(now.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near"))
        least = now.join(around, "node").select("node", F.least("class", "near").alias("class"), F.col("class").alias("was"))
        up = now.toDF("class", "top")
        after = cut_lineage(least.join(up, "class").select("node", F.least("class", "top").alias("class"), "was"))
        if after.where(F.col("class") != F.col("was")).isEmpty():
            return after.drop("was")
        now = after.drop("was")


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8, sketches: int = 24, picks: int = 2
) -> DataFrame:
    """For every row of ``documents`` its ``key``, ``class_id`` (the smallest
    ``key`` of its class), ``node`` (hash of its text) and ``class`` (the
    smallest ``node`` of its class)."""
    docs = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("node"))
    known = docs.where(F.col("text").isNotNull())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            values = sketch(batch.column(1).to_pylist(), sketches, picks)
            some = np.flatnonzero(values.any(axis=1))
            flat = pa.array(values[some].view(np.int64).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * sketches), flat)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(some)), lists], names=["node", "sketch"])

    sketched = known.select("node", "text").mapInArrow(run, "node bigint, sketch array<bigint>").dropDuplicates(["node"])
    sketched = cut_lineage(sketched)
    entries = sketched.select("node", F.explode("sketch").alias("bucket"))

    heads = entries.groupBy("bucket").agg(F.min("node").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = cut_lineage(entries.join(heads, "bucket").select("bucket", "node", "head"))
    wanted = shared.select("node").distinct()
    wanted = F.broadcast(wanted) if measured_size(wanted)[1] <= BROADCAST_BYTES else wanted
    texts = known.join(wanted, "node", "left_semi").select("node", "text").dropDuplicates(["node"])
    words = cut_lineage(texts.mapInArrow(_sequences, "node bigint, words binary"))

    pairs = shared.where("node != head").select(F.col("head").alias("node_1"), F.col("node").alias("node_2")).distinct()
    both = pairs.join(words.toDF("node_1", "words_1"), "node_1").join(words.toDF("node_2", "words_2"), "node_2")
    parts = classes(both.mapInArrow(_verify(threshold), "node_1 bigint, node_2 bigint"))

    placed = shared.join(parts, "node", "left").select("bucket", "node", F.coalesce("class", "node").alias("class"))
    several = placed.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    apart = cut_lineage(placed.join(several.select("bucket"), "bucket"))
    held = words.join(apart.select("node").distinct(), "node").join(sketched, "node")
    apart = apart.join(cut_lineage(held), "node")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / _LOT, F.sum(F.octet_length("words")) / _LOT_BYTES))
    # A crowded bucket is dealt into blocks, and every two blocks make a lot.
    members = apart.join(apart.groupBy("bucket").agg(blocks.alias("blocks")), "bucket")
    members = members.withColumn("block", F.pmod(F.xxhash64("node", "bucket"), "blocks"))
    lots = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: F.least(x, "block") * F.col("blocks") + F.greatest(x, "block"))
    gathered = members.withColumn("lot", F.explode(lots)).groupBy("bucket", "lot").agg(F.collect_list(F.struct("node", "class", "block", "words", "sketch")).alias("members"))
    more = gathered.select("bucket", "members").mapInArrow(_join_lots(threshold), "node_1 bigint, node_2 bigint")
    parts = classes(more.union(parts.where("node != class")))

    joined = docs.select("key", F.when(F.col("text").isNotNull(), F.col("node")).alias("node")).join(parts, "node", "left")
    placed = joined.select("key", "node", F.coalesce("class", "node").alias("class"))
    named = placed.where("class is not null").groupBy("class").agg(F.min("key").alias("class_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return placed.join(named, "class", "left").select(F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"), "node", "class")


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """``documents`` with one row of each class: that with the smallest key.
    Rows with null texts stay."""
    found = cut_lineage(near_duplicates(documents, key, text, threshold).toDF("key", "first", "node", "class").where("class is not null"))
    losers = found.where("not (key <=> first)").select(F.col("key").alias("lost"), F.col("node").alias("text_of")).distinct()
    losers = F.broadcast(losers) if measured_size(losers)[1] <= BROADCAST_BYTES else losers
    node = F.when(F.col(text).isNotNull(), F.xxhash64(text))
    rows = documents.select(F.struct("*").alias("row"), F.col(key).alias("key"), node.alias("node"))
    left = rows.join(losers, F.col("key").eqNullSafe(F.col("lost")) & (F.col("node") == F.col("text_of")), "left_anti")
    # Rows that repeat a key are still several to a class; only they are compared again.
    firsts = found.where("key <=> first")
    several = firsts.join(firsts.groupBy("class").count().where("count > 1"), "class").select("node", "class").distinct()
    if several.isEmpty():
        return left.select("row.*")
    marked = left.join(several, "node", "left")
    return marked.where("class is null").union(marked.where("class is not null").dropDuplicates(["class"])).select("row.*")
