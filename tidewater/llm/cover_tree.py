"""Exact nearest vectors by inner product, found with two cover trees.

Vectors are dealt to cells, each around one of at most ``MAX_CELLS`` sampled
vectors, and a crowded cell is split into parts of bounded size.  The search has
two steps.  First each query is compared with the part it lies in, which gives
it k scores to beat.  Then it is sent only to cells that can still hold a better
vector.  If all do, as for vectors without clusters, every pair of blocks is
searched.

Within a part, a cover tree is built over the data and one over the queries:
each node has a centre, the covering radius of the vectors below it, and
children around centres that are spread as far apart as possible.  For a pair
of nodes the inner product can't exceed

    c1·c2 + r1 |c2| + r2 |c1| + r1 r2

so nodes are dropped together when that is under the worst k-th best score of
the query group.  What is left is scored exactly, and each query's best over
all parts are its answer: no approximation, and no vector is left out.

Components are scaled and rounded down to integers, so scores are exact and
equal scores are true ties, which go to the smaller id.  Rows with a null id, a
null vector or a null or non-finite component take no part.  A row repeated
with the same id counts once.  Missing components of shorter vectors count as
zero.  Scores beyond 64 bits end at the largest value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.workspace import cut_lineage

LEAF = 32
QUERY_LEAF = 8  # groups of queries are small, so that they stay close together
BRANCHES = 16
MAX_CELLS = 1024


@dataclass
class CoverTree:
    """Nodes by number, the root first.  A node's vectors are
    ``low[node]:high[node]``; its children ``first[node]:last[node]``."""

    ids: np.ndarray
    vectors: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first: np.ndarray
    last: np.ndarray


def build(ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF) -> CoverTree:
    """Cover tree of ``vectors`` (rows of whole numbers as floats), with at most
    ``leaf`` different vectors in a node without children."""
    order = np.arange(len(ids))
    nodes = [[0, 0.0, 0, len(ids), 0, 0]]  # centre, radius, low, high, first, last
    at = 0
    while at < len(nodes):
        centre, _, low, high, _, _ = nodes[at]
        own = order[low:high]
        gaps = np.linalg.norm(vectors[own] - vectors[centre], axis=1)
        nodes[at][1] = radius = float(gaps.max(initial=0.0))
        if high - low > leaf and radius > 0:
            nearest = np.zeros(len(own), dtype=np.int64)
            centres = [centre]
            while len(centres) < BRANCHES and gaps.max() > radius / 2:
                centres.append(own[gaps.argmax()])
                new = np.linalg.norm(vectors[own] - vectors[centres[-1]], axis=1)
                closer = new < gaps
                gaps[closer], nearest[closer] = new[closer], len(centres) - 1
            order[low:high] = own[np.argsort(nearest, kind="stable")]
            ends = low + np.cumsum(np.bincount(nearest, minlength=len(centres)))
            nodes[at][4:] = len(nodes), len(nodes) + len(centres)
            nodes += [[c, 0.0, b, e, 0, 0] for c, b, e in zip(centres, [low, *ends[:-1]], ends)]
        at += 1
    centre, radii, low, high, first, last = (np.array(x) for x in zip(*nodes))
    return CoverTree(ids[order], vectors[order], vectors[centre], radii, low, high, first, last)


def _scores(a: np.ndarray, b: np.ndarray, fits: bool) -> np.ndarray:
    """Inner products of whole-number rows, exact: in floats if every sum
    ``fits`` their 53 bits, else in Python's integers."""
    if fits:
        return a @ b.T
    whole = np.frompyfunc(int, 1, 1)
    return whole(a).dot(whole(b).T)


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``low[i]:high[i]``, one after the other."""
    sizes = high - low
    return np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)


def search(queries: CoverTree, data: CoverTree, k: int, limits: np.ndarray | None = None, chunk: int = 1024) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, data ids and scores: at least the ``k`` best of each query.
    Scores under a query's limit (in the order of ``queries.ids``) may be missing."""
    found = [(queries.ids[:0], data.ids[:0], np.zeros(0, dtype=np.int64))]
    worst = np.full(len(queries.ids), -np.inf) if limits is None else limits.copy()  # each query's score to beat
    best = np.repeat(worst[:, None], k, axis=1)
    norms, own_norms = np.linalg.norm(data.centres, axis=1), np.linalg.norm(queries.centres, axis=1)
    fits = np.abs(queries.vectors).max(initial=0) * np.abs(data.vectors).max(initial=0) * data.vectors.shape[1] < 2**53
    leaves = np.flatnonzero(data.last == data.first)
    sizes = data.high - data.low

    def group(node: int) -> slice:
        return slice(int(queries.low[node]), int(queries.high[node]))

    def bound(node: int, others: np.ndarray) -> np.ndarray:
        r, s = queries.radii[node], data.radii[others]
        top = data.centres[others] @ queries.centres[node] + r * norms[others] + s * own_norms[node] + r * s
        return top + np.abs(top) * 1e-9 + 1

    def score(own: slice, nodes: np.ndarray) -> None:
        rows = _ranges(data.low[nodes], data.high[nodes])
        ids, scores = data.ids[rows], _scores(queries.vectors[own], data.vectors[rows], fits)
        other = queries.ids[own, None] != ids[None, :]
        known = np.where(other, scores, -np.inf).astype(float)
        merged = np.concatenate([best[own], known], axis=1)
        best[own] = -np.partition(-merged, k - 1, axis=1)[:, :k]
        worst[own] = best[own].min(axis=1)
        q, d = np.nonzero(other & (known >= worst[own, None]))
        found.append((queries.ids[own][q], ids[d], scores[q, d]))

    # Queries without a limit get one from the leaves nearest to their own.
    seen: dict[int, np.ndarray] = {}
    for node in np.flatnonzero(queries.last == queries.first):
        if np.isneginf(worst[group(node)]).any():
            near = leaves[np.argsort(-(data.centres[leaves] @ queries.centres[node]), kind="stable")]
            seen[node] = near[: int(np.searchsorted(np.cumsum(sizes[near]), k + LEAF)) + 1]
            score(group(node), seen[node])

    stack = [(0, np.array([0]))]
    while stack:
        node, others = stack.pop()
        own = group(node)
        top = bound(node, others)
        others, top = others[top >= worst[own].min()], top[top >= worst[own].min()]
        inner = data.last[others] > data.first[others]
        children = range(queries.first[node], queries.last[node])
        if len(others) and (children or inner.any()):  # go down in both trees
            others = np.concatenate([others[~inner], _ranges(data.first[others[inner]], data.last[others[inner]])])
            stack += [(child, others) for child in children or [node]]
            continue
        fresh = ~np.isin(others, seen.get(node, []))
        order = np.argsort(-top[fresh])
        others, top = others[fresh][order], top[fresh][order]
        ends = np.cumsum(sizes[others])
        at = 0
        while at < len(others) and top[at] >= worst[own].min():
            end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + chunk)))
            score(own, others[at:end])
            at = end
    return tuple(np.concatenate(x) for x in zip(*found))


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of each query's ``k`` best, ties to the smaller id."""
    order = np.lexsort((vec, -score, query))
    query = query[order]
    start = np.flatnonzero(np.diff(query, prepend=query[0] - 1 if len(query) else 0))
    rank = np.arange(len(query)) - np.repeat(start, np.diff(np.append(start, len(query))))
    return order[rank < k]


def _matrix(vectors: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of ``width`` floats, filled up with zeros."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(sizes), width))
    matrix[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return matrix


FOUND = "query_id bigint, vec_id bigint, score bigint"


def _compare(asked: pa.Table, held: pa.Table, k: int, width: int) -> pa.Table:
    """The ``k`` best of ``held`` for each row of ``asked``, as ``FOUND``.  Of
    rows with a ``limit``, only scores from there on matter."""
    query = vec = score = np.zeros(0, dtype=np.int64)
    if asked.num_rows and held.num_rows:
        queries = build(np.arange(asked.num_rows), _matrix(asked.column("v"), width), QUERY_LEAF)
        data = build(np.arange(held.num_rows), _matrix(held.column("v"), width))
        order, queries.ids = queries.ids, asked.column("id").to_numpy()[queries.ids]
        data.ids = held.column("id").to_numpy()[data.ids]
        limits = asked.column("limit").cast(pa.float64(), safe=False).fill_null(-np.inf).to_numpy()[order] if "limit" in asked.column_names else None
        query, vec, score = search(queries, data, k, limits)
        score = np.clip(score, -(2**63), 2**63 - 1).astype(np.int64) if score.dtype == object else score.astype(np.int64)
        keep = _best(query, vec, score, k)
        query, vec, score = query[keep], vec[keep], score[keep]
    return pa.table([pa.array(x, pa.int64()) for x in (query, vec, score)], names=["query_id", "vec_id", "score"])


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    scale: int = 1024,
    data_block: int = 8192,
    query_block: int = 8192,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k``
    other rows with the highest inner product, for each row that ``is_query``.
    A task holds about ``data_block`` vectors and ``query_block`` queries."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(vec_id).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(vec_id).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("v"), is_query.alias("is_query")
    )
    rows = cut_lineage(usable.groupBy("id", "v").agg(F.coalesce(F.max("is_query"), F.lit(False)).alias("is_query")))
    count, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    number = min(MAX_CELLS, -(-count // data_block)) or 1
    sample = rows.orderBy(F.xxhash64("id", "v"), "id").limit(number).select("v").toArrow()
    centres = _matrix(sample.column("v"), width) if count else np.zeros((1, width))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = (centres**2).sum(axis=1)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                own = _matrix(part.column("v"), width)
                cell = (lengths - 2 * own @ centres.T).argmin(axis=1)
                gap = np.linalg.norm(own - centres[cell], axis=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cell, pa.int32()), pa.array(gap)], names=[*part.schema.names, "cell", "gap"])

    def per_cell(counted: DataFrame, block: int) -> list[int]:
        """Into how many blocks the rows of each cell go."""
        known = dict(counted.groupBy("cell").count().collect())
        return [-(-known.get(cell, 0) // block) for cell in range(len(centres))]

    dealt = cut_lineage(rows.mapInArrow(deal, "id bigint, v array<bigint>, is_query boolean, cell int, gap double"))
    parts = per_cell(dealt, data_block)
    radii = np.zeros(len(centres))
    for cell, radius in dealt.groupBy("cell").agg(F.max("gap")).collect():
        radii[cell] = radius
    share_of = lambda sizes, cell: F.pmod(F.xxhash64("id", "v"), F.get(F.lit(sizes), F.col(cell))).cast("int")
    held = dealt.select("id", "v", "is_query", "cell", share_of(parts, "cell").alias("part"))

    def at_home(block: pa.Table) -> pa.Table:
        return _compare(block.filter(block.column("is_query")), block, k, width)

    home = cut_lineage(held.groupBy("cell", "part").applyInArrow(at_home, FOUND))
    limits = home.groupBy("query_id").agg(F.get(F.sort_array(F.collect_list("score"), asc=False), F.lit(k - 1)).alias("limit"))

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                own = _matrix(part.column("v"), width)
                top = own @ centres.T + np.linalg.norm(own, axis=1)[:, None] * radii
                limit = part.column("limit").cast(pa.float64(), safe=False).fill_null(-np.inf).to_numpy(zero_copy_only=False)
                row, cell = np.nonzero((top + np.abs(top) * 1e-9 + 1 >= limit[:, None]) & (np.array(parts) > 0))
                cells = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32), pa.array(cell, pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, cells], names=[*part.schema.names, "cells"])

    asked = held.where("is_query").join(limits, F.col("id") == F.col("query_id"), "left").select("id", "v", "limit", F.col("cell").alias("own_cell"), F.col("part").alias("own_part"))
    reached = cut_lineage(asked.mapInArrow(reach, "id bigint, v array<bigint>, limit bigint, own_cell int, own_part int, cells array<int>"))
    shares = per_cell(reached.select(F.explode("cells").alias("cell")), query_block)

    upto = lambda sizes: F.explode(F.sequence(F.lit(0), F.get(F.lit(sizes), F.col("cell")) - 1))
    sent = reached.withColumn("cell", F.explode("cells")).withColumn("share", share_of(shares, "cell")).withColumn("part", upto(parts))
    sent = sent.where("cell != own_cell or part != own_part").select("cell", "part", "share", "id", "v", "limit")
    data = held.where(F.get(F.lit(shares), F.col("cell")) > 0).withColumn("share", upto(shares)).select("cell", "part", "share", "id", "v")
    block = ["cell", "part", "share"]
    away = sent.groupBy(*block).cogroup(data.groupBy(*block)).applyInArrow(lambda own, others: _compare(own, others, k, width), FOUND)

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return home.union(away).select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
