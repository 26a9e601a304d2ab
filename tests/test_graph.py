"""Searches and ranks on small made-up graphs, hubs split into parts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.operators.graph import _leave, bfs_distances, page_ranks, store_graph
from tidewater.plans import graph as jobs


def made_up_edges():
    rng = random.Random(2)
    edges = [(1, v) for v in range(2, 60)] + [(rng.randint(1, 80), rng.randint(1, 90)) for _ in range(150)]
    path = [(v, v + 1) for v in range(200, 218)]  # deeper than one frame of levels
    return edges + edges[:20] + path + [(60, 200), (5, 5), (300, None), (301, None)]


@pytest.mark.parametrize("part_edges", [7, 1_000_000])
def test_distances_and_ranks(spark, part_edges):
    edges = made_up_edges()
    graph = store_graph(spark.createDataFrame(edges, "src long, dst long"), part_edges)
    assert (graph.hubs is None) == (part_edges > 1000)
    want, frontier, level = {1: 0}, {1}, 0
    while frontier and level < 30:
        level += 1
        frontier = {d for s, d in edges if s in frontier and d is not None} - set(want)
        want |= dict.fromkeys(frontier, level)
    assert {r.vertex_id: r.distance for r in bfs_distances(graph, 1, 30).collect()} == want
    assert {r.vertex_id: r.distance for r in bfs_distances(graph, 1, 2).collect()} == {v: n for v, n in want.items() if n <= 2}

    ids = sorted({v for e in edges for v in e if v is not None})
    place, n = {v: i for i, v in enumerate(ids)}, len(ids)
    walk = np.zeros((n, n))
    for s, d in edges:
        if d is not None:
            walk[place[d], place[s]] += 1
    out = walk.sum(axis=0)
    walk = np.where(out > 0, walk / np.maximum(out, 1), 1 / n)
    solution = np.linalg.solve(np.eye(n) - 0.85 * walk, np.full(n, 0.15 / n))
    got = {r.vertex_id: r.rank for r in page_ranks(graph, spark.createDataFrame([(v,) for v in ids], "vertex_id long")).collect()}
    assert len(got) == n and sum(got.values()) == pytest.approx(1)
    assert max(abs(got[v] / solution[place[v]] - 1) for v in ids) < 2e-4


@pytest.mark.parametrize("part_edges", [7, 1_000_000])
def test_edges_are_not_shuffled(spark, part_edges):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        graph = store_graph(spark.createDataFrame(made_up_edges(), "src long, dst long"), part_edges)
        step = _leave(graph, spark.range(50).select(F.col("id").alias("src"))).select("dst")
        plan = step._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    edges_side = plan[: plan.index("Bucketed: true")].rsplit("SortMergeJoin", 1)[1]
    assert "Exchange" not in edges_side


def test_no_vertices(spark, tmp_path):
    spark.createDataFrame([("#",), ("",)], "line string").write.parquet(f"{tmp_path}/graph_lines.parquet")
    assert jobs.hero_pagerank(spark, str(tmp_path)).collect() == []
    assert [tuple(r) for r in jobs.hero_bfs_distances(spark, str(tmp_path)).collect()] == [(1, 0)]
