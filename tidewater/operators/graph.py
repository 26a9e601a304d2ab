"""Graph building blocks: adjacency lists to edges, breadth-first search, ranks.

Searches and ranks walk the same edges many times.  ``store_graph`` therefore writes
them once as a table bucketed by source vertex.  Each step then only shuffles the
vertices to the edges' buckets; the edges are read where they lie.  Edges of a
vertex with very many are dealt over several parts, and the vertex is sent to each
of them, so a hub does not make one bucket much larger than the others.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import text as T
from tidewater.workspace import run_dir, stored


def adjacency_edges(lines: DataFrame, column: str = "line") -> DataFrame:
    """Directed edges (src, dst) of adjacency-list lines ``vertex n1 n2 ...``.

    Lines are trimmed and split on runs of whitespace.  A line whose first
    token is not a decimal integer is ignored; later non-integer tokens are
    dropped.  Every neighbour occurrence is one edge (repeats stay); a line
    with no neighbour gives one row (src, NULL) so isolated vertices are kept.
    """
    tokens = T.whitespace_tokens(column)
    first = F.get(tokens, 0)
    parsed = lines.select(
        first.alias("head"),
        F.filter(F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))), lambda t: t.rlike(T.INTEGER_TOKEN)).alias(
            "rest"
        ),
    ).where(F.col("head").rlike(T.INTEGER_TOKEN))
    return parsed.select(
        F.col("head").try_cast("bigint").alias("src"),
        F.explode_outer(F.transform("rest", lambda t: t.try_cast("bigint"))).alias("dst"),
    ).where(F.col("src").isNotNull())


def out_degrees(edges: DataFrame) -> DataFrame:
    """Edge occurrences per source vertex (0 for vertices with only empty lines)."""
    return edges.groupBy(F.col("src").alias("vertex_id")).agg(F.count("dst").alias("degree"))


def closeness_of_circles(edges: DataFrame) -> DataFrame:
    """For every vertex of ``edges`` (``src``, ``dst`` or null) its ``neighbours``,
    the ``triangles`` it is part of and its ``clustering``: the share of pairs of its
    neighbours that are linked.  Direction, repeats and loops don't count.

    Links are turned to lead from the vertex with fewer neighbours to that with more.
    Then none has more than the square root of twice the number of links, and the
    pairs that could close a triangle stay few even around a hub."""
    one, two = F.least("src", "dst"), F.greatest("src", "dst")
    links = stored(edges.where("src != dst").select(one.alias("a"), two.alias("b")).distinct(), "graph")
    degrees = stored(links.select(F.explode(F.array("a", "b")).alias("vertex_id")).groupBy("vertex_id").agg(F.count(F.lit(1)).alias("neighbours")), "graph")
    placed = links.join(degrees.toDF("a", "n_a"), "a").join(degrees.toDF("b", "n_b"), "b")
    ends = F.array_sort(F.array(F.struct(F.col("n_a").alias("n"), F.col("a").alias("id")), F.struct(F.col("n_b").alias("n"), F.col("b").alias("id"))))
    turned = stored(placed.select(ends.alias("e")).select(F.col("e")[0]["id"].alias("low"), F.col("e")[1].alias("high")), "graph")
    open_pairs = turned.alias("x").join(turned.alias("y"), "low").where("x.high < y.high")
    open_pairs = open_pairs.select("low", F.col("x.high.id").alias("v"), F.col("y.high.id").alias("w"))
    closing = turned.select(F.col("low").alias("v"), F.col("high.id").alias("w"))
    found = open_pairs.join(closing, ["v", "w"]).select(F.explode(F.array("low", "v", "w")).alias("vertex_id"))
    counts = found.groupBy("vertex_id").agg(F.count(F.lit(1)).alias("triangles"))
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("vertex_id")).where("vertex_id is not null").distinct()
    joined = vertices.join(degrees, "vertex_id", "left").join(counts, "vertex_id", "left").fillna(0, ["neighbours", "triangles"])
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return joined.withColumn("clustering", F.when(pairs > 0, F.col("triangles") / pairs).otherwise(0.0))


@dataclass
class Graph:
    """``edges``: ``src``, ``part``, ``dst`` and ``times`` (how often an edge
    occurs), bucketed by ``src`` and, if there are hubs, ``part``.  ``hubs``: the vertices whose edges
    lie in more than one part, and their number of ``parts``; None if there are none."""

    edges: DataFrame
    hubs: DataFrame | None


def store_graph(edges: DataFrame, part_edges: int = 1_000_000) -> Graph:
    """Write the edges with a ``dst`` as a bucketed table, in parts of about
    ``part_edges`` edges."""
    spark = edges.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = stored(edges.where(F.col("dst").isNotNull()).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("times")), "graph")
    hubs, parted = None, distinct.withColumn("part", F.lit(0))
    if distinct.count() > part_edges:  # else no vertex can have more
        counts = distinct.groupBy("src").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > part_edges)
        hubs = stored(counts.select("src", F.ceil(F.col("_n") / part_edges).cast("int").alias("parts")), "graph")
        part = F.coalesce(F.pmod(F.xxhash64("dst"), "parts"), F.lit(0)).cast("int")
        parted = distinct.join(hubs, "src", "left").withColumn("part", part).drop("parts")
    table = f"edges_{uuid.uuid4().hex}"
    keys = ["src"] if hubs is None else ["src", "part"]
    writer = parted.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy("src")
    writer.option("path", run_dir(spark, "graph")).saveAsTable(table)
    stored_edges = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the name only; the files stay, and the frame reads them
    return Graph(stored_edges, hubs)


def _leave(graph: Graph, vertices: DataFrame) -> DataFrame:
    """The edges that start at ``vertices`` (``src`` and other columns)."""
    if graph.hubs is None:
        return graph.edges.join(vertices, "src")
    parts = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part")
    sent = vertices.join(graph.hubs, "src", "left").select(*vertices.columns, parts)
    return graph.edges.join(sent, ["src", "part"])


_LEVELS_PER_FRAME = 16


def bfs_distances(graph: Graph, source: int, max_depth: int, stop_at: int | None = None) -> DataFrame:
    """(vertex_id, distance) of every vertex reachable from ``source`` along
    directed edges in at most ``max_depth`` hops, the source at distance 0.

    Each level is written once.  When ``stop_at`` is given the search ends after
    the level that reaches that vertex."""
    spark = graph.edges.sparkSession
    frontier = spark.range(1).select(F.lit(source).cast("bigint").alias("vertex_id"), F.lit(0).alias("distance"))
    visited = frontier
    for level in range(1, max_depth + 1):
        reached = _leave(graph, frontier.select(F.col("vertex_id").alias("src"))).select(F.col("dst").alias("vertex_id")).distinct()
        frontier = stored(reached.join(visited, "vertex_id", "left_anti").select("vertex_id", F.lit(level).alias("distance")), "bfs")
        if frontier.isEmpty():
            break
        visited = visited.unionByName(frontier)
        if level % _LEVELS_PER_FRAME == 0:  # keeps the plan short in deep graphs
            visited = stored(visited, "bfs")
        if stop_at is not None and not frontier.where(F.col("vertex_id") == stop_at).isEmpty():
            break
    return visited


def page_ranks(graph: Graph, vertices: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, max_steps: int = 500) -> DataFrame:
    """(vertex_id, rank) of all ``vertices``: the share of time that a random walk
    spends at each.  With probability ``damping`` it follows an edge, repeated ones
    more often; otherwise, and where no edge leaves, it jumps to any vertex.

    Stops once no rank changes by more than ``tolerance`` of itself, which leaves it
    within about ``tolerance / (1 - damping)`` of the solution."""
    out = graph.edges.groupBy(F.col("src").alias("vertex_id")).agg(F.sum("times").alias("out"))
    vertices = stored(vertices.select("vertex_id").distinct().join(out, "vertex_id", "left"), "ranks")
    total = vertices.count()
    ranks = vertices.withColumn("rank", F.lit(1.0 / max(total, 1)))
    dead_ends = (vertices.where("out is null").count()) / max(total, 1)
    for _ in range(max_steps):
        leaving = ranks.where("out is not null").select(F.col("vertex_id").alias("src"), (F.col("rank") / F.col("out")).alias("_each"))
        arriving = _leave(graph, leaving).groupBy(F.col("dst").alias("vertex_id")).agg(F.sum(F.col("_each") * F.col("times")).alias("_in"))
        base = (1 - damping + damping * dead_ends) / max(total, 1)
        new = F.lit(base) + damping * F.coalesce("_in", F.lit(0.0))
        moved = ranks.join(arriving, "vertex_id", "left").select("vertex_id", "out", new.alias("rank"), (F.abs(new - F.col("rank")) / new).alias("_change"))
        moved = stored(moved, "ranks")
        seen = moved.agg(F.sum(F.when(F.col("out").isNull(), F.col("rank"))).alias("dead"), F.max("_change").alias("change"), F.sum("rank").alias("all")).first()
        ranks, dead_ends = moved.drop("_change"), seen["dead"] or 0.0
        if seen["change"] is None or seen["change"] <= tolerance:
            return ranks.select("vertex_id", (F.col("rank") / F.lit(seen["all"] or 1.0)).alias("rank"))
    raise RuntimeError(f"ranks still change after {max_steps} steps")
