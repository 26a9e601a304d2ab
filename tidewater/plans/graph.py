"""Social-graph jobs over an adjacency-list text table and a vertex-name table.

Lines look like ``vertex n1 n2 ...``; a vertex may be spread over several
lines.  Degrees count neighbour entries (repeats included); searches follow
directed edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.graph import adjacency_edges, bfs_distances, closeness_of_circles, out_degrees, page_ranks, store_graph
from tidewater.sources.tables import read_table
from tidewater.workspace import stored


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjacency_edges(read_table(spark, data_dir, "graph_lines"))


def hero_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge table (src, dst); a line without neighbours gives (src, NULL)."""
    return _edges(spark, data_dir)


def hero_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour entries per vertex over all of its lines."""
    return out_degrees(_edges(spark, data_dir))


def hero_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each vertex's neighbours are linked to each other."""
    return closeness_of_circles(_edges(spark, data_dir))


def most_connected_hero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vertex with the highest degree (ties: smaller id) and its name."""
    top = out_degrees(_edges(spark, data_dir)).orderBy(F.desc("degree"), F.asc("vertex_id")).limit(1)
    names = read_table(spark, data_dir, "hero_names")
    return top.join(names.select(F.col("vertex_id"), "name"), "vertex_id", "left").select("vertex_id", "name", "degree")


def least_connected_heroes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named vertices whose degree equals the smallest degree of any vertex."""
    degrees = out_degrees(_edges(spark, data_dir))
    lowest = degrees.agg(F.min("degree").alias("degree"))
    names = read_table(spark, data_dir, "hero_names")
    return (
        degrees.join(F.broadcast(lowest), "degree")
        .join(names, "vertex_id")
        .select("vertex_id", "degree", "name")
    )


def hero_bfs_distances(spark: SparkSession, data_dir: str, source: int = 1, max_depth: int = 10) -> DataFrame:
    """Fewest hops from ``source`` to every vertex reachable within ``max_depth``."""
    return bfs_distances(store_graph(_edges(spark, data_dir)), source, max_depth).select(
        "vertex_id", F.col("distance").cast("int").alias("distance")
    )


def degrees_of_separation(
    spark: SparkSession, data_dir: str, source: int = 1, target: int = 2, max_depth: int = 10
) -> DataFrame:
    """Shortest directed path length from ``source`` to ``target`` (NULL
    beyond ``max_depth``) and the number of edge occurrences that reach the
    target from the level before it."""
    schema = "source bigint, target bigint, level int, hits bigint"
    if source == target:
        return spark.createDataFrame([(source, target, 0, 0)], schema)
    graph = store_graph(_edges(spark, data_dir))
    visited = bfs_distances(graph, source, max_depth, stop_at=target)
    found = visited.where(F.col("vertex_id") == target).select("distance").first()
    if found is None:
        return spark.createDataFrame([(source, target, None, None)], schema)
    level = int(found["distance"])
    previous = visited.where(F.col("distance") == level - 1).select("vertex_id")
    hits = (
        graph.edges.where(F.col("dst") == target)
        .join(previous, F.col("src") == previous["vertex_id"], "left_semi")
        .select(
            F.lit(source).cast("bigint").alias("source"),
            F.lit(target).cast("bigint").alias("target"),
            F.lit(level).cast("int").alias("level"),
            "times",
        )
        .groupBy("source", "target", "level")
        .agg(F.sum("times").alias("hits"))
    )
    return hits


def hero_pagerank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Influence of every vertex: links from influential vertices count more."""
    edges = stored(_edges(spark, data_dir), "graph")
    vertices = edges.select(F.col("src").alias("vertex_id")).union(edges.where("dst is not null").select("dst"))
    return page_ranks(store_graph(edges), vertices, damping)
