"""Movie-rating jobs: popularity, averages, distributions, item similarity,
skew-safe enrichment, bulk loading and approximate distinct counts.

Effective ratings (one per user and movie, the latest) feed the averages
and the similarity jobs; the popularity and distribution reports count every
raw row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import skew_safe_join
from tidewater.operators.recommend import neighbours, recommend
from tidewater.operators.similarity import cosine_pairs, cosine_pairs_with, latest_ratings
from tidewater.operators.sketches import approx_distinct_by
from tidewater.sources.files import read_csv, write_lines
from tidewater.sources.tables import read_table
from tidewater.workspace import input_tag, run_dir, stored


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One title per movie id: the smallest, since ids may repeat."""
    return read_table(spark, data_dir, "movie_titles").groupBy("movie_id").agg(F.min("title").alias("title"))


def movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings rows per movie (all rows count) with its title or 'Unknown'."""
    counts = _ratings(spark, data_dir).groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"))
    return counts.join(movie_titles(spark, data_dir), "movie_id", "left").select(
        "movie_id", "rating_count", F.coalesce("title", F.lit("Unknown")).alias("title")
    )


def movie_average_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean effective rating and number of raters per movie."""
    effective = latest_ratings(_ratings(spark, data_dir))
    return effective.groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("num_ratings")
    )


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, count and mean of each user's non-null ratings (all rows)."""
    return _ratings(spark, data_dir).groupBy("user_id").agg(
        F.sum("rating").alias("total"),
        F.count("rating").alias("num_ratings"),
        F.avg("rating").alias("avg_rating"),
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rating value, NULL as its own value."""
    return _ratings(spark, data_dir).groupBy("rating").agg(F.count(F.lit(1)).alias("rows"))


def movie_pair_similarity(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Cosine similarity and co-rater count of every co-rated movie pair,
    written as a Parquet dataset (``output`` or a fresh run folder) and
    returned as read back from it."""
    pairs = cosine_pairs(stored(latest_ratings(_ratings(spark, data_dir)), "effective_ratings"))
    target = output or run_dir(spark, "movie_pairs")
    pairs.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def similar_movies_for_target(
    spark: SparkSession,
    data_dir: str,
    target: int = 1,
    min_score: float = 0.97,
    min_support: int = 50,
    k: int = 10,
) -> DataFrame:
    """The ``k`` titled movies most similar to ``target`` with score above
    ``min_score`` and more than ``min_support`` co-raters."""
    scores = cosine_pairs_with(latest_ratings(_ratings(spark, data_dir)), target)
    candidates = scores.where((F.col("score") > min_score) & (F.col("num_pairs") > min_support))
    titles = movie_titles(spark, data_dir).withColumnRenamed("movie_id", "similar_movie_id")
    return (
        candidates.join(titles, "similar_movie_id")
        .orderBy(F.desc("score"), F.desc("num_pairs"), F.asc("similar_movie_id"))
        .limit(k)
        .select("similar_movie_id", "title", "score", "num_pairs")
    )


def user_movie_recommendations(
    spark: SparkSession, data_dir: str, k: int = 10, neighbours_per_movie: int = 10, min_support: int = 50
) -> DataFrame:
    """For every user the ``k`` unrated movies that are most similar to those the
    user rated, liked ones counting more.  ``min_support``: pairs of movies need
    more co-raters than this."""
    effective = stored(latest_ratings(_ratings(spark, data_dir)), "effective_ratings")
    near = stored(neighbours(cosine_pairs(effective), neighbours_per_movie, min_support), "movie_neighbours")
    return recommend(effective, near, k)


def ratings_with_titles_skewed_join(
    spark: SparkSession, data_dir: str, broadcast_rows: int = 2_000_000, buckets: int | None = None
) -> DataFrame:
    """Every rating with its title(s); ratings of unknown movies vanish.

    The title table is broadcast when its measured row count allows, else
    hot movies are salted over ``buckets`` tasks (see ``skew_safe_join``).
    """
    ratings = _ratings(spark, data_dir).select("user_id", "movie_id", "rating", "rated_at")
    titles = read_table(spark, data_dir, "movie_titles").select("movie_id", "title")
    joined = skew_safe_join(ratings, titles, "movie_id", broadcast_rows=broadcast_rows, buckets=buckets)
    return joined.select("user_id", "movie_id", "rating", "rated_at", "title")


RATINGS_TABLE_COLUMNS = [("user_id", "BIGINT"), ("movie_id", "BIGINT"), ("rating", "INT"), ("rated_at", "BIGINT")]


def bulk_load_ratings(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> DataFrame:
    """Create the typed table ``ratings_loaded`` if missing, empty it, load
    the rating files into it (columns matched by name, case ignored) and
    report its row and column counts as read back.

    Emptying does not delete files: each load points the table at a fresh
    folder and appends there, so a re-run gives the same rows, and a failed
    load leaves the table on its previous folder.
    """
    namespace = f"ratings_{input_tag(data_dir)}"
    table = f"{namespace}.ratings_loaded"
    columns = ", ".join(f"{n} {t}" for n, t in RATINGS_TABLE_COLUMNS)
    incoming = source if source is not None else _ratings(spark, data_dir)
    by_lower = {c.lower(): c for c in incoming.columns}
    missing = [n for n, _ in RATINGS_TABLE_COLUMNS if n.lower() not in by_lower]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    aligned = incoming.select(*[F.col(by_lower[n.lower()]).cast(t).alias(n) for n, t in RATINGS_TABLE_COLUMNS])

    folder = run_dir(spark, "ratings_loaded")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet LOCATION '{folder}'")
    aligned.write.mode("errorifexists").parquet(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    loaded = spark.table(table)
    return loaded.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("ratings_loaded").alias("table_name"), "row_count", F.lit(len(loaded.columns)).alias("column_count")
    )


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per movie (exact for small counts)."""
    return approx_distinct_by(_ratings(spark, data_dir), "movie_id", "user_id", "raters")


def ratings_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings written as '::'-separated text and read back with declared types."""
    columns = ["user_id", "movie_id", "rating", "rated_at"]
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    folder = run_dir(spark, "ratings_text")
    write_lines(read_table(spark, data_dir, "ratings").select(F.concat_ws("::", *cells).alias("line")), folder)
    return read_csv(spark, folder, "user_id BIGINT, movie_id BIGINT, rating INT, rated_at BIGINT", header=False, sep="::", quote="")
