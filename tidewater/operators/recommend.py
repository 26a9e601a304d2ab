"""Recommendations from item similarity.

Each item keeps a short list of its nearest items.  A user's rating of an item is a
vote for the items on its list, weighted by similarity; the items with the most
votes that the user hasn't rated are recommended.

An item that a large share of users rated meets its list in a join that is either
a broadcast, if the lists are measured to be small, or salted.  Votes are summed in
each task before the shuffle, in whole millionths, so a run gives the same sums
however the rows are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import skew_safe_join

_UNIT = 1_000_000


def neighbours(pairs: DataFrame, k: int, min_support: int) -> DataFrame:
    """``movie_id`` and ``near``, its up to ``k`` most similar movies with their
    scores in millionths, out of the pairs with more than ``min_support`` raters
    (ties: more raters, then the smaller id)."""
    score = F.round(F.round("score", 6) * _UNIT).cast("bigint").alias("score")
    supported = pairs.where(F.col("num_pairs") > min_support).select("movie1", "movie2", score, "num_pairs")
    both = supported.select(F.col("movie1").alias("movie_id"), F.col("movie2").alias("other"), "score", "num_pairs").unionByName(
        supported.select(F.col("movie2").alias("movie_id"), F.col("movie1").alias("other"), "score", "num_pairs")
    )
    best = Window.partitionBy("movie_id").orderBy(F.desc("score"), F.desc("num_pairs"), "other")
    nearest = both.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k)
    return nearest.groupBy("movie_id").agg(F.collect_list(F.struct("other", "score")).alias("near"))


def recommend(effective: DataFrame, near: DataFrame, k: int) -> DataFrame:
    """``user_id``, ``movie_id``, ``strength`` and ``rank`` of the up to ``k`` best
    movies for each user (ties: the smaller id).  ``effective`` has one rating per
    user and movie."""
    votes = (
        skew_safe_join(effective, near, "movie_id")
        .select("user_id", "rating", F.explode("near").alias("_n"))
        .select("user_id", F.col("_n.other").alias("movie_id"), (F.col("_n.score") * F.col("rating")).alias("vote"), F.lit(False).alias("rated"))
    )
    rated = effective.select("user_id", "movie_id", F.lit(0).cast("bigint").alias("vote"), F.lit(True).alias("rated"))
    strengths = votes.unionByName(rated).groupBy("user_id", "movie_id").agg(F.sum("vote").alias("_votes"), F.max("rated").alias("_rated"))
    best = Window.partitionBy("user_id").orderBy(F.desc("_votes"), "movie_id")
    ranked = strengths.where(~F.col("_rated")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("user_id", "movie_id", (F.col("_votes") / _UNIT).alias("strength"), "rank")
