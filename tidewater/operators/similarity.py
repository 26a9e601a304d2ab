"""Item-to-item cosine similarity from user ratings.

Pairs are formed by a self-join of the effective ratings on the user and
reduced with a partially-aggregated sum per (item1, item2).  A user with n
ratings makes n(n-1)/2 pairs; if one task formed them all, a very active
user (or a bot) would stall the job.  Users with more than ``block_rows``
ratings are therefore split: their movies are hashed into
nb = ceil(n / block_rows) blocks, each side of the self-join is repeated
once per block of the other side, and the join key becomes (user, block1,
block2).  Every pair of the user's movies meets in exactly one of the nb²
keys, each key holding at most about block_rows² pairs, so the user's work
is spread over nb² tasks.  Users below the limit keep one copy and one key.
No user, item or pair is dropped or capped.

Most pairs have few co-raters, so summing them up before the shuffle saves little
and fills the memory of a task.  The pairs are made and summed up in as many
tasks as their number, known from the users' counts, asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import skew_safe_join
from tidewater.workspace import stored


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One effective rating per (user_id, movie_id): NULL ratings ignored,
    the row with the latest ``rated_at`` counts (ties: the higher rating).

    A partially-aggregated max of (rated_at, rating); no window, so a
    popular movie or a heavy user does not land in one task.
    """
    latest = (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(F.max(F.struct("rated_at", "rating")).alias("_latest"))
    )
    return latest.select("user_id", "movie_id", F.col("_latest.rating").alias("rating"))


def _sums_to_scores(pairs: DataFrame) -> DataFrame:
    sums = pairs.groupBy("movie1", "movie2").agg(
        F.sum(F.col("r1") * F.col("r2")).alias("xy"),
        F.sum(F.col("r1") * F.col("r1")).alias("xx"),
        F.sum(F.col("r2") * F.col("r2")).alias("yy"),
        F.count(F.lit(1)).alias("num_pairs"),
    )
    denominator = F.sqrt(F.col("xx").cast("double")) * F.sqrt(F.col("yy").cast("double"))
    return sums.select(
        "movie1",
        "movie2",
        F.when(denominator == 0, F.lit(0.0)).otherwise(F.col("xy") / denominator).alias("score"),
        "num_pairs",
    )


DEFAULT_BLOCK_ROWS = 2000
PAIRS_PER_TASK = 1_000_000


def _blocks_per_user(effective: DataFrame, block_rows: int) -> DataFrame:
    """Each rating with ``_nb`` (blocks of its user) and ``_blk`` (its
    movie's block).  Only users above ``block_rows`` get more than one block;
    their count table is joined back, everyone else keeps nb = 1."""
    heavy = (
        effective.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > block_rows)
        .select("user_id", F.ceil(F.col("_n") / F.lit(block_rows)).cast("int").alias("_nb"))
    )
    with_nb = effective.join(heavy, "user_id", "left").withColumn("_nb", F.coalesce("_nb", F.lit(1)))
    return with_nb.withColumn("_blk", F.pmod(F.xxhash64("movie_id"), F.col("_nb")).cast("int"))


def _pair_tasks(effective: DataFrame) -> int:
    """Tasks for all pairs of movies with a common user, repeats counted."""
    counts = effective.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = counts.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    return int(pairs // PAIRS_PER_TASK) + 1


def cosine_pairs(effective: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """(movie1, movie2, score, num_pairs) for every pair with a co-rater."""
    blocked = _blocks_per_user(effective, block_rows)
    every_block = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    left = blocked.select(
        "user_id",
        F.col("movie_id").alias("movie1"),
        F.col("rating").cast("bigint").alias("r1"),
        F.col("_blk").alias("_b1"),
        every_block.alias("_b2"),
    )
    right = blocked.select(
        "user_id",
        F.col("movie_id").alias("movie2"),
        F.col("rating").cast("bigint").alias("r2"),
        every_block.alias("_b1"),
        F.col("_blk").alias("_b2"),
    )
    tasks, keys = _pair_tasks(effective), ["user_id", "_b1", "_b2"]
    pairs = left.repartition(tasks, *keys).join(right.repartition(tasks, *keys).hint("merge"), keys).where(F.col("movie1") < F.col("movie2"))
    return _sums_to_scores(pairs.select("movie1", "movie2", "r1", "r2").repartition(tasks, "movie1", "movie2"))


def common_raters(effective: DataFrame, min_pairs: int) -> DataFrame:
    """(movie1, movie2, num_pairs) for every pair with at least ``min_pairs`` co-raters.

    The users with the most ratings make nearly all pairs, and few of these pairs have
    other raters.  So each movie first sets its ``min_pairs - 1`` most active raters
    aside: movies with enough co-raters still meet in one of the others.  Users set
    aside are then counted for the pairs that met and can still reach ``min_pairs``."""
    if min_pairs < 2:
        return cosine_pairs(effective).select("movie1", "movie2", "num_pairs")
    activity = effective.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    ranked = stored(effective.join(activity, "user_id").select("user_id", "movie_id", "rating", F.struct("n", "user_id").alias("rater")), "raters")
    most_active = Window.partitionBy("movie_id").orderBy(F.desc("rater"))
    last = ranked.select("movie_id", "rater").withColumn("_rank", F.row_number().over(most_active)).where(F.col("_rank") < min_pairs)
    aside = stored(last.groupBy("movie_id").agg(F.sort_array(F.collect_list("rater")).alias("aside")), "raters_aside")

    def with_aside(rows: DataFrame, movie: str, name: str) -> DataFrame:
        return skew_safe_join(rows, aside.toDF(movie, name), movie, broadcast_rows=300_000)

    others = with_aside(ranked, "movie_id", "aside").where(F.col("rater") < F.col("aside")[0]).select("user_id", "movie_id", "rating")
    met = stored(cosine_pairs(stored(others, "raters_left")).select("movie1", "movie2", "num_pairs"), "pairs_met")
    both = with_aside(with_aside(met, "movie1", "aside1"), "movie2", "aside2")
    # Up to the lower of the two limits all co-raters are counted; above it they are
    # among those set aside by the movie with that limit.
    first = F.col("aside1")[0] <= F.col("aside2")[0]
    lower, upper = (F.when(first, F.col(a)).otherwise(F.col(b)) for a, b in (("aside1", "aside2"), ("aside2", "aside1")))
    open_pairs = both.select(
        "movie1",
        "movie2",
        F.when(first, F.col("movie2")).otherwise(F.col("movie1")).alias("movie_id"),
        (F.col("num_pairs") + F.size(F.array_intersect("aside1", "aside2"))).alias("known"),
        F.filter(lower, lambda rater: rater < upper[0]).alias("unknown"),
    ).where(F.col("known") + F.size("unknown") >= min_pairs)
    asked = open_pairs.select("movie1", "movie2", "movie_id", "known", F.explode_outer("unknown").alias("rater"))
    rated = ranked.select("movie_id", "rater", F.lit(1).alias("_found"))
    counts = asked.join(rated, ["movie_id", "rater"], "left").groupBy("movie1", "movie2").agg((F.max("known") + F.count("_found")).alias("num_pairs"))
    return counts.where(F.col("num_pairs") >= min_pairs)


def cosine_pairs_with(effective: DataFrame, target: int) -> DataFrame:
    """Pairs containing ``target`` only: the ratings are first cut to the
    users who rated the target, and one side of the self-join to the target
    itself, so the cost is that of the target's co-raters, not all pairs."""
    raters = effective.where(F.col("movie_id") == target)
    co_rated = effective.join(raters.select("user_id"), "user_id", "left_semi")
    t = raters.select("user_id", F.col("rating").cast("bigint").alias("rt"))
    others = co_rated.where(F.col("movie_id") != target).select(
        "user_id", F.col("movie_id").alias("other"), F.col("rating").cast("bigint").alias("ro")
    )
    sums = others.join(t, "user_id").groupBy("other").agg(
        F.sum(F.col("ro") * F.col("rt")).alias("xy"),
        F.sum(F.col("rt") * F.col("rt")).alias("tt"),
        F.sum(F.col("ro") * F.col("ro")).alias("oo"),
        F.count(F.lit(1)).alias("num_pairs"),
    )
    denominator = F.sqrt(F.col("tt").cast("double")) * F.sqrt(F.col("oo").cast("double"))
    return sums.select(
        F.col("other").alias("similar_movie_id"),
        F.when(denominator == 0, F.lit(0.0)).otherwise(F.col("xy") / denominator).alias("score"),
        "num_pairs",
    )
