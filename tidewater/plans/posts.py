"""Word counts and hashtags over the short-post table.

Three tokenisers are offered because their results differ on real text:
raw whitespace tokens, lower-cased Unicode words (inner apostrophes kept)
and lower-cased ASCII words.  Every count is one explode and one
aggregation with partial (map-side) combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import sql_functions
from tidewater.functions import text as T
from tidewater.sources.tables import read_table


def count_tokens(df: DataFrame, tokens: Column) -> DataFrame:
    return (
        df.select(F.explode(tokens).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def word_count_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace-separated tokens of post texts, case and punctuation kept."""
    return count_tokens(read_table(spark, data_dir, "posts"), T.raw_tokens("text"))


def word_count_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased Unicode words of post texts, inner apostrophes kept."""
    return count_tokens(read_table(spark, data_dir, "posts"), T.unicode_words("text"))


def word_count_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased words of post texts split on non-ASCII-word characters."""
    return count_tokens(read_table(spark, data_dir, "posts"), T.ascii_words("text"))


def hashtag_count_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of hashtags of each post (NULL for NULL or empty text), from
    the registered SQL function ``hashtag_count``."""
    sql_functions.register(spark)
    posts = read_table(spark, data_dir, "posts")
    return posts.selectExpr("post_id", "hashtag_count(text) AS num_hashtags")


def hashtag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hashtag occurrence, '#', case and repeats kept."""
    posts = read_table(spark, data_dir, "posts")
    return posts.select("post_id", F.explode(T.hashtags("text")).alias("hashtag"))


def hashtags_lateral_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """``hashtag_occurrences`` asked for in SQL, with the table function
    ``hashtags_of`` applied to every post."""
    sql_functions.register(spark)
    posts = read_table(spark, data_dir, "posts")
    return spark.sql("SELECT p.post_id, t.hashtag FROM {posts} p, LATERAL hashtags_of(p.text) t", posts=posts)


def post_language_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, words and word lengths per language.  Words are counted per
    language first, so a common language is spread over its words."""
    posts = read_table(spark, data_dir, "posts").dropDuplicates(["post_id"])
    words = posts.select("lang", F.explode_outer(T.unicode_words("text")).alias("word")).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    size = F.when(F.col("word").isNotNull(), F.char_length("word"))
    n = F.when(F.col("word").isNotNull(), F.col("n"))
    profile = words.groupBy(F.col("lang").alias("_lang")).agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("words"),
        F.count("word").alias("distinct_words"),
        (F.sum(n * size) / F.sum(n)).alias("avg_word_length"),
        F.max(size).alias("max_word_length"),
    )
    numbers = posts.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"))
    return numbers.join(profile, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "lang", "posts", "words", "distinct_words", "avg_word_length", "max_word_length"
    )
