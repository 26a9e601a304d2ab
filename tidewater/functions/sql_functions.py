"""SQL functions callable from ``spark.sql`` and ``selectExpr``.

They are SQL-bodied (``CREATE TEMPORARY FUNCTION ... RETURN``), so Spark
inlines their bodies into the calling plan: they run inside whole-stage
code generation like any built-in expression, with no Python worker.

* ``hashtag_count(text)``: number of hashtags ('#' and the longest run of
  Unicode word characters after it); NULL for NULL or empty text.
* ``hashtags_of(text)``: table function, one row (``hashtag``) per hashtag
  occurrence, '#', case and repeats kept; use it with ``LATERAL`` to apply
  it to every row of a table (rows without hashtags give no row).
* ``discounted_price(price)``: ``price`` less 10%, rounded half up to cents.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidewater.functions.text import HASHTAG_PATTERN

FUNCTIONS = ("hashtag_count", "hashtags_of", "discounted_price")


def _sql_literal(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register(spark: SparkSession) -> None:
    """(Re)create the functions in the session."""
    pattern = _sql_literal(HASHTAG_PATTERN)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION hashtag_count(text STRING) RETURNS INT "
        f"RETURN CAST(regexp_count(nullif(text, ''), {pattern}) AS INT)"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION hashtags_of(text STRING) RETURNS TABLE (hashtag STRING) "
        f"RETURN SELECT explode(regexp_extract_all(text, {pattern}, 0)) AS hashtag"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION discounted_price(price DECIMAL(10,2)) RETURNS DECIMAL(10,2) "
        "RETURN CAST(round(price * 0.90BD, 2) AS DECIMAL(10,2))"
    )


def drop(spark: SparkSession) -> None:
    """Remove the functions from the session."""
    for name in FUNCTIONS:
        spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
