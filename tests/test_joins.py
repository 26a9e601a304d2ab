"""Skew-safe join: both the broadcast and the salted path give the rows of
a plain inner join; the salted path spreads a hot key over many tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.operators.joins import measured_size, skew_safe_join


def _tables(spark):
    # Key 1 holds a third of the fact rows; key 3 has two dimension rows;
    # key 9 has no dimension row; repeated fact rows stay.
    fact = [(1, i % 7) for i in range(300)] + [(k, i) for k in (2, 3, 4, 9) for i in range(150)] + [(2, 0)] * 3
    dim = [(1, "one"), (2, "two"), (3, "three"), (3, "drei"), (4, None)]
    return (
        spark.createDataFrame(fact, "k bigint, v int"),
        spark.createDataFrame(dim, "k bigint, name string"),
    )


def _sorted(df):
    return sorted(map(tuple, df.select("k", "v", "name").collect()), key=str)


def test_both_paths_equal_plain_join(spark):
    fact, dim = _tables(spark)
    want = _sorted(fact.join(dim, "k"))
    assert _sorted(skew_safe_join(fact, dim, "k")) == want
    salted = skew_safe_join(fact, dim, "k", broadcast_rows=0, buckets=8)
    assert _sorted(salted) == want


def test_hot_key_is_spread(spark):
    fact, dim = _tables(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        salted = skew_safe_join(fact, dim, "k", broadcast_bytes=0, buckets=8)
        parts = salted.where(F.col("k") == 1).select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert parts > 1


def test_measured_size(spark):
    _, dim = _tables(spark)
    rows, size = measured_size(dim)
    assert rows == 5
    assert size == 5 * (8 + 16) + len("one" + "two" + "three" + "drei")
