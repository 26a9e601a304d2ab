"""Joins that stay balanced when one key holds a large share of the rows.

``skew_safe_join`` joins a large fact table to a dimension:

* When the dimension is measured (one counting pass: rows and an estimate
  of its bytes) to be below both a row and a byte limit it is broadcast:
  the fact table is never shuffled, so a hot key is spread over however
  many scan tasks read the fact table.
* Otherwise hot keys are found exactly with one partially-aggregated count
  per key.  Fact rows of a hot key get a deterministic salt (a hash of the
  whole row) in ``0..buckets-1``; dimension rows of a hot key are repeated
  once per salt value.  The shuffle join on (key, salt) then splits every
  hot key over ``buckets`` tasks; other keys keep salt 0.  The result rows
  are exactly those of the plain inner join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def measured_size(df: DataFrame) -> tuple[int, int]:
    """(rows, estimated bytes) of ``df`` from one aggregation: text and
    binary columns count their length, other columns 8 bytes per value."""
    widths = []
    for field in df.schema.fields:
        name = field.dataType.typeName()
        if name in ("string", "binary"):
            widths.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        else:
            widths.append(F.lit(8))
    row_bytes = sum(widths[1:], widths[0]) if widths else F.lit(0)
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes + F.lit(16)).alias("bytes")).first()
    return int(row["rows"]), int(row["bytes"] or 0)


def hot_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows of ``df`` (at most
    1 / min_share keys, so the result is small by construction)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return counts.where(F.col("_n") >= F.lit(max(1, int(total * min_share)))).select(key)


def skew_safe_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    hot_share: float = 0.01,
    buckets: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join of ``fact`` and ``dim`` on ``key`` (columns of both, ``key`` once);
    with ``how="left"`` fact rows without a partner stay."""
    dim_rows, dim_bytes = measured_size(dim)
    if dim_rows <= broadcast_rows and dim_bytes <= broadcast_bytes:
        return fact.join(F.broadcast(dim), key, how)
    spark = fact.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = F.broadcast(hot_keys(fact, key, hot_share).withColumn("_hot", F.lit(True)))
    salted_fact = fact.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(n))).otherwise(F.lit(0)),
    ).drop("_hot")
    salted_dim = dim.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(n - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("_hot")
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")
