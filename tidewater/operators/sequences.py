"""Per-key ordered neighbours and running counts, split by day.

A window partitioned by key alone sorts all of one key's rows in one task;
a key holding a large share of the rows (a bot, a key account) then stalls
the job.  These helpers partition by (key, day) instead, so such a key is
spread over one task per day, and carry the value across day boundaries
with a small per-(key, day) summary that is windowed per key (one row per
day, so bounded by the number of days).  The results equal those of the
single per-key window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _day_window(key: str, day: str, order: Sequence[str]):
    return Window.partitionBy(key, day).orderBy(*order)


def with_previous(df: DataFrame, key: str, day: str, order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out`` = ``value`` of the key's previous row in ``order`` (NULL
    for the key's first row).  ``day`` must be non-decreasing in ``order``."""
    w = _day_window(key, day, order)
    rows = df.withColumn("_in_day", F.lag(value).over(w)).withColumn("_first", F.lag(F.lit(1)).over(w).isNull())
    last = df.groupBy(key, day).agg(F.max_by(F.col(value), F.struct(*order)).alias("_last"))
    carried = last.select(key, day, F.lag("_last").over(Window.partitionBy(key).orderBy(day)).alias("_carry"))
    joined = rows.join(carried, [key, day], "left")
    return joined.withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_in_day"))).drop(
        "_in_day", "_first", "_carry"
    )


def with_next(df: DataFrame, key: str, day: str, order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out`` = ``value`` of the key's next row in ``order`` (NULL for
    the key's last row)."""
    w = _day_window(key, day, order)
    rows = df.withColumn("_in_day", F.lead(value).over(w)).withColumn("_last", F.lead(F.lit(1)).over(w).isNull())
    first = df.groupBy(key, day).agg(F.min_by(F.col(value), F.struct(*order)).alias("_first_v"))
    carried = first.select(key, day, F.lead("_first_v").over(Window.partitionBy(key).orderBy(day)).alias("_carry"))
    joined = rows.join(carried, [key, day], "left")
    return joined.withColumn(out, F.when(F.col("_last"), F.col("_carry")).otherwise(F.col("_in_day"))).drop(
        "_in_day", "_last", "_carry"
    )


def with_running_count(df: DataFrame, key: str, day: str, order: Sequence[str], flag: Column, out: str) -> DataFrame:
    """Add ``out`` = number of the key's rows up to and including this one
    (in ``order``) where ``flag`` is 1."""
    w = _day_window(key, day, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = df.withColumn("_flag", flag).withColumn("_in_day", F.sum("_flag").over(w))
    per_day = rows.groupBy(key, day).agg(F.sum("_flag").alias("_day_total"))
    before = per_day.select(
        key,
        day,
        F.coalesce(
            F.sum("_day_total").over(
                Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_before"),
    )
    joined = rows.join(before, [key, day], "left")
    return joined.withColumn(out, F.col("_before") + F.col("_in_day")).drop("_flag", "_in_day", "_before")
