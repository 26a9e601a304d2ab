"""Row numbers within groups of any size, without one task per group.

A window over a group puts all its rows into one task.  Here the rows are first
range-partitioned by (group, order) into slices and stored, so a large group
spreads over several slices.  Each slice numbers its own rows.  Only the group
that a slice begins with can have rows in earlier slices; their number, at most
one row per slice, is broadcast and added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.workspace import stored


def number_rows(df: DataFrame, group: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with the 0-based position of each row within its group.

    ``order`` should tell all rows of a group apart; rows that are equal in it
    are numbered in any order.  Null is a group like any other."""
    keys = [F.col(c) for c in group]
    sliced = stored(df.repartitionByRange(*keys, *order).withColumn("_slice", F.spark_partition_id()), "numbering")
    counts = sliced.groupBy("_slice", *keys).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1) if group else None
    if earlier is None:  # one group: a row per slice
        earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = counts.select("_slice", *[k.alias(f"_group{i}") for i, k in enumerate(keys)], F.sum("_rows").over(earlier).alias("_before")).where("_before > 0")
    same = F.lit(True)
    for i, key in enumerate(keys):
        same = same & key.eqNullSafe(F.col(f"_group{i}"))
    within = F.row_number().over(Window.partitionBy("_slice", *keys).orderBy(*order)) - 1
    numbered = sliced.withColumn("_within", within).alias("rows")
    carried = F.broadcast(carried.withColumnRenamed("_slice", "_of"))
    joined = numbered.join(carried, (F.col("_slice") == F.col("_of")) & same, "left")
    return joined.select(*[F.col(f"rows.`{c}`") for c in df.columns], (F.col("_within") + F.coalesce("_before", F.lit(0))).cast("long").alias(name))
