"""Approximate aggregates for large data: distinct counts and heavy hitters.

Both run as ordinary distributed aggregations; no task or the driver ever
holds more than a bounded summary per group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.workspace import cut_lineage


def approx_distinct_by(
    df: DataFrame,
    key: str,
    value: str,
    out: str,
    rsd: float = 0.02,
    exact_below: int = 200,
) -> DataFrame:
    """Estimated number of distinct ``value`` per ``key``.

    One HyperLogLog++ aggregation gives every estimate.  Groups whose
    estimate is below ``exact_below`` are then counted exactly: their rows
    are picked with a semi join on those keys and counted with a two-level
    (distinct, then count) aggregation.  Small groups are therefore exact and
    large ones cost one sketch per task and key.
    """
    approx = cut_lineage(df.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias("_approx")))
    small_keys = approx.where(F.col("_approx") < exact_below).select(key)
    exact = (
        df.join(small_keys, key, "left_semi")
        .select(key, value)
        .where(F.col(value).isNotNull())
        .distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    joined = approx.join(exact, key, "left")
    small = F.col("_approx") < exact_below
    return joined.select(
        key,
        F.when(small, F.coalesce(F.col("_exact"), F.lit(0))).otherwise(F.col("_approx")).cast("bigint").alias(out),
    )


def _frequent_items_summary(capacity: int):
    """Per-task Misra-Gries summary of the ``item`` column of Arrow batches.

    Each batch is counted exactly, merged into the running summary, and the
    summary is cut back to ``capacity`` counters by subtracting the
    (capacity+1)-th largest count.  Every count is then an undercount by at
    most n / (capacity + 1) for the n rows the task saw.  Emits the surviving
    counters and one row (``item`` NULL, ``is_total`` true) with n.
    """

    def summarise(batches):
        import pandas as pd

        summary = pd.Series(dtype="int64")
        seen = 0
        null_count = 0
        for batch in batches:
            items = batch["item"]
            seen += len(items)
            null_count += int(items.isna().sum())
            counts = items.dropna().value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame(
            {
                "item": list(summary.index) + [None],
                "count": list(summary.to_numpy(dtype="int64")) + [seen],
                "is_total": [False] * len(summary) + [True],
            }
        )
        if null_count:
            out = pd.concat(
                [out, pd.DataFrame({"item": [None], "count": [null_count], "is_total": [False]})],
                ignore_index=True,
            )
        yield out

    return summarise


def heavy_hitters(df: DataFrame, column: str, share: float, max_error: float) -> DataFrame:
    """Items of ``column`` holding at least ``share`` of the rows.

    Each task keeps a frequent-items summary with ceil(1 / max_error)
    counters, so memory is bounded however many distinct items there are.
    Summaries are summed per item (at most that many rows per task reach
    the shuffle), which undercounts by at most ``max_error`` × N in total.
    Items whose summed count is at least (share - max_error) × N are
    reported, so every item at ``share`` or above is found and none below
    share - 2 × max_error is.  Returns (item, count); NULL is an item of its
    own only if it is frequent.
    """
    capacity = int(math.ceil(1.0 / max_error))
    schema = T.StructType(
        [
            T.StructField("item", df.schema[column].dataType),
            T.StructField("count", T.LongType()),
            T.StructField("is_total", T.BooleanType()),
        ]
    )
    summaries = df.select(F.col(column).alias("item")).mapInPandas(_frequent_items_summary(capacity), schema)
    # A few rows per task: kept, so that the input is read once for both results.
    merged = cut_lineage(summaries.groupBy("is_total", "item").agg(F.sum("count").alias("count")))
    total = merged.where("is_total").agg(F.sum("count")).scalar()
    counters = merged.where(~F.col("is_total"))
    return (
        counters.where(F.col("count") >= (share - max_error) * total)
        .select(F.col("item").alias("item"), F.col("count").cast("bigint").alias("count"))
    )
