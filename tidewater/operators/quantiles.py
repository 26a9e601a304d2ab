"""Exact percentiles without funnelling the values through one task.

A global exact percentile in one aggregation merges a counter per distinct
value in a single final task.  Here the distinct values (with their counts,
partially aggregated) are range-partitioned into ``partitions`` sorted,
checkpointed slices; only the per-slice totals reach the driver (one number
per slice).  Each slice then finds the target ranks that fall inside it with
a running sum over its own rows, so no task holds more than one slice.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.workspace import cut_lineage


def _rank_finder(targets: dict[int, list[int]]):
    """``mapInPandas`` step: in slice ``_pid`` (rows sorted by value), the
    values at the given 0-based ranks within the slice."""

    def find(batches):
        import numpy as np
        import pandas as pd

        seen = 0
        pid = None
        found_pid, found_rank, found_value = [], [], []
        for batch in batches:
            if batch.empty:
                continue
            if pid is None:
                pid = int(batch["_pid"].iloc[0])
            wanted = targets.get(pid, [])
            ends = seen + np.cumsum(batch["_n"].to_numpy())
            for rank in wanted:
                if seen <= rank < ends[-1]:
                    i = int(np.searchsorted(ends, rank, side="right"))
                    found_pid.append(pid)
                    found_rank.append(rank)
                    found_value.append(float(batch["_v"].iloc[i]))
            seen = int(ends[-1])
        yield pd.DataFrame({"_pid": found_pid, "local_rank": found_rank, "value": found_value})

    return find


def exact_percentiles(df: DataFrame, column: str, probabilities: list[float], partitions: int = 64) -> list[float | None]:
    """Exact percentiles of the non-NULL values of ``column``, interpolating
    linearly between the two nearest ranks (rank p * (n - 1), 0-based).
    Returns one value per probability (NULL-like ``None`` when there are no
    values)."""
    values = df.select(F.col(column).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    slices = cut_lineage(
        values.groupBy("_v")
        .agg(F.count(F.lit(1)).alias("_n"))
        .repartitionByRange(partitions, "_v")
        .sortWithinPartitions("_v")
        .withColumn("_pid", F.spark_partition_id())
    )
    totals = sorted((r["_pid"], r["_rows"]) for r in slices.groupBy("_pid").agg(F.sum("_n").alias("_rows")).collect())
    n = sum(rows for _, rows in totals)
    if n == 0:
        return [None for _ in probabilities]

    starts, start = {}, 0
    for pid, rows in totals:
        starts[pid] = (start, rows)
        start += rows

    def locate(rank: int) -> tuple[int, int]:
        for pid, (first, rows) in starts.items():
            if first <= rank < first + rows:
                return pid, rank - first
        raise ValueError(f"rank {rank} outside 0..{n - 1}")

    wanted_ranks = set()
    for p in probabilities:
        h = p * (n - 1)
        wanted_ranks.update({math.floor(h), math.ceil(h)})
    targets: dict[int, list[int]] = {}
    for rank in wanted_ranks:
        pid, local = locate(rank)
        targets.setdefault(pid, []).append(local)

    schema = T.StructType(
        [
            T.StructField("_pid", T.IntegerType()),
            T.StructField("local_rank", T.LongType()),
            T.StructField("value", T.DoubleType()),
        ]
    )
    hits = slices.where(F.col("_pid").isin(list(targets))).mapInPandas(_rank_finder(targets), schema)
    found = {(r["_pid"], r["local_rank"]): r["value"] for r in hits.collect()}
    at = {rank: found[locate(rank)] for rank in wanted_ranks}
    out = []
    for p in probabilities:
        h = p * (n - 1)
        lo, hi = math.floor(h), math.ceil(h)
        out.append(at[lo] + (h - lo) * (at[hi] - at[lo]))
    return out
