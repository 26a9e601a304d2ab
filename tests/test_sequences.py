"""Day-split neighbours and running counts equal the per-key windows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators.sequences import with_next, with_previous, with_running_count


def _rows():
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1, 22, 0, 0)
    rows = []
    vid = 0
    # One busy user over many days (crossing midnight), users with one row,
    # equal timestamps (ties go by id) and gaps of several days.
    for user, n in ((1, 300), (2, 1), (3, 40), (4, 2)):
        t = start
        for _ in range(n):
            t = t + dt.timedelta(seconds=rng.choice([0, 5, 1800, 1801, 3600 * 5, 86400 * 3]))
            vid += 1
            rows.append((vid if rng.random() > 0.1 else 10_000 - vid, user, t, rng.randint(0, 9)))
    return rows


def test_equal_to_per_key_windows(spark):
    df = spark.createDataFrame(_rows(), "id bigint, user bigint, ts timestamp, v int").withColumn(
        "day", F.to_date("ts")
    )
    order = ["ts", "id"]
    w = Window.partitionBy("user").orderBy(*order)
    flag = F.when(F.col("v") > 6, 1).otherwise(0)
    want = df.select(
        "id",
        F.lag("v").over(w).alias("prev"),
        F.lead("v").over(w).alias("next"),
        F.sum(flag).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("count"),
    )
    got = with_previous(df, "user", "day", order, "v", "prev")
    got = with_next(got, "user", "day", order, "v", "next")
    got = with_running_count(got, "user", "day", order, flag, "count").select("id", "prev", "next", "count")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
