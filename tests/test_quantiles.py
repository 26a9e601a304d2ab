"""Exact percentiles match numpy's linear interpolation on built rows."""

from __future__ import annotations

import random

import numpy as np

from tidewater.operators.quantiles import exact_percentiles

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0, 0.333]


def test_matches_numpy_with_repeats_nulls_and_nan(spark):
    rng = random.Random(11)
    values = [float(rng.choice([1, 2, 2, 3, 50, 7.5, -4])) for _ in range(500)] + [rng.random() * 100 for _ in range(300)]
    rows = [(v,) for v in values] + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "x double")
    for partitions in (1, 3, 16):
        got = exact_percentiles(df, "x", PROBS, partitions=partitions)
        want = np.percentile(values, [p * 100 for p in PROBS], method="linear")
        assert np.allclose(got, want), (partitions, got, want)


def test_single_value_and_empty(spark):
    one = spark.createDataFrame([(4.0,)], "x double")
    assert exact_percentiles(one, "x", [0.25, 0.5]) == [4.0, 4.0]
    empty = spark.createDataFrame([(None,)], "x double")
    assert exact_percentiles(empty, "x", [0.5]) == [None]
