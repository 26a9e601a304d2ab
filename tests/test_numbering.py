"""Row numbers within groups equal a plain sort, one large group included."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidewater.operators.numbering import number_rows


@pytest.mark.parametrize("group", [["kind"], []])
def test_positions_equal_a_sort(spark, group):
    rng = random.Random(4)
    rows = [(rng.choice(["big"] * 8 + ["b", "c", None]), rng.randint(-50, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "kind string, score int, id long")
    got = {r.id: r.position for r in number_rows(df, group, [F.desc("score"), F.asc("id")]).collect()}
    groups = defaultdict(list)
    for kind, score, i in rows:
        groups[kind if group else 0].append((-score, i))
    want = {i: n for members in groups.values() for n, (_, i) in enumerate(sorted(members))}
    assert got == want


def test_no_rows(spark):
    df = spark.createDataFrame([], "kind string, id long")
    assert number_rows(df, ["kind"], [F.asc("id")]).collect() == []
