"""Approximate jobs stay within their stated error against exact counts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidewater.functions import text as T
from tidewater.operators.sketches import approx_distinct_by, heavy_hitters
from tidewater.plans import logs, movies
from tidewater.sources.tables import read_table


def test_heavy_hitter_ips_bounds(spark, sf_dir):
    got = {r.ip: r.requests for r in logs.approx_heavy_hitter_ips(spark, sf_dir).collect()}
    lines = read_table(spark, sf_dir, "access_log")
    exact = {
        r.ip: r.n
        for r in lines.select(T.token(T.space_tokens("line"), 0).alias("ip")).groupBy("ip").count()
        .withColumnRenamed("count", "n").collect()
    }
    n = sum(exact.values())
    for ip, c in exact.items():
        if c >= 0.01 * n:
            assert ip in got
    for ip, est in got.items():
        assert exact[ip] >= 0.009 * n
        assert abs(est - exact[ip]) <= 0.001 * n


def test_heavy_hitters_on_a_skewed_stream(spark):
    rng = random.Random(1)
    # One item holds a third of the rows, a few hold 1-3%, the rest is noise.
    rows = ["hot"] * 30_000 + [f"warm{i}" for i in range(5) for _ in range(1_500)]
    rows += [f"cold{rng.randint(0, 50_000)}" for _ in range(62_500)]
    rng.shuffle(rows)
    df = spark.createDataFrame([(r,) for r in rows], "item string").repartition(8)
    got = {r.item: r["count"] for r in heavy_hitters(df, "item", share=0.01, max_error=0.0005).collect()}
    n = len(rows)
    assert {"hot", *[f"warm{i}" for i in range(5)]} <= set(got)
    assert abs(got["hot"] - 30_000) <= 0.0005 * n
    assert all(not k.startswith("cold") for k in got)


def test_approx_distinct_raters_error(spark, sf_dir):
    got = {r.movie_id: r.raters for r in movies.approx_distinct_raters(spark, sf_dir).collect()}
    ratings = read_table(spark, sf_dir, "ratings")
    exact = {r.movie_id: r.n for r in ratings.groupBy("movie_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert set(got) == set(exact)
    close = 0
    for m, n in exact.items():
        if n < 100:
            assert got[m] == n
        assert abs(got[m] - n) <= 0.15 * n
        close += abs(got[m] - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)


def test_approx_distinct_small_groups_exact(spark):
    rows = [(k, u) for k in range(5) for u in range(k * 30)] + [(9, None), (9, 1), (9, 1)]
    df = spark.createDataFrame(rows, "k bigint, u bigint")
    got = {r.k: r.n for r in approx_distinct_by(df, "k", "u", "n").collect()}
    assert got == {1: 30, 2: 60, 3: 90, 4: 120, 9: 1}
