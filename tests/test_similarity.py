"""Item similarity: blocked heavy users give exactly the brute-force pairs."""

from __future__ import annotations

import math
import random
from itertools import combinations

from tidewater.operators.similarity import common_raters, cosine_pairs, cosine_pairs_with, latest_ratings


def _ratings():
    rng = random.Random(7)
    rows = []
    # One very active user (rates every movie), a few light ones, a user
    # whose ratings are all NULL, repeated rows and a re-rating.
    for m in range(1, 41):
        rows.append((1, m, rng.randint(1, 5), 100))
    for u in range(2, 12):
        for m in rng.sample(range(1, 41), 6):
            rows.append((u, m, rng.randint(1, 5), 100))
    rows.append((12, 3, None, 100))
    rows.append((2, rows[41][1], 1, 50))
    rows.extend(rows[40:44])
    rows.append((1, 1, 5, 200))
    return rows


def _brute(rows):
    latest = {}
    for u, m, r, t in rows:
        if r is None:
            continue
        key = (u, m)
        if key not in latest or (t, r) > latest[key]:
            latest[key] = (t, r)
    by_user = {}
    for (u, m), (_, r) in latest.items():
        by_user.setdefault(u, {})[m] = r
    sums = {}
    for movies in by_user.values():
        for a, b in combinations(sorted(movies), 2):
            x, y = movies[a], movies[b]
            s = sums.setdefault((a, b), [0, 0, 0, 0])
            s[0] += x * y
            s[1] += x * x
            s[2] += y * y
            s[3] += 1
    out = {}
    for k, (xy, xx, yy, n) in sums.items():
        d = math.sqrt(xx) * math.sqrt(yy)
        out[k] = (0.0 if d == 0 else xy / d, n)
    return out


def _frame(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int, rated_at bigint")


def _as_dict(df):
    return {(r.movie1, r.movie2): (round(r.score, 9), r.num_pairs) for r in df.collect()}


def test_blocked_pairs_equal_brute_force(spark):
    rows = _ratings()
    want = {k: (round(v[0], 9), v[1]) for k, v in _brute(rows).items()}
    effective = latest_ratings(_frame(spark, rows))
    for block_rows in (3, 7, 1_000_000):
        assert _as_dict(cosine_pairs(effective, block_rows=block_rows)) == want


def test_heavy_user_is_spread_over_many_join_keys(spark):
    from pyspark.sql import functions as F

    from tidewater.operators.similarity import _blocks_per_user

    effective = latest_ratings(_frame(spark, _ratings()))
    blocked = _blocks_per_user(effective, block_rows=5).where(F.col("user_id") == 1)
    nb = blocked.select("_nb").distinct().collect()
    assert [r._nb for r in nb] == [8]
    assert blocked.select("_blk").distinct().count() > 1


def test_pairs_with_target(spark):
    rows = _ratings()
    want = {(b if a == 1 else a): v for (a, b), v in _brute(rows).items() if 1 in (a, b)}
    got = cosine_pairs_with(latest_ratings(_frame(spark, rows)), 1).collect()
    assert {r.similar_movie_id: (round(r.score, 9), r.num_pairs) for r in got} == {
        k: (round(v[0], 9), v[1]) for k, v in want.items()
    }


def test_common_raters_equal_brute_force(spark):
    rows = _ratings() + [(u, m, 4, 100) for u in (20, 21, 22) for m in range(u - 10, 41)]
    effective = latest_ratings(_frame(spark, rows)).cache()
    for least in (1, 2, 4, 6):
        want = {k: n for k, (_, n) in _brute(rows).items() if n >= least}
        found = common_raters(effective, least).collect()
        assert want and len(found) == len(want)
        assert {(r.movie1, r.movie2): r.num_pairs for r in found} == want


def test_pairs_are_dealt_by_their_number(spark, monkeypatch):
    from pyspark.sql import functions as F

    from tidewater.operators import similarity

    rows = _ratings()
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 30)
    pairs = cosine_pairs(latest_ratings(_frame(spark, rows))).cache()
    per_task = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == len(_brute(rows)) and len(per_task) > 20 and max(per_task) < 90
