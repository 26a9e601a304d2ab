"""Recommendations equal a plain Python computation over the same ratings."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from math import sqrt

import pytest

from tidewater.operators import joins
from tidewater.plans import movies


def expected(rows, k, near, support):
    latest = {}
    for user, movie, rating, at in rows:
        if rating is not None and (user, movie) not in latest or rating is not None and (at, rating) > latest[user, movie]:
            latest[user, movie] = (at, rating)
    by_user = defaultdict(dict)
    for (user, movie), (_, rating) in latest.items():
        by_user[user][movie] = rating
    both = defaultdict(list)
    for rated in by_user.values():
        for a in rated:
            for b in rated:
                if a != b:
                    both[a, b].append((rated[a], rated[b]))
    lists = defaultdict(list)
    for (a, b), xy in both.items():
        if len(xy) > support:
            score = sum(x * y for x, y in xy) / (sqrt(sum(x * x for x, _ in xy)) * sqrt(sum(y * y for _, y in xy)))
            lists[a].append((-Decimal(str(score)).quantize(Decimal("0.000001"), ROUND_HALF_UP), -len(xy), b))
    want = set()
    for user, rated in by_user.items():
        votes = defaultdict(Decimal)
        for movie, rating in rated.items():
            for score, _, other in sorted(lists[movie])[:near]:
                if other not in rated:
                    votes[other] -= score * rating
        for rank, (vote, movie) in enumerate(sorted((-v, m) for m, v in votes.items())[:k], 1):
            want.add((user, movie, float(-vote), rank))
    return want


@pytest.mark.parametrize("broadcast", [True, False])
def test_recommendations(spark, tmp_path, monkeypatch, broadcast):
    rng = random.Random(8)
    # Movie 1 is rated by nearly everyone; few values make many ties.
    rows = [(u, m, rng.choice([1, 3, 3, 5, None]), rng.randint(1, 3)) for u in range(60) for m in {1, *rng.sample(range(2, 25), 7)}]
    rows += rng.choices(rows, k=30) + [(u, m, 4, 2) for u, m, _, _ in rng.choices(rows, k=30)] + [(99, 500, 5, 1)]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long").write.parquet(f"{tmp_path}/ratings.parquet")
    if not broadcast:
        monkeypatch.setattr(joins, "measured_size", lambda df: (10**12, 10**12))
    got = movies.user_movie_recommendations(spark, str(tmp_path), k=4, neighbours_per_movie=3, min_support=5).collect()
    assert {tuple(r) for r in got} == expected(rows, 4, 3, 5) and len(got) > 100
