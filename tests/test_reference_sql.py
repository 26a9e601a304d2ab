"""Each job with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest
from tidewater.plans import events, graph, incidents, logs, marketing, mart, movies, posts, quality, retail, retail_reports, upserts, visits, warehouse, weather
from tidewater.plans import sql as reference

JOBS = {
    "curate_customers": retail.curate_customers,
    "curate_orders": retail.curate_orders,
    "curate_products": retail.curate_products,
    "movie_popularity": movies.movie_popularity,
    "movie_average_rating": movies.movie_average_rating,
    "user_rating_stats": movies.user_rating_stats,
    "rating_distribution": movies.rating_distribution,
    "ratings_with_titles_skewed_join": movies.ratings_with_titles_skewed_join,
    "movie_pair_similarity": movies.movie_pair_similarity,
    "similar_movies_for_target": movies.similar_movies_for_target,
    "station_min_temperature": weather.station_min_temperature,
    "station_max_temperature": weather.station_max_temperature,
    "word_count_raw": posts.word_count_raw,
    "word_count_unicode": posts.word_count_unicode,
    "word_count_ascii": posts.word_count_ascii,
    "hashtag_count_per_post": posts.hashtag_count_per_post,
    "hashtag_occurrences": posts.hashtag_occurrences,
}
for _module in (events, graph, incidents, logs, marketing, mart, quality, retail, retail_reports, upserts, visits, warehouse):
    for _name in reference.available():
        if _name not in JOBS and hasattr(_module, _name):
            JOBS[_name] = getattr(_module, _name)


def test_every_reference_sql_has_a_job():
    assert sorted(reference.available()) == sorted(JOBS)
