"""Jobs over small tables with hand-written rows and expected results."""

from __future__ import annotations

from datetime import datetime

import pytest

from tidewater.functions import cleaning
from tidewater.plans import events, logs, movies, people, posts, retail_reports
from tidewater.sources.store import TableStore
from tidewater.streaming import jobs


@pytest.fixture
def tables(spark, tmp_path):
    def write(name, rows, schema, parts=1):
        spark.createDataFrame(rows, schema).repartition(parts).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_people_over_30(spark, tables):
    given = [(1, "Ada", 40, "X"), (1, "Ada", 40, "X"), (2, None, None, None), (3, "Bo", 30, "Y"), (4, "Cy", 31, None)]
    got = rows(people.people_over_30(spark, tables("people", given, "person_id long, name string, age int, city string")))
    assert got == [(1, "Ada", 40.0, "X"), (2, "Unknown", 101 / 3, None), (4, "Cy", 31.0, None)]


def test_customer_ids_in_both_feeds(spark, tables):
    tables("raw_customers", [("0100",), (" 7 ",), ("C9",), (None,), ("5\n",)], "customer_id string")
    folder = tables("raw_orders", [("100",), ("7",), ("7",), ("5",), (None,)], "customer_id string")
    assert rows(retail_reports.customer_ids_in_both_feeds(spark, folder)) == [(100,), (7,)]


def test_customer_label_prints_nulls(spark):
    df = spark.createDataFrame([("Ada", "Moor", 1200), (None, "Moor", None)], "a string, b string, p int")
    labels = [r[0] for r in df.select(retail_reports.customer_label(df.a, df.b, df.p)).collect()]
    assert labels == ["Name: Ada Moor, Points: 1200", "Name: None Moor, Points: None"]


def test_hashtags_lateral_sql(spark, tables):
    folder = tables("posts", [(1, "#a b #a"), (2, None), (3, "x"), (1, "#a b #a")], "post_id long, text string")
    assert rows(posts.hashtags_lateral_sql(spark, folder)) == [(1, "#a")] * 4


def test_post_language_profile(spark, tables):
    given = [(1, "en", "ab cde ab"), (1, "en", "ab cde ab"), (2, "en", None), (3, None, "!")]
    folder = tables("posts", given, "post_id long, lang string, text string")
    assert rows(posts.post_language_profile(spark, folder)) == [("en", 2, 3, 2, 7 / 3, 3), (None, 1, 0, 0, None, None)]


def test_ratings_round_trip(spark, tables):
    given = [(1, 2, 3, 4), (1, 2, 3, 4), (5, 6, None, 7)]
    folder = tables("ratings", given, "user_id long, movie_id long, rating int, rated_at long")
    assert rows(movies.ratings_csv_round_trip(spark, folder)) == given


def test_access_log_survives_any_line(spark, tables):
    # Lines made up for this test, some broken on purpose.
    def line(day="05/Jan/2024", size="12"):
        return f'1.2.3.4 - - [{day}:10:00:00 +0000] "GET /a HTTP/1.1" 200 {size} "-" "agent"'

    given = [line(), line(size="-"), line(size="9" * 23), line(day="31/Feb/2024"), "", "\x00\x01 junk", '1.2.3.4 "GET']
    folder = tables("access_log", [(x,) for x in given], "line string")
    good = logs.access_log_parse_quarantine(spark, folder).collect()
    assert sorted(r["bytes"] or 0 for r in good) == [0, 12]
    bad = dict(spark.table(logs.log_store(spark, folder).qualified("access_log_quarantine")).collect())
    assert bad == {
        given[2]: "byte count out of range",
        given[3]: "no such time",
        "": "empty line",
        given[5]: "no request part",
        given[6]: "does not match the combined log format",
    }


def test_json_properties_with_text_after_the_object(spark, tables):
    given = [(1, '{"k":1}'), (2, '{"k":1} x'), (3, "[1]"), (4, None), (5, '{"k":1},{"k":2}'), (6, "{}")]
    folder = tables("events", [(i, "t", p) for i, p in given], "event_id long, event_type string, props string")
    assert rows(events.events_props_flatten(spark, folder)) == [(i, "t", 1 if i == 1 else None) for i in range(1, 7)]


def test_digits_end_at_the_end_of_the_text(spark):
    df = spark.createDataFrame([("123",), ("123\n",)], "x string")
    assert [r[0] for r in df.select(cleaning.ascii_digits("x")).collect()] == ["123", None]


def test_partition_values_stay_text_and_the_table_is_always_there(spark):
    store = TableStore(spark, "partition_types")
    for extra in ("01", "02"):
        df = spark.createDataFrame([(1, extra), (2, "09")], "n int, state string")
        assert rows(store.publish("t", df, partition_by=["state"])) == [(1, extra), (2, "09")]
        assert rows(spark.table(store.qualified("t"))) == [(1, extra), (2, "09")]


@pytest.mark.parametrize("order", [1, -1])
def test_streams_count_late_rows(spark, tables, tmp_path, order):
    given = [(i, datetime(2024, 1, 1 + i), "#Tag #tag") for i in range(6)][::order]
    for post in [*given, given[0]]:
        spark.createDataFrame([post], "post_id long, posted_at timestamp, text string").write.mode("append").parquet(f"{tmp_path}/in")
    got = jobs.trending_hashtags_stream(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert rows(got) == sorted([("#tag", p[1], 1) for p in given], key=str)
    for day in range(1, 7)[::order]:
        line = f"2024-01-0{day} 00:01:00 error [x] made up for this test"
        spark.createDataFrame([(line,)], "line string").write.mode("append").parquet(f"{tmp_path}/log")
    assert jobs.error_counts_stream(spark, f"{tmp_path}/log", f"{tmp_path}/counts").count() == 6
