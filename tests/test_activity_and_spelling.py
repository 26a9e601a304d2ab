"""Day summaries against exact counts, spelling suggestions against all pairs, day
folders read on demand, and smaller rules; all rows made up."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from tidewater.operators.spelling import SHORT, nearest_entries
from tidewater.plans.activity import SUMMARY, TABLE, activity, add_visits
from tidewater.plans.events import events_props_flatten
from tidewater.plans.incidents import day_traffic
from tidewater.plans.logs import dated_errors
from tidewater.sources.store import TableStore

VISIT = "visit_id long, user_id long, ts timestamp, received_at timestamp, amount double"


def test_summaries_grow_and_stay_within_their_error(spark, tmp_path):
    rng = random.Random(4)
    start = datetime(2024, 1, 1)
    rows = []
    for i in range(30_000):
        at = start + timedelta(days=rng.randint(0, 40) if i % 97 else 70, seconds=rng.randint(0, 86399))
        late = timedelta(days=rng.choice([0, 0, 0, 2]))
        rows.append((i, rng.randint(0, 3000), at, at + late, round(rng.lognormvariate(3, 1), 2) if i % 3 == 0 else None))
    store = TableStore(spark, "activity_test", str(tmp_path))
    seen = spark.createDataFrame(rows + rows[:3000], VISIT)
    for until in (start + timedelta(days=20), start + timedelta(days=90), start + timedelta(days=90)):
        add_visits(store, seen.where(F.col("received_at") <= F.lit(until)))
    assert len(store.versions(TABLE)) == 2  # the third load found nothing new

    got = {r["visit_date"]: r for r in activity(store.read_parts(TABLE, SUMMARY)).collect()}
    assert set(got) == {r[2].date() for r in rows}
    for day, row in got.items():
        for days in (1, 7, 28):
            exact = len({u for _, u, ts, _, _ in rows if timedelta(0) <= day - ts.date() < timedelta(days)})
            assert abs(row[f"users_{days}d"] - exact) <= max(2, 0.08 * exact)
        amounts = sorted(a for _, _, ts, _, a in rows if a is not None and timedelta(0) <= day - ts.date() < timedelta(28))
        rank = sum(a <= row["median_amount_28d"] for a in amounts)
        assert row["median_amount_28d"] in amounts and abs(rank - len(amounts) / 2) <= max(1, 0.03 * len(amounts))


def test_a_day_without_amounts_has_no_median(spark, tmp_path):
    store = TableStore(spark, "activity_none", str(tmp_path))
    assert activity(store.read_parts(TABLE, SUMMARY)).collect() == []
    at = datetime(2024, 1, 1, 12)
    add_visits(store, spark.createDataFrame([(1, 1, at, at, None)], VISIT))
    assert [tuple(r) for r in activity(store.read_parts(TABLE, SUMMARY)).collect()] == [(date(2024, 1, 1), 1, 1, 1, None)]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_nearest_entries_equal_all_pairs(spark):
    rng = random.Random(5)

    def changed(word):
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(word))
            word = rng.choice([word[:at] + rng.choice("abé😀") + word[at:], word[:at] + word[at + 1 :], word[:at] + "x" + word[at + 1 :]])
        return word

    entries = {"".join(rng.choice("abcé|") for _ in range(rng.choice([0, 1, 2, 3, 5, 8, SHORT - 1, SHORT, SHORT + 1, SHORT + 3, 60]))) for _ in range(120)}
    weights = {e: rng.randint(1, 3) for e in entries}
    words = {changed(rng.choice(sorted(entries))) for _ in range(250)} | {"", "nothing like it", "z" * 400}
    found = nearest_entries(spark.createDataFrame([(w,) for w in words], "word string"), spark.createDataFrame(list(weights.items()), "entry string, weight long"))
    want = set()
    for word in words:
        edits, _, entry = min((distance(word, e), -weights[e], e) for e in entries)
        want.add((word, entry, edits) if edits <= 2 else (word, None, None))
    assert set(map(tuple, found.collect())) == want


def test_search_keys_are_not_broadcast(spark, capsys):
    words, entries = (spark.sql(f"SELECT * FROM VALUES {rows}") for rows in ("('mitto') AS t(word)", "('mito', 3L) AS t(entry, weight)"))
    found = nearest_entries(words, entries)
    found.explain()
    assert "SortMergeJoin [key" in capsys.readouterr().out
    assert [tuple(r) for r in found.collect()] == [("mitto", "mito", 1)]


def test_only_wanted_days_are_read(spark, tmp_path):
    visits = spark.range(1000).select(F.col("id").alias("user_id"), F.lit(1.0).alias("amount"), F.date_add(F.lit(date(2024, 1, 1)), (F.col("id") % 50).cast("int")).alias("visit_date"))
    visits.write.partitionBy("visit_date").parquet(f"{tmp_path}/visits")
    spark.createDataFrame([(date(2024, 1, 3), 1), (date(2024, 1, 4), 2)], "visit_date date, place int").write.parquet(f"{tmp_path}/days")
    days = spark.read.parquet(f"{tmp_path}/days").where("place <= 1").select("visit_date")
    traffic = day_traffic(spark.read.parquet(f"{tmp_path}/visits"), days)
    assert [tuple(r) for r in traffic.collect()] == [(date(2024, 1, 3), 20, 20, 20, 20.0)]
    assert "dynamicpruning" in traffic._jdf.queryExecution().executedPlan().toString()


def test_times_of_errors_are_utc_in_any_session(spark):
    lines = ["2024-01-01 00:10:00 error [a] x", "2024-01-01 00:10:00 INFO [a] x", "2024-13-01 00:10:00 FATAL x", "ERROR: x", ""]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = dated_errors(spark.createDataFrame([(x,) for x in lines], "line string")).select(F.unix_seconds("ts"), "level").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in got] == [(1704067800, "ERROR")]


def test_props_must_be_one_object(spark, tmp_path):
    props = ['{"k": 1}', '{"k":1}] x', '{"k":1} x', '{"k":1},{"k":2}', '[{"k":1}]', '{"j":1}', '{"k":"1"}', "", None, '{"k":3, "end": 1}', "5"]
    spark.createDataFrame(list(enumerate(props)), "event_id int, props string").withColumn("event_type", F.lit("t")).write.parquet(f"{tmp_path}/events.parquet")
    got = {r.event_id: r.k for r in events_props_flatten(spark, str(tmp_path)).collect()}
    assert {i: k for i, k in got.items() if k is not None} == {0: 1, 9: 3}


def test_a_replaced_table_shows_its_new_columns(spark, tmp_path):
    store = TableStore(spark, "replaced_columns", str(tmp_path))
    store.publish("t", spark.range(2))
    store.publish("t", spark.range(3).withColumn("b", F.lit("x")))
    assert spark.table("replaced_columns.t").columns == ["id", "b"] and spark.table("replaced_columns.t").count() == 3
    assert store.read("t", store.versions("t")[0]).count() == 2  # the old version's files stay
