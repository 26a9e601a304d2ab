"""Streams that write each row once, compared with what is already in their table."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from tidewater.streaming import jobs
from tidewater.streaming.sinks import NewRowsSink, read_batches

ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "order_date", "ship_date", "quantity",
    "unit_price", "discount_pct", "total_amount", "payment_method", "order_status",
]


def deliver(spark, folder, rows, columns):
    spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(folder)


def test_new_rows_sink_can_repeat_a_batch(spark, tmp_path):
    sink = NewRowsSink(str(tmp_path / "table"), ["id"], lambda batch: F.lit(True))
    first = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "id INT, word STRING")
    second = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c")], "id INT, word STRING")
    for number, batch in [(0, first), (1, second), (1, second), (0, first)]:
        sink(batch, number)
    found = read_batches(spark, sink.path).orderBy("batch_id", "id").collect()
    assert [tuple(r) for r in found] == [(None, "b", 0), (1, "a", 0), (2, "c", 1)]


def test_order_ingest_keeps_no_second_copy_of_its_records(spark, tmp_path):
    landing, output = str(tmp_path / "landing"), str(tmp_path / "output")
    order = ("1", "7", "P3", "2024-03-01", "2024-03-04", "2", "$5.00", "0", "10", "card", "shipped")
    deliver(spark, landing, [order], ORDER_COLUMNS)
    assert jobs.orders_ingest_stream(spark, landing, output).count() == 1
    deliver(spark, landing, [order, ("2", *order[1:])], ORDER_COLUMNS)
    result = jobs.orders_ingest_stream(spark, landing, output)
    assert sorted(r["order_id"] for r in result.collect()) == ["1", "2"]
    assert not Path(output, "_checkpoint", "state").exists()


def visits(spark, folder, *rows):
    columns = "visit_id LONG, user_id LONG, ts STRING, received_at STRING, page STRING, amount DOUBLE, device STRING"
    found = spark.createDataFrame([(i, 1, ts, ts, "/home", None, "phone") for i, ts in rows], columns)
    times = {c: F.col(c).cast("timestamp") for c in ("ts", "received_at")}
    found.withColumns(times).coalesce(1).write.mode("append").parquet(folder)


def late_visits(spark, folder):
    """Made up: visit 3 arrives weeks late, visit 1 twice."""
    visits(spark, folder, (1, "2024-03-01 10:05:00"), (2, "2024-03-20 10:00:00"))
    visits(spark, folder, (4, "2024-03-21 10:00:00"))
    visits(spark, folder, (3, "2024-03-01 10:30:00"), (1, "2024-03-01 10:05:00"))


def test_late_page_views_count(spark, tmp_path):
    landing = str(tmp_path / "landing")
    late_visits(spark, landing)
    result = jobs.page_views_hourly_stream(spark, landing, str(tmp_path / "output"))
    views = {(r["page"], r["hour"]): r["views"] for r in result.withColumn("hour", F.col("window_start").cast("string")).collect()}
    assert views == {("/home", "2024-03-01 10:00:00"): 2, ("/home", "2024-03-20 10:00:00"): 1, ("/home", "2024-03-21 10:00:00"): 1}


def test_late_visits_stay_in_the_clean_table(spark, tmp_path):
    landing = str(tmp_path / "landing")
    late_visits(spark, landing)
    result = jobs.dedup_visits_stream(spark, landing, str(tmp_path / "output"))
    assert sorted(r["visit_id"] for r in result.collect()) == [1, 2, 3, 4]
