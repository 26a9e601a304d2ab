"""Upserts applied file by file, re-applied, equal the all-at-once result."""

from __future__ import annotations

import random
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tidewater.plans import sql as reference
from tidewater.plans import upserts


def _copy(small_dir: str, scratch: str, table: str) -> str:
    target = tempfile.mkdtemp(prefix="upsert-input-", dir=scratch)
    src = Path(small_dir) / f"{table}.parquet"
    if src.is_dir():
        shutil.copytree(src, Path(target) / src.name)
    else:
        shutil.copy(src, Path(target) / src.name)
    return target


def _files_in_date_order(spark, data_dir, table):
    rows = spark.read.parquet(f"{data_dir}/{table}.parquet").select("source_file").distinct().collect()
    return sorted((r.source_file for r in rows), key=lambda f: (f.rsplit("_", 1)[-1], f))


def test_customers_file_by_file(spark, small_dir, scratch):
    data_dir = _copy(small_dir, scratch, "raw_customers")
    files = _files_in_date_order(spark, data_dir, "raw_customers")
    half = len(files) // 2
    for f in files[:half]:
        upserts.customers_current_upsert(spark, data_dir, [f])
    upserts.customers_current_upsert(spark, data_dir, files[half:])
    result = upserts.customers_current_upsert(spark, data_dir, files[:1])
    assert_same(result, duck(data_dir), reference.load("customers_current_upsert"))


def test_orders_in_two_runs_and_repeated(spark, small_dir, scratch):
    data_dir = _copy(small_dir, scratch, "raw_orders")
    files = _files_in_date_order(spark, data_dir, "raw_orders")
    upserts.orders_latest_status(spark, data_dir, files[::2])
    upserts.orders_latest_status(spark, data_dir, files[1::2])
    result = upserts.orders_latest_status(spark, data_dir, files[-1:])
    assert_same(result, duck(data_dir), reference.load("orders_latest_status"))


def test_history_from_files_in_any_order(spark, small_dir, scratch):
    data_dir = _copy(small_dir, scratch, "raw_customers")
    files = _files_in_date_order(spark, data_dir, "raw_customers")
    random.Random(3).shuffle(files)
    for batch in (files[:1], files[1:20], files[10:40], files[40:]):
        result = upserts.customer_history_scd2(spark, data_dir, batch)
    assert_same(result, duck(data_dir), reference.load("customer_history_scd2"))


def test_a_late_file_splits_a_version(spark, tmp_path):
    def record(day, email):  # made up for this test
        return ("5", email, "1", "2", f"customers_2024-01-0{day}.csv")

    rows = [record(1, "a@x.example"), record(2, "b@x.example"), record(3, "a@x.example"), record(5, "a@x.example")]
    raw = spark.createDataFrame(rows, "customer_id string, email string, phone string, loyalty_points string, source_file string")
    missing = [c for c in upserts.CUSTOMER_COLUMNS if c not in raw.columns]
    raw.withColumns({c: F.lit("x") for c in missing}).write.parquet(f"{tmp_path}/raw_customers.parquet")
    on_time = [rows[i][-1] for i in (0, 2, 3)]
    before = upserts.customer_history_scd2(spark, str(tmp_path), on_time).collect()
    assert [(r.valid_from.day, r.valid_to, r.is_current) for r in before] == [(1, None, True)]
    after = upserts.customer_history_scd2(spark, str(tmp_path), [rows[1][-1]]).orderBy("version").collect()
    assert [(r.email[0], r.valid_from.day, r.valid_to and r.valid_to.day) for r in after] == [("a", 1, 2), ("b", 2, 3), ("a", 3, None)]
