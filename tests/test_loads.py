"""Delivered CSV files loaded by position, each once; files made up here."""

from __future__ import annotations

import csv
import uuid
from decimal import Decimal

import pytest

from tidewater.plans.product_files import load_products, rejected_products
from tidewater.sources.loads import loaded_files
from tidewater.sources.store import TableStore

ODD_NAMES = [" padded ", 'say "hi", now', "two\nlines", "old\rMac", "dos\r\nline", "back\\slash", '"', "\\\"", "tab\there", "ÉTÉ 日本", ",", "#x", "'"]


def deliver(folder, name, rows, header=("price", "whatever", "product_id")):
    with open(folder / name, "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator="\n", quoting=csv.QUOTE_ALL)
        writer.writerow(header)
        writer.writerows(rows)


@pytest.fixture
def namespace():
    return f"loads_{uuid.uuid4().hex[:8]}"


def test_each_file_is_loaded_once(spark, tmp_path, namespace):
    deliver(tmp_path, "first day.csv", [(f"P{i}", name, "1.5") for i, name in enumerate(ODD_NAMES)] + [("P1", "", ""), ("P1", "", "")])
    want = [(f"P{i}", name, Decimal("1.50"), "first day.csv") for i, name in enumerate(ODD_NAMES)] + 2 * [("P1", None, None, "first day.csv")]
    for _ in range(2):
        assert sorted(map(str, map(tuple, load_products(spark, str(tmp_path), namespace).collect()))) == sorted(map(str, want))

    prices = {" -2.345 ": "-2.35", "2.345": "2.35", "7.": "7.00", ".5": "0.50", "007": "7.00", "99999999.994": "99999999.99"}
    bad = ["$1", "1,5", "NULL", "1e3", "--1", ".", "-", "99999999.995", "1 2", " ", "٣"]
    deliver(tmp_path, "b+100% [2].csv", [("Q", None, p) for p in [*prices, *bad]])
    got = [tuple(r) for r in load_products(spark, str(tmp_path), namespace).where("product_id = 'Q'").collect()]
    assert sorted(map(str, got)) == sorted(str(("Q", None, Decimal(p), "b+100% [2].csv")) for p in prices.values())
    rejected = rejected_products(spark, namespace).collect()
    assert sorted(r.record[2] for r in rejected) == sorted(bad)
    assert {(r.source_file, r.reason) for r in rejected} == {("b+100% [2].csv", "cannot be read: price")}
    assert spark.table(f"{namespace}.products_loaded").count() == len(want) + len(prices)


def test_a_load_that_broke_off_is_repeated(spark, tmp_path, namespace):
    deliver(tmp_path, "a.csv", [("P1", "x", "1")])
    store = TableStore(spark, namespace)
    # The file is listed, but its rows were never completed.
    spark.createDataFrame([("a.csv", "a.csv", 1)], "name string, path string, bytes bigint").write.parquet(f"{store.location('products_loaded_files')}/version=1")
    spark.createDataFrame([("half",)], "product_id string").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        f"{store.location('products_loaded')}/version=1"
    )
    assert loaded_files(store, "products_loaded").count() == 0
    assert [r.product_id for r in load_products(spark, str(tmp_path), namespace).collect()] == ["P1"]
    assert [r.name for r in loaded_files(store, "products_loaded").collect()] == ["a.csv"]


def test_files_without_rows(spark, tmp_path, namespace):
    deliver(tmp_path, "empty.csv", [])
    deliver(tmp_path, "bad.csv", [("P1", "x", "free")])
    assert load_products(spark, str(tmp_path), namespace).collect() == []
    assert rejected_products(spark, namespace).count() == 1
