"""Incremental state tables built from the daily retail files.

Each daily file is tagged with the date in its name.  Upserts keep, per key,
the record of the latest file (ties inside one file: the greatest record as
text); the customer history keeps every change as a dated version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.merge import merge_latest
from tidewater.sources.store import TableStore
from tidewater.sources.tables import read_table
from tidewater.workspace import input_tag, stored

CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "signup_date",
    "country", "state", "postal_code", "is_active", "loyalty_points", "source_file",
]
ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "order_date", "ship_date", "quantity",
    "unit_price", "discount_pct", "total_amount", "payment_method", "order_status", "source_file",
]


def file_date(source_file: str = "source_file"):
    """The yyyy-MM-dd date between the last '_' and '.csv' of a file name."""
    return F.try_to_date(F.regexp_extract(source_file, r"_([^_]*)\.csv$", 1), "yyyy-MM-dd")


def _store(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore(spark, f"state_{input_tag(data_dir)}")


def _files(df: DataFrame, files: Sequence[str] | None) -> DataFrame:
    return df if files is None else df.where(F.col("source_file").isin(list(files)))


def customer_updates(raw: DataFrame) -> DataFrame:
    """Raw customer rows with a digit id (spaces around allowed), keyed by
    the integer id (ids beyond BIGINT are no ids); all raw text kept, in table order, after the file date."""
    trimmed = F.trim("customer_id")
    return raw.where(trimmed.rlike(r"^[0-9]+\z") & trimmed.try_cast("bigint").isNotNull()).select(
        trimmed.try_cast("bigint").alias("id"),
        file_date().alias("file_date"),
        *[F.col(c) for c in CUSTOMER_COLUMNS],
    )


def customers_current_upsert(
    spark: SparkSession, data_dir: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Merge customer files (all, or the given ``files``) into the persistent
    current-state table and return one row per customer id."""
    updates = customer_updates(_files(read_table(spark, data_dir, "raw_customers"), files))
    merged = merge_latest(_store(spark, data_dir), "customers_current", updates, ["id"], ["file_date", *CUSTOMER_COLUMNS])
    return merged.select(F.col("id").alias("customer_id"), *[c for c in CUSTOMER_COLUMNS if c != "customer_id"])


def orders_latest_status(spark: SparkSession, data_dir: str, files: Sequence[str] | None = None) -> DataFrame:
    """Merge order files into the persistent order-status table and return
    each order's latest record."""
    raw = _files(read_table(spark, data_dir, "raw_orders"), files)
    updates = raw.where(F.col("order_id").rlike(r"^[0-9]+\z")).select(
        F.col("order_id").alias("key"), file_date().alias("file_date"), *[F.col(c) for c in ORDER_COLUMNS]
    )
    merged = merge_latest(_store(spark, data_dir), "orders_latest", updates, ["key"], ["file_date", *ORDER_COLUMNS])
    return merged.select("order_id", "customer_id", "product_id", "order_status", "source_file")


TRACKED = ["email", "phone", "loyalty_points"]


def _versions(observed: DataFrame) -> DataFrame:
    """Dated versions from one record per customer and file date: a new version
    starts whenever a tracked value changes.  Windows are per customer, who has at
    most one record a day."""
    by_time = Window.partitionBy("id").orderBy("file_date")
    tracked = F.struct(*TRACKED)
    changed = observed.withColumn("_changed", ~F.lag(tracked).over(by_time).eqNullSafe(tracked)).where("_changed")
    return changed.select(
        F.col("id").alias("customer_id"),
        *TRACKED,
        F.col("file_date").alias("valid_from"),
        F.lead("file_date").over(by_time).alias("valid_to"),
        F.row_number().over(by_time).cast("int").alias("version"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def customer_history_scd2(spark: SparkSession, data_dir: str, files: Sequence[str] | None = None) -> DataFrame:
    """Merge customer files (all, or the given ``files``) into the stored history of
    each customer's email, phone and loyalty points, and return it.

    ``valid_to`` is the start of the next version (null for the current one).  What
    each file said about a customer is stored beside the history, so a late file
    splits the version it falls into, and files may come in any order or again.
    Only the customers in the new files get their versions anew."""
    store = _store(spark, data_dir)
    updates = stored(customer_updates(_files(read_table(spark, data_dir, "raw_customers"), files)), "customer_updates")
    observed = merge_latest(store, "customer_observations", updates, ["id", "file_date"], CUSTOMER_COLUMNS)
    touched = updates.select("id").distinct()
    history = _versions(observed.join(touched, "id", "left_semi"))
    previous = store.read("customer_history")
    if previous is not None:
        history = previous.join(touched.withColumnRenamed("id", "customer_id"), "customer_id", "left_anti").unionByName(history)
    return store.publish("customer_history", history)
