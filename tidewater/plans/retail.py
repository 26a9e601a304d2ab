"""Retail ETL: curate three raw daily feeds and publish them as tables.

The raw feeds (customers, orders, products) arrive as text: every column is a
string, exactly as read from CSV with a header.  Curation applies the
cleansing rules column by column in a single projection, keeps each distinct
cleaned record once and drops records with any value that failed its rule.
Rows that fail are kept aside, with the names of the failing columns as the
reason, so nothing disappears silently.

Dirty values are read with ``try_cast``-style rules and never raise, so one
bad row cannot fail a job over a whole day's files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import cleaning as C
from tidewater.sources.store import TableStore
from tidewater.sources.tables import read_table
from tidewater.workspace import cut_lineage, input_tag


@dataclass
class Curated:
    """Result of curating one feed."""

    table: DataFrame
    rejected: DataFrame


def _curate(raw: DataFrame, rules: list[tuple[str, Column]], stage: bool = False) -> Curated:
    """Apply ``rules`` (output column, expression over raw columns).

    ``table``: distinct cleaned rows without NULL.
    ``rejected``: the raw rows with a NULL after cleaning, plus ``reason``
    listing the columns that failed.  With ``stage`` the cleaned rows are kept
    in the checkpoint folder, so that a job that needs both cleans once.
    """
    names = [name for name, _ in rules]
    cleaned = raw.select(
        *[F.col(c).alias(f"raw_{c}") for c in raw.columns],
        *[expr.alias(name) for name, expr in rules],
    )
    failed = F.array_compact(F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in names]))
    flagged = cleaned.withColumn("_failed", failed)
    flagged = cut_lineage(flagged) if stage else flagged
    table = flagged.where(F.size("_failed") == 0).select(*names).distinct()
    rejected = flagged.where(F.size("_failed") > 0).select(
        *[F.col(f"raw_{c}").alias(c) for c in raw.columns],
        F.concat(F.lit("invalid or missing: "), F.array_join("_failed", ", ")).alias("reason"),
    )
    return Curated(table, rejected)


def customer_rules() -> list[tuple[str, Column]]:
    t = C.trim_spaces
    return [
        ("customer_id", C.parse_integer("customer_id", "bigint")),
        ("first_name", t("first_name")),
        ("last_name", t("last_name")),
        ("email", C.keep_if_matches(t("email"), C.EMAIL_PATTERN)),
        ("phone", C.keep_if_matches(t("phone"), C.PHONE_PATTERN)),
        ("signup_date", C.iso_date_slashes("signup_date")),
        ("country", t("country")),
        ("state", t("state")),
        ("postal_code", t("postal_code")),
        ("is_active", C.strict_boolean("is_active")),
        ("loyalty_points", C.clamp_negative(C.parse_integer("loyalty_points", "int"))),
    ]


def order_rules() -> list[tuple[str, Column]]:
    return [
        ("order_id", C.ascii_digits("order_id")),
        ("customer_id", C.ascii_digits("customer_id")),
        ("product_id", C.keep_if_matches("product_id", C.PRODUCT_ID_PATTERN)),
        ("order_date", C.iso_date_slashes("order_date")),
        ("ship_date", C.iso_date_slashes("ship_date")),
        ("quantity", C.clamp_negative(C.parse_integer("quantity", "int"))),
        ("unit_price", C.money_strip_dollar("unit_price")),
        ("discount_pct", C.parse_number("discount_pct")),
        ("total_amount", C.money_strip_dollar("total_amount")),
        ("payment_method", F.col("payment_method")),
        ("order_status", F.col("order_status")),
    ]


def product_rules() -> list[tuple[str, Column]]:
    t = C.trim_spaces
    return [
        ("product_id", C.keep_if_matches("product_id", C.PRODUCT_ID_PATTERN)),
        ("product_name", t("product_name")),
        ("category", t("category")),
        ("brand", t("brand")),
        ("price", C.money_strip_dollar("price")),
        ("cost", C.money_strip_dollar("cost")),
        ("stock_quantity", C.clamp_negative(C.parse_integer("stock_quantity", "int"))),
        ("weight_kg", C.clamp_negative_double(C.parse_number("weight_kg"))),
        ("created_date", C.iso_date_slashes("created_date")),
        ("is_active", C.strict_boolean("is_active")),
    ]


def curate_customers_df(raw: DataFrame, stage: bool = False) -> Curated:
    return _curate(raw, customer_rules(), stage)


def curate_orders_df(raw: DataFrame, stage: bool = False) -> Curated:
    return _curate(raw, order_rules(), stage)


def curate_products_df(raw: DataFrame, stage: bool = False) -> Curated:
    return _curate(raw, product_rules(), stage)


CURATORS = {
    "customers": ("raw_customers", curate_customers_df),
    "orders": ("raw_orders", curate_orders_df),
    "products": ("raw_products", curate_products_df),
}


def curated(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """The curated table of ``feed`` computed from the raw input (not read
    from a published table)."""
    table, curate = CURATORS[feed]
    return curate(read_table(spark, data_dir, table)).table


def retail_store(spark: SparkSession, data_dir: str) -> TableStore:
    """Namespace of the published retail tables for one input location."""
    return TableStore(spark, f"retail_{input_tag(data_dir)}")


def publish_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Curate ``feed``, publish the curated table and its rejected rows, and
    return the published table as read back."""
    table, curate = CURATORS[feed]
    result = curate(read_table(spark, data_dir, table), stage=True)
    store = retail_store(spark, data_dir)
    store.publish(f"{feed}_rejected", result.rejected)
    return store.publish(feed, result.table)


def curate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the raw customer feed and publish the ``customers`` table."""
    return publish_feed(spark, data_dir, "customers")


def curate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the raw order feed and publish the ``orders`` table."""
    return publish_feed(spark, data_dir, "orders")


def curate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the raw product feed and publish the ``products`` table."""
    return publish_feed(spark, data_dir, "products")


def retail_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily job: curate and publish the three feeds, read the
    published tables back and reconcile row counts.

    One row per table: raw rows read, rows published, rows rejected (invalid
    or repeated), column count, and whether the published table holds
    exactly the curated rows.
    """
    store = retail_store(spark, data_dir)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {store.namespace}")
    reports = []
    for feed, (table, curate) in CURATORS.items():
        raw = read_table(spark, data_dir, table)
        result = curate(raw, stage=True)
        store.publish(f"{feed}_rejected", result.rejected)
        written = Observation(f"{feed}_curated_rows")
        published = store.publish(feed, result.table.observe(written, F.count(F.lit(1)).alias("rows")))
        curated_rows = written.get["rows"]
        counts = (
            raw.agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit("source").alias("kind"), "n")
            .unionByName(
                spark.table(store.qualified(feed))
                .agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit("target").alias("kind"), "n")
            )
            .agg(
                F.max(F.when(F.col("kind") == "source", F.col("n"))).alias("source_rows"),
                F.max(F.when(F.col("kind") == "target", F.col("n"))).alias("target_rows"),
            )
        )
        reports.append(
            counts.select(
                F.lit(feed).alias("table_name"),
                "source_rows",
                "target_rows",
                (F.col("source_rows") - F.col("target_rows")).alias("rejected_rows"),
                F.lit(len(published.columns)).alias("column_count"),
                (F.col("target_rows") == F.lit(curated_rows)).alias("matches"),
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per arrived daily file across the three feeds.

    ``file_date`` is the date between the last '_' and '.csv' of the file
    name.  One partial aggregation per feed; the result has one row per file.
    """
    parts = []
    for feed, table in (("customers", "raw_customers"), ("orders", "raw_orders"), ("products", "raw_products")):
        counts = read_table(spark, data_dir, table).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            counts.select(
                F.lit(feed).alias("feed"),
                "source_file",
                F.try_to_date(F.regexp_extract("source_file", r"_([^_]*)\.csv$", 1), "yyyy-MM-dd").alias("file_date"),
                "rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
