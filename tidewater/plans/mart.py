"""Sales mart: a denormalised order table by customer region, and its reports.

Customers give (customer_id, state, country) with gaps filled as
'Unknown'; orders give (order_id, customer_id, amount) with unreadable
amounts filled as 0.  Both sides are deduplicated and joined on the integer
customer id; the mart is written partitioned by state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import cleaning as C
from tidewater.sources.store import TableStore
from tidewater.sources.tables import read_table
from tidewater.workspace import input_tag


def _filled(c: str) -> Column:
    value = F.trim(F.col(c))
    return F.when(value.isNull() | (value == ""), F.lit("Unknown")).otherwise(value)


def mart_customers(raw_customers: DataFrame) -> DataFrame:
    return (
        raw_customers.select(
            C.parse_integer(F.trim("customer_id")).alias("customer_id"),
            _filled("state").alias("state"),
            _filled("country").alias("country"),
        )
        .where(F.col("customer_id").isNotNull())
        .distinct()
    )


def mart_orders(raw_orders: DataFrame) -> DataFrame:
    amount = F.regexp_replace("total_amount", r"\$", "").try_cast("decimal(12,2)")
    return raw_orders.select(
        "order_id",
        C.parse_integer(F.trim("customer_id")).alias("customer_id"),
        F.coalesce(amount, F.lit(0).cast("decimal(12,2)")).alias("amount"),
    ).distinct()


def build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart rows: one per joined (order, customer) pair."""
    customers = mart_customers(read_table(spark, data_dir, "raw_customers"))
    orders = mart_orders(read_table(spark, data_dir, "raw_orders"))
    return orders.join(customers, "customer_id").select("order_id", "customer_id", "state", "country", "amount")


def sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart partitioned by state as a new version of table
    ``sales_mart`` (replacing the previous one as the current table) and
    return it as read back.

    Rows are range-partitioned on (state, order_id) before the write: each
    task writes one or a few state folders, and a state holding a large
    share of the orders is split over several tasks instead of one.
    """
    store = TableStore(spark, f"marts_{input_tag(data_dir)}")
    mart = build_mart(spark, data_dir).repartitionByRange("state", "order_id")
    published = store.publish("sales_mart", mart, partition_by=["state"])
    return published.select("order_id", "customer_id", "state", "country", "amount")


def mart_sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = build_mart(spark, data_dir).groupBy("state").agg(F.sum("amount").alias("s"))
    return totals.select("state", F.round("s", 2).cast("decimal(22,2)").alias("total_sales")).orderBy(
        F.desc("total_sales"), F.asc("state")
    )


def mart_avg_order_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    means = build_mart(spark, data_dir).groupBy("country").agg(F.avg("amount").alias("a"))
    return means.select("country", F.round("a", 2).cast("decimal(16,2)").alias("avg_sales"))


def mart_top_customers(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    totals = build_mart(spark, data_dir).groupBy("customer_id").agg(
        F.sum("amount").cast("decimal(22,2)").alias("total_spent")
    )
    return totals.orderBy(F.desc("total_spent"), F.asc("customer_id")).limit(top)
