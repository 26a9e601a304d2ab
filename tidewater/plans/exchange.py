"""Orders handed to partners as nested JSON, and such deliveries loaded back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.nesting import flatten
from tidewater.operators.numbering import number_rows
from tidewater.plans.retail import curated
from tidewater.sources.files import read_json
from tidewater.workspace import run_dir

ITEM = ["product_id", "quantity", "unit_price", "discount_pct", "total_amount"]
LIST_ORDERS = 1000
DOCUMENT = (
    "customer_id string, orders array<struct<order_id:string, order_date:date, ship_date:date, payment_method:string, order_status:string, "
    "item:struct<product_id:string, quantity:int, unit_price:decimal(10,2), discount_pct:double, total_amount:decimal(10,2)>>>"
)


def write_order_documents(orders: DataFrame, customers: DataFrame, path: str) -> None:
    """One JSON document per customer with its orders, more if it has over
    ``LIST_ORDERS``.  Those of ``customers`` (``customer_id``) that never ordered
    get a document with an empty list."""
    numbered = number_rows(orders, ["customer_id"], [F.asc("order_id"), F.asc("order_date")], "_place")
    order = F.struct("order_id", "order_date", "ship_date", "payment_method", "order_status", F.struct(*ITEM).alias("item"))
    lists = numbered.groupBy("customer_id", F.expr(f"_place div {LIST_ORDERS}")).agg(F.collect_list(order).alias("orders"))
    idle = customers.select("customer_id").distinct().join(orders, "customer_id", "left_anti")
    lists.select("customer_id", "orders").unionByName(idle.withColumn("orders", F.array().cast(lists.schema["orders"].dataType))).write.json(path)


def nested_orders_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated orders as nested documents and return the rows that
    loading them gives: every order, and one row per customer without any."""
    path, orders = run_dir(spark, "order_documents"), curated(spark, data_dir, "orders")
    write_order_documents(orders, curated(spark, data_dir, "customers").select(F.col("customer_id").cast("string")), path)
    return flatten(read_json(spark, path, DOCUMENT)).select(*orders.columns)
