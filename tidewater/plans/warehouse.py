"""The sales warehouse: customer and product dimensions and an order fact table.

The order feed repeats rows and re-sends an order whenever its state changes, and
some orders name customers or products that no clean record describes.  The fact
table holds every clean order once, in its latest state; a reference that fails is
null there, and the order is listed in ``broken_references``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import skew_safe_join
from tidewater.plans.retail import customer_rules, order_rules, product_rules
from tidewater.plans.upserts import CUSTOMER_COLUMNS, ORDER_COLUMNS
from tidewater.sources.store import TableStore
from tidewater.sources.tables import read_table
from tidewater.workspace import input_tag, stored

PRODUCT_COLUMNS = [
    "product_id", "product_name", "category", "brand", "price", "cost",
    "stock_quantity", "weight_kg", "created_date", "is_active", "source_file",
]


def latest_clean(raw: DataFrame, rules: list[tuple[str, Column]], columns: list[str], key: str, seen: Observation) -> DataFrame:
    """One cleaned row per ``key``: of the rows without a null after cleaning, that
    of the latest file (ties: the greatest raw record).  ``seen`` counts the raw and
    the clean rows on the way."""
    names = [name for name, _ in rules]
    order = F.struct("source_file", *[c for c in columns if c != "source_file"]).alias("_order")
    rows = raw.select(order, *[rule.alias(name) for name, rule in rules]).withColumn("_clean", F.greatest(*[F.col(n).isNull() for n in names]) == F.lit(False))
    rows = rows.observe(seen, F.count(F.lit(1)).alias("source_rows"), F.count_if("_clean").alias("clean_rows")).where("_clean")
    latest = rows.groupBy(F.col(key).alias("_key")).agg(F.max(F.struct("_order", F.struct(*names).alias("row"))).alias("_latest"))
    return latest.select("_latest.row.*")


def _known(facts: DataFrame, dimension: DataFrame, column: str, found: str) -> DataFrame:
    """``facts`` with ``found``: its ``column`` if the dimension has it, else null."""
    ids = dimension.select(F.col(column).alias("_id"), F.col(column).alias(found))
    return skew_safe_join(facts, ids, "_id", how="left").drop("_id")


def sales_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and return its fact table, one row per order.

    Publishes ``customers``, ``products``, ``orders``, ``broken_references`` (orders
    with the ids that failed) and ``load_report`` (rows read, clean and loaded per
    table).  A second run over the same feeds gives the same tables."""
    store = TableStore(spark, f"warehouse_{input_tag(data_dir)}")
    feeds = {
        "customers": ("raw_customers", customer_rules(), CUSTOMER_COLUMNS, "customer_id"),
        "products": ("raw_products", product_rules(), PRODUCT_COLUMNS, "product_id"),
        "orders": ("raw_orders", order_rules(), ORDER_COLUMNS, "order_id"),
    }
    counts, tables = {name: Observation(f"warehouse_{name}") for name in feeds}, {}
    for name, (table, rules, columns, key) in feeds.items():
        tables[name] = stored(latest_clean(read_table(spark, data_dir, table), rules, columns, key, counts[name]), f"warehouse_{name}")

    orders = tables["orders"].withColumn("_id", F.col("customer_id").try_cast("bigint"))
    orders = _known(orders, tables["customers"], "customer_id", "known_customer")
    orders = stored(_known(orders.withColumn("_id", F.col("product_id")), tables["products"], "product_id", "known_product"), "warehouse_orders")
    facts = orders.select(
        "order_id",
        F.col("known_customer").alias("customer_id"),
        F.col("known_product").alias("product_id"),
        "order_date", "quantity", "total_amount", "order_status",
    )
    broken = orders.where("known_customer is null or known_product is null").select(
        "order_id",
        F.when(F.col("known_customer").isNull(), F.col("customer_id")).alias("unknown_customer_id"),
        F.when(F.col("known_product").isNull(), F.col("product_id")).alias("unknown_product_id"),
    )
    loaded = {
        "customers": store.publish("customers", tables["customers"]),
        "products": store.publish("products", tables["products"]),
        "orders": store.publish("orders", facts),
    }
    store.publish("broken_references", broken)
    report = [(name, counts[name].get["source_rows"], counts[name].get["clean_rows"], table.count()) for name, table in loaded.items()]
    store.publish("load_report", spark.createDataFrame(report, "table_name string, source_rows long, clean_rows long, target_rows long"))
    return loaded["orders"]


def slow_selling_stock(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` stocked products that sold the fewest units, after loading the
    warehouse; of equal ones those with the most money in stock."""
    sold = sales_warehouse_load(spark, data_dir).groupBy("product_id").agg(F.sum("quantity").alias("units_sold"))
    products = TableStore(spark, f"warehouse_{input_tag(data_dir)}").read("products").where("stock_quantity > 0")
    stock = products.join(sold, "product_id", "left").select(
        "product_id",
        "product_name",
        F.coalesce("units_sold", F.lit(0)).alias("units_sold"),
        "stock_quantity",
        (F.col("stock_quantity") * F.col("cost")).cast("decimal(21,2)").alias("stock_value"),
    )
    return stock.orderBy("units_sold", F.desc("stock_value"), "product_id").limit(k)
