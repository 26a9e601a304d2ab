"""Reports over the curated retail tables (customers, orders, products).

Curated tables are computed from the raw feeds by the curation rules of
``tidewater.plans.retail``.  Orders carry the customer id as digit text;
matching a customer means reading it as an integer.  Order rows are
aggregated per key before they meet the customer or product table, so the
joins see one row per key and a few very active customers cannot overload a
task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import sql_functions
from tidewater.operators.quantiles import exact_percentiles
from tidewater.plans.retail import curate_orders_df, curated
from tidewater.sources.tables import read_table
from tidewater.workspace import cut_lineage, run_dir

ORDER_STATUSES = ["Delivered", "Shipped", "Pending", "Cancelled", "Returned"]


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated(spark, data_dir, "orders")


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated(spark, data_dir, "customers")


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated(spark, data_dir, "products")


def _order_customer_key(orders: DataFrame) -> DataFrame:
    return orders.withColumn("_cid", F.col("customer_id").try_cast("bigint"))


def products_never_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    products = _products(spark, data_dir).select("product_id").distinct()
    ordered = _orders(spark, data_dir).select("product_id").distinct()  # best sellers would crowd one task
    return products.join(ordered, "product_id", "left_anti")


def discounted(price, rate: float | str = "0.10"):
    """``price`` reduced by ``rate``, rounded half up to cents.

    The factor is an exact decimal, so 54.05 less 10% is 48.645 and rounds
    to 48.65 (a binary double would give 48.6449... and 48.64)."""
    factor = Decimal(1) - Decimal(str(rate))
    return F.round(price * F.lit(factor), 2).cast("decimal(10,2)")


def product_discounted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated prices with the registered SQL function ``discounted_price``
    applied (10% off, rounded half up to cents)."""
    sql_functions.register(spark)
    products = _products(spark, data_dir)
    return products.selectExpr("product_id", "price", "discounted_price(price) AS discounted_price")


def describe_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev (sample), min, exact quartiles (linear
    interpolation) and max of order quantity, unit price and total amount.

    The moments and extremes are one partially-aggregated pass; the exact
    quartiles come from ``exact_percentiles``, which ranks values slice by
    slice instead of merging every distinct value in one task.
    """
    cols = ["quantity", "unit_price", "total_amount"]
    orders = cut_lineage(_orders(spark, data_dir).select(*[F.col(c).cast("double").alias(c) for c in cols]))
    moments = [("count", F.count), ("mean", F.avg), ("stddev", F.stddev_samp), ("min", F.min), ("max", F.max)]
    first = orders.agg(*[f(c).cast("double").alias(f"{name}_{c}") for name, f in moments for c in cols]).first()
    quartiles = {c: exact_percentiles(orders, c, [0.25, 0.5, 0.75]) for c in cols}
    rows = [(name, *[first[f"{name}_{c}"] for c in cols]) for name, _ in moments[:4]]
    rows += [(label, *[quartiles[c][i] for c in cols]) for i, label in enumerate(["25%", "50%", "75%"])]
    rows.append(("max", *[first[f"max_{c}"] for c in cols]))
    return spark.createDataFrame(rows, "summary string, quantity double, unit_price double, total_amount double")


def top_products_per_category_with_ties(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Products ranked by price within their category (equal prices share a
    rank), ranks up to ``top``.  The rank filter lets Spark cut each task's
    rows per category to the top ranks before the shuffle."""
    w = Window.partitionBy("category").orderBy(F.desc("price"))
    ranked = _products(spark, data_dir).select("category", "product_id", "price", F.rank().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= top).withColumn("rank", F.col("rank").cast("int"))


def _orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _order_customer_key(_orders(spark, data_dir))
        .where(F.col("_cid").isNotNull())
        .groupBy("_cid")
        .agg(F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_spent"))
    )


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per (customer_id, first_name, last_name), 0 for none."""
    customers = _customers(spark, data_dir).select("customer_id", "first_name", "last_name").distinct()
    per = _orders_per_customer(spark, data_dir)
    return customers.join(per, customers["customer_id"] == per["_cid"], "left").select(
        "customer_id", "first_name", "last_name", F.coalesce("_orders", F.lit(0)).alias("total_orders")
    )


def product_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _orders(spark, data_dir).groupBy("product_id").agg(F.count(F.lit(1)).alias("order_count"))


def products_to_restock(spark: SparkSession, data_dir: str) -> DataFrame:
    return _products(spark, data_dir).where(F.col("stock_quantity") < 1)


def top_revenue_products(spark: SparkSession, data_dir: str, top: int = 4) -> DataFrame:
    totals = _orders(spark, data_dir).groupBy("product_id").agg(F.sum("total_amount").alias("total"))
    return totals.orderBy(F.desc("total"), F.asc("product_id")).limit(top)


def customer_value_tiers(spark: SparkSession, data_dir: str, low: float = 200, high: float = 900) -> DataFrame:
    """'High' above ``high``, 'Medium' strictly between, else 'Low'."""
    totals = _orders(spark, data_dir).groupBy("customer_id").agg(F.sum("total_amount").alias("s"))
    tier = (
        F.when(F.col("s") > high, F.lit("High"))
        .when((F.col("s") > low) & (F.col("s") < high), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )
    return totals.select("customer_id", tier.alias("category"))


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = _customers(spark, data_dir).select("customer_id").distinct()
    ordered = _order_customer_key(_orders(spark, data_dir)).select(F.col("_cid").alias("customer_id")).distinct()
    return customers.join(ordered, "customer_id", "left_anti")


def customer_total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total order amount per curated customer id (0.00 without orders)."""
    customers = _customers(spark, data_dir).select("customer_id").distinct()
    per = _orders_per_customer(spark, data_dir)
    return customers.join(per, customers["customer_id"] == per["_cid"], "left").select(
        "customer_id", F.coalesce("_spent", F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("total_spent")
    )


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with customer and product attributes, days to ship and margin
    (left joins: unmatched orders keep NULLs, several matches repeat)."""
    orders = _order_customer_key(_orders(spark, data_dir))
    customers = _customers(spark, data_dir).select(F.col("customer_id").alias("_cid"), "last_name", "country")
    products = _products(spark, data_dir).select(F.col("product_id").alias("_pid"), "category", "cost")
    joined = orders.join(customers, "_cid", "left").join(products, orders["product_id"] == products["_pid"], "left")
    return joined.select(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "quantity",
        "total_amount",
        "last_name",
        "country",
        "category",
        "cost",
        F.datediff("ship_date", "order_date").alias("days_to_ship"),
        (F.col("total_amount") - F.col("quantity") * F.col("cost")).cast("decimal(22,2)").alias("margin"),
    )


def top_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """One largest order per customer id; ties: smaller integer order id,
    then later order date.  Filtering on row number 1 lets Spark keep one
    row per customer in every task before the shuffle."""
    w = Window.partitionBy("customer_id").orderBy(
        F.desc("total_amount"), F.col("order_id").try_cast("decimal(38,0)").asc(), F.desc("order_date"), F.asc("order_id")
    )
    ranked = _orders(spark, data_dir).withColumn("_n", F.row_number().over(w))
    return ranked.where(F.col("_n") == 1).select("customer_id", "order_id", "order_date", "total_amount")


def orders_pivot_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with one column per exact order status."""
    orders = _orders(spark, data_dir).withColumn("month", F.date_format("order_date", "yyyy-MM"))
    return orders.groupBy("month").pivot("order_status", ORDER_STATUSES).agg(F.sum("total_amount"))


def orders_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched (order, product) pairs per product category.

    Orders are first counted per product id, so the join with the product
    table sees one row per id whatever the best sellers' share."""
    per_product = _orders(spark, data_dir).groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    products = _products(spark, data_dir).select("product_id", "category")
    return per_product.join(products, "product_id").groupBy("category").agg(F.sum("_n").alias("orders"))


def order_line_text(orders: DataFrame) -> DataFrame:
    amount = F.col("total_amount").cast("decimal(38,2)").cast("string")
    return orders.select(F.concat_ws(",", "order_id", "customer_id", amount).alias("line"))


def export_order_lines_text(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write 'order_id,customer_id,total' lines as a text dataset (failing
    if it exists) and return them as read back."""
    target = output or run_dir(spark, "order_lines")
    order_line_text(_orders(spark, data_dir)).write.mode("errorifexists").text(target)
    return spark.read.text(target).withColumnRenamed("value", "line")


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of order amounts per payment method (rank error
    at most 1 / ``accuracy`` of the group size)."""
    q = F.percentile_approx("total_amount", [0.25, 0.5, 0.75], accuracy)
    per = _orders(spark, data_dir).groupBy("payment_method").agg(q.alias("_q"))
    return per.select(
        "payment_method",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p25", "p50", "p75"])],
    )


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated orders whose customer or product is missing from the curated
    tables, with which one ('customer', 'product' or 'both')."""
    orders = _order_customer_key(_orders(spark, data_dir))
    customer_ids = _customers(spark, data_dir).select(F.col("customer_id").alias("_cid"), F.lit(True).alias("_c")).distinct()
    product_ids = _products(spark, data_dir).select(F.col("product_id").alias("_pid"), F.lit(True).alias("_p")).distinct()
    joined = orders.join(customer_ids, "_cid", "left").join(
        product_ids, orders["product_id"] == product_ids["_pid"], "left"
    )
    no_c = F.col("_c").isNull()
    no_p = F.col("_p").isNull()
    missing = F.when(no_c & no_p, "both").when(no_c, "customer").when(no_p, "product")
    return joined.where(no_c | no_p).select("order_id", "customer_id", "product_id", missing.alias("missing"))


def customer_ids_in_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids (as integers) that occur in the raw customer and order feeds."""

    def ids(table: str) -> DataFrame:
        text = F.trim("customer_id")
        spelled = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
        return read_table(spark, data_dir, table).select(spelled.alias("customer_id")).where("customer_id is not null")

    return ids("raw_customers").intersect(ids("raw_orders"))


def orders_dropped_by_curation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order rows whose record fails a curation rule, repeats kept."""
    raw = read_table(spark, data_dir, "raw_orders")
    return curate_orders_df(raw).rejected.select(*raw.columns)


def customer_label(first: Column, last: Column, points: Column) -> Column:
    """'Name: Ada Moor, Points: 1200'; a NULL part prints as 'None'."""
    part = lambda c: F.coalesce(c.cast("string"), F.lit("None"))
    return F.concat(F.lit("Name: "), part(first), F.lit(" "), part(last), F.lit(", Points: "), part(points))


def customer_label_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per curated customer."""
    label = customer_label(F.col("first_name"), F.col("last_name"), F.col("loyalty_points"))
    return _customers(spark, data_dir).select("customer_id", label.alias("label"))


def customer_points_bands(spark: SparkSession, data_dir: str, medium: int = 1000, high: int = 2000) -> DataFrame:
    """Low, Medium or High band of each curated customer's loyalty points."""
    points = F.col("loyalty_points")
    band = F.when(points < medium, F.lit("Low")).when(points < high, F.lit("Medium")).otherwise(F.lit("High"))
    return _customers(spark, data_dir).select("customer_id", "loyalty_points", band.alias("band"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the customers of each first-order month who order again in
    later months.  Orders shrink to distinct (customer, month) first."""
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    active = cut_lineage(_orders(spark, data_dir).select("customer_id", month.alias("month")).distinct())
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    later = active.join(first, "customer_id").groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_later")).agg(F.count(F.lit(1)).alias("customers"))
    name = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return later.join(sizes, "cohort").select(
        name.alias("cohort_month"), "months_later", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention")
    )
