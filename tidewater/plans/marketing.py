"""Whom to address and what to offer: customer scores and linked products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.numbering import number_rows
from tidewater.operators.similarity import common_raters
from tidewater.plans.retail import curated
from tidewater.plans.warehouse import sales_warehouse_load
from tidewater.workspace import stored

GRADES = 5


def grade(df: DataFrame, column: str) -> Column:
    """1 to ``GRADES`` by the share of rows with a strictly lower value.

    A grade begins above the value at one place in the sorted column.  Only these
    few values are looked up; equal values always get the same grade."""
    rows = df.count()
    places = [-(-step * rows // GRADES) - 1 for step in range(1, GRADES)]
    placed = number_rows(df.select(column), [], [F.asc(column)], "_place").where(F.col("_place").isin(places))
    limits = {r["_place"]: r[column] for r in placed.collect()}
    return sum((F.when(F.col(column) > F.lit(limits[p]), 1).otherwise(0) for p in places if p in limits), F.lit(1)).cast("int")


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordering customer, scored by latest order, number of orders and
    amount, after loading the warehouse."""
    orders = sales_warehouse_load(spark, data_dir).where("customer_id is not null")
    customers = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"), F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(20,2)").alias("amount")
    )
    customers = stored(customers, "customer_scores")
    scores = {"recency": "last_order", "frequency": "orders", "monetary": "amount"}
    return customers.select("*", *[grade(customers, column).alias(score) for score, column in scores.items()])


def products_bought_together(spark: SparkSession, data_dir: str, min_customers: int = 5) -> DataFrame:
    """Ordered pairs of products that at least ``min_customers`` customers bought,
    with confidence and lift.

    Products with fewer buyers are left out before pairs are made.  Customers with
    very many products make no pairs that nobody else has (``operators.similarity``)."""
    bought = stored(curated(spark, data_dir, "orders").select("customer_id", "product_id").distinct(), "baskets")
    everyone = bought.select("customer_id").distinct().count()
    buyers = stored(bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") >= min_customers), "baskets")
    baskets = bought.join(buyers, "product_id").select(F.col("customer_id").alias("user_id"), F.col("product_id").alias("movie_id"), F.lit(1).alias("rating"))
    pairs = stored(common_raters(baskets, min_customers), "product_pairs")
    ways = [F.struct(F.col(a).alias("product_id"), F.col(b).alias("other_product_id"), F.col("num_pairs").alias("customers")) for a, b in (("movie1", "movie2"), ("movie2", "movie1"))]
    both = pairs.select(F.inline(F.array(*ways))).join(buyers, "product_id").join(buyers.toDF("other_product_id", "other_buyers"), "other_product_id")
    return both.select(
        "product_id",
        "other_product_id",
        "customers",
        (F.col("customers") / F.col("buyers")).alias("confidence"),
        (F.col("customers") * F.lit(float(everyone)) / (F.col("buyers") * F.col("other_buyers"))).alias("lift"),
    )
