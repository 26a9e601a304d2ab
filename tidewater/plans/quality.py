"""Data-quality jobs over the raw retail feeds: repairing values instead of
dropping rows, lenient money parsing, typo snapping, rule violation counts,
duplicate detection and imputation."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tidewater.functions import cleaning as C
from tidewater.operators.spelling import nearest_entries
from tidewater.sources.tables import RETAIL_FEEDS, read_table
from tidewater.workspace import stored

# Fixed category vocabulary of the product catalogue, in priority order.
CATEGORY_VOCABULARY = ["Electronics", "Furniture", "Office Supplies", "Home & Kitchen", "Toys", "Sports", "Books"]

# Country spellings (dots and accents removed, lower case) and their codes.
COUNTRY_CODES = {"usa": "US", "us": "US", "united states": "US", "canada": "CA", "ca": "CA", "mexico": "MX"}

# Date layouts accepted when repairing dates, tried in this order.
DATE_FORMATS = ["yyyy-MM-dd", "yyyy/MM/dd", "dd-MM-yyyy", "MM/dd/yyyy"]


@pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC normal form (Arrow-batched)."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


@pandas_udf(StringType())
def strip_accents(values: pd.Series) -> pd.Series:
    """Text with combining marks removed after canonical decomposition."""

    def strip(v):
        if not isinstance(v, str):
            return v
        return "".join(ch for ch in unicodedata.normalize("NFD", v) if not unicodedata.combining(ch))

    return values.map(strip)


def common_clean(c: str | Column) -> Column:
    """NFC, control characters removed, whitespace trimmed, null tokens
    ('NULL', 'N/A', empty; any case) to NULL."""
    return C.null_tokens(C.trim_whitespace(C.remove_control_chars(nfc(C.col_(c)))))


def country_code(c: Column) -> Column:
    key = F.lower(F.regexp_replace(strip_accents(c), r"\.", ""))
    mapped = F.element_at(F.create_map(*[F.lit(x) for kv in COUNTRY_CODES.items() for x in kv]), key)
    return F.coalesce(mapped, c)


def standardize_customer_rows(raw: DataFrame) -> DataFrame:
    clean = {c: common_clean(c) for c in raw.columns}

    def name(c: str) -> Column:
        return F.initcap(C.collapse_whitespace(clean[c]))

    return raw.select(
        C.parse_integer(clean["customer_id"]).alias("customer_id"),
        name("first_name").alias("first_name"),
        name("last_name").alias("last_name"),
        F.lower(clean["email"]).alias("email"),
        clean["phone"].alias("phone"),
        C.first_matching_date(clean["signup_date"], DATE_FORMATS).alias("signup_date"),
        country_code(clean["country"]).alias("country"),
        F.upper(clean["state"]).alias("state"),
        clean["postal_code"].alias("postal_code"),
        C.lenient_boolean(clean["is_active"]).alias("is_active"),
        C.parse_integer(clean["loyalty_points"], "int").alias("loyalty_points"),
        clean["source_file"].alias("source_file"),
    )


def standardize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw customer row, repaired rather than dropped."""
    return standardize_customer_rows(read_table(spark, data_dir, "raw_customers"))


def parse_product_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw price and cost text with leniently parsed amounts."""
    products = read_table(spark, data_dir, "raw_products")
    return products.select(
        "product_id",
        F.col("price").alias("price_text"),
        C.parse_money_lenient("price").alias("price"),
        F.col("cost").alias("cost_text"),
        C.parse_money_lenient("cost").alias("cost"),
    )


def snap_category_typos(
    spark: SparkSession, data_dir: str, vocabulary: list[str] | None = None, max_edits: int = 2
) -> DataFrame:
    """Each distinct raw category with the nearest vocabulary entry (within
    ``max_edits`` edits) and its edit distance."""
    raw = read_table(spark, data_dir, "raw_products").select(F.col("category").alias("raw_category"))
    distinct = raw.where(F.col("raw_category").isNotNull()).distinct()
    entry, distance = C.nearest_vocabulary_entry("raw_category", vocabulary or CATEGORY_VOCABULARY, max_edits)
    return distinct.select("raw_category", entry.alias("category"), distance.cast("int").alias("distance"))


ORDER_RULES = ["quantity_not_positive", "discount_out_of_range", "ship_before_order", "negative_amount"]


def surname_typo_suggestions(spark: SparkSession, data_dir: str, min_customers: int = 2, max_edits: int = 2) -> DataFrame:
    """For every surname with fewer than ``min_customers`` customers the nearest
    one that has as many."""
    rows = standardize_customer_rows(read_table(spark, data_dir, "raw_customers")).where("last_name is not null")
    customers = rows.groupBy(F.lower("last_name").alias("surname")).agg(F.count_distinct("customer_id").alias("customers"))
    customers = stored(customers, "surnames")
    shared = customers.where(F.col("customers") >= min_customers).toDF("entry", "weight")
    rare = customers.where(F.col("customers") < min_customers).select(F.col("surname").alias("word"))
    return nearest_entries(rare, shared, max_edits).withColumnRenamed("word", "surname")


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per text column of ``df``: ``rows``, ``missing`` ones, and of the
    other values the number of ``distinct_values``, the most frequent with its count,
    and the ``max_length``.  Values are counted first, so that a column's few frequent
    ones are added up where they are read."""
    cells = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in df.columns])))
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    missing = F.col("value").isNull() | F.upper(F.trim("value")).isin("", "NULL", "N/A")
    known = F.when(~missing, F.struct((-F.col("n")).alias("n"), "value"))
    profile = counts.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("missing"),
        F.count(known).alias("distinct_values"),
        F.min(known).alias("top"),
        F.coalesce(F.max(F.when(~missing, F.length("value"))), F.lit(0)).alias("max_length"),
    )
    top = [F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_count")]
    return profile.select("column_name", "rows", "missing", "distinct_values", *top, "max_length")


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of the three raw retail feeds."""
    profiles = [profile_columns(read_table(spark, data_dir, table)).select(F.lit(feed).alias("feed"), "*") for feed, table in RETAIL_FEEDS.items()]
    return reduce(DataFrame.unionByName, profiles)


def validate_order_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order rows breaking each value rule (all four rules reported)."""
    orders = read_table(spark, data_dir, "raw_orders")
    quantity = C.parse_integer("quantity", "int")
    discount = C.parse_number("discount_pct")
    ordered = C.iso_date_slashes("order_date")
    shipped = C.iso_date_slashes("ship_date")
    unit = C.decimal_text(F.regexp_replace("unit_price", r"\$", ""))
    total = C.decimal_text(F.regexp_replace("total_amount", r"\$", ""))
    checks = {
        "quantity_not_positive": quantity <= 0,
        "discount_out_of_range": (discount < 0) | (discount > 100),
        "ship_before_order": shipped < ordered,
        "negative_amount": (unit < 0) | (total < 0),
    }
    counts = orders.agg(*[F.count_if(F.coalesce(checks[r], F.lit(False))).alias(r) for r in ORDER_RULES])
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in ORDER_RULES])
    return counts.select(F.inline(rows))


def duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised emails found on more than one raw customer row."""
    email = F.lower(C.trim_whitespace("email"))
    customers = read_table(spark, data_dir, "raw_customers").select(email.alias("email"))
    counts = (
        customers.where(F.col("email").isNotNull() & (F.col("email") != "") & (F.col("email") != "null"))
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    return counts.where(F.col("occurrences") > 1)


def customer_points_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw customer rows with missing points set to the mean points
    and missing first names set to 'Unknown'."""
    rows = read_table(spark, data_dir, "raw_customers").distinct()
    with_points = rows.select(
        "customer_id", "first_name", C.parse_integer("loyalty_points").cast("double").alias("points")
    )
    mean = with_points.agg(F.avg("points")).first()[0]
    return with_points.select(
        "customer_id",
        F.coalesce("first_name", F.lit("Unknown")).alias("first_name"),
        F.coalesce("points", F.lit(mean).cast("double")).alias("loyalty_points"),
    )
