"""Click-stream jobs over page views: sessions, running and rolling purchase
figures, next page, a day-partitioned export and distinct visitors.

Repeated deliveries of a view share a ``visit_id`` and are dropped first.
The per-user ordered computations are window functions partitioned by
``user_id`` and ordered by (ts, visit_id), which Spark evaluates after one
shuffle by user with a sort inside each partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.times import epoch_seconds, utc_date
from tidewater.operators.sequences import with_next, with_previous, with_running_count
from tidewater.operators.sketches import approx_distinct_by
from tidewater.sources.store import TableStore
from tidewater.sources.tables import read_table
from tidewater.workspace import input_tag, stored

VISIT_COLUMNS = ["visit_id", "user_id", "ts", "received_at", "page", "amount", "device"]


def distinct_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit once (repeated deliveries are identical rows)."""
    return read_table(spark, data_dir, "visits").dropDuplicates(["visit_id"])


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visits with an amount, with their UTC purchase date."""
    return (
        distinct_visits(spark, data_dir)
        .where(F.col("amount").isNotNull())
        .withColumn("purchase_date", utc_date("ts"))
    )


def sessionize(views: DataFrame, gap_minutes: int = 30, keep: Sequence[str] = ()) -> DataFrame:
    """Minutes since the user's previous view (0 for the first) and a 0-based
    session number that rises at every gap longer than ``gap_minutes``
    (gaps are measured in whole seconds).  Other columns to ``keep`` follow.

    Windows are partitioned by (user, UTC day) with the previous view and
    the break count carried across days (``operators.sequences``), so one
    very active user is spread over one task per day."""
    order = ["ts", "visit_id"]
    dated = views.select("visit_id", "user_id", "ts", epoch_seconds("ts").alias("_sec"), utc_date("ts").alias("_day"), *keep)
    dated = stored(dated, "sessions")  # read for rows, daily ends and daily totals
    with_prev = with_previous(dated, "user_id", "_day", order, "_sec", "_prev_sec")
    gap = F.coalesce((F.col("_sec") - F.col("_prev_sec")).cast("double"), F.lit(0.0))
    with_gap = with_prev.withColumn("_gap", gap)
    new_session = F.when(F.col("_gap") > gap_minutes * 60, 1).otherwise(0)
    numbered = with_running_count(with_gap, "user_id", "_day", order, new_session, "_session")
    return numbered.select(
        "visit_id",
        "user_id",
        "ts",
        (F.col("_gap") / 60).alias("minutes_since_prev"),
        F.col("_session").cast("int").alias("session"),
        *keep,
    )


def visit_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    return sessionize(distinct_visits(spark, data_dir), gap_minutes)


def ab_session_funnel(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of users with an even id ('A') and all others ('B') that get to the
    cart, then to the checkout and then to a purchase.

    Steps count in the order of the views.  A session's first cart view and last
    purchase are found by a partial aggregation; only checkout views are then held
    against them, so a session of any length needs no sort."""
    views = stored(sessionize(distinct_visits(spark, data_dir), gap_minutes, keep=["page", "amount"]), "funnel")
    at = F.struct("ts", "visit_id")
    session = ["user_id", "session"]
    ends = views.groupBy(*session).agg(
        F.min(F.when(F.col("page") == "/cart", at)).alias("cart"),
        F.max(F.when(F.col("amount").isNotNull(), at)).alias("purchase"),
    )
    checkouts = views.where("page = '/checkout'").select(*session, at.alias("checkout"))
    reached = (
        checkouts.join(ends.where("cart is not null"), session)
        .where("checkout > cart")
        .groupBy(*session)
        .agg(F.coalesce(F.max(F.col("purchase") >= F.col("checkout")), F.lit(False)).alias("bought"))
    )
    variant = F.when(F.col("user_id") % 2 == 0, "A").otherwise("B").alias("variant")
    counts = (
        ends.join(reached, session, "left")
        .groupBy(variant)
        .agg(
            F.count_if(F.col("session") == 0).alias("users"),  # everyone has a first session
            F.count(F.lit(1)).alias("sessions"),
            F.count("cart").alias("cart_sessions"),
            F.count("bought").alias("checkout_sessions"),
            F.count_if("bought").alias("purchase_sessions"),
        )
    )
    return counts.withColumn("conversion", F.col("purchase_sessions") / F.col("sessions"))


def _daily_purchases(purchases_df: DataFrame) -> DataFrame:
    """Purchase sum and count per (user, date): a partial aggregation, so a
    very active user becomes at most one row per day before any window."""
    return purchases_df.groupBy("user_id", "purchase_date").agg(
        F.sum("amount").alias("_day_sum"), F.count("amount").alias("_day_n")
    )


def running_purchase_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative purchase amount per user up to and including each date.

    The window runs over daily totals (one row per user and day), then each
    purchase takes its day's running total by a join on (user, date)."""
    bought = purchases(spark, data_dir)
    w = Window.partitionBy("user_id").orderBy("purchase_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = _daily_purchases(bought).select(
        "user_id", "purchase_date", F.sum("_day_sum").over(w).alias("running_total")
    )
    return bought.join(totals, ["user_id", "purchase_date"]).select(
        "visit_id", "user_id", "purchase_date", "amount", "running_total"
    )


def purchase_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase amount minus the user's previous purchase amount
    (windows per user and day, carried across days)."""
    bought = purchases(spark, data_dir).select("visit_id", "user_id", "ts", "amount", "purchase_date")
    with_prev = with_previous(bought, "user_id", "purchase_date", ["ts", "visit_id"], "amount", "prev_amount")
    return with_prev.select(
        "visit_id", "user_id", "amount", "prev_amount", (F.col("amount") - F.col("prev_amount")).alias("delta")
    )


def rolling_purchase_avg(spark: SparkSession, data_dir: str, preceding_days: int = 7) -> DataFrame:
    """Mean purchase amount over the purchase date and ``preceding_days``
    calendar days before it, per user.

    Daily sums and counts are windowed over a range of days (one row per
    user and day), then joined back to each purchase."""
    bought = purchases(spark, data_dir)
    day = F.unix_date("purchase_date")
    w = Window.partitionBy("user_id").orderBy(day).rangeBetween(-preceding_days, 0)
    means = _daily_purchases(bought).select(
        "user_id",
        "purchase_date",
        (F.sum("_day_sum").over(w) / F.sum("_day_n").over(w)).alias("rolling_avg"),
    )
    return bought.join(means, ["user_id", "purchase_date"]).select("visit_id", "user_id", "purchase_date", "rolling_avg")


def next_page_per_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page of the user's next view after each view (NULL for the last);
    windows per user and day, carried across days."""
    views = distinct_visits(spark, data_dir).select("visit_id", "user_id", "ts", "page", utc_date("ts").alias("_day"))
    return with_next(views, "user_id", "_day", ["ts", "visit_id"], "page", "next_page").select(
        "visit_id", "user_id", "page", "next_page"
    )


def publish_visits_by_day(spark: SparkSession, data_dir: str, read_back: bool = True) -> DataFrame | str:
    """Publish the distinct visits partitioned by UTC ``visit_date`` as a new
    version of table ``visits_by_day`` (replacing the previous export as the
    current table).  Returns it, or with ``read_back=False`` its folder.

    Rows are range-partitioned on (visit_date, visit_id) before the write,
    so each task writes one or a few day folders and a busy day is split
    over several tasks.
    """
    store = TableStore(spark, f"exports_{input_tag(data_dir)}")
    by_day = (
        distinct_visits(spark, data_dir)
        .withColumn("visit_date", utc_date("ts"))
        .repartitionByRange("visit_date", "visit_id")
    )
    return store.publish("visits_by_day", by_day, partition_by=["visit_date"], read_back=read_back)


def visits_partitioned_export(spark: SparkSession, data_dir: str, day: str = "2024-06-01") -> DataFrame:
    """Publish the visits by day and read back one day from that day's folder
    alone."""
    folder = publish_visits_by_day(spark, data_dir, read_back=False)
    day_folder = f"{folder}/visit_date={day}"
    try:
        rows = spark.read.option("basePath", folder).parquet(day_folder)
    except AnalysisException:
        rows = spark.read.parquet(folder).where(F.lit(False))
    return rows.where(F.col("visit_date") == F.lit(day).cast("date")).select(*VISIT_COLUMNS, "visit_date")


def approx_distinct_visitors_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per page (exact for small counts)."""
    return approx_distinct_by(read_table(spark, data_dir, "visits"), "page", "user_id", "visitors")
