"""Active users and typical purchases, from small summaries of each day.

A day's summary holds a HyperLogLog sketch of its users and a KLL sketch of its
purchase amounts: some KB, however many visits there were.  Sketches merge, so any
range of days is answered from the summaries.  Visits are summarised once, when they
arrive; a late visit adds another summary to its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.times import utc_date
from tidewater.sources.store import TableStore
from tidewater.sources.tables import read_table
from tidewater.workspace import input_tag

SUMMARY = "visit_date date, users binary, amounts binary, arrived timestamp"
USER_BITS = 12  # 1.6% standard error
AMOUNT_ITEMS = 400  # ranks within 0.7% in 99 of 100 cases
TABLE = "visit_summaries"


def add_visits(store: TableStore, visits: DataFrame) -> None:
    """Summarise the ``visits`` that arrived after those already summarised.
    Copies of a visit must arrive at the same time."""
    last = store.read_parts(TABLE, SUMMARY).agg(F.max("arrived")).first()[0]
    new = visits if last is None else visits.where(F.col("received_at") > F.lit(last))
    if new.isEmpty():
        return
    once = new.select("visit_id", "user_id", "ts", "received_at", "amount").dropDuplicates(["visit_id"])
    days = once.groupBy(utc_date("ts").alias("visit_date")).agg(
        F.hll_sketch_agg("user_id", USER_BITS).alias("users"),
        F.kll_sketch_agg_double("amount", AMOUNT_ITEMS).alias("amounts"),
        F.max("received_at").cast("timestamp").alias("arrived"),
    )
    store.add_part(TABLE, days)


def activity(summaries: DataFrame) -> DataFrame:
    """For every day with visits the users of the 1, 7 and 28 days that end with it,
    and the median amount of the 28 days."""
    asked = summaries.select("visit_date").distinct()
    near = summaries.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(27))))
    near = near.select(F.date_add("visit_date", F.col("back")).alias("visit_date"), "back", "users", "amounts").join(F.broadcast(asked), "visit_date")
    merged = near.groupBy("visit_date").agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("back") < days, F.col("users")))).alias(f"users_{days}d") for days in (1, 7, 28)],
        F.kll_merge_agg_double("amounts").alias("amounts"),
    )
    median = F.when(F.kll_sketch_get_n_double("amounts") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)))
    return merged.select("visit_date", "users_1d", "users_7d", "users_28d", median.alias("median_amount_28d"))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the newly arrived visits to the day summaries and report every day."""
    store = TableStore(spark, f"activity_{input_tag(data_dir)}")
    add_visits(store, read_table(spark, data_dir, "visits"))
    return activity(store.read_parts(TABLE, SUMMARY))
