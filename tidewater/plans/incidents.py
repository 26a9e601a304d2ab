"""What days with many application errors cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.times import utc_date
from tidewater.plans.logs import dated_errors
from tidewater.plans.visits import publish_visits_by_day
from tidewater.sources.tables import read_table
from tidewater.workspace import stored


def day_traffic(visits: DataFrame, days: DataFrame) -> DataFrame:
    """Views, visitors, purchases and revenue on each of a few ``days``
    (``visit_date``).  ``visits`` is partitioned by day: which folders are read is
    decided while the query runs, from the days it finds."""
    return (
        visits.join(F.broadcast(days), "visit_date")
        .groupBy("visit_date")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.count_distinct("user_id").alias("visitors"),
            F.count("amount").alias("purchases"),
            F.sum("amount").alias("revenue"),
        )
    )


def incident_day_traffic(spark: SparkSession, data_dir: str, days: int = 10) -> DataFrame:
    """Traffic on the ``days`` days with the most error lines (ties: the earlier),
    next to the same weekday a week before."""
    errors = dated_errors(read_table(spark, data_dir, "app_log")).groupBy(utc_date("ts").alias("incident_date")).agg(F.count(F.lit(1)).alias("error_lines"))
    place = F.row_number().over(Window.orderBy(F.desc("error_lines"), "incident_date"))  # a row per day
    worst = stored(errors.withColumn("place", place), "incidents").where(F.col("place") <= days)
    asked = worst.select(F.explode(F.array("incident_date", F.date_sub("incident_date", 7))).alias("visit_date")).distinct()
    traffic = stored(day_traffic(publish_visits_by_day(spark, data_dir), asked), "incidents")
    before = traffic.select(F.date_add("visit_date", 7).alias("incident_date"), F.col("views").alias("week_before_views"), F.col("revenue").alias("week_before_revenue"))
    joined = worst.join(traffic.withColumnRenamed("visit_date", "incident_date"), "incident_date", "left").join(before, "incident_date", "left")
    counts = ["views", "visitors", "purchases", "revenue", "week_before_views", "week_before_revenue"]
    return joined.select("incident_date", "error_lines", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
