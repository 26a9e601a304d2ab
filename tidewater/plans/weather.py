"""Weather-station extremes, in the table's own units (tenths of a degree)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

MISSING_VALUE = -9999.0


def _readings(spark: SparkSession, data_dir: str, obs_type: str) -> DataFrame:
    weather = read_table(spark, data_dir, "weather")
    return weather.where(
        (F.col("obs_type") == obs_type) & F.col("value").isNotNull() & (F.col("value") != MISSING_VALUE)
    )


def station_min_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest TMIN reading per station, missing markers skipped."""
    return _readings(spark, data_dir, "TMIN").groupBy("station_id").agg(F.min("value").alias("min_value"))


def station_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest TMAX reading per station, missing markers skipped."""
    return _readings(spark, data_dir, "TMAX").groupBy("station_id").agg(F.max("value").alias("max_value"))
