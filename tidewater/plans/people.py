"""Cleaning the list of people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table
from tidewater.workspace import cut_lineage


def people_over_30(spark: SparkSession, data_dir: str, age: float = 30) -> DataFrame:
    """Distinct people older than ``age``.  Missing ages become the mean age of
    the distinct rows, missing names 'Unknown'."""
    people = cut_lineage(read_table(spark, data_dir, "people").select("person_id", "name", "age", "city").distinct())
    mean = people.agg(F.avg("age")).first()[0]
    filled = people.select(
        "person_id",
        F.coalesce("name", F.lit("Unknown")).alias("name"),
        F.coalesce(F.col("age").cast("double"), F.lit(mean).cast("double")).alias("age"),
        "city",
    )
    return filled.where(F.col("age") > age)
