"""Event-table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table


def events_props_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with the integer ``k`` of its JSON properties (NULL when
    props is missing, not an object, lacks ``k`` or holds a non-integer)."""
    events = read_table(spark, data_dir, "events")
    # In an array before a second object: text after the first breaks the array.
    parts = F.from_json(F.concat(F.lit("["), "props", F.lit(', {"end": true}]')), "array<struct<k:bigint, end:boolean>>")
    whole = (F.size(parts) == 2) & F.get(parts, 1)["end"] & F.get(parts, 0)["end"].isNull()
    return events.select("event_id", "event_type", F.when(whole, F.get(parts, 0)["k"]).alias("k"))
