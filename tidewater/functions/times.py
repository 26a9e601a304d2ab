"""Time rules that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.cleaning import col_


def epoch_seconds(c: str | Column) -> Column:
    """Whole UTC epoch seconds of a timestamp (with or without time zone)."""
    return F.unix_seconds(col_(c).cast("timestamp"))


def utc_floor(c: str | Column, seconds: int) -> Column:
    """Start of the ``seconds``-long UTC window holding the timestamp."""
    s = epoch_seconds(c)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(epoch_seconds(c) / 86400).cast("int"))
