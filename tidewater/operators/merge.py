"""Keyed upserts into versioned tables.

``merge_latest`` keeps, per key, the row that is greatest by a list of
ordering columns (for daily feeds: the file date, then the record itself).
Taking a maximum is associative, commutative and idempotent, so merging
files one at a time, in several runs or all at once gives the same table,
and re-applying a file changes nothing.  The maximum is a partially
aggregated ``max(struct(...))``: no sort, and a key with many updates is
combined inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.store import TableStore


def latest_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` and then by the other
    columns (NULL lowest)."""
    key = list(key)
    rest = [c for c in rows.columns if c not in key and c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_winner")
    picked = rows.groupBy(*key).agg(winner)
    return picked.select(*key, *[F.col(f"_winner.{c}").alias(c) for c in [*order, *rest]]).select(*rows.columns)


def merge_latest(
    store: TableStore, name: str, updates: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge ``updates`` into table ``name`` of ``store`` and publish the
    result as a new version (the version read is never overwritten)."""
    current = store.read(name)
    rows = updates if current is None else current.unionByName(updates.select(*current.columns))
    return store.publish(name, latest_per_key(rows, key, order))
