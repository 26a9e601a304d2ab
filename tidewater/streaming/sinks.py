"""Restart-safe sinks for Structured Streaming queries.

``BatchFolderSink`` is a ``foreachBatch`` writer: the rows of micro-batch
``n`` go to ``<path>/batch_id=<n>``, written in overwrite mode.  A batch that
is re-run after a failure rewrites the same folder, so nothing is counted
twice.

``NewRowsSink`` leaves out what earlier micro-batches have written, so its folders
together hold each row once.  The written table itself tells what is a repeat; there
is no second copy of it in a state store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchFolderSink:
    """``prepare`` reduces each micro-batch before it is written."""

    def __init__(self, path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path.rstrip("/")
        self.prepare = prepare

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.write(self.prepare(batch) if self.prepare else batch, batch_id)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(self.folder(batch_id))


class NewRowsSink(BatchFolderSink):
    """Writes one row per ``key``, in the first micro-batch that has it.

    ``near`` takes a micro-batch and returns the condition that earlier rows must
    meet to be copies of its rows, such as a range of times.  Only that part of the
    table is read, so a batch costs no more when the table has a long history.  Null
    keys count as equal."""

    def __init__(
        self,
        path: str,
        key: Sequence[str],
        near: Callable[[DataFrame], Column],
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(path, prepare)
        self.key = list(key)
        self.near = near

    def write(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            earlier = read_batches(batch.sparkSession, self.path).where(F.col("batch_id") < batch_id)
            earlier = earlier.where(self.near(batch)).select(*self.key)
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"earlier.{c}")) for c in self.key]
            batch = batch.alias("new").join(earlier.alias("earlier"), same, "left_anti")
        super().write(batch.dropDuplicates(self.key), batch_id)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
