"""Where jobs keep what they write: published tables, checkpoints, exports.

Everything lives under one *data root* on storage that every executor can
reach.  The root is taken from the session, in this order:

1. ``tidewater.data.dir``          (set it explicitly on a cluster)
2. ``spark.checkpoint.dir``        (the cluster's shared checkpoint folder)
3. ``spark.sql.warehouse.dir``     + ``/tidewater``

Reliable checkpoints (``DataFrame.checkpoint``) go to the session's checkpoint
directory; when none is configured one is set under the data root.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

DATA_DIR_CONF = "tidewater.data.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def data_root(spark: SparkSession) -> str:
    """Root folder for everything the jobs write."""
    explicit = _conf(spark, DATA_DIR_CONF)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = _conf(spark, "spark.checkpoint.dir")
    if checkpoint:
        return checkpoint.rstrip("/") + "/tidewater"
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return warehouse.rstrip("/") + "/tidewater"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, configuring one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    target = configured or data_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and return it.

    Used by iterative jobs so the plan does not grow with each round, and by
    jobs that overwrite a table they also read.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def input_tag(path: str) -> str:
    """Short stable tag for an input location, used to keep the state of
    jobs over different inputs apart."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:10]


def run_id() -> str:
    """Unique, time-ordered id for one run of a job."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{data_root(spark)}/runs/{job}/{run_id()}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder of ``job`` and read it back.

    Like ``cut_lineage``, but compact and split anew when read.  Used where
    several steps need the same rows, or where rows must not change if a task
    runs again."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
