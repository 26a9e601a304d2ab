"""Versioned Parquet tables with an atomic "replace".

A published table is a folder of immutable versions::

    <data root>/tables/<namespace>/<name>/version=<n>/part-*.parquet

Publishing writes a complete new ``version=<n>`` folder (``n`` grows with
time) and only then points the catalog table ``<namespace>.<name>`` at it, so
readers see either the old or the new table, never a half-written one.  A
failed write leaves the previous version in place.  After a restart the
latest committed version is found again from the folder listing, so the
catalog needs no durable metastore.

Jobs that read a table and publish a new version of it (merges, upserts)
never overwrite the files they are reading.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewater.workspace import data_root

_VERSION_DIR_RE = re.compile(r"^version=(\d+)$")
_IDENT_RE = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_ident(value: str) -> str:
    if not _IDENT_RE.match(value):
        raise ValueError(f"not a valid table or namespace name: {value!r}")
    return value


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


class TableStore:
    """Publish, read and list versions of tables in one namespace."""

    def __init__(self, spark: SparkSession, namespace: str, root: str | None = None):
        self.spark = spark
        self.namespace = _check_ident(namespace)
        self.root = (root or data_root(spark) + "/tables").rstrip("/") + "/" + namespace

    def location(self, name: str) -> str:
        return f"{self.root}/{_check_ident(name)}"

    def qualified(self, name: str) -> str:
        return f"{self.namespace}.{_check_ident(name)}"

    def versions(self, name: str) -> list[int]:
        """Committed versions of ``name``, oldest first (empty if none).

        One listing of the table folder: a ``version=<n>`` folder counts once
        its write job has committed (its ``_SUCCESS`` marker exists), so a
        write that failed or is still running is never read."""
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path
        root = hadoop_path(self.location(name))
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            m = _VERSION_DIR_RE.match(status.getPath().getName())
            if m and fs.exists(hadoop_path(status.getPath(), "_SUCCESS")):
                found.append(int(m.group(1)))
        return sorted(found)

    def latest(self, name: str) -> int | None:
        versions = self.versions(name)
        return versions[-1] if versions else None

    def read(self, name: str, version: int | None = None) -> DataFrame | None:
        """The given (default: latest) version of ``name``, or None."""
        version = self.latest(name) if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.location(name)}/version={version}")

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        read_back: bool = True,
    ) -> DataFrame | str:
        """Write ``df`` as a new version of ``name`` and make it current.

        Returns the published version as read back from storage, or with
        ``read_back=False`` only its folder (for callers that read a part
        of it).
        """
        previous = self.latest(name)
        version = time.time_ns() // 1000
        if previous is not None and version <= previous:
            version = previous + 1
        path = f"{self.location(name)}/version={version}"
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        schema = StructType([*(f for f in df.schema if f.name not in (partition_by or [])), *(df.schema[c] for c in partition_by or [])])
        self._point_catalog(name, path, schema, partition_by)
        # With the written schema: partition values such as '01' stay text.
        return self.spark.read.schema(schema).parquet(path) if read_back else path

    def add_part(self, name: str, df: DataFrame) -> None:
        """Write ``df`` beside the earlier parts of ``name``, a table that only
        grows.  A write that fails leaves no rows behind."""
        version = max(time.time_ns() // 1000, (self.latest(name) or 0) + 1)
        df.write.parquet(f"{self.location(name)}/version={version}")

    def read_parts(self, name: str, schema: str) -> DataFrame:
        """All parts of ``name`` together; no rows if there are none."""
        parts = [f"{self.location(name)}/version={v}" for v in self.versions(name)]
        return self.spark.read.schema(schema).parquet(*parts) if parts else self.spark.createDataFrame([], schema)

    def _point_catalog(self, name: str, path: str, schema: StructType, partition_by: list[str] | None) -> None:
        """Make ``path`` the current table ``name``.  A partitioned version gets
        a catalog table of its own, and ``name`` is a view that moves to it in
        one step: readers find a whole table at any time."""
        spark = self.spark
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}")
        table = self.qualified(name)
        if partition_by:
            own = f"{table}_{path.rpartition('=')[2]}"
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            keys = ", ".join(f"`{c}`" for c in partition_by)
            spark.sql(f"CREATE TABLE {own} ({columns}) USING parquet PARTITIONED BY ({keys}) LOCATION '{_quoted(path)}'")
            spark.catalog.recoverPartitions(own)
            spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM {own}")
        elif spark.catalog.tableExists(table) and _columns(spark.table(table).schema) == _columns(schema):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{_quoted(path)}'")
            spark.sql(f"REFRESH TABLE {table}")
        else:  # a definition with other columns is replaced; the files are never touched
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            spark.catalog.createTable(table, path=path, source="parquet", schema=schema)


def _columns(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema]


def _quoted(path: str) -> str:
    return path.replace("'", "\\'")
