"""Loading delivered files into a growing table, each file once.

A delivery is a folder of delimited files with header lines.  ``load_files``
reads the files that it has not loaded yet, matches their columns by position,
converts the text to the table's types and adds the rows to a table.  Rows with a
value that cannot be converted are kept aside with the reason.

Each load writes its rows as one new part of the table and lists its files beside
it.  The list counts once the part is complete, so a load that breaks off leaves no
rows behind and is repeated by the next one.  Earlier parts are never read or
rewritten, whatever the table's size.  One load of a table may run at a time.

Fields may hold line breaks, so one task reads one file from its start to its end;
files of a few hundred MB at most keep the tasks even.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.store import TableStore, path_exists

LISTED = "name string, path string, bytes bigint"


@dataclass
class Field:
    """A column of the table.  ``parse`` turns its text, which is never null or
    empty, into a value of ``type``, or null if it cannot."""

    name: str
    type: str = "string"
    parse: Callable[[Column], Column] = lambda text: text


def decimal_number(text: Column, type: str) -> Column:
    """Digits with at most one point, an optional minus and outer spaces, rounded
    half up; null for anything else and for numbers that don't fit."""
    number = F.trim(text)
    return F.when(number.rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), number.try_cast(type))


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """``name``, ``path`` and ``bytes`` of every file in a delivery.  A file that
    was written in parts is a folder ``source_file=<name>``."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path", F.col("length").alias("bytes"))
    return found.select(_file_name(F.col("path")).alias("name"), "path", "bytes")


def _decoded(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _file_name(path: Column) -> Column:
    parts = F.regexp_extract(path, "/source_file=([^/]+)/[^/]+$", 1)
    return F.when(parts != "", _decoded(parts)).otherwise(F.element_at(F.split(path, "/"), -1))


def _as_pattern(path: str) -> str:
    """``path`` as a pattern that only it matches."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _folder(store: TableStore, name: str, version: int) -> str:
    return f"{store.location(name)}/version={version}"


def loaded_files(store: TableStore, name: str) -> DataFrame:
    """The files whose rows are in table ``name``."""
    lists = [_folder(store, f"{name}_files", v) for v in store.versions(name)]
    return store.spark.read.schema(LISTED).parquet(*lists) if lists else store.spark.createDataFrame([], LISTED)


def _parts(store: TableStore, name: str, fields: list[Field]) -> DataFrame:
    columns = ", ".join(f"`{f.name}` {f.type}" for f in fields)
    schema = f"{columns}, source_file string, record array<string>, reason string, rejected boolean"
    parts = [_folder(store, name, v) for v in store.versions(name)]
    if not parts:
        return store.spark.createDataFrame([], schema)
    return store.spark.read.schema(schema).option("basePath", store.location(name)).parquet(*parts)


def rejected_rows(store: TableStore, name: str, fields: list[Field]) -> DataFrame:
    """The rows that could not be converted: their file, texts and the reason."""
    return _parts(store, name, fields).where("rejected").select("source_file", "record", "reason")


def load_files(store: TableStore, name: str, folder: str, fields: list[Field], sep: str = ",") -> DataFrame:
    """Load the new files of ``folder`` into table ``name`` of ``store`` and return
    the whole table: ``fields`` and ``source_file``, the file a row came in.

    Text stays as it is, outer spaces, quotes and line breaks included; null and
    empty text are both null.  Short records are filled up with nulls; cells beyond
    the last field are ignored."""
    spark = store.spark
    new = delivered_files(spark, folder).join(loaded_files(store, name).select("name"), "name", "left_anti").collect()
    if new:
        version = max(time.time_ns() // 1000, (store.latest(name) or 0) + 1)
        spark.createDataFrame(new, LISTED).coalesce(1).write.parquet(_folder(store, f"{name}_files", version))
        _converted(spark, [f.path for f in new], fields, sep).write.partitionBy("rejected").parquet(_folder(store, name, version))
    return _table(store, name, fields)


def _converted(spark: SparkSession, paths: list[str], fields: list[Field], sep: str) -> DataFrame:
    cells = ", ".join(f"_{i} string" for i in range(len(fields)))
    reader = spark.read.schema(cells).option("header", True).option("sep", sep).option("multiLine", True).option("lineSep", "\n")
    raw = reader.option("quote", '"').option("escape", '"').option("maxCharsPerColumn", -1).csv([_as_pattern(p) for p in paths])
    raw = raw.select(_file_name(_decoded(F.col("_metadata.file_path"))).alias("source_file"), *[F.nullif(f"_{i}", F.lit("")).alias(f"_{i}") for i in range(len(fields))])
    values = [F.when(F.col(f"_{i}").isNotNull(), f.parse(F.col(f"_{i}"))).cast(f.type).alias(f.name) for i, f in enumerate(fields)]
    failed = F.array_compact(F.array(*[F.when(F.col(f"_{i}").isNotNull() & F.col(f"`{f.name}`").isNull(), F.lit(f.name)) for i, f in enumerate(fields)]))
    read = raw.select("*", *values).withColumn("_failed", failed)
    rejected = F.size("_failed") > 0
    return read.select(
        *[f"`{f.name}`" for f in fields],
        "source_file",
        F.when(rejected, F.array(*[f"_{i}" for i in range(len(fields))])).alias("record"),
        F.when(rejected, F.concat(F.lit("cannot be read: "), F.array_join("_failed", ", "))).alias("reason"),
        rejected.alias("rejected"),
    )


def _table(store: TableStore, name: str, fields: list[Field]) -> DataFrame:
    """The typed catalog table over all complete parts, created if missing."""
    spark, table = store.spark, store.qualified(name)
    columns = ", ".join(f"`{f.name}` {f.type}" for f in fields)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {store.namespace}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}, source_file string, load bigint) USING parquet "
        f"PARTITIONED BY (load) LOCATION '{store.location(name)}'"
    )
    known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for version in store.versions(name):
        part = f"{_folder(store, name, version)}/rejected=false"
        if f"load={version}" not in known and path_exists(spark, part):
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (load = {version}) LOCATION '{part}'")
    return spark.table(table).drop("load")
