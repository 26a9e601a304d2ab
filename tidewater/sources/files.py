"""Reading raw feeds from files and writing text exports.

Every reader only declares a scan; Spark splits the files into tasks,
prunes the columns a job does not use and, for typed CSV and JSON, parses
values in the JVM.  Paths may be folders or wildcards (all matching files
are read, each file's header skipped).

Malformed records: ``mode="PERMISSIVE"`` (default) keeps the row with NULL
fields that did not parse, and with ``corrupt_column`` also keeps the raw
record text of such rows; ``"DROPMALFORMED"`` drops them; ``"FAILFAST"``
stops the job at the first one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

MODES = ("PERMISSIVE", "DROPMALFORMED", "FAILFAST")


def _mode(mode: str) -> str:
    mode = mode.upper()
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    return mode


def _with_corrupt(schema: StructType | str, spark: SparkSession, corrupt_column: str | None) -> StructType | str:
    if corrupt_column is None:
        return schema
    if isinstance(schema, str):
        return f"{schema}, {corrupt_column} STRING"
    return StructType([*schema.fields, StructField(corrupt_column, StringType())])


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    header: bool = True,
    sep: str = ",",
    encoding: str = "UTF-8",
    quote: str = '"',
    mode: str = "PERMISSIVE",
    corrupt_column: str | None = None,
    infer: bool = False,
) -> DataFrame:
    """Delimited records.

    With ``schema`` values are parsed to its types (a cell that does not
    parse becomes NULL in permissive mode).  Without one every column is
    text named by the header, unless ``infer`` asks Spark to sample the
    values for types (one extra pass over the files).  ``sep`` may be more
    than one character (``"::"``); ``quote=""`` turns quoting off.
    """
    reader = (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", quote if quote else "\u0000")
        .option("escape", quote if quote else "\\")
        .option("multiLine", False)
        .option("mode", _mode(mode))
    )
    if schema is not None:
        reader = reader.schema(_with_corrupt(schema, spark, corrupt_column))
        if corrupt_column is not None:
            reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_json(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    multi_line: bool = False,
    mode: str = "PERMISSIVE",
    corrupt_column: str | None = None,
) -> DataFrame:
    """JSON records: one object per line, or with ``multi_line`` whole files
    holding an object or an array of objects.  Without ``schema`` nested
    objects are inferred as structs (one extra pass)."""
    reader = spark.read.option("multiLine", multi_line).option("mode", _mode(mode))
    if schema is not None:
        reader = reader.schema(_with_corrupt(schema, spark, corrupt_column))
        if corrupt_column is not None:
            reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.json(path)


def read_lines(spark: SparkSession, path: str | list[str], column: str = "line") -> DataFrame:
    """One row per text line."""
    return spark.read.text(path).withColumnRenamed("value", column)


def with_source_file(df: DataFrame, column: str = "source_file", full_path: bool = False) -> DataFrame:
    """Tag each row of a file scan with the file it came from (its name, or
    the whole path).  Uses the scan's hidden ``_metadata`` column, so no
    Python and no extra pass."""
    field = "file_path" if full_path else "file_name"
    return df.withColumn(column, F.col(f"_metadata.{field}"))


def drop_header_lines(lines: DataFrame, header: str, column: str = "line") -> DataFrame:
    """Lines of ``column`` other than the header line (a folder of files
    read as text repeats the header once per file)."""
    return lines.where(F.col(column) != F.lit(header))


def write_lines(lines: DataFrame, path: str, column: str = "line", compression: str | None = None) -> None:
    """Write one text line per row; fails if ``path`` exists."""
    writer = lines.select(F.col(column).cast("string")).write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",") -> None:
    """Write delimited files with a header per file; fails if ``path`` exists.

    Fields holding the separator or quotes are quoted, inner quotes doubled
    and surrounding spaces kept, so ``read_csv`` gives the same values back
    (NULL and empty text both read back as NULL)."""
    (
        df.write.mode("errorifexists")
        .option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
