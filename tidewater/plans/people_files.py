"""Lists of people that offices deliver into one folder, each in its own layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.store import TableStore

COLUMNS = "person_id bigint, name string, age int, city string"
HEADER = "person_id,name,age,city"

# Layout by the ending of a file's name.  Quoted fields may hold line breaks.
_QUOTED = {"multiLine": "true", "lineSep": "\n", "quote": '"', "escape": '"', "maxCharsPerColumn": "-1"}
LAYOUTS = {
    "csv": _QUOTED | {"header": "true"},
    "tsv": _QUOTED | {"sep": "\t"},
    "psv": _QUOTED | {"sep": "|", "encoding": "ISO-8859-1"},
}
LINES = "txt"  # commas only, no quoting; the header line may come anywhere


def _literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n").replace("\t", "\\t")
    return f"'{escaped}'"


def merge_people_files(spark: SparkSession, folder: str, namespace: str) -> DataFrame:
    """Offer all files of ``folder`` as the view ``<namespace>.people`` and return it.

    Each layout is an external table over the delivered files, and the view puts
    them together: nothing is copied, and files that arrive later show by
    themselves.  Null and empty text are both null."""
    store = TableStore(spark, namespace)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {store.namespace}")

    def external(ending: str, columns: str, source: str, options: dict[str, str]) -> str:
        table = store.qualified(f"people_{ending}")
        options = options | {"pathGlobFilter": f"*.{ending}", "recursiveFileLookup": "true"}
        listed = ", ".join(f"{name} {_literal(value)}" for name, value in options.items())
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} ({columns}) USING {source} OPTIONS ({listed}) LOCATION {_literal(folder)}")
        return table

    typed = "SELECT person_id, nullif(name, '') AS name, age, nullif(city, '') AS city FROM {}"
    parts = [typed.format(external(ending, COLUMNS, "csv", options)) for ending, options in LAYOUTS.items()]
    lines = external(LINES, "value string", "text", {})
    fields = f"SELECT split(value, ',', -1) AS f FROM {lines} WHERE value NOT IN ('', '{HEADER}')"
    parts.append(f"SELECT CAST(f[0] AS bigint), nullif(f[1], ''), CAST(nullif(f[2], '') AS int), nullif(f[3], '') FROM ({fields})")
    spark.sql(f"CREATE OR REPLACE VIEW {store.qualified('people')} AS {' UNION ALL '.join(parts)}")
    return spark.table(store.qualified("people")).select(*[F.col(c.split()[0]) for c in COLUMNS.split(", ")])
