"""Sources and sinks: input tables, delimited/JSON/text feeds, published tables."""

from tidewater.sources.files import read_csv, read_json, read_lines, with_source_file, write_csv, write_lines
from tidewater.sources.store import TableStore
from tidewater.sources.tables import read_table, table_path

__all__ = [
    "TableStore",
    "read_csv",
    "read_json",
    "read_lines",
    "read_table",
    "table_path",
    "with_source_file",
    "write_csv",
    "write_lines",
]
