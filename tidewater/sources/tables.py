"""Reading the input tables a job works on.

Every input table is one Parquet dataset named ``<name>.parquet`` inside a
data folder.  Readers only declare the scan; Catalyst prunes columns and
pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RETAIL_FEEDS = {
    "customers": "raw_customers",
    "orders": "raw_orders",
    "products": "raw_products",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
