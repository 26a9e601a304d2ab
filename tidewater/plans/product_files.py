"""The product catalogue as suppliers deliver it: folders of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.loads import Field, decimal_number, load_files, rejected_rows
from tidewater.sources.store import TableStore

PRODUCT_FIELDS = [
    Field("product_id"),
    Field("product_name"),
    Field("price", "decimal(10,2)", lambda text: decimal_number(text, "decimal(10,2)")),
]


def load_products(spark: SparkSession, folder: str, namespace: str) -> DataFrame:
    """Add the new product files of ``folder`` to ``<namespace>.products_loaded``
    and return that table.  Columns are taken by position, whatever the header
    says."""
    return load_files(TableStore(spark, namespace), "products_loaded", folder, PRODUCT_FIELDS)


def rejected_products(spark: SparkSession, namespace: str) -> DataFrame:
    """Delivered product rows whose price is no number, with file and reason."""
    return rejected_rows(TableStore(spark, namespace), "products_loaded", PRODUCT_FIELDS)
