"""The source tables, one Parquet data set each under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "location_master",
    "vendor_master",
    "item_master",
    "item_ledger",
    "value_entry",
    "purchase_header",
    "purchase_line",
    "receipt_line",
    "po_archive",
    "supply_order",
    "sales_line",
    "order_review",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes its columns and pushes filters into
    the Parquet scan, so callers select and filter freely."""
    return spark.read.parquet(table_path(root, name))
