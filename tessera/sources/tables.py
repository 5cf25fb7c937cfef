"""Reading the Parquet tables that the jobs run on.

Each table is one Parquet dataset named ``<root>/<name>.parquet``. Parquet
carries its schema, so no inference pass is needed; callers project the columns
they use and Catalyst prunes the scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one table, optionally keeping only ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
