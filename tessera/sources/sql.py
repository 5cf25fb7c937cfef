"""Running SQL text over DataFrames by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_over(spark: SparkSession, tables: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Names each DataFrame as a temporary view, runs ``query`` and drops the views.

    The query is analysed while the views exist, so the returned DataFrame keeps
    its plan after they are dropped.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(query)
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
