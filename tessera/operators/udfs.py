"""Extension points for user code: scalar, grouped and table-valued Python functions.

Built-in expressions are always preferred; these helpers exist for logic that
Spark cannot express. Scalar functions run Arrow-batched (``useArrow=True`` or
pandas UDFs), grouped functions use ``applyInPandas`` with one group per task,
and one-to-many functions use ``mapInPandas`` over whole partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DataType


def scalar_udf(fn: Callable, return_type: DataType | str) -> Callable[..., Column]:
    """Wraps a plain Python function of one or more values as an Arrow-batched column function."""
    return F.udf(fn, return_type, useArrow=True)


def vectorized_udf(fn: Callable[..., pd.Series], return_type: DataType | str) -> Callable[..., Column]:
    """Wraps a function of pandas Series (one batch at a time) as a column function."""
    return pandas_udf(fn, return_type)


def parameterized_udf(fn: Callable, return_type: DataType | str, **constants) -> Callable[..., Column]:
    """Binds constants (such as a pattern) into a column function; the closure ships with the task."""
    def bound(*values):
        return fn(*values, **constants)
    return F.udf(bound, return_type, useArrow=True)


def register_udf(spark: SparkSession, name: str, fn: Callable, return_type: DataType | str) -> None:
    """Makes a function callable from SQL text as ``name(...)``."""
    spark.udf.register(name, F.udf(fn, return_type, useArrow=True))


def nested_udf(fn: Callable, schema: DataType | str) -> Callable[..., Column]:
    """A column function taking or returning arrays and structs (declare the nested type)."""
    return F.udf(fn, schema, useArrow=True)


def grouped_udaf(df: DataFrame, keys: Sequence[str], c: str, fn: Callable[[pd.Series], float],
                 name: str = "value", return_type: str = "double") -> DataFrame:
    """A vectorized custom aggregate: ``fn`` maps a group's values (a Series) to one number."""
    def series_to_value(s: pd.Series) -> float:
        return fn(s)

    agg = pandas_udf(series_to_value, return_type)
    return df.groupBy(*keys).agg(agg(F.col(c)).alias(name))


def grouped_map(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                schema: str) -> DataFrame:
    """Applies a table function to each group (one pandas DataFrame per group)."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def deviation_from_group_mean(df: DataFrame, keys: Sequence[str], c: str, places: int = 2,
                              name: str = "deviation") -> DataFrame:
    """Each value minus its group's mean, rounded half to even, as a grouped-map example.

    The same result is available without Python as ``c - avg(c) over (partition by keys)``;
    this form exists for group logic that has no built-in equivalent.
    """
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    schema = f"{fields}, {name} double"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf[c].astype(float)
        pdf[name] = (values - values.mean()).round(places)
        return pdf

    return df.groupBy(*keys).applyInPandas(run, schema)


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """One input row to any number of output rows, applied batch by batch over each partition."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)
