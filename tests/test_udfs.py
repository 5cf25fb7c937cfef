"""The user-function surface gives the same answers as built-in expressions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import udfs


def _df(spark):
    return spark.createDataFrame([("a", 1.0), ("a", 2.5), ("b", 4.0), ("b", None)], "k string, v double")


def test_scalar_and_parameterized(spark):
    df = _df(spark)
    double = udfs.scalar_udf(lambda x: None if x is None else 2 * x, "double")
    add = udfs.parameterized_udf(lambda x, offset: None if x is None else x + offset, "double", offset=10.0)
    got = [tuple(r) for r in df.select(double("v"), add("v")).collect()]
    assert got == [(2.0, 11.0), (5.0, 12.5), (8.0, 14.0), (None, None)]


def test_registered_function_in_sql(spark):
    udfs.register_udf(spark, "shout", lambda s: None if s is None else s.upper() + "!", "string")
    assert spark.sql("SELECT shout('hi') AS x").first().x == "HI!"


def test_grouped_udaf_matches_sum(spark):
    got = {r.k: r.value for r in udfs.grouped_udaf(_df(spark), ["k"], "v", lambda s: float(s.sum())).collect()}
    assert got == {"a": 3.5, "b": 4.0}


def test_deviation_matches_window(spark):
    df = _df(spark).where("v IS NOT NULL")
    ours = sorted(tuple(r) for r in udfs.deviation_from_group_mean(df, ["k"], "v").collect())
    ref = df.withColumn("deviation", F.bround(F.col("v") - F.avg("v").over(Window.partitionBy("k")), 2))
    assert ours == sorted(tuple(r) for r in ref.collect())


def test_flat_map_splits_words(spark):
    df = spark.createDataFrame([(1, "a b"), (2, "c")], "id long, text string")

    def split(batch: pd.DataFrame) -> pd.DataFrame:
        rows = [(i, w) for i, t in zip(batch["id"], batch["text"]) for w in t.split()]
        return pd.DataFrame(rows, columns=["id", "word"])

    got = sorted(tuple(r) for r in udfs.flat_map(df, split, "id long, word string").collect())
    assert got == [(1, "a"), (1, "b"), (2, "c")]
