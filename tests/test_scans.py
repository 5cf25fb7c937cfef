"""Range-partitioned scans equal keyed windows, also when one key holds most rows."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import scans


def _skewed(spark):
    # Made-up rows: key 0 holds about 60% of them, key 3 a single row, one key is null.
    ids = spark.range(0, 3000)
    key = F.when(F.col("id") % 5 < 3, F.lit(0)).when(F.col("id") == 7, F.lit(3)).when(
        F.col("id") == 11, F.lit(None)).otherwise(F.col("id") % 17 + 10)
    return ids.select(key.cast("int").alias("k"), F.col("id").alias("t"), (F.col("id") % 13).alias("v"))


def test_lag_lead_and_running_sum_match_windows(spark):
    df = _skewed(spark)
    laid = scans.range_layout(df, ["k"], ["t"], num_partitions=7)
    out = scans.with_lag(laid, ["k"], ["t", "v"])
    out = scans.with_lead(out, ["k"], ["t"])
    out = scans.finish(scans.with_running_sum(out, ["k"], ["v"]))
    w = Window.partitionBy("k").orderBy("t")
    ref = df.select("k", "t", "v", F.lag("t").over(w).alias("prev_t"), F.lag("v").over(w).alias("prev_v"),
                    F.lead("t").over(w).alias("next_t"),
                    F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("v_cum"))
    cols = ["k", "t", "v", "prev_t", "prev_v", "next_t", "v_cum"]
    assert sorted(map(tuple, out.select(*cols).collect()), key=repr) == sorted(map(tuple, ref.collect()), key=repr)


def test_hot_key_is_split_over_partitions(spark):
    laid = scans.range_layout(_skewed(spark), ["k"], ["t"], num_partitions=7)
    parts = {r[0] for r in laid.where("k = 0").select(scans.PID).distinct().collect()}
    assert len(parts) >= 3


def test_unkeyed_lag_and_running_sum(spark):
    df = spark.range(0, 500).select(F.col("id").alias("t"), (F.col("id") % 7).alias("v"))
    laid = scans.range_layout(df, [], ["t"], num_partitions=5)
    out = scans.finish(scans.with_running_sum(scans.with_lag(laid, [], ["v"]), [], ["v"]))
    rows = {r.t: (r.prev_v, r.v_cum) for r in out.collect()}
    running = 0
    for t in range(500):
        running += t % 7
        assert rows[t] == ((t - 1) % 7 if t else None, running)


def test_global_lags_cross_small_partitions(spark):
    vals = [float((i * 13) % 17) for i in range(40)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "t int, v double")
    out = {r.t: r for r in scans.global_lags(df, ["t"], "v", num_partitions=15).collect()}
    for i, v in enumerate(vals):
        for j in (1, 2, 3):
            assert out[i][f"lag{j}"] == (vals[i - j] if i >= j else None)
        assert out[i].diff1 == (v - vals[i - 1] if i else None)
