"""Seasonal ARIMA fitting: closed forms, order search and the run log lookup."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import forecast as fc


def test_grid_has_64_orders():
    grid = fc.order_grid()
    assert len(grid) == 64 and len(set(grid)) == 64


def test_random_walk_forecast_is_last_value_with_growing_bounds():
    y = np.cumsum(np.random.default_rng(3).normal(0, 1, 60)) + 50
    r = fc.fit(y, (0, 1, 0, 0, 0, 0), 7, 16)
    pred, se = fc.forecast(y, r["params"], (0, 1, 0, 0, 0, 0), 7, 3, r["sigma2"])
    assert np.allclose(pred, y[-1])
    assert np.allclose(se / np.sqrt(r["sigma2"]), np.sqrt([1, 2, 3]))


def test_seasonal_difference_repeats_last_season():
    y = np.tile(np.arange(7.0), 10) + 10
    r = fc.fit(y, (0, 0, 0, 0, 1, 0), 7, 16)
    pred, _ = fc.forecast(y, r["params"], (0, 0, 0, 0, 1, 0), 7, 7, 1.0)
    assert np.allclose(pred, y[-7:])


def test_search_prefers_an_autoregressive_order_for_ar_data(spark):
    rng = np.random.default_rng(11)
    y = np.zeros(120)
    for t in range(1, 120):
        y[t] = 0.8 * y[t - 1] + rng.normal(0, 0.05)
    values = 10 ** (1.5 + y)
    rows = [("s", t, float(v)) for t, v in enumerate(values)] + [("short", t, 5.0) for t in range(5)]
    series = spark.createDataFrame(rows, "k string, t long, v double")
    cands = fc.search_orders(series, "k", "t", "v", 7)
    assert cands.where("series = 'short' AND ok").count() == 0
    best = {r.series: r for r in fc.best_orders(cands).collect()}
    assert best["s"].p == 1 and best["s"].d == 0


def test_orders_fitted_together_score_as_the_recursion_does():
    y = 1.3 + np.convolve(np.random.default_rng(5).normal(0, 0.03, 90), [1, 0.5])[:90]
    orders = [*fc.order_grid(), (2, 0, 2, 1, 0, 2)]
    for order, found in zip(orders, fc.fit_orders(y, orders, 7, 16)):
        assert np.isclose(found["sse"], np.sum(fc.residuals(y, found["params"], order, 7)[16:] ** 2))
        assert np.isclose(found["sse"], fc.fit(y, order, 7, 16)["sse"])


def test_short_series_are_fitted_on_many_cores(spark):
    series = spark.range(400).selectExpr("id % 40 AS k", "id AS t", "5D AS v")
    assert fc.search_orders(series, "k", "t", "v", 7).select(F.spark_partition_id()).distinct().count() > 4


def test_series_fitted_together_get_the_fits_they_get_alone():
    rng = np.random.default_rng(8)
    series = [1.3 + np.cumsum(rng.normal(0, 0.02, n)) for n in (60, 90, 75)]
    orders = [(1, 0, 1, 0, 1, 1), (0, 1, 1, 0, 0, 1), (1, 0, 0, 1, 0, 0)]
    for y, order, found in zip(series, orders, fc.fit_series(series, orders, 7, 16)):
        alone = fc.fit(y, order, 7, 16)
        assert found["n"] == alone["n"] and np.isclose(found["sse"], alone["sse"]) and np.allclose(found["params"], alone["params"], atol=1e-4)


def test_few_calls_serve_many_series(spark):
    """Calls that hold several series are what keeps the time for thousands of them low."""
    n = 40 * spark.sparkContext.defaultParallelism * fc.TOGETHER // 8
    sizes = fc._dealt(spark.range(n).select(F.col("id").cast("string").alias("k")), "k").count().toPandas()["count"]
    assert sizes.sum() == n and sizes.mean() > fc.TOGETHER / 2
