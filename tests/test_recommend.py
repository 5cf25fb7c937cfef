"""Top lists equal scoring every pair, though most pairs are skipped."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators import recommend as rec


def _vectors(spark, count, seed, spread):
    draw = np.random.default_rng(seed)
    rows = draw.normal(1, 0.3, (count, 6)) * draw.lognormal(0, spread, (count, 1))
    return rows, spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "id int, features array<double>")


@pytest.mark.parametrize("count,k", [(700, 5), (3, 5)])
def test_largest_products_equal_full_scoring(spark, count, k):
    users, u = _vectors(spark, 90, 1, 0.1)
    items, i = _vectors(spark, count, 2, 0.8)
    i = i.union(i.where("id < 2").selectExpr("id + 5000 as id", "features"))  # ties
    items, ids = np.vstack([items, items[:2]]), [*range(count), 5000, 5001]
    found = {}
    for r in rec.largest_products(u, i, k, bands=8, block=40).orderBy("id", "position").collect():
        found.setdefault(r.id, []).append((r.item, pytest.approx(r.score)))
    assert len(found) == 90
    for user, best in found.items():
        scores = items @ users[user]
        assert best == [(ids[j], scores[j]) for j in sorted(range(len(ids)), key=lambda j: (-round(scores[j], 9), ids[j]))[:k]]


def test_bands_of_short_vectors_are_skipped(spark):
    queries = spark.createDataFrame([(1, 2.0, 5.0), (2, 2.0, None), (3, 0.0, -1.0)], "id int, length double, least double")
    rows = rec.open_bands(queries, {1: 3.0, 2: 2.5, 3: 1.0}).select("id", "band").collect()
    assert sorted(map(tuple, rows)) == [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 1), (3, 2), (3, 3)]


def test_empty_tables_have_no_products(spark):
    _, some = _vectors(spark, 4, 3, 0.1)
    none = some.where("id < 0")
    assert rec.largest_products(none, some, 3).count() == rec.largest_products(some, none, 3).count() == 0
