"""Interval joins against a comparison of all pairs, with long, open and empty intervals and one key that has most events."""

from __future__ import annotations

import random

import pytest

from tessera.operators.relational import left_interval_join


@pytest.mark.parametrize("unit", [7, 100])
def test_left_interval_join(spark, unit):
    draw = random.Random(unit)
    key = lambda: draw.choice([1, 1, 1, 2, 3, None])
    intervals = [(i, key(), a, draw.choice([None, a, a - 5, a + draw.randrange(1, 30), a + draw.randrange(5000)])) for i, a in enumerate(draw.choices(range(-300, 6000), k=80))]
    intervals += [intervals[0], (80, 1, None, 5)]
    events = [(key(), draw.randrange(-300, 6000), j) for j in range(400)]
    found = left_interval_join(spark.createDataFrame(intervals, "i int, k int, a long, b long"), spark.createDataFrame(events, "k int, t long, j int"), "k", "a", "b", "t", unit)
    expected = []
    for row in intervals:
        _, k, a, b = row
        hits = [(t, j) for q, t, j in events if k is not None and q == k and a is not None and a <= t and (b is None or t < b)]
        expected += [(*row, *hit) for hit in hits or [(None, None)]]
    assert found.columns == ["i", "k", "a", "b", "t", "j"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))
