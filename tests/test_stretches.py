"""Totals and neighbours along time against plain windows, on rows of which one key has most."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import features as feat
from tessera.operators import sessions as ses
from tessera.operators import stretches as st
from tessera.plans import clickstream, messages


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(3)
    keys = [draw.choice([1, 1, 1, 2, 3, None]) for _ in range(600)]
    return spark.createDataFrame([(k, draw.randrange(-500, 3000), i, draw.randrange(9)) for i, k in enumerate(keys)], "k int, t long, i int, v int").cache()


def _same(a, b):
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.select(*a.columns).collect()))


@pytest.mark.parametrize("keys", [["k"], []])
def test_neighbours_and_sums(rows, keys):
    w = Window.partitionBy(*keys).orderBy("t", "i")
    place = keys, F.floor(F.col("t") / 100), ["t", "i"]
    found = st.running_sum(st.following(st.previous(rows, *place, {"v": "a", "t": "b"}), *place, {"i": "c"}), *place, F.col("v"), "s")
    _same(found, rows.select("*", F.lag("v").over(w).alias("a"), F.lag("t").over(w).alias("b"), F.lead("i").over(w).alias("c"),
                             F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s")))


def test_sessions_and_gaps_over_stretches(rows):
    w = Window.partitionBy("k").orderBy("t", "i")
    start = F.coalesce((F.col("t") - F.lag("t").over(w) > 4).cast("int"), F.lit(1))
    expected = rows.withColumn("start", start).withColumn("n", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    _same(ses.sessionize(rows, "k", "t", 4, "n", "name", stretch=10).select("k", "t", "i", "n"), expected)
    _same(ses.inactivity_gaps(rows, "k", "t", ["i"], "gap", 1.0, stretch=10), rows.withColumn("gap", (F.col("t") - F.lag("t").over(w)) / 1.0))


def test_holdout_positions(rows):
    found = feat.holdout_per_user(rows, "k", ["t", "i"], 1, 10, stretch=50)
    expected = rows.withColumn("position", F.row_number().over(Window.partitionBy("k").orderBy("t", "i")))
    _same(found.drop("part"), expected)
    assert {r.part for r in found.where("position between 1 and 10").collect()} == {"test"}


def test_one_key_is_dealt_by_stretch(spark, rows):
    """No window over all rows of a key: only totals are gathered by key."""
    plan = st.running_sum(rows, ["k"], F.floor(F.col("t") / 100), ["t", "i"], F.col("v"), "s")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window") == 2 and "Aggregate" in plan


@pytest.mark.parametrize("job", [messages.audit_failure_trail, clickstream.cart_abandonment])
def test_no_frame_is_worked_out_anew_for_every_row(spark, small, job):
    """Frames that end at a group's last row take the square of its rows."""
    plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
