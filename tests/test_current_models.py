"""Models belong to the tables as they are, take any id, and score every held-out row; all rows are made up for the tests."""

from __future__ import annotations

import random
from tessera.operators import features as feat
from tessera.plans import ratings


def _rate(spark, root, users):
    draw = random.Random(1)
    rows = [(3_000_000_000 + u, m, float(draw.randint(1, 5)), 1000 + m) for u in range(users) for m in range(12)]
    spark.createDataFrame(rows, "user_id long, movie_id int, rating double, rated_at long").write.mode("overwrite").parquet(f"{root}/ratings.parquet")
    return {r[0] for r in rows}


def test_recommendations_follow_new_ratings_and_take_large_ids(spark, tmp_out):
    for users in (5, 15):
        ids = _rate(spark, tmp_out, users)
        recs = ratings.movie_recommendations(spark, tmp_out, k=3)
        assert {r.user_id for r in recs.collect()} == ids
    assert {r.user_id for r in ratings.rating_predictions(spark, tmp_out).collect()} <= ids
    assert ratings.recommendation_ranking_metrics(spark, tmp_out).first().users > 0


def test_values_outside_all_bins_give_null(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (5.0,), (10.0,), (11.0,), (None,), (float("nan"),)], "x double")
    assert [r.bin for r in feat.bucketize(df, "x", [0, 5, 10], "bin", ["low", "high"]).collect()] == [None, "low", "high", "high", None, None, None]
    assert [r.bin for r in feat.bucketize(df, "x", [0, 5, 10], "bin", skip_invalid=True).collect()] == [0.0, 1.0, 1.0]
