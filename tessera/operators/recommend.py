"""Explicit-feedback recommendations with ``pyspark.ml.recommendation.ALS``.

Top-k lists are exact, but most pairs are never scored: see :func:`largest_products`.
Ranking metrics are computed with DataFrame operations over the exploded lists.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import clip
from tessera.operators import windows as win
from tessera.session import shared_dir


def rating_density(ratings: DataFrame, user: str, item: str) -> DataFrame:
    """Users, items, ratings and the percentage of the user-item matrix that is filled."""
    s = ratings.agg(F.countDistinct(user).alias("users"), F.countDistinct(item).alias("movies"),
                    F.count(F.lit(1)).alias("ratings"))
    return s.withColumn("density_pct", F.lit(100.0) * F.col("ratings") / (F.col("users") * F.col("movies")))


def fit_als(train: DataFrame, user: str, item: str, rating: str, rank: int = 10, reg: float = 0.1,
            seed: int = 42, iterations: int = 10) -> ALSModel:
    """Explicit-feedback factorisation; unseen users or items are dropped when scoring."""
    als = ALS(userCol=user, itemCol=item, ratingCol=rating, rank=rank, regParam=reg, seed=seed, maxIter=iterations,
              coldStartStrategy="drop", nonnegative=False)
    return als.fit(train)


def predict_ratings(model: ALSModel, pairs: DataFrame, lo: float = 1.0, hi: float = 5.0) -> DataFrame:
    """Scores pairs, clips to the rating scale and adds a half-even rounded score."""
    scored = model.transform(pairs).withColumn("prediction", clip(F.col("prediction").cast("double"), lo, hi))
    return scored.withColumn("rounded", F.bround("prediction", 0))


def _best_of_block(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Multiplies a block of queries with a block of items and keeps the ``k`` largest products of each query."""
    def best(queries: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or items.empty:
            return pd.DataFrame({"id": [], "item": [], "score": []})
        items = items.sort_values("item_id")
        scores = np.stack(queries["features"]).astype(float) @ np.stack(items["item_features"]).astype(float).T
        top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        return pd.DataFrame({"id": np.repeat(queries["id"].to_numpy(), top.shape[1]), "item": items["item_id"].to_numpy()[top.ravel()],
                             "score": np.take_along_axis(scores, top, axis=1).ravel()})
    return best


def open_bands(queries: DataFrame, longest: dict[int, float]) -> DataFrame:
    """One row for each query (length, least) and band in which an item can still reach ``least``.

    No product is larger than that of the two lengths, so a band whose ``longest`` item falls short is left out.
    A query without ``least`` takes every band.
    """
    bands = F.array(*[F.struct(F.lit(b).alias("band"), F.lit(x).alias("longest")) for b, x in longest.items()])
    reach = F.filter(bands, lambda b: F.col("least").isNull() | (b["longest"] * F.col("length") * (1 + 1e-9) >= F.col("least")))
    return queries.withColumn("band", F.explode(F.transform(reach, lambda b: b["band"])))


def largest_products(queries: DataFrame, items: DataFrame, k: int, bands: int = 32, block: int = 2048) -> DataFrame:
    """The ``k`` items with the largest inner product for each query: id, position, item, score; ties go to the smaller item.

    Both tables have id and features. Items are put in ``bands`` from the longest vectors to the shortest. Each query is
    scored against the first band, and then only against bands that may hold something better than its k-th best so far.
    Vectors meet in blocks of about ``block`` queries and items, so no task or broadcast grows with either table.
    """
    shared_dir(items.sparkSession)
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))).alias("length")
    ranked = win.global_row_number(items.select("id", "features", length), [F.desc("length"), F.col("id")], name="n", total_name="total")
    slices = F.ceil(F.col("total") / (bands * block))
    placed = ranked.select("id", "features", "length", F.floor((F.col("n") - 1) * bands / F.col("total")).cast("int").alias("band"),
                           (F.col("n") % slices).alias("slice"), slices.alias("slices")).checkpoint()
    found = placed.groupBy("band").agg(F.max("length").alias("longest"), F.max("slices").alias("slices")).orderBy("band").collect()
    longest, pieces = {r["band"]: r["longest"] for r in found}, max((r["slices"] for r in found), default=1)
    parts = max(1, -(-queries.count() // block))
    asked = queries.select("id", "features", length, F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
    kind = items.schema["id"].dataType.simpleString()
    meet = ["part", "band", "slice"]

    def scored(pairs: DataFrame) -> DataFrame:
        left = pairs.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(pieces - 1).cast("long")))).select("id", "features", *meet)
        right = placed.join(left.select(*meet).distinct(), ["band", "slice"]).select(*[F.col(c).alias(f"item_{c}") for c in ("id", "features", *meet)])
        best = left.groupBy(*meet).cogroup(right.groupBy(*[f"item_{c}" for c in meet])).applyInPandas(
            _best_of_block(k), f"id {queries.schema['id'].dataType.simpleString()}, item {kind}, score double")
        return _top(best)

    def _top(rows: DataFrame) -> DataFrame:
        order: list[Column] = [F.desc("score"), F.asc("item")]
        return win.top_k_rows(rows.select("id", "item", "score"), ["id"], order, k)

    first = scored(asked.withColumn("band", F.lit(0))).checkpoint()
    least = first.where(F.col("position") == k).select("id", F.col("score").alias("least"))
    others = {b: x for b, x in longest.items() if b > 0}
    if not others:
        return first
    return _top(first.union(scored(open_bands(asked.join(least, "id", "left"), others)).select(*first.columns)))


def _named(best: DataFrame, key: str, other: str) -> DataFrame:
    return best.select(F.col("id").alias(key), "position", F.col("item").alias(other), "score")


def recommend_items(model: ALSModel, k: int, user: str, item: str, users: DataFrame | None = None) -> DataFrame:
    """Top ``k`` items per user (already rated items are not removed), one row per position."""
    asked = model.userFactors
    if users is not None:
        asked = asked.join(users.select(F.col(user).alias("id")), "id", "left_semi")
    return _named(largest_products(asked, model.itemFactors, k), user, item)


def recommend_users(model: ALSModel, k: int, user: str, item: str) -> DataFrame:
    """Top ``k`` users per item, one row per position."""
    return _named(largest_products(model.itemFactors, model.userFactors, k), item, user)


def ranking_metrics(recommended: DataFrame, relevant: DataFrame, user: str, item: str, k: int = 5) -> DataFrame:
    """Mean average precision and precision at ``k`` of ranked lists against relevant sets.

    ``recommended`` holds (user, item, position); ``relevant`` holds (user, item).
    Users without relevant items are left out.
    """
    rel_counts = relevant.groupBy(user).agg(F.count(F.lit(1)).alias("_n_rel"))
    hits = recommended.join(relevant.withColumn("_hit", F.lit(1)), [user, item], "inner")
    w = Window.partitionBy(user).orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hits = hits.withColumn("_prec", F.count(F.lit(1)).over(w) / F.col("position"))
    per_user = hits.groupBy(user).agg(F.sum("_prec").alias("_sum_prec"),
                                      F.count_if(F.col("position") <= k).alias("_hits_k"))
    scored = rel_counts.join(per_user, user, "left").fillna(0, ["_sum_prec", "_hits_k"])
    return scored.agg(F.count(F.lit(1)).alias("users"), F.avg(F.col("_sum_prec") / F.col("_n_rel")).alias("map"),
                      F.avg(F.col("_hits_k") / F.lit(float(k))).alias(f"precision_at_{k}"))


def false_positives(scored: DataFrame, rating: str = "rating", prediction: str = "prediction",
                    low: float = 1.0, high: float = 4.0) -> DataFrame:
    """Pairs rated at most ``low`` but predicted at least ``high``."""
    return scored.where((F.col(rating) <= low) & (F.col(prediction) >= high))
