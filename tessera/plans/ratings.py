"""Movie ratings: curation, summaries, splits and recommendations over ``ratings``.

A user may rate a movie again later; curation keeps the latest rating of each
(user, movie) pair (the higher rating wins a tie in time). Everything else runs
on the curated pairs. The recommendation model is trained on a repeatable 80%
of the pairs chosen by a hash of (user_id, movie_id).
"""

from __future__ import annotations


from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features as feat
from tessera.operators import metrics as met
from tessera.operators import recommend as rec
from tessera.operators import windows as win
from tessera.session import job_path, scratch_path
from tessera.sources.files import write_parquet
from tessera.sources.tables import read_table

SPLIT_SEED = 80
TEST_FRACTION = 0.2


def curated(spark: SparkSession, root: str) -> DataFrame:
    """Latest rating per (user, movie), ties in time broken by the higher rating."""
    r = read_table(spark, root, "ratings")
    latest = r.groupBy("user_id", "movie_id").agg(F.max(F.struct("rated_at", "rating")).alias("_l"))
    return latest.select("user_id", "movie_id", F.col("_l.rating").alias("rating"), F.col("_l.rated_at").alias("rated_at"),
                         F.timestamp_seconds(F.col("_l.rated_at")).alias("rated_ts"))


def _out(spark: SparkSession, job: str, out: str | None, root: str) -> str:
    return out or job_path(spark, job, root)


def ratings_curate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the curated ratings (replacing earlier output) and returns them."""
    path = _out(spark, "ratings_curate", out, root)
    write_parquet(curated(spark, root), path)
    return spark.read.parquet(path)


def rating_density(spark: SparkSession, root: str) -> DataFrame:
    """Users, movies, ratings and the filled percentage of the matrix."""
    return rec.rating_density(curated(spark, root), "user_id", "movie_id")


def movie_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lowest, highest and mean rating and distinct raters per movie."""
    return curated(spark, root).groupBy("movie_id").agg(
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"), F.avg("rating").alias("avg_rating"),
        F.countDistinct("user_id").alias("raters"))


def most_active_users(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` users with most curated ratings."""
    counts = curated(spark, root).groupBy("user_id").agg(F.count(F.lit(1)).alias("ratings"))
    top = win.top_k(counts, [F.col("ratings").desc(), F.col("user_id").asc()], k)
    return top.select(F.col("position").cast("int").alias("position"), "user_id", "ratings")


def user_favourites(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each user's ``k`` best-rated movies (latest first among equal ratings)."""
    ranked = win.top_k_rows(curated(spark, root), ["user_id"],
                            [F.col("rating").desc(), F.col("rated_at").desc(), F.col("movie_id").asc()], k)
    return ranked.select("user_id", F.col("position").cast("int").alias("position"), "movie_id", "rating",
                         (F.col("rating") > 4).alias("above_4"))


def rating_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Five disjoint, contiguous folds in order of time, user and movie.

    Numbering the whole table uses range partitions with per-range offsets rather
    than one global window.
    """
    c = curated(spark, root).select("user_id", "movie_id", "rating", "rated_at")
    folded = win.assign_folds(c, [F.col("rated_at"), F.col("user_id"), F.col("movie_id")], k)
    return folded.select("user_id", "movie_id", "rating", "fold")


def per_user_holdout(spark: SparkSession, root: str, start: int = 1, stop: int = 10) -> DataFrame:
    """Each user's ratings at positions ``start..stop`` of their history are test, the rest train."""
    out = feat.holdout_per_user(curated(spark, root), "user_id", ["rated_at", "movie_id"], start, stop)
    return out.select("user_id", "movie_id", "rating", F.col("position").cast("int").alias("position"), "part")


# --- model ------------------------------------------------------------------------

def _split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    c = curated(spark, root).select("user_id", "movie_id", "rating", "rated_at")
    is_test = feat.hash_uniform(SPLIT_SEED, "user_id", "movie_id") < TEST_FRACTION
    return c.where(~is_test), c.where(is_test)


def model(spark: SparkSession, root: str) -> tuple[ALSModel, DataFrame]:
    """The factorisation fitted to the training ratings, and its users (user_id, user).

    Users are numbered from 1, since a factorisation takes 32-bit ids only. Each call fits anew,
    so the model always belongs to the ratings as they are.
    """
    train, _ = _split(spark, root)
    users = win.global_row_number(train.where("user_id is not null").select("user_id").distinct(), ["user_id"], name="user")
    users = users.select("user_id", F.col("user").cast("int").alias("user"))
    fitted = rec.fit_als(train.join(users, "user_id"), "user", "movie_id", "rating", rank=10, reg=0.1, seed=42)
    path = scratch_path(spark, "rating-model")
    fitted.save(path)
    return ALSModel.load(path), users


def _scored_test(spark: SparkSession, root: str, fitted: ALSModel, users: DataFrame) -> DataFrame:
    _, test = _split(spark, root)
    return rec.predict_ratings(fitted, test.join(users, "user_id"))


def movie_recommendations(spark: SparkSession, root: str, k: int = 10, out: str | None = None) -> DataFrame:
    """Top ``k`` movies for every trained user; writes both factor tables and test RMSE, MAE and R squared."""
    path = _out(spark, "movie_recommendations", out, root)
    m, users = model(spark, root)
    factors = m.userFactors.join(users, F.col("id") == F.col("user")).select(F.col("user_id").alias("id"), "features")
    write_parquet(factors, f"{path}/user_factors")
    write_parquet(m.itemFactors, f"{path}/movie_factors")
    scored = _scored_test(spark, root, m, users)
    write_parquet(met.regression_metrics(scored, "rating", "prediction"), f"{path}/test_metrics")
    recs = rec.recommend_items(m, k, "user", "movie_id").join(users, "user")
    write_parquet(recs.select("user_id", "position", "movie_id", "score"), f"{path}/recommendations")
    return spark.read.parquet(f"{path}/recommendations")


def movie_audiences(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` users predicted to rate each trained movie highest."""
    m, users = model(spark, root)
    return rec.recommend_users(m, k, "user", "movie_id").join(users, "user").select("movie_id", "position", "user_id", "score")


def rating_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Held-out pairs of known users and movies, scored, clipped to 1-5 and rounded half to even."""
    return _scored_test(spark, root, *model(spark, root)).select(
        "user_id", "movie_id", "rating", "prediction", "rounded",
        ((F.col("rating") <= 1) & (F.col("prediction") >= 4)).alias("false_positive"))


def recommendation_ranking_metrics(spark: SparkSession, root: str, k: int = 5, depth: int = 15) -> DataFrame:
    """MAP and precision at ``k`` of each test user's top ``depth`` list against their
    held-out movies rated above 2.5."""
    _, test = _split(spark, root)
    relevant = test.where(F.col("rating") > 2.5).select("user_id", "movie_id")
    m, users = model(spark, root)
    tested = users.join(test.select("user_id"), "user_id", "left_semi")
    recs = rec.recommend_items(m, depth, "user", "movie_id", users=tested.select("user")).join(users, "user").drop("user")
    return rec.ranking_metrics(recs, relevant, "user_id", "movie_id", k).select(
        "users", "map", F.col(f"precision_at_{k}").alias("precision_at_5"))


# --- titles and genres ----------------------------------------------------------------

def _movies(spark: SparkSession, root: str) -> DataFrame:
    """(movie_id, title, genres): the names of the genre columns, ``unknown`` to ``western``, that are 1."""
    m = read_table(spark, root, "movies")
    names = m.columns[m.columns.index("unknown"):m.columns.index("western") + 1]
    marked = F.array_compact(F.array(*[F.when(F.col(g) == 1, F.lit(g)) for g in names]))
    return m.select("movie_id", "title", marked.alias("genres"))


def describe_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The recommended movies of each user with title, genres and the rounded rating; unlisted movies are left out."""
    recs = movie_recommendations(spark, root).join(_movies(spark, root), "movie_id")
    return recs.select("user_id", "position", "movie_id", "score", F.round("score").alias("rating"), "title", "genres")


def user_genre_tastes(spark: SparkSession, root: str) -> DataFrame:
    """How many movies of each genre every user has rated, and their mean rating."""
    rated = curated(spark, root).join(_movies(spark, root), "movie_id")
    return rated.select("user_id", F.explode("genres").alias("genre"), "rating").groupBy("user_id", "genre").agg(
        F.count("*").alias("movies"), F.avg("rating").alias("avg_rating"))


def similar_movies(spark: SparkSession, root: str, k: int = 10, least_common: int = 5) -> DataFrame:
    """For every movie, the ``k`` others that the same users rated most alike.

    Similarity is the cosine of the movies' ratings. Products are added up before the shuffle, so what is shuffled grows with
    the pairs of movies, whose number is fixed, and not with users.
    """
    r = curated(spark, root).where("rating is not null").select("user_id", "movie_id", F.col("rating").cast("bigint").alias("rating"))
    one, two = r.alias("one"), r.alias("two")
    pairs = one.join(two, (F.col("one.user_id") == F.col("two.user_id")) & (F.col("one.movie_id") < F.col("two.movie_id"))).groupBy(
        F.col("one.movie_id").alias("a"), F.col("two.movie_id").alias("b")).agg(
        F.count("*").alias("common_raters"), F.sum(F.col("one.rating") * F.col("two.rating")).alias("shared")).where(F.col("common_raters") >= least_common)
    sizes = r.groupBy("movie_id").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("size")).where("size > 0")
    pairs = pairs.join(sizes.select(F.col("movie_id").alias("a"), F.col("size").alias("size_a")), "a").join(
        sizes.select(F.col("movie_id").alias("b"), F.col("size").alias("size_b")), "b")
    alike = F.round(F.col("shared") / F.col("size_a") / F.col("size_b"), 6)
    both = pairs.select("common_raters", alike.alias("similarity"), F.inline(F.array(
        F.struct(F.col("a").alias("movie_id"), F.col("b").alias("similar_movie_id")), F.struct(F.col("b").alias("movie_id"), F.col("a").alias("similar_movie_id")))))
    top = win.top_k_rows(both, ["movie_id"], [F.desc("similarity"), F.asc("similar_movie_id")], k)
    titles = read_table(spark, root, "movies").select(F.col("movie_id").alias("similar_movie_id"), F.col("title").alias("similar_title"))
    return top.join(titles, "similar_movie_id", "left").select(
        "movie_id", F.col("position").cast("int").alias("position"), "similar_movie_id", "similar_title", "common_raters", "similarity")


# --- reference SQL ------------------------------------------------------------------

_CURATED_SQL = """(SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating, MAX(rated_at) AS rated_at,
        to_timestamp(MAX(rated_at)) AS rated_ts
   FROM ratings GROUP BY user_id, movie_id)"""

RATINGS_CURATE_SQL = f"SELECT * FROM {_CURATED_SQL} c"

RATING_DENSITY_SQL = f"""
SELECT CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users, CAST(COUNT(DISTINCT movie_id) AS BIGINT) AS movies,
       CAST(COUNT(*) AS BIGINT) AS ratings,
       100.0 * COUNT(*) / (COUNT(DISTINCT user_id) * COUNT(DISTINCT movie_id)) AS density_pct
FROM {_CURATED_SQL} c
"""

MOVIE_RATING_SUMMARY_SQL = f"""
SELECT movie_id, MIN(rating) AS min_rating, MAX(rating) AS max_rating, AVG(rating) AS avg_rating,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS raters
FROM {_CURATED_SQL} c GROUP BY movie_id
"""

MOST_ACTIVE_USERS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, user_id) AS INTEGER) AS position, user_id,
       CAST(COUNT(*) AS BIGINT) AS ratings
FROM {_CURATED_SQL} c GROUP BY user_id QUALIFY position <= 10
"""

USER_FAVOURITES_SQL = f"""
SELECT user_id, CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY rating DESC, rated_at DESC, movie_id)
       AS INTEGER) AS position, movie_id, rating, rating > 4 AS above_4
FROM {_CURATED_SQL} c QUALIFY position <= 10
"""

RATING_FOLDS_SQL = f"""
SELECT user_id, movie_id, rating,
       CAST(FLOOR(5 * (ROW_NUMBER() OVER (ORDER BY rated_at, user_id, movie_id) - 1) / COUNT(*) OVER ()) + 1
            AS INTEGER) AS fold
FROM {_CURATED_SQL} c
"""

PER_USER_HOLDOUT_SQL = f"""
SELECT user_id, movie_id, rating,
       CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id) AS INTEGER) AS position,
       CASE WHEN ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id) BETWEEN 1 AND 10
            THEN 'test' ELSE 'train' END AS part
FROM {_CURATED_SQL} c
"""

USER_GENRE_TASTES_SQL = f"""
SELECT c.user_id, g.genre, COUNT(*) AS movies, AVG(c.rating) AS avg_rating
FROM {_CURATED_SQL} c
JOIN (UNPIVOT (SELECT * EXCLUDE (title, release_date) FROM movies) ON COLUMNS(* EXCLUDE (movie_id)) INTO NAME genre VALUE flag) g
  ON g.movie_id = c.movie_id AND g.flag = 1
GROUP BY c.user_id, g.genre
"""

SIMILAR_MOVIES_SQL = f"""
WITH r AS (SELECT user_id, movie_id, CAST(rating AS BIGINT) AS rating FROM {_CURATED_SQL} c WHERE rating IS NOT NULL),
s AS (SELECT movie_id, sqrt(SUM(rating * rating)) AS size FROM r GROUP BY 1),
p AS (SELECT a.movie_id, b.movie_id AS similar_movie_id, COUNT(*) AS common_raters, SUM(a.rating * b.rating) AS shared
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2 HAVING COUNT(*) >= 5),
q AS (SELECT p.*, round(shared / least(s.size, t.size) / greatest(s.size, t.size), 6) AS similarity
      FROM p JOIN s ON s.movie_id = p.movie_id JOIN s t ON t.movie_id = similar_movie_id WHERE s.size > 0 AND t.size > 0),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id) AS position FROM q)
SELECT k.movie_id, CAST(position AS INTEGER) AS position, similar_movie_id, m.title AS similar_title, common_raters, similarity
FROM k LEFT JOIN movies m ON m.movie_id = similar_movie_id WHERE position <= 10
"""
