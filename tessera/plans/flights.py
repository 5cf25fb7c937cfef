"""Flight delay reports, profiles, models and route graph over ``flights``.

Rows that share a ``flight_id`` are identical copies, so jobs count each flight
once (``dropDuplicates`` on the id, which aggregates partially before its
shuffle). A flight is *delayed* for labels when ``depdelay >= 40``; the
breakdown report keeps its own strict ``> 40`` boundary. Splits and samples are
decided by a seeded hash of ``flight_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import bands, decode
from tessera.operators import features as feat
from tessera.operators import graph
from tessera.operators import metrics as met
from tessera.operators import models as mdl
from tessera.operators import profiling as prof
from tessera.operators import windows as win
from tessera.session import job_path
from tessera.sources.files import write_parquet
from tessera.sources.tables import read_table

LABEL_THRESHOLD = 40.0
CATEGORICAL = ["carrier", "origin", "dest"]
NUMERIC = ["dofw", "crsdephour", "crsdeptime", "crsarrtime", "crselapsedtime", "dist"]
DESCRIBED = ["dofw", "crsdephour", "crsdeptime", "depdelay", "crsarrtime", "arrdelay", "crselapsedtime", "dist"]
CORRELATED = ["depdelay", "arrdelay", "crselapsedtime", "dist", "crsdephour", "dofw"]
TEST_SEED, SAMPLE_SEED, SPLIT_SEED = 2022, 29, 25
TEST_FRACTION = 0.2
# Weekday codes 1..7 (Monday first) and their short names.
WEEKDAYS = {1: "Mon", 2: "Tue", 3: "Wed", 4: "Thu", 5: "Fri", 6: "Sat", 7: "Sun"}


def flights(spark: SparkSession, root: str) -> DataFrame:
    """Each flight once."""
    return read_table(spark, root, "flights").dropDuplicates(["flight_id"])


def labelled(spark: SparkSession, root: str) -> DataFrame:
    """Flights that departed (non-null delay) with ``label = depdelay >= 40``."""
    f = flights(spark, root).where(F.col("depdelay").isNotNull())
    return f.withColumn("label", (F.col("depdelay") >= LABEL_THRESHOLD).cast("int"))


def _is_test():
    return feat.hash_uniform(TEST_SEED, "flight_id") < TEST_FRACTION


def _out(spark: SparkSession, job: str, out: str | None, root: str) -> str:
    return out or job_path(spark, job, root)


# --- reports ------------------------------------------------------------------

def flight_delay_summary(spark: SparkSession, root: str) -> DataFrame:
    """Flights, cancelled flights and mean departure delay per carrier."""
    return flights(spark, root).groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("depdelay").isNull()).alias("cancelled"),
        F.avg("depdelay").alias("avg_depdelay"))


def longest_delays(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` longest departure delays (ties by flight id)."""
    f = flights(spark, root).where(F.col("depdelay").isNotNull())
    top = win.top_k(f, [F.col("depdelay").desc(), F.col("flight_id").asc()], k)
    return top.select(F.col("position").cast("int").alias("position"), "flight_id", "carrier", "origin", "dest",
                      "depdelay")


BREAKDOWN_DIMENSIONS = ["carrier", "dofw", "crsdephour", "origin", "dest", "route"]


def flight_delay_breakdown(spark: SparkSession, root: str, threshold: float = 40.0) -> DataFrame:
    """Delays over ``threshold`` (strict) by six dimensions, in one grouping-sets pass."""
    f = flights(spark, root).withColumn("route", F.concat_ws("-", "origin", "dest"))
    f = f.select(*[F.col(d).cast("string").alias(d) for d in BREAKDOWN_DIMENSIONS],
                 F.coalesce(F.col("depdelay") > threshold, F.lit(False)).alias("_late"))
    sets = [[F.col(d)] for d in BREAKDOWN_DIMENSIONS]
    grouped = f.groupingSets(sets, *[F.col(d) for d in BREAKDOWN_DIMENSIONS]).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if("_late").alias("delayed"),
        *[F.grouping(d).alias(f"_g_{d}") for d in BREAKDOWN_DIMENSIONS])
    dimension = value = None
    for d in BREAKDOWN_DIMENSIONS:
        is_d = F.col(f"_g_{d}") == 0
        dimension = F.when(is_d, F.lit(d)) if dimension is None else dimension.when(is_d, F.lit(d))
        value = F.when(is_d, F.col(d)) if value is None else value.when(is_d, F.col(d))
    return grouped.select(dimension.alias("dimension"), value.alias("value"), "flights", "delayed",
                          (F.col("delayed") / F.col("flights")).alias("delayed_share"))


def flight_delay_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Delayed (>= 40) and on-time counts per origin, cancelled flights left out."""
    f = labelled(spark, root)
    return f.groupBy("origin").agg(F.count_if(F.col("label") == 0).alias("on_time"),
                                   F.count_if(F.col("label") == 1).alias("delayed"))


def flight_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls and distinct values of every column over the rows as stored."""
    return prof.cardinality_profile(read_table(spark, root, "flights"))


def flight_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of each numeric column."""
    return prof.describe(flights(spark, root), DESCRIBED)


def flight_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns."""
    return prof.correlation_matrix(flights(spark, root), CORRELATED)


def flight_skew_profile(spark: SparkSession, root: str) -> DataFrame:
    """Population skewness of distance, elapsed time and delay, before and after log10."""
    return prof.skew_profile(flights(spark, root), ["dist", "crselapsedtime", "depdelay"])


def delay_class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of delayed and not delayed flights."""
    return prof.class_distribution(labelled(spark, root), "label", count="flights")


def delay_distance_grid(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Flight counts on a grid of distance and departure delay bins."""
    return prof.histogram_2d(labelled(spark, root), "dist", "depdelay", bins, names=("dist_bin", "delay_bin"),
                             count="flights")


def flight_labels(spark: SparkSession, root: str) -> DataFrame:
    """Weekday names, departure-hour bands and delay bands for each flight."""
    f = flights(spark, root)
    hour = bands("crsdephour", [0, 6, 12, 18, 24], ["night", "morning", "afternoon", "evening"])
    delay = bands("depdelay", [float("-inf"), 0, 15, 40, float("inf")], ["early", "on_time", "late", "delayed"])
    return f.select("flight_id", decode("dofw", WEEKDAYS).alias("weekday"), hour.alias("hour_band"),
                    delay.alias("delay_band"))


def carrier_share_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Each carrier's share of departures at each origin."""
    return (prof.share_within_group(flights(spark, root), "origin", "carrier")
            .withColumnRenamed("count", "flights"))


def carrier_delay_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Mean departure and arrival delay and distance per carrier, ranked by departure delay."""
    ranked = prof.group_means(flights(spark, root), ["carrier"], ["depdelay", "arrdelay", "dist"], "depdelay")
    return ranked.select("carrier", "avg_depdelay", "avg_arrdelay", "avg_dist", F.col("rank").cast("int"))


# --- graph --------------------------------------------------------------------

def airport_in_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Arriving flights and distinct origins per destination airport."""
    edges = flights(spark, root).select(F.col("origin").alias("src"), F.col("dest").alias("dst"))
    return graph.in_degrees(edges).select(F.col("id").alias("airport"), "in_degree",
                                          F.col("sources").alias("routes"))


def airport_pagerank(spark: SparkSession, root: str, reset: float = 0.01, iterations: int = 20) -> DataFrame:
    """PageRank of airports over distinct routes."""
    f = read_table(spark, root, "flights", ["origin", "dest"])
    vertices = f.select(F.col("origin").alias("id")).union(f.select(F.col("dest").alias("id")))
    edges = f.select(F.col("origin").alias("src"), F.col("dest").alias("dst"))
    return graph.pagerank(vertices, edges, reset, iterations).withColumnRenamed("id", "airport")


# --- samples and splits -------------------------------------------------------

def flight_rebalance_sample(spark: SparkSession, root: str, on_time_rate: float = 0.29) -> DataFrame:
    """On-time flights kept at ``on_time_rate``, delayed flights all, by a hash of the id."""
    f = labelled(spark, root)
    return feat.rebalance(f, "label", {0: on_time_rate, 1: 1.0}, SAMPLE_SEED, ["flight_id"]).select(
        "flight_id", "label", "depdelay")


def flight_stratified_split(spark: SparkSession, root: str, fraction: float = 0.25) -> DataFrame:
    """About ``fraction`` of each class to validation, the rest to training, by a hash of the id."""
    f = labelled(spark, root)
    return feat.stratified_split(f, ["flight_id"], fraction, SPLIT_SEED).select("flight_id", "label", "part")


def delay_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weights that balance the classes: positives get the negative share (2 places), negatives the rest."""
    return feat.class_weights(labelled(spark, root), "label").select("flight_id", "label", "weight")


# --- models -------------------------------------------------------------------

def _tree_stages():
    return mdl.feature_stages(CATEGORICAL, NUMERIC, scale=False, one_hot=True, on_unseen="skip")


def _fit_delay_tree(spark: SparkSession, root: str, path: str):
    f = labelled(spark, root)
    train = feat.rebalance(f.where(~_is_test()), "label", {0: 0.29, 1: 1.0}, SAMPLE_SEED, ["flight_id"])
    best, scores = mdl.cross_validate(train, _tree_stages(), mdl.decision_tree(), {"maxDepth": [4, 6, 8]}, folds=3)
    write_parquet(scores, f"{path}/cv_scores")
    model = mdl.save_and_reload(best, f"{path}/model")
    return model, f


def flight_delay_tree(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cross-validated decision tree for ``depdelay >= 40``; saved, reloaded and scored on held-out flights.

    Writes the cross-validation scores, the model, the scored test flights and
    their confusion matrix, classification report and majority baseline.
    """
    path = _out(spark, "flight_delay_tree", out, root)
    model, f = _fit_delay_tree(spark, root, path)
    scored = model.transform(f.where(_is_test())).select(
        "flight_id", "label", F.col("prediction").cast("int").alias("prediction"),
        mdl.positive_probability().alias("probability"))
    write_parquet(scored, f"{path}/scored")
    scored = spark.read.parquet(f"{path}/scored")
    write_parquet(met.confusion_matrix(scored), f"{path}/confusion_matrix")
    write_parquet(met.classification_report(scored), f"{path}/report")
    write_parquet(met.majority_baseline(scored), f"{path}/majority_baseline")
    return scored


def delay_feature_importance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Expanded features of the fitted delay tree ranked by importance, with readable names.

    Fits the tree of :func:`flight_delay_tree` to the flights as they are.
    """
    model, f = _fit_delay_tree(spark, root, _out(spark, "delay_feature_importance", out, root))
    names = mdl.feature_names(model, f)
    return mdl.rank_features(spark, names, model.stages[-1].featureImportances.toArray()).select(
        F.col("position").cast("int").alias("position"), "feature", "importance")


def delay_weighted_logistic(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Class-weighted logistic model of delay; returns ROC points of its test scores.

    Writes the loss history and a summary with the area under ROC and the threshold of highest F1.
    """
    path = _out(spark, "delay_weighted_logistic", out, root)
    f = labelled(spark, root)
    train = feat.class_weights(f.where(~_is_test()), "label")
    stages = mdl.feature_stages(CATEGORICAL, NUMERIC, scale=True, one_hot=True, on_unseen="keep")
    model = mdl.Pipeline(stages=[*stages, mdl.logistic(weight="weight", iterations=100)]).fit(train)
    history = model.stages[-1].summary.objectiveHistory
    write_parquet(spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], "iteration int, loss double"),
                  f"{path}/loss_history")
    scored = model.transform(f.where(_is_test())).select("label", mdl.positive_probability().alias("probability"))
    points = met.roc_points(scored)
    write_parquet(points, f"{path}/roc")
    points = spark.read.parquet(f"{path}/roc")
    write_parquet(met.roc_summary(points), f"{path}/summary")
    return points.select("threshold", "tpr", "fpr", "precision", "recall", "f1")


def delay_forest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Random forest (60 trees, depth 10, 25 bins, Gini); saved, then scored on held-out flights."""
    path = _out(spark, "delay_forest", out, root)
    f = labelled(spark, root)
    model = mdl.Pipeline(stages=[*_tree_stages(), mdl.random_forest()]).fit(f.where(~_is_test()))
    model = mdl.save_and_reload(model, f"{path}/model")
    scored = model.transform(f.where(_is_test())).select(
        "flight_id", "label", F.col("prediction").cast("int").alias("prediction"),
        mdl.positive_probability().alias("probability"))
    write_parquet(scored, f"{path}/scored")
    return spark.read.parquet(f"{path}/scored")


def arrival_delay_regression(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Elastic-net model of arrival delay; writes coefficients and test RMSE, MAE and R squared."""
    path = _out(spark, "arrival_delay_regression", out, root)
    f = flights(spark, root).where(F.col("depdelay").isNotNull() & F.col("arrdelay").isNotNull())
    numeric = ["depdelay", "dist", "crselapsedtime", "crsdephour"]
    model = mdl.Pipeline(stages=[*mdl.feature_stages([], numeric, scale=True), mdl.linear("arrdelay")]).fit(
        f.where(~_is_test()))
    lr = model.stages[-1]
    coef = [(name, float(v)) for name, v in zip(numeric, lr.coefficients.toArray())] + [("intercept", lr.intercept)]
    write_parquet(spark.createDataFrame(coef, "term string, value double"), f"{path}/coefficients")
    scored = model.transform(f.where(_is_test())).select("flight_id", "arrdelay", "prediction")
    write_parquet(scored, f"{path}/scored")
    scored = spark.read.parquet(f"{path}/scored")
    write_parquet(met.regression_metrics(scored, "arrdelay", "prediction"), f"{path}/metrics")
    return scored


# --- reference SQL --------------------------------------------------------------

_F = "(SELECT DISTINCT * FROM flights)"

FLIGHT_DELAY_SUMMARY_SQL = f"""
SELECT carrier, CAST(COUNT(*) AS BIGINT) AS flights, CAST(COUNT(*) FILTER (WHERE depdelay IS NULL) AS BIGINT) AS cancelled,
       AVG(depdelay) AS avg_depdelay FROM {_F} f GROUP BY carrier
"""

LONGEST_DELAYS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY depdelay DESC, flight_id) AS INTEGER) AS position,
       flight_id, carrier, origin, dest, depdelay
FROM {_F} f WHERE depdelay IS NOT NULL QUALIFY position <= 5
"""

FLIGHT_DELAY_BREAKDOWN_SQL = " UNION ALL ".join(
    f"""SELECT '{d}' AS dimension, CAST({expr} AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS flights,
       CAST(COUNT(*) FILTER (WHERE depdelay > 40) AS BIGINT) AS delayed,
       COUNT(*) FILTER (WHERE depdelay > 40) / COUNT(*) AS delayed_share FROM {_F} f GROUP BY 2"""
    for d, expr in [("carrier", "carrier"), ("dofw", "dofw"), ("crsdephour", "crsdephour"), ("origin", "origin"),
                    ("dest", "dest"), ("route", "origin || '-' || dest")])

FLIGHT_DELAY_MATRIX_SQL = f"""
SELECT origin, CAST(COUNT(*) FILTER (WHERE depdelay < 40) AS BIGINT) AS on_time,
       CAST(COUNT(*) FILTER (WHERE depdelay >= 40) AS BIGINT) AS delayed
FROM {_F} f WHERE depdelay IS NOT NULL GROUP BY origin
"""

_FLIGHT_COLUMNS = ["flight_id", "carrier", "origin", "dest", "dofw", "crsdephour", "crsdeptime", "depdelay",
                   "crsarrtime", "arrdelay", "crselapsedtime", "dist"]

FLIGHT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT {c}) AS BIGINT) AS distinct_values
       FROM flights""" for c in _FLIGHT_COLUMNS)

FLIGHT_DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(COUNT({c}) AS BIGINT) AS n, AVG(CAST({c} AS DOUBLE)) AS mean,
       STDDEV_SAMP(CAST({c} AS DOUBLE)) AS stddev, CAST(MIN({c}) AS DOUBLE) AS min, CAST(MAX({c}) AS DOUBLE) AS max
       FROM {_F} f""" for c in DESCRIBED)

FLIGHT_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END AS corr
       FROM {_F} f WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in CORRELATED for b in CORRELATED if a != b)

FLIGHT_SKEW_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name,
  (SELECT CAST(COUNT({c}) AS BIGINT) FROM {_F} f) AS n,
  (SELECT AVG(POW(x - m, 3)) / POW(AVG(POW(x - m, 2)), 1.5)
     FROM (SELECT CAST({c} AS DOUBLE) AS x, AVG(CAST({c} AS DOUBLE)) OVER () AS m FROM {_F} f WHERE {c} IS NOT NULL) s)
     AS skew,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM {_F} f WHERE {c} > 0) AS n_positive,
  (SELECT AVG(POW(x - m, 3)) / POW(AVG(POW(x - m, 2)), 1.5)
     FROM (SELECT LOG10({c}) AS x, AVG(LOG10({c})) OVER () AS m FROM {_F} f WHERE {c} > 0) s) AS log_skew
""" for c in ["dist", "crselapsedtime", "depdelay"])

DELAY_CLASS_DISTRIBUTION_SQL = f"""
SELECT CAST(depdelay >= 40 AS INTEGER) AS label, CAST(COUNT(*) AS BIGINT) AS flights,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM {_F} f WHERE depdelay IS NOT NULL GROUP BY 1
"""

DELAY_DISTANCE_GRID_SQL = f"""
WITH f AS (SELECT * FROM {_F} f WHERE depdelay IS NOT NULL),
s AS (SELECT MIN(dist) AS xlo, MAX(dist) AS xhi, MIN(depdelay) AS ylo, MAX(depdelay) AS yhi FROM f)
SELECT CASE WHEN xhi = xlo THEN 1 ELSE LEAST(CAST(FLOOR((dist - xlo) / ((xhi - xlo) / 10)) AS INTEGER) + 1, 10) END
         AS dist_bin,
       CASE WHEN yhi = ylo THEN 1 ELSE LEAST(CAST(FLOOR((depdelay - ylo) / ((yhi - ylo) / 10)) AS INTEGER) + 1, 10) END
         AS delay_bin,
       CAST(COUNT(*) AS BIGINT) AS flights
FROM f, s GROUP BY 1, 2
"""

FLIGHT_LABELS_SQL = f"""
SELECT flight_id,
  CASE dofw WHEN 1 THEN 'Mon' WHEN 2 THEN 'Tue' WHEN 3 THEN 'Wed' WHEN 4 THEN 'Thu' WHEN 5 THEN 'Fri'
            WHEN 6 THEN 'Sat' WHEN 7 THEN 'Sun' END AS weekday,
  CASE WHEN crsdephour >= 0 AND crsdephour < 6 THEN 'night' WHEN crsdephour >= 6 AND crsdephour < 12 THEN 'morning'
       WHEN crsdephour >= 12 AND crsdephour < 18 THEN 'afternoon'
       WHEN crsdephour >= 18 AND crsdephour < 24 THEN 'evening' END AS hour_band,
  CASE WHEN depdelay < 0 THEN 'early' WHEN depdelay < 15 THEN 'on_time' WHEN depdelay < 40 THEN 'late'
       WHEN depdelay >= 40 THEN 'delayed' END AS delay_band
FROM {_F} f
"""

CARRIER_SHARE_BY_ORIGIN_SQL = f"""
SELECT origin, carrier, CAST(COUNT(*) AS BIGINT) AS flights,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY origin) AS share
FROM {_F} f GROUP BY 1, 2
"""

CARRIER_DELAY_RANKING_SQL = f"""
SELECT carrier, AVG(depdelay) AS avg_depdelay, AVG(arrdelay) AS avg_arrdelay, AVG(dist) AS avg_dist,
       CAST(RANK() OVER (ORDER BY AVG(depdelay) DESC NULLS LAST) AS INTEGER) AS rank
FROM {_F} f GROUP BY carrier
"""

AIRPORT_IN_DEGREES_SQL = f"""
SELECT dest AS airport, CAST(COUNT(*) AS BIGINT) AS in_degree, CAST(COUNT(DISTINCT origin) AS BIGINT) AS routes
FROM {_F} f GROUP BY dest
"""


def _pagerank_sql(iterations: int = 20, reset: float = 0.01) -> str:
    ctes = ["v AS (SELECT origin AS id FROM flights UNION SELECT dest FROM flights)",
            "e AS (SELECT DISTINCT origin AS src, dest AS dst FROM flights)",
            "od AS (SELECT src, COUNT(*) AS deg FROM e GROUP BY src)",
            "r0 AS (SELECT id, 1.0::DOUBLE AS rank FROM v)"]
    for i in range(1, iterations + 1):
        ctes.append(f"""r{i} AS (SELECT v.id, {reset} + {1 - reset} * COALESCE(c.s, 0) AS rank FROM v LEFT JOIN
            (SELECT e.dst, SUM(r.rank / od.deg) AS s FROM e JOIN r{i - 1} r ON r.id = e.src
             JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = v.id)""")
    last = f"r{iterations}"
    return (f"WITH {', '.join(ctes)} SELECT id AS airport, rank * (SELECT COUNT(*) FROM {last}) / "
            f"(SELECT SUM(rank) FROM {last}) AS pagerank FROM {last}")


AIRPORT_PAGERANK_SQL = _pagerank_sql()

DELAY_CLASS_WEIGHTS_SQL = f"""
WITH f AS (SELECT flight_id, CAST(depdelay >= 40 AS INTEGER) AS label FROM {_F} f WHERE depdelay IS NOT NULL),
s AS (SELECT ROUND(AVG(CASE WHEN label = 0 THEN 1.0 ELSE 0.0 END), 2) AS neg FROM f)
SELECT flight_id, label, CASE WHEN label = 1 THEN neg ELSE 1.0 - neg END AS weight FROM f, s
"""
