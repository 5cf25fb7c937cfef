"""Listening profiles, segments and clusters over ``plays`` and ``listeners``.

A play redelivered under the same ``event_id`` counts once. Dayparts use the
hour of the play's wall-clock time: morning [5, 12), afternoon [12, 17),
evening [17, 22) and night for the rest, so the four parts always add up to
the total. Profiles are one ``groupBy`` per listener with map-side partial
aggregation, so the hot track and the hot listener do not concentrate rows
before the shuffle.
"""

from __future__ import annotations

from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import parse_time
from tessera.operators import aggregates as agg
from tessera.operators import models as mdl
from tessera.operators import profiling as prof
from tessera.operators import relational as rel
from tessera.operators import windows as win
from tessera.operators.streaks import streaks
from tessera.session import job_path
from tessera.sources.files import parse_kv_strict, read_lines, strict_pairs, write_json, write_lines, write_parquet
from tessera.sources.tables import read_table

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAYPARTS = ["morning", "afternoon", "evening", "night"]
PROFILE_MEASURES = ["distinct_tracks", "mobile_plays", "morning", "afternoon", "evening", "night", "total_plays"]


def plays(spark: SparkSession, root: str) -> DataFrame:
    """Each play once, with its parsed wall-clock time and hour."""
    p = read_table(spark, root, "plays").dropDuplicates(["event_id"])
    ts = parse_time("datetime", TIME_FORMAT)
    return p.withColumn("played_at", ts).withColumn("hour", F.hour(ts))


def _daypart_counts():
    h = F.col("hour")
    morning = (h >= 5) & (h < 12)
    afternoon = (h >= 12) & (h < 17)
    evening = (h >= 17) & (h < 22)
    night = ~F.coalesce(morning | afternoon | evening, F.lit(False))
    return [F.count_if(morning).alias("morning"), F.count_if(afternoon).alias("afternoon"),
            F.count_if(evening).alias("evening"), F.count_if(night).alias("night")]


def profile(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: distinct tracks, mobile plays, plays per daypart and total plays."""
    return plays(spark, root).groupBy("customer_id").agg(
        F.countDistinct("track_id").alias("distinct_tracks"), F.count_if(F.col("is_mobile") == 1).alias("mobile_plays"),
        *_daypart_counts(), F.count(F.lit(1)).alias("total_plays"))


def listeners(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listeners")


def _out(spark: SparkSession, job: str, out: str | None, root: str) -> str:
    return out or job_path(spark, job, root)


def plays_curate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parses play times, drops redeliveries, quarantines unparseable times and writes plays
    partitioned by play date (a rerun replaces only the partitions it covers)."""
    path = _out(spark, "plays_curate", out, root)
    p = plays(spark, root)
    write_parquet(p.where(F.col("played_at").isNull()).drop("played_at", "hour"), f"{path}/quarantine")
    good = p.where(F.col("played_at").isNotNull()).select(
        "event_id", "customer_id", "track_id", "played_at", F.to_date("played_at").alias("play_date"),
        (F.col("is_mobile") == 1).alias("is_mobile"), "zip")
    write_parquet(good, f"{path}/plays", partition_by=["play_date"], dynamic_overwrite=True)
    return spark.read.parquet(f"{path}/plays").select(
        "event_id", "customer_id", "track_id", "played_at", "play_date", "is_mobile", "zip")


def listener_daypart_profile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes and returns the per-listener daypart profile."""
    path = _out(spark, "listener_daypart_profile", out, root)
    write_parquet(profile(spark, root), path)
    return spark.read.parquet(path)


def _known_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile(spark, root).join(listeners(spark, root).select("customer_id", "level", "gender", "zip"),
                                     "customer_id")


def segment_dayparts(spark: SparkSession, root: str) -> DataFrame:
    """Mean plays per daypart by service level, over known listeners with plays."""
    return _known_profile(spark, root).groupBy("level").agg(
        F.count(F.lit(1)).alias("listeners"), *[F.avg(d).alias(f"avg_{d}") for d in DAYPARTS])


def segment_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Mean distinct tracks per listener and mean mobile plays among mobile listeners, by level."""
    mobile = F.col("mobile_plays") > 0
    return _known_profile(spark, root).groupBy("level").agg(
        F.count(F.lit(1)).alias("listeners"), F.avg("distinct_tracks").alias("avg_distinct_tracks"),
        F.count_if(mobile).alias("mobile_listeners"), F.avg(F.when(mobile, F.col("mobile_plays"))).alias("avg_mobile_plays"))


def level_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Listener counts by level and gender code as a cross table with a total."""
    t = agg.conditional_counts(listeners(spark, root), ["level"], {
        "gender_0": F.col("gender") == 0, "gender_1": F.col("gender") == 1, "gender_unknown": F.col("gender").isNull()})
    return t.withColumn("total", F.col("gender_0") + F.col("gender_1") + F.col("gender_unknown"))


def top_listener_zips(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` zip codes with most listeners."""
    counts = listeners(spark, root).groupBy("zip").agg(F.count(F.lit(1)).alias("listeners"))
    top = win.top_k(counts, [F.col("listeners").desc(), F.col("zip").asc()], k)
    return top.select(F.col("position").cast("int").alias("position"), "zip", "listeners")


def signups_per_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Listeners and active listeners per campaign, those without one as a null campaign."""
    return listeners(spark, root).groupBy("campaign").agg(F.count(F.lit(1)).alias("listeners"),
                                                          F.count_if(F.col("status") == 1).alias("active"))


def listener_profile_stats(spark: SparkSession, root: str) -> DataFrame:
    """n, mean, sample deviation, minimum and maximum of each profile measure."""
    return prof.describe(profile(spark, root), PROFILE_MEASURES, key="measure")


def top_tracks_approx(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Tracks holding at least ``share`` of all plays.

    Counts come from an exact per-track aggregate with map-side combining (one
    row per track leaves each task), which is within any approximation bound.
    """
    p = plays(spark, root)
    counts = p.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"))
    total = p.select(F.count(F.lit(1))).scalar()
    return (counts.where(F.col("plays") >= F.lit(share) * total)
            .select("track_id", "plays", (F.col("plays") / total).alias("share")))


def track_listeners_approx(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct listeners per track (HyperLogLog++ with relative error ``rsd``)."""
    p = read_table(spark, root, "plays", ["track_id", "customer_id"])
    return p.groupBy("track_id").agg(F.approx_count_distinct("customer_id", rsd).alias("listeners"))


def plays_per_listener_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per level: listeners and approximate quartiles and 99th percentile of plays per listener."""
    counts = (plays(spark, root).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
              .join(listeners(spark, root).select("customer_id", "level"), "customer_id"))
    q = counts.groupBy("level").agg(F.count(F.lit(1)).alias("listeners"),
                                    *[F.percentile_approx("n", p, 10000).alias(name)
                                      for p, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]])
    return q.select("level", "listeners", *[F.col(c).cast("bigint").alias(c) for c in ["p25", "p50", "p75", "p99"]])


def listener_track_sets(spark: SparkSession, root: str) -> DataFrame:
    """Per listener, the sorted distinct tracks played and the number of plays."""
    return plays(spark, root).groupBy("customer_id").agg(
        F.sort_array(F.collect_set("track_id")).alias("tracks"), F.count(F.lit(1)).alias("plays"))


def daypart_long(spark: SparkSession, root: str) -> DataFrame:
    """The daypart profile as one row per listener and daypart."""
    return agg.unpivot(profile(spark, root), ["customer_id"], DAYPARTS, "daypart", "plays")


NESTED_SCHEMA = ("customer_id bigint, info struct<level:int,gender:int,zip:int>, "
                 "dayparts map<string,bigint>, counts array<bigint>")


def listener_profile_nested(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Packs each known listener's profile into a struct, a map and an array, writes JSON
    lines and reads them back with the declared nested schema."""
    path = _out(spark, "listener_profile_nested", out, root)
    nested = _known_profile(spark, root).select(
        "customer_id", F.struct("level", "gender", "zip").alias("info"),
        F.create_map(*[x for d in DAYPARTS for x in (F.lit(d), F.col(d))]).alias("dayparts"),
        F.array("distinct_tracks", "mobile_plays", "total_plays").alias("counts"))
    write_json(nested, path)
    return spark.read.schema(NESTED_SCHEMA).json(path)


# --- clusters -------------------------------------------------------------------

def _cluster_input(spark: SparkSession, root: str) -> DataFrame:
    prof_df = _known_profile(spark, root)
    assembled = VectorAssembler(inputCols=DAYPARTS, outputCol="raw").transform(
        prof_df.select("customer_id", *[F.col(d).cast("double").alias(d) for d in DAYPARTS]))
    return StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(
        assembled)


def _centres(spark: SparkSession, centres, kind: str) -> DataFrame:
    rows = [(kind, i, *[float(x) for x in c]) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, "model string, cluster int, " + ", ".join(f"{d} double" for d in DAYPARTS))


def listener_clusters(spark: SparkSession, root: str, k: int = 8, out: str | None = None) -> DataFrame:
    """k-means on standardized daypart counts; writes assignments and centres, returns
    one row per cluster with its size and centre (in standard units)."""
    path = _out(spark, "listener_clusters", out, root)
    data = _cluster_input(spark, root)
    model = mdl.kmeans(k).fit(data)
    assigned = model.transform(data).select("customer_id", F.col("prediction").alias("cluster"))
    write_parquet(assigned, f"{path}/assignments")
    write_parquet(_centres(spark, model.clusterCenters(), "kmeans").withColumn(
        "training_cost", F.lit(float(model.summary.trainingCost))), f"{path}/centres")
    sizes = spark.read.parquet(f"{path}/assignments").groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return sizes.join(spark.read.parquet(f"{path}/centres").drop("model"), "cluster")


def listener_mixture_clusters(spark: SparkSession, root: str, k: int = 4, out: str | None = None) -> DataFrame:
    """Gaussian mixture on standardized daypart counts (weights, means, covariances and
    memberships written) and a bisecting k-means variant; returns mixture components with
    weights and means beside the bisecting cluster sizes."""
    path = _out(spark, "listener_mixture_clusters", out, root)
    data = _cluster_input(spark, root)
    gmm = mdl.mixture(k).fit(data)
    members = gmm.transform(data).select("customer_id", F.col("prediction").alias("component"),
                                         vector_to_array("probability").alias("membership"))
    write_parquet(members, f"{path}/memberships")
    g = gmm.gaussiansDF.select(F.monotonically_increasing_id().alias("_i"), vector_to_array("mean").alias("mean"),
                               F.col("cov").cast("string").alias("covariance"))
    write_parquet(g, f"{path}/gaussians")
    bis = mdl.bisecting(k).fit(data)
    write_parquet(bis.transform(data).select("customer_id", F.col("prediction").alias("cluster")),
                  f"{path}/bisecting_assignments")
    weights = spark.createDataFrame([("mixture", i, float(w)) for i, w in enumerate(gmm.weights)],
                                    "model string, cluster int, weight double")
    means = _centres(spark, [gm.mean.toArray() for gm in gmm.gaussians], "mixture")
    sizes = (spark.read.parquet(f"{path}/memberships").groupBy(F.col("component").alias("cluster"))
             .agg(F.count(F.lit(1)).alias("size")).withColumn("model", F.lit("mixture")))
    mixture = weights.join(means, ["model", "cluster"]).join(sizes, ["model", "cluster"], "left")
    bsizes = (spark.read.parquet(f"{path}/bisecting_assignments").groupBy("cluster")
              .agg(F.count(F.lit(1)).alias("size")).withColumn("model", F.lit("bisecting")))
    bcent = _centres(spark, bis.clusterCenters(), "bisecting")
    bisecting = bcent.join(bsizes, ["model", "cluster"], "left").withColumn("weight", F.lit(None).cast("double"))
    return mixture.unionByName(bisecting)


def cluster_activity(spark: SparkSession, root: str, k: int = 8, out: str | None = None) -> DataFrame:
    """Play counts by listener cluster, by hour of day and by both, in one grouping-sets pass."""
    path = _out(spark, "cluster_activity", out, root)
    listener_clusters(spark, root, k, out=f"{path}/clusters")
    assigned = spark.read.parquet(f"{path}/clusters/assignments")
    scored = plays(spark, root).join(assigned, "customer_id")
    grouped = scored.groupingSets([[F.col("cluster")], [F.col("hour")], [F.col("cluster"), F.col("hour")]],
                                  F.col("cluster"), F.col("hour")).agg(
        F.count(F.lit(1)).alias("plays"), F.grouping_id("cluster", "hour").alias("_gid"))
    level = F.when(F.col("_gid") == 0, "cluster_hour").when(F.col("_gid") == 1, "cluster").otherwise("hour")
    return grouped.select(level.alias("level"), "cluster", "hour", "plays")


def listener_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: days with music, the longest run of consecutive ones, and the run that is still going on."""
    day = F.to_date(parse_time("datetime", TIME_FORMAT))
    p = read_table(spark, root, "plays").select("customer_id", day.alias("day")).where("day is not null")
    found = p.groupBy("customer_id").agg(streaks("day").alias("s")).select("customer_id", "s.days", "s.runs.*")
    goes_on = F.col("last_day") == p.agg(F.max("day")).scalar()
    return found.select("customer_id", F.col("days").alias("play_days"), F.col("longest").alias("longest_streak"), "longest_start",
                        F.when(goes_on, F.col("latest")).otherwise(0).alias("current_streak"))


def import_listener_file(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Loads a partner's text file of listeners, one line of name=value pairs each.

    A line with a pair that is anything else is rejected whole and kept as it is under ``out``/rejected. The marker ? for a missing value
    becomes "unknown", and a full stop after a level goes. Also writes the missing values per column (``out``/missing) and
    a table of level by gender (``out``/level_by_gender), and returns the accepted rows from ``out``/listeners.
    """
    lines = read_lines(spark, path)
    columns = ["customer_id", "gender", "level", "campaign"]
    write_lines(lines.where(~strict_pairs("value", len(columns))), f"{out}/rejected")
    rows = parse_kv_strict(lines, columns).withColumn("level", F.regexp_replace("level", r"\.$", ""))
    write_parquet(prof.missing_profile(rows, "?"), f"{out}/missing")
    rows = rel.replace_values(rows, {"?": "unknown"}, columns[1:])
    write_parquet(rows.withColumn("customer_id", F.col("customer_id").try_cast("bigint")), f"{out}/listeners")
    accepted = spark.read.parquet(f"{out}/listeners")
    write_parquet(agg.crosstab(accepted, "level", "gender"), f"{out}/level_by_gender")
    return accepted


# --- reference SQL -------------------------------------------------------------

_PLAYS_SQL = """(SELECT *, hour(try_strptime(datetime, '%Y-%m-%d %H:%M:%S')) AS hour
   FROM (SELECT DISTINCT ON (event_id) * FROM plays))"""

_PROFILE_SQL = f"""(SELECT customer_id, CAST(COUNT(DISTINCT track_id) AS BIGINT) AS distinct_tracks,
        CAST(COUNT(*) FILTER (WHERE is_mobile = 1) AS BIGINT) AS mobile_plays,
        CAST(COUNT(*) FILTER (WHERE hour >= 5 AND hour < 12) AS BIGINT) AS morning,
        CAST(COUNT(*) FILTER (WHERE hour >= 12 AND hour < 17) AS BIGINT) AS afternoon,
        CAST(COUNT(*) FILTER (WHERE hour >= 17 AND hour < 22) AS BIGINT) AS evening,
        CAST(COUNT(*) FILTER (WHERE hour IS NULL OR hour < 5 OR hour >= 22) AS BIGINT) AS night,
        CAST(COUNT(*) AS BIGINT) AS total_plays
   FROM {_PLAYS_SQL} p GROUP BY customer_id)"""

PLAYS_CURATE_SQL = f"""
SELECT event_id, customer_id, track_id, try_strptime(datetime, '%Y-%m-%d %H:%M:%S') AS played_at,
       CAST(try_strptime(datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS play_date, is_mobile = 1 AS is_mobile, zip
FROM {_PLAYS_SQL} p WHERE try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

LISTENER_DAYPART_PROFILE_SQL = f"SELECT * FROM {_PROFILE_SQL} p"

SEGMENT_DAYPARTS_SQL = f"""
SELECT l.level, CAST(COUNT(*) AS BIGINT) AS listeners, AVG(morning) AS avg_morning, AVG(afternoon) AS avg_afternoon,
       AVG(evening) AS avg_evening, AVG(night) AS avg_night
FROM {_PROFILE_SQL} p JOIN listeners l ON p.customer_id = l.customer_id GROUP BY l.level
"""

SEGMENT_ENGAGEMENT_SQL = f"""
SELECT l.level, CAST(COUNT(*) AS BIGINT) AS listeners, AVG(distinct_tracks) AS avg_distinct_tracks,
       CAST(COUNT(*) FILTER (WHERE mobile_plays > 0) AS BIGINT) AS mobile_listeners,
       AVG(mobile_plays) FILTER (WHERE mobile_plays > 0) AS avg_mobile_plays
FROM {_PROFILE_SQL} p JOIN listeners l ON p.customer_id = l.customer_id GROUP BY l.level
"""

LEVEL_BY_GENDER_SQL = """
SELECT level, CAST(COUNT(*) FILTER (WHERE gender = 0) AS BIGINT) AS gender_0,
       CAST(COUNT(*) FILTER (WHERE gender = 1) AS BIGINT) AS gender_1,
       CAST(COUNT(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS gender_unknown,
       CAST(COUNT(*) FILTER (WHERE gender = 0 OR gender = 1 OR gender IS NULL) AS BIGINT) AS total
FROM listeners GROUP BY level
"""

TOP_LISTENER_ZIPS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, zip) AS INTEGER) AS position, zip,
       CAST(COUNT(*) AS BIGINT) AS listeners
FROM listeners GROUP BY zip QUALIFY position <= 10
"""

SIGNUPS_PER_CAMPAIGN_SQL = """
SELECT campaign, CAST(COUNT(*) AS BIGINT) AS listeners, CAST(COUNT(*) FILTER (WHERE status = 1) AS BIGINT) AS active
FROM listeners GROUP BY campaign
"""

LISTENER_PROFILE_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{m}' AS measure, CAST(COUNT({m}) AS BIGINT) AS n, AVG(CAST({m} AS DOUBLE)) AS mean,
       STDDEV_SAMP(CAST({m} AS DOUBLE)) AS stddev, CAST(MIN({m}) AS DOUBLE) AS min, CAST(MAX({m}) AS DOUBLE) AS max
       FROM {_PROFILE_SQL} p""" for m in PROFILE_MEASURES)

TOP_TRACKS_APPROX_SQL = f"""
SELECT track_id, CAST(COUNT(*) AS BIGINT) AS plays, COUNT(*) / (SELECT COUNT(*) FROM {_PLAYS_SQL} q) AS share
FROM {_PLAYS_SQL} p GROUP BY track_id HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM {_PLAYS_SQL} q)
"""

LISTENER_TRACK_SETS_SQL = f"""
SELECT customer_id, list_sort(list_distinct(list(track_id))) AS tracks, CAST(COUNT(*) AS BIGINT) AS plays
FROM {_PLAYS_SQL} p GROUP BY customer_id
"""

DAYPART_LONG_SQL = f"""
SELECT customer_id, daypart, plays FROM {_PROFILE_SQL} p
UNPIVOT (plays FOR daypart IN (morning, afternoon, evening, night))
"""

LISTENER_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, CAST(try_strptime(datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS day FROM plays
           WHERE try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
g AS (SELECT customer_id, day, day - CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY day) AS INTEGER) AS run FROM d),
r AS (SELECT customer_id, MIN(day) AS first, MAX(day) AS last, COUNT(*) AS n FROM g GROUP BY customer_id, run)
SELECT customer_id, CAST(SUM(n) AS BIGINT) AS play_days, MAX(n) AS longest_streak, arg_max(first, (n, -epoch(first))) AS longest_start,
       CAST(COALESCE(SUM(n) FILTER (last = (SELECT MAX(day) FROM d)), 0) AS BIGINT) AS current_streak
FROM r GROUP BY customer_id
"""
