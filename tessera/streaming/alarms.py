"""Alarms on device levels from a stream whose readings may arrive late and in any order.

A day of a device is stored as runs: successive times at which the level was high, or not. A micro-batch works out anew only the days
of the devices that it has readings for, however late they are. Alarms are runs of high levels, put together across days, so
their cost grows with the number of runs and not with that of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import stretches as st
from tessera.operators.relational import left_interval_join
from tessera.plans.devices import decoded_readings, readings
from tessera.streaming.feed import batch_path, drain_batches

DAY = ["device_id", "day"]


def level_runs(levels: DataFrame, limit: int) -> DataFrame:
    """(device_id, day, high, start_ts, times, peak_level): runs of times with a high level, or a low one, within a day.

    Takes device_id, day, reading_ts and level, each time once.
    """
    w = Window.partitionBy(*DAY).orderBy("reading_ts")
    high = F.col("level") >= limit
    marked = levels.withColumn("high", high).withColumn("new", F.coalesce((F.col("high") != F.lag("high").over(w)).cast("int"), F.lit(1)))
    marked = marked.withColumn("run", F.sum("new").over(w))
    return marked.groupBy(*DAY, "run", "high").agg(F.min("reading_ts").alias("start_ts"), F.count("*").alias("times"), F.max("level").alias("peak_level")).drop("run")


def alarms_of(runs: DataFrame, keys: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """One row per alarm: ``keys``, start_ts, end_ts (null while it lasts), high_times and peak_level."""
    place = keys, F.trunc("day", "month"), ["start_ts"]
    runs = st.neighbours(runs, *place, {"high": "was_high"}, {"start_ts": "next_ts", "high": "stays_high"})
    begins = (F.col("high") & ~F.coalesce("was_high", F.lit(False))).cast("int")
    numbered = st.running_sum(runs, *place, begins, "alarm").where("high")
    return numbered.groupBy(*keys, "alarm").agg(
        F.min("start_ts").alias("start_ts"), F.max(F.when(~F.col("stays_high"), F.col("next_ts"))).alias("end_ts"),
        F.sum("times").alias("high_times"), F.max("peak_level").alias("peak_level")).drop("alarm")


def runs_around(runs: DataFrame, touched: DataFrame) -> DataFrame:
    """The runs that alarms on the ``touched`` days (device_id, day) can consist of.

    These are, per device, all from the last untouched day with a low level before those days to the first one after them.
    """
    span = touched.groupBy("device_id").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    near = runs.join(span, "device_id")
    calm = near.where("not high").groupBy("device_id").agg(
        F.max(F.when(F.col("day") < F.col("_first"), F.col("day"))).alias("_from"), F.min(F.when(F.col("day") > F.col("_last"), F.col("day"))).alias("_until"))
    found = runs.join(span.join(calm, "device_id", "left"), "device_id")
    return found.where("day >= coalesce(_from, day) and day <= coalesce(_until, day)").drop("_first", "_last", "_from", "_until")


def _levels(readings: DataFrame) -> DataFrame:
    return readings.groupBy("device_id", F.to_date("reading_ts").alias("day"), "reading_ts").agg(F.max("c02_level").alias("level")).where("level is not null")


def co2_alarms(readings: DataFrame, limit: int) -> DataFrame:
    """Alarms of a table of readings (device_id, reading_ts, c02_level); see :func:`alarms_of`."""
    return alarms_of(level_runs(_levels(readings), limit))


def alarm_battery_check(spark: SparkSession, root: str, limit: int = 1400, low: int = 1) -> DataFrame:
    """Every CO2 alarm with the readings of a nearly empty battery while it lasted, to tell failing sensors from bad air.

    One row per alarm and such reading; an alarm without one has a row with null reading_s and battery_level. Times are epoch seconds.
    """
    known = readings(spark, root)
    seconds = [F.unix_seconds(c).alias(f"{c[:-3]}_s") for c in ("start_ts", "end_ts")]
    weak = known.where(F.col("battery_level") <= low).groupBy("device_id", F.unix_seconds("reading_ts").alias("reading_s")).agg(F.min("battery_level").alias("battery_level"))
    return left_interval_join(co2_alarms(known, limit).select("device_id", *seconds, "peak_level"), weak, "device_id", "start_s", "end_s", "reading_s", 86_400)


def watch_levels(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str, limit: int = 1400) -> DataFrame:
    """Keeps CO2 alarms up to date with a stream of device messages, and returns them all.

    An alarm starts when the level reaches ``limit`` and ends when it falls below. Each micro-batch writes to ``out``/changes which
    alarms are new (``raised``) and which no longer hold (``withdrawn``), because they went on, ended or were split or joined by late readings.
    """
    def current(before: int) -> DataFrame:
        """Runs of each device and day as the latest of the batches so far has them."""
        runs = spark.read.schema(RUNS).parquet(f"{out}/runs").where(F.col("batch_id") < before)
        latest = F.max("batch_id").over(Window.partitionBy(*DAY))
        return runs.withColumn("_latest", latest).where("batch_id = _latest").drop("batch_id", "_latest")

    def write(batch: DataFrame, batch_id: int) -> None:
        _levels(decoded_readings(batch)).write.mode("overwrite").parquet(batch_path(f"{out}/levels", batch_id))
        levels = spark.read.schema(LEVELS).parquet(f"{out}/levels").where(F.col("batch_id") <= batch_id)
        touched = levels.where(F.col("batch_id") == batch_id).select(*DAY).distinct()
        known = levels.join(touched, DAY, "left_semi").groupBy(*DAY, "reading_ts").agg(F.max("level").alias("level"))
        level_runs(known, limit).write.mode("overwrite").parquet(batch_path(f"{out}/runs", batch_id))
        # alarms before and after the batch are worked out together; those found in both still hold
        new = spark.read.schema(RUNS).parquet(f"{out}/runs").where(F.col("batch_id") == batch_id).drop("batch_id")
        old = runs_around(current(batch_id), touched).join(touched.withColumn("_touched", F.lit(True)), DAY, "left")
        sides = F.when(F.col("_touched"), F.array(F.lit("withdrawn"))).otherwise(F.array(F.lit("withdrawn"), F.lit("raised")))
        both = old.withColumn("change", F.explode(sides)).drop("_touched").unionByName(new.withColumn("change", F.lit("raised"))).persist()
        found = alarms_of(both, ("change", "device_id"))
        changes = found.groupBy(*[c for c in found.columns if c != "change"]).agg(F.min("change").alias("change"), F.count("*").alias("_sides"))
        changes.where("_sides = 1").drop("_sides").write.mode("overwrite").parquet(batch_path(f"{out}/changes", batch_id))
        both.unpersist()

    drain_batches(spark, feed.where("topic = 'devices'"), write, checkpoint)
    return alarms_of(current(1 << 62))


LEVELS = "device_id bigint, day date, reading_ts timestamp, level bigint, batch_id bigint"
RUNS = "device_id bigint, day date, high boolean, start_ts timestamp, times bigint, peak_level bigint, batch_id bigint"

_DEVICE_SQL = """(SELECT CAST(json_extract(v, '$.device_id') AS BIGINT) AS device_id, CAST(json_extract(v, '$.timestamp') AS BIGINT) AS s,
    TRY_CAST(json_extract_string(v, '$.c02_level') AS BIGINT) AS level, TRY_CAST(json_extract_string(v, '$.battery_level') AS BIGINT) AS battery
  FROM (SELECT CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN msg_value END AS v FROM feed_messages WHERE topic = 'devices') j
  WHERE json_type(v, '$.device_id') IN ('BIGINT', 'UBIGINT') AND json_type(v, '$.timestamp') IN ('BIGINT', 'UBIGINT'))"""

ALARM_BATTERY_CHECK_SQL = f"""
WITH r AS (SELECT device_id, s, MAX(level) AS level FROM {_DEVICE_SQL} d WHERE level IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, COUNT(*) FILTER (level < 1400) OVER (PARTITION BY device_id ORDER BY s) AS lows,
             MIN(CASE WHEN level < 1400 THEN s END) OVER (PARTITION BY device_id ORDER BY s ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_low FROM r),
a AS (SELECT device_id, MIN(s) AS start_s, MIN(next_low) AS end_s, MAX(level) AS peak_level FROM g WHERE level >= 1400 GROUP BY device_id, lows),
b AS (SELECT device_id AS device, s AS reading_s, MIN(battery) AS battery_level FROM {_DEVICE_SQL} d WHERE battery <= 1 GROUP BY 1, 2)
SELECT device_id, start_s, end_s, peak_level, reading_s, battery_level
FROM a LEFT JOIN b ON device = device_id AND reading_s >= start_s AND (end_s IS NULL OR reading_s < end_s)
"""
