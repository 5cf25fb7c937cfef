"""Clickstream sessions and funnels over ``web_events``.

Exact repeated rows are delivered twice by the collector, so every job first
keeps one copy of each row. Sessions split at idle gaps over 30 minutes
(exactly 30 minutes does not split).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import scans
from tessera.operators import sessions as ses
from tessera.operators import stretches as st
from tessera.operators import windows as win
from tessera.session import job_path
from tessera.sources.files import write_parquet
from tessera.sources.tables import read_table

GAP_MS = 1_800_000
FUNNEL_STEPS = ["view", "addtocart", "transaction"]


def events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows of ``web_events``."""
    return read_table(spark, root, "web_events").distinct()


def sessionized(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events with their visitor session number and id."""
    return ses.sessionize(events(spark, root), "visitor_id", "event_time_ms", GAP_MS)


def _bounds(sev: DataFrame) -> DataFrame:
    return ses.session_bounds(sev, "visitor_id", "event_time_ms")


def clickstream_sessionize(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the de-duplicated events with their session id and returns one row per session."""
    path = out or job_path(spark, "clickstream_sessionize", root)
    write_parquet(sessionized(spark, root), f"{path}/events")
    sev = spark.read.parquet(f"{path}/events")
    return _bounds(sev).select("session_id", "visitor_id", "session_number", "start_ms", "end_ms",
                               "next_start_ms", "events")


def visitor_idle_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Minutes since the visitor's previous distinct event (0 for the same millisecond)."""
    gaps = ses.inactivity_gaps(events(spark, root), "visitor_id", "event_time_ms",
                               tie_break=["event", "item_id", "transaction_id"])
    return gaps.select("visitor_id", "event_time_ms", "event", "item_id", "transaction_id", "minutes_since_prev")


def session_durations(spark: SparkSession, root: str) -> DataFrame:
    """Session length in minutes; single-instant sessions default to 15 minutes."""
    spans = ses.session_spans(sessionized(spark, root), "visitor_id", "event_time_ms")
    return ses.session_durations(spans, default=15.0).select(
        "session_id", "visitor_id", "duration_min", "duration_or_default")


def session_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Views, cart adds and transactions per session, zero-filled, with the total."""
    return ses.session_event_counts(sessionized(spark, root), "event",
                                    {"views": "view", "addtocarts": "addtocart", "transactions": "transaction"})


def top_visitors_by_event(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each event type the ``k`` visitors with most such events."""
    top = ses.top_users_by_event(events(spark, root), "event", "visitor_id", k)
    return top.select("event", F.col("position").cast("int").alias("position"), "visitor_id", "events")


def session_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct purchase event with the session that contains it."""
    sev = sessionized(spark, root)
    return sev.where(F.col("event") == "transaction").select(
        "session_id", "visitor_id", "event_time_ms", "item_id", "transaction_id")


def _funnel(spark: SparkSession, root: str) -> DataFrame:
    return ses.funnel_flags(sessionized(spark, root), "event", FUNNEL_STEPS, "event_time_ms", GAP_MS)


def session_funnel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per session, whether view, view+addtocart and all three occur in its first 30 minutes.

    The flags are written and the written table is returned.
    """
    path = out or job_path(spark, "session_funnel", root)
    write_parquet(_funnel(spark, root), path)
    return spark.read.parquet(path)


def funnel_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sessions reaching each funnel step."""
    return ses.funnel_totals(_funnel(spark, root), len(FUNNEL_STEPS))


def purchase_lead_up(spark: SparkSession, root: str, span_ms: int = GAP_MS) -> DataFrame:
    """For every purchase, what the visitor viewed and put in the cart in the ``span_ms`` before it.

    Rows meet by visitor and stretch of time, each purchase looking into its own stretch and the one before,
    so the events of a busy visitor are spread over many tasks.
    """
    e = events(spark, root)
    stretch = F.floor(F.col("event_time_ms") / span_ms)
    bought = e.where("event = 'transaction'").select("visitor_id", "event_time_ms", "item_id", "transaction_id")
    seen = e.where("event in ('view', 'addtocart')").select(
        F.col("visitor_id").alias("_visitor"), F.col("event_time_ms").alias("_ms"), "event", stretch.alias("_stretch"))
    near = bought.withColumn("_at", F.explode(F.array(stretch, stretch - 1))).join(
        seen, (F.col("visitor_id") == F.col("_visitor")) & (F.col("_at") == F.col("_stretch"))
        & F.col("_ms").between(F.col("event_time_ms") - span_ms, F.col("event_time_ms")), "left")
    return near.groupBy(*bought.columns).agg(
        F.count_if(F.col("event") == "view").alias("views"), F.count_if(F.col("event") == "addtocart").alias("cart_adds"),
        F.min("_ms").alias("first_ms")).withColumn("minutes", (F.col("event_time_ms") - F.col("first_ms")) / 60000)


def longest_site_silences(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` longest spells without any event on the whole site, the earlier first among equally long ones."""
    times = read_table(spark, root, "web_events").select("event_time_ms").where("event_time_ms is not null").distinct()
    gaps = scans.global_lags(times, ["event_time_ms"], "event_time_ms", lags=(1,)).where("lag1 is not null")
    top = win.top_k(gaps, [F.col("diff1").desc(), F.col("lag1").asc()], k)
    return top.select(F.col("position").cast("int").alias("position"), F.col("lag1").alias("start_ms"),
                      F.col("event_time_ms").alias("end_ms"), (F.col("diff1") / 60000).alias("minutes"))


def cart_abandonment(spark: SparkSession, root: str) -> DataFrame:
    """For every item put in a cart: the visitor's next checkout, whether the item was in it, and the views until then.

    A cart without a checkout stays open to the visitor's last event. Views in a span of time are the difference of two running
    counts, so no event is paired with a cart, however many carts are open at once.
    """
    ms, kind = F.col("event_time_ms"), F.col("event")
    view, checkout = (kind == "view").cast("int"), F.when(kind == "transaction", ms)
    e = st.with_outside(events(spark, root), ["visitor_id"], F.floor(ms / ses.STRETCH_MS), before={"_earlier": ("sum", view)},
                        after={"_later": ("sum", view), "_checkout": ("min", checkout)})
    up, down = st.inside(ms.asc()), st.inside(ms.desc())
    before = F.coalesce(F.sum(view).over(up.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.coalesce("_earlier", F.lit(0))
    onwards = F.sum(view).over(down.rangeBetween(Window.unboundedPreceding, 0)) + F.coalesce("_later", F.lit(0))
    ends = F.coalesce(F.min(checkout).over(down.rangeBetween(Window.unboundedPreceding, -1)), F.col("_checkout"))
    e = e.select("visitor_id", "item_id", "event", ms.alias("start_ms"), ends.alias("end_ms"), before.alias("before"), onwards.alias("onwards"))
    carts = e.where("event = 'addtocart'").drop("event").distinct()
    closing = e.where("event = 'transaction'").groupBy("visitor_id", F.col("start_ms").alias("end_ms")).agg(
        F.max("before").alias("until"), F.collect_set("item_id").alias("items"))
    return carts.join(closing, ["visitor_id", "end_ms"], "left").select(
        "visitor_id", "item_id", "start_ms", "end_ms", ((F.col("end_ms") - F.col("start_ms")) / 60000).alias("minutes"),
        F.coalesce(F.array_contains("items", F.col("item_id")), F.lit(False)).alias("bought"),
        F.coalesce(F.col("until") - F.col("before"), F.col("onwards")).alias("views"))


def site_load_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per hour, the sessions begun, the most sessions open at one moment, and the first such moment.

    A session adds one to the load at its start and takes one off after its end. Running totals of these changes give the load at
    every moment at which it changes; each hour's first moment is one of them, so hours without a change have a load too.
    """
    spans = ses.session_spans(sessionized(spark, root), "visitor_id", "event_time_ms")
    hour = 3_600_000
    changes = spans.select(F.inline(F.array(
        F.struct(F.col("start_ms").alias("ms"), F.lit(1).alias("change"), F.lit(1).alias("start")),
        F.struct((F.col("end_ms") + 1).alias("ms"), F.lit(-1).alias("change"), F.lit(0).alias("start")))))
    changes = changes.groupBy("ms").agg(F.sum("change").alias("change"), F.sum("start").alias("started"))
    span = events(spark, root).agg(*[F.floor(f("event_time_ms") / hour).alias(c) for f, c in ((F.min, "first"), (F.max, "last"))])
    hours = span.where("first is not null").select(F.explode(F.sequence(F.col("first") * hour, F.col("last") * hour, F.lit(hour).cast("long"))).alias("ms"))
    hours = hours.select("ms", F.lit(0).alias("change"), F.lit(0).alias("started"), F.lit(True).alias("shown"))
    points = changes.withColumn("shown", F.lit(False)).unionByName(hours).groupBy("ms").agg(
        F.sum("change").alias("change"), F.sum("started").alias("started"), F.max("shown").alias("shown"))
    load = st.running_sum(points, [], F.floor(F.col("ms") / 60_000), ["ms"], F.col("change"), "load")
    peak = F.min(F.struct((-F.col("load")).alias("less"), "ms"))
    found = load.groupBy(F.floor(F.col("ms") / hour).alias("hour")).agg(F.sum("started").alias("started"), peak.alias("peak"), F.max("shown").alias("shown"))
    return found.where("shown").select(F.timestamp_millis(F.col("hour") * hour).alias("hour_start"), "started", (-F.col("peak.less")).alias("peak_sessions"),
                        F.when(F.col("peak.less") < 0, F.col("peak.ms")).alias("peak_ms"))


# --- reference SQL ------------------------------------------------------------

SESSIONIZED_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM web_events),
f AS (SELECT *, CASE WHEN LAG(event_time_ms) OVER w IS NULL
                       OR event_time_ms - LAG(event_time_ms) OVER w > 1800000 THEN 1 ELSE 0 END AS new_session
      FROM ev WINDOW w AS (PARTITION BY visitor_id ORDER BY event_time_ms))
SELECT *, CAST(SUM(new_session) OVER (PARTITION BY visitor_id ORDER BY event_time_ms
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_number,
       CAST(visitor_id AS VARCHAR) || '-' ||
       CAST(SUM(new_session) OVER (PARTITION BY visitor_id ORDER BY event_time_ms
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS VARCHAR) AS session_id
FROM f
"""

_SESSIONS_SQL = f"""(SELECT session_id, visitor_id, session_number, MIN(event_time_ms) AS start_ms,
        MAX(event_time_ms) AS end_ms, CAST(COUNT(*) AS BIGINT) AS events
   FROM ({SESSIONIZED_EVENTS_SQL}) e GROUP BY 1, 2, 3)"""

CLICKSTREAM_SESSIONIZE_SQL = f"""
SELECT session_id, visitor_id, session_number, start_ms, end_ms,
       LEAD(start_ms) OVER (PARTITION BY visitor_id ORDER BY session_number) AS next_start_ms, events
FROM {_SESSIONS_SQL} s
"""

VISITOR_IDLE_GAPS_SQL = """
SELECT visitor_id, event_time_ms, event, item_id, transaction_id,
  (event_time_ms - LAG(event_time_ms) OVER (PARTITION BY visitor_id
     ORDER BY event_time_ms, event, item_id, transaction_id)) / 60000.0 AS minutes_since_prev
FROM (SELECT DISTINCT * FROM web_events) e
"""

SESSION_DURATIONS_SQL = f"""
SELECT session_id, visitor_id, (end_ms - start_ms) / 60000.0 AS duration_min,
       CASE WHEN end_ms = start_ms THEN 15.0 ELSE (end_ms - start_ms) / 60000.0 END AS duration_or_default
FROM {_SESSIONS_SQL} s
"""

SESSION_EVENT_COUNTS_SQL = f"""
SELECT session_id, CAST(COUNT(*) FILTER (WHERE event = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE event = 'addtocart') AS BIGINT) AS addtocarts,
       CAST(COUNT(*) FILTER (WHERE event = 'transaction') AS BIGINT) AS transactions,
       CAST(COUNT(*) AS BIGINT) AS total
FROM ({SESSIONIZED_EVENTS_SQL}) e GROUP BY session_id
"""

TOP_VISITORS_BY_EVENT_SQL = """
SELECT event, CAST(ROW_NUMBER() OVER (PARTITION BY event ORDER BY events DESC, visitor_id) AS INTEGER) AS position,
       visitor_id, events
FROM (SELECT event, visitor_id, CAST(COUNT(*) AS BIGINT) AS events FROM (SELECT DISTINCT * FROM web_events) e
      GROUP BY 1, 2) c
QUALIFY position <= 10
"""

SESSION_CONVERSIONS_SQL = f"""
SELECT session_id, visitor_id, event_time_ms, item_id, transaction_id
FROM ({SESSIONIZED_EVENTS_SQL}) e WHERE event = 'transaction'
"""

SESSION_FUNNEL_SQL = f"""
WITH e AS ({SESSIONIZED_EVENTS_SQL}),
s AS (SELECT session_id, MIN(event_time_ms) AS start_ms FROM e GROUP BY 1),
h AS (SELECT e.session_id,
        MAX(CASE WHEN event = 'view' THEN 1 ELSE 0 END) AS v,
        MAX(CASE WHEN event = 'addtocart' THEN 1 ELSE 0 END) AS a,
        MAX(CASE WHEN event = 'transaction' THEN 1 ELSE 0 END) AS t
      FROM e JOIN s ON e.session_id = s.session_id
      WHERE e.event_time_ms <= s.start_ms + 1800000 GROUP BY 1)
SELECT session_id, CAST(v AS INTEGER) AS step1, CAST(v * a AS INTEGER) AS step2, CAST(v * a * t AS INTEGER) AS step3
FROM h
"""

FUNNEL_TOTALS_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS sessions, CAST(SUM(step1) AS BIGINT) AS step1_sessions,
       CAST(SUM(step2) AS BIGINT) AS step2_sessions, CAST(SUM(step3) AS BIGINT) AS step3_sessions
FROM ({SESSION_FUNNEL_SQL}) f
"""

PURCHASE_LEAD_UP_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_events), p AS (SELECT * FROM e WHERE event = 'transaction')
SELECT p.visitor_id, p.event_time_ms, p.item_id, p.transaction_id, COUNT(*) FILTER (s.event = 'view') AS views,
       COUNT(*) FILTER (s.event = 'addtocart') AS cart_adds, MIN(s.event_time_ms) AS first_ms,
       (p.event_time_ms - MIN(s.event_time_ms)) / 60000 AS minutes
FROM p LEFT JOIN e s ON s.visitor_id = p.visitor_id AND s.event IN ('view', 'addtocart')
  AND s.event_time_ms BETWEEN p.event_time_ms - 1800000 AND p.event_time_ms
GROUP BY p.visitor_id, p.event_time_ms, p.item_id, p.transaction_id
"""

LONGEST_SITE_SILENCES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY end_ms - start_ms DESC, start_ms) AS INTEGER) AS position, start_ms, end_ms,
       (end_ms - start_ms) / 60000 AS minutes
FROM (SELECT LAG(t) OVER (ORDER BY t) AS start_ms, t AS end_ms FROM (SELECT DISTINCT event_time_ms AS t FROM web_events) d)
WHERE start_ms IS NOT NULL QUALIFY position <= 10
"""

CART_ABANDONMENT_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_events),
c AS (SELECT visitor_id, item_id, event_time_ms AS start_ms,
        (SELECT MIN(t.event_time_ms) FROM e t WHERE t.visitor_id = a.visitor_id AND t.event = 'transaction'
           AND t.event_time_ms > a.event_time_ms) AS end_ms
      FROM (SELECT DISTINCT visitor_id, item_id, event_time_ms FROM e WHERE event = 'addtocart') a)
SELECT visitor_id, item_id, start_ms, end_ms, (end_ms - start_ms) / 60000 AS minutes,
  EXISTS (SELECT 1 FROM e t WHERE t.visitor_id = c.visitor_id AND t.item_id = c.item_id AND t.event = 'transaction'
          AND t.event_time_ms = c.end_ms) AS bought,
  (SELECT COUNT(*) FROM e v WHERE v.visitor_id = c.visitor_id AND v.event = 'view' AND v.event_time_ms >= c.start_ms
     AND (c.end_ms IS NULL OR v.event_time_ms < c.end_ms)) AS views
FROM c
"""

SITE_LOAD_BY_HOUR_SQL = f"""
WITH s AS (SELECT start_ms, end_ms FROM {_SESSIONS_SQL} x),
h AS (SELECT unnest(range(lo, hi + 1)) * 3600000 AS h FROM
        (SELECT MIN(event_time_ms) // 3600000 AS lo, MAX(event_time_ms) // 3600000 AS hi FROM web_events) b),
p AS (SELECT h, h AS ms FROM h UNION SELECT start_ms // 3600000 * 3600000, start_ms FROM s),
n AS (SELECT h, ms, (SELECT COUNT(*) FROM s WHERE start_ms <= ms AND end_ms >= ms) AS n FROM p),
t AS (SELECT h, n, ms FROM n QUALIFY ROW_NUMBER() OVER (PARTITION BY h ORDER BY n DESC, ms) = 1)
SELECT make_timestamp(h * 1000) AS hour_start, (SELECT COUNT(*) FROM s WHERE start_ms // 3600000 * 3600000 = h) AS started,
       n AS peak_sessions, CASE WHEN n > 0 THEN ms END AS peak_ms
FROM t
"""
