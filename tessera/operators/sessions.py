"""Event sessions, idle gaps and funnels.

A session starts at a user's first event and at every event more than ``gap``
after the previous one; events at the same instant share a session. Sessions
are numbered per user with a running sum of start flags, so each event gets its
session directly (no range join of events against session intervals). Both work by user and
stretch of time (:mod:`tessera.operators.stretches`), so a user with many events is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import stretches as st

STRETCH_MS = 6 * 3_600_000


def inactivity_gaps(events: DataFrame, user: str, time: str, tie_break: Sequence[str] = (),
                    name: str = "minutes_since_prev", unit: float = 60000.0, stretch: int = STRETCH_MS) -> DataFrame:
    """Time since the user's previous event, in ``unit`` (minutes of epoch milliseconds by default)."""
    found = st.previous(events, [user], F.floor(F.col(time) / stretch), [time, *tie_break], {time: "_previous"})
    return found.withColumn(name, (F.col(time) - F.col("_previous")) / F.lit(unit)).drop("_previous")


def sessionize(events: DataFrame, user: str, time: str, gap: int, number: str = "session_number",
               session_id: str = "session_id", stretch: int = STRETCH_MS) -> DataFrame:
    """Adds the session number (1, 2, ... per user) and ``<user>-<number>`` id to each event."""
    marked = events.withColumn(st.STRETCH, F.struct(F.col(user).alias("user"), F.floor(F.col(time) / stretch).alias("at")))
    idle = F.col(time) - F.lag(time).over(st.inside(time))
    marked = marked.withColumn("_start", F.coalesce((idle > gap).cast("int"), F.lit(0)))
    # per user and stretch: whether its first event starts a session, and the sessions before its first event
    parts = marked.groupBy(st.STRETCH).agg(F.min(time).alias("first"), F.max(time).alias("last"), F.sum("_start").alias("starts"))
    by_user = Window.partitionBy(F.col(f"{st.STRETCH}.user")).orderBy(F.col(f"{st.STRETCH}.at"))
    opens = F.coalesce((F.col("first") - F.lag("last").over(by_user) > gap).cast("int"), F.lit(1))
    before = F.sum(F.col("opens") + F.col("starts")).over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("starts")
    parts = parts.withColumn("opens", opens).select(st.STRETCH, before.alias("_before"))
    own = F.sum("_start").over(st.inside(time).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = marked.withColumn("_start", own).join(parts, st.STRETCH).withColumn(
        number, (F.col("_start") + F.col("_before")).cast("int")).drop("_start", "_before", st.STRETCH)
    return numbered.withColumn(session_id, F.concat_ws("-", F.col(user).cast("string"), F.col(number).cast("string")))


def session_spans(sessionized: DataFrame, user: str, time: str, number: str = "session_number",
                  session_id: str = "session_id") -> DataFrame:
    """One row per session: first and last event and the event count."""
    return sessionized.groupBy(session_id, user, number).agg(
        F.min(time).alias("start_ms"), F.max(time).alias("end_ms"), F.count(F.lit(1)).alias("events"))


def session_bounds(sessionized: DataFrame, user: str, time: str, number: str = "session_number",
                   session_id: str = "session_id") -> DataFrame:
    """One row per session: first and last event, the next session's start and the event count.

    The next start comes from an equi-join on (user, number + 1), which has a unique
    key per session, rather than from another per-user window.
    """
    s = session_spans(sessionized, user, time, number, session_id)
    nxt = s.select(F.col(user).alias("_u"), (F.col(number) - 1).alias("_n"), F.col("start_ms").alias("next_start_ms"))
    return (s.join(nxt, (s[user] == nxt["_u"]) & (s[number] == nxt["_n"]), "left")
            .select(session_id, user, number, "start_ms", "end_ms", "next_start_ms", "events"))


def session_durations(bounds: DataFrame, default: float | None = 15.0, unit: float = 60000.0) -> DataFrame:
    """Last minus first event; zero-length sessions may take ``default`` instead."""
    d = (F.col("end_ms") - F.col("start_ms")) / F.lit(unit)
    out = bounds.withColumn("duration_min", d)
    if default is not None:
        out = out.withColumn("duration_or_default", F.when(d == 0, F.lit(default)).otherwise(d))
    return out


def session_event_counts(sessionized: DataFrame, kind: str, types: Mapping[str, str],
                         session_id: str = "session_id") -> DataFrame:
    """Zero-filled counts of each event type per session, plus the total."""
    return sessionized.groupBy(session_id).agg(
        *[F.count_if(F.col(kind) == value).alias(name) for name, value in types.items()],
        F.count(F.lit(1)).alias("total"))


def funnel_flags(sessionized: DataFrame, kind: str, steps: Sequence[str], time: str, horizon: int,
                 session_id: str = "session_id") -> DataFrame:
    """Step n is 1 when steps 1..n all occur, in any order, within ``horizon`` of the session start.

    A step occurs within the horizon exactly when its earliest occurrence does, so one
    aggregation per session (its start and the first time of each step) gives the flags
    without joining events back to their session.
    """
    firsts = sessionized.groupBy(session_id).agg(
        F.min(time).alias("_start"), *[F.min(F.when(F.col(kind) == s, F.col(time))).alias(f"_t{i}")
                                       for i, s in enumerate(steps)])
    flags: list[Column] = []
    cond = None
    for i in range(len(steps)):
        has = F.coalesce(F.col(f"_t{i}") <= F.col("_start") + F.lit(horizon), F.lit(False))
        cond = has if cond is None else cond & has
        flags.append(F.when(cond, 1).otherwise(0).alias(f"step{i + 1}"))
    return firsts.select(session_id, *flags)


def funnel_totals(flags: DataFrame, steps: int) -> DataFrame:
    """Sessions, and sessions reaching each step."""
    return flags.agg(F.count(F.lit(1)).alias("sessions"),
                     *[F.sum(f"step{i}").cast("bigint").alias(f"step{i}_sessions") for i in range(1, steps + 1)])


def top_users_by_event(events: DataFrame, kind: str, user: str, k: int) -> DataFrame:
    """Per event type, the ``k`` users with most such events (ties by user id)."""
    counts = events.groupBy(kind, user).agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy(kind).orderBy(F.col("events").desc(), F.col(user).asc())
    return counts.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
