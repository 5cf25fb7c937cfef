"""Runs of consecutive days, as an aggregate for any grouped query."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def streaks(day: Column | str) -> Column:
    """Aggregates a date column into a struct that describes its runs of consecutive days.

    Fields: days (distinct days), longest (days in the longest run), longest_start (its first day; the earliest of equally long
    runs), latest (days in the run that ends on the last day) and last_day. Use it in ``groupBy(...).agg(...)``. Null days don't
    count; a group without days has 0 days and null dates.

    Partial results are sets of days, which Spark merges, so what a task holds of a group is bounded by the calendar and
    not by its rows.
    """
    day = F.col(day) if isinstance(day, str) else day
    days = F.array_sort(F.collect_set(F.unix_date(day)))
    none = F.lit(0)
    start = F.struct(none.alias("run"), none.alias("longest"), none.alias("end"), none.alias("last"))

    def add(state: Column, d: Column) -> Column:
        run = F.when((state["run"] > 0) & (d == state["last"] + 1), state["run"] + 1).otherwise(1)
        longer = run > state["longest"]
        return F.struct(run.alias("run"), F.when(longer, run).otherwise(state["longest"]).alias("longest"),
                        F.when(longer, d).otherwise(state["end"]).alias("end"), d.alias("last"))

    def finish(state: Column) -> Column:
        some = state["run"] > 0
        return F.struct(state["longest"].cast("long").alias("longest"),
                        F.when(some, F.date_from_unix_date(state["end"] - state["longest"] + 1)).alias("longest_start"),
                        state["run"].cast("long").alias("latest"), F.when(some, F.date_from_unix_date(state["last"])).alias("last_day"))

    return F.struct(F.size(days).cast("long").alias("days"), F.aggregate(days, start, add, finish).alias("runs"))
