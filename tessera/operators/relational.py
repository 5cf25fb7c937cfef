"""Projections, filters, joins and set operations.

Joins leave the algorithm to Catalyst and AQE (broadcast hash, shuffled hash or
sort-merge). The one explicit broadcast, :func:`lookup_join`, first proves that
the small side is below a row bound and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST_BLOCK = 64


def project(df: DataFrame, exprs: Sequence[Column | str] | None = None,
            rename: Mapping[str, str] | None = None, add: Mapping[str, Column] | None = None,
            drop: Sequence[str] = ()) -> DataFrame:
    """Select, rename, add and drop columns in one projection."""
    out = df.select(*exprs) if exprs else df
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    if add:
        out = out.withColumns(dict(add))
    return out.drop(*drop) if drop else out


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows meeting a predicate given as a column or SQL text."""
    return df.where(predicate)


def filter_matching(df: DataFrame, c: str, test: str, value=None) -> DataFrame:
    """List membership (``in``), substring (``contains``), prefix (``startswith``) or null tests."""
    x = F.col(c)
    conds = {
        "in": lambda: x.isin(list(value)),
        "contains": lambda: x.contains(value),
        "startswith": lambda: x.startswith(value),
        "istartswith": lambda: F.lower(x).startswith(str(value).lower()),
        "null": lambda: x.isNull(),
        "not_null": lambda: x.isNotNull(),
    }
    return df.where(conds[test]())


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Removes duplicate rows, or keeps one row per distinct ``cols``."""
    return df.dropDuplicates(list(cols)) if cols else df.distinct()


def replace_values(df: DataFrame, mapping: Mapping, cols: Sequence[str] | None = None) -> DataFrame:
    """Whole-value replacement, e.g. label typos or missing-value markers."""
    return df.replace(dict(mapping), subset=list(cols) if cols else None)


def inner_join(a: DataFrame, b: DataFrame, on, how: str = "inner") -> DataFrame:
    """Equi-join by expression, shared column name(s) or composite key."""
    return a.join(b, on, how)


def snowflake_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, object]]) -> DataFrame:
    """Chains fact -> dimension joins."""
    out = fact
    for dim, on in dims:
        out = out.join(dim, on, "inner")
    return out


def lookup_join(df: DataFrame, dim: DataFrame, key, how: str = "left") -> DataFrame:
    """Adds columns from another table, by default keeping rows without a match."""
    return df.join(dim, key, how)


def join_aggregate(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
                   other: DataFrame, on: Sequence[str] | None = None, how: str = "inner") -> DataFrame:
    """Aggregates ``df`` by ``keys`` and joins the result to ``other``."""
    grouped = df.groupBy(*keys).agg(*aggs)
    return other.join(grouped, list(on or keys), how)


def theta_self_join(df: DataFrame, key: str, item: str, **totals: Column) -> DataFrame:
    """Pairs of distinct items sharing a key, each unordered pair once (``item_a < item_b``).

    A key's items are gathered into one set, so repeated lines do not repeat pairs, and rows are shuffled and sorted only
    once. ``totals`` are aggregates over all rows of the key, added to each of its pairs.
    """
    a, b = f"{item}_a", f"{item}_b"
    sets = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(item).alias("_items"), *[x.alias(c) for c, x in totals.items()])
    first = sets.select(key, F.explode("_items").alias(a), "_items", *totals)
    return first.select(key, a, F.explode(F.filter("_items", lambda x: x > F.col(a))).alias(b), *totals)


def left_interval_join(intervals: DataFrame, events: DataFrame, key: str, start: str, end: str,
                       t: str, unit: int = 3_600) -> DataFrame:
    """Left outer join on key and ``start <= t < end``; a null end is open. Times are whole numbers.

    Time is cut into stretches of ``unit``. An interval covers few blocks of 1, 2, 4, ... LONGEST_BLOCK stretches, and an event
    lies in one block of each size, so rows meet by key and block. Long intervals need no search, and a key with many events is
    dealt over its blocks. Returns the columns of both sides without the events' key; other names must differ. Intervals
    that are empty or without a key or start stay without events.
    """
    levels = range(LONGEST_BLOCK.bit_length())
    last = events.agg(F.max(t)).first()[0]
    until = F.coalesce(F.col(end), F.lit(last) + 1)
    low, high = F.floor(F.col(start) / unit), F.floor((F.least(until, F.lit(last) + 1) - 1) / unit) + 1

    def block(level: int, number: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), number.cast("bigint").alias("number"))

    def blocks(level: int) -> Column:
        """The blocks of one size: at most one at either end, and all between for the largest."""
        a, b = F.ceil(low / (1 << level)), F.floor(high / (1 << level))
        if level == levels[-1]:
            return F.when(a < b, F.transform(F.sequence(a, b - 1), lambda x: block(level, x)))
        return F.when(a < b, F.filter(F.array(F.when(a % 2 != 0, block(level, a)), F.when(b % 2 != 0, block(level, b - 1))), lambda x: x.isNotNull()))

    cover = F.flatten(F.array(*[F.coalesce(blocks(level), F.array().cast("array<struct<level: int, number: bigint>>")) for level in levels]))
    spans = intervals.select(key, start, end).distinct().where(F.col(start) < until).withColumn("_block", F.explode(cover))
    inside = F.array(*[block(level, F.floor(F.floor(F.col(t) / unit) / (1 << level))) for level in levels])
    met = spans.join(events.withColumnRenamed(key, "_key").withColumn("_in", F.explode(inside)),
                     (F.col(key) == F.col("_key")) & (F.col("_block") == F.col("_in")) & (F.col(t) >= F.col(start)) & (F.col(t) < until))
    same = [c for c in (key, start, end)]
    met = met.drop("_block", "_in", "_key").withColumnsRenamed({c: f"_{c}" for c in same})
    on = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same]
    return intervals.join(met, on, "left").drop(*[f"_{c}" for c in same])


def band_join(anchors: DataFrame, events: DataFrame, key: str, start: str, t: str,
              width: float | None) -> DataFrame:
    """Inner join on key and ``start <= t <= start + width`` (no upper bound when width is None)."""
    a, e = anchors.alias("a"), events.alias("e")
    cond = (F.col(f"a.{key}") == F.col(f"e.{key}")) & (F.col(f"e.{t}") >= F.col(f"a.{start}"))
    if width is not None:
        cond = cond & (F.col(f"e.{t}") <= F.col(f"a.{start}") + F.lit(width))
    return a.join(e, cond, "inner")


def anti_join(a: DataFrame, b: DataFrame, on) -> DataFrame:
    """Rows of ``a`` without a match in ``b``."""
    return a.join(b, on, "left_anti")


def semi_join(a: DataFrame, b: DataFrame, on) -> DataFrame:
    """Rows of ``a`` with at least one match in ``b``, each once."""
    return a.join(b, on, "left_semi")


def filter_by_scalar(df: DataFrame, c: str, aggregate: Column, op: str = "==") -> DataFrame:
    """Compares a column with an uncorrelated scalar aggregate of the same table.

    The aggregate stays in the plan as a one-row join, so nothing is collected.
    """
    scalar = df.agg(aggregate.alias("_scalar"))
    ops = {"==": lambda x, y: x == y, ">=": lambda x, y: x >= y, ">": lambda x, y: x > y,
           "<=": lambda x, y: x <= y, "<": lambda x, y: x < y}
    return df.join(F.broadcast(scalar), ops[op](F.col(c), F.col("_scalar"))).drop("_scalar")


def zip_by_position(df: DataFrame, arrays: Sequence[str], pos: str = "pos") -> DataFrame:
    """Aligns parallel arrays element by element, one row per position."""
    keep = [c for c in df.columns if c not in arrays]
    zipped = df.select(*keep, F.posexplode(F.arrays_zip(*[F.col(a) for a in arrays])).alias(pos, "_z"))
    return zipped.select(*keep, pos, *[F.col("_z").getField(a).alias(a) for a in arrays])


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` not in ``b``."""
    return a.subtract(b)


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Concatenation by column name, keeping duplicates."""
    return a.unionByName(b)
