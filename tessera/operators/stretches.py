"""Running totals and neighbours along time, worked out in two levels.

Rows are dealt by key and stretch of time (an hour, a week), so a key with a large share of all rows is
spread over as many tasks as it has stretches. Ordinary windows cover what lies in a row's own stretch; the other
stretches of its key count through their totals, in a table with one row for each key and stretch. Rows
are shuffled once, and the plan is the same for any distribution of keys.

What follows a row is what precedes it in the opposite order: Spark carries a frame that starts at the first row along, but works
out one that ends at the last row anew for every row, which takes the square of their number.

:func:`with_outside` adds the totals, :func:`inside` is the window over a stretch, and :func:`previous`,
:func:`following`, :func:`neighbours` and :func:`running_sum` put both together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

STRETCH = "_stretch"
COMBINED = {"sum": F.sum, "min": F.min, "max": F.max}


def inside(*order: str | Column) -> WindowSpec:
    """The rows of the same key and stretch in ``order``."""
    return Window.partitionBy(STRETCH).orderBy(*order)


def with_outside(rows: DataFrame, keys: Sequence[str], stretch: Column, before: Mapping[str, tuple[str, Column]] | None = None,
                 after: Mapping[str, tuple[str, Column]] | None = None) -> DataFrame:
    """Adds the totals of all earlier (``before``) and later (``after``) stretches of the row's key.

    Both map a column name to an aggregate (sum, min or max) and its argument; the column is null where there is no such
    stretch. ``stretch`` must rise with the order of rows. Rows with null keys form a key of their own. Without ``keys``, all
    rows are one series. Drop the helper column STRETCH at the end.
    """
    before, after = before or {}, after or {}
    marked = rows.withColumn(STRETCH, F.struct(*[F.col(k) for k in keys], stretch.alias("_at")))
    totals = marked.groupBy(STRETCH).agg(*[COMBINED[how](x).alias(c) for c, (how, x) in (*before.items(), *after.items())])
    key, at = Window.partitionBy(*[F.col(f"{STRETCH}.{k}") for k in keys]), F.col(f"{STRETCH}._at")
    spans = [(side, key.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)) for side, order in ((before, at.asc()), (after, at.desc()))]
    outside = totals.select(STRETCH, *[COMBINED[how](c).over(span).alias(c) for columns, span in spans for c, (how, _) in columns.items()])
    return marked.join(outside, STRETCH)


def neighbours(rows: DataFrame, keys: Sequence[str], stretch: Column, order: Sequence[str], earlier: Mapping[str, str], later: Mapping[str, str]) -> DataFrame:
    """Adds values of the key's previous row (``earlier``) and next row (``later``); both map column names to new ones.

    Null where there is no such row.
    """
    def row(columns: Mapping[str, str]) -> Column:
        return F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], *[F.col(c).alias(f"v{i}") for i, c in enumerate(columns)])

    sides = [(columns, name, step) for columns, name, step in ((earlier, "_earlier", F.lag), (later, "_later", F.lead)) if columns]
    found = with_outside(rows, keys, stretch, {"_earlier": ("max", row(earlier))} if earlier else None, {"_later": ("min", row(later))} if later else None)
    found = found.withColumns({name: F.coalesce(step(row(columns)).over(inside(*order)), F.col(name)) for columns, name, step in sides})
    found = found.withColumns({new: F.col(f"{name}.v{i}") for columns, name, _ in sides for i, new in enumerate(columns.values())})
    return found.drop("_earlier", "_later", STRETCH)


def previous(rows: DataFrame, keys: Sequence[str], stretch: Column, order: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
    """Adds values of the key's previous row: ``columns`` maps their names to new ones. Null for a key's first row."""
    return neighbours(rows, keys, stretch, order, columns, {})


def following(rows: DataFrame, keys: Sequence[str], stretch: Column, order: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
    """Like :func:`previous`, for the key's next row."""
    return neighbours(rows, keys, stretch, order, {}, columns)


def running_sum(rows: DataFrame, keys: Sequence[str], stretch: Column, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the key's rows up to this one. ``order`` must tell the rows of a key apart."""
    found = with_outside(rows, keys, stretch, before={"_earlier": ("sum", value)})
    own = F.sum(value).over(inside(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return found.withColumn(name, F.coalesce(own, F.lit(0)) + F.coalesce("_earlier", F.lit(0))).drop("_earlier", STRETCH)
