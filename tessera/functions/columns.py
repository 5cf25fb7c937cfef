"""Column expressions used across the jobs.

Everything here builds a ``Column`` from built-in Spark functions, so it stays
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

MONEY = "decimal(38,2)"


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- money ---------------------------------------------------------------

def cents(c: ColumnOrName) -> Column:
    """A float amount rounded half-up to cents, as an exact decimal."""
    return col(c).cast("decimal(18,2)")


def money_sum(c: ColumnOrName) -> Column:
    """Exact sum of amounts each first rounded half-up to cents, as ``decimal(38,2)``."""
    return F.sum(cents(c)).cast(MONEY)


# --- dates and times -------------------------------------------------------

def date_prefix(c: ColumnOrName) -> Column:
    """The date held in the first ten characters of a text timestamp; null if it does not parse."""
    return F.try_to_date(F.substring(col(c), 1, 10), "yyyy-MM-dd")


def parse_time(c: ColumnOrName, fmt: str) -> Column:
    """Text to timestamp with an explicit pattern; unparseable text gives null."""
    return F.try_to_timestamp(col(c), F.lit(fmt))


def parse_date(c: ColumnOrName, fmt: str) -> Column:
    """Text to date with an explicit pattern (use ``d/M/yyyy`` for unpadded days)."""
    return F.try_to_date(col(c), fmt)


def calendar_parts(c: ColumnOrName, prefix: str = "") -> list[Column]:
    """Year, quarter, month, ISO week, day of month and hour of a date or timestamp."""
    x = col(c)
    return [F.year(x).alias(f"{prefix}year"), F.quarter(x).alias(f"{prefix}quarter"),
            F.month(x).alias(f"{prefix}month"), F.weekofyear(x).alias(f"{prefix}week"),
            F.dayofmonth(x).alias(f"{prefix}day"), F.hour(x).alias(f"{prefix}hour")]


def to_epoch_seconds(c: ColumnOrName) -> Column:
    """Timestamp to epoch seconds."""
    return F.unix_timestamp(col(c))


def from_epoch_millis(c: ColumnOrName) -> Column:
    """Epoch milliseconds to a UTC timestamp."""
    return F.timestamp_millis(col(c))


def from_epoch_seconds(c: ColumnOrName) -> Column:
    """Epoch seconds to a UTC timestamp."""
    return F.timestamp_seconds(col(c))


def shift_date(c: ColumnOrName, days: int) -> Column:
    """Date plus ``days`` (negative moves back)."""
    return F.date_add(col(c), days)


def month_start_range(month: str) -> tuple[str, str]:
    """``yyyy-MM`` to the half-open date range it covers, for pushable range filters."""
    year, mon = (int(x) for x in month.split("-"))
    nxt = (year + (mon == 12), mon % 12 + 1)
    return f"{year:04d}-{mon:02d}-01", f"{nxt[0]:04d}-{nxt[1]:02d}-01"


# --- text ----------------------------------------------------------------

def concat_text(cols: Sequence[ColumnOrName], sep: str = " ") -> Column:
    """Joins text columns with a separator; a null part makes the result null."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(col(c))
    return F.concat(*parts)


def pad(c: ColumnOrName, n: int, fill: str = "0") -> Column:
    """Left-pads text to ``n`` characters."""
    return F.lpad(col(c).cast("string"), n, fill)


def clean_text(c: ColumnOrName) -> Column:
    """Trimmed, lower-cased text with punctuation removed."""
    return F.regexp_replace(F.lower(F.trim(col(c))), r"[^\p{L}\p{N}\s]", "")


def split_field(c: ColumnOrName, sep: str, i: int) -> Column:
    """Part ``i`` (1-based) of a delimited string; null when absent."""
    return F.get(F.split(col(c), rf"\Q{sep}\E"), i - 1)


def extract(c: ColumnOrName, pattern: str, group: int = 1, on_miss: str | None = None) -> Column:
    """First match of a capture group; a miss gives ``on_miss`` (null by default)."""
    x = col(c)
    hit = F.regexp_extract(x, pattern, group)
    miss = F.lit(on_miss) if on_miss is not None else F.lit(None).cast("string")
    return F.when(x.rlike(pattern), hit).otherwise(miss)


def format_decimal(c: ColumnOrName, places: int) -> Column:
    """Number as text with thousands separators."""
    return F.format_number(col(c), places)


# --- numbers -------------------------------------------------------------

def round_to(c: ColumnOrName, places: int = 0, mode: str = "half_up") -> Column:
    """Rounds half-up (``round``) or half-even (``bround``)."""
    return F.bround(col(c), places) if mode == "half_even" else F.round(col(c), places)


def clip(c: ColumnOrName, lo: float, hi: float) -> Column:
    """Bounds a value to ``[lo, hi]``; null stays null."""
    x = col(c)
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def convert(c: ColumnOrName, type_name: str) -> Column:
    """Lenient cast: a value that does not convert becomes null."""
    return col(c).try_cast(type_name)


def default_if_null(c: ColumnOrName, value) -> Column:
    return F.coalesce(col(c), F.lit(value))


def log_scale(c: ColumnOrName) -> Column:
    """Base-10 logarithm of positive values; others give null."""
    x = col(c)
    return F.when(x > 0, F.log10(x))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, places: int | None = 2) -> Column:
    """Division that gives null for a zero denominator, optionally rounded."""
    r = F.try_divide(col(numerator), col(denominator))
    return F.round(r, places) if places is not None else r


# --- codes and labels ----------------------------------------------------

def decode(c: ColumnOrName, mapping: Mapping) -> Column:
    """Code to label through a literal map; unknown codes give null."""
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(m, col(c))


def case_when(branches: Sequence[tuple[Column, object]], default=None) -> Column:
    """First matching branch wins; without a default a miss is null."""
    expr = None
    for cond, value in branches:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if default is not None:
        expr = expr.otherwise(default if isinstance(default, Column) else F.lit(default))
    return expr


def bands(c: ColumnOrName, splits: Sequence[float], labels: Sequence[str]) -> Column:
    """Left-closed bands ``[splits[i], splits[i+1])`` named by ``labels``; outside gives null."""
    x = col(c)
    branches = [((x >= lo) & (x < hi), lab) for lo, hi, lab in zip(splits[:-1], splits[1:], labels)]
    return case_when(branches)


def flags_to_labels(flags: Mapping[str, ColumnOrName]) -> Column:
    """0/1 columns to the array of names whose flag is set."""
    return F.array_compact(F.array(*[F.when(col(c) == 1, F.lit(name)) for name, c in flags.items()]))


# --- nested data ---------------------------------------------------------

def pack(df: DataFrame, cols: Sequence[str], kind: str, name: str) -> DataFrame:
    """Columns into an ``array``, a name-keyed ``map`` or a ``struct``."""
    if kind == "array":
        packed = F.array(*[F.col(c) for c in cols])
    elif kind == "map":
        packed = F.create_map(*chain.from_iterable((F.lit(c), F.col(c)) for c in cols))
    elif kind == "struct":
        packed = F.struct(*[F.col(c) for c in cols])
    else:
        raise ValueError(f"unknown kind {kind!r}")
    return df.withColumn(name, packed)


def unpack(df: DataFrame, c: str, fields: Sequence[str | int], kind: str) -> DataFrame:
    """Array positions, map keys or struct fields back to columns."""
    x = F.col(c)
    if kind == "array":
        outs = [F.get(x, int(i)).alias(f"{c}_{i}") for i in fields]
    elif kind == "map":
        outs = [F.try_element_at(x, F.lit(k)).alias(str(k)) for k in fields]
    elif kind == "struct":
        outs = [x.getField(str(k)).alias(str(k)) for k in fields]
    else:
        raise ValueError(f"unknown kind {kind!r}")
    return df.select("*", *outs)


def has_element(c: ColumnOrName, value) -> Column:
    return F.array_contains(col(c), value)


def json_field(c: ColumnOrName, path: str) -> Column:
    """A field of a JSON string by JSON path, as text."""
    return F.get_json_object(col(c), path)
