"""Window functions, sorts and top-k.

Keyed windows shuffle by their partition keys. Windows over a whole table
(no key) would move every row to one task; :func:`global_row_number` and
:func:`global_running_sum` instead range-partition the ordering, work inside each
range and add small per-range offsets, so the work stays spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_dir

UNBOUNDED_PRECEDING = Window.unboundedPreceding
UNBOUNDED_FOLLOWING = Window.unboundedFollowing
CURRENT = Window.currentRow


def _w(keys: Sequence[str], order: Sequence[Column | str]):
    return Window.partitionBy(*keys).orderBy(*order)


def rank(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Ties share a rank and leave gaps (9, 9, 7 give 1, 1, 3)."""
    return df.withColumn(name, F.rank().over(_w(keys, order)))


def dense_rank(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
               name: str = "dense_rank") -> DataFrame:
    """Ties share a rank without gaps (1, 1, 2)."""
    return df.withColumn(name, F.dense_rank().over(_w(keys, order)))


def row_number(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
               name: str = "row_number") -> DataFrame:
    """Unique position in the group; ``order`` should end in a unique tie-breaker."""
    return df.withColumn(name, F.row_number().over(_w(keys, order)))


def running_total_range(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], c: str,
                        name: str = "running_total") -> DataFrame:
    """Cumulative sum with the default RANGE frame: rows tied on the order share a total."""
    return df.withColumn(name, F.sum(c).over(_w(keys, order)))


def running_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], c: str,
                 agg: str = "sum", name: str | None = None) -> DataFrame:
    """Row-by-row cumulative sum or mean."""
    w = _w(keys, order).rowsBetween(UNBOUNDED_PRECEDING, CURRENT)
    fn = {"sum": F.sum, "avg": F.avg, "mean": F.avg, "max": F.max, "min": F.min, "count": F.count}[agg]
    return df.withColumn(name or f"running_{agg}", fn(c).over(w))


def lead(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], c: str, n: int = 1,
         default=None, name: str | None = None) -> DataFrame:
    """Value ``n`` rows ahead in the group."""
    return df.withColumn(name or f"lead_{c}", F.lead(c, n, default).over(_w(keys, order)))


def lag(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], c: str, n: int = 1,
        default=None, name: str | None = None) -> DataFrame:
    """Value ``n`` rows back in the group."""
    return df.withColumn(name or f"lag_{c}", F.lag(c, n, default).over(_w(keys, order)))


def first_value(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], c: str,
                name: str | None = None) -> DataFrame:
    """First value of the group in ``order``."""
    w = _w(keys, order).rowsBetween(UNBOUNDED_PRECEDING, UNBOUNDED_FOLLOWING)
    return df.withColumn(name or f"first_{c}", F.first(c).over(w))


def last_value(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], c: str,
               name: str | None = None) -> DataFrame:
    """Last value of the whole group (the frame runs to the group's end, not the row's peers)."""
    w = _w(keys, order).rowsBetween(UNBOUNDED_PRECEDING, UNBOUNDED_FOLLOWING)
    return df.withColumn(name or f"last_{c}", F.last(c).over(w))


def gap_to_best(df: DataFrame, keys: Sequence[str], c: str, name: str = "gap_to_best") -> DataFrame:
    """Group maximum minus the row's value."""
    return df.withColumn(name, F.max(c).over(Window.partitionBy(*keys)) - F.col(c))


def flag_returning(df: DataFrame, key: str, date: str, first: str = "first_date",
                   flag: str = "is_returning") -> DataFrame:
    """One row per key and date with the key's first date and whether the date is a return."""
    days = df.select(key, date).distinct()
    return (days.withColumn(first, F.min(date).over(Window.partitionBy(key)))
            .withColumn(flag, F.col(date) > F.col(first)))


def centered_average(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], c: str,
                     name: str = "centered_avg") -> DataFrame:
    """Mean of the previous, current and next row."""
    return df.withColumn(name, F.avg(c).over(_w(keys, order).rowsBetween(-1, 1)))


def trailing_average(df: DataFrame, keys: Sequence[str], date: str, c: str, days: int,
                     name: str = "trailing_avg") -> DataFrame:
    """Mean over rows dated in ``[date - (days - 1), date]``, same-day peers included."""
    w = Window.partitionBy(*keys).orderBy(F.unix_date(F.col(date))).rangeBetween(-(days - 1), 0)
    return df.withColumn(name, F.avg(c).over(w))


def rolling_stats_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], c: str, n: int,
                       prefix: str = "roll") -> DataFrame:
    """Mean and sample deviation over the row and ``n`` before it, with a one-sigma band."""
    w = _w(keys, order).rowsBetween(-n, 0)
    out = df.withColumns({f"{prefix}_mean": F.avg(c).over(w), f"{prefix}_std": F.stddev_samp(c).over(w)})
    return out.withColumns({"upper": F.col(f"{prefix}_mean") + F.col(f"{prefix}_std"),
                            "lower": F.col(f"{prefix}_mean") - F.col(f"{prefix}_std")})


def rolling_stats_days(df: DataFrame, keys: Sequence[str], date: str, c: str, days: int,
                       prefix: str = "roll", count_name: str | None = "rows_in_frame") -> DataFrame:
    """The same statistics over a span of calendar days, so missing days shrink the frame."""
    w = Window.partitionBy(*keys).orderBy(F.unix_date(F.col(date))).rangeBetween(-(days - 1), 0)
    cols = {f"{prefix}_mean": F.avg(c).over(w), f"{prefix}_std": F.stddev_samp(c).over(w)}
    if count_name:
        cols = {count_name: F.count(c).over(w), **cols}
    out = df.withColumns(cols)
    return out.withColumns({"upper": F.col(f"{prefix}_mean") + F.col(f"{prefix}_std"),
                            "lower": F.col(f"{prefix}_mean") - F.col(f"{prefix}_std")})


def lag_differences(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], c: str,
                    lags: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Lagged values and the first difference ``c - lag1``."""
    w = _w(keys, order)
    out = df.withColumns({f"lag{k}": F.lag(c, k).over(w) for k in lags})
    return out.withColumn("diff1", F.col(c) - F.col("lag1")) if 1 in lags else out


def forward_fill(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], c: str,
                 name: str = "ffill", limit: int | None = None) -> DataFrame:
    """Last non-null value at or before the row; with ``limit`` only the first ``limit`` nulls of a run."""
    lo = UNBOUNDED_PRECEDING if limit is None else -limit
    w = _w(keys, order).rowsBetween(lo, CURRENT)
    return df.withColumn(name, F.last(c, ignorenulls=True).over(w))


def backward_fill(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], c: str,
                  name: str = "bfill", limit: int | None = None) -> DataFrame:
    """Next non-null value at or after the row; trailing nulls remain."""
    hi = UNBOUNDED_FOLLOWING if limit is None else limit
    w = _w(keys, order).rowsBetween(CURRENT, hi)
    return df.withColumn(name, F.first(c, ignorenulls=True).over(w))


# --- whole-table orderings without a single-task window ---------------------

def _ranged(df: DataFrame, order: Sequence[Column | str], num_partitions: int | None) -> DataFrame:
    """Range-partitions by ``order`` and materialises the result in the shared folder.

    The checkpoint fixes which rows sit in which range, so the per-range offsets and
    the rows they are added to come from the same data even if tasks are retried.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    return ranged.checkpoint(eager=True)


def _offsets(ranged: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Per-range totals turned into exclusive prefix sums; one row per range."""
    totals = ranged.groupBy("_pid").agg(*[v.alias(k) for k, v in sums.items()])
    before = Window.orderBy("_pid").rowsBetween(UNBOUNDED_PRECEDING, -1)
    return totals.select("_pid", *[F.coalesce(F.sum(k).over(before), F.lit(0)).alias(f"_off_{k}") for k in sums])


def global_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "row",
                      num_partitions: int | None = None, total_name: str | None = None) -> DataFrame:
    """Numbers all rows 1..N in ``order`` (which should be a total order).

    Each range numbers its rows locally from the row id Spark assigns within a
    partition; a table with one row per range supplies the offsets (and, when
    ``total_name`` is given, the table's row count N).
    """
    ranged = _ranged(df, order, num_partitions)
    offsets = _offsets(ranged, {"n": F.count(F.lit(1))})
    if total_name:
        totals = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
        offsets = offsets.join(totals, "_pid").withColumn(
            total_name, F.sum("_n").over(Window.partitionBy())).drop("_n")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off_n") + local + 1)
            .drop("_pid", "_mid", "_off_n"))


def global_running_sum(df: DataFrame, order: Sequence[Column | str], cols: Sequence[str],
                       suffix: str = "_cum", num_partitions: int | None = None) -> DataFrame:
    """Cumulative sums of ``cols`` over the whole table in ``order``, row by row."""
    ranged = _ranged(df, order, num_partitions)
    offsets = _offsets(ranged, {c: F.sum(c) for c in cols})
    w = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(UNBOUNDED_PRECEDING, CURRENT)
    local = ranged.withColumns({f"{c}{suffix}": F.sum(c).over(w) for c in cols})
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumns({f"{c}{suffix}": F.col(f"{c}{suffix}") + F.col(f"_off_{c}") for c in cols})
            .drop("_pid", "_mid", *[f"_off_{c}" for c in cols]))


def assign_folds(df: DataFrame, order: Sequence[Column | str], k: int, name: str = "fold") -> DataFrame:
    """``k`` disjoint, contiguous folds of sizes differing by at most one."""
    numbered = global_row_number(df, order, name="_row", total_name="_total")
    return (numbered.withColumn(name, (F.floor(F.lit(k) * (F.col("_row") - 1) / F.col("_total")) + 1).cast("int"))
            .drop("_row", "_total"))


# --- sorts and top-k -----------------------------------------------------

def sort(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Global multi-key sort in mixed directions (range-partitioned by Spark)."""
    return df.orderBy(*order)


def sort_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Co-locates each group in one partition and sorts locally by the key, then ``order``."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, position: str | None = "position") -> DataFrame:
    """First ``k`` rows of an ordering, numbered 1..k; Spark keeps a k-row heap per task."""
    head = df.orderBy(*order).limit(k)
    if not position:
        return head
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def top_k_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int,
               name: str = "position") -> DataFrame:
    """At most ``k`` rows per group; the limit is applied before and after the shuffle."""
    return row_number(df, keys, order, name).where(F.col(name) <= k)


def top_k_with_ties(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int,
                    name: str = "rank") -> DataFrame:
    """Rows ranked ``<= k`` with gaps, so rows tied with the k-th all stay."""
    return rank(df, keys, order, name).where(F.col(name) <= k)


def top_k_values(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int,
                 name: str = "dense_rank") -> DataFrame:
    """Every row holding one of the ``k`` best distinct values."""
    return dense_rank(df, keys, order, name).where(F.col(name) <= k)
