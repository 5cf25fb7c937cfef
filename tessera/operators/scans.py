"""Ordered scans per key that stay balanced when one key holds a large share of rows.

A keyed window (``Window.partitionBy(key)``) sends every row of a key to one
task, so a key with a third of the rows becomes a straggler. Here the rows are
range-partitioned on (key, order) instead: a hot key is split over several
partitions, each partition scans its own rows, and a table with one row per
partition carries what crosses a partition boundary (the previous row, the next
row, the running totals of the key so far). That table is bounded by the number
of partitions and is broadcast.

Usage: ``laid = range_layout(df, keys, order)`` once, then any of
:func:`with_lag`, :func:`with_lead` and :func:`with_running_sum` on ``laid`` or on
columns derived from it, and :func:`finish` to drop the helper columns. The
layout is checkpointed, so every step sees the same rows in the same partitions
even when tasks are retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_dir

PID, MID = "_pid", "_mid"


def range_layout(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 num_partitions: int | None = None) -> DataFrame:
    """Range-partitions by (keys, order), sorts each partition and checkpoints the result.

    ``order`` should make the order within a key total (add a unique tie-breaker).
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [*keys, *order]
    laid = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
            .withColumn(PID, F.spark_partition_id()).withColumn(MID, F.monotonically_increasing_id()))
    return laid.checkpoint(eager=True)


def _key(keys: Sequence[str]) -> Column:
    return F.struct(*[F.col(k) for k in keys])


def _local(keys: Sequence[str]):
    return Window.partitionBy(PID, *keys).orderBy(MID)


def _edges(laid: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per non-empty partition: its first and last row (key and values) and the
    neighbouring partitions' last and first rows."""
    row = F.struct(_key(keys).alias("k"), *[F.col(c) for c in cols])
    edges = laid.groupBy(PID).agg(F.min_by(row, MID).alias("_first"), F.max_by(row, MID).alias("_last"))
    w = Window.orderBy(PID)
    return edges.select(PID, "_first", "_last", F.lag("_last").over(w).alias("_prev_last"),
                        F.lead("_first").over(w).alias("_next_first"))


def with_lag(laid: DataFrame, keys: Sequence[str], cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Adds the previous row's ``cols`` within each key (null for a key's first row)."""
    w = _local(keys)
    local = laid.withColumns({f"{prefix}{c}": F.lag(c).over(w) for c in cols}).withColumn(
        "_head", F.row_number().over(w) == 1)
    carry = _edges(laid, keys, cols).select(PID, F.col("_first.k").alias("_fk"), F.col("_prev_last").alias("_pl"))
    joined = local.join(F.broadcast(carry), PID)
    use = (F.col("_head") & _key(keys).eqNullSafe(F.col("_fk")) & F.col("_pl").isNotNull()
           & F.col("_pl.k").eqNullSafe(F.col("_fk")))
    out = joined.withColumns({f"{prefix}{c}": F.when(use, F.col(f"_pl.{c}")).otherwise(F.col(f"{prefix}{c}"))
                              for c in cols})
    return out.drop("_head", "_fk", "_pl")


def with_lead(laid: DataFrame, keys: Sequence[str], cols: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Adds the next row's ``cols`` within each key (null for a key's last row)."""
    w = _local(keys)
    tail_w = Window.partitionBy(PID, *keys).orderBy(F.col(MID).desc())
    local = laid.withColumns({f"{prefix}{c}": F.lead(c).over(w) for c in cols}).withColumn(
        "_tail", F.row_number().over(tail_w) == 1)
    carry = _edges(laid, keys, cols).select(PID, F.col("_last.k").alias("_lk"), F.col("_next_first").alias("_nf"))
    joined = local.join(F.broadcast(carry), PID)
    use = (F.col("_tail") & _key(keys).eqNullSafe(F.col("_lk")) & F.col("_nf").isNotNull()
           & F.col("_nf.k").eqNullSafe(F.col("_lk")))
    out = joined.withColumns({f"{prefix}{c}": F.when(use, F.col(f"_nf.{c}")).otherwise(F.col(f"{prefix}{c}"))
                              for c in cols})
    return out.drop("_tail", "_lk", "_nf")


def with_running_sum(laid: DataFrame, keys: Sequence[str], cols: Sequence[str], suffix: str = "_cum") -> DataFrame:
    """Adds row-by-row cumulative sums of ``cols`` within each key, in layout order.

    The carry for a partition is the total so far of the key that the partition before it
    ends with, if its own first row has that key. Totals run over one row per partition.
    """
    w = _local(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = laid.withColumns({f"{c}{suffix}": F.sum(c).over(w) for c in cols})
    edges = local.groupBy(PID).agg(F.min_by(_key(keys), MID).alias("_fk"), F.max_by(_key(keys), MID).alias("_lk"),
                                   *[F.max_by(f"{c}{suffix}", MID).alias(f"_off_{c}") for c in cols])
    same_key, all_parts = Window.partitionBy("_lk").orderBy(PID), Window.orderBy(PID)
    totals = edges.withColumns({f"_off_{c}": F.sum(f"_off_{c}").over(same_key) for c in cols})
    goes_on = F.lag("_lk").over(all_parts).eqNullSafe(F.col("_fk"))
    offsets = totals.select(PID, "_fk", *[F.when(goes_on, F.lag(f"_off_{c}").over(all_parts)).alias(f"_off_{c}") for c in cols])
    joined = local.join(F.broadcast(offsets), PID)
    first_key = _key(keys).eqNullSafe(F.col("_fk"))
    out = joined.withColumns({
        f"{c}{suffix}": (F.col(f"{c}{suffix}")
                         + F.when(first_key, F.coalesce(F.col(f"_off_{c}"), F.lit(0))).otherwise(F.lit(0)))
        .cast(local.schema[f"{c}{suffix}"].dataType)
        for c in cols})
    return out.drop("_fk", *[f"_off_{c}" for c in cols])


def finish(df: DataFrame) -> DataFrame:
    """Drops the layout's helper columns."""
    return df.drop(PID, MID)


def fill_global(df: DataFrame, order: Sequence[str], c: str, direction: str = "forward", name: str | None = None,
                num_partitions: int | None = None) -> DataFrame:
    """Fills nulls of ``c`` along a whole-table ordering without a single-task window.

    ``forward`` takes the last non-null value at or before each row, ``backward``
    the next one at or after it. Each range partition fills locally; a table with
    one row per partition carries the last (or first) non-null value across
    partition boundaries.
    """
    out_name = name or f"{c}_filled"
    laid = range_layout(df, [], order, num_partitions)
    if direction == "forward":
        w = Window.partitionBy(PID).orderBy(MID).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = laid.withColumn(out_name, F.last(c, ignorenulls=True).over(w))
        edge = laid.where(F.col(c).isNotNull()).groupBy(PID).agg(F.max_by(c, MID).alias("_edge"))
        carry_w = Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    else:
        w = Window.partitionBy(PID).orderBy(MID).rowsBetween(Window.currentRow, Window.unboundedFollowing)
        local = laid.withColumn(out_name, F.first(c, ignorenulls=True).over(w))
        edge = laid.where(F.col(c).isNotNull()).groupBy(PID).agg(F.min_by(c, MID).alias("_edge"))
        carry_w = Window.orderBy(PID).rowsBetween(1, Window.unboundedFollowing)
    pids = laid.select(PID).distinct()
    # Partitions without any non-null value still need the carry from their neighbours.
    all_edges = pids.join(edge, PID, "left")
    if direction == "forward":
        carry = all_edges.select(PID, F.last("_edge", ignorenulls=True).over(carry_w).alias("_carry"))
    else:
        carry = all_edges.select(PID, F.first("_edge", ignorenulls=True).over(carry_w).alias("_carry"))
    filled = local.join(F.broadcast(carry), PID, "left").withColumn(
        out_name, F.coalesce(F.col(out_name), F.col("_carry")))
    return finish(filled.drop("_carry"))


def global_lags(df: DataFrame, order: Sequence[str], c: str, lags: Sequence[int] = (1, 2, 3),
                diff: bool = True, num_partitions: int | None = None) -> DataFrame:
    """Lags of ``c`` along a whole-table ordering (and ``diff1 = c - lag1``) without a single-task window.

    Each range partition takes its lags locally; its first rows look back into earlier
    partitions through a table with one row per partition holding the last
    ``max(lags)`` values seen before it.
    """
    k = max(lags)
    laid = range_layout(df, [], order, num_partitions)
    w = Window.partitionBy(PID).orderBy(MID)
    local = laid.withColumns({f"lag{j}": F.lag(c, j).over(w) for j in lags}).withColumn("_i", F.row_number().over(w))
    # The last k rows of each partition (a per-partition limit, so at most k rows are collected).
    newest = Window.partitionBy(PID).orderBy(F.col(MID).desc())
    last_rows = laid.select(PID, MID, c).withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= k)
    tails = last_rows.groupBy(PID).agg(F.sort_array(F.collect_list(F.struct(F.col(MID), F.col(c)))).alias("_tail"))
    before = Window.orderBy(PID).rowsBetween(-k, -1)
    carry = tails.select(PID, F.flatten(F.collect_list(F.transform("_tail", lambda s: s[c])).over(before))
                         .alias("_carry"))
    joined = local.join(F.broadcast(carry), PID)
    size = F.size("_carry")
    filled = {}
    for j in lags:
        from_carry = F.when(size >= F.lit(j) - F.col("_i") + 1,
                            F.element_at("_carry", size - (F.lit(j) - F.col("_i"))))
        filled[f"lag{j}"] = F.when(F.col("_i") > j, F.col(f"lag{j}")).otherwise(from_carry)
    out = joined.withColumns(filled)
    if diff and 1 in lags:
        out = out.withColumn("diff1", F.col(c) - F.col("lag1"))
    return finish(out.drop("_i", "_carry"))
