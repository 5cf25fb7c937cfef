"""Helpers that several corpus jobs share: ordered totals, bound values and dropping judged documents."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_dir


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once even where ``body`` uses it inside other lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running_total(rows: DataFrame, group: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the earlier rows of the group, 0 for its first.

    ``order`` must make the order total. Rows are range-partitioned by group and order, so a large group
    is spread over many tasks. What comes before a partition is summed in a table with one row for
    each partition and group that meet.
    """
    shared_dir(rows.sparkSession)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = rows.repartitionByRange(parts, *group, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part") if not group else Window.partitionBy(*group).orderBy("_part")
    within = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = laid.groupBy("_part", *group).agg(F.sum(value).alias("_sum")).withColumn(
        "_before", F.sum("_sum").over(before.rowsBetween(Window.unboundedPreceding, -1)))
    sums = sums.select(*[F.col(c).alias(f"_{c}") for c in ("_part", *group)], "_before")
    same = F.lit(True)
    for c in ("_part", *group):
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    local = laid.withColumn(name, F.sum(value).over(within))
    return local.join(sums, same).withColumn(
        name, F.coalesce(name, F.lit(0)) + F.coalesce("_before", F.lit(0))).drop("_part", "_before", *[f"_{c}" for c in ("_part", *group)])


def next_ids(ids: DataFrame) -> DataFrame:
    """(doc_id, next_id): for each distinct id the next larger one; for the largest, the smallest."""
    shared_dir(ids.sparkSession)
    parts = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = ids.select("doc_id").where("doc_id is not null").distinct().repartitionByRange(parts, "doc_id").withColumn(
        "part", F.spark_partition_id()).checkpoint()
    edges = laid.groupBy("part").agg(F.min("doc_id").alias("first")).select(
        "part", F.lead("first").over(Window.orderBy("part")).alias("after"), F.min("first").over(Window.partitionBy()).alias("least"))
    local = laid.withColumn("next_id", F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id")))
    return local.join(edges, "part").select("doc_id", F.coalesce("next_id", "after", "least").alias("next_id"))


def without_rejected(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The documents of which ``judged`` (doc_id, kept) keeps at least one row, or that it doesn't list.

    Rows without an id count as one document.
    """
    gone = judged.groupBy(F.col("doc_id").alias("_gone")).agg(F.max("kept").alias("_kept")).where("not _kept")
    return docs.join(gone.select("_gone"), F.col("doc_id").eqNullSafe(F.col("_gone")), "left_anti")


def join_spread(rows: DataFrame, facts: DataFrame, on: str, count: str) -> DataFrame:
    """Joins ``facts``, which has one row for each value of ``on`` and the ``count`` of rows with it, to ``rows``.

    A value with more than a thousandth of all rows is dealt over several tasks by a hash of its rows, and its
    facts are repeated for each. There are fewer than a thousand such values, so their list can be broadcast.
    """
    total = facts.agg(F.sum(count)).first()[0] or 0
    slices = F.ceil(F.col(count) * 1000 / F.lit(max(total, 1000)))
    hot = facts.where(slices > 1).select(on, slices.alias("_slices"))
    dealt = rows.withColumn("_row", F.xxhash64(*rows.columns)).join(F.broadcast(hot), on, "left").withColumn(
        "_slice", F.pmod("_row", F.coalesce("_slices", F.lit(1)))).drop("_row", "_slices")
    return dealt.join(facts.withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1))), [on, "_slice"]).drop("_slice")
