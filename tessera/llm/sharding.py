"""Placing documents into shards of equal size so that linked documents stay together.

Shard labels spread among linked documents under quotas. Every document starts with a label drawn by hash.
In each round a group of linked documents moves to the label that most of them carry, of the shards that
have room for the whole group; where more want to go than fit, larger groups go first, and the rest choose
again in the next round. Only a group that no shard can hold is split: it fills the emptiest shard and goes
on with what is left. Documents without links then fill the shards up, so sizes are even to within a document.

What is decided for all at once is the room in each shard. Groups are rows with counts, however many documents they have.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import join_spread, running_total
from tessera.session import shared_dir

SEATS = "array<struct<shard:int,upto:bigint>>"


def _stretch(ends: Sequence[float], place: Column) -> Column:
    """The number of the stretch, from 0, in which ``place`` lies; what is beyond the last end is in one more."""
    return F.size(F.filter(F.array(*[F.lit(float(e)) for e in ends]).cast("array<double>"), lambda e: e <= place))


def _favourite(room: Sequence[float]) -> Column:
    """The shard that most documents of a group have as label, of those with room for its ``width``; ties go by hash."""
    choices = [F.struct(F.get("labels", F.lit(s)).alias("votes"), F.pmod(F.xxhash64("group") + s, F.lit(len(room))).alias("tie"),
                        F.lit(s).alias("shard"), F.lit(float(r)).alias("room")) for s, r in enumerate(room)]
    return F.array_max(F.filter(F.array(*choices), lambda c: c["room"] >= F.col("width")))["shard"]


def settle_groups(groups: DataFrame, room: Sequence[float]) -> tuple[DataFrame, list[float]]:
    """Gives groups their shards, and returns them with the room that is left in each shard.

    ``groups`` has group, size (of each document), n (documents) and labels (how many documents carry each label).
    The result has group, n and seats: documents numbered below the first ``upto`` go to the first shard, and so on.
    Documents larger than any room that is left get no seat.
    """
    room, settled = list(room), []
    waiting = groups.withColumns({"placed": F.lit(0).cast("long"), "seats": F.array().cast(SEATS)}).checkpoint()
    while True:
        most = max(room)
        goes_on = (F.col("placed") < F.col("n")) & (F.col("size") <= most)
        settled.append(waiting.where(~goes_on).select("group", "n", "seats"))
        waiting = waiting.where(goes_on).withColumn("width", F.col("size") * (F.col("n") - F.col("placed"))).withColumn("rank", -F.col("width"))
        widest = waiting.agg(F.max("width")).first()[0]
        if widest is None:
            break
        split = widest > most
        queue = running_total(waiting.withColumn("to", F.lit(room.index(most)) if split else _favourite(room)), ["to"], ["rank", "group"], "width", "before")
        free = F.get(F.array(*[F.lit(float(r)) for r in room]), F.col("to")) - F.col("before")
        part = F.floor(F.greatest(free, F.lit(0.0)) / F.col("size")) if split else F.lit(0)
        moved = queue.withColumn("moves", F.when(F.col("width") <= free, F.col("n") - F.col("placed")).otherwise(part)).withColumn(
            "placed", F.col("placed") + F.col("moves"))
        seat = F.array(F.struct(F.col("to").alias("shard"), F.col("placed").alias("upto"))).cast(SEATS)
        moved = moved.withColumn("seats", F.when(F.col("moves") > 0, F.concat("seats", seat)).otherwise(F.col("seats"))).checkpoint()
        for shard, filled in moved.groupBy("to").agg(F.sum(F.col("moves") * F.col("size"))).collect():
            room[shard] -= filled
        waiting = moved.select("group", "size", "n", "labels", "placed", "seats")
    result = settled[0]
    for more in settled[1:]:
        result = result.union(more)
    return result, room


def place_groups(nodes: DataFrame, shards: int) -> DataFrame:
    """Adds ``shard`` to ``nodes`` (doc_id, size, group): groups stay together, in shards of equal size.

    Documents of a group must have the same size.
    """
    label = F.pmod(F.xxhash64("doc_id", "group"), F.lit(shards))
    groups = nodes.groupBy("group").agg(F.first("size").alias("size"), F.count("*").alias("n"),
                                        F.array(*[F.count_if(label == s) for s in range(shards)]).alias("labels")).checkpoint()
    total = groups.agg(F.sum(F.col("size") * F.col("n"))).first()[0] or 0
    settled, room = settle_groups(groups.where("n > 1"), [total / shards] * shards)
    seats = settled.union(groups.where("n = 1").select("group", "n", F.array().cast(SEATS)))
    numbered = running_total(nodes.withColumn("one", F.lit(1)), ["group"], ["doc_id"], "one", "number")
    seated = join_spread(numbered, seats, "group", "n").withColumn(
        "shard", F.get(F.filter("seats", lambda s: s["upto"] > F.col("number")), F.lit(0))["shard"]).select(*nodes.columns, "shard").checkpoint()
    others = running_total(seated.where("shard is null").drop("shard"), [], ["group", "doc_id"], "size", "before")
    filling = _stretch(list(accumulate(room))[:-1], F.col("before") + F.col("size") / 2)
    return seated.where("shard is not null").union(others.select(*nodes.columns, filling.alias("shard")))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Places documents into ``shards`` of nearly equal bytes; documents with equal texts are linked.

    Takes doc_id and text; other columns are ignored. Returns one row per input row: doc_id, size (bytes plus 1),
    text_crc32, shard and slot (position in the shard, by doc_id, without gaps). A null text counts as empty.
    Repeated rows are linked like other equal texts; rows without an id come first in their shard.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    nodes = docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("group")).checkpoint()
    placed = place_groups(nodes, shards).withColumn("one", F.lit(1))
    return running_total(placed, ["shard"], ["doc_id", "group"], "one", "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
