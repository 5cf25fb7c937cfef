"""Token files with random access: directly addressable codes.

Ids are split into chunks of 8 bits. Level 0 holds the lowest chunk of every id, level 1 the next chunk of
those ids that go on, and so forth. A bitmap per level marks which ids go on, and a directory of
counts every 512 bits tells where they stand in the next level. So any id is found in a few
steps, without decoding what comes before it, and frequent small ids take one byte.

A store is a folder of Parquet files. Each row is a segment of successive documents with its
codes, so Spark writes and commits it on any shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import running_total
from tessera.llm.text_blocks import blocks
from tessera.llm.token_ids import BLOCK_BYTES, encoder

RANK_BITS = 512


class Level(NamedTuple):
    chunks: bytes
    more: bytes  # a bit per chunk, lowest first: does the id go on?
    ranks: bytes  # set bits before each run of RANK_BITS, as 32-bit numbers


LEVEL = pa.struct([(f, pa.binary()) for f in Level._fields])
SEGMENT = "part int, segment int, n_tokens long, doc_ids array<long>, lengths array<long>, levels array<struct<chunks: binary, more: binary, ranks: binary>>"


def pack_ids(ids: np.ndarray) -> list[Level]:
    """The levels that hold ``ids``."""
    levels = []
    rest = ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 0xFF
        runs = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS)) if len(more) else np.zeros(0)
        ranks = (np.cumsum(runs) - runs).astype(np.uint32)
        levels.append(Level(rest.astype(np.uint8).tobytes(), np.packbits(more, bitorder="little").tobytes(), ranks.tobytes()))
        rest = rest[more] >> 8
    return levels


def ids_at(levels: list[Level], places: np.ndarray) -> np.ndarray:
    """The ids at any ``places``, each found on its own."""
    out = np.zeros(len(places), np.uint32)
    open_, at = np.arange(len(places)), np.asarray(places, np.int64)
    for k, level in enumerate(levels):
        out[open_] |= np.frombuffer(level[0], np.uint8)[at].astype(np.uint32) << np.uint32(8 * k)
        more = np.frombuffer(level[1], np.uint8)
        goes = (more[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
        open_, at = open_[goes], at[goes]
        if not len(open_):
            break
        at = _rank(more, np.frombuffer(level[2], np.uint32), at)
    return out


_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


def _rank(more: np.ndarray, ranks: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Set bits before each place: the directory's count, plus those of the run up to it."""
    run = at // RANK_BITS
    if len(at) > len(more) // 8:  # for many places, counts per byte are shared
        ones = _ONES[more]
        before = np.cumsum(ones) - ones
        before = before[at >> 3] - before[run * (RANK_BITS // 8)]
    else:
        before = np.array([int(_ONES[more[r * (RANK_BITS // 8):p >> 3]].sum()) for r, p in zip(run.tolist(), at.tolist())], np.int64)
    part = more[at >> 3] & ((1 << (at & 7)) - 1).astype(np.uint8)
    return ranks[run].astype(np.int64) + before.astype(np.int64) + _ONES[part]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int = 2) -> None:
    """Encodes every text and writes a token store to the new folder ``path``, by ascending doc_id.

    Takes doc_id and text; other columns are ignored. Null and empty texts hold the ``end`` id alone. Rows
    without an id come first; rows that repeat an id stand side by side.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer).encode, TaskContext.get().partitionId()
        for n, block in enumerate(blocks(batches, limit=BLOCK_BYTES)):
            ids, at = encode(block.column("text"), end)
            yield pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([n], pa.int32()), pa.array([len(ids)]), pa.array([block.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([np.diff(at)], pa.list_(pa.int64())), pa.array([[x._asdict() for x in pack_ids(ids)]], pa.list_(LEVEL))],
                ["part", "segment", "n_tokens", "doc_ids", "lengths", "levels"])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id").mapInArrow(work, SEGMENT).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token store: doc_id, part, segment, within (ids before it in its segment), n_tokens and
    ids (binary, 32 bits each, lowest byte first)."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, segment, doc_ids, lengths, levels = (batch.column(c)[row] for c in ("part", "segment", "doc_ids", "lengths", "levels"))
                levels, lengths = [tuple(x.values()) for x in levels.as_py()], lengths.values.to_numpy()
                stops = np.cumsum(lengths)
                for a in range(0, len(lengths), 1000):
                    b = min(a + 1000, len(lengths))
                    first = int(stops[a] - lengths[a])
                    data = ids_at(levels, np.arange(first, int(stops[b - 1])))
                    cuts = np.concatenate([[0], stops[a:b] - first]).astype(np.int64)
                    same = lambda x: pa.array(np.full(b - a, x.as_py(), np.int32))
                    yield pa.RecordBatch.from_arrays([
                        doc_ids.values[a:b], same(part), same(segment), pa.array(stops[a:b] - lengths[a:b]), pa.array(lengths[a:b]),
                        pa.array([data[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())],
                        ["doc_id", "part", "segment", "within", "n_tokens", "ids"])

    return spark.read.parquet(path).drop("n_tokens").mapInArrow(
        work, "doc_id long, part int, segment int, within long, n_tokens long, ids binary")


def with_start(spark: SparkSession, path: str, documents: DataFrame) -> DataFrame:
    """Adds ``start`` (ids of all documents before it in the store) to rows that carry part, segment and within."""
    segments = spark.read.parquet(path).select("part", "segment", "n_tokens")
    first = running_total(segments, [], ["part", "segment"], "n_tokens", "first").drop("n_tokens")
    return documents.join(first, ["part", "segment"]).withColumn("start", F.col("first") + F.col("within")).drop("first")
