"""Packing documents into training windows by non-negative least squares.

Documents are cut into full windows and a rest. Rests are counted by length, in steps of a fraction
of the window. All combinations of up to three lengths that fill a window are listed; least squares
finds how often to use each so that the counts are met best. Repeats are rounded down, and what they
leave is packed greedily. All this works on counts, whose number doesn't depend on the data. Pieces then
look up their window by their number among those of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import running_total
from tessera.llm.text_blocks import blocks
from tessera.llm.token_ids import BLOCK_BYTES, encoder
from tessera.session import shared_dir

STEPS = 128


def combinations(total: int) -> list[tuple[int, ...]]:
    """Ways to fill ``total`` with up to three lengths, largest first."""
    return [tuple(x for x in (a, b, total - a - b) if x) for a in range(1, total + 1)
            for b in range(0, min(a, total - a) + 1) if 0 <= total - a - b <= b]


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by active sets (Lawson and Hanson)."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    gram, goal = a.T @ a, a.T @ b
    for _ in range(3 * a.shape[0]):
        slope = np.where(used, -np.inf, goal - gram @ x)
        if slope.max() <= 1e-6 * max(1.0, b.max(initial=0)):
            break
        used[slope.argmax()] = True
        while True:
            on = np.flatnonzero(used)
            best = np.linalg.lstsq(gram[np.ix_(on, on)], goal[on], rcond=None)[0]
            if best.min() > 0:
                x[:] = 0
                x[on] = best
                break
            low = best <= 0
            step = np.min(x[on][low] / np.maximum(x[on][low] - best[low], 1e-12))
            x[on] += step * (best - x[on])
            used[on[x[on] <= 1e-9]] = False
            x[~used] = 0
    return x


def plan_windows(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats): how to pack ``counts[k]`` pieces of each length k into windows of ``len(counts) - 1``."""
    total, left, plan = len(counts) - 1, counts.copy(), []

    def use(lengths: tuple[int, ...], most: float) -> None:
        need = Counter(lengths)
        times = int(min(most, *(left[k] // n for k, n in need.items())))
        if times > 0:
            plan.append((lengths, times))
            for k, n in need.items():
                left[k] -= n * times

    ways = combinations(total)
    table = np.zeros((total + 1, len(ways)))
    for j, way in enumerate(ways):
        for k in way:
            table[k, j] += 1
    for j, repeats in enumerate(nonnegative_least_squares(table, counts.astype(float))):
        if repeats >= 1:
            use(ways[j], repeats)
    while left.any():
        room, lengths, free = total, [], left.copy()
        while fits := np.flatnonzero(free[:room + 1]).tolist():
            lengths.append(fits[-1])
            free[fits[-1]] -= 1
            room -= fits[-1]
        use(tuple(lengths), np.inf)
    return plan


def cut_documents(docs: DataFrame, tokenizer: str, window: int, end: int) -> DataFrame:
    """Pieces of at most ``window`` ids: doc_id, start, length, doc_tokens and ids (binary, 32 bits each)."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for block in blocks(batches, limit=BLOCK_BYTES):
            ids, at = encode(block.column("text"), end)
            sizes = np.diff(at)
            pieces = -(-sizes // window)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
            length = np.minimum(window, sizes[doc] - start)
            first = at[:-1][doc] + start
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(sizes[doc]),
                pa.array([ids[a:b].tobytes() for a, b in zip(first.tolist(), (first + length).tolist())], pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        work, "doc_id long, start long, length long, doc_tokens long, ids binary")


def pack_pieces(pieces: DataFrame, window: int = 4096, steps: int = STEPS) -> DataFrame:
    """Adds sequence_id and offset to pieces (doc_id, start, length and any others, each up to ``window`` long)."""
    unit = window // steps
    sized = pieces.withColumn("_steps", F.ceil(F.col("length") / unit).cast("int")).withColumn("_one", F.lit(1))
    numbered = running_total(sized, ["_steps"], ["doc_id", "start"], "_one", "_number").checkpoint()
    counts = np.zeros(steps + 1, np.int64)
    for k, n in numbered.groupBy("_steps").count().collect():
        counts[k] = n
    places, first, used = [], 0, Counter()
    for lengths, repeats in plan_windows(counts):
        for k, each in Counter(lengths).items():
            places.append((k, used[k], used[k] + each * repeats, first, each))
            used[k] += each * repeats
        first += repeats
    spark = pieces.sparkSession
    plan = spark.createDataFrame(places, "k int, low long, high long, first long, each int")  # a few rows per length
    placed = numbered.join(F.broadcast(plan), (F.col("_steps") == F.col("k")) & (F.col("_number") >= F.col("low")) & (F.col("_number") < F.col("high")))
    placed = placed.withColumn("sequence_id", F.col("first") + F.floor((F.col("_number") - F.col("low")) / F.col("each")))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("_steps"), "_number").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 4096, end: int = 2) -> DataFrame:
    """Packs all documents into windows of ``window`` ids.

    Takes doc_id and text; other columns are ignored. Returns one row per piece: doc_id, start (the document's ids before
    it), length, ids_crc32, doc_tokens, sequence_id and offset. Each id of a document, and the ``end`` id after it, lies in
    one piece. Null and empty texts are pieces of one id. Repeated rows are packed like others.
    """
    shared_dir(docs.sparkSession)
    pieces = cut_documents(docs, tokenizer, window, end).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens").checkpoint()  # else finding ranges encodes all texts again
    return pack_pieces(pieces, window)
