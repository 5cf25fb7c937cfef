"""Mixing sources to target weights by pivotal rounding.

Each source gets a target in words. A document's expected number of copies is its source's target
over its source's size. Whole copies are taken as they are; the fractions are rounded in pairs: words
move at random from one document of a pair to the other until one of them has none or a full copy.
A pair's words, and each document's expectation, stay as they were, so a source ends within one
document of its target. Pairs are formed in chunks of bounded size; the one fraction that each
chunk leaves goes up a tree of further chunks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import running_total
from tessera.session import shared_dir

CHUNK_ROWS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, rows, target): ``share`` of all words, split by weight and capped at
    ``most`` times a source's size; what a cap leaves goes to the other sources by weight.

    Weights repeat over the sources in code point order, null last.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"), F.lit(1).alias("one"))
    sources = sources.withColumn("last", F.col("source").isNull())
    placed = running_total(sources, [], ["last", "source"], "one", "place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    placed = placed.select("source", "source_size", "rows", F.get(cycle, (F.col("place") % len(weights)).cast("int")).alias("weight")).checkpoint()
    total = share * (placed.agg(F.sum("source_size")).first()[0] or 0)
    rate, full = 0.0, F.lit(False)
    while True:  # each turn caps at least one more source, or ends
        left = placed.agg(F.sum(F.when(full, most * F.col("source_size"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not left[1]:
            break
        now = (total - (left[0] or 0)) / left[1]
        if now <= rate:
            break
        rate, full = now, F.col("weight") * now > most * F.col("source_size")
    return placed.select("source", "source_size", "rows", F.least(F.col("weight") * rate, most * F.col("source_size")).alias("target"))


def _pair_off(size: np.ndarray, part: np.ndarray, draw: np.random.Generator, last: bool) -> np.ndarray:
    """Rounds fractions ``part`` in place of pairs; one may stay a fraction unless ``last``."""
    out = part.copy()
    open_ = np.flatnonzero((part > 0) & (part < 1) & (size > 0)).tolist()
    chance = draw.random(len(open_) + 1)
    i = None
    for k, j in enumerate(open_):
        if i is None:
            i = j
            continue
        a, b = size[i], size[j]
        up, down = min((1 - out[i]) * a, out[j] * b), min(out[i] * a, (1 - out[j]) * b)
        moved = up if chance[k] * (up + down) < down else -down
        x, y = out[i] + moved / a, out[j] - moved / b
        out[i], out[j] = (0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x), (0.0 if y < 1e-9 else 1.0 if y > 1 - 1e-9 else y)
        i = next((m for m in (i, j) if 0 < out[m] < 1), None)
    if last and i is not None:
        out[i] = float(chance[-1] < out[i])
        # the last document may be long: shorter ones make up for what its rounding added or took
        over = float((out - part) @ size)
        for j in sorted(open_, key=lambda j: -size[j]):
            if (out[j] == 1) == (over > 0) and 0 < size[j] < 2 * abs(over):
                out[j], over = 1 - out[j], over - size[j] * (1 if over > 0 else -1)
    return out


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 0) -> DataFrame:
    """Chooses how many copies of each document a mix takes.

    Takes doc_id, text and source; other columns are ignored. Returns one row per input row: doc_id, source,
    size (words), source_size, target (of its source), copies and taken (size times copies). Reruns agree.
    Documents without words have no mass to share and get the whole copies only. A null source is a
    source of its own; repeated rows are rounded one by one; a row without an id counts like any other.
    """
    shared_dir(docs.sparkSession)
    sizes = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), n_words(F.col("text")).alias("size")).checkpoint()
    targets = source_targets(sizes, weights, share, most).checkpoint()
    longest = targets.agg(F.max("rows")).first()[0] or 0
    named = targets.withColumnRenamed("source", "_source")
    rows = sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target",
        F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)).alias("expected"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("rows") / CHUNK_ROWS)).alias("chunk"))
    schema = "doc_id long, source string, size long, source_size long, target double, expected double, chunk long"

    def work(last: bool):
        def run(table: pa.Table) -> pa.Table:
            table = table.sort_by([("size", "ascending"), ("doc_id", "ascending")])
            expected = table["expected"].to_numpy()
            first = table["doc_id"][0].as_py() or 0
            draw = np.random.default_rng([seed, first % 2**63, table.num_rows])
            done = np.floor(expected) + _pair_off(table["size"].to_numpy().astype(float), expected % 1, draw, last)
            return table.set_column(table.schema.get_field_index("expected"), "expected", pa.array(done))
        return run

    parts = []
    while True:
        last = longest <= CHUNK_ROWS
        rows = rows.groupBy("source", "chunk").applyInArrow(work(last), schema).checkpoint()
        whole = (F.col("expected") == F.floor("expected")) | (F.col("size") == 0)
        parts.append(rows.where(whole))
        if last:
            break
        rows = rows.where(~whole).withColumn("chunk", F.floor(F.col("chunk") / CHUNK_ROWS))
        longest = -(-longest // CHUNK_ROWS)
    out = parts[0]
    for more in parts[1:]:
        out = out.union(more)
    return out.select("doc_id", "source", "size", "source_size", "target", F.floor("expected").alias("copies"),
                      (F.col("size") * F.floor("expected")).alias("taken"))
