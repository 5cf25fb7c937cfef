"""Removing lines that repeat, exactly or nearly, anywhere in the corpus.

Lines are compared by their runs of 12 characters. Sketches of these are banded, and lines that meet in a band are
candidates. Of each bucket, all lines are compared with the most central one by their full sets of runs; others only where
that comparison leaves a link possible (see :mod:`tessera.llm.near_dedup`), so families of many similar
lines don't become pairs. Equal and similar lines form components, of each of which the first line by document and place stays.

Lines too short for a run are copies only if they are equal. Blank lines, brackets, rules and other lines without a letter or
digit give a text its form, and always stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.near_dedup import band_keys, fast_sketch, linked_groups, meetings
from tessera.llm.tables import bind
from tessera.llm.text_blocks import blocks, offsets, prefix_sums, run_hashes
from tessera.session import scratch_path, shared_dir

RUN = 12
BANDS, ROWS = 16, 4
MARK_WORDS = 1 << 20
KEYS = [f"k{i}" for i in range(BANDS)]
NAME = ["h1", "h2"]

#: Letters, digits and all bytes of characters beyond ASCII.
SPEAKS = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


class Lines:
    """The lines of a block of texts that can be copies, by their bytes."""

    def __init__(self, texts: pa.Array):
        raw, at = offsets(texts)
        cut = np.zeros(len(raw) + 1, bool)
        cut[at] = True
        cut[1:] |= raw == 10
        start = np.flatnonzero(cut[:-1])
        end = np.append(start[1:], len(raw))
        end = end - (raw[end - 1] == 10) if len(raw) else end
        text = np.searchsorted(at, start, "right") - 1
        place = np.arange(len(start)) - np.searchsorted(start, at[text], "left")
        speaks = np.logical_or.reduceat(SPEAKS[raw], start) if len(start) else np.zeros(0, bool)
        self.raw, self.all, self.number = raw, start, np.flatnonzero(speaks)
        self.start, self.end, self.text, self.place = (x[speaks] for x in (start, end, text, place))
        self.sums = prefix_sums(raw)
        self.names = [run_hashes(s, self.start, self.end).view(np.int64) for s in (self.sums, prefix_sums(raw, 1))]
        self.characters = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
        self.first = np.searchsorted(self.characters, self.start)
        self.sizes = np.maximum(np.searchsorted(self.characters, self.end) - self.first - RUN + 1, 0)  # runs per line

    def runs(self, which: np.ndarray) -> np.ndarray:
        """Hashes of all runs of RUN characters in the lines ``which``, one line after the other."""
        sizes = self.sizes[which]
        begin = np.repeat(self.first[which] - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
        return run_hashes(self.sums, self.characters[begin], self.characters[begin + RUN])


    def texts(self, which: np.ndarray) -> pa.Array:
        """The lines ``which``, each with its line break."""
        at = pa.py_buffer(np.append(self.all, len(self.raw)).astype(np.int64))
        return pa.Array.from_buffers(pa.large_string(), len(self.all), [None, at, pa.py_buffer(self.raw)]).take(pa.array(self.number[which]))


def _signed(docs: DataFrame) -> DataFrame:
    """(h1, h2, k0, ...): the name and band keys of each distinct line that has a run."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, limit=1 << 20):
            lines = Lines(block.column("text"))
            _, once = np.unique(lines.names[0], return_index=True)
            once = once[lines.sizes[once] > 0]
            keys = band_keys(fast_sketch(lines.runs(once), lines.sizes[once], BANDS * ROWS), BANDS, ROWS)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*[h[once] for h in lines.names], *np.ascontiguousarray(keys.T))], [*NAME, *KEYS])

    names = ", ".join(f"{k} long" for k in (*NAME, *KEYS))
    return docs.select(F.col("text").cast("string")).mapInArrow(work, names).groupBy(*NAME).agg(*[F.min(k).alias(k) for k in KEYS])


def _placed(docs: DataFrame) -> DataFrame:
    """(doc_id, line, h1, h2) of every line that can be a copy."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            lines = Lines(block.column("text"))
            yield pa.RecordBatch.from_arrays([block.column("doc_id").take(pa.array(lines.text)), *[pa.array(x) for x in (lines.place, *lines.names)]],
                                             ["doc_id", "line", *NAME])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(work, "doc_id long, line long, h1 long, h2 long")


def _shared(spread: DataFrame) -> DataFrame:
    """The rows of ``spread`` (line, key) whose key another line has too, and a few others.

    Rows are sorted by key over all tasks, so one pass finds equal neighbours, and a frequent key is divided among tasks. Of each
    task, the first and the last row are kept in any case, since their neighbours are elsewhere.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, met = None, True
        for batch in batches:
            if batch.num_rows:
                rows = batch if waiting is None else pa.Table.from_batches([waiting, batch]).combine_chunks().to_batches()[0]
                keys = rows.column("key").to_numpy()
                same = keys[1:] == keys[:-1]
                keep = np.append(met, same) | np.append(same, False)
                yield rows.slice(0, len(keys) - 1).filter(pa.array(keep[:-1]))
                waiting, met = rows.slice(len(keys) - 1), bool(keep[-1])
        if waiting is not None:
            yield waiting

    parts = int(spread.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return spread.repartitionByRange(parts, "key", "line").sortWithinPartitions("key").mapInArrow(work, "line long, key long")


def _marks(names: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which each named line has its bit, to pass over most other lines before a join.

    It only saves work: the more lines are named, the more others get through to the join as well.
    """
    word, bit = F.pmod("h1", F.lit(MARK_WORDS)), F.expr("shiftleft(1L, cast(pmod(h2, 64) as int))")
    marks = np.zeros(MARK_WORDS, np.int64)
    found = names.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks[found["word"].to_numpy()] = found["bits"].to_numpy()
    return marks


def _texts_of(docs: DataFrame, names: DataFrame) -> DataFrame:
    """(node, line): the text of each line in ``names`` (h1, h2), for which the documents are read again."""
    marks = docs.sparkSession.sparkContext.broadcast(_marks(names))  # 8 bytes for each of MARK_WORDS

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            lines = Lines(block.column("text"))
            _, once = np.unique(lines.names[0], return_index=True)
            h1, h2 = (h[once] for h in lines.names)
            once = once[(marks.value[h1 % MARK_WORDS] >> (h2 % 64) & 1).astype(bool) & (lines.sizes[once] > 0)]
            yield pa.RecordBatch.from_arrays([*[pa.array(h[once]) for h in lines.names], lines.texts(once).cast(pa.string())], [*NAME, "line"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(work, "h1 long, h2 long, line string").join(names, NAME, "left_semi")
    return found.dropDuplicates(NAME).select(F.struct(*NAME).alias("node"), "line")


def _run_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct runs of each line."""
    lines = Lines(texts)
    runs = lines.runs(np.arange(len(lines.sizes))).view(np.int64)
    return [np.unique(part) for part in np.split(runs, np.cumsum(lines.sizes)[:-1])]


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of lines with what :func:`linked_groups` asks for. Lines travel as text, which is much smaller than their runs."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks([batch], "x"):
                x, y = _run_sets(block.column("x")), _run_sets(block.column("y"))
                rest = [np.setdiff1d(a, b, assume_unique=True) for a, b in zip(x, y)]
                n, n_b, left = (np.array([len(s) for s in sets], np.int32) for sets in (x, y, rest))
                ends = np.concatenate([[0], np.cumsum(left)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([block.column("a"), block.column("b"), *[pa.array(v) for v in (n, n_b, n - left)],
                                                  pa.ListArray.from_arrays(ends, np.concatenate([*rest, np.zeros(0, np.int64)]))], ["a", "b", "n", "n_b", "shared", "rest"])

    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("line").alias("x")), "a").join(
        texts.select(F.col("node").alias("b"), F.col("line").alias("y")), "b")
    node = "struct<h1: long, h2: long>"
    return both.select("a", "b", "x", "y").mapInArrow(work, f"a {node}, b {node}, n int, n_b int, shared int, rest array<long>")


def _written(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` as a table. From its size, Spark knows before a join whether it can be sent to all tasks."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, lines): per document the places, from 0, of lines that repeat an earlier line of the corpus.

    Takes doc_id and text; other columns are ignored. Two lines count as the same if they are equal but for the case of A-Z or if
    ``percent`` of their runs are shared; a pair at 80 % similarity is missed with a probability of 0.02 %, unless other lines link it.
    Documents without such lines, without text or without an id have no row. Rows that repeat an
    id and a text are one document; its lines don't repeat each other.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    signed = _signed(docs).withColumn("line", F.monotonically_increasing_id()).checkpoint()
    met = meetings(_shared(signed.select("line", F.explode(F.array(*KEYS)).alias("key"))).withColumnRenamed("line", "node").checkpoint())
    met = met.withColumnRenamed("node", "line").join(signed.select("line", F.struct(*NAME).alias("node")), "line").drop("line").checkpoint()
    texts = _texts_of(docs, _written(met.select("node.*").distinct(), "line-names")).checkpoint()
    groups = linked_groups(met, lambda pairs: _compared(pairs, texts), percent)
    groups = _written(groups.select("node.*", F.col("component.h1").alias("c1"), F.col("component.h2").alias("c2")), "line-groups")

    lines = _placed(docs).where("doc_id is not null").join(groups, NAME, "left").select(
        "doc_id", "line", F.coalesce("c1", "h1").alias("h1"), F.coalesce("c2", "h2").alias("h2")).checkpoint()
    spot = F.col("doc_id").cast("decimal(20,0)") * F.lit(1 << 40).cast("decimal(15,0)") + F.col("line")
    first = lines.groupBy(*NAME).agg(F.min(spot).alias("first"), F.max(spot).alias("last")).where("first < last").drop("last")
    return lines.join(first, NAME).where(spot > F.col("first")).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("line")).alias("lines"))


def remove_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` without the lines listed in ``repeated`` (doc_id, lines); a document that loses its last line with a word goes too."""
    columns = docs.columns
    found = docs.join(repeated.select(F.col("doc_id").alias("_id"), F.col("lines").alias("_lines")), F.col("doc_id") == F.col("_id"), "left")
    lines = F.split("text", "\n")
    places = F.array_except(F.sequence(F.lit(0).cast("long"), F.size(lines) - F.lit(1).cast("long")), F.col("_lines"))
    left = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(_at(lines, places), "\n"))
    return found.withColumn("text", left).where(F.col("_lines").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*columns)


def _at(lines: Column, places: Column) -> Column:
    return bind(lines, lambda x: F.transform(places, lambda i: F.get(x, i.cast("int"))))
