"""Near-duplicate documents: similarity sketches, banding and exact verification.

Sketch: each shingle is thrown into one bin per round and a bin keeps the smallest value of the
first round that reaches it. Rounds go on until all bins are full; after as many rounds as there
are bins, the remaining rounds throw every shingle into one fixed bin each, so filling is
guaranteed. A long document thus needs one round instead of one hash function per coordinate, and
coordinates agree with a probability equal to the Jaccard similarity, with concentration like
that of independent ones.

Banding: documents that agree in a whole band of coordinates meet in a bucket. Buckets with many
near copies are not expanded into pairs. Each member is first verified against the most central
member of its bucket, its hub. What is left unlinked is compared pair by pair only where the
comparison with the hub leaves a link possible at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.text_blocks import U64, blocks, mix, offsets, shingle_hashes
from tessera.session import shared_dir

BANDS, ROWS = 30, 5


def fast_sketch(items: np.ndarray, sizes: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` coordinates for each run of ``sizes[i]`` hashes; rows of empty sets stay at the largest value."""
    full = np.iinfo(np.uint64).max
    sketch = np.full((len(sizes), bins), full, np.uint64)
    live = np.flatnonzero(sizes)
    sizes = sizes[live]
    for turn in range(2 * bins):
        if not len(live):
            break
        owner = np.repeat(np.arange(len(live)) * bins, sizes)
        thrown = mix(items ^ U64((0xA0761D6478BD642F * (turn + 1)) % 2**64))
        owner += ((thrown >> U64(32)) * U64(bins) >> U64(32)).astype(np.int64) if turn < bins else turn - bins
        found = np.full(len(live) * bins, full, np.uint64)
        np.minimum.at(found, owner, thrown * U64(0x9E3779B97F4A7C15) >> U64(8) | U64(min(turn, 254)) << U64(56))
        now = np.where(sketch[live] == full, found.reshape(len(live), bins), sketch[live])
        sketch[live] = now
        open_ = (now == full).any(axis=1)
        items, live, sizes = items[np.repeat(open_, sizes)], live[open_], sizes[open_]
    return sketch


def band_keys(sketch: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band: equal where all coordinates of the band are, and different between bands."""
    keys = np.zeros((len(sketch), bands), np.uint64)
    for i in range(rows):
        keys = mix(keys * U64(31) + sketch[:, i * bands:(i + 1) * bands] + np.arange(bands, dtype=np.uint64))
    return keys.view(np.int64)


def _lists(rows: np.ndarray) -> pa.Array:
    at = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(at, rows.reshape(-1))


def shingle_sets(texts: pa.Array, words: int) -> tuple[list[np.ndarray], list[bytes | None]]:
    """Per text its distinct shingles as hashes, and a 128-bit digest of that set (null if it is empty)."""
    from hashlib import blake2b

    sets = shingle_hashes(*offsets(texts), words)
    return sets, [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]


def sketch_documents(docs: DataFrame, words: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(doc_id, name, n_shingles, node, keys): hash of the text, set size, digest of the set, and band keys per document."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets, nodes = shingle_sets(block.column("text"), words)
            sizes = np.fromiter(map(len, sets), np.int64, len(sets))
            sketch = fast_sketch(np.concatenate([*sets, np.zeros(0, np.uint64)]), sizes, bands * rows)
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), block.column("name"), pa.array(sizes), pa.array(nodes, pa.binary()), _lists(band_keys(sketch, bands, rows))],
                ["doc_id", "name", "n_shingles", "node", "keys"])

    return _named(docs).mapInArrow(work, "doc_id long, name long, n_shingles long, node binary, keys array<long>")


def _named(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("name", F.xxhash64("text"))


def _shingles_of(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(node, shingles) of the texts named in ``wanted`` (name, node); texts are read again."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets, nodes = shingle_sets(block.column("text"), words)
            at = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            data = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.ListArray.from_arrays(at, data)],
                                             ["node", "shingles"])

    found = _named(docs).join(wanted.select("name"), "name", "left_semi").select("text").mapInArrow(work, "node binary, shingles array<long>")
    return found.dropDuplicates(["node"])


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with both sizes, the number of shared shingles, and those of a that b lacks."""
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", F.size("x").alias("n"), F.size("y").alias("n_b"), F.array_except("x", "y").alias("rest"))
            .withColumn("shared", F.col("n") - F.size("rest")))


def _similar(shared: Column | str, n: Column | str, n_b: Column | str, percent: int) -> Column:
    shared, n, n_b = (F.col(c) if isinstance(c, str) else c for c in (shared, n, n_b))
    return 100 * shared >= percent * (n + n_b - shared)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Groups documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: doc_id,
    n_shingles, component_id (the smallest doc_id reachable over links) and kept (doc_id = component_id).

    A text that is null, empty or only white space has no shingles and is linked with nothing. Rows are
    compared by text, so a repeated id with another text may be in another group. A row without an id is
    kept and gets the component of its group, null if no member has an id. With the default bands a
    pair at 80 % similarity is missed with a probability of 7 in a million.
    """
    shared_dir(docs.sparkSession)
    seen = sketch_documents(docs, words, bands, rows).checkpoint()
    classes = seen.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("name").alias("name"), F.first("keys").alias("keys"))
    met = meetings(classes.select("node", "name", F.explode("keys").alias("key"))).checkpoint()
    sets = _shingles_of(docs, met.select("name", "node").distinct(), words).checkpoint()
    groups = linked_groups(met, lambda pairs: _compared(pairs, sets), percent)

    named = classes.select("node", "doc_id").join(groups, "node")
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = named.join(names, "component").select("node", "component_id")
    alone = classes.select("node", F.col("doc_id").alias("own_id"))
    out = seen.select("doc_id", "n_shingles", "node").join(alone, "node", "left").join(linked, "node", "left")
    out = out.select("doc_id", "n_shingles", F.coalesce("component_id", "own_id", "doc_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def meetings(spread: DataFrame) -> DataFrame:
    """The rows of ``spread`` (node, key and others) whose key several nodes have, with their number as ``members``."""
    return spread.join(spread.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "key")


def linked_groups(met: DataFrame, compare: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """(node, component): nodes that links join, where a link is a pair that met and whose sets are ``percent`` the same.

    Takes ``met`` (node, key, members) from :func:`meetings`. ``compare`` adds to pairs (a, b) the sizes n and n_b of both sets, the
    number ``shared`` of common elements, and ``rest``, the elements of a that b lacks.
    """
    # The member that meets most others is likeliest the text that the others were copied from.
    central = met.groupBy("node").agg(F.sum("members").alias("weight"))
    members = met.select("key", "node").join(central, "node")
    hubs = members.groupBy("key").agg(F.max(F.struct("weight", "node"))["node"].alias("b"))
    stars = compare(members.join(hubs, "key").select(F.col("node").alias("a"), "b").distinct()).checkpoint()
    links = stars.where(_similar("shared", "n", "n_b", percent)).select("a", "b")
    groups = connected_components(links).checkpoint()
    rest = compare(_open_pairs(stars, groups, percent))
    more = rest.where(_similar("shared", "n", "n_b", percent)).select("a", "b").checkpoint()
    return groups if more.isEmpty() else connected_components(links.union(more)).checkpoint()


def _open_pairs(stars: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs that met in a bucket, lie in different components and may still be linked.

    Both members of such a pair were compared with the hub of their bucket. The hub's shingles and those
    that many of its members have besides form a common core. Two members that share nothing
    outside the core share at most what the less similar one shares with the core, which rules out nearly
    all pairs by counting, before any is formed. Others meet in a shingle outside the core, which by
    construction few members have: a shingle is in the core if its members squared exceed the group.
    """
    label = stars.join(groups.withColumnRenamed("node", "a"), "a", "left").select(
        "a", "b", "n", "shared", "rest", F.coalesce("component", "a").alias("component"))
    label = label.join(_several(label, ["b"]).select("b", "least", "members"), "b").checkpoint()
    tokens = label.select("a", "b", "n", "component", "members", F.explode("rest").alias("s"))
    counts = _several(tokens, ["b", "s"]).select("b", "s", F.col("members").alias("holders"))
    tokens = tokens.join(counts, ["b", "s"]).withColumn("core", F.col("holders") * F.col("holders") > F.col("members"))
    gained = tokens.groupBy("a", "b").agg(F.count_if("core").alias("inside"), F.count_if(~F.col("core")).alias("outside"))
    label = label.drop("rest").join(gained, ["a", "b"], "left").withColumn(
        "most", F.col("shared") + F.coalesce("inside", F.lit(0)))

    def possible(rows: DataFrame) -> DataFrame:
        return rows.where(_similar("most", "n", F.greatest("most", "least"), percent))

    def pairs(rows: DataFrame, on: list[str]) -> DataFrame:
        rows = rows.join(_several(rows, on).select(*on), on, "left_semi")
        one, two = (rows.select(*on, *[F.col(c).alias(c + k) for c in ("a", "component", "n", "most")]) for k in "12")
        return one.join(two, on).where(
            (F.col("a1") < F.col("a2")) & (F.col("component1") != F.col("component2"))
            & _similar(F.least("most1", "most2"), "n1", "n2", percent)).select(F.col("a1").alias("a"), F.col("a2").alias("b"))

    wider = possible(label.withColumn("most", F.col("most") + F.col("outside")))
    met = tokens.where("not core").select("a", "b", "s").join(wider, ["a", "b"])
    return pairs(possible(label), ["b"]).union(pairs(met, ["b", "s"])).distinct()


def _several(rows: DataFrame, by: list[str]) -> DataFrame:
    """The groups that hold more than one component, with their smallest set size and number of members."""
    found = rows.groupBy(*by).agg(F.min("component").alias("c0"), F.max("component").alias("c1"),
                                  F.min("n").alias("least"), F.count("*").alias("members"))
    return found.where("c0 != c1").drop("c0", "c1")
