"""Document fingerprints: a hash tree over the sections and passages of a text.

A text is cut into sections of up to eight paragraphs, and these into passages that end with a
sentence, a line or after 48 characters. Passages are hashed, a section's hash covers its passages'
hashes, and the root covers the sections'. Equal roots mean equal texts; unequal ones are followed
down to the sections and passages that differ.

A fingerprint is the root (32 hex digits), then per section a slash, 8 digits of its hash, a colon
and 8 digits for each passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import bind, next_ids

SECTION = r"(?:[^\n]*+\n++){1,8}+|[^\n]++"
PASSAGE = r"[^\n.!?]{1,48}+[\n.!?]*+|[\n.!?]++"
SHORT = 8


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; null counts as empty."""
    def section(part: Column) -> Column:
        leaves = F.transform(F.regexp_extract_all(part, F.lit(PASSAGE), F.lit(0)), F.md5)
        return bind(leaves, lambda x: F.struct(F.md5(F.array_join(x, "")).alias("hash"), F.array_join(
            F.transform(x, lambda h: F.substring(h, 1, SHORT)), "").alias("leaves")))

    parts = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SECTION), F.lit(0)), section)
    return bind(parts, lambda x: F.concat(
        F.md5(F.array_join(F.transform(x, lambda s: s["hash"]), "")),
        F.array_join(F.transform(x, lambda s: F.concat(F.lit("/"), F.substring(s["hash"], 1, SHORT), F.lit(":"), s["leaves"])), "")))


def passages(print_: Column) -> Column:
    """The distinct passage hashes of a fingerprint."""
    leaves = F.regexp_replace(print_, f"^[0-9a-f]*|/[0-9a-f]{{{SHORT}}}:", "")
    return F.array_distinct(F.regexp_extract_all(leaves, F.lit(f".{{{SHORT}}}"), F.lit(0)))


def likeness(a: Column, b: Column) -> Column:
    """Share of passages that two fingerprints have in common, of those of the richer one: 0 to 1."""
    return F.when(a == b, F.lit(1.0)).otherwise(bind(F.struct(passages(a).alias("a"), passages(b).alias("b")), lambda p:
        F.size(F.array_intersect(p["a"], p["b"])) / F.greatest(F.size(p["a"]), F.size(p["b"]), F.lit(1)).cast("double")))


def changed_sections(a: Column, b: Column) -> Column:
    """Numbers, from 0, of the sections in which two fingerprints differ; none if the roots are equal."""
    def split(p: Column) -> Column:
        return F.split(F.substring(p, 34, 1 << 30), "/")

    return F.when(F.substring(a, 1, 32) == F.substring(b, 1, 32), F.array().cast("array<int>")).otherwise(
        bind(F.arrays_zip(split(a).alias("a"), split(b).alias("b")), lambda both: F.filter(F.transform(
            both, lambda s, i: F.when(~s["a"].eqNullSafe(s["b"]), i)), lambda i: i.isNotNull())))


def with_next_document(docs: DataFrame) -> DataFrame:
    """Per document its text, and of the next one by doc_id (after the last: the first) the fingerprint
    and as much text as replaces a quarter.

    Only ids are put in order. Texts are shuffled once by id and read from there both as documents and
    as next documents. Where an id stands on several rows, one of them is taken as the next document.
    Rows without an id have no place in the order and are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where(
        "doc_id is not null")
    sizes = texts.groupBy("doc_id").agg(F.max(F.length("text")).alias("n"))
    order = next_ids(docs.select(F.col("doc_id").cast("long")))
    wants = order.join(sizes, "doc_id").select(F.col("doc_id").alias("before_id"), F.col("next_id"), F.floor(F.col("n") / 4).cast("int").alias("k"))
    heads = texts.join(wants, F.col("doc_id") == F.col("next_id")).select("before_id", F.struct(
        F.expr("left(text, k)").alias("head"), fingerprint(F.col("text")).alias("print")).alias("next"))
    heads = heads.groupBy("before_id").agg(F.min("next").alias("next"))
    return texts.join(heads, F.col("doc_id") == F.col("before_id")).select("doc_id", "text", "next.head", F.col("next.print").alias("next_print"))
