"""Corpus jobs over the tables of a folder: each reads ``documents`` (and ``labels``) whole and returns a row per document."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import line_dedup, merkle, mixing, near_dedup, packing, personal_data, quality_classifier, quality_rules, secrets, sharding, token_store, whitening
from tessera.session import scratch_path
from tessera.sources.tables import read_table

BASE_KINDS = ("assign", "access", "hex")


def default_tokenizer() -> str:
    """The tokenizer file that jobs use unless told otherwise."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85 % the same."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"), words=3, percent=85)


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda secret: secret["kind"] == kind


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: how many of the basic kinds, where all of them lie, and a digest of the basic ones."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [F.size(F.filter("secrets", _of_kind(k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, whose last quarter comes from the next document."""
    rows = merkle.with_next_document(read_table(spark, root, "documents"))
    kept = F.expr("left(text, cast(length(text) - floor(length(text) / 4) as int))")
    rows = rows.select("doc_id", "text", F.concat(kept, F.col("head")).alias("edited"), "next_print")
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), merkle.fingerprint(
        F.col("text")).alias("fingerprint"), merkle.fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_print")
    return rows.withColumn("near_edited", merkle.likeness(F.col("fingerprint"), F.col("edited_fingerprint"))).withColumn(
        "near_next", merkle.likeness(F.col("fingerprint"), F.col("next_print"))).drop("next_print")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of equal bytes that keep equal texts together."""
    placed = sharding.shard_documents(read_table(spark, root, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often a mix of one and a half times the corpus takes each document, with sources weighted 3, 1, 2 in turn."""
    return mixing.mix_sources(read_table(spark, root, "documents"), (3, 1, 2), 1.5, 2.0)


def token_files(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all documents as token ids with random access, and returns what the files hold for each."""
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(read_table(spark, root, "documents"), path, tokenizer or default_tokenizer())
    read = token_store.read_tokens(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_store.with_start(spark, path, read).select("doc_id", "start", "n_tokens", "ids_crc32")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document, by a model that never saw the labels of every third one."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~held_out).select("doc_id", F.col("quality").cast("int").alias("label"))
    model = quality_classifier.fit_quality(docs, labels)
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_windows(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into windows of 4096 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer or default_tokenizer())


def repeated_line_places(spark: SparkSession, root: str) -> DataFrame:
    """Per document that has any, the lines that repeat an earlier line of the corpus."""
    return line_dedup.repeated_lines(read_table(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts that tell bad documents, and whether to keep each by its own text and by its source."""
    return quality_rules.judge_documents(read_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The sixteen strongest components of all embeddings, without correlation and with equal variance."""
    return whitening.whiten_embeddings(read_table(spark, root, "embeddings"), components=16)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: how many of the kinds with a fixed form, where all of it lies, and a digest of the former."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    base = F.filter("found", lambda s: s["kind"].isin(*personal_data.KINDS))
    counts = [F.size(F.filter("found", _of_kind(k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))
