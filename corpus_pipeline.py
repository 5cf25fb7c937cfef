"""From raw documents to packed training windows, in five stages that each write their result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import jobs, line_dedup, mixing, near_dedup, packing, quality_rules
from tessera.llm.tables import running_total, without_rejected
from tessera.session import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules, by themselves or with their source."""
    return without_rejected(docs, quality_rules.judge_documents(docs))


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that repeat an earlier line of the corpus, and documents that hold nothing else."""
    return line_dedup.remove_lines(docs, line_dedup.repeated_lines(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies; one without an id only where no member has an id."""
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return without_rejected(docs, near_dedup.near_duplicates(docs, words=5, percent=80))
    # ids don't tell these rows apart, so they are judged by number; rows without an id come last
    rows = docs.dropDuplicates(["doc_id", "text"]).select("*", F.col("doc_id").isNull().alias("_last"), F.md5("text").alias("_text"), F.lit(1).alias("_one"))
    rows = running_total(rows, [], ["_last", "doc_id", "_text"], "_one", "_row").withColumnsRenamed({"doc_id": "_id", "_row": "doc_id"})
    kept = without_rejected(rows, near_dedup.near_duplicates(rows, words=5, percent=80))
    return kept.drop("doc_id").withColumnRenamed("_id", "doc_id").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or drops documents so that sources have their target weights."""
    copies = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts documents into tokens and places them in training windows."""
    return packing.pack_documents(docs, jobs.default_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_documents),
    ("line dedup", fresh_lines),
    ("near dedup", distinct_documents),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
