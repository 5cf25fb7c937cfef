"""Structured Streaming over a message log with the columns
``topic, kafka_partition, msg_offset, arrival_ts, msg_key, msg_value``.

Any streaming DataFrame with those columns works: a Kafka source (see
:func:`kafka_feed`) or Parquet files arriving in a folder (:func:`file_feed`).
Windows are by arrival time and aligned to the epoch.

Every micro-batch writes what it adds under ``batch_id=<n>``, and results are put together on reading. Counts per window
are sums over batches. So a late message adds one row for its window, other windows aren't touched, and
no state is kept that could grow. A batch that is replayed after a failure replaces its own folder, and offsets live
in the checkpoint folder, so a stopped job resumes where it left off without losing or repeating messages.

With ``late_after="10 minutes"`` (any interval), counts are held back until a watermark that far behind the latest time
seen passes the end of their window. Each window is then written once, its state is dropped, and rows that come later still aren't
counted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import output_path

FEED_SCHEMA = ("topic string, kafka_partition int, msg_offset bigint, arrival_ts timestamp, "
               "msg_key string, msg_value string")
TWEET_SCHEMA = ("id bigint, created_at string, user string, "
                "text string, lang string, _corrupt string")
# Malformed JSON (for example a cut-off message) lands in _corrupt instead of yielding partial fields.
JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt"}


def kafka_feed(spark: SparkSession, servers: str, topics: str) -> DataFrame:
    """Subscribes to Kafka topics and exposes them with the message-log columns."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topics).load())
    return raw.select("topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("arrival_ts"), F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("msg_value"))


def file_feed(spark: SparkSession, folder: str, max_files_per_trigger: int = 2) -> DataFrame:
    """Parquet files of the message log arriving in ``folder``, a bounded number per micro-batch."""
    return (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(folder))


def decode_tweets(feed: DataFrame) -> DataFrame:
    """Tweet-topic messages with their decoded JSON value in ``j`` and a ``decoded`` flag
    (a JSON object with an integer ``id``)."""
    t = feed.where(F.col("topic") == "tweets").withColumn("j", F.from_json("msg_value", TWEET_SCHEMA, JSON_OPTIONS))
    return t.withColumn("decoded", F.col("j.id").isNotNull() & F.col("j._corrupt").isNull())


def tweet_columns(decoded: DataFrame) -> DataFrame:
    """One row per decoded message with typed tweet fields."""
    return decoded.where("decoded").select(
        "kafka_partition", "msg_offset", "arrival_ts", F.col("j.id").alias("tweet_id"),
        F.upper(F.col("j.created_at")).try_cast("timestamp").alias("created_at"),
        F.get_json_object("j.user", "$.screen_name").alias("screen_name"), F.col("j.text").alias("text"), F.col("j.lang").alias("lang"))


def _checkpoint(spark: SparkSession, job: str, checkpoint: str | None) -> str:
    return checkpoint or output_path(spark, job, "_checkpoint")


def run_recoverable(writer, checkpoint: str, timeout_seconds: float | None = None,
                    processing_time: str | None = None):
    """Starts a stream job with its offsets and state in ``checkpoint`` (resuming it if the
    folder holds an earlier run).

    Without ``processing_time`` the job drains everything available now and stops.
    With it, micro-batches run on that interval until ``timeout_seconds`` pass (or
    forever when no timeout is given); the query is returned so callers can stop it.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time is None:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
    else:
        q = writer.trigger(processingTime=processing_time).start()
        if timeout_seconds is not None:
            q.awaitTermination(timeout_seconds)
            q.stop()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def drain_batches(spark: SparkSession, stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Hands every micro-batch that is due to ``write`` with its number; a replayed batch has the same number."""
    run_recoverable(stream.writeStream.outputMode(mode).foreachBatch(write), checkpoint)


def batch_path(out: str, batch_id: int) -> str:
    return f"{out}/batch_id={batch_id}"


def window_totals(spark: SparkSession, rows: DataFrame, window: Column, keys: Sequence[str], totals: Mapping[str, str], out: str,
                  checkpoint: str, late_after: str | None = None, time: str = "arrival_ts") -> DataFrame:
    """Aggregates a stream per window and keys; ``totals`` are counts or sums. Returns window_start, window_end, keys and totals."""
    def summed(some: DataFrame) -> DataFrame:
        return some.groupBy(window.alias("window"), *keys).agg(*[F.expr(total).alias(c) for c, total in totals.items()])

    def write(batch: DataFrame, batch_id: int) -> None:
        part = batch if late_after else summed(batch)
        part.select("window.*", *keys, *totals).write.mode("overwrite").parquet(batch_path(out, batch_id))

    drain_batches(spark, summed(rows.withWatermark(time, late_after)) if late_after else rows, write, checkpoint)
    found = spark.read.parquet(out).groupBy(F.col("start").alias("window_start"), F.col("end").alias("window_end"), *keys)
    return found.agg(*[F.sum(c).alias(c) for c in totals])


def tumbling(ts: str, seconds: int):
    return F.window(ts, f"{seconds} seconds")


def sliding(ts: str, length: int, slide: int):
    return F.window(ts, f"{length} seconds", f"{slide} seconds")


# --- jobs ----------------------------------------------------------------------

def parse_tweets(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str | None = None) -> DataFrame:
    """Decodes tweet messages; undecodable ones go to quarantine with their offsets.

    Each micro-batch writes its rows under ``batch_id=<n>``, replacing that folder,
    so a batch replayed after a failure does not duplicate rows.
    """
    ck = _checkpoint(spark, "tweet_stream_parse", checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        tweet_columns(batch).write.mode("overwrite").parquet(f"{out}/parsed/batch_id={batch_id}")
        (batch.where(~F.col("decoded")).select("kafka_partition", "msg_offset", "arrival_ts", "msg_key", "msg_value")
         .write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}"))
        batch.unpersist()

    drain_batches(spark, decode_tweets(feed), write, ck)
    return spark.read.parquet(f"{out}/parsed").drop("batch_id")


COUNT = {"messages": "count(*)"}


def count_per_window(spark: SparkSession, feed: DataFrame, out: str, seconds: int = 5,
                     checkpoint: str | None = None, late_after: str | None = None) -> DataFrame:
    """Tweet-topic messages (decodable or not) per tumbling arrival window."""
    return window_totals(spark, feed.where(F.col("topic") == "tweets"), tumbling("arrival_ts", seconds), [], COUNT, out,
                         _checkpoint(spark, "tweets_per_window", checkpoint), late_after)


def sliding_count(spark: SparkSession, feed: DataFrame, out: str, length: int = 60, slide: int = 5,
                  checkpoint: str | None = None, late_after: str | None = None) -> DataFrame:
    """Tweet-topic messages per sliding arrival window."""
    return window_totals(spark, feed.where(F.col("topic") == "tweets"), sliding("arrival_ts", length, slide), [], COUNT, out,
                         _checkpoint(spark, "sliding_tweet_count", checkpoint), late_after)


def _author_counts(spark: SparkSession, feed: DataFrame, window: Column, out: str, checkpoint: str, late_after: str | None) -> DataFrame:
    tweets = tweet_columns(decode_tweets(feed)).where(F.col("screen_name").isNotNull())
    return window_totals(spark, tweets, window, ["screen_name"], COUNT, out, checkpoint, late_after)


def author_counts_per_window(spark: SparkSession, feed: DataFrame, out: str, seconds: int = 5,
                             checkpoint: str | None = None, late_after: str | None = None) -> DataFrame:
    """Messages per author in each tumbling arrival window."""
    return _author_counts(spark, feed, tumbling("arrival_ts", seconds), out, _checkpoint(spark, "tweets_per_author_window", checkpoint), late_after)


def top_authors_per_window(spark: SparkSession, feed: DataFrame, out: str, k: int = 5, seconds: int = 5,
                           checkpoint: str | None = None, late_after: str | None = None) -> DataFrame:
    """The ``k`` most active authors per window."""
    counts = _author_counts(spark, feed, tumbling("arrival_ts", seconds), out, _checkpoint(spark, "top_authors_per_window", checkpoint), late_after)
    w = Window.partitionBy("window_start").orderBy(F.col("messages").desc(), F.col("screen_name").asc())
    return counts.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k).select(
        "window_start", "position", "screen_name", "messages")


def flagged_authors_per_window(spark: SparkSession, feed: DataFrame, out: str, min_count: int = 1,
                               prefix: str = "daily", seconds: int = 5, checkpoint: str | None = None,
                               late_after: str | None = None) -> DataFrame:
    """Authors seen more than ``min_count`` times in a window, or whose name starts with ``prefix`` (any case)."""
    counts = _author_counts(spark, feed, tumbling("arrival_ts", seconds), out, _checkpoint(spark, "flagged_authors_per_window", checkpoint), late_after)
    return counts.select(
        "window_start", "screen_name", "messages", (F.col("messages") > min_count).alias("repeat_flag"),
        F.lower("screen_name").startswith(prefix.lower()).alias("prefix_flag")).where("repeat_flag or prefix_flag")


def words_per_window(spark: SparkSession, feed: DataFrame, out: str, seconds: int = 5,
                     checkpoint: str | None = None, late_after: str | None = None) -> DataFrame:
    """Raw single-space-separated words per tumbling window (no case folding)."""
    tweets = tweet_columns(decode_tweets(feed)).where(F.col("text").isNotNull())
    words = tweets.select("arrival_ts", F.explode(F.split("text", " ")).alias("word")).where(F.col("word") != "")
    return window_totals(spark, words, tumbling("arrival_ts", seconds), ["word"], {"occurrences": "count(*)"}, out,
                         _checkpoint(spark, "tweet_words_per_window", checkpoint), late_after).drop("window_end")


def sliding_author_counts(spark: SparkSession, feed: DataFrame, out: str, length: int = 60, slide: int = 5,
                          checkpoint: str | None = None, late_after: str | None = None) -> DataFrame:
    """Rolling per-author counts over sliding windows."""
    return _author_counts(spark, feed, sliding("arrival_ts", length, slide), out, _checkpoint(spark, "sliding_author_counts", checkpoint), late_after)


def merged_counts(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str | None = None) -> DataFrame:
    """Per-batch (5 s tumbling) and rolling (60 s sliding by 5 s) totals from one pass over the stream, labelled by ``kind``."""
    tweets = feed.where(F.col("topic") == "tweets").select("arrival_ts")

    def write(batch: DataFrame, batch_id: int) -> None:
        kinds = [batch.groupBy(window.alias("window")).agg(F.count(F.lit(1)).alias("messages")).select(F.lit(kind).alias("kind"), "window.*", "messages")
                 for kind, window in (("batch", tumbling("arrival_ts", 5)), ("rolling", sliding("arrival_ts", 60, 5)))]
        kinds[0].union(kinds[1]).write.mode("overwrite").parquet(batch_path(out, batch_id))

    drain_batches(spark, tweets, write, _checkpoint(spark, "merged_stream_counts", checkpoint))
    return spark.read.parquet(out).groupBy("kind", F.col("start").alias("window_start"), F.col("end").alias("window_end")).agg(
        F.sum("messages").alias("messages"))


DEVICE_SCHEMA = ("device_id bigint, device_type string, ip string, cca3 string, cn string, temp bigint, "
                 "signal bigint, battery_level bigint, c02_level bigint, timestamp bigint")


def device_file_counts(spark: SparkSession, folder: str, out: str, max_files_per_trigger: int = 2,
                       checkpoint: str | None = None, late_after: str | None = None) -> DataFrame:
    """JSON-lines device readings arriving as files, counted per country and hour of reading time.

    The file source has a declared schema and reads a bounded number of files per
    trigger; lines that do not decode or lack ``device_id``/``timestamp`` are not counted.
    """
    s = (spark.readStream.schema(DEVICE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
         .option("mode", "PERMISSIVE").json(folder))
    good = s.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull()).withColumn(
        "reading_ts", F.timestamp_seconds("timestamp"))
    totals = {"readings": "count(*)", "temp_sum": "sum(temp)", "temps": "count(temp)"}
    found = window_totals(spark, good, F.window("reading_ts", "1 hour"), ["cca3"], totals, out,
                          _checkpoint(spark, "device_file_stream_counts", checkpoint), late_after, "reading_ts")
    return found.select("cca3", "window_start", "readings", F.try_divide("temp_sum", "temps").alias("avg_temp"))


class LinksInText:
    """Table function: the links of a text, one row each."""

    def eval(self, text: str):
        position = 0
        for part in re.split(r"[\x20\t\r\n]+", text or ""):
            link = re.match(r"(?i)https?://([^/\\?#]*)", part)
            if link:
                position += 1
                yield position, part, link[1].rpartition("@")[2].partition(":")[0].lower()


def register_links(spark: SparkSession) -> None:
    """Lets SQL text call ``links_in(text)`` as a table: position, url and domain, one row per link."""
    spark.udtf.register("links_in", F.udtf(LinksInText, returnType="position int, url string, domain string"))


def watch_links(spark: SparkSession, feed: DataFrame, out: str, allowed: Sequence[str], checkpoint: str | None = None,
                topic: str = "tweets-with-foreign-links") -> DataFrame:
    """Links in tweets that aren't retweets, each with whether its domain is, or lies under, one of ``allowed``.

    Tweets with a link that isn't allowed are also written as messages (topic, key, value) for ``topic``, under ``out``/messages.
    """
    register_links(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        # only texts that may hold a link reach Python
        some = batch.where("decoded and not startswith(j.text, 'RT @') and j.text rlike '(?i)https?://'")
        tweets = some.select("kafka_partition", "msg_offset", F.col("j.id").alias("tweet_id"), F.get_json_object("j.user", "$.screen_name").alias("screen_name"),
                             "msg_key", "msg_value", F.col("j.text").alias("text"))
        found = batch.sparkSession.sql("SELECT t.*, l.* FROM {tweets} t, LATERAL links_in(t.text) l", tweets=tweets)
        domain = F.col("domain")
        found = found.withColumn("allowed", reduce(Column.__or__, [(domain == d) | F.endswith(domain, F.lit(f".{d}")) for d in allowed], F.lit(False))).persist()
        found.drop("msg_key", "msg_value", "text").write.mode("overwrite").parquet(batch_path(f"{out}/links", batch_id))
        foreign = found.where("not allowed").select("kafka_partition", "msg_offset", F.lit(topic).alias("topic"), F.col("msg_key").alias("key"),
                                                    F.col("msg_value").alias("value")).distinct()
        foreign.select("topic", "key", "value").write.mode("overwrite").parquet(batch_path(f"{out}/messages", batch_id))
        found.unpersist()

    drain_batches(spark, decode_tweets(feed), write, _checkpoint(spark, "tweet_link_watch", checkpoint))
    return spark.read.parquet(f"{out}/links").select(
        "kafka_partition", "msg_offset", "position", "tweet_id", "screen_name", "url", "domain", "allowed")
