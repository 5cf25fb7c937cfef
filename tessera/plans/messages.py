"""Batch jobs over the message log: audit-line parsing and tweet word statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import stretches as st
from tessera.operators import text as tx
from tessera.session import job_path
from tessera.sources.files import write_text_pairs
from tessera.sources.tables import read_table
from tessera.streaming.feed import decode_tweets, tweet_columns

MINUTE_US = 60_000_000


def audit_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every audit-topic message (redeliveries included) parsed into nine typed fields."""
    m = read_table(spark, root, "feed_messages").where(F.col("topic") == "audit")
    return tx.parse_audit_log(m, "msg_value", keep=["kafka_partition", "msg_offset"])


def tweets(spark: SparkSession, root: str) -> DataFrame:
    """Decoded tweets, one per distinct tweet id."""
    feed = read_table(spark, root, "feed_messages")
    return tweet_columns(decode_tweets(feed)).dropDuplicates(["tweet_id"])


def _word_counts(spark: SparkSession, root: str) -> DataFrame:
    return tx.word_counts(tweets(spark, root).where(F.col("text").isNotNull()), "text", normalize=True, min_len=3)


def tweet_word_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Normalized word frequencies over all tweets; also written as ``(word,count)`` text lines."""
    counts = _word_counts(spark, root)
    write_text_pairs(counts, out or job_path(spark, "tweet_word_counts", root), "word", "occurrences")
    return counts


def word_initial_totals(spark: SparkSession, root: str, min_count: int = 5) -> DataFrame:
    """Occurrences of words seen at least ``min_count`` times, summed by first letter."""
    return tx.initial_totals(_word_counts(spark, root), min_count)


def tweet_style_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per tweet: kept normalized words and punctuation marks in the raw text."""
    t = tweets(spark, root).where(F.col("text").isNotNull())
    kept, punct = tx.style_counts(F.col("text"))
    return t.select("tweet_id", kept.alias("kept_words"), punct.alias("punctuation"))


def audit_operations_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day and action: operations, failures, bytes and mean logging delay; redelivered messages count once."""
    tx.register_audit_parsers(spark)
    lines = read_table(spark, root, "feed_messages").where(F.col("topic") == "audit").select("msg_key", "msg_value").distinct()
    return spark.sql("""
        SELECT CAST(log_time AS DATE) AS day, action, COUNT(*) AS operations, COUNT_IF(status = 'FAILED') AS failed,
               COUNT_IF(status = 'FAILED') / COUNT(*) AS failed_share, COUNT_IF(bytes IS NULL) AS no_bytes,
               SUM(bytes) AS total_bytes, AVG((unix_micros(log_time) - unix_micros(event_time)) / 1e6D) AS avg_delay_s
        FROM (SELECT audit_time(msg_value) AS log_time, upper(audit_field(msg_value, 'action')) AS action,
                     upper(audit_field(msg_value, 'status')) AS status, try_cast(audit_field(msg_value, 'bytes') AS BIGINT) AS bytes,
                     try_cast(upper(audit_field(msg_value, 'at')) AS TIMESTAMP) AS event_time FROM {lines})
        GROUP BY 1, 2""", lines=lines)


def audit_failure_trail(spark: SparkSession, root: str) -> DataFrame:
    """For every storage operation, the last failure before it and the next one after it on any host."""
    m = audit_log_parse(spark, root).where("log_time is not null").select(
        "kafka_partition", "msg_offset", "log_time", F.coalesce(F.upper("status") == "FAILED", F.lit(False)).alias("failed"), F.unix_micros("log_time").alias("us"))
    failure = F.when(F.col("failed"), F.col("us"))
    m = st.with_outside(m, [], F.floor(F.col("us") / MINUTE_US), before={"_last": ("max", failure)}, after={"_next": ("min", failure)})
    earlier, later = (st.inside(order).rangeBetween(Window.unboundedPreceding, -1) for order in (F.asc("us"), F.desc("us")))
    last = F.coalesce(F.max(failure).over(earlier), F.col("_last"))
    next_ = F.coalesce(F.min(failure).over(later), F.col("_next"))
    return m.select("kafka_partition", "msg_offset", "log_time", "failed", F.timestamp_micros(last).alias("last_failure"),
                    F.timestamp_micros(next_).alias("next_failure"), ((F.col("us") - last) / 1e6).alias("since_s"), ((next_ - F.col("us")) / 1e6).alias("until_s"))


# --- reference SQL ---------------------------------------------------------------

def _audit_field_sql(name: str) -> str:
    return rf"NULLIF(regexp_extract(trim(msg_value), '(?i)(?:^|\s){name}=(\S+)', 1), '')"


AUDIT_LOG_PARSE_SQL = f"""
SELECT kafka_partition, msg_offset,
       try_strptime(substr(trim(msg_value), 1, 23), '%Y-%m-%d %H:%M:%S.%g') AS log_time,
       TRY_CAST(upper({_audit_field_sql('at')}) AS TIMESTAMPTZ) AS event_time,
       {_audit_field_sql('rel')} AS rel_id, TRY_CAST({_audit_field_sql('op')} AS BIGINT) AS op_id,
       {_audit_field_sql('action')} AS action, {_audit_field_sql('src')} AS src, {_audit_field_sql('dst')} AS dst,
       {_audit_field_sql('status')} AS status, TRY_CAST({_audit_field_sql('bytes')} AS BIGINT) AS bytes
FROM feed_messages WHERE topic = 'audit'
"""

_TWEETS_SQL = """(SELECT DISTINCT ON (tweet_id) * FROM (
   SELECT CAST(json_extract(msg_value, '$.id') AS BIGINT) AS tweet_id, json_extract_string(msg_value, '$.text') AS text
   FROM feed_messages WHERE topic = 'tweets' AND json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
     AND json_type(msg_value, '$.id') IN ('BIGINT', 'UBIGINT')) t)"""

_WORDS_SQL = f"""(SELECT tweet_id, unnest(regexp_split_to_array(
        regexp_replace(lower(text), '[^\\p{{L}}\\p{{Nd}}\\s]', '', 'g'), '\\s+')) AS word
   FROM {_TWEETS_SQL} t WHERE text IS NOT NULL)"""

TWEET_WORD_COUNTS_SQL = f"""
SELECT word, CAST(COUNT(*) AS BIGINT) AS occurrences FROM {_WORDS_SQL} w WHERE length(word) >= 3 GROUP BY word
"""

WORD_INITIAL_TOTALS_SQL = f"""
SELECT substr(word, 1, 1) AS initial, CAST(SUM(occurrences) AS BIGINT) AS occurrences, CAST(COUNT(*) AS BIGINT) AS words
FROM ({TWEET_WORD_COUNTS_SQL}) c WHERE occurrences >= 5 GROUP BY 1
"""

TWEET_STYLE_COUNTS_SQL = f"""
SELECT t.tweet_id, CAST(COALESCE(k.kept, 0) AS INTEGER) AS kept_words,
       CAST(length(t.text) - length(regexp_replace(t.text, '[.,;:!?''"\\-()#/@]', '', 'g')) AS INTEGER) AS punctuation
FROM {_TWEETS_SQL} t
LEFT JOIN (SELECT tweet_id, COUNT(*) AS kept FROM {_WORDS_SQL} w WHERE length(word) >= 3 GROUP BY 1) k
  ON t.tweet_id = k.tweet_id
WHERE t.text IS NOT NULL
"""

AUDIT_OPERATIONS_REPORT_SQL = f"""
WITH m AS (SELECT upper({_audit_field_sql('action')}) AS action, upper({_audit_field_sql('status')}) AS status,
       TRY_CAST({_audit_field_sql('bytes')} AS BIGINT) AS bytes,
       try_strptime(substr(trim(msg_value), 1, 23), '%Y-%m-%d %H:%M:%S.%g') AS log_time,
       TRY_CAST(upper({_audit_field_sql('at')}) AS TIMESTAMPTZ) AS event_time
   FROM (SELECT DISTINCT msg_key, msg_value FROM feed_messages WHERE topic = 'audit') d)
SELECT CAST(log_time AS DATE) AS day, action, COUNT(*) AS operations, COUNT(*) FILTER (status = 'FAILED') AS failed,
       COUNT(*) FILTER (status = 'FAILED') / COUNT(*) AS failed_share, COUNT(*) FILTER (bytes IS NULL) AS no_bytes,
       CAST(SUM(bytes) AS BIGINT) AS total_bytes, AVG((epoch_us(log_time) - epoch_us(event_time)) / 1e6) AS avg_delay_s
FROM m GROUP BY 1, 2
"""

AUDIT_FAILURE_TRAIL_SQL = f"""
WITH m AS (SELECT kafka_partition, msg_offset, log_time, COALESCE(upper(status) = 'FAILED', false) AS failed
           FROM ({AUDIT_LOG_PARSE_SQL}) p WHERE log_time IS NOT NULL),
t AS (SELECT log_time, (SELECT MAX(f.log_time) FROM m f WHERE f.failed AND f.log_time < d.log_time) AS last_failure,
             (SELECT MIN(f.log_time) FROM m f WHERE f.failed AND f.log_time > d.log_time) AS next_failure
      FROM (SELECT DISTINCT log_time FROM m) d)
SELECT kafka_partition, msg_offset, m.log_time, failed, last_failure, next_failure,
       (epoch_us(m.log_time) - epoch_us(last_failure)) / 1e6 AS since_s, (epoch_us(next_failure) - epoch_us(m.log_time)) / 1e6 AS until_s
FROM m JOIN t USING (log_time)
"""
