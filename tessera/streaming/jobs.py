"""Stream queries over the captured message log.

A stream needs messages that arrive. So the log, which is a table here, is first laid out as a folder of files in arrival
order, once for each state of the table; the jobs then read that folder as a file stream. With Kafka,
:func:`tessera.streaming.feed.kafka_feed` takes the place of the folder. Outputs and checkpoints are named after the folder, so a
query that is stopped and called again goes on where it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import is_written, output_path
from tessera.sources.tables import read_table
from tessera.streaming import alarms, feed


def _laid_out(spark: SparkSession, root: str, kind: str, messages: Callable[[DataFrame], DataFrame], form: str) -> tuple[str, str]:
    """The folder with the log's files, and a name for the state of the table that they hold."""
    log = read_table(spark, root, "feed_messages")
    files = log.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    name = f"{files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0] or 0:x}"
    path = output_path(spark, kind, name)
    if not is_written(spark, path):
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows = log.repartitionByRange(parts, "arrival_ts").sortWithinPartitions("arrival_ts")
        messages(rows).write.mode("overwrite").format(form).save(path)
    return path, name


def _files_per_batch(spark: SparkSession) -> int:
    return max(2, spark.sparkContext.defaultParallelism // 2)


def _run(spark: SparkSession, root: str, job: str, fn: Callable[..., DataFrame], **options) -> DataFrame:
    path, name = _laid_out(spark, root, "feed_replay", lambda rows: rows, "parquet")
    source = feed.file_feed(spark, path, _files_per_batch(spark))
    return fn(spark, source, output_path(spark, job, name, "out"), checkpoint=output_path(spark, job, name, "checkpoint"), **options)


def tweet_stream_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _run(spark, sf_dir, "tweet_stream_parse", feed.parse_tweets)


def tweets_per_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _run(spark, sf_dir, "tweets_per_window", feed.count_per_window)


def tweets_per_author_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _run(spark, sf_dir, "tweets_per_author_window", feed.author_counts_per_window)


def top_authors_per_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _run(spark, sf_dir, "top_authors_per_window", feed.top_authors_per_window)


def flagged_authors_per_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _run(spark, sf_dir, "flagged_authors_per_window", feed.flagged_authors_per_window)


def tweet_words_per_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _run(spark, sf_dir, "tweet_words_per_window", feed.words_per_window)


def sliding_tweet_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _run(spark, sf_dir, "sliding_tweet_count", feed.sliding_count)


def sliding_author_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _run(spark, sf_dir, "sliding_author_counts", feed.sliding_author_counts)


def merged_stream_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _run(spark, sf_dir, "merged_stream_counts", feed.merged_counts)


def device_file_stream_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    path, name = _laid_out(spark, sf_dir, "device_json_replay", lambda rows: rows.where("topic = 'devices'").select(F.col("msg_value").alias("value")), "text")
    job = "device_file_stream_counts"
    return feed.device_file_counts(spark, path, output_path(spark, job, name, "out"), _files_per_batch(spark), output_path(spark, job, name, "checkpoint"))


def tweet_link_watch(spark: SparkSession, sf_dir: str, allowed: tuple[str, ...] = ("t.example",)) -> DataFrame:
    """Links in tweets and whether their domain is allowed; offending tweets are passed on."""
    return _run(spark, sf_dir, "tweet_link_watch", feed.watch_links, allowed=allowed)


def device_co2_alarms(spark: SparkSession, sf_dir: str, limit: int = 1400) -> DataFrame:
    """CO2 alarms per device, kept right as late readings arrive."""
    return _run(spark, sf_dir, "device_co2_alarms", alarms.watch_levels, limit=limit)


# --- reference SQL over the same table --------------------------------------------

_TWEETS_SQL = """(SELECT kafka_partition, msg_offset, arrival_ts, msg_key, msg_value,
        CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
              AND json_type(msg_value, '$.id') IN ('BIGINT', 'UBIGINT') THEN msg_value END AS v
   FROM feed_messages WHERE topic = 'tweets')"""

_DECODED_SQL = f"""(SELECT kafka_partition, msg_offset, arrival_ts, CAST(json_extract(v, '$.id') AS BIGINT) AS tweet_id,
        TRY_CAST(upper(json_extract_string(v, '$.created_at')) AS TIMESTAMPTZ) AS created_at,
        json_extract_string(v, '$.user.screen_name') AS screen_name,
        json_extract_string(v, '$.text') AS text, json_extract_string(v, '$.lang') AS lang
   FROM {_TWEETS_SQL} t WHERE v IS NOT NULL)"""

_START5 = "to_timestamp(floor(epoch(arrival_ts) / 5) * 5)"

TWEET_STREAM_PARSE_SQL = f"SELECT * FROM {_DECODED_SQL} d"

TWEETS_PER_WINDOW_SQL = f"""
SELECT {_START5} AS window_start, {_START5} + INTERVAL 5 SECOND AS window_end, CAST(COUNT(*) AS BIGINT) AS messages
FROM feed_messages WHERE topic = 'tweets' GROUP BY 1, 2
"""

TWEETS_PER_AUTHOR_WINDOW_SQL = f"""
SELECT {_START5} AS window_start, {_START5} + INTERVAL 5 SECOND AS window_end, screen_name,
       CAST(COUNT(*) AS BIGINT) AS messages
FROM {_DECODED_SQL} d WHERE screen_name IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_AUTHORS_PER_WINDOW_SQL = f"""
SELECT window_start, CAST(ROW_NUMBER() OVER (PARTITION BY window_start ORDER BY messages DESC, screen_name)
       AS INTEGER) AS position, screen_name, messages
FROM ({TWEETS_PER_AUTHOR_WINDOW_SQL}) a QUALIFY position <= 5
"""

FLAGGED_AUTHORS_PER_WINDOW_SQL = f"""
SELECT window_start, screen_name, messages, messages > 1 AS repeat_flag,
       starts_with(lower(screen_name), 'daily') AS prefix_flag
FROM ({TWEETS_PER_AUTHOR_WINDOW_SQL}) a WHERE messages > 1 OR starts_with(lower(screen_name), 'daily')
"""

TWEET_WORDS_PER_WINDOW_SQL = f"""
SELECT window_start, word, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM (SELECT {_START5} AS window_start, unnest(string_split(text, ' ')) AS word FROM {_DECODED_SQL} d
      WHERE text IS NOT NULL) w
WHERE word <> '' GROUP BY 1, 2
"""

_SLIDING_SQL = """(SELECT *, to_timestamp(floor(epoch(arrival_ts) / 5) * 5 - 5 * k) AS window_start
   FROM {src} s, (SELECT unnest(range(0, 12)) AS k) ks)"""

SLIDING_TWEET_COUNT_SQL = f"""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, CAST(COUNT(*) AS BIGINT) AS messages
FROM {_SLIDING_SQL.format(src="(SELECT arrival_ts FROM feed_messages WHERE topic = 'tweets')")} x GROUP BY 1, 2
"""

SLIDING_AUTHOR_COUNTS_SQL = f"""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, screen_name, CAST(COUNT(*) AS BIGINT) AS messages
FROM {_SLIDING_SQL.format(src=f"(SELECT arrival_ts, screen_name FROM {_DECODED_SQL} d WHERE screen_name IS NOT NULL)")} x
GROUP BY 1, 2, 3
"""

MERGED_STREAM_COUNTS_SQL = f"""
SELECT 'batch' AS kind, * FROM ({TWEETS_PER_WINDOW_SQL}) b
UNION ALL SELECT 'rolling' AS kind, * FROM ({SLIDING_TWEET_COUNT_SQL}) r
"""

DEVICE_FILE_STREAM_COUNTS_SQL = """
WITH j AS (SELECT CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN msg_value END AS v
           FROM feed_messages WHERE topic = 'devices'),
r AS (SELECT json_extract_string(v, '$.cca3') AS cca3,
             make_timestamp(CAST(json_extract(v, '$.timestamp') AS BIGINT) * 1000000) AS ts,
             CASE WHEN json_type(v, '$.temp') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.temp') AS BIGINT) END
               AS temp
      FROM j WHERE json_type(v, '$.device_id') IN ('BIGINT', 'UBIGINT')
               AND json_type(v, '$.timestamp') IN ('BIGINT', 'UBIGINT'))
SELECT cca3, date_trunc('hour', ts) AS window_start, CAST(COUNT(*) AS BIGINT) AS readings, AVG(temp) AS avg_temp
FROM r GROUP BY 1, 2
"""

TWEET_LINK_WATCH_SQL = rf"""
WITH w AS (SELECT *, regexp_split_to_array(text, '[ \t\r\n]+') AS parts FROM {_DECODED_SQL} d WHERE text IS NOT NULL AND NOT starts_with(text, 'RT @')),
l AS (SELECT kafka_partition, msg_offset, tweet_id, screen_name, list_filter(parts, lambda p: regexp_matches(p, '^(?i)https?://')) AS urls FROM w),
u AS (SELECT * EXCLUDE (urls), unnest(urls) AS url, unnest(range(1, len(urls) + 1)) AS position FROM l),
h AS (SELECT *, lower(regexp_extract(regexp_replace(regexp_extract(url, '^[^/]*//([^/\\?#]*)', 1), '^.*@', ''), '^[^:]*')) AS domain FROM u)
SELECT kafka_partition, msg_offset, CAST(position AS INTEGER) AS position, tweet_id, screen_name, url, domain,
       domain = 't.example' OR ends_with(domain, '.t.example') AS allowed
FROM h
"""

DEVICE_CO2_ALARMS_SQL = """
WITH j AS (SELECT CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN msg_value END AS v
           FROM feed_messages WHERE topic = 'devices'),
r AS (SELECT CAST(json_extract(v, '$.device_id') AS BIGINT) AS device_id,
             make_timestamp(CAST(json_extract(v, '$.timestamp') AS BIGINT) * 1000000) AS ts,
             MAX(TRY_CAST(json_extract_string(v, '$.c02_level') AS BIGINT)) AS level
      FROM j WHERE json_type(v, '$.device_id') IN ('BIGINT', 'UBIGINT') AND json_type(v, '$.timestamp') IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(json_extract_string(v, '$.c02_level') AS BIGINT) IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, COUNT(*) FILTER (level < 1400) OVER (PARTITION BY device_id ORDER BY ts) AS lows,
             MIN(CASE WHEN level < 1400 THEN ts END) OVER (PARTITION BY device_id ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_low
      FROM r)
SELECT device_id, MIN(ts) AS start_ts, MIN(next_low) AS end_ts, COUNT(*) AS high_times, MAX(level) AS peak_level
FROM g WHERE level >= 1400 GROUP BY device_id, lows
"""
