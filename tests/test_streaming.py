"""Stream jobs: complete mode drains to the batch answer; watermark mode emits each
finished window once with the same count and keeps late rows out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.streaming import feed


def _write_feed(spark, folder, rows):
    df = spark.createDataFrame(rows, feed.FEED_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(folder)


def _msg(i, second, author="ann"):
    # Made-up tweet messages for the test.
    ts = dt.datetime(2025, 4, 29, 12, 0, 0) + dt.timedelta(seconds=second)
    value = f'{{"id": {i}, "user": {{"screen_name": "{author}"}}, "text": "hello world"}}'
    return ("tweets", 0, i, ts, None, value)


def test_complete_and_watermarked_counts(spark, tmp_path):
    src = str(tmp_path / "src")
    files = [[_msg(1, 0), _msg(2, 3), _msg(3, 7), _msg(4, 12, "bob"),
              ("tweets", 0, 5, dt.datetime(2025, 4, 29, 12, 0, 1), None, '{"id": 5, "text": "cut')],
             [_msg(6, 40), _msg(7, 2)],
             [_msg(8, 3)]]
    for rows in files:
        # Each file arrives, then both jobs resume from their checkpoints.
        _write_feed(spark, src, rows)
        complete = feed.count_per_window(spark, feed.file_feed(spark, src, 1), str(tmp_path / "c"),
                                         checkpoint=str(tmp_path / "ck1"))
        marked = feed.count_per_window(spark, feed.file_feed(spark, src, 1), str(tmp_path / "w"),
                                       checkpoint=str(tmp_path / "ck2"), late_after="10 seconds")
    got = {r.window_start.second: r.messages for r in complete.collect()}
    assert got == {0: 5, 5: 1, 10: 1, 40: 1}
    emitted = {r.window_start.second: r.messages for r in marked.collect()}
    # The watermark is 2 s after the first file, so the 2 s message of the second file counts,
    # and 30 s after the second, so the 3 s message of the third file is late and dropped.
    # The window at 40 s is still open.
    assert emitted == {0: 4, 5: 1, 10: 1}


def test_tweet_parse_quarantines_cut_messages(spark, tmp_path):
    src = str(tmp_path / "src")
    _write_feed(spark, src, [_msg(1, 0), ("tweets", 0, 2, dt.datetime(2025, 4, 29), None, '{"id": 2, "te'),
                             ("tweets", 0, 3, dt.datetime(2025, 4, 29), None, '[1, 2]')])
    parsed = feed.parse_tweets(spark, feed.file_feed(spark, src), str(tmp_path / "out"),
                               checkpoint=str(tmp_path / "ck"))
    assert [r.tweet_id for r in parsed.collect()] == [1]
    q = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert sorted(r.msg_offset for r in q.select("msg_offset").collect()) == [2, 3]
    assert parsed.where(F.col("screen_name") == "ann").count() == 1
