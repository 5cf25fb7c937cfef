"""Badly typed optional fields cost the field, not the message; separators and blanks are taken literally.

The messages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from tessera.functions.columns import split_field
from tessera.sources import files
from tessera.streaming import feed


def _messages(spark, topic, values):
    at = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(topic, 0, i, at, str(i), v) for i, v in enumerate(values)], feed.FEED_SCHEMA)


def test_tweets_with_odd_users_stay(spark):
    rows = ['{"id": 1, "user": {"screen_name": "ann", "followers": "3k"}, "text": "a"}', '{"id": 2, "user": "bob"}', '{"id": "x"}', '{"id": 4, "us']
    found = feed.tweet_columns(feed.decode_tweets(_messages(spark, "tweets", rows))).collect()
    assert {r["tweet_id"]: r["screen_name"] for r in found} == {1: "ann", 2: None}


def test_separators_and_blanks_are_literal(spark, tmp_out):
    lines = spark.createDataFrame([("a=1|b=2",), ("a=1",)], "value string")
    assert [tuple(r) for r in files.parse_kv_strict(lines, ["a", "b"], pair_sep="|").collect()] == [("1", "2")]
    one = spark.createDataFrame([("x|y",)], "s string")
    assert tuple(one.select(split_field("s", "|", 2), split_field("s", "|", 3)).first()) == ("y", None)
    files.write_csv(spark.createDataFrame([(" Fan Shop ",)], "name string"), f"{tmp_out}/csv")
    assert spark.read.csv(f"{tmp_out}/csv", header=True).first()["name"] == " Fan Shop "
