"""Stream jobs that correct or pass on what they have found. All messages are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random
from tessera.streaming import alarms, feed

START = dt.datetime(2025, 3, 1, 22, 0)


def _reading(i, minute, level, device=1):
    at = START + dt.timedelta(minutes=minute)
    value = json.dumps({"device_id": device, "timestamp": int(at.replace(tzinfo=dt.timezone.utc).timestamp()), "c02_level": level})
    return ("devices", 0, i, at, str(device), value)


def _arrive(spark, folder, rows):
    spark.createDataFrame(rows, feed.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _expected(readings, limit):
    """Alarms by walking through each device's times."""
    levels = {}
    for device, t, level in readings:
        levels[device, t] = max(level, levels.get((device, t), level))
    out, open_ = [], {}
    for (device, t), level in sorted(levels.items()):
        if level >= limit:
            alarm = open_.setdefault(device, [device, t, None, 0, level])
            alarm[3] += 1
            alarm[4] = max(alarm[4], level)
        elif device in open_:
            alarm = open_.pop(device)
            alarm[2] = t
            out.append(tuple(alarm))
    return sorted([*out, *map(tuple, open_.values())])


def test_late_readings_split_and_join_alarms(spark, tmp_path):
    src, out, ck = (str(tmp_path / x) for x in ("src", "out", "ck"))
    steps = [
        ([_reading(1, 0, 1500), _reading(2, 300, 1600), _reading(3, 400, 900), _reading(4, 500, 1400)], [(2, 0, 400), (1, 500, None)]),
        ([_reading(5, 100, 1000)], [(1, 0, 100), (1, 300, 400), (1, 500, None)]),  # splits the first
        ([_reading(6, 100, 1700), _reading(7, 400, 1400), _reading(8, 500, 1400)], [(5, 0, None)]),  # joins all
    ]
    minute = lambda m: None if m is None else START + dt.timedelta(minutes=m)
    for rows, expected in steps:
        _arrive(spark, src, rows)
        found = alarms.watch_levels(spark, feed.file_feed(spark, src), out, ck)
        assert sorted((r.high_times, r.start_ts, r.end_ts) for r in found.collect()) == sorted((n, minute(a), minute(b)) for n, a, b in expected)
    changes = spark.read.parquet(f"{out}/changes").where("batch_id = 1").collect()
    assert sorted((c.change, c.high_times) for c in changes) == [("raised", 1), ("raised", 1), ("withdrawn", 2)]


def test_a_batch_works_out_alarms_only_around_its_days(spark):
    day = lambda d: dt.date(2025, 3, d)
    runs = spark.createDataFrame([(i, day(d), high) for i in (1, 2) for d, high in enumerate([False, True, False, True, True, True, False, True], 1)],
                                 "device_id long, day date, high boolean")
    found = alarms.runs_around(runs, spark.createDataFrame([(1, day(5))], "device_id long, day date"))
    assert sorted((r.device_id, r.day.day) for r in found.collect()) == [(1, d) for d in range(3, 8)]


def test_changes_add_up_to_the_alarms_that_hold(spark, tmp_path):
    draw = random.Random(2)
    rows = [_reading(i, draw.randrange(0, 20_000, 60), draw.choice([900, 1400, 1500, 1600]), draw.choice([1, 2])) for i in range(160)]
    src, out, ck = (str(tmp_path / x) for x in ("src", "out", "ck"))
    for part in (rows[:80], rows[80:110], rows[110:]):
        _arrive(spark, src, part)
        found = alarms.watch_levels(spark, feed.file_feed(spark, src), out, ck)
    columns = ["device_id", "start_ts", "end_ts", "high_times", "peak_level"]
    told = [(json.loads(r[5])["device_id"], r[3], json.loads(r[5])["c02_level"]) for r in rows]
    assert sorted(map(tuple, found.select(columns).collect())) == _expected(told, 1400)
    held = {}
    for r in spark.read.parquet(f"{out}/changes").collect():
        key = tuple(r[c] for c in columns)
        held[key] = held.get(key, 0) + (1 if r.change == "raised" else -1)
    assert sorted(k for k, n in held.items() if n) == _expected(told, 1400) and set(held.values()) <= {0, 1}


def test_links_in_text_gives_no_one_or_many_rows(spark):
    feed.register_links(spark)
    texts = spark.createDataFrame([(1, "nothing http:/x"), (2, None), (3, "see HTTPS://me:pw@A.example:80/x?y"), (4, "http://b.example#z\thttp:// http://b.example\\q")], "i int, t string")
    found = spark.sql("SELECT i, l.* FROM {texts} x, LATERAL links_in(x.t) l", texts=texts).collect()
    assert sorted((r.i, r.position, r.domain) for r in found) == [(3, 1, "a.example"), (4, 1, "b.example"), (4, 2, ""), (4, 3, "b.example")]


def test_watched_links_resume_and_pass_on_once(spark, tmp_path):
    src, out, ck = (str(tmp_path / x) for x in ("src", "out", "ck"))
    tweet = lambda i, text: ("tweets", 0, i, START, None, json.dumps({"id": i, "text": text}))
    _arrive(spark, src, [tweet(1, "http://x.t.example/a http://bad.example http://bad.example"), tweet(2, "RT @me http://bad.example"), tweet(3, "no link")])
    feed.watch_links(spark, feed.file_feed(spark, src), out, ["t.example"], ck)
    _arrive(spark, src, [tweet(4, "https://t.example"), tweet(5, "https://not-t.example")])
    found = feed.watch_links(spark, feed.file_feed(spark, src), out, ["t.example"], ck)
    assert sorted((r.tweet_id, r.position, r.allowed) for r in found.collect()) == [(1, 1, True), (1, 2, False), (1, 3, False), (4, 1, True), (5, 1, False)]
    passed = spark.read.parquet(f"{out}/messages").collect()
    assert sorted(json.loads(r.value)["id"] for r in passed) == [1, 5]
