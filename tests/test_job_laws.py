"""Laws and error bounds of jobs whose answers are not unique: samples, splits,
approximate counts and quantiles, importances, rankings and curation counts.
Exact answers come from DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import flights, music, ratings, retail

from reference import duck


@pytest.fixture(scope="module")
def mid(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


def test_order_sample_bounds_and_nesting(spark, mid):
    n = duck(mid).execute("SELECT COUNT(*) FROM shop_orders").fetchone()[0]
    tenth = {r.order_id for r in retail.order_sample(spark, mid, 0.1, 7).collect()}
    twentieth = {r.order_id for r in retail.order_sample(spark, mid, 0.05, 7).collect()}
    assert abs(len(tenth) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)
    assert twentieth <= tenth


def test_rebalance_and_stratified_split_bounds(spark, mid):
    con = duck(mid)
    n0, n1 = con.execute("SELECT COUNT(*) FILTER (WHERE depdelay < 40), COUNT(*) FILTER (WHERE depdelay >= 40) "
                         "FROM (SELECT DISTINCT * FROM flights) f WHERE depdelay IS NOT NULL").fetchone()
    kept = flights.flight_rebalance_sample(spark, mid)
    k0 = kept.where("label = 0").count()
    assert kept.where("label = 1").count() == n1
    assert abs(k0 - 0.29 * n0) <= 4 * math.sqrt(0.29 * 0.71 * n0)
    split = flights.flight_stratified_split(spark, mid)
    assert split.count() == n0 + n1 == split.select("flight_id").distinct().count()
    for label, n in [(0, n0), (1, n1)]:
        v = split.where((F.col("label") == label) & (F.col("part") == "validation")).count()
        assert abs(v - 0.25 * n) <= 4 * math.sqrt(0.1875 * n)


def test_top_tracks_and_distinct_listeners_within_error(spark, mid):
    con = duck(mid)
    exact = dict(con.execute("SELECT track_id, COUNT(*) FROM (SELECT DISTINCT ON (event_id) * FROM plays) p "
                             "GROUP BY 1").fetchall())
    total = sum(exact.values())
    got = {r.track_id: r.plays for r in music.top_tracks_approx(spark, mid).collect()}
    assert {t for t, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[t] >= 0.009 * total and abs(c - exact[t]) <= 0.001 * total for t, c in got.items())
    listeners = dict(con.execute("SELECT track_id, COUNT(DISTINCT customer_id) FROM plays GROUP BY 1").fetchall())
    approx = {r.track_id: r.listeners for r in music.track_listeners_approx(spark, mid).collect()}
    assert set(approx) == set(listeners)
    assert all(abs(approx[t] - c) <= max(0.1 * c, 5) for t, c in listeners.items())


def test_plays_per_listener_quantile_ranks(spark, mid):
    con = duck(mid)
    rows = con.execute("""SELECT l.level, c.n FROM (SELECT customer_id, COUNT(*) AS n
                          FROM (SELECT DISTINCT ON (event_id) * FROM plays) p GROUP BY 1) c
                          JOIN listeners l ON l.customer_id = c.customer_id""").fetchall()
    by_level: dict[int, list[int]] = {}
    for level, n in rows:
        by_level.setdefault(level, []).append(n)
    for r in music.plays_per_listener_quantiles(spark, mid).collect():
        counts = sorted(by_level[r.level])
        assert r.listeners == len(counts)
        for p, value in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)]:
            target = p * len(counts)
            lo = sum(1 for c in counts if c < value)
            hi = sum(1 for c in counts if c <= value)
            assert lo - 0.01 * len(counts) - 1 <= target <= hi + 0.01 * len(counts) + 1


def test_feature_importances_sum_to_one(spark, mid):
    rows = flights.delay_feature_importance(spark, mid).collect()
    assert abs(sum(r.importance for r in rows) - 1.0) <= 1e-9
    assert all(r.importance >= 0 for r in rows)
    order = sorted(rows, key=lambda r: (-r.importance, r.feature))
    assert [r.position for r in order] == list(range(1, len(rows) + 1))
    assert any(r.feature.startswith("origin=") for r in rows)


def test_audiences_and_ranking_metrics(spark, mid):
    aud = ratings.movie_audiences(spark, mid).collect()
    by_movie: dict[int, list] = {}
    for r in aud:
        by_movie.setdefault(r.movie_id, []).append(r)
    for rows in by_movie.values():
        rows.sort(key=lambda r: r.position)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
        assert len({r.user_id for r in rows}) == len(rows)
    m = ratings.recommendation_ranking_metrics(spark, mid).first()
    assert 0 <= m.map <= 1 and 0 <= m.precision_at_5 <= 1 and m.users > 0


def test_retail_curate_law_and_rerun(spark, mid, tmp_out):
    first = {r.table_name: r for r in retail.retail_curate(spark, mid, out=tmp_out).collect()}
    assert len(first) == 6
    assert all(r.rows_read == r.rows_kept + r.rows_quarantined for r in first.values())
    again = {r.table_name: tuple(r) for r in retail.retail_curate(spark, mid, out=tmp_out).collect()}
    assert again == {k: tuple(v) for k, v in first.items()}


def test_retail_curate_quarantines_dangling_references(spark, odd, tmp_out):
    summary = {r.table_name: r for r in retail.retail_curate(spark, odd, out=tmp_out).collect()}
    con = duck(odd)
    bad_categories = con.execute("SELECT COUNT(*) FROM categories WHERE category_department_id NOT IN "
                                 "(SELECT department_id FROM departments)").fetchone()[0]
    assert bad_categories > 0 and summary["categories"].rows_quarantined >= bad_categories
    reasons = {r.reason for r in spark.read.parquet(f"{tmp_out}/quarantine/categories").collect()}
    assert "missing category_department_id" in reasons
    kept_orders = spark.read.parquet(f"{tmp_out}/curated/shop_orders")
    assert dict(kept_orders.dtypes)["order_date"] == "date"
    orphans = kept_orders.join(spark.read.parquet(f"{tmp_out}/curated/shop_customers"),
                               kept_orders.order_customer_id == F.col("customer_id"), "left_anti").count()
    assert orphans == 0


def test_written_outputs_keep_their_shape(spark, small, tmp_out):
    import glob

    nested = music.listener_profile_nested(spark, small, out=f"{tmp_out}/nested")
    profile = {r.customer_id: r for r in music.profile(spark, small).collect()}
    for r in nested.collect():
        p = profile[r.customer_id]
        assert r.dayparts == {d: p[d] for d in music.DAYPARTS}
        assert r.counts == [p.distinct_tracks, p.mobile_plays, p.total_plays]
    assert nested.schema.simpleString().startswith("struct<customer_id:bigint,info:struct<level:int")

    from tessera.plans import messages

    counts = {r.word: r.occurrences for r in messages.tweet_word_counts(spark, small, out=f"{tmp_out}/words").collect()}
    lines = [line.strip() for f in glob.glob(f"{tmp_out}/words/part-*") for line in open(f, encoding="utf-8")]
    parsed = {line[1:-1].rsplit(",", 1)[0]: int(line[1:-1].rsplit(",", 1)[1]) for line in lines}
    assert parsed == counts

    curated = music.plays_curate(spark, small, out=f"{tmp_out}/plays")
    folders = {p.split("play_date=")[1] for p in glob.glob(f"{tmp_out}/plays/plays/play_date=*")}
    assert folders == {str(r.play_date) for r in curated.select("play_date").distinct().collect()}


def test_return_model_ranks_as_well_as_order_counts(spark, mid, tmp_out):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    found = retail.customer_return_model(spark, mid, tmp_out).select("order_customer_id", "probability", F.col("returned").cast("double").alias("returned"))
    before = retail.valid(retail.orders(spark, mid)).where("order_day < '2022-10-01'").groupBy("order_customer_id").agg(F.count("*").cast("double").alias("orders"))
    rows = found.join(before, "order_customer_id").cache()
    area = [BinaryClassificationEvaluator(rawPredictionCol=c, labelCol="returned").evaluate(rows) for c in ("probability", "orders")]
    assert found.where("probability not between 0 and 1").count() == 0
    assert area[0] >= area[1] - 0.03, area


def test_return_model_reads_order_lines_once(spark, small, tmp_out):
    found = retail.customer_return_model(spark, small, tmp_out)
    assert found.inputFiles() and not [f for f in found.inputFiles() if "order_lines" in f]


def test_streaks_in_any_grouped_query(spark):
    from tessera.operators.streaks import streaks

    days = [("a", "2024-02-28"), ("a", "2024-02-29"), ("a", "2024-03-01"), ("a", "2024-03-01"), ("a", "2024-12-31"), ("a", "2025-01-01"), ("a", None),
            ("b", "1969-12-31"), ("b", "1970-01-01"), ("b", "1970-01-05"), ("b", "1970-01-06"), ("c", None)]
    found = spark.createDataFrame(days, "k string, d string").groupBy("k").agg(streaks(F.to_date("d")).alias("s")).select("k", "s.days", "s.runs.*")
    assert {tuple(map(str, r)) for r in found.collect()} == {
        ("a", "5", "3", "2024-02-28", "2", "2025-01-01"), ("b", "4", "2", "1969-12-31", "2", "1970-01-06"), ("c", "0", "0", "None", "0", "None")}
