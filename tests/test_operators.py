"""Operator behaviour on small rows built here: ties, nulls, boundaries and laws."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tessera.functions import columns as C
from tessera.operators import features as feat
from tessera.operators import graph
from tessera.operators import metrics as met
from tessera.operators import sessions as ses
from tessera.operators import windows as win
from tessera.sources import files


def test_ranks_with_ties(spark):
    df = spark.createDataFrame([(1, 9.0), (2, 9.0), (3, 7.0)], "id int, price double")
    out = win.rank(df, [], [F.col("price").desc()])
    out = win.dense_rank(out, [], [F.col("price").desc()])
    out = win.row_number(out, [], [F.col("price").desc(), F.col("id")])
    got = {r.id: (r["rank"], r["dense_rank"], r["row_number"]) for r in out.collect()}
    assert got == {1: (1, 1, 1), 2: (1, 1, 2), 3: (3, 2, 3)}


def test_fills_and_limited_fill(spark):
    vals = [None, 4.0, None, None, None, 8.0]
    df = spark.createDataFrame([("d", i, v) for i, v in enumerate(vals)], "k string, t int, v double")
    out = win.forward_fill(df, ["k"], ["t"], "v", name="ff")
    out = win.backward_fill(out, ["k"], ["t"], "v", name="bf")
    out = win.forward_fill(out, ["k"], ["t"], "v", name="ff2", limit=2)
    rows = sorted(out.collect(), key=lambda r: r.t)
    assert [r.ff for r in rows] == [None, 4, 4, 4, 4, 8]
    assert [r.bf for r in rows] == [4, 4, 8, 8, 8, 8]
    assert [r.ff2 for r in rows] == [None, 4, 4, 4, None, 8]


def test_global_row_number_spans_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("x")).repartition(5)
    numbered = win.global_row_number(df, [F.col("x")], num_partitions=4)
    rows = numbered.collect()
    assert sorted(r.row for r in rows) == list(range(1, 1001))
    assert all(r.row == r.x + 1 for r in rows)


def test_global_running_sum_matches_python(spark):
    vals = [(i, (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(vals, "i int, v int").repartition(3)
    out = {r.i: r.v_cum for r in win.global_running_sum(df, [F.col("i")], ["v"], num_partitions=4).collect()}
    running = 0
    for i, v in vals:
        running += v
        assert out[i] == running


def test_folds_are_contiguous_and_balanced(spark):
    df = spark.range(0, 103).withColumnRenamed("id", "t")
    folds = win.assign_folds(df, [F.col("t")], 5).collect()
    sizes = {}
    for r in folds:
        sizes[r.fold] = sizes.get(r.fold, 0) + 1
    assert sorted(sizes) == [1, 2, 3, 4, 5] and max(sizes.values()) - min(sizes.values()) <= 1
    order = [r.fold for r in sorted(folds, key=lambda r: r.t)]
    assert order == sorted(order)


def test_sessions_split_only_after_more_than_gap(spark):
    minute = 60_000
    rows = [(1, 0), (1, 30 * minute), (1, 61 * minute), (1, 61 * minute), (2, 5)]
    df = spark.createDataFrame(rows, "u long, t long")
    sev = ses.sessionize(df, "u", "t", 30 * minute)
    got = sorted((r.u, r.t, r.session_id) for r in sev.collect())
    assert got == [(1, 0, "1-1"), (1, 30 * minute, "1-1"), (1, 61 * minute, "1-2"), (1, 61 * minute, "1-2"),
                   (2, 5, "2-1")]
    bounds = ses.session_durations(ses.session_bounds(sev, "u", "t"), default=15.0)
    d = {r.session_id: (r.duration_min, r.duration_or_default, r.next_start_ms) for r in bounds.collect()}
    assert d == {"1-1": (30.0, 30.0, 61 * minute), "1-2": (0.0, 15.0, None), "2-1": (0.0, 15.0, None)}


def test_funnel_ignores_order_and_never_grows(spark):
    rows = [("s1", "transaction", 0), ("s1", "view", 1), ("s2", "view", 0), ("s2", "addtocart", 5),
            ("s2", "transaction", 10_000_000)]
    df = spark.createDataFrame(rows, "session_id string, event string, t long")
    flags = {r.session_id: (r.step1, r.step2, r.step3)
             for r in ses.funnel_flags(df, "event", ["view", "addtocart", "transaction"], "t", 1_800_000).collect()}
    assert flags == {"s1": (1, 0, 0), "s2": (1, 1, 0)}


def test_hash_sample_is_repeatable_and_nested(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "order_id")
    a = {r.order_id for r in feat.sample_rows(df.repartition(7), 0.1, 7, ["order_id"]).collect()}
    b = {r.order_id for r in feat.sample_rows(df.repartition(3), 0.1, 7, ["order_id"]).collect()}
    c = {r.order_id for r in feat.sample_rows(df, 0.05, 7, ["order_id"]).collect()}
    assert a == b and c <= a
    assert abs(len(a) - 500) <= 4 * math.sqrt(5000 * 0.1 * 0.9)


def test_stratified_split_is_disjoint_and_complete(spark):
    df = spark.range(0, 2000).select(F.col("id").cast("string").alias("fid"), (F.col("id") % 3 == 0).cast("int").alias("y"))
    split = feat.stratified_split(df, ["fid"], 0.25, 25).collect()
    assert len(split) == 2000 and {r.part for r in split} == {"validation", "train"}


def test_roc_points_match_brute_force(spark):
    rows = [(1, 0.9), (0, 0.8), (1, 0.8), (0, 0.3), (1, 0.2), (0, 0.1)]
    df = spark.createDataFrame(rows, "label int, probability double")
    pts = {r.threshold: r for r in met.roc_points(df).collect()}
    for t in {p for _, p in rows}:
        tp = sum(1 for y, p in rows if p >= t and y == 1)
        fp = sum(1 for y, p in rows if p >= t and y == 0)
        assert math.isclose(pts[t].tpr, tp / 3) and math.isclose(pts[t].fpr, fp / 3)
    auc = met.roc_summary(met.roc_points(df)).first().auc
    pairs = [(a, b) for ya, a in rows if ya == 1 for yb, b in rows if yb == 0]
    brute = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in pairs) / len(pairs)
    assert math.isclose(auc, brute)


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "a")]
    v = spark.createDataFrame([(x,) for x in "abcd"], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.pagerank for r in graph.pagerank(v, e, 0.01, 20).collect()}
    rank = {x: 1.0 for x in "abcd"}
    out = {x: sum(1 for s, _ in edges if s == x) for x in "abcd"}
    for _ in range(20):
        rank = {x: 0.01 + 0.99 * sum(rank[s] / out[s] for s, d in edges if d == x) for x in "abcd"}
    scale = 4 / sum(rank.values())
    for x in "abcd":
        assert math.isclose(got[x], rank[x] * scale, rel_tol=1e-9)


def test_kv_parsers(spark):
    strict = spark.createDataFrame([("a=1,b=2",), ("a=1,b",), ("a=1",)], "value string")
    assert [tuple(r) for r in files.parse_kv_strict(strict, ["x", "y"]).collect()] == [("1", "2")]
    sparse = spark.createDataFrame([(" Name : Ann , age:3, name: Bo",)], "value string")
    assert [tuple(r) for r in files.parse_kv_sparse(sparse, ["name", "age", "city"]).collect()] == [("bo", "3", None)]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(0.5,), (6.0,), (None,)], "x double")
    assert [r.y for r in df.select(C.clip("x", 1, 5).alias("y")).collect()] == [1.0, 5.0, None]


def test_fill_global_across_partitions(spark):
    from tessera.operators import scans

    vals = [None, 1.0, None, None, 5.0] + [None] * 40 + [7.0, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "t int, v double")
    fwd = {r.t: r.f for r in scans.fill_global(df, ["t"], "v", "forward", "f", num_partitions=6).collect()}
    bwd = {r.t: r.b for r in scans.fill_global(df, ["t"], "v", "backward", "b", num_partitions=6).collect()}
    last, expect_f = None, {}
    for i, v in enumerate(vals):
        last = v if v is not None else last
        expect_f[i] = last
    nxt, expect_b = None, {}
    for i in range(len(vals) - 1, -1, -1):
        nxt = vals[i] if vals[i] is not None else nxt
        expect_b[i] = nxt
    assert fwd == expect_f and bwd == expect_b
