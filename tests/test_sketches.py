"""Approximate queries stay within their error bounds of the exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from itemflow.operators import similarity as sim
from itemflow.operators.skew import grid_join
from itemflow.plans import logs, recommender
from itemflow.workspace import table


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_readers(spark, mid_dir):
    log = table(spark, mid_dir, "read_log")
    est = logs.approx_distinct_readers(spark, mid_dir)
    exact = (
        log.where(F.col("article_id").isNotNull() & F.col("epoch_s").isNotNull())
        .groupBy(F.date_format(F.timestamp_seconds("epoch_s"), "yyyyMMdd").alias("day"), "article_id")
        .agg(F.countDistinct("user_id").alias("exact"))
    )
    j = est.join(exact, ["day", "article_id"]).collect()
    assert len(j) == est.count() == exact.count()
    within5 = sum(1 for r in j if abs(r.readers_est - r.exact) <= 0.05 * r.exact)
    assert within5 >= 0.95 * len(j)
    assert all(abs(r.readers_est - r.exact) <= 0.15 * r.exact and r.readers_est <= r.reads for r in j)


def test_top_articles(spark, mid_dir):
    log = table(spark, mid_dir, "read_log").where(F.col("article_id").isNotNull())
    n = log.count()
    exact = {r.article_id: r["count"] for r in log.groupBy("article_id").count().collect()}
    got = {r.article_id: r.reads_est for r in logs.approx_top_articles(spark, mid_dir).collect()}
    assert len(got) <= 100
    assert all(abs(v - exact[k]) <= 0.001 * n for k, v in got.items())
    hundredth = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    assert all(k in got for k, v in exact.items() if v > hundredth + 0.002 * n)


def test_dwell_quantiles(spark, mid_dir):
    log = table(spark, mid_dir, "read_log").where(F.col("dwell_ms").isNotNull() & (F.col("dwell_ms") >= 0))
    groups = {}
    for r in log.select("os", "dwell_ms").collect():
        groups.setdefault(r.os, []).append(r.dwell_ms)
    for r in logs.dwell_quantiles(spark, mid_dir).collect():
        vals = sorted(groups[r.os])
        n = len(vals)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_similarity(spark, mid_dir):
    exact = {(r.item_a, r.item_b): r.similarity for r in recommender.item_similarity_cosine(spark, mid_dir).collect()}
    got = {(r.item_a, r.item_b): r.similarity for r in recommender.approx_item_similarity(spark, mid_dir).collect()}
    assert all(k in exact and abs(v - exact[k]) <= 0.1 * abs(exact[k]) for k, v in got.items())
    strong = [k for k, v in exact.items() if v >= 0.5]
    assert sum(1 for k in strong if k in got) >= 0.9 * len(strong)


def test_approx_similarity_on_made_up_rows(spark):
    # Made-up rows: one heavy user holding every item, and pairs of rare items.
    rows = [("heavy", f"i{k}", 1.0) for k in range(60)]
    rows += [(f"u{k}", f"i{k}", 5.0) for k in range(60)] + [(f"u{k}", f"i{k + 1}", 5.0) for k in range(59)]
    prefs = spark.createDataFrame(rows, "user_id string, item_id string, pref double")
    exact = {(r.item_a, r.item_b): r.similarity for r in sim.cosine_similarity(prefs).collect()}
    got = {(r.item_a, r.item_b): r.similarity for r in sim.approx_cosine_similarity(prefs, block_rows=7).collect()}
    strong = {k for k, v in exact.items() if v >= 0.5}
    assert strong and strong <= set(got)
    assert all(abs(v - exact[k]) < 1e-9 for k, v in got.items())


def test_approx_similarity_joins_back_only_what_sampling_leaves_open(spark, monkeypatch):
    # Made-up rows: one user holds many rare items, whose pairs are all exact as sampled.
    rows = [("heavy", f"i{k}", 1.0) for k in range(60)] + [(f"u{k}", f"i{k}", 5.0) for k in range(60)]
    joined = []
    monkeypatch.setattr(sim, "grid_join", lambda left, *a, **k: joined.append(left.count()) or grid_join(left, *a, **k))
    prefs = spark.createDataFrame([*rows, ("v", "i1", 5.0), ("v", "i2", 5.0)], "user_id string, item_id string, pref double")
    got = {(r.item_a, r.item_b): round(r.similarity, 9) for r in sim.approx_cosine_similarity(prefs, min_similarity=0.4).collect()}
    assert got == {("i1", "i2"): round(26 / 51, 9)}
    assert joined == [0]
