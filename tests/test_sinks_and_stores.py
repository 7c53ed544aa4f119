"""Text sinks, the overwrite guard, the preference store and snapshots."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from itemflow.operators import readlog as rl
from itemflow.plans import jobs
from itemflow.functions.times import day_start
from itemflow.sources.lines import read_similarities, read_text_lines
from itemflow.workspace import table


def test_similarity_job_replaces_output_and_checks_method(spark, scratch, small_dir):
    out = os.path.join(scratch, "out")
    spark.createDataFrame([("old\tline\t0.5",)], "value string").write.text(out)
    lines = table(spark, small_dir, "pref_lines")
    with pytest.raises(ValueError):
        jobs.similarity_job(lines, out, method="pearson")
    first = sorted(map(tuple, jobs.similarity_job(lines, out).collect()))
    assert ("old", "line", 0.5) not in first
    again = sorted(map(tuple, read_similarities(spark, out).collect()))
    assert first == again
    with pytest.raises(ValueError):
        jobs.similarity_job(read_text_lines(spark, out), out, inputs=[out])
    assert sorted(map(tuple, read_similarities(spark, out).collect())) == first


def test_recommendation_job_argument_checks(spark, scratch, small_dir):
    lines = table(spark, small_dir, "pref_lines")
    rel = table(spark, small_dir, "related_lines")
    for num, top in [(5000, "20"), (True, 20), (5000.0, 20)]:
        with pytest.raises(ValueError):
            jobs.recommendation_job(lines, rel, os.path.join(scratch, "r"), num, top)


def test_preference_store_rerun_and_restart(spark, scratch, small_dir):
    log = table(spark, small_dir, "read_log")
    store = os.path.join(scratch, "store")
    jobs.merge_days(log, store, ["20240401", "20240402"])
    jobs.merge_days(log, store, ["20240402"])  # a rerun replaces the day's contribution
    assert jobs.merged_days(spark, store) == {"20240401", "20240402"}
    final = jobs.preference_upsert_run(log, store, "20240401", "20240430")  # restart resumes
    fresh = jobs.preference_upsert_run(log, os.path.join(scratch, "fresh"), "20240401", "20240430")
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, fresh.collect()))
    total = rl.usable_reads(log).where(
        F.col("epoch_s").between(1711929600, 1714521599)).count()
    assert final.agg(F.sum("pref")).first()[0] == total


def _log(spark, days):
    """Made-up reads of one device: (UTC day, article number)."""
    rows = [("ab" * 16, f"240401{n:09d}", day_start(d) + 60) for d, n in days]
    log = spark.createDataFrame(rows, "user_id string, article_id string, epoch_s long")
    for c in table_columns:
        log = log.withColumn(c, F.lit(None).cast("string")) if c not in log.columns else log
    return log


table_columns = ["from_article_id", "log_time", "url", "channel", "os", "dwell_ms", "props", "recv_ts"]


def test_emptied_and_quiet_days(spark, scratch):
    store = os.path.join(scratch, "days")
    jobs.preference_upsert_run(_log(spark, [("20240401", 1), ("20240403", 2)]), store, "20240401", "20240403")
    assert jobs.merged_days(spark, store) == {"20240401", "20240402", "20240403"}  # the quiet day too
    jobs.merge_days(_log(spark, [("20240401", 1)]), store, ["20240403"])  # now without reads
    assert [r.item_id for r in jobs.stored_preferences(spark, store).collect()] == ["240401000000001"]


def test_stop_between_days_keeps_finished_ones(spark, scratch):
    store, log = os.path.join(scratch, "days"), _log(spark, [("20240401", 1), ("20240402", 1), ("20240403", 1)])
    jobs.merge_days(log, store, ["20240401"])
    final = jobs.preference_upsert_run(log, store, "20240401", "20240403")
    assert [(r.pref, r.last_day) for r in final.collect()] == [(3.0, "20240403")]


def test_snapshot_rerun_replaces_only_that_day(spark, scratch, small_dir):
    log = table(spark, small_dir, "read_log")
    path = os.path.join(scratch, "snap")
    count = lambda: {r.day: r["count"] for r in jobs.read_snapshots(spark, path).groupBy("day").count().collect()}
    jobs.write_snapshots(jobs.similarity_snapshots(log, "20240410", "20240412", 7), path, "20240410", "20240412")
    before = count()
    jobs.write_snapshots(jobs.similarity_snapshots(log, "20240411", "20240411", 7), path, "20240411", "20240411")
    assert count() == before
    jobs.write_snapshots(jobs.similarity_snapshots(log.limit(0), "20240411", "20240411", 7), path, "20240411", "20240411")
    assert count() == {d: n for d, n in before.items() if d != "20240411"}


def test_recommendation_table_is_refreshed_by_user(spark, scratch):
    store, schema = os.path.join(scratch, "recs"), "user_id string, item_id string, score double, rank int"
    jobs.refresh_recommendations(spark.createDataFrame([("a", "x", 1.0, 1), ("a", "w", 0.5, 2), ("b", "y", 2.0, 1)], schema), store)
    jobs.refresh_recommendations(spark.createDataFrame([("a", "z", 3.0, 1)], schema), store)
    got = sorted((r.user_id, r.item_id, r.score, r["rank"]) for r in jobs.stored_recommendations(spark, store).collect())
    assert got == [("a", "z", 3.0, 1), ("b", "y", 2.0, 1)]
