"""Physical plan shape: no Python UDFs, no Cartesian products, partial top-N."""

from __future__ import annotations

from itemflow.operators.readlog import distinct_reads, log_preferences
from itemflow.plans import logs, recommender
from itemflow.workspace import table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_recommend_plan(spark, small_dir):
    p = plan(recommender.recommend_unpruned(spark, small_dir))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "WindowGroupLimit" in p


def test_pruned_top_k_uses_group_limit(spark, small_dir):
    assert "WindowGroupLimit" in plan(recommender.top_k_neighbors(spark, small_dir))


def test_day_windows_reach_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)  # else the plan's text is cut short
    p = plan(logs.lookback_preferences(spark, small_dir))
    assert "GreaterThanOrEqual(epoch_s,1712534400)" in p and "LessThan(epoch_s,1713139200)" in p


def test_similarity_plan(spark, small_dir):
    p = plan(recommender.item_similarity_cosine(spark, small_dir))
    assert "CartesianProduct" not in p and "PythonUDF" not in p


def test_scan_prunes_columns(spark, small_dir):
    df = logs.daily_activity(spark, small_dir)
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:string,article_id:string,epoch_s:bigint>" in p


def test_scoring_sums_where_contributions_are_made(spark, small_dir):
    p = plan(recommender.recommend_unpruned(spark, small_dir))
    lines = p.splitlines()
    final = next(i for i, l in enumerate(lines) if "HashAggregate" in l and "candidate" in l and "partial_" not in l)
    join = next(i for i, l in enumerate(lines) if "ShuffledHashJoin" in l)
    assert final < join and not any("Exchange" in l for l in lines[final:join])
    # Of each side, only the copies for the blocks are shuffled.
    assert sum("REPARTITION_BY_NUM" in l for l in lines[join:]) == sum("Exchange hash" in l for l in lines[join:]) + 2 == 2


def test_item_pairs_are_summed_where_they_are_made(spark, small_dir):
    for query in (recommender.item_similarity_cosine, recommender.item_similarity_jaccard, recommender.item_similarity_other_methods):
        lines = plan(query(spark, small_dir)).splitlines()
        made = next(i for i, l in enumerate(lines) if "Generate inline(_held_y" in l)
        assert sum("ShuffledHashJoin" in l for l in lines[:made]) == 2
        assert not any("Exchange" in l for l in lines[:made])


def test_candidates_are_summed_and_compared_where_they_are_made(spark, small_dir):
    for query in (recommender.score_candidates, recommender.exclude_seen):
        lines = plan(query(spark, small_dir)).splitlines()
        joined = max(i for i, l in enumerate(lines) if "ShuffledHashJoin" in l)
        assert sum("HashAggregate" in l for l in lines[:joined]) == 2
        assert not any("Exchange" in l for l in lines[:joined])


def test_long_log_texts_are_not_shuffled(spark, small_dir):
    lines = plan(log_preferences(table(spark, small_dir, "read_log"))).splitlines()
    moved = [l for l in lines if "HashAggregate" in l or "Exchange" in l]
    assert moved and not any("props" in l or "url" in l for l in moved)


def test_reads_are_told_apart_by_every_column(spark):
    # Made-up rows: equal ids and times, with texts and nulls that only differ in where they stand.
    rows = [("a", 1, "x", None), ("a", 1, None, "x"), ("a", 1, "x", None), ("a", 1, None, None), ("a", 1, "xy", ""), ("a", 1, "x", "y")]
    log = spark.createDataFrame(rows, "user_id string, epoch_s long, url string, props string")
    assert [tuple(r) for r in distinct_reads(log).collect()] == [("a", 1)] * 5
