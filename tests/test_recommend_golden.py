"""A hand-worked four-user, four-item case.

Preferences (blank = no row), every item with norm 5:

    user  A  B  C  D
    u1    3  4
    u2    4     4
    u3       3  3  4
    u4             3

Cosines: A-B 0.48, A-C 0.64, B-C 0.36, B-D 0.48, C-D 0.48; no A-D pair.
score(u1, C) = 3 x 0.64 + 4 x 0.36 = 3.36.
"""

from __future__ import annotations

import pytest

from itemflow.operators import recommend as rec
from itemflow.operators import similarity as sim
from itemflow.plans.jobs import table_changes

PREFS = [("u1", "A", 3.0), ("u1", "B", 4.0), ("u2", "A", 4.0), ("u2", "C", 4.0),
         ("u3", "B", 3.0), ("u3", "C", 3.0), ("u3", "D", 4.0), ("u4", "D", 3.0)]


@pytest.fixture
def prefs(spark):
    return spark.createDataFrame(PREFS, "user_id string, item_id string, pref double")


def recs(df):
    return {(r.user_id, r.item_id): (round(r.score, 6), r.rank) for r in df.collect()}


def test_cosine(prefs):
    got = {(r.item_a, r.item_b): round(r.similarity, 6) for r in sim.cosine_similarity(prefs).collect()}
    assert got == {("A", "B"): 0.48, ("A", "C"): 0.64, ("B", "C"): 0.36, ("B", "D"): 0.48, ("C", "D"): 0.48}


@pytest.mark.parametrize("size", [1e-90, 1.0, 1e90])
def test_cosine_of_very_small_and_large_preferences(spark, size):
    p = spark.createDataFrame([("u", "A", size), ("u", "B", size)], "user_id string, item_id string, pref double")
    assert [r.similarity for r in sim.cosine_similarity(p).collect()] == [1.0]


@pytest.mark.parametrize("block_rows", [1, 2, 1000])
def test_cosine_independent_of_skew_blocks(prefs, block_rows):
    got = {(r.item_a, r.item_b): round(r.similarity, 9) for r in sim.cosine_similarity(prefs, block_rows=block_rows).collect()}
    assert len(got) == 5 and got[("A", "C")] == 0.64


def test_unpruned(prefs):
    s = sim.cosine_similarity(prefs)
    assert recs(rec.recommend(prefs, s, 20)) == {
        ("u1", "C"): (3.36, 1), ("u1", "D"): (1.92, 2), ("u2", "B"): (3.36, 1), ("u2", "D"): (1.92, 2),
        ("u3", "A"): (3.36, 1), ("u4", "B"): (1.44, 1), ("u4", "C"): (1.44, 2)}
    assert recs(rec.recommend(prefs, s, 1)) == {
        ("u1", "C"): (3.36, 1), ("u2", "B"): (3.36, 1), ("u3", "A"): (3.36, 1), ("u4", "B"): (1.44, 1)}
    assert recs(rec.recommend(prefs, s, 0)) == {}


def test_pruned_and_threshold(prefs):
    s = sim.cosine_similarity(prefs)
    assert recs(rec.recommend(prefs, s, 20, neighbors=1)) == {
        ("u1", "C"): (1.92, 1), ("u3", "A"): (3.36, 1), ("u4", "B"): (1.44, 1)}
    assert recs(rec.recommend(prefs, s, 20, min_score=1.92)) == {
        ("u1", "C"): (3.36, 1), ("u2", "B"): (3.36, 1), ("u3", "A"): (3.36, 1)}


@pytest.mark.parametrize("block_rows", [1, 3])
def test_candidate_join_independent_of_skew_blocks(prefs, block_rows):
    s = sim.cosine_similarity(prefs)
    e = rec.symmetrize(s)
    a = sorted(map(tuple, rec.candidate_join(prefs, e, block_rows=block_rows).collect()))
    b = sorted(map(tuple, rec.candidate_join(prefs, e).collect()))
    assert a == b and len(a) == 20  # sum over items of holders x degree: 2x2 + 2x3 + 2x3 + 2x2


def test_mirrored_pair_counts_twice(spark, prefs):
    s = spark.createDataFrame([("A", "B", 0.5), ("B", "A", 0.5)], "item_a string, item_b string, similarity double")
    got = recs(rec.recommend(prefs, s, 20))
    assert got[("u2", "B")] == (4.0, 1)


def test_other_methods(prefs):
    co = {(r.item_a, r.item_b): r.co_users for r in sim.cooccurrence(prefs).collect()}
    assert co == {("A", "B"): 1, ("A", "C"): 1, ("B", "C"): 1, ("B", "D"): 1, ("C", "D"): 1}
    jac = {(r.item_a, r.item_b): round(r.similarity, 6) for r in sim.jaccard_similarity(prefs).collect()}
    assert jac[("A", "B")] == round(1 / 3, 6) and jac[("B", "D")] == round(1 / 3, 6)
    with pytest.raises(ValueError):
        sim.item_similarity(prefs, "euclid")


def test_adjusted_cosine_and_euclidean(spark):
    # Less their means: u1 A -1, B 1; u2 A 2, B -1, C -1; u3 (a single item) C 0.
    rows = [("u1", "A", 1.0), ("u1", "B", 3.0), ("u2", "A", 5.0), ("u2", "B", 2.0), ("u2", "C", 2.0), ("u3", "C", 4.0), ("u3", "C", 1.0)]
    p = spark.createDataFrame(rows, "user_id string, item_id string, pref double")
    found = {m: {r.item_a + r.item_b: round(r.similarity, 6) for r in sim.item_similarity(p, m).collect()} for m in ("adjusted_cosine", "euclidean")}
    assert found["adjusted_cosine"] == {"AB": round(-3 / 10**0.5, 6), "AC": round(-2 / 5**0.5, 6), "BC": round(1 / 2**0.5, 6)}
    assert found["euclidean"] == {"AB": round(1 / (1 + 13**0.5), 6), "AC": 0.25, "BC": 1.0}


@pytest.fixture(params=["10MB", "-1"])
def broadcast_threshold(spark, request):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield request.param
    spark.conf.set(name, before)


@pytest.mark.parametrize("rows_per_task", [1, 5, 1000])
def test_scoring_independent_of_blocks_and_join(prefs, broadcast_threshold, rows_per_task):
    s = sim.cosine_similarity(prefs)
    got = recs(rec.recommend(prefs, s, 20, rows_per_task=rows_per_task))
    assert got == {
        ("u1", "C"): (3.36, 1), ("u1", "D"): (1.92, 2), ("u2", "B"): (3.36, 1), ("u2", "D"): (1.92, 2),
        ("u3", "A"): (3.36, 1), ("u4", "B"): (1.44, 1), ("u4", "C"): (1.44, 2)}


def test_nan_preferences_mark_seen_but_do_not_score(spark, broadcast_threshold):
    rows = PREFS + [("u4", "C", float("nan")), ("u1", "D", float("nan"))]
    p = spark.createDataFrame(rows, "user_id string, item_id string, pref double")
    s = sim.cosine_similarity(p)
    got = recs(rec.recommend(p, s, 20))
    assert ("u4", "C") not in got and ("u1", "D") not in got
    assert got[("u1", "C")] == (3.36, 1) and got[("u4", "B")] == (1.44, 1)


def test_large_k_equals_unpruned(prefs):
    s = sim.cosine_similarity(prefs)
    assert recs(rec.recommend(prefs, s, 20, neighbors=3)) == recs(rec.recommend(prefs, s, 20))
    assert recs(rec.recommend(prefs, s, 20, neighbors=2)) != recs(rec.recommend(prefs, s, 20))


def test_table_changes(spark):
    schema = "user_id string, item_id string, score double, rank int"
    old = spark.createDataFrame([("u", "A", 3.0, 1), ("u", "B", 2.0, 2), ("u", "C", 1.0, 3), ("v", "A", 1.0, 1)], schema)
    new = spark.createDataFrame([("u", "A", 3.0 + 1e-12, 1), ("u", "C", 2.5, 2), ("u", "D", 1.0, 3), ("v", "A", 1.0, 1)], schema)
    assert sorted(map(tuple, table_changes(old, new).collect())) == [
        ("u", "B", "delete", None, None), ("u", "C", "update", 2.5, 2), ("u", "D", "insert", 1.0, 3)]
    assert table_changes(new, new).count() == 0
