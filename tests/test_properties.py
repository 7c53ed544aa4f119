"""Laws of similarity and scoring on generated preference tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from itemflow.operators import recommend as rec
from itemflow.operators import similarity as sim

# Made-up ids, including the empty string, the text \N and case variants.
USERS = [f"u{i}" for i in range(6)] + ["", "\\N", "U0"]
ITEMS = [f"i{i}" for i in range(7)] + [" i1", "I1"]
VALUES = st.one_of(st.integers(-3, 5).map(float), st.just(float("nan")), st.just(float("inf")))

pref_rows = st.lists(st.tuples(st.sampled_from(USERS), st.sampled_from(ITEMS), VALUES), min_size=1, max_size=40)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows):
    return spark.createDataFrame(rows, "user_id string, item_id string, pref double")


@SETTINGS
@given(rows=pref_rows, top_n=st.integers(0, 4))
def test_recommendation_laws(spark, rows, top_n):
    p = frame(spark, rows)
    s = sim.cosine_similarity(p)
    sims = [r.similarity for r in s.collect()]
    assert all(-1 - 1e-9 <= x <= 1 + 1e-9 for x in sims)
    held = {(u, i) for u, i, _ in rows}
    out = rec.recommend(p, s, top_n).collect()
    assert all((r.user_id, r.item_id) not in held for r in out)
    per_user = {}
    for r in out:
        per_user.setdefault(r.user_id, []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= top_n for v in per_user.values())
    full = sorted(map(tuple, rec.recommend(p, s, top_n, neighbors=len(ITEMS) * 2).collect()))
    assert full == sorted(map(tuple, out))


@SETTINGS
@given(rows=pref_rows)
def test_similarity_independent_of_blocks(spark, rows):
    p = frame(spark, rows)
    a = {(r.item_a, r.item_b): round(r.similarity, 9) for r in sim.cosine_similarity(p).collect()}
    b = {(r.item_a, r.item_b): round(r.similarity, 9) for r in sim.cosine_similarity(p, block_rows=1).collect()}
    assert a == b
    assert all(x < y for x, y in a)


@SETTINGS
@given(rows=pref_rows)
def test_scoring_independent_of_blocks(spark, rows):
    p = frame(spark, rows)
    s = sim.cosine_similarity(p)
    a = sorted(map(tuple, rec.recommend(p, s, 3, rows_per_task=1).collect()))
    b = sorted(map(tuple, rec.recommend(p, s, 3, rows_per_task=1000).collect()))
    assert [x[:2] + (round(x[2], 9), x[3]) for x in a] == [x[:2] + (round(x[2], 9), x[3]) for x in b]
