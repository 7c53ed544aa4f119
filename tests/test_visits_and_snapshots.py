"""Visits across slot edges, feeds of new and busy devices, and snapshots that follow late reads."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from itemflow.operators.visits import reading_visits
from itemflow.plans.jobs import similarity_snapshots


def article(i: int) -> str:
    return f"{i:015d}"


def made_up_log(spark, n=600, seed=1):
    """Log rows of a few devices, one of which is active all the time; some rows are repeated."""
    r = random.Random(seed)
    start = 1712361600  # 2024-04-06
    rows = [(r.choice(["busy", "busy", "a", "b", "c d"]), r.choice([article(r.randrange(9)), None, "list"]), start + r.randrange(5 * 86400) // 600 * 600) for _ in range(n)]
    rows += rows[:50] + [("a", article(1), None)]
    return spark.createDataFrame(rows, "user_id string, article_id string, epoch_s long").withColumn("recv_ts", F.timestamp_seconds(F.coalesce("epoch_s", F.lit(start)) + 5))


@pytest.mark.parametrize("slot_s", [600, 3600, 86400])
def test_visits_do_not_depend_on_slots(spark, slot_s):
    log = made_up_log(spark)
    whole, cut = reading_visits(log, slot_s=10**9), reading_visits(log, slot_s=slot_s)
    for a, b in zip(whole, cut):
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    visits = sorted(map(tuple, whole[0].collect()))
    used = log.where("epoch_s is not null and user_id != 'c d'").distinct().count()
    assert sum(v[3] for v in visits) == used and len(visits) > 20
    for a, b in zip(visits, visits[1:]):
        assert a[0] != b[0] or (b[1] - a[2]).total_seconds() > 1800
