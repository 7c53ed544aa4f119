"""Pruning each item's neighbours."""

from __future__ import annotations

from itemflow.operators import recommend as rec


def test_only_crowded_items_are_ranked(spark):
    edges = spark.createDataFrame([("a", str(i), float(i)) for i in range(6)] + [("b", "1", 1.0), (None, "2", 1.0), ("b", "3", float("nan"))], "item_id string, neighbor_id string, similarity double")
    few, many = (rec.best_neighbors(edges, 3, ranked_up_to=limit) for limit in (10, 0))
    assert sorted(map(str, few.collect())) == sorted(map(str, many.collect()))
    assert few.count() == 5


def test_neighbours_of_uncrowded_items_are_not_moved(spark):
    edges = spark.createDataFrame([("a", "b", 1.0)], "item_id string, neighbor_id string, similarity double").repartition(2)
    path = rec.best_neighbors(edges, 5000)._jdf.queryExecution().optimizedPlan().toString()
    assert path.index("Union") < path.index("Window") and "LeftAnti" in path[: path.index("Window")]
