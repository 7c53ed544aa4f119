"""Command-line argument checks and the skew-splitting join on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from itemflow.cli import parse
from itemflow.operators.skew import grid_join


def test_cli_arguments():
    a = parse(["similarity", "cos", "--prefs", "p", "--out", "o"])
    assert a.method == "cos"
    with pytest.raises(ValueError):
        parse(["similarity", "pearson", "--prefs", "p", "--out", "o"])
    b = parse(["recommend", "5000", "20", "--prefs", "p", "--sims", "s", "--out", "o"])
    assert (b.num, b.top_n) == (5000, 20)
    with pytest.raises(SystemExit):
        parse(["recommend", "5000", "x", "--prefs", "p", "--sims", "s", "--out", "o"])
    with pytest.raises(SystemExit):
        parse(["recommend", "5000", "--prefs", "p", "--sims", "s", "--out", "o"])


@pytest.mark.parametrize("block_rows", [1, 2, 3, 100])
def test_grid_join_matches_plain_join(spark, block_rows):
    # Made-up rows: one hot key, repeated rows, a null key and keys on one side only.
    left = [("hot", f"u{i}", float(i)) for i in range(12)] + [("k1", "u1", 1.0), ("k1", "u1", 1.0), (None, "u9", 2.0), ("lone", "u3", 1.0)]
    right = [("hot", f"n{i}", 0.5) for i in range(9)] + [("k1", "n1", 0.2), (None, "n2", 0.3), ("other", "n3", 0.1)]
    l = spark.createDataFrame(left, "k string, u string, p double")
    r = spark.createDataFrame(right, "k string, n string, s double")
    expected = sorted(map(tuple, l.join(r, "k").select("k", "u", "p", "n", "s").collect()))
    got = sorted(map(tuple, grid_join(l, r, ["k"], ["u"], ["n"], block_rows)
                     .select("k", "u", "p", "n", "s").collect()))
    assert got == expected and len(got) == 12 * 9 + 2
    cond = F.col("u") < F.lit("u5")
    got_c = sorted(map(tuple, grid_join(l, r, ["k"], ["u"], ["n"], block_rows, condition=cond)
                       .select("k", "u", "p", "n", "s").collect()))
    assert got_c == sorted(x for x in expected if x[1] < "u5")
