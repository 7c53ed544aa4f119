"""Parsing of delimited preference and similarity lines, including dirty lines."""

from __future__ import annotations

import math

from itemflow.sources.lines import (
    inspect_similarity_lines,
    parse_preferences,
    parse_similarities,
    preference_rejects,
)

A = "\u0001"


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_preference_lines_keep_and_drop(spark):
    # Made-up lines, deliberately malformed in the ways real preference files are.
    kept = [
        (f"u1{A}A{A}3", ("u1", "A", 3.0)),
        (f"u1{A}B{A} 4.0 ", ("u1", "B", 4.0)),
        (f"u2{A}A{A}4{A}extra", ("u2", "A", 4.0)),
        (f"{A}A{A}1", ("", "A", 1.0)),
        (f"\\N{A}A{A}1", ("\\N", "A", 1.0)),
        (f'"u3{A}B{A}1e1', ('"u3', "B", 10.0)),
        (f"u6{A}C{A}\t-2.5\n", ("u6", "C", -2.5)),
        (f"u7{A}C{A}+Infinity", ("u7", "C", math.inf)),
    ]
    dropped = [f"u5{A}A", f"u5{A}A{A}", f"u5{A}A{A}abc", f"u5{A}A{A}\\N", "", f"u5{A}A{A}1d",
               f"u5{A}A{A}0x10", f"u5{A}A{A}inf", f"u5\tA\t3", f"{A}{A}{A}"]
    lines = [x for x, _ in kept] + dropped + [f"u4{A}D{A}NaN"]
    got = parse_preferences(lines_df(spark, lines)).collect()
    by_key = {(r.user_id, r.item_id): r.pref for r in got}
    assert len(got) == len(kept) + 1
    for _, (u, i, p) in kept:
        assert by_key[(u, i)] == p
    assert math.isnan(by_key[("u4", "D")])
    rejects = preference_rejects(lines_df(spark, lines)).collect()
    assert sorted(r.line for r in rejects) == sorted(dropped)
    reasons = {r.line: r.reason for r in rejects}
    assert reasons[f"u5{A}A"] == "fields" and reasons[""] == "fields" and reasons[f"{A}{A}{A}"] == "fields"
    assert reasons[f"u5{A}A{A}abc"] == "number" and reasons[f"u5{A}A{A}"] == "fields"


def test_similarity_lines(spark):
    # Made-up similarity lines, some deliberately malformed.
    lines = ["a\tb\t0.5", "a\tb\t0,5", "a\tb\t1.0E-4", "a\t\t0.2", "a\tb", "", "\t\t", "a\tb\t 0.3 \tx"]
    got = parse_similarities(lines_df(spark, lines)).collect()
    assert sorted((r.item_a, r.item_b, r.similarity) for r in got) == sorted(
        [("a", "b", 0.5), ("a", "b", 1.0e-4), ("a", "", 0.2), ("a", "b", 0.3)]
    )
    inspected = {r.line: r for r in inspect_similarity_lines(lines_df(spark, lines)).collect()}
    assert inspected[""].field_count == 1 and inspected[""].item_a == ""
    assert inspected["\t\t"].field_count == 0 and inspected["\t\t"].item_a is None
    assert inspected["a\tb"].field_count == 2 and inspected["a\tb"].similarity is None
    assert inspected["a\tb\t0,5"].similarity is None
    assert inspected["a\tb\t 0.3 \tx"].field_count == 4


def test_reader_law_rows_out_equal_kept_lines(spark, small_dir):
    from itemflow.workspace import table

    lines = table(spark, small_dir, "pref_lines")
    kept = parse_preferences(lines).count()
    rejected = preference_rejects(lines).count()
    assert kept + rejected == lines.count()
