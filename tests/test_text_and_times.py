"""Identifier rules and time expressions on hand-made values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from itemflow.functions import text as T
from itemflow.functions import times as TM


def one_col(spark, values, ddl="value string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_integer_and_token_rules(spark):
    vals = ["12", "-3", "+", "", "1.0", " 1", "12\n", "a-B_9", "a|b", "a b", "a.b", "é"]
    got = {r.value: (r.i, r.t) for r in one_col(spark, vals).select(
        "value", F.col("value").rlike(T.INTEGER).alias("i"), F.col("value").rlike(T.TOKEN).alias("t")).collect()}
    for v in ["12", "-3", "+", ""]:
        assert got[v][0]
    for v in ["1.0", " 1", "12\n"]:
        assert not got[v][0]
    for v in ["a-B_9", "", "a|b"]:
        assert got[v][1]
    for v in ["a b", "a.b", "é"]:
        assert not got[v][1]


def test_date_suffix_rules(spark):
    one = {"ch180502": "ch", "ch180231": "ch", "ch+10502": "ch", "ch-00502": "ch", "ch20180502": "ch20",
           "ch180501180502": "ch180501", "180502": "180502", "ch181302": "ch181302",
           "ch180532": "ch180532", "ch-10502": "ch-10502", "push240405\n": "push240405\n"}
    five = {"ch180501180502": "ch", "180501180502": "180501", "x" + "180501" * 6: "x180501"}
    df = one_col(spark, list(set(one) | set(five)))
    got = {r.value: (r.one, r.five) for r in df.select(
        "value", T.strip_date_suffix(F.col("value"), 1).alias("one"),
        T.strip_date_suffix(F.col("value"), 5).alias("five")).collect()}
    for k, v in one.items():
        assert got[k][0] == v, k
    for k, v in five.items():
        assert got[k][1] == v, k


def test_sanitize_and_extract(spark):
    df = one_col(spark, ["a\\b'c", 'a"b', None])
    got = [r[0] for r in df.select(T.remove_quotes_and_backslashes(F.col("value"))).collect()]
    assert got == ["abc", 'a"b', None]
    urls = ["https://example.com/m/240101120000123.html?x=1", "https://example.com/x.html", "", None,
            "https://example.com/m/240101120000123.HTML"]
    got = [r[0] for r in one_col(spark, urls).select(T.extract_first(F.col("value"), T.URL_ARTICLE, 1)).collect()]
    assert got == ["240101120000123", None, None, None, None]
    got = [r[0] for r in one_col(spark, ["123"]).select(T.extract_first(F.col("value"), "([0-9]+)", 1)).collect()]
    assert got == ["123"]


def test_compact_and_text_times(spark):
    # Made-up time texts, several deliberately invalid.
    compact = ["20180502134759", "20180502134759123", "2018", "20181302134759", "2018050213475 ", "+0180502134759",
               "20180230000000", None]
    got = [r[0] for r in one_col(spark, compact).select(
        TM.format_utc(TM.parse_compact_time(F.col("value")))).collect()]
    assert got == ["2018-05-02 13:47:59", "2018-05-02 13:47:59", None, None, None, None, None, None]
    texts = ["2018-05-02 13:47:59.123", "2018-02-30 00:00:00", "2018-5-2 3:4:5", "", None]
    got = [r[0] for r in one_col(spark, texts).select(TM.parse_text_time(F.col("value"))).collect()]
    assert got[0] == dt.datetime(2018, 5, 2, 13, 47, 59) and got[1:] == [None, None, None, None]


def test_times_ignore_session_zone(spark):
    epoch = int(dt.datetime(2018, 5, 2, 23, 47, 59, tzinfo=dt.timezone.utc).timestamp())
    df = spark.createDataFrame([(epoch,)], "e long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        r = df.select(TM.utc_day_key(F.col("e")).alias("d"),
                      TM.format_utc(TM.floor_epoch(F.col("e"), 600)).alias("b"),
                      TM.format_utc(TM.parse_compact_time(F.lit("20180502234759"))).alias("c")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.d == "20180502" and r.b == "2018-05-02 23:40:00" and r.c == "2018-05-02 23:47:59"


def test_log_reports_ignore_session_zone(spark, small_dir):
    from itemflow.plans import logs as L

    def text_rows(df):
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() != "timestamp"]
        return sorted(map(tuple, df.select(*cols).collect()), key=repr)

    queries = [L.daily_activity, L.ten_minute_activity, L.format_event_times, L.user_activity_span, L.lookback_preferences]
    utc = [text_rows(q(spark, small_dir)) for q in queries]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = [text_rows(q(spark, small_dir)) for q in queries]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == other
