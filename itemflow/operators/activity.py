"""Activity summaries over the read log, keyed by UTC day, bucket, device or key.

Distinct-device counts are exact ``count(DISTINCT ...)`` aggregates, which Spark
plans as two aggregation levels (first per key and device, then per key), so a
hot article or channel is reduced map-side before it reaches one task.
Small, fixed lookup tables (the channel list) are joined after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.functions.text import (
    INTEGER,
    TOKEN,
    URL_ARTICLE,
    extract_first,
    remove_quotes_and_backslashes,
    strip_date_suffix,
)
from itemflow.functions.times import (
    day_key,
    floor_epoch,
    format_utc,
    parse_compact_time,
    parse_text_time,
    utc_day,
    utc_day_key,
)

MAX_STAMPS = 5


def _timed(log: DataFrame) -> DataFrame:
    return log.where(F.col("epoch_s").isNotNull())


def daily_activity(log: DataFrame) -> DataFrame:
    """Per UTC day: rows, distinct devices and distinct non-null articles."""
    return (
        _timed(log)
        .groupBy(utc_day_key(F.col("epoch_s")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("user_id").alias("users"),
            F.countDistinct("article_id").alias("articles"),
        )
    )


def day_over_day(daily: DataFrame) -> DataFrame:
    """Each day's events beside the previous calendar day's (0 when absent)."""
    d = daily.select(
        "day",
        "events",
        day_key(F.date_sub(F.to_date("day", "yyyyMMdd"), 1)).alias("prev_day"),
    )
    prev = daily.select(F.col("day").alias("prev_day"), F.col("events").alias("prev_events"))
    return d.join(prev, "prev_day", "left").select(
        "day",
        "events",
        "prev_day",
        F.coalesce("prev_events", F.lit(0)).cast("long").alias("prev_events"),
        (F.col("events") - F.coalesce("prev_events", F.lit(0))).cast("long").alias("change"),
    )


def day_to_date_activity(log: DataFrame, as_of_epoch_s: int) -> DataFrame:
    """Per device, rows from UTC midnight of the as-of day up to the as-of instant."""
    midnight = as_of_epoch_s - as_of_epoch_s % 86400
    rows = log.where((F.col("epoch_s") >= midnight) & (F.col("epoch_s") <= as_of_epoch_s))
    good_dwell = F.when(F.col("dwell_ms") >= 0, F.col("dwell_ms"))
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("article_id").alias("articles"),
        F.coalesce(F.sum(good_dwell), F.lit(0)).cast("long").alias("dwell_ms_total"),
    )


def ten_minute_activity(log: DataFrame) -> DataFrame:
    """Per ten-minute UTC bucket of event time: rows and distinct devices."""
    b = floor_epoch(F.col("epoch_s"), 600)
    return (
        _timed(log)
        .groupBy(b.alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users"))
        .select("bucket_start", format_utc(F.col("bucket_start")).alias("bucket_text"), "events", "users")
    )


def user_activity_span(log: DataFrame) -> DataFrame:
    """Per device: first and last UTC day, days between them, rows."""
    d = utc_day(F.col("epoch_s"))
    agg = _timed(log).groupBy("user_id").agg(
        F.min(d).alias("_first"), F.max(d).alias("_last"), F.count(F.lit(1)).alias("events")
    )
    return agg.select(
        "user_id",
        day_key(F.col("_first")).alias("first_day"),
        day_key(F.col("_last")).alias("last_day"),
        F.datediff("_last", "_first").cast("int").alias("span_days"),
        "events",
    )


def late_rows_report(log: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per UTC event day: rows, rows received more than ``late_after_s`` late, worst delay."""
    lateness = (F.unix_micros("recv_ts") - F.col("epoch_s") * F.lit(1000000)) / F.lit(1e6)
    return (
        _timed(log)
        .select(utc_day_key(F.col("epoch_s")).alias("day"), lateness.alias("lateness"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("lateness") > late_after_s, 1)).alias("late_rows"),
            F.max("lateness").cast("double").alias("max_lateness_s"),
        )
    )


def normalize_compact_times(log: DataFrame) -> DataFrame:
    """``log_time`` rendered as yyyy-MM-dd HH:mm:ss, or null when not a valid time."""
    return log.select(
        "user_id",
        "article_id",
        "log_time",
        format_utc(parse_compact_time(F.col("log_time"))).alias("event_time"),
    )


def parse_publish_times(articles: DataFrame) -> DataFrame:
    """``publish_time`` typed as a UTC instant, with a flag for rows that do not parse."""
    ts = parse_text_time(F.col("publish_time"))
    return articles.select(
        "article_id", "publish_time", ts.alias("published_at"), ts.isNotNull().alias("parse_ok")
    )


def format_takedown_times(takedowns: DataFrame) -> DataFrame:
    """Takedown instants as UTC yyyy-MM-dd HH:mm:ss text."""
    return takedowns.select(
        "article_id", format_utc(F.col("taken_down_at")).alias("taken_down_text"), "reason"
    )


def with_numeric_flag(log: DataFrame) -> DataFrame:
    """Rows with a non-null article id, flagged by whether the id is a signed integer."""
    return log.where(F.col("article_id").isNotNull()).withColumn(
        "is_numeric", F.col("article_id").rlike(INTEGER)
    )


def numeric_id_counts(flagged: DataFrame) -> DataFrame:
    return flagged.groupBy("article_id", "is_numeric").agg(F.count(F.lit(1)).alias("rows"))


def with_valid_flag(log: DataFrame) -> DataFrame:
    """Rows flagged by whether the device id is a clean token."""
    return log.withColumn("valid", F.coalesce(F.col("user_id").rlike(TOKEN), F.lit(False)))


def valid_id_counts(flagged: DataFrame) -> DataFrame:
    return flagged.groupBy("user_id", "valid").agg(F.count(F.lit(1)).alias("rows"))


def channel_suffixes(log: DataFrame) -> DataFrame:
    """Each distinct channel with one trailing date stamp removed, and its row count."""
    return (
        log.where(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("channel", strip_date_suffix(F.col("channel"), 1).alias("base"), "rows")
    )


def base_channel() -> F.Column:
    return strip_date_suffix(F.col("channel"), MAX_STAMPS)


def _named(agg: DataFrame, channels: DataFrame, cols: list[str]) -> DataFrame:
    names = channels.select(F.col("channel_code").alias("base_channel"), *cols)
    return agg.join(names, "base_channel", "left")


def channel_rollup(log: DataFrame, channels: DataFrame) -> DataFrame:
    """Rows and distinct devices per base channel (up to five stamps removed), named."""
    agg = (
        log.where(F.col("channel").isNotNull())
        .groupBy(base_channel().alias("base_channel"))
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("user_id").alias("users"))
    )
    return _named(agg, channels, ["channel_name", "kind"]).select(
        "base_channel", "channel_name", "kind", "rows", "users"
    )


def channel_daily_reads(log: DataFrame, channels: DataFrame) -> DataFrame:
    """Rows and distinct devices per UTC day and base channel, named."""
    agg = (
        _timed(log)
        .where(F.col("channel").isNotNull())
        .groupBy(utc_day_key(F.col("epoch_s")).alias("day"), base_channel().alias("base_channel"))
        .agg(F.count(F.lit(1)).alias("reads"), F.countDistinct("user_id").alias("users"))
    )
    return _named(agg, channels, ["channel_name"]).select(
        "day", "base_channel", "channel_name", "reads", "users"
    )


def sanitize_titles(articles: DataFrame) -> DataFrame:
    """Titles without backslashes and apostrophes."""
    return articles.select(
        "article_id", remove_quotes_and_backslashes(F.col("title")).alias("title_clean")
    )


def items_from_urls(log: DataFrame) -> DataFrame:
    """Article ids taken from page addresses, with views and distinct devices."""
    item = extract_first(F.col("url"), URL_ARTICLE, 1)
    return (
        log.select(item.alias("item_id"), "user_id")
        .where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("user_id").alias("users"))
    )


def read_counts_for_catalogue(articles: DataFrame, log: DataFrame) -> DataFrame:
    """Reads per catalogued article, 0 when never read."""
    reads = (
        log.where(F.col("article_id").isNotNull())
        .groupBy("article_id")
        .agg(F.count(F.lit(1)).alias("reads"))
    )
    return articles.select("article_id").join(reads, "article_id", "left").select(
        "article_id", F.coalesce("reads", F.lit(0)).cast("long").alias("reads")
    )


def article_readers(log: DataFrame, articles: DataFrame) -> DataFrame:
    """Per read article: catalogue title, reads, distinct readers, first read instant."""
    agg = (
        log.where(F.col("article_id").isNotNull())
        .groupBy("article_id")
        .agg(
            F.count(F.lit(1)).alias("reads"),
            F.countDistinct("user_id").alias("readers"),
            F.min("epoch_s").alias("_first"),
        )
    )
    return agg.join(articles.select("article_id", "title"), "article_id", "left").select(
        "article_id",
        "title",
        "reads",
        "readers",
        F.timestamp_seconds(F.col("_first")).alias("first_read"),
    )


def approx_distinct_readers(log: DataFrame, log2_registers: int = 12) -> DataFrame:
    """Per (UTC day, article): exact reads and a HyperLogLog estimate of distinct devices.

    The sketch of an article with few readers lists them, and only grows to its
    2 ** ``log2_registers`` bytes with their number. Devices are hashed first,
    since the sketch leaves out empty text.
    """
    device = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
    agg = (
        _timed(log)
        .where(F.col("article_id").isNotNull())
        .groupBy(utc_day_key(F.col("epoch_s")).alias("day"), "article_id")
        .agg(
            F.count(F.lit(1)).alias("reads"),
            F.hll_sketch_estimate(F.hll_sketch_agg(device, F.lit(log2_registers))).alias("_est"),
        )
    )
    return agg.select("day", "article_id", "reads", F.least("_est", "reads").alias("readers_est"))


def top_articles(log: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most-read articles with their read counts.

    Counts come from a partially aggregated group-by, so the estimate is exact;
    ties at the cut are broken by article id.
    """
    return (
        log.where(F.col("article_id").isNotNull())
        .groupBy("article_id")
        .agg(F.count(F.lit(1)).alias("reads_est"))
        .orderBy(F.desc("reads_est"), F.asc("article_id"))
        .limit(n)
    )


def dwell_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of non-negative dwell time per client system.

    ``percentile_approx`` merges per-partition sketches; its rank error is at
    most rows / ``accuracy``.
    """
    q = F.percentile_approx("dwell_ms", [0.5, 0.9, 0.99], accuracy)
    agg = (
        log.where(F.col("dwell_ms").isNotNull() & (F.col("dwell_ms") >= 0))
        .groupBy("os")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    )
    return agg.select(
        "os",
        "rows",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )
