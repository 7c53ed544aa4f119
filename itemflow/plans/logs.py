"""Read-log queries over a data folder: preparation, activity reports, sketches.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame. Inputs
are the ``read_log`` (one row per page a device opened), the ``articles``
catalogue, the ``channels`` code list and the editors' ``takedowns``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.functions.times import utc_day_key
from itemflow.operators import activity as act
from itemflow.operators import readlog as rl
from itemflow.workspace import new_path, table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "read_log")


def epoch_of(text: str) -> int:
    """Epoch seconds of a UTC ``yyyy-MM-dd HH:mm:ss`` text."""
    return int(datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc).timestamp())


# -- preparation --------------------------------------------------------------


def dedupe_read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The read log without client retries: each distinct row once."""
    return rl.dedupe(_log(spark, data_dir))


def read_log_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable distinct reads per (device, article) as preferences.

    The preferences are also written as U+0001-delimited text lines under the
    shared folder, in the format the preference reader takes.
    """
    from itemflow.sources.sinks import write_preference_lines

    prefs = rl.log_preferences(_log(spark, data_dir))
    return write_preference_lines(prefs, new_path(spark, "log-preferences"))


def read_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every read-log row with the first rule it breaks (null when clean).

    One pass over the log writes the clean table and the quarantine table as
    the two partitions ``table=clean`` and ``table=quarantine`` of one folder;
    both, read back, are returned.
    """
    checked = rl.validate(_log(spark, data_dir)).withColumn(
        "table", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    )
    path = new_path(spark, "log-validation")
    checked.write.partitionBy("table").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).drop("table")


def lookback_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preferences from the 7 UTC days before 2024-04-15."""
    return rl.lookback_preferences(_log(spark, data_dir), "20240415", 7)


def normalize_compact_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's compact time text as yyyy-MM-dd HH:mm:ss, null when invalid."""
    return act.normalize_compact_times(_log(spark, data_dir))


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue publish times typed as instants, unparseable rows flagged."""
    return act.parse_publish_times(table(spark, data_dir, "articles"))


def format_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takedown times as yyyy-MM-dd HH:mm:ss text for a text export."""
    return act.format_takedown_times(table(spark, data_dir, "takedowns"))


def sanitize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article titles without backslashes and apostrophes."""
    return act.sanitize_titles(table(spark, data_dir, "articles"))


def filter_numeric_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per article key, split by whether the key is numeric.

    The rows are written once, partitioned into a numeric and a non-numeric
    output; the per-key counts are taken from what was written.
    """
    path = new_path(spark, "numeric-split")
    flagged = act.with_numeric_flag(_log(spark, data_dir))
    flagged.write.partitionBy("is_numeric").parquet(path)
    written = spark.read.schema(flagged.schema).parquet(path)
    return act.numeric_id_counts(written).select("article_id", "is_numeric", "rows")


def filter_valid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per device id, flagged by whether the id is a clean token.

    Valid rows form the kept table and invalid rows the rejected one (one
    partitioned write); the counts per id come from the written rows.
    """
    path = new_path(spark, "valid-split")
    flagged = act.with_valid_flag(_log(spark, data_dir))
    flagged.write.partitionBy("valid").parquet(path)
    written = spark.read.schema(flagged.schema).parquet(path)
    return act.valid_id_counts(written).select("user_id", "valid", "rows")


def strip_date_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel with one trailing date stamp removed."""
    return act.channel_suffixes(_log(spark, data_dir))


def canonical_key_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and devices per base channel code, with the channel's name."""
    return act.channel_rollup(_log(spark, data_dir), table(spark, data_dir, "channels"))


def channel_daily_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and devices per UTC day and base channel, with the channel's name."""
    return act.channel_daily_reads(_log(spark, data_dir), table(spark, data_dir, "channels"))


def items_from_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and devices per article id found in page addresses."""
    return act.items_from_urls(_log(spark, data_dir))


def fill_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads for every catalogued article, zero when never read."""
    return act.read_counts_for_catalogue(table(spark, data_dir, "articles"), _log(spark, data_dir))


def article_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per read article: title, reads, distinct readers, first read."""
    return act.article_readers(_log(spark, data_dir), table(spark, data_dir, "articles"))


# -- activity -----------------------------------------------------------------


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, devices and articles per UTC day."""
    return act.daily_activity(_log(spark, data_dir))


def day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's rows beside the previous calendar day's."""
    return act.day_over_day(act.daily_activity(_log(spark, data_dir)))


def day_to_date_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, activity from UTC midnight to 2024-04-15 13:30:00."""
    return act.day_to_date_activity(_log(spark, data_dir), epoch_of("2024-04-15 13:30:00"))


def ten_minute_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and devices per ten-minute bucket of event time."""
    return act.ten_minute_activity(_log(spark, data_dir))


def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between each device's first and last read."""
    return act.user_activity_span(_log(spark, data_dir))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: rows received more than an hour late and the worst delay."""
    return act.late_rows_report(_log(spark, data_dir))


# -- sketches -----------------------------------------------------------------


def approx_distinct_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact reads and estimated distinct devices per article and day."""
    return act.approx_distinct_readers(_log(spark, data_dir))


def approx_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most-read articles with read counts."""
    return act.top_articles(_log(spark, data_dir), 100)


def dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 dwell time per client system."""
    return act.dwell_quantiles(_log(spark, data_dir))


# -- partitioned storage ------------------------------------------------------


def with_day(log: DataFrame) -> DataFrame:
    return log.withColumn("day", utc_day_key(F.col("epoch_s")))


def write_day_partitioned(log: DataFrame, path: str) -> None:
    """Write (or rewrite) the log partitioned by UTC event day.

    Only the days present in ``log`` are replaced; other day folders stay.
    Rows without an event time go to the null-day partition.
    """
    (
        with_day(log)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def day_partitioned_log_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log partitioned by UTC event day; count the rows read back per day."""
    path = new_path(spark, "log-by-day")
    log = _log(spark, data_dir)
    write_day_partitioned(log, path)
    written = spark.read.schema(with_day(log).schema).parquet(path)
    return written.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
