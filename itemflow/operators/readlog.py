"""Read-log preparation: retries, usable rows, preferences and validation.

The read log has one row per page a device opened. Client retries are exact
repeats of a row (all columns equal, nulls equal to nulls) and count once. A
row is *usable* for preferences when its article id is exactly 15 ASCII digits
and its device id is a non-empty token of ASCII letters, digits, '-', '_' and
'|'. Ids are never trimmed or case-folded.

Distinct rows are found by a hash aggregate on every column, which removes
repeats map-side before the shuffle. Where only ids and times are used
afterwards, the long texts of a row (its url and payload) take part as two
hashes and are not shuffled. The per (device, article) count is a
second aggregate whose partial step collapses a device that reads one article
many times before it reaches a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.functions.text import ARTICLE_ID, DEVICE_ID
from itemflow.functions.times import day_start

USABLE_DEVICE = r"\A[A-Za-z0-9_|-]+\z"

LOG_COLUMNS = [
    "user_id",
    "article_id",
    "from_article_id",
    "epoch_s",
    "log_time",
    "url",
    "channel",
    "os",
    "dwell_ms",
    "props",
    "recv_ts",
]


def dedupe(log: DataFrame) -> DataFrame:
    """Each distinct row once (rows equal in every column are one)."""
    return log.dropDuplicates()


READ_COLUMNS = ["user_id", "article_id", "from_article_id", "epoch_s"]


def distinct_reads(log: DataFrame, columns: Sequence[str] = READ_COLUMNS, by: Sequence[str] = ()) -> DataFrame:
    """Some ``columns`` of each distinct row (rows equal in every column are one).

    The other columns are told apart by 128 bits of hashes, among rows that are equal in ``columns``.
    The result is dealt to tasks ``by`` some of the columns, so that it can be grouped by them without another shuffle.
    """
    kept = [c for c in columns if c in log.columns]
    rest = [c for c in log.columns if c not in kept]
    # A null leaves a hash as it is, so where the nulls stand is hashed too.
    told = [F.xxhash64(F.lit(seed), *[F.isnull(c) for c in rest], *rest).alias(f"_hash_{seed}") for seed in (1, 2)]
    short = log.select(*kept, *told)
    return (short.repartition(*by) if by else short).dropDuplicates().select(*kept)


def is_usable() -> Column:
    return F.col("article_id").rlike(ARTICLE_ID) & F.col("user_id").rlike(USABLE_DEVICE)


def usable_reads(log: DataFrame) -> DataFrame:
    """``READ_COLUMNS`` of the distinct rows that name a catalogue-shaped article and a clean device id."""
    return distinct_reads(log.where(is_usable()))


def count_preferences(reads: DataFrame, by: list[str] | None = None) -> DataFrame:
    """pref = number of rows per (by, user_id, item_id = article_id), as a double."""
    keys = [*(by or []), "user_id", F.col("article_id").alias("item_id")]
    return reads.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("pref"))


def log_preferences(log: DataFrame) -> DataFrame:
    """Device-article preferences: usable distinct reads per pair."""
    return count_preferences(usable_reads(log))


def lookback_preferences(log: DataFrame, as_of_day: str, days: int) -> DataFrame:
    """Preferences from the ``days`` UTC days before ``as_of_day`` (yyyyMMdd)."""
    start, end = day_start(as_of_day, -days), day_start(as_of_day)
    return count_preferences(usable_reads(log.where((F.col("epoch_s") >= start) & (F.col("epoch_s") < end))))


def validation_reason() -> Column:
    """The first rule a row breaks: 'user', 'article', 'time', or null when clean."""
    return (
        F.when(~F.coalesce(F.col("user_id").rlike(DEVICE_ID), F.lit(False)), "user")
        .when(~F.coalesce(F.col("article_id").rlike(ARTICLE_ID), F.lit(False)), "article")
        .when(F.col("epoch_s").isNull(), "time")
    )


def validate(log: DataFrame) -> DataFrame:
    """Every row with ``reason``: the first rule it breaks, or null for a clean row."""
    return log.withColumn("reason", validation_reason())
