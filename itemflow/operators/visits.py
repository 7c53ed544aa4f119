"""Visits: a device's log rows without a long pause between them.

A device's rows are first cut into slots of time, and visits are found within each
(device, slot); then the pieces that continue across a slot's edge are joined. A
slot leaves at most one piece per pause, so no task ever orders all rows of a very active device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemflow.functions.text import ARTICLE_ID
from itemflow.operators.readlog import USABLE_DEVICE, distinct_reads
from itemflow.workspace import materialize

PAUSE_SECONDS = 1800
SLOT_SECONDS = 3600


def _with_run_start(df: DataFrame, by: list[str], start: str, end: str, pause_s: int, name: str) -> DataFrame:
    """``df`` with the start of each row's run: rows without more than the pause between one's end and the next one's start."""
    w = Window.partitionBy(*by).orderBy(start)
    before = F.lag(end).over(w)
    begins = F.when(before.isNull() | (F.col(start) - before > pause_s), F.col(start))
    return df.withColumn("_begins", begins).withColumn(name, F.last("_begins", ignorenulls=True).over(w)).drop("_begins")


def reading_visits(log: DataFrame, pause_s: int = PAUSE_SECONDS, slot_s: int = SLOT_SECONDS) -> tuple[DataFrame, DataFrame]:
    """Visits of every device, and preferences that count visits instead of reads.

    Visits: user_id, visit_start, visit_end, rows, articles (distinct article ids).
    Preferences: user_id, item_id, pref (visits with the article). Used are distinct rows with a
    client time and a clean device id; list pages belong to visits too. The result
    does not depend on ``slot_s``.
    """
    slot = ["user_id", "_slot"]
    timed = log.where(F.col("epoch_s").isNotNull() & F.col("user_id").rlike(USABLE_DEVICE)).withColumn("_slot", F.floor(F.col("epoch_s") / slot_s))
    used = distinct_reads(timed, [*slot, "epoch_s", "article_id"], by=slot)
    item = F.when(F.col("article_id").rlike(ARTICLE_ID), F.col("article_id")).alias("item_id")
    moments = used.groupBy(*slot, "epoch_s", item).agg(F.count(F.lit(1)).alias("rows"))
    pieces = materialize(_with_run_start(moments, slot, "epoch_s", "epoch_s", pause_s, "_piece").drop("_slot"), "visit-pieces")
    spans = pieces.groupBy("user_id", "_piece").agg(F.max("epoch_s").alias("_end"), F.sum("rows").alias("rows"))
    spans = materialize(_with_run_start(spans, ["user_id"], "_piece", "_end", pause_s, "_visit"), "visit-spans")
    held = pieces.where(F.col("item_id").isNotNull()).select("user_id", "_piece", "item_id").repartition("user_id", "_piece").distinct()
    held = held.join(spans.select("user_id", "_piece", "_visit"), ["user_id", "_piece"]).select("user_id", "_visit", "item_id").distinct()
    held = materialize(held, "visit-articles")
    visits = spans.groupBy("user_id", "_visit").agg(F.max("_end").alias("_end"), F.sum("rows").alias("rows"))
    articles = held.groupBy("user_id", "_visit").agg(F.count(F.lit(1)).alias("articles"))
    visits = visits.join(articles, ["user_id", "_visit"], "left").select(
        "user_id",
        F.timestamp_seconds("_visit").alias("visit_start"),
        F.timestamp_seconds("_end").alias("visit_end"),
        "rows",
        F.coalesce("articles", F.lit(0)).cast("long").alias("articles"),
    )
    return visits, held.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).cast("double").alias("pref"))
