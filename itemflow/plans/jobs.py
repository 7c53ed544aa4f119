"""Batch jobs that read inputs, compute, and write result folders or tables.

* similarity job: preference text -> cosine similarities -> tab-separated text.
* recommendation job: preference text + similarity text -> each device's top N
  unseen articles -> tab-separated text (no rank).
* read-log jobs: raw log -> preferences -> similarities -> recommendations,
  with the intermediate tables written to the shared folder so a lost executor
  only costs the current stage.
* stores: a day-partitioned preference store merged day by day, a
  recommendation table refreshed by device, and daily similarity snapshots.

Job functions take explicit input DataFrames and output paths; the
``(spark, data_dir)`` functions at the bottom wire them to a data folder and
write under the session's shared folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.functions.times import day_key, day_start, utc_day, utc_day_key
from itemflow.operators import readlog as rl
from itemflow.operators import recommend as rec
from itemflow.operators import similarity as sim
from itemflow.plans.logs import epoch_of
from itemflow.sources.lines import parse_preferences, parse_similarities, read_text_lines
from itemflow.sources.sinks import (
    check_output_path,
    write_recommendation_text,
    write_similarity_text,
)
from itemflow.workspace import materialize, new_path, table

# -- the two text jobs ---------------------------------------------------------


def check_method(method: str) -> None:
    """Only cosine similarity is defined for the similarity job."""
    if method != "cos":
        raise ValueError(f"unknown similarity method {method!r}; only 'cos' is defined")


def check_counts(num, top_n) -> tuple[int, int]:
    """The recommendation job takes exactly two integers: num (neighbours) and topN."""
    for name, v in (("num", num), ("topN", top_n)):
        if isinstance(v, bool) or not isinstance(v, int):
            raise ValueError(f"{name} must be an integer, got {v!r}")
    return num, top_n


def similarity_job(
    pref_lines: DataFrame, output: str, method: str = "cos", inputs: Iterable[str] = ()
) -> DataFrame:
    """Cosine similarities of the preference lines, written as text to ``output``.

    The method is checked before anything is read or written; ``output`` must
    not overlap an input path. Returns the written folder read back.
    """
    check_method(method)
    inputs = list(inputs)
    check_output_path(output, inputs)
    sims = sim.cosine_similarity(parse_preferences(pref_lines))
    version = write_similarity_text(sims, output, inputs)
    return parse_similarities(read_text_lines(pref_lines.sparkSession, version))


def recommendation_job(
    pref_lines: DataFrame,
    sim_lines: DataFrame,
    output: str,
    num: int = 5000,
    top_n: int = 20,
    inputs: Iterable[str] = (),
) -> DataFrame:
    """Each device's top ``top_n`` unseen articles, written as text to ``output``.

    ``num`` is accepted for compatibility with the job's two arguments; scoring
    uses every related article, as the job always has. Returns the rows with
    their rank, from a Parquet copy written beside the text output.
    """
    num, top_n = check_counts(num, top_n)
    inputs = list(inputs)
    check_output_path(output, inputs)
    recs = rec.recommend(parse_preferences(pref_lines), parse_similarities(sim_lines), top_n)
    ranked = materialize(recs, "recommendations")
    write_recommendation_text(ranked, output, inputs)
    return ranked


# -- stores --------------------------------------------------------------------


def day_range(first: str, last: str, add_days: int = 0) -> list[str]:
    """All days (yyyyMMdd) from ``first``, moved by some days, to ``last``."""
    d0 = date(int(first[:4]), int(first[4:6]), int(first[6:])) + timedelta(days=add_days)
    d1 = date(int(last[:4]), int(last[4:6]), int(last[6:]))
    return [(d0 + timedelta(days=i)).strftime("%Y%m%d") for i in range((d1 - d0).days + 1)]


def _read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


COUNT_SCHEMA = "user_id STRING, item_id STRING, reads BIGINT, day STRING, run STRING"


def new_run() -> str:
    """A name for one write to a store; names sort in time order."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def add_days(rows: DataFrame, store: str, days: Sequence[str]) -> None:
    """Add the rows of ``days`` to a day store as those days' newest run.

    Nothing is removed: readers take each day's newest run. Every day gets a
    row without other values too, so that a day that has become empty replaces
    its earlier rows, and a quiet day counts as written.
    """
    marks = rows.sparkSession.createDataFrame([(d,) for d in days], "day string")
    marked = rows.unionByName(marks, allowMissingColumns=True).withColumn("run", F.lit(new_run()))
    marked.write.mode("append").partitionBy("day", "run").parquet(store)


def newest_days(spark: SparkSession, store: str, schema: str, key: str) -> DataFrame:
    """The rows of each day's newest run; ``key`` is null only in the rows that mark a day."""
    stored = spark.read.schema(schema).parquet(store)
    newest = stored.groupBy("day").agg(F.max("run").alias("run"))
    return stored.where(F.col(key).isNotNull()).join(newest, ["day", "run"], "left_semi").drop("run")


def daily_read_counts(log: DataFrame, days: Sequence[str]) -> DataFrame:
    """Usable distinct reads per (day, device, article) for the given UTC days."""
    span = (F.col("epoch_s") >= day_start(min(days))) & (F.col("epoch_s") < day_start(max(days), 1))
    reads = rl.usable_reads(log.where(span)).withColumn("day", utc_day_key(F.col("epoch_s")))
    return (
        reads.where(F.col("day").isin(list(days)))
        .groupBy("user_id", F.col("article_id").alias("item_id"), "day")
        .agg(F.count(F.lit(1)).alias("reads"))
    )


def merge_days(log: DataFrame, store: str, days: Sequence[str]) -> None:
    """Merge the counts of ``days`` into the store in one pass over the log.

    The days replace what the store held for them once the write has ended.
    Rerunning a day therefore never double counts.
    """
    if days:
        add_days(daily_read_counts(log, days), store, days)


def merged_days(spark: SparkSession, store: str) -> set[str]:
    """Days already merged into the store (a short list, one entry per day)."""
    df = _read_or_none(spark, store, COUNT_SCHEMA)
    if df is None:
        return set()
    return {r[0] for r in df.select("day").distinct().collect()}


def stored_preferences(spark: SparkSession, store: str) -> DataFrame:
    """The store as preferences: total reads per (device, article) and the latest day."""
    return (
        newest_days(spark, store, COUNT_SCHEMA, "user_id")
        .groupBy("user_id", "item_id")
        .agg(F.sum("reads").cast("double").alias("pref"), F.max("day").alias("last_day"))
    )


def preference_upsert_run(log: DataFrame, store: str, first_day: str, last_day: str) -> DataFrame:
    """Merge every day from ``first_day`` to ``last_day`` not yet in the store.

    After a failure, the next run merges the days that are still missing.
    """
    spark = log.sparkSession
    done = merged_days(spark, store)
    merge_days(log, store, [d for d in day_range(first_day, last_day) if d not in done])
    return stored_preferences(spark, store)


RECOMMENDATION_SCHEMA = "user_id STRING, item_id STRING, score DOUBLE, rank INT, run STRING"


def refresh_recommendations(fresh: DataFrame, store: str) -> None:
    """Update a stored recommendation table: users in ``fresh`` get exactly those rows, all others keep theirs."""
    fresh.withColumn("run", F.lit(new_run())).write.mode("append").partitionBy("run").parquet(store)


def stored_recommendations(spark: SparkSession, store: str) -> DataFrame:
    """The stored table: each user's rows from the newest run that has any."""
    rows = spark.read.schema(RECOMMENDATION_SCHEMA).parquet(store)
    newest = rows.groupBy("user_id").agg(F.max("run").alias("run"))
    return rows.join(newest, ["user_id", "run"], "left_semi").drop("run")


def similarity_snapshots(
    log: DataFrame, first_day: str, last_day: str, lookback: int
) -> DataFrame:
    """Cosine similarities per as-of day over the ``lookback`` days before it.

    Each usable distinct read is copied to the as-of days whose window holds
    it (at most ``lookback`` copies), and the similarity runs once over all
    snapshots with the day as an extra key, instead of once per day.
    """
    first = F.to_date(F.lit(first_day), "yyyyMMdd")
    last = F.to_date(F.lit(last_day), "yyyyMMdd")
    d = utc_day(F.col("epoch_s"))
    span = (F.col("epoch_s") >= day_start(first_day, -lookback)) & (F.col("epoch_s") < day_start(last_day))
    reads = rl.usable_reads(log.where(span)).select(
        "user_id", "article_id", F.explode(F.sequence(F.date_add(d, 1), F.date_add(d, lookback))).alias("as_of")
    )
    reads = reads.where((F.col("as_of") >= first) & (F.col("as_of") <= last))
    prefs = rl.count_preferences(reads, by=["as_of"])
    sims = sim.cosine_similarity(prefs, by=["as_of"])
    return sims.select(day_key(F.col("as_of")).alias("day"), "item_a", "item_b", "similarity")


SNAPSHOT_SCHEMA = "item_a STRING, item_b STRING, similarity DOUBLE, day STRING, run STRING"


def write_snapshots(snapshots: DataFrame, path: str, first_day: str, last_day: str) -> None:
    """Write the snapshots of some days; a rerun replaces those days only, also where a day is now empty."""
    add_days(snapshots, path, day_range(first_day, last_day))


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The newest snapshot of each day: day, item_a, item_b, similarity."""
    return newest_days(spark, path, SNAPSHOT_SCHEMA, "item_a").select("day", "item_a", "item_b", "similarity")


def hit_rate(recs: DataFrame, test_reads: DataFrame) -> DataFrame:
    """Per recommended user: recommendations, hits among later reads, hit rate."""
    held_out = test_reads.select("user_id", F.col("article_id").alias("item_id")).distinct()
    hits = recs.join(held_out.withColumn("_hit", F.lit(1)), ["user_id", "item_id"], "left")
    return hits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("recommended"),
        F.count("_hit").alias("hits"),
    ).select("user_id", "recommended", "hits", (F.col("hits") / F.col("recommended")).alias("hit_rate"))


def table_changes(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The rows to insert, update and delete in ``stored`` recommendations so that they become ``fresh``.

    Scores are compared to 9 decimals. ``score`` and ``rank`` are the fresh ones, null for a delete.
    """
    keys = ["user_id", "item_id"]
    old = stored.select(*keys, F.round("score", 9).alias("_score"), F.col("rank").alias("_rank"))
    both = old.join(fresh.select(*keys, F.round("score", 9).alias("score"), "rank"), keys, "full")
    change = (
        F.when(F.col("_rank").isNull(), "insert")
        .when(F.col("rank").isNull(), "delete")
        .when((F.col("score") != F.col("_score")) | (F.col("rank") != F.col("_rank")), "update")
    )
    return both.select(*keys, change.alias("change"), "score", "rank").where(F.col("change").isNotNull())


# -- (spark, data_dir) queries -------------------------------------------------


def similarity_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The similarity job on the preference lines, written as text and read back."""
    return similarity_job(table(spark, data_dir, "pref_lines"), new_path(spark, "similarities"))


def recommendation_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommendation job with num=5000 and topN=20; rows with rank."""
    return recommendation_job(
        table(spark, data_dir, "pref_lines"),
        table(spark, data_dir, "related_lines"),
        new_path(spark, "recommendations-text"),
        5000,
        20,
    )


def similarity_then_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both jobs in turn: the recommendations read the similarity folder just written."""
    lines = table(spark, data_dir, "pref_lines")
    sim_dir = new_path(spark, "similarities")
    similarity_job(lines, sim_dir)
    return recommendation_job(
        lines, read_text_lines(spark, sim_dir), new_path(spark, "recommendations-text"), 5000, 20, [sim_dir]
    )


def write_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarities written as tab-separated text and read back."""
    from itemflow.sources.sinks import write_similarities as write

    prefs = parse_preferences(table(spark, data_dir, "pref_lines"))
    return write(sim.cosine_similarity(prefs), new_path(spark, "similarities"))


def write_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations written as tab-separated text without rank, read back."""
    from itemflow.sources.sinks import read_recommendation_text

    recs = rec.recommend(
        parse_preferences(table(spark, data_dir, "pref_lines")),
        parse_similarities(table(spark, data_dir, "related_lines")),
        20,
    )
    version = write_recommendation_text(recs, new_path(spark, "recommendations-text"))
    return read_recommendation_text(spark, version)


def delete_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation rows naming no taken-down article, written as a new table."""
    recs = recommendation_job_query(spark, data_dir)
    removed = table(spark, data_dir, "takedowns").select(F.col("article_id").alias("item_id"))
    return materialize(recs.join(removed, "item_id", "left_anti").select(*recs.columns), "recommendations-kept")


def log_recommendations(log: DataFrame, top_n: int = 20, neighbors: int | None = 5000) -> DataFrame:
    """Raw log -> preferences -> cosine -> top N; preferences, similarities and results written."""
    prefs = materialize(rl.log_preferences(log), "log-preferences")
    sims = materialize(sim.cosine_similarity(prefs), "log-similarities")
    return materialize(rec.recommend(prefs, sims, top_n, neighbors=neighbors), "log-recommendations")


def read_log_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's top 20 unseen articles from its reads, 5000 neighbours per article."""
    return log_recommendations(table(spark, data_dir, "read_log"))


HOLDOUT_CUTOFF = "2024-04-23 00:00:00"


def holdout_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend from reads before the cut-off; count hits among later reads."""
    log = table(spark, data_dir, "read_log")
    cut = epoch_of(HOLDOUT_CUTOFF)
    recs = log_recommendations(log.where(F.col("epoch_s") < cut))
    later = rl.usable_reads(log.where(F.col("epoch_s") >= cut))
    return hit_rate(recs, later)


def daily_similarity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity snapshots for 2024-04-08 .. 2024-04-30, each over the 7 days before."""
    path = new_path(spark, "similarity-snapshots")
    write_snapshots(similarity_snapshots(table(spark, data_dir, "read_log"), "20240408", "20240430", 7), path, "20240408", "20240430")
    return read_snapshots(spark, path)


def preference_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preference store after merging every April 2024 day."""
    return preference_upsert_run(
        table(spark, data_dir, "read_log"), new_path(spark, "preference-store"), "20240401", "20240430"
    )


UPSERT_CUTOFF = "2024-04-16 00:00:00"


def recommendation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored table from reads before 2024-04-16, refreshed by a run over all reads."""
    log = table(spark, data_dir, "read_log")
    related = parse_similarities(table(spark, data_dir, "related_lines"))
    early = materialize(rl.log_preferences(log.where(F.col("epoch_s") < epoch_of(UPSERT_CUTOFF))), "log-preferences")
    store = new_path(spark, "recommendation-table")
    refresh_recommendations(rec.recommend(early, related, 20), store)
    refresh_recommendations(rec.recommend(materialize(rl.log_preferences(log), "log-preferences"), related, 20), store)
    return stored_recommendations(spark, store)


def recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a serving database must change when the reads received on 2024-04-30 have come in."""
    log = table(spark, data_dir, "read_log")
    related = parse_similarities(table(spark, data_dir, "related_lines"))
    stored, fresh = (
        rec.recommend(materialize(rl.log_preferences(log.where(F.col("recv_ts") < F.lit(limit).cast("timestamp"))), "log-preferences"), related, 20)
        for limit in ("2024-04-30T00:00:00Z", "2024-05-01T00:00:00Z")
    )
    return table_changes(stored, fresh)
