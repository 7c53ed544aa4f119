"""Exact duplicates by progressive refinement, in DataFrame operations only.

Texts are compared by length first, then by a hash of their first bytes, then
by the SHA-256 of the whole text. Only rows that still share their group with
another row enter the next, more expensive grouping. Every grouping is a
pre-aggregated count, so a text copied into a third of all rows costs one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.llm.common import text_of
from itemflow.workspace import materialize


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_bytes: int = 512) -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Columns: doc_id, keep_id (largest id of the group), group_size, kept,
    text_sha256, n_bytes. Texts are equal when their bytes are; a null text
    counts as empty, so null and empty texts form one group. Rows repeated with
    their id are all reported, count separately in group_size and are all
    marked as kept if their id is the largest. A null id is the smallest id.
    An empty table gives an empty result; other columns are ignored.
    """
    text = text_of(text_col)
    # Texts are read once. What is shuffled from here on is a few dozen bytes a row.
    rows = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.octet_length(text).cast("long").alias("n_bytes"),
            F.xxhash64(F.substring(F.encode(text, "UTF-8"), 1, prefix_bytes)).alias("prefix_hash"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        ),
        "exact-dedup-rows",
    )
    shared = F.col("n") > 1
    lengths = rows.groupBy("n_bytes").agg(F.count("*").alias("n")).filter(shared).select("n_bytes")
    by_length = rows.join(lengths, "n_bytes", "left_semi")
    prefixes = by_length.groupBy("n_bytes", "prefix_hash").agg(F.count("*").alias("n")).filter(shared).drop("n")
    by_prefix = rows.join(prefixes, ["n_bytes", "prefix_hash"], "left_semi")
    groups = (
        by_prefix.groupBy("digest")
        .agg(F.count("*").alias("n"), F.max("doc_id").alias("last_id"))
        .filter(shared)
    )
    return rows.join(groups, "digest", "left").select(
        "doc_id",
        F.coalesce("last_id", "doc_id").alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("last_id", "doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "n_bytes",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one for each distinct text.

    Of rows repeated with id and text, one stays.
    """
    row = lambda digest, id_: F.concat(digest, F.coalesce(F.concat(F.lit(" "), id_.cast("string")), F.lit("")))
    kept = exact_duplicates(docs, id_col, text_col).filter("kept").select(row(F.col("text_sha256"), F.col("doc_id")).alias("__row")).distinct()
    marked = docs.withColumn("__row", row(F.sha2(text_of(text_col), 256), F.col(id_col)))
    # The join and what follows it need the rows by the same key, so each text moves once.
    return marked.join(kept.hint("merge"), "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
