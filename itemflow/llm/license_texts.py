"""Find known licences by the digest of their canonical text.

Case, punctuation, white space, copyright lines and equivalent spellings are
normalised away; what is left of an entire text, or of an entire line, is
looked up by digest in a small table of known licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.llm.common import text_of
from itemflow.llm.license_library import EQUIVALENT_WORDS, KNOWN_TEXTS
from itemflow.workspace import materialize

#: A line that begins with a copyright notice: the sign or word with a year or placeholder for one.
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:copyright\b(?=[^\n]*(?:\(c\)|©|[0-9]{4}))[^\n]*|(?:\(c\)|©)[^\p{L}\p{N}\n]*(?:copyright\b[^\p{L}\p{N}\n]*)?(?:[0-9]{4}|year|yyyy)[^\n]*|all rights reserved\b)"
)


def _lines(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), r"\r\n?", "\n")


def canonical(text: Column, notices: bool = False) -> Column:
    """The text with everything removed that licence copies differ in; lines stay apart.

    Words are separated by one space and lines by line feeds. With ``notices``, copyright notices stay.
    """
    t = _lines(text)
    t = t if notices else F.regexp_replace(t, _COPYRIGHT_LINE, "")
    t = F.regexp_replace(t, r"[^\p{L}\p{N}\n]+", " ")
    # One pass finds the words that have another spelling; few texts hold any.
    spelled = t
    for other, usual in EQUIVALENT_WORDS:
        spelled = F.regexp_replace(spelled, rf"\b{other}\b", usual)
    return F.when(t.rlike(r"\b(?:" + "|".join(a for a, _ in EQUIVALENT_WORDS) + r")\b"), spelled).otherwise(t)


def _digest(canonical_text: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(canonical_text, r"[ \n]+", " ")), 256)


def known_digests(spark: SparkSession, known: list[tuple[str, str]] = KNOWN_TEXTS) -> DataFrame:
    """Two rows per known text, without and with its copyright notices: license_id, digest.

    The size is that of ``known``, not of the data.
    """
    rows = spark.createDataFrame(known, "license_id string, text string")
    digests = F.explode(F.array(_digest(canonical(F.col("text"))), _digest(canonical(F.col("text"), notices=True))))
    return rows.select("license_id", digests.alias("digest")).groupBy("digest").agg(F.min("license_id").alias("license_id"))


def find_licenses(docs: DataFrame, known: list[tuple[str, str]] = KNOWN_TEXTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the licence its entire text is, and those its entire lines name.

    Columns: doc_id, text_digest, license_id (null unless the whole text is a
    known licence), notice_ids (sorted distinct ids of lines that are known
    notices, empty if none). A copyright line can name anyone, so a text is looked
    up without such lines. Where other line breaks have put more words on that line,
    it is found with them, if the notice is the licence's own. Null and empty texts
    match nothing. Repeated rows are each reported; other columns are ignored.
    """
    # As many rows as there are known texts.
    table = materialize(known_digests(docs.sparkSession, known), "known-licenses")
    ids = [F.lit(x) for row in table.collect() for x in (row["digest"], row["license_id"])]
    notice = lambda line: F.try_element_at(F.create_map(*ids), _digest(line)) if ids else F.lit(None).cast("string")
    text = text_of(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), canonical(text).alias("canon"), F.when(_lines(text).rlike(_COPYRIGHT_LINE), canonical(text, notices=True)).alias("noted"))
    lines = F.filter(F.split("canon", "\n"), lambda x: F.length(F.trim(x)) > 0)
    rows = rows.select(
        "doc_id",
        _digest(F.col("canon")).alias("text_digest"),
        _digest(F.col("noted")).alias("noted_digest"),
        F.array_sort(F.array_distinct(F.filter(F.transform(lines, notice), lambda x: x.isNotNull()))).alias("notice_ids"),
    )
    plain, noted = (table.select(F.col("digest").alias(d), F.col("license_id").alias(i)) for d, i in (("text_digest", "plain_id"), ("noted_digest", "noted_id")))
    found = rows.join(F.broadcast(plain), "text_digest", "left").join(F.broadcast(noted), "noted_digest", "left")
    return found.select("doc_id", "text_digest", F.coalesce("plain_id", "noted_id").alias("license_id"), "notice_ids")
