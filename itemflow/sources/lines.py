"""Readers for the headerless delimited text files the jobs exchange.

A preference file holds ``user <U+0001> item <U+0001> preference`` lines; a
similarity file holds ``item <TAB> item <TAB> similarity`` lines. Both readers
take a DataFrame with one string column of lines, so the same parsing serves
text folders (any codec Hadoop knows, chosen by file extension), Parquet
columns and streams. Ids are kept verbatim; only the number is trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.functions.text import parse_number, split_fields

PREF_DELIMITER = "\u0001"
SIM_DELIMITER = "\t"


VERSION_PREFIX = "v="


def result_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the finished result versions (``v=...`` sub-folders) under ``path``, oldest first.

    A version is finished once Spark has marked its write as successful.
    """
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
    done = lambda n: fs.exists(sc._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{n}/_SUCCESS"))
    return sorted(n for n in names if n.startswith(VERSION_PREFIX) and done(n))


def current_path(spark: SparkSession, path: str) -> str:
    """The newest result version under ``path``, or ``path`` itself when it has none."""
    versions = result_versions(spark, path)
    return f"{path.rstrip('/')}/{versions[-1]}" if versions else path


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of a text file or folder as a ``line`` column (compressed files included).

    A result folder written by the text sinks is read at its newest version.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text([current_path(spark, p) for p in paths]).withColumnRenamed("value", "line")


def split_lines(lines: DataFrame, delimiter: str, line_col: str = "line") -> DataFrame:
    """Every line with its fields: line, field_count, f1, f2, value (the typed third field)."""
    fields = split_fields(F.col(line_col), delimiter)
    return lines.select(
        F.col(line_col).alias("line"),
        F.size(fields).cast("int").alias("field_count"),
        F.get(fields, 0).alias("f1"),
        F.get(fields, 1).alias("f2"),
        parse_number(F.get(fields, 2)).alias("value"),
    )


def _kept(lines: DataFrame, delimiter: str, line_col: str) -> DataFrame:
    s = split_lines(lines, delimiter, line_col)
    return s.where((F.col("field_count") >= 3) & F.col("value").isNotNull())


def parse_preferences(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed (user_id, item_id, pref) rows of the well-formed preference lines.

    Lines with fewer than three fields or a non-numeric third field are dropped;
    repeats are kept.
    """
    return _kept(lines, PREF_DELIMITER, line_col).select(
        F.col("f1").alias("user_id"), F.col("f2").alias("item_id"), F.col("value").alias("pref")
    )


def parse_similarities(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed (item_a, item_b, similarity) rows of the well-formed similarity lines."""
    return _kept(lines, SIM_DELIMITER, line_col).select(
        F.col("f1").alias("item_a"), F.col("f2").alias("item_b"), F.col("value").alias("similarity")
    )


def inspect_similarity_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every similarity line with its field count, ids and typed similarity (null if absent or bad)."""
    return split_lines(lines, SIM_DELIMITER, line_col).select(
        "line",
        "field_count",
        F.col("f1").alias("item_a"),
        F.col("f2").alias("item_b"),
        F.col("value").alias("similarity"),
    )


def preference_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The preference lines the reader drops, with reason 'fields' or 'number'."""
    s = split_lines(lines, PREF_DELIMITER, line_col)
    return s.where((F.col("field_count") < 3) | F.col("value").isNull()).select(
        "line", F.when(F.col("field_count") < 3, "fields").otherwise("number").alias("reason")
    )


def read_preferences(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Typed preferences from a U+0001-delimited text file or folder."""
    return parse_preferences(read_text_lines(spark, path))


def read_similarities(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Typed similarities from a tab-delimited text file or folder."""
    return parse_similarities(read_text_lines(spark, path))


def read_preferences_by_codec(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Typed preferences from text folders stored with different compression codecs.

    ``folders`` maps a codec name to its folder; Hadoop picks the codec of each
    file from its extension (.gz, .bz2, .deflate, .snappy). Output: codec,
    user_id, item_id, pref.
    """
    parts = [
        read_preferences(spark, path).select(F.lit(codec).alias("codec"), "user_id", "item_id", "pref")
        for codec, path in folders.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
