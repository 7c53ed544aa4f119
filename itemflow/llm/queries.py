"""The corpus operators applied to the tables of a data folder.

Each function takes the session and the folder and returns its result for the
whole table. Tokenizer files are found in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.llm import (
    alignment,
    exact_dedup,
    html_text,
    license_texts,
    mixing,
    ngram_join,
    packing,
    phrase_dedup,
    ranked_search,
    search,
    suffix_dedup,
    toxicity,
    url_templates,
)
from itemflow.llm.url_templates import Rule
from itemflow.workspace import table

URL_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of the sources by weight 5, 2, 1 takes."""
    return mixing.mix_sources(table(spark, data_dir, "documents"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 400-byte strings that occur more than once."""
    return suffix_dedup.repeated_substrings(table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is."""
    return toxicity.score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of at most 2048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file())


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 35-word sequences that occur more than once."""
    return phrase_dedup.repeated_phrases(table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all documents for every hundredth document."""
    docs = table(spark, data_dir, "documents")
    return search.top_documents(docs, docs.filter("doc_id % 100 = 0").select(F.col("doc_id").alias("query_id"), "text"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 percent of their five-word shingles."""
    return ngram_join.near_duplicates(table(spark, data_dir, "documents"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are a known licence, or that name one in a line of its own."""
    return license_texts.find_licenses(table(spark, data_dir, "documents"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep by their address."""
    return url_templates.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each document."""
    return alignment.align_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    return html_text.main_texts(table(spark, data_dir, "pages"))
