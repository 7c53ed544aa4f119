"""Exact ranking of documents for a set of items, by search over intervals of documents.

Documents are read in runs. For each run the items' terms get posting lists with a
range-maximum table, which tells the posting of highest impact in any stretch of a
list. The sum of these maxima bounds every score in an interval of documents. The
interval with the highest bound is opened first: its maximum-impact document is
scored and cuts it in two. The search ends when no bound reaches the k-th score.

Scores are integers and the same on every machine. They use the statistics of the
whole corpus, so the best of all runs are exactly the best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemflow.llm.common import text_of
from itemflow.llm.search import term_counts

#: What the query over the benchmark items returns, in DuckDB's SQL.
BENCHMARK_MATCHES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents
), counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counts, corpus GROUP BY term, docs
), asked AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM (SELECT DISTINCT item_id, text FROM benchmark)
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // terms))))::BIGINT AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def _statistics(asked: np.ndarray):
    """Counts of a batch: documents with terms and all their terms under term null, and documents per asked term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = total = 0
        found = np.zeros(len(asked) + 1, np.int64)
        for batch in batches:
            for _, text, terms, counts in term_counts(batch.column(0)):
                docs, total = docs + len(np.unique(text)), total + int(counts.sum())
                found += np.bincount(_places(asked, terms), minlength=len(found))
        some = np.flatnonzero(found[:-1])
        term = pa.array([None, *some.tolist()], pa.int64())
        yield pa.RecordBatch.from_arrays([term, pa.array([docs, *found[some].tolist()]), pa.array([total, *[0] * len(some)])], names=["term", "docs", "total"])

    return count


def _places(asked: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Index of each term among the asked ones, or their number where it isn't one."""
    if not len(asked):
        return np.zeros(len(terms), np.int64)
    at = np.minimum(np.searchsorted(asked, terms), len(asked) - 1)
    return np.where(asked[at] == terms, at, len(asked))


class Postings:
    """Posting lists of a run of documents, with the place of the highest impact in any range."""

    def __init__(self, n_docs: int, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        order = np.lexsort((doc, term))
        self.n_docs, self.doc, self.impact = n_docs, doc[order], impact[order]
        self.key = term[order] * n_docs + self.doc
        self.first = np.searchsorted(term[order], np.arange(n_terms + 1))
        longest = int(np.diff(self.first).max(initial=1))
        self.best = np.zeros((max(longest.bit_length(), 1), len(doc)), np.int32)
        self.best[0] = np.arange(len(doc))
        for level in range(1, len(self.best)):
            step, n = 1 << (level - 1), len(doc) - (1 << level) + 1
            left, right = self.best[level - 1, :n], self.best[level - 1, step : step + n]
            self.best[level, :n] = np.where(self.impact[right] > self.impact[left], right, left)

    def highest(self, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and impact of the best posting in each range [begin, end); impact 0 where it is empty."""
        size = end - begin
        level = np.frexp(np.maximum(size, 1))[1] - 1
        left = self.best[level, np.minimum(begin, len(self.doc) - 1)]
        right = self.best[level, np.maximum(end - (1 << level), 0)]
        place = np.where(self.impact[right] > self.impact[left], right, left)
        return place, np.where(size > 0, self.impact[place], 0)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int = 1, width: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Documents (numbers in the run) and scores that include all of the k best with at least ``least``."""
        begin, end = self.first[terms][None], self.first[terms + 1][None]
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        place, high = self.highest(begin, end)
        bound = (high * weights).sum(1)
        while True:
            live = np.flatnonzero(bound >= least)
            if not len(live):
                return docs, scores
            # The intervals with the highest bounds are opened, some at a time; the others wait.
            if len(live) > width:
                live = live[np.argpartition(-bound[live], width)]
            now, later = live[:width], live[width:]
            from_, to, top = begin[now], end[now], (high[now] * weights).argmax(1)
            middle = self.doc[place[now, top]]
            at = np.searchsorted(self.key, terms * self.n_docs + middle[:, None])
            hit = (at < to) & (self.doc[np.minimum(at, len(self.doc) - 1)] == middle[:, None])
            score = (np.where(hit, self.impact[np.minimum(at, len(self.doc) - 1)], 0) * weights).sum(1)
            docs, scores = np.append(docs, middle), np.append(scores, score)
            if len(scores) >= k:
                keep = np.flatnonzero(scores >= max(least, np.partition(scores, -k)[-k]))
                docs, scores = docs[keep], scores[keep]
                least = max(least, int(np.partition(scores, -k)[-k])) if len(scores) >= k else least
            left, right = np.concatenate([from_, at + hit]), np.concatenate([at, to])
            new_place, new_high = self.highest(left, right)
            begin, end = np.concatenate([begin[later], left]), np.concatenate([end[later], right])
            place, high = np.concatenate([place[later], new_place]), np.concatenate([high[later], new_high])
            bound = np.append(bound[later], (new_high * weights).sum(1))


def _rank(asked: np.ndarray, items: list[tuple[int, np.ndarray, np.ndarray]], docs: int, total: int, k: int, run_bytes: int):
    """Search runs of documents for all items; ``items``: number, places of the terms among ``asked``, weights."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The best documents of earlier runs of this task set the score to reach.
        best = {number: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for number, *_ in items}
        held: list[tuple[np.ndarray, ...]] = []
        ids: list[np.ndarray] = []

        def finish() -> None:
            doc, term, impact = (np.concatenate(x) for x in zip(*held))
            run = np.concatenate(ids)
            if len(doc):
                postings = Postings(len(run), doc, term, impact, len(asked))
                for number, terms, weights in items:
                    old_ids, old = best[number]
                    least = int(old[-1]) if len(old) == k else 1
                    found, scores = postings.search(terms, weights, k, least)
                    all_ids, scores = np.append(old_ids, run[found]), np.append(old, scores)
                    order = np.lexsort((all_ids, -scores))[:k]
                    best[number] = all_ids[order], scores[order]
            held.clear()
            ids.clear()

        size = n = 0
        for batch in batches:
            # Documents without an id count in the corpus but can't be returned.
            batch = batch.filter(batch.column(0).is_valid())
            for start in range(0, batch.num_rows, 256):
                some = batch.slice(start, 256)
                for first, text, terms, counts in term_counts(some.column(1)):
                    length = np.bincount(text, counts).astype(np.int64)
                    m = 25 + (75 * length * docs) // total
                    place = _places(asked, terms)
                    known = place < len(asked)
                    text, place, tf = text[known], place[known], counts[known].astype(np.int64)
                    held.append((text + first + n, place, (1_000_000_000 * tf) // (1000 * tf + 8 * m[text])))
                ids.append(some.column(0).to_numpy())
                size, n = size + some.column(1).nbytes, n + some.num_rows
                if size >= run_bytes:
                    finish()
                    size = n = 0
        if held:
            finish()
        rows = [(number, *pair) for number, found in best.items() for pair in zip(*(x.tolist() for x in found))]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["item", "doc_id", "score"])

    return rank


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    run_bytes: int = 8_000_000,
    block_bytes: int = 4_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The k documents with the highest scores for each item: the item's id, rank, doc_id, score.

    Terms are runs of letters and digits, A-Z in lower case; every non-ASCII character
    is a letter. Scores are BM25 (k1 0.8, b 0.75) in whole numbers; a term counts as often
    as the item holds it. Equal scores go by the smaller id; documents with score 0 are not returned,
    so an item without terms has no rows. Null texts have no terms. Documents without
    id count in the statistics only; repeated rows are ranked separately. Equal items
    (id and text) are answered once, items that share an id each for themselves.
    Empty tables give an empty result; other columns are ignored.

    Items are taken in blocks of about ``block_bytes`` of text, which travel to all
    tasks; documents are read twice for each block. Terms are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text"))
    asked = items.select(F.col(item_col).alias("id"), text_of(item_text_col).alias("text")).distinct()
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    item_type = items.schema[item_col].dataType.simpleString()
    results = []
    for block in range(blocks):
        some = asked.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        held = [(text + first, terms, counts) for first, text, terms, counts in term_counts(pa.array([r["text"] for r in some], pa.string()))]
        of, terms, uses = (np.concatenate(x) for x in zip(*held)) if held else (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
        known = np.unique(terms)
        counted = rows.select("text").mapInArrow(_statistics(known), "term long, docs long, total long")
        found = {r["term"]: r for r in counted.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("total").alias("total")).collect()}
        n, total = (found[None]["docs"], found[None]["total"]) if None in found else (0, 0)
        weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * found[t]["docs"] + 1))) if t in found else 0 for t in range(len(known))], np.int64)
        place = np.searchsorted(known, terms)
        queries = []
        for i in range(len(some)):
            mine = np.flatnonzero((of == i) & (weight[place] > 0))
            if len(mine):
                queries.append((i, place[mine], weight[place[mine]] * uses[mine]))
        if queries:
            hits = rows.mapInArrow(_rank(known, queries, n, total, k, run_bytes), "item long, doc_id long, score long")
            names = spark.createDataFrame([(i, some[i]["id"]) for i, *_ in queries], f"item long, {item_col} {item_type}")
            best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
            top = hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            results.append(top.join(names, "item").select(item_col, "rank", "doc_id", "score"))
    if not results:
        return spark.createDataFrame([], f"{item_col} {item_type}, rank int, doc_id long, score long")
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out
