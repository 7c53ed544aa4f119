"""Exact top-k search by BM25 over an inverted index with block maxima.

Documents are dealt to shards, and each shard is indexed in one task. Queries pass
by in batches. What the most common terms add to every document is a matrix
product for a whole batch. Postings of all other terms are grouped into
blocks of neighbouring documents with the highest contribution in each; only
those blocks are read whose maxima can still lift a document to the k-th score.
Scores use the statistics of the whole corpus, so the best of all shards are
exactly the best.

Every shard meets every query, so queries travel as short term numbers; what a
term is and weighs goes to each shard once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemflow.llm.common import text_of
from itemflow.llm.hashing import runs, text_bytes, word_hashes, words
from itemflow.workspace import materialize

_BREAKS = np.array([not (c >= 128 or chr(c).isalnum()) for c in range(256)])
_FOLD = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
BLOCK = 16

# Up to so many terms, each in at least one of so many documents, are scored by matrix product, for so many queries at a time.
# Other terms are read for fewer queries at a time, so that the work stays in the processor's cache.
COMMON, COMMON_IN, QUERIES, AT_ONCE = 512, 16, 64, 8

# Documents are put in order by which of so many of the most common terms they hold.
ALIKE = 24


def term_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts from ``first`` on: text in the run, term and count of each distinct term of each text."""
    data, offsets = text_bytes(texts)
    for a, b in runs(offsets, 1 << 20):
        part = _FOLD[data[offsets[a] : offsets[b]]]
        starts, ends, begin = words(part, offsets[a : b + 1] - offsets[a], _BREAKS)
        terms, text = word_hashes(part, starts, ends), np.repeat(np.arange(b - a), np.diff(begin))
        order = np.lexsort((terms, text))
        terms, text = terms[order], text[order]
        new = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (text[1:] != text[:-1]))[: len(terms)])
        yield a, text[new], terms[new], np.diff(np.append(new, len(terms)))


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [t for _, _, t, _ in term_counts(batch.column(0))]
        terms, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], names=["term", "n"])


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, text, terms, counts in term_counts(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text + first)), pa.array(terms.view(np.int64)), pa.array(counts)], names=["query_id", "term", "uses"]
            )


def _spread(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All indices of the ranges [begin, end), one range after the other."""
    n = end - begin
    return np.arange(n.sum()) + np.repeat(begin - (np.cumsum(n) - n), n)


class Index:
    """Postings of one shard by term number, and by block within a term.

    Only terms that queries hold are kept. Terms are numbered by falling frequency; the first ``common`` make up a matrix.
    """

    def __init__(self, terms: np.ndarray, numbers: np.ndarray, idf: np.ndarray, common: int, mean_length: float, k1: float, b: float):
        order = np.argsort(terms)
        self.terms, self.numbers, self.idf, self.common = terms[order], numbers[order], np.zeros(len(terms)), common
        self.idf[numbers] = idf
        self.mean_length, self.k1, self.b = mean_length, k1, b
        self.ids, self.parts, self.size = [np.zeros(0, np.int64)], [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0))], 0

    def add(self, ids: np.ndarray, texts: pa.Array) -> None:
        for first, text, terms, count in term_counts(texts):
            length = np.bincount(text, count)
            gain = count * (self.k1 + 1) / (count + self.k1 * (1 - self.b + self.b * length[text] / self.mean_length))
            place = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
            known = self.terms[place] == terms if len(self.terms) else np.zeros(len(terms), bool)
            self.parts.append((self.numbers[place[known]], (text[known] + first + self.size).astype(np.int32), gain[known]))
        self.ids.append(ids)
        self.size += len(ids)

    def close(self) -> None:
        """Build the matrix and the blocks, once all documents are in."""
        self.ids, self.blocks = np.concatenate(self.ids), -(-self.size // BLOCK)
        term, doc, gain = (np.concatenate(x) for x in zip(*self.parts))
        # Documents with the same common terms, such as those of one language, become neighbours.
        near = np.zeros((min(self.common, ALIKE), self.size), bool)
        near[term[term < len(near)], doc[term < len(near)]] = True
        order = np.lexsort(near[::-1]) if len(near) else np.arange(self.size)
        place = np.empty(self.size, np.int32)
        place[order] = np.arange(self.size)
        self.ids, doc = self.ids[order], place[doc]
        self.parts, often = [], term < self.common
        self.matrix = np.zeros((self.common, self.blocks * BLOCK))
        self.matrix[term[often], doc[often]] = gain[often]
        term, doc, gain = term[~often], doc[~often], gain[~often]
        order = np.lexsort((doc, term))
        term, self.doc, self.gain = term[order], doc[order], gain[order]
        change = np.append(True, (term[1:] != term[:-1]) | (self.doc[1:] // BLOCK != self.doc[:-1] // BLOCK))[: len(term)]
        at = np.flatnonzero(change)
        self.most = np.maximum.reduceat(self.gain, at) if len(at) else np.zeros(0)
        self.block, self.at = self.doc[at] // BLOCK, np.append(at, len(term))
        self.first = np.searchsorted(term[at], np.arange(len(self.idf) + 1))

    def search(self, query: np.ndarray, terms: np.ndarray, uses: np.ndarray, n: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best documents with any of its terms for each of ``n`` queries: query, id, score.

        Each entry is a query's number (in order), a term's and its uses there. Of equal scores the smaller id is better.
        """
        weights, often = uses * self.idf[terms], terms < self.common
        asked = np.zeros((n, self.common))
        asked[query[often], terms[often]] = weights[often]
        scores = asked @ self.matrix
        query, terms, weights = query[~often], terms[~often], weights[~often]
        found = []
        for first in range(0, n, AT_ONCE):
            some = slice(*np.searchsorted(query, [first, first + AT_ONCE]))
            at, ids, score = self._best(scores[first : first + AT_ONCE], query[some] - first, terms[some], weights[some], k)
            found.append((at + first, ids, score))
        return tuple(np.concatenate(x) for x in zip(*found))

    def _best(self, scores: np.ndarray, query: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best documents, given what common terms add. Of the other terms, only blocks that can still reach the k-th score are read."""
        count = self.first[terms + 1] - self.first[terms]
        entries, weight = _spread(self.first[terms], self.first[terms + 1]), np.repeat(weights, count)
        place = np.repeat(query * self.blocks, count) + self.block[entries]
        reach = scores.reshape(-1, BLOCK).max(1) + np.bincount(place, self.most[entries] * weight, len(scores) * self.blocks)
        open_ = (reach.reshape(len(scores), -1) + 1e-8 >= self._least(scores, k)).ravel()[place]
        entries, weight, place = entries[open_], weight[open_], place[open_]
        begin, end = self.at[entries], self.at[entries + 1]
        postings, n = _spread(begin, end), end - begin
        where = np.repeat((place - self.block[entries]) * BLOCK, n) + self.doc[postings]
        scores = scores + np.bincount(where, self.gain[postings] * np.repeat(weight, n), scores.size).reshape(scores.shape)
        query, hit = np.nonzero(scores >= np.maximum(self._least(scores, k) - 1e-8, 1e-300))
        ids, score = self.ids[hit], scores[query, hit]
        order = np.lexsort((ids, -np.round(score, 9), query))
        best = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
        return query[best], ids[best], score[best]

    def _least(self, scores: np.ndarray, k: int) -> np.ndarray:
        """The k-th best score of each query so far."""
        return np.partition(scores, -k, axis=1)[:, [-k]] if scores.shape[1] > k else np.zeros((len(scores), 1))


def _flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def _search(common: int, mean_length: float, k: int, k1: float, b: float):
    """Answers queries from rows in the order of ``shard`` and ``kind``: terms (0), documents (1), queries (2)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, known, index, ready = None, [], None, False
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("shard", "kind")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1), batch.num_rows]
            for start, end in zip(cuts[:-1], cuts[1:]):
                if start == end:
                    continue
                rows = batch.slice(start, end - start)
                if keys[0, start] != shard:
                    shard, known, index, ready = keys[0, start], [], None, False
                ids, texts, terms, numbers, values = (rows.column(c) for c in ("id", "text", "terms", "numbers", "amounts"))
                if keys[1, start] == 0:
                    known.append((_flat(terms).view(np.uint64), _flat(numbers), _flat(values)))
                    continue
                if index is None:
                    none = (np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0))
                    index, known = Index(*(np.concatenate(x) for x in zip(none, *known)), common, mean_length, k1, b), []
                if keys[1, start] == 1:
                    index.add(ids.to_numpy(), texts)
                    continue
                if not ready:
                    index.close()
                    ready = True
                for first in range(0, len(rows) if index.size else 0, QUERIES):
                    some = rows.slice(first, QUERIES)
                    held = some.column("numbers")
                    query = np.repeat(np.arange(len(held)), pc.list_value_length(held).to_numpy())
                    query, found, scores = index.search(query, _flat(held), _flat(some.column("amounts")), len(held), k)
                    asked = some.column("id").take(pa.array(query))
                    yield pa.RecordBatch.from_arrays([asked, pa.array(found), pa.array(scores)], names=["query_id", "doc_id", "score"])

    return search


def _numbered(terms: DataFrame) -> DataFrame:
    """``terms`` (term, n) with a ``number`` from 0 on, by falling n."""
    ordered = terms.orderBy(F.desc("n"), "term").select("*", F.monotonically_increasing_id().alias("_at"))
    ordered = materialize(ordered, "search-terms").withColumn("_part", F.shiftright("_at", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("_part").agg(F.count("*").alias("_n")).select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return materialize(ordered.join(F.broadcast(parts), "_part").select("term", "n", number.cast("int").alias("number")), "search-terms")


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75, shard_bytes: int = 48_000_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The k documents with the highest BM25 scores for each query (query_id, text): query_id, doc_id, score, rank.

    Terms are runs of letters and digits with A-Z in lower case; a term counts as
    often as the query holds it. Equal scores (to 9 decimals) go by the smaller id.
    Documents without any of a query's terms are not returned, so an empty query
    has no rows. Rows without id are left out; repeated rows are found separately.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text")).filter("doc_id is not null")
    asked = queries.select(F.col("query_id").cast("long"), text_of("text").alias("text")).filter("query_id is not null").dropDuplicates(["query_id"])
    uses = materialize(asked.mapInArrow(_query_terms, "query_id long, term long, uses long"), "search-queries")
    counted = rows.select("text").mapInArrow(_frequencies, "term long, n long")
    frequency = counted.join(uses.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n").alias("n"))
    split = F.regexp_replace(F.col("text"), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")
    size = rows.select(F.octet_length("text").alias("bytes"), F.size(F.filter(F.split(split, " "), lambda w: w != "")).alias("words"))
    total = size.agg(F.count("*").alias("docs"), F.sum("bytes").alias("bytes"), F.avg("words").alias("mean")).first()
    shards = (total["bytes"] or 0) // shard_bytes + 1
    idf = F.log(1 + (F.lit(total["docs"]) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    terms = _numbered(frequency)
    common = min(COMMON, terms.filter(F.col("n") * COMMON_IN >= total["docs"]).count())
    collect = lambda *c: F.sort_array(F.collect_list(F.struct(*c))).alias("t")
    known = terms.select("number", "term", idf.alias("idf")).groupBy(F.expr("number div 4096")).agg(collect("number", "term", "idf"))
    known = known.selectExpr("0 as kind", "t.term as terms", "t.number as numbers", "t.idf as amounts")
    held = uses.join(terms, "term").groupBy("query_id").agg(collect("number", F.col("uses").cast("double").alias("uses")))
    held = held.selectExpr("2 as kind", "query_id as id", "t.number as numbers", "t.uses as amounts")
    # Every shard answers every query.
    everywhere = materialize(known.unionByName(held, allowMissingColumns=True), "search-queries")
    everywhere = everywhere.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    dealt = rows.select(F.lit(1).alias("kind"), F.col("doc_id").alias("id"), "text", F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(shards)).cast("int").alias("shard"))
    met = dealt.unionByName(everywhere, allowMissingColumns=True).repartitionById(shards, "shard").sortWithinPartitions("shard", "kind")
    found = met.mapInArrow(_search(common, total["mean"] or 1.0, k, k1, b), "query_id long, doc_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 9)), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
