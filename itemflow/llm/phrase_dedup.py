"""Remove word sequences that occur more than once in a corpus.

Recurring passages are confirmed first. Documents are dealt to shards; each shard
compiles the passages that were confirmed in it into one Aho-Corasick automaton,
once however many of its documents hold them, and all its documents are streamed
through to locate every occurrence. Words stand in the automaton as single
characters, which keeps it small.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.llm.hashing import runs, text_bytes, word_hashes, words
from itemflow.llm.repeats import Windows, joined, keyed_texts, repeated_spans, spans_hash


def _word_codes(texts: pa.Array) -> list[np.ndarray]:
    """A 64-bit code for every word of each text."""
    data, offsets = text_bytes(texts)
    out: list[np.ndarray] = []
    for a, b in runs(offsets, 1 << 20):
        part = data[offsets[a] : offsets[b]]
        starts, ends, begin = words(part, offsets[a : b + 1] - offsets[a])
        out += np.split(word_hashes(part, starts, ends), begin[1:-1])
    return out


def _as_characters(codes: np.ndarray) -> str:
    """One character per word, from the planes above the basic one."""
    return (codes % np.uint64(1 << 20) + np.uint64(0x10000)).astype("<u4").tobytes().decode("utf-32-le")


def _locate(docs: pa.Table, passages: pa.Table) -> pa.Table:
    """Remove the passages of one shard from its documents.

    Different words can share a character, so what the automaton finds is checked by the words' codes.
    """
    import ahocorasick

    texts = docs.column("text").combine_chunks() if docs.num_rows else pa.array([], pa.string())
    texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
    codes = _word_codes(texts)
    automaton, known = ahocorasick.Automaton(ahocorasick.STORE_LENGTH), [np.zeros(0, np.uint64)]
    place = {row: i for i, row in enumerate(docs.column("row").to_pylist())}
    for row, spans in zip(passages.column("of_row").to_pylist(), passages.column("spans").to_pylist()):
        units = codes[place[row]]
        line = _as_characters(units)
        for s in spans:
            automaton.add_word(line[s["start"] : s["end"]])
        known.append(spans_hash(units, *(np.array([s[k] for s in spans]) for k in ("start", "end"))))
    automaton.make_automaton()
    known = np.unique(np.concatenate(known))
    rows = []
    for doc_id, text, units in zip(docs.column("doc_id").to_pylist(), texts.to_pylist(), codes):
        found = np.array([(end + 1 - n, end + 1) for end, n in automaton.iter(_as_characters(units))] if len(automaton) else [], np.int64).reshape(-1, 2)
        if len(found):
            found = found[np.isin(spans_hash(units, found[:, 0], found[:, 1]), known)]
        cuts, parts, at, kept = joined([{"start": a, "end": b} for a, b in found.tolist()]), text.encode().split(), 0, []
        for a, b in cuts:
            kept += parts[at:a]
            at = b
        kept += parts[at:]
        rows.append((doc_id, len(parts), len(parts) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest(), [x for c in cuts for x in c]))
    types = [pa.int64()] * 3 + [pa.string(), pa.list_(pa.int64())]
    return pa.table({n: pa.array([r[k] for r in rows], t) for k, (n, t) in enumerate(zip(("doc_id", "n_words", "n_removed", "kept_sha256", "cuts"), types))})


def repeated_phrases(docs: DataFrame, length: int = 35, shard_bytes: int = 6_000_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: what is left when every recurring word sequence is removed.

    A word goes if ``length`` consecutive words that include it also start anywhere
    else in the corpus, the same document included; sequences are judged on the
    input. Columns: doc_id, n_words, n_removed, kept_sha256 (of the kept words
    joined by one space), cuts (first and last word, exclusive, of each removed
    run). Null texts have no words. Rows without id, or with a repeated one, are
    documents like any other. Other columns are ignored.
    """
    rows = keyed_texts(docs, id_col, text_col)
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard = lambda row: F.pmod(F.xxhash64(row, F.lit(11)), F.lit(total // shard_bytes + 1))
    spans = repeated_spans(rows.select("row", "text"), Windows(length, gram=max(1, length // 4), slice_=min(8, length), by_word=True), once_in=shard("row"))
    spans = spans.select(F.col("row").alias("of_row"), "spans")
    # Each text travels to its shard once, and the passages found in it follow.
    return rows.select("row", "doc_id", "text").groupBy(shard("row").alias("shard")).cogroup(spans.groupBy(shard("of_row").alias("of_shard"))).applyInArrow(
        _locate, "doc_id long, n_words long, n_removed long, kept_sha256 string, cuts array<long>"
    )
