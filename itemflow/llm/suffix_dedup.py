"""Remove long substrings that occur more than once in a corpus, byte for byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from itemflow.llm.repeats import Windows, joined, keyed_texts, repeated_spans


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*(batch.column(k).to_pylist() for k in range(3))):
            data, kept, at = text.encode(), hashlib.sha256(), 0
            cuts = joined(spans)
            for a, b in cuts:
                kept.update(data[at:a])
                at = b
            kept.update(data[at:])
            rows.append((doc_id, len(data), sum(b - a for a, b in cuts), len(cuts), kept.hexdigest(), [x for c in cuts for x in c]))
        types = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "cuts"]
        )


def repeated_substrings(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: what is left when every repeated substring is removed.

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else in the corpus, the same document included; strings are judged on
    the input. Columns: doc_id, n_bytes, n_removed, n_spans (removed runs),
    kept_sha256 (of the remaining bytes), cuts (begin and end of each removed run).
    Null texts count as empty, and texts shorter than ``length`` keep everything.
    Rows without id, or with a repeated one, are documents like any other. Other
    columns are ignored.
    """
    rows = keyed_texts(docs, id_col, text_col)
    spans = repeated_spans(rows.select("row", "text"), Windows(length, gram=max(1, length * 2 // 5), slice_=min(16, length)))
    return rows.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, cuts array<long>"
    )
