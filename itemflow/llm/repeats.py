"""Find every window of a fixed length that occurs more than once in a corpus.

A suffix array would place equal windows side by side, but needs a record for
every position. Here each window names the same anchor wherever it occurs (the
n-gram with the smallest fingerprint in it), and windows that share an anchor are
handled together:

1. A run of windows with one anchor is compared as a whole: its fingerprint is
   counted. Inside copied passages that settles all windows.
2. Runs that share an anchor but not their whole text, at the edges of passages,
   are cut into slices. A slice's windows have a long core in common, which goes by
   its fingerprint, so that single windows differ in a few units only.

All counting is pre-aggregated, so a passage in a third of all documents costs one
row per task, and no group is ever gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.llm.common import text_of
from itemflow.llm.hashing import BASE, codes, mix, powers, runs, text_bytes, window_hashes, word_hashes, words
from itemflow.workspace import materialize

_PLACE = np.uint64((1 << 24) - 1)
_OTHER = BASE ^ 0x5DEECE66D0


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` bytes or words; anchors are ``gram`` units long, slices hold ``slice_`` windows."""

    length: int
    gram: int
    slice_: int
    by_word: bool = False


@dataclass
class Part:
    """Units of some texts: their codes, and where each text begins, with the end last."""

    first: int
    units: np.ndarray
    begin: np.ndarray
    offset: int = 0


def parts(texts: pa.Array, w: Windows, most: int = 1 << 20) -> Iterator[Part]:
    """Texts in parts of about ``most`` bytes; longer texts in pieces whose windows don't overlap."""
    data, offsets = text_bytes(texts)
    for a, b in runs(offsets, most):
        part, begin = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        if w.by_word:
            starts, ends, begin = words(part, begin)
            units = word_hashes(part, starts, ends)
        else:
            units = codes(5)[part]
        if b > a + 1 or len(units) <= 4 * most:
            yield Part(a, units, begin)
            continue
        for s in range(0, max(1, len(units) - w.length + 1), most):
            piece = units[s : s + most + w.length - 1]
            yield Part(a, piece, np.array([0, len(piece)]), s)


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive keys."""
    n = len(keys) - width + 1
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    up = np.minimum.accumulate(blocks, 1).reshape(-1)
    down = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    return np.minimum(down[:n], up[width - 1 : width - 1 + n])


def spans_hash(units: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _OTHER) -> np.ndarray:
    """A fingerprint of each span of units."""
    sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(units * powers(len(units), base)[: len(units)], out=sums[1:])
    back = powers(len(units) + 1, pow(base, -1, 1 << 64))
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def anchored(p: Part, w: Windows) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first window, count, anchor less first window, anchor and run fingerprints."""
    n = len(p.units) - w.length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    grams = window_hashes(p.units, w.gram)
    keys = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_smallest(keys, w.length - w.gram + 1) & _PLACE).astype(np.int64)
    text = np.searchsorted(p.begin, np.arange(n), "right") - 1
    inside = np.arange(n) + w.length <= p.begin[text + 1]
    change = np.ones(n, bool)
    change[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(change)
    count = np.diff(np.append(first, n))
    first, count = first[inside[first]], count[inside[first]]
    at = anchor[first] - first
    whole = spans_hash(p.units, first, first + count - 1 + w.length)
    return text[first], first, count, at, grams[anchor[first]], mix(whole + at.astype(np.uint64))


def _find_runs(w: Windows):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in parts(batch.column(1), w):
                text, first, count, at, gram, whole = anchored(p, w)
                start = first - p.begin[text] + p.offset
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + p.first)), *map(pa.array, (start, count.astype(np.int32), at.astype(np.int32), gram.view(np.int64), whole.view(np.int64)))],
                    names=["row", "start", "count", "at", "gram", "whole"],
                )

    return work


def _cut(w: Windows):
    """Cut the runs listed with each text into slices: core fingerprint, and the units left and right of the core."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c, width = w.slice_, 8 if w.by_word else 1
        for batch in batches:
            for i in range(batch.num_rows):
                text = batch.column(1).slice(i, 1)
                data, offsets = text_bytes(text)
                if w.by_word:
                    starts, ends, _ = words(data, offsets)
                    units = word_hashes(data, starts, ends)
                    raw = units.tobytes()
                else:
                    units, raw = codes(5)[data], data.tobytes()
                listed = batch.column(2)[i].values
                start, count, at = (listed.field(k).to_numpy() for k in ("start", "count", "at"))
                # A window at distance d before its anchor is in slice d // c.
                anchor, far, near = start + at, at, at - count + 1
                slices = far // c - near // c + 1
                run = np.repeat(np.arange(len(start)), slices)
                nth = near[run] // c + np.arange(len(run)) - np.repeat(np.cumsum(slices) - slices, slices)
                low, high = np.maximum(near[run] - nth * c, 0), np.minimum(far[run] - nth * c, c - 1)
                begin = anchor[run] - nth * c
                end = begin - c + 1 + w.length
                core = spans_hash(units, begin, end)
                left = [raw[width * (b - h) : width * b] for b, h in zip(begin.tolist(), high.tolist())]
                right = [raw[width * e : width * (e + c - 1 - k)] for e, k in zip(end.tolist(), low.tolist())]
                twice = np.asarray(listed.field("twice"))[run].astype(np.int32) + 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([batch.column(0)[i].as_py()] * len(run), pa.int64()),
                        *map(pa.array, (begin, low.astype(np.int32), high.astype(np.int32), mix(core + nth.astype(np.uint64)).view(np.int64))),
                        pa.array(left, pa.binary()),
                        pa.array(right, pa.binary()),
                        pa.array(twice),
                    ],
                    names=["row", "begin", "low", "high", "core", "left", "right", "seen"],
                )

    return work


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id, row and text of each document; ``row`` is unique and never null.

    Ids that are so themselves serve as ``row``. Otherwise the rows are numbered and
    written, so that every later reading finds the same numbers.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text"))
    count, ids = rows.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if count == ids:
        return rows.withColumn("row", F.col("doc_id"))
    return materialize(rows.withColumn("row", F.monotonically_increasing_id()), "repeat-texts")


def repeated_spans(rows: DataFrame, w: Windows, once_in: Column | None = None) -> DataFrame:
    """(row, spans) for each row (row long, text) with a repeated window.

    ``spans`` are the [start, end) of units that repeated windows cover; they may
    touch or overlap and are in no order. ``row`` must be unique and not null.
    With ``once_in``, an expression of ``row``, a run that several rows of equal
    value hold is listed for one of them only.
    """
    found = materialize(rows.mapInArrow(_find_runs(w), "row long, start long, count int, at int, gram long, whole long"), "repeat-runs")
    # Most anchors occur once; only the others go on.
    shared = found.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1").select("gram")
    met = materialize(found.join(shared, "gram", "left_semi"), "repeat-meetings")
    kinds = met.groupBy("gram", "whole").agg(F.count("*").alias("n"), F.min(F.struct("row", "start", "count", "at")).alias("one"))
    several = met.groupBy("gram").agg(F.min("whole").alias("lo"), F.max("whole").alias("hi")).filter("lo < hi").select("gram")
    kinds = materialize(kinds, "repeat-kinds")
    span = F.struct("row", "start", (F.col("start") + F.col("count") - 1 + w.length).alias("end")).alias("one")
    if once_in is None:
        listed = met.select("gram", "whole", span)
    else:
        listed = met.groupBy("gram", "whole", once_in.alias("_")).agg(F.min(span).alias("one"))
    settled = listed.join(kinds.filter("n > 1").select("gram", "whole"), ["gram", "whole"], "left_semi").select("one.*")
    # Of runs that are not the only kind at their anchor, one of each kind is looked at window by window.
    open_ = kinds.join(several, "gram", "left_semi").select("one.*", (F.col("n") > 1).alias("twice"))
    lists = open_.groupBy("row").agg(F.collect_list(F.struct("start", "count", "at", "twice")).alias("runs"))
    slices = materialize(
        rows.join(lists, "row").select("row", "text", "runs").mapInArrow(
            _cut(w), "row long, begin long, low int, high int, core long, left binary, right binary, seen int"
        ),
        "repeat-slices",
    )
    cores = slices.groupBy("core").agg(F.sum("seen").alias("n"), F.max("seen").alias("most"), F.count("*").alias("slices")).filter("slices > 1").select("core")
    width = 8 if w.by_word else 1
    single = slices.join(cores, "core", "left_semi").withColumn("j", F.explode(F.sequence("low", "high")))
    before = F.expr(f"substring(left, {width} * (high - j) + 1, {width} * j)")
    after = F.expr(f"substring(right, 1, {width} * ({w.slice_ - 1} - j))")
    windows = single.select("row", (F.col("begin") - F.col("j")).alias("start"), "core", "seen", F.xxhash64("j", before, after).alias("rest"))
    repeated = windows.groupBy("core", "rest").agg(F.sum("seen").alias("n"), F.count("*").alias("k")).filter("n > 1 and k > 1").select("core", "rest")
    edges = windows.filter("seen = 1").join(repeated, ["core", "rest"], "left_semi")
    # All windows of a slice overlap, so the first and the last one cover what they cover.
    covered = edges.groupBy("row", "core", F.floor(F.col("start") / w.slice_).alias("_")).agg(F.min("start").alias("start"), (F.max("start") + w.length).alias("end"))
    spans = settled.unionByName(covered.select("row", "start", "end"))
    return spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def joined(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    out: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or []):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]
