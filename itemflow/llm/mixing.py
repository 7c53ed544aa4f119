"""Mix the documents of several sources to target weights.

The words of each source form one stream, cut into blocks of a fixed length.
Output slots are grouped into shards; each shard draws how many of its slots
every source fills. A source's slots walk through a pseudorandom permutation of
its block numbers, once per pass, so a source is used evenly before anything
repeats. Blocks and slots meet in a join on (source, block number): no step
orders or gathers a source as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemflow.llm.common import count_words, text_of
from itemflow.llm.hashing import text_bytes, words
from itemflow.workspace import materialize

SHARD_SLOTS = 65536


def share_by_weight(sizes: list[int], weights: list[float], max_repeats: int) -> list[float]:
    """Split the sum of ``sizes`` by weight; no share exceeds ``max_repeats`` times its size.

    What lies above a source's limit is shared again among the others by weight,
    until no source is above its limit.
    """
    total, limit = float(sum(sizes)), [float(max_repeats * s) for s in sizes]
    capped = {i for i, s in enumerate(sizes) if s == 0}
    while True:
        free = [i for i in range(len(sizes)) if i not in capped]
        left, weight = total - sum(limit[i] for i in capped), sum(weights[i] for i in free)
        over = [i for i in free if left * weights[i] / weight > limit[i]]
        if not over:
            return [limit[i] if i in capped else left * weights[i] / weight for i in range(len(sizes))]
        capped.update(over)


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of 0..n-1 sends ``index``: a four-round Feistel network.

    Values that land outside the range are sent through again until they fall inside.
    """
    if n <= 1:
        return np.zeros_like(index)
    half = np.uint64((int(n - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << int(half)) - 1)
    rounds = np.random.default_rng(key).integers(1, 2**63, 4, dtype=np.uint64) | np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        left, right = out[todo] >> half, out[todo] & mask
        for r in rounds:
            mixed = (right + r) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            left, right = right, left ^ ((mixed * r) >> np.uint64(32) & mask)
        out[todo] = left << half | right
        todo = out >= n
    return out.astype(np.int64)


def _draw(shares: list[float], slots: int, seed: int):
    """Draw each shard's source counts.

    The whole part of a source's expected slots is certain; only what the
    fractions leave open is drawn multinomially, so sums stay near the targets.
    """
    p = np.array(shares) / max(sum(shares), 1e-300)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shards in batches:
            for shard in shards["id"]:
                here = min(SHARD_SLOTS, slots - shard * SHARD_SLOTS)
                expected = p * here
                count = np.floor(expected).astype(np.int64)
                rest = expected - count
                if (missing := here - int(count.sum())) > 0 and rest.sum() > 0:
                    count += np.random.default_rng([seed, int(shard)]).multinomial(missing, rest / rest.sum())
                yield pd.DataFrame({"shard": shard, "source_no": np.arange(len(p)), "slots": count})

    return draw


def _place(blocks: list[int], max_repeats: int, seed: int):
    """Turn runs of slot numbers of a source into block numbers."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for runs in batches:
            for shard, s, count, end in zip(runs["shard"], runs["source_no"], runs["slots"], runs["end"]):
                slot = np.arange(end - count, min(end, max_repeats * blocks[s]))
                turn = slot // max(blocks[s], 1)
                for t in np.unique(turn):
                    at = permuted(slot[turn == t] % blocks[s], blocks[s], hash((seed, int(s), int(t))) & 0x7FFFFFFF)
                    yield pd.DataFrame({"source_no": s, "block": at, "shard": shard})

    return place


def _mix(docs, weights, max_repeats, block_words, seed, id_col, text_col, source_col) -> tuple[DataFrame, DataFrame]:
    """Rows with size, source_size and target; and the pieces of documents with how often each is taken."""
    spark = docs.sparkSession
    rows = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), count_words(text_of(text_col)).alias("size")
        ),
        "mix-sizes",
    )
    # One row per source: the mix is a setting with a weight for each, so this list is short.
    found = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [int(r["size"]) for r in found]
    targets = share_by_weight(sizes, [weights[i % len(weights)] for i in range(len(found))], max_repeats) if found else []
    blocks = [-(-s // block_words) for s in sizes]
    shares = [t * b / s if s else 0.0 for t, b, s in zip(targets, blocks, sizes)]
    slots = round(sum(shares))
    table = spark.createDataFrame(
        [(i, r["source"], s, float(t)) for i, (r, s, t) in enumerate(zip(found, sizes, targets))],
        "source_no int, source string, source_size long, target double",
    )
    rows = rows.join(F.broadcast(table), rows["source"].eqNullSafe(table["source"]), "left").drop("source")

    # Where each document begins in its source's stream: sums by bucket first, then within the bucket.
    buckets = max(1, sum(r["docs"] for r in found) // 2000)
    order = F.xxhash64("doc_id", F.lit(seed))
    placed = rows.filter("size > 0").withColumn("order", order).withColumn("bucket", F.pmod("order", F.lit(buckets)))
    by_bucket = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("words")).withColumn("begin", F.coalesce(F.sum("words").over(by_bucket), F.lit(0)))
    inside = Window.partitionBy("source_no", "bucket").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    streams = placed.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(begins.drop("words"), ["source_no", "bucket"])
    first = F.col("begin") + F.col("before")
    pieces = streams.select("doc_id", "size", "source_no", first.alias("first")).withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("first") / block_words), F.floor((F.col("first") + F.col("size") - 1) / block_words)))
    )
    start = F.greatest(F.col("block") * block_words - F.col("first"), F.lit(0))
    end = F.least((F.col("block") + 1) * block_words - F.col("first"), F.col("size"))
    pieces = pieces.select("doc_id", "size", "source_no", "block", start.alias("start"), (end - start).alias("words"))

    shards = spark.range(0, -(-slots // SHARD_SLOTS))
    drawn = shards.mapInPandas(_draw(shares, slots, seed), "shard long, source_no int, slots long")
    runs = drawn.withColumn("end", F.sum("slots").over(Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)))
    taken = runs.filter("slots > 0").mapInPandas(_place(blocks, max_repeats, seed), "source_no int, block long, shard long")
    uses = taken.groupBy("source_no", "block").agg(F.count("*").alias("uses"))
    return rows, pieces.join(uses, ["source_no", "block"])


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeats: int = 3,
    block_words: int = 128,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: how many of its words the mix takes, repeats counted.

    Sources in code point order, null last, take ``weights`` in turn. Columns:
    doc_id, size (words), source_size, target (of its source), taken. Null and
    empty texts have size and taken 0. Rows that repeat an id and size share
    what the mix takes of them evenly. An empty table gives an empty result. The
    same rows give the same mix.
    """
    rows, pieces = _mix(docs, weights, max_repeats, block_words, seed, id_col, text_col, source_col)
    taken = pieces.groupBy("source_no", "doc_id", "size").agg(F.sum(F.col("words") * F.col("uses")).alias("taken"))
    copies = Window.partitionBy("source_no", "doc_id", "size")
    found = rows.join(
        taken.select(F.col("source_no").alias("s"), F.col("doc_id").alias("d"), F.col("size").alias("z"), "taken"),
        (F.col("source_no") == F.col("s")) & F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("size") == F.col("z")),
        "left",
    )
    return found.select(
        "doc_id", "size", "source_size", "target", F.floor(F.coalesce("taken", F.lit(0)) / F.count("*").over(copies)).cast("long").alias("taken")
    )


def _rebuild(columns: list[str], text_col: str, most_bytes: int = 8_000_000):
    """Write each document once per pass, with the words that the pass takes."""

    def runs(pieces: list[tuple[int, int, int]], turn: int) -> list[list[int]]:
        out: list[list[int]] = []
        for start, words, uses in pieces:
            if uses >= turn:
                if out and out[-1][1] == start:
                    out[-1][1] += words
                else:
                    out.append([start, start + words])
        return out

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out, held = [], [], 0

            def written() -> pa.RecordBatch:
                kept = batch.take(pa.array(rows, pa.int64()))
                made = [pa.array(out, kept.schema.field(n).type) if n == text_col else kept.column(n) for n in columns]
                return pa.RecordBatch.from_arrays(made, names=columns)

            for i in range(batch.num_rows):
                data, offsets = text_bytes(batch.column(text_col).slice(i, 1))
                starts, ends, _ = words(data, offsets)
                pieces = sorted((p["start"], p["words"], p["uses"]) for p in batch.column("__pieces")[i].as_py())
                for turn in range(1, max((u for *_, u in pieces), default=0) + 1):
                    taken = runs(pieces, turn)
                    parts = [data] if taken == [[0, len(starts)]] else [data[starts[a] : ends[b - 1]] for a, b in taken]
                    out.append("\n".join(p.tobytes().decode() for p in parts))
                    rows.append(i)
                    held += len(data)
                    # A batch of long texts, each written several times, would not fit otherwise.
                    if held > most_bytes:
                        yield written()
                        rows, out, held = [], [], 0
            if rows:
                yield written()

    return rebuild


def _keyed(docs: DataFrame, id_col: str) -> DataFrame:
    """``docs`` with a ``__key`` of its own for each row: the id where all ids are there and differ.

    Otherwise the rows are numbered and written, so that every later reading finds the same numbers.
    """
    count, ids = docs.agg(F.count("*"), F.count_distinct(id_col)).first()
    if count == ids:
        return docs.withColumn("__key", F.col(id_col))
    return materialize(docs.withColumn("__key", F.monotonically_increasing_id()), "mix-texts")


def mixed_documents(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", **options) -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    A document comes once per pass that takes words of it; its text is what the
    pass takes, unchanged if that is all of it. Documents without words, and
    those of which nothing is taken, are not in the mix. Rows without id, and those
    that repeat one, are documents like any other.
    """
    options = {"weights": (5, 2, 1), "max_repeats": 3, "block_words": 128, "seed": 7, "source_col": "source"} | options
    keyed = _keyed(docs, id_col)
    _, pieces = _mix(keyed, id_col="__key", text_col=text_col, **options)
    lists = pieces.groupBy(F.col("doc_id").alias("__key")).agg(F.collect_list(F.struct("start", "words", "uses")).alias("__pieces"))
    # Each text moves once, to its pieces.
    return keyed.join(lists.hint("merge"), "__key").select(*docs.columns, "__pieces").mapInArrow(_rebuild(docs.columns, text_col), docs.schema)
