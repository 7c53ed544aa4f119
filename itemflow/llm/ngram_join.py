"""Near duplicates: an exact similarity join of word n-gram sets with prefix trees.

Every set is written in one global order, n-grams known to be frequent last. Sets
that are similar enough must share an n-gram among their first few, so only such
sets are compared. Comparisons are grouped by one set, the pivot; the others are
walked as the paths of a prefix tree: what two neighbouring paths have in common
is compared once, and a path is left as soon as the n-grams that remain can't
reach the required overlap.

Within a group of copies all pairs need not be compared: each n-gram's sets are
compared with one of them first, in turns with another one, and afterwards only sets that
are still in different groups.

Tables that grow with the corpus are joined by sorting at every size, so that a small run shows what a large one costs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.llm.common import likely_among, text_of
from itemflow.operators.components import connected_components
from itemflow.llm.hashing import BASE, mix, runs, text_bytes, window_hashes, word_hashes, words
from itemflow.workspace import materialize

_FOLD = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
_LATE = np.uint64(1 << 63)


def needed_overlap(n: np.ndarray | int, m: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Smallest intersection of sets of n and m for which 100 * intersection >= percent * union."""
    return -(-percent * (n + m) // (100 + percent))


def ngram_sets(texts: pa.Array, size: int, late: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's set of n-gram codes in the global order; of shorter texts, the code of all words."""
    data, offsets = text_bytes(texts)
    for a, b in runs(offsets, 1 << 20):
        part = _FOLD[data[offsets[a] : offsets[b]]]
        starts, ends, begin = words(part, offsets[a : b + 1] - offsets[a])
        codes = word_hashes(part, starts, ends)
        grams = window_hashes(codes, size) >> np.uint64(1)
        if len(late):
            grams |= np.where(late[np.minimum(np.searchsorted(late, grams), len(late) - 1)] == grams, _LATE, np.uint64(0))
        for i in range(b - a):
            n = begin[i + 1] - begin[i]
            if n >= size:
                yield np.unique(grams[begin[i] : begin[i + 1] - size + 1])
            else:
                yield window_hashes(codes[begin[i] : begin[i + 1]], n) >> np.uint64(1) if n else np.zeros(0, np.uint64)


def _signatures(size: int, percent: int, late: np.ndarray):
    """Set size, a digest of the set, and the codes of which similar sets share one."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, heads = [], [], []
            for s in ngram_sets(batch.column(1), size, late):
                sizes.append(len(s))
                digests.append(b"".join(int(mix(s ^ np.uint64(k)).sum(dtype=np.uint64)).to_bytes(8, "big") for k in (0, BASE)))
                heads.append(s[: len(s) - -(-percent * len(s) // 100) + 1].view(np.int64))
            flat = np.concatenate([np.zeros(0, np.int64), *heads])
            at = np.cumsum([0, *map(len, heads)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(pa.array(at), pa.array(flat))],
                names=["doc_id", "n", "digest", "head"],
            )

    return work


def _whole_sets(size: int, late: np.ndarray):
    """Each text's set once for every comparison that asks for it."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                # Big-endian, so that bytes sort as the codes do.
                sets = pa.array([s.astype(">u8").tobytes() for s in ngram_sets(some.column(1), size, late)], pa.binary())
                asked = some.column(2)
                row, asked = pc.list_parent_indices(asked), asked.flatten()
                for i in range(0, len(row), 500):
                    of = row.slice(i, 500)
                    pivot, part = (asked.field(k).slice(i, 500) for k in ("pivot", "part"))
                    yield pa.RecordBatch.from_arrays([pivot, part, some.column(0).take(of), sets.take(of)], names=["pivot", "part", "doc_id", "grams"])

    return work


def _walk(percent: int):
    """Compare each pivot with the sets that follow it, which come in the order of a prefix tree."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot_id, pivot, path, shared = None, np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(1, np.int64)
        for batch in batches:
            links = []
            for doc_id, p, grams in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "pivot", "grams"))):
                s = np.frombuffer(grams, ">u8").astype(np.uint64)
                if doc_id == p:
                    pivot_id, pivot, path, shared = p, s, np.zeros(0, np.uint64), np.zeros(1, np.int64)
                    continue
                assert p == pivot_id
                need = needed_overlap(len(s), len(pivot), percent)
                k = min(len(s), len(path))
                differ = np.flatnonzero(s[:k] != path[:k])
                depth = int(differ[0]) if len(differ) else k
                counts = [shared[: depth + 1]]
                # The branch below the common path is followed in stretches, while it can still reach the overlap.
                while depth < len(s) and counts[-1][-1] + min(len(s) - depth, len(pivot)) >= need:
                    stretch = s[depth : depth + 256]
                    found = pivot[np.minimum(np.searchsorted(pivot, stretch), len(pivot) - 1)] == stretch
                    counts.append(counts[-1][-1] + np.cumsum(found))
                    depth += len(stretch)
                path, shared = s[:depth], np.concatenate(counts)
                if depth == len(s) and shared[-1] >= need:
                    links.append((pivot_id, doc_id))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return work


def _promising(pairs: DataFrame, sizes: DataFrame, percent: int, part: float) -> DataFrame:
    """Pairs (pivot, doc_id, common) with at least ``part`` of the first n-grams in common that similar sets have.

    The k-th common n-gram of two sets is at most k places after those that only
    one of them has, so that many of the common ones lie among the first of both.
    """
    n, m = F.col("n"), F.col("m")
    need = F.ceil(percent * (n + m) / (100 + percent))
    first = lambda size: size - F.ceil(percent * size / 100) + 1
    least = F.least(first(n) - (n - need), first(m) - (m - need))
    sized = pairs.join(sizes.hint("merge"), "doc_id").join(sizes.select(F.col("doc_id").alias("pivot"), F.col("n").alias("m")).hint("merge"), "pivot")
    return sized.filter((100 * F.least(n, m) >= percent * F.greatest(n, m)) & (F.col("common") >= part * least)).select("pivot", "doc_id")


def _compare(pairs: DataFrame, rows: DataFrame, size: int, late: np.ndarray, percent: int, group: int = 500) -> DataFrame:
    """The pairs (pivot, doc_id) that are similar enough. A pivot with many partners is dealt to several tasks."""
    pairs = materialize(pairs, "ngram-pairs")
    counts = pairs.groupBy("pivot").agg(F.ceil(F.count("*") / group).alias("parts"))
    dealt = pairs.join(counts, "pivot").select("pivot", "doc_id", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"))
    pivots = counts.select("pivot", F.col("pivot").alias("doc_id"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    wanted = materialize(dealt.unionByName(pivots).groupBy("doc_id").agg(F.collect_list(F.struct("pivot", "part")).alias("asked")), "ngram-wanted")
    # Whole texts are moved here only, and few besides those to compare.
    texts = likely_among(rows, wanted, "doc_id").join(wanted.hint("merge"), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "asked")
    sets = texts.mapInArrow(_whole_sets(size, late), "pivot long, part long, doc_id long, grams binary")
    asked = sets.withColumn("other", F.col("doc_id") != F.col("pivot"))
    return asked.repartition("pivot", "part").sortWithinPartitions("pivot", "part", "other", "grams").select("pivot", "doc_id", "grams").mapInArrow(
        _walk(percent), "a long, b long"
    )


def frequent_ngrams(rows: DataFrame, size: int, sample: int = 4000, least: int = 4, most: int = 200_000) -> np.ndarray:
    """Codes of n-grams that many texts hold, from a sample of ``sample`` texts.

    They only decide which n-grams come last in the global order, so a missed one
    costs time and never a pair. At most ``most`` are kept.
    """

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.zeros(0, np.uint64), *ngram_sets(batch.column(1), size, np.zeros(0, np.uint64))])
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["gram"])

    part = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) / float(1 << 30)
    some = rows.filter(part < sample / max(1, rows.count())).mapInArrow(codes, "gram long")
    often = some.groupBy("gram").count().filter(F.col("count") >= least).orderBy(F.desc("count"), "gram").limit(most)
    return np.sort(often.select("gram").toPandas()["gram"].to_numpy(np.int64).view(np.uint64))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, turns: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id (smallest id reachable by links).

    Words are compared with A-Z in lower case. Texts are linked when their sets
    of ``size``-word n-grams share at least ``percent`` percent of their union; a
    shorter text's set is its whole sequence. Null texts and texts without words
    are linked with nothing. Repeated rows are each reported; a row without id has
    no links and a null component. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text"))
    late = frequent_ngrams(rows, size)
    signed = materialize(rows.mapInArrow(_signatures(size, percent, late), "doc_id long, n long, digest binary, head array<long>"), "ngram-signatures")
    classes = materialize(signed.filter("n > 0").groupBy("n", "digest").agg(F.min("doc_id").alias("first")).filter("first is not null"), "ngram-classes")

    # Of each class of equal sets one takes part; its first n-grams lead to possible partners.
    leaders = signed.join(classes.select(F.col("first").alias("doc_id")).hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    leaders = materialize(leaders.select("doc_id", "n", "head"), "ngram-leaders")
    heads = leaders.select("doc_id", "n", F.posexplode("head").alias("at", "gram")).select("doc_id", "gram", (F.col("n") - F.col("at")).alias("room"))
    shared = materialize(heads.groupBy("gram").agg(F.count("*").alias("sets")).filter("sets > 1"), "ngram-shared")
    # Most n-grams are in one set only; these need not be moved.
    met = materialize(likely_among(heads, shared, "gram").join(shared.hint("merge"), "gram"), "ngram-meetings")
    # Edited copies are more like their original than like each other; it shares its n-grams with most sets.
    central = materialize(met.groupBy("doc_id").agg(F.sum("sets").alias("weight")), "ngram-weights")
    met = materialize(met.drop("sets").join(central.hint("merge"), "doc_id"), "ngram-meetings")
    sizes = leaders.select("doc_id", "n")
    roots = rows.sparkSession.createDataFrame([], "node long, root long")
    for turn in range(turns + 1):
        # Each n-gram that several groups hold, with the sets that hold it.
        grouped = met.join(roots.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id", "left").select("gram", "doc_id", "room", "weight", F.coalesce("root", "doc_id").alias("root"))
        # All grams name their pivot by the same order, so that similar sets find the same one at most of theirs.
        order = F.xxhash64("doc_id", F.lit(turn)) if turn % 2 else -F.col("weight")
        first = F.min(F.struct(order, "doc_id", "root")).alias("first")
        mixed = grouped.groupBy("gram").agg(F.min("root").alias("lo"), F.max("root").alias("hi"), first).filter("lo < hi")
        mixed = mixed.select("gram", F.col("first.doc_id").alias("pivot"), F.col("first.root").alias("of"))
        open_ = materialize(grouped.join(mixed.hint("merge"), "gram"), "ngram-open")
        if turn == turns:
            break
        # Each set is compared with the pivot that most of its n-grams name.
        named = open_.filter("root <> of").groupBy("pivot", "doc_id").agg(F.count("*").alias("common"))
        named = named.groupBy("doc_id").agg(F.max(F.struct("common", "pivot")).alias("most")).select("doc_id", "most.*")
        links = materialize(_compare(_promising(named, sizes, percent, 0.0), rows, size, late, percent), "ngram-links")
        roots = materialize(connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(links)), "ngram-roots")

    # Then, across groups, all sets that have as many first n-grams in common as similar sets must have.
    left = open_.select("gram", "doc_id", "room", "root").join(sizes.hint("merge"), "doc_id")
    x, y = (left.select("gram", *[F.col(c).alias(c + k) for c in ("doc_id", "n", "room", "root")]) for k in "xy")
    # Where the first n-gram in common stands, all others must still fit behind it in both sets.
    enough = F.least("roomx", "roomy") >= F.ceil(percent * (F.col("nx") + F.col("ny")) / (100 + percent))
    crossing = x.join(y.hint("merge"), "gram").filter((F.col("doc_idx") < F.col("doc_idy")) & (F.col("rootx") != F.col("rooty")) & enough)
    pairs = materialize(crossing.select(F.col("doc_idx").alias("pivot"), F.col("doc_idy").alias("doc_id")).distinct(), "ngram-crossing")
    asked = materialize(pairs.select("doc_id").union(pairs.select("pivot")).distinct(), "ngram-asked")
    head = likely_among(leaders.select("doc_id", "head"), asked, "doc_id")
    both = pairs.join(head.hint("merge"), "doc_id").join(head.select(F.col("doc_id").alias("pivot"), F.col("head").alias("other")).hint("merge"), "pivot")
    pairs = both.select("pivot", "doc_id", F.size(F.array_intersect("head", "other")).alias("common"))
    again = materialize(_compare(_promising(pairs, sizes, percent, 1.0), rows, size, late, percent), "ngram-links")
    joined = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(again))

    found = classes.join(joined.withColumnRenamed("node", "first"), "first", "left").select("n", "digest", F.coalesce("root", "first").alias("component"))
    return signed.drop("head").join(found, ["n", "digest"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their group, with all their columns; rows without id stay."""
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, **options).filter("doc_id <> component_id")
    others = materialize(found.select(F.col("doc_id").alias(id_col)).distinct(), "ngram-others")
    # Most rows surely stay, and stay where they are.
    stay, unsure = (likely_among(docs, others, id_col, how) for how in ("left_anti", "left_semi"))
    return stay.unionByName(unsure.join(others.withColumnRenamed(id_col, "__id"), F.col(id_col) == F.col("__id"), "left_anti"))
