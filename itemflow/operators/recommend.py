"""Item-based scoring: neighbours, candidates, scores and per-user top N.

The stages, each a DataFrame -> DataFrame step:

1. ``symmetrize``: each stored similarity row (a, b, s) becomes the directed
   edges a->b and b->a, with no de-duplication.
2. ``top_k_neighbors`` (optional pruning): each item keeps its K best edges.
3. ``candidate_join``: each preference row (u, i, p) meets every edge i->c.
   Hot items are split across tasks by :func:`grid_join`.
4. ``score_contributions`` / ``score_candidates``: p x s summed per (u, c),
   with map-side partial sums.
5. ``exclude_seen``: a left anti-join drops items the user already has any
   preference row for.

   With a :class:`Grid`, steps 3 to 5 run block by block: the candidates are summed
   and compared with the user's own rows in the task that makes them.
6. ``top_n_per_user``: ``row_number`` over (user, score desc, item asc) <= N,
   which Spark runs as a partial top-N before the shuffle and a final one
   after it (WindowGroupLimit), so a very active user never sends all its
   candidates to one task.

:func:`recommend` runs steps 3-6 as a blocked product of two sparse tables,
preferences and edges (:func:`top_unseen`): each task holds one block of the edges,
passes one block of the users by it and sums there, so the (user, candidate) rows,
by far the largest intermediate, never travel.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from itemflow.functions.text import is_finite
from itemflow.operators.skew import DEFAULT_BLOCK_ROWS, grid_join
from itemflow.workspace import materialize

# Scores are rounded to this many decimals for ranking only,
# so that sums equal in exact arithmetic but different in the last bits (sum
# order varies between runs) tie, and the id decides.
RANK_DECIMALS = 9

_WINDOW_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"

# Rows that one task of the blocked product is to make, and edges that it is to hold, at most, roughly.
ROWS_PER_TASK = 4_000_000
EDGES_PER_TASK = 1_000_000

# With more neighbours per item than this, those with fewer are left unranked (best_neighbors).
RANKED_UP_TO = 1000


def _allow_group_limit(df: DataFrame, k: int) -> None:
    """Let the optimizer use a partial per-group limit for top ``k`` ranking.

    Spark only plans a WindowGroupLimit up to a threshold (1000 by default);
    above it, every row of a group would travel to one task before ranking.
    """
    conf = df.sparkSession.conf
    try:
        current = int(conf.get(_WINDOW_LIMIT_CONF))
    except Exception:
        current = 1000
    if k > current:
        conf.set(_WINDOW_LIMIT_CONF, str(int(k)))


def symmetrize(sims: DataFrame) -> DataFrame:
    """Two directed edges per similarity row: item_id, neighbor_id, similarity."""
    both = F.array(
        F.struct(F.col("item_a").alias("item_id"), F.col("item_b").alias("neighbor_id")),
        F.struct(F.col("item_b").alias("item_id"), F.col("item_a").alias("neighbor_id")),
    )
    return sims.select(F.inline(both), "similarity")


def finite_edges(edges: DataFrame) -> DataFrame:
    return edges.where(is_finite(F.col("similarity")))


def neighbor_lists(edges: DataFrame) -> DataFrame:
    """One row per item with its finite edges as an ordered array, and its degree.

    Entries are ordered by similarity descending, then neighbor_id ascending.
    """
    e = finite_edges(edges)
    collected = e.groupBy("item_id").agg(
        F.sort_array(
            F.collect_list(F.struct((-F.col("similarity")).alias("k"), "neighbor_id", "similarity"))
        ).alias("_l"),
        F.count(F.lit(1)).alias("degree"),
    )
    return collected.select(
        "item_id",
        F.transform("_l", lambda x: F.struct(x["neighbor_id"].alias("neighbor_id"), x["similarity"].alias("similarity"))).alias("neighbors"),
        "degree",
    )


def top_k_neighbors(edges: DataFrame, k: int) -> DataFrame:
    """Each item's ``k`` best finite edges, with rank 1..k (similarity desc, neighbor asc)."""
    e = finite_edges(edges)
    if k <= 0:
        return e.select("item_id", "neighbor_id", "similarity", F.lit(None).cast("int").alias("rank")).limit(0)
    _allow_group_limit(e, k)
    w = Window.partitionBy("item_id").orderBy(F.desc("similarity"), F.asc("neighbor_id"))
    return (
        e.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("item_id", "neighbor_id", "similarity", F.col("rank").cast("int"))
    )


def best_neighbors(edges: DataFrame, k: int, ranked_up_to: int = RANKED_UP_TO) -> DataFrame:
    """Each item's ``k`` best finite edges without their rank, for further use.

    Few edges per item are ranked at once and written. With a ``k`` that most items
    don't reach, ranking would move nearly all edges for nothing, so only items with more than ``k`` are ranked.
    """
    e = finite_edges(edges)
    if k <= ranked_up_to:
        return materialize(top_k_neighbors(e, k).drop("rank"), "best-neighbors")
    counts = e.groupBy(F.col("item_id").alias("_item")).agg(F.count(F.lit(1)).alias("_edges"))
    crowded = materialize(counts.where(F.col("_edges") > k).select("_item"), "crowded-items")
    same = F.col("item_id").eqNullSafe(F.col("_item"))
    return e.join(crowded, same, "left_anti").unionByName(top_k_neighbors(e.join(crowded, same, "left_semi"), k).drop("rank"))


class Grid(NamedTuple):
    """Users and candidates cut into blocks by a hash; each pair of blocks has its own task."""

    users: int
    candidates: int

    @property
    def tasks(self) -> int:
        return self.users * self.candidates

    def block(self, user: Column | None = None, candidate: Column | None = None) -> Column:
        """The task of a user and a candidate; without one of them, an array of all tasks of the other."""
        part = lambda c, blocks: F.pmod(F.xxhash64(c), F.lit(blocks)).cast("int")
        every = lambda blocks: F.sequence(F.lit(0), F.lit(blocks - 1))
        if candidate is None:
            return F.transform(every(self.candidates), lambda c: part(user, self.users) * self.candidates + c)
        if user is None:
            return F.transform(every(self.users), lambda u: u * self.candidates + part(candidate, self.candidates))
        return part(user, self.users) * self.candidates + part(candidate, self.candidates)


def scoring_grid(prefs: DataFrame, edges: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> Grid:
    """The grid in which each task makes about ``rows_per_task`` candidate rows at most."""
    held = prefs.groupBy("item_id").agg(F.count(F.lit(1)).alias("_rows"))
    degrees = edges.groupBy("item_id").agg(F.count(F.lit(1)).alias("_edges"))
    n = held.join(degrees, "item_id", "full").agg(F.sum("_rows"), F.sum("_edges"), F.sum(F.col("_rows") * F.col("_edges"))).first()
    least = int(prefs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return Grid(*block_grid(n[0] or 0, n[1] or 0, n[2] or 0, least, rows_per_task))


def candidate_join(
    prefs: DataFrame, edges: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, grid: Grid | None = None
) -> DataFrame:
    """Every finite preference row paired with every finite edge of its item.

    With ``grid``, all rows of a user and a candidate are made in one task, named by the further column ``_block``.
    """
    p = prefs.where(is_finite(F.col("pref"))).select("user_id", "item_id", "pref")
    e = finite_edges(edges).select("item_id", "neighbor_id", "similarity")
    if grid is not None:
        p = p.withColumn("_block", F.explode(grid.block(user=F.col("user_id")))).repartitionById(grid.tasks, "_block")
        e = e.withColumn("_block", F.explode(grid.block(candidate=F.col("neighbor_id")))).repartitionById(grid.tasks, "_block")
        return p.join(e.hint("shuffle_hash"), ["_block", "item_id"]).select("user_id", "item_id", "pref", "neighbor_id", "similarity", "_block")
    return grid_join(p, e, ["item_id"], ["user_id"], ["neighbor_id"], block_rows).select(
        "user_id", "item_id", "pref", "neighbor_id", "similarity"
    )


def _blocks_of(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c == "_block"]


def score_contributions(candidates: DataFrame) -> DataFrame:
    """user_id, item_id (the candidate), source_item, contribution = pref x similarity."""
    return candidates.select(
        "user_id",
        F.col("neighbor_id").alias("item_id"),
        F.col("item_id").alias("source_item"),
        (F.col("pref") * F.col("similarity")).alias("contribution"),
        *_blocks_of(candidates),
    )


def score_candidates(contributions: DataFrame) -> DataFrame:
    """Plain sum of contributions per (user_id, item_id)."""
    sums = contributions.groupBy(*_blocks_of(contributions), "user_id", "item_id").agg(F.sum("contribution").alias("score"))
    return sums.select("user_id", "item_id", "score", *_blocks_of(sums))


def exclude_seen(scores: DataFrame, prefs: DataFrame, grid: Grid | None = None) -> DataFrame:
    """Scores whose (user, item) has no preference row of any value. ``grid`` is the one that the scores were made with."""
    seen = prefs.select("user_id", "item_id")
    if grid is None:
        return scores.join(seen, ["user_id", "item_id"], "left_anti")
    seen = seen.withColumn("_block", grid.block(F.col("user_id"), F.col("item_id"))).repartitionById(grid.tasks, "_block")
    return scores.join(seen.hint("shuffle_hash"), ["_block", "user_id", "item_id"], "left_anti").select(*scores.columns)


def min_score_filter(scores: DataFrame, min_score: float | None) -> DataFrame:
    """Keep scores strictly above ``min_score``; ``None`` keeps everything."""
    if min_score is None:
        return scores
    return scores.where(F.col("score") > F.lit(float(min_score)))


def rank_key(c: str) -> F.Column:
    # Far cheaper than F.round, which goes through a decimal for every row.
    return F.rint(F.col(c) * F.lit(10.0**RANK_DECIMALS))


def top_n_per_user(scores: DataFrame, n: int) -> DataFrame:
    """Each user's ``n`` best rows with rank 1..n (score desc, then item_id asc)."""
    cols = ["user_id", "item_id", "score"]
    if n <= 0:
        return scores.select(*cols, F.lit(None).cast("int").alias("rank")).limit(0)
    _allow_group_limit(scores, n)
    w = Window.partitionBy("user_id").orderBy(rank_key("score").desc(), F.asc("item_id"))
    return (
        scores.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(*cols, F.col("rank").cast("int"))
    )


def preview_scores(scores: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest scores overall with position 1..n (a top-k report)."""
    w = Window.orderBy(rank_key("score").desc(), F.asc("user_id"), F.asc("item_id"))
    top = scores.orderBy(rank_key("score").desc(), F.asc("user_id"), F.asc("item_id")).limit(n)
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), "user_id", "item_id", "score"
    )


def _numbered(ids: DataFrame, name: str) -> DataFrame:
    """id, no: a whole number for each distinct id, in the ids' order."""
    ordered = ids.toDF("id").distinct().orderBy("id")
    return materialize(ordered.withColumn("no", F.monotonically_increasing_id()), name)


def _as_numbers(df: DataFrame, ids: DataFrame, column: str, to: str) -> DataFrame:
    """``column`` replaced by the numbers of its ids; null is an id too."""
    return df.join(ids, F.col(column).eqNullSafe(F.col("id"))).drop("id", column).withColumnRenamed("no", to)


def block_grid(held: int, edges: int, made: int, least: int, rows_per_task: int = ROWS_PER_TASK, edges_per_task: int = EDGES_PER_TASK) -> tuple[int, int]:
    """How many blocks of users and of candidates to cut the product into.

    A preference row is copied to every block of candidates and an edge to
    every block of users. Of all grids with enough tasks, the one that copies fewest rows is taken.
    """
    tasks = max(least, made // rows_per_task + 1)
    candidates = max(round(math.sqrt(tasks * edges / max(held, 1))), edges // edges_per_task + 1)
    candidates = min(candidates, max(tasks, edges // edges_per_task + 1))
    return -(-tasks // candidates), candidates


def _best_of_groups(scores: DataFrame, n: int) -> DataFrame:
    """Each user's best candidate of every group, as far as it can be among the ``n`` best.

    Groups are reduced within each block first, where nothing travels; of what is
    left there, ``n`` rows per user suffice.
    """
    best = F.min(F.struct((-rank_key("score")).alias("key"), "item_id", "score")).alias("best")
    here = scores.groupBy("_block", "user_id", "group").agg(best).select("_block", "user_id", "group", "best.item_id", "best.score")
    order = Window.partitionBy("_block", "user_id").orderBy(rank_key("score").desc(), F.asc("item_id"))
    few = here.withColumn("_nth", F.row_number().over(order)).where(F.col("_nth") <= n)
    return few.groupBy("user_id", "group").agg(best).select("user_id", "best.item_id", "best.score")


def top_unseen(
    prefs: DataFrame, edges: DataFrame, n: int, min_score: float | None = None, rows_per_task: int = ROWS_PER_TASK, groups: DataFrame | None = None
) -> DataFrame:
    """Each user's ``n`` best candidates without a preference row: user_id, item_id, score, rank.

    With ``groups`` (item_id, group_id; an item without a row is a group of its own)
    a user gets at most one candidate of each group, its best.

    Users and candidates are cut into blocks by a hash, and one task joins, sums and ranks
    each pair of blocks; only its best rows per user leave it. A user
    meets each edge of a block once at most, and an item's users and
    edges spread over all blocks, so neither a very active user nor a
    headline article needs a path of its own. Every item also gets an edge to itself
    without similarity, by which a user's own rows (of any value) mark the items to leave out.
    Ids are numbered first: short keys of fixed size are far cheaper to sum by.
    """
    ids = _numbered(edges.select("item_id").union(edges.select("neighbor_id")), "scored-items")
    users = _numbered(prefs.select("user_id"), "scored-users")
    links = _as_numbers(_as_numbers(edges.select("item_id", "neighbor_id", "similarity"), ids, "item_id", "item"), ids, "neighbor_id", "candidate")
    own = ids.select(F.lit(None).cast("double").alias("similarity"), F.col("no").alias("item"), F.col("no").alias("candidate"))
    links = links.unionByName(own)
    if groups is not None:
        named = groups.select("item_id", F.xxhash64("group_id").alias("group")).join(ids, F.col("item_id") == F.col("id")).select(F.col("no").alias("candidate"), "group")
        links = links.join(named, "candidate", "left").withColumn("group", F.coalesce("group", F.xxhash64("candidate")))
    links = materialize(links, "scoring-edges")
    pref = F.sum(F.when(is_finite(F.col("pref")), F.col("pref"))).alias("pref")
    held = _as_numbers(_as_numbers(prefs.select("user_id", "item_id", "pref"), ids, "item_id", "item"), users, "user_id", "user")
    held = materialize(held.groupBy("user", "item").agg(pref), "held-items")

    degrees = links.groupBy("item").agg(F.count(F.lit(1)).alias("_edges"))
    made = held.groupBy("item").agg(F.count(F.lit(1)).alias("_rows")).join(degrees, "item").agg(F.sum(F.col("_rows") * F.col("_edges"))).first()[0]
    least = int(prefs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_user, by_candidate = block_grid(held.count(), links.count(), made or 0, least, rows_per_task)
    block = lambda user, candidate: (user * by_candidate + candidate).cast("int")
    part = lambda c, blocks: F.pmod(F.xxhash64(c), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = held.withColumn("_c", every(by_candidate)).withColumn("_block", block(part("user", by_user), F.col("_c"))).drop("_c")
    right = links.withColumn("_u", every(by_user)).withColumn("_block", block(F.col("_u"), part("candidate", by_candidate))).drop("_u")
    left, right = (x.repartitionById(by_user * by_candidate, "_block") for x in (left, right))
    sums = left.join(right.hint("shuffle_hash"), ["_block", "item"]).groupBy("_block", "user", "candidate").agg(
        F.sum(F.col("pref") * F.col("similarity")).alias("score"),
        F.max(F.col("similarity").isNull()).alias("_seen"),
        *([] if groups is None else [F.max("group").alias("group")]),
    )
    unseen = sums.where(F.col("score").isNotNull() & ~F.col("_seen")).withColumnsRenamed({"user": "user_id", "candidate": "item_id"})
    scores = min_score_filter(unseen, min_score)
    top = top_n_per_user(scores if groups is None else _best_of_groups(scores, n), n)
    named = top.join(users.toDF("_user", "user_id"), "user_id").drop("user_id").join(ids.toDF("_item", "item_id"), "item_id")
    return named.select(F.col("_user").alias("user_id"), F.col("_item").alias("item_id"), "score", "rank")


def scored_candidates(
    prefs: DataFrame,
    sims: DataFrame,
    neighbors: int | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Summed scores per (user, candidate) before seen items are removed."""
    edges = symmetrize(sims)
    if neighbors is not None:
        edges = top_k_neighbors(edges, neighbors).drop("rank")
    return score_candidates(score_contributions(candidate_join(prefs, edges, block_rows)))


def recommend(
    prefs: DataFrame,
    sims: DataFrame,
    top_n: int = 20,
    neighbors: int | None = None,
    min_score: float | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Top ``top_n`` unseen items per user: user_id, item_id, score, rank.

    ``prefs``: user_id, item_id, pref rows (repeats each contribute; any row
    marks the item as seen). ``sims``: item_a, item_b, similarity rows stored
    once per pair (a pair stored both ways counts twice). ``neighbors=None``
    scores with every edge; ``neighbors=k`` keeps each item's k best edges.
    ``min_score`` keeps only scores strictly above it. Users without unseen
    candidates get no rows.
    """
    edges = finite_edges(symmetrize(sims))
    if neighbors is not None:
        edges = best_neighbors(edges, neighbors)
    return top_unseen(prefs, edges, top_n, min_score, rows_per_task)
