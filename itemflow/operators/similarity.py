"""Item-item similarity from (user, item, preference) rows.

Pairs of items are by far the largest intermediate, so they are never shuffled
(:func:`pair_sums`). Items are cut into blocks by a hash, and one task pairs the
items of two blocks: it gets each user's items in them as two lists, makes the
pairs, sums them and looks up the items' statistics. A very active user's pairs
spread over all tasks, while only its lists travel. With ``by`` columns, such as a
snapshot day, only preferences with equal values there are paired.

Cosine (Sarwar et al., WWW 2001) uses norms over all users of an item:

    cos(a, b) = sum_u p(u,a) p(u,b) / (sqrt(sum_u p(u,a)^2) * sqrt(sum_u p(u,b)^2))
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.functions.text import is_finite
from itemflow.operators.skew import DEFAULT_BLOCK_ROWS, grid_join
from itemflow.workspace import materialize

METHODS = ("cos", "cooccurrence", "jaccard", "adjusted_cosine", "euclidean")

# Centred preferences and adjusted similarities this close to zero are rounding errors.
ZERO = 1e-9

# A sampled pair is left out below this part of the wanted similarity. With gamma 40 and similarity 0.5 about
# 20 common users are kept; fewer than 8 of them are so in one case of a thousand.
SURELY_BELOW = 0.4


def summed_preferences(prefs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Finite preferences with repeated (user, item) rows summed into one.

    Sums that overflow to an infinite value are dropped.
    """
    keys = [*by, "user_id", "item_id"]
    return (
        prefs.where(is_finite(F.col("pref")))
        .groupBy(*keys)
        .agg(F.sum("pref").alias("pref"))
        .where(is_finite(F.col("pref")))
    )


def _prepared(prefs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summed preferences, written once: item statistics, hot users and pairs all read them."""
    return materialize(summed_preferences(prefs, by), "summed-preferences")


def drop_heavy_users(prefs: DataFrame, max_items: int, by: Sequence[str] = ()) -> DataFrame:
    """Remove every user holding more than ``max_items`` distinct items."""
    keys = [*by, "user_id"]
    heavy = (
        prefs.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_items"))
        .where(F.col("_items") > max_items)
        .select(*keys)
    )
    return prefs.join(heavy, keys, "left_anti")


def _item_stats(prefs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per item: squared norm and number of users."""
    return prefs.groupBy(*by, "item_id").agg(
        F.sum(F.col("pref") * F.col("pref")).alias("norm2"),
        F.count(F.lit(1)).alias("users"),
    )


def co_held_pairs(
    prefs: DataFrame,
    by: Sequence[str] = (),
    block_rows: int = DEFAULT_BLOCK_ROWS,
    values: Sequence[str] = ("pref",),
) -> DataFrame:
    """One row per user and unordered pair of items the user holds (item_a < item_b).

    ``prefs`` must be unique per (by, user, item). Output columns: by,
    user_id, item_a, item_b, and both items' ``values`` (pref_a, pref_b).
    """
    on = [*by, "user_id"]
    a, b = (prefs.select(*on, *[F.col(c).alias(f"{c.removesuffix('_id')}_{k}") for c in ("item_id", *values)]) for k in "ab")
    return grid_join(
        a, b, on, ["item_a"], ["item_b"], block_rows, condition=F.col("item_a") < F.col("item_b")
    )


def _task(x: Column, y: Column) -> Column:
    """The number of the task that pairs the blocks x and y."""
    low, high = F.least(x, y), F.greatest(x, y)
    return (high * (high + 1) / 2 + low).cast("int")


def block_count(pairs: int, least: int, block_rows: int) -> int:
    """Into how many blocks to cut the items, so that at least ``least`` tasks make up to about ``block_rows`` squared pairs each."""
    tasks = max(least, pairs // block_rows**2 + 1)
    return math.ceil((math.sqrt(8 * tasks + 1) - 1) / 2)


def pair_sums(
    prefs: DataFrame, stats: DataFrame, sums: Sequence[Column], by: Sequence[str] = (), block_rows: int = DEFAULT_BLOCK_ROWS, values: Sequence[str] = ("pref",)
) -> DataFrame:
    """Every co-held pair of items with ``sums`` over its common users, and both items' statistics.

    ``prefs`` must be unique per (by, user, item). ``stats`` has a row (by,
    item_id, norm2, users) for each item to pair. ``sums`` are aggregates of both
    items' ``values`` (pref_a, pref_b) that don't change when the items swap places.
    Columns: by, item_a, item_b (item_a < item_b), the sums, norm2_a, norm2_b,
    users_a, users_b, the statistics in any order.
    """
    users = [*by, "user_id"]
    held = prefs.groupBy(*users).agg(F.count(F.lit(1)).alias("n"))
    made = held.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    blocks = block_count(int(made), int(prefs.sparkSession.conf.get("spark.sql.shuffle.partitions")), block_rows)
    tasks = blocks * (blocks + 1) // 2
    # Short numbers of fixed size are far cheaper to move and to sum by than ids.
    numbered = stats.withColumn("no", F.monotonically_increasing_id()).withColumn("_block", F.pmod(F.xxhash64(*by, "item_id"), F.lit(blocks)).cast("long"))
    items = materialize(numbered, "item-statistics")

    coded = prefs.join(items.select(*by, "item_id", "no", "_block"), [*by, "item_id"]).repartition(*users)
    lists = coded.groupBy(*users, "_block").agg(F.collect_list(F.struct("no", *values)).alias("_held"))
    x, y = (lists.select(*users, F.col("_block").alias(f"_{k}"), F.col("_held").alias(f"_held_{k}")) for k in "xy")
    both = x.join(y, users).where((F.col("_x") < F.col("_y")) | ((F.col("_x") == F.col("_y")) & (F.size("_held_x") > 1)))
    both = both.select(_task(F.col("_x"), F.col("_y")).alias("_task"), (F.col("_x") == F.col("_y")).alias("_same"), "_held_x", "_held_y").repartitionById(tasks, "_task")
    pairs = both.select("_task", "_same", "_held_y", F.inline("_held_x").alias("_no_x", *[f"{c}_a" for c in values]))
    pairs = pairs.select("_task", "_same", "_no_x", *[f"{c}_a" for c in values], F.inline("_held_y").alias("_no_y", *[f"{c}_b" for c in values]))
    pairs = pairs.where(~F.col("_same") | (F.col("_no_x") < F.col("_no_y")))
    summed = pairs.groupBy("_task", F.least("_no_x", "_no_y").alias("_no_a"), F.greatest("_no_x", "_no_y").alias("_no_b")).agg(*sums)

    # Each task gets the statistics of its two blocks.
    every = F.transform(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")), lambda k: _task(k, F.col("_block")))
    copies = items.withColumn("_task", F.explode(every)).drop("_block").repartitionById(tasks, "_task")
    a, b = (copies.select("_task", *[F.col(c).alias(f"_{c}_{k}") for c in ("no", "item_id")], *[F.col(c).alias(f"{c}_{k}") for c in ("norm2", "users")], *(by if k == "a" else [])) for k in "ab")
    found = summed.join(a.hint("shuffle_hash"), ["_task", "_no_a"]).join(b.hint("shuffle_hash"), ["_task", "_no_b"])
    return found.withColumns({"item_a": F.least("_item_id_a", "_item_id_b"), "item_b": F.greatest("_item_id_a", "_item_id_b")}).drop(
        "_task", "_no_a", "_no_b", "_item_id_a", "_item_id_b"
    )


def _co_users() -> Column:
    return F.count(F.lit(1)).alias("co_users")


def _cosine(dot: str, norm2_a: str, norm2_b: str) -> F.Column:
    """Cosine from a dot product and squared norms; the norms' own product could leave the range of a double."""
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(dot) / (F.sqrt(norm2_a) * F.sqrt(norm2_b))))


def cosine_similarity(
    prefs: DataFrame, by: Sequence[str] = (), block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Cosine similarity of every co-held item pair: by, item_a, item_b, similarity.

    ``prefs`` are raw (user_id, item_id, pref) rows; non-finite values are
    dropped and repeats summed first. Items with a zero norm give no pairs.
    """
    p = _prepared(prefs, by)
    stats = _item_stats(p, by).where(F.col("norm2") > 0)
    agg = pair_sums(p, stats, [F.sum(F.col("pref_a") * F.col("pref_b")).alias("dot")], by, block_rows)
    return agg.select(
        *by,
        "item_a",
        "item_b",
        _cosine("dot", "norm2_a", "norm2_b").alias("similarity"),
    )


def cooccurrence(
    prefs: DataFrame, by: Sequence[str] = (), block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Number of distinct users holding both items of each co-held pair: co_users."""
    p = _prepared(prefs, by)
    return pair_sums(p, _item_stats(p, by), [_co_users()], by, block_rows).select(*by, "item_a", "item_b", "co_users")


def jaccard_similarity(
    prefs: DataFrame, by: Sequence[str] = (), block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Jaccard similarity of the user sets of each co-held pair."""
    p = _prepared(prefs, by)
    agg = pair_sums(p, _item_stats(p, by), [_co_users()], by, block_rows)
    return agg.select(
        *by,
        "item_a",
        "item_b",
        (
            F.col("co_users") / (F.col("users_a") + F.col("users_b") - F.col("co_users"))
        ).cast("double").alias("similarity"),
    )


def pair_measures(
    prefs: DataFrame, by: Sequence[str] = (), block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Every co-held pair with one column per measure, from a single pairing of items.

    * ``cooccurrence``: users holding both items; ``jaccard``: their share of the
      users holding either.
    * ``adjusted_cosine``: cosine of preferences less each user's mean, so that
      users who score high throughout count like others; null where an item has
      no preference off the mean.
    * ``euclidean``: 1 / (1 + distance of the common users' preferences).
    """
    p = _prepared(prefs, by)
    users = [*by, "user_id"]
    off = F.col("pref") - F.col("_mean")
    p = p.join(p.groupBy(*users).agg(F.avg("pref").alias("_mean")), users).select(
        *users, "item_id", "pref", F.when(F.abs(off) > ZERO, off).otherwise(0.0).alias("centred")
    )
    gap = F.col("pref_a") - F.col("pref_b")
    sums = [_co_users(), F.sum(gap * gap).alias("gap2"), F.sum(F.col("centred_a") * F.col("centred_b")).alias("dot")]
    x = pair_sums(p, _item_stats(p.withColumn("pref", F.col("centred")), by), sums, by, block_rows, ["pref", "centred"])
    norms = F.sqrt("norm2_a") * F.sqrt("norm2_b")
    cosine = _cosine("dot", "norm2_a", "norm2_b")
    return x.select(
        *by,
        "item_a",
        "item_b",
        F.col("co_users").cast("double").alias("cooccurrence"),
        (F.col("co_users") / (F.col("users_a") + F.col("users_b") - F.col("co_users"))).alias("jaccard"),
        F.when(norms > 0, F.when(F.abs(cosine) > ZERO, cosine).otherwise(0.0)).alias("adjusted_cosine"),
        (1 / (1 + F.sqrt("gap2"))).alias("euclidean"),
    )


def item_similarity(
    prefs: DataFrame,
    method: str = "cos",
    by: Sequence[str] = (),
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Similarity by method name, one of ``METHODS``.

    Unknown names raise ``ValueError`` before any plan is built.
    """
    if method == "cos":
        return cosine_similarity(prefs, by, block_rows)
    if method == "jaccard":
        return jaccard_similarity(prefs, by, block_rows)
    if method == "cooccurrence":
        return cooccurrence(prefs, by, block_rows).select(
            *by, "item_a", "item_b", F.col("co_users").cast("double").alias("similarity")
        )
    if method in METHODS:
        found = pair_measures(prefs, by, block_rows).where(F.col(method).isNotNull())
        return found.select(*by, "item_a", "item_b", F.col(method).alias("similarity"))
    raise ValueError(f"unknown similarity method {method!r}; expected one of {METHODS}")


def _uniform(*cols, seed: int) -> F.Column:
    """A deterministic value in [0, 1) from a hash of ``cols`` and ``seed``."""
    bits = F.xxhash64(*cols, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def approx_cosine_similarity(
    prefs: DataFrame,
    gamma: float = 40.0,
    min_similarity: float = 0.5,
    seed: int = 17,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Strongly related item pairs (cosine >= ``min_similarity``) at a fraction of the cost.

    Pairs are found by weight-proportional sampling in the spirit of DIMSUM
    (Zadeh and Goel, 2013): every (user, item) entry is kept with probability
    min(1, sqrt(gamma) * |p(u, item)| / |item|). Entries of popular items,
    which dominate the cost of pairing, have small normalised weights and are
    thinned out; a pair with cosine s keeps about gamma * s co-users in
    expectation (all of them when a single co-user carries the similarity).
    The kept entries are paired and summed where they meet (:func:`pair_sums`).
    Where both items kept all their entries, as rare items do, that sum is exact.
    Of the other pairs, those whose estimate is far below ``min_similarity`` are
    left out, and the rest is computed exactly by joining it back to its items'
    preferences (starting from the item with fewer users). So every returned value
    is the exact cosine; only recall is approximate. Sampling is a hash of (user, item, seed), so runs
    are repeatable.
    """
    summed = _prepared(prefs)
    p = summed.join(_item_stats(summed, ()).where(F.col("norm2") > 0), "item_id")
    keep = F.least(F.lit(1.0), F.lit(gamma**0.5) * F.abs(F.col("pref")) / F.sqrt(F.col("norm2")))
    weighed = p.withColumn("_keep", keep).withColumn("_kept", _uniform("user_id", "item_id", seed=seed) < F.col("_keep"))
    # An entry that stands for others, too, counts for them in the estimate.
    sampled = weighed.where("_kept").select("user_id", "item_id", "pref", (F.col("pref") / F.col("_keep")).alias("fair"))
    stats = materialize(
        weighed.groupBy("item_id").agg(F.first("norm2").alias("norm2"), F.count(F.lit(1)).alias("users"), F.count_if(~F.col("_kept")).alias("left_out")), "item-samples"
    )
    sums = [F.sum(F.col(f"{c}_a") * F.col(f"{c}_b")).alias(name) for c, name in (("pref", "dot"), ("fair", "estimate"))]
    met = pair_sums(sampled, stats.select("item_id", "norm2", F.col("left_out").alias("users")), sums, (), block_rows, ["pref", "fair"])
    whole = F.col("users_a") + F.col("users_b") == 0
    met = met.select("item_a", "item_b", whole.alias("whole"), _cosine("dot", "norm2_a", "norm2_b").alias("similarity"), _cosine("estimate", "norm2_a", "norm2_b").alias("estimate"))
    near = F.when(F.col("whole"), F.col("similarity") >= min_similarity).otherwise(F.col("estimate") >= SURELY_BELOW * min_similarity)
    met = materialize(met.where(near).drop("estimate"), "sampled-pairs")

    c = (
        met.where("not whole")
        .join(stats.select(F.col("item_id").alias("item_a"), F.col("norm2").alias("n2a"), F.col("users").alias("ua")), "item_a")
        .join(stats.select(F.col("item_id").alias("item_b"), F.col("norm2").alias("n2b"), F.col("users").alias("ub")), "item_b")
    )
    # Walk the users of the rarer item of each candidate, then look the other item up per user.
    oriented = c.select(
        "item_a",
        "item_b",
        "n2a",
        "n2b",
        F.when(F.col("ua") <= F.col("ub"), F.col("item_a")).otherwise(F.col("item_b")).alias("x"),
        F.when(F.col("ua") <= F.col("ub"), F.col("item_b")).otherwise(F.col("item_a")).alias("y"),
    )
    px = p.select(F.col("item_id").alias("x"), F.col("user_id").alias("u"), F.col("pref").alias("px"))
    walked = grid_join(oriented, px, ["x"], ["y"], ["u"], block_rows)
    py = p.select(F.col("item_id").alias("y"), F.col("user_id").alias("u"), F.col("pref").alias("py"))
    dots = walked.join(py, ["y", "u"]).groupBy("item_a", "item_b").agg(
        F.sum(F.col("px") * F.col("py")).alias("dot"), F.max("n2a").alias("n2a"), F.max("n2b").alias("n2b")
    )
    sims = dots.select(
        "item_a", "item_b", _cosine("dot", "n2a", "n2b").alias("similarity")
    )
    return met.where("whole").select(*sims.columns).unionByName(sims.where(F.col("similarity") >= min_similarity))
