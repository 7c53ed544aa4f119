"""Equi-joins that stay balanced when one key holds a large share of the rows.

A plain shuffle join sends every row of a key to one task, so a key holding a
third of the input makes one task produce (left rows x right rows) of that key.
``grid_join`` splits such keys: the left rows of a hot key are hashed into
``gl`` blocks and the right rows into ``gr`` blocks, each left row is copied
to the ``gr`` right blocks and each right row to the ``gl`` left blocks, and
the join runs on (key, left block, right block). Every matching pair meets in
exactly one task, and each task produces at most about ``block_rows``
squared rows. Keys whose output is below that get one block and no copies.

The hot-key table has at most (left rows / block_rows) entries. It is written
first, so that Spark knows its size and can look keys up without shuffling
either side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.workspace import materialize

DEFAULT_BLOCK_ROWS = 2000


def hot_key_blocks(
    left: DataFrame, right: DataFrame, on: Sequence[str], block_rows: int
) -> DataFrame:
    """Keys whose output (left rows x right rows) exceeds ``block_rows`` squared.

    Such a key gets ``g = ceil(output / block_rows^2)`` tasks. The larger side
    is cut into up to ``g`` blocks and the smaller side into the rest, so each
    task produces at most about ``block_rows^2`` rows while the copies made
    (each row copied once per block of the other side) stay few.
    """
    lc = left.groupBy(*on).agg(F.count(F.lit(1)).alias("_ln"))
    rc = right.groupBy(*on).agg(F.count(F.lit(1)).alias("_rn"))
    budget = float(block_rows) * float(block_rows)
    g = F.ceil(F.col("_ln") * F.col("_rn") / F.lit(budget))
    big_left = F.col("_ln") >= F.col("_rn")
    g_big = F.least(g, F.greatest(F.col("_ln"), F.col("_rn")))
    g_small = F.ceil(g / g_big)
    return (
        lc.join(rc, list(on), "inner")
        .where(F.col("_ln") * F.col("_rn") > F.lit(budget))
        .select(
            *on,
            F.when(big_left, g_big).otherwise(g_small).cast("int").alias("_gl"),
            F.when(big_left, g_small).otherwise(g_big).cast("int").alias("_gr"),
        )
    )


def _blocks(n: Column) -> Column:
    return F.coalesce(n, F.lit(1))


def split_sides(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_spread: Sequence[str],
    right_spread: Sequence[str],
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides with their block numbers, and the columns to join them on."""
    on = list(on)
    hot = materialize(hot_key_blocks(left, right, on, block_rows), "hot-keys")
    lb = _blocks(F.col("_gl"))
    rb = _blocks(F.col("_gr"))
    l = (
        left.join(hot, on, "left")
        .withColumn("_bl", F.pmod(F.xxhash64(*left_spread), lb.cast("long")).cast("int"))
        .withColumn("_br", F.explode(F.sequence(F.lit(0), rb - 1)))
        .drop("_gl", "_gr")
    )
    r = (
        right.join(hot, on, "left")
        .withColumn("_br", F.pmod(F.xxhash64(*right_spread), rb.cast("long")).cast("int"))
        .withColumn("_bl", F.explode(F.sequence(F.lit(0), lb - 1)))
        .drop("_gl", "_gr")
    )
    return l, r, on + ["_bl", "_br"]


def grid_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_spread: Sequence[str],
    right_spread: Sequence[str],
    block_rows: int = DEFAULT_BLOCK_ROWS,
    condition: Column | None = None,
) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``on``, splitting hot keys.

    ``left_spread`` / ``right_spread`` are the columns hashed to pick a row's
    block; they should vary within a key. Apart from ``on``, the two sides must
    have distinct column names. ``condition`` is an extra join predicate over
    the columns of both sides.
    """
    l, r, keys = split_sides(left, right, on, left_spread, right_spread, block_rows)
    if condition is None:
        return l.join(r, keys, "inner").drop("_bl", "_br")
    # Rename the right-hand keys so that a self-join stays unambiguous.
    r = r.select(*[F.col(c).alias("_r_" + c) if c in keys else F.col(c) for c in r.columns])
    cond = [F.col(k) == F.col("_r_" + k) for k in keys]
    cond.append(condition)
    joined = l.join(r, cond, "inner")
    return joined.drop(*["_r_" + k for k in keys]).drop("_bl", "_br")
