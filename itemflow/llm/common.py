"""Helpers shared by the corpus operators."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from types import ModuleType
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: a run of bytes other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def text_of(column: str = "text") -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def lower_ascii(c: Column) -> Column:
    """Lower-case A-Z only; every other character stays."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_words(c: Column) -> Column:
    """Number of words of a non-null text.

    Folding every white-space run to one space and counting the gaps keeps the
    work in the JVM without building an array of words.
    """
    folded = F.trim(F.regexp_replace(c, r"[\x20\x09-\x0D]+", " "))
    gaps = F.length(folded) - F.length(F.translate(folded, " ", ""))
    return F.when(folded == "", F.lit(0)).otherwise(gaps + 1).cast("long")


def likely_among(rows: DataFrame, ids: DataFrame, column: str, how: str = "left_semi", most_bits: int = 1 << 26) -> DataFrame:
    """The rows whose ``column`` is one of ``ids``' whole numbers, and a few others; with ``left_anti``, all rows but these.

    Each number sets one bit, found by its hash, in a table small enough to go to
    every task, so that rows which a join would drop anyway need not be moved for
    it. The table's size is bounded; if there are far more numbers than bits, more other rows pass.
    ``ids`` should be written already, since it is read twice.
    """
    bits = min(most_bits, 1 << max(10, (16 * ids.count()).bit_length()))
    at = F.pmod(F.xxhash64(F.col(column).cast("long"), F.lit(bits)), F.lit(bits))
    word, bit = F.shiftright(at, 6), at.bitwiseAND(F.lit(63)).cast("int")
    one = ids.where(F.col(column).isNotNull()).select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
    marks = one.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return rows.join(F.broadcast(marks), F.col(column).isNotNull() & (word == F.col("_word")) & (F.getbit("_bits", bit) == 1), how)


def _store() -> dict[Hashable, Any]:
    return sys.modules.setdefault("_itemflow_kept", ModuleType("_itemflow_kept")).__dict__.setdefault("objects", {})


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """An object that all tasks of a Python worker share: made once, then found by its key."""
    store = _store()
    if key not in store:
        store[key] = make()
    return store[key]


def release() -> None:
    """Let go of what earlier steps keep in this Python worker, such as a tokenizer and the words it has learnt."""
    _store().clear()
