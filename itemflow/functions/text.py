"""Column expressions for delimited text lines and identifier hygiene.

All patterns are anchored with ``\\A`` and ``\\z``: ``rlike`` searches, and ``$``
would also match before a final newline.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as the preference and similarity files write it: optional sign,
# digits with an optional point (or a point and digits), optional exponent; or
# NaN / Infinity with an optional sign.
NUMBER = r"[+-]?(?:NaN|Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"

# Identifier rules.
INTEGER = r"\A[-+]?[0-9]*\z"  # optional sign, zero or more digits: "", "+" and "-" pass
TOKEN = r"\A[A-Za-z0-9_|-]*\z"  # ASCII letters, digits, '-', '_' and '|'; "" passes
ARTICLE_ID = r"\A[0-9]{15}\z"  # a catalogue article id: exactly 15 ASCII digits
DEVICE_ID = r"\A[0-9a-f]{32}\z"  # a well-formed device id: 32 lower-case hex digits

# A trailing yyMMdd date stamp: two digits (or '+' and a digit, or '-0'), a month
# 01-12 and a day 01-31, without a calendar check.
STAMP = r"(?:[0-9]{2}|\+[0-9]|-0)(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])"

# Article id inside a page address: group 1 of the first match.
URL_ARTICLE = r"/([A-Za-z]?[0-9]{15,})\.html"


def suffix_pattern(max_stamps: int) -> str:
    """Pattern whose group 1 is the text before 1..max_stamps trailing stamps."""
    return r"(?s)\A(.+?)(?:" + STAMP + "){1," + str(int(max_stamps)) + r"}\z"


def strip_control(c: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020 (Java's trim)."""
    return F.regexp_replace(c, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def parse_number(c: Column) -> Column:
    """The double written in ``c`` after trimming, or null when it is not a number."""
    t = strip_control(c)
    return F.when(t.rlike(r"\A" + NUMBER + r"\z"), t.try_cast("double"))


def split_fields(line: Column, delimiter: str) -> Column:
    """Split at every ``delimiter`` and discard trailing empty fields.

    An empty line has one empty field; a line of delimiters only has none.
    """
    d = re.escape(delimiter)
    stripped = F.regexp_replace(line, "(?:" + d + r")+\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, d, -1))
    )


def is_finite(c: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def strip_date_suffix(c: Column, max_stamps: int = 1) -> Column:
    """Remove up to ``max_stamps`` trailing date stamps, keeping at least one character."""
    return F.regexp_replace(c, suffix_pattern(max_stamps), "$1")


def remove_quotes_and_backslashes(c: Column) -> Column:
    """Drop every backslash and apostrophe; nothing else changes."""
    return F.translate(c, "\\'", "")


def extract_first(c: Column, pattern: str, group: int) -> Column:
    """Group ``group`` of the first match searching from the start; null when none."""
    return F.when((c != "") & c.rlike(pattern), F.regexp_extract(c, pattern, group))
