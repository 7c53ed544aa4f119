"""Time expressions that give the same answer in any session time zone.

Instants are turned into UTC wall-clock values (``TIMESTAMP_NTZ``) before they are
formatted, and text is parsed with an explicit ``Z`` offset, so a job run in a
non-UTC session still keys days and buckets in UTC.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_FORMAT = "yyyyMMdd"


def epoch_seconds_to_utc_clock(epoch_s: Column) -> Column:
    """UTC wall-clock time (TIMESTAMP_NTZ) of an epoch-seconds value."""
    return F.timestamp_add("SECOND", epoch_s, F.expr(EPOCH_NTZ))


def instant_to_utc_clock(ts: Column) -> Column:
    """UTC wall-clock time (TIMESTAMP_NTZ) of a TIMESTAMP instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(EPOCH_NTZ))


def utc_day_key(epoch_s: Column) -> Column:
    """The UTC calendar day of epoch seconds as ``yyyyMMdd``."""
    return F.date_format(epoch_seconds_to_utc_clock(epoch_s), DAY_FORMAT)


def utc_day(epoch_s: Column) -> Column:
    """The UTC calendar day of epoch seconds as a DATE."""
    return F.date_from_unix_date(F.floor(epoch_s / 86400).cast("int"))


def day_key(d: Column) -> Column:
    """A DATE as ``yyyyMMdd``."""
    return F.date_format(d, DAY_FORMAT)


def parse_day_key(c: Column) -> Column:
    """``yyyyMMdd`` text as a DATE, or null."""
    return F.try_to_date(c, F.lit(DAY_FORMAT)) if hasattr(F, "try_to_date") else F.to_date(c, DAY_FORMAT)


def format_utc(ts: Column) -> Column:
    """A TIMESTAMP instant as UTC ``yyyy-MM-dd HH:mm:ss``, fractions dropped."""
    return F.date_format(instant_to_utc_clock(ts), TEXT_FORMAT)


def floor_epoch(epoch_s: Column, seconds: int) -> Column:
    """The instant of ``epoch_s`` floored to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_seconds(epoch_s - F.pmod(epoch_s, F.lit(seconds)))


def parse_utc_strict(text: Column, pattern: str, width: int, shape: str) -> Column:
    """Parse the first ``width`` characters of ``text`` as a UTC instant.

    ``shape`` is a regex the prefix must match exactly (fixed-width digits), which
    keeps signs, spaces and unpadded fields out; the parser then rejects
    impossible calendar dates and hours. Anything else gives null.
    """
    head = F.substring(text, 1, width)
    ok = (F.length(text) >= width) & head.rlike(r"\A" + shape + r"\z")
    return F.when(ok, F.try_to_timestamp(F.concat(head, F.lit("Z")), F.lit(pattern + "X")))


COMPACT_SHAPE = r"[0-9]{14}"
TEXT_SHAPE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_compact_time(text: Column) -> Column:
    """First 14 characters of ``text`` read strictly as ``yyyyMMddHHmmss`` in UTC."""
    return parse_utc_strict(text, "yyyyMMddHHmmss", 14, COMPACT_SHAPE)


def parse_text_time(text: Column) -> Column:
    """First 19 characters of ``text`` read strictly as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return parse_utc_strict(text, TEXT_FORMAT, 19, TEXT_SHAPE)


def day_start(day: str, add_days: int = 0) -> int:
    """Epoch second at which a UTC day (yyyyMMdd), moved by some days, begins."""
    at = datetime.strptime(day, "%Y%m%d").replace(tzinfo=timezone.utc) + timedelta(days=add_days)
    return int(at.timestamp())
