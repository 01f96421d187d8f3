"""Time text parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event-time text: date, space, time, then an optional '.' with 1 to 3 digits.
PAY_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSS]"
# Hour partition value of the landed log table.
HOUR_KEY_PATTERN = "yyyyMMddHH"


def parse_event_time(text: Column) -> Column:
    """UTC timestamp of ``yyyy-MM-dd HH:mm:ss`` with an optional 1-3 digit fraction; else NULL.

    ``.5`` reads as 500 ms and ``.12`` as 120 ms.  A ``T`` separator, extra
    text or surrounding spaces give NULL.
    """
    return F.try_to_timestamp(text, F.lit(PAY_TIME_PATTERN))


def truncate_to_second(text: Column) -> Column:
    """The text before its first '.', NULL when there is no '.'."""
    return F.when(F.instr(text, ".") > 0, F.substring_index(text, ".", 1))


def hour_key(ts: Column) -> Column:
    """Partition value ``yyyyMMddHH`` of a timestamp (session time zone, UTC)."""
    return F.date_format(ts, HOUR_KEY_PATTERN)


def format_millis_trimmed(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.f``: milliseconds with trailing zeros dropped, at least one digit."""
    full = F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS")
    return F.regexp_replace(F.regexp_replace(full, r"(\.[0-9]*?)0+$", "$1"), r"\.$", ".0")


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def floor_to_window(ts: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``ts``."""
    ms = F.unix_millis(ts)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(size_ms)))
