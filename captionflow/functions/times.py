"""Timestamp parsing and whole-unit differences, as column expressions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted publish-time texts: ISO-8601 with a 'T', optional fraction of up to six digits and a
# 'Z' or +HH:MM / -HH:MM offset; or the same with a space for the 'T' and no zone (read as UTC).
ZONED_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"
UNZONED_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def parse_instant(text: Column) -> Column:
    """The instant a publish-time text names, or null when it does not match the accepted forms
    or names an impossible date or time."""
    return (F.when(text.rlike(ZONED_PATTERN), text.try_cast("timestamp"))
            .when(text.rlike(UNZONED_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")))


def floor_div(num: Column, den: int) -> Column:
    """Integer division of a bigint rounding toward negative infinity.

    ``num - pmod(num, den)`` is an exact multiple of ``den``, so the division is exact for any
    value below 2**53 (microsecond differences of real instants are far smaller).
    """
    exact_multiple = num - F.pmod(num, F.lit(den).cast("bigint"))
    return (exact_multiple / F.lit(den)).cast("bigint")


def whole_units_between(start: Column, end: Column, micros_per_unit: int) -> Column:
    """Whole units (seconds, minutes) from start to end, floored."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    return floor_div(diff, micros_per_unit)


def ts_literal(value: datetime | str) -> Column:
    """A timestamp literal for a UTC instant given as datetime or ISO text."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value.astimezone(timezone.utc)).cast("timestamp")


def to_utc(value: datetime | str) -> datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)
