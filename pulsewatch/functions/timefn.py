"""Time helpers: literal instants, bucket flooring and durations."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def ts_literal(value) -> Column:
    """An instant as a TIMESTAMP; without an offset it is UTC, whatever the time zone of the process or session."""
    since = parse_instant(value) - datetime(1970, 1, 1)
    return F.timestamp_micros(F.lit(since // timedelta(microseconds=1)))


def parse_instant(value) -> datetime:
    """An instant as a naive UTC datetime."""
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    text = str(value).replace("Z", "+00:00")
    dt = datetime.fromisoformat(text)
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def floor_ts(col: Column, width_seconds: int) -> Column:
    """Floor an instant to an epoch-aligned bucket of ``width_seconds`` (UTC)."""
    width = int(width_seconds) * MICROS_PER_SECOND
    micros = F.unix_micros(col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_date(col: Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86_400).cast("int"))


def floor_instant(dt: datetime, width_seconds: int) -> datetime:
    epoch = datetime(1970, 1, 1)
    micros = int((dt - epoch).total_seconds() * MICROS_PER_SECOND)
    width = int(width_seconds) * MICROS_PER_SECOND
    return epoch + timedelta(microseconds=micros - micros % width)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in fractional seconds (exact to the microsecond)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)
