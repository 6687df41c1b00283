"""Time grids as column expressions.

All arithmetic is on epoch microseconds so that results are exact, stay inside
whole-stage code generation, and need no time-zone lookups.  Grids are aligned
to the UTC epoch, so five-minute and ten-minute grids line up with UTC midnight.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
BATCH_MINUTES = 5
CYCLE_MINUTES = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _width(minutes: int) -> int:
    return minutes * 60 * MICROS_PER_SECOND


def interval_start(ts: Column | str, minutes: int) -> Column:
    """Start of the aligned interval ``[start, start + minutes)`` holding ``ts``."""
    w = _width(minutes)
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(w)).cast("long") * F.lit(w))


def batch_end(ts: Column | str, minutes: int = BATCH_MINUTES) -> Column:
    """Label of the batch holding ``ts``: the end of its aligned interval.

    A post at 14:00:00 lies in ``[14:00, 14:05)`` and so in batch 14:05.
    """
    w = _width(minutes)
    return F.timestamp_micros((F.floor(F.unix_micros(_col(ts)) / F.lit(w)).cast("long") + 1) * F.lit(w))


def slot_ceil(ts: Column | str, minutes: int = BATCH_MINUTES) -> Column:
    """Round up to the next grid point; a timestamp on the grid is its own slot."""
    w = _width(minutes)
    return F.timestamp_micros(F.ceil(F.unix_micros(_col(ts)) / F.lit(w)).cast("long") * F.lit(w))


def to_timestamp_literal(value: str | dt.datetime) -> dt.datetime:
    """Parse ``'YYYY-MM-DD HH:MM:SS'`` (UTC) into a naive UTC datetime."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return dt.datetime.fromisoformat(value)


def ts_lit(value: str | dt.datetime) -> Column:
    """A UTC timestamp literal that does not depend on the session zone."""
    t = to_timestamp_literal(value)
    micros = int((t - dt.datetime(1970, 1, 1)).total_seconds()) * MICROS_PER_SECOND + t.microsecond
    return F.timestamp_micros(F.lit(micros))


def range_bounds(as_of: str | dt.datetime, lookback: dt.timedelta) -> tuple[dt.datetime, dt.datetime]:
    """``(as_of - lookback, as_of)`` as naive UTC datetimes."""
    hi = to_timestamp_literal(as_of)
    return hi - lookback, hi


def between_inclusive(c: Column | str, lo: dt.datetime, hi: dt.datetime) -> Column:
    """``lo <= c <= hi``; both ends count, as in the trailing-range reports."""
    return _col(c).between(ts_lit(lo), ts_lit(hi))


def half_open(c: Column | str, lo: dt.datetime, hi: dt.datetime) -> Column:
    """``lo <= c < hi``."""
    c = _col(c)
    return (c >= ts_lit(lo)) & (c < ts_lit(hi))


def date_range_filter(date_col: Column | str, lo: dt.datetime, hi: dt.datetime) -> Column:
    """Partition filter on a stored UTC date column covering ``[lo, hi]``.

    Spark does not derive it from a timestamp filter, so reports add it to
    prune date partitions of stored summaries.
    """
    return _col(date_col).between(F.lit(lo.date()), F.lit(hi.date()))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int")
    return F.date_from_unix_date(days)
