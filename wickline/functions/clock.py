"""Epoch-millisecond time helpers. Integer arithmetic keeps results independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    greatest,
    least,
    lit,
    month,
    pmod,
    year,
)

from wickline.functions.columns import all_of, as_column

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

LOOKBACK_HOURS = 2

Instant = int | str | datetime

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_millis(instant: Instant) -> int:
    """Convert a number, ISO 8601 string or datetime to epoch milliseconds. Naive times are treated as UTC."""
    if isinstance(instant, int) or (isinstance(instant, str) and instant.isdigit()):
        return int(instant)
    dt = datetime.fromisoformat(instant) if isinstance(instant, str) else instant
    return (dt.replace(tzinfo=dt.tzinfo or UTC) - _EPOCH) // timedelta(milliseconds=1)


def millis_or_now(instant: Instant | None) -> int:
    return to_millis(datetime.now(UTC) if instant is None else instant)


@dataclass(frozen=True)
class TimeRange:
    """Inclusive range from ``start`` to ``end`` in epoch milliseconds. ``None`` leaves that side unbounded."""

    start: int | None = None
    end: int | None = None

    @classmethod
    def lookback(cls, run_time: Instant, hours: int = LOOKBACK_HOURS) -> TimeRange:
        """Return a scheduled run's lookback window of ``hours``, ending at ``run_time`` truncated to the hour."""
        end = to_millis(run_time) // HOUR_MS * HOUR_MS
        return cls(end - hours * HOUR_MS, end)

    def override(self, start: Instant | None, end: Instant | None) -> TimeRange:
        """Return a copy with the given bounds replaced. ``None`` keeps the existing bound."""
        return TimeRange(
            self.start if start is None else to_millis(start),
            self.end if end is None else to_millis(end),
        )

    def whole_days(self) -> TimeRange:
        """Return this range expanded to UTC day boundaries."""
        start = None if self.start is None else self.start // DAY_MS * DAY_MS
        return TimeRange(
            start, None if self.end is None else (self.end // DAY_MS + 1) * DAY_MS - 1
        )

    def contains(self, time: Column | str) -> Column:
        bounds = []
        if self.start is not None:
            bounds.append(as_column(time) >= self.start)
        if self.end is not None:
            bounds.append(as_column(time) <= self.end)
        return all_of(bounds)


ALL_TIME = TimeRange()


def floor_to(time: Column | str, step: Column | int) -> Column:
    """Round ``time`` down to a multiple of ``step``, including for timestamps before 1970."""
    time = as_column(time)
    return time - pmod(time, lit(step))


def floor_hour(time: Column | str) -> Column:
    return floor_to(time, HOUR_MS)


def floor_div(value: Column | str, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding down."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def hours_spanned(first_hour: Column | str, last_hour: Column | str) -> Column:
    """Count the hours from ``first_hour`` to ``last_hour``, inclusive."""
    return floor_div(as_column(last_hour) - as_column(first_hour), HOUR_MS) + 1


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(floor_div(time, DAY_MS).try_cast("int"))


def clamp_timestamp(time: Column | str) -> Column:
    """Clamp ``time`` between 1970-01-01 and 2100-01-01 so outliers cannot cause overflow or excessive partitioning."""
    return greatest(least(as_column(time), lit(to_millis("2100-01-01"))), lit(0))


def utc_month(time: Column | str) -> Column:
    """Return the UTC month as ``yyyymm``, after applying :func:`clamp_timestamp`."""
    date = utc_date(clamp_timestamp(time))
    return year(date) * 100 + month(date)
