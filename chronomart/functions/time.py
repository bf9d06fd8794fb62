"""Times as UTC `timestamp_ntz` values. Nothing here depends on the session's time zone."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, overlay, to_date, trunc

# The inclusive end that a dimension gives to open versions.
END_OF_TIME = datetime(9999, 12, 31, 23, 59, 59, 999000)

EPOCH = datetime(1970, 1, 1)


def get_run_timestamp() -> datetime:
    """The time now. Read it once per run: `current_timestamp()` would move between a run's actions."""
    return as_utc(datetime.now(UTC))


def as_utc(time: datetime) -> datetime:
    """The same time in UTC and without a zone. A time that has no zone is taken to be UTC already."""
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def month_starts(
    first: datetime, last: datetime, step: int = 1
) -> tuple[datetime, ...]:
    """The first instant of every `step`-th month, from the month of `first` to that of `last`."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month, step)
    return tuple(datetime(month // 12, month % 12 + 1, 1) for month in months)


def timestamp_lit(time: datetime | None) -> Column:
    """A constant time, or a typed null."""
    return lit(time and as_utc(time).isoformat()).cast("timestamp_ntz")


def safe_lit(value: Any) -> Column:
    """Like `lit`, but a datetime stays clear of the session's time zone."""
    return timestamp_lit(value) if isinstance(value, datetime) else lit(value)


def timestamp_array_lit(times: Sequence[datetime]) -> Column:
    """A constant array of times."""
    return lit([as_utc(time).isoformat() for time in times]).cast(
        "array<timestamp_ntz>"
    )


def interval_lit(length: timedelta) -> Column:
    """A constant interval."""
    return expr(f"INTERVAL {length // timedelta(microseconds=1)} MICROSECONDS")


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """`end` minus `start` in whole units, rounded towards zero."""
    return call_function("div", end - start, interval_lit(unit))


def micros_between(start: Column, end: Column) -> Column:
    return elapsed(start, end, timedelta(microseconds=1))


def epoch_micros(time: Column) -> Column:
    return micros_between(timestamp_lit(EPOCH), time)


def trunc_to_month(time: Column | str) -> Column:
    """The first day of the time's month."""
    return trunc(to_date(time), "month")


def format_timestamp(time: Column) -> Column:
    """The time with six fraction digits, like '9999-12-31 23:59:59.999000'.

    `date_format` is avoided because it passes through the session's zone, which shifts times that fall in
    a daylight-saving gap.
    """
    return overlay(lit("0000-00-00 00:00:00.000000"), time.cast("string"), 1)
