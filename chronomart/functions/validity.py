"""Expressions over the validity interval of an SCD Type 2 version."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    every,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    nullif,
    timestamp_add,
    when,
)

from chronomart.functions.time import END_OF_TIME, format_timestamp, timestamp_lit
from chronomart.spec import VALID_FROM, VALID_TO

# Allowed values of the current flag.
CURRENT, NOT_CURRENT = "Y", "N"


def is_open() -> Column:
    """True when the version's end timestamp is null, regardless of its current flag."""
    return isnull(VALID_TO)


def ends_after(timestamp: Column) -> Column:
    return is_open() | (col(VALID_TO) > timestamp)


def has_duration() -> Column:
    """False when the validity interval is empty, i.e. it ends at or before its start."""
    return ends_after(col(VALID_FROM))


def is_valid_at(timestamp: Column) -> Column:
    return (col(VALID_FROM) <= timestamp) & ends_after(timestamp)


def current_flag(valid_to: Column | str = VALID_TO) -> Column:
    """Derive the current flag from a version's end timestamp."""
    return when(isnull(valid_to), CURRENT).otherwise(NOT_CURRENT)


def inclusive_end() -> Column:
    """Return the inclusive end for `BETWEEN`: the exclusive end minus 1 ms, or `END_OF_TIME` for open versions."""
    return coalesce(
        timestamp_add("MILLISECOND", lit(-1), VALID_TO), timestamp_lit(END_OF_TIME)
    )


def nullable_inclusive_end() -> Column:
    """Return a dimension row's inclusive end, with `END_OF_TIME` mapped to null."""
    return nullif(col(VALID_TO), timestamp_lit(END_OF_TIME))


def exclusive_end() -> Column:
    """Convert a dimension row's inclusive end back to the exclusive end used in the history."""
    return timestamp_add("MILLISECOND", lit(1), nullable_inclusive_end())


def last_event(valid_to: Column | str = VALID_TO) -> Column:
    """Return a version's latest event time: its end if closed, otherwise its start."""
    return coalesce(valid_to, VALID_FROM)


def max_valid_to(valid_to: str = VALID_TO) -> Column:
    """Aggregate: return the latest end timestamp in the group, or null if any version is open."""
    return when(every(isnotnull(valid_to)), F.max(valid_to))


def version_id(keys: Sequence[str], valid_from: Column) -> Column:
    """Compute a version's ID as the MD5 hash of its business key and start timestamp.

    Key values are length-prefixed, so no character in a key can be mistaken for a delimiter.
    """
    values = [col(key).cast("string") for key in keys]
    fields = [
        field for value in values for field in (length(value).cast("string"), value)
    ]
    return md5(concat_ws("|", *fields, format_timestamp(valid_from)))
