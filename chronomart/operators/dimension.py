"""From a history to the dimension that reports use: inclusive ends, no helper columns, an unknown member."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from chronomart.functions.text import NOT_AVAILABLE
from chronomart.functions.time import (
    END_OF_TIME,
    safe_lit,
    timestamp_lit,
    get_run_timestamp,
)
from chronomart.functions.validity import (
    CURRENT,
    inclusive_end,
    is_open,
    last_event,
    nullable_inclusive_end,
)
from chronomart.operators.rows import upsert, drop_columns
from chronomart.spec import (
    CHANGE_HASH,
    UPDATED_AT,
    VALID_FROM,
    VALID_TO,
    VERSION_ID,
    HistorySpec,
)

UNKNOWN_KEY = 0

# The unknown member's value for each column type. Every other type gets null.
TYPE_DEFAULTS = {"string": NOT_AVAILABLE, "integer": 0, "long": 0}


def build_dimension(
    history: DataFrame,
    spec: HistorySpec,
    built_at: datetime | None = None,
    exclude: Iterable[str] = (),
    overrides: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Every version in dimension form, plus the unknown member that facts without a version point to."""
    members = dimension_rows(history, spec, exclude)
    return members.unionByName(build_unknown_member(members, spec, built_at, overrides))


def refresh_dimension(
    dimension: DataFrame,
    history: DataFrame,
    spec: HistorySpec,
    exclude: Iterable[str] = (),
) -> DataFrame:
    """Upsert the versions opened or closed after the dimension's watermark."""
    changed = changed_since(history, get_watermark(dimension, spec))
    return upsert(dimension, dimension_rows(changed, spec, exclude), spec.key_column)


def dimension_rows(
    history: DataFrame, spec: HistorySpec, exclude: Iterable[str] = ()
) -> DataFrame:
    """Drop the helper and `exclude` columns from the history and make `valid_to` inclusive."""
    if not spec.surrogate_key:
        raise ValueError("a dimension needs a history with a surrogate key")
    attributes = drop_columns(
        history, [CHANGE_HASH, VERSION_ID, *spec.validity_columns, *exclude]
    ).columns
    return history.select(*attributes, *spec.validity_columns).withColumn(
        VALID_TO, inclusive_end()
    )


def unknown_member(
    members: DataFrame, overrides: Mapping[str, Any] | None = None
) -> DataFrame:
    """Return one row with the schema of `members`: 'N/A' for strings, 0 for int and bigint, and null otherwise.

    `overrides` maps case-insensitive column names to constants or Columns that replace these defaults.
    """
    override_values = {name.lower(): value for name, value in (overrides or {}).items()}
    unknown_columns = override_values.keys() - {
        name.lower() for name in members.columns
    }
    if unknown_columns:
        raise ValueError(
            f"overrides name no column: {', '.join(sorted(unknown_columns))}"
        )
    columns = [
        safe_lit(
            override_values.get(
                field.name.lower(), TYPE_DEFAULTS.get(field.dataType.typeName())
            )
        )
        .cast(field.dataType)
        .alias(field.name)
        for field in members.schema
    ]
    return members.sparkSession.range(1, numPartitions=1).select(columns)


def build_unknown_member(
    members: DataFrame,
    spec: HistorySpec,
    built_at: datetime | None = None,
    overrides: Mapping[str, Any] | None = None,
) -> DataFrame:
    """A dimension's unknown member: key 0, and current from `built_at`, or from now, to the end of time."""
    start = built_at or get_run_timestamp()
    fixed_values = {
        spec.surrogate_key: UNKNOWN_KEY,
        UPDATED_AT: start,
        VALID_FROM: start,
        VALID_TO: END_OF_TIME,
    }
    return unknown_member(
        members,
        {
            **(overrides or {}),
            **fixed_values,
            **dict.fromkeys(spec.flag_column, CURRENT),
        },
    )


def max_event_time(spec: HistorySpec, include_unknown: bool = False) -> Column:
    """Return an aggregate expression for the latest time a dimension version was opened or closed.

    The unknown member starts at build time, so including it would hide changes dated before the build.
    """
    is_included = lit(include_unknown) | (col(spec.surrogate_key) != UNKNOWN_KEY)
    return F.max(when(is_included, last_event(nullable_inclusive_end())))


def get_watermark(dimension: DataFrame, spec: HistorySpec) -> datetime | None:
    return dimension.agg(max_event_time(spec)).first()[0]


def is_after_watermark(watermark: datetime | None) -> Column:
    """Return a predicate matching history rows whose `last_event` is after `watermark`, or all rows if it is None.

    Compares the stored columns directly, since a predicate on a computed value cannot be pushed down.
    """
    if watermark is None:
        return lit(True)
    return (col(VALID_TO) > timestamp_lit(watermark)) | (
        is_open() & (col(VALID_FROM) > timestamp_lit(watermark))
    )


def changed_since(history: DataFrame, watermark: datetime | None) -> DataFrame:
    return history.filter(is_after_watermark(watermark))
