"""Point-in-time queries on a history. Null keys are ignored, and current flags never determine validity."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from chronomart.functions.comparison import fields_differ, all_not_null
from chronomart.functions.time import timestamp_lit
from chronomart.functions.validity import CURRENT, is_valid_at, has_duration
from chronomart.operators.calendar import Calendar
from chronomart.operators.intervals import merge_overlapping
from chronomart.operators.ordering import Ordering
from chronomart.operators.rows import get_latest_rows
from chronomart.operators.snapshot import open_versions
from chronomart.sources.local import local_rows
from chronomart.spec import VALID_FROM, VALID_TO, HistorySpec


def get_current_state(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the latest open version for each key, with the key's open version count in `open_versions`."""
    candidates = open_versions(history).filter(all_not_null(spec.keys))
    return get_latest_rows(
        candidates, spec.keys, [_get_tiebreaker_column(spec)], open_versions=count("*")
    )


def get_states_as_of(
    history: DataFrame, spec: HistorySpec, times: Iterable[datetime]
) -> DataFrame:
    """Return each key's valid version at each of `times` (`as_of`), taking the latest if several overlap."""
    as_of = explode(Calendar(times).between(col(VALID_FROM), col(VALID_TO)))
    exploded = history.filter(all_not_null(spec.keys)).withColumn("as_of", as_of)
    if not spec.surrogate_key:
        return get_latest_rows(exploded, [*spec.keys, "as_of"], [VALID_FROM])
    # Explode and shuffle only the key columns, then join the remaining columns back in.
    latest_keys = exploded.groupBy(*spec.keys, "as_of").agg(
        F.max(spec.surrogate_key).alias(spec.surrogate_key)
    )
    return history.join(latest_keys.drop(*spec.keys), spec.surrogate_key)


def get_history_as_of(
    history: DataFrame, spec: HistorySpec, as_of: datetime
) -> DataFrame:
    """Reconstruct the full history at `as_of`, excluding later versions and reopening those closed since."""
    ends_later = col(VALID_TO) > timestamp_lit(as_of)
    reopened_values = {VALID_TO: lit(None), **dict.fromkeys(spec.flag_column, CURRENT)}
    return history.filter(col(VALID_FROM) <= timestamp_lit(as_of)).withColumns(
        {
            name: when(ends_later, value).otherwise(col(name))
            for name, value in reopened_values.items()
        }
    )


def compute_net_changes(
    history: DataFrame,
    spec: HistorySpec,
    columns: Sequence[str],
    old_time: datetime,
    new_time: datetime,
) -> DataFrame:
    """Return the keys whose net `change` between two timestamps is 'added', 'removed', or 'changed' in any of `columns`.

    The structs `old` and `new` hold the two versions' surrogate keys and columns.
    """

    def get_state_at(as_of: datetime) -> Column:
        rank = when(
            is_valid_at(timestamp_lit(as_of)), col(_get_tiebreaker_column(spec))
        )
        return max_by(struct(*spec.key_column, *columns), rank)

    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(
            fields_differ(old, new, [history.schema[name] for name in columns]),
            "changed",
        )
    )
    return (
        history.filter(
            all_not_null(spec.keys)
            & (
                is_valid_at(timestamp_lit(old_time))
                | is_valid_at(timestamp_lit(new_time))
            )
        )
        .groupBy(*spec.keys)
        .agg(get_state_at(old_time).alias("old"), get_state_at(new_time).alias("new"))
        .withColumn("change", change_type)
        .filter(isnotnull("change"))
    )


def roll_forward(
    history: DataFrame, spec: HistorySpec, times: Iterable[datetime]
) -> DataFrame:
    """Count keys for each period between consecutive `times`: `opening`, `joined`, `departed`, `closing`.

    Validity intervals are rounded up to `times`, which bounds each key's window by the number of timestamps.
    The counts are then running sums over one row per timestamp.
    """
    calendar = Calendar(times)
    rounded = history.filter(all_not_null(spec.keys)).select(
        *spec.keys,
        *(
            calendar.at_or_after(col(name)).alias(name)
            for name in (VALID_FROM, VALID_TO)
        )
    )
    nonempty_intervals = rounded.filter(isnotnull(VALID_FROM) & has_duration())
    period_changes = (
        merge_overlapping(nonempty_intervals, Ordering(spec.keys, [VALID_FROM]))
        .unpivot([], [VALID_FROM, VALID_TO], "edge", "period_end")
        .groupBy("period_end")
        .agg(
            count_if(col("edge") == VALID_FROM).alias("joined"),
            count_if(col("edge") == VALID_TO).alias("departed"),
        )
    )
    periods = local_rows(
        history.sparkSession,
        pairwise([None, *calendar.times]),
        "period_start timestamp_ntz, period_end timestamp_ntz",
    )
    net_change = col("joined") - col("departed")
    return (
        periods.join(period_changes, "period_end", "left")
        .fillna(0)
        .withColumn("closing", F.sum(net_change).over(Window.orderBy("period_end")))
        .filter(isnotnull("period_start"))
        .select(
            "period_start",
            (col("closing") - net_change).alias("opening"),
            "joined",
            "departed",
            "closing",
        )
    )


def _get_tiebreaker_column(spec: HistorySpec) -> str:
    """Return the column that breaks ties between overlapping versions of the same key."""
    return spec.surrogate_key or VALID_FROM
