"""Retroactive history corrections that preserve the surrogate keys already referenced by facts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, min_by, when

from chronomart.functions.comparison import is_distinct_from, all_not_null
from chronomart.functions.time import timestamp_lit
from chronomart.functions.validity import is_valid_at, is_open, max_valid_to
from chronomart.operators.intervals import chain_identical
from chronomart.operators.keys import assign_surrogate_keys
from chronomart.operators.ordering import Ordering
from chronomart.operators.rows import union_all
from chronomart.operators.snapshot import (
    align_extract_column_case,
    get_max_surrogate_key,
    with_version_metadata,
)
from chronomart.sources.scratch import materialize
from chronomart.spec import VALID_FROM, VALID_TO, HistorySpec

ACTION = "action"
KEPT = "kept"
END_MOVED = "end_moved"
ADDED = "added"
VANISHED = "vanished"


def restate(
    stored_df: DataFrame, corrected_df: DataFrame, spec: HistorySpec, max_key: int
) -> DataFrame:
    """Replace stored versions with corrected ones, which consist of source columns and a validity interval.

    A version that matches on business key and start time keeps its surrogate key, and its `action` is 'kept' or
    'end_moved'. The rest are 'added', with keys assigned from `max_key` + 1 in order of start time and business key.
    Unmatched stored versions are returned as 'vanished'; their surrogate keys are not reused.
    """
    join_keys = [*spec.keys, VALID_FROM]
    old_df = stored_df.select(
        *join_keys, spec.surrogate_key, col(VALID_TO).alias("_old_end")
    )
    action = (
        when(isnull(spec.surrogate_key), ADDED)
        .when(isnull("_survives"), VANISHED)
        .when(is_distinct_from(VALID_TO, "_old_end"), END_MOVED)
        .otherwise(KEPT)
    )
    joined_df = corrected_df.withColumn("_survives", lit(True)).join(
        old_df, join_keys, "full"
    )
    classified_df = materialize(
        joined_df.select(
            spec.surrogate_key, *corrected_df.columns, action.alias(ACTION)
        )
    )
    is_added = col(ACTION) == ADDED
    unkeyed_df = classified_df.filter(is_added).drop(spec.surrogate_key)
    added_df = assign_surrogate_keys(
        unkeyed_df, [VALID_FROM, *spec.keys], spec.surrogate_key, max_key
    )
    return with_version_metadata(
        classified_df.filter(~is_added).unionByName(added_df),
        spec,
        col(VALID_FROM),
        col(VALID_TO),
    )


def backfill_late_extract(
    history: DataFrame,
    extract: DataFrame,
    spec: HistorySpec,
    run_ts: datetime,
    next_run_ts: datetime | None,
    max_key: int | None = None,
) -> DataFrame:
    """Return the history as if a late-arriving extract had been loaded in order, with the `action` from `restate`.

    The extract applies from `run_ts` until the next run already in the history, or indefinitely if there is
    none. The state before and after that period comes from the history itself, so no other extracts are needed,
    and only versions that overlap or adjoin the period are shuffled.
    """
    if not (spec.compares_values and spec.close_missing):
        raise ValueError(
            "a late extract can only be fitted where values are compared and missing keys closed"
        )
    extract = align_extract_column_case(extract, spec, history)
    start = timestamp_lit(run_ts)
    end = timestamp_lit(next_run_ts)
    is_active_before = (col(VALID_FROM) < start) & (
        is_open() | (col(VALID_TO) >= start)
    )
    starts_within = (col(VALID_FROM) >= start) & (
        end.isNull() | (col(VALID_FROM) <= end)
    )
    is_affected = all_not_null(spec.keys) & (is_active_before | starts_within)
    affected_df = history.filter(is_affected)

    columns = spec.source_columns(history.columns)
    before_df = affected_df.filter(is_active_before).select(
        *columns, VALID_FROM, start.alias(VALID_TO)
    )
    during_df = extract.select("*", start.alias(VALID_FROM), end.alias(VALID_TO))
    after_df = affected_df.filter(is_valid_at(end)).select(
        *columns, end.alias(VALID_FROM), VALID_TO
    )
    segments_df = union_all([before_df, after_df]).unionByName(
        during_df, allowMissingColumns=True
    )

    # Each key has at most these three segments, so no skew handling is needed.
    ordering = Ordering(spec.keys, [VALID_FROM])
    chained_df = chain_identical(
        segments_df,
        ordering,
        spec.compared_columns(extract.columns),
        "_chain",
        spec.unordered,
    )
    agg_exprs = [
        min_by(name, VALID_FROM).alias(name)
        for name in columns
        if name not in spec.keys
    ]
    corrected_df = chained_df.groupBy(*spec.keys, "_chain").agg(
        *agg_exprs, max_valid_to().alias(VALID_TO)
    )

    max_key = get_max_surrogate_key(history, spec) if max_key is None else max_key
    restated_df = restate(
        affected_df,
        corrected_df.select(*columns, f"_chain.{VALID_FROM}", VALID_TO),
        spec,
        max_key,
    )
    return (
        history.filter(~is_affected)
        .withColumn(ACTION, lit(KEPT))
        .unionByName(restated_df)
    )
