"""Idempotent merge of a staged change set into a history table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from chronomart.functions.comparison import all_not_null
from chronomart.functions.validity import is_open
from chronomart.operators.joins import lookup_join
from chronomart.operators.rows import between, deduplicate_rows
from chronomart.operators.snapshot import ENDS_AT, end_versions, open_versions
from chronomart.spec import (
    CHANGE_TYPE,
    DELETE,
    INSERT,
    UPDATE,
    VALID_FROM,
    VALID_TO,
    VERSION_ID,
    HistorySpec,
)


def apply_changes(
    history: DataFrame, changes: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Apply the change set's closes and inserts to the history, skipping any that are already applied."""
    merged_df = close_versions(history, changes, spec).unionByName(
        get_pending_inserts(history, changes, spec), allowMissingColumns=True
    )
    return merged_df.select(spec.history_columns(merged_df.columns))


def close_versions(
    history: DataFrame, changes: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Close the open versions matched by 'update' and 'delete' rows, using the earliest end if several match.

    Closed versions never change, so they bypass the join.
    """
    updated_df = end_versions(
        _with_close_times(history, changes, spec), spec, col(ENDS_AT)
    ).drop(ENDS_AT)
    return updated_df.unionByName(history.filter(~is_open()))


def get_pending_closes(
    history: DataFrame, changes: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return the versions that `close_versions` would close, unmodified, with their close time in `ENDS_AT`."""
    return _with_close_times(history, changes, spec).filter(isnotnull(ENDS_AT))


def get_pending_inserts(
    history: DataFrame, changes: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return the versions from 'insert' rows that are not yet in the history, without exact duplicates."""
    join_keys = _identity(spec)
    inserts_df = deduplicate_rows(
        changes.filter(col(CHANGE_TYPE) == INSERT).drop(CHANGE_TYPE)
    )
    return lookup_join(
        inserts_df,
        history.filter(all_not_null(join_keys)).select(*join_keys),
        join_keys,
        "left_anti",
    )


def near_inserts(
    history: DataFrame, changes: DataFrame, spec: HistorySpec
) -> DataFrame:
    """The part of the history that `due_inserts` has to see: the span of surrogate keys that the inserts cover.

    Staged inserts have the newest keys, so older versions are neither read nor shuffled.
    """
    if not (key := spec.surrogate_key):
        return history
    key_range = (
        changes.filter(col(CHANGE_TYPE) == INSERT).agg(F.min(key), F.max(key)).first()
    )
    return history.filter(between(key, *key_range))


def match_versions(
    history: DataFrame, changes: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Look up each change row's stored version, adding a `matched` flag and `stored_valid_to`."""
    join_keys = _identity(spec)
    stored_df = history.filter(all_not_null(join_keys)).select(
        *join_keys, lit(True).alias("matched"), col(VALID_TO).alias("stored_valid_to")
    )
    return lookup_join(changes, stored_df, join_keys).withColumn(
        "matched", isnotnull("matched")
    )


def classify_changes(
    history: DataFrame, changes: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Classify each distinct change against the history, and count its occurrences in `copies`.

    The `outcome` is 'due' (pending), 'applied', 'orphan' (it closes a version that is not stored), 'conflict'
    (that version was closed at a different time) or 'invalid' (its change type is unknown).
    """
    is_matched = col("matched")
    stored_end = col("stored_valid_to")
    close_outcome = (
        when(~is_matched, "orphan")
        .when(stored_end.isNull(), "due")
        .when(stored_end == col(VALID_TO), "applied")
        .otherwise("conflict")
    )
    outcome = (
        when(col(CHANGE_TYPE) == INSERT, when(is_matched, "applied").otherwise("due"))
        .when(col(CHANGE_TYPE).isin(UPDATE, DELETE), close_outcome)
        .otherwise("invalid")
    )
    deduplicated_df = deduplicate_rows(changes, copies=count("*"))
    return match_versions(history, deduplicated_df, spec).withColumn("outcome", outcome)


def _with_close_times(
    history: DataFrame, changes: DataFrame, spec: HistorySpec
) -> DataFrame:
    join_keys = _identity(spec)
    closes_df = changes.filter(
        col(CHANGE_TYPE).isin(UPDATE, DELETE) & all_not_null(join_keys)
    )
    return lookup_join(
        open_versions(history),
        closes_df.groupBy(*join_keys).agg(F.min(VALID_TO).alias(ENDS_AT)),
        join_keys,
    )


def _identity(spec: HistorySpec) -> list[str]:
    """Return the join keys that match a change row to a stored version. A null in any of them prevents a match."""
    return [*spec.key_column, *spec.keys, VERSION_ID, VALID_FROM]
