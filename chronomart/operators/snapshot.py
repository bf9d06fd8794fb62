"""A single SCD Type 2 run: compare a full extract with the open versions, then close and insert versions.

An extract's business keys must be unique and non-null; `accepted_rows` and `ExtractValidator` enforce this.
The history may contain invalid data: versions with a null key are left unchanged, and multiple open versions
of the same key are evaluated independently.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when
from pyspark.sql.types import StructField, StructType

from chronomart.functions.comparison import comparison_key, fields_differ, all_not_null
from chronomart.functions.time import timestamp_lit
from chronomart.functions.validity import (
    CURRENT,
    NOT_CURRENT,
    current_flag,
    is_open,
    version_id,
)
from chronomart.operators.checks import CheckFailed
from chronomart.operators.joins import lookup_join, hint_sort_merge
from chronomart.operators.keys import assign_surrogate_keys, max_key_or_zero
from chronomart.operators.rows import union_all, union_tagged
from chronomart.operators.schemas import align_column_case, add_missing_columns
from chronomart.spec import (
    CHANGE_TYPE,
    DELETE,
    INSERT,
    UPDATE,
    UPDATED_AT,
    VALID_FROM,
    VALID_TO,
    VERSION_ID,
    HistorySpec,
)

# Temporary column holding the timestamp at which an outdated version will be closed.
ENDS_AT = "_end"


class UnsoundTimes(CheckFailed):
    """Raised when a run would create an empty, inverted or overlapping validity interval.

    `faults` holds the offending keys, each with its `reason`.
    """

    def __init__(self, violations: DataFrame, examples: list[Row]):
        super().__init__(
            f"the run's times are unsound, for example {[row.asDict() for row in examples]}"
        )
        self.faults = violations


def open_versions(history: DataFrame) -> DataFrame:
    return history.filter(is_open())


def snapshot(
    history: DataFrame | None, extract: DataFrame, spec: HistorySpec, run_ts: datetime
) -> DataFrame:
    """Apply one extract and return the updated history. On the initial load, every row becomes an open version.

    A column added to the extract is null in older versions and compared as null. A column dropped from it keeps
    its stored values, is null in new versions and is not compared. Column names are case-insensitive.
    With `check_times` enabled, raises `UnsoundTimes` if the run fails `validate_version_times`.
    """
    extract = align_extract_column_case(extract, spec, history)
    if history is None:
        return build_new_versions(extract, spec, run_ts)
    versions = open_versions(history)
    updated = close_outdated_versions(versions, extract, spec, run_ts).drop(CHANGE_TYPE)
    inserts = build_new_versions(
        find_new_or_changed_rows(versions, extract, spec, run_ts),
        spec,
        run_ts,
        get_max_surrogate_key(history, spec),
    )
    if spec.check_times:
        validate_version_times(
            history,
            find_outdated_versions(versions, extract, spec, run_ts),
            inserts,
            spec,
        )
    return union_all(
        add_missing_columns(df, updated.schema)
        for df in (updated, inserts, history.filter(~is_open()))
    )


def change_set(
    history: DataFrame, extract: DataFrame, spec: HistorySpec, run_ts: datetime
) -> DataFrame:
    """Return the changes `snapshot` would make, one row per action, for review or for a later `apply_changes`.

    A new key produces an 'insert', a changed key an 'update' and an 'insert', and a missing key a 'delete'.
    """
    extract = align_extract_column_case(extract, spec, history)
    inserts = detect_inserts(history, extract, spec, run_ts)
    if spec.check_times:
        validate_version_times(
            history,
            find_outdated_versions(open_versions(history), extract, spec, run_ts),
            inserts,
            spec,
        )
    return inserts.unionByName(detect_closes(history, extract, spec, run_ts))


def detect_inserts(
    history: DataFrame, extract: DataFrame, spec: HistorySpec, run_ts: datetime
) -> DataFrame:
    """Return the 'insert' rows of a change set: new versions, with the keys that an actual run would assign."""
    new_or_changed = find_new_or_changed_rows(
        open_versions(history),
        align_extract_column_case(extract, spec, history),
        spec,
        run_ts,
    )
    inserts = build_new_versions(
        new_or_changed, spec, run_ts, get_max_surrogate_key(history, spec)
    )
    return inserts.select(lit(INSERT).alias(CHANGE_TYPE), "*")


def detect_closes(
    history: DataFrame, extract: DataFrame, spec: HistorySpec, run_ts: datetime
) -> DataFrame:
    """Return the 'update' and 'delete' rows of a change set.

    Each row identifies the version it closes. Attributes hold the extract's values for updates and null for deletes.
    """
    extract = align_extract_column_case(extract, spec, history)
    outdated = _compare(open_versions(history), extract, spec, run_ts).filter(
        isnotnull(CHANGE_TYPE)
    )
    new_values = {
        name: col("_new")[name] for name in extract.columns if name not in spec.keys
    }
    closes = end_versions(outdated, spec, col(ENDS_AT)).withColumns(
        {**new_values, UPDATED_AT: col(ENDS_AT)}
    )
    return closes.select(CHANGE_TYPE, *spec.history_columns(extract.columns))


def align_extract_column_case(
    extract: DataFrame, spec: HistorySpec, history: DataFrame | None = None
) -> DataFrame:
    """Rename the extract's columns to match the casing in the history, falling back to the casing in `spec`."""
    spec_columns = [*spec.keys, *(spec.tracked or ()), *spec.untracked, *spec.unordered]
    return align_column_case(
        extract, spec_columns if history is None else [*spec_columns, *history.columns]
    )


def find_outdated_versions(
    versions: DataFrame, extract: DataFrame, spec: HistorySpec, run_ts: datetime
) -> DataFrame:
    """Return the open `versions` changed in or missing from the extract, still open, with `change_type` and `ENDS_AT`."""
    return (
        _compare(versions, extract, spec, run_ts)
        .filter(isnotnull(CHANGE_TYPE))
        .drop("_new")
    )


def validate_version_times(
    history: DataFrame, outdated: DataFrame, inserts: DataFrame, spec: HistorySpec
) -> None:
    """Raise `UnsoundTimes` if a version would close at or before its start, or open before its key's latest end."""
    last_ends = hint_sort_merge(
        history.filter(~is_open())
        .groupBy(*spec.keys)
        .agg(F.max(VALID_TO).alias("_last_end"))
    )
    invalid_by_reason = {
        "ends_at_or_before_start": outdated.filter(col(ENDS_AT) <= col(VALID_FROM)),
        "opens_before_last_end": lookup_join(
            inserts, last_ends, spec.keys, "inner", col(VALID_FROM) < col("_last_end")
        ),
    }
    violations = union_tagged(
        "reason",
        {reason: df.select(*spec.keys) for reason, df in invalid_by_reason.items()},
    ).distinct()
    if examples := violations.take(3):
        raise UnsoundTimes(violations, examples)


def close_outdated_versions(
    versions: DataFrame, extract: DataFrame, spec: HistorySpec, run_ts: datetime
) -> DataFrame:
    """Return all `versions`, closing those changed in or missing from the extract and setting their `change_type`."""
    updated = end_versions(
        _compare(versions, extract, spec, run_ts), spec, col(ENDS_AT)
    ).drop("_new", ENDS_AT)
    return updated.select(*spec.history_columns(updated.columns), CHANGE_TYPE)


def find_new_or_changed_rows(
    versions: DataFrame, extract: DataFrame, spec: HistorySpec, run_ts: datetime
) -> DataFrame:
    """Return the extract rows that need a new version because they have no up-to-date match in the open `versions`."""
    if spec.compares_values:
        state = comparison_key(
            _get_compared_fields(spec, extract.schema), spec.unordered
        ).alias("_state")
        existing = add_missing_columns(versions, extract.schema).select(
            *spec.keys, state
        )
        incoming = extract.select("*", state)
    else:
        existing = open_versions(
            close_outdated_versions(versions, extract, spec, run_ts)
        ).select(*spec.keys)
        incoming = extract
    return incoming.join(
        hint_sort_merge(existing.distinct()), existing.columns, "left_anti"
    ).select(extract.columns)


def build_new_versions(
    df: DataFrame, spec: HistorySpec, run_ts: datetime, key_offset: int = 0
) -> DataFrame:
    """Convert each row to an open version. Surrogate keys start after `key_offset`, in business key order."""
    spec.require_free_names(df.columns)
    keyed = (
        assign_surrogate_keys(df, spec.keys, spec.surrogate_key, key_offset)
        if spec.surrogate_key
        else df
    )
    return with_version_metadata(
        keyed, spec, get_version_start(spec, timestamp_lit(run_ts))
    )


def with_version_metadata(
    df: DataFrame, spec: HistorySpec, start: Column, end: Column | None = None
) -> DataFrame:
    """Add the metadata columns for versions valid from `start` to `end`, and apply the history's column order."""
    flag = lit(CURRENT) if end is None else current_flag(end)
    metadata_columns = {
        VERSION_ID: version_id(spec.keys, start),
        UPDATED_AT: start,
        VALID_FROM: start,
        VALID_TO: timestamp_lit(None) if end is None else end,
        **dict.fromkeys(spec.flag_column, flag),
    }
    return df.withColumns(metadata_columns).select(spec.history_columns(df.columns))


def end_versions(versions: DataFrame, spec: HistorySpec, end: Column) -> DataFrame:
    """Close the versions where `end` is not null. Sets `valid_to` and the current flag, but not `updated_at`."""
    flags = {
        name: when(end.isNull(), col(name)).otherwise(NOT_CURRENT)
        for name in spec.flag_column
    }
    return versions.withColumns({VALID_TO: coalesce(end, VALID_TO), **flags})


def get_version_start(spec: HistorySpec, run_ts: Column) -> Column:
    """Return a new version's start timestamp: the row's `spec.version_time` value if available, otherwise `run_ts`."""
    return (
        coalesce(col(spec.version_time).cast("timestamp_ntz"), run_ts)
        if spec.version_time
        else run_ts
    )


def has_changed(
    spec: HistorySpec, old: Column, new: Column, extract_schema: StructType
) -> Column:
    """Check whether the row `new` supersedes the version `old`. Both are structs that include `valid_from`."""
    if spec.changed:
        return spec.changed(old, new)
    if spec.version_time:
        return new[VALID_FROM] > old[VALID_FROM]
    return fields_differ(
        old, new, _get_compared_fields(spec, extract_schema), spec.unordered
    )


def get_max_surrogate_key(history: DataFrame, spec: HistorySpec) -> int:
    """The greatest surrogate key so far. Closed versions count, so that no key is used twice."""
    return (
        history.agg(max_key_or_zero(spec.surrogate_key)).first()[0]
        if spec.surrogate_key
        else 0
    )


def _get_compared_fields(
    spec: HistorySpec, extract_schema: StructType
) -> list[StructField]:
    compared_columns = spec.compared_columns(extract_schema.names)
    fields = [field for field in extract_schema if field.name in compared_columns]
    if compared_columns and not fields:
        raise ValueError(
            f"the extract has none of the tracked columns {', '.join(compared_columns)}"
        )
    return fields


def _compare(
    versions: DataFrame, extract: DataFrame, spec: HistorySpec, run_ts: datetime
) -> DataFrame:
    """Join each open version to its extract row (`_new`), and set `change_type` and `ENDS_AT` if it is outdated."""
    spec.require_free_names(extract.columns)
    run_ts_lit = timestamp_lit(run_ts)
    versions = add_missing_columns(versions, extract.schema)
    missing_columns = [
        name for name in spec.tracked or () if name not in versions.columns
    ]
    if missing_columns:
        raise ValueError(
            f"neither extract nor history has the tracked columns {', '.join(missing_columns)}"
        )

    extract_row = struct("*", get_version_start(spec, run_ts_lit).alias(VALID_FROM))
    joined = lookup_join(
        versions,
        hint_sort_merge(extract.select(*spec.keys, extract_row.alias("_new"))),
        spec.keys,
    )
    old = struct(*versions.columns)
    new = col("_new")
    is_present = new[VALID_FROM].isNotNull()
    change_type = when(is_present & has_changed(spec, old, new, extract.schema), UPDATE)
    if spec.close_missing:
        change_type = change_type.when(~is_present & all_not_null(spec.keys), DELETE)
    # Derive both columns in one projection so that the optimizer can prune unused fields of `_new`.
    end = when(change_type.isNotNull(), coalesce(new[VALID_FROM], run_ts_lit))
    return joined.withColumns({CHANGE_TYPE: change_type, ENDS_AT: end})
