"""History repair, compaction, retraction, erasure and inferred members. Retained versions keep their surrogate keys."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    when,
)

from chronomart.functions.comparison import any_of, is_distinct_from, all_not_null
from chronomart.functions.time import timestamp_lit
from chronomart.functions.validity import (
    current_flag,
    has_duration,
    max_valid_to,
    version_id,
)
from chronomart.operators.dimension import UNKNOWN_KEY
from chronomart.operators.integrity import apply_in_version_order
from chronomart.operators.intervals import chain_identical
from chronomart.operators.joins import lookup_join
from chronomart.operators.keys import assign_surrogate_keys
from chronomart.operators.ordering import lead_scan
from chronomart.operators.snapshot import get_max_surrogate_key, with_version_metadata
from chronomart.spec import (
    CHANGE_HASH,
    UPDATED_AT,
    VALID_FROM,
    VALID_TO,
    VERSION_ID,
    HistorySpec,
)

REMOVED_FOR = "removed_for"
KEPT_KEY = "kept_key"


def plan_repair(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return every version, either corrected or tagged with a removal reason in `removed_for`.

    Versions with a null business key are tagged 'null_id', and all but the latest of those sharing a start time
    are tagged 'same_start'. For the rest, an end that is not after the start is cleared, the end is capped at the
    next version's start, and the current flag is recomputed. `repaired` marks changed rows. Gaps are preserved.
    """
    next_start = col("_next")
    with_next_df = apply_in_version_order(
        history,
        spec,
        lambda df, ordering: ordering.scan(df, _next=lead_scan(col(VALID_FROM))),
    )
    tagged_df = with_next_df.withColumn(
        REMOVED_FOR, when(next_start == col(VALID_FROM), "same_start")
    ).unionByName(
        history.filter(~all_not_null(spec.keys)).withColumn(
            REMOVED_FOR, lit("null_id")
        ),
        allowMissingColumns=True,
    )
    new_end = least(when(has_duration(), col(VALID_TO)), next_start)
    corrections = {
        VALID_TO: new_end,
        **dict.fromkeys(spec.flag_column, current_flag(new_end)),
    }
    is_retained = isnull(REMOVED_FOR)
    return tagged_df.withColumns(
        {
            **{
                name: when(is_retained, value).otherwise(col(name))
                for name, value in corrections.items()
            },
            "repaired": is_retained
            & any_of(
                is_distinct_from(name, value) for name, value in corrections.items()
            ),
        }
    ).drop("_next")


def plan_compaction(
    history: DataFrame, spec: HistorySpec, columns: Sequence[str]
) -> DataFrame:
    """Add `kept_key`, the first surrogate key in each chain of contiguous versions with equal `columns`.

    A gap or overlap breaks the chain. A version with a null business key or no duration forms its own chain.
    """
    is_valid = all_not_null(spec.keys) & has_duration()
    assign_chains = partial(
        chain_identical, columns=columns, name=KEPT_KEY, unordered=spec.unordered
    )
    chained_df = apply_in_version_order(history.filter(is_valid), spec, assign_chains)
    invalid_df = history.filter(~is_valid).withColumn(KEPT_KEY, col(spec.surrogate_key))
    return chained_df.withColumn(
        KEPT_KEY, col(KEPT_KEY)[spec.surrogate_key]
    ).unionByName(invalid_df)


def plan_retraction(
    history: DataFrame,
    spec: HistorySpec,
    run_ts: datetime,
    next_run_ts: datetime | None,
) -> DataFrame:
    """Return every version with the run at `run_ts` rolled back, and the surrogate key it maps to in `kept_key`.

    Starts and ends written by that run move to the next run, or are undone if there is none. A version seen only
    by that run maps to the unknown member's key. Equal versions that become contiguous share the earlier one's key.
    """
    if not (spec.compares_values and spec.close_missing and spec.surrogate_key):
        raise ValueError(
            "a run can only be withdrawn where values are compared, missing keys closed and keys issued"
        )
    run = timestamp_lit(run_ts)
    next_run = timestamp_lit(next_run_ts)
    start = col(VALID_FROM)
    end = col(VALID_TO)
    is_removed = (start == run) & (next_run.isNull() | end.eqNullSafe(next_run))
    is_affected = any_of(
        bound.isNotNull() & bound.eqNullSafe(ts)
        for bound in (start, end)
        for ts in (run, next_run)
    )

    new_end = when(end == run, next_run).otherwise(end)
    new_metadata = {
        VERSION_ID: version_id(spec.keys, next_run),
        UPDATED_AT: next_run,
        VALID_FROM: next_run,
    }
    shifted_df = history.filter(is_affected & ~is_removed).withColumns(
        {
            **{
                name: when(start == run, value).otherwise(col(name))
                for name, value in new_metadata.items()
            },
            **dict.fromkeys(spec.flag_column, current_flag(new_end)),
            VALID_TO: new_end,
        }
    )
    kept_key = when(is_removed, UNKNOWN_KEY).otherwise(col(spec.surrogate_key))
    unshifted_df = history.filter(~is_affected | is_removed).withColumn(
        KEPT_KEY, kept_key
    )
    return unshifted_df.unionByName(
        plan_compaction(shifted_df, spec, spec.compared_columns(history.columns))
    )


def compact(plan_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Merge each `plan_compaction` chain into its first version, with the end, change hash and flag of its last.

    The last change hash is kept because the next snapshot is compared against it.
    """
    last_value_columns = {VALID_TO, CHANGE_HASH, *spec.flag_column}
    columns = plan_df.drop(KEPT_KEY).columns
    agg_exprs = [
        (max_by if name in last_value_columns else min_by)(name, VALID_FROM).alias(name)
        for name in columns
    ]
    return plan_df.groupBy(KEPT_KEY).agg(*agg_exprs).drop(KEPT_KEY)


def erase_deleted_entities(
    history: DataFrame,
    spec: HistorySpec,
    cutoff: datetime,
    replacements: Mapping[str, Any],
) -> DataFrame:
    """Overwrite columns in all versions of the keys deleted before `cutoff`, and flag those rows as `erased`."""
    deleted_keys_df = (
        history.filter(all_not_null(spec.keys))
        .groupBy(*spec.keys)
        .agg((max_valid_to() < timestamp_lit(cutoff)).alias("erased"))
        .filter("erased")
    )
    is_erased = isnotnull("erased")
    masked_columns = {
        name: when(is_erased, value).otherwise(col(name))
        for name, value in replacements.items()
    }
    return lookup_join(history, deleted_keys_df, spec.keys).withColumns(
        {**masked_columns, "erased": is_erased}
    )


def build_inferred_members(
    candidates_df: DataFrame, history: DataFrame, spec: HistorySpec, start: Column
) -> DataFrame:
    """Build open versions, valid from `start`, for candidates whose business key is not in the history.

    `candidates_df` must have one row per key. Surrogate keys continue from the history's maximum, in business key order.
    """
    unmatched_df = candidates_df.join(
        history.select(*spec.keys).distinct(), list(spec.keys), "left_anti"
    )
    return with_version_metadata(
        assign_surrogate_keys(
            unmatched_df,
            spec.keys,
            spec.surrogate_key,
            get_max_surrogate_key(history, spec),
        ),
        spec,
        start,
    )
