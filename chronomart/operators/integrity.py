"""Integrity checks for SCD Type 2 history tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chronomart.functions.comparison import is_distinct_from, all_not_null
from chronomart.functions.validity import current_flag, ends_after, has_duration
from chronomart.operators.checks import find_duplicate_rows
from chronomart.operators.intervals import max_preceding_end
from chronomart.operators.ordering import (
    OrderedStep,
    Ordering,
    lead_scan,
    apply_in_key_order,
)
from chronomart.operators.rows import union_tagged
from chronomart.operators.snapshot import open_versions
from chronomart.spec import VALID_FROM, VERSION_ID, HistorySpec

RULE = "rule"


def apply_in_version_order(
    history: DataFrame, spec: HistorySpec, step: OrderedStep
) -> DataFrame:
    """Run `step` over each non-null key's versions, ordered by start and then by surrogate key."""
    return apply_in_key_order(
        history.filter(all_not_null(spec.keys)),
        spec.keys,
        [VALID_FROM, *spec.key_column],
        step,
    )


def find_history_violations(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return one row per version and violated `rule`. Gaps between versions are allowed.

    The rules are 'null_id', 'several_open', 'repeated_version_id', 'wrong_flag', and those of
    `find_interval_violations`.
    """
    violations = {
        "null_id": history.filter(~all_not_null(spec.keys)),
        "several_open": find_duplicate_rows(open_versions(history), spec.keys),
        "repeated_version_id": find_duplicate_rows(history, [VERSION_ID]),
    }
    if spec.current_flag:
        violations["wrong_flag"] = history.filter(
            is_distinct_from(spec.current_flag, current_flag())
        )
    return union_tagged(RULE, violations).unionByName(
        find_interval_violations(history, spec)
    )


def find_interval_violations(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return versions that do not end after their start ('bad_interval') or overlap another version ('overlap').

    Ordered by start, a version overlaps another exactly when an earlier one ends after its start or the
    next one starts before its end, so no pairwise self-join is needed.
    """

    def find_overlaps(versions: DataFrame, ordering: Ordering) -> DataFrame:
        scanned = ordering.scan(
            versions, _reach=max_preceding_end(), _next=lead_scan(col(VALID_FROM))
        )
        max_end = col("_reach")
        next_start = col("_next")
        overlaps_earlier = max_end["forever"] | (max_end["end"] > col(VALID_FROM))
        return scanned.filter(
            overlaps_earlier | (next_start.isNotNull() & ends_after(next_start))
        )

    overlaps = apply_in_version_order(
        history.filter(has_duration()), spec, find_overlaps
    ).drop("_reach", "_next")
    return union_tagged(
        RULE, {"bad_interval": history.filter(~has_duration()), "overlap": overlaps}
    )
