"""Compare successive full extracts without requiring a history table."""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    some,
    struct,
    when,
)

from chronomart.functions.comparison import fields_differ, all_not_null
from chronomart.functions.time import timestamp_lit
from chronomart.operators.calendar import Calendar
from chronomart.operators.staging import accepted_rows
from chronomart.sources.local import local_rows
from chronomart.sources.scratch import materialize_with_metrics
from chronomart.spec import ROW_ID, RUN_TS

PREVIOUS_COLUMN = "previous"

GUARD_REPORT_SCHEMA = """
    run_ts timestamp_ntz, baseline_ts timestamp_ntz,
    baseline_ids bigint, missing_ids bigint, new_ids bigint, accepted boolean
"""


def with_previous_run(
    extracts: DataFrame, keys: Sequence[str], columns: Sequence[str], runs: Calendar
) -> DataFrame:
    """Return accepted rows with a `previous` struct of `columns` from the prior run, or null if the key was absent.

    Rows are deduplicated to one per key and run before the window is applied.
    """
    window = Window.partitionBy(*keys).orderBy(RUN_TS)
    was_present = lag(RUN_TS).over(window) == runs.before(col(RUN_TS))
    previous = when(was_present, lag(struct(*columns)).over(window))
    return accepted_rows(
        extracts.select(ROW_ID, RUN_TS, *keys, *columns), keys
    ).withColumn(PREVIOUS_COLUMN, previous)


def has_changed(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate for `with_previous_run` rows whose key was in the prior run with different values."""
    fields = [rows.schema[name] for name in columns]
    return isnotnull(PREVIOUS_COLUMN) & fields_differ(
        col(PREVIOUS_COLUMN), struct(*columns), fields
    )


def detect_column_changes(
    extracts: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per run, key and changed column, with its `old_value` and `new_value` as strings."""
    rows = with_previous_run(extracts, keys, columns, Calendar.of_runs(extracts))

    def build_change_struct(name: str) -> Column:
        change = struct(
            lit(name).alias("column_name"),
            col(PREVIOUS_COLUMN)[name].cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        return when(has_changed(rows, [name]), change)

    changes = array_compact(array(*map(build_change_struct, columns)))
    return rows.filter(has_changed(rows, columns)).select(
        RUN_TS, *keys, inline(changes)
    )


def profile_columns(
    extracts: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return exact counts of keys (`ids`), nulls, distinct values and run-to-run changes per run and column."""
    runs = Calendar.of_runs(extracts)
    rows = with_previous_run(extracts, keys, columns, runs)

    def build_profile_struct(name: str) -> Column:
        # Use a separate struct field per column so values keep their original type when counted.
        fields = [
            when(lit(field_name == name), col(field_name)).alias(field_name)
            for field_name in columns
        ]
        return struct(
            lit(name).alias("column_name"),
            when(isnotnull(name), struct(*fields)).alias("value"),
            has_changed(rows, [name]).alias("edited"),
        )

    counts = (
        rows.select(RUN_TS, inline(array(*map(build_profile_struct, columns))))
        .groupBy(RUN_TS, "column_name")
        .agg(
            count("*").alias("ids"),
            count_if(isnull("value")).alias("null_count"),
            count_distinct("value").alias("distinct_count"),
            count_if("edited").alias("edited_count"),
        )
    )
    run_column_pairs = [(run_ts, name) for run_ts in runs.times for name in columns]
    report = local_rows(
        extracts.sparkSession,
        run_column_pairs,
        f"{RUN_TS} timestamp_ntz, column_name string",
    )
    return report.join(counts, report.columns, "left").fillna(0)


class KeyTurnover(NamedTuple):
    """Key counts comparing an extract with an earlier baseline."""

    baseline_ids: int
    missing_ids: int
    new_ids: int

    def is_plausible(self, max_missing_share: float) -> bool:
        return self.missing_ids <= Fraction(str(max_missing_share)) * self.baseline_ids


def compute_key_turnover(
    baseline: DataFrame, extract: DataFrame, keys: Sequence[str]
) -> KeyTurnover:
    """Count the distinct keys in `baseline`, those missing from `extract`, and those new in `extract`."""
    old, new = col("old"), col("new")
    tagged = baseline.select(*keys, lit(True).alias("old")).union(
        extract.select(*keys, lit(False))
    )
    presence = (
        tagged.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(some(old).alias("old"), some(~old).alias("new"))
    )
    return KeyTurnover(
        *presence.agg(count_if(old), count_if(~new), count_if(~old)).first()
    )


def guard_against_mass_deletes(
    extracts: DataFrame, keys: Sequence[str], max_missing_share: float
) -> DataFrame:
    """Return one row per run, marked `accepted` unless too many keys from the last accepted run are missing.

    Runs are evaluated sequentially because each accepted run becomes the next baseline. Keys are partitioned
    by run first, so each comparison reads only two runs.
    """
    run_keys, metrics = materialize_with_metrics(
        extracts.select(RUN_TS, *keys), partition_by=RUN_TS, runs=collect_set(RUN_TS)
    )
    results, baseline_ts = [], None
    for run_ts in sorted(metrics["runs"]):
        baseline, extract = (
            run_keys.filter(col(RUN_TS) == timestamp_lit(time))
            for time in (baseline_ts, run_ts)
        )
        turnover = compute_key_turnover(baseline, extract, keys)
        accepted = turnover.is_plausible(max_missing_share)
        results.append((run_ts, baseline_ts, *turnover, accepted))
        if accepted:
            baseline_ts = run_ts
    return local_rows(extracts.sparkSession, results, GUARD_REPORT_SCHEMA)
