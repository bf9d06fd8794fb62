"""Entity lifecycle and per-run change metrics derived from a history table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    every,
    lit,
    max_by,
    row_number,
    some,
    struct,
    when,
)

from chronomart.functions.comparison import is_distinct_from, all_not_null
from chronomart.functions.time import micros_between
from chronomart.functions.validity import has_duration, is_open
from chronomart.operators.integrity import apply_in_version_order
from chronomart.operators.intervals import merge_overlapping
from chronomart.operators.joins import lookup_join
from chronomart.operators.ordering import (
    Ordering,
    apply_in_key_order,
    forward_fill_scan,
    previous,
    row_count,
)
from chronomart.spec import RUN_TS, VALID_FROM, VALID_TO, HistorySpec


def changes_per_run(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Count the keys `added`, `changed` and `deleted` at each timestamp where a version starts or ends."""
    has_start = col("starts")
    has_end = col("ends")
    return (
        history.unpivot(list(spec.keys), [VALID_FROM, VALID_TO], "edge", RUN_TS)
        .filter(all_not_null([RUN_TS, *spec.keys]))
        .groupBy(RUN_TS, *spec.keys)
        .agg(
            some(col("edge") == VALID_FROM).alias("starts"),
            some(col("edge") == VALID_TO).alias("ends"),
        )
        .groupBy(RUN_TS)
        .agg(
            count_if(has_start & ~has_end).alias("added"),
            count_if(has_start & has_end).alias("changed"),
            count_if(has_end & ~has_start).alias("deleted"),
        )
    )


def get_presence_periods(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return each key's continuous presence periods, numbered, with their `versions` count and preceding gap."""

    def number_periods(versions_df: DataFrame, ordering: Ordering) -> DataFrame:
        merged_df = merge_overlapping(
            versions_df.withColumn("versions", lit(1)),
            ordering,
            versions=F.sum("versions"),
        )
        return ordering.scan(
            merged_df, spell_number=row_count(), _left=previous(col(VALID_TO))
        )

    valid_df = history.filter(all_not_null(spec.keys) & has_duration())
    periods_df = apply_in_key_order(valid_df, spec.keys, [VALID_FROM], number_periods)
    return periods_df.withColumn(
        "gap_micros", micros_between(col("_left"), col(VALID_FROM))
    ).drop("_left")


def get_latest_values(history: DataFrame, spec: HistorySpec, column: str) -> DataFrame:
    """Return each key's `latest` value of a column, even if null or from a closed version, and `is_deleted` flag."""
    latest_value = max_by(column, struct(VALID_FROM, *spec.key_column))
    grouped = history.filter(all_not_null(spec.keys)).groupBy(*spec.keys)
    return grouped.agg(
        latest_value.alias("latest"), every(~is_open()).alias("is_deleted")
    )


def with_previous_and_latest(
    history: DataFrame, spec: HistorySpec, column: str
) -> DataFrame:
    """Add `version_number`, the column's `previous` distinct value, and the columns from `get_latest_values`."""

    def add_previous_value(versions_df: DataFrame, ordering: Ordering) -> DataFrame:
        numbered_df = ordering.scan(
            versions_df, version_number=row_count(), _before=previous(col(column))
        )
        replaced_value = when(is_distinct_from("_before", column), struct("_before"))
        return ordering.scan(
            numbered_df, previous=forward_fill_scan(replaced_value)
        ).drop("_before")

    with_previous_df = apply_in_version_order(
        history, spec, add_previous_value
    ).withColumn("previous", col("previous._before"))
    return lookup_join(
        with_previous_df, get_latest_values(history, spec, column), spec.keys
    )


def find_most_reverted_keys(
    history: DataFrame, spec: HistorySpec, column: str, limit: int
) -> DataFrame:
    """Return the top `limit` keys by how often `column` immediately reverts to its prior value (A -> B -> A).

    Ties are broken by `versions` descending, then by key ascending. `position` is 1-based.
    """

    def count_reverts(versions_df: DataFrame, ordering: Ordering) -> DataFrame:
        value = struct(column)
        lag1_df = ordering.scan(
            versions_df.select(*ordering.keys, *ordering.by, column),
            _one_back=previous(value),
        )
        lag2_df = ordering.scan(lag1_df, _two_back=previous(col("_one_back")))
        is_revert = (col("_two_back") == value) & (col("_one_back") != value)
        return lag2_df.groupBy(*spec.keys).agg(
            count("*").alias("versions"), count_if(is_revert).alias("reverts")
        )

    sort_order = [desc("reverts"), desc("versions"), *spec.keys]
    return (
        apply_in_version_order(history, spec, count_reverts)
        .filter(col("reverts") > 0)
        .orderBy(*sort_order)
        .limit(limit)
        .withColumn("position", row_number().over(Window.orderBy(*sort_order)))
    )
