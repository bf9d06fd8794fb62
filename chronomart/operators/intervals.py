"""Merge and intersect [`valid_from`, `valid_to`) intervals. A null `valid_to` means open-ended."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnull, least, struct, when

from chronomart.functions.comparison import fields_differ
from chronomart.functions.time import interval_lit
from chronomart.functions.validity import ends_after, is_open, max_valid_to
from chronomart.operators.joins import lookup_join
from chronomart.operators.ordering import (
    Ordering,
    WindowScan,
    forward_fill_scan,
    preceding_max_scan,
    previous,
)
from chronomart.spec import VALID_FROM, VALID_TO


def max_preceding_end() -> WindowScan:
    """Return a scan for the latest end of preceding intervals, as a struct of `forever` (open-ended) and `end`."""
    return preceding_max_scan(
        struct(is_open().alias("forever"), col(VALID_TO).alias("end"))
    )


def merge_overlapping(
    intervals: DataFrame,
    ordering: Ordering,
    gap: timedelta = timedelta(0),
    **aggregates: Column
) -> DataFrame:
    """Merge each key's intervals that overlap, are adjacent, or are at most `gap` apart.

    `ordering` must be by `valid_from` alone. The result has the keys, the merged `valid_from` and `valid_to`,
    and the `aggregates` of the source intervals. Intervals with the same start are pre-aggregated, so each
    aggregate must also apply to its own results, as in `total=F.sum("total")`.
    """

    def aggregate_by(rows: DataFrame, start_column: str) -> DataFrame:
        agg_exprs = (value.alias(name) for name, value in aggregates.items())
        groups = rows.groupBy(*ordering.keys, col(start_column).alias(VALID_FROM))
        return groups.agg(max_valid_to().alias(VALID_TO), *agg_exprs)

    max_end = col("_reach")
    is_first = max_end.isNull() | (
        ~max_end["forever"] & (col(VALID_FROM) > max_end["end"] + interval_lit(gap))
    )
    scanned = ordering.scan(
        aggregate_by(intervals, VALID_FROM), _reach=max_preceding_end()
    )
    return aggregate_by(
        ordering.scan(
            scanned, _start=forward_fill_scan(when(is_first, col(VALID_FROM)))
        ),
        "_start",
    )


def chain_identical(
    intervals: DataFrame,
    ordering: Ordering,
    columns: Sequence[str],
    name: str,
    unordered: Sequence[str] = (),
) -> DataFrame:
    """Group contiguous intervals (no gap or overlap) that have equal values in `columns`.

    Adds the struct `name`, which holds the ordering columns of the first interval in the row's group.
    """
    current_row = struct(VALID_TO, *columns)
    previous_row = col("_before")
    fields = [intervals.schema[column] for column in columns]
    same_group = previous_row[VALID_TO].eqNullSafe(col(VALID_FROM)) & ~fields_differ(
        previous_row, current_row, fields, unordered
    )
    with_previous = ordering.scan(intervals, _before=previous(current_row))
    group_start = forward_fill_scan(when(~same_group, struct(*ordering.by)))
    return ordering.scan(with_previous, **{name: group_start}).drop("_before")


def intersect_intervals(
    intervals: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the intersection of each overlapping pair from `intervals` and `lookup` by key, with all columns.

    `intervals` may have hot keys, but `lookup` must have few rows per key, such as at most one per run.
    """
    renamed = lookup.withColumnsRenamed({VALID_FROM: "_from", VALID_TO: "_to"})
    overlap_condition = ends_after(col("_from")) & (
        isnull("_to") | (col("_to") > col(VALID_FROM))
    )
    return (
        lookup_join(intervals, renamed, keys, "inner", overlap_condition)
        .withColumns(
            {
                VALID_FROM: greatest(VALID_FROM, "_from"),
                VALID_TO: least(VALID_TO, "_to"),
            }
        )
        .drop("_from", "_to")
    )
