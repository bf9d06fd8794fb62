"""Skew-tolerant window functions that avoid sending all rows of a hot key to a single task.

A key with more than one task's share of the rows is split into slices at sampled boundaries in the sort order.
The window function runs within each slice, and its result is combined with a carry-over computed from one
summary row per slice. All other keys use a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from chronomart.functions.arrays import search_sorted
from chronomart.operators.joins import lookup_join
from chronomart.settings import HOT_KEY_ROWS
from chronomart.sources.scratch import materialize

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 25


@dataclass(frozen=True)
class WindowScan:
    """A window function decomposed so that it can be computed per slice and then combined.

    `over` is the window function, which must exclude the current row. `summarize` aggregates a slice's
    values, given their sort positions, into one value that represents the slice in `over`. `combine` merges
    the results of `over` within the row's slice and across the other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous(value: Column) -> WindowScan:
    """Build a scan that returns the previous row's value, or null for the first row."""
    return WindowScan(
        _wrap_in_struct(value),
        lambda col, window: lag(col).over(window),
        max_by,
        _coalesce_and_unwrap,
    )


def lead_scan(value: Column) -> WindowScan:
    """Build a scan that returns the next row's value, or null for the last row."""
    return WindowScan(
        _wrap_in_struct(value),
        lambda col, window: lead(col).over(window),
        min_by,
        _coalesce_and_unwrap,
    )


def forward_fill_scan(value: Column) -> WindowScan:
    """Build a scan that returns the last non-null value up to and including the current row."""
    return WindowScan(
        value,
        over=lambda col, window: last(col, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summarize=lambda col, position: max_by(col, when(col.isNotNull(), position)),
        combine=lambda within, beyond: coalesce(value, within, beyond),
    )


def preceding_max_scan(value: Column) -> WindowScan:
    """Build a scan that returns the running maximum, excluding the current row."""
    return WindowScan(
        value,
        over=lambda col, window: F.max(col).over(_preceding_rows(window)),
        summarize=lambda col, _: F.max(col),
        combine=greatest,
    )


def row_count() -> WindowScan:
    """Build a scan that returns the 1-based row number within each key."""
    return WindowScan(
        lit(1),
        over=lambda col, window: F.sum(col).over(_preceding_rows(window)),
        summarize=lambda col, _: F.sum(col),
        combine=lambda within, beyond: zeroifnull(within) + zeroifnull(beyond) + 1,
    )


@dataclass(frozen=True)
class Ordering:
    """Sorts each key's rows by the `by` columns in a single task. Use directly only with few rows per key."""

    keys: Sequence[str]
    by: Sequence[str]

    def scan(self, rows: DataFrame, **scans: WindowScan) -> DataFrame:
        """Add one column per scan."""
        window = Window.partitionBy(*self.keys).orderBy(*self.by)
        return rows.withColumns(
            {
                name: scan.combine(scan.over(scan.value, window), lit(None))
                for name, scan in scans.items()
            }
        )


@dataclass(frozen=True)
class SlicedOrdering(Ordering):
    """An `Ordering` for hot keys. `cuts` has one row per key, with a sorted array of up to `max_cuts` boundaries.

    There are about four slices per shuffle partition in total, which bounds the size of every broadcast here.
    """

    cuts: DataFrame
    max_cuts: int

    def scan(self, rows: DataFrame, **scans: WindowScan) -> DataFrame:
        position = struct(*self.by)
        slice_keys = ["_slice", *self.keys]
        slice_id = search_sorted(F.col("_cuts"), position, self.max_cuts)
        sliced_df = materialize(
            lookup_join(rows, broadcast(self.cuts), self.keys)
            .withColumn("_slice", slice_id)
            .drop("_cuts")
        )

        carry_columns = {name: f"_beyond_{name}" for name in scans}
        key_window = Window.partitionBy(*self.keys).orderBy("_slice")
        carry_df = (
            sliced_df.groupBy(*slice_keys)
            .agg(
                *(
                    scan.summarize(scan.value, position).alias(carry_columns[name])
                    for name, scan in scans.items()
                )
            )
            .withColumns(
                {
                    carry_columns[name]: scan.over(
                        F.col(carry_columns[name]), key_window
                    )
                    for name, scan in scans.items()
                }
            )
        )

        partial_columns = {name: f"_near_{name}" for name in scans}
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.by)
        partial_df = sliced_df.withColumns(
            {
                partial_columns[name]: scan.over(scan.value, slice_window)
                for name, scan in scans.items()
            }
        )
        results = {
            name: scan.combine(F.col(partial_columns[name]), F.col(carry_columns[name]))
            for name, scan in scans.items()
        }
        joined_df = lookup_join(partial_df, broadcast(carry_df), slice_keys)
        return joined_df.withColumns(results).drop(
            "_slice", *partial_columns.values(), *carry_columns.values()
        )


OrderedStep = Callable[[DataFrame, Ordering], DataFrame]


def apply_in_key_order(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], step: OrderedStep
) -> DataFrame:
    """Apply a windowed `step` separately to regular keys and to sliced hot keys, and union the results."""
    sliced_ordering = find_hot_keys(rows, keys, order_by)
    if sliced_ordering is None:
        return step(rows, Ordering(keys, order_by))
    hot_keys_df = broadcast(sliced_ordering.cuts.select(*keys))
    regular_df = step(
        lookup_join(rows, hot_keys_df, keys, "left_anti"), Ordering(keys, order_by)
    )
    return regular_df.unionByName(
        step(lookup_join(rows, hot_keys_df, keys, "left_semi"), sliced_ordering)
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SlicedOrdering | None:
    """Sample about 100 rows per shuffle partition to detect hot keys, if any, and choose their slice boundaries."""
    spark = rows.sparkSession
    total_rows = rows.count()
    hot_key_threshold = max(
        HOT_KEY_ROWS.get(spark),
        total_rows // int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    if total_rows <= hot_key_threshold:
        return None
    fraction = min(1.0, SLICES_PER_PARTITION * SAMPLES_PER_SLICE / hot_key_threshold)
    stride = max(1, round(hot_key_threshold * fraction / SLICES_PER_PARTITION))
    boundaries_df = (
        rows.select(*keys, struct(*order_by).alias("_position"))
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_position")).alias("_sample"))
        .filter(size("_sample") > hot_key_threshold * fraction)
        .select(
            *keys,
            F.filter("_sample", lambda _, index: (index + 1) % stride == 0).alias(
                "_cuts"
            ),
        )
    )
    arrow_table = boundaries_df.toArrow()
    if not arrow_table.num_rows:
        return None
    return SlicedOrdering(
        keys,
        order_by,
        spark.createDataFrame(arrow_table, boundaries_df.schema),
        max(map(len, arrow_table["_cuts"])),
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _wrap_in_struct(value: Column) -> Column:
    """Wrap a value in a non-null struct, to distinguish an adjacent row with a null value from no adjacent row."""
    return struct(value.alias("value"))


def _coalesce_and_unwrap(within: Column, beyond: Column) -> Column:
    return coalesce(within, beyond)["value"]
