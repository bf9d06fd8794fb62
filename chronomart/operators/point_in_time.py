"""Point-in-time joins that match each fact to the version valid at its event time.

Joining on the key alone compares every fact with every version of its key, and duplicates facts where
versions overlap. To avoid this, versions are flattened into non-overlapping segments, and the timeline of a
key with many versions is split into cells (time buckets) until each holds only a few. Each fact then joins to
one cell and matches at most one segment, regardless of key skew on either side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    some,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from chronomart.functions.comparison import is_distinct_from, all_not_null
from chronomart.functions.time import epoch_micros
from chronomart.functions.validity import has_duration
from chronomart.operators.dimension import UNKNOWN_KEY
from chronomart.operators.joins import lookup_join
from chronomart.operators.rows import union_all
from chronomart.settings import VERSIONS_PER_CELL
from chronomart.sources.scratch import materialize
from chronomart.spec import VALID_FROM, VALID_TO, HistorySpec

SINCE = "_since"

CELLS_PER_SPLIT = 32
BEFORE_ALL, AFTER_ALL = -(1 << 62), 1 << 62


class Timeline:
    """Maps each key and timestamp to the maximum `value_column` among the intervals that contain it.

    Intervals are half-open, [`valid_from`, `valid_to`), and a null on either side is unbounded.
    The timeline is materialized in the shared scratch directory on construction, so lookups can reuse it.
    """

    def __init__(self, intervals_df: DataFrame, keys: Sequence[str], value_column: str):
        self._value = value_column
        self._cell = [*keys, "_cell"]
        self._splits: list[DataFrame] = []
        valid_df = intervals_df.filter(
            all_not_null(keys) & (isnull(VALID_FROM) | has_duration())
        )
        normalized_df = valid_df.select(
            *keys,
            lit(BEFORE_ALL).alias("_cell"),
            epoch_micros(col(VALID_FROM)).alias("_from"),
            epoch_micros(col(VALID_TO)).alias("_to"),
            col(value_column).alias("_value"),
        )
        self._pieces = materialize(self._flatten(self._into_small_cells(normalized_df)))

    def attach(self, df: DataFrame, time_column: str) -> DataFrame:
        """Add the value for each row's key as of `time_column`, or null. Each input row is returned exactly once."""
        event_micros = col("_moment")
        bucketed_df = df.withColumns(
            {"_moment": epoch_micros(col(time_column)), "_cell": lit(BEFORE_ALL)}
        )
        for splits_df in self._splits:
            with_splits_df = lookup_join(bucketed_df, splits_df, self._cell)
            bucketed_df = with_splits_df.withColumn(
                "_cell", _subcell_id(_subcell_index(event_micros))
            ).drop("_origin", "_width")
        in_segment = (col("_from") <= event_micros) & (event_micros < col("_to"))
        segments_df = self._pieces.withColumnsRenamed(
            {name: f"_piece_{name}" for name in self._cell}
        )
        same_cell = [col(name) == col(f"_piece_{name}") for name in self._cell]
        joined_df = bucketed_df.join(
            segments_df, [*same_cell, in_segment], "left"
        ).withColumn(self._value, col("_value"))
        return joined_df.drop("_moment", "_cell", *segments_df.columns)

    def _into_small_cells(self, intervals_df: DataFrame) -> DataFrame:
        """Split cells until none exceeds `VERSIONS_PER_CELL`. Each pass splits an oversized cell into 32 subcells."""
        limit = VERSIONS_PER_CELL.get(intervals_df.sparkSession)
        earliest = F.min(least("_from", "_to"))
        latest = F.max(greatest("_from", "_to"))
        small_cell_dfs = []
        while True:
            oversized_df = (
                intervals_df.groupBy(*self._cell)
                .agg(
                    count("*").alias("_spans"),
                    zeroifnull(earliest).alias("_origin"),
                    (
                        _int_divide(zeroifnull(latest - earliest), lit(CELLS_PER_SPLIT))
                        + 1
                    ).alias("_width"),
                )
                .filter(col("_spans") > limit)
                .drop("_spans")
            )
            if oversized_df.isEmpty():
                return union_all([*small_cell_dfs, intervals_df])
            self._splits.append(materialize(oversized_df))
            small_cell_dfs.append(
                lookup_join(intervals_df, self._splits[-1], self._cell, "left_anti")
            )
            intervals_df = materialize(
                self._split(
                    lookup_join(intervals_df, self._splits[-1], self._cell, "inner")
                )
            )

    def _split(self, intervals_df: DataFrame) -> DataFrame:
        """Clip each interval to the subcells it overlaps. Most end up with identical bounds and are deduplicated."""
        index = col("_part")
        max_index = CELLS_PER_SPLIT - 1
        start_index = zeroifnull(_subcell_index(col("_from")))
        end_index = coalesce(_subcell_index(col("_to") - 1), lit(max_index))
        exploded_df = self._merge_equal(intervals_df).withColumn(
            "_part", explode(sequence(start_index, end_index))
        )
        return self._merge_equal(
            exploded_df.withColumns(
                {
                    "_cell": _subcell_id(index),
                    "_from": greatest("_from", when(index > 0, _subcell_start(index))),
                    "_to": least(
                        "_to", when(index < max_index, _subcell_start(index + 1))
                    ),
                }
            ).drop("_part", "_origin", "_width")
        )

    @staticmethod
    def _merge_equal(intervals_df: DataFrame) -> DataFrame:
        return intervals_df.groupBy(intervals_df.drop("_value").columns).agg(
            F.max("_value").alias("_value")
        )

    def _flatten(self, intervals_df: DataFrame) -> DataFrame:
        """Flatten intervals into non-overlapping segments. Only cells that contain an overlap need resolving."""
        cell_window = Window.partitionBy(*self._cell)
        overlaps_next = lead("_from", default=AFTER_ALL).over(
            cell_window.orderBy("_from")
        ) < col("_to")
        flagged_df = (
            intervals_df.fillna({"_from": BEFORE_ALL, "_to": AFTER_ALL})
            .withColumn("_tangled", overlaps_next)
            .withColumn("_tangled", some("_tangled").over(cell_window))
        )
        return (
            flagged_df.filter("NOT _tangled")
            .drop("_tangled")
            .unionByName(self._resolve(flagged_df.filter("_tangled")))
        )

    def _resolve(self, intervals_df: DataFrame) -> DataFrame:
        """Resolve overlaps by starting a new segment at each interval boundary where the maximum value changes.

        Cells are already small enough to collect into arrays.
        """

        def with_max_value(boundary: Column) -> Column:
            active_intervals = F.filter(
                "_spans",
                lambda interval: (interval["_from"] <= boundary)
                & (boundary < interval["_to"]),
            )
            return struct(
                boundary.alias("_from"),
                array_max(active_intervals["_value"]).alias("_value"),
            )

        def is_change_point(boundary: Column, index: Column) -> Column:
            return is_distinct_from(
                boundary["_value"], get("_edges", index - 1)["_value"]
            )

        def with_segment_end(change_point: Column, index: Column) -> Column:
            return change_point.withField("_to", get("_cuts", index + 1)["_from"])

        return (
            intervals_df.groupBy(*self._cell)
            .agg(collect_list(struct("_from", "_to", "_value")).alias("_spans"))
            .withColumn(
                "_edges",
                transform(
                    sort_array(array_union("_spans._from", "_spans._to")),
                    with_max_value,
                ),
            )
            .withColumn("_cuts", F.filter("_edges", is_change_point))
            .select(*self._cell, inline(transform("_cuts", with_segment_end)))
            .filter(isnotnull("_value"))
        )


class VersionKeys:
    """Gives facts the surrogate key of a history's version, or the unknown member's where none is valid.

    Where versions overlap, the greatest key wins.
    """

    def __init__(self, history: DataFrame, spec: HistorySpec):
        if not spec.surrogate_key:
            raise ValueError(
                "facts can only be keyed to a history with a surrogate key"
            )
        self.history = history
        self.keys = spec.keys
        self.name = spec.surrogate_key
        self.intervals = history.select(self.name, *self.keys, VALID_FROM, VALID_TO)
        self._timeline = Timeline(history, spec.keys, spec.surrogate_key)

    def changed_from(self, previous_df: DataFrame) -> DataFrame:
        """Return business keys whose `intervals` differ from `previous_df`, with the earliest affected time in `SINCE`."""
        identity_columns = [self.name, *self.keys, VALID_FROM]
        signed_df = self.intervals.withColumn("_sign", lit(1)).unionByName(
            previous_df.withColumn("_sign", lit(-1))
        )
        unmatched_df = (
            signed_df.groupBy(*identity_columns, VALID_TO)
            .agg(F.sum("_sign").alias("_sign"))
            .filter("_sign != 0")
        )
        # A version present on both sides differs only from the earlier of its two end times onward.
        changed_since = when(F.sum("_sign") == 0, F.min(VALID_TO)).otherwise(
            col(VALID_FROM)
        )
        return (
            unmatched_df.groupBy(identity_columns)
            .agg(changed_since.alias(SINCE))
            .groupBy(*self.keys)
            .agg(F.min(SINCE).alias(SINCE))
        )

    def attach(self, facts_df: DataFrame, time_column: str) -> DataFrame:
        """Add the surrogate key to facts that hold the business key and a `time`."""
        keyed_df = self._timeline.attach(facts_df, time_column)
        return keyed_df.withColumn(self.name, coalesce(self.name, lit(UNKNOWN_KEY)))


class MatchDiagnostics:
    """Explains why a fact does or does not match a version in a history."""

    # In ascending priority: where their intervals overlap for a key, the later entry takes precedence.
    RANKED = ("after_delete", "in_gap", "too_early", "matched")

    def __init__(self, history: DataFrame, spec: HistorySpec):
        def build_interval(end: Column, outcome: str) -> Column:
            return struct(
                end.alias(VALID_TO), lit(self.RANKED.index(outcome)).alias("_rank")
            )

        fallback_intervals = array(
            build_interval(lit(None), "after_delete"),
            build_interval(F.max(VALID_FROM), "in_gap"),
            build_interval(F.min(VALID_FROM), "too_early"),
        )
        per_key_df = history.groupBy(*spec.keys).agg(
            fallback_intervals.alias("_stretches")
        )
        fallback_df = per_key_df.select(*spec.keys, inline("_stretches"))
        versions_df = history.select(
            *spec.keys,
            VALID_FROM,
            VALID_TO,
            lit(self.RANKED.index("matched")).alias("_rank"),
        )
        self._keys = spec.keys
        self._timeline = Timeline(
            versions_df.unionByName(fallback_df, allowMissingColumns=True),
            spec.keys,
            "_rank",
        )

    def attach(self, facts_df: DataFrame, time_column: str, name: str) -> DataFrame:
        """Add the match outcome: 'null_id', 'null_time', 'never_seen' (the key has no version) or one of `RANKED`."""
        outcome = (
            when(~all_not_null(self._keys), "null_id")
            .when(isnull(time_column), "null_time")
            .otherwise(
                coalesce(get(lit(list(self.RANKED)), "_rank"), lit("never_seen"))
            )
        )
        return (
            self._timeline.attach(facts_df, time_column)
            .withColumn(name, outcome)
            .drop("_rank")
        )


def _int_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _subcell_index(ts_micros: Column) -> Column:
    """Return a timestamp's subcell index, clamped to the valid range, or null if the cell is not split."""
    index = _int_divide(ts_micros - col("_origin"), col("_width"))
    return (
        when(index < 0, 0)
        .when(index >= CELLS_PER_SPLIT, CELLS_PER_SPLIT - 1)
        .otherwise(index)
    )


def _subcell_start(index: Column) -> Column:
    return col("_origin") + index * col("_width")


def _subcell_id(index: Column) -> Column:
    """Return a subcell's ID, which is its start time. The first subcell therefore inherits its parent's ID."""
    return when(index > 0, _subcell_start(index)).otherwise(col("_cell"))
