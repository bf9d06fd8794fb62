"""Bitemporal history, tracking valid time (when a value applied) and system time (when it was known)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from chronomart.functions.comparison import all_not_null
from chronomart.functions.validity import is_valid_at
from chronomart.operators.changelog import ChangeLog
from chronomart.operators.joins import lookup_join
from chronomart.operators.ordering import (
    Ordering,
    lead_scan,
    apply_in_key_order,
    forward_fill_scan,
    preceding_max_scan,
    row_count,
)
from chronomart.operators.rows import union_all
from chronomart.sources.scratch import (
    IterationState,
    materialize,
    materialize_with_metrics,
)
from chronomart.spec import VALID_FROM, VALID_TO

KNOWN_FROM, KNOWN_TO = "known_from", "known_to"

# Maximum entries per block at each level of the index over a key's commit times.
BLOCK_SIZE = 128


def build_bitemporal_history(changes: DataFrame, log: ChangeLog) -> DataFrame:
    """Return one row per change and maximal system-time interval in which it applies with the same `valid_to`.

    A change is known from its arrival time. Among known changes with the same key and commit time, the one with the
    highest log position applies until the key's next known commit time. Deletes close the previous version but emit
    no rows. Versions with equal values are not merged, duplicates are removed, and null keys are dropped.
    `valid_to` and `known_to` are exclusive, or null if open-ended.
    """
    keyed = changes.filter(all_not_null(log.keys)).withColumnsRenamed(
        {log.time: VALID_FROM, log.arrival: KNOWN_FROM}
    )
    commit_key = [*log.keys, VALID_FROM]
    value_columns = log.value_columns(changes)

    # A newly known commit time closes the previous known version, and its own version ends at the next known one.
    neighbours = _find_known_neighbours(
        keyed.groupBy(commit_key).agg(F.min(KNOWN_FROM).alias(KNOWN_FROM)), log.keys
    )
    bounds = least(VALID_FROM, "_neighbour").alias(VALID_FROM), greatest(
        VALID_FROM, "_neighbour"
    ).alias("_end")
    end_updates = neighbours.select(*log.keys, KNOWN_FROM, *bounds)
    arrivals = keyed.select(
        *commit_key,
        KNOWN_FROM,
        struct(log.position, log.op, *value_columns).alias("_change"),
    )
    position = col("_change")[log.position]
    events = (
        arrivals.unionByName(end_updates, allowMissingColumns=True)
        .groupBy(*commit_key, KNOWN_FROM)
        .agg(max_by("_change", position).alias("_change"), F.min("_end").alias("_end"))
    )

    def build_intervals(rows: DataFrame, ordering: Ordering) -> DataFrame:
        is_latest = position.isNotNull() & (isnull("_best") | (position > col("_best")))
        transitions = ordering.scan(rows, _best=preceding_max_scan(position)).filter(
            is_latest | isnotnull("_end")
        )
        return ordering.scan(
            transitions,
            _counts=forward_fill_scan(when(is_latest, col("_change"))),
            **{
                VALID_TO: forward_fill_scan(col("_end")),
                KNOWN_TO: lead_scan(col(KNOWN_FROM)),
            },
        )

    intervals = apply_in_key_order(
        materialize(events), commit_key, [KNOWN_FROM], build_intervals
    )
    time_columns = [VALID_FROM, VALID_TO, KNOWN_FROM, KNOWN_TO]
    return (
        intervals.select(*log.keys, "_counts.*", *time_columns)
        .filter(~log.is_delete())
        .drop(log.op)
    )


def query_as_of(history: DataFrame, valid_at: Column, known_at: Column) -> DataFrame:
    """Return the rows valid at `valid_at` as of system time `known_at`, at most one per key."""
    is_known = (col(KNOWN_FROM) <= known_at) & (
        isnull(KNOWN_TO) | (col(KNOWN_TO) > known_at)
    )
    return history.filter(is_known & is_valid_at(valid_at))


def _find_known_neighbours(commits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each commit time's nearest earlier and later `_neighbour`, if any, among those known at its arrival.

    Each search moves up the block index until a block has a known entry in the search direction, then descends into
    the nearest one. This takes O(log n) iterations regardless of arrival order, reading one block per iteration.
    """
    numbered = apply_in_key_order(
        commits,
        keys,
        [VALID_FROM],
        lambda rows, order: order.scan(rows, _place=row_count()),
    )
    commits = materialize(numbered.withColumn("_place", col("_place") - 1))
    blocks = _build_block_index(commits, keys)

    direction = col("_side")
    level = col("_level")
    nearest = col("_nearest")
    position_at_level = _int_divide(
        "_place", F.pow(lit(BLOCK_SIZE), level).cast("bigint")
    )

    def is_candidate(entry: Column) -> Column:
        return ((entry["_place"] - position_at_level) * direction > 0) & (
            entry[KNOWN_FROM] <= col(KNOWN_FROM)
        )

    initial = {
        "_level": lit(0),
        "_block": _int_divide("_place", lit(BLOCK_SIZE)),
        "_side": explode(lit([-1, 1])),
    }
    state = IterationState(commits.sparkSession)
    searches = commits.withColumns(initial)
    remaining = True
    while remaining:
        joined = lookup_join(searches, blocks, [*keys, "_level", "_block"], "inner")
        advanced = joined.withColumn(
            "_nearest", try_element_at(F.filter("_entries", is_candidate), direction)
        ).withColumns(
            {
                "_done": when(nearest.isNull(), col("_is_top")).otherwise(level == 0),
                "_neighbour": nearest[VALID_FROM],
                "_level": when(nearest.isNull(), level + 1).otherwise(level - 1),
                "_block": coalesce(
                    nearest["_place"], _int_divide("_block", lit(BLOCK_SIZE))
                ),
            }
        )
        pruned = advanced.drop("_entries", "_is_top", "_nearest").filter(
            ~col("_done") | isnotnull("_neighbour")
        )
        searches, counts = state.write(
            pruned, settled=col("_done"), going=count_if(~col("_done"))
        )
        remaining = counts["going"]
    return union_all(state.settled)


def _build_block_index(commits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a multilevel index of blocks with sorted `_entries`. A block is known once any of its entries is."""
    levels, entries, remaining = [], commits, True
    while remaining:
        grouped = entries.groupBy(
            *keys, _int_divide("_place", lit(BLOCK_SIZE)).alias("_block")
        ).agg(
            sort_array(collect_list(struct("_place", KNOWN_FROM, VALID_FROM))).alias(
                "_entries"
            ),
            *(F.min(name).alias(name) for name in (KNOWN_FROM, VALID_FROM)),
        )
        is_root = (col("_block") == 0) & (size("_entries") < BLOCK_SIZE)
        flagged = grouped.withColumns({"_level": lit(len(levels)), "_is_top": is_root})
        blocks, counts = materialize_with_metrics(
            flagged, going=count_if(~col("_is_top"))
        )
        levels.append(blocks.drop(KNOWN_FROM, VALID_FROM))
        entries = blocks.filter(~col("_is_top")).withColumnRenamed("_block", "_place")
        remaining = counts["going"]
    return union_all(levels)


def _int_divide(name: str, divisor: Column) -> Column:
    return call_function("div", col(name), divisor)
