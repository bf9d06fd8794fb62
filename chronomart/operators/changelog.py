"""Replay a change data capture (CDC) log into versions and reconcile it against other records."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnotnull,
    isnull,
    lead,
    struct,
    to_date,
    when,
)

from chronomart.functions.comparison import fields_differ, all_not_null
from chronomart.functions.time import micros_between
from chronomart.operators.calendar import Calendar
from chronomart.operators.keys import assign_surrogate_keys
from chronomart.operators.ordering import (
    Ordering,
    lead_scan,
    apply_in_key_order,
    previous,
)
from chronomart.operators.rows import get_latest_rows
from chronomart.operators.snapshot import with_version_metadata
from chronomart.operators.staging import accepted_rows
from chronomart.spec import DELETE, ROW_ID, RUN_TS, VALID_FROM, VALID_TO, HistorySpec


@dataclass(frozen=True)
class ChangeLog:
    """Key and metadata column names of a change log. All other columns hold the values after the change.

    Attributes:
        keys: The business key.
        position: The log sequence number. Rows with the same position are duplicates.
        op: The operation type. 'delete' removes the key; anything else is an upsert.
        time: The commit time.
        arrival: When the row was received.
    """

    keys: Sequence[str]
    position: str = "change_id"
    op: str = "op"
    time: str = "changed_at"
    arrival: str = "received_at"

    def is_delete(self) -> Column:
        return col(self.op).eqNullSafe(DELETE)

    def value_columns(self, changes: DataFrame) -> list[str]:
        reserved_columns = (*self.keys, self.position, self.op, self.time, self.arrival)
        return [name for name in changes.columns if name not in reserved_columns]


def get_latest_changes(changes: DataFrame, log: ChangeLog) -> DataFrame:
    """Return the latest change per key by commit time and log position, including deletes."""
    return get_latest_rows(
        changes.filter(all_not_null(log.keys)), log.keys, [log.time, log.position]
    )


def replay_changes(
    changes: DataFrame, log: ChangeLog, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return the changes that open a version, each with that version's `valid_from` and `valid_to`.

    Ties on commit time are resolved by the highest log position. Updates that change none of `tracked_columns`
    are skipped. Arrival order, duplicates and rows with null keys do not affect the result.
    """
    state = when(~log.is_delete(), struct(*tracked_columns))
    previous_state = col("_before")
    is_changed = fields_differ(
        previous_state, state, [changes.schema[name] for name in tracked_columns]
    )

    def build_intervals(rows: DataFrame, ordering: Ordering) -> DataFrame:
        deduplicated = get_latest_rows(rows, [log.time, *log.keys], [log.position])
        with_previous = ordering.scan(deduplicated, _before=previous(state))
        transitions = with_previous.filter(
            (previous_state.isNull() != state.isNull()) | is_changed
        ).drop("_before")
        return ordering.scan(transitions, **{VALID_TO: lead_scan(col(log.time))})

    intervals = apply_in_key_order(
        changes.filter(all_not_null(log.keys)), log.keys, [log.time], build_intervals
    )
    columns = [*log.keys, log.position, *log.value_columns(changes)]
    return intervals.filter(~log.is_delete()).select(
        *columns, col(log.time).alias(VALID_FROM), VALID_TO
    )


def history_from_changes(
    changes: DataFrame, log: ChangeLog, spec: HistorySpec
) -> DataFrame:
    """Build a full history from the log, with deterministic surrogate keys ordered by start and business key."""
    versions = replay_changes(
        changes, log, spec.compared_columns(log.value_columns(changes))
    )
    if spec.surrogate_key:
        versions = assign_surrogate_keys(
            versions, [VALID_FROM, *spec.keys], spec.surrogate_key
        )
    return with_version_metadata(versions, spec, col(VALID_FROM), col(VALID_TO))


def reconcile(
    changes: DataFrame, log: ChangeLog, extracts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the keys whose state in the log, as of each run, differs from that run's extract.

    `difference` is 'only_in_extract', 'only_in_log' or 'values_differ'. The log is first reduced to one row
    per key and run, so the size of each window partition is bounded by the number of runs.
    """
    runs = Calendar.of_runs(extracts)
    join_keys = [*log.keys, RUN_TS]
    run_changes = changes.withColumn(RUN_TS, runs.at_or_after(col(log.time))).filter(
        all_not_null(join_keys)
    )
    log_rows = (
        get_latest_rows(run_changes, join_keys, [log.time, log.position])
        .withColumn(
            "_until", lead(RUN_TS).over(Window.partitionBy(*log.keys).orderBy(RUN_TS))
        )
        .filter(~log.is_delete())
        .withColumn(RUN_TS, explode(runs.between(col(RUN_TS), col("_until"))))
        .select(*join_keys, log.position, struct(*columns).alias("_logged"))
    )
    extract_rows = accepted_rows(
        extracts.select(*join_keys, ROW_ID, struct(*columns).alias("_landed")), log.keys
    )
    fields = [extracts.schema[name] for name in columns]
    difference = (
        when(isnull("_logged"), "only_in_extract")
        .when(isnull("_landed"), "only_in_log")
        .when(fields_differ(col("_logged"), col("_landed"), fields), "values_differ")
    )
    return (
        extract_rows.join(log_rows, join_keys, "full")
        .select(RUN_TS, *log.keys, difference.alias("difference"), ROW_ID, log.position)
        .filter(isnotnull("difference"))
    )


def find_changes_missed_by_watermark(changes: DataFrame, log: ChangeLog) -> DataFrame:
    """Return the late-arriving changes that a daily incremental load with a commit-time watermark would skip.

    Adds `load_date`, that load's watermark as `mark`, and the change's lag behind it as `behind_micros`.
    """
    with_load_date = changes.withColumn("load_date", to_date(log.arrival))
    # One row per calendar date, so both the unpartitioned window and the broadcast stay small.
    earlier_loads = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        with_load_date.groupBy("load_date")
        .agg(F.max(log.time).alias("mark"))
        .withColumn("mark", F.max("mark").over(earlier_loads))
    )
    return (
        with_load_date.join(broadcast(watermarks), "load_date")
        .filter(col(log.time) <= col("mark"))
        .dropDuplicates([log.position])
        .withColumn("behind_micros", micros_between(col(log.time), col("mark")))
    )
