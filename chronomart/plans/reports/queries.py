"""Point-in-time snapshots, change reports and audit trails for employees and suppliers."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, to_date

from chronomart.functions.time import month_starts
from chronomart.jobs.partitions import upsert_into
from chronomart.operators.backfill import backfill
from chronomart.operators.calendar import Calendar
from chronomart.operators.changelog import replay_changes
from chronomart.operators.extracts import detect_column_changes
from chronomart.operators.intervals import intersect_intervals
from chronomart.operators.lifecycle import (
    changes_per_run,
    find_most_reverted_keys,
    get_presence_periods,
)
from chronomart.operators.rows import union_tagged
from chronomart.operators.staging import accepted_rows
from chronomart.operators.timetravel import (
    get_current_state,
    compute_net_changes,
    roll_forward,
    get_states_as_of,
)
from chronomart.plans.sales import (
    EMPLOYEE,
    EMPLOYEE_EXTRACTS,
    EMPLOYEE_HISTORY,
    SUPPLIER,
    SUPPLIER_CHANGES,
    SUPPLIER_HISTORY,
    SUPPLIER_CHANGE_LOG,
    open_mart,
    map_stored_histories,
)
from chronomart.spec import (
    CHANGE_HASH,
    ROW_ID,
    RUN_TS,
    VALID_FROM,
    VALID_TO,
    HistorySpec,
)

QUARTER_STARTS = month_starts(datetime(2021, 4, 1), datetime(2024, 1, 1), step=3)
MONTH_BOUNDARIES = month_starts(datetime(2021, 1, 1), datetime(2024, 1, 1))
AUDITED_COLUMNS = (*EMPLOYEE.names, "department", "job_grade", "manager_id", "hired_on")


def run_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Record how many keys each past run added, changed and deleted, using only the stored histories."""
    mart = open_mart(spark, target)
    counts = map_stored_histories(spark, data_dir, changes_per_run, mart)
    table = mart.audit_table("run_changes")
    upsert_into(table, union_tagged("entity", counts), ["entity", RUN_TS])
    return table.read()


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each existing supplier's current version, based on `valid_to` rather than `current_flag`."""
    current = get_current_state(SUPPLIER_HISTORY.read(spark, data_dir), SUPPLIER.spec)
    return current.select(
        "supplier_id", "supplier_key", "supplier_name", VALID_FROM, "open_versions"
    )


def employees_as_of(
    spark: SparkSession, data_dir: str, times: Sequence[datetime] = QUARTER_STARTS
) -> DataFrame:
    """Return the employee table as of each timestamp in `times`."""
    states = get_states_as_of(
        EMPLOYEE_HISTORY.read(spark, data_dir), EMPLOYEE.spec, times
    )
    return states.select("as_of", "employee_id", "employee_key", *EMPLOYEE.names)


def history_diff(
    spark: SparkSession,
    data_dir: str,
    old_time: datetime = datetime(2022, 1, 1),
    new_time: datetime = datetime(2023, 1, 1),
) -> DataFrame:
    """Return the suppliers added, removed or renamed between two timestamps, ignoring intermediate changes."""
    history = SUPPLIER_HISTORY.read(spark, data_dir)
    changes = compute_net_changes(
        history, SUPPLIER.spec, SUPPLIER.names, old_time, new_time
    )
    return changes.replace("changed", "renamed", "change").select(
        "supplier_id",
        "change",
        col("old.supplier_key").alias("old_key"),
        col("old.supplier_name").alias("old_name"),
        col("new.supplier_key").alias("new_key"),
        col("new.supplier_name").alias("new_name"),
    )


def headcount_roll_forward(
    spark: SparkSession,
    data_dir: str,
    boundaries: Sequence[datetime] = MONTH_BOUNDARIES,
) -> DataFrame:
    """Return monthly opening, joined, departed and closing counts for employees and suppliers."""
    counts = map_stored_histories(
        spark, data_dir, partial(roll_forward, times=boundaries)
    )
    return union_tagged("entity", counts).select(
        "entity",
        to_date("period_start").alias("month_start"),
        "opening",
        "joined",
        "departed",
        "closing",
    )


def column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of employee changes between runs, with one row of old and new values per column."""
    return detect_column_changes(
        EMPLOYEE_EXTRACTS.read(spark, data_dir), EMPLOYEE.spec.keys, AUDITED_COLUMNS
    )


def presence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's continuous employment periods and the gap before each one."""
    return get_presence_periods(
        EMPLOYEE_HISTORY.read(spark, data_dir), EMPLOYEE.spec
    ).select(
        "employee_id",
        col("spell_number").cast("int"),
        col(VALID_FROM).alias("started_at"),
        col(VALID_TO).alias("ended_at"),
        "versions",
        "gap_micros",
    )


def flapping_keys(spark: SparkSession, data_dir: str, top_n: int = 100) -> DataFrame:
    """Rank the ids that inflate each history the most by repeatedly reverting to earlier values."""

    def rank_by_reverts(history: DataFrame, spec: HistorySpec) -> DataFrame:
        ranked = find_most_reverted_keys(history, spec, CHANGE_HASH, top_n)
        return ranked.select(
            "position", col(*spec.keys).alias("business_id"), "versions", "reverts"
        )

    return union_tagged(
        "entity", map_stored_histories(spark, data_dir, rank_by_reverts)
    )


def supplier_buyer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a timeline of each supplier's assigned buyer and that buyer's department.

    Assignments come from the change log and departments from the extracts. The intervals on both sides are
    already maximal, so their intersections do not need to be merged.
    """
    changes = SUPPLIER_CHANGES.read(
        spark, data_dir, ["change_id", "supplier_id", "op", "buyer_id", "changed_at"]
    )
    assignments = replay_changes(changes, SUPPLIER_CHANGE_LOG, ["buyer_id"])
    extracts = EMPLOYEE_EXTRACTS.read(
        spark, data_dir, [ROW_ID, RUN_TS, "employee_id", "department"]
    )
    spec = HistorySpec(keys=EMPLOYEE.spec.keys, tracked=("department",))
    departments = backfill(
        accepted_rows(extracts, spec.keys), spec, Calendar.of_runs(extracts)
    )
    return intersect_intervals(
        assignments.filter(isnotnull("buyer_id")),
        departments.select(
            col("employee_id").alias("buyer_id"), "department", VALID_FROM, VALID_TO
        ),
        ["buyer_id"],
    ).select("supplier_id", "buyer_id", "department", VALID_FROM, VALID_TO)
