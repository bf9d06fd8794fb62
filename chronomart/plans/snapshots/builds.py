"""Employee and supplier name histories: initial load, nightly run, staged merge, restart and backfill."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chronomart.jobs.mart import Entity, RunPolicy
from chronomart.jobs.screening import ExtractValidator
from chronomart.operators.bitemporal import build_bitemporal_history
from chronomart.operators.changelog import history_from_changes
from chronomart.operators.merge import classify_changes
from chronomart.operators.snapshot import change_set
from chronomart.plans.sales import (
    EMPLOYEE,
    EMPLOYEE_HISTORY,
    SUPPLIER,
    SUPPLIER_CHANGES,
    SUPPLIER_HISTORY,
    SUPPLIER_CHANGE_LOG,
    SUPPLIER_PENDING,
    get_or_init_history,
    get_earliest_run,
    get_latest_run,
    stage_next_extract,
    open_mart,
    read_stored_history,
)
from chronomart.spec import (
    CHANGE_HASH,
    CHANGE_TYPE,
    RUN_TS,
    UPDATED_AT,
    VALID_TO,
    VERSION_ID,
    HistorySpec,
)

SUPPLIER_CDC_SPEC = HistorySpec(
    keys=SUPPLIER.spec.keys,
    tracked=("supplier_name", "credit_limit", "buyer_id"),
    surrogate_key="supplier_key",
)


def employee_history_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the employee name history by merging each extract into the stored table in order."""
    return _build_history(spark, data_dir, target, EMPLOYEE)


def supplier_history_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the supplier name history. Missing suppliers are closed as deleted, even if the extract is truncated."""
    return _build_history(spark, data_dir, target, SUPPLIER)


def employee_initial_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Initialize the employee history from the latest extract, assigning surrogate keys 1..n in id order."""
    extracts = EMPLOYEE.extracts(spark, data_dir)
    return open_mart(spark, target).snapshot(
        EMPLOYEE, extracts, get_latest_run(extracts)
    )


def employee_snapshot_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Merge the nightly employee extract for `run_ts` (default: the earliest) into the existing history."""
    mart = open_mart(spark, target)
    extracts = EMPLOYEE.extracts(spark, data_dir)
    mart.history(EMPLOYEE).adopt(EMPLOYEE_HISTORY.read(spark, data_dir))
    return mart.snapshot(
        EMPLOYEE, extracts, [run_ts] if run_ts else get_earliest_run(extracts)
    ).drop(VERSION_ID)


def supplier_snapshot_restart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Simulate a failure between writing and publishing a supplier run, then restart and catch up.

    The restart uses only persisted state. It skips completed runs and never reads the unpublished output.
    """
    interrupted_mart = open_mart(spark, target)
    extracts = SUPPLIER.extracts(spark, data_dir)
    history = interrupted_mart.history(SUPPLIER)
    history.adopt(SUPPLIER_HISTORY.read(spark, data_dir))
    validator = ExtractValidator(extracts, SUPPLIER.spec.keys, after=history.last_run)
    validator.quarantine(interrupted_mart.quarantine_table(SUPPLIER.source.name))
    started_runs = validator.runs[: len(validator.runs) // 2 + 1]
    for run in started_runs:
        draft = history.draft(
            SUPPLIER.stage(validator.accepted(run)).drop(RUN_TS), run.run_ts
        )
        if run != started_runs[-1]:
            draft.publish()

    restarted_mart = open_mart(spark, interrupted_mart.warehouse.root)
    return restarted_mart.snapshot(SUPPLIER, extracts).drop(VERSION_ID, UPDATED_AT)


def supplier_build_gated(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the supplier history, logging and skipping any extract that contains a null or duplicate id."""
    mart = open_mart(spark, target)
    mart.build(
        data_dir, [SUPPLIER], policy=RunPolicy(bad_keys="skip"), dimensions=False
    )
    history = mart.history(SUPPLIER).read_or_empty(
        SUPPLIER.extracts(spark, data_dir), SUPPLIER.stage
    )
    return history.drop(CHANGE_HASH, VERSION_ID, UPDATED_AT)


def employee_change_set(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage the inserts, updates and deletes for the next employee extract without applying them (dry run)."""
    extract, run_ts = stage_next_extract(spark, data_dir, EMPLOYEE)
    mart = open_mart(spark, target)
    changes = change_set(
        read_stored_history(spark, data_dir, EMPLOYEE, mart),
        extract,
        EMPLOYEE.spec,
        run_ts,
    )
    return (
        mart.snapshot_table("employee_pending")
        .write(changes)
        .drop(CHANGE_HASH, VERSION_ID)
    )


def supplier_apply_change_set(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the staged supplier changes into the history, skipping any already applied by an interrupted run."""
    history = get_or_init_history(spark, data_dir, SUPPLIER, open_mart(spark, target))
    return history.merge(SUPPLIER_PENDING.read(spark, data_dir))


def change_set_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify staged supplier changes as applied, pending, orphaned or conflicting after an interrupted run."""
    history = SUPPLIER_HISTORY.read(spark, data_dir)
    staged_changes = SUPPLIER_PENDING.read(spark, data_dir)
    return classify_changes(history, staged_changes, SUPPLIER.spec).select(
        CHANGE_TYPE,
        "supplier_key",
        "supplier_id",
        VALID_TO,
        "copies",
        "stored_valid_to",
        "outcome",
    )


def history_backfill_from_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill supplier name, credit limit and buyer history from the change log, as a base for later runs."""
    versions = history_from_changes(
        SUPPLIER_CHANGES.read(spark, data_dir), SUPPLIER_CHANGE_LOG, SUPPLIER_CDC_SPEC
    )
    history = open_mart(spark, target).named_history(
        "supplier_logged_history", SUPPLIER_CDC_SPEC
    )
    return history.replace(versions, just_numbered=True).drop(VERSION_ID, UPDATED_AT)


def history_bitemporal(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build a bitemporal supplier history (valid time and system time) so that past reports can be reproduced."""
    versions = build_bitemporal_history(
        SUPPLIER_CHANGES.read(spark, data_dir), SUPPLIER_CHANGE_LOG
    )
    return (
        open_mart(spark, target)
        .snapshot_table("supplier_bitemporal_history")
        .write(versions)
    )


def _build_history(
    spark: SparkSession, data_dir: str, target: str | None, entity: Entity
) -> DataFrame:
    return (
        open_mart(spark, target)
        .snapshot(entity, entity.extracts(spark, data_dir))
        .drop(CHANGE_HASH)
    )
