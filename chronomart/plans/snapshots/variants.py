"""History variants with different change detection rules, version timestamps and keys."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, posexplode

from chronomart.functions.time import timestamp_lit
from chronomart.jobs.audit import StepResult
from chronomart.jobs.partitions import upsert_into
from chronomart.jobs.screening import ValidatedRun, ExtractValidator
from chronomart.operators.integrity import find_interval_violations
from chronomart.operators.rows import get_latest_rows
from chronomart.plans.sales import (
    EMPLOYEE,
    EMPLOYEE_EXTRACTS,
    SUPPLIER,
    SUPPLIER_EXTRACTS,
    open_mart,
)
from chronomart.sources.tables import Revision
from chronomart.spec import (
    CHANGE_HASH,
    ROW_ID,
    RUN_TS,
    UPDATED_AT,
    VERSION_ID,
    HistorySpec,
)

MATERIAL_DRIFT_PERCENT = 10

TIMESTAMP_STRATEGY_SPEC = HistorySpec(
    keys=EMPLOYEE.spec.keys, version_time="modified_at"
)
EDITED_COLUMNS = ("employee_last_name", "department", "modified_at")


def history_keep_deleted(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the supplier name history from possibly incomplete extracts, leaving missing suppliers open."""
    spec = replace(SUPPLIER.spec, close_missing=False)
    history = open_mart(spark, target).named_history("supplier_kept_history", spec)
    versions = history.backfill(SUPPLIER.extracts(spark, data_dir), SUPPLIER.stage)
    return versions.drop(CHANGE_HASH, VERSION_ID, UPDATED_AT)


def history_optional_columns(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """The history of each employee's manager, without a surrogate key and with the flag named `is_latest`."""
    spec = HistorySpec(keys=EMPLOYEE.spec.keys, current_flag="is_latest")
    extracts = EMPLOYEE_EXTRACTS.read(
        spark, data_dir, [ROW_ID, RUN_TS, "employee_id", "manager_id"]
    )
    return (
        open_mart(spark, target)
        .named_history("manager_history", spec)
        .catch_up(extracts)
        .drop(VERSION_ID)
    )


def history_listed_columns(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the department and job grade history. Last name and manager are included but not tracked."""
    spec = replace(EMPLOYEE.spec, tracked=("department", "job_grade"))
    columns = [
        ROW_ID,
        RUN_TS,
        *spec.keys,
        *spec.tracked,
        "employee_last_name",
        "manager_id",
    ]
    history = open_mart(spark, target).named_history("position_history", spec)
    return history.backfill(EMPLOYEE_EXTRACTS.read(spark, data_dir, columns)).drop(
        VERSION_ID, UPDATED_AT
    )


def history_all_columns(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track all supplier attributes, including nested values, and return each version with its source row id."""
    spec = replace(
        SUPPLIER.spec, tracked=None, untracked=(ROW_ID,), unordered=("terms",)
    )
    history = open_mart(spark, target).named_history("supplier_full_history", spec)
    versions = history.backfill(
        SUPPLIER_EXTRACTS.read(spark, data_dir), lambda rows: rows.drop("modified_at")
    )
    return versions.select(
        "supplier_key", "supplier_id", ROW_ID, *spec.validity_columns
    ).drop(UPDATED_AT)


def history_timestamp_strategy(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build an employee history versioned by unvalidated `modified_at`, and audit any invalid intervals."""
    mart = open_mart(spark, target)
    extracts = _read_employee_edits(spark, data_dir)
    versions = mart.named_history(
        "employee_edit_history", TIMESTAMP_STRATEGY_SPEC
    ).backfill(extracts, _with_opened_run)
    mart.audit_table("employee_edit_history_faults").write(
        find_interval_violations(versions, TIMESTAMP_STRATEGY_SPEC)
    )
    return versions.drop("modified_at", VERSION_ID, UPDATED_AT)


def history_checked_times(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build an employee history versioned by `modified_at`, rejecting runs that would create an invalid interval.

    Each run is logged as 'accepted' or 'refused'. Offending ids are written to an audit table with the reason.
    """
    name = "employee_checked_history"
    spec = replace(
        TIMESTAMP_STRATEGY_SPEC, surrogate_key="employee_key", check_times=True
    )
    mart = open_mart(spark, target)
    extracts = _read_employee_edits(spark, data_dir)
    history = mart.named_history(name, spec)
    run_log = mart.run_log

    def audit_violations(run: ValidatedRun, violations: DataFrame) -> None:
        audit_df = violations.withColumn(RUN_TS, timestamp_lit(run.run_ts))
        upsert_into(mart.audit_table(f"{name}_faults"), audit_df, audit_df.columns)

    def log_run_status(run: ValidatedRun, revision: Revision) -> None:
        status = (
            "accepted"
            if revision.progress_time("last_run") == run.run_ts
            else "refused"
        )
        run_log.record(
            [StepResult(name, run.run_ts, "check_times", status, run.accepted_rows)]
        )

    validator = ExtractValidator(extracts, spec.keys, after=run_log.last_finished(name))
    history.note_late(validator.earlier_runs(), partial(run_log.record_late, name))
    history.work_off(
        validator,
        _with_opened_run,
        after_run=log_run_status,
        on_unsound_times=audit_violations,
    )
    return history.read_or_empty(extracts, _with_opened_run).drop(
        "modified_at", VERSION_ID, UPDATED_AT
    )


def history_custom_change_rule(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the credit limit history, creating a new version only when a limit drifts by more than 10%."""
    spec = replace(SUPPLIER.spec, tracked=None, changed=credit_limit_drifted)
    extracts = SUPPLIER_EXTRACTS.read(
        spark, data_dir, [ROW_ID, RUN_TS, "supplier_id", "credit_limit"]
    )
    history = open_mart(spark, target).named_history("credit_limit_history", spec)
    return history.catch_up(extracts).drop(VERSION_ID, UPDATED_AT)


def history_composite_key(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the trade term history with the composite key (`supplier_id`, `term`)."""
    spec = HistorySpec(keys=("supplier_id", "term"))
    extracts = SUPPLIER_EXTRACTS.read(
        spark, data_dir, [ROW_ID, RUN_TS, "supplier_id", "terms"]
    )
    history = open_mart(spark, target).named_history("trade_term_history", spec)
    return history.backfill(extracts, trade_terms, source_keys=["supplier_id"]).drop(
        UPDATED_AT
    )


def credit_limit_drifted(old: Column, new: Column) -> Column:
    """Check whether the credit limit changed to or from null, or by more than `MATERIAL_DRIFT_PERCENT`.

    Drift is measured against the stored limit, so small changes accumulate.
    """
    old_limit = old["credit_limit"]
    new_limit = new["credit_limit"]
    exceeds_threshold = (
        F.abs(new_limit - old_limit) * 100 > F.abs(old_limit) * MATERIAL_DRIFT_PERCENT
    )
    return (old_limit.isNull() != new_limit.isNull()) | exceeds_threshold


def trade_terms(suppliers: DataFrame) -> DataFrame:
    """Explode `terms` to one row per run, supplier and non-null term, keeping the last entry for duplicates."""
    exploded_df = suppliers.select(
        RUN_TS, "supplier_id", posexplode("terms").alias("position", "entry")
    )
    terms_df = exploded_df.select(RUN_TS, "supplier_id", "entry.*", "position").filter(
        isnotnull("term")
    )
    return get_latest_rows(
        terms_df, [RUN_TS, "supplier_id", "term"], ["position"]
    ).drop("position")


def _read_employee_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return EMPLOYEE_EXTRACTS.read(
        spark, data_dir, [ROW_ID, RUN_TS, "employee_id", *EDITED_COLUMNS]
    )


def _with_opened_run(rows: DataFrame) -> DataFrame:
    return rows.select(
        RUN_TS, "employee_id", col(RUN_TS).alias("opened_run"), *EDITED_COLUMNS
    )
