"""Dry-run previews of a snapshot run and its individual steps. Existing histories are not modified.

"The next run" means applying the earliest pending extract to the stored history.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from chronomart.functions.time import timestamp_lit
from chronomart.functions.validity import current_flag, version_id
from chronomart.jobs.mart import Entity
from chronomart.operators import merge, snapshot
from chronomart.operators.backfill import backfill
from chronomart.operators.calendar import Calendar
from chronomart.operators.extracts import has_changed, with_previous_run
from chronomart.operators.keys import assign_surrogate_keys, max_key_or_zero
from chronomart.operators.rows import union_tagged
from chronomart.operators.staging import accepted_rows
from chronomart.plans.sales import (
    EMPLOYEE,
    EMPLOYEE_EXTRACTS,
    ENTITIES,
    ORDER_LINES,
    SUPPLIER,
    SUPPLIER_PENDING,
    get_or_init_history,
    stage_next_extract,
    open_mart,
    map_stored_histories,
    read_stored_history,
)
from chronomart.spec import (
    CHANGE_HASH,
    CHANGE_TYPE,
    DELETE,
    ROW_ID,
    RUN_TS,
    UPDATE,
    VALID_FROM,
    HistorySpec,
)

SnapshotArgs = tuple[DataFrame, DataFrame, HistorySpec, datetime]


def replay_entity_history(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    """Compute an entity's history from all of its extracts in a single pass."""
    extracts = entity.extracts(spark, data_dir)
    return backfill(
        entity.stage(accepted_rows(extracts, entity.spec.keys)),
        entity.spec,
        Calendar.of_runs(extracts),
    )


def replayed_employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the employee history from all extracts."""
    return replay_entity_history(spark, data_dir, EMPLOYEE)


def replayed_supplier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the supplier history from all extracts."""
    return replay_entity_history(spark, data_dir, SUPPLIER)


def first_supplier_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an initial load of the supplier history from the earliest extract."""
    extract, run_ts = stage_next_extract(spark, data_dir, SUPPLIER)
    return snapshot.snapshot(None, extract, SUPPLIER.spec, run_ts)


def first_supplier_run_without_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same first run without a current flag, and with the surrogate key named `version_key`."""
    extract, run_ts = stage_next_extract(spark, data_dir, SUPPLIER)
    spec = replace(SUPPLIER.spec, surrogate_key="version_key", current_flag=None)
    return snapshot.snapshot(None, extract, spec, run_ts)


def next_supplier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change set for the next supplier run."""
    return snapshot.change_set(*get_next_run_args(spark, data_dir, SUPPLIER))


def next_supplier_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that the next supplier run would insert."""
    return snapshot.detect_inserts(*get_next_run_args(spark, data_dir, SUPPLIER))


def next_supplier_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that the next supplier run would supersede."""
    return snapshot.detect_closes(*get_next_run_args(spark, data_dir, SUPPLIER)).filter(
        col(CHANGE_TYPE) == UPDATE
    )


def next_supplier_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that the next run would close because the supplier is missing from the extract."""
    return snapshot.detect_closes(*get_next_run_args(spark, data_dir, SUPPLIER)).filter(
        col(CHANGE_TYPE) == DELETE
    )


def next_supplier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the supplier history with the next run's change set applied."""
    history = read_stored_history(spark, data_dir, SUPPLIER)
    return merge.apply_changes(
        history, next_supplier_changes(spark, data_dir), SUPPLIER.spec
    )


def next_supplier_history_by_edit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the supplier history after the next run, versioning by `modified_at` and ignoring stale renames."""

    def is_newer_change(old: Column, new: Column) -> Column:
        return (new[CHANGE_HASH] != old[CHANGE_HASH]) & (
            new[VALID_FROM] > old[VALID_FROM]
        )

    extract, run_ts = stage_next_extract(
        spark, data_dir, SUPPLIER, also=["modified_at"]
    )
    spec = replace(SUPPLIER.spec, version_time="modified_at", changed=is_newer_change)
    return snapshot.snapshot(
        read_stored_history(spark, data_dir, SUPPLIER), extract, spec, run_ts
    ).select("supplier_key", *SUPPLIER.columns, *spec.validity_columns)


def next_employee_history_without_deletes(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Preview the employee history after the next run, leaving versions open for missing employees."""
    history, extract, spec, run_ts = get_next_run_args(spark, data_dir, EMPLOYEE)
    return snapshot.snapshot(
        history, extract, replace(spec, close_missing=False), run_ts
    ).drop("version_id")


def next_employee_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surrogate keys that the next employee run would issue, and to whom."""
    return snapshot.detect_inserts(
        *get_next_run_args(spark, data_dir, EMPLOYEE)
    ).select("employee_key", "employee_id")


def next_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the next run's changes by entity and change type, as `actions`."""
    change_types = {
        entity.name: snapshot.change_set(
            *get_next_run_args(spark, data_dir, entity)
        ).select(CHANGE_TYPE)
        for entity in ENTITIES
    }
    return (
        union_tagged("entity", change_types)
        .groupBy("entity", CHANGE_TYPE)
        .agg(count("*").alias("actions"))
    )


def stamped_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next employee extract with version metadata columns added."""
    extract, run_ts = stage_next_extract(spark, data_dir, EMPLOYEE)
    return snapshot.with_version_metadata(
        extract, replace(EMPLOYEE.spec, surrogate_key=None), timestamp_lit(run_ts)
    )


def pending_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged supplier change with its match status and the matching stored version's `valid_to`."""
    return merge.match_versions(*_get_staged_merge_args(spark, data_dir))


def pending_closes_applied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the supplier history with only the staged updates and deletes applied."""
    return merge.close_versions(*_get_staged_merge_args(spark, data_dir))


def pending_inserts_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged supplier versions that are not yet in the history."""
    return merge.get_pending_inserts(*_get_staged_merge_args(spark, data_dir))


def open_employee_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open employee versions used for change detection, including invalid ones."""
    return snapshot.open_versions(read_stored_history(spark, data_dir, EMPLOYEE))


def open_supplier_state(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Read the open supplier versions from the mart's history table through the catalog."""
    mart = open_mart(spark, target)
    get_or_init_history(spark, data_dir, SUPPLIER, mart)
    return snapshot.open_versions(
        spark.table(
            mart.warehouse.expose(SUPPLIER.history_table, mart.schemas.snapshots)
        )
    )


def employee_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee version's stored current flag and the `true_flag` derived from `valid_to`."""
    history = read_stored_history(spark, data_dir, EMPLOYEE)
    return history.select(
        "employee_key", "current_flag", current_flag().alias("true_flag")
    )


def supplier_version_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the version id of each stored supplier version."""
    history = read_stored_history(spark, data_dir, SUPPLIER)
    return history.select(
        "supplier_key",
        version_id(SUPPLIER.spec.keys, col(VALID_FROM)).alias("version_id"),
    )


def greatest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surrogate key that each entity's next run continues from."""

    def get_max_key(history: DataFrame, spec: HistorySpec) -> DataFrame:
        return history.agg(max_key_or_zero(spec.surrogate_key).alias("max_key"))

    return union_tagged("entity", map_stored_histories(spark, data_dir, get_max_key))


def first_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate keys 1..n that an initial load would assign to the orders."""
    orders = ORDER_LINES.read(spark, data_dir, ["order_id"]).dropna().distinct()
    return assign_surrogate_keys(orders, ["order_id"], "order_key")


def employees_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed employees for each run, tracking only department and job grade."""
    return _find_changed_employees(
        spark,
        data_dir,
        HistorySpec(EMPLOYEE.spec.keys, tracked=("department", "job_grade")),
    )


def employees_edited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed employees for each run, tracking every source column."""
    return _find_changed_employees(
        spark, data_dir, HistorySpec(EMPLOYEE.spec.keys, untracked=(ROW_ID, RUN_TS))
    )


def get_next_run_args(
    spark: SparkSession, data_dir: str, entity: Entity
) -> SnapshotArgs:
    """Return the `snapshot` arguments for an entity's next run."""
    extract, run_ts = stage_next_extract(spark, data_dir, entity)
    return read_stored_history(spark, data_dir, entity), extract, entity.spec, run_ts


def _get_staged_merge_args(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, HistorySpec]:
    return (
        read_stored_history(spark, data_dir, SUPPLIER),
        SUPPLIER_PENDING.read(spark, data_dir),
        SUPPLIER.spec,
    )


def _find_changed_employees(
    spark: SparkSession, data_dir: str, spec: HistorySpec
) -> DataFrame:
    extracts = EMPLOYEE_EXTRACTS.read(spark, data_dir)
    compared_cols = spec.compared_columns(extracts.columns)
    comparison_df = with_previous_run(
        extracts, spec.keys, compared_cols, Calendar.of_runs(extracts)
    )
    return comparison_df.filter(has_changed(comparison_df, compared_cols)).select(
        RUN_TS, *spec.keys
    )
