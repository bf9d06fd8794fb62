"""The sales mart's streaming jobs. Start one with `job.start(source.read_stream(spark, folder), checkpoint)`."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from chronomart.jobs.mart import Entity, Mart
from chronomart.operators.point_in_time import VersionKeys
from chronomart.plans.sales import (
    EMPLOYEE,
    LIVE_EMPLOYEES,
    ORDER_LINES,
    SUPPLIER,
    SUPPLIER_CHANGES,
    SUPPLIER_CHANGE_LOG,
)
from chronomart.sources.declared import Source
from chronomart.spec import ROW_ID, RUN_TS
from chronomart.streaming.changes import ChangeHistory, ChangeSessionizer, SourceMirror
from chronomart.streaming.extracts import EXTRACT_ROWS, DimensionLoader
from chronomart.streaming.job import Ledger
from chronomart.streaming.totals import ChangeMonitor, TotalsByVersion

LEDGER_SCHEMA = "ledgers"

EMPLOYEE_STREAM_SOURCE = Source(
    EMPLOYEE.source.name,
    f"{ROW_ID} bigint, {RUN_TS} timestamp_ntz, {LIVE_EMPLOYEES.columns}, {EXTRACT_ROWS} bigint",
)


def employee_dimension(mart: Mart, entity: Entity = EMPLOYEE) -> DimensionLoader:
    """Build a job that snapshots `EMPLOYEE_STREAM_SOURCE` and refreshes the dimension without a scheduler."""
    return DimensionLoader(
        inbox=mart.warehouse.table(entity.source.name, LEDGER_SCHEMA),
        history=mart.history(entity),
        dimension=mart.dimension(entity),
        quarantine=mart.quarantine_table(entity.source.name),
        stage=entity.stage,
        on_late=partial(mart.run_log.record_late, entity.name),
    )


def supplier_name_history(mart: Mart) -> ChangeHistory:
    """Build a job that maintains supplier name history from the change log, ordering late changes by event time."""
    return ChangeHistory(
        table=mart.snapshot_table("supplier_live_history"),
        ledger=_get_change_ledger(mart, "supplier_live_history"),
        quarantine=mart.quarantine_table(SUPPLIER_CHANGES.name),
        log=SUPPLIER_CHANGE_LOG,
        spec=replace(SUPPLIER.spec, tracked=SUPPLIER.names),
        stage=SUPPLIER.fingerprint,
    )


def supplier_mirror(mart: Mart) -> SourceMirror:
    """Build a job that replicates the supplier source from its change log."""
    deletes = mart.warehouse.table("supplier_deletes", LEDGER_SCHEMA)
    return SourceMirror(mart.source_table("supplier"), deletes, SUPPLIER_CHANGE_LOG)


def supplier_change_monitor(mart: Mart) -> ChangeMonitor:
    """Build a job that counts supplier changes, null keys and late arrivals by hour and operation type."""
    name = "supplier_change_counts"
    return ChangeMonitor(
        mart.audit_table(name), _get_change_ledger(mart, name), SUPPLIER_CHANGE_LOG
    )


def supplier_edit_bursts(mart: Mart) -> ChangeSessionizer:
    """Build a job that sessionizes rapid supplier edits, so only each session's final name needs a version."""
    name = "supplier_edit_bursts"
    return ChangeSessionizer(
        mart.snapshot_table(name),
        _get_change_ledger(mart, name),
        SUPPLIER_CHANGE_LOG,
        SUPPLIER.names,
    )


def employee_revenue(
    mart: Mart, employee_history: DataFrame | None = None
) -> TotalsByVersion:
    """Build a job that sums incoming order line amounts by month and the employee version valid at order time.

    Versions come from `employee_history` as of job start. It defaults to the mart's employee history.
    """
    name = "employee_monthly_revenue"
    ledger = Ledger(mart.warehouse.table(name, LEDGER_SCHEMA), "line_id")
    versions = VersionKeys(
        employee_history or mart.history(EMPLOYEE).read(), EMPLOYEE.spec
    )
    return TotalsByVersion(
        mart.published_table(name), ledger, versions, time="ordered_at", amount="amount"
    )


def _get_change_ledger(mart: Mart, name: str) -> Ledger:
    return Ledger(
        mart.warehouse.table(name, LEDGER_SCHEMA), SUPPLIER_CHANGE_LOG.position
    )


# Maps each job name to its factory function and file source.
STREAMS = {
    "employee_dimension": (employee_dimension, EMPLOYEE_STREAM_SOURCE),
    "employee_revenue": (employee_revenue, ORDER_LINES),
    "supplier_change_monitor": (supplier_change_monitor, SUPPLIER_CHANGES),
    "supplier_edit_bursts": (supplier_edit_bursts, SUPPLIER_CHANGES),
    "supplier_mirror": (supplier_mirror, SUPPLIER_CHANGES),
    "supplier_name_history": (supplier_name_history, SUPPLIER_CHANGES),
}
