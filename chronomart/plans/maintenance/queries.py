"""Compaction, repair, erasure and run rollback for history tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from chronomart.functions.text import NOT_AVAILABLE
from chronomart.jobs.corrections import (
    resolve_surviving_keys,
    update_key_redirects,
    retract_run,
)
from chronomart.jobs.mart import Entity, Mart
from chronomart.jobs.partitions import upsert_into
from chronomart.operators.maintenance import (
    REMOVED_FOR,
    compact,
    erase_deleted_entities,
    plan_compaction,
    plan_repair,
)
from chronomart.plans.sales import (
    EMPLOYEE,
    SUPPLIER,
    SUPPLIER_HISTORY,
    open_mart,
    read_stored_history,
)
from chronomart.sources.scratch import materialize
from chronomart.spec import CHANGE_HASH, UPDATED_AT, VERSION_ID

ERASURE_CUTOFF = datetime(2023, 1, 1)


def history_compaction(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge contiguous employee versions with identical names and map each old key to its surviving key.

    The key map is published first, so fact foreign keys can always be resolved.
    """
    mart = open_mart(spark, target)
    history = read_stored_history(spark, data_dir, EMPLOYEE, mart)
    plan = materialize(plan_compaction(history, EMPLOYEE.spec, EMPLOYEE.names))
    update_key_redirects(mart.key_map(EMPLOYEE), plan, EMPLOYEE.spec)
    compacted = mart.history(EMPLOYEE).replace(
        compact(plan, EMPLOYEE.spec), retired=plan
    )
    return resolve_surviving_keys(plan, compacted, EMPLOYEE.spec)


def history_repair(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fix overlapping versions and incorrect current flags in the supplier history, quarantining removed rows."""
    mart = open_mart(spark, target)
    plan = materialize(
        plan_repair(read_stored_history(spark, data_dir, SUPPLIER, mart), SUPPLIER.spec)
    )
    removed = plan.filter(isnotnull(REMOVED_FOR)).drop("repaired")
    remaining = plan.filter(isnull(REMOVED_FOR)).drop(REMOVED_FOR)
    upsert_into(mart.quarantine_table(SUPPLIER_HISTORY.name), removed, ["supplier_key"])
    mart.history(SUPPLIER).replace(remaining.drop("repaired"), retired=removed)
    return remaining.drop(CHANGE_HASH, VERSION_ID, UPDATED_AT)


def history_erase_departed(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = ERASURE_CUTOFF,
) -> DataFrame:
    """Erase the names of employees who left before `cutoff`, preserving keys and intervals for fact joins."""
    mart = open_mart(spark, target)
    redacted = erase_names(
        mart, EMPLOYEE, read_stored_history(spark, data_dir, EMPLOYEE, mart), cutoff
    )
    return redacted.drop(VERSION_ID, UPDATED_AT, "current_flag")


def erase_names(
    mart: Mart, entity: Entity, versions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Erase names of entities deleted before `cutoff`, publish the versions and return them with an `erased` flag.

    Erasure does not change timestamps, so an incremental refresh would miss it; the dimension is rebuilt instead.
    The names are permanently removed only after housekeeping deletes both tables' older directories.
    """
    masks = {**dict.fromkeys(entity.names, NOT_AVAILABLE), CHANGE_HASH: 0}
    redacted = materialize(erase_deleted_entities(versions, entity.spec, cutoff, masks))
    history = mart.history(entity)
    history.replace(redacted.drop("erased"))
    mart.dimension(entity).follow(history.table.latest())
    return redacted


def roll_back_run(mart: Mart, entity: Entity, run_ts: datetime) -> DataFrame:
    """Roll back a bad extract that later runs depend on, updating the history, fact key map and dimension.

    Returns each original version's `kept_key` (0 if it has no successor) and the successor's validity interval.
    """
    history = mart.history(entity)
    key_mapping = retract_run(history, run_ts, mart.key_map(entity))
    mart.dimension(entity).follow(history.table.latest())
    return key_mapping
