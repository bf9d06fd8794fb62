"""Source and entity definitions for the sales mart."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chronomart.functions.time import format_timestamp, timestamp_lit, get_run_timestamp
from chronomart.jobs.history import StoredHistory
from chronomart.jobs.mart import Entity, Mart
from chronomart.operators.changelog import ChangeLog
from chronomart.operators.staging import accepted_rows
from chronomart.session import run_concurrently
from chronomart.sources.declared import Source
from chronomart.sources.warehouse import Warehouse
from chronomart.spec import CHANGE_HASH, ROW_ID, RUN_TS, VALID_TO, HistorySpec

T = TypeVar("T")

_LOAD_METADATA_DDL = "row_id bigint, run_ts timestamp_ntz"
_EMPLOYEE_DDL = (
    "employee_id bigint, employee_first_name string, employee_last_name string"
)
_SUPPLIER_DDL = "supplier_id bigint, supplier_name string"
_VERSION_METADATA_DDL = """change_hash int, version_id string, updated_at timestamp_ntz,
    valid_from timestamp_ntz, valid_to timestamp_ntz, current_flag string"""

LIVE_EMPLOYEES = Source("employee", _EMPLOYEE_DDL)
LIVE_SUPPLIERS = Source("supplier", _SUPPLIER_DDL)

EMPLOYEE_EXTRACTS = Source(
    "employee_extracts",
    f"""{_LOAD_METADATA_DDL}, {_EMPLOYEE_DDL}, department string, job_grade int, manager_id bigint, hired_on date,
    modified_at timestamp_ntz""",
)
SUPPLIER_EXTRACTS = Source(
    "supplier_extracts",
    f"""{_LOAD_METADATA_DDL}, {_SUPPLIER_DDL}, tax_code string, buyer_id bigint, credit_limit decimal(12,2), lead_days int,
    rating smallint, is_active boolean, address struct<street: string, town: string, postcode: string>,
    categories array<string>, terms array<struct<term: string, term_value: string>>, notes string,
    modified_at timestamp_ntz""",
)
EMPLOYEE_HISTORY = Source(
    "employee_history", f"employee_key bigint, {_EMPLOYEE_DDL}, {_VERSION_METADATA_DDL}"
)
SUPPLIER_HISTORY = Source(
    "supplier_history", f"supplier_key bigint, {_SUPPLIER_DDL}, {_VERSION_METADATA_DDL}"
)
SUPPLIER_PENDING = Source(
    "supplier_pending",
    f"supplier_key bigint, change_type string, {_SUPPLIER_DDL}, {_VERSION_METADATA_DDL}",
)
SUPPLIER_CHANGES = Source(
    "supplier_changes",
    """change_id bigint, supplier_id bigint, op string, supplier_name string, credit_limit decimal(12,2),
    buyer_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz""",
)
ORDER_LINES = Source(
    "order_lines",
    """line_id bigint, order_id bigint, line_number int, ordered_at timestamp_ntz, employee_id bigint,
    supplier_id bigint, quantity int, amount decimal(12,2), loaded_at timestamp_ntz""",
)
EMPLOYEE_FILE_LINES = Source(
    "employee_file_lines", "line_id bigint, file_name string, line_text string"
)
SUPPLIER_MATCH_LABELS = Source(
    "supplier_match_labels",
    "review_id bigint, supplier_id_a bigint, supplier_id_b bigint, is_same boolean, reviewed_at timestamp_ntz",
)

EMPLOYEE = Entity(
    "employee",
    EMPLOYEE_EXTRACTS,
    HistorySpec(
        keys=("employee_id",), tracked=(CHANGE_HASH,), surrogate_key="employee_key"
    ),
    names=("employee_first_name", "employee_last_name"),
)
SUPPLIER = Entity(
    "supplier",
    SUPPLIER_EXTRACTS,
    HistorySpec(
        keys=("supplier_id",), tracked=(CHANGE_HASH,), surrogate_key="supplier_key"
    ),
    names=("supplier_name",),
)
CUSTOMER = Entity(
    "customer",
    Source("customer", "c_custkey bigint, c_name string"),
    HistorySpec(
        keys=("c_custkey",), tracked=(CHANGE_HASH,), surrogate_key="customer_key"
    ),
    names=("c_name",),
)
ENTITIES = (EMPLOYEE, SUPPLIER)
LIVE_ENTITIES = (
    replace(EMPLOYEE, source=LIVE_EMPLOYEES),
    replace(SUPPLIER, source=LIVE_SUPPLIERS),
)

# History tables produced by previous nightly runs, keyed by entity name.
STORED_HISTORIES = {EMPLOYEE.name: EMPLOYEE_HISTORY, SUPPLIER.name: SUPPLIER_HISTORY}

SUPPLIER_CHANGE_LOG = ChangeLog(keys=SUPPLIER.spec.keys)


def open_mart(spark: SparkSession, target: str | None) -> Mart:
    """Open the mart at `target`, or an empty mart in the shared scratch folder if no target is given."""
    return Mart(Warehouse(spark, target) if target else Warehouse.scratch(spark))


def read_stored_history(
    spark: SparkSession, data_dir: str, entity: Entity, mart: Mart | None = None
) -> DataFrame:
    """Read the entity's history from the mart if it exists there, otherwise from `data_dir`."""
    if mart and mart.history(entity).exists:
        return mart.history(entity).read()
    return STORED_HISTORIES[entity.name].read(spark, data_dir)


def get_or_init_history(
    spark: SparkSession, data_dir: str, entity: Entity, mart: Mart
) -> StoredHistory:
    """Return the mart's writable history table, initializing it from `data_dir` if it does not exist."""
    history = mart.history(entity)
    if not history.exists:
        history.adopt(read_stored_history(spark, data_dir, entity))
    return history


def map_stored_histories(
    spark: SparkSession,
    data_dir: str,
    func: Callable[[DataFrame, HistorySpec], T],
    mart: Mart | None = None,
) -> dict[str, T]:
    """Apply `func` to each entity's stored history concurrently and return the results keyed by entity name."""

    def process_entity(entity: Entity) -> tuple[str, T]:
        return entity.name, func(
            read_stored_history(spark, data_dir, entity, mart), entity.spec
        )

    return dict(
        run_concurrently(
            spark, [partial(process_entity, entity) for entity in ENTITIES]
        )
    )


def get_latest_extract(extracts: DataFrame) -> DataFrame:
    """Return all rows of the latest run, which represent the current state of the source."""
    return extracts.where(col(RUN_TS) == extracts.agg(F.max(RUN_TS)).scalar())


def get_earliest_run(extracts: DataFrame) -> list[datetime]:
    """Return the earliest run timestamp as a single-element list, or an empty list if there are no extracts."""
    return list(filter(None, extracts.agg(F.min(RUN_TS)).first()))


def get_latest_run(extracts: DataFrame) -> list[datetime]:
    """Return the latest run timestamp as a single-element list, or an empty list if there are no extracts."""
    return list(filter(None, extracts.agg(F.max(RUN_TS)).first()))


def stage_next_extract(
    spark: SparkSession, data_dir: str, entity: Entity, also: Sequence[str] = ()
) -> tuple[DataFrame, datetime]:
    """Stage the earliest pending extract and return it with its run timestamp.

    If there are no extracts, return an empty DataFrame and the current run timestamp.
    `also` lists source columns to include in addition to the entity's columns.
    """
    extracts = entity.source.read(
        spark, data_dir, [ROW_ID, RUN_TS, *entity.columns, *also]
    )
    (run_ts,) = get_earliest_run(extracts) or [get_run_timestamp()]
    accepted_df = accepted_rows(
        extracts.where(col(RUN_TS) == timestamp_lit(run_ts)), entity.spec.keys
    )
    return entity.stage(accepted_df).drop(RUN_TS), run_ts


def read_distinct_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ORDER_LINES.read(spark, data_dir).dropDuplicates(["line_id"])


def with_end_as_string(dimension: DataFrame) -> DataFrame:
    """Format `valid_to` as a string for display, since year 9999 overflows timestamps in clients such as pandas."""
    return dimension.withColumn(VALID_TO, format_timestamp(col(VALID_TO)))
