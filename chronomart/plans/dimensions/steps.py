"""Preview dimension builds and their individual steps without publishing any tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.validity import (
    inclusive_end,
    is_open,
    last_event,
    nullable_inclusive_end,
)
from chronomart.operators import dimension
from chronomart.operators.rows import union_tagged, drop_columns
from chronomart.operators.snapshot import open_versions, snapshot
from chronomart.operators.staging import accepted_rows
from chronomart.plans.dimensions.builds import BUILD_TIME
from chronomart.plans.sales import (
    EMPLOYEE,
    EMPLOYEE_EXTRACTS,
    SUPPLIER,
    get_latest_extract,
    map_stored_histories,
    read_stored_history,
    with_end_as_string,
)
from chronomart.plans.snapshots.steps import get_next_run_args, replay_entity_history
from chronomart.sources.scratch import materialize
from chronomart.spec import (
    CHANGE_HASH,
    ROW_ID,
    RUN_TS,
    VALID_FROM,
    VALID_TO,
    VERSION_ID,
    HistorySpec,
)


def replayed_employee_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a full build of the employee dimension by replaying all extracts."""
    history = replay_entity_history(spark, data_dir, EMPLOYEE)
    return with_end_as_string(
        dimension.build_dimension(history, EMPLOYEE.spec, BUILD_TIME)
    )


def replayed_supplier_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a full build of the supplier dimension by replaying all extracts."""
    history = replay_entity_history(spark, data_dir, SUPPLIER)
    return with_end_as_string(
        dimension.build_dimension(history, SUPPLIER.spec, BUILD_TIME)
    )


def next_supplier_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier dimension from the stored history, then refresh it incrementally with the next run."""
    history, extract, spec, run_ts = get_next_run_args(spark, data_dir, SUPPLIER)
    dim_df = materialize(dimension.build_dimension(history, spec, BUILD_TIME))
    return with_end_as_string(
        dimension.refresh_dimension(
            dim_df, snapshot(history, extract, spec, run_ts), spec
        )
    )


def current_supplier_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The open supplier versions and the unknown member, for reports that need no past."""
    current_versions = open_versions(read_stored_history(spark, data_dir, SUPPLIER))
    return with_end_as_string(
        dimension.build_dimension(current_versions, SUPPLIER.spec, BUILD_TIME)
    )


def employee_surname_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee dimension without first names, and with an unknown member that no real id can equal."""
    history = read_stored_history(spark, data_dir, EMPLOYEE)
    overrides = {"Employee_Id": -1, "EMPLOYEE_LAST_NAME": "UNKNOWN"}
    dim_df = dimension.build_dimension(
        history, EMPLOYEE.spec, BUILD_TIME, ["Employee_First_Name"], overrides
    )
    return with_end_as_string(dim_df)


def employee_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employees as they now stand, with all columns, and an unknown member of type defaults."""
    latest_rows = accepted_rows(
        get_latest_extract(EMPLOYEE_EXTRACTS.read(spark, data_dir)), EMPLOYEE.spec.keys
    )
    members = latest_rows.drop(ROW_ID, RUN_TS)
    return members.unionByName(dimension.unknown_member(members))


def employee_key_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every employee key a fact can reference, including key 0, with its ID and inclusive end timestamp."""
    dim_df = dimension.build_dimension(
        read_stored_history(spark, data_dir, EMPLOYEE), EMPLOYEE.spec
    )
    return with_end_as_string(dim_df).select("employee_key", "employee_id", VALID_TO)


def employee_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored employee versions without their metadata columns."""
    history = read_stored_history(spark, data_dir, EMPLOYEE)
    return drop_columns(
        history, [CHANGE_HASH, VERSION_ID, *EMPLOYEE.spec.validity_columns]
    )


def supplier_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity columns of each stored supplier version as they appear in the dimension."""
    dim_df = dimension.dimension_rows(
        read_stored_history(spark, data_dir, SUPPLIER), SUPPLIER.spec, SUPPLIER.columns
    )
    return with_end_as_string(dim_df)


def closed_supplier_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals of closed supplier versions, with the dimension's inclusive end as `last_instant`."""
    closed_versions = read_stored_history(spark, data_dir, SUPPLIER).filter(~is_open())
    return closed_versions.select(
        "supplier_key", VALID_FROM, VALID_TO, inclusive_end().alias("last_instant")
    )


def supplier_dimension_with_null_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier dimension with a null `valid_to` on open rows, for clients that do not support year 9999."""
    dim_df = dimension.build_dimension(
        read_stored_history(spark, data_dir, SUPPLIER), SUPPLIER.spec, BUILD_TIME
    )
    return dim_df.withColumn(VALID_TO, nullable_inclusive_end())


def supplier_last_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest timestamp at which a version was opened or closed for each supplier."""
    history = read_stored_history(spark, data_dir, SUPPLIER)
    return history.groupBy("supplier_id").agg(F.max(last_event()).alias("last_event"))


def supplier_versions_since(
    spark: SparkSession, data_dir: str, high_water_mark: datetime = datetime(2023, 7, 1)
) -> DataFrame:
    """Return the supplier versions that an incremental dimension refresh from `high_water_mark` would load."""
    return dimension.changed_since(
        read_stored_history(spark, data_dir, SUPPLIER), high_water_mark
    )


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-water mark of each entity's dimension after a full build."""

    def compute_high_water_mark(history: DataFrame, spec: HistorySpec) -> DataFrame:
        return dimension.build_dimension(history, spec).agg(
            dimension.max_event_time(spec).alias("mark")
        )

    return union_tagged(
        "entity", map_stored_histories(spark, data_dir, compute_high_water_mark)
    )
