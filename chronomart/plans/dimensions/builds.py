"""Build and refresh the employee and supplier dimensions and the full mart."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, count_if, isnotnull, lit

from chronomart.functions.comparison import all_of
from chronomart.functions.text import NOT_AVAILABLE
from chronomart.functions.time import timestamp_array_lit
from chronomart.functions.validity import exclusive_end, nullable_inclusive_end
from chronomart.jobs.dimension import StoredDimension
from chronomart.jobs.mart import Entity, Mart
from chronomart.operators.calendar import Calendar
from chronomart.operators.dimension import (
    UNKNOWN_KEY,
    changed_since,
    dimension_rows,
    unknown_member,
)
from chronomart.operators.lifecycle import with_previous_and_latest
from chronomart.operators.rows import get_latest_rows, union_tagged, drop_columns
from chronomart.plans.sales import (
    CUSTOMER,
    EMPLOYEE,
    ENTITIES,
    SUPPLIER,
    SUPPLIER_EXTRACTS,
    open_mart,
    read_stored_history,
    with_end_as_string,
)
from chronomart.spec import ROW_ID, RUN_TS, VALID_FROM

BUILD_TIME = datetime(2024, 1, 1)
CUSTOMER_EXTRACT_TIME = datetime(2024, 7, 1)


def sales_mart_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    entities: Sequence[Entity] = ENTITIES,
    run_times: Sequence[datetime] | None = None,
) -> DataFrame:
    """Build the full mart: stage, test and snapshot each entity, refresh its dimension, and log each run."""
    return open_mart(spark, target).build(data_dir, entities, run_times)


def mart_add_entity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add suppliers and customers to an employee-only mart, and return the key test results for every run.

    `Mart.test_outcomes` also reports whether all tests passed.
    """
    mart = open_mart(spark, target)
    entities = [EMPLOYEE, SUPPLIER, CUSTOMER]
    mart.build(data_dir, [EMPLOYEE])
    mart.build(data_dir, entities, now=CUSTOMER_EXTRACT_TIME)
    return mart.test_outcomes(entities).outcomes


def dim_employee_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    built_at: datetime = BUILD_TIME,
) -> DataFrame:
    """Run a full build of the employee dimension from the stored history."""
    mart = open_mart(spark, target)
    return with_end_as_string(
        mart.dimension(EMPLOYEE).build(
            read_stored_history(spark, data_dir, EMPLOYEE, mart), built_at
        )
    )


def dim_supplier_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    built_at: datetime = BUILD_TIME,
) -> DataFrame:
    """Run a full build of the supplier dimension from the stored history."""
    mart = open_mart(spark, target)
    return with_end_as_string(
        mart.dimension(SUPPLIER).build(
            read_stored_history(spark, data_dir, SUPPLIER, mart), built_at
        )
    )


def supplier_source_to_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load supplier extracts into the dimension, with a snapshot and an incremental refresh on every run."""
    mart = open_mart(spark, target)
    mart.build(data_dir, [SUPPLIER])
    return with_unknown_member_flag(mart.dimension(SUPPLIER))


def unknown_member_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """A wide table of each supplier's latest row, with an unknown member derived from its column types."""
    extracts = SUPPLIER_EXTRACTS.read(spark, data_dir).filter(isnotnull("supplier_id"))
    flat_extracts = drop_columns(extracts, ["address", "categories", "terms", "NOTES"])
    members = drop_columns(
        get_latest_rows(flat_extracts, SUPPLIER.spec.keys, [RUN_TS, ROW_ID]),
        ["ROW_ID", "Run_Ts"],
    )
    unknown = unknown_member(members, {"SUPPLIER_NAME": "UNKNOWN", "Is_Active": False})
    return members.withColumn("is_unknown", lit(False)).unionByName(
        unknown.withColumn("is_unknown", lit(True))
    )


def dimension_latest_and_previous(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each supplier version with its previous and latest names, so that reports can show either."""
    mart = open_mart(spark, target)
    enriched = with_previous_and_latest(
        read_stored_history(spark, data_dir, SUPPLIER, mart),
        SUPPLIER.spec,
        "supplier_name",
    )
    renamed = enriched.withColumnsRenamed(
        {"previous": "previous_name", "latest": "latest_name"}
    )
    table = mart.published_table("dim_supplier_names")
    return table.write(dimension_rows(renamed, SUPPLIER.spec)).select(
        "supplier_key",
        "supplier_id",
        col("version_number").cast("int"),
        "supplier_name",
        "previous_name",
        "latest_name",
        "is_deleted",
    )


def refresh_and_report(dimension: StoredDimension, history: DataFrame) -> DataFrame:
    """Refresh a stored dimension and return its rows, with a `refreshed` flag marking those that were upserted."""
    key = dimension.spec.surrogate_key
    upserted = changed_since(history, dimension.refresh(history)).select(
        key, lit(True).alias("refreshed")
    )
    return (
        with_end_as_string(dimension.read())
        .join(upserted, key, "left")
        .fillna({"refreshed": False})
    )


def get_members_with_build_numbers(mart: Mart, entities: Sequence[Entity]) -> DataFrame:
    """Union the entities' dimensions into a common schema, with the logged builds that opened and closed each row.

    Builds are numbered from 1. `name` is the last column in `entity.names`, and `first_name` the preceding one, if any.
    """
    build_times = timestamp_array_lit(Calendar.of_runs(mart.run_log.read()).times)

    def read_members(entity: Entity) -> DataFrame:
        key, (*_, first_name, name) = col(entity.spec.surrogate_key), [
            lit(None),
            *map(col, entity.names),
        ]
        return (
            mart.dimension(entity)
            .read()
            .select(
                key.alias("surrogate_key"),
                col(*entity.spec.keys).alias("business_id"),
                first_name.cast("string").alias("first_name"),
                name.alias("name"),
                array_position(build_times, col(VALID_FROM))
                .cast("int")
                .alias("opened_build"),
                array_position(build_times, exclusive_end())
                .cast("int")
                .alias("closed_build"),
                VALID_FROM,
                (key == UNKNOWN_KEY).alias("is_unknown"),
            )
        )

    return union_tagged(
        "entity", {entity.name: read_members(entity) for entity in entities}
    )


def compute_control_totals(
    spark: SparkSession, table_name: str, entity: Entity
) -> DataFrame:
    """Compute control totals for a registered history or dimension, reading it by catalog name as a consumer would."""
    return spark.table(table_name).agg(
        count("*").alias("row_count"),
        count_if(nullable_inclusive_end().isNull()).alias("open_rows"),
        F.max(entity.spec.surrogate_key).alias("max_key"),
        count_if(all_of(col(name) == NOT_AVAILABLE for name in entity.names)).alias(
            "na_rows"
        ),
    )


def with_unknown_member_flag(dimension: StoredDimension) -> DataFrame:
    """A stored dimension's rows for display, with `is_unknown` true for the unknown member alone."""
    is_unknown = col(dimension.spec.surrogate_key) == UNKNOWN_KEY
    return with_end_as_string(dimension.read()).withColumn("is_unknown", is_unknown)
