"""Queries that stage extracts, ingest text files and maintain tables without history tracking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chronomart.jobs.latest import upsert_runs
from chronomart.plans.sales import (
    EMPLOYEE,
    EMPLOYEE_FILE_LINES,
    LIVE_EMPLOYEES,
    SUPPLIER,
    SUPPLIER_EXTRACTS,
    open_mart,
)
from chronomart.sources.json_lines import LOADED, STATUS, parse_lines


def stage_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all employee extract rows with upper-cased names and the change hash used by the stored history."""
    return EMPLOYEE.fingerprint(EMPLOYEE.extracts(spark, data_dir))


def stage_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all supplier extract rows with upper-cased names and the change hash used by the stored history."""
    return SUPPLIER.fingerprint(SUPPLIER.extracts(spark, data_dir))


def employee_file_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load JSON lines into the typed employee source, quarantine invalid lines and return each line's status."""
    mart = open_mart(spark, target)
    schema = LIVE_EMPLOYEES.schema
    lines = EMPLOYEE_FILE_LINES.read(spark, data_dir)
    parsed = parse_lines(
        lines, "line_text", "line_id", schema, EMPLOYEE.spec.keys, bad_value="bad_name"
    )
    is_loaded = col(STATUS) == LOADED
    mart.quarantine_table(EMPLOYEE_FILE_LINES.name).write(
        parsed.filter(~is_loaded).select(*lines.columns, STATUS)
    )
    mart.source_table(LIVE_EMPLOYEES.name).write(
        parsed.filter(is_loaded).select(schema.names)
    )
    return parsed.select("line_id", STATUS, *schema.names)


def supplier_upsert_by_key(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the extracts in run order, keeping the latest row for every supplier, including deleted ones."""
    table = open_mart(spark, target).published_table("supplier_latest")
    latest = upsert_runs(
        table, SUPPLIER_EXTRACTS.read(spark, data_dir), SUPPLIER.spec.keys
    )
    return latest.select(
        "supplier_id",
        "row_id",
        "run_ts",
        "supplier_name",
        "buyer_id",
        "credit_limit",
        "is_active",
    )
