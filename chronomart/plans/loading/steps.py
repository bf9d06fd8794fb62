"""Individual loading steps, for inspecting each step's output in isolation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from chronomart.jobs.latest import upsert_runs
from chronomart.operators.keys import assign_surrogate_keys
from chronomart.operators.staging import accepted_rows, to_extract
from chronomart.plans.sales import (
    EMPLOYEE,
    EMPLOYEE_EXTRACTS,
    EMPLOYEE_FILE_LINES,
    SUPPLIER,
    get_latest_extract,
    open_mart,
)
from chronomart.spec import ROW_ID, RUN_TS


def employee_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the employee source with its declared schema."""
    return EMPLOYEE_EXTRACTS.read(spark, data_dir)


def stored_supplier_staging(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    schema: str | None = "staging",
) -> DataFrame:
    """Write the staged supplier rows from all runs to `schema` and read them back through the catalog."""
    staged = SUPPLIER.stage(
        accepted_rows(SUPPLIER.extracts(spark, data_dir), SUPPLIER.spec.keys)
    )
    warehouse = open_mart(spark, target).warehouse
    warehouse.table(SUPPLIER.staging_model, schema).write(staged)
    return spark.table(warehouse.expose(SUPPLIER.staging_model, schema))


def employees_upserted(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert all employee extracts into one table in run order, retaining former employees."""
    table = open_mart(spark, target).published_table("employee_latest")
    return upsert_runs(table, EMPLOYEE.extracts(spark, data_dir), EMPLOYEE.spec.keys)


def suppliers_on_run_clock(
    spark: SparkSession, data_dir: str, run_ts: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Return the current suppliers as a new extract, with the same `run_ts` on every row."""
    current = get_latest_extract(SUPPLIER.extracts(spark, data_dir)).select(
        SUPPLIER.columns
    )
    return to_extract(current, run_ts).drop(ROW_ID)


def supplier_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct raw `spellings` of each staged (upper-cased) supplier name."""
    staged = SUPPLIER.fingerprint(
        SUPPLIER.extracts(spark, data_dir).withColumn("raw", col("supplier_name"))
    )
    return staged.groupBy("supplier_name").agg(count_distinct("raw").alias("spellings"))


def supplier_change_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's distinct change hashes, with the first and last run in which each appeared."""
    staged = SUPPLIER.fingerprint(SUPPLIER.extracts(spark, data_dir))
    run_bounds = F.min(RUN_TS).alias("first_seen"), F.max(RUN_TS).alias("last_seen")
    return staged.groupBy("supplier_id", "change_hash").agg(*run_bounds)


def numbered_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each input line a global `position`, ordered by file name and line id and computed in parallel."""
    lines = EMPLOYEE_FILE_LINES.read(spark, data_dir, ["file_name", "line_id"])
    return assign_surrogate_keys(lines, lines.columns, "position")
