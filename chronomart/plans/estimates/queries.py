"""Low-cost approximations and forecasts for planning, sizing and monitoring runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    exp,
    greatest,
    isnotnull,
    lit,
    log1p,
)

from chronomart.functions.text import normalize_identifier
from chronomart.jobs.partitions import upsert_into
from chronomart.models.exits import predict_exit_probabilities
from chronomart.models.volumes import detect_volume_anomalies
from chronomart.operators import sketches
from chronomart.operators.rows import union_tagged
from chronomart.operators.sampling import sample_entities
from chronomart.plans.sales import (
    EMPLOYEE,
    EMPLOYEE_EXTRACTS,
    ORDER_LINES,
    SUPPLIER,
    SUPPLIER_CHANGES,
    SUPPLIER_EXTRACTS,
    SUPPLIER_HISTORY,
    open_mart,
    map_stored_histories,
)
from chronomart.spec import RUN_TS

SAMPLE_SCHEMA = "samples"
PERCENTILES = (10, 50, 90, 99)

# Midpoint between a hot key (1% of rows) and a non-hot key (0.5%). The sketch error is well below this margin.
HOT_KEY_SHARE = 0.0075
JOIN_KEY_COLUMNS = (
    (ORDER_LINES, "employee_id"),
    (ORDER_LINES, "supplier_id"),
    (SUPPLIER_CHANGES, "supplier_id"),
)


def approx_change_volume(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate how many versions each supplier extract would open and close, using one stored sketch per run."""
    table = open_mart(spark, target).audit_table("supplier_state_sketches")
    extracts = SUPPLIER.extracts(spark, data_dir)
    upsert_into(
        table,
        sketches.build_run_state_sketches(extracts, SUPPLIER.spec.keys, SUPPLIER.names),
        [RUN_TS],
    )
    return sketches.estimate_change_volumes(table.read())


def approx_active_members(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct active employees, suppliers and pairs per month, year and overall from monthly sketches."""
    member_keys = {
        "employees": ["employee_id"],
        "suppliers": ["supplier_id"],
        "pairs": ["employee_id", "supplier_id"],
    }
    monthly = sketches.build_monthly_sketches(
        ORDER_LINES.read(spark, data_dir), "ordered_at", member_keys
    )
    return sketches.estimate_distinct_per_period(
        open_mart(spark, target).audit_table("active_member_sketches").write(monthly)
    )


def approx_version_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate version lifetime percentiles to help choose a snapshot frequency."""
    lifetimes = map_stored_histories(
        spark,
        data_dir,
        lambda df, _: sketches.estimate_lifetime_percentiles(df, PERCENTILES),
    )
    return union_tagged("entity", lifetimes)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot join keys (about 1% or more of rows) in the order lines and change log, in one pass per column."""
    hot_keys = {
        f"{source.name}.{column}": sketches.find_frequent_values(
            source.read(spark, data_dir), column, HOT_KEY_SHARE
        )
        for source, column in JOIN_KEY_COLUMNS
    }
    return union_tagged("source", hot_keys).withColumnRenamed("value", "business_id")


def history_entity_sample(
    spark: SparkSession, data_dir: str, target: str | None = None, fraction: float = 0.1
) -> DataFrame:
    """Copy all history, extracts and order lines of sampled suppliers for trial runs, and return row counts."""
    warehouse = open_mart(spark, target).warehouse
    sources = {
        "history_rows": SUPPLIER_HISTORY,
        "extract_rows": SUPPLIER_EXTRACTS,
        "line_rows": ORDER_LINES,
    }
    sampled_ids = {}
    for metric, source in sources.items():
        sample = sample_entities(
            source.read(spark, data_dir), SUPPLIER.spec.keys, fraction
        )
        sampled_ids[metric] = (
            warehouse.table(source.name, SAMPLE_SCHEMA)
            .write(sample)
            .select("supplier_id")
        )
    count_exprs = (
        count_if(col("counts_as") == metric).alias(metric) for metric in sources
    )
    return (
        union_tagged("counts_as", sampled_ids).groupBy("supplier_id").agg(*count_exprs)
    )


def run_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2023, 12, 31),
) -> DataFrame:
    """Flag nightly runs that opened an unusually high number of versions, such as after a bulk edit."""
    anomalies = map_stored_histories(
        spark,
        data_dir,
        lambda history, _: detect_volume_anomalies(history, first_day, last_day),
    )
    return union_tagged("entity", anomalies)


def employee_exit_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train on past hard deletes to predict each employee's probability of being absent from the next extract."""
    mart = open_mart(spark, target)
    tenure_years = greatest(datediff(RUN_TS, "hired_on"), lit(0)) / 365
    features = {
        "department": coalesce(normalize_identifier("department"), lit("")),
        "grade": col("job_grade"),
        "has_grade": isnotnull("job_grade"),
        "tenure": log1p(tenure_years),
        "novice": exp(-tenure_years / 2),
        "has_hire_date": isnotnull("hired_on"),
    }
    return predict_exit_probabilities(
        EMPLOYEE_EXTRACTS.read(spark, data_dir),
        EMPLOYEE.spec.keys,
        features,
        mart.model_folder("employee_exit"),
        mart.audit_table("model_quality"),
    )
