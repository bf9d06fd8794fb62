"""Reporting hierarchies and team revenue rollups for each run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, posexplode, zeroifnull

from chronomart.functions.money import TOTAL_TYPE, total
from chronomart.operators.backfill import backfill
from chronomart.operators.calendar import Calendar
from chronomart.operators.hierarchy import Hierarchy
from chronomart.operators.intervals import merge_overlapping
from chronomart.operators.ordering import Ordering
from chronomart.operators.staging import accepted_rows
from chronomart.plans.sales import (
    EMPLOYEE,
    EMPLOYEE_EXTRACTS,
    read_distinct_order_lines,
    open_mart,
)
from chronomart.sources.scratch import materialize
from chronomart.spec import ROW_ID, RUN_TS, VALID_FROM, VALID_TO, HistorySpec

MANAGEMENT_HIERARCHY = Hierarchy(
    node="employee_id", parent="manager_id", scope=(RUN_TS,)
)


def reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's top-level manager and depth per run, identifying broken chains and cycles."""
    return MANAGEMENT_HIERARCHY.roots(
        accepted_rows(_read_manager_edges(spark, data_dir), EMPLOYEE.spec.keys)
    )


def hierarchy_bridge_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 bridge table of direct and indirect reporting relationships and their distances.

    Most paths are unchanged between runs, so whole paths are versioned before being exploded into pairs.
    """
    edges = _read_manager_edges(spark, data_dir)
    paths = MANAGEMENT_HIERARCHY.paths(accepted_rows(edges, EMPLOYEE.spec.keys))
    history = backfill(
        paths, HistorySpec(keys=EMPLOYEE.spec.keys), Calendar.of_runs(edges)
    )
    pairs = history.select(
        "employee_id",
        posexplode("path").alias("distance", "ancestor_id"),
        VALID_FROM,
        VALID_TO,
    )
    # Each pair has at most one interval per run, so key skew is not a concern.
    bridge = merge_overlapping(
        pairs, Ordering(["employee_id", "ancestor_id", "distance"], [VALID_FROM])
    )
    return open_mart(spark, target).published_table("bridge_management").write(bridge)


def org_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's own and team revenue per run, using the hierarchy in effect at order time."""
    edges = _read_manager_edges(spark, data_dir)
    join_keys = [RUN_TS, "employee_id"]
    run_calendar = Calendar.of_runs(edges)
    revenue = (
        read_distinct_order_lines(spark, data_dir)
        .filter(isnotnull("ordered_at"))
        .withColumn(
            RUN_TS,
            coalesce(
                run_calendar.at_or_before(col("ordered_at")), run_calendar.first()
            ),
        )
        .groupBy(join_keys)
        .agg(total("amount").alias("amount"))
    )
    employees = materialize(
        accepted_rows(edges, EMPLOYEE.spec.keys)
        .join(revenue, join_keys, "left")
        .select(*join_keys, "manager_id", zeroifnull("amount").alias("own_amount"))
    )
    measures = {"team_size": lit(1), "team_amount": col("own_amount")}
    team_totals = MANAGEMENT_HIERARCHY.totals(
        employees.withColumns(measures), list(measures)
    )
    return employees.join(team_totals, join_keys).select(
        *join_keys, "team_size", "own_amount", col("team_amount").cast(TOTAL_TYPE)
    )


def _read_manager_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return EMPLOYEE_EXTRACTS.read(
        spark, data_dir, [ROW_ID, RUN_TS, "employee_id", "manager_id"]
    )
