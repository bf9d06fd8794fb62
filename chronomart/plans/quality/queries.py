"""Key tests, integrity checks and data profiling for the mart's inputs and outputs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    upper,
)

from chronomart.functions.comparison import any_of, is_distinct_from
from chronomart.jobs.audit import RuleReport, record_rule_outcomes
from chronomart.jobs.mart import Entity, Mart
from chronomart.operators import checks
from chronomart.operators.calendar import Calendar
from chronomart.operators.changelog import find_changes_missed_by_watermark, reconcile
from chronomart.operators.checks import (
    FOREIGN_KEY,
    NOT_NULL,
    PRIMARY_KEY,
    UNIQUE,
    Rule,
    RuleSwitches,
)
from chronomart.operators.dimension import build_dimension
from chronomart.operators.extracts import (
    PREVIOUS_COLUMN,
    guard_against_mass_deletes,
    profile_columns,
    has_changed,
    with_previous_run,
)
from chronomart.operators.integrity import RULE, find_history_violations
from chronomart.operators.joins import lookup_join
from chronomart.operators.rows import union_tagged
from chronomart.plans.sales import (
    EMPLOYEE,
    EMPLOYEE_EXTRACTS,
    ENTITIES,
    ORDER_LINES,
    STORED_HISTORIES,
    SUPPLIER,
    SUPPLIER_CHANGES,
    SUPPLIER_EXTRACTS,
    SUPPLIER_CHANGE_LOG,
    get_latest_extract,
    open_mart,
    map_stored_histories,
    read_stored_history,
)
from chronomart.session import run_concurrently
from chronomart.sources.scratch import materialize
from chronomart.spec import CHANGE_HASH, ROW_ID, RUN_TS, HistorySpec

SOURCE_RULES = (
    Rule("employee_pk", PRIMARY_KEY, "employee", ["employee_id"]),
    Rule("supplier_pk", PRIMARY_KEY, "supplier", ["supplier_id"]),
    Rule("supplier_tax_code_uk", UNIQUE, "supplier", ["tax_code"]),
    Rule("employee_last_name_nn", NOT_NULL, "employee", ["employee_last_name"]),
    Rule("supplier_name_nn", NOT_NULL, "supplier", ["supplier_name"]),
    Rule(
        "employee_manager_fk",
        FOREIGN_KEY,
        "employee",
        ["manager_id"],
        "employee",
        ["employee_id"],
    ),
    Rule(
        "supplier_buyer_fk",
        FOREIGN_KEY,
        "supplier",
        ["buyer_id"],
        "employee",
        ["employee_id"],
    ),
)


def run_key_tests(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    entities: Sequence[Entity] = ENTITIES,
) -> RuleReport:
    """Run key tests on the latest extracts and the dimensions, record the outcomes and return a pass/fail report.

    If a dimension has not been published yet, a full build from its history is tested instead.
    """
    mart, models = open_mart(spark, target), {}
    for entity in entities:
        models[entity.staging_model] = entity.stage(
            get_latest_extract(entity.extracts(spark, data_dir))
        )
        if mart.dimension(entity).exists:
            models[entity.dimension_table] = mart.dimension(entity).read()
        else:
            models[entity.dimension_table] = build_dimension(
                _read_history_or_empty(data_dir, entity, mart), entity.spec
            )
    rules = [rule for entity in entities for rule in entity.key_tests]
    return record_rule_outcomes(
        mart.audit_table("key_tests"), checks.evaluate_rules(rules, models)
    )


def declared_key_tests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the pass/fail result of each declared key test on the staging models and dimensions."""
    renames = {
        "table": "model",
        "kind": "test",
        "columns": "column_name",
        "violations": "failures",
    }
    outcomes = run_key_tests(spark, data_dir, target).outcomes.withColumnsRenamed(
        renames
    )
    return outcomes.select(
        "model", "test", "column_name", "rows_tested", "failures", "passed"
    )


def check_source_constraints(
    spark: SparkSession, data_dir: str, switches: RuleSwitches | None = None
) -> DataFrame:
    """Count the violations of each declared source constraint in each run."""
    sources = {entity.name: entity.source.read(spark, data_dir) for entity in ENTITIES}
    outcomes = checks.evaluate_rules(
        SOURCE_RULES, sources, per=[RUN_TS], switches=switches
    )
    return outcomes.select("rule", RUN_TS, "rows_tested", "violations", "passed")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in each extract, with counts that distinguish exact duplicates from conflicting rows."""

    def find_duplicate_ids(entity: Entity) -> DataFrame:
        extracts = entity.extracts(spark, data_dir).withColumnRenamed(
            *entity.spec.keys, "business_id"
        )
        keys = [RUN_TS, "business_id"]
        return checks.check_unique(
            checks.find_duplicate_rows(extracts, keys),
            keys,
            distinct_rows=count_distinct(ROW_ID),
            name_variants=count_distinct(struct(*entity.names)),
        )

    return union_tagged(
        "entity", {entity.name: find_duplicate_ids(entity) for entity in ENTITIES}
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extract rows with a null id or name, returning one row per null column."""

    def find_null_violations(entity: Entity) -> DataFrame:
        violations = checks.check_not_null(
            entity.extracts(spark, data_dir), entity.columns
        )
        return violations.groupBy(ROW_ID, "column_name", RUN_TS).agg(
            count("*").alias("copies")
        )

    return union_tagged(
        "entity", {entity.name: find_null_violations(entity) for entity in ENTITIES}
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate (order_id, line_number) keys and count the distinct lines for each.

    All keys are shuffled once to find the violations. The distinct count then runs only on the violating rows.
    """
    lines = ORDER_LINES.read(spark, data_dir)
    keys = ["order_id", "line_number"]
    violations = lookup_join(
        lines,
        materialize(checks.check_primary_key(lines, keys).select(keys)),
        keys,
        "left_semi",
    )
    return checks.check_primary_key(
        violations, keys, distinct_lines=count_distinct("line_id")
    )


def check_history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored versions that violate SCD Type 2 integrity rules, returning one row per violated rule."""

    def find_violations(history: DataFrame, spec: HistorySpec) -> DataFrame:
        return find_history_violations(history, spec).select(
            col(spec.surrogate_key).alias("surrogate_key"), RULE
        )

    return union_tagged(
        "entity", map_stored_histories(spark, data_dir, find_violations)
    )


def mass_delete_guard(
    spark: SparkSession, data_dir: str, max_missing_share: float = 0.2
) -> DataFrame:
    """Report whether each extract is missing enough ids to suggest that it was truncated."""
    guards = [
        partial(
            guard_against_mass_deletes,
            entity.extracts(spark, data_dir),
            entity.spec.keys,
            max_missing_share,
        )
        for entity in ENTITIES
    ]
    results = zip(ENTITIES, run_concurrently(spark, guards), strict=True)
    return union_tagged("entity", {entity.name: df for entity, df in results})


def change_detection_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the change hash, staged names and `modified_at` detect each raw employee name change."""
    extracts = EMPLOYEE_EXTRACTS.read(
        spark, data_dir, [ROW_ID, RUN_TS, *EMPLOYEE.columns, "modified_at"]
    )
    hashed = extracts.withColumn(CHANGE_HASH, F.hash(*EMPLOYEE.columns))
    compare_columns = [*EMPLOYEE.names, CHANGE_HASH, "modified_at"]
    with_previous = with_previous_run(
        hashed, EMPLOYEE.spec.keys, compare_columns, Calendar.of_runs(extracts)
    )
    previous = col(PREVIOUS_COLUMN)
    return with_previous.filter(has_changed(with_previous, EMPLOYEE.names)).select(
        RUN_TS,
        "employee_id",
        is_distinct_from(CHANGE_HASH, previous[CHANGE_HASH]).alias("seen_by_hash"),
        any_of(
            is_distinct_from(upper(name), upper(previous[name]))
            for name in EMPLOYEE.names
        ).alias("seen_by_staged_names"),
        coalesce(col("modified_at") > previous["modified_at"], lit(False)).alias(
            "seen_by_timestamp"
        ),
    )


def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and changes per supplier column and run, to help choose tracked columns."""
    columns = [
        "supplier_name",
        "tax_code",
        "buyer_id",
        "credit_limit",
        "lead_days",
        "rating",
        "is_active",
        "notes",
    ]
    return profile_columns(
        SUPPLIER_EXTRACTS.read(spark, data_dir), SUPPLIER.spec.keys, columns
    )


def changes_extract_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the supplier change log with the full extracts to detect lost changes and truncated extracts."""
    changes = SUPPLIER_CHANGES.read(spark, data_dir)
    extracts = SUPPLIER_EXTRACTS.read(spark, data_dir)
    return reconcile(
        changes,
        SUPPLIER_CHANGE_LOG,
        extracts,
        SUPPLIER_CHANGE_LOG.value_columns(changes),
    )


def high_water_mark_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late supplier changes that a daily high-water-mark load would skip, and their lag behind the mark."""
    missed = find_changes_missed_by_watermark(
        SUPPLIER_CHANGES.read(spark, data_dir), SUPPLIER_CHANGE_LOG
    )
    return missed.select(
        "change_id", "supplier_id", "load_date", "mark", "behind_micros"
    )


def _read_history_or_empty(data_dir: str, entity: Entity, mart: Mart) -> DataFrame:
    """Read the entity's stored history, or return an empty history for a new entity."""
    spark = mart.warehouse.spark
    if entity.name in STORED_HISTORIES:
        return read_stored_history(spark, data_dir, entity, mart)
    return mart.history(entity).read_or_empty(
        entity.extracts(spark, data_dir), entity.stage
    )
