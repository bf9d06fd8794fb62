"""Surrogate key assignment and dimensional reporting for order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    isnotnull,
    lit,
    when,
)

from chronomart.functions.money import total
from chronomart.functions.text import NOT_AVAILABLE
from chronomart.functions.time import trunc_to_month
from chronomart.jobs.facts import FactTable
from chronomart.jobs.key_map import KeyMap
from chronomart.jobs.mart import Mart
from chronomart.operators.dimension import UNKNOWN_KEY
from chronomart.operators.joins import lookup_join
from chronomart.operators.lifecycle import get_latest_values
from chronomart.operators.maintenance import build_inferred_members
from chronomart.operators.point_in_time import MatchDiagnostics, VersionKeys
from chronomart.operators.rows import get_new_key_rows
from chronomart.plans.sales import (
    ORDER_LINES,
    SUPPLIER,
    SUPPLIER_HISTORY,
    get_or_init_history,
    read_distinct_order_lines,
    open_mart,
    map_stored_histories,
)
from chronomart.sources.scratch import materialize_with_metrics


def get_order_line_fact_table(mart: Mart) -> FactTable:
    return FactTable(
        mart.published_table("fact_order_lines"), keys=["line_id"], time="ordered_at"
    )


def split_by_load_year(lines: DataFrame) -> dict[int, DataFrame]:
    """Split order lines into batches by load year, oldest first, so each batch scans only its own partition."""
    with_year = lines.withColumn("load_year", F.year("loaded_at")).drop("loaded_at")
    by_year, metrics = materialize_with_metrics(
        with_year, partition_by="load_year", years=collect_set("load_year")
    )
    return {
        year: by_year.filter(col("load_year") == year).drop("load_year")
        for year in sorted(metrics["years"])
    }


def order_line_facts_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the order line facts: correct the dimension keys of existing rows, then load new lines."""
    mart = open_mart(spark, target)
    lines = ORDER_LINES.read(spark, data_dir)
    facts = get_order_line_fact_table(mart)
    dimensions = map_stored_histories(spark, data_dir, VersionKeys, mart).values()
    if facts.table.latest().exists:
        lines = get_new_key_rows(lines, facts.read(), facts.keys)
    return facts.load_all([lines], dimensions)


def order_line_dense_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign dense surrogate keys to order lines, continuing the sequence across yearly batches."""
    keys = ["order_id", "line_number"]
    lines = ORDER_LINES.read(spark, data_dir, [*keys, "loaded_at"])
    key_map = KeyMap(
        open_mart(spark, target).snapshot_table("order_line_keys"), keys, "line_key"
    )
    for year, batch in (split_by_load_year(lines) or {None: lines}).items():
        key_map.issue(batch, load_year=lit(year).cast("int"))
    return key_map.read().select(*keys, "load_year", "line_key")


def inferred_members(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add placeholder versions for suppliers that are referenced by order lines but not yet in any snapshot."""
    referenced_suppliers = (
        ORDER_LINES.read(spark, data_dir)
        .filter(isnotnull("supplier_id"))
        .groupBy("supplier_id")
        .agg(
            F.min(coalesce("ordered_at", "loaded_at")).alias("first_seen"),
            count_distinct("line_id").alias("line_count"),
        )
    )
    history = get_or_init_history(spark, data_dir, SUPPLIER, open_mart(spark, target))
    existing = history.read()
    candidates = SUPPLIER.fingerprint(
        referenced_suppliers.withColumn("supplier_name", lit(NOT_AVAILABLE))
    )
    placeholders = build_inferred_members(
        candidates, existing, SUPPLIER.spec, col("first_seen")
    )
    history.add(placeholders.select(existing.columns))
    return placeholders.select(
        "supplier_key",
        "supplier_id",
        "supplier_name",
        "valid_from",
        "valid_to",
        "current_flag",
        "line_count",
    )


def unknown_member_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line counts and revenue by entity, load month and version lookup outcome (match or miss reason)."""
    lines = read_distinct_order_lines(spark, data_dir)
    diagnostics_by_entity = map_stored_histories(spark, data_dir, MatchDiagnostics)
    for entity, diagnostics in diagnostics_by_entity.items():
        lines = diagnostics.attach(lines, "ordered_at", entity)
    return (
        lines.withColumn("load_month", trunc_to_month("loaded_at"))
        .unpivot(
            ["load_month", "amount"], list(diagnostics_by_entity), "entity", "outcome"
        )
        .groupBy("entity", "load_month", "outcome")
        .agg(count("*").alias("line_count"), total("amount").alias("amount"))
    )


def revenue_as_was_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue per supplier version, with both the name at order time and the latest name."""
    history = SUPPLIER_HISTORY.read(spark, data_dir)
    revenue = (
        VersionKeys(history, SUPPLIER.spec)
        .attach(read_distinct_order_lines(spark, data_dir), "ordered_at")
        .groupBy(F.year("ordered_at").alias("order_year"), "supplier_key")
        .agg(count("*").alias("line_count"), total("amount").alias("amount"))
    )
    names = lookup_join(
        history,
        get_latest_values(history, SUPPLIER.spec, "supplier_name"),
        SUPPLIER.spec.keys,
    )
    is_unknown = col("supplier_key") == UNKNOWN_KEY
    return revenue.join(names, "supplier_key", "left").select(
        "order_year",
        "supplier_key",
        when(is_unknown, NOT_AVAILABLE)
        .otherwise(col("supplier_name"))
        .alias("name_then"),
        when(is_unknown, NOT_AVAILABLE).otherwise(col("latest")).alias("name_now"),
        "line_count",
        "amount",
    )
