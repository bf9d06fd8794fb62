"""Tests that compare each named query with its reference `.sql` file, where one exists."""

import pytest

from chronomart.plans.catalog import discover_named_queries
from tests.helpers import (
    LARGE_SCALE_CONF,
    compare_queries_concurrently,
    configured,
    get_selected_queries,
)
from tests.odd_tables import write_edge_case_tables, write_skewed_copy

QUERIES = discover_named_queries()

# Tested separately: approximations, predictions, and a history where each rejected run affects later validation.
WITHOUT_SQL = {
    "approx_active_members",
    "approx_change_volume",
    "approx_hot_keys",
    "approx_version_lifetimes",
    "employee_exit_model",
    "history_checked_times",
    "history_entity_sample",
    "run_volume_anomalies",
    "similar_supplier_names",
    "supplier_match_model",
}

# All exact queries except single-step previews and the file ingest, whose edge cases are tested separately.
END_TO_END_QUERIES = sorted(
    name
    for name in QUERIES.keys() - WITHOUT_SQL - {"employee_file_ingest"}
    if "steps" not in QUERIES[name].__module__
)

# Queries that switch execution plans for hot keys or large tables.
SIZE_SENSITIVE = [
    "check_history_integrity",
    "dimension_latest_and_previous",
    "employee_snapshot_run",
    "flapping_keys",
    "history_backfill_from_changes",
    "history_compaction",
    "history_repair",
    "order_line_dense_keys",
    "presence_spells",
    "revenue_as_was_as_is",
    "supplier_apply_change_set",
    "supplier_buyer_timeline",
    "supplier_source_to_dimension",
    "unknown_member_usage",
]


@pytest.fixture(scope="module")
def on_given_tables(spark, data_root, request):
    return compare_queries_concurrently(
        spark, get_selected_queries(request, QUERIES), data_root / "sf0.01"
    )


@pytest.fixture(scope="module")
def on_odd_tables(spark, data_root, tmp_path_factory, request):
    data_dir = write_edge_case_tables(
        data_root / "sf0.001", tmp_path_factory.mktemp("odd")
    )
    return compare_queries_concurrently(
        spark, get_selected_queries(request, QUERIES), data_dir
    )


@pytest.fixture(scope="module")
def on_skewed_tables(spark, data_root, tmp_path_factory, request):
    data_dir = write_skewed_copy(
        data_root / "sf0.001", tmp_path_factory.mktemp("skewed")
    )
    with configured(spark, LARGE_SCALE_CONF):
        return compare_queries_concurrently(
            spark, get_selected_queries(request, QUERIES), data_dir
        )


@pytest.fixture(scope="module")
def in_berlin(spark, data_root, request):
    with configured(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        return compare_queries_concurrently(
            spark, get_selected_queries(request, QUERIES), data_root / "sf0.1"
        )


@pytest.mark.parametrize(
    "name", ["dim_employee_build", "employee_snapshot_run", "presence_spells"]
)
def test_query_matches_reference_sql_in_dst_time_zone(in_berlin, name):
    in_berlin[name].result()
