"""End-to-end tests for mart builds: run policies, the run log, failure recovery and the CLI."""

from dataclasses import replace
from pathlib import Path

import pytest

from chronomart import (
    CheckFailed,
    Entity,
    HistorySpec,
    RunPolicy,
    Schemas,
    Source,
    StoredDimension,
    build_dimension,
)
from chronomart.cli import main
from chronomart.plans.dimensions.builds import get_members_with_build_numbers
from chronomart.plans.facts.queries import inferred_members, order_line_facts_refresh
from chronomart.plans.maintenance.queries import (
    history_compaction,
    history_erase_departed,
    history_repair,
)
from chronomart.plans.quality.queries import run_key_tests
from chronomart.plans.reports.queries import run_audit
from chronomart.plans.sales import (
    EMPLOYEE,
    LIVE_EMPLOYEES,
    LIVE_SUPPLIERS,
    SUPPLIER,
    SUPPLIER_CHANGES,
)
from chronomart.plans.snapshots.builds import supplier_snapshot_restart
from chronomart.sources.local import local_rows
from tests.helpers import bag, day, collect_sorted

SHOP = Entity(
    "shop",
    Source("shops", "row_id bigint, run_ts timestamp_ntz, id int, name string"),
    HistorySpec(keys=["id"], tracked=["change_hash"], surrogate_key="key"),
    names=["name"],
)

# The second extract has a duplicate id, and the third is truncated.
EXTRACTS = {
    1: [(1, "a"), (2, "b")],
    2: [(1, "x"), (1, "c"), (2, "b")],
    3: [(1, "c")],
    4: [(1, "d"), (2, "b")],
}


@pytest.fixture
def source(spark, tmp_path):
    rows = [
        (day(run_day), *row) for run_day, extract in EXTRACTS.items() for row in extract
    ]
    source_df = local_rows(
        spark, [(row_id, *row) for row_id, row in enumerate(rows)], SHOP.source.columns
    )
    source_df.write.parquet(str(tmp_path / "shops.parquet"))
    return str(tmp_path)


def get_gate_statuses(mart):
    return [
        status
        for _, status in collect_sorted(
            mart.run_log.read().filter("step = 'gate'"), "run_ts", "status"
        )
    ]


def test_build_resumes_after_failure_between_history_and_dimension(
    mart, source, monkeypatch
):
    def raise_connection_error(*_, **__):
        raise ConnectionError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StoredDimension, "refresh", raise_connection_error)
        mart.build(source, [SHOP])
    assert mart.history(SHOP).last_run == day(2)
    assert collect_sorted(
        mart.run_log.read().filter("step = 'run'"), "run_ts", "status"
    ) == [(day(2), "failed")]

    summary = mart.build(source, [SHOP])
    assert collect_sorted(summary, *summary.columns[1:]) == [
        (day(1), 2, 0, 2, 0, 0, 3, 3, 2),
        (day(2), 3, 1, 0, 1, 0, 4, 3, 3),
        (day(3), 1, 0, 0, 0, 1, 4, 2, 3),
        (day(4), 2, 0, 1, 1, 0, 6, 3, 5),
    ]
    assert bag(mart.dimension(SHOP).read()) == bag(
        build_dimension(mart.history(SHOP).read(), SHOP.spec, day(1))
    )
    assert collect_sorted(mart.quarantine_table("shops").read(), "name") == [("x",)]

    log_count = mart.run_log.read().count()
    mart.build(source, [SHOP])
    assert mart.run_log.read().count() == log_count


def test_build_resumes_from_unlogged_snapshots(spark, mart, source):
    mart.snapshot(SHOP, SHOP.extracts(spark, source), [day(1), day(3)])
    assert collect_sorted(mart.build(source, [SHOP]), "run_ts", "dimension_rows") == [
        (day(2), None),
        (day(3), 4),
        (day(4), 6),
    ]
    assert mart.history(SHOP).runs[day(2)] == "late"


def test_live_build_skips_conflicting_ids_and_closes_all_versions_on_empty_source(
    spark, mart
):
    live_shop = replace(SHOP, source=Source("shops", "id int, name string"))
    extracts = [
        [(1, "a"), (2, "b"), (2, "b"), (3, "x"), (3, None)],
        [(1, "a"), (1, "A"), (2, "c"), (None, "d")],
        [],
    ]
    for rows in extracts:
        mart.source_table("shops").write(
            local_rows(spark, rows, live_shop.source.columns)
        )
        mart.build(f"{mart.warehouse.root}/source", [live_shop])
    assert collect_sorted(
        get_members_with_build_numbers(mart, [live_shop]),
        "surrogate_key",
        "name",
        "opened_build",
        "closed_build",
    ) == [
        (0, "N/A", 1, None),
        (1, "A", 1, 3),
        (2, "B", 1, 2),
        (3, "C", 2, 3),
    ]
    quarantined = bag(mart.quarantine_table("shops").read(), "id", "reason")
    assert quarantined == {
        (1, "conflict"): 2,
        (2, "copy"): 1,
        (3, "conflict"): 2,
        (None, "null_key"): 1,
    }


def test_new_entity_gets_own_quality_checks_and_does_not_rebuild_existing_entities(
    spark, mart, source
):
    stall = replace(SHOP, name="stall", source=Source("stalls", "id int, name string"))
    local_rows(spark, [(1, "a")], stall.source.columns).write.parquet(
        f"{source}/stalls.parquet"
    )
    assert run_key_tests(spark, source, mart.warehouse.root, [stall]).passed

    mart.build(source, [SHOP])
    versions_before = [
        table.latest().number
        for table in (mart.history(SHOP).table, mart.dimension(SHOP).table)
    ]
    mart.build(source, [SHOP, stall])
    assert [
        table.latest().number
        for table in (mart.history(SHOP).table, mart.dimension(SHOP).table)
    ] == versions_before

    outcomes, passed = mart.test_outcomes([SHOP, stall])
    assert (
        not passed and mart.test_outcomes([stall]).passed and outcomes.count() == 3 * 5
    )
    assert collect_sorted(outcomes.filter("NOT passed"), *outcomes.columns) == [
        ("shop", day(2), "stg_shop", "unique", "id", 3, 1, False)
    ]


def test_skip_policy_skips_invalid_and_truncated_extracts_and_build_cleans_up_scratch(
    spark, mart, source
):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_dir.iterdir())
    mart.build(
        source,
        [SHOP],
        policy=RunPolicy("skip", max_missing_share=0.2),
        dimensions=False,
    )
    assert set(scratch_dir.iterdir()) == paths_before
    assert get_gate_statuses(mart) == ["passed", "skipped", "skipped", "passed"]
    assert collect_sorted(mart.history(SHOP).read(), "name", "valid_to") == [
        ("A", day(4)),
        ("B", None),
        ("D", None),
    ]
    assert not mart.dimension(SHOP).exists


def test_fail_policy_stops_at_first_invalid_extract(mart, source):
    with pytest.raises(CheckFailed):
        mart.build(source, [SHOP], policy=RunPolicy("fail"))
    assert get_gate_statuses(mart) == ["passed"]
    assert mart.history(SHOP).last_run == day(1)


def test_build_treats_run_without_rows_as_empty_extract_and_uses_custom_schemas(
    mart, source, tmp_path
):
    mart = replace(mart, schemas=Schemas(snapshots="  past ", dimensions=None))
    summary = mart.build(source, [SHOP], run_times=[day(1), day(1.5)])
    assert collect_sorted(summary, "source_rows", "deleted", "current_rows") == [
        (0, 2, 1),
        (2, 0, 3),
    ]
    assert (tmp_path / "warehouse/past/shop_history").is_dir()
    assert (tmp_path / "warehouse/default/dim_shop").is_dir()


@pytest.mark.parametrize(
    ("job", "entity"),
    [
        (history_repair, SUPPLIER),
        (inferred_members, SUPPLIER),
        (supplier_snapshot_restart, SUPPLIER),
        (history_compaction, EMPLOYEE),
        (history_erase_departed, EMPLOYEE),
    ],
)
def test_history_jobs_are_idempotent(spark, data_root, mart, job, entity):
    states = []
    for _ in range(2):
        job(spark, str(data_root / "sf0.001"), mart.warehouse.root)
        states.append(bag(mart.history(entity).read()))
    assert states[0] == states[1]


def test_fact_refresh_resolves_newly_inferred_members(spark, data_root, warehouse):
    job_args = spark, str(data_root / "sf0.001"), warehouse.root
    before_df = order_line_facts_refresh(*job_args)
    inferred_df = inferred_members(*job_args)
    after_df = order_line_facts_refresh(*job_args)
    matched_df = after_df.filter("ordered_at IS NOT NULL").join(
        inferred_df.select("supplier_id"), "supplier_id"
    )
    assert (
        set(bag(matched_df, "supplier_id", "supplier_key"))
        == set(bag(inferred_df, "supplier_id", "supplier_key"))
        != set()
    )
    assert bag(after_df, "line_id", "employee_key") == bag(
        before_df, "line_id", "employee_key"
    )


def test_run_audit_is_idempotent(spark, data_root, warehouse):
    first, second = (
        bag(run_audit(spark, str(data_root / "sf0.001"), warehouse.root))
        for _ in range(2)
    )
    assert first == second


def test_cli_builds_from_live_catalog_tables_and_exposes_views(spark, warehouse):
    spark.sql("CREATE SCHEMA live")
    local_rows(spark, [(1, "Ann", "Lee")], LIVE_EMPLOYEES.columns).write.saveAsTable(
        "live.employee"
    )
    local_rows(spark, [(5, "Acme")], LIVE_SUPPLIERS.columns).write.saveAsTable(
        "live.supplier"
    )
    common_args = ["--live", "--source", "catalog:live", "--target", warehouse.root]

    assert main(["build", *common_args, "--run-time", "2024-01-01", "--expose"]) == 0
    spark.sql("INSERT OVERWRITE live.supplier VALUES (5, 'Acme Ltd')")
    assert (
        main(
            ["build", *common_args, "--entity", "supplier", "--run-time", "2024-01-02"]
        )
        == 0
    )

    assert collect_sorted(
        spark.table("sales.dim_supplier"),
        "supplier_key",
        "supplier_name",
        "current_flag",
    ) == [
        (0, "N/A", "Y"),
        (1, "ACME", "N"),
        (2, "ACME LTD", "Y"),
    ]
    assert main(["test", *common_args]) == 0
    spark.sql("INSERT INTO live.supplier VALUES (5, 'Acme Ltd')")
    assert main(["test", *common_args]) == 1

    assert (
        main(
            [
                "withdraw",
                "--target",
                warehouse.root,
                "--entity",
                "supplier",
                "--run-time",
                "2024-01-02",
            ]
        )
        == 0
    )
    assert collect_sorted(
        spark.table("sales.dim_supplier"), "supplier_key", "current_flag"
    ) == [(0, "Y"), (1, "Y")]


def test_cli_lists_and_runs_named_queries(spark, data_root, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "greatest_keys" in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "run",
                "greatest_keys",
                "--source",
                str(data_root / "sf0.001"),
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted(spark.read.parquet(output_path), "entity") == [
        ("employee",),
        ("supplier",),
    ]


def test_cli_mirrors_change_log_and_builds_from_mirror(spark, mart, tmp_path):
    landing_dir = str(tmp_path / "landing")
    root = mart.warehouse.root
    changes = [
        (1, 5, "insert", "Acme", None, 2, day(1), day(1)),
        (2, 6, "delete", None, None, None, day(1), day(1)),
    ]
    local_rows(spark, changes, SUPPLIER_CHANGES.columns).write.parquet(landing_dir)
    assert (
        main(
            [
                "stream",
                "supplier_mirror",
                "--landing",
                landing_dir,
                "--target",
                root,
                "--once",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "build",
                "--live",
                "--entity",
                "supplier",
                "--source",
                f"{root}/source",
                "--target",
                root,
            ]
        )
        == 0
    )
    assert collect_sorted(
        mart.dimension(SUPPLIER).read(), "supplier_id", "supplier_name"
    ) == [(0, "N/A"), (5, "ACME")]
