"""Tests for late, rejected and rolled-back runs, bitemporal history, and maintenance outputs for downstream jobs."""

import random
from collections import Counter
from datetime import datetime
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from chronomart import Entity, HistorySpec, Source, build_dimension
from chronomart.functions.time import timestamp_lit
from chronomart.jobs.corrections import fit_late
from chronomart.operators import bitemporal
from chronomart.plans.expected import load_expected_sql
from chronomart.plans.loading.queries import employee_file_ingest
from chronomart.plans.maintenance.queries import (
    history_compaction,
    history_erase_departed,
    history_repair,
    roll_back_run,
)
from chronomart.plans.sales import (
    EMPLOYEE,
    EMPLOYEE_EXTRACTS,
    SUPPLIER_CHANGES,
    SUPPLIER_HISTORY,
)
from chronomart.plans.snapshots.builds import history_bitemporal
from chronomart.plans.snapshots.variants import (
    history_checked_times,
    history_timestamp_strategy,
)
from chronomart.sources.local import local_rows
from tests.helpers import assert_matches_sql, bag, day, collect_sorted

SHOP = Entity(
    "shop",
    Source("shops", "row_id bigint, run_ts timestamp_ntz, id int, name string"),
    HistorySpec(keys=["id"], tracked=["change_hash"], surrogate_key="key"),
    names=["name"],
)


@pytest.fixture
def every_course(spark):
    """Return three extracts with one shop for each possible sequence of states: named "a", named "b" or absent."""
    sequences = enumerate(product(["a", "b", None], repeat=3))
    rows = [
        (0, day(run), key, name)
        for key, names in sequences
        for run, name in enumerate(names, start=1)
        if name
    ]
    return local_rows(spark, rows, SHOP.source.columns)


@pytest.fixture
def edits(spark, tmp_path):
    """Write five runs. Run 2 closes ID 2 before its start time; run 4 reopens ID 1 before its previous end time."""
    runs = {
        1: {1: 1, 2: 9},
        2: {1: 1},
        3: {2: 9, 3: None},
        4: {1: 2, 2: 9, 3: 3},
        5: {1: 3, 2: 10, 3: 3},
    }
    rows = [
        (0, day(run), key, "", "x", "y", 1, 1, None, day(time))
        for run in runs
        for key, time in runs[run].items()
    ]
    local_rows(spark, rows, EMPLOYEE_EXTRACTS.columns).write.parquet(
        str(tmp_path / "employee_extracts.parquet")
    )
    return str(tmp_path)


@pytest.mark.parametrize("run", [1, 2, 3])
def test_rollback_matches_backfill_of_remaining_runs(spark, mart, every_course, run):
    history = mart.history(SHOP)
    dimension = mart.dimension(SHOP)
    before = history.backfill(every_course, SHOP.stage).collect()
    dimension.follow(history.table.latest())
    key_map = {
        row.key: row.kept_key for row in roll_back_run(mart, SHOP, day(run)).collect()
    }

    remaining = every_course.filter(col("run_ts") != timestamp_lit(day(run)))
    expected = mart.named_history("expected", SHOP.spec).backfill(remaining, SHOP.stage)
    assert bag(history.read().drop("key")) == bag(expected.drop("key"))
    assert bag(dimension.read()) == bag(
        build_dimension(history.read(), SHOP.spec, day(1))
    )

    def get_covered_runs(version):
        run_times = (day(run_day) for run_day in {1, 2, 3} - {run})
        return {
            (version.id, ts)
            for ts in run_times
            if version.valid_from <= ts < (version.valid_to or datetime.max)
        }

    after = history.read().collect()
    assert key_map == {
        old.key: next(
            (new.key for new in after if get_covered_runs(old) & get_covered_runs(new)),
            0,
        )
        for old in before
    }
    assert all(new <= old for old, new in key_map.items())
    remapped_keys = [(old, new) for old, new in key_map.items() if old != new]
    assert bag(mart.key_map(SHOP).read(), "key", "kept_key") == Counter(remapped_keys)

    published_version = history.table.latest().number
    roll_back_run(mart, SHOP, day(run))
    mart.snapshot(SHOP, every_course)
    assert (
        history.table.latest().number == published_version
        and history.runs[day(run)] == "withdrawn"
    )
    history.apply(
        SHOP.stage(local_rows(spark, [(99, "new")], "id int, name string")), day(4)
    )
    assert collect_sorted(history.read().filter("id = 99"), "key") == [
        (len(before) + 1,)
    ]
    with pytest.raises(ValueError, match="no run"):
        roll_back_run(mart, SHOP, day(1.5))


def test_late_extract_is_logged_once_and_skipped_until_merged(mart, every_course):
    history = mart.history(SHOP)
    mart.snapshot(SHOP, every_course, [day(1), day(3)])
    for run_times in ([day(2)], None):
        mart.snapshot(SHOP, every_course, run_times)
    assert collect_sorted(mart.run_log.read(), "run_ts", "step", "status") == [
        (day(2), "late_extract", "skipped")
    ]
    assert list(history.runs.values()) == ["applied", "late", "applied"]

    keys_before = bag(history.read(), "key")
    removed_table = mart.snapshot_table("vanished")
    late_extract = SHOP.stage(
        every_course.filter(col("run_ts") == timestamp_lit(day(2))).drop("run_ts")
    )
    fit_late(history, late_extract, day(2), day(3), removed_table)
    assert (
        bag(removed_table.read(), "key")
        == keys_before - bag(history.read(), "key")
        != Counter()
    )
    assert set(history.runs.values()) == {"applied"}


def test_runs_with_invalid_timestamps_are_fully_rejected_and_audited(
    spark, mart, edits
):
    for _ in range(2):
        versions = history_checked_times(spark, edits, mart.warehouse.root)
    assert collect_sorted(
        versions, "employee_key", "employee_id", "opened_run", "valid_from", "valid_to"
    ) == [
        (1, 1, day(1), day(1), day(3)),
        (2, 2, day(1), day(9), day(10)),
        (3, 3, day(3), day(3), None),
        (4, 1, day(5), day(3), None),
        (5, 2, day(5), day(10), None),
    ]
    statuses = [
        status for _, status in collect_sorted(mart.run_log.read(), "run_ts", "status")
    ]
    assert statuses == ["accepted", "refused", "accepted", "refused", "accepted"]
    assert collect_sorted(
        mart.audit_table("employee_checked_history_faults").read(),
        "run_ts",
        "employee_id",
        "reason",
    ) == [
        (day(2), 2, "ends_at_or_before_start"),
        (day(4), 1, "opens_before_last_end"),
    ]


def test_unvalidated_timestamps_are_loaded_and_violations_audited(spark, mart, edits):
    history_timestamp_strategy(spark, edits, mart.warehouse.root)
    assert collect_sorted(
        mart.audit_table("employee_edit_history_faults").read(),
        "rule",
        "employee_id",
        "valid_from",
    ) == [
        ("bad_interval", 2, day(9)),
        ("overlap", 1, day(1)),
        ("overlap", 1, day(2)),
    ]


def test_key_map_references_existing_versions_after_compaction_and_erasure(
    spark, mart, tmp_path
):
    names = enumerate(["a", "b", "B", None], start=1)
    rows = [
        (run, datetime(2021, run, 1), 7 if name else 8, name, name)
        for run, name in names
    ]
    extracts = local_rows(spark, rows, EMPLOYEE_EXTRACTS.schema[:5])
    mart.history(EMPLOYEE).backfill(extracts, EMPLOYEE.stage)
    args = spark, str(tmp_path), mart.warehouse.root

    history_compaction(*args)
    assert collect_sorted(
        mart.key_map(EMPLOYEE).read(), "employee_key", "kept_key"
    ) == [(3, 2)]
    history_erase_departed(*args)
    history_compaction(*args)
    assert collect_sorted(
        mart.key_map(EMPLOYEE).read(), "employee_key", "kept_key"
    ) == [(2, 1), (3, 1)]
    assert collect_sorted(mart.history(EMPLOYEE).read(), "employee_key") == [(1,), (4,)]


def test_dimension_erasure_is_idempotent(spark, data_root, mart):
    states = []
    for _ in range(2):
        history_erase_departed(spark, str(data_root / "sf0.001"), mart.warehouse.root)
        states.append(bag(mart.dimension(EMPLOYEE).read()))
    assert states[0] == states[1]


def test_repair_quarantines_all_removed_versions(spark, data_root, mart):
    data_dir = str(data_root / "sf0.01")
    retained_keys = bag(
        history_repair(spark, data_dir, mart.warehouse.root), "supplier_key"
    )
    quarantined = mart.quarantine_table("supplier_history").read()
    assert bag(quarantined, "supplier_key") + retained_keys == bag(
        SUPPLIER_HISTORY.read(spark, data_dir), "supplier_key"
    )
    assert set(bag(quarantined, "removed_for")) == {("null_id",), ("same_start",)}


def test_ingest_quarantines_all_rejected_lines(spark, data_root, mart):
    classified = employee_file_ingest(
        spark, str(data_root / "sf0.01"), mart.warehouse.root
    )
    quarantined = bag(
        mart.quarantine_table("employee_file_lines").read(), "line_id", "status"
    )
    assert (
        quarantined
        == bag(classified.filter("status != 'loaded'"), "line_id", "status")
        != Counter()
    )
    assert bag(mart.source_table("employee").read()) == bag(
        classified.filter("status = 'loaded'").drop("line_id", "status")
    )


def test_bitemporal_history_handles_out_of_order_changes(
    spark, tmp_path, monkeypatch, as_if_large
):
    rng = random.Random(3)
    events = [
        (rng.choice([0, 0, 0, 1, 2, None]), rng.randrange(70), rng.randrange(40))
        for _ in range(200)
    ]
    events += [(3, step, 30 - step) for step in range(16)] + [
        (4, step, step) for step in range(4)
    ]
    rows = [
        (
            change_id,
            key,
            rng.choice(["update", "update", "delete"]),
            str(change_id),
            None,
            None,
            day(changed_day),
            day(received_day),
        )
        for change_id, (key, changed_day, received_day) in enumerate(events)
    ]
    changes = local_rows(spark, rows + rows[:9], SUPPLIER_CHANGES.columns)
    pq.write_table(changes.toArrow(), tmp_path / "supplier_changes.parquet")
    monkeypatch.setattr(bitemporal, "BLOCK_SIZE", 4)

    history = history_bitemporal(spark, str(tmp_path))
    assert_matches_sql(history, load_expected_sql(history_bitemporal), tmp_path)
    latest_by_key = {
        row[1]: row
        for row in sorted(rows, key=lambda row: row[6])
        if row[6] <= day(30) and row[7] <= day(20)
    }
    actual = bitemporal.query_as_of(
        history, timestamp_lit(day(30)), timestamp_lit(day(20))
    )
    expected = Counter(
        row[:2]
        for key, row in latest_by_key.items()
        if key is not None and row[2] != "delete"
    )
    assert bag(actual, "change_id", "supplier_id") == expected
