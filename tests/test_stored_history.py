"""Tests for stored history tables: extract validation, publishing and restarts."""

from dataclasses import replace
from datetime import timedelta, timezone

import pytest
from pyspark.sql.functions import col

from chronomart import CheckFailed, HistorySpec, StoredHistory, TypeChanged
from chronomart.functions.time import get_run_timestamp
from chronomart.jobs.screening import ValidatedRun, ExtractValidator
from chronomart.operators.changelog import ChangeLog, history_from_changes
from chronomart.sources.local import local_rows
from tests.helpers import bag, day, collect_sorted

SPEC = HistorySpec(keys=["id"], surrogate_key="key")
EXTRACT_SCHEMA = "row_id bigint, run_ts timestamp_ntz, id int, name string"


@pytest.fixture
def names(spark):
    return lambda *rows: local_rows(spark, rows, "id int, name string")


@pytest.fixture
def history(warehouse):
    return StoredHistory(warehouse.table("history"), SPEC)


@pytest.fixture
def dirty_extracts(spark):
    first_run = [
        (1, day(1), 1, "old"),
        (2, day(1), 1, "new"),
        (3, day(1), None, "x"),
        *[(4, day(1), 2, "b")] * 3,
    ]
    return local_rows(spark, [*first_run, (5, day(2), None, "y")], EXTRACT_SCHEMA)


def test_validation_accounts_for_every_row(dirty_extracts):
    validator = ExtractValidator(dirty_extracts, ["id"])
    assert validator.runs == [
        ValidatedRun(day(1), 6, 2, 1, 2),
        ValidatedRun(day(2), 1, 0, 1, 0),
    ]
    assert collect_sorted(validator.accepted(validator.runs[0]), "id", "name") == [
        (1, "new"),
        (2, "b"),
    ]
    assert collect_sorted(validator.rejected(), "row_id", "reason", "dropped_rows") == [
        (1, "superseded", 1),
        (3, "null_key", 1),
        (4, "copy", 2),
        (5, "null_key", 1),
    ]


def test_quarantine_is_idempotent_across_restarts(history, warehouse, dirty_extracts):
    quarantine = warehouse.table("rejected")
    ExtractValidator(dirty_extracts, ["id"], [day(1)]).quarantine(quarantine)
    for _ in range(2):
        versions_df = history.catch_up(dirty_extracts, quarantine=quarantine)
    assert collect_sorted(quarantine.read(), "row_id") == [(1,), (3,), (4,), (5,)]
    assert collect_sorted(versions_df, "id", "valid_to") == [(1, day(2)), (2, day(2))]


@pytest.mark.parametrize("rows", [[(None, "a")], [(1, "a"), (1, "a")]])
def test_rejects_null_or_duplicate_keys_before_publishing(history, names, rows):
    with pytest.raises(CheckFailed):
        history.apply(names(*rows), day(1))
    assert not history.exists


def test_unpublished_run_is_not_visible_and_retry_assigns_same_keys(history, names):
    history.apply(names((1, "a")), day(1))
    rows_before = bag(history.read())
    unpublished_draft = history.draft(names((2, "b"), (1, "c")), day(2))
    assert bag(history.read()) == rows_before

    change_counts = history.apply(names((1, "c"), (2, "b")), day(2))
    assert (change_counts.added, change_counts.changed, change_counts.deleted) == (
        1,
        1,
        0,
    )
    assert bag(history.read()) == bag(unpublished_draft.read())


def test_apply_is_idempotent_and_rejects_older_runs(history, names):
    change_counts = history.apply(names((1, "a")), day(2))
    revision_number = history.table.latest().number
    assert history.apply(names((1, "a")), day(2)) == change_counts
    assert history.table.latest().number == revision_number
    with pytest.raises(ValueError, match="older"):
        history.apply(names((1, "b")), day(1))


def test_closed_versions_are_not_rewritten(history, names):
    history.apply(names((1, "a")), day(1))
    history.apply(names((1, "b")), day(2))
    closed_parts = {
        part for part in history.table.latest().parts if part.value("state") == "closed"
    }
    history.apply(names((1, "c")), day(3))
    assert closed_parts and closed_parts < set(history.table.latest().parts)


def test_apply_upcasts_narrower_types_and_rejects_other_type_changes(spark, history):
    history.apply(local_rows(spark, [(1, 5), (2, 6)], "id bigint, v bigint"), day(1))
    assert history.apply(
        local_rows(spark, [(1, 5), (2, 7)], "id int, v int"), day(2)
    ) == (1, 1, 0)
    with pytest.raises(TypeChanged, match="v is stored as bigint"):
        history.apply(local_rows(spark, [(1, 5.5)], "id bigint, v double"), day(3))
    assert collect_sorted(history.read(), "v", "valid_to") == [
        (5, None),
        (6, day(2)),
        (7, None),
    ]

    history.replace(history.read().withColumn("v", col("v").cast("double")))
    assert history.apply(
        local_rows(spark, [(1, 5.5)], "id bigint, v double"), day(3)
    ) == (1, 1, 1)


def test_column_names_are_case_insensitive(history, names):
    history.apply(names((1, "a"), (2, "b")), day(1))
    assert history.apply(names((1, "a"), (2, "b")).toDF("ID", "NAME"), day(2)) == (
        0,
        0,
        0,
    )
    history.apply(names((1, "c"), (2, "b")).toDF("Id", "Name"), day(3))
    assert history.read().columns[:3] == ["key", "id", "name"]
    assert collect_sorted(history.read(), "name", "valid_to") == [
        ("a", day(3)),
        ("b", None),
        ("c", None),
    ]


def test_catalog_view_stays_readable_after_adding_all_null_column(
    spark, warehouse, history, names
):
    view_name = warehouse.expose("history")
    history.apply(names((1, None)).drop("name"), day(1))
    assert history.apply(names((1, None)), day(2)) == (0, 0, 0)
    history.apply(names((1, "a")), day(3))
    assert collect_sorted(spark.table(view_name), "key", "name") == [
        (1, None),
        (2, "a"),
    ]


def test_run_timestamp_is_captured_once_and_stored_in_utc(history, names):
    history.apply(names((1, "a")), day(1).replace(tzinfo=timezone(timedelta(hours=6))))
    started_at = get_run_timestamp()
    history.apply(names((1, "b")))
    (first_start, first_end), (second_start, _) = collect_sorted(
        history.read(), "valid_from", "valid_to"
    )
    assert first_start == day(0.75)
    assert started_at <= first_end == second_start <= get_run_timestamp()


def test_surrogate_keys_of_removed_versions_are_not_reused(history, names):
    history.apply(names((1, "a"), (2, "b")), day(1))
    history.replace(history.read().filter("key = 1"))
    history.apply(names((1, "a"), (3, "c")), day(2))
    assert collect_sorted(history.read(), "key", "id") == [(1, 1), (3, 3)]


def test_check_times_rejects_out_of_order_version_times(spark, warehouse):
    history = StoredHistory(
        warehouse.table("history"),
        replace(SPEC, version_time="edited", check_times=True),
    )

    def make_snapshot(*rows):
        return local_rows(spark, rows, "id int, edited timestamp_ntz")

    history.apply(make_snapshot((1, day(1)), (2, day(9))), day(1))
    with pytest.raises(CheckFailed, match="ends_at_or_before_start"):
        history.apply(make_snapshot(), day(2))
    history.apply(make_snapshot((2, day(9))), day(2))
    with pytest.raises(CheckFailed, match="opens_before_last_end"):
        history.apply(make_snapshot((1, day(1)), (2, day(9))), day(3))
    assert history.last_run == day(2)


def test_apply_extends_history_rebuilt_from_change_log(spark, history, names):
    changes = [
        (1, 1, "insert", "a", day(1)),
        (2, 2, "insert", "b", day(1)),
        (3, 1, "update", "c", day(2)),
    ]
    log_df = local_rows(
        spark,
        changes,
        "change_id bigint, id int, op string, name string, changed_at timestamp_ntz",
    )
    history.replace(history_from_changes(log_df, ChangeLog(["id"]), SPEC))
    history.apply(names((1, "c"), (2, "d")), day(3))
    assert collect_sorted(history.read(), "key", "name", "change_id", "valid_to") == [
        (1, "a", 1, day(2)),
        (2, "b", 2, day(3)),
        (3, "c", 3, None),
        (4, "d", None, None),
    ]
