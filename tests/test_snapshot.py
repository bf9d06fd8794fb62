"""Tests for SCD Type 2 snapshot semantics on small synthetic tables."""

from dataclasses import replace

import pytest

from chronomart import (
    HistorySpec,
    UnsoundTimes,
    apply_changes,
    change_set,
    snapshot,
    stage,
)
from chronomart.operators.merge import get_pending_inserts, near_inserts
from chronomart.sources.local import local_rows
from chronomart.sources.scratch import materialize
from tests.helpers import bag, day, collect_sorted

PEOPLE_SCHEMA = "id bigint, first string, last string"
SPEC = HistorySpec(keys=["id"], surrogate_key="key")
HASH_SPEC = replace(SPEC, tracked=["change_hash"])
INTERVAL = ("valid_from", "valid_to", "current_flag")


def run_snapshots(spec, *extracts):
    """Run one snapshot per extract on consecutive days from day 1 and return the resulting history."""
    history = None
    for run_day, extract in enumerate(extracts, start=1):
        history = materialize(snapshot(history, extract, spec, day(run_day)))
    return history


@pytest.fixture
def people(spark):
    return lambda *rows: local_rows(spark, rows, PEOPLE_SCHEMA)


def stage_people(df):
    return stage(df, upper=["first", "last"], hashed=df.columns)


def test_stage_hashes_raw_values_and_uppercases_unicode_names(people):
    df = stage_people(people((1, None, None), (7, "Zoé", None), (8, " straße\t", "ı")))
    assert collect_sorted(df, "id", "change_hash")[:2] == [
        (1, -1712319331),
        (7, -1481243312),
    ]
    assert collect_sorted(df, "id", "first", "last") == [
        (1, None, None),
        (7, "ZOÉ", None),
        (8, " STRASSE\t", "I"),
    ]


@pytest.mark.parametrize("spec", [SPEC, replace(SPEC, tracked=["first"])])
def test_column_names_are_case_insensitive(people, spec):
    history = run_snapshots(spec, people((1, "a", "x")), people((1, "b", "x")))
    mixed_case_df = people((1, "b", "x")).toDF("ID", "FIRST", "Last")
    assert change_set(history, mixed_case_df, spec, day(3)).isEmpty()
    result_df = snapshot(history, mixed_case_df, spec, day(3))
    assert result_df.columns == history.columns and bag(result_df) == bag(history)


@pytest.mark.parametrize("step", [snapshot, change_set])
def test_check_times_rejects_out_of_order_run(people, step):
    spec = replace(SPEC, check_times=True)
    history = run_snapshots(spec, people((1, "a", "x")), people((2, "b", "x")))
    with pytest.raises(UnsoundTimes) as exc_info:
        step(history, people((1, "a", "x")), spec, day(1.5))
    violations = collect_sorted(exc_info.value.faults, "id", "reason")
    assert violations == [(1, "opens_before_last_end"), (2, "ends_at_or_before_start")]


def test_case_only_change_opens_version_with_same_normalized_name(people):
    history = run_snapshots(
        HASH_SPEC,
        stage_people(people((1, "Ann", "x"))),
        stage_people(people((1, "ANN", "x"))),
    )
    assert collect_sorted(history, "key", "first", "current_flag") == [
        (1, "ANN", "N"),
        (2, "ANN", "Y"),
    ]


def test_swap_with_null_is_missed_by_hash_but_detected_by_column_comparison(people):
    extracts = stage_people(people((1, "a", None))), stage_people(
        people((1, None, "a"))
    )
    assert run_snapshots(HASH_SPEC, *extracts).count() == 1
    assert run_snapshots(SPEC, *extracts).count() == 2


def test_untracked_column_change_is_ignored(people):
    history = run_snapshots(
        replace(SPEC, tracked=["first"]),
        people((1, "a", "old")),
        people((1, "a", "new")),
    )
    assert collect_sorted(history, "last", "valid_to") == [("old", None)]


def test_reinserted_key_leaves_validity_gap_but_reverted_value_does_not(people):
    initial_extract = people((1, "a", None), (2, "a", None))
    history = run_snapshots(
        SPEC, initial_extract, people((2, "b", None)), initial_extract
    )
    assert collect_sorted(history, "key", "id", "updated_at", *INTERVAL) == [
        (1, 1, day(1), day(1), day(2), "N"),
        (2, 2, day(1), day(1), day(2), "N"),
        (3, 2, day(2), day(2), day(3), "N"),
        (4, 1, day(3), day(3), None, "Y"),
        (5, 2, day(3), day(3), None, "Y"),
    ]


def test_surrogate_keys_start_at_one_for_existing_empty_history(people):
    history = run_snapshots(
        SPEC, people(), people((9, "a", "a"), (0, "b", "b"), (2**40, "c", "c"))
    )
    assert collect_sorted(history, "key", "id") == [(1, 0), (2, 9), (3, 2**40)]


@pytest.mark.parametrize(("close_missing", "end"), [(True, day(2)), (False, None)])
def test_empty_extract_closes_versions_only_with_close_missing(
    people, close_missing, end
):
    history = run_snapshots(
        replace(SPEC, close_missing=close_missing), people((1, "a", "a")), people()
    )
    assert collect_sorted(history, "valid_to") == [(end,)]


def test_delimiters_in_composite_key_do_not_cause_version_id_collisions(people):
    spec = HistorySpec(keys=["first", "last"])
    history = run_snapshots(
        spec, people((1, "a|1|b", "c"), (2, "a", "b|1|c"), (3, "", "|"), (4, "|", ""))
    )
    assert len(bag(history, "version_id")) == 4


def test_surrogate_key_and_current_flag_are_optional_and_configurable(people):
    metadata_columns = ["version_id", "updated_at", "valid_from", "valid_to"]
    extracts = people((1, "a", "a")), people((1, "b", "a"))
    minimal_history = run_snapshots(
        HistorySpec(keys=["id"], current_flag=None), *extracts
    )
    custom_history = run_snapshots(
        HistorySpec(keys=["id"], surrogate_key="number", current_flag="live"), *extracts
    )
    assert minimal_history.columns == ["id", "first", "last", *metadata_columns]
    assert custom_history.columns == ["number", *minimal_history.columns, "live"]
    assert bag(custom_history, *minimal_history.columns) == bag(minimal_history)


def test_schema_evolution_compares_added_column_to_null_and_ignores_dropped_column(
    people,
):
    df = people((1, "a", None), (2, "b", "x"))
    history = run_snapshots(
        SPEC, df.drop("last"), df, people((1, "c", "y"), (2, "c", "x")).drop("first")
    )
    assert collect_sorted(history, "key", "id", "first", "last", "valid_to") == [
        (1, 1, "a", None, day(3)),
        (2, 2, "b", None, day(2)),
        (3, 2, "b", "x", None),
        (4, 1, None, "y", None),
    ]


def test_nested_values_are_compared_exactly(spark):
    schema = "id int, tags array<string>, bag array<int>, home struct<town: string, notes: map<string,int>>"
    baseline = (["a", "b"], [1, 1, 2], {"town": "x", "notes": {"a": 1, "b": None}})
    pairs = {
        1: (
            baseline,
            (["a", "b"], [2, 1, 1], {"town": "x", "notes": {"b": None, "a": 1}}),
        ),
        2: (baseline, (["b", "a"], *baseline[1:])),
        3: (baseline, (baseline[0], [1, 2, 2], baseline[2])),
        4: (baseline, (*baseline[:2], {"town": "x", "notes": {"a": 1}})),
        5: ((None, None, None), ([], None, None)),
        6: ((None, None, None), (None, None, {"town": None, "notes": None})),
        7: (([None], [None], None), ([None], [None], None)),
    }
    old_df, new_df = (
        local_rows(spark, [(key, *pair[side]) for key, pair in pairs.items()], schema)
        for side in (0, 1)
    )
    spec = replace(SPEC, unordered=["bag"])
    history = run_snapshots(spec, old_df)
    merged_df = apply_changes(history, change_set(history, new_df, spec, day(2)), spec)
    assert collect_sorted(merged_df.filter("valid_to IS NOT NULL"), "id") == [
        (2,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]


def test_key_only_table_tracks_inserts_and_deletes(spark):
    history = run_snapshots(SPEC, spark.range(2), spark.range(1, 3))
    assert collect_sorted(history, "key", "id", "valid_to") == [
        (1, 0, day(2)),
        (2, 1, None),
        (3, 2, None),
    ]


def test_repeated_nan_and_signed_zero_are_treated_as_unchanged(spark):
    nan = float("nan")
    extracts = [(1, nan), (2, 0.0), (3, nan)], [(1, nan), (2, -0.0), (3, None)]
    history = run_snapshots(
        SPEC, *(local_rows(spark, rows, "id int, score double") for rows in extracts)
    )
    assert collect_sorted(history, "id", "current_flag") == [
        (1, "Y"),
        (2, "Y"),
        (3, "N"),
        (3, "Y"),
    ]


def test_custom_change_predicate_detects_cumulative_drift_from_open_version(spark):
    spec = replace(SPEC, changed=lambda old, new: new["price"] - old["price"] > 10)
    history = run_snapshots(
        spec,
        *(
            local_rows(spark, [(1, price)], "id int, price int")
            for price in (100, 106, None, 112)
        )
    )
    assert collect_sorted(history, "price", "valid_from") == [
        (100, day(1)),
        (112, day(4)),
    ]


def test_upserts_use_version_time_and_deletes_use_run_time(spark):
    schema = "id int, edited timestamp_ntz"
    history = run_snapshots(
        replace(SPEC, version_time="edited"),
        local_rows(spark, [(1, day(0.5)), (2, None), (3, day(0.5))], schema),
        local_rows(spark, [(1, day(1.5)), (3, day(0.25))], schema),
    )
    assert collect_sorted(history, "id", "valid_from", "valid_to") == [
        (1, day(0.5), day(1.5)),
        (1, day(1.5), None),
        (2, day(1), day(2)),
        (3, day(0.5), None),
    ]


def test_change_set_includes_each_change_type_and_applies_idempotently(people):
    history = run_snapshots(SPEC, people((1, "a", "a"), (2, "b", "b"), (3, "c", "c")))
    extract = people((1, "a", "a"), (2, "B", "b"), (4, "d", "d"))
    changes = materialize(change_set(history, extract, SPEC, day(2)))
    assert collect_sorted(
        changes, "key", "change_type", "id", "first", "updated_at", *INTERVAL
    ) == [
        (2, "update", 2, "B", day(2), day(1), day(2), "N"),
        (3, "delete", 3, None, day(2), day(1), day(2), "N"),
        (4, "insert", 2, "B", day(2), day(2), None, "Y"),
        (5, "insert", 4, "d", day(2), day(2), None, "Y"),
    ]
    merged_df = materialize(apply_changes(history, changes, SPEC))
    assert bag(merged_df) == bag(snapshot(history, extract, SPEC, day(2)))
    assert bag(apply_changes(merged_df, changes, SPEC)) == bag(merged_df)
    assert change_set(merged_df, extract, SPEC, day(3)).isEmpty()


def test_rejects_invalid_configuration(people):
    with pytest.raises(TypeError, match="list of column names"):
        HistorySpec(keys="id")
    with pytest.raises(ValueError, match="at least one key"):
        HistorySpec(keys=[])
    with pytest.raises(ValueError, match="Updated_At"):
        run_snapshots(SPEC, people().withColumnRenamed("last", "Updated_At"))
    with pytest.raises(ValueError, match="frist"):
        run_snapshots(replace(SPEC, tracked=["last", "frist"]), people(), people())


def test_staged_inserts_are_compared_only_with_versions_in_their_key_range(people):
    existing_rows = (1, "a", "x"), (2, "b", "x")
    history = run_snapshots(SPEC, people(*existing_rows))
    changes = materialize(
        change_set(
            history, people(*existing_rows, (3, "c", "x"), (4, "d", "x")), SPEC, day(2)
        )
    )
    partial_history = materialize(
        apply_changes(history, changes.filter("id = 3"), SPEC)
    )
    in_range_df = near_inserts(partial_history, changes, SPEC)
    assert collect_sorted(in_range_df, "key") == [(3,)]
    assert collect_sorted(get_pending_inserts(in_range_df, changes, SPEC), "key") == [
        (4,)
    ]
    assert near_inserts(partial_history, changes.limit(0), SPEC).isEmpty()
