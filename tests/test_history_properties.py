"""Property-based tests that compare histories built from random extracts with a pure-Python reference."""

from collections import Counter

from hypothesis import example, given
from hypothesis import strategies as st

from chronomart import (
    HistorySpec,
    StoredDimension,
    StoredHistory,
    Warehouse,
    build_dimension,
)
from chronomart.jobs.screening import ExtractValidator
from chronomart.operators.backfill import backfill
from chronomart.operators.calendar import Calendar
from chronomart.operators.integrity import find_history_violations
from chronomart.operators.restatement import backfill_late_extract
from chronomart.sources.local import local_rows
from chronomart.sources.scratch import materialize
from tests.helpers import bag, day

COLUMNS = ("key", "id", "name", "valid_from", "valid_to")
STATES = ("absent", None, "a", "b")

extract_sequences = st.lists(
    st.dictionaries(st.integers(0, 8), st.sampled_from([None, "", "a", "A"])),
    min_size=2,
    max_size=4,
)


def generate_exhaustive_extracts(num_runs: int) -> list[dict]:
    """Generate extracts with one id for each possible sequence of states."""
    states = [
        {key: STATES[key // 4**run % 4] for key in range(4**num_runs)}
        for run in range(num_runs)
    ]
    return [
        {key: name for key, name in run.items() if name != "absent"} for run in states
    ]


def build_expected_history(
    extracts: dict[int, dict], close_missing: bool = True
) -> list[tuple]:
    versions, open_versions = [], {}
    for run_day, extract in sorted(extracts.items()):
        for key, version in list(open_versions.items()):
            if extract[key] != version[2] if key in extract else close_missing:
                open_versions.pop(key)[4] = day(run_day)
        for key in sorted(extract.keys() - open_versions.keys()):
            open_versions[key] = [
                len(versions) + 1,
                key,
                extract[key],
                day(run_day),
                None,
            ]
            versions.append(open_versions[key])
    return list(map(tuple, versions))


def make_extracts_df(spark, extracts: dict[int, dict]):
    rows = [
        (day(run_day), key, name)
        for run_day, extract in extracts.items()
        for key, name in extract.items()
    ]
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    return local_rows(
        spark, rows_with_ids, "row_id bigint, run_ts timestamp_ntz, id int, name string"
    )


@given(sequence=extract_sequences, close_missing=st.booleans())
@example(sequence=generate_exhaustive_extracts(4), close_missing=True)
@example(sequence=generate_exhaustive_extracts(4), close_missing=False)
def test_incremental_runs_and_backfill_match_reference(spark, sequence, close_missing):
    extracts = dict(enumerate(sequence, start=1))
    extracts_df = make_extracts_df(spark, extracts)
    run_times = [day(run_day) for run_day in extracts]
    spec = HistorySpec(keys=["id"], surrogate_key="key", close_missing=close_missing)
    warehouse = Warehouse.scratch(spark)
    history = StoredHistory(warehouse.table("history"), spec)
    dimension = StoredDimension(warehouse.table("dim"), spec)

    history.work_off(
        ExtractValidator(extracts_df, spec.keys, run_times),
        after_run=lambda _, state: dimension.follow(state),
    )

    assert bag(history.read(), *COLUMNS) == Counter(
        build_expected_history(extracts, close_missing)
    )
    assert bag(
        backfill(extracts_df.drop("row_id").repartition(5), spec, Calendar(run_times))
    ) == bag(history.read())
    assert bag(dimension.read()) == bag(build_dimension(history.read(), spec, day(1)))
    assert find_history_violations(history.read(), spec).isEmpty()


@given(late_day=st.integers(1, 4))
def test_late_extract_matches_in_order_history_and_preserves_surrogate_keys(
    spark, late_day
):
    extracts = dict(enumerate(generate_exhaustive_extracts(4), start=1))
    on_time = {
        run_day: extract for run_day, extract in extracts.items() if run_day != late_day
    }
    spec = HistorySpec(keys=["id"], surrogate_key="key")
    history = materialize(
        backfill(
            make_extracts_df(spark, on_time).drop("row_id"),
            spec,
            Calendar(map(day, on_time)),
        )
    )
    extract = local_rows(spark, extracts[late_day].items(), "id int, name string")

    restated_df = backfill_late_extract(
        history,
        extract,
        spec,
        day(late_day),
        day(late_day + 1) if late_day < 4 else None,
    )

    existing = {
        (key, start): (surrogate_key, end)
        for surrogate_key, key, _, start, end in build_expected_history(on_time)
    }
    expected, next_key = [], len(existing)
    for _, key, name, start, end in build_expected_history(extracts):
        if (key, start) in existing:
            surrogate_key, old_end = existing.pop((key, start))
            expected.append(
                (
                    surrogate_key,
                    key,
                    name,
                    start,
                    end,
                    "kept" if end == old_end else "end_moved",
                )
            )
        else:
            next_key += 1
            expected.append((next_key, key, name, start, end, "added"))
    assert bag(
        restated_df.filter("action <> 'vanished'"), *COLUMNS, "action"
    ) == Counter(expected)
    assert bag(restated_df.filter("action = 'vanished'"), "key") == Counter(
        (surrogate_key,) for surrogate_key, _ in existing.values()
    )
