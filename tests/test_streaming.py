"""Streaming jobs must reach the same state regardless of arrival order, duplicates, batching and restarts."""

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.errors import StreamingQueryException

from chronomart.plans import live
from chronomart.plans.sales import EMPLOYEE, ORDER_LINES, SUPPLIER_CHANGES
from chronomart.settings import DELIVERIES_PER_FOLDER
from chronomart.sources.local import local_rows
from chronomart.sources.tables import Revision
from tests.helpers import bag, configured, day, collect_sorted


def generate_change_log() -> list[tuple]:
    """Generate changes around three month boundaries, in five-minute steps to get timestamp ties and exact gaps."""
    rng = random.Random(6)
    changes = []
    for change_id in range(240):
        ts = datetime(2024, rng.choice([2, 3, 4]), 1) + timedelta(
            minutes=5 * rng.randrange(-12, 12)
        )
        op = rng.choice(["insert", "update", "update", "delete"])
        name = None if op == "delete" else rng.choice(["a", "a", "A", None])
        received_at = ts + timedelta(minutes=rng.choice([-1, 60, 61]))
        changes.append(
            (
                change_id,
                rng.choice([0, 0, 0, 1, 2, 3, 4, None]),
                op,
                name,
                None,
                None,
                ts,
                received_at,
            )
        )
    return changes


CHANGE_LOG = generate_change_log()
SORTED_CHANGES = sorted(
    (change for change in CHANGE_LOG if change[1] is not None),
    key=lambda c: (c[1], c[6], c[0]),
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes rows to a landing file and runs a job from its checkpoint until caught up."""

    def write_and_process(job, source, rows):
        landing_path = str(tmp_path / "landing")
        if rows:
            local_rows(spark, rows, source.columns).coalesce(1).write.parquet(
                landing_path, mode="append"
            )
        job.drain(
            source.read_stream(spark, landing_path, files_per_batch=1),
            str(tmp_path / "checkpoint"),
        )

    return write_and_process


@pytest.fixture
def feed_with_crash(feed, monkeypatch):
    """Like `feed`, but fail the job just before and then just after it publishes a table, restarting each time."""
    original_publish = Revision.publish

    def run_with_failures(job, source, rows, table):
        for fail_after_publish, new_rows in ((False, rows), (True, [])):

            def failing_publish(
                draft, fail_after_publish=fail_after_publish, **progress
            ):
                if draft.table.path != table.path:
                    return original_publish(draft, **progress)
                if fail_after_publish:
                    original_publish(draft, **progress)
                raise ConnectionError("made-up outage")

            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up outage"
            ):
                patch.setattr(Revision, "publish", failing_publish)
                feed(job, source, new_rows)
        feed(job, source, [])

    return run_with_failures


@pytest.fixture
def deliver_log(feed, feed_with_crash):
    """Return a helper that processes the change log in three batches, yielding after each.

    The second batch has late-arriving rows and injected failures. The third adds only recent rows.
    """

    def process_batches(job):
        recent_changes = [
            change
            for change in CHANGE_LOG
            if change[6] >= datetime(2024, 4, 1) and change[0] % 2
        ]
        other_changes = [
            change for change in CHANGE_LOG if change not in recent_changes
        ]
        feed(job, SUPPLIER_CHANGES, other_changes[90:] + other_changes[-5:])
        yield
        feed_with_crash(job, SUPPLIER_CHANGES, other_changes[:100], job.table)
        yield
        feed(job, SUPPLIER_CHANGES, recent_changes + other_changes[:3])
        yield

    return process_batches


def test_mirror_keeps_latest_change_per_key(mart, deliver_log):
    job = live.supplier_mirror(mart)
    list(deliver_log(job))
    latest = {change[1]: change for change in SORTED_CHANGES}
    assert bag(job.read(), "change_id", "supplier_id") == Counter(
        c[:2] for c in latest.values() if c[2] != "delete"
    )


def test_monitor_counts_each_change_once_across_ledger_compaction(
    spark, mart, deliver_log
):
    job = live.supplier_change_monitor(mart)
    with configured(spark, {DELIVERIES_PER_FOLDER.key: 2}):
        list(deliver_log(job))
    assert len(job.ledger.table.latest().parts) < job.ledger.table.latest().number
    expected = []
    for hour, op in {(change[6].replace(minute=0), change[2]) for change in CHANGE_LOG}:
        changes = [
            change
            for change in CHANGE_LOG
            if (change[6].replace(minute=0), change[2]) == (hour, op)
        ]
        delays_us = [
            (change[7] - change[6]) // timedelta(microseconds=1) for change in changes
        ]
        null_ids = sum(change[1] is None for change in changes)
        late_count = sum(delay > 3600e6 for delay in delays_us)
        expected.append((hour, op, len(changes), null_ids, late_count, max(delays_us)))
    assert bag(job.read()) == Counter(expected)


def test_late_changes_merge_sessions(mart, deliver_log):
    job = live.supplier_edit_bursts(mart)
    list(deliver_log(job))
    sessions = []
    for change in SORTED_CHANGES:
        if (
            not sessions
            or sessions[-1][-1][1] != change[1]
            or change[6] - sessions[-1][-1][6] > timedelta(minutes=10)
        ):
            sessions.append([])
        sessions[-1].append(change)
    actual = bag(
        job.read(),
        "supplier_id",
        "started_at",
        "ended_at",
        "changes",
        "last_op",
        "last_supplier_name",
    )
    assert actual == Counter(
        (s[0][1], s[0][6], s[-1][6], len(s), *s[-1][2:4]) for s in sessions
    )


def test_history_applies_late_changes_without_reassigning_or_reusing_keys(
    mart, deliver_log
):
    job = live.supplier_name_history(mart)
    previous_keys, used_keys = {}, set()
    for _ in deliver_log(job):
        keys = {
            row[:2]: row[2]
            for row in bag(job.read(), "supplier_id", "valid_from", "supplier_key")
        }
        assert len(set(keys.values())) == len(keys)
        for version, key in keys.items():
            assert (
                key == previous_keys[version]
                if version in previous_keys
                else key not in used_keys
            )
        previous_keys = keys
        used_keys = used_keys | set(keys.values())

    expected = []
    for key, changes in groupby(SORTED_CHANGES, lambda change: change[1]):
        states = {change[6]: (change[2] != "delete", change[3]) for change in changes}
        transitions = [
            (next(timestamps), state)
            for state, timestamps in groupby(states, states.get)
        ]
        for (start, (exists, name)), (end, _) in zip(
            transitions, [*transitions[1:], (None, None)], strict=True
        ):
            expected += [(key, name and name.upper(), start, end)] if exists else []
    assert bag(
        job.read(), "supplier_id", "supplier_name", "valid_from", "valid_to"
    ) == Counter(expected)
    assert bag(job.quarantine.read()) == Counter(
        change for change in CHANGE_LOG if change[1] is None
    )


def test_revenue_counts_each_line_once_under_matching_employee_version(
    spark, mart, feed, feed_with_crash
):
    versions = [(1, 7, day(1), day(40)), (2, 7, day(40), None)]
    schema = "employee_key bigint, employee_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
    job = live.employee_revenue(mart, local_rows(spark, versions, schema))

    def line(line_id, order_day, employee_id, amount):
        return (
            line_id,
            1,
            1,
            day(order_day),
            employee_id,
            1,
            1,
            amount and Decimal(amount),
            day(99),
        )

    feed(
        job,
        ORDER_LINES,
        [line(1, 2, 7, "1.10"), line(2, 40, 7, "2"), line(3, None, 7, None)],
    )
    feed_with_crash(
        job,
        ORDER_LINES,
        [line(1, 2, 7, "1.10"), line(4, 3, 7, "-5"), line(5, 3, None, "9")],
        job.table,
    )
    assert collect_sorted(
        job.read(), "month", "employee_key", "line_count", "amount"
    ) == [
        (None, 0, 1, 0),
        (day(1).date(), 0, 1, 9),
        (day(1).date(), 1, 2, Decimal("-3.90")),
        (day(32).date(), 2, 1, 2),
    ]


def test_incomplete_extract_is_buffered_and_blocks_later_extracts(
    mart, feed, feed_with_crash
):
    job = live.employee_dimension(mart)
    first_extract = [(1, day(1), 1, "a", "a", 2), (2, day(1), 2, "b", "b", 2)]
    second_extract = [
        (3, day(2), 1, "c", "a", 3),
        (4, day(2), 2, "b", "b", 3),
        (5, day(2), None, "d", "d", 3),
    ]
    third_extract = [(6, day(3), 2, "b", "b", 1)]

    feed(
        job,
        live.EMPLOYEE_STREAM_SOURCE,
        first_extract + second_extract[:1] + third_extract,
    )
    assert mart.history(EMPLOYEE).last_run == day(1)

    feed_with_crash(
        job, live.EMPLOYEE_STREAM_SOURCE, second_extract[1:], job.dimension.table
    )
    assert collect_sorted(
        job.read(), "employee_key", "employee_first_name", "valid_from", "current_flag"
    ) == [
        (0, "N/A", day(1), "Y"),
        (1, "A", day(1), "N"),
        (2, "B", day(1), "Y"),
        (3, "C", day(2), "N"),
    ]
    assert collect_sorted(job.quarantine.read(), "row_id") == [(5,)]


def test_duplicate_rows_do_not_complete_extract_and_new_checkpoint_loses_no_data(
    spark, mart, feed, tmp_path
):
    job = live.employee_dimension(mart)
    history = mart.history(EMPLOYEE)
    first_extract = [(1, day(2), 1, "a", "a", 2), (2, day(2), 2, "b", "b", 2)]
    first_half = [(3, day(3), 1, "a", "a", 2)]
    second_half = [(4, day(3), 2, "c", "b", 2)]
    feed(job, live.EMPLOYEE_STREAM_SOURCE, first_extract + first_half + first_half)
    assert history.last_run == day(2)

    new_path = str(tmp_path / "elsewhere")
    late_rows = [(9, day(1), 1, "z", "z", 1)]
    local_rows(
        spark, first_half + second_half + late_rows, live.EMPLOYEE_STREAM_SOURCE.columns
    ).write.parquet(new_path)
    job.drain(
        live.EMPLOYEE_STREAM_SOURCE.read_stream(spark, new_path),
        str(tmp_path / "new checkpoint"),
    )
    assert collect_sorted(history.read(), "employee_first_name", "valid_to") == [
        ("A", None),
        ("B", day(3)),
        ("C", None),
    ]
    assert collect_sorted(mart.run_log.read(), "run_ts", "step") == [
        (day(1), "late_extract")
    ]
