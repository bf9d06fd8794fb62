"""Tests for write amplification: jobs must overwrite only the partitions affected by a change."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, when

from chronomart import (
    FactTable,
    HistorySpec,
    StoredDimension,
    StoredHistory,
    VersionKeys,
    build_dimension,
    change_set,
)
from chronomart.functions.time import timestamp_lit
from chronomart.operators.maintenance import build_inferred_members
from chronomart.plans import live
from chronomart.plans.sales import SUPPLIER_CHANGES
from chronomart.settings import KEY_BUCKETS, KEYS_PER_RANGE
from chronomart.sources.local import local_rows
from tests.helpers import bag, configured, day, collect_sorted, watching

SPEC = HistorySpec(keys=["id"], surrogate_key="key")
VERSION_SCHEMA = (
    "key bigint, id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
)


@pytest.fixture(autouse=True)
def small_partitions(spark):
    with configured(spark, {KEYS_PER_RANGE.key: 20, KEY_BUCKETS.key: 5}):
        yield


@pytest.fixture
def shops(spark):
    """Return a factory for snapshots of shops 1 to 100, where shops with the given IDs are renamed."""
    return lambda *renamed_ids: spark.range(1, 101).withColumn(
        "name", when(col("id").isin(*renamed_ids), "new")
    )


@pytest.fixture
def history(warehouse, shops):
    stored_history = StoredHistory(warehouse.table("history"), SPEC)
    stored_history.apply(shops(), day(1))
    return stored_history


@pytest.fixture
def dimension(warehouse, history):
    stored_dimension = StoredDimension(warehouse.table("dimension"), SPEC)
    stored_dimension.follow(history.table.latest())
    return stored_dimension


def test_single_change_rewrites_its_key_range_and_no_op_writes_no_rows(
    spark, history, dimension, shops
):
    # Expect keys 40 to 59 plus the new key 101. The dimension also rewrites key 100, which is in the same range as 101.
    for run_day, expected in ((2, (20 + 1, 20 + 2)), (3, (0, 0))):
        with watching(history.table) as history_writes, watching(
            dimension.table
        ) as dimension_writes:
            with configured(spark, {KEYS_PER_RANGE.key: 7}):
                history.apply(shops(45), day(run_day))
                assert dimension.follow(history.table.latest()) == (102, 101, 101)
        assert (history_writes.rows, dimension_writes.rows) == expected
    assert bag(dimension.read()) == bag(build_dimension(history.read(), SPEC, day(1)))


def test_history_without_surrogate_keys_rewrites_one_bucket(warehouse, shops):
    history = StoredHistory(
        warehouse.table("history"), replace(SPEC, surrogate_key=None)
    )
    history.apply(shops(), day(1))
    with watching(history.table) as writes:
        assert history.apply(shops(45), day(2)) == (1, 1, 0)
    assert (
        len(writes.replaced) == 1 and writes.rows < 35 and history.read().count() == 101
    )


def test_staged_changes_and_inferred_members_rewrite_only_affected_ranges(
    spark, history, dimension, shops
):
    history.apply(shops(1), day(5))
    dimension.follow(history.table.latest())
    changes = change_set(history.read(), shops(1, 45), SPEC, day(3))
    referenced_df = local_rows(spark, [(500, "N/A")], "id bigint, name string")
    with watching(history.table) as history_writes, watching(
        dimension.table
    ) as dimension_writes:
        history.merge(changes)
        history.add(
            build_inferred_members(
                referenced_df, history.read(), SPEC, timestamp_lit(day(2))
            )
        )
        dimension.follow(history.table.latest())
    assert (history_writes.rows, dimension_writes.rows) == (20 + 2, 20 + 4)
    assert bag(dimension.read()) == bag(build_dimension(history.read(), SPEC, day(1)))


def test_rekeying_two_dimensions_rewrites_only_affected_month_partitions(
    spark, warehouse
):
    def make_key_lookups(*versions):
        history_df = local_rows(
            spark, [*versions, (9, 8, day(1), None)], VERSION_SCHEMA
        )
        other = history_df.withColumnsRenamed({"key": "other_key", "id": "other_id"})
        return [
            VersionKeys(history_df, SPEC),
            VersionKeys(other, HistorySpec(["other_id"], surrogate_key="other_key")),
        ]

    def make_facts(*rows):
        return local_rows(
            spark, rows, "line int, id bigint, other_id bigint, at timestamp_ntz"
        )

    facts = FactTable(warehouse.table("facts"), ["line"], "at")
    fact_rows = [
        (1, 7, 7, day(5)),
        (2, 7, 8, day(45)),
        (3, 8, 7, day(46)),
        (4, 8, 8, day(47)),
        (5, 8, 8, day(70)),
    ]
    facts.load_all(
        [make_facts(*fact_rows, (6, 7, 7, None))],
        make_key_lookups((1, 7, day(1), None)),
    )

    updated_lookups = make_key_lookups((1, 7, day(1), day(40)), (2, 7, day(40), None))
    with watching(facts.table) as fact_writes, watching(
        warehouse.table("facts_key_intervals")
    ) as interval_writes:
        corrections_df = facts.rekey(updated_lookups)
    key_changes = collect_sorted(
        corrections_df, "line", "old_key", "key", "old_other_key", "other_key"
    )
    assert key_changes == [(2, 1, 2, 9, 9), (3, 9, 9, 1, 2)]
    assert fact_writes.rows == 3 and interval_writes.rows == 2

    with watching(facts.table) as fact_writes:
        facts.load_all(
            [make_facts((5, 7, 8, day(6)), (7, 7, 8, day(50)))], updated_lookups
        )
    assert fact_writes.rows == 2
    assert collect_sorted(facts.read(), "line", "key") == [
        (1, 1),
        (2, 2),
        (3, 9),
        (4, 9),
        (5, 1),
        (6, 0),
        (7, 2),
    ]


@pytest.mark.parametrize(
    "configure",
    [live.supplier_mirror, live.supplier_name_history, live.supplier_edit_bursts],
)
def test_single_supplier_batch_rewrites_one_bucket(spark, mart, configure):
    def make_changes(supplier_ids, change_id_offset, name, changed_at):
        rows = [
            (
                change_id_offset + key,
                key,
                "update",
                name,
                None,
                None,
                changed_at,
                changed_at,
            )
            for key in supplier_ids
        ]
        return local_rows(spark, rows, SUPPLIER_CHANGES.columns)

    job = configure(mart)
    job.apply(make_changes(range(100), 0, "old", day(1)))
    with watching(job.table) as writes:
        job.apply(make_changes([45], 100, "new", day(2)))
    assert (
        len({part.value("bucket") for part in writes.replaced}) == 1
        and writes.rows < 35
    )
