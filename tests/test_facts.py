"""Tests for point-in-time surrogate key lookups on fact tables."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from chronomart import CheckFailed, FactTable, HistorySpec, VersionKeys
from chronomart.sources.local import local_rows
from tests.helpers import bag, day, collect_sorted

SPEC = HistorySpec(keys=["id"], surrogate_key="key")
VERSION_SCHEMA = "key bigint, id int, valid_from timestamp_ntz, valid_to timestamp_ntz"
FACT_SCHEMA = "line int, id int, at timestamp_ntz"
TICK = timedelta(microseconds=1)


def test_lookup_selects_highest_surrogate_key_among_overlapping_versions(
    spark, either_size
):
    rng = random.Random(2)
    boundaries = [
        day(1) + TICK * step for step in (*range(12), *rng.sample(range(20_000), 40))
    ]
    versions = [
        (
            key,
            rng.choice([0, 0, 0, 1, None, key]),
            rng.choice(boundaries),
            rng.choice([*boundaries, None]),
        )
        for key in range(1, 200)
    ]
    event_times = [
        None,
        datetime.min,
        datetime.max,
        *(ts + TICK * offset for ts in boundaries for offset in (-1, 0, 1)),
    ]
    facts = [
        (line, key, ts)
        for line, ts in enumerate(event_times)
        for key in (0, 1, 17, -5, None)
    ]

    actual = VersionKeys(local_rows(spark, versions, VERSION_SCHEMA), SPEC).attach(
        local_rows(spark, facts, FACT_SCHEMA), "at"
    )

    def get_expected_key(business_key, ts):
        if business_key is None or ts is None:
            return 0
        matching_keys = (
            v[0]
            for v in versions
            if v[1] == business_key and v[2] <= ts and (v[3] is None or ts < v[3])
        )
        return max(matching_keys, default=0)

    assert bag(actual) == Counter(
        (line, key, ts, get_expected_key(key, ts)) for line, key, ts in facts
    )


def test_load_is_idempotent_and_rekey_updates_only_stale_keys(
    spark, warehouse, either_size
):
    stale_lookup = VersionKeys(
        local_rows(spark, [(1, 7, day(1), None)], VERSION_SCHEMA), SPEC
    )
    current_lookup = VersionKeys(
        local_rows(
            spark, [(1, 7, day(1), day(3)), (2, 7, day(3), None)], VERSION_SCHEMA
        ),
        SPEC,
    )
    batch = local_rows(
        spark,
        [(1, 7, day(3) - TICK), (2, 7, day(3)), (2, 7, day(3)), (3, 8, day(3))],
        FACT_SCHEMA,
    )
    facts = FactTable(warehouse.table("facts"), ["line"], "at")

    assert collect_sorted(
        facts.load_all([batch, batch], [stale_lookup]), "line", "key"
    ) == [(1, 1), (2, 1), (3, 0)]
    assert collect_sorted(facts.rekey([current_lookup]), "line", "old_key", "key") == [
        (2, 1, 2)
    ]
    assert collect_sorted(facts.read(), "line", "key") == [(1, 1), (2, 2), (3, 0)]
    assert facts.rekey([current_lookup]).isEmpty()
    with pytest.raises(CheckFailed, match="foreign key"):
        facts.require_known_keys([stale_lookup])


def test_keys_are_backfilled_for_facts_loaded_without_a_dimension(spark, warehouse):
    history = local_rows(spark, [(1, 7, day(1), None)], VERSION_SCHEMA)
    first_lookup = VersionKeys(history, SPEC)
    second_lookup = VersionKeys(
        history.withColumnRenamed("key", "other"),
        HistorySpec(["id"], surrogate_key="other"),
    )
    facts = FactTable(warehouse.table("facts"), ["line"], "at")
    for line, lookup in enumerate([first_lookup, second_lookup]):
        facts.load_all([local_rows(spark, [(line, 7, day(2))], FACT_SCHEMA)], [lookup])
    facts.rekey([first_lookup])
    assert collect_sorted(facts.read(), "line", "key", "other") == [
        (0, 1, 1),
        (1, 1, 1),
    ]
