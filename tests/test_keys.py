"""Dense surrogate keys."""

import random

import pytest

from chronomart.jobs.key_map import KeyMap
from chronomart.operators.keys import assign_surrogate_keys
from chronomart.sources.local import local_rows
from tests.helpers import collect_sorted


@pytest.mark.parametrize("partitions", [1, 4, 17])
def test_keys_follow_sort_order_beyond_int32_for_any_partitioning(
    spark, either_size, partitions
):
    values = sorted({(i % 7, f"é{i * 7919 % 1000}") for i in range(500)})
    shuffled = random.Random(0).sample(values, len(values))
    df = local_rows(spark, shuffled, "a int, b string").repartition(partitions)
    keyed_df = assign_surrogate_keys(df, ["a", "b"], "key", after=2**31 - 9)
    assert collect_sorted(keyed_df, "key", "a", "b") == [
        (key, *value) for key, value in enumerate(values, start=2**31 - 8)
    ]


def test_key_map_continues_sequence_across_batches_and_ignores_duplicates_and_nulls(
    spark, warehouse
):
    key_map = KeyMap(warehouse.table("keys"), ["id"], "key")
    batches = [[5, 3, 5, None], [4, 3], [4, 3]]
    assert [
        key_map.issue(local_rows(spark, zip(batch), "id int")) for batch in batches
    ] == [2, 1, 0]
    assert collect_sorted(key_map.read(), "key", "id") == [(1, 3), (2, 5), (3, 4)]
