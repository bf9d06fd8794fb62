from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from chronomart.llm.queries import document_shards, read_table
from chronomart.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.helpers import LARGE_SCALE_CONF, configured
from tests.llm.corpus import (
    documents,
    nulls_first,
    make_edge_case_rows,
    collect_sorted_rows,
    with_conflicting_columns,
)

KEYS = np.random.default_rng(0).integers(0, 2**64, 60_000, np.uint64)
UNEVEN_SHARDS = [
    Shard(0, "east", "a", 1),
    Shard(1, "east", "a", 2),
    Shard(2, "east", "b", 3, capacity=6),
    Shard(3, "west", "a", 1),
    Shard(4, "west", "a", 0),
    Shard(5, "north", "c", 3),
]


def test_key_distribution_matches_shard_weights():
    fractions = np.bincount(ShardTree(UNEVEN_SHARDS).descend(KEYS)) / len(KEYS)
    assert (
        fractions == pytest.approx([0.1, 0.2, 0.3, 0.1, 0, 0.3], abs=0.01)
        and fractions[4] == 0
    )


@pytest.mark.parametrize("shards", range(1, 14))
def test_adding_shard_rebalances_keys_only_to_new_shard(shards):
    before, after = (
        ShardTree.regular(count).descend(KEYS) for count in (shards, shards + 1)
    )
    assert set(after[before != after]) == {shards}
    assert np.bincount(after) / len(KEYS) == pytest.approx(
        [1 / (shards + 1)] * (shards + 1), abs=0.01
    )


def test_increasing_shard_weight_moves_keys_only_into_its_subtree():
    before = ShardTree(UNEVEN_SHARDS).descend(KEYS)
    after = ShardTree([Shard(0, "east", "a", 4), *UNEVEN_SHARDS[1:]]).descend(KEYS)
    assert set(after[before != after]) <= {0, 1, 2}
    assert set(after[before <= 1]) == {0, 1}

    within_capacity = ShardTree(
        [*UNEVEN_SHARDS[:2], UNEVEN_SHARDS[2]._replace(weight=5), *UNEVEN_SHARDS[3:]]
    ).descend(KEYS)
    assert set(within_capacity[before != within_capacity]) == {2}


@pytest.mark.parametrize(
    "shards",
    [
        [],
        UNEVEN_SHARDS[4:5],
        UNEVEN_SHARDS * 2,
        [*UNEVEN_SHARDS, Shard(9, "east", "a", -1)],
    ],
)
def test_rejects_invalid_shard_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)


def test_edge_case_rows_get_contiguous_slots_and_are_written_to_assigned_shard(
    spark, tmp_path
):
    rows = (
        make_edge_case_rows()
        + [(77, "a hot id")] * 40
        + [(n, "") for n in range(100, 160)]
    )
    tree = ShardTree.regular(3)
    docs = with_conflicting_columns(documents(spark, rows))
    assignments = collect_sorted_rows(
        assign_shards(docs, tree), "shard", "slot", "doc_id"
    )
    shard_sizes = Counter(row[0] for row in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(3) for slot in range(shard_sizes[shard])
    ]
    shard_doc_pairs = [(shard, doc_id) for shard, _, doc_id in assignments]
    assert shard_doc_pairs == sorted(shard_doc_pairs, key=nulls_first) and len(
        shard_doc_pairs
    ) == len(rows)
    assert len(set(shard_doc_pairs)) == len({doc_id for doc_id, _ in rows})

    write_shards(docs, tree, str(tmp_path / "shards"))
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "shards")), "shard", "doc_id"
        )
        == shard_doc_pairs
    )
    assert assign_shards(documents(spark, []), tree).collect() == []


def test_shard_assignments_on_sample_corpus(spark, folder):
    texts_by_id = dict(
        collect_sorted_rows(read_table(spark, folder, "documents"), "doc_id", "text")
    )
    assignments = document_shards(spark, folder).collect()
    assert len(assignments) == len(texts_by_id) and {
        row.shard for row in assignments
    } == set(range(8))
    for row in assignments:
        assert (row.size, row.text_crc32) == (
            len(texts_by_id[row.doc_id].encode()) + 1,
            crc32(texts_by_id[row.doc_id].encode()),
        )
        assert row.law == "key" and row.grown_shard in (row.shard, 8)


def test_slots_for_skewed_key_are_assigned_across_multiple_tasks(spark):
    duplicates_df = spark.range(1200, numPartitions=12).selectExpr(
        "CAST(NULL AS bigint) AS doc_id"
    )
    with configured(spark, LARGE_SCALE_CONF):
        assignments_df = assign_shards(duplicates_df, ShardTree.regular(8)).selectExpr(
            "slot", "spark_partition_id() AS task"
        )
        slots, tasks = zip(
            *collect_sorted_rows(assignments_df, "slot", "task"), strict=True
        )
    assert slots == tuple(range(1200)) and len(set(tasks)) > 2
