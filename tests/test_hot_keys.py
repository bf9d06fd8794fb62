"""Data skew tests: a hot key with a third of the rows must be split across tasks without changing results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, timestamp_add

from chronomart import HistorySpec, VersionKeys, snapshot
from chronomart.functions.time import timestamp_lit
from chronomart.operators.hierarchy import Hierarchy
from chronomart.operators.joins import lookup_join
from chronomart.operators.ordering import (
    find_hot_keys,
    lead_scan,
    apply_in_key_order,
    forward_fill_scan,
    preceding_max_scan,
    previous,
    row_count,
)
from chronomart.operators.snapshot import with_version_metadata
from chronomart.sources.local import local_rows
from chronomart.sources.scratch import IterationState, materialize
from tests.helpers import bag, configured, day, get_final_plan

# Lower the thresholds so AQE detects skew in kilobytes of data. AQE compares compressed sizes, so a
# hot key's repetitive rows only register as skew with a high partition count, as on a cluster.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.shuffle.partitions": 64,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}


@pytest.fixture
def skewed_ids(spark):
    with configured(spark, LOW_SKEW_THRESHOLD_CONF):
        yield spark.range(30_000, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, id) AS id", "id + 1 AS key"
        )


def test_scans_over_split_hot_keys_match_unsplit_reference(spark, as_if_large):
    rng = random.Random(1)
    values = [None] * 30 + list(range(5))
    rows = [
        (rng.choice([0, None, rng.randrange(1, 50)]), position, rng.choice(values))
        for position in range(900)
    ]
    df = local_rows(spark, rng.sample(rows, len(rows)), "id int, place int, value int")
    value = col("value")

    scans = {
        "a": previous(value),
        "b": lead_scan(value),
        "c": forward_fill_scan(value),
        "d": preceding_max_scan(value),
    }
    result_df = apply_in_key_order(
        df,
        ["id"],
        ["place"],
        lambda subset_df, order: order.scan(subset_df, **scans, e=row_count()),
    )

    expected = []
    for key in {row[0] for row in rows}:
        key_rows = [row for row in rows if row[0] == key]
        padded = [None, *(row[2] for row in key_rows), None]
        for row_num, row in enumerate(key_rows, start=1):
            fill_values = [
                None,
                *(item for item in padded[: row_num + 1] if item is not None),
            ]
            preceding_max = max(
                (item for item in padded[:row_num] if item is not None), default=None
            )
            expected.append(
                (
                    *row,
                    padded[row_num - 1],
                    padded[row_num + 1],
                    fill_values[-1],
                    preceding_max,
                    row_num,
                )
            )
    assert bag(find_hot_keys(df, ["id"], ["place"]).cuts, "id") == Counter(
        [(0,), (None,)]
    )
    assert bag(result_df) == Counter(expected)


def test_hot_key_scan_is_distributed_across_tasks(skewed_ids, as_if_large):
    result_df = apply_in_key_order(
        skewed_ids,
        ["id"],
        ["key"],
        lambda subset_df, order: order.scan(subset_df, number=row_count()),
    )
    rows = result_df.withColumn("task", spark_partition_id()).collect()
    assert len({row["task"] for row in rows if row["id"] == 0}) >= 4


def test_uniform_distribution_has_no_hot_keys(spark, as_if_large):
    df = spark.range(5000).selectExpr("id % 500 AS id", "id AS place")
    assert find_hot_keys(df, ["id"], ["place"]) is None


def test_lookup_join_to_aggregate_handles_skew_unlike_plain_join(skewed_ids):
    counts_df = skewed_ids.groupBy("id").count()
    assert "skew=true" not in get_final_plan(skewed_ids.join(counts_df, "id", "left"))
    assert "skew=true" in get_final_plan(lookup_join(skewed_ids, counts_df, ["id"]))


def test_fact_surrogate_key_lookup_uses_skew_join(spark, skewed_ids):
    spec = HistorySpec(keys=["id"], surrogate_key="version")
    versions = VersionKeys(snapshot(None, spark.range(30_000), spec, day(1)), spec)
    assert "skew=true" in get_final_plan(
        versions.attach(skewed_ids.withColumn("at", timestamp_lit(day(2))), "at")
    )


def test_hierarchy_traversal_uses_skew_join_for_shared_manager(skewed_ids, monkeypatch):
    plans, original_write = [], IterationState.write

    def write_and_capture_plan(state, df, **kwargs):
        plans.append(get_final_plan(df))
        return original_write(state, df, **kwargs)

    monkeypatch.setattr(IterationState, "write", write_and_capture_plan)
    employees_df = materialize(
        skewed_ids.selectExpr(
            "key - 1 AS node", "if(key = 1, NULL, id - id % 3) AS boss"
        )
    )
    assert bag(Hierarchy("node", "boss").roots(employees_df), "root_id") == {
        (0,): 30_000
    }
    assert all("skew=true" in plan for plan in plans[:2])


@pytest.mark.parametrize(
    ("changed", "split_joins"),
    [(None, 1), (lambda old, new: old["key"] > new["key"], 2)],
)
def test_snapshot_uses_skew_join_for_key_with_many_open_versions(
    spark, skewed_ids, changed, split_joins
):
    """Without a custom change predicate, the second join's key includes the tracked columns, so it is not skewed."""
    spec = HistorySpec(keys=["id"], changed=changed)
    history = materialize(
        with_version_metadata(
            skewed_ids, spec, timestamp_add("SECOND", "key", timestamp_lit(day(1)))
        )
    )
    extract = skewed_ids.groupBy("id").agg(F.min("key").alias("key"))
    plan = get_final_plan(snapshot(history, extract, spec, day(2)))
    assert plan.count("skew=true") == split_joins
