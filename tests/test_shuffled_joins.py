"""Tables that grow with the data must use shuffle joins, regardless of Spark's size estimates."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from chronomart import Entity, HistorySpec, Source, snapshot
from chronomart.operators.rows import exclude_rows
from chronomart.operators.snapshot import UnsoundTimes
from chronomart.plans.dimensions.builds import get_members_with_build_numbers
from chronomart.sources.local import local_rows
from chronomart.sources.scratch import materialize
from tests.helpers import bag, day, get_final_plan, collect_sorted


@pytest.fixture
def written_plans(monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_and_capture_plan(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        plans.append(get_final_plan(writer._df))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture_plan)
    return plans


def test_build_does_not_broadcast_source_history_or_changes(spark, mart, written_plans):
    spec = HistorySpec(keys=["id"], tracked=["change_hash"], surrogate_key="key")
    shop = Entity("shop", Source("shops", "id int, name string"), spec, names=["name"])
    for rows in [(1, "a"), (2, "b"), (3, "c")], [
        (1, "x"),
        (1, "y"),
        (2, "d"),
        (4, "e"),
        (None, "f"),
    ]:
        mart.source_table("shops").write(local_rows(spark, rows, shop.source.columns))
        mart.build(f"{mart.warehouse.root}/source", [shop])

    # Ignore joins to the key range offsets, which have one row per task regardless of table size.
    joins = re.findall(r"(\w+Join) (?!\[_range#)", "\n".join(written_plans))
    assert set(joins) == {"SortMergeJoin"}
    assert collect_sorted(
        get_members_with_build_numbers(mart, [shop]),
        "surrogate_key",
        "name",
        "opened_build",
        "closed_build",
    ) == [
        (0, "N/A", 1, None),
        (1, "A", 1, None),
        (2, "B", 1, 2),
        (3, "C", 1, 2),
        (4, "D", 2, None),
        (5, "E", 2, None),
    ]
    assert bag(mart.quarantine_table("shops").read(), "id", "reason") == {
        (1, "conflict"): 2,
        (None, "null_key"): 1,
    }


def test_timestamp_validation_does_not_broadcast_history(spark):
    spec = HistorySpec(keys=["id"], check_times=True)
    extract = local_rows(spark, [(1, "a")], "id int, name string")
    closed_history = materialize(
        snapshot(snapshot(None, extract, spec, day(1)), extract.limit(0), spec, day(3))
    )
    with pytest.raises(UnsoundTimes) as exc_info:
        snapshot(closed_history, extract, spec, day(2))
    assert bag(exc_info.value.faults) == {("opens_before_last_end", 1): 1}
    assert "Broadcast" not in get_final_plan(exc_info.value.faults)


def test_exclude_rows_matches_nulls_and_nested_values_without_broadcast(spark):
    schema = "id int, name string, score double, tags map<string,int>, place struct<town: string>"
    matched_rows = [
        (None, None, None, None, None),
        (1, "a", float("nan"), [("x", 1), ("y", 2)], {"town": None}),
    ]
    unmatched_rows = [
        (0, None, None, None, None),
        (None, "", None, None, None),
        (None, None, 0.0, None, None),
        (None, None, None, [], None),
        (None, None, None, None, {"town": None}),
    ]
    exclusions = [
        matched_rows[0],
        (1, "a", float("nan"), [("y", 2), ("x", 1)], {"town": None}),
    ]
    result_df = exclude_rows(
        *(
            materialize(local_rows(spark, rows * 2, schema))
            for rows in (matched_rows + unmatched_rows, exclusions)
        )
    )

    assert sorted(map(str, result_df.collect())) == sorted(
        map(str, local_rows(spark, unmatched_rows * 2, schema).collect())
    )
    assert "Broadcast" not in get_final_plan(result_df)
