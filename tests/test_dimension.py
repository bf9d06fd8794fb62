"""Dimensions: their form, their unknown member, and their incremental refresh."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from chronomart import (
    CheckFailed,
    HistorySpec,
    StoredDimension,
    StoredHistory,
    build_dimension,
    refresh_dimension,
    snapshot,
    unknown_member,
)
from chronomart.functions.time import END_OF_TIME
from chronomart.operators.dimension import changed_since, get_watermark
from chronomart.sources.local import local_rows
from tests.helpers import bag, day, get_final_plan, collect_sorted

SPEC = HistorySpec(keys=["id"], surrogate_key="key")


@pytest.fixture
def names(spark):
    return lambda *rows: local_rows(spark, rows, "id int, name string")


@pytest.fixture
def history(warehouse, names):
    stored = StoredHistory(warehouse.table("history"), SPEC)
    stored.apply(names((0, "N/A"), (1, "a")), day(1))
    return stored


@pytest.fixture
def dimension(warehouse):
    return StoredDimension(warehouse.table("dimension"), SPEC)


def test_valid_to_is_inclusive_and_business_key_zero_is_distinct_from_unknown_member(
    history, names
):
    history.apply(names((0, "N/A")), day(2))
    assert collect_sorted(
        build_dimension(history.read(), SPEC, day(5)),
        "key",
        "id",
        "name",
        "valid_from",
        "valid_to",
    ) == [
        (0, 0, "N/A", day(5), END_OF_TIME),
        (1, 0, "N/A", day(1), END_OF_TIME),
        (2, 1, "a", day(1), day(2) - timedelta(milliseconds=1)),
    ]


def test_unknown_member_uses_type_defaults_and_case_insensitive_overrides(spark):
    members = local_rows(
        spark,
        [],
        "a string, b int, c bigint, d smallint, e decimal(4,2), f array<int>, Gg string",
    )
    assert tuple(unknown_member(members).first()) == (
        "N/A",
        0,
        0,
        None,
        None,
        None,
        "N/A",
    )
    overridden = unknown_member(members, {"A": None, "e": lit(1) / 4, "gG": "?"})
    assert tuple(overridden.first()) == (None, 0, 0, None, Decimal("0.25"), None, "?")
    assert overridden.dtypes == members.dtypes
    with pytest.raises(ValueError, match="missing"):
        unknown_member(members, {"missing": 1})


@pytest.mark.parametrize("flag", ["live", None])
def test_current_flag_is_configurable(names, flag):
    spec = replace(SPEC, current_flag=flag)
    dimension_df = build_dimension(snapshot(None, names(), spec, day(1)), spec, day(1))
    assert dimension_df.columns == [
        "key",
        "id",
        "name",
        "updated_at",
        "valid_from",
        "valid_to",
        *spec.flag_column,
    ]
    assert dimension_df.first()[6:] == (("Y",) if flag else ())


def test_dimension_requires_surrogate_key(history):
    with pytest.raises(ValueError, match="surrogate key"):
        build_dimension(history.read(), replace(SPEC, surrogate_key=None))


def test_refresh_reprocesses_delete_idempotently(history, dimension, names):
    dimension.build(history.read(), day(1))
    history.apply(names((0, "N/A")), day(2))
    for _ in range(2):
        watermark = dimension.refresh(history.read())
        assert collect_sorted(changed_since(history.read(), watermark), "key") == [(2,)]
        assert bag(dimension.read()) == bag(
            build_dimension(history.read(), SPEC, day(1))
        )
    assert watermark == get_watermark(dimension.read(), SPEC)


def test_refresh_loads_changes_dated_before_build_time(history, names):
    only_unknown = build_dimension(history.read().limit(0), SPEC, day(9))
    built_late = build_dimension(history.read(), SPEC, day(9))
    history.apply(names((1, "b")), day(2))
    for stale in (only_unknown, built_late):
        assert bag(refresh_dimension(stale, history.read(), SPEC)) == bag(
            build_dimension(history.read(), SPEC, day(9))
        )


def test_surrogate_key_zero_in_history_fails_build_and_refresh_without_publishing(
    history, dimension
):
    before = bag(dimension.build(history.read(), day(1)))
    zero_key_history = history.read().withColumn("key", col("key") - 1)
    with pytest.raises(CheckFailed, match="primary key"):
        dimension.build(zero_key_history)
    with pytest.raises(PySparkException, match="unknown member"):
        dimension.refresh(zero_key_history)
    assert bag(dimension.read()) == before


def test_sync_handles_multiple_runs_and_rewritten_history(history, dimension, names):
    dimension.follow(history.table.latest())
    history.apply(names((1, "b")), day(2))
    history.apply(names((1, "c")), day(3))
    assert dimension.follow(history.table.latest()) == (5, 2, 4)

    history.replace(history.read().withColumn("name", lit("erased")))
    dimension.follow(history.table.latest())
    assert bag(dimension.read()) == bag(build_dimension(history.read(), SPEC, day(1)))


def test_sync_loads_versions_with_source_timestamps_before_watermark(spark, warehouse):
    spec = replace(SPEC, version_time="edited")
    history = StoredHistory(warehouse.table("h"), spec)
    dimension = StoredDimension(warehouse.table("d"), spec)
    for run_day, rows in ((5, [(1, day(4))]), (6, [(1, day(4)), (2, day(2))])):
        history.apply(
            local_rows(spark, rows, "id int, edited timestamp_ntz"), day(run_day)
        )
        dimension.follow(history.table.latest())
    assert collect_sorted(dimension.read(), "key", "id") == [(0, 0), (1, 1), (2, 2)]


def test_sync_loads_all_runs_after_importing_future_dated_version(
    warehouse, dimension, names
):
    history = StoredHistory(warehouse.table("adopted"), SPEC)
    history.adopt(snapshot(None, names((1, "a")), SPEC, day(99)))
    for run_day in (2, 3):
        history.apply(names((1, "a"), (run_day, "b")), day(run_day))
        dimension.follow(history.table.latest())
    assert collect_sorted(dimension.read(), "key", "current_flag") == [
        (0, "Y"),
        (1, "Y"),
        (2, "N"),
        (3, "Y"),
    ]


def test_sync_is_incremental_for_regular_runs(history, dimension, names, monkeypatch):
    dimension.follow(history.table.latest())
    monkeypatch.delattr(StoredDimension, "build")
    for run_day, rows in ((2, [(1, "a")]), (3, [(1, "a")]), (4, [(1, "b")])):
        history.apply(names(*rows), day(run_day))
        stats = dimension.follow(history.table.latest())
    assert stats == (4, 2, 3)


def test_incremental_filter_is_pushed_down(spark, tmp_path):
    times = [None, day(1), day(2), day(3)]
    rows = [(start, end) for start in times for end in times]
    spark.createDataFrame(
        rows, "valid_from timestamp_ntz, valid_to timestamp_ntz"
    ).write.parquet(f"{tmp_path}/history")
    changed = changed_since(spark.read.parquet(f"{tmp_path}/history"), day(2))
    assert set(map(tuple, changed.collect())) == {
        (start, end) for start, end in rows if (end or start) == day(3)
    }
    assert "PushedFilters: [Or(GreaterThan(valid_to," in get_final_plan(changed)
