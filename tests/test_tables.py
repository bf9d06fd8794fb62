"""Tests for stored tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, upper

from chronomart import TypeChanged
from chronomart.jobs.partitions import upsert_into
from chronomart.settings import KEY_BUCKETS
from chronomart.sources.local import local_rows
from chronomart.sources.scratch import (
    IterationState,
    materialize,
    new_scratch_path,
    short_lived_scratch,
)
from chronomart.sources.tables import ConcurrentWriteError, Table
from tests.helpers import configured, collect_sorted, watching


@pytest.fixture
def names(spark):
    return lambda *rows: local_rows(spark, rows, "id int, name string")


@pytest.fixture
def table(warehouse):
    return warehouse.table("names")


def test_readers_have_snapshot_isolation(table, names):
    old_df = table.write(names((1, "a")))
    new_df = table.write(old_df.withColumn("name", upper("name")))
    assert collect_sorted(old_df, "name") == [("a",)]
    assert (
        collect_sorted(new_df, "name")
        == collect_sorted(table.read(), "name")
        == [("A",)]
    )


def test_only_first_concurrent_writer_publishes(table, names):
    base_revision = table.latest()
    first_draft = base_revision.append(names((1, "a")))
    second_draft = base_revision.append(names((2, "b")))
    first_draft.publish(note="first")
    with pytest.raises(ConcurrentWriteError):
        second_draft.publish(note="second")
    assert collect_sorted(table.read(), "id") == [(1,)]
    assert table.latest().progress == {"note": "first"}


def test_reading_unpublished_table_fails(table, names):
    table.latest().replace(names((1, "a")))
    with pytest.raises(FileNotFoundError):
        table.read()


def test_upsert_replaces_matched_rows_inserts_new_rows_and_is_idempotent(table, names):
    table.write(names((1, "a"), (2, "b")))
    for updates_df in (names((2, None), (3, "c")), names((2, None), (3, "c")), names()):
        upsert_into(table, updates_df, ["id"])
        assert collect_sorted(table.read(), "id", "name") == [
            (1, "a"),
            (2, None),
            (3, "c"),
        ]


def test_upsert_overwrites_only_affected_buckets(spark, table, names):
    with configured(spark, {KEY_BUCKETS.key: 4}):
        upsert_into(table, names(*((key, "old") for key in range(40))), ["id"])
    with watching(table) as writes:
        upsert_into(table, names((4, "new")), ["id"])
    assert len(table.latest().parts) == 4 and len(writes.replaced) == 1
    assert collect_sorted(table.read(), "id", "name") == [
        (key, "new" if key == 4 else "old") for key in range(40)
    ]


def test_upsert_upcasts_narrower_types_and_rejects_incompatible_types(spark, table):
    def make_df(*expressions):
        return spark.range(1).selectExpr(*expressions)

    upsert_into(
        table,
        make_df("1L AS id", "5L AS v", "array(named_struct('n', 1.50)) AS nested"),
        ["id"],
    )
    upsert_into(
        table,
        make_df("1 AS ID", "6Y AS V", "array(named_struct('N', 2.5)) AS nested"),
        ["id"],
    )
    revision_number = table.latest().number
    for incompatible_expr in (
        "0.5D AS v",
        "'7' AS v",
        "array(named_struct('n', 1.505)) AS nested",
    ):
        with pytest.raises(TypeChanged):
            upsert_into(table, make_df("1L AS id", incompatible_expr), ["id"])
    with pytest.raises(TypeChanged):
        table.append(make_df("2L AS id", "0.5D AS v", "NULL AS nested"))
    assert table.latest().number == revision_number
    assert collect_sorted(table.read(), "id", "v", "nested.n") == [(1, 6, [2.5])]


def test_append_allows_new_columns_and_rejects_missing_columns(table, names):
    table.write(names((1, "a")).drop("name"))
    table.append(names((2, "b")))
    assert collect_sorted(table.read(), "id", "name") == [(1, None), (2, "b")]
    with pytest.raises(ValueError, match="name"):
        table.append(names((3, "c")).drop("name"))


@pytest.mark.parametrize("comments", [{}, {"name": "what it's called"}])
def test_catalog_view_tracks_published_revisions_and_ignores_drafts(
    spark, warehouse, names, comments
):
    warehouse.expose("names", " shown ", comments)
    table = Table(spark, f"{warehouse.root}/shown/names")
    table.latest().replace(names().drop("name"), {"id": col("id")}).publish()
    assert spark.table("shown.names").isEmpty()

    table.append(names((1, "a")).drop("name"))
    draft = table.latest().append(
        names((2, "b"), (3, "c")), {"name": col("name"), "id": col("id")}
    )
    assert collect_sorted(spark.table("shown.names"), "id") == [(1,)]
    draft.publish()
    view_df = spark.newSession().table("shown.names")
    assert collect_sorted(view_df, *view_df.columns) == [(1, None), (2, "b"), (3, "c")]
    assert view_df.schema["name"].metadata.get("comment") == comments.get("name")


def test_iteration_state_keeps_only_finalized_rows_from_previous_iteration(spark):
    state = IterationState(spark)
    first_df, _ = state.write(spark.range(4), settled=col("id") < 2)
    first_dir = Path(first_df.inputFiles()[0].removeprefix("file://")).parents[1]
    second_df, metrics = state.write(first_df, top=F.max("id"))
    assert [path.name for path in first_dir.glob("is_*")] == ["is_settled=true"]
    assert metrics == {"count": 2, "top": 3}
    assert collect_sorted(state.settled[0].union(second_df), "id") == list(
        zip(range(4))
    )


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_scratch_path(spark, "rows").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_spark, "rows")


def test_short_lived_scratch_deletes_only_files_written_in_its_scope(spark, names):
    outer_df = materialize(names((1, "a")))
    with short_lived_scratch(spark):
        files = [
            Path(uri.removeprefix("file://"))
            for uri in materialize(names((2, "b"))).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert collect_sorted(outer_df, "id") == [(1,)]
