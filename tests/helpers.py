from collections import Counter
from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace
from typing import Any

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from chronomart import settings
from chronomart.plans.catalog import Query
from chronomart.plans.expected import load_expected_sql
from chronomart.sources.tables import Table

# Forces large-scale query plans on small tables by using many partitions and a low hot-key threshold.
LARGE_SCALE_CONF = {
    settings.DELIVERIES_PER_FOLDER.key: 2,
    settings.HOT_KEY_ROWS.key: 1,
    settings.KEYS_PER_RANGE.key: 100,
    settings.TEXTS_PER_BUCKET.key: 3,
    settings.VERSIONS_PER_CELL.key: 6,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def day(number: float | None) -> datetime | None:
    """Return the timestamp for a day number in 2024, where day 1 is January 1."""
    return None if number is None else datetime(2023, 12, 31) + timedelta(days=number)


def bag(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples for order-insensitive comparison."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with nulls first."""
    return list(map(tuple, df.select(*columns).orderBy(*columns).collect()))


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def watching(table: Table) -> Iterator[SimpleNamespace]:
    """Track writes to the table. On exit, `rows` is the written row count and `replaced` the replaced partitions."""
    initial_revision = table.latest()
    write_stats = SimpleNamespace()
    yield write_stats
    write_stats.rows = (
        table.latest()
        .read(lambda part: part.revision > initial_revision.number)
        .count()
    )
    write_stats.replaced = set(initial_revision.parts) - set(table.latest().parts)


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per Parquet file in `data_dir`."""
    connection = duckdb.connect()
    for file in data_dir.glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: Path) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert bag(actual_df) == Counter(expected.fetchall())


def compare_queries_concurrently(
    spark: SparkSession, queries: Mapping[str, Query], data_dir: Path
) -> dict[str, Future]:
    """Check queries against their reference SQL, concurrently for speed. Each future re-raises its query's error."""

    def compare(query: Query) -> None:
        assert_matches_sql(
            query(spark, str(data_dir)), load_expected_sql(query), data_dir
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(compare, query) for name, query in queries.items()}


def get_selected_queries(
    request: pytest.FixtureRequest, queries: Mapping[str, Query]
) -> dict[str, Query]:
    """Return the queries given by the `name` parameter of the selected tests that use the requesting fixture."""
    items = (item for item in request.session.items if item.module is request.module)
    names = [
        item.callspec.params["name"]
        for item in items
        if request.fixturename in item.fixturenames
    ]
    return {name: queries[name] for name in names}
