"""Table partitioning helpers that let jobs overwrite only the partitions affected by a change."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    pmod,
    xxhash64,
)

from chronomart.functions.time import trunc_to_month
from chronomart.operators.rows import upsert
from chronomart.operators.schemas import conform_to_schema
from chronomart.settings import KEY_BUCKETS, KEYS_PER_RANGE
from chronomart.sources.scratch import materialize_with_metrics, short_lived_scratch
from chronomart.sources.tables import (
    PARTITION_PREFIX,
    PartitionFilter,
    Partitioning,
    Revision,
    Table,
)

# Range IDs wrap around at this limit, which bounds the number of partition directories even for sparse keys.
MAX_KEY_RANGES = 10_000

# Partition value for rows with a null key or timestamp. It sorts after every month.
NULL_PARTITION = "none"


def key_range(revision: Revision, key: str) -> tuple[Revision, Column]:
    """The range that a surrogate key falls in. Recent keys lie together, so old ranges come to rest."""
    revision, range_size = _pin_partition_setting(
        revision, "keys_per_range", KEYS_PER_RANGE.get(revision.table.spark)
    )
    range_id = pmod(
        call_function("div", col(key), lit(range_size)), lit(MAX_KEY_RANGES)
    )
    return revision, coalesce(range_id.cast("string"), lit(NULL_PARTITION))


def key_bucket(revision: Revision, keys: Sequence[str]) -> tuple[Revision, Column]:
    """Return the revision and a business key's hash bucket."""
    spark = revision.table.spark
    revision, num_buckets = _pin_partition_setting(
        revision,
        "key_buckets",
        KEY_BUCKETS.get(spark) or spark.sparkContext.defaultParallelism,
    )
    return revision, pmod(xxhash64(*keys), lit(num_buckets)).cast("string")


def month(timestamp: Column | str) -> Column:
    """Return a timestamp's month partition as a string that sorts chronologically."""
    return coalesce(trunc_to_month(timestamp).cast("string"), lit(NULL_PARTITION))


def build_partition_filter(rows: DataFrame, by: Partitioning) -> PartitionFilter:
    """Return a filter matching the partitions that `rows` belong to."""
    return _filter_from_partition_values(
        rows.agg(_collect_partition_values(by)).first()[0], by
    )


def touching(
    rows: DataFrame, by: Partitioning, **aggregates: Column
) -> tuple[DataFrame, PartitionFilter, dict[str, Any]]:
    """Materialize `rows` and return them with their partition filter (see `build_partition_filter`) and `aggregates`."""
    rows, metrics = materialize_with_metrics(
        rows, partitions=_collect_partition_values(by), **aggregates
    )
    return rows, _filter_from_partition_values(metrics.pop("partitions"), by), metrics


def cluster_by_partition(rows: DataFrame, by: Partitioning) -> DataFrame:
    """Rebalance rows by partition value to avoid small files. Large partitions are still split across tasks."""
    partition_columns = {PARTITION_PREFIX + name: expr for name, expr in by.items()}
    return (
        rows.withColumns(partition_columns)
        .hint("rebalance", *partition_columns)
        .drop(*partition_columns)
    )


def overwrite_partitions(
    revision: Revision,
    rows: DataFrame,
    by: Partitioning,
    partition_filter: PartitionFilter | None = None,
) -> Revision:
    return revision.replace(cluster_by_partition(rows, by), by, partition_filter)


def upsert_partitions(
    revision: Revision, rows: DataFrame, keys: Sequence[str], by: Partitioning
) -> Revision:
    """Return a draft revision with `rows` upserted.

    `keys` must determine the partition. The write is skipped if `rows` is empty and the table already exists.
    """
    with short_lived_scratch(revision.table.spark):
        rows, partition_filter, metrics = touching(
            conform_to_schema(rows, revision.schema), by, count=count("*")
        )
        if revision.exists and not metrics["count"]:
            return revision
        return overwrite_partitions(
            revision,
            upsert(revision.read_or_empty(rows, partition_filter), rows, keys),
            by,
            partition_filter,
        )


def upsert_into(table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Upsert `rows` on `keys` into a table partitioned by hash bucket, and publish the result."""
    revision, bucket = key_bucket(table.latest(), keys)
    partitioning = {"bucket": bucket}
    if not all(part.value("bucket") for part in revision.parts):
        revision = overwrite_partitions(revision, revision.read(), partitioning)
    upsert_partitions(revision, rows, keys, partitioning).publish()


def _collect_partition_values(by: Partitioning) -> Column:
    return collect_set(concat_ws("/", *by.values()))


def _filter_from_partition_values(
    partition_values: Sequence[str], by: Partitioning
) -> PartitionFilter:
    selected_values = set(partition_values)
    return lambda part: "/".join(map(part.value, by)) in selected_values


def _pin_partition_setting(
    revision: Revision, name: str, default: int
) -> tuple[Revision, int]:
    """Record a partitioning setting on first use so it stays fixed, and return the revision and the pinned value."""
    if name not in revision.progress:
        revision = revision.with_progress(**{name: default})
    return revision, revision.progress[name]
