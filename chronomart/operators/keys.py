"""Dense surrogate keys, issued in parallel."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from chronomart.sources.local import local_rows
from chronomart.sources.scratch import materialize_with_metrics

# Number of low bits in which `monotonically_increasing_id` stores a row's position within its partition.
POSITION_BITS = 33


def max_key_or_zero(key: Column | str) -> Column:
    """Return an aggregate expression for the maximum key, or 0 if there are no rows."""
    return coalesce(F.max(key), lit(0)).cast("bigint")


def assign_surrogate_keys(
    df: DataFrame, order_by: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Prepend a bigint column that numbers the rows from `after` + 1 by `order_by`, which must be unique.

    Equivalent to a global `row_number`, without the single-partition bottleneck or the 32-bit limit. Each range
    partition is sorted and numbered independently, then offset by the row count of the preceding partitions.
    """
    position = monotonically_increasing_id().bitwiseAND((1 << POSITION_BITS) - 1)
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = _with_offsets(
        sorted_df.withColumns({"_range": spark_partition_id(), "_position": position})
    )
    key = col("_position") + col("_offset") + (after + 1)
    return indexed_df.select(key.alias(name), *df.columns)


def _with_offsets(df: DataFrame) -> DataFrame:
    """Add `_offset`, the total row count of all preceding range partitions.

    Range boundaries are sampled, so the partitions are materialized before they are counted. This ensures that
    a retried task sees the same rows.
    """
    materialized_df, metrics = materialize_with_metrics(
        df, first=F.min("_range"), last=F.max("_range")
    )
    if metrics["first"] == metrics["last"]:
        return materialized_df.withColumn("_offset", lit(0))
    # Collects only one row per shuffle partition, regardless of input size.
    partition_ids, row_counts = zip(
        *sorted(materialized_df.groupBy("_range").count().collect()), strict=True
    )
    offsets = zip(partition_ids, accumulate(row_counts[:-1], initial=0), strict=True)
    return materialized_df.join(
        broadcast(local_rows(df.sparkSession, offsets, "_range int, _offset bigint")),
        "_range",
    )
