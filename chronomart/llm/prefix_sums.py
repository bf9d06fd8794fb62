"""Distributed prefix sums over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from chronomart.operators.joins import lookup_join
from chronomart.sources.scratch import materialize


def with_prefix_sum(
    df: DataFrame, group_column: str, order_by: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add column `name` with the sum of `value` over the preceding rows in the same group.

    Rows are range-partitioned, so a large group is spread over many tasks. Each partition computes a local prefix
    sum, offset by the group's total in earlier partitions. Range boundaries come from sampling, so the partitioned
    data is materialized first to ensure that a retried task sees the same rows.
    """
    partitioned = materialize(
        df.repartitionByRange(group_column, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    totals = partitioned.groupBy(group_column, "_range").agg(
        F.sum(value).alias("_total")
    )
    offsets = totals.select(
        group_column,
        "_range",
        _exclusive_prefix_sum(col("_total"), [group_column], ["_range"]).alias(
            "_offset"
        ),
    )
    local_sums = partitioned.withColumn(
        name, _exclusive_prefix_sum(value, [group_column, "_range"], order_by)
    )
    with_offsets = lookup_join(local_sums, offsets, [group_column, "_range"], "inner")
    return with_offsets.withColumn(name, col(name) + col("_offset")).drop(
        "_range", "_offset"
    )


def _exclusive_prefix_sum(
    value: Column, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(window) - value
