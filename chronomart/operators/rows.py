"""DataFrame helpers for deduplication, filtering, upserts and unions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, first, lit, max_by, struct
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from chronomart.functions.comparison import all_of, to_comparable, contains_map_type
from chronomart.functions.time import safe_lit
from chronomart.operators.joins import hint_sort_merge

FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampNTZType)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to `order_by`, plus any `aggregates` over all of the key's rows.

    Uses an aggregation instead of a ranking window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    if len(order_by) == 1 and all(
        isinstance(df.schema[name].dataType, FIXED_WIDTH_TYPES)
        for name in value_columns
    ):
        # Aggregating fixed-width columns individually allows a hash aggregate; a struct forces a sort aggregate.
        latest_df = grouped.agg(
            *(max_by(name, order_by[0]).alias(name) for name in value_columns),
            *agg_exprs,
        )
    else:
        latest_df = grouped.agg(
            max_by(struct(*value_columns), struct(*order_by)).alias("_latest"),
            *agg_exprs,
        )
        latest_df = latest_df.select("*", "_latest.*")
    return latest_df.select(*df.columns, *aggregates)


def deduplicate_rows(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the distinct rows, plus any `aggregates` over their duplicates. Unlike `distinct`, this supports maps."""
    map_columns = [
        field.name for field in df.schema if contains_map_type(field.dataType)
    ]
    comparable_exprs = {
        f"_same_{name}": to_comparable(df[name], df.schema[name].dataType)
        for name in map_columns
    }
    grouped = df.withColumns(comparable_exprs).groupBy(
        *df.drop(*map_columns).columns, *comparable_exprs
    )
    agg_exprs = {
        "_copies": count("*"),
        **{name: first(name) for name in map_columns},
        **aggregates,
    }
    return grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items())).select(
        *df.columns, *aggregates
    )


def upsert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace target rows with the source rows of the same key, and insert source rows with new keys."""
    unchanged_df = target_df.join(
        hint_sort_merge(source_df.select(*keys)), list(keys), "left_anti"
    ).select(target_df.columns)
    return unchanged_df.unionByName(source_df, allowMissingColumns=True)


def get_new_key_rows(
    batch_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row for each key in `batch_df` that is not in `stored_df`, a large, growing table."""
    pruned_df = stored_df.filter(
        between(keys[0], *batch_df.agg(F.min(keys[0]), F.max(keys[0])).first())
    )
    return (
        batch_df.dropDuplicates(list(keys))
        .join(pruned_df, list(keys), "left_anti")
        .select(batch_df.columns)
    )


def between(key: str, low: Any, high: Any) -> Column:
    """Build an inclusive range predicate on `key`.

    Keys mostly increase over time, so filtering on a batch's bounds skips older files via Parquet statistics.
    """
    return col(key).between(safe_lit(low), safe_lit(high))


def ensure_parallelism(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by `columns` if the input has too few partitions for expensive work to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *columns)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(tag_column: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, prepending a `tag_column` that names each row's source."""
    return union_all(
        df.select(lit(name).alias(tag_column), "*") for name, df in dfs_by_name.items()
    )


def exclude_rows(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that are not in `excluded_df`, using a null-safe anti join on all columns.

    Columns are compared individually to avoid shuffling a second copy of each row as the join key.
    """
    comparable_exprs = {
        f"_unwanted_{field.name}": to_comparable(col(field.name), field.dataType)
        for field in df.schema
    }
    aliased_df = excluded_df.select(
        *(expr.alias(name) for name, expr in comparable_exprs.items())
    )
    return df.join(
        hint_sort_merge(aliased_df),
        all_of(equal_null(expr, name) for name, expr in comparable_exprs.items()),
        "left_anti",
    )


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns case-insensitively, preserving column order. Unknown names are ignored."""
    names_to_drop = {name.lower() for name in names}
    return df.drop(*(name for name in df.columns if name.lower() in names_to_drop))
