"""Exact, null-safe comparison of values of any type."""

from collections.abc import Collection, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    equal_null,
    isnotnull,
    lit,
    map_entries,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, list(conditions) or [lit(False)])


def all_not_null(columns: Iterable[str]) -> Column:
    """True when none of the columns is null."""
    return all_of(isnotnull(name) for name in columns)


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    return ~equal_null(left, right)


def fields_differ(
    old: Column,
    new: Column,
    fields: Iterable[StructField],
    unordered: Collection[str] = (),
) -> Column:
    """True when two structs differ in any of `fields`. Arrays named in `unordered` are compared as multisets."""
    return any_of(
        is_distinct_from(
            *(_normalize_field(row[field.name], field, unordered) for row in (old, new))
        )
        for field in fields
    )


def comparison_key(
    fields: Iterable[StructField], unordered: Collection[str] = ()
) -> Column:
    """Build a struct grouping or join key that is equal for two rows exactly when `fields_differ` is false."""
    return struct(
        *(
            _normalize_field(col(field.name), field, unordered).alias(field.name)
            for field in fields
        )
    )


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Recursively convert every map in the value to a sorted array of entries.

    Spark cannot compare maps, and serializing them to JSON would depend on entry order and lose microseconds.
    """
    if not contains_map_type(data_type):
        return value
    if isinstance(data_type, MapType):
        normalized_map = transform_values(
            value, lambda _, item: to_comparable(item, data_type.valueType)
        )
        return sort_array(map_entries(normalized_map))
    if isinstance(data_type, ArrayType):
        return transform(value, lambda item: to_comparable(item, data_type.elementType))
    fields = [
        to_comparable(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    ]
    return when(value.isNotNull(), struct(*fields))


def contains_map_type(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return contains_map_type(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(contains_map_type(field.dataType) for field in data_type)
    return isinstance(data_type, MapType)


def _normalize_field(
    value: Column, field: StructField, unordered: Collection[str]
) -> Column:
    comparable = to_comparable(value, field.dataType)
    return sort_array(comparable) if field.name in unordered else comparable
