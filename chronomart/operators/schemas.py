"""Align incoming DataFrames with the column names and types of an existing table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    NullType,
    StructType,
)

# Maps each type to the other types it can be widened to without loss.
WIDER_TYPES = {
    "tinyint": ("smallint", "int", "bigint", "float", "double"),
    "smallint": ("int", "bigint", "float", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}


class TypeChanged(ValueError):
    """Raised when an incoming column cannot be safely cast to its stored type."""


def align_column_case(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Rename columns to match the casing in `names`. If several names match a column, the last is used."""
    names_by_lowercase = {name.lower(): name for name in names}
    columns = [names_by_lowercase.get(name.lower(), name) for name in df.columns]
    return df if columns == df.columns else df.toDF(*columns)


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add a null column for each field of `schema` missing from `df`, matching names case-insensitively."""
    existing = {name.lower() for name in df.columns}
    missing = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name.lower() not in existing
    }
    return df.withColumns(missing) if missing else df


def conform_to_schema(df: DataFrame, schema: StructType | None) -> DataFrame:
    """Align shared columns with the casing and types of `schema`. Raise `TypeChanged` if a cast could lose data."""
    if schema is None:
        return df
    df, casts = align_column_case(df, schema.names), {}
    for field in (field for field in df.schema if field.name in schema.names):
        source_type = field.dataType
        target_type = schema[field.name].dataType
        if not _can_hold_type(target_type, source_type):
            raise TypeChanged(
                f"{field.name} is stored as {target_type.simpleString()} but comes as {source_type.simpleString()}; "
                "cast the source, or first replace the table by its own rows in the new type"
            )
        if source_type.simpleString() != target_type.simpleString():
            casts[field.name] = df[field.name].cast(target_type)
    return df.withColumns(casts) if casts else df


def _can_hold_type(target: DataType, source: DataType) -> bool:
    match target, source:
        case _, NullType():
            return True
        case DecimalType(), DecimalType():
            return (
                target.scale >= source.scale
                and target.precision - target.scale >= source.precision - source.scale
            )
        case ArrayType(), ArrayType():
            return _can_hold_type(target.elementType, source.elementType)
        case MapType(), MapType():
            return _can_hold_type(target.keyType, source.keyType) and _can_hold_type(
                target.valueType, source.valueType
            )
        case StructType(), StructType() if len(target) == len(source):
            pairs = zip(target, source, strict=True)
            return all(
                a.name.lower() == b.name.lower()
                and _can_hold_type(a.dataType, b.dataType)
                for a, b in pairs
            )
    return target == source or target.simpleString() in WIDER_TYPES.get(
        source.simpleString(), ()
    )
