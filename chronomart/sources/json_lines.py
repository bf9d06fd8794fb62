"""Parsing and validation of extracts in JSON Lines format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructField, StructType

from chronomart.functions.comparison import all_of
from chronomart.operators.joins import lookup_join
from chronomart.operators.rows import ensure_parallelism
from chronomart.sources.scratch import materialize

STATUS = "status"
LOADED, SUPERSEDED = "loaded", "superseded"
MALFORMED = "malformed"
BAD_ID = "bad_id"
BAD_VALUE = "bad_value"

# JSON value types accepted for each column type, as reported by `schema_of_variant`.
# All other column types, such as strings, dates and timestamps, require a JSON string.
JSON_TYPE_PATTERNS = {
    **dict.fromkeys(("byte", "short", "integer", "long"), "BIGINT"),
    **dict.fromkeys(("float", "double", "decimal"), "BIGINT|DECIMAL|DOUBLE"),
    **dict.fromkeys(("struct", "map"), "OBJECT"),
    "array": "ARRAY",
    "boolean": "BOOLEAN",
}


def parse_lines(
    lines: DataFrame,
    text_col: str,
    order_col: str,
    schema: StructType,
    keys: Sequence[str],
    bad_value: str = BAD_VALUE,
) -> DataFrame:
    """Parse each line, adding the columns of `schema` and a `status`. Invalid lines never fail the job.

    The status is the first that applies: 'malformed' (not exactly one JSON object), 'bad_id' (a key field is
    missing, null or of the wrong type), `bad_value` (a non-key field is of the wrong type), 'superseded' (a
    later valid line by `order_col` has the same key), otherwise 'loaded'. Parsed columns are null for invalid lines.

    `from_json` is not used because it is too permissive: it accepts single quotes and trailing text, and coerces
    numbers and arrays to strings.
    """
    parsed_df = ensure_parallelism(lines, order_col).withColumn(
        "_object", _parse_single_object(col(text_col))
    )
    typed_df = parsed_df.withColumns(
        {field.name: _cast_field(field) for field in schema}
    )
    non_key_cols = [name for name in schema.names if name not in keys]
    error_status = (
        when(isnull("_object"), MALFORMED)
        .when(~all_of(isnotnull(key) for key in keys), BAD_ID)
        .when(
            ~all_of(
                isnotnull(name) | _is_absent_or_null(name) for name in non_key_cols
            ),
            bad_value,
        )
    )
    is_valid = isnull(STATUS)
    validated_df = typed_df.withColumn(STATUS, error_status).drop("_object")
    validated_df = materialize(
        validated_df.withColumns(
            {name: when(is_valid, col(name)) for name in schema.names}
        )
    )

    key_stats = (
        validated_df.filter(is_valid)
        .groupBy(*keys)
        .agg(F.max(order_col).alias("_last"), count("*").alias("_n"))
    )
    duplicate_keys = key_stats.filter(col("_n") > 1).drop("_n")
    dedup_status = when(col(order_col) < col("_last"), SUPERSEDED).otherwise(LOADED)
    return (
        lookup_join(validated_df, duplicate_keys, keys)
        .withColumn(STATUS, coalesce(STATUS, dedup_status))
        .drop("_last")
    )


def _parse_single_object(text: Column) -> Column:
    """Parse a line into a map of variants, or return null if it is not exactly one JSON object.

    The parser stops after the first value. Parsing the line wrapped in an array and, separately, in an object
    detects trailing content, because no trailing content is valid in both.
    """
    array_wrapped = try_parse_json(concat(lit("["), text, lit("]")))
    object_wrapped = try_parse_json(concat(lit('{"line":'), text, lit("}")))
    return when(
        array_wrapped.isNotNull(),
        try_variant_get(object_wrapped, "$.line", "map<string,variant>"),
    )


def _cast_field(field: StructField) -> Column:
    value = col("_object")[field.name]
    type_pattern = JSON_TYPE_PATTERNS.get(field.dataType.typeName(), "STRING")
    return when(
        schema_of_variant(value).rlike(f"^({type_pattern})"),
        value.try_cast(field.dataType),
    )


def _is_absent_or_null(name: str) -> Column:
    value = col("_object")[name]
    return value.isNull() | is_variant_null(value)
