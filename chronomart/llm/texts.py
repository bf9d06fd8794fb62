"""Helpers for running NumPy code on full texts, passed as UTF-8 bytes in Arrow batches."""

import pickle
import re
import uuid
from collections.abc import Callable, Iterator
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Matches a chunk of about 64 KiB, extended to the end of the current word.
CHUNK_PATTERN = re.compile(rb"(?s).{1,65536}\S*")


def utf8(text: Column | str) -> Column:
    """Convert a text column to UTF-8 bytes, treating null as an empty string."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(text.cast("string"), lit("")).cast("binary")


def each(values: pa.Array) -> Iterator[Any]:
    """Iterate over an Arrow array as Python values, converting small slices to avoid copying the whole batch."""
    return chain.from_iterable(
        values[start : start + 64].to_pylist() for start in range(0, len(values), 64)
    )


def words(text: bytes) -> Iterator[bytes]:
    """Split a text on ASCII whitespace, processing long texts one chunk at a time."""
    return chain.from_iterable(
        chunk[0].split() for chunk in CHUNK_PATTERN.finditer(text)
    )


def per_text(
    compute: Callable[..., Any], result_type: str, text: Column | str, *others: Column
) -> Column:
    """Apply `compute` to each row's text bytes and `others` values using an Arrow UDF."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(compute, *map(each, columns))), arrow_type)

    # The UDF is deterministic, but marking it otherwise stops the optimizer from duplicating it in downstream filters.
    return arrow_udf(compute_batch, spark_type).asNondeterministic()(
        utf8(text), *others
    )


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model and its code using cloudpickle. Each worker loads it once and reuses it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    name = temp_column_name()
    struct_df = df.withColumn(name, struct)
    return struct_df.withColumns(
        {field: col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"
