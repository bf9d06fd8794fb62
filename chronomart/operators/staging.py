"""Staging transformations that prepare raw extract rows for a snapshot."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json, xxhash64

from chronomart.functions.comparison import to_comparable, all_not_null
from chronomart.functions.time import timestamp_lit
from chronomart.operators.rows import get_latest_rows
from chronomart.spec import CHANGE_HASH, ROW_ID, RUN_TS


def stage(df: DataFrame, upper: Sequence[str], hashed: Sequence[str]) -> DataFrame:
    """Uppercase the `upper` columns and add `change_hash`, a hash of the `hashed` columns.

    The hash is computed on the raw values, so a case-only edit still counts as a change. It uses Spark's
    32-bit `hash`, which skips nulls and can collide; track the columns directly where that matters.
    """
    return df.withColumns(
        {**{name: F.upper(name) for name in upper}, CHANGE_HASH: F.hash(*hashed)}
    )


def to_extract(df: DataFrame, run_ts: datetime) -> DataFrame:
    """Convert a live table to the extract for a single run.

    A live table has no ingestion order, so a row hash serves as the row ID. This distinguishes exact duplicates
    from conflicting rows.
    """
    row_hash = xxhash64(
        *(to_comparable(df[field.name], field.dataType) for field in df.schema)
    )
    row_id = xxhash64(row_hash, to_json(struct("*")))
    return df.select(row_id.alias(ROW_ID), timestamp_lit(run_ts).alias(RUN_TS), "*")


def accepted_rows(extracts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by run and key, keeping the last ingested row. Rows with a null in any key column are dropped."""
    return get_latest_rows(
        extracts.filter(all_not_null(keys)), [*keys, RUN_TS], [ROW_ID]
    )
