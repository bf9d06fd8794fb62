"""Deterministic sampling that keeps or drops whole entities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from chronomart.functions.comparison import all_not_null


def sample_entities(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int = 0
) -> DataFrame:
    """Return all rows for approximately `fraction` of the keys.

    Selection depends only on the seed and the key cast to a string, so it is consistent across tables,
    regardless of integer column width, and stable when rows are added.
    """
    key_hash = xxhash64(lit(seed), *(col(key).cast("string") for key in keys))
    normalized_hash = shiftrightunsigned(key_hash, 11) / float(1 << 53)
    return df.filter(all_not_null(keys) & (normalized_hash < fraction))
