"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import equal_null

from chronomart.functions.comparison import all_of


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` with few rows per key, using null-safe equality.

    Adaptive query execution broadcasts the lookup table if it is small, and otherwise splits skewed partitions
    across tasks. Skew handling requires both sides to come directly from a shuffle, which is not the case for
    a table just grouped by the join keys. Spark treats null-safe equality as a different partitioning, so
    using it forces that shuffle.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [equal_null(key, alias) for key, alias in aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    return df.join(
        lookup_df.withColumnsRenamed(aliases), all_of(join_conditions), how
    ).drop(*aliases.values())


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the data, so that neither side is broadcast.

    Spark estimates from compressed size, so a million narrow rows can look small enough to broadcast, which would
    collect them in one process on every run. A sort-merge join keeps them distributed and can spill to disk.
    """
    return df.hint("merge")
