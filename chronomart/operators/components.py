"""Connected components of ids linked directly or transitively by shared values.

Uses the alternating star operations of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). The edge count never grows, and the number of iterations is polylogarithmic even for a single long chain.
"""

from collections.abc import Mapping
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, some, when

from chronomart.operators.joins import lookup_join
from chronomart.sources.scratch import IterationState, materialize


def group_linked_ids(
    rows: DataFrame, id_column: str, match_keys: Mapping[str, Column]
) -> DataFrame:
    """Return one row per non-null id, with its `group_id` (the smallest id in its component) and `group_size`.

    Two ids are linked if any of their rows share a value for one of the `match_keys`; nulls never match. Ids
    that share a value are connected to the smallest of them rather than pairwise, so a frequent value adds
    only one edge per id.
    """
    valid_rows = rows.filter(isnotnull(id_column))
    match_values = materialize(
        valid_rows.select(
            col(id_column).alias("high"),
            *(value.alias(name) for name, value in match_keys.items())
        )
        .unpivot("high", list(match_keys), "link", "value")
        .filter(isnotnull("value"))
        .distinct()
    )
    value_stats = match_values.groupBy("link", "value").agg(
        F.min("high").alias("low"), count("*").alias("ids")
    )
    edges = lookup_join(
        match_values, value_stats.filter(col("ids") > 1), ["link", "value"], "inner"
    )
    components = find_connected_components(
        edges.filter(col("high") > col("low")).select("high", "low")
    )

    members = components.select(
        col("high").alias(id_column), col("low").alias("group_id")
    )
    sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    grouped = valid_rows.select(id_column).distinct().join(members, id_column, "left")
    with_sizes = lookup_join(
        grouped.withColumn("group_id", coalesce("group_id", id_column)),
        sizes,
        ["group_id"],
    )
    return with_sizes.fillna({"group_size": 1})


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Reduce `high`-to-`low` edges to one edge from each non-minimum id to the minimum id of its component."""
    state = IterationState(edges.sparkSession)
    steps = cycle((_large_star, _small_star))
    stable_steps = 0
    edges, counts = state.write(edges.distinct())
    while counts["count"] and stable_steps < 2:
        relinked = (
            next(steps)(edges).groupBy("high", "low").agg(some("moved").alias("moved"))
        )
        edges, counts = state.write(relinked, moved=count_if("moved"))
        edges = edges.drop("moved")
        stable_steps = 0 if counts["moved"] else stable_steps + 1
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high", coalesce("least", "low").alias("low"), isnotnull("least").alias("moved")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    is_relinked = col("low") > col("least")
    return lookup_join(edges, min_neighbours, ["high"], "inner").select(
        when(is_relinked, col("low")).otherwise(col("high")).alias("high"),
        col("least").alias("low"),
        is_relinked.alias("moved"),
    )
