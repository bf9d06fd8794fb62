"""Group linked near duplicates into connected components without enumerating the pairs in each component."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from chronomart.operators.components import find_connected_components
from chronomart.operators.joins import lookup_join


class UnionFind:
    """Disjoint sets over one task's nodes 0..n-1. Reduces any number of links to fewer than n edges."""

    def __init__(self, nodes: int):
        self.root = np.arange(nodes)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self.root[left] != self.root[right]).any():
            left = self.root[left[roots_differ]]
            right = self.root[right[roots_differ]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.root[self.root]) != self.root).any():
                self.root = grandparents

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root nodes and their roots. A root is the smallest node in its set."""
        members = np.flatnonzero(self.root != np.arange(len(self.root)))
        return members, self.root[members]


def assign_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add the component `root` of each `node`, and the component's minimum `least_id` as `component_id`.

    `links` must have the columns `node` and `other`.
    """
    edges = links.select(
        greatest("node", "other").alias("high"), least("node", "other").alias("low")
    )
    components = find_connected_components(
        edges.filter(col("high") != col("low"))
    ).toDF("node", "root")
    with_roots = nodes.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    return lookup_join(
        with_roots,
        with_roots.groupBy("root").agg(F.min("least_id").alias("component_id")),
        ["root"],
    )
