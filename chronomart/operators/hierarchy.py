"""Traverse parent-child hierarchies of any depth, allowing for missing parents and cycles.

All traversals use pointer doubling: a node that points `n` levels up merges in that ancestor's state, and then
points `2n` levels up. The number of iterations is logarithmic in the depth. Each iteration processes only
unfinished nodes, and only finished nodes are retained in the shared scratch directory.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    struct,
    try_add,
    when,
)

from chronomart.operators.joins import lookup_join
from chronomart.operators.rows import union_all
from chronomart.sources.scratch import IterationState, materialize

TOP, BROKEN, CYCLE = "top", "broken", "cycle"

# Pointer to the next ancestor to visit; null once the traversal reaches the end of its chain.
NEXT = "_next"


@dataclass(frozen=True)
class Hierarchy:
    """Column names of an adjacency list with one row per `node` within each `scope`, such as a run.

    An ancestor chain ends at a node whose `parent` is null or does not exist in the same scope.
    """

    node: str
    parent: str
    scope: Sequence[str] = ()

    def roots(self, nodes: DataFrame) -> DataFrame:
        """Return each node's `root_id`, its `depth` below the root, and the `status` of its ancestor chain.

        The status is 'top' if the root has no parent and 'broken' if its parent is missing. It is 'cycle',
        with a null root and depth, if the chain leads into a cycle.
        """
        status = when(isnull(self.parent), TOP).when(isnull(NEXT), BROKEN)
        initial = self._start(
            nodes,
            status=status,
            root_id=when(status.isNotNull(), col(self.node)),
            depth=status.isNull().cast("int"),
        )
        state = IterationState(nodes.sparkSession)
        active, _ = state.write(initial, settled=isnull(NEXT))
        while True:
            updates = {name: _ahead(name) for name in (NEXT, "status", "root_id")}
            advanced = self._look_ahead(active, state.settled).withColumns(
                {**updates, "depth": try_add("depth", _ahead("depth"))}
            )
            active, counts = state.write(
                advanced.drop("_ahead"), settled=isnull(NEXT), going=count(NEXT)
            )
            # Each iteration resolves a node on every unfinished acyclic chain, so no progress implies cycles.
            if counts["going"] in (0, counts["count"]):
                break
        final_columns = {
            "status": coalesce("status", lit(CYCLE)),
            "depth": when(isnull(NEXT), col("depth")),
        }
        return union_all([*state.settled, active]).withColumns(final_columns).drop(NEXT)

    def paths(self, nodes: DataFrame) -> DataFrame:
        """Return each node's `path`: an array of the node and its ancestors, nearest first, without duplicates."""
        state = IterationState(nodes.sparkSession)
        active, _ = state.write(
            self._start(nodes, path=array(self.node)), settled=isnull(NEXT)
        )
        while True:
            combined_path = concat("path", _ahead("path"))
            path = array_distinct(combined_path)
            next_node = when(size(path) == size(combined_path), _ahead(NEXT))
            advanced = self._look_ahead(active, state.settled).withColumns(
                {"path": path, NEXT: next_node}
            )
            active, counts = state.write(
                advanced.drop("_ahead"), settled=isnull(NEXT), going=count(NEXT)
            )
            if not counts["going"]:
                return union_all([*state.settled, active]).drop(NEXT)

    def totals(self, nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
        """Sum each measure over every node and its descendants, counting each node once.

        Partial sums are propagated upwards rather than expanded into ancestor-descendant pairs, so a deep
        hierarchy needs no more rows than a flat one. In each iteration a node holds the sums of the first `n`
        levels of its subtree and sends them to the ancestor `n` levels up.
        """
        initial = materialize(
            self._start(
                nodes, _least=col(self.node), **{name: col(name) for name in measures}
            )
        )
        state, active, previous_reached = (
            IterationState(nodes.sparkSession),
            initial,
            None,
        )
        while True:
            active, counts = state.write(
                self._hand_up(active, measures),
                settled=isnull(NEXT) & ~col("_reached"),
                going=count(NEXT),
                reached=count_if("_reached"),
                lowered=count_if(col("_reached") & col("_lowered")),
            )
            # Once the reached count stops decreasing, the reached nodes are exactly those on cycles. Once none
            # of them finds a smaller node id, `_least` identifies the cycle.
            if not counts["going"] or (
                counts["reached"] == previous_reached and not counts["lowered"]
            ):
                break
            previous_reached = counts["reached"]

        columns = [*self._identity, *measures]
        in_cycle = isnotnull(NEXT) & col("_reached")
        results = [
            rows.select(columns) for rows in (*state.settled, active.filter(~in_cycle))
        ]
        if counts["going"]:
            # Propagating sums around a cycle double-counts nodes. All nodes on a cycle share the same total:
            # the sum over every node whose ancestor chain leads into that cycle.
            cycle_key = [*self.scope, "_circle"]
            members = initial.join(
                active.filter(isnotnull(NEXT)).select(*self._identity, "_circle"),
                self._identity,
            )
            cycle_totals = members.groupBy(*cycle_key).agg(
                *(F.sum(name).alias(name) for name in measures)
            )
            results.append(
                lookup_join(
                    active.filter(in_cycle).drop(*measures), cycle_totals, cycle_key
                ).select(columns)
            )
        return union_all(results)

    @property
    def _identity(self) -> list[str]:
        return [*self.scope, self.node]

    def _start(self, nodes: DataFrame, **columns: Column) -> DataFrame:
        """Initialize each node's traversal state, with `NEXT` pointing to its parent if the parent exists."""
        parents = nodes.select(
            *self.scope, col(self.node).alias(self.parent), col(self.node).alias(NEXT)
        )
        joined = lookup_join(nodes, parents, [*self.scope, self.parent])
        values = (value.alias(name) for name, value in columns.items())
        return joined.select(*self._identity, NEXT, *values)

    def _look_ahead(
        self, active: DataFrame, finished: Sequence[DataFrame] = ()
    ) -> DataFrame:
        """Join each unfinished node to the state of its `NEXT` ancestor, added as the struct `_ahead`."""
        all_nodes = union_all([*finished, active])
        ancestors = all_nodes.select(
            *self.scope, col(self.node).alias(NEXT), struct("*").alias("_ahead")
        )
        return active.join(ancestors, [*self.scope, NEXT]).select(
            *active.columns, "_ahead"
        )

    def _hand_up(self, active: DataFrame, measures: Sequence[str]) -> DataFrame:
        """Run one iteration of `totals`. Partial aggregation mitigates skew from nodes with many descendants."""
        advanced = self._look_ahead(active).select(
            *self._identity,
            *measures,
            _ahead(NEXT).alias(NEXT),
            least("_least", _ahead("_least")).alias("_least"),
            (_ahead("_least") < col("_least")).alias("_lowered"),
            _ahead("_least").alias("_circle"),
        )
        at_chain_end = active.filter(isnull(NEXT)).select(*self._identity, *measures)
        contributions = active.filter(isnotnull(NEXT)).select(
            *self.scope,
            col(NEXT).alias(self.node),
            *measures,
            lit(True).alias("_reached"),
        )
        return (
            advanced.unionByName(at_chain_end, allowMissingColumns=True)
            .unionByName(contributions, allowMissingColumns=True)
            .groupBy(*self._identity)
            .agg(
                *(F.sum(name).alias(name) for name in measures),
                *(
                    F.max(name).alias(name)
                    for name in (NEXT, "_least", "_lowered", "_circle")
                ),
                (count("_reached") > 0).alias("_reached"),
            )
        )


def _ahead(name: str) -> Column:
    return col("_ahead")[name]
