"""Tests that compare hierarchy traversal and connected components with pure Python reference results."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit

from chronomart.operators.components import group_linked_ids
from chronomart.operators.hierarchy import Hierarchy
from chronomart.sources.local import local_rows
from tests.helpers import bag

HIERARCHY = Hierarchy("id", "parent", scope=["shape"])

_rng = random.Random(3)
SHAPES = {
    "deep chain": {node: node + 1 if node < 69 else None for node in range(70)},
    "broken star": {node: 0 if node else 999 for node in range(20)},
    "own manager": {1: 1, 2: 1, 3: 2},
    "long circle": {node: (node + 1) % 37 for node in range(37)},
    "long tail into a circle": {**{node: node + 1 for node in range(40)}, 40: 37},
    "random": {node: _rng.choice([None, *range(90)]) for node in range(80)},
}


def get_ancestor_chain(parents, node):
    visited = []
    while node in parents and node not in visited:
        visited.append(node)
        node = parents[node]
    return visited


def nodes(spark, shapes):
    rows = [
        (shape, node, parent)
        for shape in shapes
        for node, parent in SHAPES[shape].items()
    ]
    return local_rows(spark, rows, "shape string, id bigint, parent bigint")


def test_roots(spark):
    expected = []
    for shape, parents in SHAPES.items():
        for node in parents:
            *path_to_root, root = get_ancestor_chain(parents, node)
            status = (
                "top"
                if parents[root] is None
                else "cycle" if parents[root] in parents else "broken"
            )
            expected.append(
                (
                    shape,
                    node,
                    status,
                    *((None, None) if status == "cycle" else (root, len(path_to_root))),
                )
            )
    assert bag(HIERARCHY.roots(nodes(spark, SHAPES))) == Counter(expected)


def test_paths(spark):
    expected = [
        (shape, node, get_ancestor_chain(parents, node))
        for shape, parents in SHAPES.items()
        for node in parents
    ]
    assert sorted(
        map(tuple, HIERARCHY.paths(nodes(spark, SHAPES)).collect())
    ) == sorted(expected)


@pytest.mark.parametrize("shapes", [list(SHAPES), ["long circle"], ["broken star"]])
def test_totals_count_each_member_once(spark, shapes):
    expected = []
    for shape in shapes:
        for node in SHAPES[shape]:
            subtree = [
                member
                for member in SHAPES[shape]
                if node in get_ancestor_chain(SHAPES[shape], member)
            ]
            expected.append((shape, node, len(subtree), sum(subtree)))
    nodes_with_measures = nodes(spark, shapes).withColumns(
        {"size": lit(1), "amount": col("id")}
    )
    assert bag(HIERARCHY.totals(nodes_with_measures, ["size", "amount"])) == Counter(
        expected
    )


def test_connected_components_handle_long_shuffled_chain_and_hot_key(spark):
    chain_ids = random.Random(4).sample(range(100, 200), 100)
    rows = [
        (node, f"link {step}", None)
        for step, pair in enumerate(pairwise(chain_ids))
        for node in pair
    ]
    rows += [(node, None, "popular") for node in range(10, 60)]
    rows += [
        (1, "popular", None),
        (2, None, None),
        (None, "link 0", "popular"),
        (10, None, "popular"),
    ]
    df = local_rows(spark, rows, "id bigint, code string, name string")

    components = group_linked_ids(df, "id", {"code": col("code"), "name": col("name")})

    expected = [range(100, 200), range(10, 60), [1], [2]]
    assert bag(components) == Counter(
        (node, component[0], len(component))
        for component in expected
        for node in component
    )
