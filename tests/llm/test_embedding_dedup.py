import math

import numpy as np
import pytest

from chronomart.llm.embedding_dedup import CosineSearch, group_similar_vectors
from chronomart.llm.lattice import E8_ROOTS, LatticeHash, nearest_e8, probes_home_cell
from chronomart.llm.queries import embedding_groups, read_table
from chronomart.sources.local import local_rows
from tests.helpers import configured
from tests.llm.corpus import (
    get_component_min_ids,
    collect_sorted_rows,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def make_pairs_with_cosine(
    cosine: float, num_pairs: int, dimensions: int = 64
) -> tuple[np.ndarray, np.ndarray]:
    bases = np.linalg.qr(
        np.random.default_rng([num_pairs, dimensions]).standard_normal(
            (num_pairs, dimensions, 2)
        )
    ).Q
    return bases[..., 0], 7 * (
        cosine * bases[..., 0] + math.sqrt(1 - cosine**2) * bases[..., 1]
    )


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = get_component_min_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum() - 1, component_id, n == component_id)
        for n, component_id in enumerate(component_ids)
    ]


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).uniform(-4, 4, (2000, 8))
    nearest = nearest_e8(points)
    assert len(E8_ROOTS) == 240 and (nearest.sum(axis=1) % 2 == 0).all()
    assert (nearest % 1 == nearest[:, :1] % 1).all() and (nearest % 0.5 == 0).all()
    # A point lies in a Voronoi cell if it is at most halfway towards each of the 240 neighbouring lattice points.
    assert ((points - nearest) @ E8_ROOTS.T <= 1).all()


@pytest.mark.parametrize(("cells", "dimensions"), [(1, 64), (1, 8), (50_000, 300)])
def test_tuned_hash_meets_target_recall_with_low_collision_rate(cells, dimensions):
    lattice = LatticeHash.tuned(0.9, recall=0.99, cells=cells, probes=2, seed=0)
    left_cells, right_cells = map(
        lattice.cells, make_pairs_with_cosine(0.9, 1000, dimensions)
    )
    assert (
        probes_home_cell(left_cells, right_cells)
        | probes_home_cell(right_cells, left_cells)
    ).any(axis=1).mean() > 0.97
    assert (left_cells[1:, :, 0] == left_cells[:-1, :, 0]).mean() < min(0.03, 5 / cells)


@pytest.mark.parametrize("tile_size", [1024, 20])
def test_similar_pairs_are_counted_once_and_match_brute_force(spark, tile_size):
    rng = np.random.default_rng(1)
    angles = np.arange(10) * 0.3
    cluster = rng.standard_normal(64) + rng.standard_normal((120, 64)) * rng.uniform(
        0, 0.5, (120, 1)
    )
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 62)])
    vectors = np.vstack(
        [
            *make_pairs_with_cosine(0.901, 60),
            *make_pairs_with_cosine(0.899, 30),
            cluster,
            cluster[:5],
            cluster[:5],
            chain,
        ]
    )
    vectors_df = local_rows(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        assert collect_sorted_rows(
            group_similar_vectors(vectors_df, CosineSearch(tile_size=tile_size)), "*"
        ) == brute_force_dedup(vectors)


def test_edge_case_vectors_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, None, 2.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (21, [1e-300, 2e-300]),
        (22, [1.0, 2.0, 0.0]),
    ]
    threshold_rows = [(30, [1.0, 0.0, 0.0, 0.0]), (31, [9.0, 3.0, 3.0, 1.0])]
    vectors_df = local_rows(
        spark,
        [*enumerate(invalid_vectors), *valid_rows, *threshold_rows],
        VECTOR_SCHEMA,
    )
    assert collect_sorted_rows(
        group_similar_vectors(with_conflicting_columns(vectors_df)), "*"
    ) == [
        (None, 3, 20, False),
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
        (22, 0, 22, True),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert group_similar_vectors(local_rows(spark, [], VECTOR_SCHEMA)).collect() == []


def test_groups_match_brute_force_on_sample_embeddings(spark, folder):
    vectors = np.array(
        [
            row[1]
            for row in collect_sorted_rows(
                read_table(spark, folder, "embeddings"), "vec_id", "embedding"
            )
        ]
    )
    assert collect_sorted_rows(
        embedding_groups(spark, folder), "*"
    ) == brute_force_dedup(vectors)
