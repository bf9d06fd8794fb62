"""Multi-probe locality-sensitive hashing (LSH) of unit vectors to cells of the E8 lattice.

Each hash table projects a unit vector onto a few blocks of eight random directions, and decodes each block to its
nearest lattice point (Conway and Sloane, "Fast quantizing and decoding algorithms for lattice quantizers and codes",
1982). Together, these points identify the vector's home cell. The nearest neighbouring cells are also probed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

import numpy as np

# The 240 shortest vectors of E8: the offsets from a cell to the neighbours that share a face with it.
E8_ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if root.count(0) == 6]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# Vectors and projections are rounded to multiples of this step. Their dot products are then exact, so every
# machine computes the same cells regardless of summation order.
QUANTIZATION_STEP = 2.0**-20

# Standard deviation, in lattice units, of each projected coordinate of the difference between two vectors at the
# similarity threshold.
SPREAD_AT_THRESHOLD = 0.125

TRIAL_PAIRS = 500
TRIAL_DIMENSIONS = 64
TRIAL_TABLES = 8
BLOCKS_PER_BATCH = 2048


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice points, with coordinates along the last axis.

    E8 consists of the integer vectors with an even sum, and the same vectors shifted by 0.5 in every coordinate.
    """
    integer = _nearest_even_sum(points)
    half_integer = _nearest_even_sum(points - 0.5) + 0.5
    integer_dist, half_dist = (
        np.square(points - candidate).sum(axis=-1, keepdims=True)
        for candidate in (integer, half_integer)
    )
    return np.where(integer_dist <= half_dist, integer, half_integer)


def rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as float64, each scaled by a power of two so squaring cannot overflow, and their norms."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt(np.square(vectors).sum(axis=1))


@dataclass(frozen=True)
class LatticeHash:
    scale: float
    blocks: int
    tables: int
    probes: int
    seed: int

    @classmethod
    def tuned(
        cls, threshold: float, recall: float, cells: float, probes: int, seed: int
    ) -> LatticeHash:
        """Build a hash that spreads unrelated vectors over at least `cells` cells and reaches the target `recall`.

        Both collision rates are estimated from random pairs. The similar pairs lie exactly at the threshold, which
        is the worst case: closer pairs collide more often.
        """
        rng = np.random.default_rng(seed)
        bases = np.linalg.qr(rng.standard_normal((TRIAL_PAIRS, TRIAL_DIMENSIONS, 2))).Q
        vectors, unrelated = bases[..., 0], bases[..., 1]
        similar = threshold * vectors + math.sqrt(1 - threshold**2) * unrelated
        trial = cls(
            SPREAD_AT_THRESHOLD / max(math.sqrt(2 - 2 * threshold), 0.01),
            1,
            TRIAL_TABLES,
            probes,
            seed,
        )

        collision_rate = (
            trial.cells(vectors)[..., 0] == trial.cells(unrelated)[..., 0]
        ).mean()
        trial = replace(
            trial,
            blocks=max(
                2,
                math.ceil(
                    math.log(max(cells, 1)) / -math.log(max(collision_rate, 1e-3))
                ),
            ),
        )
        left_cells = trial.cells(vectors)
        right_cells = trial.cells(similar)
        miss_rate = (
            1
            - (
                probes_home_cell(left_cells, right_cells)
                | probes_home_cell(right_cells, left_cells)
            ).mean()
        )
        return replace(
            trial,
            tables=max(
                1,
                math.ceil(
                    math.log(1 - recall) / math.log(np.clip(miss_rate, 0.1, 0.999))
                ),
            ),
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return 64-bit cell ids, indexed by vector, table and rank. Rank 0 is the home cell; the rest are probes."""
        batch_size = max(1, BLOCKS_PER_BATCH // (self.tables * self.blocks))
        return np.concatenate(
            [
                self._cells(vectors[start : start + batch_size])
                for start in range(0, len(vectors), batch_size)
            ]
        )

    def _cells(self, vectors: np.ndarray) -> np.ndarray:
        directions, offsets, multipliers, salts, neighbour_deltas = self._draws(
            vectors.shape[1]
        )
        vectors, norms = rescale_vectors(vectors)
        projected = _quantize(vectors / norms[:, None]) @ directions + offsets
        projected = projected.reshape(len(vectors), self.tables, self.blocks, 8)
        points = nearest_e8(projected)
        # Cell ids are linear in the coordinates, so a neighbour's id is the home id plus a precomputed delta.
        home_ids = ((2 * points).astype(np.int64) * multipliers).sum(
            axis=(2, 3)
        ) + salts
        probe_scores = ((projected - points).reshape(-1, 8) @ E8_ROOTS.T).reshape(
            len(vectors), self.tables, -1
        )
        cell_ids = [home_ids]
        table_idx = np.arange(self.tables)
        for _ in range(self.probes):
            nearest = probe_scores.argmax(axis=2)
            np.put_along_axis(probe_scores, nearest[..., None], -np.inf, axis=2)
            cell_ids.append(home_ids + neighbour_deltas[table_idx, nearest])
        return np.stack(cell_ids, axis=2)

    def _draws(self, dimensions: int) -> tuple[np.ndarray, ...]:
        """Return the cached random hash parameters for `dimensions`. Vectors of different dimensions share no cells."""
        if dimensions not in self._drawn:
            rng = np.random.default_rng([self.seed, dimensions])
            n_projections = self.tables * self.blocks * 8
            directions = _quantize(
                rng.standard_normal((dimensions, n_projections)) * self.scale
            )
            offsets = _quantize(rng.uniform(0, 2, n_projections))
            multipliers = rng.integers(-(2**63), 2**63, (self.tables, self.blocks, 8))
            salts = rng.integers(-(2**63), 2**63, self.tables)
            neighbour_deltas = (
                multipliers @ (2 * E8_ROOTS.T).astype(np.int64)
            ).reshape(self.tables, -1)
            self._drawn[dimensions] = (
                directions,
                offsets,
                multipliers,
                salts,
                neighbour_deltas,
            )
        return self._drawn[dimensions]

    @cached_property
    def _drawn(self) -> dict[int, tuple[np.ndarray, ...]]:
        return {}


def probes_home_cell(query_cells: np.ndarray, base_cells: np.ndarray) -> np.ndarray:
    """Return whether any of a query vector's cells, along the last axis, is the base vector's home cell."""
    return (query_cells == base_cells[..., :1]).any(axis=-1)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers. If the sum is odd, round the coordinate with the largest rounding error the other way."""
    nearest = np.rint(points)
    errors = points - nearest
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    return nearest + is_max_error * (
        nearest.sum(axis=-1, keepdims=True) % 2
    ) * np.copysign(1, errors)


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / QUANTIZATION_STEP) * QUANTIZATION_STEP
