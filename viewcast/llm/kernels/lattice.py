"""Locality-sensitive hashing of unit vectors to cells of the E8 lattice."""

import math
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

import numpy as np

# The 240 shortest vectors of E8: the offsets from a cell to its neighbours.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if sum(map(abs, root)) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0],
    np.float32,
)
# The mean squared quantization error per coordinate.
SECOND_MOMENT = 929 / 12960
# Projections are scaled so that a pair at the similarity threshold has this RMS difference per coordinate.
THRESHOLD_SPREAD = 0.15
SIMULATED_PAIRS = 4000
# Sized so that a batch of vector projections, or of point-to-neighbour distances, stays in the CPU cache.
VECTOR_BATCH_SIZE = 1024
POINT_BATCH_SIZE = 256


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each block of eight coordinates on the last axis (Conway and Sloane, 1982)."""
    coordinates = points.reshape(-1, 8).T.copy()
    integers = _nearest_even_sum(coordinates)
    half_integers = _nearest_even_sum(coordinates - 0.5) + 0.5
    integer_is_nearer = np.square(coordinates - integers).sum(0) <= np.square(
        coordinates - half_integers
    ).sum(0)
    return (half_integers + integer_is_nearer * (integers - half_integers)).T.reshape(
        points.shape
    )


def _nearest_even_sum(coordinates: np.ndarray) -> np.ndarray:
    """Round each column to integers. If their sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(coordinates)
    errors = coordinates - rounded
    odd_columns = np.flatnonzero(rounded.sum(0).astype(np.int64) & 1)
    max_error_rows = np.abs(errors[:, odd_columns]).argmax(0)
    rounded[max_error_rows, odd_columns] += np.copysign(
        1, errors[max_error_rows, odd_columns]
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH: ``tables`` random projections, each to ``blocks`` copies of E8, with ``probes`` extra probes."""

    scale: float
    blocks: int
    probes: int
    tables: int = 1
    seed: int = 0

    @classmethod
    def tuned(
        cls,
        threshold: float,
        n_vectors: int,
        tile_size: int,
        probes: int,
        miss_rate: float,
        cosines: np.ndarray | float = 0.0,
    ) -> "LatticeHash":
        """Return a hasher with the block count that minimizes estimated cost, and enough tables to limit the false
        negative rate to ``miss_rate`` for pairs at the cosine similarity ``threshold``.

        More blocks need more tables but give smaller cells. A lattice is translation-invariant, so cell occupancy
        depends only on the distances between unrelated vectors, given by their ``cosines``. Vectors with a common
        direction are closer together and get more blocks.
        """
        scale = THRESHOLD_SPREAD / math.sqrt(2 - 2 * threshold)
        collision_prob = np.minimum(
            (4 * math.pi * (scale**2 * (1 - cosines) + SECOND_MOMENT)) ** -4, 1
        )

        def estimate_cost(hasher: LatticeHash) -> float:
            return hasher.tables * (
                1 + 2 * n_vectors * np.mean(collision_prob**hasher.blocks) / tile_size
            )

        best = cls(scale, 1, probes)._with_tables(miss_rate)
        while estimate_cost(
            candidate := cls(scale, best.blocks + 1, probes)._with_tables(miss_rate)
        ) < estimate_cost(best):
            best = candidate
        return best

    def cells(self, vectors: np.ndarray, table_id: int) -> np.ndarray:
        """Return each unit vector's cell key in the given table, followed by those of the nearest neighbouring cells."""
        if (key := (table_id, vectors.shape[1])) not in self._projections:
            rng = np.random.default_rng([self.seed, *key])
            n_dims = 8 * self.blocks
            self._projections[key] = rng.normal(
                0, self.scale, (vectors.shape[1], n_dims)
            ), rng.uniform(0, 2, n_dims)
        projection, shift = self._projections[key]
        batches = np.split(
            vectors, range(VECTOR_BATCH_SIZE, len(vectors), VECTOR_BATCH_SIZE)
        )
        points = (
            (batch @ projection + shift).reshape(len(batch), self.blocks, 8)
            for batch in batches
        )
        return np.vstack([self._cells_of_points(batch) for batch in points]) + table_id

    def _with_tables(self, miss_rate: float) -> "LatticeHash":
        rng = np.random.default_rng(0)
        points = rng.uniform(0, 2, (SIMULATED_PAIRS, self.blocks, 8))
        perturbed = points + rng.normal(0, THRESHOLD_SPREAD, points.shape)
        n_collisions = has_collision(
            self._cells_of_points(points), self._cells_of_points(perturbed)
        ).sum()
        return replace(
            self,
            tables=math.ceil(
                math.log(miss_rate)
                / math.log1p(-(n_collisions + 1) / (SIMULATED_PAIRS + 2))
            ),
        )

    @cached_property
    def _projections(self) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        return {}

    @cached_property
    def _weights(self) -> np.ndarray:
        return np.random.default_rng(self.seed).integers(
            -(2**63), 2**63, (self.blocks, 8)
        )

    def _cells_of_points(self, points: np.ndarray) -> np.ndarray:
        """Compute cell and probe keys. Keys are linear in the coordinates, so each neighbour offset adds a constant."""
        centres = nearest_points(points)
        base_keys = (2 * centres).astype(np.int64).reshape(
            len(points), -1
        ) @ self._weights.ravel()
        key_deltas = (self._weights @ (2 * ROOTS.T).astype(np.int64)).ravel()
        cells = np.repeat(base_keys[:, None], 1 + self.probes, axis=1)
        # Integer-valued residuals give exact products, so the probes do not depend on batching.
        residuals = np.rint(2**20 * (points - centres)).astype(np.float32)
        for start in range(0, len(points), POINT_BATCH_SIZE):
            batch = slice(start, start + POINT_BATCH_SIZE)
            scores = (residuals[batch].reshape(-1, 8) @ ROOTS.T).reshape(
                -1, len(key_deltas)
            )
            for probe in range(1, 1 + self.probes):
                nearest = scores.argmax(axis=1)
                cells[batch, probe] += key_deltas[nearest]
                scores[np.arange(len(nearest)), nearest] = -np.inf
        return cells


def probes_cell(cells: np.ndarray, other_cells: np.ndarray) -> np.ndarray:
    """Return whether the first vector of each pair is in, or probes, the cell of the second."""
    return (cells == other_cells[:, :1]).any(axis=1)


def has_collision(cells: np.ndarray, other_cells: np.ndarray) -> np.ndarray:
    return probes_cell(cells, other_cells) | probes_cell(other_cells, cells)
