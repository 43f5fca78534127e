"""Locality-sensitive hashing of unit vectors to points of the E8 lattice."""

import math
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

from bestiary.llm.arrays import mix64

# The 240 shortest vectors of E8, which are the offsets from a cell to its neighbours.
E8_ROOTS = np.array(
    [
        np.eye(8)[i] * s + np.eye(8)[j] * t
        for i, j in combinations(range(8), 2)
        for s in (1, -1)
        for t in (1, -1)
    ]
    + [
        np.array(signs) / 2
        for signs in product((1, -1), repeat=8)
        if math.prod(signs) > 0
    ]
)
# Approximate projected distance per block for a pair at the threshold; lattice points are 1.41 apart.
_BLOCK_DISTANCE = 0.3
# Blocks are added until the expected number of unrelated vectors in a vector's cell is at most this.
_TARGET_RANDOM_COLLISIONS = 16
_SIGN_BITS = 128


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each 8-D row, from the integer and half-integer cosets (Conway and Sloane)."""

    def round_to_even_sum(rows: np.ndarray) -> np.ndarray:
        rounded = np.rint(rows)
        errors = rows - rounded
        is_max_error = np.arange(8) == np.abs(errors).argmax(-1)[..., None]
        return rounded + is_max_error * np.copysign(1, errors) * (
            rounded.sum(-1, keepdims=True) % 2
        )

    integer = round_to_even_sum(points)
    half_integer = round_to_even_sum(points - 0.5) + 0.5
    return np.where(
        (((points - integer) ** 2).sum(-1) <= ((points - half_integer) ** 2).sum(-1))[
            ..., None
        ],
        integer,
        half_integer,
    )


def hash_probe_cells(points: np.ndarray, probes: int) -> np.ndarray:
    """For (..., blocks, 8) points, return the hashes of the containing cell and then its `probes` nearest neighbours."""
    blocks = points.shape[-2]
    multipliers = (
        mix64(np.arange(1, 8 * blocks + 1, dtype=np.uint64))
        .view(np.int64)
        .reshape(blocks, 8)
    )
    nearest = nearest_lattice_points(points)
    cell_hash = ((2 * nearest).astype(np.int64) * multipliers).sum((-2, -1))[..., None]
    # All roots have the same norm, so the largest dot product with the residual gives the nearest neighbour.
    dot_products = ((points - nearest).reshape(-1, 8) @ E8_ROOTS.T).reshape(
        *points.shape[:-2], -1
    )
    hash_deltas = (multipliers @ (2 * E8_ROOTS).astype(np.int64).T).ravel()
    return np.concatenate(
        (
            cell_hash,
            cell_hash
            + hash_deltas[np.argpartition(-dot_products, probes)[..., :probes]],
        ),
        axis=-1,
    )


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with `tables` independent random projections, each onto `blocks` copies of E8."""

    threshold: float
    tables: int
    blocks: int
    probes: int = 3
    seed: int = 0

    @classmethod
    def for_corpus(
        cls, n_vectors: int, threshold: float, recall: float, probes: int = 3
    ) -> "LatticeHash":
        """Choose enough blocks to keep cells small for `n_vectors`, and enough tables for `recall` at the threshold."""
        random_collision_prob = _estimate_collision_probability(
            _BLOCK_DISTANCE / math.sqrt(max(1 - threshold, 0.01)), 1, 0
        )
        blocks = max(
            1,
            math.ceil(
                math.log(max(n_vectors, 1) / _TARGET_RANDOM_COLLISIONS)
                / -math.log(max(random_collision_prob, 0.002))
            ),
        )
        tables = math.ceil(
            math.log(1 - recall)
            / math.log(
                1 - _estimate_collision_probability(_BLOCK_DISTANCE, blocks, probes)
            )
        )
        return cls(threshold, tables, blocks, probes)

    def cells(self, unit_vectors: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return cell ids with shape (vectors, tables, 1 + probes). Vectors with different salts share no cells."""
        rng = np.random.default_rng((self.seed, unit_vectors.shape[1]))
        projection_dim = self.tables * self.blocks * 8
        scale = _BLOCK_DISTANCE / math.sqrt(16 * max(1 - self.threshold, 1e-6))
        points = unit_vectors @ rng.normal(
            0, scale, (unit_vectors.shape[1], projection_dim)
        ) + rng.uniform(0, 2, projection_dim)
        cells = hash_probe_cells(
            points.reshape(-1, self.tables, self.blocks, 8), self.probes
        )
        salted = (
            mix64(cells.view(np.uint64))
            + (salts[:, None] + np.arange(self.tables)).view(np.uint64)[..., None]
        )
        return mix64(salted).view(np.int64)

    def signs(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's 128-bit random-hyperplane (SimHash) signature, packed into two int64 values."""
        hyperplanes = np.random.default_rng(
            (self.seed, unit_vectors.shape[1], 1)
        ).normal(size=(unit_vectors.shape[1], _SIGN_BITS))
        return np.packbits(unit_vectors @ hyperplanes > 0, axis=1).view(np.int64)

    def max_sign_distance(self) -> float:
        """Return the Hamming distance cutoff: five standard deviations above the mean for a pair at the threshold."""
        flip_prob = math.acos(self.threshold) / math.pi
        return (
            _SIGN_BITS * flip_prob
            + 5 * math.sqrt(_SIGN_BITS * flip_prob * (1 - flip_prob))
            + 1
        )


def _estimate_collision_probability(
    distance: float, blocks: int, probes: int, trials: int = 4000
) -> float:
    """Estimate by Monte Carlo how often a point's cell is probed by another point `distance` away in each block."""
    rng = np.random.default_rng(0)
    points = rng.uniform(0, 2, (trials, blocks, 8))
    perturbed = points + rng.normal(0, distance / math.sqrt(8), points.shape)
    return float(
        (hash_probe_cells(points, 0) == hash_probe_cells(perturbed, probes))
        .any(-1)
        .mean()
    )
