"""Query-aware LSH: a query's near neighbours collide with it in many individual projections.

See Huang et al., "Query-aware locality-sensitive hashing for approximate nearest neighbor search", 2015.
The index holds one sorted array per random projection. A vector *collides* with a query in a projection if
it falls in a window centred on the query. The window width scales with the search radius (virtual
rehashing), so a wider search does not require rebuilding the index.

Each array is split into buckets, and the vectors preceding each bucket are stored as a prefix bitset. A window
is then the difference of two bitsets, and collisions are counted for 64 vectors per machine word.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# Window half-width as a multiple of the radius. Best separates vectors at the radius from those a third further away.
_RADIUS_FACTOR = 1.15
_STEPS = 128
_N_PROBES = 4_000
# Upper bound on the float32 rounding error in a projection of a unit vector.
_ROUNDING_TOLERANCE = 1e-4


def random_directions(
    n_projections: int, n_dims: int, rng: np.random.Generator
) -> np.ndarray:
    """Return one random direction per row, scaled so that a unit vector's projections have variance 1.

    Directions are drawn in orthogonal blocks. Distance then determines each block's sum of squares, which
    reduces the variance of the collision counts.
    """
    size = min(n_dims, n_projections)
    blocks = [
        np.linalg.qr(rng.normal(size=(n_dims, size))).Q.T
        for _ in range(math.ceil(n_projections / size))
    ]
    return (np.vstack(blocks)[:n_projections] * math.sqrt(n_dims)).astype(np.float32)


def collision_threshold(
    directions: np.ndarray, miss_rate: float, rng: np.random.Generator
) -> int:
    """Estimate the collision count reached by all but ``miss_rate`` of random vectors exactly at the radius."""
    offsets = rng.normal(size=(directions.shape[1], _N_PROBES))
    counts = (
        np.abs(directions @ offsets) <= _RADIUS_FACTOR * np.linalg.norm(offsets, axis=0)
    ).sum(axis=0)
    return int(np.sort(np.append(counts, 0))[int(miss_rate * _N_PROBES)])


@dataclass(frozen=True)
class CollisionIndex:
    """Per-projection bucket bounds (``lowest``, ``highest``) and bitsets of the vectors ``before`` each bucket."""

    lowest: np.ndarray
    highest: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, projections: np.ndarray) -> "CollisionIndex":
        """Build the index from a matrix of shape ``(n_projections, n_vectors)``."""
        n_projections, n_vectors = projections.shape
        order = np.argsort(projections, axis=1)
        sorted_values = np.take_along_axis(projections, order, axis=1)
        bucket_size = math.ceil(n_vectors / _STEPS)
        starts = np.arange(0, n_vectors, bucket_size)

        bitsets = np.zeros(
            (n_projections, len(starts) + 1, math.ceil(n_vectors / 64)), np.uint64
        )
        bitset_ids = (
            np.arange(n_projections)[:, None] * bitsets.shape[1]
            + np.arange(n_vectors) // bucket_size
            + 1
        )
        word_ids = bitset_ids * bitsets.shape[2] + (order >> 6)
        masks = np.uint64(1) << (order & 63).astype(np.uint64)
        np.add.at(bitsets.reshape(-1), word_ids.ravel(), masks.ravel())
        ends = np.minimum(starts + bucket_size, n_vectors) - 1
        return cls(
            sorted_values[:, starts],
            sorted_values[:, ends],
            np.bitwise_or.accumulate(bitsets, axis=1),
        )

    def frequent(
        self,
        queries: np.ndarray,
        radii: np.ndarray,
        threshold: int,
        min_candidates: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Return a bitset of vectors with at least ``threshold`` collisions for each column of projected ``queries``.

        If fewer than ``min_candidates`` qualify, the vectors with the next highest counts are added. Windows
        are expanded to bucket boundaries, which can only add collisions.
        """
        half_width = _RADIUS_FACTOR * radii + _ROUNDING_TOLERANCE

        def query_window(
            lows: np.ndarray,
            highs: np.ndarray,
            prefixes: np.ndarray,
            centres: np.ndarray,
        ) -> np.ndarray:
            in_window = prefixes.take(
                lows.searchsorted(centres + half_width, "right"), axis=0
            )
            in_window ^= prefixes.take(highs.searchsorted(centres - half_width), axis=0)
            return in_window

        bit_planes = _carry_save_sum(
            map(query_window, self.lowest, self.highest, self.before, queries)
        )
        meets_threshold = tied = np.tile(self.before[0, -1], (len(radii), 1))
        for bit, plane in enumerate(bit_planes):
            meets_threshold = (
                meets_threshold & plane
                if threshold >> bit & 1
                else meets_threshold | plane
            )

        top_k = np.zeros_like(tied)
        for plane in reversed(bit_planes):
            candidates = top_k | tied & plane
            has_enough = (np.bitwise_count(candidates).sum(axis=1) >= min_candidates)[
                :, None
            ]
            top_k = np.where(has_enough, top_k, candidates)
            tied = tied & np.where(has_enough, plane, ~plane)
        return meets_threshold | top_k | tied


def bitset_to_indices(bitset: np.ndarray) -> np.ndarray:
    """Return the indices of the vectors in a single bitset."""
    return np.flatnonzero(
        np.unpackbits(bitset.astype("<u8").view(np.uint8), bitorder="little").view(bool)
    )


def _carry_save_sum(addends: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Count how many bitsets have each bit set, using carry-save adders.

    Returns the counts as bit planes, least significant first. The addends are modified in place, because
    allocation would cost more than the addition itself.
    """
    pending: list[list[np.ndarray]] = [[]]

    def add(bits: np.ndarray, level: int) -> None:
        while len(pending[level]) == 2:
            carry, parity = pending[level]
            parity ^= carry
            carry ^= bits
            carry |= parity
            bits ^= parity
            carry ^= bits
            pending[level], bits, level = [bits], carry, level + 1
            pending.extend([[]] * (level == len(pending)))
        pending[level].append(bits)

    for addend in addends:
        add(addend, 0)
    for level, operands in enumerate(pending):
        if len(operands) == 2:
            add(np.zeros_like(operands[0]), level)
    return [plane for (plane,) in pending]
