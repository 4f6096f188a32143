"""Byte-level BPE merge rules, stored as arrays for vectorized pair lookups."""

import os
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np

NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """A byte-to-token mapping and the sorted mergeable token ``pairs`` with their ``ranks``."""

    byte_tokens: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(
        cls, byte_tokens: Sequence[int], merges: Iterable[tuple[int, int, int]]
    ) -> "MergeTable":
        """Build the table from ``(left token, right token, rank)`` tuples."""
        # Append a sentinel that sorts after every pair, so binary searches stay in bounds.
        left, right, ranks = np.array(
            [*merges, (NO_MERGE, NO_MERGE, NO_MERGE)], np.int32
        ).T
        pairs = _pack_pair(left, right)
        order = np.argsort(pairs)
        return cls(np.array(byte_tokens, np.int32), pairs[order], ranks[order])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or ``NO_MERGE`` if it has no merge rule."""
        pairs = _pack_pair(left, right)
        indices = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[indices] == pairs, self.ranks[indices], NO_MERGE)


def leftmost_disjoint(positions: np.ndarray, overlaps_next: np.ndarray) -> np.ndarray:
    """Resolve overlapping identical pairs, as in ``aaaaa``, by keeping every other position from the left."""
    if not overlaps_next.any():
        return positions
    index = np.arange(len(positions))
    run_start = np.maximum.accumulate(
        np.where(np.append(False, overlaps_next), 0, index)
    )
    return positions[(index - run_start) % 2 == 0]


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def _pack_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
