"""A word-level suffix array over one corpus shard, with vectorized multi-pattern search."""

from dataclasses import dataclass

import numpy as np

from spendsort.llm.ragged import is_run_start


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array: ``order`` holds the start positions of the suffixes of ``symbols`` in lexicographic order."""

    symbols: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> "SuffixArray":
        """Build the suffix array. Symbols must be non-negative, and the last one must be unique.

        Uses prefix doubling: each iteration doubles the sorted prefix length and re-sorts only the suffixes
        that are still tied (Larsson and Sadakane, "Faster suffix sorting", 2007).
        """
        order = np.arange(len(symbols))
        tied = np.arange(len(symbols))
        ranks = np.empty(len(symbols), np.int64)
        keys = symbols.astype(np.int64) << 32 | np.roll(symbols, -1)
        depth = 2
        while len(tied):
            sort_idx = np.argsort(keys)
            suffixes = order[tied[sort_idx]]
            is_group_start = is_run_start(keys[sort_idx])
            order[tied] = suffixes
            ranks[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
            is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
            tied, suffixes = tied[is_tied], suffixes[is_tied]
            keys = ranks[suffixes] << 32 | ranks[suffixes + depth]
            depth = 2 * depth
        return cls(symbols, order)

    def narrow(
        self, lows: np.ndarray, highs: np.ndarray, depth: int, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Narrow each range to the suffixes whose next symbol equals the corresponding entry in ``targets``.

        Each range must be non-empty and cover all suffixes sharing a prefix of ``depth`` symbols.
        Patterns with identical prefixes are deduplicated before searching. Symbol -1 never matches.
        """
        _, unique_idx, inverse = np.unique(
            lows << 32 | targets + 1, return_index=True, return_inverse=True
        )
        highs = highs[unique_idx]
        targets = targets[unique_idx]
        lows = self._first_reaching(lows[unique_idx], highs, depth, targets)
        return (
            lows[inverse],
            self._first_reaching(lows, highs, depth, targets + 1)[inverse],
        )

    def _first_reaching(
        self, lows: np.ndarray, highs: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        lows, highs = lows.copy(), highs.copy()
        active = np.flatnonzero(lows < highs)
        while len(active):
            mids = (lows[active] + highs[active]) // 2
            is_below = self.symbols[self.order[mids] + depth] < targets[active]
            lows[active[is_below]] = mids[is_below] + 1
            highs[active[~is_below]] = mids[~is_below]
            active = active[lows[active] < highs[active]]
        return lows
