"""Shingling, MinHash signatures and pairwise similarity checks within small groups of sets.

See Broder, "On the resemblance and containment of documents", 1997.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from spendsort.llm.ragged import (
    Ragged,
    Spans,
    byte_table,
    mix64,
    lengths_to_offsets,
    is_run_start,
    offsets_to_row_ids,
    concat_ranges,
)

_WORD_BYTES = byte_table(rb"[^\x20\x09-\x0D]")
# A signature keeps 16 bits of each minimum. Collisions can add candidates but never cause false negatives.
SIGNATURE_TYPE = np.dtype(np.uint16)
# Number of shingles hashed per chunk, sized to fit in the CPU cache.
_CACHED_SHINGLES = 1 << 15
_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings for sketching and comparing texts. Use :meth:`tuned` to derive bands from a threshold."""

    shingle_words: int
    threshold: Fraction
    n_hashes: int
    n_bands: int
    band_rows: int
    min_agreement: int

    @classmethod
    def tuned(
        cls,
        shingle_words: int = 5,
        threshold: float = 0.8,
        n_hashes: int = 128,
        false_negative_rate: float = 1e-6,
    ) -> "MinHash":
        """Choose the most selective banding and verification settings that each miss a pair at the threshold
        with probability at most ``false_negative_rate``. The rate is far lower for more similar pairs.
        """
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must lie in (0, 1]."
            )
        layouts = (
            (bands, rows)
            for rows in range(n_hashes, 0, -1)
            for bands in range(1, n_hashes // rows + 1)
            if (1 - threshold**rows) ** bands <= false_negative_rate
        )
        if (layout := next(layouts, None)) is None:
            raise ValueError(
                f"{n_hashes} hashes are too few for a threshold of {threshold}."
            )
        binomial_pmf = (
            math.comb(n_hashes, k) * threshold**k * (1 - threshold) ** (n_hashes - k)
            for k in range(n_hashes)
        )
        min_agreement = sum(
            tail <= false_negative_rate for tail in accumulate(binomial_pmf)
        )
        return cls(
            shingle_words,
            Fraction(threshold).limit_denominator(10**6),
            n_hashes,
            *layout,
            min_agreement,
        )

    def shingle_sets(self, texts: Ragged) -> Ragged:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
        """
        lowercased = texts.ascii_lower()
        words = Spans.of_runs(lowercased, lowercased.translated(_WORD_BYTES).view(bool))
        n_words = np.diff(words.offsets)
        pad_width = self.shingle_words - 1
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_width), 0)
        shingles = padded
        for shift in range(1, self.shingle_words):
            shingles = mix64(shingles[:-1]) + padded[shift:]

        counts = np.maximum(n_words - pad_width, np.minimum(n_words, 1))
        starts = words.offsets[:-1] + pad_width * np.arange(len(texts))
        sets = Ragged(
            shingles[concat_ranges(starts, counts)], lengths_to_offsets(counts)
        )
        for shingle_set in sets:
            shingle_set.sort()
        distinct_indices = np.flatnonzero(
            is_run_start(sets.values) | is_run_start(sets.owners)
        )
        return Ragged(
            sets.values[distinct_indices],
            np.searchsorted(distinct_indices, sets.offsets),
        )

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Compute each set's MinHash signature using ``n_hashes`` universal multiply-shift hash functions."""
        multipliers = mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64)) | 1
        signatures = []
        for chunk in sets.pieces(_CACHED_SHINGLES):
            non_empty_rows = np.flatnonzero(chunk.lengths)
            starts, hash_buffer = chunk.offsets[non_empty_rows], np.empty_like(
                chunk.values
            )
            min_hashes = np.zeros((self.n_hashes, len(chunk)), np.uint64)
            min_hashes[:, non_empty_rows] = [
                np.minimum.reduceat(np.multiply(chunk.values, a, hash_buffer), starts)
                for a in multipliers
            ]
            signatures.append(mix64(min_hashes.T).astype(SIGNATURE_TYPE))
        return np.concatenate(signatures)

    def buckets(self, signature_col: str) -> Column:
        """Return one LSH bucket key per band of a binary signature."""
        width = self.band_rows * SIGNATURE_TYPE.itemsize
        bands = (
            F.substring(signature_col, band * width + 1, width)
            for band in range(self.n_bands)
        )
        return F.array(
            *(F.xxhash64(F.lit(index), band) for index, band in enumerate(bands))
        )

    def links(
        self,
        signatures: np.ndarray,
        sets: Sequence[np.ndarray],
        candidate_mask: np.ndarray,
    ) -> np.ndarray:
        """Flag candidate pairs that share a band, match on enough hashes and meet the exact Jaccard threshold."""
        shares_band = np.zeros_like(candidate_mask)
        match_counts = np.zeros(candidate_mask.shape, np.uint16)
        min_hashes = np.ascontiguousarray(signatures.T)
        n_banded_hashes = self.n_bands * self.band_rows
        chunk_size = max(1, _MATRIX_CELLS // signatures.size)
        for rows in (
            slice(start, start + chunk_size)
            for start in range(0, len(sets), chunk_size)
        ):
            matches = min_hashes[:, rows, None] == min_hashes[:, None, :]
            shares_band[rows] = (
                matches[:n_banded_hashes]
                .reshape(self.n_bands, self.band_rows, -1, len(sets))
                .all(1)
                .any(0)
            )
            match_counts[rows] = matches.sum(0, np.uint16)
        verified = candidate_mask & shares_band & (match_counts >= self.min_agreement)

        candidate_indices = np.flatnonzero(verified.any(0) | verified.any(1))
        if len(candidate_indices):
            sizes = np.array([len(sets[index]) for index in candidate_indices])
            intersection_sizes = _intersection_sizes(
                [sets[index] for index in candidate_indices]
            )
            union_sizes = sizes[:, None] + sizes - intersection_sizes
            verified[np.ix_(candidate_indices, candidate_indices)] &= (
                intersection_sizes * self.threshold.denominator
                >= union_sizes * self.threshold.numerator
            )
        return verified


def _intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes (off-diagonal only) as a matrix product over shared elements."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    is_first = is_run_start(elements[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = offsets_to_row_ids(
        lengths_to_offsets([len(shingle_set) for shingle_set in sets])
    )[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    sizes = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    chunk_size = max(1, _MATRIX_CELLS // len(sets))
    for start in range(0, n_columns, chunk_size):
        cells = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[cells], columns[cells] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes
