"""Deterministic train/test splits.

Rows are assigned by a hash of the seed and their key, so the split is unaffected by row order,
partitioning or task retries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SORTED_ROWS = 10_000
_BITS_PER_PASS = 10


@dataclass(frozen=True)
class Holdout:
    """A train/test split: a test-set predicate on the key columns and the row count of each set."""

    is_test: Column
    n_train: int
    n_test: int


def stable_holdout(
    key: Sequence[str], test_fraction: float = 0.1, seed: int = 42
) -> Column:
    """Return a predicate matching about ``test_fraction`` of the keys, stable as rows are added or removed."""
    return _draw(key, seed) / 2.0**64 + 0.5 < test_fraction


def exact_holdout(
    rows: DataFrame, key: Sequence[str], test_fraction: float = 0.1, seed: int = 42
) -> Holdout:
    """Hold out exactly the ``ceil(n * test_fraction)`` rows with the lowest key hashes. ``key`` must be unique.

    The input rows are not shuffled. Histograms of the hashes' leading bits narrow the cutoff down to
    a small bucket of rows, and only that bucket is sorted.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The held-out share must lie between 0 and 1, not {test_fraction}."
        )
    key_hash = _draw(key, seed)
    sort_key = F.struct(key_hash.alias("_draw"), *key)
    shift = 64 - _BITS_PER_PASS
    histogram = _histogram(rows, F.shiftright(key_hash, shift))
    n_rows = sum(size for _, size in histogram)
    n_test = math.ceil(n_rows * Fraction(str(test_fraction)))
    if n_test == 0:
        return Holdout(F.lit(False), n_rows, 0)

    rank = n_test
    while True:
        prefix, size, rank = _find_rank_bucket(histogram, rank)
        rows = rows.where(F.shiftright(key_hash, shift) == prefix)
        if size <= MAX_SORTED_ROWS or shift < _BITS_PER_PASS:
            break
        shift -= _BITS_PER_PASS
        histogram = _histogram(rows, F.shiftright(key_hash, shift))

    candidates = rows.select(sort_key.alias("ticket"))
    (cutoff_values,) = candidates.orderBy("ticket").offset(rank - 1).first()
    cutoff = F.struct(*map(F.lit, cutoff_values)).cast(
        candidates.schema["ticket"].dataType.simpleString()
    )
    return Holdout(sort_key <= cutoff, n_rows - n_test, n_test)


def _draw(key: Sequence[str], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *key)


def _histogram(rows: DataFrame, bucket: Column) -> list[tuple[int, int]]:
    return sorted(rows.groupBy(bucket).count().collect())


def _find_rank_bucket(
    histogram: Sequence[tuple[int, int]], rank: int
) -> tuple[int, int, int]:
    """Return the bucket containing the row at ``rank``, the bucket's size, and the row's rank within it."""
    for bucket, size in histogram:
        if rank <= size:
            return bucket, size, rank
        rank -= size
    raise RuntimeError("The rows changed while they were being split.")
