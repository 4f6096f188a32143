"""Exact order statistics of a column too large for one machine."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_SORTED_ROWS = 2_000
_SKETCH_ACCURACY = 10_000


def exact_median(rows: DataFrame, column: str, n_rows: int) -> float | None:
    """Return the median of ``n_rows`` non-null doubles, averaging the middle two if the count is even."""
    if n_rows == 0:
        return None
    middle_values = values_at_ranks(
        rows, column, n_rows, {(n_rows + 1) // 2, n_rows // 2 + 1}
    )
    return sum(middle_values) / len(middle_values)


def values_at_ranks(
    rows: DataFrame, column: str, n_rows: int, ranks: Collection[int]
) -> list[float]:
    """Return the values at a few adjacent ranks (1-based, ascending) among ``n_rows`` non-null doubles.

    Spark's exact percentile collects every distinct value in one task. Instead, this uses a quantile
    sketch to pick two pivots near the ranks and exact counts to find which interval contains each
    rank. It then recurses on about a thousandth of the rows, until few enough are left to sort.
    """
    value = F.col(column)
    if n_rows <= MAX_SORTED_ROWS:
        min_rank = min(ranks)
        sorted_rows = (
            rows.select(value)
            .orderBy(value)
            .offset(min_rank - 1)
            .limit(max(ranks) - min_rank + 1)
            .collect()
        )
        return [sorted_rows[rank - min_rank][0] for rank in sorted(ranks)]

    margin = 2 / _SKETCH_ACCURACY
    percentiles = [
        max(min(ranks) / n_rows - margin, 0.0),
        min(max(ranks) / n_rows + margin, 1.0),
    ]
    low, high = rows.agg(
        F.percentile_approx(value, percentiles, _SKETCH_ACCURACY)
    ).first()[0]
    intervals = [
        (value < low, None),
        (value == low, low),
        ((value > low) & (value < high), None),
        ((value > low) & (value == high), high),
        (value > high, None),
    ]
    sizes = rows.agg(*(F.count_if(predicate) for predicate, _ in intervals)).first()

    results, offset = [], 0
    for (predicate, pivot), size in zip(intervals, sizes, strict=True):
        local_ranks = [
            rank - offset for rank in ranks if offset < rank <= offset + size
        ]
        if local_ranks and pivot is None:
            results += values_at_ranks(rows.where(predicate), column, size, local_ranks)
        else:
            results += [pivot] * len(local_ranks)
        offset += size
    return results
