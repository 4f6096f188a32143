"""Min-max scaling, with fitted bounds that can be reused on new data."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendsort.functions.numbers import finite_or_null


class Bounds(NamedTuple):
    """The minimum and maximum finite values of a column; both None if it has no finite values."""

    low: float | None
    high: float | None

    @property
    def varies(self) -> bool:
        return self.low != self.high

    def scale(self, column: str) -> Column:
        """Return ``(x - low) / (high - low)`` without clipping, or null if x isn't finite or the bounds are equal."""
        if not self.varies:
            return F.lit(None).cast("double")
        if math.isinf(self.high - self.low):
            return (finite_or_null(column) / 2 - self.low / 2) / (
                self.high / 2 - self.low / 2
            )
        return (finite_or_null(column) - self.low) / (self.high - self.low)


def fit_bounds(df: DataFrame, columns: Sequence[str]) -> dict[str, Bounds]:
    """Compute the bounds of all ``columns`` in a single pass."""
    values = [finite_or_null(F.col(name).cast("double")) for name in columns]
    min_max_pairs = df.agg(
        *(F.array(F.min(value), F.max(value)) for value in values)
    ).first()
    return {
        name: Bounds(*pair) for name, pair in zip(columns, min_max_pairs, strict=True)
    }


def scale(df: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Replace each column named in ``bounds`` with its scaled values."""
    return df.withColumns(
        {name: col_bounds.scale(name) for name, col_bounds in bounds.items()}
    )
