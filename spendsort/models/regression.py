"""Ordinary least squares on min-max scaled features."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendsort.functions.numbers import finite_or_null
from spendsort.operators.scaling import Bounds
from spendsort.sources.catalog import Draft, Version

# A linear combination of features is treated as constant if its variance is below this fraction of the largest.
_COLLINEARITY_TOLERANCE = 1e-13


def select_regression_examples(
    scaled: DataFrame, targets: DataFrame, bounds: Mapping[str, Bounds], key: str
) -> DataFrame:
    """Return the rows that have a finite ``label`` and a value for every non-constant scaled feature."""
    features = _non_constant_columns(bounds)
    labels = targets.select(key, finite_or_null("label").alias("label"))
    return (
        scaled.select(key, *features)
        .join(labels, key)
        .dropna(subset=["label", *features])
    )


@dataclass(frozen=True)
class LinearModel:
    """Linear model coefficients for scaled features, with the bounds used for scaling."""

    intercept: float
    coefficients: Mapping[str, float]
    bounds: Mapping[str, Bounds]
    n_examples: int

    @classmethod
    def fit(cls, examples: DataFrame, bounds: Mapping[str, Bounds]) -> "LinearModel":
        """Fit on the non-constant features, using the minimum-norm solution if they are collinear.

        A single aggregation computes the means and covariances, whose size is independent of the row count.
        """
        features = _non_constant_columns(bounds)
        n_examples, means, covariances = _compute_moments(
            examples, [*features, "label"]
        )
        stddevs = np.sqrt(covariances.diagonal()[:-1])
        stddevs[stddevs == 0] = 1
        correlations = covariances[:-1, :-1] / np.outer(stddevs, stddevs)
        slopes = (
            np.linalg.lstsq(
                correlations,
                covariances[:-1, -1] / stddevs,
                rcond=_COLLINEARITY_TOLERANCE,
            )[0]
            / stddevs
        )
        return cls(
            intercept=float(means[-1] - slopes @ means[:-1]),
            coefficients=dict(zip(features, slopes.tolist(), strict=True)),
            bounds={name: bounds[name] for name in features},
            n_examples=n_examples,
        )

    def predict_scaled(self) -> Column:
        """Predict from columns that are already scaled."""
        return sum(
            (F.col(name) * weight for name, weight in self.coefficients.items()),
            F.lit(self.intercept),
        )

    def predict(self) -> Column:
        """Predict from raw columns. The result is null unless all required features are finite."""
        terms = (
            self.bounds[name].scale(name) * weight
            for name, weight in self.coefficients.items()
        )
        return sum(terms, F.lit(self.intercept))

    def out_of_range(self) -> Column:
        """Flag rows with a raw value outside the training range, where the model extrapolates."""
        is_out_of_range = F.lit(False)
        for name, (low, high) in self.bounds.items():
            is_out_of_range |= ~F.col(name).between(low, high)
        return is_out_of_range

    def publish(self, draft: Draft, tags: Mapping[str, str]) -> Version:
        """Publish the draft as a version containing the coefficients and bounds."""
        return draft.publish({"algorithm": "Linear Regression", **tags}, asdict(self))

    @classmethod
    def load(cls, version: Version) -> "LinearModel":
        bounds = {
            name: Bounds(*pair) for name, pair in version.details["bounds"].items()
        }
        return cls(**{**version.details, "bounds": bounds})


def _compute_moments(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, means and covariance matrix. Grouping by matrix row avoids a wide query plan."""
    arrays = df.select(F.array(*columns).alias("values"))
    exploded = arrays.select(
        "values", F.posexplode_outer("values").alias("place", "own")
    )
    covariances = ", ".join(
        f"covar_pop(own, `values`[{index}])" for index in range(len(columns))
    )
    moments = (
        exploded.groupBy("place")
        .agg(F.count("*"), F.avg("own"), F.expr(f"array({covariances})"))
        .collect()
    )
    if not moments:
        raise ValueError("There are no complete examples to fit a regression on.")
    _, counts, means, matrix = zip(*sorted(moments), strict=True)
    return counts[0], np.array(means), np.array(matrix)


def _non_constant_columns(bounds: Mapping[str, Bounds]) -> list[str]:
    return [name for name, column_bounds in bounds.items() if column_bounds.varies]
