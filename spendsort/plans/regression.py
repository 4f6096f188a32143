"""Stage and scale numeric features, and train a linear regression on them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from spendsort.functions.arrays import array_to_columns
from spendsort.models.regression import LinearModel, select_regression_examples
from spendsort.operators.evaluation import RegressionScore, evaluate_regression
from spendsort.operators.metrics import MEDIAN_ABS_ERROR, N_FEATURES, R2
from spendsort.operators.scaling import Bounds, fit_bounds, scale
from spendsort.operators.splits import exact_holdout
from spendsort.session import materialize
from spendsort.sources.catalog import Version
from spendsort.sources.workspace import Run

FEATURE_TABLE = "regression_features"
TARGET_TABLE = "regression_targets"
SCALED_FEATURES = "scaled_features"
REGRESSION = "regression"
TEST_SHARE, SEED = 0.25, 1


@dataclass(frozen=True)
class TrainedRegression:
    """The stored model's predictions for all examples (``label``, ``is_test``, ``prediction``) and its test score."""

    predictions: DataFrame
    score: RegressionScore


def stage_tables(
    run: Run,
    vectors: DataFrame,
    labels: DataFrame,
    n_features: int,
    array_col: str = "feats",
) -> None:
    """Expand raw vectors into ``n_features`` columns, and store features and labels as two versioned datasets."""
    features = vectors.select("*", *array_to_columns(array_col, n_features)).drop(
        array_col
    )
    run.workspace.datasets.draft(FEATURE_TABLE).write("rows", features).publish(
        run.tags
    )
    run.workspace.datasets.draft(TARGET_TABLE).write("rows", labels).publish(run.tags)


def scale_features(run: Run, features: DataFrame, key: str = "row_id") -> Version:
    """Min-max scale every column except ``key`` to [0, 1], and store the result as CSV with the bounds."""
    bounds = fit_bounds(features, features.drop(key).columns)
    draft = run.workspace.outputs.draft(SCALED_FEATURES).write(
        "rows", scale(features, bounds), format="csv"
    )
    run.log({N_FEATURES: len(bounds)})
    return draft.publish(run.tags, {"key": key, "bounds": bounds})


def train_regression(
    run: Run,
    scaled: Version,
    targets: DataFrame,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    name: str = REGRESSION,
) -> TrainedRegression:
    """Fit on the output of :func:`scale_features`, store the model and log its score on held-out rows."""
    key = scaled.details["key"]
    bounds = {
        column: Bounds(*pair) for column, pair in scaled.details["bounds"].items()
    }
    examples = materialize(
        select_regression_examples(scaled.read(), targets, bounds, key)
    )
    is_test = exact_holdout(examples, [key], test_share, seed).is_test
    version = LinearModel.fit(examples.where(~is_test), bounds).publish(
        run.workspace.models.draft(name), run.tags
    )

    prediction = LinearModel.load(version).predict_scaled()
    predictions = examples.select(
        key, "label", is_test.alias("is_test"), prediction.alias("prediction")
    )
    score = evaluate_regression(predictions.where("is_test"))
    run.log({R2: score.r2, MEDIAN_ABS_ERROR: score.median_abs_error})
    return TrainedRegression(predictions, score)


def fit_on_all(
    features: DataFrame, targets: DataFrame, key: str = "row_id"
) -> tuple[LinearModel, DataFrame]:
    """Scale and fit with no holdout, and return the model and scaled examples without storing them."""
    bounds = fit_bounds(features, features.drop(key).columns)
    examples = select_regression_examples(scale(features, bounds), targets, bounds, key)
    return LinearModel.fit(examples, bounds), examples
