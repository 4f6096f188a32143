"""Tests for scaling, least squares and regression metrics against NumPy and worked examples."""

import math
from dataclasses import astuple

import numpy as np
import pytest

from spendsort.operators.evaluation import evaluate_regression
from spendsort.operators.lookup import create_small_table
from spendsort.operators.scaling import fit_bounds, scale
from spendsort.plans import regression as jobs
from spendsort.queries import regression
from spendsort.sources.tables import read_table
from tests.brute_force import ReferenceRegression, to_finite_or_nan, r2_and_median
from tests.support import assert_same_rows, load, records


def read_scoring_vectors(data_dir):
    rows = sorted(load(data_dir, "feature_vectors"), key=lambda row: row["vector_id"])
    return [row["vector_id"] for row in rows], to_finite_or_nan(
        [[*(row["feats"] or []), *[None] * 13][:13] for row in rows]
    )


def test_scaling_and_fit_match_worked_example(spark):
    features = create_small_table(
        spark,
        [(1, 1, 7), (2, 2, 7), (3, 3, 7), (4, 5, 7)],
        "row_id long, x double, same double",
    )
    targets = create_small_table(
        spark, [(1, 3), (2, 5), (3, 7), (4, 11)], "row_id long, label double"
    )
    scaled_df = scale(features, fit_bounds(features, ["x", "same"]))
    assert_same_rows(
        scaled_df, [(1, 0.0, None), (2, 0.25, None), (3, 0.5, None), (4, 1.0, None)]
    )
    model, _ = jobs.fit_on_all(features, targets)
    assert (model.intercept, model.coefficients) == (
        pytest.approx(3),
        {"x": pytest.approx(8)},
    )


def test_scaling_handles_range_that_overflows_double(spark):
    df = create_small_table(spark, [(-1.5e308,), (0.0,), (1.5e308,)], "x double")
    assert_same_rows(scale(df, fit_bounds(df, ["x"])), [(0.0,), (0.5,), (1.0,)])


def test_predicts_mean_when_all_features_are_constant(spark):
    features = create_small_table(
        spark, [(1, 7), (2, None)], "row_id long, same double"
    )
    model, _ = jobs.fit_on_all(
        features,
        create_small_table(spark, [(1, 3), (2, 5)], "row_id long, label double"),
    )
    assert (model.intercept, model.coefficients) == (pytest.approx(4), {})


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(3, 3), (5, 6), (7, 5), (11, 17), (1, None)],
            (4, pytest.approx(-6 / 35), 1.5),
        ),
        ([(0.1, 1.1), (0.1, 2.1), (0.1, 4.1)], (3, None, 2.0)),
        ([], (0, None, None)),
    ],
)
def test_evaluation_uses_median_absolute_error(spark, pairs, expected):
    assert (
        astuple(
            evaluate_regression(
                create_small_table(spark, pairs, "label double, prediction double")
            )
        )
        == expected
    )


def test_train_regression(spark, data_dir):
    reference = ReferenceRegression(data_dir)
    result = regression.train_regression(spark, data_dir).toArrow()
    is_test = np.isin(
        reference.ids, result.filter(result["is_test"])["row_id"].to_numpy()
    )
    assert is_test.sum() == math.ceil(len(reference.ids) / 4)

    predictions = reference.examples @ reference.fit(~is_test)
    metrics = int(is_test.sum()), *r2_and_median(
        reference.labels[is_test], predictions[is_test]
    )
    columns = (
        array.tolist()
        for array in (reference.ids, reference.labels, is_test, predictions)
    )
    assert_same_rows(
        result, [(*row, *metrics) for row in zip(*columns, strict=True)], tolerance=1e-7
    )


def test_coefficients_solve_least_squares(spark, data_dir):
    reference = ReferenceRegression(data_dir)
    rows = {
        row["feature"]: row
        for row in records(regression.least_squares_coefficients(spark, data_dir))
    }
    names = [*(f"feat_{index}" for index in reference.used), "intercept"]
    assert sorted(rows) == sorted(names)
    assert [rows[name]["min_value"] for name in names] == [*reference.low, None]
    assert [rows[name]["max_value"] for name in names] == [*reference.high, None]
    assert {row["n_examples"] for row in rows.values()} == {len(reference.ids)}
    predictions = reference.examples @ [rows[name]["coefficient"] for name in names]
    np.testing.assert_allclose(
        predictions, reference.examples @ reference.fit(), atol=1e-7
    )


def test_regression_metrics(spark, data_dir):
    reference = ReferenceRegression(data_dir)
    predictions = reference.design(read_scoring_vectors(data_dir)[1]) @ reference.fit()
    labels = to_finite_or_nan(
        [
            row["label"]
            for row in sorted(
                load(data_dir, "vector_labels"), key=lambda row: row["entry_id"]
            )
        ]
    )
    pairs = np.array(
        [
            pair
            for pair in zip(labels, predictions, strict=False)
            if np.isfinite(pair).all()
        ]
    )
    assert_same_rows(
        regression.regression_metrics(spark, data_dir),
        [(len(pairs), *r2_and_median(*pairs.T))],
        1e-7,
    )


def test_score_feature_vectors(spark, data_dir):
    reference = ReferenceRegression(data_dir)
    ids, raw_features = read_scoring_vectors(data_dir)
    design_matrix = reference.design(raw_features)
    expected = [
        (
            (vector_id, None, None)
            if np.isnan(value)
            else (vector_id, value, bool(((row < 0) | (row > 1)).any()))
        )
        for vector_id, row, value in zip(
            ids, design_matrix, design_matrix @ reference.fit(), strict=True
        )
    ]
    assert_same_rows(
        regression.score_feature_vectors(spark, data_dir), expected, tolerance=1e-7
    )


def test_error_percentiles_are_within_rank_tolerance(spark, data_dir):
    reference = ReferenceRegression(data_dir)
    errors = np.sort(np.abs(reference.labels - reference.examples @ reference.fit()))
    rows = records(regression.median_error_approx(spark, data_dir))
    assert sorted(row["percentile_no"] for row in rows) == [50, 90, 99]
    for row in rows:
        rank = np.abs(errors - row["abs_error"]).argmin() + 1
        assert (
            abs(rank - row["percentile_no"] / 100 * len(errors))
            <= 0.001 * len(errors) + 1
        )
        assert row["n_examples"] == len(errors)


def test_training_saves_tagged_model_and_logs_metrics(spark, run, odd_dir):
    scaled_features = jobs.scale_features(
        run, read_table(spark, odd_dir, "feature_rows")
    )
    metrics = jobs.train_regression(
        run, scaled_features, read_table(spark, odd_dir, "target_rows")
    ).score
    assert run.workspace.models.version(jobs.REGRESSION).tags == {
        "algorithm": "Linear Regression",
        "RunID": run.id,
    }
    logged_metrics = {
        row["metric_name"]: float(row["metric_value"])
        for row in records(run.workspace.metrics())
    }
    assert logged_metrics == {
        "Number of features": 13,
        "R2 Score": metrics.r2,
        "MAE": metrics.median_abs_error,
    }


def test_restaging_creates_new_version_without_duplicating_rows(spark, run, odd_dir):
    vectors = read_table(spark, odd_dir, "feature_vectors")
    labels = read_table(spark, odd_dir, "vector_labels")
    for _ in range(2):
        jobs.stage_tables(run, vectors, labels, 13)
    features = run.workspace.datasets.version(jobs.FEATURE_TABLE)
    assert (features.number, features.read().count()) == (2, vectors.count())
    assert_same_rows(run.workspace.datasets.version(jobs.TARGET_TABLE).read(), labels)
