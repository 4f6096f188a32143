"""Tests for one-vs-one SVMs against small reference solvers, and for warm-start training."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendsort.models.pairwise import (
    N_FOLDS,
    PairwiseSvm,
    couple_probabilities,
    fit_sigmoids,
    assign_fold,
)
from spendsort.models.svm import LinearSvm
from spendsort.operators.lookup import create_small_table
from spendsort.plans.preparation import TrainingMatrix, prepare_training
from spendsort.plans.training import MODEL, SOLVER_STATE, train_best
from spendsort.queries import classifiers
from spendsort.session import materialize
from tests.support import assert_same_rows, load, records
from tests.test_classifier_queries import majority_class_share
from tests.test_classifier_queries import examples as known_examples
from tests.test_models import (
    PROFILE,
    examples,
    items,
    labelled,
    svm_lower_bound,
    make_training_set,
)
from tests.test_tree_models import dense, noisy

__all__ = ["examples", "items", "noisy"]


def objective(weights, intercept, counts, signs):
    return (
        weights @ weights / 2
        + np.maximum(0, 1 - signs * (counts @ weights + intercept)).sum()
    )


def fit_reference_svm(counts, signs):
    """Return the weights and intercept, using sequential minimal optimization on the maximal violating pair."""
    kernel = counts @ counts.T
    dual_coef = np.zeros(len(signs))
    residuals = signs.copy()
    upper = np.maximum(signs, 0)
    lower = np.minimum(signs, 0)
    while True:
        i = np.where(dual_coef < upper, residuals, -np.inf).argmax()
        j = np.where(dual_coef > lower, residuals, np.inf).argmin()
        if residuals[i] - residuals[j] < 1e-3:
            return dual_coef @ counts, (residuals[i] + residuals[j]) / 2
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        step = min(
            (residuals[i] - residuals[j]) / curvature,
            upper[i] - dual_coef[i],
            dual_coef[j] - lower[j],
        )
        dual_coef[[i, j]] += step, -step
        residuals -= step * (kernel[i] - kernel[j])


def platt_by_search(margins, is_first):
    """Return the Platt scaling slope and offset that minimize log loss, using coarse-to-fine grid search."""
    n_first = is_first.sum()
    n_second = (~is_first).sum()
    targets = np.where(is_first, (n_first + 1) / (n_first + 2), 1 / (n_second + 2))
    best_params = np.zeros(2)
    for width in 8 * 0.7 ** np.arange(45):
        grid = (
            best_params
            + width
            * np.array(np.meshgrid(*[np.linspace(-1, 1, 9)] * 2)).reshape(2, -1).T
        )
        z = grid[:, :1] * margins + grid[:, 1:]
        best_params = grid[
            (np.logaddexp(0, z) + (targets - 1) * z).sum(axis=1).argmin()
        ]
    return best_params


def iterative_pairwise_coupling(pair_probs, n_classes):
    pair_matrix = np.zeros((n_classes, n_classes))
    class_probs = np.full(n_classes, 1 / n_classes)
    for (i, j), prob in zip(combinations(range(n_classes), 2), pair_probs, strict=True):
        pair_matrix[i, j], pair_matrix[j, i] = prob, 1 - prob
    quadratic_form = np.diag((pair_matrix**2).sum(axis=0)) - pair_matrix * pair_matrix.T
    for _ in range(3_000):
        gradient = quadratic_form @ class_probs
        class_probs -= (gradient - gradient.mean()) / n_classes
    return class_probs


def test_coupling_handles_consistent_and_inconsistent_pairwise_probabilities():
    class_probs = np.array([0.5, 0.3, 0.15, 0.05])
    consistent = [p_i / (p_i + p_j) for p_i, p_j in combinations(class_probs, 2)]
    pair_probs = np.array(
        [
            consistent,
            [1, 1, 1, 0, 1, 0],
            [1, 0, 1, 1, 1, 1],
            *np.random.default_rng(0).random((5, 6)),
        ]
    )
    coupled = couple_probabilities(pair_probs, 4)
    np.testing.assert_allclose(coupled[:2], [class_probs, [1, 0, 0, 0]], atol=1e-12)
    np.testing.assert_allclose(
        coupled, [iterative_pairwise_coupling(row, 4) for row in pair_probs], atol=1e-8
    )


def test_fit_sigmoids_minimizes_log_loss(spark):
    rng = np.random.default_rng(1)
    is_first = [rng.random(200) < 0.3, np.array([True, False]), np.arange(40) < 5]
    margins = [
        rng.normal(is_first[0] * 2.0 - 1),
        np.array([1.0, -1.0]),
        np.append(is_first[2][:-1] * 2.0 - 1, -50),
    ]
    rows = [
        (pair, int(not is_first[pair][i]), margin)
        for pair in range(3)
        for i, margin in enumerate(margins[pair])
    ]
    fitted = fit_sigmoids(
        create_small_table(spark, rows, "pair int, label int, margin double"), 3
    )
    np.testing.assert_allclose(
        np.transpose(fitted), list(map(platt_by_search, margins, is_first)), atol=1e-3
    )


def test_each_pair_is_fitted_on_its_own_examples_and_calibrated_on_held_out_margins(
    noisy,
):
    (_, labels, counts, _), model = dense(noisy), PairwiseSvm.fit(noisy, tolerance=1e-4)
    weights = np.array(
        [row.weights for row in model.vocabulary.rows.orderBy("term_id").collect()]
    )
    folds = np.array(
        [
            fold
            for _, fold in sorted(
                noisy.rows.select("id", assign_fold(["id"])).collect()
            )
        ]
    )

    for pair, pair_classes in enumerate(combinations(model.classes, 2)):
        mask = np.isin(labels, pair_classes)
        features = counts[mask].astype(float)
        signs = np.where(labels[mask] == pair_classes[0], 1.0, -1.0)
        loss = objective(weights[:, pair], model.intercepts[pair], features, signs)
        margins = np.zeros(len(features))
        assert loss <= 1.001 * svm_lower_bound(features, signs) + 0.01
        for held_out in (folds[mask] == fold for fold in range(1, N_FOLDS + 1)):
            reference_weights, intercept = fit_reference_svm(
                features[~held_out], signs[~held_out]
            )
            margins[held_out] = features[held_out] @ reference_weights + intercept
        sigmoid_params = model.slopes[pair], model.offsets[pair]
        np.testing.assert_allclose(
            sigmoid_params, platt_by_search(margins, signs > 0), atol=0.15
        )


def test_distributed_fit_of_oversized_pair_matches_single_task_fit(examples):
    single_task_model = PairwiseSvm.fit(examples)
    n_cells = sorted(
        size
        for _, size in examples.rows.groupBy("label")
        .agg(F.sum(F.size("term_ids") + 1))
        .collect()
    )
    mixed_model = PairwiseSvm.fit(examples, task_cells=n_cells[1] + n_cells[2] - 1)
    assert_same_rows(
        mixed_model.predict(examples.rows),
        single_task_model.predict(examples.rows),
        tolerance=1e-4,
    )


def test_pairwise_svm_probabilities(spark, larger_dir):
    examples_by_id = known_examples(larger_dir)
    rows = records(classifiers.pairwise_svm_probabilities(spark, larger_dir))
    classes = sorted({row["category_l4"] for row in rows if not row["is_test"]})
    outputs_by_terms = defaultdict(set)
    assert sorted(row["item_id"] for row in rows) == sorted(examples_by_id)
    for row in rows:
        assert len(row["decisions"]) == len(classes) * (len(classes) - 1) // 2
        assert row["predicted"] == classes[np.argmax(row["probabilities"])]
        outputs_by_terms[examples_by_id[row["item_id"]][1]].add(
            (*row["decisions"], *row["probabilities"])
        )
    assert all(len(outputs) == 1 for outputs in outputs_by_terms.values())
    for row in rows[:20]:
        expected = iterative_pairwise_coupling(row["pair_probabilities"], len(classes))
        np.testing.assert_allclose(row["probabilities"], expected, atol=1e-6)

    test_rows = [row for row in rows if row["is_test"]]
    accuracy = np.mean([row["predicted"] == row["category_l4"] for row in test_rows])
    assert accuracy > majority_class_share(examples_by_id) + 0.5
    assert np.mean([max(row["probabilities"]) for row in test_rows]) == pytest.approx(
        accuracy, abs=0.1
    )


def test_warm_start_converges_in_fewer_passes_despite_new_terms_and_classes(
    spark, sample_dir
):
    rows = [row for row in load(sample_dir, "labelled_items") if row["category_l4"]]
    pairs = [(row["item_description"], row["category_l4"]) for row in rows]
    initial_model = LinearSvm.fit(
        make_training_set(labelled(spark, [*pairs[:-10], ("aa aa", "A lost class")])),
        calibrate=False,
    )
    training_set = make_training_set(
        labelled(spark, [*pairs, ("ab ab", "B class that comes")])
    )
    cold_model, warm_model = (
        LinearSvm.fit(training_set, calibrate=False, start=start)
        for start in (None, initial_model)
    )
    assert warm_model.n_passes < cold_model.n_passes

    _, labels, counts, _ = dense(training_set)
    weights = np.array(
        [row.weights for row in warm_model.vocabulary.rows.orderBy("term_id").collect()]
    )
    for label, coef, intercept in zip(
        warm_model.classes, weights.T, warm_model.intercepts, strict=True
    ):
        signs = np.where(labels == label, 1.0, -1.0)
        assert (
            objective(coef, intercept, counts, signs)
            <= 1.05 * svm_lower_bound(counts.astype(float), signs) + 0.01
        )


def test_model_selection_resumes_svm_even_if_not_selected_or_too_large_for_memory(
    spark, run, request
):
    df = labelled(spark, [("bolt nut", "a"), ("pen ink", "b"), ("ink nut", "c")] * 20)
    df = df.select(
        F.col("id").alias("item_id"),
        "item_description",
        F.col("label").alias("category_l4"),
    )
    matrix = TrainingMatrix.load(prepare_training(run, df, PROFILE))
    n_passes = []
    for fixture_name in ("spark", "without_broadcasts"):
        request.getfixturevalue(fixture_name)
        assert (
            train_best(run, matrix, ["NB", "SVM"], resume=True).tags["Best Model"]
            == "NB"
        )
        n_passes.append(
            run.workspace.datasets.version(f"{MODEL}_{SOLVER_STATE}").details[
                "n_passes"
            ]
        )
    assert n_passes[1] < n_passes[0]


def test_table_backed_vectors_are_rarely_materialized_and_match_in_memory_weights(
    spark, request, monkeypatch
):
    examples = make_training_set(
        labelled(spark, [("bolt nut", "a"), ("pen ink", "b"), ("ink nut", "b")] * 4)
    )
    expected = LinearSvm.fit(examples, calibrate=False)
    expected_weights = expected.parameters().toArrow()
    materialized_columns = []
    request.getfixturevalue("without_broadcasts")

    def materialize_spy(df):
        materialized_columns.extend(df.columns)
        return materialize(df)

    monkeypatch.setattr("spendsort.models.term_vectors.materialize", materialize_spy)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    model = LinearSvm.fit(examples, calibrate=False)
    assert materialized_columns.count("positive") == model.n_passes == expected.n_passes
    assert 0 < materialized_columns.count("vectors") <= model.n_passes // 4
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    assert_same_rows(model.parameters(), expected_weights, 1e-6)
