"""Tests for behavior shared by all classifiers and for SVM optimality."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import NaiveBayes as SparkNaiveBayes
from pyspark.sql import functions as F

from spendsort.models import base, scores, svm, term_vectors
from spendsort.models.base import TrainingSet
from spendsort.models.boosting import BoostedTrees
from spendsort.models.forest import RandomForest
from spendsort.models.naive_bayes import NaiveBayes
from spendsort.models.text_model import ALGORITHMS, TextModel
from spendsort.operators.documents import TextProfile
from spendsort.operators.evaluation import accuracy
from spendsort.operators.lookup import create_small_table
from spendsort.operators.matrix import (
    build_count_matrix,
    with_count_vectors,
    collect_ordered_terms,
)
from spendsort.operators.vocabulary import fit_vocabulary
from spendsort.plans.training import Contest
from spendsort.queries.classifiers import linear_svm_weights, resumed_svm_weights
from spendsort.session import materialize
from tests.brute_force import TextCleaner, frequent
from tests.support import assert_same_rows, load, records, settings

PROFILE = TextProfile.of("whitespace", [])
WORDS = {
    "Fasteners": "bolt nut screw",
    "Office": "paper toner pen",
    "Seals": "gasket ring rubber",
}
FAST_TRAINING_PARAMS = {"XGB": {"stages": 8}}


def labelled(spark, pairs):
    rows = [(row_id, *pair) for row_id, pair in enumerate(pairs)]
    return create_small_table(
        spark, rows, "id long, item_description string, label string"
    )


def make_training_set(items):
    documents = PROFILE.documents(items)
    vocabulary = fit_vocabulary(documents)
    return TrainingSet.of(
        materialize(build_count_matrix(documents, vocabulary)), ["id"], vocabulary
    )


def fit(algorithm, examples):
    return ALGORITHMS[algorithm].fit(
        examples, **FAST_TRAINING_PARAMS.get(algorithm, {})
    )


@pytest.fixture(scope="module")
def items(spark):
    rng = random.Random(1)
    labels = ["Office"] * 40 + [*WORDS] * 60
    return labelled(
        spark,
        [
            (" ".join([*rng.choices(WORDS[label].split(), k=3), "box"]), label)
            for label in labels
        ],
    )


@pytest.fixture(scope="module")
def examples(items):
    return make_training_set(items)


@pytest.fixture(scope="module", params=ALGORITHMS)
def model(request, examples):
    return TextModel(PROFILE, fit(request.param, examples))


def test_learns_separable_classes(model, items):
    assert accuracy(model.predict(items)).share == 1


def test_predictions_match_after_publish_and_load(model, items, workspace):
    model.publish(workspace.models.draft("model"), {})
    loaded_model = TextModel.load(workspace.models.version("model"))
    assert_same_rows(loaded_model.predict(items), model.predict(items), tolerance=0)


def test_text_and_matrix_predictions_match(model, items, examples):
    assert_same_rows(model.classifier.predict(examples.rows), model.predict(items))


def test_predictions_are_independent_of_broadcasts_and_class_batch_size(
    model, items, request, monkeypatch
):
    expected = model.predict(items).toArrow()
    request.getfixturevalue("without_broadcasts")
    monkeypatch.setattr(scores, "CLASSES_AT_ONCE", 2)
    assert_same_rows(model.predict(items), expected)


def test_unknown_terms_are_ignored_and_long_text_does_not_overflow(spark, model):
    df = labelled(
        spark, [(None, None), ("unheard of", None), ("ring rubber " * 50_000, None)]
    )
    blank, unknown, long = (
        model.predict(df)
        .orderBy("id")
        .select("predicted", "probability", "n_known")
        .collect()
    )
    assert blank == unknown and blank.n_known == 0 and 1 / 3 <= blank.probability <= 1
    assert (long.predicted, long.n_known) == (
        "Seals",
        100_000,
    ) and 1 / 3 <= long.probability <= 1
    if isinstance(model.classifier, NaiveBayes):
        assert blank == ("Office", pytest.approx(100 / 220), 0)


@pytest.mark.parametrize("algorithm", ["RF", "SVM", "XGB"])
def test_learns_label_for_empty_text(spark, algorithm):
    df = labelled(
        spark,
        [("bolt", "large")] * 60 + [("paper", "medium")] * 40 + [("", "small")] * 15,
    )
    assert (
        accuracy(
            TextModel(PROFILE, fit(algorithm, make_training_set(df))).predict(df)
        ).share
        == 1
    )


@pytest.mark.parametrize("algorithm", ALGORITHMS)
@pytest.mark.parametrize(
    "pairs",
    [
        [("bolt nut", "only"), ("bolt", "only")],
        [("bolt", "only"), ("nut", "only"), ("pen", "other")],
    ],
    ids=["one class", "empty vocabulary"],
)
def test_degenerate_training_sets(spark, algorithm, pairs):
    df = labelled(spark, pairs)
    predictions = TextModel(PROFILE, fit(algorithm, make_training_set(df))).predict(df)
    assert {row.predicted for row in predictions.collect()} == {"only"}


@pytest.mark.parametrize("algorithm, tolerance", [("RF", 0), ("SVM", 0.01), ("XGB", 0)])
def test_fit_is_independent_of_partition_count(
    algorithm, tolerance, examples, monkeypatch
):
    expected = fit(algorithm, examples).predict(examples.rows).toArrow()
    monkeypatch.setattr(base, "MAX_TASK_EXAMPLES", 60)
    assert examples.n_partitions == 4
    assert_same_rows(
        fit(algorithm, examples).predict(examples.rows), expected, tolerance
    )


def test_boosted_trees_match_for_broadcast_and_partitioned_examples(
    examples, request, monkeypatch
):
    expected = BoostedTrees.fit(examples, stages=2, depth=3)
    request.getfixturevalue("without_broadcasts")
    monkeypatch.setattr(base, "MAX_TASK_EXAMPLES", 60)
    assert (
        BoostedTrees.fit(examples, stages=2, depth=3).trees.to_pylist()
        == expected.trees.to_pylist()
    )


@pytest.fixture
def local_passes(monkeypatch):
    """Compute gradients on the driver, for solver tests that need hundreds of passes."""
    cached_batches = []

    def sum_gradients_locally(self, trials, weights):
        if not cached_batches:
            cached_batches.extend(self._blocks.toArrow().to_batches())
        gradients = pa.Table.from_batches(
            term_vectors.compute_block_gradients(cached_batches, trials, weights)
        )
        sums = gradients.group_by(["machine", "term_id"]).aggregate(
            [("positive", "sum"), ("negative", "sum")]
        )
        return sums.rename_columns(gradients.column_names)

    monkeypatch.setattr(
        term_vectors.InMemoryVectors, "_sum_pulls", sum_gradients_locally
    )


@pytest.mark.usefixtures("local_passes")
def test_svm_converges_quickly_with_a_few_very_long_texts(spark, sample_dir):
    rng = random.Random(2)
    rows = load(sample_dir, "labelled_items")
    pairs = [
        (row["item_description"] or "", row["category_l4"])
        for row in rows
        if row["category_l4"]
    ]
    words = " ".join(text for text, _ in pairs).split()
    pairs += [(" ".join(rng.choices(words, k=20_000)), label) for _, label in pairs[:3]]
    svm.LinearSvm.fit(
        make_training_set(labelled(spark, pairs)), calibrate=False, max_passes=80
    )


@pytest.mark.usefixtures("local_passes")
def test_svm_converges_when_long_texts_with_conflicting_labels_dominate(spark, items):
    rng = random.Random(2)
    words = " ".join(WORDS.values()).split()
    long_items = labelled(
        spark, [(" ".join(rng.choices(words, k=20_000)), label) for label in WORDS]
    )
    training_set = make_training_set(
        items.union(long_items.withColumn("id", -1 - F.col("id")))
    )
    svm.LinearSvm.fit(training_set, calibrate=False, max_passes=1_000)


def test_svm_fit_raises_when_not_converged(examples):
    with pytest.raises(svm.NotConvergedError):
        svm.LinearSvm.fit(examples, max_passes=2)


@pytest.mark.usefixtures("without_broadcasts")
def test_svm_fits_optimal_weight_per_term_without_broadcasts(spark):
    # Bucketing these term IDs into fewer features would make the two classes inseparable.
    signs = np.array([1.0, -1, -1, 1, -1, 1, 1, -1, -1, 1, 1, -1])
    pairs = [
        (word(index), "one" if sign > 0 else "other")
        for index, sign in enumerate(signs)
    ] * 2
    model = svm.LinearSvm.fit(
        make_training_set(labelled(spark, pairs)), calibrate=False
    )
    intercept, *weights = (
        row.weight
        for row in model.parameters().where("label = 'one'").orderBy("term").collect()
    )
    objective = (
        np.dot(weights, weights) / 2
        + 2 * np.maximum(0, 1 - signs * (np.array(weights) + intercept)).sum()
    )
    assert (
        objective
        <= 1.05 * svm_lower_bound(np.vstack([np.eye(12)] * 2), np.tile(signs, 2)) + 0.01
    )


def word(number):
    return "".join(chr(97 + number // 26**exponent % 26) for exponent in (2, 1, 0))


@pytest.mark.parametrize("algorithm", ["RF", "XGB"])
def test_trees_distinguish_term_counts(spark, algorithm):
    texts = {
        "bolt " * count: label
        for count, label in {1: "a", 2: "b", 5: "a", 6: "b", 40: "a", 90: "b"}.items()
    }
    df = labelled(spark, list(texts.items()) * 20)
    assert (
        accuracy(
            TextModel(PROFILE, fit(algorithm, make_training_set(df))).predict(df)
        ).share
        == 1
    )


@pytest.mark.parametrize("algorithm", ["RF", "XGB"])
def test_trees_learn_feature_interaction_among_noise_terms(spark, algorithm):
    rng, pairs = random.Random(3), []
    # On its own, "steel" leaves both classes equally likely.
    for text, label in [
        ("bolt steel", "a"),
        ("steel", "b"),
        ("bolt", "b"),
        ("bolt", "b"),
        ("", "a"),
        ("", "a"),
    ] * 400:
        pairs.append((" ".join([text, *map(word, rng.sample(range(300), 2))]), label))
    model = TextModel(
        PROFILE, fit(algorithm, make_training_set(labelled(spark, pairs[:1_800])))
    )
    assert accuracy(model.predict(labelled(spark, pairs[1_800:]))).share > 0.98


@pytest.mark.parametrize("kind", [RandomForest, BoostedTrees])
def test_trees_can_use_hundreds_of_terms(spark, kind):
    labels = random.Random(4).choices("abc", k=900)
    separable_df = labelled(
        spark, [(word(index), label) for index, label in enumerate(labels)] * 4
    )
    assert (
        accuracy(
            TextModel(PROFILE, kind.fit(make_training_set(separable_df))).predict(
                separable_df
            )
        ).share
        > 0.99
    )


def test_bootstrap_sample_size_is_capped_at_max_examples(examples):
    nodes = RandomForest.fit(examples, max_examples=50, explained=True).nodes()
    assert_same_rows(
        nodes.groupBy("tree_no").agg(F.sum(F.size("members"))),
        [(tree, 50) for tree in range(1, 21)],
    )


def test_naive_bayes_matches_spark_ml(items, examples):
    vectors = with_count_vectors(
        PROFILE.documents(items),
        collect_ordered_terms(examples.vocabulary),
        "terms",
        "features",
    )
    indexed_df = vectors.withColumn("label", examples.class_index())
    spark_model = SparkNaiveBayes(smoothing=1e-10).fit(indexed_df)
    model = NaiveBayes.fit(examples)
    log_likelihoods = [
        row.log_likelihood
        for row in model.parameters().orderBy("label", "term").collect()
    ]
    np.testing.assert_allclose(log_likelihoods, spark_model.theta.toArray().ravel())
    np.testing.assert_allclose(model.log_priors, spark_model.pi.toArray())


def test_class_ties_are_broken_by_code_point_order(spark):
    tied_df = labelled(spark, [("bolt", "é"), ("bolt", "a"), ("bolt", "Z")])
    predictions = TextModel(
        PROFILE, NaiveBayes.fit(make_training_set(tied_df))
    ).predict(tied_df)
    assert_same_rows(
        predictions.select("predicted", "probability").distinct(), [("Z", 1 / 3)]
    )


def test_rejects_high_cardinality_labels(spark, items):
    with settings(spark, {base.MAX_CLASSES_SETTING: "100"}), pytest.raises(
        ValueError, match="distinct labels"
    ):
        make_training_set(items.withColumn("label", F.col("id").cast("string")))


def test_selects_first_classifier_on_accuracy_tie():
    comparison = Contest(
        n_features=1,
        n_train=180,
        n_test=20,
        n_correct={"RF": 16, "SVM": 18, "NB": 18, "XGB": 17},
    )
    assert (comparison.winner, comparison.accuracy("SVM").label) == ("SVM", "90.0%")


def svm_lower_bound(counts, signs):
    """Return the SVM dual objective, maximized by SMO steps on the maximal violating pair."""
    kernel = counts @ counts.T
    dual_coef = np.zeros(len(signs))
    upper = np.maximum(signs, 0)
    lower = np.minimum(signs, 0)
    residuals = signs.copy()
    while True:
        i = np.where(dual_coef < upper, residuals, -np.inf).argmax()
        j = np.where(dual_coef > lower, residuals, np.inf).argmin()
        if residuals[i] - residuals[j] < 1e-4:
            return dual_coef @ signs - dual_coef @ kernel @ dual_coef / 2
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        step = min(
            (residuals[i] - residuals[j]) / curvature,
            upper[i] - dual_coef[i],
            dual_coef[j] - lower[j],
        )
        dual_coef[[i, j]] += step, -step
        residuals -= step * (kernel[i] - kernel[j])


@pytest.mark.parametrize("query", [linear_svm_weights, resumed_svm_weights])
def test_svm_objective_is_within_five_percent_of_optimum(spark, data_dir, query):
    cleaner = TextCleaner(data_dir)
    items = load(data_dir, "labelled_items")
    pairs = [
        (cleaner.terms(item["item_description"]), item["category_l4"]) for item in items
    ]
    vocabulary = frequent(terms for terms, _ in pairs)
    pairs = [(terms, label) for terms, label in pairs if terms and label is not None]
    counts = np.array(
        [[terms.count(term) for term in vocabulary] for terms, _ in pairs], float
    )

    weights_by_category = defaultdict(dict)
    for row in records(query(spark, data_dir)):
        weights_by_category[row["category_l4"]][row["term"]] = row["weight"]
    assert weights_by_category.keys() == {label for _, label in pairs}
    for category, term_weights in weights_by_category.items():
        assert term_weights.keys() == {"", *vocabulary}
        weights = np.array([term_weights[term] for term in vocabulary])
        signs = np.array([1.0 if label == category else -1.0 for _, label in pairs])
        objective = (
            weights @ weights / 2
            + np.maximum(0, 1 - signs * (counts @ weights + term_weights[""])).sum()
        )
        assert objective <= 1.05 * svm_lower_bound(counts, signs) + 0.01
