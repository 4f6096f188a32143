"""Tests that random forests and boosted trees match reference trees built from a dense matrix."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from spendsort.models import base, forest_growth
from spendsort.models.boosting import BoostedTrees
from spendsort.models.forest import RandomForest
from spendsort.models.gini import sample_candidate_terms, right_child, term_priorities
from spendsort.operators.matrix import collect_ordered_terms
from spendsort.queries import classifiers
from tests import brute_force
from tests.support import assert_same_rows, records
from tests.test_classifier_queries import examples as known_examples
from tests.test_models import labelled, make_training_set, word


@pytest.fixture(scope="module")
def noisy(spark):
    """Training set with co-occurring and repeated terms, duplicate texts with conflicting labels, and empty texts."""
    rng = random.Random(5)
    labels = rng.choices("abcd", [5, 3, 2, 1], k=400)

    def sample_term(label):
        return word(int(rng.expovariate(0.2)) + ord(label) * 3 % 16)

    texts = [
        " ".join(sample_term(label) for _ in range(rng.randrange(7)))
        for label in labels
    ]
    return make_training_set(
        labelled(
            spark,
            [
                *zip(texts, labels, strict=True),
                *((word(1), label) for label in "ab" * 60),
            ],
        )
    )


def dense(examples):
    """Return the IDs, labels, dense term-count matrix and terms of a training set."""
    rows = examples.rows.orderBy("id").collect()
    terms = collect_ordered_terms(examples.vocabulary)
    counts = np.zeros((len(rows), len(terms)), int)
    for i, row in enumerate(rows):
        counts[i, row.term_ids] = row.term_counts
    return (
        [row.id for row in rows],
        np.array([row.label for row in rows]),
        counts,
        terms,
    )


def load_dense_items(data_dir):
    examples_by_id = known_examples(data_dir)
    terms = list(brute_force.train_item_model(data_dir).vocabulary)
    counts = np.array(
        [
            [item_terms.count(term) for term in terms]
            for _, item_terms in examples_by_id.values()
        ]
    )
    return (
        list(examples_by_id),
        np.array([label for label, _ in examples_by_id.values()], object),
        counts,
        terms,
    )


def build_reference_forest(nodes, roots, ids, labels, counts, terms):
    """Return the node rows of a reference forest grown on the bootstrap samples recovered from the given leaves."""
    samples = defaultdict(list)
    index_by_id = {key: i for i, key in enumerate(ids)}
    _, labels = np.unique(labels, return_inverse=True)
    for tree, *_, members in nodes:
        samples[tree] += [index_by_id[key] for key in members or ()]

    def compute_purity(rows):
        return (np.bincount(labels[rows]) ** 2).sum() / len(rows)

    reference_nodes, stack = [], [
        (tree, root, root, np.array(samples[tree]))
        for tree, root in enumerate(roots, 1)
    ]
    assert all(len(rows) == len(ids) for *_, rows in stack)
    while stack:
        tree, root, node, rows = stack.pop()
        varying_ids = np.flatnonzero(np.ptp(counts[rows], axis=0))
        node_ids = np.array([node])
        if not len(varying_ids) or not np.ptp(labels[rows]):
            reference_nodes.append(
                (tree, node ^ root, *[None] * 5, sorted(ids[row] for row in rows))
            )
            continue
        candidate_ids = np.intersect1d(
            varying_ids, sample_candidate_terms(node_ids, len(terms))
        ).tolist() or [varying_ids[term_priorities(node_ids, varying_ids).argmin()]]
        splits = []
        for term_id in candidate_ids:
            values = np.unique(counts[rows, term_id])
            for threshold in (values[:-1] + values[1:]) // 2:
                is_right = counts[rows, term_id] > threshold
                splits.append(
                    (
                        -(
                            compute_purity(rows[is_right])
                            + compute_purity(rows[~is_right])
                        ),
                        term_id,
                        int(threshold),
                    )
                )
        _, term_id, threshold = min(splits)
        is_right = counts[rows, term_id] > threshold
        right_node = int(right_child(node_ids)[0])
        candidates = [terms[i] for i in candidate_ids]
        reference_nodes.append(
            (
                tree,
                node ^ root,
                terms[term_id],
                threshold,
                node + 1 ^ root,
                right_node ^ root,
                candidates,
                None,
            )
        )
        stack += [
            (tree, root, node + 1, rows[~is_right]),
            (tree, root, right_node, rows[is_right]),
        ]
    return reference_nodes


def assert_splits_minimize_loss(nodes, n_rounds, labels, counts, terms):
    """Check each tree node against all possible splits of its rows and return the final class probabilities."""
    nodes_by_key = {tuple(row[:3]): tuple(row[3:]) for row in nodes}
    classes = sorted(set(labels))
    splits = [
        (term_id, count)
        for term_id in range(len(terms))
        for count in np.unique(counts[:, term_id])[:-1]
    ]
    split_masks = np.array(
        [counts[:, term_id] > count for term_id, count in splits], float
    ).reshape(-1, len(labels))
    scores = np.zeros((len(classes), len(labels)))
    n_visited = 0

    def softmax():
        return np.exp(scores) / np.exp(scores).sum(axis=0)

    for round_no in range(1, n_rounds + 1):
        for class_index, (label, p) in enumerate(zip(classes, softmax(), strict=True)):
            stack = [(1, np.ones(len(labels), bool))]
            while stack:
                (node, row_mask), n_visited = stack.pop(), n_visited + 1
                term, threshold, value, size = nodes_by_key[round_no, label, node]
                derivatives = (
                    np.array([p - (labels == label), 2 * p * (1 - p)]) * row_mask
                )
                g, h = derivatives.sum(axis=1)

                def compute_gains(masks, tolerance):
                    g_right, h_right = derivatives @ masks.T
                    gain = (
                        g_right**2 / (h_right + 1)
                        + (g - g_right) ** 2 / (h - h_right + 1)
                        - g**2 / (h + 1)
                    )
                    return np.where(
                        (np.minimum(h_right, h - h_right) >= 1 + tolerance)
                        & (node < 64),
                        gain,
                        0,
                    )

                best_gain = compute_gains(split_masks, 1e-9).max(initial=0)
                assert size == row_mask.sum()
                if term is None:
                    assert best_gain < 1e-5 and value == pytest.approx(
                        -0.3 * g / (h + 1), abs=1e-8
                    )
                    scores[class_index, row_mask] += value
                else:
                    is_right = counts[:, terms.index(term)] > threshold
                    assert (
                        value is None
                        and 0 < compute_gains(is_right, -1e-9) >= best_gain - 1e-7
                    )
                    stack += [
                        (2 * node, row_mask & ~is_right),
                        (2 * node + 1, row_mask & is_right),
                    ]
    assert n_visited == len(nodes)
    return softmax()


def test_node_samples_sqrt_n_terms_uniformly():
    samples = sample_candidate_terms(np.arange(6_000), 30)
    assert samples.shape == (6_000, 5) and (np.diff(samples) > 0).all()
    assert all(
        abs(count - 1_000) < 4 * math.sqrt(1_000)
        for count in Counter(samples.ravel()).values()
    )


@pytest.mark.parametrize("task_examples", [100, 10_000])
def test_forest_matches_reference_regardless_of_task_size(
    noisy, monkeypatch, task_examples
):
    monkeypatch.setattr(forest_growth, "_FIRST_STRETCH", 3)
    forest = RandomForest.fit(
        noisy, trees=3, task_examples=task_examples, explained=True
    )
    nodes = forest.nodes().selectExpr("* EXCEPT (members)", "members.id").collect()
    assert_same_rows(nodes, build_reference_forest(nodes, forest.roots, *dense(noisy)))


def test_tree_routes_training_examples_to_their_leaves_with_and_without_broadcasts(
    noisy, request
):
    forest = RandomForest.fit(noisy, trees=1, explained=True)
    predictions = forest.predict(noisy.rows).toArrow()
    predictions_by_id = {
        row["id"]: (row["predicted"], row["probability"])
        for row in predictions.to_pylist()
    }
    prior = np.array(list(forest.class_sizes.values())) / forest.n_examples
    for leaf in forest.leaves.rows.collect():
        votes = (
            np.bincount(leaf.labels, leaf.shares, len(prior))
            + (1 - sum(leaf.shares)) * prior
        )
        expected = forest.classes[votes.argmax()], pytest.approx(votes.max())
        assert all(predictions_by_id[key] == expected for (key,) in leaf.members)
    request.getfixturevalue("without_broadcasts")
    assert_same_rows(forest.predict(noisy.rows), predictions)


def test_random_forest_model(spark, data_dir):
    nodes = [
        tuple(row.values())
        for row in records(classifiers.random_forest_model(spark, data_dir))
    ]
    roots = right_child(right_child(np.array([42])) + np.arange(20)).tolist()
    assert_same_rows(
        nodes, build_reference_forest(nodes, roots, *load_dense_items(data_dir))
    )


def test_multi_partition_boosting_minimizes_loss_and_matches_reference_predictions(
    noisy, monkeypatch
):
    single_partition_model = BoostedTrees.fit(noisy, stages=7)
    monkeypatch.setattr(base, "MAX_TASK_EXAMPLES", 150)
    model, (ids, *dense_data) = BoostedTrees.fit(noisy, stages=7), dense(noisy)
    assert (
        noisy.n_partitions == 4
        and model.trees.to_pylist() == single_partition_model.trees.to_pylist()
    )
    probabilities = assert_splits_minimize_loss(
        model.nodes().collect(), 7, *dense_data
    ).T
    expected = [
        (ids[i], model.classes[row.argmax()], float(row.max()))
        for i, row in enumerate(probabilities)
    ]
    assert_same_rows(
        model.predict(noisy.rows).select("id", "predicted", "probability"), expected
    )


def test_table_backed_histograms_produce_same_trees(noisy, request):
    expected = BoostedTrees.fit(noisy, stages=2).trees.to_pylist()
    request.getfixturevalue("without_broadcasts")
    assert BoostedTrees.fit(noisy, stages=2).trees.to_pylist() == expected


def test_softmax_boosting_model(spark, data_dir):
    nodes = classifiers.softmax_boosting_model(spark, data_dir).collect()
    assert_splits_minimize_loss(nodes, 100, *load_dense_items(data_dir)[1:])
