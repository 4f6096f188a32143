"""End-to-end classifier tests: exact results for closed-form models, holdout accuracy for the rest."""

import math
from collections import Counter, defaultdict

import pytest

from spendsort.functions.numbers import format_percent
from spendsort.queries import classifiers
from tests import brute_force
from tests.brute_force import TextCleaner
from tests.support import assert_same_rows, load, records


def examples(data_dir, stemmed=False):
    """Map each example's ID to its category and its alphabetically sorted in-vocabulary terms."""
    cleaner = TextCleaner(data_dir)
    items = load(data_dir, "labelled_items")
    documents = [
        (cleaner.stems if stemmed else cleaner.terms)(item["item_description"])
        for item in items
    ]
    vocabulary = brute_force.frequent(documents, by_document=stemmed)
    return {
        item["item_id"]: (
            item["category_l4"],
            tuple(sorted(term for term in terms if term in vocabulary)),
        )
        for item, terms in zip(items, documents, strict=True)
        if item["category_l4"] is not None and (terms or stemmed)
    }


def majority_class_share(examples_by_id):
    return max(
        Counter(category for category, _ in examples_by_id.values()).values()
    ) / len(examples_by_id)


def reference_naive_bayes_predictions(
    rows, key_col, text_col, label_col, test_keys, cleaner
):
    documents = [
        (row[key_col], row[label_col], cleaner.terms(row[text_col])) for row in rows
    ]
    model = brute_force.NaiveBayes(
        [
            (terms, None if key in test_keys else label)
            for key, label, terms in documents
        ]
    )
    return [
        (key, label, key in test_keys, *reversed(model.predict(terms)))
        for key, label, terms in documents
        if terms and label is not None
    ]


def test_splits_keep_every_item(spark, data_dir):
    items = [
        (item["item_id"], item["category_l4"])
        for item in load(data_dir, "labelled_items")
    ]
    exact_df = classifiers.holdout_split(spark, data_dir)
    approx_df = classifiers.holdout_split_approx(spark, data_dir)
    for split_df in (exact_df, approx_df):
        assert_same_rows(
            split_df.where("is_test IS NOT NULL").select("item_id", "category_l4"),
            items,
        )
    n_test = math.ceil(len(items) / 10)
    assert exact_df.where("is_test").groupBy("n_test").count().collect() == [
        (n_test, n_test)
    ]
    assert abs(approx_df.where("is_test").count() - len(items) / 10) < math.sqrt(
        len(items)
    )


def test_naive_bayes_holdout(spark, data_dir):
    result = classifiers.naive_bayes_holdout(spark, data_dir).toArrow()
    test_keys = set(result.filter(result["is_test"])["item_id"].to_pylist())
    items = load(data_dir, "labelled_items")
    expected = reference_naive_bayes_predictions(
        items,
        "item_id",
        "item_description",
        "category_l4",
        test_keys,
        TextCleaner(data_dir),
    )
    assert len(test_keys) == math.ceil(len(expected) / 10)
    n_correct = sum(
        is_test and category == predicted
        for _, category, is_test, predicted, _ in expected
    )
    score = n_correct / len(test_keys), format_percent(n_correct, len(test_keys))
    assert_same_rows(result, [(*row, *score) for row in expected])


def test_classify_long_documents(spark, data_dir):
    result = classifiers.classify_long_documents(spark, data_dir).toArrow()
    test_keys = set(result.filter(result["is_test"])["doc_id"].to_pylist())
    expected = reference_naive_bayes_predictions(
        load(data_dir, "documents"),
        "doc_id",
        "text",
        "lang",
        test_keys,
        TextCleaner(data_dir),
    )
    assert len(test_keys) == math.ceil(len(expected) / 10)
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "query",
    [
        classifiers.random_forest_holdout,
        classifiers.linear_svm_holdout,
        classifiers.boosted_trees_holdout,
        classifiers.train_forest_stemmed,
    ],
)
def test_model_beats_majority_class_baseline_on_holdout(spark, larger_dir, query):
    expected = examples(larger_dir, stemmed=query is classifiers.train_forest_stemmed)
    rows = records(query(spark, larger_dir))
    assert sorted((row["item_id"], row["category_l4"]) for row in rows) == sorted(
        (i, expected[i][0]) for i in expected
    )

    test_rows = [row for row in rows if row["is_test"]]
    accuracy = sum(row["predicted"] == row["category_l4"] for row in test_rows) / len(
        test_rows
    )
    assert len(test_rows) == math.ceil(len(rows) / 10)
    assert accuracy > majority_class_share(expected) + 0.5
    assert all(row.get("accuracy", accuracy) == accuracy for row in rows)

    train_labels = {row["category_l4"] for row in rows if not row["is_test"]}
    predictions_by_terms = defaultdict(set)
    for row in rows:
        assert (
            row["predicted"] in train_labels
            and 1 / len(train_labels) <= row.get("probability", 1) <= 1
        )
        predictions_by_terms[expected[row["item_id"]][1]].add(
            (row["predicted"], row.get("probability"))
        )
    assert all(len(predictions) == 1 for predictions in predictions_by_terms.values())

    if query is classifiers.linear_svm_holdout:
        assert sum(row["probability"] for row in test_rows) / len(
            test_rows
        ) == pytest.approx(accuracy, abs=0.06)
