"""Classifier training and evaluation queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendsort.functions.times import utc_period_start
from spendsort.models.base import Classifier, TrainingSet
from spendsort.models.pairwise import PairwiseSvm
from spendsort.models.replay import backtest_retraining
from spendsort.models.svm import LinearSvm
from spendsort.models.text_model import ALGORITHMS, TextModel
from spendsort.operators.documents import filter_non_empty
from spendsort.operators.evaluation import accuracy, compute_confusion_matrix
from spendsort.operators.splits import exact_holdout, stable_holdout
from spendsort.plans import training
from spendsort.plans.preparation import TrainingMatrix, prepare_training
from spendsort.plans.training import SEED, TEST_SHARE, Contest
from spendsort.queries.inputs import build_training_matrix
from spendsort.session import materialize
from spendsort.sources.landed import get_current_files, parse_csv_files
from spendsort.sources.records import filter_valid_records
from spendsort.sources.tables import read_profile, read_spread, read_table
from spendsort.sources.workspace import Run

_HOLDOUT_COLUMNS = ("item_id", "category_l4", "is_test", "predicted")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 10% of the labelled items, rounded up, to the test set."""
    items = read_table(spark, data_dir, "labelled_items")
    holdout = exact_holdout(items, ["item_id"], TEST_SHARE, SEED)
    n_test = F.lit(holdout.n_test).cast("long").alias("n_test")
    return items.select(
        "item_id", "category_l4", holdout.is_test.alias("is_test"), n_test
    )


def holdout_split_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign about 10% of the labelled items to the test set; assignments stay stable as items are added."""
    is_test = stable_holdout(["item_id"], TEST_SHARE, SEED).alias("is_test")
    return read_table(spark, data_dir, "labelled_items").select(
        "item_id", "category_l4", is_test
    )


def train_best_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the four classifiers on the same split, save the most accurate and return the metrics for each."""
    run = Run.scratch(spark)
    return Contest.load(
        training.train_best(run, build_training_matrix(run, data_dir))
    ).standings(spark)


def random_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 20-tree random forest and score the train and test sets with the saved model."""
    return _train_and_predict(spark, data_dir, "RF").select(
        *_HOLDOUT_COLUMNS, "probability"
    )


def linear_svm_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train calibrated linear SVMs and score the train and test sets with the saved model."""
    return _train_and_predict(spark, data_dir, "SVM").select(
        *_HOLDOUT_COLUMNS, "probability"
    )


def boosted_trees_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees and score the train and test sets with the saved model."""
    return _train_and_predict(spark, data_dir, "XGB").select(
        *_HOLDOUT_COLUMNS, "probability"
    )


def train_forest_stemmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a 20-tree random forest on stems; return train and test predictions with the test accuracy."""
    return _train_and_predict(spark, data_dir, "RF", "stemmed").select(
        *_HOLDOUT_COLUMNS, "accuracy"
    )


def linear_svm_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-vs-rest term weights per category, fitted on all examples; the term ``''`` is the intercept."""
    matrix = build_training_matrix(Run.scratch(spark), data_dir)
    examples = TrainingSet.of(
        training.select_labelled_rows(matrix), matrix.key, matrix.features.vocabulary
    )
    return (
        LinearSvm.fit(examples, calibrate=False)
        .parameters()
        .withColumnRenamed("label", "category_l4")
    )


def resumed_svm_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term weights per category after a full refit, warm-started from a saved fit excluding the latest month.

    ``n_passes`` counts the passes of the refit, and ``n_earlier_passes`` those of the initial fit
    (null if the initial fit had no examples).
    """
    run = Run.scratch(spark)
    profile = read_profile(spark, data_dir)
    items = read_spread(spark, data_dir, "labelled_items")
    month = utc_period_start("added_at", "month")
    (latest_month,) = (
        read_table(spark, data_dir, "labelled_items").agg(F.max(month)).first()
    )

    def refit(training_items: DataFrame) -> LinearSvm:
        matrix = TrainingMatrix.load(prepare_training(run, training_items, profile))
        examples = TrainingSet.of(
            training.select_labelled_rows(matrix),
            matrix.key,
            matrix.features.vocabulary,
        )
        return training.refit_svm(run, examples, calibrate=False)

    earlier_items = items.where(month < F.lit(latest_month))
    has_examples = not filter_non_empty(
        profile.documents(earlier_items.dropna(subset="category_l4"))
    ).isEmpty()
    n_earlier_passes = refit(earlier_items).n_passes if has_examples else None
    model = refit(items)
    pass_columns = {
        "n_passes": F.lit(model.n_passes),
        "n_earlier_passes": F.lit(n_earlier_passes).cast("int"),
    }
    return (
        model.parameters()
        .withColumnRenamed("label", "category_l4")
        .withColumns(pass_columns)
    )


def softmax_boosting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on all examples for 100 rounds with softmax loss, and return the saved model's nodes."""
    return (
        _fit_and_reload_classifier(spark, data_dir, "XGB")
        .nodes()
        .withColumnRenamed("label", "category_l4")
    )


def random_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save 20 trees on full bootstrap samples, and return their splits, candidate terms and leaves."""
    nodes = _fit_and_reload_classifier(
        spark, data_dir, "RF", max_examples=None, explained=True
    ).nodes()
    return nodes.withColumn("item_ids", F.col("members.item_id")).drop("members")


def pairwise_svm_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one-vs-one SVMs, and return all margins and probabilities for the train and test sets."""
    predictions = _train_and_predict(
        spark, data_dir, "PSVM", predict=PairwiseSvm.explain
    )
    return predictions.select(
        *_HOLDOUT_COLUMNS[:3],
        "decisions",
        "pair_probabilities",
        "probabilities",
        "predicted",
    )


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priors and term likelihoods of naive Bayes fitted on all labelled items."""
    model = training.fit_naive_bayes(
        read_spread(spark, data_dir, "labelled_items"), read_profile(spark, data_dir)
    )
    return model.classifier.parameters().withColumnRenamed("label", "category_l4")


def naive_bayes_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes on 90% of the examples; return train and test predictions with the test accuracy."""
    items = (
        read_spread(spark, data_dir, "labelled_items")
        .drop("added_at")
        .withColumnRenamed("category_l4", "label")
    )
    documents = read_profile(spark, data_dir).documents(items)
    predictions = materialize(training.naive_bayes_on_holdout(documents, "item_id"))
    score = accuracy(predictions.where("is_test"))
    return predictions.withColumnRenamed("label", "category_l4").select(
        *_HOLDOUT_COLUMNS,
        "probability",
        F.lit(score.share).cast("double").alias("accuracy"),
        F.lit(score.label).cast("string").alias("accuracy_label"),
    )


def classify_long_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of full documents using naive Bayes with no vocabulary size limit."""
    texts = read_spread(spark, data_dir, "documents").withColumnRenamed("lang", "label")
    predictions = training.naive_bayes_on_holdout(
        read_profile(spark, data_dir).documents(texts, "text"), "doc_id"
    )
    return predictions.select(
        "doc_id", F.col("label").alias("lang"), "is_test", "predicted", "probability"
    )


def accuracy_by_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest naive Bayes by retraining at the start of each month and measuring accuracy on that month's items."""
    items = read_spread(spark, data_dir, "labelled_items").select(
        "item_id",
        "item_description",
        F.col("category_l4").alias("label"),
        utc_period_start("added_at", "month").alias("period"),
    )
    return backtest_retraining(
        read_profile(spark, data_dir).documents(items)
    ).withColumnRenamed("period", "month_start")


def category_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive Bayes on the separately landed training files and return the confusion matrix."""
    model = training.fit_naive_bayes(
        read_spread(spark, data_dir, "labelled_items"), read_profile(spark, data_dir)
    )
    files = get_current_files(read_spread(spark, data_dir, "landed_files"))
    records = filter_valid_records(parse_csv_files(files, "training/"))
    labelled = records.select(
        "file_id", "record_no", "item_description", F.col("category_l4").alias("label")
    )
    return compute_confusion_matrix(
        model.predict(labelled.dropna(subset="label"))
    ).withColumnRenamed("label", "category_l4")


def _fit_and_reload_classifier(
    spark: SparkSession, data_dir: str, algorithm: str, **settings: object
) -> Classifier:
    run = Run.scratch(spark)
    matrix = build_training_matrix(run, data_dir)
    examples = TrainingSet.of(
        training.select_labelled_rows(matrix), matrix.key, matrix.features.vocabulary
    )
    model = TextModel(
        matrix.features.profile, ALGORITHMS[algorithm].fit(examples, **settings)
    )
    return TextModel.load(
        model.publish(run.workspace.models.draft(training.MODEL), run.tags)
    ).classifier


def _train_and_predict(
    spark: SparkSession,
    data_dir: str,
    algorithm: str,
    profile: str = "whitespace",
    predict: Callable | None = None,
) -> DataFrame:
    run = Run.scratch(spark)
    matrix = build_training_matrix(run, data_dir, profile)
    holdout = training.split_examples(matrix)
    model_version = training.train_best(run, matrix, [algorithm], holdout=holdout)
    predict = predict or ALGORITHMS[algorithm].predict
    predictions = predict(
        TextModel.load(model_version).classifier, training.select_labelled_rows(matrix)
    )
    test_accuracy = Contest.load(model_version).accuracy(algorithm).share
    result = predictions.withColumns(
        {"is_test": holdout.is_test, "accuracy": F.lit(test_accuracy)}
    )
    return result.withColumnRenamed("label", "category_l4")
