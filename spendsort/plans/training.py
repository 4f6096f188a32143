"""Train classifiers, select the best model and store it."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendsort.models.base import Classifier, TrainingSet
from spendsort.models.naive_bayes import NaiveBayes, tally
from spendsort.models.svm import LinearSvm
from spendsort.models.text_model import ALGORITHMS, TextModel
from spendsort.operators.documents import TextProfile
from spendsort.operators.evaluation import Accuracy, accuracy
from spendsort.operators.lookup import create_small_table
from spendsort.operators.metrics import (
    ACCURACY,
    CLASSIFIERS,
    N_FEATURES,
    accuracy_metric_name,
)
from spendsort.operators.splits import Holdout, exact_holdout
from spendsort.plans.preparation import TrainingMatrix
from spendsort.session import map_concurrently, materialize
from spendsort.sources.catalog import Version
from spendsort.sources.workspace import Run

MODEL, SOLVER_STATE = "classifier", "solver_state"
TEST_SHARE, SEED = 0.1, 42


class TooFewExamplesError(ValueError):
    """Raised when there are too few labelled rows for a train/test split."""


@dataclass(frozen=True)
class Contest:
    """Model selection results for classifiers evaluated on the same train/test split."""

    n_features: int
    n_train: int
    n_test: int
    n_correct: Mapping[str, int]

    @classmethod
    def load(cls, version: Version) -> "Contest":
        return cls(**version.details["contest"])

    @property
    def winner(self) -> str:
        """The name of the most accurate classifier. Ties go to the first one listed."""
        return max(self.n_correct, key=self.n_correct.get)

    def accuracy(self, algorithm: str) -> Accuracy:
        return Accuracy(self.n_correct[algorithm], self.n_test)

    def standings(self, spark: SparkSession) -> DataFrame:
        """Return one row per classifier with the split sizes, its accuracy and an ``is_best`` flag."""
        sizes = (self.n_features, self.n_train, self.n_test)
        scores = ((name, self.accuracy(name)) for name in self.n_correct)
        return create_small_table(
            spark,
            [
                (
                    name,
                    *sizes,
                    score.n_correct,
                    score.share,
                    score.label,
                    name == self.winner,
                )
                for name, score in scores
            ],
            "model string, n_features long, n_train long, n_test long, "
            "n_correct long, accuracy double, accuracy_label string, is_best boolean",
        )


def split_examples(
    matrix: TrainingMatrix, test_share: float = TEST_SHARE, seed: int = SEED
) -> Holdout:
    """Return a train/test split of the matrix's labelled rows."""
    return exact_holdout(select_labelled_rows(matrix), matrix.key, test_share, seed)


def select_labelled_rows(matrix: TrainingMatrix) -> DataFrame:
    """Return the rows with a non-null ``category_l4``, renaming that column to ``label``."""
    return matrix.rows.withColumnRenamed("category_l4", "label").where(
        F.col("label").isNotNull()
    )


def train_best(
    run: Run,
    matrix: TrainingMatrix,
    algorithms: Sequence[str] = CLASSIFIERS,
    *,
    holdout: Holdout | None = None,
    settings: Mapping[str, Mapping[str, Any]] | None = None,
    name: str = MODEL,
    resume: bool = False,
) -> Version:
    """Fit the algorithms on one split, log their test accuracies and store the best model without refitting.

    ``settings`` passes arguments to an algorithm's ``fit``, as in ``{"XGB": {"stages": 200}}``. With ``resume``,
    the SVM warm-starts from its last stored state, and its new state is saved as a dataset even if it isn't selected.
    """
    examples = select_labelled_rows(matrix)
    holdout = holdout or split_examples(matrix)
    if not holdout.n_train or not holdout.n_test:
        raise TooFewExamplesError(
            f"{holdout.n_train + holdout.n_test} examples are too few to train and test on."
        )
    vocabulary = matrix.features.vocabulary
    training = TrainingSet.of(examples.where(~holdout.is_test), matrix.key, vocabulary)
    test = examples.where(holdout.is_test)

    def fit_and_evaluate(algorithm: str) -> tuple[Classifier, int]:
        warm_start = resume and algorithm == LinearSvm.algorithm
        fit = (
            partial(refit_svm, run, name=name)
            if warm_start
            else ALGORITHMS[algorithm].fit
        )
        classifier = fit(training, **(settings or {}).get(algorithm, {}))
        return classifier, accuracy(classifier.predict(test)).n_correct

    classifiers, n_correct = zip(
        *map_concurrently(run.workspace.spark, fit_and_evaluate, algorithms),
        strict=True,
    )
    comparison = Contest(
        vocabulary.n_rows,
        holdout.n_train,
        holdout.n_test,
        dict(zip(algorithms, n_correct, strict=True)),
    )
    best_accuracy = comparison.accuracy(comparison.winner).label
    accuracies = {
        accuracy_metric_name(algorithm): comparison.accuracy(algorithm).label
        for algorithm in algorithms
    }
    run.log({**accuracies, ACCURACY: best_accuracy})

    model = TextModel(
        matrix.features.profile, classifiers[algorithms.index(comparison.winner)]
    )
    tags = {**run.tags, "Best Model": comparison.winner, "Accuracy": best_accuracy}
    return model.publish(
        run.workspace.models.draft(name), tags, contest=asdict(comparison)
    )


def fit_naive_bayes(items: DataFrame, profile: TextProfile) -> TextModel:
    """Fit the vocabulary and naive Bayes on all labelled items in one pass, without building a matrix."""
    return TextModel(
        profile, NaiveBayes.from_tallies(count_terms_by_category(items, profile))
    )


def count_terms_by_category(
    items: DataFrame, profile: TextProfile, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the naive Bayes term counts of ``item_description`` by ``category_l4``."""
    if profile.counted_by != "cf":
        raise ValueError(
            f"Tallies count occurrences; train the {profile.name} profile from a matrix."
        )
    return tally(profile.documents(items.withColumnRenamed("category_l4", "label")), by)


def train_naive_bayes(
    run: Run, items: DataFrame, profile: TextProfile, name: str = MODEL
) -> Version:
    """Store the result of :func:`fit_naive_bayes` as a new model version."""
    model = fit_naive_bayes(items, profile)
    run.log({N_FEATURES: model.classifier.vocabulary.n_rows})
    return model.publish(run.workspace.models.draft(name), run.tags)


def naive_bayes_on_holdout(
    documents: DataFrame, key: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Fit naive Bayes on the training split and predict every example, flagging held-out rows with ``is_test``.

    Examples are the documents with a ``label`` and at least one term. All documents contribute to the vocabulary.
    """
    documents = materialize(documents)
    examples = documents.where(F.col("label").isNotNull() & (F.size("terms") > 0))
    is_test = exact_holdout(examples, [key], test_share, seed).is_test
    classifier = NaiveBayes.from_tallies(
        tally(documents.withColumn("label", F.when(~is_test, F.col("label"))))
    )
    return classifier.predict(examples).withColumn("is_test", is_test)


def refit_svm(
    run: Run, training: TrainingSet, name: str = MODEL, **options: Any
) -> LinearSvm:
    """Fit the SVM, warm-starting from the last solver state of model ``name`` if any, and store the new state."""
    draft = run.workspace.datasets.draft(f"{name}_{SOLVER_STATE}")
    initial_model = (
        LinearSvm.load(draft.previous, draft.previous.details)
        if draft.previous
        else None
    )
    model = LinearSvm.fit(training, start=initial_model, **options)
    draft.publish(run.tags, model.save(draft))
    return model
