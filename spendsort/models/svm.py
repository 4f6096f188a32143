"""One-vs-rest linear support vector machines with calibrated probabilities.

Spark ML's ``LinearSVC`` fits one class at a time, takes hundreds of passes per class, and outputs no
probabilities. This implementation shares each pass over the data across all classes and needs only a few dozen.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendsort.functions.arrays import number_array, string_array
from spendsort.models.base import Classifier, TrainingSet
from spendsort.models.blocks import as_matrix
from spendsort.models.hinge import BEST, TRIAL, HingeOptimizer, Trial
from spendsort.models.scores import batched_scores, predict_from_scores
from spendsort.models.term_vectors import (
    NOTHING_LEFT_OUT,
    Vectors,
    term_vectors,
    with_weights,
)
from spendsort.operators.lookup import create_small_table
from spendsort.operators.splits import stable_holdout

MAX_PASSES = 10_000
TOLERANCE = 0.045

_CALIBRATION_SHARE = 0.2
_CALIBRATION_SEED = 7
_CALIBRATION_TOLERANCE = 0.5
_SHARPNESS_GRID = np.geomspace(0.1, 20, 48)


class NotConvergedError(RuntimeError):
    """Raised when the weights can't be certified as near-optimal. No model is produced."""


class BinarySvmProblem(NamedTuple):
    """The one-vs-rest problem for ``label`` and its optimizer, excluding examples in the ``left_out`` fold."""

    search: HingeOptimizer
    label: int
    left_out: int


@dataclass(frozen=True)
class LinearSvm(Classifier):
    """One-vs-rest linear SVM that stores each term's per-class ``weights`` in the vocabulary table.

    Probabilities are the softmax of the margins scaled by ``sharpness``. To support warm starts, the model also
    stores the calibration SVMs' weights (``rough_weights``) and each optimizer's final intercept and temperature.
    """

    algorithm = "SVM"

    intercepts: Sequence[float]
    sharpness: float
    searches: Sequence[Sequence[float]]
    n_passes: int

    @classmethod
    def fit(
        cls,
        examples: TrainingSet,
        cost: float = 1.0,
        tolerance: float = TOLERANCE,
        calibrate: bool = True,
        max_passes: int = MAX_PASSES,
        start: "LinearSvm | None" = None,
    ) -> "LinearSvm":
        """Minimize each class's ``|w|^2 / 2 + cost * hinge loss`` over all examples, to within ``tolerance``.

        Raises :class:`NotConvergedError` if convergence isn't certified within ``max_passes``. Margins on
        training examples are overconfident, so ``calibrate`` fits a second set of SVMs with a looser tolerance
        and a 20% holdout, then calibrates on that holdout.

        Pass a previous model as ``start`` to warm-start, which saves passes under the same convergence criterion.
        Terms and classes are matched by name, so either may have been added or removed since that fit.
        """
        n_classes = len(examples.classes)
        fit_configs = [(tolerance, NOTHING_LEFT_OUT), (_CALIBRATION_TOLERANCE, 1)][
            : 1 + calibrate
        ]
        problems = [
            BinarySvmProblem(
                HingeOptimizer(size, examples.n_examples - size, fit_tolerance),
                label,
                holdout_fold,
            )
            for fit_tolerance, holdout_fold in fit_configs
            for label, size in enumerate(examples.class_sizes.values())
        ]
        is_holdout = stable_holdout(examples.key, _CALIBRATION_SHARE, _CALIBRATION_SEED)
        matrix_df = examples.rows.select(
            *examples.key,
            examples.class_index().alias("label"),
            "term_ids",
            "term_counts",
        )
        train_df = examples.dealt(matrix_df).withColumn(
            "reserved", is_holdout.cast("int")
        )
        train_df = train_df.withColumnsRenamed(
            {"term_ids": "features", "term_counts": "counts"}
        )
        with term_vectors(train_df, len(problems), examples.vocabulary) as vectors:
            if start:
                vectors.start_from(start._hand_over(problems, examples))
            n_passes = solve(vectors, problems, cost, max_passes)
            vocab = with_weights(examples.vocabulary, vectors.by_term(), len(problems))

        optimizer_states = [
            [optimizer.intercept[BEST].item(), optimizer.temperature]
            for optimizer, _, _ in problems
        ]
        intercepts = [intercept for intercept, _ in optimizer_states]
        slice_starts = {"weights": 1, "rough_weights": n_classes + 1}
        weight_cols = {
            name: F.slice("weights", slice_start, n_classes)
            for name, slice_start in slice_starts.items()
        }
        vocab = replace(vocab, rows=vocab.rows.withColumns(weight_cols))
        sharpness = 1.0
        if calibrate:
            calibration_vocab = replace(
                vocab, rows=vocab.rows.withColumn("weights", F.col("rough_weights"))
            )
            sharpness = _calibrate(
                batched_scores(
                    matrix_df.where(is_holdout),
                    calibration_vocab,
                    intercepts[n_classes:],
                )
            )
        return cls(
            examples.class_sizes,
            vocab,
            intercepts[:n_classes],
            sharpness,
            optimizer_states,
            n_passes,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        scaled_weights = F.transform("weights", lambda weight: weight * self.sharpness)
        weights = replace(
            self.vocabulary,
            rows=self.vocabulary.rows.withColumn("weights", scaled_weights),
        )
        intercepts = [intercept * self.sharpness for intercept in self.intercepts]
        return predict_from_scores(
            batched_scores(df, weights, intercepts), self.classes
        )

    def parameters(self) -> DataFrame:
        """Return one ``weight`` per class (``label``) and term. The empty term ``''`` denotes the intercept."""
        weights_df = self.vocabulary.rows.select("term", "weights")
        intercepts_df = create_small_table(
            weights_df.sparkSession,
            [("", self.intercepts)],
            "term string, weights array<double>",
        )
        exploded_df = weights_df.union(intercepts_df).select(
            "term", F.posexplode("weights").alias("index", "weight")
        )
        return exploded_df.select(
            string_array(self.classes)[F.col("index")].alias("label"), "term", "weight"
        )

    def _hand_over(
        self, problems: Sequence[BinarySvmProblem], examples: TrainingSet
    ) -> DataFrame:
        """Warm-start the optimizers of the problems that this model also solved, and return their weights."""
        old_labels = {name: label for label, name in enumerate(self.classes)}
        old_to_new = [-1] * len(self.searches)
        for svm_id, (optimizer, label, holdout_fold) in enumerate(problems):
            old_svm_id = old_labels.get(examples.classes[label], len(old_to_new))
            old_svm_id += len(old_labels) * (holdout_fold != NOTHING_LEFT_OUT)
            if old_svm_id < len(old_to_new):
                optimizer.resume(*self.searches[old_svm_id])
                old_to_new[old_svm_id] = svm_id
        exploded_weights = F.posexplode(F.concat("weights", "rough_weights")).alias(
            "earlier", "weight"
        )
        new_ids_df = examples.vocabulary.select("term", "term_id").for_join
        weights_df = (
            self.vocabulary.rows.drop("term_id")
            .join(new_ids_df, "term")
            .select("term_id", exploded_weights)
        )
        machine_col = number_array(old_to_new, "int")[F.col("earlier")].alias("machine")
        return weights_df.select(machine_col, "term_id", "weight").where(
            F.col("machine") >= 0
        )


def solve(
    vectors: Vectors, problems: Sequence[BinarySvmProblem], cost: float, max_passes: int
) -> int:
    """Run every optimizer to convergence, sharing each pass among up to ``vectors.capacity`` problems.

    Returns the maximum number of passes taken by any problem.
    """
    pending = {svm_id: problem.search for svm_id, problem in enumerate(problems)}
    n_passes = Counter()
    while active := dict(islice(pending.items(), vectors.capacity)):
        if any(n_passes[svm_id] >= max_passes for svm_id in active):
            message = f"{len(pending)} support vector machines have not converged after {max_passes} passes."
            raise NotConvergedError(message)
        n_passes.update(active.keys())
        trials = [
            Trial(
                svm_id,
                *problems[svm_id][1:],
                cost,
                optimizer.temperature,
                optimizer.intercept[TRIAL, 0],
            )
            for svm_id, optimizer in active.items()
        ]
        vectors.step(trials, active)
        for svm_id, optimizer in active.items():
            if optimizer.converged:
                vectors.retire(svm_id)
                del pending[svm_id]
    return max(n_passes.values())


def _calibrate(scored_df: DataFrame) -> float:
    """Return the sharpness (softmax inverse temperature) that minimizes the Brier score on the holdout set.

    Log loss would let a few mislabelled examples make every prediction underconfident. As in Platt (1999), the
    targets are smoothed slightly, so that a few examples correct by chance can't drive the sharpness to infinity.
    """

    def evaluate_grid(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = as_matrix(batch["scores"])
            label_indices = (np.arange(len(batch)), batch["label"].to_numpy())
            margins = margins - margins.max(axis=1, keepdims=True)
            sums = []
            for sharpness in _SHARPNESS_GRID:
                exp_margins = np.exp(sharpness * margins)
                probabilities = exp_margins / exp_margins.sum(axis=1, keepdims=True)
                sums.append(
                    (
                        sharpness,
                        (probabilities**2).sum(),
                        probabilities[label_indices].sum(),
                        len(batch),
                    )
                )
            yield pa.record_batch(
                list(np.array(sums).T), ["sharpness", "squares", "own", "n"]
            )

    schema = "sharpness double, squares double, own double, n double"
    partial_sums_df = scored_df.select("label", "scores").mapInArrow(
        evaluate_grid, schema
    )
    error = F.sum("squares") - 2 * F.sum("own") * (F.sum("n") + 1) / (F.sum("n") + 2)
    errors = dict(sorted(partial_sums_df.groupBy("sharpness").agg(error).collect()))
    return min(errors, key=errors.get, default=1.0)
