"""Evaluation metrics for classification and regression."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendsort.functions.numbers import format_percent
from spendsort.operators.quantiles import exact_median
from spendsort.session import materialize


@dataclass(frozen=True)
class Accuracy:
    """Classification accuracy, as counts of correct predictions and test rows."""

    n_correct: int
    n_test: int

    @property
    def share(self) -> float | None:
        return self.n_correct / self.n_test if self.n_test else None

    @property
    def label(self) -> str | None:
        return format_percent(self.n_correct, self.n_test) if self.n_test else None


@dataclass(frozen=True)
class RegressionScore:
    """R-squared (None if the labels are constant) and the exact median absolute error of ``n_rows`` predictions."""

    n_rows: int
    r2: float | None
    median_abs_error: float | None


def accuracy(predictions: DataFrame) -> Accuracy:
    """Compute the accuracy of ``predicted`` against ``label``."""
    return Accuracy(
        *predictions.agg(
            F.count_if(F.col("predicted") == F.col("label")), F.count("*")
        ).first()
    )


def compute_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count each (``label``, ``predicted``) pair, adding its fraction of the label's rows and the overall accuracy."""
    pair_counts = materialize(
        predictions.groupBy("label", "predicted").agg(F.count("*").alias("n_records"))
    )
    n_correct = F.when(
        F.col("predicted") == F.col("label"), F.col("n_records")
    ).otherwise(0)
    (overall_accuracy,) = pair_counts.agg(F.sum(n_correct) / F.sum("n_records")).first()
    label_total = F.sum("n_records").over(Window.partitionBy("label"))
    return pair_counts.withColumns(
        {
            "category_share": F.col("n_records") / label_total,
            "accuracy": F.lit(overall_accuracy).cast("double"),
        }
    )


def evaluate_regression(predictions: DataFrame) -> RegressionScore:
    """Compute regression metrics over the rows where both ``prediction`` and ``label`` are non-null."""
    errors = predictions.select(
        "label", F.abs(F.col("label") - F.col("prediction")).alias("error")
    )
    errors = materialize(errors.where(F.col("error").isNotNull()))
    unexplained_variance_ratio = F.try_divide(
        F.avg(F.col("error") * F.col("error")), F.var_pop("label")
    )
    n_rows, r2 = errors.agg(F.count("*"), 1 - unexplained_variance_ratio).first()
    return RegressionScore(n_rows, r2, exact_median(errors, "error", n_rows))
