"""Reports on run metrics that were logged as strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendsort.functions.arrays import string_array
from spendsort.functions.numbers import parse_metric

# Names used in logged metrics. Classifiers are listed in tie-breaking order.
CLASSIFIERS = ("RF", "SVM", "NB", "XGB")
N_FEATURES = "Number of features"
ACCURACY = "Accuracy"
R2 = "R2 Score"
MEDIAN_ABS_ERROR = "MAE"


def accuracy_metric_name(classifier: str) -> str:
    """Return the name of a classifier's accuracy metric in runs that compare several classifiers."""
    return f"{classifier} {ACCURACY}"


_ACCURACY_COLUMNS = {
    accuracy_metric_name(name): f"{name.lower()}_accuracy" for name in CLASSIFIERS
}
_METRIC_COLUMNS = {
    N_FEATURES: "n_features",
    **_ACCURACY_COLUMNS,
    ACCURACY: "accuracy",
    R2: "r2",
    MEDIAN_ABS_ERROR: "median_abs_error",
}


def metrics_by_run(run_metrics: DataFrame) -> DataFrame:
    """Pivot to one row per run with each metric's latest parseable value, taking the maximum on timestamp ties."""
    parsed = run_metrics.withColumn("value", parse_metric(F.col("metric_value")))
    entry = F.when(F.col("value").isNotNull(), F.struct("logged_at", "value"))
    return parsed.groupBy("run_id").agg(
        *(
            F.max(F.when(F.col("metric_name") == name, entry))["value"].alias(alias)
            for name, alias in _METRIC_COLUMNS.items()
        )
    )


def select_best_classifiers(metrics_df: DataFrame) -> DataFrame:
    """Select each run's most accurate classifier from :func:`metrics_by_run` output, skipping runs that logged none."""
    accuracies = F.array(*_ACCURACY_COLUMNS.values())
    best_accuracy = F.col("accuracy")
    return (
        metrics_df.withColumn("accuracy", F.array_max(accuracies))
        .where(best_accuracy.isNotNull())
        .select(
            "run_id",
            F.element_at(
                string_array(CLASSIFIERS),
                F.array_position(accuracies, best_accuracy).cast("int"),
            ).alias("best_model"),
            "accuracy",
            F.size(F.array_compact(accuracies)).cast("long").alias("n_candidates"),
            F.size(F.filter(accuracies, lambda value: value == best_accuracy))
            .cast("long")
            .alias("n_tied"),
        )
    )
