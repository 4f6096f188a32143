"""Feature scaling and linear regression queries."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendsort.functions.arrays import array_to_columns, number_array
from spendsort.functions.numbers import finite_or_null
from spendsort.models.regression import LinearModel
from spendsort.operators.evaluation import evaluate_regression
from spendsort.operators.lookup import create_small_table
from spendsort.operators.ordering import zip_rows
from spendsort.plans import regression
from spendsort.plans.regression import FEATURE_TABLE, REGRESSION, TARGET_TABLE
from spendsort.sources.tables import FEATURES, read_spread, read_table
from spendsort.sources.workspace import Run

ERROR_PERCENTILES = (50, 90, 99)


def stage_regression_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the raw vectors, with named columns, and their labels as versioned tables, and read them back."""
    run = Run.scratch(spark)
    vectors = read_table(spark, data_dir, "feature_vectors")
    labels = read_table(spark, data_dir, "vector_labels")
    regression.stage_tables(run, vectors, labels, len(FEATURES))
    datasets = run.workspace.datasets
    n_labels = datasets.version(TARGET_TABLE).read().count()
    return (
        datasets.version(FEATURE_TABLE)
        .read()
        .withColumn("n_labels", F.lit(n_labels).cast("long"))
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale every feature to [0, 1], write the table as CSV and read it back."""
    return regression.scale_features(
        Run.scratch(spark), read_spread(spark, data_dir, "feature_rows")
    ).read()


def train_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale features, fit on 75% of the rows and save the model; return all predictions with the test metrics."""
    run = Run.scratch(spark)
    scaled = regression.scale_features(
        run, read_spread(spark, data_dir, "feature_rows")
    )
    result = regression.train_regression(
        run, scaled, read_table(spark, data_dir, "target_rows")
    )
    return result.predictions.withColumns(
        {
            "n_test": F.lit(result.score.n_rows).cast("long"),
            "r2": F.lit(result.score.r2).cast("double"),
            "median_abs_error": F.lit(result.score.median_abs_error).cast("double"),
        }
    )


def least_squares_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a regression fitted on all scaled examples, with each feature's min and max."""
    model, _ = _fit_regression(spark, data_dir)
    rows = [
        (name, weight, *model.bounds[name], model.n_examples)
        for name, weight in model.coefficients.items()
    ]
    return create_small_table(
        spark,
        [*rows, ("intercept", model.intercept, None, None, model.n_examples)],
        "feature string, coefficient double, min_value double, max_value double, n_examples long",
    )


def zip_vectors_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join feature vectors to their labels by row position, since the tables share no join key."""
    vectors = read_table(spark, data_dir, "feature_vectors").select(
        "vector_id", F.array_size("feats").alias("n_feats")
    )
    pairs = zip_rows(
        vectors, read_table(spark, data_dir, "vector_labels"), "vector_id", "entry_id"
    )
    return pairs.select("row_no", "vector_id", "entry_id", "n_feats", "label")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regression model's R-squared and exact median absolute error on new observations."""
    model, _ = _fit_regression(spark, data_dir)
    predictions = _read_vectors_as_columns(spark, data_dir).select(
        "vector_id", model.predict().alias("prediction")
    )
    labels = read_table(spark, data_dir, "vector_labels").withColumn(
        "label", finite_or_null("label")
    )
    score = evaluate_regression(zip_rows(predictions, labels, "vector_id", "entry_id"))
    return create_small_table(
        spark, [astuple(score)], "n_pairs long, r2 double, median_abs_error double"
    )


def score_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new feature vectors with the saved regression model, and flag those outside its training range."""
    run = Run.scratch(spark)
    fitted_model, _ = _fit_regression(spark, data_dir)
    fitted_model.publish(run.workspace.models.draft(REGRESSION), run.tags)
    model = LinearModel.load(run.workspace.models.version(REGRESSION))
    scored = _read_vectors_as_columns(spark, data_dir).withColumn(
        "prediction", model.predict()
    )
    out_of_range = F.when(F.col("prediction").isNotNull(), model.out_of_range())
    return scored.select("vector_id", "prediction", out_of_range.alias("out_of_range"))


def median_error_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper percentiles of the regression's absolute error in one pass."""
    model, examples = _fit_regression(spark, data_dir)
    abs_error = F.abs(F.col("label") - model.predict_scaled())
    estimates = F.percentile_approx(
        abs_error, [percent / 100 for percent in ERROR_PERCENTILES], 10_000
    )
    summary = examples.agg(
        estimates.alias("estimates"), F.count("*").alias("n_examples")
    )
    percentiles = summary.select(
        "*",
        F.posexplode(number_array(ERROR_PERCENTILES, "int")).alias(
            "at", "percentile_no"
        ),
    )
    return percentiles.select(
        "percentile_no", F.get("estimates", "at").alias("abs_error"), "n_examples"
    )


def _fit_regression(
    spark: SparkSession, data_dir: str
) -> tuple[LinearModel, DataFrame]:
    features = read_spread(spark, data_dir, "feature_rows")
    return regression.fit_on_all(features, read_table(spark, data_dir, "target_rows"))


def _read_vectors_as_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_vectors").select(
        "vector_id", *array_to_columns("feats", len(FEATURES))
    )
