"""Shared setup helpers that build and save the inputs several queries depend on."""

from pyspark.sql import SparkSession

from spendsort.plans.preparation import TrainingMatrix, prepare_training
from spendsort.plans.training import train_naive_bayes
from spendsort.sources.tables import read_profile, read_spread
from spendsort.sources.workspace import Run


def build_training_matrix(
    run: Run, data_dir: str, profile: str = "whitespace", max_terms: int | None = None
) -> TrainingMatrix:
    """Build the training matrix for all labelled items and read it back from the run's workspace."""
    spark = run.workspace.spark
    items = read_spread(spark, data_dir, "labelled_items")
    text_profile = read_profile(spark, data_dir, profile)
    return TrainingMatrix.load(
        prepare_training(run, items, text_profile, max_terms=max_terms)
    )


def create_run_with_naive_bayes(spark: SparkSession, data_dir: str) -> Run:
    """Create a run in a new workspace with a saved naive Bayes model fitted on all labelled items."""
    run = Run.scratch(spark)
    train_naive_bayes(
        run,
        read_spread(spark, data_dir, "labelled_items"),
        read_profile(spark, data_dir),
    )
    return run
