"""Queries for run logging and for reporting on the steps and metrics of past runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendsort.functions.arrays import string_array
from spendsort.operators import metrics, steps
from spendsort.plans import reports
from spendsort.plans.steps import run_steps, step_log
from spendsort.sources.tables import read_profile, read_spread, read_table
from spendsort.sources.workspace import Run, Workspace


def run_steps_with_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run inference, training and inference again in a new workspace, and return the step log for all three runs.

    Both steps of the first run fail because no model exists yet. The failures are logged and don't block later runs.
    """
    workspace = Workspace.scratch(spark)
    profile = read_profile(spark, data_dir)
    run_ids = []
    for process in (steps.INFERENCE, steps.TRAINING, steps.INFERENCE):
        run = workspace.start_run()
        table = "labelled_items" if process == steps.TRAINING else "scoring_items"
        run_steps(
            run,
            process,
            partial(read_spread, spark, data_dir, table),
            profile,
            algorithms=["NB"],
        )
        run_ids.append(run.id)
    run_no = (
        F.array_position(string_array(run_ids), F.col("run_id"))
        .cast("int")
        .alias("run_no")
    )
    columns = [
        "step_id",
        "process",
        "step_name",
        "status",
        "n_rows",
        "error_text",
        "start_time",
        "end_time",
    ]
    return step_log(workspace).read().select(run_no, *columns)


def step_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the status log of every run, with parsed timestamps and error messages."""
    return reports.write_step_report(
        Run.scratch(spark), *_read_steps_and_runs(spark, data_dir)
    ).drop("process")


def named_step_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one status log per process, with run names and raw timestamps."""
    return reports.write_named_step_report(
        Run.scratch(spark), *_read_steps_and_runs(spark, data_dir)
    )


def number_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each run's steps, including those omitted from the status log, and add step counts and durations."""
    return steps.number_steps(
        steps.typed_steps(read_table(spark, data_dir, "step_runs"))
    )


def step_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count and most frequent error message per workspace and step."""
    return steps.failure_summary(
        steps.reported_steps(*_read_steps_and_runs(spark, data_dir))
    )


def step_durations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate duration percentiles per step and month."""
    return steps.monthly_durations(
        steps.reported_steps(*_read_steps_and_runs(spark, data_dir))
    )


def model_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each scoring run to the training run that produced the latest model as of the scoring run's start."""
    return steps.model_lineage(*_read_steps_and_runs(spark, data_dir))


def run_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logged metrics as one typed row per run."""
    run_metrics = read_table(spark, data_dir, "run_metrics")
    job_runs = read_table(spark, data_dir, "job_runs")
    return reports.write_metrics_report(Run.scratch(spark), run_metrics, job_runs)


def best_model_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier with the highest logged accuracy for each past training run."""
    return metrics.select_best_classifiers(
        metrics.metrics_by_run(read_table(spark, data_dir, "run_metrics"))
    )


def _read_steps_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "step_runs"), read_table(
        spark, data_dir, "job_runs"
    )
