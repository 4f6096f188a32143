"""Classify transaction lines and store the predictions."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendsort.functions.arrays import string_array, remove_terms
from spendsort.models.text_model import TextModel
from spendsort.operators.batches import BatchTerms
from spendsort.operators.lookup import lookup, measure_table
from spendsort.operators.steps import run_date
from spendsort.operators.vocabulary import MIN_COUNT
from spendsort.plans.training import MODEL
from spendsort.session import cached
from spendsort.sources.catalog import Version
from spendsort.sources.incremental import RunHistory
from spendsort.sources.workspace import Run, Workspace

PREDICTIONS = "predictions"
LINE_COLUMNS = ("line_id", "run_id", "transaction_id", "item_description")

# Column headers for prediction files.
PREDICTION_HEADERS = {
    "transaction_id": "Transaction ID",
    "probability": "Probability",
    "category_l4": "Category L4",
    "line_id": "Line ID",
    "run_id": "Run ID",
    "run_date": "Run Date",
}


class PredictionLog:
    """CSV prediction store with a snapshot of the latest write and a history deduplicated by run."""

    def __init__(self, workspace: Workspace, name: str = PREDICTIONS):
        self._catalog = workspace.outputs
        self._name = name
        self._history = RunHistory(workspace.outputs, name, PREDICTION_HEADERS)

    def write(
        self,
        predictions: DataFrame,
        tags: Mapping[str, str] | None = None,
        details: Sequence[str] = ("line_id",),
        rejects: DataFrame | None = None,
    ) -> DataFrame:
        """Atomically overwrite the latest snapshot and these runs' history, and return the rows written.

        ``details`` lists the columns to write besides transaction ID, probability, category, run ID and run date.
        ``rejects`` holds input that could not be scored and is stored alongside the predictions.
        """
        columns = [
            "transaction_id",
            "probability",
            "category_l4",
            *details,
            "run_id",
            "run_date",
        ]
        with cached(predictions.select(*columns)) as rows:
            draft = self._history.draft(rows).write(
                "latest", rows, format="csv", titles=PREDICTION_HEADERS
            )
        if rejects is not None:
            draft.write("rejects", rejects)
        return draft.publish(tags).read("latest")

    def latest(self) -> DataFrame:
        """Return the predictions from the latest write."""
        return self._catalog.version(self._name).read("latest")

    def rejects(self) -> DataFrame:
        """Return the rejected input from the latest write, provided that write included ``rejects``."""
        return self._catalog.version(self._name).read("rejects")

    def latest_folder(self) -> str:
        """Return the directory of the latest CSV files, for use by external tools."""
        return self._catalog.version(self._name).paths("latest")[0]

    def history(
        self, run_id: str | None = None, run_date: date | None = None
    ) -> DataFrame:
        """Return the prediction history, optionally filtered by run ID or run start date."""
        return self._history.read(run_id, run_date)


def load_model(
    workspace: Workspace, name: str = MODEL, number: int | None = None
) -> TextModel:
    """Load a stored model, the latest version by default. Raises ``NotStoredError`` if there is none."""
    return TextModel.load(workspace.models.version(name, number))


def predict_lines(model: TextModel, lines: DataFrame) -> DataFrame:
    """Score each line independently, replacing ``item_description`` with ``category_l4`` and ``probability``."""
    return model.predict(lines).withColumnRenamed("predicted", "category_l4")


def predict_batches(
    model: TextModel,
    lines: DataFrame,
    batch: str = "run_id",
    key: str = "line_id",
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Score like :func:`predict_lines`, using only the terms that reach ``min_count`` in the line's batch."""
    documents = model.profile.documents(lines, reused=min_count > 1)
    batches = BatchTerms.count(
        documents, batch, key, model.profile.counted_by, min_count
    )
    pruned = batches.pruned(model.classifier.vocabulary)
    return model.classifier.predict(pruned).withColumnRenamed(
        "predicted", "category_l4"
    )


def measure_threshold_effect(
    model: TextModel, lines: DataFrame, min_count: int = MIN_COUNT
) -> DataFrame:
    """Measure how the batch frequency threshold affects each run's predictions.

    Returns ``n_lines``, ``n_pruned`` (lines that lose an in-vocabulary term) and ``n_changed`` (lines whose
    category changes). Only lines with rare terms can change, so only those are scored, with and without them.
    """
    documents = model.profile.documents(
        lines.select("line_id", "run_id", "item_description"), reused=True
    )
    batches = BatchTerms.count(
        documents, "run_id", "line_id", model.profile.counted_by, min_count
    )
    variants = F.array(
        F.col("terms"), remove_terms(F.col("terms"), F.col("rare_terms"))
    )
    affected = documents.join(
        batches.rare_terms(model.classifier.vocabulary).for_join, ["line_id", "run_id"]
    )
    scored = model.classifier.predict(
        affected.select(
            "run_id", "line_id", F.posexplode(variants).alias("no", "terms")
        )
    )

    class_index = F.array_position(
        string_array(model.classifier.classes), F.col("predicted")
    )
    effects = scored.groupBy("run_id", "line_id").agg(
        (F.min("n_known") < F.max("n_known")).alias("pruned"),
        (F.min(class_index) < F.max(class_index)).alias("changed"),
    )
    combined = effects.unionByName(
        lines.select("run_id", F.lit(True).alias("is_line")), allowMissingColumns=True
    )
    return combined.groupBy("run_id").agg(
        F.count_if("is_line").alias("n_lines"),
        F.count_if("pruned").alias("n_pruned"),
        F.count_if("changed").alias("n_changed"),
    )


def with_run_dates(rows: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Add each run's start date as ``run_date``; null for unknown runs."""
    return lookup(
        rows, measure_table(job_runs.select("run_id", run_date())), ["run_id"]
    )


def score_runs(
    run: Run,
    lines: DataFrame,
    job_runs: DataFrame,
    *,
    model_name: str = MODEL,
    batch_min_count: int = MIN_COUNT
) -> DataFrame:
    """Score every run's lines with the latest stored model, and write them to the :class:`PredictionLog`."""
    model = load_model(run.workspace, model_name)
    predictions = predict_batches(
        model, lines.select(*LINE_COLUMNS), min_count=batch_min_count
    )
    return PredictionLog(run.workspace).write(
        with_run_dates(predictions, job_runs), run.tags
    )


def write_predictions(run: Run, predictions: DataFrame, name: str) -> Version:
    """Write predictions as CSV, overwriting the previous output of that name without keeping a history."""
    return (
        run.workspace.outputs.draft(name)
        .write("rows", predictions, format="csv", titles=PREDICTION_HEADERS)
        .publish(run.tags)
    )
