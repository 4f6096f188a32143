"""Run a training or scoring job as two logged steps.

Steps exchange data through the workspace. The second step reads only the first step's output from the
same run, never a stale matrix. A failure doesn't prevent the next step from running or the log from
being written. Results are published atomically, so later runs never see partial output.
"""

import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendsort.models.text_model import TextModel
from spendsort.operators import steps
from spendsort.operators.documents import TextProfile
from spendsort.operators.lookup import create_small_table
from spendsort.operators.metrics import CLASSIFIERS
from spendsort.operators.vocabulary import MIN_COUNT
from spendsort.plans.preparation import (
    SCORING_MATRIX,
    TRAINING_MATRIX,
    Features,
    TrainingMatrix,
    prepare_scoring,
    prepare_training,
)
from spendsort.plans.reports import RUN_METADATA_HEADERS, STEP_LOG_HEADERS
from spendsort.plans.scoring import PredictionLog, load_model
from spendsort.plans.training import MODEL, Contest, train_best
from spendsort.sources.catalog import NotStoredError, Version
from spendsort.sources.incremental import RunHistory
from spendsort.sources.workspace import Run, Workspace, now

logger = logging.getLogger(__name__)

_LOG_SCHEMA = (
    "run_id string, step_run_id string, step_id int, step_name string, start_time timestamp, end_time timestamp, "
    "error_text string, status string, n_rows long, run_date date, process string"
)


class StepOutcome(NamedTuple):
    """The status, timing and processed row count of one step."""

    step_run_id: str
    step_id: int
    step_name: str
    start_time: datetime
    end_time: datetime
    error_text: str
    status: str
    n_rows: int | None


def step_log(workspace: Workspace) -> RunHistory:
    """Return the log written by :func:`run_steps`."""
    return RunHistory(
        workspace.outputs,
        "step_log",
        STEP_LOG_HEADERS | RUN_METADATA_HEADERS | {"n_rows": "Rows"},
    )


def run_steps(
    run: Run,
    process: str,
    read_input: Callable[[], DataFrame],
    profile: TextProfile,
    *,
    model_name: str = MODEL,
    algorithms: Sequence[str] = CLASSIFIERS,
    batch_min_count: int = MIN_COUNT,
) -> list[StepOutcome]:
    """Preprocess, then train (process ``'Training'``) or predict (any other), and log both outcomes.

    ``read_input`` returns labelled items or transaction lines. It is called within the first step, so
    that unreadable input is logged like any other failure. Prediction ignores ``profile`` and uses
    the stored model's text preprocessing.
    """
    workspace = run.workspace
    matrix_name = f"{model_name}_{TRAINING_MATRIX if process == steps.TRAINING else SCORING_MATRIX}"

    def prepare_items() -> int:
        return (
            prepare_training(run, read_input(), profile, name=matrix_name)
            .read("matrix")
            .count()
        )

    def train() -> int:
        matrix = TrainingMatrix.load(_get_run_dataset(run, matrix_name))
        comparison = Contest.load(train_best(run, matrix, algorithms, name=model_name))
        return comparison.n_train + comparison.n_test

    @cache
    def get_model() -> TextModel:
        """Load the model once, so the same version is used to build and score the matrix."""
        return load_model(workspace, model_name).numbered()

    def prepare_lines() -> int:
        features = Features(get_model().profile, get_model().classifier.vocabulary)
        prepared = prepare_scoring(
            run,
            read_input(),
            features,
            batch_min_count=batch_min_count,
            name=matrix_name,
        )
        return prepared.read("matrix").count()

    def predict() -> int:
        matrix = _get_run_dataset(run, matrix_name).read("matrix")
        predictions = get_model().classifier.predict(matrix)
        output = predictions.withColumns(
            {"category_l4": F.col("predicted"), "run_date": F.lit(run.started.date())}
        )
        return PredictionLog(workspace).write(output, run.tags).count()

    if process == steps.TRAINING:
        step_functions = {
            steps.PREPROCESSING_STEP: prepare_items,
            steps.TRAINING_STEP: train,
        }
    else:
        step_functions = {
            steps.PREPROCESSING_STEP: prepare_lines,
            steps.PREDICT_STEP: predict,
        }
    outcomes = [
        _run_step(step_id, *step)
        for step_id, step in enumerate(step_functions.items(), start=1)
    ]

    rows = [(run.id, *outcome, run.started.date(), process) for outcome in outcomes]
    step_log(workspace).draft(
        create_small_table(workspace.spark, rows, _LOG_SCHEMA)
    ).publish(run.tags)
    return outcomes


def _run_step(step_id: int, name: str, step: Callable[[], int]) -> StepOutcome:
    start_time, n_rows = now(), None
    try:
        n_rows = step()
        error_text, status = steps.NO_ERROR, steps.FINISHED
    except Exception as error:
        error_text, status = f"{type(error).__name__}: {error}", steps.FAILED
        is_unexpected = not isinstance(error, NotStoredError)
        logger.warning(
            "Step %d (%s) failed. %s", step_id, name, error_text, exc_info=is_unexpected
        )
    return StepOutcome(
        str(uuid.uuid4()),
        step_id,
        name,
        start_time,
        max(start_time, now()),
        error_text,
        status,
        n_rows,
    )


def _get_run_dataset(run: Run, name: str) -> Version:
    version = run.workspace.datasets.newest(name)
    if version is None or version.tags["RunID"] != run.id:
        raise NotStoredError(
            f"Run {run.id} has not stored {name!r}: its preprocessing did not finish."
        )
    return version
