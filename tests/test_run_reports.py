"""Tests for run history reports against hand-computed results."""

import pytest

from spendsort.operators.lookup import create_small_table
from spendsort.operators.metrics import select_best_classifiers, metrics_by_run
from spendsort.sources.tables import SCHEMAS
from tests.support import assert_same_rows, at


def timestamp_at_hour(hour):
    return None if hour is None else f"2025-03-01T{hour:02d}:00:00Z"


def history(spark, runs):
    """Build the ``step_runs`` and ``job_runs`` DataFrames, with every step row duplicated.

    ``runs`` maps each run ID to ``(workspace, process, start hour, [(status, message) for each hour-long step])``.
    """
    steps = [
        (
            f"{run_id}-{9 - n}",
            run_id,
            timestamp_at_hour(start + n),
            timestamp_at_hour(start + n + 1),
            status,
            message and {"error": {"message": message}},
        )
        for run_id, (_, _, start, outcomes) in runs.items()
        for n, (status, message) in enumerate(outcomes)
    ]
    jobs = [
        (run_id, workspace, None, process, timestamp_at_hour(start))
        for run_id, (workspace, process, start, _) in runs.items()
    ]
    return create_small_table(
        spark, steps * 2, SCHEMAS["step_runs"]
    ), create_small_table(spark, jobs, SCHEMAS["job_runs"])


FINISHED_STATUS = ("Finished", None)


@pytest.mark.parametrize(
    "values, expected",
    [
        (["80.0%", "90.0%", "0.9", "85%"], ("SVM", 0.9, 4, 2)),
        (["nan%", None, "50%", "87,5%"], ("NB", 0.5, 1, 1)),
    ],
)
def test_selects_first_classifier_with_highest_accuracy(spark, values, expected):
    names = [f"{name} Accuracy" for name in ("RF", "SVM", "NB", "XGB")]
    metric_rows = [
        ("run", name, value, at("2025-03-01T00:00:00"))
        for name, value in zip(names, values, strict=True)
    ]
    metrics = metrics_by_run(
        create_small_table(spark, metric_rows * 2, SCHEMAS["run_metrics"])
    )
    assert_same_rows(select_best_classifiers(metrics), [("run", *expected)])
