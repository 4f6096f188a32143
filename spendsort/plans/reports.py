"""Write reports on past runs and detect changes in watched folders."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendsort.operators import listings
from spendsort.operators.metrics import metrics_by_run
from spendsort.operators.steps import reported_steps, run_date
from spendsort.session import materialize
from spendsort.sources.incremental import GroupedLog, RunHistory
from spendsort.sources.workspace import Run, Workspace

MANIFEST = "folder_manifest"

# Column-to-header mappings for the two status logs.
STEP_LOG_HEADERS = {
    "run_id": "Run ID",
    "step_run_id": "Step Run ID",
    "step_id": "Step ID",
    "step_name": "Step Name",
    "start_time": "Start Time (UTC)",
    "end_time": "End Time (UTC)",
    "error_text": "Error",
    "status": "Status",
}
NAMED_LOG_HEADERS = {
    "parent_run_id": "Parent Run ID",
    "run_name": "Run Name",
    "run_id": "Run ID",
    "step_id": "Step ID",
    "step_name": "Step Name",
    "start_time_utc": "Start Time (UTC)",
    "end_time_utc": "End Time (UTC)",
    "error_text": "Error",
    "status": "Status",
}
RUN_METADATA_HEADERS = {"run_date": "Run Date", "process": "Process"}


def step_report(workspace: Workspace) -> RunHistory:
    """Return the status log written by :func:`write_step_report`."""
    return RunHistory(
        workspace.outputs, "step_report", STEP_LOG_HEADERS | RUN_METADATA_HEADERS
    )


def named_step_report(workspace: Workspace) -> GroupedLog:
    """Return the status logs written by :func:`write_named_step_report`, with keys such as ``TrainingLogs``."""
    return GroupedLog(
        workspace.outputs,
        "named_step_report",
        key="log",
        folder="log",
        titles=NAMED_LOG_HEADERS,
    )


def metrics_report(workspace: Workspace) -> RunHistory:
    """Return the table written by :func:`write_metrics_report`."""
    return RunHistory(workspace.outputs, "run_metrics")


def write_step_report(run: Run, step_runs: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Log the reported steps with parsed timestamps, overwriting only these runs' rows. Returns the rows written."""
    rows = materialize(
        reported_steps(step_runs, job_runs).select(
            *STEP_LOG_HEADERS, *RUN_METADATA_HEADERS
        )
    )
    step_report(run.workspace).draft(rows).publish(run.tags)
    return rows


def write_named_step_report(
    run: Run, step_runs: DataFrame, job_runs: DataFrame
) -> DataFrame:
    """Log the reported steps with run names and raw timestamps, overwriting each process's previous log."""
    renames = {
        "run_id": "parent_run_id",
        "display_name": "run_name",
        "step_run_id": "run_id",
    }
    log_key = F.concat_ws("", "process", F.lit("Logs")).alias("log")
    rows = materialize(
        reported_steps(step_runs, job_runs)
        .withColumnsRenamed(renames)
        .select(*NAMED_LOG_HEADERS, log_key)
    )
    named_step_report(run.workspace).draft(rows).publish(run.tags)
    return rows.drop("log")


def write_metrics_report(
    run: Run, run_metrics: DataFrame, job_runs: DataFrame
) -> DataFrame:
    """Upsert one typed row of metrics per run. Returns the rows written."""
    run_dates = job_runs.select("run_id", run_date())
    rows = materialize(run_dates.join(metrics_by_run(run_metrics), "run_id", "right"))
    metrics_report(run.workspace).draft(rows).publish(run.tags)
    return rows


@contextmanager
def unhandled_changes(
    run: Run, polled: DataFrame, name: str = MANIFEST
) -> Iterator[DataFrame]:
    """Yield the new or modified files in these polls, marking them as processed only if the block succeeds.

    On success, each folder's latest listing is stored as a manifest. The next call uses it as its
    baseline, so callers only need to pass subsequent polls.
    """
    draft = run.workspace.datasets.draft(name)
    all_listings = (
        polled.unionByName(draft.previous.read()) if draft.previous else polled
    )
    polls = listings.number_polls(all_listings)
    draft.write("rows", listings.get_latest_listings(all_listings, polls))
    changes = listings.changes(all_listings, polls)
    yield listings.filter_to_polls(changes, polled) if draft.previous else changes
    draft.publish(run.tags)


def detect_changes(run: Run, polled: DataFrame, name: str = MANIFEST) -> DataFrame:
    """Return the :func:`unhandled_changes` and immediately mark them as processed."""
    with unhandled_changes(run, polled, name) as changes:
        return changes
