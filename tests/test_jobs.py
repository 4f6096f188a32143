"""Tests for batch job outputs, logging, reruns and failure handling."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spendsort.plans import reports
from spendsort.plans.ingestion import register_dataset
from spendsort.plans.preparation import prepare_scoring
from spendsort.plans.scoring import PREDICTIONS, PredictionLog, score_runs
from spendsort.plans.steps import run_steps
from spendsort.plans.training import MODEL, Contest, train_best, train_naive_bayes
from spendsort.queries import files_sql, runs, runs_sql, text_sql
from spendsort.queries.inputs import build_training_matrix
from spendsort.sources.catalog import NotStoredError
from spendsort.sources.tables import read_profile, read_table
from tests.brute_force import TextCleaner
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    load,
    records,
    run_sql,
)


@pytest.fixture
def table(spark, odd_dir):
    return lambda name: read_table(spark, odd_dir, name)


def header(folder):
    with next(Path(folder).rglob("part-*.csv")).open(
        encoding="utf-8", newline=""
    ) as file:
        return next(csv.reader(file))


def test_logs_every_step_of_three_runs(spark, data_dir):
    cleaner = TextCleaner(data_dir)
    n_lines = len(load(data_dir, "scoring_items"))
    items = load(data_dir, "labelled_items")
    labels = [
        item["category_l4"] for item in items if cleaner.terms(item["item_description"])
    ]
    log = (
        runs.run_steps_with_log(spark, data_dir).orderBy("run_no", "step_id").toArrow()
    )
    assert_same_rows(
        log.select(["run_no", "step_id", "process", "step_name", "status", "n_rows"]),
        [
            (1, 1, "Inference", "Data Preprocessing", "Failed", None),
            (1, 2, "Inference", "Predict", "Failed", None),
            (2, 1, "Training", "Data Preprocessing", "Finished", len(labels)),
            (
                2,
                2,
                "Training",
                "Training",
                "Finished",
                len(labels) - labels.count(None),
            ),
            (3, 1, "Inference", "Data Preprocessing", "Finished", n_lines),
            (3, 2, "Inference", "Predict", "Finished", n_lines),
        ],
    )
    assert [text == "No error" for text in log["error_text"].to_pylist()] == [
        False
    ] * 2 + [True] * 4
    timestamps = [
        row[name] for row in log.to_pylist() for name in ("start_time", "end_time")
    ]
    assert timestamps == sorted(timestamps)


def test_failed_run_does_not_reuse_stale_matrix_or_store_results(
    spark, workspace, table, odd_dir
):
    def run_process(process, table_name):
        outcomes = run_steps(
            workspace.start_run(),
            process,
            lambda: table(table_name),
            profile,
            algorithms=["NB"],
        )
        return [outcome.status for outcome in outcomes]

    profile = read_profile(spark, odd_dir)
    assert (
        run_process("Training", "labelled_items")
        + run_process("Inference", "scoring_items")
        == ["Finished"] * 4
    )
    assert (
        run_process("Training", "job_runs") + run_process("Inference", "job_runs")
        == ["Failed"] * 4
    )
    assert (
        workspace.models.version(MODEL).number,
        workspace.outputs.version(PREDICTIONS).number,
    ) == (1, 1)


def test_scoring_from_stored_matrix_matches_direct_scoring(spark, run, table, odd_dir):
    profile = read_profile(spark, odd_dir)
    train_naive_bayes(run, table("labelled_items"), profile)
    direct_df = score_runs(run, table("scoring_items"), table("job_runs"))
    run_steps(run, "Inference", lambda: table("scoring_items"), profile)
    assert_same_rows(
        PredictionLog(run.workspace).latest().drop("run_date"),
        direct_df.drop("run_date"),
    )
    assert run.workspace.outputs.version(PREDICTIONS).number == 2


def test_training_logs_all_accuracies_and_tags_best_model(run, odd_dir):
    version = train_best(
        run,
        build_training_matrix(run, odd_dir),
        ["NB", "XGB"],
        settings={"XGB": {"stages": 2}},
    )
    selection = Contest.load(version)
    best_accuracy = selection.accuracy(selection.winner).label
    assert version.tags == {
        "RunID": run.id,
        "algorithm": selection.winner,
        "Best Model": selection.winner,
        "Accuracy": best_accuracy,
    }
    assert {
        row["metric_name"]: row["metric_value"]
        for row in records(run.workspace.metrics())
    } == {
        "Number of features": str(selection.n_features),
        "NB Accuracy": selection.accuracy("NB").label,
        "XGB Accuracy": selection.accuracy("XGB").label,
        "Accuracy": best_accuracy,
    }


def test_prepare_scoring_reports_drift_per_batch(run, table, odd_dir):
    prepared = prepare_scoring(
        run, table("scoring_items"), build_training_matrix(run, odd_dir).features
    )
    assert_matches_sql(prepared.read("drift"), odd_dir, text_sql.VOCABULARY_DRIFT)


def test_scoring_requires_stored_model(run, table):
    with pytest.raises(NotStoredError, match=MODEL):
        score_runs(run, table("scoring_items"), table("job_runs"))


def test_predictions_have_csv_headers_and_are_filterable_by_run_or_date(
    spark, run, table, odd_dir
):
    train_naive_bayes(run, table("labelled_items"), read_profile(spark, odd_dir))
    predictions_df = score_runs(run, table("scoring_items"), table("job_runs"))
    log = PredictionLog(run.workspace)
    assert_same_rows(log.history(), predictions_df)
    assert_same_rows(
        log.history(run_id="no/such=run"),
        predictions_df.where("run_id = 'no/such=run'"),
    )
    assert_same_rows(
        log.history(run_date=date(2025, 1, 1)),
        predictions_df.where("run_id IN ('r1', 'r2')"),
    )
    (latest_path,) = run.workspace.outputs.version(PREDICTIONS).paths("latest")
    assert header(latest_path)[:3] == ["Transaction ID", "Probability", "Category L4"]


def test_invalid_files_and_records_are_quarantined_with_reason(run, table):
    rejects_df = register_dataset(
        run, "training", table("landed_files"), "Tabular", "training/"
    ).read("rejects")
    assert_same_rows(
        rejects_df.select(
            F.substring_index("file_path", "/", -1), "record_no", "problem", "fields"
        ),
        [
            ("unlisted.csv", 0, "unknown_encoding", None),
            ("not_utf8.csv", 0, "undecodable", None),
            ("not_ascii.csv", 0, "undecodable", None),
            ("no_label.csv", 0, "missing_column", ["Item_Description"]),
            ("empty.csv", 0, "missing_column", []),
            ("return.csv", 2, "wrong_field_count", [""]),
            ("return.csv", 3, "wrong_field_count", [" "]),
        ],
    )


def test_rejects_unsupported_dataset_kind(run, table):
    with pytest.raises(ValueError, match="kind"):
        register_dataset(run, "files", table("landed_files"), "tabular")
    assert run.workspace.datasets.newest("files") is None


def test_approximate_duration_percentiles_are_within_rank_tolerance(spark, data_dir):
    durations_sql = f"""{runs_sql.WITH_STEPS}
        SELECT date_trunc('month', start_time AT TIME ZONE 'UTC')::DATE, step_name,
            list_sort(list((epoch_us(end_time) - epoch_us(start_time)) / 1e6))
        FROM reported WHERE status = 'Finished' AND end_time >= start_time GROUP BY ALL ORDER BY ALL"""
    estimates = sorted(runs.step_durations_approx(spark, data_dir).collect())
    for row, exact in zip(
        estimates, run_sql(data_dir, durations_sql).to_pylist(), strict=True
    ):
        month, step_name, seconds = exact.values()
        assert row[:3] == (month, step_name, len(seconds))
        for quantile, estimate in ((0.5, row.median_seconds), (0.95, row.p95_seconds)):
            low, high = (
                seconds[int((quantile + error) * len(seconds))]
                for error in (-0.01, 0.01)
            )
            assert low <= estimate <= high


def test_report_rerun_overwrites_only_that_runs_rows(run, table):
    initial_df = reports.write_step_report(run, table("step_runs"), table("job_runs"))
    rerun_df = reports.write_step_report(
        run, table("step_runs").where("step_run_id = 'r1-c'"), table("job_runs")
    )
    assert_same_rows(
        reports.step_report(run.workspace).read(),
        initial_df.where("run_id <> 'r1'").union(rerun_df),
    )
    folder, _ = run.workspace.outputs.version("step_report").paths()
    assert header(folder)[:8] == list(reports.STEP_LOG_HEADERS.values())

    for _ in range(2):
        metrics_df = reports.write_metrics_report(
            run, table("run_metrics"), table("job_runs")
        )
    assert_same_rows(reports.metrics_report(run.workspace).read(), metrics_df)


def test_each_process_has_its_own_named_log(run, table, odd_dir):
    log = reports.named_step_report(run.workspace)
    reports.write_named_step_report(run, table("step_runs"), table("job_runs"))
    assert_matches_sql(log.read().drop("log"), odd_dir, runs_sql.NAMED_STEP_REPORT)
    reports.write_named_step_report(
        run, table("step_runs"), table("job_runs").where("run_id = 't2'")
    )
    assert {row.parent_run_id for row in log.read_group("TrainingLogs").collect()} == {
        "t2"
    }
    assert {row.parent_run_id for row in log.read_group("InferenceLogs").collect()} == {
        "r1",
        "r3",
    }


def test_incremental_change_detection_matches_single_batch(run, table, odd_dir):
    is_early = F.col("polled_at") < at("2025-01-01T02:00:00")
    early_df = reports.detect_changes(run, table("folder_listings").where(is_early))
    late_df = reports.detect_changes(run, table("folder_listings").where(~is_early))
    assert_matches_sql(early_df.union(late_df), odd_dir, files_sql.CHANGED_FILES)
