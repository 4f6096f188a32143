"""Tests that streaming results match batch results regardless of micro-batch boundaries, restarts and replays."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spendsort.plans.preparation import store_vocabulary
from spendsort.plans.training import MODEL, train_naive_bayes
from spendsort.queries import streams_sql
from spendsort.sources import incremental
from spendsort.sources.tables import read_profile, read_table, stream_files
from spendsort.streaming import monitoring, scoring
from tests import brute_force
from tests.support import assert_same_rows, run_sql

N_BATCHES = 3


@pytest.fixture(autouse=True)
def fold_often(monkeypatch):
    monkeypatch.setattr(incremental, "FOLD_EVERY", 2)


@pytest.fixture
def profile(spark, odd_dir):
    return read_profile(spark, odd_dir)


@pytest.fixture
def trained(spark, run, odd_dir, profile):
    train_naive_bayes(run, read_table(spark, odd_dir, "labelled_items"), profile)


@pytest.fixture
def deliver(spark, odd_dir, tmp_path, workspace):
    """Stream a table one file at a time, with decreasing modification times, restarting the job for each file.

    Each batch's commit file is deleted to simulate a crash just before the commit, so Spark replays the batch.
    """

    def run_with_replay(table, job, *args, batches=None, **kwargs):
        source_table = pq.read_table(f"{odd_dir}/{table}.parquet")
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        batches = batches or [
            range(batch_id, len(source_table), N_BATCHES)
            for batch_id in range(N_BATCHES)
        ]
        for batch_id, row_indices in enumerate(batches):
            pq.write_table(
                source_table.take(list(row_indices)), input_dir / f"{batch_id}.parquet"
            )
            os.utime(input_dir / f"{batch_id}.parquet", (0, 1.7e9 - batch_id * 1e7))
            job(
                stream_files(spark, str(input_dir), table), workspace, *args, **kwargs
            ).awaitTermination()
            (commit_file,) = Path(workspace.root).glob(f"streams/*/commits/{batch_id}")
            commit_file.unlink()
            commit_file.with_name(f".{batch_id}.crc").unlink(missing_ok=True)
            replay_query = job(
                stream_files(spark, str(input_dir), table), workspace, *args, **kwargs
            )
            replay_query.awaitTermination()
            assert replay_query.recentProgress[0].batchId == batch_id

    return run_with_replay


def assert_result(df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert_same_rows(df.select(expected.column_names), expected)


@pytest.mark.usefixtures("trained")
def test_each_line_is_scored_exactly_once(deliver, workspace, odd_dir):
    deliver("scoring_items", scoring.score_lines)
    history_df = scoring.line_history(workspace)
    assert_result(history_df, odd_dir, streams_sql.SCORE_STREAM)
    assert_same_rows(
        scoring.latest_lines(workspace), history_df.where(f"batch_no = {N_BATCHES}")
    )


@pytest.mark.usefixtures("trained")
def test_stream_with_new_checkpoint_raises_instead_of_skipping_rows(
    spark, workspace, odd_dir
):
    previous_tags = {
        "stream": scoring.LINE_PREDICTIONS,
        "query": "one whose checkpoint is lost",
        "batch": "0",
    }
    workspace.outputs.draft(scoring.LINE_PREDICTIONS).publish(previous_tags)
    lines_df = stream_files(spark, f"{odd_dir}/scoring_items.parquet", "scoring_items")
    with pytest.raises(Exception, match="under another checkpoint"):
        scoring.score_lines(lines_df, workspace).awaitTermination()


@pytest.mark.usefixtures("trained")
def test_upsert_keeps_latest_prediction_per_transaction(deliver, workspace, odd_dir):
    deliver("scoring_items", scoring.upsert_categories)
    assert_result(
        scoring.current_categories(workspace),
        odd_dir,
        streams_sql.UPSERT_LATEST_PREDICTIONS,
    )


@pytest.mark.usefixtures("trained")
@pytest.mark.parametrize("newest_first", [False, True])
def test_rewritten_file_replaces_its_predictions(
    deliver, workspace, odd_dir, newest_first
):
    current_ids = {file["file_id"] for file in brute_force.get_current_files(odd_dir)}
    ids = pq.read_table(f"{odd_dir}/landed_files.parquet")["file_id"].to_pylist()
    new, old = (
        [i for i, file_id in enumerate(ids) if (file_id in current_ids) == is_current]
        for is_current in (True, False)
    )
    batches = [old, new[::2], new[1::2]]
    deliver(
        "landed_files",
        scoring.score_files,
        batches=batches[::-1] if newest_first else batches,
    )
    columns = [
        "file_path",
        "record_no",
        "file_id",
        "transaction_id",
        "probability",
        "category_l4",
    ]
    assert_same_rows(
        scoring.current_file_predictions(workspace).select(columns),
        brute_force.file_predictions(odd_dir),
    )


def test_term_frequencies(deliver, workspace, odd_dir, profile):
    deliver("labelled_items", monitoring.track_terms, profile)
    assert_result(
        monitoring.current_vocabulary(workspace), odd_dir, streams_sql.VOCABULARY_STREAM
    )


def test_unseen_terms(spark, deliver, run, odd_dir, profile):
    store_vocabulary(run, read_table(spark, odd_dir, "labelled_items"), profile)
    deliver("scoring_items", monitoring.track_coverage)
    assert_result(
        monitoring.daily_unseen_terms(run.workspace),
        odd_dir,
        streams_sql.UNSEEN_TERMS_STREAM,
    )


def test_file_manifest(deliver, workspace, odd_dir):
    deliver("folder_listings", monitoring.track_files)
    assert_result(
        monitoring.current_manifest(workspace),
        odd_dir,
        streams_sql.FILE_MANIFEST_STREAM,
    )
    assert workspace.outputs.version(monitoring.FILE_MANIFEST).number == N_BATCHES


def test_step_report(spark, deliver, workspace, odd_dir):
    deliver("step_runs", monitoring.track_steps)
    report_df = monitoring.current_step_report(
        workspace, read_table(spark, odd_dir, "job_runs")
    )
    assert_result(report_df, odd_dir, streams_sql.STEP_REPORT_STREAM)
