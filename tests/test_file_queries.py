"""Test jobs that read raw files against brute-force reference implementations."""

import json
from collections import Counter
from datetime import datetime

from spendsort.queries import classifiers, files
from tests import brute_force
from tests.brute_force import TextCleaner, read_ingested_records
from tests.support import assert_same_rows, load


def test_ingest_training_files(spark, data_dir):
    expected = [
        (file["file_path"], record_no, *values)
        for file, record_no, values in read_ingested_records(data_dir, "training")
    ]
    assert_same_rows(files.ingest_training_files(spark, data_dir), expected)


def test_ingest_scoring_files(spark, data_dir):
    expected = [
        (file["file_path"], record_no, *values)
        for file, record_no, values in read_ingested_records(data_dir, "scoring")
    ]
    assert_same_rows(files.ingest_scoring_files(spark, data_dir), expected)


def test_audit_input_files(spark, data_dir):
    expected = []
    for file in load(data_dir, "landed_files"):
        for kind in ("training", "scoring"):
            if brute_force.is_input_csv(file, kind):
                status, rows = brute_force.read_csv_file(file, kind)
                n_null_descriptions = sum(
                    1 for row in rows if row and row[kind == "scoring"] is None
                )
                counts = (
                    (len(rows), rows.count(None), n_null_descriptions)
                    if status == "ok"
                    else (None, None, None)
                )
                expected.append((file["file_id"], file["file_path"], status, *counts))
    assert_same_rows(files.audit_input_files(spark, data_dir), expected)


def test_rejected_input(spark, data_dir):
    expected = []
    for file in brute_force.get_current_files(data_dir):
        for kind in ("training", "scoring"):
            if brute_force.is_input_csv(file, kind):
                status, rows = brute_force.read_csv_file(file, kind)
                problems = [
                    status,
                    *("ok" if row else "wrong_field_count" for row in rows),
                ]
                expected += [
                    (file["file_id"], *entry)
                    for entry in enumerate(problems)
                    if entry[1] != "ok"
                ]
    assert_same_rows(
        files.rejected_input(spark, data_dir).select("file_id", "record_no", "problem"),
        expected,
    )


def parse_timestamp(text):
    try:
        return datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None


def reference_step_details(content):
    try:
        details = json.loads(content.decode())
    except ValueError:
        details = None
    if not isinstance(details, dict):
        return False, None, None, None, None, None
    error = details.get("error")
    message = "No error" if error is None else (error.get("error") or {}).get("message")
    timestamps = parse_timestamp(details.get("startTimeUtc")), parse_timestamp(
        details.get("endTimeUtc")
    )
    return True, details.get("runId"), details.get("status"), *timestamps, message


def test_ingest_step_details(spark, data_dir):
    expected = [
        (file["file_path"], *reference_step_details(file["file_bytes"]))
        for file in brute_force.get_current_files(data_dir)
        if file["file_path"].startswith("steps/")
        and file["file_path"].endswith(".json")
    ]
    assert_same_rows(files.ingest_step_details(spark, data_dir), expected)


def test_files_to_predictions(spark, data_dir):
    cleaner = TextCleaner(data_dir)
    lines = read_ingested_records(data_dir, "scoring")
    labelled = [
        (cleaner.terms(text), label)
        for *_, (text, label) in read_ingested_records(data_dir, "training")
    ]
    model = brute_force.NaiveBayes(labelled)
    terms = [cleaner.terms(text) for *_, (_, text) in lines]
    pruned_terms = brute_force.prune_batches(
        [file["file_path"] for file, *_ in lines], terms
    )
    expected = [
        (file["file_path"], record_no, transaction_id, *model.predict(line_terms))
        for (file, record_no, (transaction_id, _)), line_terms in zip(
            lines, pruned_terms, strict=True
        )
    ]
    assert_same_rows(files.files_to_predictions(spark, data_dir), expected)


def test_category_confusion(spark, data_dir):
    cleaner = TextCleaner(data_dir)
    model = brute_force.train_item_model(data_dir)
    labelled = [
        values
        for *_, values in read_ingested_records(data_dir, "training")
        if values[1] is not None
    ]
    confusion_counts = Counter(
        (label, model.predict(cleaner.terms(text))[1]) for text, label in labelled
    )
    label_counts = Counter(label for _, label in labelled)
    accuracy = sum(confusion_counts[label, label] for label in label_counts) / len(
        labelled
    )
    expected = [
        (*pair, count, count / label_counts[pair[0]], accuracy)
        for pair, count in confusion_counts.items()
    ]
    assert_same_rows(classifiers.category_confusion(spark, data_dir), expected)
