"""Tests for SVM training when each classifier's vectors fit in a task but not in driver memory."""

from pathlib import Path

import pytest

from spendsort.models import base, filed_vectors, term_vectors
from spendsort.models.hinge import N_VECTORS
from spendsort.models.svm import LinearSvm, NotConvergedError
from spendsort.operators.lookup import BROADCAST_SETTING
from spendsort.session import shared_folder
from tests.support import assert_same_rows, settings
from tests.test_models import labelled, make_training_set

TEXTS = [("bolt nut", "a"), ("pen ink ink", "b"), ("ink nut", "c")] * 4


def list_vector_files(spark):
    return list(Path(shared_folder(spark)).glob("temporary-*/*"))


def limit_broadcast_size(spark, examples):
    return settings(
        spark, {BROADCAST_SETTING: str(2 * N_VECTORS * examples.vocabulary.n_rows)}
    )


def test_file_backed_svms_share_passes_and_match_in_memory_weights(spark, monkeypatch):
    monkeypatch.setattr(base, "MAX_TASK_EXAMPLES", 7)
    initial_model = LinearSvm.fit(
        make_training_set(labelled(spark, TEXTS)), calibrate=False
    )
    examples = make_training_set(
        labelled(spark, [*TEXTS, ("awl nut", "a"), ("awl", "d")])
    )
    expected = LinearSvm.fit(examples, calibrate=False, start=initial_model)
    file_counts = []
    original_step = filed_vectors.FileBackedVectors.step

    def step_spy(*args):
        original_step(*args)
        file_counts.append(len(list_vector_files(spark)))

    monkeypatch.setattr(filed_vectors.FileBackedVectors, "step", step_spy)
    monkeypatch.setattr(
        filed_vectors, "_WEIGHTS_AT_ONCE", 2 * examples.vocabulary.n_rows
    )
    monkeypatch.delattr(term_vectors, "TableVectors")
    with limit_broadcast_size(spark, examples):
        model = LinearSvm.fit(examples, calibrate=False, start=initial_model)
    assert len(file_counts) == model.n_passes == expected.n_passes
    assert 0 < max(file_counts) <= N_VECTORS * len(
        model.classes
    ) and not list_vector_files(spark)
    assert_same_rows(model.parameters(), expected.parameters())


def test_failed_fit_cleans_up_temp_files_and_cached_rdds(spark):
    examples = make_training_set(labelled(spark, TEXTS))
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with limit_broadcast_size(spark, examples), pytest.raises(NotConvergedError):
        LinearSvm.fit(examples, max_passes=1)
    assert (
        not list_vector_files(spark)
        and set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    )
