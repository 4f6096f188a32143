"""Tests for SVM training when the classifiers' vectors fit in memory individually but not all at once."""

from spendsort.models import term_vectors
from spendsort.models.hinge import N_VECTORS
from spendsort.models.svm import LinearSvm
from spendsort.operators.lookup import BROADCAST_SETTING
from tests.support import assert_same_rows, settings
from tests.test_models import labelled, make_training_set


def test_svms_trained_in_batches_match_unbatched_weights(spark, monkeypatch):
    examples = make_training_set(
        labelled(spark, [("bolt nut", "a"), ("pen ink", "b"), ("ink nut", "c")] * 4)
    )
    expected = LinearSvm.fit(examples, calibrate=False)
    batch_sizes = []
    original_sum_pulls = term_vectors.InMemoryVectors._sum_pulls

    def sum_pulls_spy(vectors, trials, weights):
        batch_sizes.append(len(vectors._vectors))
        return original_sum_pulls(vectors, trials, weights)

    monkeypatch.setattr(term_vectors.InMemoryVectors, "_sum_pulls", sum_pulls_spy)
    with settings(
        spark, {BROADCAST_SETTING: str(10 * N_VECTORS * examples.vocabulary.n_rows)}
    ):
        model = LinearSvm.fit(examples, calibrate=False)
    assert max(batch_sizes, default=0) == 2 and model.n_passes == expected.n_passes
    assert_same_rows(model.parameters(), expected.parameters())
