"""Tests for boosting when there are too many examples to list in one pass, but the candidate splits fit in memory."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from spendsort.models import base, boosting, boosting_levels
from spendsort.models.boosting import BoostedTrees
from spendsort.models.boosting_growth import Growth
from spendsort.models.boosting_shards import ALWAYS_TRUE_SPLIT, Shard
from spendsort.operators.lookup import BROADCAST_SETTING
from tests.support import settings
from tests.test_tree_models import noisy

__all__ = ["noisy"]


def test_large_training_set_gives_same_trees_without_histogram_tables(
    spark, noisy, monkeypatch
):
    expected = BoostedTrees.fit(noisy, stages=3).trees.to_pylist()
    monkeypatch.setattr(base, "MAX_TASK_EXAMPLES", 150)
    monkeypatch.setattr(boosting, "_SCORES_PER_SHARD", 300)
    monkeypatch.setattr(boosting_levels, "_STAGES_PER_LINEAGE", 2)
    monkeypatch.delattr(Growth, "in_tables")
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with settings(spark, {BROADCAST_SETTING: "12000"}):
        assert BoostedTrees.fit(noisy, stages=3).trees.to_pylist() == expected
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


@pytest.mark.parametrize("fetched_bytes", [0, 1 << 30])
def test_collected_and_shuffled_histograms_give_same_trees(
    spark, noisy, monkeypatch, fetched_bytes
):
    expected = BoostedTrees.fit(noisy, stages=2).trees.to_pylist()
    monkeypatch.setattr(base, "MAX_TASK_EXAMPLES", 300)
    monkeypatch.setattr(boosting_levels, "broadcast_limit", lambda _: fetched_bytes)
    with settings(spark, {BROADCAST_SETTING: "12000"}):
        assert BoostedTrees.fit(noisy, stages=2).trees.to_pylist() == expected


def test_task_emits_root_sums_only_for_splits_its_examples_satisfy():
    shard = Shard.of(
        pa.record_batch(
            {
                "label": [0, 0, 1],
                "features": [
                    [ALWAYS_TRUE_SPLIT, 7],
                    [ALWAYS_TRUE_SPLIT, 7, 900],
                    [ALWAYS_TRUE_SPLIT],
                ],
            }
        ),
        2,
    )
    broadcast_splits = SimpleNamespace(value=np.arange(100_000))
    cached = boosting_levels._scored_arrays([], shard)
    indices, sums = dict(
        boosting_levels._root_sums(2.0**-40, broadcast_splits, [cached])
    )[0]
    assert indices.tolist() == [ALWAYS_TRUE_SPLIT, 7, 900] and sums.tolist() == [
        -0.5 + 1.5j,
        -1 + 1j,
        -0.5 + 0.5j,
    ]
