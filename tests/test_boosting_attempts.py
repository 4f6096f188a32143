"""When root histograms are large, a boosting stage aggregates them and grows its trees in a single pass."""

import numpy as np
import pytest

from spendsort.models import base, boosting, boosting_growth, boosting_levels
from spendsort.models.boosting import BoostedTrees
from spendsort.models.boosting_growth import select_likely_splits
from spendsort.models.boosting_levels import LevelPasses
from tests.test_tree_models import noisy

__all__ = ["noisy"]

STAGES = 5


@pytest.fixture(scope="module")
def expected(noisy):
    return BoostedTrees.fit(noisy, stages=STAGES).trees.to_pylist()


@pytest.fixture
def passes(expected, monkeypatch):
    """Record the name of each pass in a multi-shard fit, treating all root histograms as large."""
    calls = []

    def make_spy(name):
        method = getattr(LevelPasses, name)
        return lambda *args: calls.append(name) or method(*args)

    for name in ("attempt", "roots", "trees", "yes_sides"):
        monkeypatch.setattr(LevelPasses, name, make_spy(name))
    monkeypatch.setattr(base, "MAX_TASK_EXAMPLES", 300)
    monkeypatch.setattr(boosting, "_SCORES_PER_SHARD", 400)
    monkeypatch.setattr(boosting, "FEW_ROOT_ENTRIES", 0)
    return calls


def test_stages_after_the_first_take_one_pass_when_speculation_succeeds(
    noisy, expected, passes, monkeypatch
):
    monkeypatch.setattr(boosting_growth, "_CONTENDER_POWER", 0)
    monkeypatch.setattr(boosting_growth, "_QUESTIONS_PER_SPLIT", 1_000)
    assert BoostedTrees.fit(noisy, stages=STAGES).trees.to_pylist() == expected
    assert passes == ["attempt", "trees"] + ["attempt"] * (STAGES - 1)


def test_stale_split_candidates_add_passes_without_changing_trees(
    spark, noisy, expected, passes, monkeypatch
):
    monkeypatch.setattr(boosting_growth, "_CONTENDER_POWER", 40)
    monkeypatch.setattr(boosting_levels, "_STAGES_PER_CACHE", 1)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert BoostedTrees.fit(noisy, stages=STAGES).trees.to_pylist() == expected
    assert "trees" in passes[passes.index("attempt", 1) :] and set(passes) == {
        "attempt",
        "trees",
    }
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_trees_too_large_for_a_task_are_finished_level_wise(
    noisy, expected, passes, monkeypatch
):
    monkeypatch.setattr(boosting, "TREE_EXAMPLES", 50)
    assert BoostedTrees.fit(noisy, stages=STAGES).trees.to_pylist() == expected
    assert "yes_sides" in passes and "roots" not in passes


def test_likely_splits_are_high_gain_or_cheap_and_fit_in_a_task():
    sums = np.array(
        [
            [0, 50, 49, 5, 8, 9],
            [2_000, 100, 100, 100, 5, 0.5],
            [10_000, 400, 400, 400, 20, 9],
        ],
        float,
    )
    root = np.arange(6) * 10, sums
    assert select_likely_splits(2, root, 10_000).tolist() == [10, 20, 40]
    assert select_likely_splits(2, root, 500).tolist() == [10]
    assert (
        select_likely_splits(1, root, 10_000).tolist()
        == select_likely_splits(6, (root[0][:1], sums[:, :1]), 10_000).tolist()
        == []
    )
