"""Tests for finishing boosted trees within tasks, using the few examples that branch off the root's split chain."""

import pytest

from spendsort.models import base, boosting, boosting_growth, boosting_levels
from spendsort.models.boosting import BoostedTrees
from spendsort.models.boosting_levels import LevelPasses
from spendsort.operators.lookup import BROADCAST_SETTING
from tests.support import settings
from tests.test_tree_models import noisy

__all__ = ["noisy"]

STAGES = 4


@pytest.fixture(scope="module")
def expected(noisy):
    return BoostedTrees.fit(noisy, stages=STAGES).trees.to_pylist()


@pytest.fixture
def passes(spark, expected, monkeypatch):
    """Record the name of each pass in a multi-shard fit."""
    calls = []

    def make_spy(name):
        method = getattr(LevelPasses, name)
        return lambda *args: calls.append(name) or method(*args)

    for name in ("roots", "trees", "yes_sides"):
        monkeypatch.setattr(LevelPasses, name, make_spy(name))
    monkeypatch.setattr(base, "MAX_TASK_EXAMPLES", 300)
    monkeypatch.setattr(boosting, "_SCORES_PER_SHARD", 400)
    with settings(spark, {BROADCAST_SETTING: "12000"}):
        yield calls


def test_stage_takes_two_passes_when_speculation_succeeds(
    noisy, expected, passes, monkeypatch
):
    monkeypatch.setattr(boosting_growth, "_QUESTIONS_PER_SPLIT", 1_000)
    assert BoostedTrees.fit(noisy, stages=STAGES).trees.to_pylist() == expected
    assert passes == ["roots", "trees"] * STAGES


def test_failed_speculation_adds_a_pass_without_changing_trees(
    noisy, expected, passes, monkeypatch
):
    monkeypatch.setattr(boosting_growth, "_LAST_RANK", 4)
    assert BoostedTrees.fit(noisy, stages=STAGES).trees.to_pylist() == expected
    assert passes.count("trees") > STAGES and "yes_sides" not in passes


@pytest.mark.parametrize("fetched_bytes", [0, 1 << 30])
def test_trees_too_large_for_a_task_grow_level_wise(
    noisy, expected, passes, monkeypatch, fetched_bytes
):
    monkeypatch.setattr(boosting_levels, "broadcast_limit", lambda _: fetched_bytes)
    monkeypatch.setattr(boosting, "TREE_EXAMPLES", 50)
    monkeypatch.setattr(boosting_levels, "_STAGES_PER_LINEAGE", 2)
    assert BoostedTrees.fit(noisy, stages=STAGES).trees.to_pylist() == expected
    assert "yes_sides" in passes and "trees" not in passes
