"""Test that forest training materializes examples once, regardless of the number of trees and passes."""

import numpy as np
import pyarrow as pa

from spendsort.models import base, forest_growth, gini
from spendsort.models.forest import RandomForest
from spendsort.session import materialize
from tests.support import assert_same_rows
from tests.test_tree_models import dense, noisy, build_reference_forest

__all__ = ["noisy"]


def test_sharded_training_matches_recursive_reference_without_materializing_passes(
    noisy, monkeypatch
):
    materialized = []
    monkeypatch.setattr(
        forest_growth,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    monkeypatch.setattr(base, "MAX_TASK_EXAMPLES", 200)
    for name, value in {
        "_FIRST_STRETCH": 8,
        "_STEPS_PER_GROUP": 5,
        "_SHARD_EXAMPLES": 90,
    }.items():
        monkeypatch.setattr(forest_growth, name, value)
    forest = RandomForest.fit(noisy, trees=3, task_examples=60, explained=True)
    nodes = forest.nodes().selectExpr("* EXCEPT (members)", "members.id").collect()
    assert_same_rows(nodes, build_reference_forest(nodes, forest.roots, *dense(noisy)))

    shards_df, finished_df = materialized
    assert (
        shards_df.count() > 3
        and len(forest_growth._deserialize_batches(shards_df.toArrow()))
        <= noisy.n_examples
    )
    n_rows, n_visits = (
        finished_df.where("child IS NULL").selectExpr("count(*)", "sum(count)").first()
    )
    assert n_rows < n_visits


def test_node_evaluates_only_next_non_constant_term_when_no_sampled_term_splits(
    monkeypatch,
):
    original_best_splits = gini.best_splits
    candidate_counts = []
    n_rows = 40

    def spy_best_splits(nodes, sizes, squares, tallies, is_drawn):
        candidate_counts.extend([] if is_drawn else [len(tallies.terms)])
        return original_best_splits(nodes, sizes, squares, tallies, is_drawn)

    monkeypatch.setattr(gini, "best_splits", spy_best_splits)
    rows = [
        {"term_ids": [0, row + 1], "term_counts": [2, 1], "label": row % 2, "weight": 1}
        for row in range(n_rows)
    ]
    sample = gini.Sample.of(
        pa.RecordBatch.from_pylist(rows), np.zeros(n_rows, np.int64)
    )
    list(gini.grow_chains(sample, np.array([7]), 1_000_000, np.zeros(n_rows, np.int64)))
    assert set(candidate_counts) == {1}
