"""Tests for broadcasting a forest to the executors within the size limit."""

from spendsort.models import forest
from spendsort.operators.lookup import BROADCAST_SETTING, DEFAULT_BROADCAST_BYTES
from tests.support import assert_same_rows, physical_plan, settings
from tests.test_tree_models import noisy

__all__ = ["noisy"]


def test_forest_predicts_without_shuffle_when_compact_trees_fit_broadcast_limit(
    spark, noisy
):
    model = forest.RandomForest.fit(noisy, trees=2)
    n_leaf_labels = sum(len(leaf.labels) for leaf in model.leaves.rows.collect())
    with settings(spark, {BROADCAST_SETTING: str(16 * n_leaf_labels)}):
        predictions_df = model.predict(noisy.rows)
        assert "Exchange" not in physical_plan(predictions_df)
    broadcast_bytes = sum(
        array.nbytes for router in model._routers for array in router.value
    )
    assert broadcast_bytes <= model.splits.n_bytes + model.leaves.n_bytes
    with settings(spark, {BROADCAST_SETTING: "-1"}):
        assert_same_rows(predictions_df, model.predict(noisy.rows))


def test_twenty_trees_fit_broadcast_limit_with_one_leaf_per_sample():
    assert (
        20 * forest.MAX_EXAMPLES * max(forest._SPLIT_BYTES, forest._SHARE_BYTES)
        <= DEFAULT_BROADCAST_BYTES
    )
