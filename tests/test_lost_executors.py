"""Test that jobs return the same results when all executor state is lost between actions."""

import pytest

from spendsort.models.base import TrainingSet
from spendsort.models.boosting import BoostedTrees
from spendsort.models.forest import RandomForest
from spendsort.models.svm import LinearSvm
from spendsort.plans.training import select_labelled_rows
from spendsort.queries.inputs import build_training_matrix
from tests.support import assert_matches_sql, assert_same_rows
from tests.test_against_sql import SQL_QUERIES


@pytest.fixture
def lose_executors_after(spark, monkeypatch):
    """Simulate executor loss by dropping all shuffle output and cached blocks after each call to a method."""
    java_context, losses = spark.sparkContext._jsc, []
    env = java_context.sc().env()

    def patch(target, method_name):
        original = getattr(target, method_name)

        def call_and_drop_executor_state(*args, **kwargs):
            result = original(*args, **kwargs)
            env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
            for rdd_id in java_context.getPersistentRDDs():
                env.blockManager().master().removeRdd(rdd_id, True)
            losses.append(method_name)
            return result

        monkeypatch.setattr(target, method_name, call_and_drop_executor_state)

    yield patch
    assert losses


@pytest.mark.parametrize(
    "name", ["number_steps", "prepare_scoring_matrix", "row_index"]
)
def test_queries_recover_from_checkpoints_in_shared_folder(
    spark, odd_dir, lose_executors_after, name
):
    lose_executors_after(type(spark.range(1)), "checkpoint")
    query, sql = SQL_QUERIES[name]
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize(
    "kind, options, joins",
    [
        (BoostedTrees, {"stages": 2, "depth": 2}, "without_broadcasts"),
        (RandomForest, {"trees": 2}, "spark"),
        (LinearSvm, {"calibrate": False, "tolerance": 0.5}, "spark"),
        (LinearSvm, {"calibrate": False, "tolerance": 0.5}, "without_broadcasts"),
    ],
)
def test_fit_tolerates_executor_loss_after_every_pass(
    run, odd_dir, lose_executors_after, request, kind, options, joins
):
    matrix = build_training_matrix(run, odd_dir)
    examples = TrainingSet.of(
        select_labelled_rows(matrix), matrix.key, matrix.features.vocabulary
    )
    expected = kind.fit(examples, **options).predict(examples.rows).toArrow()
    request.getfixturevalue(joins)
    lose_executors_after(type(examples.rows), "toArrow")
    assert_same_rows(kind.fit(examples, **options).predict(examples.rows), expected)
