"""Tests for the intermediate data that forest training writes to disk besides its matrix and model."""

from collections import Counter
from pathlib import Path

import pytest

from spendsort.models.bootstrap import bootstrap_sample
from spendsort.operators import documents
from spendsort.operators.documents import TextProfile
from spendsort.operators.lookup import create_small_table
from spendsort.plans.preparation import TrainingMatrix, prepare_training
from spendsort.session import shared_folder
from tests.support import physical_plan, settings

TREES, N_DRAWS, SEED = 3, 20, 5
# Sorted ascending with nulls first; includes duplicates.
KEYS = [
    (None, 1),
    ("a", None),
    *((name, n) for name in "aé" for n in range(15) for _ in range(1 + n % 2)),
]


@pytest.mark.parametrize("n_ranges", [1, 7])
def test_bootstrap_indexes_examples_in_key_order_with_one_shuffle(spark, n_ranges):
    df = create_small_table(spark, KEYS[::-1], "name string, number long").selectExpr(
        "struct(name, number) AS key"
    )
    indices_df = spark.range(TREES * N_DRAWS).selectExpr(
        f"id div {N_DRAWS}", f"pmod(xxhash64({SEED}, id), {len(KEYS)})"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "200"}):
        sample_df = bootstrap_sample(df, TREES, N_DRAWS, SEED, n_ranges, with_key=True)
        plan = physical_plan(sample_df)
        sampled_rows = sample_df.collect()
    assert (
        plan.count("Exchange") == 1
        and "ExistingRDD" not in plan
        and all(row.trees for row in sampled_rows)
    )
    expected = Counter((tree, KEYS[index]) for tree, index in indices_df.collect())
    assert (
        Counter((tree, tuple(row.key)) for row in sampled_rows for tree in row.trees)
        == expected
    )


def test_temporary_cleaned_texts_are_deleted_after_matrix_is_stored(
    spark, run, monkeypatch
):
    monkeypatch.delattr(documents, "materialize")
    rows = [(1, "Nut bolt nut", "a"), (2, "bolt", "b"), (3, None, "b")]
    items_df = create_small_table(
        spark, rows, "item_id long, item_description string, category_l4 string"
    )
    matrix = TrainingMatrix.load(
        prepare_training(run, items_df, TextProfile.of("whitespace", []))
    )
    assert not list(Path(shared_folder(spark)).glob("temporary-*"))
    assert sorted(map(tuple, matrix.rows.collect())) == [
        (1, "a", [0, 1], [1, 2]),
        (2, "b", [0], [1]),
    ]
