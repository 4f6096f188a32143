"""Tests for the out-of-fold margins used to calibrate pairwise SVMs."""

import random

from spendsort.models import pairwise
from spendsort.operators.lookup import create_small_table
from tests.support import assert_same_rows, physical_plan, settings


def test_out_of_fold_margins_are_exact_without_broadcasting_weights(spark, monkeypatch):
    rng = random.Random(8)
    pairs = [(0, 1), (0, 2), (1, 2)]
    term_ids = [sorted(rng.sample(range(9), rng.randrange(4))) for _ in range(90)]
    rows = [
        (key, key % 3, key % 5 + 1, ids, [rng.randint(1, 3) for _ in ids])
        for key, ids in enumerate(term_ids)
    ]
    weights = {
        (pair, term): [rng.random() for _ in range(6)]
        for pair in range(3)
        for term in range(-1, 8)
    }

    def compute_margin(pair, fold, features, counts):
        term_counts = [(-1, 1), *zip(features, counts, strict=True)]
        return sum(
            weights[pair, term][fold] * count
            for term, count in term_counts
            if (pair, term) in weights
        )

    expected = [
        (pair, classes.index(class_no), compute_margin(pair, *rest))
        for pair, classes in enumerate(pairs)
        for _, class_no, *rest in rows
        if class_no in classes
    ]
    examples = create_small_table(
        spark,
        rows,
        "key long, class_no int, reserved int, features array<int>, counts array<long>",
    )
    weights_df = create_small_table(
        spark, [(*key, values) for key, values in weights.items()], pairwise._MACHINES
    )
    monkeypatch.setattr(pairwise, "TASK_CELLS", 8)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        margins = pairwise._out_of_fold_margins(
            examples, weights_df, pairs, dict.fromkeys(range(3), 75)
        )
        assert_same_rows(margins, expected)
        assert "Broadcast" not in physical_plan(margins)
