"""Tests for batched scoring of support vector machines."""

from spendsort.models.scores import batched_scores, linear_scores
from spendsort.operators.lookup import measure_table, create_small_table
from spendsort.operators.matrix import build_count_matrix
from tests.support import physical_plan


def test_batched_scores_exactly_match_row_wise_scores(spark):
    terms = [("nut", 2, [0.1, -1e16]), ("awl", 0, [0.7, 1e16]), ("ink", 1, [-0.3, 1.0])]
    weights = measure_table(
        create_small_table(
            spark, terms, "term string, term_id int, weights array<double>"
        )
    )
    texts = [[], ["new"], ["nut", "ink", "awl"], ["ink", "new", "ink", "ink"], []]
    docs_df = create_small_table(
        spark, enumerate(texts), "id long, terms array<string>"
    )
    for df in (docs_df, build_count_matrix(docs_df, weights)):
        actual_df, expected_df = (
            score(df, weights, [0.2, -1.0]) for score in (batched_scores, linear_scores)
        )
        assert not [
            node
            for node in ("zip_with", "Exchange")
            if node in physical_plan(actual_df)
        ]
        assert actual_df.columns == expected_df.columns and sorted(
            actual_df.collect()
        ) == sorted(expected_df.collect())
