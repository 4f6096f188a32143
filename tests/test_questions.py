"""Tests for encoding term counts as binary threshold features."""

from spendsort.models.questions import with_threshold_features
from spendsort.operators.lookup import create_small_table
from tests.support import physical_plan

ROWS = [
    (0, [], []),
    (1, [0, 3], [1, 6]),
    (2, [0], [4]),
    (3, [3, 9], [10**12, 2]),
    (4, [], []),
]
# Expected (term ID, threshold) pairs for each row.
ANSWERS = [[], [(0, 1), (3, 1)], [(0, 1), (0, 3)], [(3, 1), (3, 2**32 - 1), (9, 1)], []]


def test_threshold_features_avoid_shuffle_and_match_join_fallback(spark, request):
    def decode_features(df):
        return [
            sorted(divmod(feature, 1 << 32) for feature in row.features)
            for row in sorted(df.collect())
        ]

    matrix = create_small_table(
        spark, ROWS, "id long, term_ids array<int>, term_counts array<long>"
    )
    features_df = with_threshold_features(matrix)
    assert (
        "Exchange" not in physical_plan(features_df)
        and decode_features(features_df) == ANSWERS
    )
    request.getfixturevalue("without_broadcasts")
    assert decode_features(with_threshold_features(matrix)) == ANSWERS
