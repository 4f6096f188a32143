"""Tests for per-batch term pruning when there are too many rare terms to broadcast."""

import pytest

from spendsort.operators import documents
from spendsort.operators.batches import BatchTerms
from spendsort.operators.documents import PROFILES, TextProfile
from spendsort.operators.lookup import BROADCAST_SETTING, create_small_table
from spendsort.operators.vocabulary import fit_vocabulary
from spendsort.session import materialize
from tests.support import assert_same_rows, settings


def shuffle_row_counts(plan):
    """Return the number of records written by each shuffle in an executed plan."""
    counts = (
        [plan.metrics().apply("shuffleRecordsWritten").value()]
        if plan.nodeName() == "Exchange"
        else []
    )
    return counts + [
        n
        for i in range(plan.children().size())
        for n in shuffle_row_counts(plan.children().apply(i))
    ]


def test_most_rows_without_rare_terms_are_not_shuffled(spark):
    rows = [
        (
            row_id,
            f"run {row_id % 3}",
            ["nut", "nut", *[f"t{row_id}"] * (row_id % 25 == 0)],
        )
        for row_id in range(1_000)
    ]
    df = materialize(
        create_small_table(spark, rows, "id long, run string, terms array<string>")
    )
    vocabulary = fit_vocabulary(df, min_count=1)
    broadcast_conf = {
        BROADCAST_SETTING: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, {**broadcast_conf, "spark.sql.adaptive.enabled": "false"}):
        pruned_df = BatchTerms.count(df, "run", "id").pruned(vocabulary)
        assert_same_rows(
            pruned_df.collect(),
            [(row_id, run, ["nut", "nut"]) for row_id, run, _ in rows],
        )
    assert (
        40
        <= max(shuffle_row_counts(pruned_df._jdf.queryExecution().executedPlan()))
        < 200
    )


@pytest.mark.parametrize("name", PROFILES)
def test_reused_documents_are_materialized_as_strings_and_preserve_terms(
    spark, monkeypatch, name
):
    materialized_dtypes = []
    profile = TextProfile.of(name, ["the"])
    monkeypatch.setattr(
        documents,
        "materialize",
        lambda df: materialized_dtypes.extend(df.dtypes) or materialize(df),
    )
    texts = create_small_table(
        spark,
        enumerate([None, "", "the 12", "s", "Nuts  nuts"]),
        "id long, item_description string",
    )
    assert_same_rows(profile.documents(texts, reused=True), profile.documents(texts))
    assert ("terms", "string") in materialized_dtypes
