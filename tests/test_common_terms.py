"""Tests for scoring long texts with a vocabulary that is too large to broadcast."""

import random

from spendsort.models.naive_bayes import NaiveBayes, tally
from spendsort.operators import lookup
from tests.support import assert_same_rows, settings
from tests.test_models import PROFILE, labelled, word


def test_shuffles_only_rare_term_occurrences(spark, monkeypatch):
    rng = random.Random(6)
    texts = [
        [*rng.choices(range(5), k=200), *rng.choices(range(5, 400), k=10)]
        for _ in range(80)
    ]
    pairs = [(" ".join(map(word, text)), rng.choice("ab")) for text in texts]
    documents_df = PROFILE.documents(
        labelled(spark, [*pairs, (None, "a"), ("unheard", "b"), (word(0), "a")])
    )
    model = NaiveBayes.from_tallies(tally(documents_df))
    shuffled_counts = []
    original_lookup = lookup.lookup
    expected = model.predict(documents_df).toArrow()

    def spy_lookup(facts_df, table, *args):
        shuffled_counts.append(0 if table.fits_broadcast else facts_df.count())
        return original_lookup(facts_df, table, *args)

    monkeypatch.setattr(lookup, "lookup", spy_lookup)
    with settings(spark, {lookup.BROADCAST_SETTING: "4000"}):
        assert_same_rows(model.predict(documents_df), expected)
    assert 0 < sum(shuffled_counts) <= 10 * len(texts) + 2
