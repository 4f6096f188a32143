"""Test language identification from text, with declared language, host, domain and TLD resolving ambiguous cases."""

import random
from itertools import pairwise

import numpy as np
import pytest

from spendsort.llm import queries
from spendsort.llm.language import (
    LanguageProfiles,
    identify_languages,
    identify_page_languages,
    filter_by_language,
)
from spendsort.operators.lookup import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    evaluate_on_texts,
    with_clashing_columns,
)
from tests.support import assert_same_rows, load, records

# Two synthetic languages with real language codes. The one word they share cannot distinguish them.
SYLLABLES = {"de": "ach ung sch ein keit", "fr": "eau oir que ment aux"}
SHARED_SYLLABLE = "zzz"


def generate_text(language, seed=0):
    return prose(80, seed, SYLLABLES[language])


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (f"{generate_text(lang, seed)} {SHARED_SYLLABLE}", lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    return LanguageProfiles.fit(
        create_small_table(
            spark, [*rows, (None, "de"), ("text", None)], "text string, lang string"
        )
    )


@pytest.mark.parametrize("joins", ["spark", "without_broadcasts"])
def test_each_metadata_signal_resolves_ambiguous_text(spark, profiles, request, joins):
    request.getfixturevalue(joins)
    sites = {
        "a.one.example": "de",
        "b.two.example": "fr",
        "c.two.example": "fr",
        "d.two.example": "de",
        "e.test": "de",
    }
    context = [
        (generate_text(lang, n), f"https://{host}/{n}", lang)
        for host, lang in sites.items()
        for n in range(9)
    ]
    cases = [
        ((SHARED_SYLLABLE, "http://user@B.two.example:80/x", None), "fr"),
        ((SHARED_SYLLABLE, "https://d.two.example/", None), "de"),
        ((SHARED_SYLLABLE, "https://new.two.example/", None), "fr"),
        ((SHARED_SYLLABLE, "https://new.one.example/", None), "de"),
        ((SHARED_SYLLABLE, "https://new.test/", None), "de"),
        ((SHARED_SYLLABLE, "https://example.fr/", None), "fr"),
        ((SHARED_SYLLABLE, None, "fr"), "fr"),
        ((None, "https://b.two.example/", None), "fr"),
        ((generate_text("de", 50), "https://b.two.example/", "fr"), "de"),
        (("Совсем другой язык и другое письмо", "https://a.one.example/", "de"), "und"),
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate([*(row for row, _ in cases), *context])
    ]
    df = with_clashing_columns(
        create_small_table(
            spark, rows, "doc_id long, text string, url string, claim string"
        )
    )
    actual = sorted(
        identify_languages(df, profiles, address="url", declared="claim").collect()
    )
    assert [row.language for row in actual] == [
        *(lang for _, lang in cases),
        *(row[2] for row in context),
    ]
    assert all(0.5 < row.confidence <= 1 for row in actual)


def test_posteriors_match_bayes_rule_reference(spark, profiles):
    rng = random.Random(1)
    hosts = ["a.one.de", "b.one.de", "c.two.de", "d.three.test", "e.four.test"]
    texts = [SHARED_SYLLABLE, "e", "u", "ch", "ai", "", "eau", "ung"]
    rows = [
        (doc_id, rng.choice(texts), rng.choice(hosts), rng.choice([None, "de", "fr"]))
        for doc_id in range(60)
    ]
    evidence = evaluate_on_texts(
        spark, profiles.evidence("text"), [text for _, text, _, _ in rows]
    )
    likelihoods = np.exp([doc_evidence.log_likelihoods for doc_evidence in evidence])
    votes = [
        scores / scores.sum() * bool(row[1])
        for scores, row in zip(likelihoods, rows, strict=True)
    ]
    confusion = np.array(
        [
            sum(votes[row[0]] * (row[3] == lang) for row in rows)
            for lang in profiles.languages
        ]
    )
    confusion += 5 * (0.8 * np.eye(3) + 0.2 / 3)

    def sum_votes_for_suffix(suffix):
        return sum(
            votes[doc_id] for doc_id, _, host, _ in rows if host.endswith(suffix)
        )

    expected = []
    for doc_id, _, host, declared in rows:
        prior = (sum(votes) + 1) / (sum(votes) + 1).sum()
        prior = 0.3 * prior + [0, 0.7, 0] if host.endswith(".de") else prior
        levels = [
            *(
                sum_votes_for_suffix(host.split(".", n_splits)[-1])
                for n_splits in (2, 1, 0)
            ),
            votes[doc_id],
        ]
        for parent_votes, child_votes in pairwise(levels):
            prior = (parent_votes - child_votes + 5 * prior) / (
                (parent_votes - child_votes).sum() + 5
            )
        declared_likelihood = (
            confusion[profiles.languages.index(declared)] / confusion.sum(axis=0)
            if declared
            else 1
        )
        joint = prior * declared_likelihood * likelihoods[doc_id]
        expected.append(
            (
                doc_id,
                profiles.languages[joint.argmax()],
                float(joint.max() / joint.sum()),
            )
        )
    df = create_small_table(
        spark, rows, "doc_id long, text string, host string, claim string"
    )
    actual = identify_languages(df, profiles, address="host", declared="claim")
    assert_same_rows(actual.select("doc_id", "language", "confidence"), expected)


def test_language_ties_are_broken_alphabetically(spark, profiles):
    tied_profiles = LanguageProfiles(profiles.languages, profiles.log_ratios[[1, 1]])
    (row,) = identify_languages(
        documents(spark, [generate_text("fr")]), tied_profiles
    ).collect()
    assert (row.language, row.confidence) == ("de", pytest.approx(0.5))


def test_constant_declared_language_is_uninformative(spark, profiles):
    rows = [
        (seed, generate_text("fr" if seed % 4 else "de", seed), "de")
        for seed in range(1, 200)
    ]
    df = create_small_table(
        spark,
        [(0, SHARED_SYLLABLE, "de"), *rows],
        "doc_id long, text string, claim string",
    )
    assert (
        min(identify_languages(df, profiles, declared="claim").collect()).language
        == "fr"
    )


def test_page_language_ignores_navigation_text(spark, profiles):
    pages = [
        (
            0,
            None,
            f"<HTML LANG='de-AT'><nav>{generate_text('de') * 3}</nav><p>{generate_text('fr')}",
        ),
        (1, "", '<meta content="fr" http-equiv="Content-Language">'),
        (2, "not a url", None),
    ]
    actual = identify_page_languages(
        create_small_table(spark, pages, "page_id long, url string, html string"),
        profiles,
    )
    assert [
        (row.text_language, row.declared_language) for row in sorted(actual.collect())
    ] == [
        ("fr", "de"),
        ("und", "fr"),
        ("und", None),
    ]


def test_language_filter_handles_edge_cases(spark, profiles):
    texts = [
        generate_text("fr") * 500,
        generate_text("de"),
        generate_text("de"),
        *EDGE_CASE_TEXTS[:3],
        EDGE_CASE_TEXTS[4],
        "x" * 30_000,
    ]
    df = with_clashing_columns(documents(spark, texts, [0, 1, 1, None, 3, 4, 5, 6]))
    assert sorted(filter_by_language(df, profiles).collect()) == df.collect()[:3]
    assert filter_by_language(df, profiles, wanted=["fr"]).collect() == df.collect()[:1]


def test_empty_tables(spark, profiles):
    empty_df = create_small_table(spark, [], "doc_id long, text string, lang string")
    assert identify_languages(empty_df, profiles).collect() == []
    untrained = LanguageProfiles.fit(empty_df)
    df = documents(spark, ["some text"])
    assert identify_languages(df, untrained).first().language == "und"
    assert filter_by_language(df, untrained).count() == 1


def test_held_out_accuracy(spark, larger_dir):
    df = queries.read_corpus_table(spark, larger_dir, "documents")
    profiles = LanguageProfiles.fit(df.where(~queries.is_held_out()))
    predictions = identify_languages(df.where(queries.is_held_out()), profiles)
    assert (
        predictions.join(df, "doc_id")
        .selectExpr("avg(int(language = lang))")
        .first()[0]
        > 0.98
    )


def test_page_languages(spark, sample_dir):
    expected = {
        page["page_id"]: page["url"].split("/")[3] for page in load(sample_dir, "pages")
    }
    assert {
        row["page_id"]: row["language"]
        for row in records(queries.page_languages(spark, sample_dir))
    } == expected
