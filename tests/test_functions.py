"""Tests for column expressions and the Porter stemmer."""

from collections import Counter
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendsort.functions.arrays import term_bag, remove_terms
from spendsort.functions.numbers import format_percent
from spendsort.functions.stemming import porter_stem
from spendsort.functions.text import word_tokens
from spendsort.functions.times import parse_instant, utc_date
from spendsort.operators.documents import TextProfile
from spendsort.operators.lookup import create_small_table
from tests import brute_force
from tests.support import at

# Examples from Porter's paper as word:stem pairs, with all stemming steps applied.
STEMS = """
caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre plastered:plaster bled:bled
motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop tanned:tan falling:fall
hissing:hiss fizzed:fizz failing:fail filing:file happy:happi sky:sky relational:relat conditional:condit
rational:ration valenci:valenc hesitanci:hesit digitizer:digit conformabli:conform radicalli:radic
differentli:differ vileli:vile analogousli:analog vietnamization:vietnam predication:predic operator:oper
feudalism:feudal decisiveness:decis hopefulness:hope callousness:callous formaliti:formal sensitiviti:sensit
sensibiliti:sensibl triplicate:triplic formative:form formalize:formal electriciti:electr electrical:electr
hopeful:hope goodness:good revival:reviv allowance:allow inference:infer airliner:airlin gyroscopic:gyroscop
adjustable:adjust defensible:defens irritant:irrit replacement:replac adjustment:adjust dependent:depend
adoption:adopt homologou:homolog communism:commun activate:activ angulariti:angular homologous:homolog
effective:effect bowdlerize:bowdler probate:probat rate:rate cease:ceas controll:control roll:roll
generalizations:gener oscillators:oscil
"""


def evaluate(spark, expression, values, data_type="string"):
    df = create_small_table(spark, [(value,) for value in values], f"value {data_type}")
    return df.select(expression(F.col("value"))).toArrow().column(0).to_pylist()


def test_stemmer_matches_published_examples():
    expected = dict(pair.split(":") for pair in STEMS.split())
    assert {word: porter_stem(word) for word in expected} == expected


def test_stemmer_excludes_later_algorithm_revisions():
    words = "possibly analogy dying toys is as opinion element".split()
    assert [
        porter_stem(word) for word in words
    ] == "possibli analogi dy toi is as opinion element".split()


@given(st.text("aeiouybcdlnstgz", min_size=1, max_size=12))
def test_stem_is_never_empty_or_longer_than_input(word):
    assert 0 < len(porter_stem(word)) <= len(word)


@pytest.mark.parametrize(
    ("name", "text", "expected"),
    [
        ("whitespace", "steel  BOLT and nut", "steel bolt nut"),
        ("whitespace", "paper paper A4", "paper paper a"),
        ("whitespace", "the, café ink-jet 10mm", "the caf inkjet mm"),
        ("whitespace", "no\u00a0break\vtab", "nobreak tab"),
        ("whitespace", "the 123 !!!", ""),
        ("whitespace", None, ""),
        (
            "stemmed",
            "The, connected (connecting) connections.",
            "connect connect connect",
        ),
        ("stemmed", "no\u00a0break don't", "no break do nt"),
        ("stemmed", None, ""),
    ],
)
def test_profiles(spark, name, text, expected):
    df = create_small_table(spark, [(text,)], "item_description string")
    assert (
        TextProfile.of(name, ["the", "and", "a"]).documents(df).first().terms
        == expected.split()
    )


def test_profile_rejects_unknown_name_and_allows_empty_stop_words(spark):
    with pytest.raises(ValueError, match="profile"):
        TextProfile.of("lemmas", [])
    df = create_small_table(spark, [("the nut",)], "item_description string")
    assert TextProfile.of("whitespace", []).documents(df).first().terms == [
        "the",
        "nut",
    ]


def test_word_tokens_splits_punctuation_and_contractions(spark):
    text = "Don't pay $1,000: it's “dear”... well---no (e.g. users'.) n't 10:30,"
    expected = "do n't pay $ 1,000 : it 's “ dear ” ... well -- -no ( e.g . users ' . ) n't 10:30 ,"
    assert evaluate(spark, word_tokens, [text]) == [expected.split()]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aN1.,:-'(’ \n ", "n't", "'s", "'ll"]), max_size=12),
        min_size=100,
    )
)
def test_word_tokens_matches_reference_tokenizer(spark, fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    assert evaluate(spark, word_tokens, texts) == [
        brute_force.tokenize_words(text) for text in texts
    ]


def test_term_bag(spark):
    term_lists = [[], ["b", "a"], ["b", "a", "b", "c", "b", "c"]]
    bags = evaluate(spark, term_bag, term_lists, "array<string>")
    assert [sorted((entry["term"], entry["tf"]) for entry in bag) for bag in bags] == [
        sorted(Counter(terms).items()) for terms in term_lists
    ]


def test_remove_terms_preserves_duplicates_for_short_and_long_lists(spark):
    terms = [f"t{number % 60}" for number in range(150)]
    exclusion_lists = [
        None,
        [],
        ["t1", "absent"],
        [f"t{number}" for number in (1, *range(20, 90))],
    ]
    results = evaluate(
        spark,
        lambda excluded: remove_terms(F.lit(terms), excluded),
        exclusion_lists,
        "array<string>",
    )
    for remaining, excluded in zip(results, exclusion_lists, strict=True):
        assert sorted(remaining) == sorted(
            term for term in terms if term not in (excluded or [])
        )


def test_parse_instant_ignores_session_time_zone(spark):
    valid = [
        f"2025-01-{suffix}"
        for suffix in (
            "01T23:30:00Z",
            "01T23:30:00.0+00:00",
            "02T00:30:00+01",
            "01T23:30:00",
        )
    ]
    invalid = [
        None,
        "",
        "2025",
        "now",
        "2025-02-30T00:00:00Z",
        "2025-01-01T23:30:00Z\n",
    ]
    assert (
        evaluate(spark, parse_instant, valid + invalid)
        == [at("2025-01-01T23:30:00")] * 4 + [None] * 6
    )
    assert set(evaluate(spark, lambda text: utc_date(parse_instant(text)), valid)) == {
        date(2025, 1, 1)
    }


def test_parse_instant_accepts_missing_seconds_and_decimal_comma(spark):
    texts = [
        "2025-01-01T10:00Z",
        "2025-01-01T11:00+01:00",
        "2025-01-01T10:00",
        "2025-01-01T10:00:00,0Z",
    ]
    assert evaluate(spark, parse_instant, texts) == [at("2025-01-01T10:00:00")] * 4


@pytest.mark.parametrize(
    ("part", "whole", "label"),
    [
        (9, 10, "90.0%"),
        (1753, 2000, "87.65%"),
        (1, 32, "3.12%"),
        (3, 32, "9.38%"),
        (107, 4000, "2.68%"),
    ]
    + [(0, 1, "0.0%"), (1, 1, "100.0%")],
)
def test_format_percent(part, whole, label):
    assert format_percent(part, whole) == label
