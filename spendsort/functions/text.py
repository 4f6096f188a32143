"""Tokenizing and cleaning text with built-in expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Treebank-style conventions: the punctuation, and then the word endings, that become tokens of their own.
_PUNCTUATION = r"""[;@#$%&?!*"“”‘’()\[\]{}<>]|--|\.{2,}|[,:](?![0-9])"""
_FINAL_PERIOD = r"(?<=[^ .])\.(?![^ ])"
_FINAL_CLITIC = r"(?<=[^ ])(?:n't|'s|'m|'d|'ll|'re|'ve|')(?=\.?(?![^ ]))"


def whitespace_tokens(text: Column | str) -> Column:
    """Lower-case the text and split it at ASCII white space. Null text has no tokens."""
    return _split_on_spaces(F.regexp_replace(F.lower(text), r"[\t-\r]", " "))


def word_tokens(text: Column | str) -> Column:
    """Lower-case the text and split it into words, punctuation and clitics. Null text has no tokens.

    ``don't`` gives ``do`` and ``n't``; single hyphens, inner periods and ``1,000`` stay whole.
    """
    # The leading lookaheads change no match; they let the search pass quickly over plain letters.
    spaced = F.regexp_replace(
        F.lower(text), rf"(?![a-z ])(?:\p{{IsWhite_Space}}|({_PUNCTUATION}))", " $1 "
    )
    return _split_on_spaces(
        F.regexp_replace(
            spaced, rf"(?=[n'.])(?:{_FINAL_CLITIC}|{_FINAL_PERIOD})", " $0 "
        )
    )


def letters_only(text: Column | str) -> Column:
    """Delete digits, symbols and all else but a-z and spaces: ``10mm ink-jet`` gives ``mm inkjet``."""
    return F.regexp_replace(text, "[^a-z ]+", "")


def clean_tokens(tokens: Column | str, stop_words: Sequence[str]) -> Column:
    """Drop stop words, reduce the other tokens to their letters and drop those left empty.

    Stop words are matched before cleaning, so ``the`` goes but ``the,`` stays as ``the``.
    """
    kept = F.filter(tokens, lambda token: ~token.isin(*stop_words))
    return _split_on_spaces(letters_only(F.concat_ws(" ", kept)))


def _split_on_spaces(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), " "), "")
