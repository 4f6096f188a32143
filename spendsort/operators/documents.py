"""Tokenization of text into documents.

A *document* is a row with a ``terms`` column: a non-null array with one element per term
occurrence. Every operator passes through the other columns, which must include a key.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendsort.functions.arrays import term_bag
from spendsort.functions.stemming import stems
from spendsort.functions.text import clean_tokens, whitespace_tokens, word_tokens
from spendsort.session import materialize

PROFILES = ("whitespace", "stemmed")


@dataclass(frozen=True)
class TextProfile:
    """Text preprocessing settings, saved with every matrix and model built with them.

    ``whitespace`` tokenizes on whitespace, filters terms by collection frequency and trains only
    on non-empty documents. ``stemmed`` also splits off punctuation and clitics, applies stemming,
    filters stems by document frequency and trains on all documents.
    """

    name: str
    stop_words: tuple[str, ...]

    @classmethod
    def of(cls, name: str, stop_words: Iterable[str]) -> "TextProfile":
        if name not in PROFILES:
            raise ValueError(
                f"The text profile must be one of {PROFILES}, not {name!r}."
            )
        return cls(name, tuple(sorted(stop_words)))

    @property
    def is_stemmed(self) -> bool:
        return self.name == "stemmed"

    @property
    def counted_by(self) -> str:
        """The measure that thresholds apply to: collection frequency (``cf``) or document frequency (``df``)."""
        return "df" if self.is_stemmed else "cf"

    @property
    def keeps_empty(self) -> bool:
        """Whether labelled documents with no terms are kept as training examples."""
        return self.is_stemmed

    def terms(self, spark: SparkSession, text: str) -> Column:
        """Return an expression that extracts the terms from a text column."""
        return _cached_terms_column(spark.sparkContext, self, text)

    def documents(
        self, rows: DataFrame, text: str = "item_description", reused: bool = False
    ) -> DataFrame:
        """Replace the ``text`` column with its ``terms``.

        Set ``reused`` if the result is read more than once. It is then materialized, so the text is cleaned only once.
        """
        documents = rows.withColumn("terms", self.terms(rows.sparkSession, text)).drop(
            text
        )
        return _materialize_as_text(documents) if reused else documents


def passthrough_columns(documents: DataFrame) -> list[str]:
    """Return the column names of documents or a matrix, excluding the term columns."""
    return [
        name
        for name in documents.columns
        if name not in ("terms", "term_ids", "term_counts")
    ]


def filter_non_empty(documents: DataFrame) -> DataFrame:
    """Return the documents with at least one term."""
    # Spark would push a plain filter below the text cleaning step, evaluating that step twice.
    terms_if_non_empty = F.array_repeat("terms", F.least(F.size("terms"), F.lit(1)))
    return documents.select(
        *passthrough_columns(documents), F.explode(terms_if_non_empty).alias("terms")
    )


def explode_terms(documents: DataFrame) -> DataFrame:
    """Explode documents to one row per ``term`` occurrence. An empty document yields one row with a null term.

    ``opens_document`` is true on exactly one row per document, so any aggregation over the
    occurrences can also count documents.
    """
    passthrough_cols = passthrough_columns(documents)
    exploded = documents.select(
        *passthrough_cols, F.posexplode_outer("terms").alias("_place", "term")
    )
    return exploded.select(
        *passthrough_cols,
        "term",
        (F.coalesce("_place", F.lit(0)) == 0).alias("opens_document"),
    )


def term_counts(documents: DataFrame) -> DataFrame:
    """Return one row per document and distinct ``term``, with its term frequency ``tf``. Requires no shuffle."""
    return documents.select(
        *passthrough_columns(documents), F.inline(term_bag("terms"))
    )


def explode_with_position(
    rows: DataFrame, array: str, number: str, element_col: str
) -> DataFrame:
    """Explode ``array`` to one row per element, with its 1-based position in the ``number`` column."""
    # An inner explode would make Spark compute the array a second time, to filter out empty ones.
    exploded = rows.select(
        "*", F.posexplode_outer(array).alias(number, element_col)
    ).drop(array)
    return exploded.where(F.col(number).isNotNull()).withColumn(
        number, F.col(number) + 1
    )


def build_stem_dictionary(
    rows: DataFrame, profile: TextProfile, text: str = "item_description"
) -> DataFrame:
    """Return each distinct ``word`` with its ``stem``, word count, stem count and stem document frequency."""
    words = rows.select(
        clean_tokens(word_tokens(text), profile.stop_words).alias("word")
    )
    # Append each distinct stem with a null word after the (word, stem) pairs, to compute document frequency.
    pairs = F.arrays_zip(
        "word", F.concat("stems", F.array_distinct("stems")).alias("stem")
    )
    counts = (
        words.withColumn("stems", stems("word"))
        .select(F.inline(pairs))
        .groupBy("word", "stem")
        .count()
    )

    stem_window = Window.partitionBy("stem")
    is_word = F.col("word").isNotNull()
    return counts.select(
        "word",
        "stem",
        F.col("count").alias("word_count"),
        F.sum(F.when(is_word, F.col("count"))).over(stem_window).alias("stem_count"),
        F.sum(F.when(~is_word, F.col("count"))).over(stem_window).alias("stem_df"),
    ).where(is_word)


def _materialize_as_text(documents: DataFrame) -> DataFrame:
    """Materialize ``terms`` as a string of space-prefixed terms, since array overhead exceeds a short term's size."""
    serialized = materialize(
        documents.withColumn("terms", F.concat_ws(" ", F.lit(""), "terms"))
    )
    return serialized.withColumn(
        "terms", F.slice(F.split("terms", " "), 2, F.octet_length("terms"))
    )


@lru_cache(maxsize=8)
def _cached_terms_column(
    context: SparkContext, profile: TextProfile, text: str
) -> Column:
    """Build the terms expression. Cached per SparkContext, because each stop word costs a JVM call."""
    if profile.is_stemmed:
        return stems(clean_tokens(word_tokens(text), profile.stop_words))
    return clean_tokens(whitespace_tokens(text), profile.stop_words)
