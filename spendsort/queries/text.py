"""Tokenization, term frequency and vocabulary queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendsort.functions import text
from spendsort.operators import documents, sketches, vocabulary
from spendsort.operators.batches import BatchTerms
from spendsort.operators.documents import PROFILES, TextProfile
from spendsort.plans.preparation import Features, store_vocabulary
from spendsort.session import map_concurrently
from spendsort.sources.tables import read_profile, read_spread, read_table
from spendsort.sources.workspace import Run

TOP_TERMS = 512


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each labelled description into words, punctuation and clitics, with their positions."""
    items = read_spread(spark, data_dir, "labelled_items")
    tokens = items.select(
        "item_id", text.word_tokens("item_description").alias("tokens")
    )
    return documents.explode_with_position(tokens, "tokens", "token_no", "token")


def whitespace_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized terms of each labelled description, with their positions."""
    items = _read_item_documents(spark, data_dir, read_profile(spark, data_dir))
    return documents.explode_with_position(items, "terms", "term_no", "term")


def stem_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the labelled descriptions to its stem, showing which counts stemming merges."""
    items = read_spread(spark, data_dir, "labelled_items")
    return documents.build_stem_dictionary(
        items, read_profile(spark, data_dir, "stemmed")
    )


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies per transaction line, before vocabulary pruning."""
    lines = _read_line_documents(spark, data_dir, read_profile(spark, data_dir))
    return documents.term_counts(lines).select("line_id", "term", "run_id", "tf")


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and reload the training vocabulary, with term IDs for the collection and document frequency thresholds."""
    items = read_spread(spark, data_dir, "labelled_items")
    features = Features.load(
        store_vocabulary(Run.scratch(spark), items, read_profile(spark, data_dir))
    )
    return vocabulary.with_df_term_ids(features.vocabulary).select(
        "term", "term_id", "df_term_id", "cf", "df"
    )


def rare_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms below the frequency threshold, each with its source item."""
    singletons = vocabulary.find_singleton_terms(
        _read_item_documents(spark, data_dir, read_profile(spark, data_dir)), "item_id"
    )
    return singletons.join(
        read_table(spark, data_dir, "labelled_items"), "item_id"
    ).select("term", "item_id", "category_l4")


def top_terms_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 512 most frequent vocabulary terms and their cumulative corpus coverage."""
    return vocabulary.top_terms(
        _read_item_documents(spark, data_dir, read_profile(spark, data_dir)), TOP_TERMS
    )


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each scoring run's shared, missing and extra terms relative to the training vocabulary."""
    return _compute_vocabulary_drift(spark, data_dir, read_profile(spark, data_dir))


def vocabulary_drift_stemmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each scoring run's shared, missing and extra stems relative to the training vocabulary."""
    return _compute_vocabulary_drift(
        spark, data_dir, read_profile(spark, data_dir, "stemmed")
    )


def vocabulary_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that meet the frequency threshold in labelled items or transaction lines, but not both."""
    profile = read_profile(spark, data_dir)
    items = _read_item_documents(spark, data_dir, profile)
    lines = _read_line_documents(spark, data_dir, profile)
    return vocabulary.vocabulary_differences(items, lines)


def feature_counts_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training matrix size at collection and document frequency thresholds 1 to 10."""
    return vocabulary.matrix_sizes_by_threshold(
        _read_item_documents(spark, data_dir, read_profile(spark, data_dir))
    )


def compare_text_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare text profiles by vocabulary size and coverage of the transaction lines."""
    stop_words = read_profile(spark, data_dir).stop_words

    def evaluate_profile(name: str) -> DataFrame:
        profile = TextProfile.of(name, stop_words)
        train_vocab = vocabulary.fit_vocabulary(
            _read_item_documents(spark, data_dir, profile), profile.counted_by
        )
        return vocabulary.compute_coverage(
            _read_line_documents(spark, data_dir, profile).drop("run_id"), train_vocab
        ).select(
            F.lit(name).alias("profile"),
            F.lit(train_vocab.n_rows).cast("long").alias("n_features"),
            F.col("n_terms").alias("n_occurrences"),
            "n_known",
            "n_blind",
        )

    plain, stemmed = map_concurrently(spark, evaluate_profile, PROFILES)
    return plain.union(stemmed)


def distinct_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct term count of each scoring run, to predict its feature matrix width."""
    return sketches.approx_distinct_terms(
        _read_line_documents(spark, data_dir, read_profile(spark, data_dir)), "run_id"
    )


def frequent_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that make up roughly 0.1% or more of all transaction text, with approximate counts."""
    return sketches.approx_frequent_terms(
        _read_line_documents(spark, data_dir, read_profile(spark, data_dir))
    )


def _compute_vocabulary_drift(
    spark: SparkSession, data_dir: str, profile: TextProfile
) -> DataFrame:
    train_vocab = vocabulary.fit_vocabulary(
        _read_item_documents(spark, data_dir, profile), profile.counted_by
    )
    lines = _read_line_documents(spark, data_dir, profile)
    return BatchTerms.count(lines, "run_id", "line_id", profile.counted_by).drift(
        train_vocab
    )


def _read_item_documents(
    spark: SparkSession, data_dir: str, profile: TextProfile
) -> DataFrame:
    return profile.documents(
        read_spread(spark, data_dir, "labelled_items").select(
            "item_id", "item_description"
        )
    )


def _read_line_documents(
    spark: SparkSession, data_dir: str, profile: TextProfile
) -> DataFrame:
    lines = read_spread(spark, data_dir, "scoring_items")
    return profile.documents(lines.select("line_id", "run_id", "item_description"))
