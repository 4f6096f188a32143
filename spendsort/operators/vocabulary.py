"""Vocabulary fitting, term statistics and vocabulary coverage.

A vocabulary grows with its corpus, so it is kept as a DataFrame. ``cf`` is the collection frequency
(total occurrences) and ``df`` is the document frequency (number of documents containing the term).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendsort.operators.documents import passthrough_columns, explode_terms
from spendsort.operators.lookup import (
    SizedTable,
    lookup,
    lookup_terms,
    measure_table,
    create_small_table,
)
from spendsort.operators.ordering import number_rows, with_running_total
from spendsort.session import materialize

MIN_COUNT = 2
FREQUENCIES = ("cf", "df")


def term_frequencies(documents: DataFrame) -> DataFrame:
    """Return ``term``, ``cf`` and ``df`` for every term, with no frequency threshold."""
    # Explode each document's occurrences (counted for cf) followed by its distinct terms (counted for df).
    with_sizes = documents.select("terms", F.size("terms").alias("n_terms"))
    exploded_terms = F.posexplode(F.concat("terms", F.array_distinct("terms"))).alias(
        "place", "term"
    )
    is_occurrence = F.col("place") < F.col("n_terms")
    grouped = with_sizes.select("n_terms", exploded_terms).groupBy("term")
    return grouped.agg(
        F.count_if(is_occurrence).alias("cf"), F.count_if(~is_occurrence).alias("df")
    )


def assign_term_ids(terms: DataFrame) -> SizedTable:
    """Assign consecutive, zero-based ``term_id`` values to distinct terms in alphabetical order."""
    numbered = number_rows(terms, ["term"], "term_id", start=0)
    return numbered.select(*terms.columns, F.col("term_id").cast("int"))


def fit_vocabulary(
    documents: DataFrame,
    counted_by: str = "cf",
    min_count: int = MIN_COUNT,
    max_terms: int | None = None,
) -> SizedTable:
    """Index the terms with a frequency of at least ``min_count``, optionally limited to the top ``max_terms``."""
    frequent_terms = term_frequencies(documents).where(F.col(counted_by) >= min_count)
    if max_terms is not None:
        frequent_terms = frequent_terms.orderBy(F.desc(counted_by), "term").limit(
            max_terms
        )
    return assign_term_ids(frequent_terms)


def with_df_term_ids(vocabulary: SizedTable, min_count: int = MIN_COUNT) -> DataFrame:
    """Add ``df_term_id``: the term's ID under a document frequency threshold, or null if it falls below it."""
    meets_threshold = F.col("df") >= min_count
    with_totals = with_running_total(
        vocabulary, [], meets_threshold.cast("int"), "_kept", position="term_id"
    )
    return with_totals.withColumn(
        "df_term_id", F.when(meets_threshold, F.col("_kept") - 1).cast("int")
    ).drop("_kept")


def top_terms(
    documents: DataFrame, limit: int, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the ``limit`` most frequent terms with their rank and cumulative share of all occurrences."""
    frequencies = materialize(_collection_frequencies(documents))
    (n_occurrences,) = frequencies.agg(F.sum("cf")).first()
    top = (
        frequencies.where(F.col("cf") >= min_count)
        .orderBy(F.desc("cf"), "term")
        .limit(limit)
    )
    rank_window = Window.orderBy(F.desc("cf"), "term")
    return top.select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).alias("term_id"),
        F.row_number().over(rank_window).alias("frequency_rank"),
        "cf",
        (F.sum("cf").over(rank_window) / F.lit(n_occurrences)).alias("covered_share"),
    )


def find_singleton_terms(documents: DataFrame, key: str) -> DataFrame:
    """Return the terms that occur exactly once, each with the ``key`` of its document."""
    occurrences = explode_terms(documents.select(key, "terms")).where(
        F.col("term").isNotNull()
    )
    term_counts = occurrences.groupBy("term").agg(
        F.count("*").alias("cf"), F.min(key).alias(key)
    )
    return term_counts.where(F.col("cf") == 1).drop("cf")


def term_histories(documents: DataFrame, time_col: str) -> DataFrame:
    """Return each term's ``cf``, ``df`` and ``first_uses`` (the times of its first ``MIN_COUNT`` occurrences)."""
    occurrences = explode_terms(documents.select(time_col, "terms")).where(
        F.col("term").isNotNull()
    )
    # Each task keeps only a term's earliest occurrences before the shuffle, so frequent terms don't cause skew.
    ranked = occurrences.withColumn(
        "rank", F.row_number().over(Window.partitionBy("term").orderBy(time_col))
    )
    first_uses = ranked.where(F.col("rank") <= MIN_COUNT).select(
        "term", F.array(time_col).alias("first_uses")
    )
    return merge_term_histories(
        term_frequencies(documents).unionByName(first_uses, allowMissingColumns=True)
    )


def merge_term_histories(histories: DataFrame) -> DataFrame:
    """Merge the :func:`term_histories` of a small number of corpus subsets."""
    first_uses = F.slice(
        F.sort_array(F.flatten(F.collect_list("first_uses"))), 1, MIN_COUNT
    )
    totals = (F.sum(name).alias(name) for name in FREQUENCIES)
    return histories.groupBy("term").agg(*totals, first_uses.alias("first_uses"))


def vocabulary_differences(
    training: DataFrame, scoring: DataFrame, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the terms that reach ``min_count`` only in training (``missing``) or only in scoring (``extra``)."""
    combined = training.select("terms", F.lit(True).alias("trains")).union(
        scoring.select("terms", F.lit(False))
    )
    counts = (
        explode_terms(combined)
        .where(F.col("term").isNotNull())
        .groupBy("term")
        .agg(
            F.count_if("trains").alias("training_cf"),
            F.count_if(~F.col("trains")).alias("scoring_cf"),
        )
    )
    in_training = F.col("training_cf") >= min_count
    in_scoring = F.col("scoring_cf") >= min_count
    side = F.when(in_training, "missing").otherwise("extra").alias("side")
    return counts.where(in_training != in_scoring).select(
        "term", side, "training_cf", "scoring_cf"
    )


def compute_coverage(
    documents: DataFrame, vocabulary: SizedTable, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute vocabulary coverage for each group.

    Returns ``n_lines`` (documents), ``n_terms`` (occurrences), ``n_known`` (in-vocabulary occurrences)
    and ``n_blind`` (documents with no in-vocabulary term).
    """
    per_document = (
        lookup_terms(
            explode_terms(documents), vocabulary, ["term"], F.lit(True).alias("_known")
        )
        .groupBy(*passthrough_columns(documents))
        .agg(F.count("term").alias("n_terms"), F.count("_known").alias("n_known"))
    )
    return per_document.groupBy(*group_by).agg(
        F.count("*").alias("n_lines"),
        F.coalesce(F.sum("n_terms"), F.lit(0)).alias("n_terms"),
        F.coalesce(F.sum("n_known"), F.lit(0)).alias("n_known"),
        F.count_if(F.col("n_known") == 0).alias("n_blind"),
    )


def matrix_sizes_by_threshold(
    documents: DataFrame, max_threshold: int = 10
) -> DataFrame:
    """Count the matrix's features, non-zero cells and non-empty rows for each ``cf`` and ``df`` threshold from 1 up.

    A term passes every threshold up to its frequency, and a document every threshold up to that
    of its most frequent term, so two small histograms cover all thresholds at once.
    """
    capped_frequencies = [
        F.least(name, F.lit(max_threshold)).cast("int").alias(name)
        for name in FREQUENCIES
    ]
    terms = measure_table(
        materialize(
            term_frequencies(documents).select(
                "term", *capped_frequencies, F.col("df").alias("n_cells")
            )
        )
    )
    by_term = terms.rows.groupBy(*FREQUENCIES).agg(
        F.count("*").alias("n_features"), F.sum("n_cells").alias("n_cells")
    )
    by_document = (
        lookup(
            explode_terms(documents),
            terms,
            ["term"],
            "inner",
            terms.rows.withColumnRenamed("n_cells", "count"),
        )
        .groupBy(*passthrough_columns(documents))
        .agg(*(F.max(name).alias(name) for name in FREQUENCIES))
        .groupBy(*FREQUENCIES)
        .agg(F.count("*").alias("n_items"))
    )
    placeholder_row = create_small_table(
        documents.sparkSession, [(max_threshold, max_threshold)], "cf int, df int"
    )

    size_columns = ["n_features", "n_cells", "n_items"]
    return (
        by_term.unionByName(by_document, allowMissingColumns=True)
        .unionByName(placeholder_row, allowMissingColumns=True)
        .unpivot(size_columns, list(FREQUENCIES), "counted_by", "level")
        .withColumn("min_count", F.explode(F.sequence(F.lit(1), "level")))
        .groupBy("counted_by", "min_count")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in size_columns))
    )


def _collection_frequencies(documents: DataFrame) -> DataFrame:
    occurrences = explode_terms(documents.select("terms")).where(
        F.col("term").isNotNull()
    )
    return occurrences.groupBy("term").agg(F.count("*").alias("cf"))
