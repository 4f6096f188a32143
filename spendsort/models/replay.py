"""Walk-forward backtest of naive Bayes, simulating retraining at the start of every period.

Counts are additive over time, so running totals give every period's model at once. The text is
scanned twice, once to count and once to score, regardless of the number of periods.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendsort.functions.arrays import string_array
from spendsort.models.base import collect_classes
from spendsort.models.naive_bayes import SMOOTHING, tally
from spendsort.models.scores import predict_from_scores, linear_scores
from spendsort.operators.documents import filter_non_empty
from spendsort.operators.lookup import (
    SizedTable,
    lookup,
    measure_table,
    create_small_table,
)
from spendsort.operators.vocabulary import MIN_COUNT
from spendsort.session import materialize


def backtest_retraining(
    documents: DataFrame, min_count: int = MIN_COUNT, smoothing: float = SMOOTHING
) -> DataFrame:
    """Evaluate each ``period``'s examples using a vocabulary and model fitted on all earlier documents.

    Documents need a ``label`` and a ``period`` date. Returns ``n_features``, ``n_train``, ``n_test``,
    ``n_correct`` and ``accuracy`` for each period that has both test examples and earlier training examples.
    """
    term_counts = materialize(
        _with_entry_period(tally(documents, by=["period"]), min_count)
    )
    classes = sorted(
        label
        for (label,) in collect_classes(term_counts.select("label").dropna().distinct())
    )
    period_models = _fit_period_models(term_counts, classes, smoothing)

    train_counts = lookup(
        _counts_before_period(term_counts, classes), period_models, ["period"], "inner"
    )
    log_likelihoods = F.zip_with(
        "counts", "totals", lambda count, total: F.log((count + smoothing) / total)
    )
    period_terms = measure_table(term_counts.select("period", "term").distinct())
    weights = SizedTable(
        train_counts.select("period", "term", log_likelihoods.alias("weights")),
        period_terms.n_rows,
        period_terms.n_bytes + 8 * len(classes) * period_terms.n_rows,
    )

    labelled = filter_non_empty(documents.where(F.col("label").isNotNull()))
    likelihood_scores = linear_scores(
        labelled, weights, [0.0] * len(classes), also_on=["period"]
    )
    examples = lookup(likelihood_scores, period_models, ["period"], "inner")
    scored = examples.withColumn(
        "scores", F.zip_with("scores", "log_priors", lambda score, prior: score + prior)
    )
    return (
        predict_from_scores(scored, classes)
        .groupBy("period", "n_features", "n_train")
        .agg(
            F.count("*").alias("n_test"),
            F.count_if(F.col("predicted") == F.col("label")).alias("n_correct"),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n_test"))
    )


def _with_entry_period(term_counts: DataFrame, min_count: int) -> DataFrame:
    """Add ``entered``: the period in which the term's running total reached ``min_count``. Later vocabularies include it."""
    term_window = Window.partitionBy("term")
    flagged = term_counts.withColumn(
        "reached", F.sum("count").over(term_window.orderBy("period")) >= min_count
    )
    return flagged.withColumn(
        "entered", F.min(F.when(F.col("reached"), F.col("period"))).over(term_window)
    ).drop("reached")


def _counts_before_period(term_counts: DataFrame, classes: Sequence[str]) -> DataFrame:
    """For each period and vocabulary term that occurs in it, return the per-class ``counts`` over all earlier periods."""
    entries = F.collect_list(F.struct("period", "label", "count")).alias("entries")
    by_term = term_counts.where(
        F.col("entered").isNotNull() & F.col("label").isNotNull()
    ).groupBy("term", "entered")
    later_periods = F.filter(
        F.array_distinct("entries.period"), lambda period: period > F.col("entered")
    )
    by_class = F.transform(
        string_array(classes),
        lambda label: F.filter("entries", lambda entry: entry["label"] == label),
    )

    def sum_earlier_counts(class_entries: Column) -> Column:
        earlier_entries = F.filter(
            class_entries, lambda entry: entry["period"] < F.col("period")
        )
        return F.aggregate(
            earlier_entries,
            F.lit(0).cast("long"),
            lambda total, entry: total + entry["count"],
        )

    histories = by_term.agg(entries).select(
        "term", later_periods.alias("periods"), by_class.alias("by_class")
    )
    per_period = histories.select(
        "term", "by_class", F.explode("periods").alias("period")
    )
    return per_period.select(
        "period", "term", F.transform("by_class", sum_earlier_counts).alias("counts")
    )


def _fit_period_models(
    term_counts: DataFrame, classes: Sequence[str], smoothing: float
) -> SizedTable:
    """Compute each period's sizes, log priors and smoothed class totals, collecting only O(periods * classes) rows."""
    # A term's occurrences count towards the class totals only once it has entered the vocabulary.
    vocabulary_counts = term_counts.where(F.col("entered").isNotNull())
    increments_df = (
        term_counts.select("period", "label", "n_examples")
        .unionByName(
            vocabulary_counts.select(
                F.greatest("period", "entered").alias("period"), "label", "count"
            ),
            True,
        )
        .unionByName(
            vocabulary_counts.select(
                F.col("entered").alias("period"), "term"
            ).distinct(),
            True,
        )
        .groupBy("period", "label")
        .agg(F.sum("n_examples"), F.sum("count"), F.count("term"))
    )
    increments = {
        (period, label): sums
        for period, label, *sums in increments_df.fillna(0).collect()
    }

    models = []
    n_features = 0
    running_totals = np.zeros((len(classes), 3), np.int64)
    for period in sorted({period for period, _ in increments}):
        if n_train := int(running_totals[:, 0].sum()):
            log_priors = [
                math.log(count / n_train) if count else -math.inf
                for count in running_totals[:, 0]
            ]
            models.append(
                (
                    period,
                    n_features,
                    n_train,
                    log_priors,
                    (running_totals[:, 1] + n_features * smoothing).tolist(),
                )
            )
        n_features += increments.get((period, None), (0, 0, 0))[2]
        for index, label in enumerate(classes):
            running_totals[index] += increments.get((period, label), 0)

    schema = "period date, n_features long, n_train long, log_priors array<double>, totals array<double>"
    n_bytes = len(models) * (64 + 16 * len(classes))
    return SizedTable(
        create_small_table(term_counts.sparkSession, models, schema),
        len(models),
        n_bytes,
    )
