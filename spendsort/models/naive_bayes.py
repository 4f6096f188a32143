"""Multinomial naive Bayes, fitted from term counts.

The model depends only on rows of ``label, term, count, n_examples``, which are additive over any
partitioning of the data. That makes it cheap to refit incrementally. Unlabelled text is counted
under a null label, as it still contributes to the vocabulary.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendsort.functions.arrays import number_array, string_array
from spendsort.models.base import Classifier, TrainingSet, collect_classes
from spendsort.models.scores import predict_from_scores, linear_scores
from spendsort.operators.documents import explode_terms
from spendsort.operators.lookup import SizedTable
from spendsort.operators.matrix import cells
from spendsort.operators.vocabulary import MIN_COUNT
from spendsort.session import materialize

# Effectively no smoothing, but enough to avoid log(0).
SMOOTHING = 1e-10


def tally(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count term occurrences and examples by ``label``. Documents without terms don't count as examples."""
    occurrences = explode_terms(documents.select(*by, "label", "terms")).where(
        F.col("term").isNotNull()
    )
    return occurrences.groupBy(*by, "label", "term").agg(
        F.count("*").alias("count"), F.count_if("opens_document").alias("n_examples")
    )


def merge_counts(term_counts: DataFrame) -> DataFrame:
    """Sum partial counts by label and term."""
    return term_counts.groupBy("label", "term").agg(
        F.sum("count").alias("count"), F.sum("n_examples").alias("n_examples")
    )


@dataclass(frozen=True)
class NaiveBayes(Classifier):
    """Naive Bayes classifier whose vocabulary table maps each term to its ``counts`` in the classes where it occurs."""

    algorithm = "NB"

    class_totals: Sequence[int]
    smoothing: float

    @classmethod
    def fit(cls, examples: TrainingSet, smoothing: float = SMOOTHING) -> "NaiveBayes":
        """Fit on a prepared document-term matrix, using its full vocabulary."""
        term_counts = (
            cells(examples.rows)
            .groupBy("label", "term_id")
            .agg(
                F.sum("tf").alias("count"),
                F.count_if("opens_document").alias("n_examples"),
            )
            .join(examples.vocabulary.rows.select("term", "term_id"), "term_id", "full")
        )
        return cls.from_tallies(term_counts.fillna({"count": 0}), 0, smoothing)

    @classmethod
    def from_tallies(
        cls,
        term_counts: DataFrame,
        min_count: int = MIN_COUNT,
        smoothing: float = SMOOTHING,
    ) -> "NaiveBayes":
        """Fit on merged counts. The vocabulary contains the terms with at least ``min_count`` total occurrences."""
        entry = F.when(
            F.col("label").isNotNull(), F.struct("label", "count", "n_examples")
        )
        meets_min_count = F.col("term").isNotNull() & (F.sum("count") >= min_count)
        term_columns = [
            name for name in ("term", "term_id") if name in term_counts.columns
        ]
        aggregations = (
            meets_min_count.alias("kept"),
            F.sum("count").alias("cf"),
            F.collect_list(entry).alias("entries"),
        )
        terms = materialize(term_counts.groupBy(*term_columns).agg(*aggregations))

        # Compute class totals and vocabulary size in one pass, counting each term only at its first entry.
        in_vocabulary = F.col("kept")
        is_first = F.coalesce("place", F.lit(0)) == 0
        entry_bytes = 48 + F.octet_length(F.concat_ws("", "term", "entry.label"))
        summary = collect_classes(
            terms.select(
                "term", "kept", F.posexplode_outer("entries").alias("place", "entry")
            )
            .groupBy("entry.label")
            .agg(
                F.sum("entry.n_examples").alias("n_examples"),
                F.sum(F.when(in_vocabulary, F.col("entry.count")).otherwise(0)).alias(
                    "total"
                ),
                F.count_if(in_vocabulary & is_first).alias("n_terms"),
                F.sum(F.when(in_vocabulary, entry_bytes).otherwise(0)).alias("n_bytes"),
            )
        )
        vocabulary = SizedTable(
            terms.where(in_vocabulary).select(
                *term_columns,
                "cf",
                F.map_from_arrays("entries.label", "entries.count").alias("counts")
            ),
            n_rows=sum(row.n_terms for row in summary),
            n_bytes=sum(row.n_bytes for row in summary),
        )
        class_stats = sorted(row for row in summary if row.label is not None)
        class_sizes = {row.label: row.n_examples for row in class_stats}
        return cls(
            class_sizes, vocabulary, [row.total for row in class_stats], smoothing
        )

    @property
    def log_priors(self) -> list[float]:
        n_examples = self.n_examples
        return [math.log(count / n_examples) for count in self.class_sizes.values()]

    def predict(self, df: DataFrame) -> DataFrame:
        log_likelihoods = F.transform(
            string_array(self.classes), self._log_likelihood
        ).alias("weights")
        weights = self.vocabulary.select(
            "*", log_likelihoods, added_bytes=8 * len(self.classes)
        )
        return predict_from_scores(
            linear_scores(df, weights, self.log_priors), self.classes
        )

    def parameters(self) -> DataFrame:
        """Return one row per class (``label``) and vocabulary term, with counts, log prior and log likelihood."""
        pairs = self.vocabulary.rows.select(
            "*", F.posexplode(string_array(self.classes)).alias("index", "label")
        )
        label, index = F.col("label"), F.col("index")
        return pairs.select(
            "label",
            "term",
            number_array(self.class_sizes.values(), "long")[index].alias("n_examples"),
            _count_for_label(label).alias("term_count"),
            number_array(self.log_priors)[index].alias("log_prior"),
            self._log_likelihood(label, index).alias("log_likelihood"),
        )

    def _log_likelihood(self, label: Column, index: Column) -> Column:
        totals = number_array(
            total + self.vocabulary.n_rows * self.smoothing
            for total in self.class_totals
        )
        return F.log((_count_for_label(label) + self.smoothing) / totals[index])


def _count_for_label(label: Column) -> Column:
    return F.coalesce(F.try_element_at("counts", label), F.lit(0))
