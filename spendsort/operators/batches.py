"""Per-batch term frequency filtering for the documents being scored."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendsort.functions.arrays import remove_terms
from spendsort.operators.documents import explode_terms
from spendsort.operators.lookup import (
    SizedTable,
    lookup,
    lookup_sparse,
    lookup_terms,
    materialize_and_measure,
)
from spendsort.operators.vocabulary import MIN_COUNT
from spendsort.session import materialize


@dataclass(frozen=True)
class BatchTerms:
    """Batched documents and their per-batch term frequencies.

    ``key`` identifies a document within its ``batch``; neither may be null.
    """

    documents: DataFrame
    batch: str
    key: str
    min_count: int
    frequencies: DataFrame

    @classmethod
    def count(
        cls,
        documents: DataFrame,
        batch: str,
        key: str,
        counted_by: str = "cf",
        min_count: int = MIN_COUNT,
    ) -> "BatchTerms":
        """Compute the collection frequency (``cf``) or document frequency (``df``) per batch and term."""
        terms = F.array_distinct("terms") if counted_by == "df" else F.col("terms")
        frequencies = (
            explode_terms(documents.select(batch, key, terms.alias("terms")))
            .groupBy(batch, "term")
            .agg(
                F.count("term").alias("frequency"),
                F.min(key).alias(key),
                F.count_if("opens_document").alias("lines"),
            )
        )
        return cls(documents, batch, key, min_count, frequencies)

    def materialized(self) -> "BatchTerms":
        """Return a copy with the frequencies materialized for reuse."""
        return replace(self, frequencies=materialize(self.frequencies))

    def rare_terms(self, vocabulary: SizedTable) -> SizedTable:
        """Collect ``rare_terms``, the vocabulary terms below the threshold in a batch, for each document that has any."""
        rare_df = self.frequencies.where(F.col("frequency") < self.min_count)
        rare_df = lookup_terms(rare_df, vocabulary, ["term"], how="semi")
        # With a threshold of two, a rare term occurs in one document, whose key is already in the frequencies.
        # That avoids shuffling all occurrences by batch and term, both of which can be skewed.
        if self.min_count > 2:
            doc_terms = explode_terms(
                self.documents.select(
                    self.batch, self.key, F.array_distinct("terms").alias("terms")
                )
            )
            rare_df = lookup(
                doc_terms,
                materialize_and_measure(rare_df.select(self.batch, "term")),
                [self.batch, "term"],
                "semi",
            )
        return materialize_and_measure(
            rare_df.groupBy(self.key, self.batch).agg(
                F.collect_list("term").alias("rare_terms")
            )
        )

    def pruned(self, vocabulary: SizedTable) -> DataFrame:
        """Return all documents with rare vocabulary terms removed.

        Few documents are shuffled, and none if the rare terms can be broadcast.
        """
        if self.min_count <= 1:
            return self.documents
        joined = lookup_sparse(
            self.documents, self.rare_terms(vocabulary), [self.key, self.batch]
        )
        return joined.withColumn(
            "terms", remove_terms(F.col("terms"), F.col("rare_terms"))
        ).drop("rare_terms")

    def drift(self, vocabulary: SizedTable) -> DataFrame:
        """Count the shared, missing and extra terms in each batch's vocabulary relative to ``vocabulary``."""
        batch_term = F.when(F.col("frequency") >= self.min_count, F.col("term")).alias(
            "term"
        )
        known_terms = vocabulary.select("term", F.lit(True).alias("_known"))
        n_shared = F.count("_known")
        return (
            lookup(
                self.frequencies.select(self.batch, self.key, batch_term, "lines"),
                known_terms,
                ["term"],
            )
            .groupBy(self.batch)
            .agg(
                F.sum("lines").alias("n_lines"),
                n_shared.alias("n_shared"),
                (vocabulary.n_rows - n_shared).alias("n_missing"),
                (F.count("term") - n_shared).alias("n_extra"),
            )
        )
