"""Document quality classifier using histogram gradient-boosted trees over document-level statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from spendsort.llm.histogram_trees import HistogramTrees
from spendsort.llm.ragged import Ragged, map_texts, matrix_rows
from spendsort.llm.selection import labelled_sample
from spendsort.llm.text_statistics import statistics_matrix

MAX_EXAMPLES = 50_000
# Dropping a good document costs more than keeping a borderline one, so the threshold is below 0.5.
MIN_SCORE = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """Binary classifier that scores document quality from the text alone."""

    trees: HistogramTrees

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_examples: int = MAX_EXAMPLES,
    ) -> "QualityClassifier":
        """Train on the binary ``label`` using a sample of at most ``max_examples`` labelled documents.

        Features are computed on the executors, so no text is collected to the driver. Null labels are ignored
        and examples are deduplicated. If there are no labels, every text scores 0.5.
        """
        features = map_texts(
            lambda texts: matrix_rows(statistics_matrix(texts)).as_lists(),
            "text",
            "array<float>",
        )
        sample = labelled_sample(documents, labels, label, max_examples)
        table = sample.select("label", features.alias("statistics")).toArrow()
        feature_rows = Ragged.of_lists(table["statistics"].combine_chunks())
        feature_matrix = feature_rows.values.reshape(
            len(feature_rows), feature_rows.lengths.max(initial=0)
        )
        examples = np.unique(
            np.column_stack([table["label"].to_numpy(), feature_matrix]), axis=0
        )
        return cls(HistogramTrees.fit(examples[:, 1:], examples[:, 0]))

    def score(self, text_col: Column | str) -> Column:
        """Return the probability that each text is high quality, without truncation. Null is scored as empty text.

        Identical texts get identical scores. No other column is read, so column names cannot conflict.
        Empty input gives an empty result.
        """
        return map_texts(
            lambda texts: pa.array(self.trees.probabilities(statistics_matrix(texts))),
            text_col,
            "double",
        )

    def keep_good(
        self, documents: DataFrame, text_col: str = "text", min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Filter to rows that score at least ``min_score``, preserving all columns."""
        return documents.where(self.score(text_col) >= min_score)
