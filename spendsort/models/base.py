"""Base class and shared utilities for classifiers.

A classifier stores all parameters that scale with the vocabulary in one table, with one row per term.
If that table is too large to broadcast, a shuffle join is used, so the vocabulary never has to fit on one
machine. Classifiers accept documents (joined on term) or a matrix in the model's own layout (joined on term id).
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Any, ClassVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spendsort.functions.arrays import string_array
from spendsort.operators.documents import passthrough_columns, explode_terms
from spendsort.operators.lookup import SizedTable, lookup_terms, split_by_frequency
from spendsort.operators.matrix import cells
from spendsort.sources.catalog import Draft, Version

# The class count is capped because class names and per-class scores are embedded in query plans and rows.
MAX_CLASSES_SETTING = "spark.spendsort.maxClasses"
DEFAULT_MAX_CLASSES = 10_000
# Examples per task. Below the minimum, per-pass task overhead dominates; above the maximum, memory pressure does.
MIN_TASK_EXAMPLES = 12_000
MAX_TASK_EXAMPLES = 500_000


@dataclass(frozen=True)
class TrainingSet:
    """Labelled matrix rows (with ``key`` and ``label`` columns), their vocabulary and per-class example counts."""

    rows: DataFrame
    key: Sequence[str]
    vocabulary: SizedTable
    class_sizes: dict[str, int]

    @classmethod
    def of(
        cls, rows: DataFrame, key: Sequence[str], vocabulary: SizedTable
    ) -> "TrainingSet":
        class_sizes = collect_classes(rows.groupBy("label").count())
        if not class_sizes:
            raise ValueError("There are no labelled examples to train on.")
        return cls(rows, key, vocabulary, dict(sorted(class_sizes)))

    @property
    def classes(self) -> list[str]:
        return list(self.class_sizes)

    @property
    def n_examples(self) -> int:
        return sum(self.class_sizes.values())

    @property
    def n_partitions(self) -> int:
        """The number of partitions to use for iterative training."""
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        target_partitions = min(
            parallelism, math.ceil(self.n_examples / MIN_TASK_EXAMPLES)
        )
        return max(target_partitions, math.ceil(self.n_examples / MAX_TASK_EXAMPLES))

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Hash-partition ``rows`` by the training set's key columns to distribute them evenly."""
        return rows.repartition(self.n_partitions, *self.key)

    def class_index(self) -> Column:
        """Return the 0-based index of each row's label in ``classes``."""
        return (F.array_position(string_array(self.classes), F.col("label")) - 1).cast(
            "int"
        )


@dataclass(frozen=True)
class Classifier(ABC):
    """A fitted model with class sizes (labels in code point order) and a ``vocabulary`` of per-term parameters."""

    algorithm: ClassVar[str]

    class_sizes: Mapping[str, int]
    vocabulary: SizedTable

    @property
    def classes(self) -> list[str]:
        return list(self.class_sizes)

    @property
    def n_examples(self) -> int:
        return sum(self.class_sizes.values())

    @property
    def predicts_within_rows(self) -> bool:
        """Whether :meth:`predict` runs without joins and therefore needs no unique row key."""
        tables = (
            value for value in vars(self).values() if isinstance(value, SizedTable)
        )
        return (
            len(self.classes) > 1
            and self.vocabulary.n_rows > 0
            and all(table.fits_broadcast for table in tables)
        )

    @abstractmethod
    def predict(self, rows: DataFrame) -> DataFrame:
        """Replace the terms with ``n_known``, the most probable class (``predicted``) and its ``probability``.

        A document with no in-vocabulary terms gets the model's prediction for an all-zero feature vector.
        """

    def save(self, draft: Draft) -> dict[str, Any]:
        """Write the model's tables to a draft and return its remaining parameters as JSON-serializable values."""
        parameters = {}
        for name, value in (
            (field.name, getattr(self, field.name)) for field in fields(self)
        ):
            if isinstance(value, SizedTable):
                draft.write(name, value)
            elif isinstance(value, pa.Table):
                draft.write(name, draft.catalog.spark.createDataFrame(value))
            else:
                parameters[name] = value
        return parameters

    @classmethod
    def load(cls, version: Version, parameters: dict[str, Any]) -> "Classifier":
        arrow_tables = {
            field.name: version.read(field.name).toArrow()
            for field in fields(cls)
            if field.type is pa.Table
        }
        sized_tables = {
            field.name: version.read_sized(field.name)
            for field in fields(cls)
            if field.type is SizedTable
        }
        return cls(**sized_tables, **arrow_tables, **parameters)


def collect_classes(classes_df: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per class, raising ``ValueError`` if it exceeds the class limit."""
    limit = int(
        classes_df.sparkSession.conf.get(MAX_CLASSES_SETTING, str(DEFAULT_MAX_CLASSES))
    )
    rows = classes_df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"There are more than {limit} distinct labels. If that is right, raise {MAX_CLASSES_SETTING}."
        )
    return rows


def known_occurrences() -> Column:
    """Compute ``n_known`` for a matrix row as the sum of its term counts."""
    return F.expr(
        "aggregate(term_counts, 0L, (total, count) -> total + count) AS n_known"
    )


def aggregate_terms(
    rows: DataFrame, table: SizedTable, agg_expr: Column, also_on: Sequence[str] = ()
) -> DataFrame:
    """Explode documents or matrix rows into terms with ``tf``, join their ``weights``, and aggregate per row.

    ``n_known`` counts the matched occurrences. If the table is too large to broadcast, its most frequent terms
    are still broadcast. They make up most of any text, and only occurrences of the remaining terms are shuffled.
    """
    if "terms" in rows.columns:
        # Sort the terms so that floating-point sums are bit-identical regardless of word order.
        key = "term"
        terms_df = explode_terms(
            rows.withColumn("terms", F.sort_array("terms"))
        ).withColumn("tf", F.lit(1))
    else:
        key, terms_df = "term_id", cells(rows)
    join_keys = [*also_on, key]
    columns = ("weights", F.lit(1).alias("_known"))
    if parts := split_by_frequency(table):
        frequent, rare = parts
        remaining_df = lookup_terms(
            lookup_terms(terms_df, frequent, join_keys, how="anti"),
            rare,
            join_keys,
            *columns,
        )
        joined_df = lookup_terms(
            terms_df, frequent, join_keys, *columns, how="inner"
        ).unionByName(remaining_df)
    else:
        joined_df = lookup_terms(terms_df, table, join_keys, *columns)
    n_known = F.expr("coalesce(sum(tf * _known), 0) AS n_known")
    return joined_df.groupBy(*passthrough_columns(rows)).agg(n_known, agg_expr)
