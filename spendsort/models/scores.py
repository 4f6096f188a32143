"""Compute per-class scores from term weights and convert the scores to predictions."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendsort.functions.arrays import bind, number_array, string_array
from spendsort.models.base import aggregate_terms, known_occurrences
from spendsort.models.blocks import as_lists, as_matrix, flatten_lists
from spendsort.operators.documents import passthrough_columns
from spendsort.operators.lookup import SizedTable, large_constant
from spendsort.operators.matrix import count_listed_terms

# Spark's generated code uses one accumulator per class. The JVM won't compile that code for many
# more classes than this, so larger class sets are aggregated in chunks of this size.
CLASSES_AT_ONCE = 48
# Relative tolerance for ties, to absorb floating-point error.
_TIE = 1e-14


def linear_scores(
    rows: DataFrame,
    weights: SizedTable,
    intercepts: Sequence[float],
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Replace the term columns with ``n_known`` and per-class ``scores`` (intercept plus summed term ``weights``).

    Requires no shuffle unless the weights are too large to broadcast.
    """
    n_classes = len(intercepts)
    if n_classes and weights.n_rows and weights.fits_broadcast and not also_on:
        return _score_per_row(rows, weights, intercepts)
    if n_classes <= CLASSES_AT_ONCE:
        sums = _build_scores_column(
            f"{_weighted_sum_sql(index)} + {intercept!r}D"
            for index, intercept in enumerate(intercepts)
        )
        return aggregate_terms(rows, weights, sums, also_on)

    chunked_df = rows.withColumn(
        "_first", F.explode(number_array(range(0, n_classes, CLASSES_AT_ONCE), "int"))
    )
    sums = _build_scores_column(
        _weighted_sum_sql(f"_first + {index}") for index in range(CLASSES_AT_ONCE)
    )
    all_sums = F.slice(
        F.flatten(F.sort_array(F.collect_list(F.struct("_first", "scores")))["scores"]),
        1,
        n_classes,
    )
    scores = F.zip_with(
        all_sums, number_array(intercepts), lambda total, intercept: total + intercept
    )
    chunk_sums_df = aggregate_terms(chunked_df, weights, sums, also_on)
    return chunk_sums_df.groupBy(*passthrough_columns(rows), "n_known").agg(
        scores.alias("scores")
    )


def batched_scores(
    rows: DataFrame, weights: SizedTable, intercepts: Sequence[float]
) -> DataFrame:
    """Compute :func:`linear_scores` with a faster Arrow UDF, for models that already require Python workers."""
    if not (intercepts and weights.n_rows and weights.fits_broadcast):
        return linear_scores(rows, weights, intercepts)
    matrix_df, term_weights = _align_rows_and_weights(rows, weights)
    broadcast_weights = rows.sparkSession.sparkContext.broadcast(
        as_matrix(term_weights).T.copy()
    )

    def score_batch(term_ids: pa.Array, term_counts: pa.Array) -> pa.Array:
        (row_indices, flat_term_ids), counts = flatten_lists(term_ids), flatten_lists(
            term_counts
        )[1].astype(float)
        scores = np.outer(intercepts, np.ones(len(term_ids)))
        for class_scores, class_weights in zip(
            scores, broadcast_weights.value, strict=True
        ):
            np.add.at(
                class_scores, row_indices, counts * class_weights.take(flat_term_ids)
            )
        return as_lists(scores.T)

    scores = F.arrow_udf(score_batch, "array<double>")("term_ids", "term_counts").alias(
        "scores"
    )
    return matrix_df.select(
        *passthrough_columns(matrix_df), known_occurrences(), scores
    )


def predict_from_scores(scored_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Convert ``scores`` (unnormalized log probabilities) to ``predicted`` and ``probability``.

    Ties resolve to the first class. The maximum score is subtracted before the softmax to avoid
    underflow on long texts.
    """
    max_score = F.col("_best")
    exp_sum = F.col("_odds")
    softmax_df = scored_df.withColumn("_best", F.array_max("scores")).withColumn(
        "_odds",
        F.aggregate(
            "scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
        ),
    )
    # Skip the tie check when the top probability is well above 0.5, since no other class can match it.
    ties = F.transform(
        "scores", lambda score: score >= max_score - F.abs(max_score) * _TIE
    )
    top_pos = F.when(exp_sum < 1.9, F.array_position("scores", max_score)).otherwise(
        F.array_position(ties, True)
    )
    prediction_cols = {
        "predicted": F.get(string_array(classes), top_pos.cast("int") - 1),
        "probability": F.try_divide(F.lit(1.0), exp_sum),
    }
    return softmax_df.withColumns(prediction_cols).drop("scores", "_best", "_odds")


def _align_rows_and_weights(
    rows: DataFrame, weights: SizedTable
) -> tuple[DataFrame, pa.Array]:
    """Return the rows as a count matrix, and the collected weights indexed by that matrix's term ids."""
    sort_key = "term_id" if "term_id" in weights.rows.columns else "term"
    table = (
        weights.rows.select(F.col(sort_key).alias("order"), "term", "weights")
        .toArrow()
        .sort_by("order")
    )
    matrix_df = (
        count_listed_terms(rows, table["term"].to_pylist())
        if "terms" in rows.columns
        else rows
    )
    return matrix_df, table["weights"].combine_chunks()


def _score_per_row(
    rows: DataFrame, weights: SizedTable, intercepts: Sequence[float]
) -> DataFrame:
    matrix_df, term_weights = _align_rows_and_weights(rows, weights)

    def sum_scores(inputs: Column) -> Column:
        def add_term(acc: Column, entry: Column) -> Column:
            entry_weights = F.slice(
                inputs["weights"],
                entry["term_ids"] * len(intercepts) + 1,
                len(intercepts),
            )
            return F.zip_with(
                acc,
                entry_weights,
                lambda score, weight: score + entry["term_counts"] * weight,
            )

        return F.aggregate(inputs["cells"], number_array(intercepts), add_term)

    flat_weights = large_constant(rows.sparkSession, term_weights.flatten().to_numpy())
    inputs = F.struct(
        flat_weights.alias("weights"),
        F.arrays_zip("term_ids", "term_counts").alias("cells"),
    )
    # Each column is referenced once, so Spark collapses the two projections and never copies the weights into a row.
    inputs_df = matrix_df.select(
        *passthrough_columns(matrix_df),
        known_occurrences(),
        inputs.alias("_all_weights"),
    )
    return inputs_df.withColumn("scores", bind(F.col("_all_weights"), sum_scores)).drop(
        "_all_weights"
    )


def _weighted_sum_sql(index: int | str) -> str:
    return f"coalesce(sum(tf * get(weights, {index})), 0D)"


def _build_scores_column(expressions: Iterable[str]) -> Column:
    return F.expr(f"CAST(array({', '.join(expressions)}) AS array<double>) AS scores")
