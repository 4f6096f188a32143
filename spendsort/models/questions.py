"""Binary threshold features for decision tree splits, of the form ``term count >= threshold``.

A feature is a 64-bit integer, with the term id in the upper 32 bits and the threshold in the lower 32.
Each term has one threshold between every two consecutive counts observed in the examples, including zero.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendsort.models.blocks import flatten_lists, spans
from spendsort.operators.documents import passthrough_columns
from spendsort.operators.lookup import lookup_terms, materialize_and_measure
from spendsort.operators.matrix import cells

_THRESHOLD_BITS = 32
_HIGHEST_THRESHOLD = (1 << _THRESHOLD_BITS) - 1


def with_threshold_features(matrix: DataFrame) -> DataFrame:
    """Replace each matrix row's terms with ``features``: all the threshold features that the row satisfies.

    Cells are shuffled only if the feature lookup table is too large to broadcast.
    """
    cells_df = cells(matrix)
    term_count_pairs = materialize_and_measure(
        cells_df.where(F.isnotnull("term_id")).groupBy("term_id", "tf").count()
    )
    if term_count_pairs.fits_broadcast:
        return _encode_features_per_row(
            matrix, term_count_pairs.rows.select("term_id", "tf").toArrow()
        )
    by_term = term_count_pairs.rows.groupBy("term_id")
    observed_counts = materialize_and_measure(
        by_term.agg(
            F.sort_array(F.collect_list("tf")).alias("seen"), F.sum("count").alias("cf")
        )
    )

    def encode_feature(count: Column, index: Column) -> Column:
        threshold = (
            F.coalesce(F.floor((F.get("seen", index - 1) + count) / 2), F.lit(0)) + 1
        )
        return F.shiftleft(F.col("term_id").cast("long"), _THRESHOLD_BITS) + F.least(
            threshold, F.lit(_HIGHEST_THRESHOLD)
        )

    active_features = F.transform(
        F.filter("seen", lambda count: count <= F.col("tf")), encode_feature
    )
    by_row = lookup_terms(cells_df, observed_counts, ["term_id"], "seen").groupBy(
        *passthrough_columns(matrix)
    )
    return by_row.agg(F.flatten(F.collect_list(active_features)).alias("features"))


def decode_term_id(feature: Column) -> Column:
    return F.shiftright(feature, _THRESHOLD_BITS).cast("int")


def decode_threshold(feature: Column) -> Column:
    return feature.bitwiseAND(_HIGHEST_THRESHOLD)


def max_feature_for_count(terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the highest feature that each cell satisfies. It also satisfies all lower features of the same term."""
    return terms.astype(np.int64) << _THRESHOLD_BITS | np.minimum(
        counts, _HIGHEST_THRESHOLD
    )


def max_feature_for_term(features: np.ndarray) -> np.ndarray:
    return features | _HIGHEST_THRESHOLD


def _encode_features_per_row(
    matrix: DataFrame, term_count_pairs: pa.Table
) -> DataFrame:
    """Broadcast one feature per distinct (term, count) pair, and map each cell to its term's features up to its count."""
    sorted_pairs = term_count_pairs.sort_by(
        [("term_id", "ascending"), ("tf", "ascending")]
    )
    terms, counts = (np.asarray(column, np.int64) for column in sorted_pairs)
    term_starts = terms.searchsorted(terms)
    distinct_counts = np.unique(counts)
    thresholds = (
        np.where(
            term_starts == np.arange(len(terms)), 0, (np.roll(counts, 1) + counts) // 2
        )
        + 1
    )
    keys = terms << _THRESHOLD_BITS | distinct_counts.searchsorted(counts)
    feature_ids = max_feature_for_count(terms, thresholds)
    broadcast_lookup = matrix.sparkSession.sparkContext.broadcast(
        (distinct_counts, keys, term_starts, feature_ids)
    )

    def encode_features(term_ids: pa.Array, term_counts: pa.Array) -> pa.Array:
        distinct_counts, keys, term_starts, feature_ids = broadcast_lookup.value
        (rows, terms), (_, counts) = flatten_lists(term_ids), flatten_lists(term_counts)
        positions = keys.searchsorted(
            terms.astype(np.int64) << _THRESHOLD_BITS
            | distinct_counts.searchsorted(counts)
        )
        cell_indices, feature_indices = spans(term_starts[positions], positions + 1)
        return pa.ListArray.from_arrays(
            rows[cell_indices].searchsorted(np.arange(len(term_ids) + 1)),
            feature_ids[feature_indices],
        )

    features = F.arrow_udf(encode_features, "array<long>")("term_ids", "term_counts")
    return matrix.select(*passthrough_columns(matrix), features.alias("features"))
