"""Multiclass gradient-boosted trees on sparse term counts, trained with a softmax loss.

Spark ML's boosted trees only support binary labels and densify every row, which rules out a realistic vocabulary.
Here each boosting stage adds one tree per class, grown from the gradients and Hessians of the loss over the
non-zero entries only (Chen and Guestrin, "A scalable tree boosting system", 2016). Split finding is exact: every
node considers all terms and all their thresholds, given its own rows.

Examples are stored with their scores in materialized shards; passes over the data return only aggregates and
finished trees. All sums are exact, so the trees do not depend on the partitioning.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendsort.functions.arrays import string_array
from spendsort.models.base import Classifier, TrainingSet, known_occurrences
from spendsort.models.blocks import as_lists, flatten_lists, rebatch, spans
from spendsort.models.boosting_growth import Growth
from spendsort.models.boosting_levels import (
    ENTRY_BYTES,
    FEW_ROOT_ENTRIES,
    TREE_EXAMPLES,
    LevelPasses,
)
from spendsort.models.boosting_shards import (
    ALWAYS_TRUE_SPLIT,
    NO_SPLIT,
    SUMS_SCHEMA,
    SplitRequest,
    Shard,
    Stage,
)
from spendsort.models.questions import (
    max_feature_for_count,
    max_feature_for_term,
    decode_term_id,
    decode_threshold,
    with_threshold_features,
)
from spendsort.models.scores import predict_from_scores
from spendsort.operators.documents import passthrough_columns
from spendsort.operators.lookup import broadcast_limit, lookup_terms
from spendsort.operators.matrix import build_count_matrix
from spendsort.session import freeze_worker_gc, materialize

# Checkpoint interval for scores. Between checkpoints, each pass reapplies the newer trees to the stored scores.
_STAGES_PER_CHECKPOINT = 5
_SCORES_PER_SHARD = 1 << 20
_NODES = (
    "stage long, label long, node long, question long, value double, n_examples long"
)


class _BoostingParams(NamedTuple):
    n_classes: int
    stages: int
    depth: int
    rate: float
    grid: float

    def growth(self) -> Growth:
        return Growth(self.n_classes, self.depth, self.rate)


@dataclass(frozen=True)
class BoostedTrees(Classifier):
    """Boosted tree classifier. ``trees`` has one row per node, so it scales with settings and classes, not data."""

    algorithm = "XGB"

    trees: pa.Table

    @classmethod
    def fit(
        cls, examples: TrainingSet, stages: int = 100, depth: int = 6, rate: float = 0.3
    ) -> "BoostedTrees":
        """Train ``stages`` trees per class on all examples, starting from scores of zero.

        Each child of a split must have a Hessian sum of at least 1, and leaf values are L2-regularized.
        """
        if min(stages, depth) < 1:
            raise ValueError("Boosting needs at least one stage and one level.")
        # Use the finest quantization grid on which a sum over all examples is exact in double precision.
        settings = _BoostingParams(
            len(examples.classes),
            stages,
            depth,
            rate,
            2.0 ** (examples.n_examples.bit_length() - 51),
        )
        labelled = examples.rows.select(
            *examples.key,
            examples.class_index().alias("label"),
            "term_ids",
            "term_counts",
        )
        features = F.array_append(
            "features", F.lit(ALWAYS_TRUE_SPLIT).cast("long")
        ).alias("features")
        rows = examples.dealt(with_threshold_features(labelled)).select(
            "label", features
        )
        shard_schema = ", ".join(f"{name} binary" for name in Shard._fields)
        shards = materialize(
            rows.mapInArrow(partial(_as_shards, settings.n_classes), shard_schema)
        )

        size_aggs = (
            F.count("*"),
            F.sum(F.octet_length("columns")),
            F.sum(F.octet_length("questions") / 8),
        )
        n_shards, n_bytes, n_split_entries = shards.agg(*size_aggs).first()
        # Per class, a pass returns roughly the size of the non-zero entries, and less as the shards get larger.
        fits_in_memory = settings.n_classes * n_bytes <= broadcast_limit(
            shards.sparkSession
        )
        has_large_roots = settings.n_classes * n_split_entries > FEW_ROOT_ENTRIES
        if fits_in_memory and n_shards == 1:
            trees = shards.mapInArrow(
                partial(_boost_single_shard, settings), _NODES
            ).toArrow()
        elif (has_large_roots or not fits_in_memory) and (
            splits := _collect_candidate_splits(shards)
        ) is not None:
            trees = pa.Table.from_batches(
                _boost_by_levels(shards, splits, settings, has_large_roots)
            )
        else:
            trees = pa.Table.from_batches(_boost(shards, settings, fits_in_memory))
        return cls(examples.class_sizes, examples.vocabulary, trees)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Predict class probabilities as the softmax of each class's summed leaf values."""
        *node_index, node_splits, values, _ = (
            column.to_numpy() for column in self.trees
        )
        shape = [index.max() + 1 for index in node_index]
        splits = np.full(shape, NO_SPLIT)
        leaf_values = np.zeros(shape)
        splits[tuple(node_index)], leaf_values[tuple(node_index)] = node_splits, values

        def score(term_ids: pa.Array, term_counts: pa.Array) -> pa.Array:
            row_indices, terms = flatten_lists(term_ids)
            max_features = max_feature_for_count(terms, flatten_lists(term_counts)[1])
            order = np.argsort(max_features)
            row_indices, max_features = row_indices[order], max_features[order]

            def find_matching_rows(
                split_ids: np.ndarray,
            ) -> tuple[np.ndarray, np.ndarray]:
                ends = max_features.searchsorted(
                    max_feature_for_term(split_ids), "right"
                )
                split_indices, entry_indices = spans(
                    max_features.searchsorted(split_ids), ends
                )
                return split_indices, row_indices[entry_indices]

            stage_scores = (
                stage.scores(len(term_ids), find_matching_rows)
                for stage in map(Stage, splits, leaf_values)
            )
            return as_lists(sum(stage_scores).T)

        matrix = (
            build_count_matrix(rows, self.vocabulary)
            if "terms" in rows.columns
            else rows
        )
        scores = F.arrow_udf(score, "array<double>")("term_ids", "term_counts").alias(
            "scores"
        )
        return predict_from_scores(
            matrix.select(*passthrough_columns(matrix), known_occurrences(), scores),
            self.classes,
        )

    def nodes(self) -> DataFrame:
        """Return each node's split or ``leaf_value`` and its ``n_examples``, by ``round_no`` (1-based) and ``label``.

        The root is node 1. Counts of ``term`` up to ``threshold`` go to ``2 * node_id``, others to ``2 * node_id + 1``.
        """
        split = F.nullif("question", F.lit(NO_SPLIT))
        nodes = self.vocabulary.rows.sparkSession.createDataFrame(
            self.trees
        ).withColumn("term_id", decode_term_id(split))
        return lookup_terms(nodes, self.vocabulary, ["term_id"], "term").select(
            (F.col("stage") + 1).cast("int").alias("round_no"),
            string_array(self.classes)[F.col("label").cast("int")].alias("label"),
            F.col("node").cast("int").alias("node_id"),
            "term",
            (decode_threshold(split) - 1).alias("threshold"),
            F.when(split.isNull(), F.col("value")).alias("leaf_value"),
            "n_examples",
        )


def _as_shards(
    n_classes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        Shard.of(batch, n_classes).pack()
        for batch in rebatch(batches, _SCORES_PER_SHARD // n_classes + 1)
    )


def _boost(
    shards: DataFrame, settings: _BoostingParams, fits_in_memory: bool
) -> Iterator[pa.RecordBatch]:
    pending, speculative_splits, schema = [], {}, StructType.fromDDL(SUMS_SCHEMA)

    def run_pass(stage: Stage, *requests: SplitRequest | None) -> DataFrame:
        return shards.mapInArrow(
            partial(_sum_shards, pending, settings.grid, stage, requests), schema
        )

    for stage_index in range(settings.stages):
        if len(pending) == _STAGES_PER_CHECKPOINT:
            shards, pending = (
                materialize(
                    shards.mapInArrow(partial(_update_scores, pending), shards.schema)
                ),
                [],
            )
        if fits_in_memory:
            growth = settings.growth().in_memory(
                lambda *args: run_pass(*args).toArrow(), speculative_splits
            )
        else:
            growth = settings.growth().in_tables(run_pass)
        pending, speculative_splits = [*pending, growth.stage], growth.leaders
        yield _as_nodes(stage_index, growth)


def _collect_candidate_splits(shards: DataFrame) -> np.ndarray | None:
    """Return the sorted, distinct candidate splits of all shards, or None if one histogram is too large to collect."""

    def extract_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"question": shard.questions})
            for shard in Shard.unpack(batches)
        )

    splits = shards.mapInArrow(extract_splits, "question long").distinct()
    if ENTRY_BYTES * splits.count() > broadcast_limit(shards.sparkSession):
        return None
    return np.sort(splits.toArrow()["question"].to_numpy())


def _boost_by_levels(
    shards: DataFrame,
    splits: np.ndarray,
    settings: _BoostingParams,
    has_large_roots: bool,
) -> Iterator[pa.RecordBatch]:
    with closing(
        LevelPasses(shards, splits, settings.n_classes, settings.grid)
    ) as passes:
        stages, speculative_splits = [], dict.fromkeys(
            range(settings.n_classes), splits[:0]
        )
        for stage_index in range(settings.stages):
            if has_large_roots:
                initial_trees, roots, speculative_splits = passes.attempt(
                    stages, settings.depth, speculative_splits, TREE_EXAMPLES
                )
            else:
                initial_trees, roots = None, passes.roots(stages)
            growth = settings.growth()
            growth.by_levels(
                growth.in_tasks(roots, passes.trees, TREE_EXAMPLES, initial_trees),
                passes.yes_sides,
            )
            stages.append(growth.stage)
            yield _as_nodes(stage_index, growth)


def _boost_single_shard(
    settings: _BoostingParams, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train all stages in one task. A single shard (a few thousand examples) needs no further jobs to merge sums."""
    for shard in Shard.unpack(batches):

        def run_pass(stage: Stage, *requests: SplitRequest | None) -> pa.Table:
            return pa.Table.from_batches(
                shard.sums(settings.grid, stage, request) for request in requests
            )

        speculative_splits = {}
        for stage_index in range(settings.stages):
            growth = settings.growth().in_memory(run_pass, speculative_splits)
            shard, speculative_splits = shard.after([growth.stage]), growth.leaders
            yield _as_nodes(stage_index, growth)


def _sum_shards(
    pending: Sequence[Stage],
    grid: float,
    stage: Stage,
    requests: Sequence[SplitRequest | None],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    freeze_worker_gc()
    updated_shards = (shard.after(pending) for shard in Shard.unpack(batches))
    return (
        shard.sums(grid, stage, request)
        for shard in updated_shards
        for request in requests
    )


def _update_scores(
    pending: Sequence[Stage], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (shard.after(pending).pack() for shard in Shard.unpack(batches))


def _as_nodes(number: int, growth: Growth) -> pa.RecordBatch:
    node_index, (splits, values) = np.nonzero(growth.totals[2]), growth.stage
    sizes = growth.totals[2][node_index].astype(np.int64)
    columns = (
        np.full_like(sizes, number),
        *node_index,
        splits[node_index],
        values[node_index],
        sizes,
    )
    return pa.record_batch(
        list(columns), [column.split()[0] for column in _NODES.split(", ")]
    )
