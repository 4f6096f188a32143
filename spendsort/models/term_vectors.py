"""Storage backends for the per-term vectors used to train binary SVMs ("machines").

Every term has its own weight, regardless of vocabulary size. The SVMs are independent, so as many as fit in memory
are trained at once, and each pass broadcasts their weights. If only a few fit, each SVM runs in its own task. If an
SVM is too large for a task, the vectors are stored in a table keyed by machine and term, which each pass joins to the
examples. In every case, Spark sums the examples' gradient contributions ("pulls") by machine and term.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendsort.models.blocks import Block, as_lists, as_matrix, pack, unpack
from spendsort.models.filed_vectors import MACHINES_AT_ONCE, FileBackedVectors
from spendsort.models.hinge import (
    BEST,
    N_VECTORS,
    NEGATIVE_PULL,
    POSITIVE_PULL,
    TRIAL,
    HingeOptimizer,
    PassStats,
    Trial,
    absorb,
    advance,
    inner_products,
    longest_step,
)
from spendsort.models.scores import linear_scores
from spendsort.operators.lookup import SizedTable, broadcast_limit
from spendsort.session import cached, freeze_worker_gc, materialize, scratch_folder
from spendsort.sources.filesystem import is_arrow_accessible

NOTHING_LEFT_OUT = -1

# Memory budget as a multiple of the broadcast limit. It can exceed the limit as only one of the vectors is broadcast.
_HELD_PER_BROADCAST = 2
# Memory allowed for a single-SVM task, as a multiple of that budget.
_TASK_PER_HELD = 4
# Checkpoint interval for the vectors table, which bounds recomputation after an executor is lost.
_PASSES_PER_CHECKPOINT = 4
# Above this many tasks, partial sums are aggregated on the executors before being collected.
_TASKS_FETCHED = 16
# Texts with more term occurrences than this are treated as long.
_USUAL_LENGTH = 30
# Examples that exceed the margin by this multiple of the temperature contribute no gradient, keeping the sums sparse.
_CLEARANCE = 16
# Negative term ids used to send each SVM's ``PassStats`` fields along with its gradients.
_PASS_IDS = np.arange(-len(PassStats._fields), 0)
_PULLS = "machine int, term_id int, positive double, negative double"

MachineCallbacks = Mapping[int, Callable[[np.ndarray], np.ndarray | None]]


class _DriverOptimizedVectors:
    """Base class for backends whose optimizers run in this process and only see summaries of the vectors."""

    def step(
        self, trials: Sequence[Trial], optimizers: Mapping[int, HingeOptimizer]
    ) -> None:
        """Run one pass at the trial weights and advance each optimizer to its next trial."""
        stats = self.pull(trials)
        self.change(
            {
                svm_id: partial(absorb, slot=optimizer.free_slot)
                for svm_id, optimizer in optimizers.items()
            }
        )
        products = self.summarize(dict.fromkeys(optimizers, inner_products), F.sum)
        steps = {
            svm_id: optimizer.answer(stats[svm_id], products[svm_id])
            for svm_id, optimizer in optimizers.items()
        }
        max_steps = self.summarize(
            {
                svm_id: partial(longest_step, move=step)
                for svm_id, step in steps.items()
            },
            F.max,
        )

        updates = {}
        for svm_id, step in steps.items():
            (divisor,) = np.maximum(
                max_steps[svm_id], longest_step(optimizers[svm_id].intercept, step)
            )
            updates[svm_id] = partial(advance, move=step, divisor=divisor)
            updates[svm_id](optimizers[svm_id].intercept)
        self.change(updates)


class InMemoryVectors(_DriverOptimizedVectors):
    """Stores the vectors of up to ``capacity`` active SVMs in this process. Inactive SVMs keep only their weights.

    The vectors cover ``term_ids``, which are sorted in ascending order and referenced by index in ``blocks``.
    """

    def __init__(
        self,
        blocks: DataFrame | Block,
        n_machines: int,
        term_ids: np.ndarray,
        capacity: int,
    ):
        self._blocks = blocks
        self._term_ids = term_ids
        self.capacity = capacity
        self._weights = np.zeros((n_machines, len(term_ids)))
        self._vectors: dict[int, np.ndarray] = {}

    def start_from(self, weights: DataFrame) -> None:
        """Set the initial trial ``weight`` by ``machine`` and ``term_id``. Unspecified weights remain zero."""
        for batch in weights.where(F.col("weight") != 0).toArrow().to_batches():
            svm_id, term_id, weight = (column.to_numpy() for column in batch.columns)
            indices = self._term_ids.searchsorted(term_id)
            is_used = indices < self._term_ids.searchsorted(term_id, "right")
            self._weights[svm_id[is_used], indices[is_used]] = weight[is_used]

    def pull(self, trials: Sequence[Trial]) -> dict[int, PassStats]:
        """Run one pass at the trial weights, store the per-term gradients and return each SVM's statistics."""
        svm_ids = [trial.machine for trial in trials]
        for svm_id in set(svm_ids) - set(self._vectors):
            self._vectors[svm_id] = np.zeros((N_VECTORS, self._weights.shape[1]))
            self._vectors[svm_id][TRIAL] = self._weights[svm_id]
        sums = self._sum_pulls(
            trials, np.array([self._vectors[svm_id][TRIAL] for svm_id in svm_ids])
        )
        totals = _allocate_gradients(len(svm_ids), len(self._term_ids))
        offsets = np.zeros(len(self._weights), np.intp)
        offsets[svm_ids] = np.arange(len(svm_ids)) * totals.shape[2]
        for batch in sums.to_batches():
            svm_id, term_id, *gradients = (
                column.to_numpy() for column in batch.columns
            )
            bins = offsets[svm_id] + term_id + len(_PASS_IDS)
            for total, gradient in zip(totals, gradients, strict=True):
                np.add.at(total.ravel(), bins, gradient)
        for index, svm_id in enumerate(svm_ids):
            self._vectors[svm_id][POSITIVE_PULL : NEGATIVE_PULL + 1] = totals[
                :, index, len(_PASS_IDS) :
            ]
        return dict(
            zip(
                svm_ids,
                map(PassStats._make, totals[0, :, : len(_PASS_IDS)]),
                strict=True,
            )
        )

    def retire(self, machine: int) -> None:
        """Keep a converged SVM's best weights and release its other vectors to free capacity."""
        self._weights[machine] = self._vectors.pop(machine)[BEST]

    def change(self, updates: MachineCallbacks) -> None:
        """Apply each update function to its SVM's vectors in place."""
        for svm_id, update in updates.items():
            update(self._vectors[svm_id])

    def summarize(
        self, summary_fns: MachineCallbacks, agg_fn: Callable[[str], Column]
    ) -> dict[int, np.ndarray]:
        """Return a small summary array per given SVM. Summaries of term partitions must be mergeable by ``agg_fn``."""
        return {
            svm_id: summary_fn(self._vectors[svm_id])
            for svm_id, summary_fn in summary_fns.items()
        }

    @property
    def matrix(self) -> np.ndarray:
        """The weights of the converged SVMs, with one row per term and one column per SVM."""
        return self._weights.T

    def by_term(self) -> DataFrame:
        """Return the converged SVMs' ``weights`` for each ``term_id`` present in the examples."""
        spark = self._blocks.sparkSession
        broadcast_weights = spark.sparkContext.broadcast(
            (self._term_ids, self._weights)
        )

        # Tasks read their rows from a broadcast, since a table embedded in the plan would be copied several times.
        def lookup_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            (term_ids, weights), indices = (
                broadcast_weights.value,
                batch["id"].to_numpy(),
            )
            return pa.record_batch(
                {
                    "term_id": term_ids[indices],
                    "weights": as_lists(weights[:, indices].T),
                }
            )

        return spark.range(len(self._term_ids)).mapInArrow(
            partial(map, lookup_rows), "term_id int, weights array<double>"
        )

    @cached_property
    def _n_tasks(self) -> int:
        return self._blocks.rdd.getNumPartitions()

    def _sum_pulls(self, trials: Sequence[Trial], weights: np.ndarray) -> pa.Table:
        """Return gradient sums by machine and term, possibly as several partial sums per key."""
        broadcast_weights = self._blocks.sparkSession.sparkContext.broadcast(weights)
        try:
            gradients_df = self._blocks.mapInArrow(
                lambda batches: compute_block_gradients(
                    batches, trials, broadcast_weights.value
                ),
                _PULLS,
            )
            return (
                gradients_df
                if self._n_tasks <= _TASKS_FETCHED
                else _added_up(gradients_df)
            ).toArrow()
        finally:
            broadcast_weights.destroy()


class TaskLocalVectors(InMemoryVectors):
    """Stores the vectors within a task that holds all of its SVMs' examples in a single block."""

    def __init__(self, block: Block, n_machines: int, n_terms: int):
        super().__init__(block, n_machines, np.arange(n_terms), n_machines)

    def _sum_pulls(self, trials: Sequence[Trial], weights: np.ndarray) -> pa.Table:
        return pa.table(_gradients_at_weights([self._blocks], trials, weights))


class TableVectors(_DriverOptimizedVectors):
    """Stores rows of ``machine``, ``term_id`` and ``vectors``, with the same interface as :class:`InMemoryVectors`.

    Most passes materialize only the two new gradient vectors. The rest are derived from those and the last
    checkpoint, so executors only cache them and recompute any lost partitions.
    """

    def __init__(self, examples: DataFrame, n_machines: int, vocabulary: SizedTable):
        self.capacity = n_machines
        self._examples = examples
        self._vocabulary = vocabulary
        self._unstored: list[DataFrame] = []
        svm_ids = F.explode(F.sequence(F.lit(0), F.lit(n_machines - 1))).alias(
            "machine"
        )
        self._rows = vocabulary.rows.select(
            svm_ids, "term_id", F.array_repeat(F.lit(0.0), N_VECTORS).alias("vectors")
        )

    def start_from(self, weights: DataFrame) -> None:
        vectors = F.expr(
            f"transform(vectors, (zero, place) -> if(place = {TRIAL}, coalesce(weight, zero), zero))"
        )
        joined_df = self._rows.join(weights, ["machine", "term_id"], "left")
        self._rows = materialize(
            joined_df.select("machine", "term_id", vectors.alias("vectors"))
        )

    def pull(self, trials: Sequence[Trial]) -> dict[int, PassStats]:
        weights = with_weights(
            self._vocabulary,
            self.by_term(TRIAL, [trial.machine for trial in trials]),
            len(trials),
        )
        matrix_df = self._examples.withColumns(
            {"term_ids": F.col("features"), "term_counts": F.col("counts")}
        )

        def compute_gradients(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _gradients_from_scores(
                    Block.of(batch), trials, as_matrix(batch["scores"]).T
                )
                for batch in batches
            )

        scored_df = linear_scores(matrix_df, weights, [0.0] * len(trials))
        sums_df = materialize(
            _added_up(scored_df.mapInArrow(compute_gradients, _PULLS))
        )
        gradients = F.array(
            *(F.coalesce(name, F.lit(0.0)) for name in ("positive", "negative"))
        )
        updated = F.concat(
            F.slice("vectors", 1, POSITIVE_PULL),
            gradients,
            F.slice("vectors", NEGATIVE_PULL + 2, N_VECTORS),
        )
        joined_df = self._rows.join(sums_df, ["machine", "term_id"], "left")
        self._keep(joined_df.select("machine", "term_id", updated.alias("vectors")))
        return _extract_pass_stats(sums_df.where(F.col("term_id") < 0).toArrow())

    def change(self, updates: MachineCallbacks) -> None:
        def update_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for svm_id, rows, vectors in _group_by_machine(batches):
                if svm_id in updates:
                    updates[svm_id](vectors)
                yield rows.set_column(2, "vectors", as_lists(vectors.T))

        self._rows = self._rows.mapInArrow(
            update_batches, "machine int, term_id int, vectors array<double>"
        )

    def summarize(
        self, summary_fns: MachineCallbacks, agg_fn: Callable[[str], Column]
    ) -> dict[int, np.ndarray]:
        def summarize_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for svm_id, _, vectors in _group_by_machine(batches):
                if svm_id in summary_fns:
                    yield pa.record_batch(
                        {"machine": [svm_id], "summary": [summary_fns[svm_id](vectors)]}
                    )

        partials_df = self._rows.mapInArrow(
            summarize_batches, "machine long, summary array<double>"
        )
        merged_df = (
            partials_df.select("machine", F.posexplode("summary"))
            .groupBy("machine", "pos")
            .agg(agg_fn("col"))
        )
        values = (
            merged_df.toArrow()
            .sort_by([("machine", "ascending"), ("pos", "ascending")])[2]
            .to_numpy()
        )
        return dict(
            zip(sorted(summary_fns), values.reshape(len(summary_fns), -1), strict=True)
        )

    def retire(self, machine: int) -> None:
        """Do nothing, since the table has capacity for all SVMs."""

    def by_term(
        self, vector_index: int = BEST, svm_ids: Sequence[int] | None = None
    ) -> DataFrame:
        vectors_df = (
            self._rows.where(F.col("machine").isin(svm_ids)) if svm_ids else self._rows
        )
        entries = F.sort_array(
            F.collect_list(
                F.struct("machine", F.col("vectors")[vector_index].alias("weight"))
            )
        )
        return vectors_df.groupBy("term_id").agg(entries["weight"].alias("weights"))

    def close(self) -> None:
        """Unpersist the cached DataFrames."""
        while self._unstored:
            self._unstored.pop().unpersist()

    def _keep(self, rows: DataFrame) -> None:
        if len(self._unstored) + 1 >= _PASSES_PER_CHECKPOINT:
            self._rows = materialize(rows)
            self.close()
            return
        # The new rows depend on the previous pass's cache, so only the one before that can be unpersisted.
        for stale_df in self._unstored[-2:-1]:
            stale_df.unpersist()
        self._rows = rows.persist()
        self._unstored.append(self._rows)


Vectors = InMemoryVectors | FileBackedVectors | TableVectors


@contextmanager
def term_vectors(
    examples: DataFrame, n_machines: int, vocabulary: SizedTable, n_fits: int = 1
) -> Iterator[Vectors]:
    """Yield zero-initialized vectors for ``examples``, which need a key and the columns read by :meth:`Block.of`.

    The memory budget is split across ``n_fits`` concurrent fits, but each gets capacity for at least one SVM.
    """
    memory_budget = _HELD_PER_BROADCAST * max(broadcast_limit(examples.sparkSession), 0)
    term_ids = _select_in_memory_terms(
        examples, n_machines, vocabulary, memory_budget, n_fits
    )
    if term_ids is not None:
        vector_bytes = 8 * len(term_ids)
        capacity = (
            memory_budget // n_fits // max(vector_bytes, 8) - n_machines
        ) // N_VECTORS
        if vector_bytes and 2 * capacity < min(n_machines, MACHINES_AT_ONCE):
            with scratch_folder(examples.sparkSession) as folder:
                if is_arrow_accessible(folder):
                    file_vectors = FileBackedVectors(
                        pack(examples, term_ids),
                        n_machines,
                        term_ids,
                        folder,
                        _sum_gradients,
                    )
                    with closing(file_vectors):
                        yield file_vectors
                    return
        if vector_bytes * (N_VECTORS + n_machines) <= memory_budget:
            with cached(pack(examples, term_ids)) as blocks:
                yield InMemoryVectors(blocks, n_machines, term_ids, max(capacity, 1))
            return
    with cached(examples), closing(
        TableVectors(examples, n_machines, vocabulary)
    ) as vectors:
        yield vectors


def _select_in_memory_terms(
    examples: DataFrame,
    n_machines: int,
    vocabulary: SizedTable,
    memory_budget: int,
    n_fits: int,
) -> np.ndarray | None:
    """Return all term ids if memory allows, else those in the examples, or None if one SVM won't fit in a task."""
    if 8 * (N_VECTORS + 1) * n_machines * vocabulary.n_rows <= memory_budget // n_fits:
        return np.arange(vocabulary.n_rows, dtype=np.int32)
    used_terms_df = examples.select(F.explode("features").alias("term_id")).distinct()
    max_terms = _TASK_PER_HELD * memory_budget // (8 * N_VECTORS)
    if vocabulary.n_rows > max_terms and used_terms_df.count() > max_terms:
        return None
    return np.sort(used_terms_df.toArrow()["term_id"].to_numpy()).astype(np.int32)


def with_weights(
    vocabulary: SizedTable, weights_df: DataFrame, n_machines: int
) -> SizedTable:
    """Join each term's ``weights`` to the vocabulary. Terms absent from the examples get zero weights."""
    weights = F.coalesce("weights", F.array_repeat(F.lit(0.0), n_machines)).alias(
        "weights"
    )
    joined_df = vocabulary.rows.join(weights_df.hint("merge"), "term_id", "left")
    terms_df = materialize(joined_df.select(*vocabulary.rows.columns, weights))
    return SizedTable(
        terms_df,
        vocabulary.n_rows,
        vocabulary.n_bytes + 8 * n_machines * vocabulary.n_rows,
    )


def compute_block_gradients(
    batches: Iterable[pa.RecordBatch], trials: Sequence[Trial], weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the gradients summed over packed blocks, given one row of ``weights`` per trial."""
    freeze_worker_gc()
    yield _gradients_at_weights(
        (block for batch in batches for block in unpack(batch)), trials, weights
    )


def _gradients_at_weights(
    blocks: Iterable[Block], trials: Sequence[Trial], weights: np.ndarray
) -> pa.RecordBatch:
    return _gradients_to_batch(
        trials,
        np.arange(weights.shape[1]),
        _sum_gradients(blocks, trials, weights).swapaxes(0, 1),
    )


def _sum_gradients(
    blocks: Iterable[Block], trials: Sequence[Trial], weights: np.ndarray
) -> np.ndarray:
    totals = _allocate_gradients(*weights.shape)
    for block in blocks:
        block, bins = block._replace(counts=1.0 * block.counts), np.append(
            _PASS_IDS, block.features
        ) + len(_PASS_IDS)
        contributions = (
            weight_row.take(block.features).take(block.columns) * block.counts
            for weight_row in weights
        )
        scores = (
            np.bincount(block.rows, contribution, len(block.labels))
            for contribution in contributions
        )
        for positive, negative, values in zip(
            *totals, _gradients_by_trial(block, trials, scores), strict=True
        ):
            positive[bins] += values[0]
            negative[bins] += values[1]
    return totals


def _allocate_gradients(n_trials: int, n_terms: int) -> np.ndarray:
    """Allocate zeros by class (positive, negative) and trial for the ``PassStats`` fields followed by the terms."""
    return np.zeros((2, n_trials, len(_PASS_IDS) + n_terms))


def _gradients_from_scores(
    block: Block, trials: Sequence[Trial], scores: Iterable[np.ndarray]
) -> pa.RecordBatch:
    return _gradients_to_batch(
        trials, block.features, _gradients_by_trial(block, trials, scores)
    )


def _gradients_to_batch(
    trials: Sequence[Trial], features: np.ndarray, gradients: Iterable[np.ndarray]
) -> pa.RecordBatch:
    term_ids = np.append(_PASS_IDS, features).astype(np.int32)
    parts = []
    for trial, values in zip(trials, gradients, strict=True):
        indices = np.flatnonzero((term_ids < 0) | values.any(axis=0))
        parts.append(
            (
                np.full(len(indices), trial.machine, np.int32),
                term_ids[indices],
                *values.take(indices, axis=1),
            )
        )
    columns = map(np.concatenate, zip(*parts, strict=True))
    return pa.record_batch(
        list(columns), ["machine", "term_id", "positive", "negative"]
    )


def _gradients_by_trial(
    block: Block, trials: Sequence[Trial], scores: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield positive- and negative-class rows per trial: ``PassStats`` slots, then the block's feature gradients."""
    n_features, label = len(block.features), None
    # A long text's margin changes more with each step, so its hinge loss gets proportionally more smoothing.
    length_scale = np.maximum(
        1, np.bincount(block.rows, block.counts, len(block.labels)) / _USUAL_LENGTH
    )
    for trial, trial_scores in zip(trials, scores, strict=True):
        if trial.label != label:
            label = trial.label
            is_negative = (block.labels != trial.label).astype(np.intp)
            signs = 1.0 - 2 * is_negative
            bins = block.columns + (n_features * is_negative).take(block.rows)
        slack = 1 - signs * (trial_scores + trial.intercept)
        temperature = trial.temperature * length_scale
        cost = (
            trial.cost
            * (block.reserved != trial.left_out)
            * (slack > -_CLEARANCE * temperature)
        )
        exp_term = np.exp(-np.minimum(np.abs(slack) / temperature, 100))
        dual_coef = np.maximum(slack > 0, exp_term) / (1 + exp_term) * cost

        hinge = (np.maximum(slack, 0) * cost).sum()
        smoothing = (temperature * np.log1p(exp_term) * cost).sum()
        stats = PassStats(
            hinge,
            hinge + smoothing,
            hinge - (dual_coef * slack).sum(),
            *np.bincount(is_negative, dual_coef, 2),
        )
        gradients = np.bincount(
            bins, dual_coef.take(block.rows) * block.counts, 2 * n_features
        )
        yield np.hstack(
            [[stats, np.zeros(len(stats))], gradients.reshape(2, n_features)]
        )


def _added_up(gradients_df: DataFrame) -> DataFrame:
    return (
        gradients_df.groupBy("machine", "term_id")
        .sum("positive", "negative")
        .toDF(*gradients_df.columns)
    )


def _extract_pass_stats(sums: pa.Table) -> dict[int, PassStats]:
    stats_table = sums.filter(pc.field("term_id") < 0).sort_by(
        [("machine", "ascending"), ("term_id", "ascending")]
    )
    values = stats_table["positive"].to_numpy().reshape(-1, len(_PASS_IDS))
    return dict(
        zip(
            stats_table["machine"].unique().to_pylist(),
            map(PassStats._make, values),
            strict=True,
        )
    )


def _group_by_machine(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        sorted_batch = batch.sort_by("machine")
        for svm_id, offset, count in zip(
            *np.unique(sorted_batch["machine"], True, False, True), strict=True
        ):
            rows = sorted_batch.slice(offset, count)
            yield int(svm_id), rows, as_matrix(rows["vectors"]).T.copy()
