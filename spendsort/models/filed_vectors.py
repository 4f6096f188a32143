"""File-backed vectors for SVMs with so many terms that only a few models fit in one process's memory.

Each pass shuffles the partial gradients by SVM, and each SVM's task takes one optimizer step. Between passes the
vectors are stored one per file in a directory shared by all executors. Files are immutable, so tasks are safe to
retry, and a pass writes only the few vectors that changed. No vector passes through the driver.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from spendsort.models.blocks import Block, as_lists
from spendsort.models.hinge import (
    BEST,
    N_VECTORS,
    NEGATIVE_PULL,
    POSITIVE_PULL,
    TRIAL,
    HingeOptimizer,
    PassStats,
    Trial,
)
from spendsort.sources.filesystem import open_storage

# Maximum number of SVMs per pass, which bounds the directory's size.
MACHINES_AT_ONCE = 16
# Approximate number of weights a task holds in memory while summing gradients.
_WEIGHTS_AT_ONCE = 1 << 20

# Maps the row index of each of an SVM's nonzero vectors to its file name.
FileNames = dict[int, str]
# Returns, by side (positive or negative) and trial, the ``PassStats`` values followed by the per-term gradient sums.
GradientSumFn = Callable[[Sequence[Block], Sequence[Trial], np.ndarray], np.ndarray]


class _VectorFileStore(NamedTuple):
    folder: str
    n_terms: int

    def add(self, vector: np.ndarray) -> str:
        (storage, path), name = open_storage(self.folder), uuid.uuid4().hex
        with storage.open_output_stream(f"{path}/{name}") as file:
            file.write(vector.data)
        return name

    def read(
        self, names: Sequence[str | None], start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Read one row per file name, optionally limited to a range of terms. A name of None gives a row of zeros."""
        storage, path = open_storage(self.folder)
        vectors = np.zeros((len(names), (end or self.n_terms) - start))
        for vector, name in zip(vectors, names, strict=True):
            if name:
                with storage.open_input_file(f"{path}/{name}") as file:
                    vector[:] = np.frombuffer(
                        file.read_at(vector.nbytes, start * vector.itemsize)
                    )
        return vectors


class FileBackedVectors:
    """SVM vectors stored in a new directory. The packed ``blocks`` refer to the ascending ``term_ids`` by index."""

    capacity = MACHINES_AT_ONCE

    def __init__(
        self,
        blocks: DataFrame,
        n_machines: int,
        term_ids: np.ndarray,
        folder: str,
        sum_pulls: GradientSumFn,
    ):
        self._spark = blocks.sparkSession
        self._files = _VectorFileStore(folder, len(term_ids))
        self._sum_pulls = sum_pulls
        self._blocks = blocks.rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK)
        self._term_ids = self._spark.sparkContext.broadcast(term_ids)
        self._names: list[FileNames] = [{} for _ in range(n_machines)]

    def start_from(self, weights: DataFrame) -> None:
        """Initialize the first trial from ``weight`` by ``machine`` and ``term_id``; missing weights stay zero."""
        files = self._files
        term_ids_broadcast = self._term_ids

        def write_initial_weights(group: pa.Table) -> pa.Table:
            _, term_indices, rows = np.intersect1d(
                term_ids_broadcast.value, group["term_id"], return_indices=True
            )
            vector = np.zeros(files.n_terms)
            vector[term_indices] = group["weight"].to_numpy()[rows]
            return pa.table(
                {"machine": group["machine"][:1], "name": [files.add(vector)]}
            )

        for machine, name in (
            weights.groupBy("machine")
            .applyInArrow(write_initial_weights, "machine int, name string")
            .collect()
        ):
            self._names[machine] = {TRIAL: name}

    def step(
        self, trials: Sequence[Trial], optimizers: Mapping[int, HingeOptimizer]
    ) -> None:
        """Run one pass at the trial weights and advance each SVM's optimizer to its next trial."""
        states = [
            (self._names[trial.machine], optimizers[trial.machine]) for trial in trials
        ]
        weight_files = [names.get(TRIAL) for names, _ in states]
        gradients = self._blocks.mapPartitionsWithIndex(
            partial(
                _compute_partition_gradients,
                self._sum_pulls,
                self._files,
                trials,
                weight_files,
            )
        )
        updates = (
            gradients.partitionBy(len(trials), int)
            .values()
            .mapPartitionsWithIndex(partial(_update_machine, self._files, states))
        )
        for trial, (names, optimizer), (new_names, state) in zip(
            trials, states, updates.collect(), strict=True
        ):
            vars(optimizer).update(state)
            self._keep(trial.machine, names | new_names)
        updates.cleanShuffleDependencies()

    def retire(self, machine: int) -> None:
        """Keep only the best weights of an SVM that has converged."""
        self._keep(machine, {BEST: self._names[machine][BEST]})

    def by_term(self) -> DataFrame:
        """Return the converged SVMs' ``weights`` for each ``term_id`` present in the examples."""
        files = self._files
        term_ids_broadcast = self._term_ids
        names = [file_names.get(BEST) for file_names in self._names]

        def read_weights_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            start = batch["id"][0].as_py()
            end = batch["id"][-1].as_py() + 1
            weights = as_lists(files.read(names, start, end).T)
            return pa.record_batch(
                {"term_id": term_ids_broadcast.value[start:end], "weights": weights}
            )

        return self._spark.range(files.n_terms).mapInArrow(
            partial(map, read_weights_batch), "term_id int, weights array<double>"
        )

    def close(self) -> None:
        """Unpersist the cached blocks."""
        self._blocks.unpersist()

    def _keep(self, machine: int, names: FileNames) -> None:
        """Record ``names`` as the SVM's current files and delete the obsolete ones written by this fit."""
        storage, path = open_storage(self._files.folder)
        for name in set(self._names[machine].values()) - set(names.values()):
            storage.delete_file(f"{path}/{name}")
        self._names[machine] = names


def _compute_partition_gradients(
    sum_pulls: GradientSumFn,
    files: _VectorFileStore,
    trials: Sequence[Trial],
    weights: Sequence[str | None],
    partition_no: int,
    partition: Iterable[tuple],
) -> Iterator[tuple[int, tuple]]:
    """Yield the partition number and the indices and values of its nonzero sums, keyed by trial index."""
    blocks = list(map(Block.from_buffers, partition))
    batch_size = _WEIGHTS_AT_ONCE // files.n_terms + 1
    for start in range(0, len(trials), batch_size):
        batch = slice(start, start + batch_size)
        for trial_index, sums in enumerate(
            sum_pulls(blocks, trials[batch], files.read(weights[batch])).swapaxes(0, 1),
            start,
        ):
            indices = np.flatnonzero(sums != 0)
            yield trial_index, (
                partition_no,
                indices.astype(np.uint32),
                sums.take(indices),
            )


def _update_machine(
    files: _VectorFileStore,
    states: Sequence[tuple[FileNames, HingeOptimizer]],
    turn: int,
    parts: Iterable[tuple],
) -> Iterator[tuple[FileNames, dict]]:
    """Run one optimizer step for an SVM and yield its new file names and optimizer state.

    Partial sums are added in partition order to keep the fit deterministic.
    """
    (names, optimizer), n_stats = states[turn], len(PassStats._fields)
    sums = np.zeros((2, n_stats + files.n_terms))
    for _, indices, values in sorted(parts, key=itemgetter(0)):
        sums.ravel()[indices] += values
    vectors = files.read([names.get(row) for row in range(N_VECTORS)])
    vectors[POSITIVE_PULL : NEGATIVE_PULL + 1] = sums[:, n_stats:]
    changed_rows = optimizer.step(PassStats(*sums[0, :n_stats]), vectors)
    yield {row: files.add(vectors[row]) for row in changed_rows}, vars(optimizer)
