"""Executor-side boosting logic: sum the softmax loss's gradients and hessians over a shard of the examples.

A shard is a sparse matrix, indexed once by row (CSR) and by candidate split (CSC). A pass then reads only the rows
that match a split under consideration; the other side of each split is derived by subtraction.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spendsort.models.blocks import flatten_lists, spans

NO_SPLIT = -1
# The condition "term 0 occurs at least 0 times" matches every row, so this split's sums are a node's totals.
ALWAYS_TRUE_SPLIT = 0
SUMS_SCHEMA = (
    "label long, node long, answers long, questions array<long>, "
    "gradients array<double>, curvatures array<double>, sizes array<double>"
)
MAX_SPLITS = 32
_SIDES = "left", "right"

RowFinder = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class Stage(NamedTuple):
    """One tree per class, stored as split IDs (``questions``) and ``values`` indexed by class and node.

    Node ``n`` sends rows matching its split to the right child ``2n + 1`` and all others to the left child ``2n``.
    A path of consecutive left branches forms a *chain*, identified by its first (odd-numbered) node.
    """

    questions: np.ndarray
    values: np.ndarray

    def chains(self, n_rows: int, find_matching_rows: RowFinder) -> np.ndarray:
        """Return, for each class and row, the chain that ends in the row's leaf."""
        chains = np.ones((len(self.questions), n_rows), np.int32)
        labels, nodes = np.nonzero(self.questions != NO_SPLIT)
        for level in range(int(nodes.max(initial=0)).bit_length()):
            at_level = np.flatnonzero(nodes >> level == 1)
            split_indices, rows = find_matching_rows(
                self.questions[labels[at_level], nodes[at_level]]
            )
            match_labels = labels[at_level][split_indices]
            match_nodes = nodes[at_level][split_indices]
            goes_right = (
                chains[match_labels, rows]
                == _chain_head(nodes[at_level])[split_indices]
            )
            chains[match_labels[goes_right], rows[goes_right]] = (
                2 * match_nodes[goes_right] + 1
            )
        return chains

    def chain_values(self) -> np.ndarray:
        """Return the leaf value at the end of each chain, by class and chain."""
        leaves = np.tile(np.arange(self.questions.shape[1]), (len(self.questions), 1))
        while (
            is_internal := np.take_along_axis(self.questions, leaves, axis=1)
            != NO_SPLIT
        ).any():
            leaves[is_internal] *= 2
        return np.take_along_axis(self.values, leaves, axis=1)

    def scores(self, n_rows: int, find_matching_rows: RowFinder) -> np.ndarray:
        """Return this stage's contribution to the scores, by class and row."""
        return np.array(
            list(
                map(
                    np.take,
                    self.chain_values(),
                    self.chains(n_rows, find_matching_rows),
                )
            )
        )


class SplitRequest(NamedTuple):
    """Splits to evaluate on the rows of the given nodes. Each has its own bit in a row's ``answers`` bitmask."""

    labels: np.ndarray
    nodes: np.ndarray
    questions: np.ndarray
    bits: np.ndarray


class Shard(NamedTuple):
    """Examples with their ``scores`` by class. ``columns`` lists each row's matching splits, ``rows`` each split's rows."""

    questions: np.ndarray
    scores: np.ndarray
    labels: np.ndarray
    row_starts: np.ndarray
    columns: np.ndarray
    column_starts: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, n_classes: int) -> "Shard":
        """Build a shard from rows with an integer ``label`` and a ``features`` list.

        ``features`` holds the IDs of the splits that the row matches, including ``ALWAYS_TRUE_SPLIT``.
        """
        rows, split_ids = flatten_lists(batch["features"])
        questions, columns = np.unique(split_ids, return_inverse=True)
        order = np.argsort(columns, kind="stable")
        by_row = np.searchsorted(rows, np.arange(len(batch) + 1)), columns
        by_column = (
            np.searchsorted(columns[order], np.arange(len(questions) + 1)),
            rows[order],
        )
        indexes = (
            array.astype(np.int32)
            for array in (batch["label"].to_numpy(), *by_row, *by_column)
        )
        return cls(questions, np.zeros((n_classes, len(batch))), *indexes)

    @classmethod
    def unpack(cls, batches: Iterable[pa.RecordBatch]) -> Iterator["Shard"]:
        for row in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            yield cls.from_buffers([field.as_buffer() for field in row])

    @classmethod
    def from_buffers(cls, buffers: Sequence[bytes | pa.Buffer]) -> "Shard":
        questions, scores, *indexes = buffers
        labels, *sparse_indexes = (np.frombuffer(index, np.int32) for index in indexes)
        return cls(
            np.frombuffer(questions, np.int64),
            np.frombuffer(scores).reshape(-1, len(labels)),
            labels,
            *sparse_indexes,
        )

    def pack(self) -> pa.RecordBatch:
        return pa.record_batch(
            [[array.tobytes()] for array in self], names=self._fields
        )

    def after(self, stages: Sequence[Stage]) -> "Shard":
        """Return a shard with the contributions of ``stages`` added to its scores."""
        scores = self.scores.copy() if stages else self.scores
        for stage in stages:
            for class_scores, questions, values in zip(
                scores, stage.questions, stage.chain_values(), strict=True
            ):
                deltas = np.full(len(class_scores), values[1])
                for node, rows in self.rows_saying_yes(questions).items():
                    deltas[rows] = values[2 * node + 1]
                class_scores += deltas
        return self._replace(scores=scores)

    def sums(
        self, grid: float, stage: Stage, request: SplitRequest | None
    ) -> pa.RecordBatch:
        """Aggregate gradients, hessians and counts per split, grouped by requested node and nonzero ``answers`` bitmask.

        If ``request`` is None, aggregate over all rows for each root. Derivatives are quantized to multiples of
        ``grid``, which makes their sums exact in any order.
        """
        if request is None:
            return self._root_sums(grid)
        n_rows = len(self.labels)
        n_nodes = stage.questions.shape[1]
        split_indices, rows = self.rows_answering(request.questions)
        chains = stage.chains(n_rows, self.rows_answering)
        reaches_node = (
            chains[request.labels[split_indices], rows]
            == _chain_head(request.nodes)[split_indices]
        )
        split_indices = split_indices[reaches_node]
        rows = rows[reaches_node]

        node_row_keys, inverse = np.unique(
            (request.labels * n_nodes + request.nodes)[split_indices] * n_rows + rows,
            return_inverse=True,
        )
        nodes, rows = np.divmod(node_row_keys, n_rows)
        match_masks = np.bincount(inverse, 1 << request.bits[split_indices]).astype(
            np.int64
        )
        groups, group_indices = np.unique(
            nodes << MAX_SPLITS | match_masks, return_inverse=True
        )

        entry_rows, entries = spans(self.row_starts[rows], self.row_starts[rows + 1])
        bins, inverse = np.unique(
            group_indices[entry_rows] << 32 | self.columns[entries], return_inverse=True
        )
        labels = nodes // n_nodes
        grad_hess = compute_gradients_and_hessians(
            self._probabilities()[labels, rows], labels == self.labels[rows], grid
        )
        sums = [
            *(np.bincount(inverse, values[entry_rows]) for values in grad_hess),
            np.bincount(inverse),
        ]
        keys = *np.divmod(groups >> MAX_SPLITS, n_nodes), groups & (1 << MAX_SPLITS) - 1
        offsets = np.searchsorted(bins >> 32, np.arange(len(groups) + 1))
        return _to_sums_batch(keys, offsets, self.questions[bins & 0xFFFFFFFF], sums)

    def rows_saying_yes(self, questions: np.ndarray) -> dict[int, np.ndarray]:
        """Map each internal node of one tree to the rows that reach it and match its split."""
        nodes = np.flatnonzero(questions != NO_SPLIT)
        chains = np.ones(len(self.labels), np.int32)
        right_rows = {}
        bounds = (
            self.column_starts[
                self.questions.searchsorted(questions[nodes], side)
            ].tolist()
            for side in _SIDES
        )
        for node, start, end in zip(nodes.tolist(), *bounds, strict=True):
            rows = self.rows[start:end].astype(np.intp)
            right_rows[node] = rows[chains[rows] == _chain_head(node)]
            chains[right_rows[node]] = 2 * node + 1
        return right_rows

    def rows_answering(self, questions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches for the given splits as parallel arrays of indices into ``questions`` and row indices."""
        bounds = (
            self.column_starts[np.searchsorted(self.questions, questions, side)]
            for side in _SIDES
        )
        split_indices, entries = spans(*bounds)
        return split_indices, self.rows[entries]

    def _root_sums(self, grid: float) -> pa.RecordBatch:
        labels = np.arange(len(self.scores))
        starts = self.column_starts[:-1]
        grad_hess = compute_gradients_and_hessians(
            self._probabilities(), labels[:, None] == self.labels, grid
        )
        sums = [
            np.ravel(
                [np.add.reduceat(values.take(self.rows), starts) for values in by_class]
            )
            for by_class in grad_hess
        ]
        sums.append(np.tile(np.diff(self.column_starts), len(labels)))
        keys = (labels, np.ones_like(labels), np.zeros_like(labels))
        offsets = np.arange(len(labels) + 1) * len(starts)
        return _to_sums_batch(keys, offsets, np.tile(self.questions, len(labels)), sums)

    def _probabilities(self) -> np.ndarray:
        exp_scores = np.exp(self.scores - self.scores.max(axis=0))
        return exp_scores / sum(exp_scores)


def _chain_head(nodes: np.ndarray) -> np.ndarray:
    return nodes // (nodes & -nodes)


def compute_gradients_and_hessians(
    probabilities: np.ndarray, is_true_class: np.ndarray, grid: float
) -> list[np.ndarray]:
    gradients = probabilities - is_true_class
    hessians = 1 - probabilities
    hessians *= probabilities
    # The quantization step is a power of two, so scaling by it introduces no rounding error.
    for values, factor in ((gradients, 1 / grid), (hessians, 2 / grid)):
        values *= factor
        np.rint(values, out=values)
        values *= grid
    return [gradients, hessians]


def _to_sums_batch(
    keys: Sequence[np.ndarray],
    offsets: np.ndarray,
    questions: np.ndarray,
    sums: Sequence[np.ndarray],
) -> pa.RecordBatch:
    lists = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (questions, *(np.asarray(stat, float) for stat in sums))
    )
    return pa.record_batch(
        [*keys, *lists], [column.split()[0] for column in SUMS_SCHEMA.split(", ")]
    )
