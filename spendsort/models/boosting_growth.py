"""Grow one stage of boosted trees from statistics aggregated in passes over the shards.

For every candidate split, a node's *histogram* holds the gradient sum, Hessian sum and count of the examples that
match it, i.e. go to the right child. Small histograms are kept in memory and large ones in a DataFrame. Both
produce the same trees.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendsort.functions.arrays import number_array
from spendsort.models.blocks import spans
from spendsort.models.boosting_shards import (
    ALWAYS_TRUE_SPLIT,
    MAX_SPLITS,
    NO_SPLIT,
    SplitRequest,
    Stage,
)
from spendsort.session import materialize

_LEAF_PENALTY = 1.0
_MIN_CURVATURE = 1.0
_MIN_GAIN = 1e-6
_KEYS = ["label", "node", "questions"]
_SUMS = ["gradients", "curvatures", "sizes"]
_ROOT = 1
# Each split along a chain of left children reorders the other candidates, so request this many per split needed.
_QUESTIONS_PER_SPLIT = 6
# Rarely matched splits are cheap. Up to the last rank, request one if its rank times its share of examples is small.
_LAST_RANK, _SMALL_SHARE = 256, 0.1
# Request a split for the next stage if its gain relative to the top few, to this power, exceeds its share of examples.
_CONTENDER_POWER = 6

Number = TypeVar("Number", np.ndarray, Column)
# (class label, node ID in that class's tree)
Place = tuple[int, int]
# Sorted candidate splits, and one row each of gradient sums, Hessian sums and counts.
Histogram = tuple[np.ndarray, np.ndarray]


class Examples(NamedTuple):
    """Examples in CSR layout. ``slopes`` holds gradients and Hessians, ``cells`` matched splits' histogram indices."""

    slopes: np.ndarray
    starts: np.ndarray
    cells: np.ndarray

    def take(self, rows: np.ndarray) -> "Examples":
        starts = self.starts[rows]
        ends = self.starts[rows + 1]
        _, entries = spans(starts, ends)
        return Examples(
            self.slopes.take(rows, axis=1),
            np.append(0, np.cumsum(ends - starts)),
            self.cells.take(entries),
        )

    def answering(self, split_index: int) -> np.ndarray:
        return (
            self.starts.searchsorted(np.flatnonzero(self.cells == split_index), "right")
            - 1
        )

    def histogram(self, n_splits: int) -> np.ndarray:
        """Sum gradients, Hessians and counts per split. Indices past the last split are unused and dropped."""
        weights = *self.slopes.repeat(np.diff(self.starts), axis=1), None
        return np.array(
            [
                np.bincount(self.cells, weight, n_splits)[:n_splits]
                for weight in weights
            ],
            float,
        )


class Tree(NamedTuple):
    """One class's tree in a :class:`Growth`. It is incomplete if it still needs examples for the ``wanted`` splits."""

    questions: np.ndarray
    totals: np.ndarray
    wanted: list[int]


class StageAttempt(NamedTuple):
    """Speculatively grown ``trees``, the ``roots`` of incomplete ones, and the next stage's splits (``guesses``)."""

    trees: dict[int, Tree]
    roots: dict[Place, Histogram]
    guesses: dict[int, np.ndarray]


class _Branches(NamedTuple):
    """A node's rows grouped by match bitmask (``answers``). Each group has a slice of ``questions`` and ``sums``."""

    answers: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    questions: np.ndarray
    sums: list[np.ndarray]

    def where(self, mask: np.ndarray) -> "_Branches":
        return _Branches(
            self.answers[mask],
            self.starts[mask],
            self.ends[mask],
            self.questions,
            self.sums,
        )

    def distinct_questions(self) -> np.ndarray:
        splits = np.sort(self.questions.take(spans(self.starts, self.ends)[1]))
        return splits[np.diff(splits, prepend=NO_SPLIT) > 0]

    def histogram(self, splits: np.ndarray) -> np.ndarray:
        """Aggregate the sums of all groups for ``splits``, which must be sorted in ascending order."""
        _, entries = spans(self.starts, self.ends)
        entry_splits = self.questions.take(entries)
        indices = splits.searchsorted(entry_splits, "right") - 1
        indices[splits.take(indices) != entry_splits] = len(splits)
        return np.array(
            [
                np.bincount(indices, stat.take(entries), len(splits) + 1)[:-1]
                for stat in self.sums
            ]
        )


class _Node(NamedTuple):
    """A node with its histogram, and the splits evaluated or to be evaluated on its rows (``asked``)."""

    label: int
    number: int
    questions: np.ndarray
    sums: np.ndarray
    asked: list[int]

    def gains(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the node's valid splits and their gains."""
        gradients, hessians, _ = self.sums
        (valid,) = _is_valid_split(hessians, hessians[0]).nonzero()
        return valid, _split_gain(
            gradients[valid], hessians[valid], gradients[0], hessians[0]
        )

    def leading(self, depth: int) -> list[int]:
        """Return the indices of the likely splits for this node and its chain of left children."""
        valid, gains = self.gains()
        best = valid[np.argsort(-gains, kind="stable")[:_LAST_RANK]]
        ranks = np.arange(len(best))
        n_top = _QUESTIONS_PER_SPLIT * (depth - self.number.bit_length())
        return best[
            (ranks < n_top)
            | (ranks * self.sums[2, best] <= _SMALL_SHARE * self.sums[2, 0])
        ].tolist()

    def narrowed(self) -> "_Node":
        """Prune splits that are invalid for this node and its descendants, and request the best remaining ones."""
        valid, gains = self.gains()
        best = valid[np.argsort(-gains, kind="stable")[:MAX_SPLITS]]
        retained = np.append(0, valid)
        return _Node(
            *self[:2],
            self.questions[retained],
            self.sums.take(retained, axis=1),
            self.questions[best].tolist(),
        )


class Growth:
    """Builder for one boosting stage. Tracks the splits (``questions``) and ``totals`` so far, by class and node."""

    def __init__(self, n_classes: int, depth: int, rate: float):
        self.questions = np.full((n_classes, 2 << depth), NO_SPLIT)
        self.totals = np.zeros((3, *self.questions.shape))
        self._depth = depth
        self._rate = rate
        self.leaders: dict[int, list[int]] = {}

    @property
    def stage(self) -> Stage:
        return Stage(
            self.questions.copy(),
            -self._rate * self.totals[0] / (self.totals[1] + _LEAF_PENALTY),
        )

    def in_memory(
        self,
        run_pass: Callable[..., pa.Table],
        speculative_splits: Mapping[int, list[int]],
    ) -> "Growth":
        """Grow the trees from in-memory histograms, evaluating each node's top candidate splits together.

        ``run_pass`` takes the stage so far and one or more requests. Sparse terms rarely share rows, so the splits
        below a node are mostly among its top candidates, and their histograms come from the same pass. The pass
        that aggregates the roots also evaluates each class's ``speculative_splits``, which are the previous
        stage's ``leaders``. A misprediction costs an extra pass but never changes a tree.
        """
        root_splits = {
            (label, _ROOT): requested for label, requested in speculative_splits.items()
        }
        pending = []
        for key, branches in _group_by_node(
            run_pass(self.stage, None, *_build_requests(root_splits))
        ):
            root_groups = branches.where(branches.answers == 0)
            splits = root_groups.distinct_questions()
            root = _Node(*key, splits, root_groups.histogram(splits), []).narrowed()
            self.leaders[root.label] = root.asked
            pending += self._settle(
                root._replace(asked=root_splits.get(key, [])),
                branches.where(branches.answers != 0),
            )
        while pending:
            nodes, pending = {node[:2]: node for node in pending}, []
            requests = _build_requests({key: node.asked for key, node in nodes.items()})
            for key, branches in _group_by_node(run_pass(self.stage, *requests)):
                pending += self._settle(nodes[key], branches)
        return self

    def in_tasks(
        self,
        roots: Mapping[Place, Histogram],
        grow_trees: Callable[..., Mapping[int, Tree]],
        max_examples: int,
        initial_trees: Mapping[int, Tree] | None = None,
    ) -> dict[Place, Histogram]:
        """Grow each tree in a single task, from the examples that match any of its root's top candidate splits.

        All other examples follow the leftmost path, where histogram subtraction accounts for them. A misprediction
        costs an extra pass but never changes a tree. Returns the remaining roots once a task could receive more than
        ``max_examples``. If an earlier pass produced ``initial_trees``, only the incomplete ones need their roots.
        """
        if initial_trees:
            requested = self._accept(initial_trees, roots, max_examples)
        else:
            requested = {
                key[0]: _Node(*key, *root, []).leading(self._depth)
                for key, root in roots.items()
            }
        while requests := {
            label: (roots[label, _ROOT], indices)
            for label, indices in requested.items()
        }:
            if (
                max(max_matching_examples(*request) for request in requests.values())
                > max_examples
            ):
                break
            requested = self._accept(
                grow_trees(self._depth, requests), roots, max_examples
            )
        return {(label, _ROOT): roots[label, _ROOT] for label in requested}

    def by_levels(
        self,
        roots: Mapping[Place, Histogram],
        sum_right_children: Callable[..., Mapping],
    ) -> "Growth":
        """Grow the trees level-wise. Each pass takes the stage so far and each split node's remaining candidates."""
        nodes = [_Node(*key, *histogram, []) for key, histogram in roots.items()]
        for level in range(1, self._depth + 1):
            parents = {}
            for node in nodes:
                self.totals[:, node.label, node.number] = node.sums[:, 0]
                valid, gains = node.gains()
                if gains.max(initial=0) >= _MIN_GAIN:
                    best = valid[gains.argmax()]
                    self._split(
                        node.label,
                        node.number,
                        node.questions[best],
                        node.sums[:, best],
                    )
                    parents[node.label, node.number] = prune_histogram(
                        node.questions, node.sums
                    )
            if not parents or level == self._depth:
                break
            right_sums = sum_right_children(
                self.stage, {key: splits for key, (splits, _) in parents.items()}
            )
            nodes = [
                _Node(label, 2 * node_id + child_offset, splits, child_sums, [])
                for (label, node_id), (splits, sums) in parents.items()
                for child_offset, child_sums in enumerate(
                    (sums - right_sums[label, node_id], right_sums[label, node_id])
                )
            ]
        return self

    def in_tables(
        self, run_pass: Callable[[Stage, SplitRequest | None], DataFrame]
    ) -> "Growth":
        """Grow the trees level-wise. Spark adds and subtracts histograms; only each node's best split is collected."""

        def compute_entries(asked: SplitRequest | None) -> DataFrame:
            return run_pass(self.stage, asked).select(
                "label", "node", F.inline(F.arrays_zip("questions", *_SUMS))
            )

        def to_child(child_offset: int, sign: int) -> Column:
            child = (2 * F.col("node") + child_offset).alias("node")
            return F.struct(
                "label",
                child,
                "questions",
                *((sign * F.col(name)).alias(name) for name in _SUMS),
            )

        partial_sums = compute_entries(None)
        for level in range(self._depth):
            aggregated = partial_sums.groupBy(*_KEYS).sum(*_SUMS).toDF(*_KEYS, *_SUMS)
            is_total = F.col("questions") == ALWAYS_TRUE_SPLIT
            histograms = materialize(
                aggregated.where(is_total | (F.col("curvatures") >= _MIN_CURVATURE))
            )
            if level == 0:
                labels, nodes, _, *totals = (
                    column.to_numpy() for column in histograms.where(is_total).toArrow()
                )
                self.totals[:, labels, nodes] = totals
            labels, nodes, splits, *sums = (
                column.to_numpy() for column in self._best_splits(histograms)
            )
            if not len(labels):
                break
            right_sums = compute_entries(
                SplitRequest(labels, nodes, splits, np.zeros_like(nodes))
            )
            self._split(labels, nodes, splits, np.array(sums))
            parents = histograms.where(
                self._at_node(self.questions, "long") != NO_SPLIT
            )
            partial_sums = parents.select(F.inline(F.array(to_child(0, 1))))
            partial_sums = partial_sums.union(
                right_sums.select(F.inline(F.array(to_child(0, -1), to_child(1, 1))))
            )
        return self

    def _accept(
        self,
        trees: Mapping[int, Tree],
        roots: Mapping[Place, Histogram],
        max_examples: int,
    ) -> dict[int, list[int]]:
        """Store completed trees. For the rest, request their splits so far plus the candidates that fit in a task."""
        requested = {}
        for label, tree in trees.items():
            if tree.wanted:
                n_splits = np.count_nonzero(tree.questions != NO_SPLIT)
                requested[label] = tree.wanted[
                    : max(
                        n_splits,
                        _count_splits_within_budget(
                            roots[label, _ROOT], tree.wanted, max_examples
                        ),
                    )
                ]
            else:
                self.questions[label], self.totals[:, label], _ = tree
        return requested

    def _settle(self, node: _Node, branches: _Branches) -> list[_Node]:
        """Recursively split a node as far as the evaluated splits allow. Return the nodes that need another pass."""
        totals = self.totals[:, node.label, node.number] = node.sums[:, 0]
        valid, gains = node.gains()
        if gains.max(initial=0) < _MIN_GAIN:
            return []
        best = valid[gains.argmax()]
        split = node.questions.item(best)
        right_totals = node.sums[:, best]
        children_are_leaves = (
            2 * node.number >= 1 << self._depth
            or max(right_totals[1], totals[1] - right_totals[1]) < 2 * _MIN_CURVATURE
        )
        if not children_are_leaves and split not in node.asked:
            return [node.narrowed()]

        self._split(node.label, node.number, split, right_totals)
        if children_are_leaves:
            return []
        goes_right = branches.answers >> node.asked.index(split) & 1 == 1
        right_branches = branches.where(goes_right)
        right_sums = right_branches.histogram(node.questions)
        return [
            *self._settle(
                node._replace(number=2 * node.number, sums=node.sums - right_sums),
                branches.where(~goes_right),
            ),
            *self._settle(
                node._replace(number=2 * node.number + 1, sums=right_sums),
                right_branches,
            ),
        ]

    def _split(
        self,
        labels: np.ndarray,
        nodes: np.ndarray,
        splits: np.ndarray,
        right_totals: np.ndarray,
    ) -> None:
        self.questions[labels, nodes] = splits
        self.totals[:, labels, 2 * nodes] = self.totals[:, labels, nodes] - right_totals
        self.totals[:, labels, 2 * nodes + 1] = right_totals

    def _best_splits(self, histograms: DataFrame) -> pa.Table:
        """Return each node's highest-gain split and its sums, breaking ties by lowest split ID."""
        gradient, hessian = (self._at_node(stat, "double") for stat in self.totals[:2])
        gain = _split_gain(F.col("gradients"), F.col("curvatures"), gradient, hessian)
        valid_splits = histograms.where(
            _is_valid_split(F.col("curvatures"), hessian) & (gain >= _MIN_GAIN)
        )
        best = valid_splits.groupBy("label", "node").agg(
            F.min(F.struct(-gain, "questions", *_SUMS)).alias("best")
        )
        return best.select(
            "label", "node", *(f"best.{name}" for name in ("questions", *_SUMS))
        ).toArrow()

    @staticmethod
    def _at_node(values: np.ndarray, kind: str) -> Column:
        flat_index = F.col("label") * values.shape[1] + F.col("node")
        return number_array(values.ravel().tolist(), kind)[flat_index.cast("int")]


def max_matching_examples(root: Histogram, asked: list[int]) -> float:
    """Return an upper bound on the number of examples matching any of the splits at the ``asked`` indices."""
    _, (_, _, sizes) = root
    return min(sizes[asked].sum(), sizes[0])


def select_likely_splits(depth: int, root: Histogram, max_examples: int) -> np.ndarray:
    """Select likely splits for the next stage's root and leftmost path, matching at most ``max_examples`` in total."""
    splits, sums = root
    valid, gains = _Node(0, _ROOT, splits, sums, []).gains()
    order = np.argsort(-gains, kind="stable")
    best = valid[order]
    gains = np.maximum(gains[order], _MIN_GAIN)
    likelihoods = (gains / gains[: depth - 1].min(initial=np.inf)) ** _CONTENDER_POWER
    best = best[likelihoods * sums[2, 0] >= sums[2, best]]
    return splits[best[: _count_splits_within_budget(root, best, max_examples)]]


def grow_tree(
    depth: int, root: Histogram, asked: list[int], examples: Examples
) -> Tree:
    """Grow a tree from the full root histogram and the examples matching the splits at the ``asked`` indices."""
    splits, sums = root
    tree = Tree(np.full(2 << depth, NO_SPLIT), np.zeros((3, 2 << depth)), [])
    tree.totals[:, _ROOT], stack = sums[:, 0], [(_ROOT, sums, examples)]
    while stack:
        subtree_root, sums, examples = stack.pop()
        is_remaining = np.ones(len(examples.starts) - 1, bool)
        used_indices = []
        for node_id in (
            subtree_root << step
            for step in range(depth - subtree_root.bit_length() + 1)
        ):
            valid, gains = _Node(0, node_id, splits, sums, []).gains()
            if gains.max(initial=0) < _MIN_GAIN:
                break
            best = valid.item(gains.argmax())
            tree.questions[node_id] = splits[best]
            tree.totals[:, 2 * node_id], tree.totals[:, 2 * node_id + 1] = (
                sums[:, 0] - sums[:, best],
                sums[:, best],
            )
            if node_id.bit_length() == depth:
                break
            if subtree_root == _ROOT and best not in asked:
                return tree._replace(
                    wanted=used_indices
                    + _Node(0, node_id, splits, sums, []).leading(depth)
                )
            rows = examples.answering(best)
            right_examples = examples.take(rows[is_remaining[rows]])
            right_sums = right_examples.histogram(len(splits))
            stack.append((2 * node_id + 1, right_sums, right_examples))
            is_remaining[rows], sums, used_indices = (
                False,
                sums - right_sums,
                [*used_indices, best],
            )
    return tree


def prune_histogram(splits: np.ndarray, sums: np.ndarray) -> Histogram:
    """Keep only the node's totals and the splits that could be valid for it or its descendants."""
    retained = np.append(0, np.flatnonzero(_is_valid_split(sums[1], sums[1, 0])))
    return splits[retained], sums.take(retained, axis=1)


def _count_splits_within_budget(
    root: Histogram, indices: list[int] | np.ndarray, max_examples: int
) -> int:
    """Count how many leading splits in ``indices`` are together guaranteed to match at most ``max_examples``."""
    _, (_, _, sizes) = root
    return np.count_nonzero(
        np.minimum(sizes[indices].cumsum(), sizes[0]) <= max_examples
    )


def _build_requests(asked: Mapping[tuple[int, int], list[int]]) -> list[SplitRequest]:
    """Combine the splits for each class and node into one request. Return an empty list if there are none."""
    entries = [
        (*key, split, bit)
        for key, splits in asked.items()
        for bit, split in enumerate(splits)
    ]
    return [SplitRequest(*np.array(entries).T)] if entries else []


def _group_by_node(table: pa.Table) -> Iterator[tuple[tuple[int, int], _Branches]]:
    """Group a pass's results from all shards by class and node."""
    labels, nodes, bitmasks = (
        table[name].to_numpy() for name in ("label", "node", "answers")
    )
    list_columns = [table[name].combine_chunks() for name in ("questions", *_SUMS)]
    offsets, (splits, *sums) = list_columns[0].offsets.to_numpy(), (
        column.values.to_numpy() for column in list_columns
    )
    for label, node in sorted(set(zip(labels.tolist(), nodes.tolist(), strict=True))):
        rows = np.flatnonzero((labels == label) & (nodes == node))
        yield (label, node), _Branches(
            bitmasks[rows], offsets[rows], offsets[rows + 1], splits, sums
        )


def _is_valid_split(hessian: Number, node_hessian: Number) -> Number:
    return (hessian >= _MIN_CURVATURE) & (node_hessian - hessian >= _MIN_CURVATURE)


def _split_gain(
    gradient: Number, hessian: Number, node_gradient: Number, node_hessian: Number
) -> Number:
    """Return the loss reduction from splitting a node rather than leaving it as a leaf."""

    def score_leaf(gradient_sum: Number, hessian_sum: Number) -> Number:
        return gradient_sum * gradient_sum / (hessian_sum + _LEAF_PENALTY)

    left_score = score_leaf(node_gradient - gradient, node_hessian - hessian)
    return (
        score_leaf(gradient, hessian)
        + left_score
        - score_leaf(node_gradient, node_hessian)
    )
