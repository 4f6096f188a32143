"""Distributed boosting passes whose output size scales with the number of candidate splits, not examples.

Each task aggregates its own shards. Few examples contain a term that splits a root, so a second pass shuffles those
by class to tasks that finish the trees. If there are too many, one pass per level aggregates the remaining candidate
splits for each node.

Large root histograms aren't collected to the driver. They are shuffled by class along with the examples matching the
previous stage's most promising root splits, so that most stages take a single pass.
"""

import math
import operator
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame

from spendsort.models.base import MAX_TASK_EXAMPLES
from spendsort.models.blocks import spans
from spendsort.models.boosting_growth import (
    StageAttempt,
    Examples,
    Histogram,
    Place,
    Tree,
    select_likely_splits,
    grow_tree,
    prune_histogram,
)
from spendsort.models.boosting_shards import (
    NO_SPLIT,
    Shard,
    Stage,
    compute_gradients_and_hessians,
)
from spendsort.operators.lookup import broadcast_limit
from spendsort.session import freeze_worker_gc

# Size of a histogram entry: a split ID, gradient sum, hessian sum and count.
ENTRY_BYTES = 32
# Maximum number of examples from which a single task grows a tree.
TREE_EXAMPLES = MAX_TASK_EXAMPLES
# Root histograms count as large above this many (task, class, split) entries.
FEW_ROOT_ENTRIES = 1 << 16
# Size of a root entry: a split index, gradient sum and hessian sum.
_ROOT_ENTRY_BYTES = 20
# Scores are cached at this stage interval, and for level-wise passes. In between, each pass applies the newer trees.
_STAGES_PER_CACHE = 3
# Each score cache builds on the previous one. Recompute from scratch after this many caches to keep the lineage short.
_STAGES_PER_LINEAGE = 20

# Gradients and hessians are packed into complex numbers so that both are gathered and summed in one operation.
Sums = Iterator[tuple[int, tuple[np.ndarray, ...]]]


class LevelPasses:
    """Runs passes over stored shards, caching scores on the executors. ``questions`` holds all split IDs, ascending."""

    def __init__(
        self, shards: DataFrame, questions: np.ndarray, n_classes: int, grid: float
    ):
        spark = shards.sparkSession
        self._stored = shards.rdd
        self._questions = spark.sparkContext.broadcast(questions)
        self._grid, self._limit, self._n_tasks = (
            grid,
            broadcast_limit(spark),
            self._stored.getNumPartitions(),
        )
        self._stages: Sequence[Stage] = ()
        self._caches: list[RDD] = []
        self._n_cached_stages = 0
        self._n_caches = 0
        self._went_by_levels = False
        # The example count per split is the same for all roots, so compute it once instead of in every pass.
        counts = self._stored.map(Shard.from_buffers).mapPartitions(
            partial(_root_sizes, self._questions)
        )
        sizes, task_counts = counts.treeReduce(operator.add)
        self._sizes = spark.sparkContext.broadcast(sizes)
        self._n_root_entries = n_classes * int(task_counts.sum())

    def roots(self, stages: Sequence[Stage]) -> dict[Place, Histogram]:
        """Compute every root's histogram after applying ``stages``, which must grow by one stage per call."""
        self._begin(stages)
        questions, sizes = self._questions, self._sizes
        parts = self._current.mapPartitions(partial(_root_sums, self._grid, questions))
        totals = self._added_up(
            parts,
            _ROOT_ENTRY_BYTES * self._n_root_entries,
            partial(_merge_and_prune_root_sums, len(sizes.value)),
        )
        return {
            (label, 1): _root_histogram(questions, sizes, *sums)
            for label, sums in totals.items()
        }

    def attempt(
        self,
        stages: Sequence[Stage],
        depth: int,
        guesses: Mapping[int, np.ndarray],
        most_examples: int,
    ) -> StageAttempt:
        """Run :meth:`roots` and :meth:`trees` in one speculative pass.

        ``guesses`` maps each class, in ascending order, to its predicted splits.
        """
        self._begin(stages)
        parts = self._current.mapPartitions(
            partial(_emit_sums_and_examples, self._grid, self._questions, guesses)
        )
        n_shuffled = self._sizes.value[
            self._questions.value.searchsorted(np.concatenate(list(guesses.values())))
        ].sum()
        grow = partial(
            _aggregate_and_grow_trees,
            self._grid,
            depth,
            most_examples,
            self._questions,
            self._sizes,
            guesses,
        )
        trees_rdd = parts.partitionBy(
            self._n_growers(len(guesses), n_shuffled), int
        ).mapPartitions(grow)
        result = StageAttempt({}, {}, {})
        for label, tree, root, next_guesses in sorted(trees_rdd.collect()):
            result.trees[label], result.guesses[label] = Tree(*tree), next_guesses
            if root:
                result.roots[label, 1] = root
        trees_rdd.cleanShuffleDependencies()
        self._drop_caches(n_kept=1)
        return result

    def trees(
        self, depth: int, requests: Mapping[int, tuple[Histogram, list[int]]]
    ) -> dict[int, Tree]:
        """Grow each requested class's tree from its root histogram and the examples matching the given split indices."""
        splits_by_class = {
            label: questions[indices]
            for label, ((questions, _), indices) in requests.items()
        }
        n_shuffled = sum(
            sums[2, indices].sum() for (_, sums), indices in requests.values()
        )
        requests_broadcast = self._stored.context.broadcast(requests)
        try:
            examples_rdd = self._current.mapPartitions(
                partial(_emit_examples_by_class, self._questions, splits_by_class)
            )
            grow = partial(
                _grow_trees, self._grid, depth, self._questions, requests_broadcast
            )
            trees_rdd = examples_rdd.partitionBy(
                self._n_growers(len(requests), n_shuffled), int
            ).mapPartitions(grow)
            trees = {label: Tree(*tree) for label, *tree in trees_rdd.collect()}
            trees_rdd.cleanShuffleDependencies()
            return trees
        finally:
            requests_broadcast.destroy()

    def yes_sides(
        self, stage: Stage, wanted: Mapping[Place, np.ndarray]
    ) -> dict[Place, np.ndarray]:
        """Aggregate the ``wanted`` candidate splits over the right child of each node that ``stage`` has just split."""
        if self._pending:
            self._cache()
        self._went_by_levels, by_class = True, defaultdict(dict)
        for (label, node), questions in wanted.items():
            by_class[label][node] = questions
        requests = {
            label: _build_request(node_splits)
            for label, node_splits in by_class.items()
        }
        parts = self._current.mapPartitions(
            partial(_partial_split_sums, self._grid, stage.questions, requests)
        )
        totals = self._added_up(
            parts,
            ENTRY_BYTES * sum(map(len, wanted.values())) * self._n_tasks,
            _merge_split_sums,
        )
        sums = {}
        for label, node_splits in by_class.items():
            by_node = np.split(
                totals[label],
                np.cumsum(list(map(len, node_splits.values())))[:-1],
                axis=1,
            )
            sums |= {
                (label, node): right_sums
                for node, right_sums in zip(node_splits, by_node, strict=True)
            }
        return sums

    def close(self) -> None:
        """Unpersist the cached RDDs and destroy the broadcast variables."""
        self._drop_caches(n_kept=0)
        self._questions.destroy()
        self._sizes.destroy()

    @property
    def _pending(self) -> Sequence[Stage]:
        return self._stages[self._n_cached_stages :]

    @property
    def _current(self) -> RDD:
        return (
            self._caches[-1].map(partial(_rescore_arrays, self._pending))
            if self._pending
            else self._caches[-1]
        )

    def _n_growers(self, n_trees: int, n_shuffled: float) -> int:
        return min(n_trees, max(self._n_tasks, math.ceil(n_shuffled / TREE_EXAMPLES)))

    def _begin(self, stages: Sequence[Stage]) -> None:
        self._stages = tuple(stages)
        if (
            self._went_by_levels
            or not self._caches
            or len(self._pending) >= _STAGES_PER_CACHE
        ):
            self._cache()
        self._went_by_levels = False

    def _cache(self) -> None:
        if self._n_caches % _STAGES_PER_LINEAGE:
            scored = self._current
        else:
            scored = (
                self._stored.map(Shard.from_buffers)
                .map(_downcast_shard)
                .map(partial(_scored_arrays, self._stages))
            )
        # Scores compress poorly, and a serialized storage level would make every pass decompress them.
        self._caches.append(scored.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        self._n_cached_stages, self._n_caches = len(self._stages), self._n_caches + 1

    def _drop_caches(self, n_kept: int) -> None:
        while len(self._caches) > n_kept:
            self._caches.pop(0).unpersist()

    def _added_up(self, parts: RDD, n_bytes: int, merge_fn: Callable) -> dict:
        """Merge partial sums by class, on the driver if they are small enough and with a shuffle otherwise."""
        if n_bytes <= self._limit:
            by_class = defaultdict(list)
            for label, sums in parts.collect():
                by_class[label].append(sums)
            totals = {
                label: merge_fn(partial_sums)
                for label, partial_sums in by_class.items()
            }
        else:
            totals_rdd = parts.groupByKey(self._n_tasks, int).mapValues(merge_fn)
            totals = totals_rdd.collectAsMap()
            totals_rdd.cleanShuffleDependencies()
        self._drop_caches(n_kept=1)
        return totals


class _Scored(NamedTuple):
    """A shard with each row's maximum score and softmax denominator, so a pass can evaluate a subset of the classes."""

    shard: Shard
    peaks: np.ndarray
    divisors: np.ndarray

    @classmethod
    def of(cls, arrays: Sequence[np.ndarray]) -> "_Scored":
        return cls(Shard(*arrays[:-2]), *arrays[-2:])

    def probabilities(self, label: int, rows: np.ndarray | slice) -> np.ndarray:
        probabilities = self.shard.scores[label][rows] - self.peaks[rows]
        np.exp(probabilities, out=probabilities)
        probabilities /= self.divisors[rows]
        return probabilities

    def slopes(self, label: int, rows: np.ndarray | slice, grid: float) -> np.ndarray:
        """Return each row's gradient and hessian as the real and imaginary parts of a complex number."""
        probabilities = self.probabilities(label, rows)
        grad_hess = np.empty(len(probabilities), complex)
        grad_hess.real, grad_hess.imag = compute_gradients_and_hessians(
            probabilities, self.shard.labels[rows] == label, grid
        )
        return grad_hess


def _downcast_shard(shard: Shard) -> Shard:
    """Downcast the large arrays to the smallest dtypes that fit, since every pass reads the entire cache."""
    arrays = {name: getattr(shard, name) for name in ("labels", "columns", "rows")}
    return shard._replace(
        **{
            name: array.astype(np.min_scalar_type(array.max()))
            for name, array in arrays.items()
        }
    )


def _scored_arrays(stages: Sequence[Stage], shard: Shard) -> tuple[np.ndarray, ...]:
    """Apply ``stages`` to a shard and return the arrays to cache. Plain arrays serialize without any code."""
    shard = shard.after(stages)
    max_scores = shard.scores.max(axis=0)
    return (
        *shard,
        max_scores,
        sum(np.exp(class_scores - max_scores) for class_scores in shard.scores),
    )


def _rescore_arrays(
    stages: Sequence[Stage], arrays: Sequence[np.ndarray]
) -> tuple[np.ndarray, ...]:
    return _scored_arrays(stages, _Scored.of(arrays).shard)


def _root_sizes(questions: Broadcast, shards: Iterable[Shard]) -> Iterator[np.ndarray]:
    """Yield the partition's count of matching examples per split, and whether each count is nonzero."""
    sizes = np.zeros(len(questions.value), np.int64)
    for shard in shards:
        sizes[questions.value.searchsorted(shard.questions)] += np.diff(
            shard.column_starts
        )
    yield np.array([sizes, sizes > 0])


def _root_sums(grid: float, questions: Broadcast, partition: Iterable[tuple]) -> Sums:
    """Yield, per class, the indices of the splits present in the partition and their gradient and hessian sums."""
    freeze_worker_gc()
    if not (shards := list(map(_Scored.of, partition))):
        return
    split_indices = [
        questions.value.searchsorted(scored.shard.questions) for scored in shards
    ]
    present = np.flatnonzero(np.bincount(np.concatenate(split_indices))).astype(
        np.min_scalar_type(len(questions.value))
    )
    totals = np.zeros((len(shards[0].shard.scores), len(present)), complex)
    for scored, local_indices in zip(
        shards, map(present.searchsorted, split_indices), strict=True
    ):
        rows = scored.shard.rows.astype(np.intp)
        starts = scored.shard.column_starts[:-1].astype(np.intp)
        grad_hess = np.empty(len(rows), complex)
        for label, total in enumerate(totals):
            scored.slopes(label, slice(None), grid).take(
                rows, out=grad_hess, mode="clip"
            )
            total[local_indices] += np.add.reduceat(grad_hess, starts)
    yield from ((label, (present, total)) for label, total in enumerate(totals))


def _merge_and_prune_root_sums(
    n_questions: int, parts: Iterable[tuple[np.ndarray, ...]]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a root's partial sums, keeping only the candidates that could split it or one of its descendants."""
    total = np.zeros(n_questions, complex)
    for indices, grad_hess in parts:
        total[indices.astype(np.intp)] += grad_hess
    candidate_indices, _ = prune_histogram(
        np.arange(n_questions), np.array([total.real, total.imag])
    )
    return candidate_indices, total[candidate_indices]


def _root_histogram(
    questions: Broadcast, sizes: Broadcast, indices: np.ndarray, grad_hess: np.ndarray
) -> Histogram:
    return questions.value[indices], np.array(
        [grad_hess.real, grad_hess.imag, sizes.value[indices]]
    )


def _emit_examples_by_class(
    questions: Broadcast, asked: Mapping[int, np.ndarray], partition: Iterable[tuple]
) -> Sums:
    """Yield the probabilities, row lengths and split indices of the examples matching any of a class's requested splits.

    Records are keyed by the class's position in ``asked``. A probability is negated if the example belongs to the
    class, so both the gradient and the hessian can be derived from that one value.
    """
    for scored in map(_Scored.of, partition):
        shard = scored.shard
        lengths = np.diff(scored.shard.row_starts)
        indices = questions.value.searchsorted(shard.questions).astype(
            np.min_scalar_type(len(questions.value))
        )
        # Arrow's take is several times faster on binary arrays than on list arrays.
        buffers = map(
            pa.py_buffer,
            (
                shard.row_starts.astype(np.int64) * indices.itemsize,
                indices.take(shard.columns),
            ),
        )
        by_row = pa.Array.from_buffers(
            pa.large_binary(), len(lengths), [None, *buffers]
        )
        lengths = lengths.astype(np.min_scalar_type(lengths.max()))
        for request_index, (label, class_splits) in enumerate(asked.items()):
            is_selected = np.zeros(len(lengths), bool)
            is_selected[shard.rows_answering(class_splits)[1]] = True
            rows = np.flatnonzero(is_selected)
            signed_probs = np.copysign(
                scored.probabilities(label, rows),
                0.5 - (shard.labels.take(rows) == label),
            )
            n_entries, (_, _, entries) = lengths.take(rows), by_row.take(rows).buffers()
            yield request_index, (
                signed_probs,
                n_entries,
                np.frombuffer(entries, indices.dtype, n_entries.sum()),
            )


def _grow_trees(
    grid: float, depth: int, questions: Broadcast, requests: Broadcast, dealt: Sums
) -> Iterator[tuple]:
    """Yield the class label and tree for each request that :func:`_emit_examples_by_class` sent to this partition."""
    parts_by_request = defaultdict(list)
    request_items = list(requests.value.items())
    for request_index, part in dealt:
        parts_by_request[request_index].append(part)
    for request_index, parts in parts_by_request.items():
        label, (root, split_indices) = request_items[request_index]
        yield label, *grow_tree(
            depth, root, split_indices, _examples(grid, questions, root, parts)
        )


def _examples(
    grid: float,
    questions: Broadcast,
    root: Histogram,
    dealt: Iterable[tuple[np.ndarray, ...]],
) -> Examples:
    signed_probs, lengths, entries = map(np.concatenate, zip(*dealt, strict=True))
    grad_hess = np.array(
        compute_gradients_and_hessians(
            np.abs(signed_probs), np.signbit(signed_probs), grid
        )
    )
    histogram_indices = np.full(len(questions.value), len(root[0]), np.int32)
    histogram_indices[questions.value.searchsorted(root[0])] = np.arange(len(root[0]))
    return Examples(
        grad_hess,
        np.append(0, lengths.cumsum(dtype=np.int64)),
        histogram_indices.take(entries),
    )


def _emit_sums_and_examples(
    grid: float,
    questions: Broadcast,
    guesses: Mapping[int, np.ndarray],
    partition: Iterable[tuple],
) -> Iterator[tuple[int, tuple]]:
    """Yield the output of :func:`_root_sums` (tag 0) and :func:`_emit_examples_by_class` (tag 1), keyed by class."""
    shards = list(partition)
    for tag, parts in enumerate(
        (
            _root_sums(grid, questions, shards),
            _emit_examples_by_class(questions, guesses, shards),
        )
    ):
        yield from ((label, (tag, part)) for label, part in parts)


def _aggregate_and_grow_trees(
    grid: float,
    depth: int,
    most_examples: int,
    questions: Broadcast,
    sizes: Broadcast,
    guesses: Mapping[int, np.ndarray],
    parts: Iterable[tuple[int, tuple]],
) -> Iterator[tuple]:
    """Yield each class's label, tree, root histogram (if the tree is unfinished) and predicted next-stage splits."""
    freeze_worker_gc()
    by_class = defaultdict(lambda: ([], []))
    for label, (tag, part) in parts:
        by_class[label][tag].append(part)
    for label, (sums, example_parts) in by_class.items():
        root = _root_histogram(
            questions, sizes, *_merge_and_prune_root_sums(len(sizes.value), sums)
        )
        split_indices = np.flatnonzero(
            np.isin(root[0], guesses[label], assume_unique=True)
        ).tolist()
        tree = grow_tree(
            depth, root, split_indices, _examples(grid, questions, root, example_parts)
        )
        yield label, tuple(tree), root if tree.wanted else None, select_likely_splits(
            depth, root, most_examples
        )


def _build_request(
    wanted: Mapping[int, np.ndarray],
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return one tree's nodes, the union of their requested splits, and a packed node-by-split bitmask."""
    sorted_splits = np.sort(np.concatenate(list(wanted.values())), kind="stable")
    unique_splits = sorted_splits[np.diff(sorted_splits, prepend=NO_SPLIT) > 0]
    is_requested = np.zeros((len(wanted), len(unique_splits) + 1), bool)
    for row, node_splits in zip(is_requested, wanted.values(), strict=True):
        row[unique_splits.searchsorted(node_splits)] = True
    return list(wanted), unique_splits, np.packbits(is_requested)


def _partial_split_sums(
    grid: float,
    splits: np.ndarray,
    requests: Mapping[int, tuple],
    partition: Iterable[tuple],
) -> Sums:
    """Yield, per class, the number of requested bins and the indices, sums and counts of the partition's nonempty ones."""
    shards = list(map(_Scored.of, partition))
    for label, (nodes, questions, bitmask) in requests.items():
        # Each node has one bin per candidate split, plus a final catch-all bin for entries that weren't requested.
        width = len(questions) + 1
        grad_hess = np.zeros(len(nodes) * width, complex)
        sizes = np.zeros(len(nodes) * width, np.int64)
        for scored in shards:
            shard, right_rows = scored.shard, scored.shard.rows_saying_yes(
                splits[label]
            )
            indices = shard.questions.searchsorted(questions, "right") - 1
            present = np.flatnonzero(shard.questions[indices] == questions)
            column_to_bin = np.full(len(shard.questions), width - 1)
            column_to_bin[indices[present]] = present

            rows = np.concatenate([right_rows[node] for node in nodes])
            bin_offsets = np.repeat(
                np.arange(len(nodes)) * width, [len(right_rows[node]) for node in nodes]
            )
            entry_rows, entries = spans(
                shard.row_starts[rows], shard.row_starts[rows + 1]
            )
            bins = bin_offsets.take(entry_rows) + column_to_bin.take(
                shard.columns.take(entries)
            )
            np.add.at(
                grad_hess, bins, scored.slopes(label, rows, grid).take(entry_rows)
            )
            np.add.at(sizes, bins, 1)
        requested = np.flatnonzero(np.unpackbits(bitmask).view(bool))
        nonempty = np.flatnonzero(sizes[requested] > 0)
        yield label, (
            len(requested),
            nonempty.astype(np.int32),
            grad_hess[requested[nonempty]],
            sizes[requested[nonempty]],
        )


def _merge_split_sums(parts: Iterable[tuple]) -> np.ndarray:
    """Merge a class's output from :func:`_partial_split_sums` into rows of gradient sums, hessian sums and counts."""
    (n_entries, *_), *columns = zip(*parts, strict=True)
    indices, grad_hess, sizes = map(np.concatenate, columns)
    return np.array(
        [
            np.bincount(indices, values, n_entries)
            for values in (grad_hess.real, grad_hess.imag, sizes)
        ]
    )
