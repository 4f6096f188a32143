"""Distributed tree training over immutable *shards* of examples, which are stored once for all trees.

Large nodes are split from Spark aggregates, and each small node's subtree is grown inside a task (Panda et
al., "Massively parallel learning of tree ensembles with MapReduce", 2009). One pass per level is too slow for
trees this deep, so each *sweep* finalizes a long segment of every large node's chain. Each pass routes rows through
the currently proposed splits, builds histograms for the segment's nodes, and proposes new splits. The first wrong
proposal is always corrected, and sparse terms rarely share rows, so the proposals converge quickly.
At that point every split has been evaluated on exactly the rows that reach it.

Each pass recomputes the node of every sampled example by replaying the finalized segments.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from spendsort.models.blocks import flatten_lists, rebatch
from spendsort.models.gini import (
    Sample,
    Splits,
    Tallies,
    best_splits,
    sample_candidate_terms,
    grow_chains,
    right_child,
)
from spendsort.session import freeze_worker_gc, materialize

# The segment length doubles with each sweep, because the remaining terms get rarer.
_FIRST_STRETCH, _LONGEST_STRETCH = 16, 1_024
# Large nodes beyond this budget are deferred to a later sweep, which bounds the proposals collected per pass.
_STEPS_PER_SWEEP = 1 << 15
_STEPS_PER_GROUP = 64
_SHARD_EXAMPLES = 250_000
_NO_TERM = _NOT_DRAWN = -1
_PLACE = {"tree": pa.int64(), "head": pa.int64(), "node": pa.int64()}
_QUESTION = {
    "term_id": pa.int64(),
    "threshold": pa.int64(),
    "child": pa.int64(),
    "candidates": pa.list_(pa.int64()),
}
_LEAF = {"label": pa.int32(), "count": pa.int64()}
_TALLY = ["step", "term_id", "tf", "label", "weight"]


class TreeTables(NamedTuple):
    """The ``splits`` and ``leaves`` tables, both with a ``tree``, a ``node`` and its chain's ``head``.

    A leaf has one or more rows per ``label``, each with a partial ``count`` of distinct examples.
    If the examples have a ``key``, it appears in ``members`` once for each time it was sampled.
    """

    splits: DataFrame
    leaves: DataFrame


def grow_trees(
    examples: DataFrame,
    roots: np.ndarray,
    n_terms: int,
    n_draws: int,
    task_examples: int,
) -> TreeTables:
    """Grow trees from count matrix rows with a ``label`` and the ``trees`` that sampled them, including duplicates.

    Roots and nodes with more than ``task_examples`` examples are split from aggregates rather than in a single task.
    """
    shards = materialize(examples.mapInArrow(_pack_shards, "packed binary"))
    upper, splits, length = _UpperTrees(roots, ()), [], _FIRST_STRETCH
    large_nodes = [(tree, root, root) for tree, root in enumerate(roots.tolist())]
    while large_nodes:
        segments = [
            _ChainSegment(*node_key, length, n_terms) for node_key in large_nodes
        ]
        if len(final_splits := _settle(shards, upper, segments)):
            splits.append(examples.sparkSession.createDataFrame(final_splits))
        upper, length = _UpperTrees(roots, (*upper.stretches, *segments)), min(
            2 * length, _LONGEST_STRETCH
        )

        sizes = (
            shards.mapInArrow(
                upper.open_nodes, "tree long, head long, node long, n long"
            )
            .groupBy(*_PLACE)
            .sum("n")
        )
        oversized = sizes.where(F.col("sum(n)") > task_examples).select(*_PLACE)
        large_nodes = (
            oversized.take(_STEPS_PER_SWEEP // length)
            if n_draws > task_examples
            else ()
        )

    leaf_fields = dict(_LEAF)
    if "key" in examples.columns:
        leaf_fields["members"] = pa.list_(
            to_arrow_type(examples.schema["key"].dataType)
        )
    # Per-step overhead is amortized over a task's chains, so a few full tasks are cheaper than many small ones.
    schema = pa.schema(_PLACE | _QUESTION | leaf_fields)
    tasks_per_tree = max(math.ceil(n_draws / task_examples), 2)
    assigned = shards.mapInArrow(
        partial(upper.deal, tasks_per_tree), "task int, packed binary"
    )
    tasks = assigned.repartitionById(tasks_per_tree * len(roots), "task").groupBy(
        "task"
    )
    nodes = tasks.applyInArrow(
        lambda group: _finish(_deserialize_batches(group), n_terms, schema),
        from_arrow_schema(schema),
    )
    if upper.leaves:
        nodes = nodes.union(
            shards.mapInArrow(
                partial(upper.leaf_rows, schema), from_arrow_schema(schema)
            )
        )
    materialized = materialize(nodes)
    return TreeTables(
        reduce(
            DataFrame.union,
            splits,
            materialized.where(F.isnotnull("child")).select(*_PLACE, *_QUESTION),
        ),
        materialized.where(F.isnull("child")).select(*_PLACE, *leaf_fields),
    )


class _TreeShard(NamedTuple):
    """One tree's view of a shard: a ``sample`` with its bootstrap weights, and each example's head and node."""

    tree: int
    examples: pa.RecordBatch
    sample: Sample
    heads: np.ndarray
    nodes: np.ndarray

    def take(self, rows: np.ndarray) -> pa.RecordBatch:
        key_cols = np.full(len(rows), self.tree), self.heads[rows], self.nodes[rows]
        return pa.record_batch(
            [*key_cols, *self.examples.take(rows).columns],
            [*_PLACE, *self.examples.column_names],
        )


class _ChainSegment:
    """Proposed splits for a chain's nodes, indexed by step (offset from ``first``). The first ``n_sure`` are final.

    A node is marked ``is_wide`` once all its sampled terms are constant; its histogram then covers every term.
    """

    def __init__(self, tree: int, head: int, first: int, length: int, n_terms: int):
        self.tree = tree
        self.head = head
        self.first = first
        self.length = length
        self.n_terms = n_terms
        self.n_sure = 0
        self.terms = np.full(length, _NO_TERM)
        self.thresholds = np.zeros(length, np.int64)
        self.is_wide = np.zeros(length, bool)

    @property
    def n_splits(self) -> int:
        """The number of splits before the first unsplit node."""
        return int(np.cumprod(self.terms != _NO_TERM).sum())

    @property
    def is_settled(self) -> bool:
        return self.n_sure > self.n_splits

    def follow(self, shard: _TreeShard) -> None:
        """Route examples through the finalized segment, in place: to a new chain, a leaf, or the node after it."""
        rows = np.flatnonzero(shard.nodes == self.first)
        n_splits = self.n_splits
        exits = np.minimum(self._exits(shard.sample)[rows], n_splits)
        children = right_child(self.first + np.arange(n_splits))
        shard.heads[rows] = np.append(children, self.head)[exits]
        shard.nodes[rows] = np.append(children, self.first + n_splits)[exits]

    def tally(self, shard: _TreeShard) -> Iterator[tuple[int, pa.Table]]:
        """Yield a histogram of weights by step, term, count and label for each group of steps.

        Rows with ``_NO_TERM`` hold a node's class totals.
        """
        sample, in_segment = shard.sample, shard.nodes == self.first
        if not len(rows := np.flatnonzero(in_segment)):
            return
        exits = np.where(in_segment, self._exits(sample), -1)
        exit_weights = np.zeros((self.length + 1, sample.labels.max() + 1), np.int64)
        np.add.at(
            exit_weights.ravel(),
            exits[rows] * exit_weights.shape[1] + sample.labels[rows],
            sample.weights[rows],
        )
        totals = exit_weights[::-1].cumsum(axis=0)[::-1]
        if self.is_wide[self.n_sure :].any():
            sample = sample.of_rows(in_segment)

        def build_histogram(steps: np.ndarray, terms: np.ndarray | None) -> pa.Table:
            step_idx, cells = sample.cells(np.zeros_like(steps), terms)
            in_node = np.flatnonzero(steps[step_idx] <= exits[sample.rows[cells]])
            step_idx = step_idx[in_node]
            cells = cells[in_node]
            row_attrs = (
                sample.labels[sample.rows[cells]],
                sample.weights[sample.rows[cells]],
            )
            return _sum_by_keys(
                pa.table(
                    [
                        steps[step_idx],
                        sample.terms(cells),
                        sample.counts[cells],
                        *row_attrs,
                    ],
                    _TALLY,
                )
            )

        for start in range(self.n_sure, self.length, _STEPS_PER_GROUP):
            steps = np.arange(start, min(start + _STEPS_PER_GROUP, self.length))
            (step_idx, labels), narrow_steps = (
                np.nonzero(totals[steps]),
                steps[~self.is_wide[steps]],
            )
            no_terms = np.full(len(step_idx), _NO_TERM)
            parts = [
                pa.table(
                    [
                        steps[step_idx],
                        no_terms,
                        no_terms,
                        labels,
                        totals[steps[step_idx], labels],
                    ],
                    _TALLY,
                ),
                build_histogram(
                    narrow_steps,
                    sample_candidate_terms(self.first + narrow_steps, self.n_terms),
                ),
                *(
                    build_histogram(step, None)
                    for step in steps[self.is_wide[steps], None]
                ),
            ]
            yield start, pa.concat_tables(parts)

    def guess(self, table: pa.Table) -> list[pa.Table]:
        """Propose the best split for each impure node in the histogram, or ``_NO_TERM`` if none is found."""
        steps, terms, counts, labels, weights = (
            column.to_numpy() for column in _sum_by_keys(table)
        )
        (steps, node_idx), is_cell = (
            np.unique(steps, return_inverse=True),
            terms != _NO_TERM,
        )
        totals = np.zeros((len(steps), labels.max(initial=0) + 1), np.int64)
        totals[node_idx[~is_cell], labels[~is_cell]] = weights[~is_cell]
        sizes = totals.sum(axis=1)
        squares = (totals**2).sum(axis=1)
        nodes = self.first + steps

        node_idx, terms, counts, labels, weights = (
            array[is_cell] for array in (node_idx, terms, counts, labels, weights)
        )
        candidate_keys = np.arange(len(nodes))[:, None] << 32 | sample_candidate_terms(
            nodes, self.n_terms
        )
        tallies = Tallies(
            node_idx, terms, counts, labels, weights, totals[node_idx, labels]
        )
        splits = best_splits(
            nodes,
            sizes,
            squares,
            tallies,
            np.isin(node_idx << 32 | terms, candidate_keys),
        )
        unsplit = nodes[np.setdiff1d(np.flatnonzero(squares < sizes**2), splits.owners)]
        chain_keys = pa.table({"tree": [self.tree], "head": [self.head]}).take(
            np.zeros_like(splits.owners)
        )
        return [
            _build_split_rows(chain_keys, nodes[splits.owners], splits),
            pa.table(
                {
                    "node": unsplit,
                    "term_id": np.full_like(unsplit, _NO_TERM),
                    "threshold": np.zeros_like(unsplit),
                }
            ),
        ]

    def accept(self, proposals: pa.Table) -> pa.Table:
        """Apply one pass's proposals to this segment, and return the splits that have become final."""
        steps = proposals["node"].to_numpy() - self.first
        in_segment = (steps >= 0) & (steps < self.length)
        proposals = proposals.filter(in_segment)
        steps = steps[in_segment]
        previous = np.array([self.terms, self.thresholds, self.is_wide])
        self.terms[self.n_sure :], self.thresholds[self.n_sure :] = _NO_TERM, 0
        self.terms[steps], self.thresholds[steps] = (
            proposals["term_id"].to_numpy(),
            proposals["threshold"].to_numpy(),
        )
        self.is_wide[steps] |= self.terms[steps] == _NO_TERM

        has_changed = (previous != [self.terms, self.thresholds, self.is_wide]).any(
            axis=0
        )
        self.n_sure = int(np.flatnonzero(has_changed).min(initial=self.length + 1))
        return proposals.filter(steps < min(self.n_sure, self.n_splits))

    def _exits(self, sample: Sample) -> np.ndarray:
        """Return the first step at which each row would go right, or the segment length if there is none."""
        steps = np.flatnonzero(self.terms != _NO_TERM)
        step_idx, cells = sample.cells(np.zeros_like(steps), self.terms[steps, None])
        exits = np.full(len(sample.labels), self.length)
        is_above = sample.counts[cells] > self.thresholds[steps][step_idx]
        np.minimum.at(
            exits, sample.rows[cells], np.where(is_above, steps[step_idx], self.length)
        )
        return exits


class _UpperTrees(NamedTuple):
    """The finalized segments (``stretches``) below the ``roots``, oldest first, and the shard passes that replay them."""

    roots: np.ndarray
    stretches: Sequence[_ChainSegment]

    @property
    def leaves(self) -> list[int]:
        return [
            segment.first + segment.n_splits
            for segment in self.stretches
            if segment.n_splits < segment.length
        ]

    def tally(
        self, segments: Sequence[_ChainSegment], shards: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        for shard in self._visits(
            shards, sorted({segment.tree for segment in segments})
        ):
            for segment_idx, segment in enumerate(segments):
                for start, tallies in (
                    segment.tally(shard) if segment.tree == shard.tree else ()
                ):
                    yield pa.record_batch(
                        {
                            "stretch": [segment_idx],
                            "start": [start],
                            "packed": [_serialize_batch(tallies)],
                        }
                    )

    def open_nodes(self, shards: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each shard's count ``n`` of sampled examples per open node (one not yet known to be a leaf)."""
        for shard, rows in self._rows(shards, at_leaves=False):
            node_rows = pa.table(
                {
                    "head": shard.heads[rows],
                    "node": shard.nodes[rows],
                    "n": np.ones_like(rows),
                }
            )
            sizes = _sum_by_keys(node_rows)
            yield from sizes.add_column(
                0, "tree", [np.full(len(sizes), shard.tree)]
            ).to_batches()

    def deal(
        self, tasks_per_tree: int, shards: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Partition and serialize the examples at open nodes by the ``task`` that will grow their subtrees."""
        for shard, rows in self._rows(shards, at_leaves=False):
            tasks = (
                shard.heads[rows] % tasks_per_tree * len(self.roots) + shard.tree
            ).astype(np.int32)
            order = np.argsort(tasks, kind="stable")
            tasks, starts = np.unique(tasks[order], return_index=True)
            for task, task_rows in zip(
                tasks[:, None], np.split(rows[order], starts)[1:], strict=True
            ):
                yield pa.record_batch(
                    {"task": task, "packed": [_serialize_batch(shard.take(task_rows))]}
                )

    def leaf_rows(
        self, schema: pa.Schema, shards: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for shard, rows in self._rows(shards, at_leaves=True):
            yield from _concat_tables(
                [_build_leaf_rows(shard.take(rows))], schema
            ).to_batches()

    def _rows(
        self, shards: Iterable[pa.RecordBatch], at_leaves: bool
    ) -> Iterator[tuple[_TreeShard, np.ndarray]]:
        leaves = np.array(self.leaves, np.int64)
        for shard in self._visits(shards, range(len(self.roots))):
            is_selected = (shard.nodes != _NOT_DRAWN) & (
                np.isin(shard.nodes, leaves) == at_leaves
            )
            if is_selected.any():
                yield shard, np.flatnonzero(is_selected)

    def _visits(
        self, shards: Iterable[pa.RecordBatch], trees: Sequence[int]
    ) -> Iterator[_TreeShard]:
        for shard in (
            _deserialize_batches(batch.slice(row, 1))
            for batch in shards
            for row in range(len(batch))
        ):
            (rows, tree_ids), chains = flatten_lists(shard["trees"]), np.zeros(
                len(shard), np.int64
            )
            examples = shard.drop_columns("trees")
            sample = Sample.of(
                examples.append_column("weight", pa.array(chains)), chains
            )
            for tree in trees:
                weights = np.bincount(rows[tree_ids == tree], minlength=len(shard))
                nodes = np.where(weights > 0, self.roots[tree], _NOT_DRAWN)
                weighted = examples.append_column("weight", pa.array(weights))
                tree_shard = _TreeShard(
                    tree,
                    weighted,
                    sample._replace(weights=weights),
                    nodes.copy(),
                    nodes,
                )
                for segment in self.stretches:
                    if segment.tree == tree:
                        segment.follow(tree_shard)
                yield tree_shard


def _settle(
    shards: DataFrame, upper: _UpperTrees, segments: Sequence[_ChainSegment]
) -> pa.Table:
    """Propose splits until every segment converges, and return the final splits."""
    final_splits = []
    while pending := [segment for segment in segments if not segment.is_settled]:
        proposals = _propose_splits(shards, upper, pending)
        final_splits += [segment.accept(proposals) for segment in pending]
    return pa.concat_tables(final_splits).combine_chunks()


def _propose_splits(
    shards: DataFrame, upper: _UpperTrees, segments: Sequence[_ChainSegment]
) -> pa.Table:
    schema = pa.schema(_PLACE | _QUESTION)

    def propose_for_group(group: pa.Table) -> pa.Table:
        return _concat_tables(
            segments[group["stretch"][0].as_py()].guess(
                pa.table(_deserialize_batches(group))
            ),
            schema,
        )

    tallies = shards.mapInArrow(
        partial(upper.tally, segments), "stretch long, start long, packed binary"
    )
    # Repartition explicitly: Spark would size tasks by the serialized histograms, which are small but costly to process.
    groups = tallies.repartition(
        shards.rdd.getNumPartitions(), "stretch", "start"
    ).groupBy("stretch", "start")
    return groups.applyInArrow(propose_for_group, from_arrow_schema(schema)).toArrow()


def _finish(examples: pa.RecordBatch, n_terms: int, schema: pa.Schema) -> pa.Table:
    """Grow the subtrees below the examples' nodes: first their own chains, then their right children's, and so on."""
    parts = []
    while len(examples):
        start_nodes, first_rows, chains = np.unique(
            examples["node"], return_index=True, return_inverse=True
        )
        ends = np.zeros(len(examples), np.int64)
        goes_right = np.zeros(len(examples), bool)
        steps = grow_chains(Sample.of(examples, chains), start_nodes, n_terms, ends)
        split_chains, nodes, splits, right_rows = zip(*steps, strict=True)
        *arrays, candidates = zip(*splits, strict=True)
        splits = Splits(*map(np.concatenate, arrays), pa.concat_arrays(candidates))
        chain_keys = examples.select(list(_PLACE)).take(
            first_rows[np.concatenate(split_chains)]
        )
        parts.append(_build_split_rows(chain_keys, np.concatenate(nodes), splits))

        goes_right[np.concatenate(right_rows)] = True
        parts.append(
            _build_leaf_rows(_reassign_nodes(examples, node=ends).filter(~goes_right))
        )
        examples = _reassign_nodes(
            examples, head=right_child(ends), node=right_child(ends)
        ).filter(goes_right)
    return _concat_tables(parts, schema)


def _reassign_nodes(
    examples: pa.RecordBatch, **overrides: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: overrides.get(name, examples[name]) for name in examples.column_names}
    )


def _build_split_rows(
    chain_keys: pa.Table | pa.RecordBatch, nodes: np.ndarray, splits: Splits
) -> pa.Table:
    split_cols = splits.terms, splits.thresholds, right_child(nodes), splits.candidates
    return pa.table(
        [chain_keys["tree"], chain_keys["head"], nodes, *split_cols],
        list(_PLACE | _QUESTION),
    )


def _build_leaf_rows(examples: pa.RecordBatch) -> pa.Table:
    """Aggregate examples that have reached their leaves into one row per leaf and label."""
    nodes, labels, weights = (
        examples[name].to_numpy() for name in ("node", "label", "weight")
    )
    order = np.lexsort((labels, nodes))
    starts = np.flatnonzero(
        np.diff(nodes[order], prepend=-1) | np.diff(labels[order], prepend=-1)
    )
    bounds = np.append(starts, len(order))
    rows = pa.table(
        examples.select([*_PLACE, "label"]).take(order[starts])
    ).append_column("count", [np.diff(bounds)])
    if "key" not in examples.column_names:
        return rows
    offsets = np.append(0, weights[order].cumsum())[bounds]
    keys = examples["key"].take(order.repeat(weights[order]))
    return rows.append_column("members", pa.ListArray.from_arrays(offsets, keys))


def _sum_by_keys(table: pa.Table) -> pa.Table:
    """Sum the last column, grouped by all the others."""
    *keys, value_col = table.column_names
    return (
        table.group_by(keys, use_threads=False)
        .aggregate([(value_col, "sum")])
        .rename_columns(table.column_names)
    )


def _concat_tables(tables: list[pa.Table], schema: pa.Schema) -> pa.Table:
    return pa.concat_tables(
        [schema.empty_table(), *tables], promote_options="default"
    ).combine_chunks()


def _pack_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"packed": [_serialize_batch(batch)]})
        for batch in rebatch(batches, _SHARD_EXAMPLES)
    )


def _serialize_batch(rows: pa.Table | pa.RecordBatch) -> bytes:
    """Serialize rows to compressed Arrow IPC bytes, which Spark stores and shuffles without per-row conversion."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_batches(parts: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    rows = pa.concat_tables(
        pa.ipc.open_stream(blob.as_buffer(), options=options).read_all()
        for blob in parts["packed"]
    )
    return pa.record_batch(
        [column.combine_chunks() for column in rows], rows.column_names
    )
