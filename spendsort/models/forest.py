"""A random forest on sparse term counts.

Spark ML stores every row densely and limits depth to 30, whereas trees on text must test thousands of
terms in sequence. Here every tree grows on its own bootstrap sample until each leaf's examples have the same
label or identical counts. Each node samples sqrt(n_terms) candidate terms, then more, one at a time, while all
of them are constant. It splits on the term and threshold that minimize the Gini impurity of its examples
(Breiman, "Random forests", 2001).
"""

import pickle
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from spendsort.functions.arrays import number_array, string_array
from spendsort.models.base import Classifier, TrainingSet, known_occurrences
from spendsort.models.blocks import as_lists, flatten_lists, spans
from spendsort.models.bootstrap import bootstrap_sample
from spendsort.models.forest_growth import grow_trees
from spendsort.models.gini import right_child
from spendsort.operators.documents import passthrough_columns
from spendsort.operators.lookup import SizedTable, lookup, lookup_terms
from spendsort.operators.matrix import build_count_matrix
from spendsort.session import materialize

MAX_EXAMPLES = 200_000
# A subtree is grown in a single task if it has at most an eighth of the bootstrap sample, clamped to these bounds.
_FEWEST_TASK_EXAMPLES = 100_000
_MOST_TASK_EXAMPLES = 400_000
_TASKS_PER_TREE = 8
_NODE_KEY = ["tree", "head", "node"]
# Memory that a ``_Router`` uses per split and per leaf label.
_SPLIT_BYTES, _SHARE_BYTES = 16, 16


@dataclass(frozen=True)
class RandomForest(Classifier):
    """A random forest stored as ``splits`` and ``leaves`` tables, with each tree's root id in ``roots``.

    Successive left children form a chain: they share a ``head``, are numbered consecutively from it and end in
    a leaf. A count above a split's ``threshold`` goes to its right ``child``, which is the head of a new chain.
    """

    algorithm = "RF"

    roots: Sequence[int]
    splits: SizedTable
    leaves: SizedTable

    @classmethod
    def fit(
        cls,
        examples: TrainingSet,
        trees: int = 20,
        max_examples: int | None = MAX_EXAMPLES,
        seed: int = 42,
        task_examples: int | None = None,
        explained: bool = False,
    ) -> "RandomForest":
        """Fit each tree on a bootstrap sample the size of the training set, capped at ``max_examples``.

        The cap bounds the number of nodes. All sampling uses hashes of the seed, so neither the partitioning nor
        ``task_examples`` affects the trees. Set ``explained`` to retain the details that :meth:`nodes` needs.
        """
        roots = right_child(right_child(np.array([seed])) + np.arange(trees))
        n_draws = min(examples.n_examples, max_examples or examples.n_examples)
        if task_examples is None:
            task_examples = min(
                max(n_draws // _TASKS_PER_TREE, _FEWEST_TASK_EXAMPLES),
                _MOST_TASK_EXAMPLES,
            )
        labelled = examples.rows.select(
            F.struct(*examples.key).alias("key"),
            examples.class_index().alias("label"),
            "term_ids",
            "term_counts",
        )
        sampled = bootstrap_sample(
            labelled, trees, n_draws, seed, examples.n_partitions, with_key=explained
        )
        tree_tables = grow_trees(
            sampled, roots, examples.vocabulary.n_rows, n_draws, task_examples
        )

        splits = tree_tables.splits.withColumn("term_id", F.col("term_id").cast("int"))
        if not explained:
            splits = splits.drop("candidates")
        leaves = materialize(
            _aggregate_leaves(tree_tables.leaves, _class_priors(examples))
        )
        n_leaves, n_leaf_labels = leaves.agg(
            F.count("*"), F.sum(F.size("labels"))
        ).first()
        return cls(
            examples.class_sizes,
            examples.vocabulary,
            roots.tolist(),
            SizedTable(splits, n_leaves - trees, _SPLIT_BYTES * n_leaves),
            SizedTable(leaves, n_leaves, _SHARE_BYTES * n_leaf_labels),
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Predict by averaging leaf class probabilities. Uses joins if the forest is too large to broadcast."""
        matrix = (
            build_count_matrix(rows, self.vocabulary)
            if "terms" in rows.columns
            else rows
        )
        features = matrix.select("*", known_occurrences())
        can_broadcast = self.splits.fits_broadcast and self.leaves.fits_broadcast
        scored = (
            self._vote_within_rows(features)
            if can_broadcast
            else self._vote_by_joins(features)
        )

        def apply_priors(votes: Column) -> Column:
            n_trees = len(self.roots)
            vote_sum = F.aggregate(votes, F.lit(0.0), lambda acc, vote: acc + vote)
            residuals = F.array_repeat(n_trees - vote_sum, len(self.classes))
            prior_votes = F.zip_with(
                residuals,
                number_array(_class_priors(self).tolist()),
                lambda x, prior: x * prior,
            )
            return F.zip_with(
                votes,
                prior_votes,
                lambda vote, prior_vote: (vote + prior_vote) / n_trees,
            )

        max_prob = F.array_max("_votes")
        predicted = F.element_at(
            string_array(self.classes), F.array_position("_votes", max_prob).cast("int")
        )
        outputs = "n_known", predicted.alias("predicted"), max_prob.alias("probability")
        return scored.withColumn("_votes", apply_priors(F.col("_votes"))).select(
            *passthrough_columns(matrix), *outputs
        )

    def nodes(self) -> DataFrame:
        """Return one row per node, keyed by ``tree_no`` (1-based) and ``node_id`` (0 for a root).

        A split sends counts of ``term`` up to ``threshold`` to ``left_id``, others to ``right_id``, and lists
        the non-constant sampled terms as ``candidates``. A leaf lists the keys of its examples as ``members``.
        Requires a forest fitted with ``explained=True``.
        """
        if "members" not in self.leaves.rows.columns:
            raise ValueError(
                "Only a forest that was fitted with explained=True can list its nodes."
            )
        root = number_array(self.roots, "long")[F.col("tree").cast("int")]
        key_cols = (F.col("tree") + 1).cast("int").alias("tree_no"), F.col(
            "node"
        ).bitwiseXOR(root).alias("node_id")
        splits = self.splits.rows.select(
            *key_cols,
            "threshold",
            (F.col("node") + 1).bitwiseXOR(root).alias("left_id"),
            F.col("child").bitwiseXOR(root).alias("right_id"),
            F.col("term_id").alias("chosen"),
            F.explode(F.col("candidates").cast("array<int>")).alias("term_id"),
        )
        grouped = lookup_terms(splits, self.vocabulary, ["term_id"], "term").groupBy(
            *splits.columns[:5]
        )
        term = F.max(F.when(F.col("term_id") == F.col("chosen"), F.col("term"))).alias(
            "term"
        )
        split_nodes = grouped.agg(
            term, F.sort_array(F.collect_list("term")).alias("candidates")
        )
        nodes = split_nodes.unionByName(
            self.leaves.rows.select(*key_cols, "members"), allowMissingColumns=True
        )
        return nodes.select(
            "tree_no",
            "node_id",
            "term",
            "threshold",
            "left_id",
            "right_id",
            "candidates",
            "members",
        )

    @cached_property
    def _routers(self) -> list[Broadcast]:
        """Build each tree's ``_Router`` on the executors, then collect and broadcast them one at a time."""

        def build_router(splits: pa.Table, leaves: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "tree": leaves["tree"][:1],
                    "router": [pickle.dumps(tuple(_Router.of(splits, leaves)))],
                }
            )

        def group_by_tree(table: SizedTable, *columns: str) -> GroupedData:
            rows = table.rows.select(
                F.col("tree").cast("int").alias("tree"), "head", *columns
            )
            return rows.repartition(len(self.roots), "tree").groupBy("tree")

        splits = group_by_tree(self.splits, "node", "term_id", "threshold", "child")
        leaves = group_by_tree(self.leaves, "labels", "shares")
        trees = splits.cogroup(leaves).applyInArrow(
            build_router, "tree int, router binary"
        )
        sc = trees.sparkSession.sparkContext
        routers = {
            tree: sc.broadcast(pickle.loads(payload))
            for tree, payload in materialize(trees).toLocalIterator()
        }
        return [routers[tree] for tree in sorted(routers)]

    def _vote_within_rows(self, matrix: DataFrame) -> DataFrame:
        routers = self._routers
        n_classes = len(self.classes)

        def sum_votes(term_ids: pa.Array, term_counts: pa.Array) -> pa.Array:
            votes = np.zeros((len(term_ids), n_classes))
            cells = (*flatten_lists(term_ids), flatten_lists(term_counts)[1])
            for router in routers:
                _Router(*router.value).add_votes(votes, *cells)
            return as_lists(votes)

        return matrix.withColumn(
            "_votes", F.arrow_udf(sum_votes, "array<double>")("term_ids", "term_counts")
        )

    def _vote_by_joins(self, matrix: DataFrame) -> DataFrame:
        """Compute votes with iterative joins. Few are needed, as a row changes chains only at a term it contains."""
        pending = matrix.select(
            F.struct(*passthrough_columns(matrix)).alias("row"),
            F.arrays_zip("term_ids", "term_counts")
            .cast("array<struct<term_id: int, tf: long>>")
            .alias("cells"),
            F.explode(number_array(self.roots, "long")).alias("head"),
        )
        finished = []
        splits = self.splits.select("head", "term_id", "node", "threshold", "child")
        while not finished or not pending.isEmpty():
            joined = lookup(
                pending.select("row", "head", F.inline_outer("cells")),
                splits,
                ["head", "term_id"],
            )
            child = F.min_by(
                "child", F.when(F.col("tf") > F.col("threshold"), F.col("node"))
            ).alias("child")
            cells = F.collect_set(F.struct("term_id", "tf")).alias("cells")
            routed = materialize(joined.groupBy("row", "head").agg(child, cells))
            finished.append(routed.where(F.isnull("child")).select("row", "head"))
            pending = routed.where(F.isnotnull("child")).select(
                "row", "cells", F.col("child").alias("head")
            )

        def add_leaf_votes(acc: Column, leaf_probs: Column) -> Column:
            return F.transform(
                acc,
                lambda vote, label: vote + F.coalesce(leaf_probs[label], F.lit(0.0)),
            )

        leaves = self.leaves.select("head", "tree", "labels", "shares")
        row_leaves = lookup(reduce(DataFrame.union, finished), leaves, ["head"])
        sorted_leaves = F.sort_array(
            F.collect_list(F.struct("tree", "labels", "shares"))
        )
        prob_maps = F.transform(
            sorted_leaves,
            lambda leaf: F.map_from_arrays(leaf["labels"], leaf["shares"]),
        )
        votes = F.aggregate(
            prob_maps, number_array([0.0] * len(self.classes)), add_leaf_votes
        ).alias("_votes")
        return row_leaves.groupBy("row").agg(votes).select("row.*", "_votes")


class _Router(NamedTuple):
    """Index of one tree that routes a row to its leaf by looking up its few terms instead of testing every split.

    Each chain is numbered by the rank of its parent split, with the root chain last. The first split that
    sends a row right is therefore the one with the lowest child number.
    """

    keys: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    offsets: np.ndarray
    labels: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, splits: pa.Table, leaves: pa.Table) -> "_Router":
        splits, leaves = splits.sort_by("node"), leaves.sort_by("head")
        heads, terms, thresholds, children = map(
            np.asarray, splits.select(["head", "term_id", "threshold", "child"])
        )
        find_leaf = leaves["head"].to_numpy().searchsorted
        chains = np.full(len(leaves), len(splits))
        chains[find_leaf(children)] = np.arange(len(splits))
        keys = chains[find_leaf(heads)] << 32 | terms
        order = np.argsort(keys).astype(np.int32)
        min_dtype = np.min_scalar_type(thresholds.max(initial=0))
        labels, probs = (
            leaves[name].take(np.argsort(chains)).combine_chunks()
            for name in ("labels", "shares")
        )
        leaf_arrays = map(np.asarray, (labels.offsets, labels.values, probs.values))
        return cls(
            keys[order], thresholds[order].astype(min_dtype), order, *leaf_arrays
        )

    def add_votes(self, votes: np.ndarray, *cells: np.ndarray) -> None:
        """Add each row's leaf probabilities to ``votes`` in place, given the row, term and count of every cell."""
        chains = self._descend(np.full(len(votes), len(self.keys)), *cells)
        rows, entries = spans(self.offsets[chains], self.offsets[chains + 1])
        votes[rows, self.labels[entries]] += self.shares[entries]

    def _descend(
        self,
        chains: np.ndarray,
        rows: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        n_splits = len(self.keys)
        while n_splits and len(rows):
            keys = chains[rows] << 32 | terms
            children = np.full(len(chains), n_splits, np.int32)
            starts = self.keys.searchsorted(keys)
            matches = np.flatnonzero(self.keys.take(starts, mode="clip") == keys)
            match_idx, split_idx = spans(
                starts[matches], self.keys.searchsorted(keys[matches], "right")
            )
            cells = matches[match_idx]
            is_above = counts[cells] > self.thresholds[split_idx]
            np.minimum.at(
                children, rows[cells[is_above]], self.children[split_idx[is_above]]
            )
            goes_right = children < n_splits
            chains[goes_right], active_cells = children[goes_right], np.flatnonzero(
                goes_right[rows]
            )
            rows = rows[active_cells]
            terms = terms[active_cells]
            counts = counts[active_cells]
        return chains


def _class_priors(source: TrainingSet | Classifier) -> np.ndarray:
    return np.array(list(source.class_sizes.values())) / source.n_examples


def _aggregate_leaves(leaf_rows: DataFrame, priors: np.ndarray) -> DataFrame:
    """Aggregate to one row per leaf, with its ``labels``, their probabilities (``shares``) and any ``members``.

    Probabilities are estimated from the counts of distinct examples.
    """

    def estimate_probs(labels: pa.Array, counts: pa.Array) -> pa.Array:
        leaf_idx, flat_labels = flatten_lists(labels)
        probs = _estimate_leaf_probabilities(
            leaf_idx, flatten_lists(counts)[1], priors[flat_labels]
        )
        return pa.ListArray.from_arrays(
            leaf_idx.searchsorted(np.arange(len(labels) + 1)), probs
        )

    entries = F.sort_array(F.collect_list(F.struct("label", "count")))
    members = [
        F.flatten(F.collect_list(name)).alias(name)
        for name in leaf_rows.columns
        if name == "members"
    ]
    totals = (
        leaf_rows.repartition(*_NODE_KEY)
        .groupBy(*_NODE_KEY, "label")
        .agg(F.sum("count").alias("count"), *members)
    )
    leaves = totals.groupBy(*_NODE_KEY).agg(
        entries["label"].alias("labels"), entries["count"].alias("counts"), *members
    )
    probs = F.arrow_udf(estimate_probs, "array<double>")("labels", "counts").alias(
        "shares"
    )
    return leaves.select(
        *_NODE_KEY,
        "labels",
        probs,
        *([F.sort_array("members").alias("members")] if members else []),
    )


def _estimate_leaf_probabilities(
    nodes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate a probability for each (node, label) count. A node's remaining mass follows the class priors.

    A node with a few mixed labels may be uninformative, so two models are averaged, weighted by their
    likelihoods (Buntine, "Learning classification trees", 1992): the node has its own class distribution,
    under a Dirichlet prior with a total pseudocount of one, or its labels are drawn from the class priors.
    """
    sizes = np.bincount(nodes, counts).astype(np.int64)
    count_idx, n_seen = spans(np.zeros_like(counts), counts)
    log_factorials = np.append(0, np.cumsum(np.log1p(np.arange(sizes.max(initial=0)))))
    log_odds = (
        np.bincount(nodes[count_idx], np.log1p(n_seen / priors[count_idx]))
        - log_factorials[sizes]
    )
    return counts * ((0.5 + 0.5 * np.tanh(log_odds / 2)) / (sizes + 1))[nodes]
