"""Split selection by Gini impurity for random trees on sparse counts.

Trees on text are thousands of levels deep, because a split sends right only the few rows that contain a term.
Successive left children (the low-count side) form a *chain*. Its cells (nonzero matrix entries) are sorted by
term once; each node then reads only those of its sampled terms, and subtracts the rows it sends right from the
chain's class totals. Every split is thus evaluated on exactly the rows that reach it, without scanning them all.

A node's id is derived from its path and seeds its term sampling. A tree is therefore the same regardless of
where and in what order its nodes are split.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spendsort.models.blocks import flatten_lists, spans

# Sample terms in batches small enough to fit in the CPU cache.
_DRAWS_AT_ONCE = 1 << 15
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_FIRST, _MIX_SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
# Offsets into a node's random stream for its right child id, term priorities and candidate terms.
_FOR_CHILD = 1
_FOR_LOTS = 1 << 32
_FOR_DRAWS = 1 << 33


def right_child(nodes: np.ndarray) -> np.ndarray:
    """Return the child id for counts above the threshold, which starts a new chain. The left child is ``node + 1``."""
    return (_random(nodes, _FOR_CHILD) >> 2).astype(np.int64)


def sample_candidate_terms(nodes: np.ndarray, n_terms: int) -> np.ndarray:
    """Sample a sorted row of ``isqrt(n_terms)`` distinct terms for each node. Duplicates are resampled."""
    size, offset = math.isqrt(n_terms), _FOR_DRAWS

    def draw_terms(nodes: np.ndarray, counters: np.ndarray) -> np.ndarray:
        # In NumPy, division by a constant is several times faster than modulo.
        values = _random(nodes, counters)
        return (values - values // np.uint64(n_terms) * np.uint64(n_terms)).astype(
            np.int32
        )

    terms = np.sort(draw_terms(nodes[:, None], offset + np.arange(size)))
    pending_rows = np.arange(len(nodes))
    pending_terms = terms
    while len(
        duplicates := np.flatnonzero(pending_terms[:, 1:] == pending_terms[:, :-1])
    ):
        rows = pending_rows[duplicates // (size - 1)]
        columns = duplicates % (size - 1) + 1
        offset = offset + size
        terms[rows, columns] = draw_terms(nodes[rows], offset + columns)
        pending_rows = rows[_run_start_mask(rows)]
        terms[pending_rows] = pending_terms = np.sort(terms[pending_rows])
    return terms


def term_priorities(nodes: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return random sort keys for the fallback terms that a node tries if all its sampled terms are constant."""
    return _random(nodes, _FOR_LOTS + terms)


class Sample(NamedTuple):
    """Rows assigned to numbered ``chains``, with their cells sorted by ``keys``: the chain, then the term."""

    chains: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    keys: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, chains: np.ndarray) -> "Sample":
        (rows, terms), (_, counts) = flatten_lists(batch["term_ids"]), flatten_lists(
            batch["term_counts"]
        )
        keys = chains[rows] << 32 | terms
        order = np.argsort(keys)
        labels, weights = (
            np.asarray(batch[name], np.int64) for name in ("label", "weight")
        )
        return cls(chains, labels, weights, keys[order], rows[order], counts[order])

    def of_rows(self, row_mask: np.ndarray) -> "Sample":
        """Return the sample with only the cells of the rows selected by ``row_mask``."""
        selected = np.flatnonzero(row_mask[self.rows])
        return Sample(*self[:3], *(array[selected] for array in self[3:]))

    def cells(
        self, chains: np.ndarray, terms: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (indices into ``chains``, cell indices) for each chain's sorted row of ``terms`` (default: all)."""
        starts, ends = self.keys.searchsorted([chains << 32, chains + 1 << 32])
        if terms is None:
            return spans(starts, ends)
        # Small chains have fewer cells than requested terms, so look up the cells among the terms instead.
        if (ends - starts).sum() < terms.size:
            chain_idx, cells = spans(starts, ends)
            targets = (np.arange(len(chains))[:, None] << 32 | terms).ravel()
            keys = chain_idx << 32 | self.terms(cells)
            matches = np.flatnonzero(
                targets.take(targets.searchsorted(keys), mode="clip") == keys
            )
            return chain_idx[matches], cells[matches]
        targets = (chains[:, None] << 32 | terms).ravel()
        starts = self.keys.searchsorted(targets)
        matches = np.flatnonzero(self.keys.take(starts, mode="clip") == targets)
        match_idx, cells = spans(
            starts[matches], self.keys.searchsorted(targets[matches], "right")
        )
        return (matches // max(terms.shape[1], 1))[match_idx], cells

    def terms(self, cells: np.ndarray) -> np.ndarray:
        return self.keys[cells] & 0xFFFFFFFF


class Tallies(NamedTuple):
    """A histogram of weights by node index (``owners``), term, count and label.

    ``of_label`` is the label's total weight in the node.
    """

    owners: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    of_label: np.ndarray


class Splits(NamedTuple):
    """The index (``owners``), chosen term, threshold and candidate terms of each splittable node."""

    owners: np.ndarray
    terms: np.ndarray
    thresholds: np.ndarray
    candidates: pa.Array


def best_splits(
    nodes: np.ndarray,
    sizes: np.ndarray,
    squares: np.ndarray,
    tallies: Tallies,
    is_drawn: np.ndarray | bool,
) -> Splits:
    """Find each node's best split among its sampled terms, falling back to the first non-constant term by priority.

    ``sizes`` sums each node's class weights, and ``squares`` their squares. Ties go to the lowest term and threshold.
    """
    keys = tallies.owners << 32 | tallies.terms
    order = np.lexsort((-tallies.counts, keys))
    keys, (node_idx, terms, counts, labels, weights, class_totals) = keys[order], (
        array[order] for array in tallies
    )

    # Scanning a term's counts in descending order, each entry adds to the right child's sum of squared class weights.
    is_start = _run_start_mask(keys)
    sq_deltas = np.empty_like(weights)
    by_label = np.lexsort((_downcast(labels), _downcast(is_start.cumsum())))
    deltas = weights[by_label]
    sq_deltas[by_label] = deltas * (
        2 * _segmented_cumsum(deltas, is_start | _run_start_mask(labels[by_label]))
        - deltas
    )
    n_right, right_sq, cross_sum = (
        _segmented_cumsum(x, is_start)
        for x in (weights, sq_deltas, weights * class_totals)
    )

    next_counts = np.zeros(len(counts), counts.dtype)
    next_counts[:-1] = counts[1:] * ~is_start[1:]
    cuts = np.flatnonzero((next_counts < counts) & (n_right < sizes[node_idx]))
    node_idx = node_idx[cuts]
    terms = terms[cuts]
    n_right = n_right[cuts]
    right_sq = right_sq[cuts]
    thresholds = next_counts[cuts] + (counts[cuts] - next_counts[cuts]) // 2
    purity = right_sq / n_right + (
        squares[node_idx] - 2 * cross_sum[cuts] + right_sq
    ) / (sizes[node_idx] - n_right)

    is_drawn = np.full(len(order), is_drawn)[order[cuts]]
    is_node_start = _run_start_mask(node_idx)
    (node_starts,), group_idx = is_node_start.nonzero(), is_node_start.cumsum() - 1
    if not is_drawn.all():
        priorities = np.where(is_drawn, 0, term_priorities(nodes[node_idx], terms))
        purity[priorities > np.minimum.reduceat(priorities, node_starts)[group_idx]] = (
            -np.inf
        )
    (tied,) = (purity == np.maximum.reduceat(purity, node_starts)[group_idx]).nonzero()
    ranked = tied[np.lexsort((thresholds[tied], keys[cuts[tied]]))]
    best = ranked[_run_start_mask(node_idx[ranked])]
    is_chosen = terms == terms[best][group_idx]
    candidates = np.flatnonzero((is_drawn | is_chosen) & _run_start_mask(keys[cuts]))
    offsets = np.append(
        node_idx[candidates].searchsorted(node_idx[best]), len(candidates)
    )
    return Splits(
        node_idx[best],
        terms[best],
        thresholds[best],
        pa.ListArray.from_arrays(offsets, terms[candidates]),
    )


def grow_chains(
    sample: Sample, start_nodes: np.ndarray, n_terms: int, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, Splits, np.ndarray]]:
    """Grow all chains in lockstep from ``start_nodes`` to their leaves.

    Yields the chains that were split, their nodes, the splits and the rows sent right. ``ends`` is filled in place
    with the node at which each row went right, or else its leaf.
    """
    bins, row_bins = np.unique(sample.chains << 32 | sample.labels, return_inverse=True)
    totals = np.bincount(row_bins, sample.weights).astype(np.int64)
    chain_starts = np.flatnonzero(_run_start_mask(bins >> 32))
    steps = np.zeros(len(start_nodes), np.int64)
    active = np.arange(len(start_nodes))
    on_chain = np.ones(len(row_bins), bool)
    n_indexed = len(row_bins)

    def keep_on_chain(
        node_idx: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        remaining = np.flatnonzero(on_chain[sample.rows[cells]])
        return node_idx[remaining], cells[remaining]

    def split_chains(
        chains: np.ndarray, is_drawn: bool
    ) -> tuple[np.ndarray, np.ndarray, Splits, np.ndarray]:
        nodes = start_nodes[chains] + steps[chains]
        if is_drawn:
            node_idx, cells = keep_on_chain(
                *_select_candidate_cells(sample, chains, nodes, n_terms)
            )
        else:
            node_idx, cells = _select_first_varying_term(
                sample, nodes, sizes[chains], *keep_on_chain(*sample.cells(chains))
            )
        rows = sample.rows[cells]
        row_attrs = sample.labels[rows], sample.weights[rows], totals[row_bins[rows]]
        tallies = Tallies(
            node_idx, sample.terms(cells), sample.counts[cells], *row_attrs
        )
        splits = best_splits(nodes, sizes[chains], squares[chains], tallies, is_drawn)

        chains = chains[splits.owners]
        nodes = nodes[splits.owners]
        node_idx, cells = sample.cells(chains, splits.terms[:, None])
        goes_right = (sample.counts[cells] > splits.thresholds[node_idx]) & on_chain[
            sample.rows[cells]
        ]
        right_rows = sample.rows[cells[goes_right]]
        on_chain[right_rows], ends[right_rows] = False, nodes[node_idx[goes_right]]
        np.subtract.at(totals, row_bins[right_rows], sample.weights[right_rows])
        steps[chains] += 1
        return chains, nodes, splits, right_rows

    step = 0
    while len(active):
        sizes, squares = (
            np.add.reduceat(values, chain_starts) for values in (totals, totals**2)
        )
        active = active[squares[active] < sizes[active] ** 2]
        yield split_chains(active, is_drawn=True)
        if len(unsplit := active[steps[active] == step]):
            yield split_chains(unsplit, is_drawn=False)
        active = active[steps[active] > step]
        step = step + 1
        if 2 * np.count_nonzero(on_chain) < n_indexed:
            sample, n_indexed = sample.of_rows(on_chain), np.count_nonzero(on_chain)
    ends[on_chain] = (start_nodes + steps)[sample.chains[on_chain]]


def _select_candidate_cells(
    sample: Sample, chains: np.ndarray, nodes: np.ndarray, n_terms: int
) -> np.ndarray:
    """Return a two-row array of node indices and cell indices for each node's sampled terms."""
    parts = [np.zeros((2, 0), np.int64)]
    batch_size = _DRAWS_AT_ONCE // math.isqrt(n_terms + 1) + 1
    for start in range(0, len(nodes), batch_size):
        batch = slice(start, start + batch_size)
        node_idx, cells = sample.cells(
            chains[batch], sample_candidate_terms(nodes[batch], n_terms)
        )
        parts.append((start + node_idx, cells))
    return np.concatenate(parts, axis=1)


def _select_first_varying_term(
    sample: Sample,
    nodes: np.ndarray,
    sizes: np.ndarray,
    node_idx: np.ndarray,
    cells: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Given all cells of the nodes, keep those of each node's first non-constant term in priority order."""
    starts = np.flatnonzero(_run_start_mask(sample.keys[cells]))
    counts = sample.counts[cells]
    in_all_rows = (
        np.add.reduceat(sample.weights[sample.rows[cells]], starts)
        == sizes[node_idx[starts]]
    )
    varying = np.flatnonzero(
        in_all_rows * np.minimum.reduceat(counts, starts)
        < np.maximum.reduceat(counts, starts)
    )
    groups = node_idx[starts[varying]]
    priorities = term_priorities(nodes[groups], sample.terms(cells[starts[varying]]))
    is_start = _run_start_mask(groups)
    first = varying[
        priorities
        == np.minimum.reduceat(priorities, np.flatnonzero(is_start))[
            is_start.cumsum() - 1
        ]
    ]
    _, selected = spans(starts[first], np.append(starts, len(cells))[first + 1])
    return node_idx[selected], cells[selected]


def _random(nodes: np.ndarray, counters: np.ndarray | int) -> np.ndarray:
    """Return the SplitMix64 outputs at positions ``counters``, using the node ids as seeds."""
    values = (
        nodes.astype(np.uint64) + np.atleast_1d(counters).astype(np.uint64) * _GOLDEN
    )
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast non-negative values to the smallest dtype. NumPy radix-sorts up to 16 bits, which is several times faster."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _segmented_cumsum(values: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of non-negative values, restarting wherever ``is_start`` is true."""
    totals = values.cumsum()
    return totals - np.maximum.accumulate((totals - values) * is_start)
