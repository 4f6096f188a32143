"""Feature extraction for the HTML block classifier: tag paths, hashed word counts and structural features."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendsort.llm.html_blocks import (
    ARTICLE,
    BLOCK_TAGS,
    DOUBTFUL,
    FURNITURE,
    HEADING_TAGS,
    MAIN,
    NAME_BUCKETS,
    Page,
)
from spendsort.llm.ragged import (
    Ragged,
    Spans,
    lengths_to_offsets,
    is_run_start,
    offsets_to_row_ids,
    reduce_rows,
)

WORD_BUCKETS = 32
_PATH_BITS = len(BLOCK_TAGS) + NAME_BUCKETS
# The site-specific feature columns and the total number of features.
SITE_COLUMNS = slice(len(BLOCK_TAGS), _PATH_BITS + WORD_BUCKETS)
N_FEATURES = _PATH_BITS + WORD_BUCKETS + len(BLOCK_TAGS) + 27

_HEADER, _HEADLINE = map(BLOCK_TAGS.index, ("header", "h1"))
_HEADINGS = list(map(BLOCK_TAGS.index, HEADING_TAGS))
_SENTENCE_ENDS = np.frombuffer(b".!?", np.uint8)


@dataclass(frozen=True)
class Blocks:
    """The blocks of a batch of pages: their ``texts``, inherited markup ``hints`` and feature ``vectors``.

    Page ``i`` has the blocks from ``offsets[i]`` to ``offsets[i + 1]``.
    """

    texts: pa.Array
    hints: np.ndarray
    vectors: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Page]) -> "Blocks":
        tree = _Tree(pages)
        texts = Ragged.of_texts(tree.texts)
        words = Spans.of_runs(texts.ascii_lower(), texts.values != ord(" "))
        n_words = np.diff(words.offsets)
        bucket_ids = offsets_to_row_ids(words.offsets) * WORD_BUCKETS + (
            words.hashes() % WORD_BUCKETS
        ).astype(np.intp)
        word_counts = np.bincount(
            bucket_ids, minlength=len(texts) * WORD_BUCKETS
        ).reshape(-1, WORD_BUCKETS)
        structure = [
            np.log1p(n_words) / 3,
            np.isin(texts.values[texts.offsets[1:] - 1], _SENTENCE_ENDS),
            *tree.shape(),
        ]
        feature_groups = [
            _unpack_bits(tree.paths[tree.holders], _PATH_BITS),
            word_counts / (n_words[:, None] + 8),
            _unpack_bits(tree.own_tags[tree.holders], len(BLOCK_TAGS)),
            np.array(structure).T,
        ]
        return cls(
            tree.texts,
            tree.hints[tree.holders],
            np.hstack(feature_groups, dtype=np.float32),
            tree.offsets,
        )

    def joined(self, is_selected: np.ndarray) -> pa.Array:
        """Concatenate each page's selected blocks in document order, separated by a space."""
        return _join_selected_texts(self.texts, self.offsets, is_selected)

    def marked_labels(self) -> np.ndarray:
        """Derive weak labels from the markup: 1 for article content, 0 for boilerplate and NaN if ambiguous."""
        return np.select(
            [self.hints & FURNITURE > 0, self.hints & (ARTICLE | DOUBTFUL) == ARTICLE],
            [0, 1],
            np.nan,
        )


def extract_non_boilerplate_text(pages: Sequence[Page]) -> pa.Array:
    """Return each page's text, excluding blocks marked up as boilerplate such as menus and footers."""
    tree = _Tree(pages)
    return _join_selected_texts(
        tree.texts, tree.offsets, tree.hints[tree.holders] & (FURNITURE | DOUBTFUL) == 0
    )


class _Tree:
    """Array-backed DOM elements and blocks for a batch of pages. Values propagate up and down by tree level."""

    def __init__(self, pages: Sequence[Page]):
        def flatten_attr(name: str) -> list:
            return list(chain.from_iterable(getattr(page, name) for page in pages))

        roots = lengths_to_offsets([len(page.parents) for page in pages])
        self.offsets = lengths_to_offsets([len(page.texts) for page in pages])
        self.pages = offsets_to_row_ids(self.offsets)
        self.roots = roots[offsets_to_row_ids(roots)]
        self.texts = pa.array(flatten_attr("texts"), pa.string())
        self.link_shares = np.array(flatten_attr("link_shares"))
        self.parents = np.array(flatten_attr("parents"), np.intp) + self.roots
        self.holders = np.array(flatten_attr("holders"), np.intp) + roots[self.pages]
        self.tags, hints, names = (
            np.fromiter(chain.from_iterable(flatten_attr("openings")), np.int64)
            .reshape(-1, 3)
            .T
        )

        self.depths = self._down(
            np.add, (self.roots != np.arange(len(self.roots))).astype(np.intp)
        )
        self._levels = np.split(
            np.argsort(self.depths, kind="stable"), np.cumsum(np.bincount(self.depths))
        )[1:-1]
        self.sizes = pc.binary_length(self.texts).to_numpy()
        self.prose = self.sizes * (1 - self.link_shares)
        self.prose_below = self._below(self.prose)
        self.has_headline = self._below(self.tags[self.holders] == _HEADLINE) > 0

        self.own_tags = np.where(self.tags >= 0, 1 << np.maximum(self.tags, 0), 0)
        self.paths = self._down(np.bitwise_or, self.own_tags | names << len(BLOCK_TAGS))
        # Headers inside the article and elements that wrap the main content are not boilerplate.
        in_content = self._down(np.bitwise_or, hints) & (ARTICLE | MAIN) > 0
        n_content = self._below(in_content[self.holders])
        has_all_signals = (n_content == n_content[self.roots]) & (
            self.has_headline == self.has_headline[self.roots]
        )
        is_wrapper = (
            has_all_signals
            & ((n_content > 0) | self.has_headline)
            & (self.tags != _HEADER)
        )
        is_wrapper &= 2 * self.prose_below > self.prose_below[self.roots]
        self.own_hints = np.where(
            is_wrapper | in_content & (self.tags == _HEADER),
            hints & ~(FURNITURE | DOUBTFUL),
            hints,
        )
        self.hints = self._down(np.bitwise_or, self.own_hints)

    def shape(self) -> list[np.ndarray]:
        """Compute structural features: each block's DOM position and the relative amount of text around it."""
        elements = self.holders
        hints = self.hints[self.holders]
        n_blocks = self._below(np.ones(len(elements)))
        # A block's container is the nearest enclosing element with more than one block.
        containers = np.where(n_blocks > 1, np.arange(len(n_blocks)), self.parents)
        while not np.array_equal(containers, containers[containers]):
            containers = containers[containers]
        containers = containers[elements]

        is_candidate = hints & FURNITURE == 0
        content_scores = np.bincount(
            containers, self.prose * is_candidate, len(n_blocks)
        )
        max_scores = self._by_page(np.maximum, content_scores[containers])
        is_top_container = (
            np.bincount(
                containers, content_scores[containers] == max_scores, len(n_blocks)
            )
            > 0
        )
        is_headline = self.tags[elements] == _HEADLINE
        is_headline_container = (
            np.bincount(containers, is_headline & is_candidate, len(n_blocks)) > 0
        )
        in_top_container = self._down(np.bitwise_or, is_top_container)[elements]
        articles = (
            self._down(np.maximum, self.prose_below * (self.own_hints & ARTICLE > 0))[
                elements
            ]
            * is_candidate
        )

        prev_elements = np.where(
            is_run_start(self.pages), self.roots[elements], np.roll(elements, 1)
        )
        lca_depths = self.depths[self._common_ancestors(elements, prev_elements)]
        # Under an ambiguous ID, real content has a heading and direct child paragraphs; comments and teasers nest deeper.
        sections = self._down(
            np.maximum, np.arange(len(n_blocks)) * (self.own_hints & DOUBTFUL > 0)
        )[elements]
        has_heading = self._below(np.isin(self.tags[elements], _HEADINGS)) > 0
        is_direct = self.depths[elements] - self.depths[sections] <= 1
        direct_ratio = np.bincount(sections, self.prose * is_direct, len(n_blocks)) / (
            self._below(self.sizes) + 1
        )
        page_text_sizes = self.prose_below[self.roots[elements]] + 1
        return [
            *(2.0 * (hints & hint > 0) for hint in (FURNITURE, ARTICLE, MAIN)),
            *(
                self._by_page(np.maximum, is_candidate & (hints & hint > 0))
                for hint in (ARTICLE, MAIN)
            ),
            articles / (self._by_page(np.maximum, articles) + 1),
            *(
                2.0 * (sections > 0) * signal
                for signal in (True, ~has_heading[sections], 1 - direct_ratio[sections])
            ),
            self.link_shares,
            1 - self.prose_below[containers] / self._below(self.sizes)[containers],
            np.minimum(np.log(n_blocks[containers]) / 3, 1.5),
            content_scores[containers] / (max_scores + 1),
            self.prose_below[containers] / page_text_sizes,
            self.prose / page_text_sizes,
            2.0 * in_top_container,
            self._so_far(in_top_container) > 0,
            is_headline_container[containers],
            self._down(np.bitwise_or, is_headline_container)[elements],
            self.has_headline[self.parents[containers]],
            self._so_far(is_headline & is_candidate) > 0,
            containers
            == np.roll(containers, 1) * ~is_run_start(self.pages)
            - is_run_start(self.pages),
            np.minimum(self.depths[prev_elements] - lca_depths, 4) / 2,
            np.minimum(self.depths[elements] - lca_depths, 4) / 2,
            self.paths[elements] == self.paths[prev_elements],
        ]

    def _down(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce each element's value with its ancestors' by pointer jumping. The root may be included repeatedly."""
        ancestors = self.parents
        while not np.array_equal(ancestors, self.roots):
            values = operation(values, values[ancestors])
            ancestors = ancestors[ancestors]
        return operation(values, values[self.roots])

    def _below(self, block_values: np.ndarray) -> np.ndarray:
        """Sum the block values in each element's subtree."""
        sums = np.bincount(self.holders, block_values, len(self.parents))
        for elements in reversed(self._levels):
            np.add.at(sums, self.parents[elements], sums[elements])
        return sums

    def _by_page(self, operation: np.ufunc, block_values: np.ndarray) -> np.ndarray:
        return reduce_rows(operation, block_values, self.offsets, np.float64)[
            self.pages
        ]

    def _so_far(self, block_values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(block_values)
        return prefix_sums[1:] - prefix_sums[self.offsets[self.pages]]

    def _common_ancestors(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Find each pair's lowest common ancestor (LCA). Parents precede children, so the later element moves up."""
        earlier = np.minimum(left, right)
        later = np.maximum(left, right)
        pending = np.flatnonzero(earlier != later)
        while len(pending):
            earlier[pending], later[pending] = np.sort(
                [earlier[pending], self.parents[later[pending]]], axis=0
            )
            pending = pending[earlier[pending] != later[pending]]
        return earlier


def _unpack_bits(masks: np.ndarray, n_bits: int) -> np.ndarray:
    return np.unpackbits(
        masks.astype("<u8").view(np.uint8).reshape(-1, 8),
        axis=1,
        count=n_bits,
        bitorder="little",
    )


def _join_selected_texts(
    texts: pa.Array, offsets: np.ndarray, is_selected: np.ndarray
) -> pa.Array:
    indices = np.flatnonzero(is_selected)
    return pc.binary_join(
        pa.ListArray.from_arrays(
            np.searchsorted(indices, offsets), texts.take(indices)
        ),
        " ",
    )
