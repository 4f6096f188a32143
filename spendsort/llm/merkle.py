"""Fingerprint documents with Merkle trees: equal roots mean equal texts, and differing branches locate edits.

The root hashes the sections, a section its paragraphs, and a paragraph its passages, which are about
a sentence long. A paragraph is a line. Boundaries use content-defined chunking: a section ends at a
blank line or after a paragraph selected by its hash (about one in eight), and a rolling hash splits
passages. An insertion therefore leaves later nodes unchanged, regardless of script or punctuation.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from spendsort.llm.ragged import (
    Ragged,
    Spans,
    map_texts,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

LEVELS = ("sections", "paragraphs", "passages")
_DIGEST_BYTES = 16
# A passage ends where the rolling hash falls in the lowest 1/_CUT_ODDS of its range, unless it is too close
# to the previous candidate boundary. Repetitive text may have no boundaries and is split at the maximum length.
_WINDOW = 8
_CUT_ODDS = 48
_SHORTEST_PASSAGE = 12
_LONGEST_PASSAGE = 400
_BLANK_LINES = ("\n\n", "\n\r\n")
_PARAGRAPHS_PER_SECTION = 8

_LEVEL_SCHEMA = "struct<digests: binary, ends: array<int>>"
_TREE_SCHEMA = (
    f"struct<root: string, {', '.join(f'{name}: {_LEVEL_SCHEMA}' for name in LEVELS)}>"
)
_ARROW_LEVEL = pa.struct({"digests": pa.binary(), "ends": pa.list_(pa.int32())})
_ARROW_TREE = pa.struct({"root": pa.string(), **dict.fromkeys(LEVELS, _ARROW_LEVEL)})
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_ARROW_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_ARROW_DIFFERENCE = pa.struct(
    {"likeness": pa.float64(), "removed": _ARROW_SPANS, "added": _ARROW_SPANS}
)

Span = tuple[int, int]


class _Level(NamedTuple):
    """One tree level: the concatenated node digests and each node's end offset in the text."""

    digests: bytes
    ends: Sequence[int]

    def within(self, spans: Iterable[Span]) -> list[tuple[bytes, Span]]:
        nodes = []
        for start, end in spans:
            for index in range(
                bisect_right(self.ends, start), bisect_right(self.ends, end)
            ):
                digest = self.digests[
                    index * _DIGEST_BYTES : (index + 1) * _DIGEST_BYTES
                ]
                nodes.append((digest, (start, start := self.ends[index])))
        return nodes


def merkle_tree(text: Column | str) -> Column:
    """Build a Merkle tree of each full text: a hex ``root``, plus digests and end offsets for each of ``LEVELS``.

    All characters are hashed, including whitespace. Null is treated as empty text. A tree is less than
    half the size of its text, and can be stored and compared without it. Duplicate texts get identical
    trees. No other column is read, and empty input produces no trees.
    """

    def build_trees(encoded: Ragged) -> pa.Array:
        texts = encoded.strings()
        return pa.array(
            map(_build_tree, texts, (ends.tolist() for ends in _passage_ends(texts))),
            _ARROW_TREE,
        )

    return map_texts(build_trees, text, _TREE_SCHEMA)


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two trees, descending only into branches that have no match in the other tree.

    ``removed`` and ``added`` list the unmatched spans of the old and new text as zero-based ``[start, end)``
    code point offsets. ``likeness`` is the fraction of both texts outside those spans. It is 1 for identical
    texts, including empty ones, and for pure reorderings. A null tree is treated as the tree of empty text.
    """

    def diff_batch(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        return pa.array(
            map(_diff_trees, _unpack_trees(old_trees), _unpack_trees(new_trees)),
            _ARROW_DIFFERENCE,
        )

    return F.arrow_udf(
        diff_batch,
        f"struct<likeness: double, removed: {_SPANS_SCHEMA}, added: {_SPANS_SCHEMA}>",
    )(old, new)


def _passage_ends(texts: Sequence[str]) -> Ragged:
    """Return each text's passage end offsets in code points. Boundaries depend only on their own paragraph."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets(list(map(len, texts)))
    # A paragraph includes any line feeds and carriage returns directly after its first line feed.
    line_breaks = Spans.of_runs(
        Ragged(code_points, offsets),
        (code_points == ord("\n")) | (code_points == ord("\r")),
    )
    line_feeds = np.flatnonzero(code_points == ord("\n"))
    bounds = np.union1d(
        offsets,
        line_breaks.ends[
            line_feeds.searchsorted(line_breaks.starts)
            < line_feeds.searchsorted(line_breaks.ends)
        ],
    )

    window_hashes = code_points.astype(np.uint64)
    width = 1
    while width < _WINDOW:
        window_hashes = mix64(window_hashes[:-width]) + window_hashes[width:]
        width = 2 * width
    cut_points = np.flatnonzero(mix64(window_hashes) < 2**64 // _CUT_ODDS) + _WINDOW
    cut_points = cut_points[
        cut_points - bounds[bounds.searchsorted(cut_points) - 1] >= _SHORTEST_PASSAGE
    ]
    bounds = np.union1d(
        bounds, cut_points[np.diff(cut_points, prepend=0) >= _SHORTEST_PASSAGE]
    )

    n_forced_cuts = (np.diff(bounds) - 1) // _LONGEST_PASSAGE
    ends = np.union1d(
        bounds[1:],
        np.repeat(bounds[:-1], n_forced_cuts)
        + _LONGEST_PASSAGE * concat_ranges(1, n_forced_cuts),
    )
    ends_by_text = Ragged(ends, ends.searchsorted(offsets, "right"))
    return Ragged(ends - offsets[ends_by_text.owners], ends_by_text.offsets)


def _build_tree(text: str, ends: list[int]) -> tuple:
    passages = [text[start:end] for start, end in pairwise([0, *ends])]
    digests = [
        blake2b(b"passage" + passage.encode(), digest_size=_DIGEST_BYTES).digest()
        for passage in passages
    ]
    leaves = _Level(b"".join(digests), ends)
    paragraphs = _build_parent_level(
        b"paragraph", leaves, [passage[-1] == "\n" for passage in passages]
    )
    is_section_end = [
        first_byte % _PARAGRAPHS_PER_SECTION == 0 or text.endswith(_BLANK_LINES, 0, end)
        for first_byte, end in zip(
            paragraphs.digests[::_DIGEST_BYTES], paragraphs.ends, strict=True
        )
    ]
    sections = _build_parent_level(b"section", paragraphs, is_section_end)
    return (
        blake2b(b"root" + sections.digests, digest_size=_DIGEST_BYTES).hexdigest(),
        sections,
        paragraphs,
        leaves,
    )


def _build_parent_level(
    node_type: bytes, children: _Level, is_last_child: Sequence[bool]
) -> _Level:
    cut_points = [
        count
        for count, is_last in enumerate(is_last_child, 1)
        if is_last or count == len(is_last_child)
    ]
    child_groups = (
        children.digests[start * _DIGEST_BYTES : end * _DIGEST_BYTES]
        for start, end in pairwise([0, *cut_points])
    )
    digests = [
        blake2b(node_type + child_digests, digest_size=_DIGEST_BYTES).digest()
        for child_digests in child_groups
    ]
    return _Level(
        b"".join(digests), [children.ends[cut_point - 1] for cut_point in cut_points]
    )


def _unpack_trees(trees: pa.Array) -> Iterator[tuple[_Level, ...]]:
    def unpack_level(level: pa.Array) -> Iterator[_Level]:
        digests, ends = level.flatten()
        return map(
            _Level,
            map(bytes, Ragged.of_texts(digests)),
            (row_ends.tolist() for row_ends in Ragged.of_lists(ends)),
        )

    return zip(*map(unpack_level, trees.flatten()[1:]), strict=True)


def _diff_trees(
    old: Sequence[_Level], new: Sequence[_Level]
) -> tuple[float, list[Span], list[Span]]:
    if old[0] == new[0]:
        return 1.0, [], []
    removed, added = (
        [(0, end) for end in sections.ends[-1:]] for sections in (old[0], new[0])
    )
    total_length = _total_span_length(removed + added)
    for old_level, new_level in zip(old, new, strict=True):
        old_nodes = old_level.within(removed)
        new_nodes = new_level.within(added)
        if not dict(old_nodes).keys().isdisjoint(dict(new_nodes)):
            removed = _unmatched_spans(old_nodes, new_nodes)
            added = _unmatched_spans(new_nodes, old_nodes)
    return 1 - _total_span_length(removed + added) / total_length, removed, added


def _total_span_length(spans: Iterable[Span]) -> int:
    return sum(end - start for start, end in spans)


def _unmatched_spans(
    nodes: list[tuple[bytes, Span]], other_nodes: list[tuple[bytes, Span]]
) -> list[Span]:
    """Match ``nodes`` one-to-one with ``other_nodes`` by digest, and return the merged spans of those left unmatched."""
    remaining_counts = Counter(digest for digest, _ in other_nodes)
    spans = []
    for digest, (start, end) in nodes:
        if remaining_counts.get(digest):
            remaining_counts[digest] -= 1
        elif spans and spans[-1][1] == start:
            spans[-1] = spans[-1][0], end
        else:
            spans.append((start, end))
    return spans
