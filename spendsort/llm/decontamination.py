"""Detect benchmark text in training documents using suffix arrays, and remove contaminated documents.

Each task builds word-level suffix arrays over shards of its input documents. Every suffix of every
benchmark item is then binary-searched in each shard, extending the match one word at a time until
it fails. This yields the longest verbatim matches and their positions. The corpus is read once and
never shuffled; the benchmark is streamed against each shard's suffix array in blocks of bounded size.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendsort.llm.ragged import (
    Ragged,
    Spans,
    as_struct,
    byte_table,
    map_shards,
    lengths_to_offsets,
    is_run_start,
    offsets_to_row_ids,
    concat_ranges,
)
from spendsort.llm.suffix_array import SuffixArray
from spendsort.operators.lookup import materialize_and_measure
from spendsort.session import shared_folder
from spendsort.sources.filesystem import FileSystem, open_storage

WINDOW = 13
MIN_PERCENT = 5
SHARD_BYTES = 3 << 20
BLOCK_BYTES = 8 << 20

_WORD_BYTES = byte_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SEARCH_RESULT_SCHEMA = """struct<
    n_words: long,
    items: array<string>,
    matches: array<struct<start: long, length: long, item_id: string, item_start: long>>
>"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW,
    min_percent: int = MIN_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Check the full text of each document against a ``benchmark`` with columns ``item_id`` and ``text``.

    A match is ``window`` or more consecutive words of an item, or all words of a shorter item.
    Returns one row per input row, with the input nested in a ``document`` struct to avoid name collisions:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match;
    - ``items``: the distinct ids of all matching items, as sorted strings;
    - ``matches``: the matches not contained in a longer one, with ``start``, ``length`` and ``item_start``
      measured in words (offsets are zero-based). Ties between items go to the lowest id;
    - ``contaminated``: whether there is a match and at least ``min_percent`` of the words are covered.

    Null texts, empty texts and an empty benchmark produce no matches. Benchmark items are deduplicated.
    An item with a null id counts towards ``n_hit`` but is not listed in ``items``.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    rows = documents.select(F.struct("*").alias("document"))
    text_col = F.col("document")[text]
    load_blocks = _blocks(benchmark, block_bytes)
    search = map_shards(
        lambda shard: [_search_shard(shard, load_blocks(), window)],
        text_col,
        _SEARCH_RESULT_SCHEMA,
        SHARD_BYTES,
    )
    results = rows.select("document", search.alias("found")).select(
        "document", "found.*"
    )

    # Matches are sorted by both start and end, so each contributes only the words past the previous match's end.
    n_hit = F.expr("""aggregate(
        transform(matches, (m, i) -> least(m.length, m.start + m.length - get(matches, i - 1).start
                                                                       - get(matches, i - 1).length)),
        0L, (total, added) -> total + added)""")
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )
    return results.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def decontaminate(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags as contaminated, preserving all columns."""
    return (
        find_contamination(documents, benchmark, **options)
        .where(~F.col("contaminated"))
        .select("document.*")
    )


@dataclass(frozen=True)
class _Items:
    """A block of benchmark items: their ``ids``, and their ``words`` encoded as indices into ``dictionary``."""

    ids: pa.Array
    words: Ragged
    dictionary: pa.Array

    @classmethod
    def of(cls, table: pa.Table) -> "_Items":
        ids, texts = table.sort_by(
            [("item_id", "ascending"), ("text", "ascending")], null_placement="at_start"
        )
        return cls(
            ids.combine_chunks(), *_words(Ragged.of_texts(texts.combine_chunks()))
        )


class _Windows(NamedTuple):
    """Suffix array ranges ``[lows, highs)``, each matching the first window of a suffix of its item in ``items``."""

    lows: np.ndarray
    highs: np.ndarray
    items: np.ndarray


class _Matched(NamedTuple):
    """Sorted, disjoint suffix array ranges, and the item suffix that each one matches."""

    lows: np.ndarray
    highs: np.ndarray
    suffixes: np.ndarray

    def without(self, other: "_Matched") -> "_Matched":
        """Subtract the ``other`` ranges, each of which must be contained in one range or disjoint from all."""
        is_inside = np.searchsorted(self.lows, other.lows, "right") > np.searchsorted(
            self.highs, other.lows, "right"
        )
        lows = np.sort(np.concatenate([self.lows, other.highs[is_inside]]))
        highs = np.sort(np.concatenate([self.highs, other.lows[is_inside]]))
        return _Matched(
            lows, highs, self.suffixes[np.searchsorted(self.lows, lows, "right") - 1]
        )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Callable[[], Iterable[_Items]]:
    """Return a function that tasks call to load the deduplicated benchmark items in blocks.

    A single block is serialized in the task closure; larger benchmarks are staged in the shared folder.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    table = materialize_and_measure(items.where(F.col("text") != "").distinct())
    if table.n_bytes <= block_bytes:
        blocks = [_Items.of(table.rows.toArrow())]
        return lambda: blocks

    staging_dir = (
        f"{shared_folder(benchmark.sparkSession)}/benchmark-{uuid.uuid4().hex}"
    )
    table.rows.repartition(
        table.n_bytes // block_bytes + 1, *items.columns
    ).write.parquet(staging_dir)
    fs = FileSystem(benchmark.sparkSession, staging_dir)
    uri = fs.qualify(staging_dir)
    part_files = [name for name in fs.names(staging_dir) if name.startswith("part-")]

    def read_blocks() -> Iterator[_Items]:
        storage, path = open_storage(uri)
        return (
            _Items.of(pq.ParquetFile(f"{path}/{name}", filesystem=storage).read())
            for name in part_files
        )

    return read_blocks


def _words(texts: Ragged) -> tuple[Ragged, pa.Array]:
    lowercased = texts.ascii_lower()
    spans = Spans.of_runs(lowercased, lowercased.translated(_WORD_BYTES).view(bool))
    word_ids, dictionary = spans.numbered()
    return Ragged(word_ids, spans.offsets), dictionary


def _search_shard(texts: Ragged, blocks: Iterable[_Items], window: int) -> pa.Array:
    words, dictionary = _words(texts)
    # Terminate each document with a unique sentinel so that matches cannot cross document boundaries.
    index = SuffixArray.of(
        np.insert(
            words.values, words.offsets[1:], len(dictionary) + np.arange(len(texts))
        )
    )
    offsets = words.offsets + np.arange(len(texts) + 1)
    doc_ids = offsets_to_row_ids(offsets)
    match_batches = []
    item_ids = defaultdict(set)
    for items in blocks:
        word_ids = pc.index_in(items.dictionary, dictionary).fill_null(-1).to_numpy()
        lengths, sources, windows = _find_matches(
            index, Ragged(word_ids[items.words.values], items.words.offsets), window
        )
        starts = np.flatnonzero(lengths)
        starts = starts[_is_outermost(starts, lengths[starts])]
        item_rows = np.searchsorted(items.words.offsets, sources[starts], "right") - 1
        columns = (
            starts,
            lengths[starts],
            items.ids.take(item_rows),
            sources[starts] - items.words.offsets[item_rows],
        )
        match_batches.append(
            pa.record_batch(list(columns), ["start", "length", "item_id", "item_start"])
        )
        for doc_id, ids in _items_by_document(windows, doc_ids[index.order], items.ids):
            item_ids[doc_id].update(ids)

    sort_keys = [
        (name, "descending" if name == "length" else "ascending")
        for name in match_batches[0].column_names
    ]
    matches = pa.concat_batches(match_batches).sort_by(
        sort_keys, null_placement="at_start"
    )
    matches = matches.filter(
        _is_outermost(matches["start"].to_numpy(), matches["length"].to_numpy())
    )
    starts = matches["start"].to_numpy()
    matches = matches.set_column(
        0, "start", pa.array(starts - offsets[doc_ids[starts]])
    )
    return as_struct(
        n_words=words.lengths,
        items=pa.array(
            (sorted(item_ids.get(doc_id, ())) for doc_id in range(len(texts))),
            pa.list_(pa.string()),
        ),
        matches=pa.ListArray.from_arrays(
            np.searchsorted(starts, offsets), matches.to_struct_array()
        ),
    )


def _is_outermost(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a mask of the matches that end after all preceding ones. Matches must be sorted by start."""
    return is_run_start(np.maximum.accumulate(starts + lengths))


def _find_matches(
    index: SuffixArray, items: Ragged, window: int
) -> tuple[np.ndarray, np.ndarray, _Windows]:
    """Return the longest match length and its item suffix for each shard position, plus all matching windows.

    A position is recorded when its match ends rather than at every word, so long repetitive runs stay cheap.
    """
    lengths, sources = np.zeros((2, len(index.order)), np.int64)

    def record_matches(completed: _Matched, length: int) -> None:
        sizes = completed.highs - completed.lows
        positions = index.order[concat_ranges(completed.lows, sizes)]
        lengths[positions], sources[positions] = length, np.repeat(
            completed.suffixes, sizes
        )

    active_matches = _Matched(*np.zeros((3, 0), np.int64))
    item_rows = items.owners
    suffix_lengths = items.offsets[item_rows + 1] - np.arange(len(item_rows))
    min_lengths = np.minimum(items.lengths, window)[item_rows]
    suffixes = np.arange(len(item_rows))
    lows = np.zeros_like(suffixes)
    highs = np.full_like(suffixes, len(index.order))
    windows = [np.zeros((3, 0), np.int64)]
    n_occurrences = np.zeros(len(item_rows) + 1, np.int64)
    depth = 0
    while len(suffixes):
        lows, highs = index.narrow(lows, highs, depth, items.values[suffixes + depth])
        depth += 1
        valid_indices = np.flatnonzero(
            (lows < highs) & (min_lengths[suffixes] <= depth)
        )
        unique_indices = valid_indices[
            np.unique(lows[valid_indices], return_index=True)[1]
        ]
        extended_matches = _Matched(
            lows[unique_indices], highs[unique_indices], suffixes[unique_indices]
        )
        record_matches(active_matches.without(extended_matches), depth - 1)
        active_matches = extended_matches

        sizes = highs - lows
        can_extend = (sizes > 0) & (suffix_lengths[suffixes] > depth)
        if depth <= window:
            full_windows = valid_indices[min_lengths[suffixes[valid_indices]] == depth]
            windows.append(
                np.array(
                    [
                        lows[full_windows],
                        highs[full_windows],
                        item_rows[suffixes[full_windows]],
                    ]
                )
            )
            n_occurrences[suffixes[full_windows]] = sizes[full_windows]
        elif depth == window + 1:
            # Prune a suffix if its window is always preceded by the same word as in its item: the previous
            # suffix already covers all of its matches.
            can_extend &= ~np.isin(
                suffixes, suffixes[sizes == n_occurrences[suffixes + 1]] + 1
            )
        suffixes = suffixes[can_extend]
        lows = lows[can_extend]
        highs = highs[can_extend]
    record_matches(active_matches, depth)
    return lengths, sources, _Windows(*np.unique(np.hstack(windows), axis=1))


def _items_by_document(
    windows: _Windows, documents: np.ndarray, ids: pa.Array
) -> Iterator[tuple[int, list[str]]]:
    """Yield the matching item ids per document. Each range is scanned once, even if several items share its window."""
    starts = np.flatnonzero(is_run_start(windows.lows) | is_run_start(windows.highs))
    n_items = np.diff(starts, append=len(windows.items))
    sizes = (windows.highs - windows.lows)[starts]
    pairs = np.unique(
        documents[concat_ranges(windows.lows[starts], sizes)] << 32
        | offsets_to_row_ids(lengths_to_offsets(sizes))
    )
    doc_starts = np.flatnonzero(is_run_start(pairs >> 32))
    ranges_by_doc = Ragged(pairs.astype(np.int32), np.append(doc_starts, len(pairs)))
    for doc_id, ranges in zip(
        (pairs[doc_starts] >> 32).tolist(), ranges_by_doc, strict=True
    ):
        yield doc_id, ids.take(
            np.unique(windows.items[concat_ranges(starts[ranges], n_items[ranges])])
        ).drop_null().to_pylist()
