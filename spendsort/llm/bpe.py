"""Byte-level BPE encoding and decoding, with merges applied to a whole corpus shard at once.

Each task deduplicates the pre-tokens in a few megabytes of text and indexes every position by the
token pair that starts there. It then applies the merges in rank order, as in training. Each merge
visits only its indexed positions and reindexes only their neighbours. No data is shuffled.
"""

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from spendsort.llm.merges import NO_MERGE, MergeTable, leftmost_disjoint
from spendsort.llm.pretokens import pre_tokenize
from spendsort.llm.ragged import Ragged, as_column, as_struct, map_shards, is_run_start

# Larger shards benefit more from word deduplication, but use about ten times their size in memory.
SHARD_BYTES = 8 << 20
# Sentinel for word boundaries and tokens merged into their left neighbour. It is never part of a merge.
_SEPARATOR = -1
_POSITIONS_AT_ONCE = 1 << 18
_WORDS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class BytePairCodec:
    """BPE codec in which a token's ID is its rank. Two tokens merge if their concatenation is in the vocabulary."""

    tokens: Ragged
    merges: MergeTable

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "BytePairCodec":
        """Load one base64 token and rank per line. As in BPE training, merged tokens must rank after their parts."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError(f"The ranks in {path} must count from 0 without gaps.")
        merges = (
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        merge_table = MergeTable.of(
            [ranks[bytes([byte])] for byte in range(256)], merges
        )
        return cls(Ragged.of_texts(pa.array(sorted(ranks, key=ranks.get))), merge_table)

    def encode(self, text: Column | str, shard_bytes: int = SHARD_BYTES) -> Column:
        """Encode each text as token IDs, without truncation. Null or empty text yields an empty array.

        Special tokens are treated as ordinary text. The IDs don't depend on ``shard_bytes``, and duplicate
        texts get identical IDs. No other column is read, so names can't collide. Empty input produces empty output.
        """
        return map_shards(
            lambda shard: map(Ragged.as_lists, self._id_pieces(shard)),
            text,
            "array<int>",
            shard_bytes,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token IDs to bytes. Nulls decode to empty bytes; an unknown ID raises an error."""

        def decode_batch(batch: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self.decode_shard(chunk) for chunk in Ragged.of_lists(batch).pieces()]
            )

        return F.arrow_udf(decode_batch, "binary")(as_column(ids).cast("array<int>"))

    def round_trip(self, text: Column | str) -> Column:
        """Return the ``ids`` from :meth:`encode` and their ``decoded`` bytes, computed per shard in the same worker."""

        def encode_and_decode(shard: Ragged) -> Iterator[pa.Array]:
            return (
                as_struct(ids=ids.as_lists(), decoded=self.decode_shard(ids))
                for ids in self._id_pieces(shard)
            )

        return map_shards(
            encode_and_decode,
            text,
            "struct<ids: array<int>, decoded: binary>",
            SHARD_BYTES,
        )

    def encode_shard(self, texts: Ragged) -> Ragged:
        return Ragged.joined(self._id_pieces(texts))

    def decode_shard(self, ids: Ragged) -> pa.Array:
        decoded = Ragged.of_texts(
            self.tokens.as_binaries().take(
                pa.array(ids.values, pa.int32(), from_pandas=True)
            )
        )
        return (
            Ragged(decoded.values, decoded.offsets[ids.offsets])
            .as_binaries()
            .cast(pa.binary())
        )

    def _id_pieces(self, texts: Ragged) -> Iterator[Ragged]:
        """Apply the merges once, then yield token IDs in chunks because they use more memory than the texts."""
        word_ids, unique_words = pre_tokenize(texts)
        tokens_by_word = _apply_merges(unique_words, self.merges)
        for chunk in word_ids.pieces(_WORDS_AT_ONCE):
            tokens = tokens_by_word.take(chunk.values)
            yield Ragged(tokens.values, tokens.offsets[chunk.offsets])


class _PairIndex:
    """Inverted index from merge rank to the start positions of its pair. Stale entries are dropped lazily on read."""

    def __init__(self, n_positions: int):
        self._rank_at = np.full(n_positions, NO_MERGE, np.int32)
        self._postings: dict[int, list[np.ndarray]] = {}
        self._queue: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._queue)

    def put(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self._rank_at[positions] = ranks
        entries = np.sort((ranks.astype(np.int64) << 32 | positions)[ranks != NO_MERGE])
        positions = entries.astype(np.int32)
        ranks = entries >> 32
        starts = np.flatnonzero(is_run_start(ranks))
        for rank, (start, end) in zip(
            ranks[starts].tolist(),
            pairwise([*starts.tolist(), len(ranks)]),
            strict=True,
        ):
            if rank not in self._postings:
                self._postings[rank] = []
                heapq.heappush(self._queue, rank)
            self._postings[rank].append(positions[start:end])

    def drop(self, positions: np.ndarray) -> None:
        self._rank_at[positions] = NO_MERGE

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions in ascending order."""
        rank = heapq.heappop(self._queue)
        positions = np.concatenate(self._postings.pop(rank))
        positions = np.sort(positions[self._rank_at[positions] == rank])
        return rank, positions[is_run_start(positions)].astype(np.intp)


def _apply_merges(words: Ragged, merges: MergeTable) -> Ragged:
    """Return each word's token IDs. All words share one doubly linked list, with separators around each word."""
    tokens = np.insert(merges.byte_tokens[words.values], words.offsets, _SEPARATOR)
    _merge_in_place(tokens, merges)
    token_positions = np.flatnonzero(tokens != _SEPARATOR)
    return Ragged(
        tokens[token_positions],
        np.searchsorted(token_positions, words.offsets + np.arange(len(words) + 1)),
    )


def _merge_in_place(tokens: np.ndarray, merges: MergeTable) -> None:
    prev_pos, next_pos = (
        np.arange(step, len(tokens) + step, dtype=np.int32) for step in (-1, 1)
    )
    index = _PairIndex(len(tokens))
    for chunk in np.array_split(prev_pos[1:], len(tokens) // _POSITIONS_AT_ONCE + 1):
        index.put(chunk, merges.rank(tokens[chunk], tokens[chunk + 1]))
    while index:
        rank, left_pos = index.pop_lowest()
        if not len(left_pos):
            continue
        left_pos = leftmost_disjoint(left_pos, next_pos[left_pos[:-1]] == left_pos[1:])
        right_pos = next_pos[left_pos]
        tokens[left_pos], tokens[right_pos] = rank, _SEPARATOR
        next_pos[left_pos] = successors = next_pos[right_pos]
        prev_pos[successors] = left_pos
        index.drop(right_pos)
        affected_pos = np.concatenate([prev_pos[left_pos], left_pos])
        index.put(
            affected_pos,
            merges.rank(
                tokens[affected_pos], tokens[np.concatenate([left_pos, successors])]
            ),
        )
