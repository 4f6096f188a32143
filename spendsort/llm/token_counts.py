"""Exact token counts for byte-level BPE, vectorized over all pre-tokens in a batch.

Distinct pre-tokens are stored in one ragged array. Each iteration merges the lowest-ranked pair in every
pre-token; those with no merges left are counted and removed. Pre-tokens are first split at byte boundaries
that no merge can cross, so the iteration count for an encoded blob or a text without spaces is bounded by
its longest segment. Token ids are never materialized for the full texts, and no shuffle is needed.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from spendsort.llm.merges import NO_MERGE, MergeTable, leftmost_disjoint
from spendsort.llm.pretokens import pre_tokenize
from spendsort.llm.ragged import Ragged, map_shards, lengths_to_offsets, reduce_rows

_BATCH_BYTES, _SYMBOLS_AT_ONCE = 8 << 20, 1 << 18
# Bytes that map to their own code point in a vocabulary file. The rest map to code points starting at U+0100.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class TokenCounter:
    """A BPE token counter. ``yields`` maps merge ranks to token ids; ``special_tokens`` always count as one token each.

    ``seams[a, b]`` is true if any merge joins a token ending in byte ``a`` to one starting with byte ``b``.
    """

    merges: MergeTable
    yields: np.ndarray
    special_tokens: Sequence[bytes]
    seams: np.ndarray

    @classmethod
    def from_json(cls, path: str | Path) -> "TokenCounter":
        """Read a plain byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""
        spec = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        vocab = spec["model"]["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        extra_code_points = iter(range(0x100, 0x200))
        char_to_byte = {
            chr(byte if byte in _PRINTABLE else next(extra_code_points)): byte
            for byte in range(256)
        }
        byte_tokens = [vocab[char] for char in char_to_byte]
        can_merge = np.zeros((256, 256), bool)
        for left, right in pairs:
            can_merge[char_to_byte[left[-1]], char_to_byte[right[0]]] = True
        return cls(
            MergeTable.of(
                byte_tokens,
                (
                    (vocab[left], vocab[right], rank)
                    for rank, (left, right) in enumerate(pairs)
                ),
            ),
            np.array([vocab[left + right] for left, right in pairs], np.int32),
            sorted(
                (token["content"].encode() for token in spec["added_tokens"]),
                key=len,
                reverse=True,
            ),
            can_merge,
        )

    def count(self, text: Column | str) -> Column:
        """Count the tokens in each text without truncation. Null and empty texts count as 0.

        A special token in the text counts as one token. No BOS or EOS token is added. Duplicate texts get equal
        counts. Only ``text`` is read, so other column names cannot conflict. Empty input gives empty output.
        """
        return map_shards(
            lambda batch: [pa.array(self.count_batch(batch))],
            text,
            "long",
            _BATCH_BYTES,
        )

    def count_batch(self, texts: Ragged) -> np.ndarray:
        special_pattern = re.compile(
            b"|".join(map(re.escape, self.special_tokens)) or b"(?!)"
        )
        parts = pa.array(
            [special_pattern.split(text.tobytes()) for text in texts],
            pa.list_(pa.binary()),
        )
        part_offsets = parts.offsets.to_numpy()
        word_ids, words = pre_tokenize(Ragged.of_texts(parts.flatten()))
        tokens_per_word = np.concatenate(
            [self._count_words(chunk) for chunk in words.pieces(_SYMBOLS_AT_ONCE)]
        )
        n_ordinary = reduce_rows(
            np.add, tokens_per_word[word_ids.values], word_ids.offsets[part_offsets]
        )
        return n_ordinary + np.diff(part_offsets) - 1

    def _count_words(self, words: Ragged) -> np.ndarray:
        is_boundary = np.ones(len(words.values) + 1, bool)
        is_boundary[1:-1] = ~self.seams[words.values[:-1], words.values[1:]]
        is_boundary[words.offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        tokens_per_segment = self._surviving_symbols(
            Ragged(words.values, segment_offsets)
        )
        return reduce_rows(
            np.add, tokens_per_segment, np.searchsorted(segment_offsets, words.offsets)
        )

    def _surviving_symbols(self, segments: Ragged) -> np.ndarray:
        counts = segments.lengths
        active = np.arange(len(segments))
        symbols = self.merges.byte_tokens[segments.values]
        ranks = np.full(len(symbols), NO_MERGE, np.int32)
        stale_idx = np.arange(len(symbols) - 1)
        while len(active):
            lengths = counts[active]
            offsets = lengths_to_offsets(lengths)
            ranks[stale_idx] = self.merges.rank(
                symbols[stale_idx], symbols[stale_idx + 1]
            )
            ranks[offsets[1:] - 1] = NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            keep = target_ranks != NO_MERGE

            merge_idx = np.flatnonzero(keep & (ranks == target_ranks))
            merge_idx = leftmost_disjoint(merge_idx, np.diff(merge_idx) == 1)
            symbols[merge_idx] = self.yields[ranks[merge_idx]]
            keep[merge_idx + 1] = False
            is_new = np.zeros(len(symbols), bool)
            is_new[merge_idx] = True
            counts[active] -= reduce_rows(np.add, is_new, offsets)

            symbols = symbols[keep]
            ranks = ranks[keep]
            is_new = is_new[keep]
            active = active[min_ranks != NO_MERGE]
            stale_idx = np.flatnonzero(is_new[:-1] | is_new[1:])
        return counts


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(key)
            for key in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[key]
            for token in spec["added_tokens"]
            for key in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
