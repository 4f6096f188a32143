"""Vectorized pre-tokenization: split texts into the pre-tokens that byte-level BPE merges independently."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendsort.llm.ragged import SPACE, Ragged, character_classes, lengths_to_offsets

# The pre-tokenizer regex for byte-level vocabularies, and the contraction suffixes it matches after an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def pre_tokenize(texts: Ragged) -> tuple[Ragged, Ragged]:
    """Dictionary-encode matches of :data:`SPLIT_PATTERN`, returning per-text indices and the dictionary as bytes.

    The dictionary is sorted to improve memory locality for pre-tokens with similar merges.
    """
    chunks, dictionaries = zip(
        *map(_dictionary_encode_matches, texts.pieces()), strict=True
    )
    matches = pa.concat_arrays(dictionaries)
    global_ids = pc.rank(matches, tiebreaker="dense").to_numpy().astype(np.int32) - 1
    id_maps = Ragged(
        global_ids, lengths_to_offsets([len(dictionary) for dictionary in dictionaries])
    )
    remapped = np.concatenate(
        [id_map[chunk.values] for id_map, chunk in zip(id_maps, chunks, strict=True)]
    )
    offsets = lengths_to_offsets(np.concatenate([chunk.lengths for chunk in chunks]))
    return Ragged(remapped, offsets), Ragged.of_texts(
        matches.take(np.unique(global_ids, return_index=True)[1])
    )


def _dictionary_encode_matches(texts: Ragged) -> tuple[Ragged, pa.Array]:
    """Return one chunk's match indices and dictionary. Encoding per chunk avoids copying all the texts."""
    match_offsets = np.flatnonzero(_boundaries(texts))
    encoded = Ragged(texts.values, match_offsets).as_binaries().dictionary_encode()
    return (
        Ragged(
            encoded.indices.to_numpy(), np.searchsorted(match_offsets, texts.offsets)
        ),
        encoded.dictionary,
    )


def _boundaries(texts: Ragged) -> np.ndarray:
    """Return a mask of the bytes that start a match. Only local context matters, so this can be vectorized."""
    classes = character_classes(texts)
    data = np.append(texts.values, np.zeros(1, np.uint8))
    is_text_start = np.zeros(len(data), bool)
    is_text_start[texts.offsets] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a non-trailing whitespace run; if it is a space, it prefixes the next match.
    is_space = classes == SPACE
    last_space = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1])
    is_boundary[last_space + 1] = data[last_space] != ord(" ")
    for _ in range(2):
        last_space -= data[last_space] & 0xC0 == 0x80
    is_boundary[last_space] = True

    apostrophes = np.flatnonzero(is_boundary & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, byte in enumerate(suffix, 1):
            starts = starts[
                (data[starts + offset] == byte) & ~is_text_start[starts + offset]
            ]
        is_boundary[starts + 1] = False
        is_boundary[starts + 1 + len(suffix)] = True
    return is_boundary
