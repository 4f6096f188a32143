"""Document-level text quality statistics for any language with whitespace-delimited words."""

import numpy as np

from spendsort.llm.ragged import (
    Ragged,
    Spans,
    byte_table,
    mix64,
    is_run_start,
    offsets_to_row_ids,
    reduce_rows,
)

_BYTE_KINDS = {
    "upper_case": byte_table(rb"[A-Z]"),
    "digit": byte_table(rb"[0-9]"),
    "white_space": byte_table(rb"\s"),
    "full_stop": byte_table(rb"\."),
    "comma": byte_table(rb"[,;:]"),
    "exclamation": byte_table(rb"[!?]"),
    "symbol": byte_table(rb"""[^\w\s.,;:!?'"()\x80-\xFF-]"""),
}
_LETTERS = byte_table(rb"[A-Za-z\x80-\xFF]")
_SENTENCE_ENDS = np.frombuffer(b'.!?"', np.uint8)
_SHORT_WORD, _LONG_WORD = 3, 20
# Number of hash bits kept when a row id and a hash are packed into one sort key.
_HASH_BITS = 40


def text_statistics(texts: Ragged) -> dict[str, np.ndarray]:
    """Compute per-text statistics, keyed by name. Lengths are in bytes; every statistic is 0 for an empty text."""
    masks = {
        name: texts.translated(table).view(bool) for name, table in _BYTE_KINDS.items()
    }
    words = Spans.of_runs(texts, ~masks["white_space"])
    lines = Spans.of_runs(texts, texts.values != ord("\n"))
    word_lengths = words.ends - words.starts
    line_lengths = lines.ends - lines.starts
    is_letter = texts.translated(_LETTERS)

    hashes = words.hashes()
    prev_hashes = np.where(
        is_run_start(offsets_to_row_ids(words.offsets)), 0, np.roll(hashes, 1)
    )
    distinct_word_ratio, top_word_ratio = _repetition_ratios(hashes, words.offsets)
    distinct_bigram_ratio, top_bigram_ratio = _repetition_ratios(
        mix64(prev_hashes) + hashes, words.offsets
    )
    distinct_line_ratio, top_line_ratio = _repetition_ratios(
        lines.hashes(), lines.offsets
    )
    return {
        "n_bytes": texts.lengths,
        "n_words": np.diff(words.offsets),
        "n_lines": np.diff(lines.offsets),
        **{
            f"{name}_share": _row_means(mask, texts.offsets)
            for name, mask in masks.items()
        },
        "letter_share": _row_means(is_letter, texts.offsets),
        "mean_word_length": _row_means(word_lengths, words.offsets),
        "short_word_share": _row_means(
            (word_lengths <= _SHORT_WORD) & is_letter[words.starts], words.offsets
        ),
        "long_word_share": _row_means(word_lengths >= _LONG_WORD, words.offsets),
        "letter_start_share": _row_means(is_letter[words.starts], words.offsets),
        "letter_end_share": _row_means(is_letter[words.ends - 1], words.offsets),
        "doubled_word_share": _row_means(hashes == prev_hashes, words.offsets),
        "distinct_word_share": distinct_word_ratio,
        "commonest_word_share": top_word_ratio,
        "distinct_pair_share": distinct_bigram_ratio,
        "commonest_pair_share": top_bigram_ratio,
        "mean_line_length": _row_means(line_lengths, lines.offsets),
        "punctuated_line_share": _row_means(
            np.isin(texts.values[lines.ends - 1], _SENTENCE_ENDS), lines.offsets
        ),
        "distinct_line_share": distinct_line_ratio,
        "commonest_line_share": top_line_ratio,
    }


def statistics_matrix(texts: Ragged) -> np.ndarray:
    """Return :func:`text_statistics` as a feature matrix with one row per text."""
    return np.column_stack(list(text_statistics(texts).values())).astype(np.float32)


def _row_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return reduce_rows(np.add, values, offsets, np.int32) / np.maximum(
        np.diff(offsets), 1
    )


def _repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of distinct hashes and the fraction that are repeats of the most frequent one."""
    keys = np.sort(
        offsets_to_row_ids(offsets).astype(np.uint64) << _HASH_BITS
        | hashes >> 64 - _HASH_BITS
    )
    starts = np.flatnonzero(is_run_start(keys))
    bounds = np.searchsorted(starts, offsets)
    totals = np.maximum(np.diff(offsets), 1)
    return (
        np.diff(bounds) / totals,
        reduce_rows(np.maximum, np.diff(starts, append=len(keys)) - 1, bounds) / totals,
    )
