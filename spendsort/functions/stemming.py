"""The original Porter stemmer (M. F. Porter, "An algorithm for suffix stripping", 1980), without later revisions."""

from collections.abc import Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix replacement rules for steps 1a, 2, 3 and 4 of the paper.
_PLURALS = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_DERIVED_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_FINAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

_STEM_CACHE_SIZE = 1 << 17


def stems(words: Column | str) -> Column:
    """Stem each word in a non-null array.

    Each task stems only the distinct words in its input, so no lookup table join is needed.
    """
    return F.arrow_udf(_stem_batches, "array<string>")(words)


def porter_stem(word: str) -> str:
    """Return the stem of a lowercase word. Words of one or two letters are returned unchanged."""
    if len(word) <= 2:
        return word
    word = _strip_inflection(_replace_suffix(word, _PLURALS, min_measure=0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, _DOUBLE_SUFFIXES, min_measure=1)
    word = _replace_suffix(word, _DERIVED_SUFFIXES, min_measure=1)
    if word.endswith(("sion", "tion")) or not word.endswith("ion"):
        word = _replace_suffix(word, _FINAL_SUFFIXES, min_measure=2)
    if word.endswith("e") and _measure(word[:-1]) >= (
        2 if _ends_with_cvc(word[:-1]) else 1
    ):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _stem_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    cached_stem = lru_cache(_STEM_CACHE_SIZE)(porter_stem)
    for batch in batches:
        words = pc.dictionary_encode(batch.values)
        dictionary_stems = pa.array(
            [cached_stem(word) for word in words.dictionary.to_pylist()],
            batch.type.value_type,
        )
        yield pa.ListArray.from_arrays(
            batch.offsets, dictionary_stems.take(words.indices)
        )


def _consonant_vowel_pattern(word: str) -> str:
    """Map each vowel to ``v`` and each consonant to ``c``. A y after a consonant counts as a vowel."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _ends_with_cvc(word: str) -> bool:
    return _consonant_vowel_pattern(word).endswith("cvc") and word[-1] not in "wxy"


def _replace_suffix(word: str, rules: Mapping[str, str], min_measure: int) -> str:
    """Replace the longest matching suffix if the stem's measure is at least ``min_measure``."""
    suffix = max(filter(word.endswith, rules), key=len, default="")
    stem = word.removesuffix(suffix)
    return stem + rules[suffix] if suffix and _measure(stem) >= min_measure else word


def _strip_inflection(word: str) -> str:
    """Remove -ed or -ing and normalize the stem's ending (step 1b)."""
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    stem = word.removesuffix("ed" if word.endswith("ed") else "ing")
    if stem == word or "v" not in _consonant_vowel_pattern(stem):
        return word
    if stem.endswith(stem[-1] * 2) and _consonant_vowel_pattern(stem).endswith("c"):
        return stem if stem[-1] in "lsz" else stem[:-1]
    needs_final_e = stem.endswith(("at", "bl", "iz")) or (
        _measure(stem) == 1 and _ends_with_cvc(stem)
    )
    return stem + "e" if needs_final_e else stem
