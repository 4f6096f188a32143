"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A sentence's probability is a logistic function of its *cues* (selected word and prefix features). It is 0 for
a sentence with no cues, so length alone never makes a text toxic. A document's probability is the noisy-or
``1 - product(1 - p)`` (Maron and Lozano-Pérez, "A framework for multiple-instance learning", 1998).
Training uses only document-level labels; the model infers which sentences are responsible and can report them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendsort.llm.adam import Adam
from spendsort.llm.histogram_trees import logistic
from spendsort.llm.ragged import (
    LETTER,
    NUMBER,
    SPACE,
    Ragged,
    Spans,
    as_struct,
    byte_table,
    character_classes,
    hash_spans,
    map_texts,
    mix64,
    lengths_to_offsets,
    is_run_start,
    offsets_to_row_ids,
    reduce_rows,
)
from spendsort.llm.selection import labelled_sample
from spendsort.operators.lookup import broadcast_limit
from spendsort.session import materialize

MAX_EXAMPLES = 20_000
MIN_SCORE = 0.5

_SENTENCE_END_BYTES = byte_table(rb"[.!?]")
# Prefix lengths in bytes. Prefix features let inflected forms of a word share weights.
_PREFIX_LENGTHS = (4, 5, 6, 7, 8)
# A cue must occur in at least this many toxic documents, with at least this lift over non-toxic ones.
_MIN_CUE_DOCUMENTS, _MIN_CUE_LIFT = 2, 4.0
# The sum of weights at which a sentence has a 50% probability of being toxic.
_MIDPOINT = 4.0
# Noisy-or leak: the probability that a document is labelled toxic without any toxic sentence.
_LEAK = 0.01
_N_STEPS, _STEP_SIZE, _FULL_PULL = 200, 0.25, 10.0
_ASSESSMENT_SCHEMA = "struct<score: double, offending: array<struct<start: long, end: long, score: double>>>"


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted toxicity model: feature hashes (``cues``) and their ``weights``."""

    cues: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        max_examples: int = MAX_EXAMPLES,
    ) -> "ToxicityClassifier":
        """Fit the binary ``label`` on a sample of at most ``max_examples`` labelled documents, without truncation.

        Spark counts features by label and selects those associated with toxic documents as cues. Only cue indices
        are collected to the driver; if they exceed the broadcast limit, each gradient is aggregated in Spark instead.
        Null labels are ignored and examples are deduplicated. With no toxic examples, every text scores 0.
        """
        examples_df = materialize(
            labelled_sample(documents, labels, label, max_examples).distinct()
        )
        cues = _select_features(examples_df)
        bags = map_texts(
            partial(_sentence_feature_bags, cues),
            "text",
            "struct<sentences: array<long>, cues: array<long>>",
        )
        bags_df = examples_df.select(
            F.xxhash64("text", "label").alias("order"), "label", bags.alias("bag")
        )
        return cls(
            cues, _fit_noisy_or(bags_df.select("order", "label", "bag.*"), len(cues))
        )

    def assess(self, text: Column | str, min_score: float = MIN_SCORE) -> Column:
        """Return each text's overall ``score`` and its ``offending`` sentences, those scoring at least ``min_score``.

        Each sentence has a ``score``, a ``start`` and an exclusive ``end``, as 0-based code point offsets.
        Texts without words, including null and empty ones, have no sentences and score 0. Only ``text`` is
        read, so other column names cannot conflict. Empty input gives empty output.
        """
        return map_texts(
            partial(self._assess, min_score=min_score), text, _ASSESSMENT_SCHEMA
        )

    def _assess(self, texts: Ragged, min_score: float) -> pa.Array:
        sentences = _Sentences.of(texts)
        cue_ids = sentences.held_cues(self.cues)
        hazards = _hazards(
            reduce_rows(
                np.add, self.weights[cue_ids.values], cue_ids.offsets, np.float64
            )
        )
        spans = sentences.spans
        scores = 1 - np.exp(-hazards)
        flagged = np.flatnonzero(scores >= min_score)

        continuation_offsets = np.flatnonzero(texts.values & 0xC0 == 0x80)
        text_start, start, end = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (
                texts.offsets[offsets_to_row_ids(spans.offsets)[flagged]],
                spans.starts[flagged],
                spans.ends[flagged],
            )
        )
        offending = as_struct(
            start=start - text_start, end=end - text_start, score=scores[flagged]
        )
        return as_struct(
            score=1 - np.exp(-reduce_rows(np.add, hazards, spans.offsets, np.float64)),
            offending=pa.ListArray.from_arrays(
                np.searchsorted(flagged, spans.offsets), offending
            ),
        )


@dataclass(frozen=True)
class _Sentences:
    """Sentences with at least one word: their ``spans``, word ids (``words``) and ``features`` per distinct word."""

    spans: Spans
    words: Ragged
    features: Ragged

    @classmethod
    def of(cls, texts: Ragged) -> "_Sentences":
        classes = character_classes(texts)
        is_break = texts.values == ord("\n")
        is_break[1:] |= (
            texts.translated(_SENTENCE_END_BYTES).view(bool)[:-1]
            & (classes[1:] == SPACE)
            & (texts.values[1:] < 0x80)
        )
        words = Spans.of_runs(texts, (classes == LETTER) | (classes == NUMBER))
        segments = Spans.of_runs(texts, ~is_break)
        word_offsets = np.append(
            np.searchsorted(words.starts, segments.starts), len(words.starts)
        )
        nonempty_idx = np.flatnonzero(np.diff(word_offsets))
        starts = words.starts[word_offsets[nonempty_idx]]
        word_ids, distinct_words = words.numbered()
        return cls(
            Spans(
                texts.values,
                starts,
                segments.ends[nonempty_idx],
                np.searchsorted(starts, texts.offsets),
            ),
            Ragged(word_ids, np.append(word_offsets[nonempty_idx], len(word_ids))),
            _word_features(
                Ragged.of_texts(pc.utf8_lower(distinct_words.cast(pa.large_string())))
            ),
        )

    def held_cues(self, cues: np.ndarray) -> Ragged:
        """Return the distinct cues in each sentence, as indices into ``cues``."""
        cue_ids = (
            pc.index_in(self.features.values, pa.array(cues)).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(cue_ids >= 0)
        word_cues = Ragged(
            cue_ids[matched], np.searchsorted(matched, self.features.offsets)
        ).take(self.words.values)
        return _distinct_per_row(
            Ragged(word_cues.values, word_cues.offsets[self.words.offsets])
        )


def _word_features(words: Ragged) -> Ragged:
    """Hash each word and its prefixes."""
    starts = words.offsets[:-1]
    ends = words.offsets[1:]
    prefixes = [
        mix64(hash_spans(words.values, starts, np.minimum(starts + size, ends)))
        for size in _PREFIX_LENGTHS
    ]
    is_valid = words.lengths[:, None] >= np.array([0, *_PREFIX_LENGTHS])
    hashes = np.column_stack([hash_spans(words.values, starts, ends), *prefixes])
    return Ragged(
        hashes[is_valid].view(np.int64), lengths_to_offsets(is_valid.sum(axis=1))
    )


def _distinct_per_row(rows: Ragged) -> Ragged:
    keys = np.sort(rows.owners << 32 | rows.values)
    keys = keys[is_run_start(keys)]
    return Ragged(
        keys & 0xFFFFFFFF, np.searchsorted(keys >> 32, np.arange(len(rows) + 1))
    )


def _document_features(texts: Ragged) -> pa.Array:
    sentences = _Sentences.of(texts)
    hashes, feature_ids = np.unique(sentences.features.values, return_inverse=True)
    per_word = Ragged(feature_ids, sentences.features.offsets).take(
        sentences.words.values
    )
    per_doc = _distinct_per_row(
        Ragged(
            per_word.values,
            per_word.offsets[sentences.words.offsets[sentences.spans.offsets]],
        )
    )
    return Ragged(hashes[per_doc.values], per_doc.offsets).as_lists()


def _select_features(examples_df: DataFrame) -> np.ndarray:
    """Return the sorted hashes of features that meet the minimum toxic document count and lift."""
    weight = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    (prior,) = examples_df.agg(
        F.try_divide(F.sum(weight * F.col("label")), F.sum(weight))
    ).first()
    if prior in (None, 0, 1):
        return np.zeros(0, np.int64)

    toxic, clean = F.col("toxic"), F.col("clean")
    features_df = examples_df.select(
        "label",
        F.explode(map_texts(_document_features, "text", "array<long>")).alias(
            "feature"
        ),
    )
    counts_df = features_df.groupBy("feature").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    cues_df = counts_df.where(
        (toxic >= _MIN_CUE_DOCUMENTS)
        & (toxic / prior >= _MIN_CUE_LIFT * clean / (1 - prior))
    )
    return np.sort(cues_df.select("feature").toArrow()[0].to_numpy())


def _sentence_feature_bags(cues: np.ndarray, texts: Ragged) -> pa.Array:
    """Return each document's cue occurrences as parallel arrays of sentence indices and cue indices."""
    sentences = _Sentences.of(texts)
    cue_ids = sentences.held_cues(cues)
    sentence_offsets = sentences.spans.offsets
    offsets = cue_ids.offsets[sentence_offsets]
    return as_struct(
        sentences=Ragged(
            cue_ids.owners - sentence_offsets[offsets_to_row_ids(offsets)], offsets
        ).as_lists(),
        cues=Ragged(cue_ids.values, offsets).as_lists(),
    )


def _hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Compute each sentence's hazard, ``-log(1 - p)``, from its summed weights. Hazards are additive under noisy-or."""
    return np.logaddexp(0, weight_sums - _MIDPOINT) - np.logaddexp(0, -_MIDPOINT)


class _FeatureBags:
    """A batch of labelled documents, mapping each cue occurrence to its sentence and each sentence to its document."""

    def __init__(self, rows: pa.RecordBatch):
        sentence_ids = Ragged.of_lists(rows["sentences"])
        is_sentence_start = is_run_start(sentence_ids.values) | is_run_start(
            sentence_ids.owners
        )
        self._labels = rows["label"].to_numpy()
        self._cues = Ragged.of_lists(rows["cues"]).values
        self._sentences = np.cumsum(is_sentence_start) - 1
        self._documents = sentence_ids.owners[is_sentence_start]

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Compute the gradient of the negative log-likelihood with respect to ``weights``."""
        weight_sums = np.bincount(
            self._sentences, weights[self._cues], len(self._documents)
        )
        hazards = _LEAK + np.bincount(
            self._documents, _hazards(weight_sums), len(self._labels)
        )
        hazard_grads = (
            1 - self._labels - self._labels / np.expm1(np.minimum(hazards, 50))
        )
        sentence_grads = hazard_grads[self._documents] * logistic(
            weight_sums - _MIDPOINT
        )
        return np.bincount(self._cues, sentence_grads[self._sentences], len(weights))


def _summed_gradient(bags: DataFrame, weights: np.ndarray) -> np.ndarray:
    def compute_gradient(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (_FeatureBags(batch).gradient(weights) for batch in batches),
            np.zeros_like(weights),
        )
        yield pa.record_batch(
            {"cue": np.flatnonzero(total), "slope": total[total != 0]}
        )

    cue_ids, grads = (
        bags.mapInArrow(compute_gradient, "cue long, slope double")
        .groupBy("cue")
        .sum("slope")
        .toArrow()
    )
    return np.bincount(cue_ids.to_numpy(), grads.to_numpy(), len(weights))


def _fit_noisy_or(bags: DataFrame, n_cues: int) -> np.ndarray:
    """Fit non-negative weights by maximum likelihood, with a sparsity penalty of ``w / (1 + w)`` per weight."""
    if not n_cues:
        return np.zeros(0)
    bags = materialize(bags)
    if 16 * bags.agg(F.sum(F.size("cues") + 1)).first()[0] <= broadcast_limit(
        bags.sparkSession
    ):
        gradient_fn = _FeatureBags(
            pa.concat_batches(bags.toArrow().sort_by("order").to_batches())
        ).gradient
    else:
        gradient_fn = partial(_summed_gradient, bags)

    # The floor slows updates for rare cues, so a frequent cue gains weight before a rare one that merely co-occurs.
    weights = np.zeros(n_cues)
    optimizer = Adam([weights], floor=_FULL_PULL)
    for _ in range(_N_STEPS):
        optimizer.step([gradient_fn(weights) + 1 / (1 + weights) ** 2], _STEP_SIZE)
        np.maximum(weights, 0, out=weights)
    return weights
