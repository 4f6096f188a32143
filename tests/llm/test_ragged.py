"""The ragged array helpers match their plain Python equivalents."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from spendsort.llm.ragged import (
    BATCH_BYTES,
    BATCH_SETTING,
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    Ragged,
    Spans,
    character_classes,
    iter_shards,
    map_shards,
    map_texts,
    reduce_rows,
)
from tests.llm.corpus import make_ragged
from tests.support import settings

TEXTS = st.lists(st.none() | st.text(" abé\x00", max_size=40), max_size=8)
CLASSES = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
REMOVERS = {
    char_class: Split(Regex(pattern), "removed")
    for char_class, pattern in CLASSES.items()
}


@given(TEXTS, st.integers(1, 30))
def test_chunking_preserves_all_rows_intact(texts, chunk_bytes):
    sliced = Ragged.of_texts(pa.array(["skipped", *texts], pa.string())[1:])
    assert [
        text for chunk in sliced.pieces(chunk_bytes) for text in chunk.strings()
    ] == [text or "" for text in texts]


@given(TEXTS)
def test_words_are_dictionary_encoded_and_hashed_by_content(texts):
    batch = make_ragged(texts)
    spans = Spans.of_runs(batch, batch.values != ord(" "))
    expected = [(text or "").encode().split() for text in texts]
    words = [word for row_words in expected for word in row_words]
    word_ids, dictionary = spans.numbered()
    assert dictionary.take(word_ids).to_pylist() == words
    assert np.diff(spans.offsets).tolist() == [len(row_words) for row_words in expected]
    assert (
        len(set(words))
        == len(set(spans.hashes()))
        == len(set(zip(words, spans.hashes(), strict=True)))
    )


@given(st.lists(st.text(max_size=20), max_size=4))
def test_character_classes_match_tokenizers_library(texts):
    expected = [
        next(
            (
                char_class
                for char_class, remover in REMOVERS.items()
                if not remover.pre_tokenize_str(character)
            ),
            OTHER,
        )
        for character in "".join(texts)
        for _ in character.encode()
    ]
    assert character_classes(make_ragged(texts)).tolist() == expected


@pytest.mark.parametrize(
    "own_limit, largest", [(None, BATCH_BYTES), ("1000000", 1_000_000)]
)
def test_batch_size_uses_default_unless_set_in_session(spark, own_limit, largest):
    def get_batch_bytes(texts):
        return pa.array([len(texts.values)] * len(texts))

    with settings(spark, {BATCH_SETTING: own_limit or "1"}):
        if own_limit is None:
            spark.conf.unset(BATCH_SETTING)
        size_col = map_texts(
            get_batch_bytes, F.lpad("id", 100_000, "x"), "long", piece_bytes=1 << 30
        )
        assert max(spark.range(0, 200, 1, 1).select(size_col).collect())[
            0
        ] == pytest.approx(largest, abs=100_000)


@given(st.lists(TEXTS, max_size=5), st.integers(1, 200))
def test_sharding_preserves_texts_and_order(batches, shard_bytes):
    shards = iter_shards(
        (pa.array(batch, pa.string()) for batch in batches), shard_bytes
    )
    assert [text for shard in shards for text in shard.strings()] == [
        text or "" for batch in batches for text in batch
    ]


def test_empty_texts_count_towards_shard_size():
    assert [
        len(shard) for shard in iter_shards([pa.nulls(100, pa.string())] * 6, 1_600)
    ] == [200] * 3


def test_map_shards_spans_batches_and_aligns_results_with_rows(spark):
    def get_ids_and_shard_size(shard):
        return (
            pa.array([[int(text), len(shard)] for text in chunk.strings()])
            for chunk in shard.pieces(3_000)
        )

    with settings(spark, {BATCH_SETTING: "1000"}):
        result_col = map_shards(
            get_ids_and_shard_size, F.lpad("id", 1_000, "0"), "array<long>", 40_000
        )
        rows = spark.range(0, 100, 1, 1).select("id", result_col).collect()
    assert rows == [
        (row_id, [row_id, 40 if row_id < 80 else 20]) for row_id in range(100)
    ]


def test_empty_rows_reduce_to_zero():
    assert reduce_rows(
        np.add, np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])
    ).tolist() == [0, 3, 0, 4, 0]
