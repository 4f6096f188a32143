"""Encoding, decoding and token counts match the reference tokenizer libraries."""

import base64
import random
import string
from hashlib import sha256

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendsort.llm import queries
from spendsort.llm.bpe import BytePairCodec
from spendsort.llm.merges import tokenizer_file
from spendsort.llm.pretokens import SPLIT_PATTERN, pre_tokenize
from spendsort.llm.token_counts import TokenCounter
from tests.llm.corpus import EDGE_CASE_TEXTS, make_ragged, evaluate_on_texts
from tests.support import assert_same_rows, load

FRAGMENTS = "' s t re ve m ll d S a aa 0 00 ! . é 日 😀 ٣ <|endoftext|> <|".split()
FRAGMENTS += [*" \n\t\x1c\x85\u00a0\u2003\u3000"]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=6
)


def build_tiktoken_encoding(name):
    entries = map(bytes.split, tokenizer_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(
    scope="module", params=[queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def codecs(request):
    return BytePairCodec.from_rank_file(
        tokenizer_file(request.param)
    ), build_tiktoken_encoding(request.param)


@pytest.fixture(scope="module")
def counters():
    path = tokenizer_file(queries.TOKENIZER_FILE)
    reference = Tokenizer.from_file(str(path))
    return TokenCounter.from_json(path), lambda text: len(
        reference.encode(text or "", add_special_tokens=False)
    )


@settings(max_examples=600)
@given(TRICKY_TEXTS)
def test_pre_tokenize_matches_regex_findall(texts):
    word_ids, words = pre_tokenize(make_ragged(texts))
    assert [[words.strings()[i] for i in row] for row in word_ids] == [
        regex.findall(SPLIT_PATTERN, t) for t in texts
    ]


@given(texts=TRICKY_TEXTS)
def test_bpe_token_ids_match_reference(codecs, texts):
    codec, reference = codecs
    assert [ids.tolist() for ids in codec.encode_shard(make_ragged(texts))] == [
        reference.encode_ordinary(t) for t in texts
    ]


def test_encoding_matches_reference_for_every_vocabulary_token(codecs):
    codec, reference = codecs
    texts = codec.tokens.strings()
    assert [ids.tolist() for ids in codec.encode_shard(make_ragged(texts))] == [
        reference.encode_ordinary(t) for t in texts
    ]


def test_word_ids_are_consistent_across_chunks_of_a_shard(codecs):
    codec, reference = codecs
    texts = [
        " ".join(f"word{i * step % 5_003}" for i in range(20_000)) for step in range(15)
    ] + [""]
    _, words = pre_tokenize(make_ragged(texts))
    assert len(list(make_ragged(texts).pieces())) > 2 and words.strings() == sorted(
        set(words.strings())
    )
    assert [ids.tolist() for ids in codec.encode_shard(make_ragged(texts))] == [
        reference.encode_ordinary(t) for t in texts
    ]


def test_edge_case_texts_round_trip_regardless_of_shard_size(spark, codecs):
    codec, reference = codecs
    expected = [reference.encode_ordinary(text or "") for text in EDGE_CASE_TEXTS]
    assert (
        evaluate_on_texts(spark, codec.encode("text", shard_bytes=7), EDGE_CASE_TEXTS)
        == expected
    )
    originals = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    assert (
        evaluate_on_texts(spark, codec.decode(codec.encode("text")), EDGE_CASE_TEXTS)
        == originals
    )
    assert evaluate_on_texts(spark, codec.round_trip("text"), EDGE_CASE_TEXTS) == list(
        zip(expected, originals, strict=True)
    )
    assert evaluate_on_texts(spark, codec.decode(codec.encode("text")), []) == []


def test_nulls_decode_to_empty_bytes(spark, codecs):
    codec, reference = codecs
    ids = F.from_json("text", "array<int>")
    assert evaluate_on_texts(spark, codec.decode(ids), [None, "[]", "[300, null]"]) == [
        b"",
        b"",
        reference.decode_bytes([300]),
    ]


@given(texts=TRICKY_TEXTS)
def test_token_counts_match_reference(counters, texts):
    counter, reference_count = counters
    assert counter.count_batch(make_ragged(texts)).tolist() == [
        reference_count(text) for text in texts
    ]


@pytest.mark.parametrize(
    "texts", [EDGE_CASE_TEXTS, [None], []], ids=["odd", "null", "none"]
)
def test_counts_tokens_in_edge_case_texts(spark, counters, texts):
    counter, reference_count = counters
    assert evaluate_on_texts(spark, counter.count("text"), texts) == [
        reference_count(text) for text in texts
    ]


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="plain byte-level"):
        TokenCounter.from_json(tokenizer_file("word_bpe_49k.json"))


def test_token_round_trips(spark, larger_dir):
    reference = build_tiktoken_encoding(queries.RANK_FILE)
    expected = []
    for document in load(larger_dir, "documents"):
        ids = reference.encode_ordinary(document["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), document["text"])
        )
        expected.append((document["doc_id"], len(ids), *digests))
    assert_same_rows(queries.token_round_trips(spark, larger_dir), expected)


def test_token_counts(spark, larger_dir, counters):
    (_, reference_count), rows = counters, load(larger_dir, "documents")
    counts = [
        (row["doc_id"], len(row["text"].encode()), reference_count(row["text"]))
        for row in rows
    ]
    assert_same_rows(
        queries.token_counts(spark, larger_dir),
        [(*row, row[2] > 512) for row in counts],
    )


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters,
        string.ascii_lowercase,
        string.digits,
        "ACGT",
        "日本語の文字",
    ],
)
def test_token_count_is_exact_for_very_long_word(counters, alphabet):
    counter, reference_count = counters
    # Synthetic random characters simulate encoded blobs and writing systems without spaces.
    text = "".join(random.Random(0).choices(alphabet, k=100_000))
    assert counter.count_batch(make_ragged([text, None, text])).tolist() == [
        reference_count(text),
        0,
        reference_count(text),
    ]
