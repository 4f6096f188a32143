"""Test that Merkle roots match only for identical texts and that tree diffs locate edits."""

import random
import re
from collections import Counter
from hashlib import blake2b
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from spendsort.llm.merkle import LEVELS, compare_trees, merkle_tree
from spendsort.operators.lookup import create_small_table
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, evaluate_on_texts


def collect_tree_diffs(spark, pairs):
    df = create_small_table(spark, pairs, "old string, new string")
    return [
        diff
        for (diff,) in df.select(
            compare_trees(merkle_tree("old"), merkle_tree("new"))
        ).collect()
    ]


def test_roots_match_iff_texts_are_equal(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "a\n\nb",
        "a\nb\n",
        "a b",
        "A",
        "\n",
        "\n\n",
        "\r",
    ]
    trees = evaluate_on_texts(spark, merkle_tree("text"), texts)
    pairs = {(text or "", tree.root) for text, tree in zip(texts, trees, strict=True)}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({root for _, root in pairs})
    )
    for text, tree in zip(texts, trees, strict=True):
        sections, paragraphs, passages = (tree[level].ends for level in LEVELS)
        assert set(sections) <= set(paragraphs) <= set(passages)
        assert max(sections, default=0) == len(text or "")
    assert evaluate_on_texts(spark, merkle_tree("text"), []) == []


def test_diff_locates_edits(spark):
    lines = [f"É{i} " + prose(30, i).replace("\n", " ") + "\n" for i in range(200)]
    text = "".join(lines)
    offset = len("".join(lines[:77]))
    insertion = "A new paragraph.\n"
    inserted, deleted, changed = collect_tree_diffs(
        spark,
        [
            (text, text[:offset] + insertion + text[offset:]),
            (text, text.replace(lines[77], "")),
            (text, text[: offset + 1] + "#" + text[offset + 2 :]),
        ],
    )
    assert (inserted.removed, inserted.added) == (
        [],
        [(offset, offset + len(insertion))],
    )
    assert (deleted.removed, deleted.added) == ([(offset, offset + len(lines[77]))], [])
    ((start, end),) = changed.removed
    assert changed.added == changed.removed and offset == start < end <= offset + len(
        lines[77]
    )
    assert changed.likeness == 1 - (end - start) / len(text)


def test_append_to_unpunctuated_text_produces_small_diff(spark):
    text = " ".join(map(str, range(2_000)))
    (diff,) = collect_tree_diffs(spark, [(text, text + " more")])
    assert 0.97 < diff.likeness < 1


@pytest.mark.parametrize(
    "alphabet",
    ["abcdefgh  ", "".join(map(chr, range(0x4E00, 0x4F00)))],
    ids=["words", "chinese"],
)
def test_diff_locates_insertions_in_unpunctuated_text(spark, alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=8_000))
    offsets = range(0, 8_001, 500)
    diffs = collect_tree_diffs(
        spark,
        [(text, text[:offset] + alphabet[0] + text[offset:]) for offset in offsets],
    )
    for offset, diff in zip(offsets, diffs, strict=True):
        assert (
            diff.likeness > 0.9 and diff.added[0].start <= offset < diff.added[-1].end
        )


def test_roots_and_similarity_match_passage_level_reference(spark):
    def hash_node(kind, content):
        return blake2b(kind.encode() + content, digest_size=16).digest()

    texts = [prose(900, 1), prose(600, 1) + "\r\n\r\n" + prose(400, 2)]
    trees = evaluate_on_texts(spark, merkle_tree("text"), texts)
    passage_counts = []
    for text, tree in zip(texts, trees, strict=True):
        assert tree.paragraphs.ends == [
            *(match.end() for match in re.finditer("\n[\r\n]*", text)),
            len(text),
        ]
        passages_by_end = {
            end: text[start:end] for start, end in pairwise([0, *tree.passages.ends])
        }
        nodes = {
            end: hash_node("passage", passage.encode())
            for end, passage in passages_by_end.items()
        }
        for kind, ends in (
            ("paragraph", tree.paragraphs.ends),
            ("section", tree.sections.ends),
            ("root", [len(text)]),
        ):
            child_hashes = {
                b: [node for end, node in nodes.items() if a < end <= b]
                for a, b in pairwise([0, *ends])
            }
            nodes = {
                end: hash_node(kind, b"".join(hashes))
                for end, hashes in child_hashes.items()
            }
        assert tree.root == nodes[len(text)].hex()
        passage_counts.append(Counter(passages_by_end.values()))
    n_shared = len("".join((passage_counts[0] & passage_counts[1]).elements()))
    assert collect_tree_diffs(spark, [texts])[0].likeness == pytest.approx(
        2 * n_shared / len("".join(texts))
    )


def test_similarity_edge_cases(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    pairs = [
        (None, ""),
        ("", "text"),
        (long_text, long_text),
        ("one", "two"),
        ("a\nb\n", "b\na\n"),
        ("a\n", "a\na\na\n"),
    ]
    assert [diff.likeness for diff in collect_tree_diffs(spark, pairs)] == [
        1,
        0,
        1,
        0,
        1,
        0.5,
    ]


def test_null_tree_is_treated_as_empty_text(spark):
    null_tree = F.when(F.length("text") < 0, merkle_tree("text"))
    assert evaluate_on_texts(
        spark, compare_trees(null_tree, merkle_tree("text"))["likeness"], ["", "text"]
    ) == [1, 0]
