"""Test that the manifest matches in-memory reference Merkle trees, regardless of superblock size."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from spendsort.llm.manifest import build_manifest, compute_root_from_proof, row_digest
from spendsort.operators.lookup import create_small_table
from spendsort.session import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import assert_same_rows, physical_plan

SCHEMA = "doc_id long, lang string, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(*fields):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def climb(nodes):
    """Return the Merkle root and each leaf's proof path of (left, right) siblings per level."""
    paths = [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf_index, path in enumerate(paths):
            index = leaf_index >> len(path)
            path.append(
                (
                    nodes[index - index % 2 : index],
                    nodes[index + 1 : index - index % 2 + 2],
                )
            )
        nodes = [digest(*nodes[start : start + 2]) for start in range(0, len(nodes), 2)]
    return nodes[0], paths


def compute_root_from_path(node_hash, path):
    for left, right in path:
        node_hash = digest(*left, node_hash, *right)
    return node_hash


def build_reference_trees(entries):
    """Return (key, group, leaf, position, subroot, root, path) for each (key, group, leaf) entry."""
    groups = defaultdict(list)
    for key, group, leaf in sorted(
        entries, key=lambda entry: (entry[0] is not None, entry[0] or 0, entry[2])
    ):
        groups[group].append((key, group, leaf))
    ordered = [
        groups[name]
        for name in sorted(
            groups, key=lambda name: (name is not None, (name or "").encode())
        )
    ]
    trees = [climb([leaf for *_, leaf in members]) for members in ordered]
    root, subroot_paths = climb([subroot for subroot, _ in trees])
    return [
        (*member, position, subroot, root, paths[position] + subroot_path)
        for members, (subroot, paths), subroot_path in zip(
            ordered, trees, subroot_paths, strict=True
        )
        for position, member in enumerate(members)
    ]


def concat_sibling_hashes(path):
    return "".join(node for left, right in path for node in left + right)


def assert_matches_reference_trees(spark, rows, **options):
    df = with_clashing_columns(create_small_table(spark, rows, SCHEMA)).withColumns(
        {"group": F.lit(1), "tree": F.lit(2)}
    )
    manifest = build_manifest(df, row_digest("doc_id", "lang", "text"), **options)
    actual = manifest.select(
        "key",
        "group",
        "leaf",
        "position",
        "subroot",
        "root",
        "proof",
        "verified",
        compute_root_from_proof("leaf"),
    )
    entries = build_reference_trees([(row[0], row[1], hash_leaf(*row)) for row in rows])
    assert_same_rows(
        actual,
        [
            (*entry, concat_sibling_hashes(path), True, entry[-1])
            for *entry, path in entries
        ],
    )


@pytest.mark.parametrize("levels, joins", [(2, "without_broadcasts"), (10, "spark")])
def test_matches_reference_for_varied_group_sizes_and_edge_cases(
    spark, request, levels, joins
):
    request.getfixturevalue(joins)
    sizes = {
        None: 3,
        "": 1,
        "Z": 2,
        "a": 4,
        "de": 5,
        "en": 65,
        "é": 16,
        "\uffff": 17,
        "😀": 1,
    }
    rows = [
        (7 * i - 20, lang, f"text {i}")
        for lang, size in sizes.items()
        for i in range(size)
    ]
    rows += [(2**62 + 1, "odd", text) for text in EDGE_CASE_TEXTS] + [
        (None, "odd", None)
    ] * 2
    assert_matches_reference_trees(spark, rows, superblock_levels=levels)


def test_single_row_and_empty_manifests(spark):
    assert_matches_reference_trees(spark, [(1, "en", "alone")])
    assert (
        build_manifest(
            create_small_table(spark, [], SCHEMA), row_digest("text")
        ).collect()
        == []
    )


def test_only_altered_rows_fail_verification_and_stored_proofs_need_no_shuffle(spark):
    df = create_small_table(
        spark, [(doc_id, "ab"[doc_id % 2], "text") for doc_id in range(21)], SCHEMA
    )
    altered = row_digest(
        "doc_id", F.when(F.col("doc_id") % 5 == 0, "test").otherwise("text")
    )
    manifest = materialize(
        build_manifest(df, row_digest("doc_id", "text"), claimed=altered)
    )
    expected = [
        (
            key,
            compute_root_from_path(hash_leaf(key, "text" if key % 5 else "test"), path),
            key % 5 > 0,
        )
        for key, *_, path in build_reference_trees(
            [(key, "ab"[key % 2], hash_leaf(key, "text")) for key in range(21)]
        )
    ]
    assert_same_rows(manifest.select("key", "folded_root", "verified"), expected)

    recomputed = manifest.withColumnRenamed("key", "doc_id").select(
        "doc_id", compute_root_from_proof(altered), "verified"
    )
    assert_same_rows(recomputed, expected)
    assert "Exchange" not in physical_plan(
        recomputed
    ) and "Python" not in physical_plan(recomputed)
