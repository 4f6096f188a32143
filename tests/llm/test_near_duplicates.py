"""Test that MinHash grouping finds the same connected components as an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from spendsort.llm import near_duplicates, queries
from spendsort.llm.components import connected_components
from spendsort.llm.minhash import MinHash
from spendsort.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from spendsort.llm.prefix_filter import find_candidate_nodes
from spendsort.operators.lookup import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    make_ragged,
    with_clashing_columns,
)
from tests.support import assert_same_rows, load


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_deduplicate(texts, shingle_size, threshold_pct):
    words = {key: (text or "").encode().lower().split() for key, text in texts.items()}
    shingles = {
        key: {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for key, tokens in words.items()
    }

    def is_similar(a, b):
        overlap = (
            len(a & b)
            if 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
            else 0
        )
        return overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)

    components = reference_connected_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ),
    )
    return [
        (key, len(shingles[key]), component, key == component)
        for key, component in components.items()
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(400, 480)),
    ]
    edges += [
        (rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)
    ] * 2 + [(900, 900)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_small_table(spark, [*edges, (None, 3)], "a long, b long")
    )
    assert_same_rows(
        actual.rows, [pair for pair in expected.items() if pair[0] != pair[1]]
    )


def test_signature_agreement_estimates_jaccard_similarity():
    minhash = MinHash.tuned(shingle_words=1)
    texts = [
        " ".join(f"p{pair}w{n}" for n in range(start, start + 90))
        for pair in range(400)
        for start in (0, 10)
    ]
    signatures = minhash.signatures(minhash.shingle_sets(make_ragged(texts)))
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx(
        np.sqrt(0.8 * 0.2 / minhash.n_hashes), rel=0.15
    )
    assert (1 - 0.8**minhash.band_rows) ** minhash.n_bands <= 1e-6


def test_similarity_threshold_is_exact(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 2))

    texts = [
        make_text("a", 20),
        make_text("a", 17),
        make_text("b", 200),
        make_text("b", 169),
        "One\tTWO",
        "one two",
        "one two one",
    ]
    actual = find_near_duplicates(documents(spark, texts), MinHash.tuned(3, 0.85))
    assert [row.component_id for row in sorted(actual.collect())] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


@pytest.mark.parametrize("joins", ["spark", "without_broadcasts"])
def test_large_loosely_connected_cluster_matches_brute_force(spark, request, joins):
    request.getfixturevalue(joins)
    rng, texts = random.Random(1), [prose(150)]
    for _ in range(120):
        texts.append(
            apply_random_edits(
                rng.choice(texts[:1] * 20 + texts), rng.randint(1, 5), rng
            )
        )
    texts += [texts[7]] * 60
    texts_by_id = dict(
        zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts, strict=True)
    )
    expected = brute_force_deduplicate(texts_by_id, 5, 80)
    assert 10 < sum(row[3] for row in expected) < 100
    assert_same_rows(
        find_near_duplicates(
            documents(spark, texts, texts_by_id), block_shingles=4_000
        ),
        expected,
    )


def make_templated_pages(n_pages):
    """Generate pages whose three-word shingle sets have a pairwise Jaccard similarity of 0.77."""
    template = " ".join(f"shared{i}" for i in range(136))
    return [
        " ".join([template, *(f"own{page}x{i}" for i in range(20))])
        for page in range(n_pages)
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
def test_prefix_filter_keeps_endpoints_of_all_cross_component_edges(spark, threshold):
    rng, sets = random.Random(2), []
    for cluster in range(60):
        common = range(100 * cluster, 100 * cluster + rng.choice([1, 4, 5, 17, 20, 40]))
        for _ in range(rng.randint(1, 4)):
            added = rng.sample(range(-300, 0), rng.choice([0, 0, 1, 3]))
            sets.append(
                {
                    *rng.sample(common, max(0, len(common) - rng.choice([0, 0, 1, 3]))),
                    *added,
                }
            )
    rows = [
        (node, node - (node % 5 == 1), sorted(shingles))
        for node, shingles in enumerate(sets)
    ]
    endpoints = {
        node
        for (src, src_component, _), (dst, dst_component, _) in combinations(rows, 2)
        if src_component != dst_component
        and 0 < len(sets[src] & sets[dst]) >= threshold * len(sets[src] | sets[dst])
        for node in (src, dst)
    }
    df = create_small_table(
        spark,
        [*rows, (-1, -1, None)],
        "node long, component long, shingles array<long>",
    )
    candidates = {node for (node,) in find_candidate_nodes(df, threshold).collect()}
    assert (
        endpoints
        and endpoints <= candidates
        and len(candidates - endpoints) < (len(rows) - len(endpoints)) / 2
    )


@pytest.mark.parametrize("joins", ["spark", "without_broadcasts"])
def test_finds_near_duplicates_among_templated_pages(spark, request, joins):
    request.getfixturevalue(joins)
    texts = make_templated_pages(200)
    # Two pages with 23 page-specific words in total just meet the threshold on template overlap alone.
    for page, n_unique in {30: 11, 80: 12, 130: 12, 180: 13}.items():
        texts[page] = texts[page].rsplit(" ", 20 - n_unique)[0]
    texts += [texts[5] + " more", texts[6]]
    expected = brute_force_deduplicate(dict(enumerate(texts)), 3, 85)
    assert [row[0] for row in expected if not row[3]] == [80, 130, 200, 201]
    actual = find_near_duplicates(
        documents(spark, texts), MinHash.tuned(3, 0.85), block_shingles=4_000
    )
    assert_same_rows(actual, expected)


def test_shingle_set_replication_scales_linearly_on_templated_pages(spark, monkeypatch):
    original_compare = near_duplicates._compare
    replica_counts = []

    def compare_spy(members, *args):
        replica_counts[-1] += members.selectExpr("sum(size(partners))").first()[0]
        return original_compare(members, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    for n_pages in (400, 800):
        replica_counts.append(0)
        pages = documents(spark, make_templated_pages(n_pages))
        assert (
            find_near_duplicates(pages, MinHash.tuned(3, 0.85), block_shingles=10_000)
            .where("NOT kept")
            .isEmpty()
        )
    assert replica_counts[1] <= 2.2 * replica_counts[0]


def test_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "", EDGE_CASE_TEXTS[-1] + " tail", "ha " * 9]
    actual = find_near_duplicates(with_clashing_columns(documents(spark, texts)))
    assert_same_rows(actual, brute_force_deduplicate(dict(enumerate(texts)), 5, 80))
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_deduplication_keeps_one_row_per_group(spark):
    text = prose(100)
    rows = [(5, text), (None, text), (7, None), (8, None)] + [
        (2, text + " more"),
        (9, text),
    ] * 2
    df = with_clashing_columns(
        create_small_table(spark, rows, "doc_id long, text string")
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_same_rows(deduplicated_df.select("doc_id"), [(2,), (None,), (7,), (8,)])


def test_near_duplicate_groups(spark, larger_dir):
    texts = {row["doc_id"]: row["text"] for row in load(larger_dir, "documents")}
    assert_same_rows(
        queries.near_duplicate_groups(spark, larger_dir),
        brute_force_deduplicate(texts, 3, 85),
    )
