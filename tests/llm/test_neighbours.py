"""Collision-counting nearest neighbour search achieves high recall against brute-force search."""

import math

import numpy as np
import pytest

from spendsort.llm import neighbours, queries
from spendsort.llm.collisions import (
    CollisionIndex,
    collision_threshold,
    bitset_to_indices,
    random_directions,
)
from spendsort.llm.neighbours import nearest_neighbours, recall
from spendsort.operators.lookup import create_small_table
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, load, physical_plan


def table(spark, rows):
    return with_clashing_columns(
        create_small_table(spark, rows, "vec_id long, embedding array<double>")
    )


def brute_force_neighbours(rows, is_query, k):
    ids = np.array([vec_id for vec_id, _ in rows])
    embeddings = np.array([vector for _, vector in rows], float)
    results = []
    for vec_id, vector in zip(ids.tolist(), embeddings, strict=True):
        if is_query(vec_id):
            scores = (embeddings * vector).sum(axis=1)
            top_k = [
                i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != vec_id
            ][:k]
            results += [
                (vec_id, rank, int(ids[i]), float(scores[i]))
                for rank, i in enumerate(top_k, 1)
            ]
    return results


def assert_high_recall(actual, expected):
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    actual = sorted(actual.collect())
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    hits = [row for row in actual if (row.query_id, row.vec_id) in scores]
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id], rel=1e-12)
        for row in hits
    )
    assert len(hits) >= 0.95 * len(expected)


@pytest.mark.parametrize("n_projections", [1, 2, 7, 8, 40])
def test_bitset_collision_counts_match_brute_force(n_projections):
    rng = np.random.default_rng(n_projections)
    vectors = rng.integers(-9, 9, (n_projections, 61))
    centres = rng.integers(-9, 9, (n_projections, 4))
    radii = np.array([0, 2, 5, np.inf])
    index = CollisionIndex.of(vectors.astype(float))
    counts = (np.abs(vectors[:, None] - centres[..., None]) <= radii[:, None]).sum(
        axis=0
    )
    for threshold in range(n_projections + 1):
        actual = [
            bitset_to_indices(bits).tolist()
            for bits in index.frequent(centres, radii, threshold)
        ]
        assert actual == [
            np.flatnonzero(query_counts >= threshold).tolist()
            for query_counts in counts
        ]


def test_index_prunes_far_vectors_and_retains_near_ones():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(5_000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    directions = random_directions(neighbours.N_PROJECTIONS, 64, rng)
    projected = directions @ points.T
    threshold = collision_threshold(directions, neighbours.MISS_CHANCE, rng)
    is_candidate = np.zeros((50, len(points)), bool)
    for query, bits in enumerate(
        CollisionIndex.of(projected).frequent(
            projected[:, :50], np.full(50, 1.1), threshold
        )
    ):
        is_candidate[query, bitset_to_indices(bits)] = True
    assert (
        is_candidate.mean() < 0.1
        and is_candidate[2 - 2 * points[:50] @ points.T <= 1.1**2].mean() > 0.95
    )


def test_unnormalised_vectors_across_multiple_shards_and_chunks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_PIECE_VECTORS", 300)
    rng = np.random.default_rng(1)
    embeddings = (
        rng.normal(size=(30, 16))[rng.integers(30, size=3_000)]
        + rng.normal(size=(3_000, 16)) / 3
    )
    embeddings *= rng.lognormal(size=(3_000, 1))
    embeddings[1::3] = 3 * embeddings[0]
    rows = list(enumerate(embeddings.tolist()))
    vectors_df = table(spark, rows)
    expected = brute_force_neighbours(rows, lambda vec_id: vec_id % 20 == 0, 10)
    approx_df, exact_df = (
        nearest_neighbours(
            vectors_df,
            vectors_df.where("vec_id % 20 = 0"),
            10,
            miss_chance=chance,
            shard_bytes=1 << 17,
        )
        for chance in (neighbours.MISS_CHANCE, 0)
    )
    assert_high_recall(approx_df, expected)
    assert_same_rows(exact_df, expected)
    assert recall(approx_df, exact_df) >= 0.95
    assert not [
        node
        for node in ("Cartesian", "NestedLoop", "Broadcast")
        if node in physical_plan(approx_df)
    ]


def test_edge_case_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.0]),
        (3, [-1.0, 0.0, 0.0]),
        (2**63 - 1, [1e-30, 1e30]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    vectors_df = table(
        spark,
        [
            *valid_rows,
            valid_rows[1],
            (3, [9.0]),
            (None, [9.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    actual_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id NOT IN (1, 2, 3)")
    )
    padded = [(vec_id, [*vector, 0, 0][:3]) for vec_id, vector in valid_rows]
    assert_same_rows(
        actual_df,
        brute_force_neighbours(padded, lambda vec_id: vec_id not in (1, 2, 3), 20),
        tolerance=0,
    )


def test_empty_tables(spark):
    empty_df = table(spark, [])
    one_row_df = table(spark, [(0, [1.0])])
    for vectors_df, queries_df in (
        (empty_df, one_row_df),
        (one_row_df, empty_df),
        (one_row_df, one_row_df),
    ):
        assert nearest_neighbours(vectors_df, queries_df).collect() == []


def test_embedding_neighbours(spark, larger_dir):
    data_dir = larger_dir.replace("sf0.01", "sf0.1")
    rows = [(row["vec_id"], row["embedding"]) for row in load(data_dir, "embeddings")]
    expected = brute_force_neighbours(rows, lambda vec_id: vec_id % 20 == 0, 20)
    assert_high_recall(queries.embedding_neighbours(spark, data_dir), expected)
