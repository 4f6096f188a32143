"""Approximate nearest-neighbour search by inner product, using collision-counting LSH.

Vectors are hash-partitioned by id into shards and queries into blocks, both of bounded size, so duplicate
vectors cause no skew. Each (shard, block) pair is searched once and emits only the top k results per query.

A shard is indexed in chunks of descending norm. An extra coordinate maps each chunk onto a sphere, where the
largest inner product is the shortest distance (Huang et al., "Accurate and fast asymmetric locality-sensitive
hashing scheme for maximum inner product search", 2018). A query's search radius doubles until it covers the
current k-th best neighbour, which also sets the initial radius for the next chunk. Chunks whose norms are too
small to improve the result are pruned.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendsort.llm.collisions import (
    CollisionIndex,
    collision_threshold,
    bitset_to_indices,
    random_directions,
)
from spendsort.llm.ragged import Ragged

N_PROJECTIONS = 192
MISS_CHANCE = 0.05
SHARD_BYTES = 64 << 20

_PIECE_VECTORS = 1 << 13
_QUERIES_AT_ONCE = 256
_FIRST_RADIUS, _GROWTH, _DIAMETER = 0.5, 2.0, 2.0
_LEADERS = 3
_NO_ID = np.iinfo(np.int64).max
_FOUND = "query_id long, vec_id long, score double"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    key: str = "vec_id",
    vector_col: str = "embedding",
    miss_chance: float = MISS_CHANCE,
    n_projections: int = N_PROJECTIONS,
    shard_bytes: int = SHARD_BYTES,
    seed: int = 42,
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Every vector is indexed. ``miss_chance`` roughly bounds the probability of missing a true neighbour; 0 makes
    the search exact. Scores are exact, in double precision, and ties go to the smaller id. A query never matches
    the vector with its own id. If fewer than ``k`` other vectors exist, all of them are returned.

    Rows are dropped if their id is null, or their vector is null, empty or zero, or has a null or non-finite
    component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. Other columns are ignored, and empty input gives an empty result.
    """
    if k < 1 or not 0 <= miss_chance < 1:
        raise ValueError(
            "Ask for at least one neighbour, and for a miss chance from 0 up to 1."
        )
    valid_vectors, valid_queries = (
        _Usable.of(df, key, vector_col) for df in (vectors, queries)
    )
    width = max(valid_vectors.width, valid_queries.width)
    rng = np.random.default_rng(seed)
    directions = random_directions(n_projections, width + 1, rng)
    search = _NeighbourSearch(
        k, directions, collision_threshold(directions, miss_chance, rng)
    )

    # Larger shards verify fewer candidates overall, while smaller shards increase parallelism.
    max_shard_rows = max(1, shard_bytes // (8 * width))
    n_shards = (
        valid_vectors.n_rows
        // min(max_shard_rows, 32 * math.isqrt(valid_vectors.n_rows) + 1)
        + 1
    )
    n_blocks = (
        valid_queries.n_rows
        // max(1, shard_bytes // (8 * (width + 4 * k + n_projections)))
        + 1
    )

    def hash_bucket(n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n_buckets)).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    shards = valid_vectors.rows.select(
        "*",
        hash_bucket(n_shards).alias("shard"),
        explode_buckets(n_blocks).alias("block"),
    )
    blocks = valid_queries.rows.select(
        "*",
        explode_buckets(n_shards).alias("shard"),
        hash_bucket(n_blocks).alias("block"),
    )
    cogrouped = shards.groupBy("shard", "block").cogroup(
        blocks.groupBy("shard", "block")
    )
    local_top_k = cogrouped.applyInArrow(
        lambda shard, block: search.run(shard, block), _FOUND
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of exact neighbours present in ``approximate``, or None if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(join_keys).join(
        approximate.select(*join_keys, "rank"), join_keys, "left"
    )
    return joined.agg(F.try_divide(F.count("rank"), F.count("*"))).first()[0]


class _Usable(NamedTuple):
    """Valid, deduplicated (``id``, ``vector``) rows, with their row count and maximum dimension."""

    rows: DataFrame
    n_rows: int
    width: int

    @classmethod
    def of(cls, table: DataFrame, key: str, vector_col: str) -> "_Usable":
        df = table.select(
            F.col(key).cast("long").alias("id"), F.col(vector_col).alias("vector")
        )
        is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
        df = df.where(
            F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
        )
        n_rows, n_ids, width = df.agg(
            F.count("*"), F.count_distinct("id"), F.max(F.size("vector"))
        ).first()
        if n_ids < n_rows:
            df = df.groupBy("id").agg(F.min("vector").alias("vector"))
        return cls(df, n_ids, width or 1)


class _Vectors(NamedTuple):
    """Vectors stored as matrix rows, with their ids and L2 norms."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int) -> "_Vectors":
        """Load zero-padded vectors from an Arrow table, sorted by descending norm and then by id."""
        lists = Ragged.of_lists(table["vector"].combine_chunks())
        values = np.zeros((len(table), width))
        values[np.arange(width) < lists.lengths[:, None]] = lists.values
        max_abs = np.abs(values).max(axis=1, initial=0)
        vectors = cls(
            table["id"].to_numpy(),
            values,
            max_abs * np.linalg.norm(values / max_abs[:, None], axis=1),
        )
        return vectors.take(np.lexsort((vectors.ids, -vectors.lengths)))

    def take(self, indices: np.ndarray | slice) -> "_Vectors":
        return _Vectors(*(array[indices] for array in self))


class _TopK:
    """The ``ids`` and ``scores`` of each query's running top-k neighbours."""

    def __init__(self, queries: _Vectors, k: int):
        self._queries = queries
        self.ids = np.full((len(queries.ids), k), _NO_ID)
        self.scores = np.full((len(queries.ids), k), -np.inf)

    def verify(self, query: int, chunk: _Vectors, candidates: np.ndarray) -> None:
        # Unlike a BLAS product, this sums every row in the same order, so equal vectors tie exactly.
        scores = np.einsum(
            "ij,j->i",
            chunk.values.take(candidates, axis=0),
            self._queries.values[query],
        )
        ids = chunk.ids.take(candidates)
        k = self.ids.shape[1]
        (eligible,) = (
            ~(scores < self.scores[query, -1]) & (ids != self._queries.ids[query])
        ).nonzero()
        if not len(eligible):
            return
        ids = np.concatenate([self.ids[query], ids[eligible]])
        scores = np.concatenate([self.scores[query], scores[eligible]])
        (top_k_with_ties,) = (~(scores < np.partition(scores, -k)[-k])).nonzero()
        top_k = top_k_with_ties[
            np.lexsort((ids[top_k_with_ties], -scores[top_k_with_ties]))[:k]
        ]
        self.ids[query], self.scores[query] = ids[top_k], scores[top_k]

    def cosines(self, query_indices: np.ndarray, norm: float) -> np.ndarray:
        """Return the minimum cosine similarity that a vector with this norm needs to enter each query's top k."""
        return (
            self.scores[query_indices, -1] / self._queries.lengths[query_indices] / norm
        )

    def as_table(self) -> pa.Table:
        query_indices, ranks = np.nonzero(
            (self.scores > -np.inf) | (self.ids != _NO_ID)
        )
        columns = (
            self._queries.ids[query_indices],
            self.ids[query_indices, ranks],
            self.scores[query_indices, ranks],
        )
        return pa.table(columns, ["query_id", "vec_id", "score"])


@dataclass(frozen=True)
class _NeighbourSearch:
    k: int
    directions: np.ndarray
    threshold: int

    def run(self, shard: pa.Table, block: pa.Table) -> pa.Table:
        vectors, queries = (
            _Vectors.of(table, self.directions.shape[1] - 1) for table in (shard, block)
        )

        def project(points: _Vectors, radii: np.ndarray) -> np.ndarray:
            augmented = np.column_stack(
                [
                    points.values / radii[:, None],
                    np.sqrt(1 - (points.lengths / radii) ** 2),
                ]
            )
            return self.directions @ augmented.astype(np.float32).T

        top_k = _TopK(queries, self.k)
        centres = project(queries, queries.lengths)
        for start in range(0, len(vectors.ids), _PIECE_VECTORS):
            chunk = vectors.take(slice(start, start + _PIECE_VECTORS))
            index = CollisionIndex.of(project(chunk, chunk.lengths[:1]))
            active_queries = np.flatnonzero(
                top_k.cosines(np.arange(len(queries.ids)), chunk.lengths[0]) <= 1 + 1e-9
            )
            for query_batch in np.array_split(
                active_queries, len(active_queries) // _QUERIES_AT_ONCE + 1
            ):
                self._widen(index, chunk, centres, query_batch, top_k)
        return top_k.as_table()

    def _widen(
        self,
        index: CollisionIndex,
        chunk: _Vectors,
        centres: np.ndarray,
        query_indices: np.ndarray,
        top_k: _TopK,
    ) -> None:
        """Search one chunk with an expanding radius, verifying each candidate at most once per query."""

        def compute_required_radii() -> np.ndarray:
            return np.sqrt(
                2 - 2 * np.clip(top_k.cosines(query_indices, chunk.lengths[0]), -1, 1)
            )

        required = compute_required_radii()
        radii = np.where(
            top_k.scores[query_indices, -1] > -np.inf, required, _FIRST_RADIUS
        )
        verified = np.zeros((len(query_indices), index.before.shape[-1]), np.uint64)
        while len(query_indices):
            # Verify the top candidates even when the radius is too small, so the next radius does not overshoot.
            search_radii = np.where(radii < _DIAMETER, radii, np.inf)
            min_candidates = _LEADERS * self.k * (radii < required)
            unverified = (
                index.frequent(
                    centres[:, query_indices],
                    search_radii,
                    self.threshold,
                    min_candidates,
                )
                & ~verified
            )
            for i in np.flatnonzero(unverified.any(axis=1)):
                top_k.verify(query_indices[i], chunk, bitset_to_indices(unverified[i]))
            required = compute_required_radii()
            state = (
                query_indices,
                verified | unverified,
                np.minimum(_GROWTH * radii, required),
                required,
            )
            query_indices, verified, radii, required = [
                array[radii < required] for array in state
            ]
