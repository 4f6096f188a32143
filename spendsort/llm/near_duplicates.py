"""Cluster near-duplicate documents using MinHash LSH, verification and connected components.

1. Documents with identical shingle sets are deduplicated into one *node*, so exact copies add no work.
2. Nodes that share a band share a bucket. Buckets with the same minimum node, their *pivot*, are
   merged into one *neighbourhood*, so a pair that shares many bands is still compared about once.
3. A neighbourhood is partitioned into *blocks* of bounded size. A task compares one pair of blocks, a
   *tile*, at a time and emits one edge per node rather than all pairs. Most neighbourhoods fit one small tile.
4. In a large neighbourhood, blocks are first compared along a binary tree, which connects a cluster of
   near-duplicates in linear time. Only nodes outside the largest component are then compared with all others.
5. If many such nodes remain, as with pages from one template, an exact prefix filter on the rarest
   shingles first prunes the nodes that can't match another component.

Bucket sizes are not capped. A candidate is skipped only if it is already connected or provably below the threshold.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendsort.llm.components import component_of, connected_components
from spendsort.llm.minhash import SIGNATURE_TYPE, MinHash
from spendsort.llm.prefix_filter import find_candidate_nodes
from spendsort.llm.ragged import Ragged, as_struct, map_texts, matrix_rows
from spendsort.llm.selection import without
from spendsort.operators.lookup import SizedTable, lookup, materialize_and_measure
from spendsort.session import materialize

BLOCK_SHINGLES = 1 << 18
# Fixed overhead added to each node's shingle count, which also bounds the number of nodes per block.
_NODE_WEIGHT = 1 << 9
# With at most this many blocks outside the largest component, exhaustive comparison is cheaper than filtering.
_FEW_BLOCKS = 2
_TILE = ("pivot", "first_block", "second_block")
_LINKS_PER_BATCH = 10_000


def find_near_duplicates(
    documents: DataFrame,
    minhash: MinHash | None = None,
    key: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's integer ``key``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Two full texts match if the Jaccard similarity of their shingle sets meets the threshold (by default,
    0.8 on five-word shingles). The component ID is the smallest key in the connected component, and that
    document is kept. A row with no words (null or empty text) or a null key matches nothing and is kept.
    Rows that share a key count as one document, and duplicate rows get identical results. Other columns are
    ignored. ``block_shingles`` bounds per-task memory and doesn't affect the result.
    """
    minhash = minhash or MinHash.tuned()
    texts = documents.select(
        F.col(key).cast("long").alias("id"), F.col(text).alias("text")
    )
    sketch = map_texts(
        partial(_compute_sketches, minhash),
        "text",
        "struct<n_shingles: long, digest: binary, signature: binary>",
    )
    sketches_df = materialize(
        texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")
    )
    nodes_df = materialize(
        sketches_df.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("id").alias("node"), F.count("*").alias("n_copies"))
    )
    components = _cluster_nodes(nodes_df, texts, minhash, block_shingles)

    duplicate_nodes_df = nodes_df.join(components.for_join, "node", "left").where(
        "n_copies > 1 OR component IS NOT NULL"
    )
    component_by_digest = materialize_and_measure(
        duplicate_nodes_df.select("digest", component_of("node").alias("component"))
    )
    component = F.when(F.col("id").isNotNull(), component_of("id"))
    return lookup(
        sketches_df.drop("signature"), component_by_digest, ["digest"]
    ).select(
        F.col("id").alias(key),
        "n_shingles",
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the documents that :func:`find_near_duplicates` keeps, with all their columns.

    Rows with the same key and text are deduplicated.
    """
    clusters_df = find_near_duplicates(
        documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text")), minhash
    )
    key_status_df = clusters_df.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    affected_keys_df = materialize(
        key_status_df.where(~F.col("kept") | (F.col("n_rows") > 1))
    )
    unaffected_df = without(
        documents, affected_keys_df.select(F.col("doc_id").alias(key)), key
    )
    duplicate_keys = materialize_and_measure(
        affected_keys_df.where("kept").select(F.col("doc_id").alias("repeated"))
    )
    if not duplicate_keys.n_rows:
        return unaffected_df
    duplicates_df = documents.join(
        duplicate_keys.for_join,
        documents[key].eqNullSafe(duplicate_keys.rows["repeated"]),
        "left_semi",
    )
    return unaffected_df.union(duplicates_df.dropDuplicates([key, text]))


def _compute_sketches(minhash: MinHash, texts: Ragged) -> pa.Array:
    sets = minhash.shingle_sets(texts)
    return as_struct(
        n_shingles=sets.lengths,
        digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        signature=_to_binary_array(matrix_rows(minhash.signatures(sets))),
    )


def _compute_signatures_and_shingles(minhash: MinHash, texts: Ragged) -> pa.Array:
    sets = minhash.shingle_sets(texts)
    return as_struct(
        signature=_to_binary_array(matrix_rows(minhash.signatures(sets))),
        shingles=_to_binary_array(sets),
    )


def _to_binary_array(rows: Ragged) -> pa.Array:
    return rows.as_binaries().cast(pa.binary())


def _cluster_nodes(
    nodes_df: DataFrame, texts: DataFrame, minhash: MinHash, block_shingles: int
) -> SizedTable:
    """Find connected components. Shingle sets are larger than their texts, so only candidates' sets are materialized."""
    members = _neighbourhoods(nodes_df, minhash)
    candidates_df = materialize_and_measure(members.select("node").distinct()).for_join
    signature_and_shingles = map_texts(
        partial(_compute_signatures_and_shingles, minhash),
        "text",
        "struct<signature: binary, shingles: binary>",
    )
    candidate_texts_df = (
        texts.withColumnRenamed("id", "node")
        .join(candidates_df, "node", "left_semi")
        .distinct()
    )
    sets = materialize(
        candidate_texts_df.select("node", signature_and_shingles.alias("set")).select(
            "node", "set.*"
        )
    )

    def count_blocks(condition: Column) -> Column:
        return F.least(
            F.count_if(condition),
            F.ceil(F.sum(F.when(condition, F.col("weight"))) / block_shingles),
        )

    large_neighbourhoods = materialize_and_measure(
        members.groupBy("pivot")
        .agg(count_blocks(F.lit(True)).alias("n_blocks"))
        .where("n_blocks > 2")
    )
    members = lookup(members, large_neighbourhoods, ["pivot"])
    components = connected_components(_compare(_tree_tiles(members), sets, minhash))
    if not large_neighbourhoods.n_rows:
        return components

    flagged_df = _flag_outside_largest_component(
        members.where(F.col("n_blocks").isNotNull()), components
    )
    block_counts = count_blocks(F.col("outside")).alias("n_outside"), count_blocks(
        ~F.col("outside")
    ).alias("n_inside")
    unresolved = materialize_and_measure(
        flagged_df.groupBy("pivot").agg(*block_counts).where("n_outside > 0")
    )
    needs_pruning = F.col("n_outside") > _FEW_BLOCKS
    if not unresolved.rows.where(needs_pruning).isEmpty():
        pruned_df = _prune_candidates(
            lookup(flagged_df, unresolved, ["pivot"], "inner"),
            needs_pruning,
            sets,
            minhash,
        )
        flagged_df = _flag_outside_largest_component(pruned_df, components)
        unresolved = materialize_and_measure(
            flagged_df.groupBy("pivot").agg(*block_counts).where("n_outside > 0")
        )
    if not unresolved.n_rows:
        return components
    new_edges_df = _compare(
        _remaining_tiles(lookup(flagged_df, unresolved, ["pivot"], "inner")),
        sets,
        minhash,
    )
    return connected_components(components.rows.union(new_edges_df))


def _neighbourhoods(nodes_df: DataFrame, minhash: MinHash) -> DataFrame:
    """Map each ``node`` to the ``pivot`` of every LSH bucket it shares with another node."""
    weight = (F.col("n_shingles") + _NODE_WEIGHT).alias("weight")
    node_buckets_df = nodes_df.select(
        "node", weight, F.explode(minhash.buckets("signature")).alias("bucket")
    )
    shared_buckets_df = (
        node_buckets_df.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("size"))
        .where("size > 1")
    )
    return materialize(
        lookup(
            node_buckets_df,
            materialize_and_measure(shared_buckets_df.drop("size")),
            ["bucket"],
            "inner",
        )
        .drop("bucket")
        .distinct()
    )


def _flag_outside_largest_component(
    members: DataFrame, components: SizedTable
) -> DataFrame:
    """Add each member's current ``component`` and whether it is ``outside`` the neighbourhood's largest component."""
    labelled_df = members.join(components.for_join, "node", "left").withColumn(
        "component", component_of("node")
    )
    sizes_df = labelled_df.groupBy("pivot", "component").count()
    largest_components = materialize_and_measure(
        sizes_df.groupBy("pivot").agg(
            F.max(F.struct("count", "component"))["component"].alias("largest")
        )
    )
    return lookup(labelled_df, largest_components, ["pivot"]).withColumn(
        "outside", F.col("component") != F.col("largest")
    )


def _prune_candidates(
    members: DataFrame, needs_pruning: Column, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Prefix-filter the ``needs_pruning`` neighbourhoods, dropping members that can't match another component in them."""
    nodes_to_filter_df = materialize_and_measure(
        members.where(needs_pruning).select("node", "component").distinct()
    ).for_join
    shingle_array = F.arrow_udf(_to_int64_lists, "array<long>")("shingles").alias(
        "shingles"
    )
    candidates = materialize_and_measure(
        find_candidate_nodes(
            sets.join(nodes_to_filter_df, "node").select(
                "node", "component", shingle_array
            ),
            minhash.threshold,
        )
    )
    pruned_df = members.where(~needs_pruning).unionByName(
        members.where(needs_pruning).join(candidates.for_join, "node", "left_semi")
    )
    return materialize(pruned_df.select("pivot", "node", "weight"))


def _to_int64_lists(binaries: pa.Array) -> pa.Array:
    sets = Ragged.of_texts(binaries)
    return Ragged(sets.values.view(np.int64), sets.offsets // 8).as_lists()


def _assign_block(n_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("pivot", "node"), n_blocks)


def _tree_tiles(members: DataFrame) -> DataFrame:
    """Pair each block with its parent and children in a binary tree. A small neighbourhood is a single block."""
    block = F.col("block")
    parent_and_children = F.array(
        F.shiftright(block - 1, 1), 2 * block + 1, 2 * block + 2
    )
    adjacent_blocks = F.filter(
        parent_and_children, lambda block_id: block_id.between(0, F.col("n_blocks") - 1)
    )
    assigned_df = members.withColumns(
        {
            "block": F.coalesce(_assign_block("n_blocks"), F.lit(0)),
            "component": F.col("node"),
        }
    )
    return assigned_df.withColumn(
        "partners",
        F.when(F.isnull("n_blocks"), F.array("block")).otherwise(adjacent_blocks),
    )


def _remaining_tiles(members: DataFrame) -> DataFrame:
    """Pair ``outside`` blocks (numbered first) with all blocks, and the rest only with ``outside`` blocks."""
    is_outside = F.col("outside")
    n_outside = F.col("n_outside")
    block = F.when(is_outside, _assign_block("n_outside")).otherwise(
        n_outside + _assign_block("n_inside")
    )
    n_partners = n_outside + F.when(is_outside, F.col("n_inside")).otherwise(0)
    return members.withColumns(
        {"block": block, "partners": F.sequence(F.lit(0), n_partners - 1)}
    )


def _compare(members: DataFrame, sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Shuffle members to the tiles given by ``block`` and ``partners``, and emit edges between matching components."""
    exploded_df = members.join(sets, "node").withColumn(
        "partner", F.explode("partners")
    )
    tiles_df = exploded_df.select(
        "pivot",
        F.least("block", "partner").alias("first_block"),
        F.greatest("block", "partner").alias("second_block"),
        "component",
        "signature",
        "shingles",
    )
    partitioned_df = tiles_df.repartition(*_TILE).sortWithinPartitions(*_TILE)
    return partitioned_df.mapInArrow(
        partial(_link_tiles, minhash), "node long, component long"
    )


def _link_tiles(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_edge_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.array(pairs, np.int64).reshape(-1, 2).T), ["node", "component"]
        )

    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch), strict=True)
    )
    edges = []
    for _, tile in groupby(rows, itemgetter(slice(len(_TILE)))):
        *_, components, signatures, sets = zip(*tile, strict=True)
        components = np.array(components)
        is_same_component = components[:, None] == components
        is_match = minhash.links(
            np.frombuffer(b"".join(signatures), SIGNATURE_TYPE).reshape(len(sets), -1),
            [np.frombuffer(shingle_bytes, np.uint64) for shingle_bytes in sets],
            ~is_same_component,
        )
        edges.extend(_star_edges(components, is_same_component | is_match))
        if len(edges) >= _LINKS_PER_BATCH:
            yield to_edge_batch(edges)
            edges = []
    yield to_edge_batch(edges)


def _star_edges(
    labels: np.ndarray, is_adjacent: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield an edge from each label to the smallest label in its connected component within the tile."""
    unvisited = is_adjacent.sum(axis=1) > 1
    while unvisited.any():
        frontier, component_labels = [np.argmax(unvisited)], set()
        while len(frontier):
            unvisited[frontier] = False
            component_labels.update(labels[frontier].tolist())
            frontier = np.flatnonzero(is_adjacent[frontier].any(axis=0) & unvisited)
        min_label = min(component_labels)
        yield from ((label, min_label) for label in component_labels - {min_label})
