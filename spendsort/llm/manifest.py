"""Build a Merkle manifest of a dataset: a single root hash and an inclusion proof for each row.

Each group of rows has a binary hash tree, and a top-level tree combines the groups' subroots. Trees
are partitioned into *superblocks*, aligned ranges of 1,024 nodes, so large groups span many tasks.
The bottom-up pass reduces each superblock to one node of the next tier. The top-down pass cogroups
its nodes with their shared outer proof, and a single call computes the local levels, concatenates
the proofs and recomputes the root. This avoids per-level joins and collecting nodes to the driver.

Digests are lowercase hex SHA-256. A parent hashes the hex digests of its one or two children.
"""

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from spendsort.llm.ragged import as_column
from spendsort.operators.lookup import lookup
from spendsort.operators.ordering import number_rows
from spendsort.session import materialize

SUPERBLOCK_LEVELS = 10
# The side a node's sibling is on. The last node of a level may have no sibling.
LEFT, RIGHT, ALONE = "L", "R", "-"

_DIGEST_CHARS = 64
_NODE_SCHEMA = "tree long, position long, width long, digest string"
_OUTER_PROOF_COLUMNS = ("subroot", "root", "proof", "sides")


def row_digest(*fields: Column | str) -> Column:
    """Hash the fields into a leaf digest, encoding each as ``<byte length>:<text>``, or ``-`` if null."""
    values = (as_column(field).cast("string") for field in fields)
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def build_manifest(
    rows: DataFrame,
    leaf: Column,
    key: Column | str = "doc_id",
    group: Column | str = "lang",
    claimed: Column | None = None,
    superblock_levels: int = SUPERBLOCK_LEVELS,
) -> DataFrame:
    """Return each row's ``key``, ``group``, zero-based ``position`` in the group, ``leaf``, ``subroot`` and ``root``.

    ``proof`` concatenates the sibling digests from leaf to root, and ``sides`` has one character per level.
    ``folded_root`` is the root recomputed from the proof and the ``claimed`` leaf (e.g. from a copy under
    audit), which defaults to the row's own leaf. ``verified`` is true if it matches ``root``.

    Groups are sorted bytewise and leaves by key, ascending with nulls first. Leaf digests break ties, and
    duplicate rows each get a position. A single leaf is its group's subroot, and a single subroot is the root.
    Digests are shuffled instead of texts, and no other column is read. Empty input gives an empty manifest.
    """
    if superblock_levels < 1:
        raise ValueError("A superblock has at least one level.")
    hashed_df = rows.select(
        F.struct(as_column(group).alias("name")).alias("group"),
        as_column(key).alias("key"),
        leaf.alias("digest"),
        F.lit(claimed).cast("string").alias("claimed"),
        F.monotonically_increasing_id().alias("serial"),
    )
    # Materialize the digests so computing range bounds doesn't rescan the texts. Serial numbers break ties.
    ordered_df = number_rows(materialize(hashed_df), hashed_df.columns, "row_no").rows
    group_ranges_df = ordered_df.groupBy("group").agg(
        F.min("row_no").alias("first_row"), F.count("*").alias("width")
    )
    trees = number_rows(group_ranges_df, ["group"], "tree", start=0)
    (max_width,) = trees.rows.agg(F.max("width")).first()

    # Pass keys as strings: pandas converts integer columns with nulls to float, which rounds large values.
    leaves_df = lookup(
        ordered_df,
        trees,
        ["group"],
        "inner",
        trees.rows.withColumnRenamed("width", "count"),
    ).select(
        "tree",
        (F.col("row_no") - F.col("first_row")).alias("position"),
        "width",
        "digest",
        F.col("key").cast("string"),
        F.col("group.name").cast("string").alias("group"),
        "claimed",
    )
    passes = _TierPasses(superblock_levels)
    *lower_tiers, subroots_df = passes.climb(leaves_df, max_width or 0)
    entries_df = passes.descend(
        lower_tiers, _build_subroot_proofs(passes, subroots_df, trees.n_rows)
    )
    return entries_df.select(
        F.col("key").cast(hashed_df.schema["key"].dataType),
        F.col("group").cast(hashed_df.schema["group"].dataType["name"].dataType),
        "position",
        F.col("digest").alias("leaf"),
        *_OUTER_PROOF_COLUMNS,
        F.col("claimed").alias("folded_root"),
        (F.col("claimed") == F.col("root")).alias("verified"),
    )


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof", sides: Column | str = "sides"
) -> Column:
    """Recompute the root from ``leaf`` and a stored proof, so rows can be verified independently without a shuffle."""

    def hash_with_sibling(acc: Column, side: Column) -> Column:
        length = F.when(side == ALONE, 0).otherwise(_DIGEST_CHARS)
        sibling = F.substr(proof, acc["used"] + 1, length)
        digest = acc["digest"]
        children = F.when(side == LEFT, F.concat(sibling, digest)).otherwise(
            F.concat(digest, sibling)
        )
        return F.struct(
            F.sha2(children, 256).alias("digest"), (acc["used"] + length).alias("used")
        )

    initial = F.struct(as_column(leaf).alias("digest"), F.lit(0).alias("used"))
    return F.aggregate(
        F.regexp_extract_all(sides, F.lit("."), 0), initial, hash_with_sibling
    )["digest"]


class _TierPasses:
    """Bottom-up and top-down passes over tiers. Each node has a ``tree``, ``position`` and per-tree tier ``width``."""

    def __init__(self, superblock_levels: int):
        self._n_levels = superblock_levels

    def climb(self, leaves_df: DataFrame, max_width: int) -> list[DataFrame]:
        """Return all tiers bottom-up, starting with the leaves and ending with one node per tree."""
        tiers, n_levels = [leaves_df], self._n_levels
        while len(tiers) == 1 or max_width > 1 << n_levels * (len(tiers) - 1):
            superblocks = self._by_superblock(
                tiers[-1].select("tree", "position", "width", "digest")
            )
            tiers.append(
                materialize(
                    superblocks.applyInPandas(
                        lambda nodes_pdf: _reduce_superblock(n_levels, nodes_pdf),
                        _NODE_SCHEMA,
                    )
                )
            )
        return tiers

    def descend(self, tiers: Sequence[DataFrame], proofs_df: DataFrame) -> DataFrame:
        """Return the lowest tier with its proofs, propagating ``proofs_df`` down from the tier above ``tiers``."""
        n_levels = self._n_levels
        for tier_df in reversed(tiers):
            outer_proofs = proofs_df.select(
                "tree", F.col("position").alias("superblock"), *_OUTER_PROOF_COLUMNS
            ).groupBy("tree", "superblock")
            schema = ", ".join(
                [
                    tier_df.schema.toNullable().toDDL(),
                    *(f"{name} string" for name in _OUTER_PROOF_COLUMNS),
                ]
            )
            superblocks = self._by_superblock(tier_df).cogroup(outer_proofs)
            proofs_df = superblocks.applyInPandas(
                lambda nodes_pdf, outer_proof_pdf: _build_proofs(
                    n_levels, nodes_pdf, outer_proof_pdf
                ),
                schema,
            )
        return proofs_df

    def _by_superblock(self, nodes_df: DataFrame) -> GroupedData:
        return nodes_df.withColumn(
            "superblock", F.shiftright("position", self._n_levels)
        ).groupBy("tree", "superblock")


def _build_subroot_proofs(
    passes: _TierPasses, subroots_df: DataFrame, n_groups: int
) -> DataFrame:
    """Build proofs for the subroots as leaves of the top-level tree, positioned by group number."""
    zero = F.lit(0).cast("long")
    width = F.lit(n_groups).cast("long").alias("width")
    leaves_df = subroots_df.select(
        zero.alias("tree"), F.col("tree").alias("position"), width, "digest"
    )
    *lower_tiers, root_df = passes.climb(leaves_df, n_groups)
    root_proof_df = root_df.withColumns(
        {
            name: F.col("digest") if name == "root" else F.lit("")
            for name in _OUTER_PROOF_COLUMNS
        }
    )
    proofs_df = passes.descend(lower_tiers, root_proof_df)
    return proofs_df.withColumns(
        {"tree": F.col("position"), "position": zero, "subroot": F.col("digest")}
    )


def _levels(nodes_pdf: pd.DataFrame, max_levels: int) -> list[list[str]]:
    """Return a sorted superblock's digests by level. An unpaired node is hashed alone unless it is the tree's root."""
    levels = [nodes_pdf["digest"].tolist()]
    for _ in range(min(max_levels, int(nodes_pdf["width"].iat[0] - 1).bit_length())):
        children = levels[-1]
        levels.append(
            [_hash("".join(children[i : i + 2])) for i in range(0, len(children), 2)]
        )
    return levels


def _reduce_superblock(n_levels: int, nodes_pdf: pd.DataFrame) -> pd.DataFrame:
    tree, superblock, width = (
        nodes_pdf[name].iat[0] for name in ("tree", "superblock", "width")
    )
    top_level = _levels(nodes_pdf.sort_values("position"), n_levels)[-1]
    return pd.DataFrame(
        {
            "tree": tree,
            "position": superblock,
            "width": ((width - 1) >> n_levels) + 1,
            "digest": top_level,
        }
    )


def _build_proofs(
    n_levels: int, nodes_pdf: pd.DataFrame, outer_proof_pdf: pd.DataFrame
) -> pd.DataFrame:
    """Prepend each node's local siblings to the superblock's proof, and recompute the root for any ``claimed`` leaves."""
    nodes_pdf = nodes_pdf.sort_values("position").drop(columns="superblock")
    subroot, root, proof, sides = (
        outer_proof_pdf[name].iat[0] for name in _OUTER_PROOF_COLUMNS
    )
    proofs, paths = [proof], [sides]
    for level in reversed(_levels(nodes_pdf, n_levels)[:-1]):
        siblings = [
            level[i ^ 1] if i ^ 1 < len(level) else "" for i in range(len(level))
        ]
        sibling_sides = (
            LEFT if i % 2 else RIGHT if sibling else ALONE
            for i, sibling in enumerate(siblings)
        )
        proofs = [sibling + proofs[i // 2] for i, sibling in enumerate(siblings)]
        paths = [side + paths[i // 2] for i, side in enumerate(sibling_sides)]
    if "claimed" in nodes_pdf:
        claimed = nodes_pdf["claimed"].where(
            nodes_pdf["claimed"].notna(), nodes_pdf["digest"]
        )
        nodes_pdf["claimed"] = list(map(_fold_proof, claimed, proofs, paths))
    return nodes_pdf.assign(subroot=subroot, root=root, proof=proofs, sides=paths)


def _fold_proof(digest: str, proof: str, sides: str) -> str:
    offset = 0
    for side in sides:
        sibling = "" if side == ALONE else proof[offset : offset + _DIGEST_CHARS]
        digest = _hash(sibling + digest if side == LEFT else digest + sibling)
        offset = offset + len(sibling)
    return digest


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()
