"""Prefix filtering for Jaccard similarity joins, with no false negatives and no pair generation.

Shingles are globally ordered by ascending frequency. The overlap of two sets is at most the shorter of their
suffixes starting at the first common shingle. Each shingle of a set therefore gives an upper bound, ``reach``,
on the size of a matching set that first overlaps there. Pages that share only a template are pruned because
its frequent shingles sort last, where the remaining suffix is too short.

See Xiao et al., "Efficient similarity joins for near duplicate detection", 2008.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendsort.operators.lookup import lookup, materialize_and_measure
from spendsort.session import materialize


def find_candidate_nodes(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return every ``node`` that may meet the threshold with a set in another ``component`` (no false negatives).

    Expects one row per node, with distinct ``shingles``. Empty and null sets match nothing.
    The cost is linear in the number of shingles, and lists are only collected per node.
    """
    prefixes = materialize(_prefix_shingles(shingle_sets, threshold))
    # The smaller set of a matching pair always has reach >= size.
    by_shingle = prefixes.where(F.col("reach") >= F.col("size")).groupBy("shingle")
    bounds = materialize_and_measure(
        by_shingle.agg(
            F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
        )
    )
    is_within_bounds = (F.col("reach") >= F.col("least_size")) & (
        F.col("size") <= F.col("most_reach")
    )
    candidates = lookup(prefixes, bounds, ["shingle"], "inner").where(is_within_bounds)
    return (
        lookup(
            candidates,
            materialize_and_measure(_cross_component_shingles(candidates)),
            ["shingle"],
            "left_semi",
        )
        .select("node")
        .distinct()
    )


def _prefix_shingles(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each node's prefix shingles, with its set ``size`` and the maximum size of a match (``reach``)."""
    size = F.size("shingles").cast("long").alias("size")
    postings = shingle_sets.select(
        "node", "component", size, F.explode("shingles").alias("shingle")
    )
    # Shingles confined to one component cannot produce a match, so treat them as sorting first and drop them.
    shared = materialize_and_measure(_cross_component_shingles(postings))
    by_node = lookup(postings, shared, ["shingle"], "inner", shared.rows).groupBy(
        "node", "component", "size"
    )
    ordered = by_node.agg(
        F.sort_array(F.collect_list(F.struct("count", "shingle")), asc=False).alias(
            "from_last"
        )
    )
    exploded = ordered.select(
        "node",
        "component",
        "size",
        F.posexplode("from_last.shingle").alias("n_later", "shingle"),
    )

    numerator, denominator = threshold.as_integer_ratio()
    suffix_length = F.col("n_later").cast("long") + 1
    max_match_size = F.call_function(
        "div", suffix_length * (numerator + denominator), F.lit(numerator)
    ) - F.col("size")
    return (
        exploded.where(suffix_length * denominator >= F.col("size") * numerator)
        .withColumn("reach", max_match_size)
        .drop("n_later")
    )


def _cross_component_shingles(postings: DataFrame) -> DataFrame:
    """Return the shingles that occur in more than one component, with their node ``count``."""
    is_shared = (F.min("component") < F.max("component")).alias("is_shared")
    return (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("count"), is_shared)
        .where("is_shared")
        .drop("is_shared")
    )
