"""Single-pass approximate term statistics whose shuffle size doesn't grow with the vocabulary."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendsort.operators.documents import explode_terms
from spendsort.session import materialize


def approx_distinct_terms(
    documents: DataFrame, group_by: str, precision: int = 13
) -> DataFrame:
    """Compute exact line and occurrence counts and a HyperLogLog estimate of distinct terms per group.

    The estimate's standard error is about ``1.04 / sqrt(2 ** precision)``, 1.1% by default.
    """
    return (
        explode_terms(documents.select(group_by, "terms"))
        .groupBy(group_by)
        .agg(
            F.count_if("opens_document").alias("n_lines"),
            F.count("term").alias("n_occurrences"),
            F.hll_sketch_estimate(F.hll_sketch_agg("term", precision)).alias(
                "approx_terms"
            ),
        )
    )


def approx_frequent_terms(
    documents: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Return the terms that make up at least ``min_support`` of all ``n_occurrences``, with an ``approx_count``.

    Each task builds a Misra-Gries summary, and the summaries are merged (Agarwal et al., "Mergeable
    summaries", 2012). Counts are never overestimated and are underestimated by less than ``min_support / 2``
    of the total, so there are no false positives and no term with 1.5 times that support is missed.
    """
    summarize = partial(_summarize_partition, capacity=math.ceil(2 / min_support))
    summaries = documents.select("terms").mapInArrow(
        summarize, "term string, count long"
    )
    counts = materialize(
        summaries.groupBy("term").agg(F.sum("count").alias("approx_count"))
    )
    (total,) = counts.where(F.col("term").isNull()).drop("term").first() or (0,)
    frequent_terms = counts.where(
        F.col("term").isNotNull() & (F.col("approx_count") >= min_support * total)
    )
    return frequent_terms.withColumn("n_occurrences", F.lit(total).cast("long"))


def _summarize_partition(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``capacity`` Misra-Gries counters for a partition, then its exact total in a null-term row."""
    schema = pa.schema({"term": pa.string(), "count": pa.int64()})
    summary, total = schema.empty_table(), 0
    for batch in batches:
        terms = batch["terms"].flatten()
        total += len(terms)
        batch_counts = pa.table(pc.value_counts(terms).flatten(), schema=schema)
        merged = (
            pa.concat_tables([summary, batch_counts])
            .group_by("term", use_threads=False)
            .aggregate([("count", "sum")])
        )
        counts = merged["count_sum"].to_numpy()
        if len(counts) > capacity:
            counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
        summary = pa.table([merged["term"], counts], schema=schema).filter(
            pa.array(counts > 0)
        )
    yield from summary.to_batches()
    yield pa.record_batch([[None], [total]], schema=schema)
