"""Row numbers, running totals and positional joins that avoid sorting a whole table or group in a single task."""

import logging
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from spendsort.functions.arrays import number_array
from spendsort.operators.lookup import SizedTable, estimate_row_bytes
from spendsort.session import map_concurrently, materialize

logger = logging.getLogger(__name__)

# Number of low bits in which monotonically_increasing_id() stores a row's offset within its partition.
_ROW_OFFSET_BITS = 33
# Values sampled per bucket to choose the boundaries. This only affects how balanced the buckets are.
_VALUES_PER_RANGE = 100


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "row_no",
    start: int = 1,
) -> SizedTable:
    """Assign consecutive row numbers ordered by ``order_by``, which must uniquely identify a row.

    The rows are range-partitioned, sorted in parallel and materialized to keep the partitioning stable.
    A row's number is then its offset within its partition plus the sizes of the preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = materialize(sorted_df.withColumn(name, F.monotonically_increasing_id()))
    partition_id = F.shiftright(name, _ROW_OFFSET_BITS).cast("int")
    partition_stats = (
        with_ids.groupBy(partition_id)
        .agg(F.count("*"), F.sum(estimate_row_bytes(with_ids)))
        .collect()
    )

    row_counts = {index: n_rows for index, n_rows, _ in partition_stats}
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    row_offset = F.col(name).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    numbered = with_ids.withColumn(
        name, number_array(offsets, "long")[partition_id] + row_offset
    )
    return SizedTable(
        numbered,
        sum(row_counts.values()),
        sum(n_bytes for _, _, n_bytes in partition_stats),
    )


def assign_quantile_bucket(df: DataFrame, column: str, n_buckets: int) -> Column:
    """Return each row's approximate quantile bucket for ``column``, without materializing the data."""
    sample_df = (
        df.select(column)
        .orderBy(F.hash(column), column)
        .limit(_VALUES_PER_RANGE * n_buckets)
    )
    (samples,) = sample_df.agg(F.sort_array(F.collect_list(column))).first()
    splits = (
        [samples[len(samples) * index // n_buckets] for index in range(1, n_buckets)]
        if samples
        else []
    )
    dtype = df.schema[column].dataType.simpleString()
    bounds = (
        F.struct(*map(F.lit, split)) if isinstance(split, Row) else F.lit(split)
        for split in splits
    )
    return bucketize(F.col(column), [bound.cast(dtype) for bound in bounds])


def bucketize(value: Column, bounds: Sequence[Column], offset: int = 0) -> Column:
    """Build a binary search expression that counts the ascending ``bounds`` less than or equal to ``value``."""
    if not bounds:
        return F.lit(offset)
    mid = len(bounds) // 2
    upper_bucket = bucketize(value, bounds[mid + 1 :], offset + mid + 1)
    return F.when(value >= bounds[mid], upper_bucket).otherwise(
        bucketize(value, bounds[:mid], offset)
    )


def with_running_total(
    numbered: SizedTable,
    group_by: Sequence[str],
    amount: Column,
    name: str,
    *,
    position: str = "row_no",
    total: str | None = None,
) -> DataFrame:
    """Add a running total of ``amount`` per group and, if ``total`` names a column, the group total.

    ``position`` comes from :func:`number_rows` and is used to split each group into slices. Each slice
    is summed independently, then offset by the totals of the preceding slices. Both the slice size and
    the number of slices per group stay near the square root of the table's row count.
    """
    keys = ["_group", "_slice"]
    slice_id = F.floor(F.col(position) / (8 * math.isqrt(numbered.n_rows) + 1))
    sliced = numbered.rows.withColumns(
        {"_group": F.struct(*group_by), "_slice": slice_id}
    )
    group_window = Window.partitionBy("_group")
    offsets = (
        sliced.groupBy(*keys)
        .agg(F.sum(amount).alias("_amount"))
        .select(
            *keys,
            (
                F.sum("_amount").over(group_window.orderBy("_slice")) - F.col("_amount")
            ).alias("_before"),
            *([F.sum("_amount").over(group_window).alias(total)] if total else []),
        )
    )
    slice_window = (
        Window.partitionBy(*keys)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_totals = sliced.join(offsets, keys).withColumn(
        name, F.col("_before") + F.sum(amount).over(slice_window)
    )
    return with_totals.drop(*keys, "_before")


def number_in_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
    total: str | None = None,
) -> DataFrame:
    """Assign 1-based row numbers per group, ordered by ``order_by``, which must be unique within a group."""
    numbered = number_rows(df, [*group_by, *order_by], "_position")
    return with_running_total(
        numbered, group_by, F.lit(1), name, position="_position", total=total
    ).drop("_position")


def zip_rows(
    left: DataFrame,
    right: DataFrame,
    left_order: str,
    right_order: str,
    strict: bool = False,
) -> DataFrame:
    """Join the k-th row of ``left`` to the k-th row of ``right``, with ``row_no`` set to k.

    If the row counts differ, log a warning and pad the shorter side with nulls, or raise ValueError if ``strict``.
    """
    sides = [(left, [left_order]), (right, [right_order])]
    left_table, right_table = map_concurrently(
        left.sparkSession, lambda side: number_rows(*side), sides
    )
    if left_table.n_rows != right_table.n_rows:
        message = f"Inputs differ in length: {left_table.n_rows} rows by {left_order}, {right_table.n_rows} by {right_order}."
        if strict:
            raise ValueError(message)
        logger.warning(message)
    return left_table.rows.join(right_table.rows, "row_no", "full")
