"""Split rows into contiguous shards of near-equal size using a global prefix sum of their byte sizes.

Rows are range-partitioned, sorted and materialized, so partition boundaries stay fixed even if executors
are lost. Only per-partition totals are collected to the driver. Each task then computes a running sum of its
row sizes, offset by the totals of the preceding partitions, and splits at equal fractions of the overall size.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendsort.functions.arrays import number_array
from spendsort.llm.ragged import as_column
from spendsort.session import materialize


def stored_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of a text (0 for null), plus one byte for its separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column | str,
    order_by: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Add each row's ``shard``, its ``slot`` within the shard (both 0-based), and its global ``byte_offset``.

    A row is assigned to the shard containing its midpoint, so a shard deviates from its target size by at most
    the largest row. Shards may be empty if a row is very large or there are few rows. Null keys sort first.
    Tied rows, including duplicates, get separate slots and may land in different shards. A null or negative
    size counts as 0. Existing columns with the three output names are replaced. Empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    partitioned_df = _range_partition(df, size, order_by)
    totals = sorted(
        partitioned_df.groupBy("range").agg(F.sum("size"), F.count("*")).collect()
    )
    byte_offsets = list(accumulate((n_bytes for _, n_bytes, _ in totals), initial=0))
    row_offsets = list(accumulate((n_rows for _, _, n_rows in totals), initial=0))
    partition_starts = {
        total.range: (byte_offsets[index], row_offsets[index])
        for index, total in enumerate(totals)
    }
    # Double the offsets and shard boundaries so that row midpoints are integers.
    boundaries = np.array(
        [-(-2 * byte_offsets[-1] * shard // n_shards) for shard in range(1, n_shards)],
        np.int64,
    )

    def shard_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_start = None
        for batch in batches:
            first_byte, first_row = (
                next_start or partition_starts[batch["range"][0].as_py()]
            )
            sizes = batch["size"].to_numpy()
            ends = first_byte + np.cumsum(sizes)
            shards = np.searchsorted(boundaries, 2 * ends - sizes, "right").astype(
                np.int32
            )
            new_cols = [shards, first_row + np.arange(len(sizes)), ends - sizes]
            yield pa.record_batch(
                [*batch.columns, *new_cols],
                [*batch.schema.names, "shard", "row_no", "byte_offset"],
            )
            next_start = ends[-1], first_row + len(sizes)

    def add_shard_columns(input_df: DataFrame) -> DataFrame:
        new_fields = StructType.fromDDL("shard int, row_no long, byte_offset long")
        return input_df.mapInArrow(
            shard_batches, StructType([*input_df.schema, *new_fields])
        )

    first_rows = dict(
        add_shard_columns(partitioned_df.drop("row"))
        .groupBy("shard")
        .agg(F.min("row_no"))
        .collect()
    )
    first_row = number_array(
        (first_rows.get(shard, 0) for shard in range(n_shards)), "long"
    )[F.col("shard")]
    passthrough_cols = [
        name
        for name in df.columns
        if name.lower() not in ("shard", "slot", "byte_offset")
    ]
    return add_shard_columns(partitioned_df).select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        "shard",
        (F.col("row_no") - first_row).alias("slot"),
        "byte_offset",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory as Parquet, partitioned by ``shard``.

    Every task holding part of a shard writes its own file, sorted by slot.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _range_partition(
    df: DataFrame, size: Column | str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition, sort and materialize each ``row`` with its ``size`` and partition id (``range``)."""
    hashable_cols = [
        F.struct("*")[name] for name, dtype in df.dtypes if "map<" not in dtype
    ]
    # Materialize first so that sampling the range boundaries doesn't rescan the input. Unique ids break ties.
    keyed_df = materialize(
        df.select(
            *(
                as_column(key).alias(f"key_{index}")
                for index, key in enumerate(order_by)
            ),
            F.xxhash64(*hashable_cols).alias("content"),
            F.monotonically_increasing_id().alias("serial"),
            F.greatest(as_column(size).cast("long"), F.lit(0)).alias("size"),
            F.struct("*").alias("row"),
        )
    )
    sort_cols = keyed_df.columns[:-2]
    sorted_df = keyed_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return materialize(
        sorted_df.select(F.spark_partition_id().alias("range"), "size", "row")
    )
