"""Bootstrap sampling for many trees at once, using a single shuffle of the examples and without persisting them."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendsort.functions.arrays import number_array
from spendsort.operators.ordering import assign_quantile_bucket, bucketize


def bootstrap_sample(
    examples: DataFrame,
    trees: int,
    n_draws: int,
    seed: int,
    n_ranges: int,
    with_key: bool,
) -> DataFrame:
    """Sample examples with replacement, adding a ``trees`` column that lists one tree ID per draw of the example.

    A draw identifies an example by its index in ``key`` order. Each partition holds one key range, preceded by the
    draws that fall into it, and matches examples to draws using a running row count.
    """
    bucketed_df = examples.withColumn(
        "range_no", assign_quantile_bucket(examples, "key", n_ranges)
    )
    sizes = dict(bucketed_df.groupBy("range_no").count().collect())
    *starts, n_examples = accumulate(
        (sizes.get(range_no, 0) for range_no in range(n_ranges)), initial=0
    )

    draws_df = examples.sparkSession.range(trees * n_draws).select(
        F.expr(f"id div {n_draws} AS tree"),
        F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n_examples)).alias("example"),
    )
    draws_df = draws_df.withColumn(
        "range_no", bucketize(F.col("example"), list(map(F.lit, starts[1:])))
    )
    local_index = F.col("example") - number_array(starts, "long")[F.col("range_no")]
    union_df = bucketed_df.unionByName(
        draws_df.select(
            "range_no", (local_index * trees + F.col("tree")).alias("draw")
        ),
        True,
    )
    sorted_df = union_df.repartitionById(n_ranges, "range_no").sortWithinPartitions(
        F.asc_nulls_last("draw"), "key"
    )
    # Spark takes quadratic time to send consecutive null arrays to Python, so fill the draw rows with empty arrays.
    array_columns = {
        name: F.coalesce(name, F.array())
        for name, dtype in examples.dtypes
        if dtype.startswith("array")
    }
    sorted_df = sorted_df.withColumns(array_columns).drop(
        "range_no", *([] if with_key else ["key"])
    )
    schema = StructType(
        [*StructType.fromDDL("trees array<int>"), *sorted_df.drop("draw").schema]
    )
    return sorted_df.mapInArrow(partial(_select_sampled_rows, trees), schema)


def _select_sampled_rows(
    trees: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    draw_chunks = [np.zeros(0, np.int64)]
    row_offset = 0
    for batch in batches:
        n_draws = len(batch) - batch["draw"].null_count
        if n_draws:
            draw_chunks.append(batch["draw"][:n_draws].to_numpy().copy())
        if len(examples := batch.drop_columns("draw").slice(n_draws)):
            (draws,) = draw_chunks = (
                [np.concatenate(draw_chunks)] if len(draw_chunks) > 1 else draw_chunks
            )
            bounds = draws.searchsorted(
                (row_offset + np.arange(len(examples) + 1)) * trees
            )
            tree_ids = (draws[bounds[0] : bounds[-1]] % trees).astype(np.int32)
            trees_by_row = pa.ListArray.from_arrays(bounds - bounds[0], tree_ids)
            yield examples.add_column(0, "trees", trees_by_row).filter(
                np.diff(bounds) > 0
            )
            row_offset += len(examples)
