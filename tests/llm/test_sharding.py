"""Shards are contiguous, balanced by bytes and numbered without gaps."""

import random
from itertools import accumulate
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from spendsort.llm import queries, queries_sql
from spendsort.llm.sharding import assign_shards, stored_size, write_shards
from spendsort.operators.lookup import create_small_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import assert_matches_sql, assert_same_rows, load, settings

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "9",
}


@pytest.mark.parametrize("n_shards", [1, 5])
def test_shard_boundaries_follow_global_prefix_sums(spark, n_shards):
    sizes = random.Random(0).choices(range(1, 90), k=300)
    ends = list(accumulate(sizes))
    shards = [
        (2 * end - size) * n_shards // (2 * ends[-1])
        for end, size in zip(ends, sizes, strict=True)
    ]
    expected = [
        (i, sizes[i], shard, i - shards.index(shard), ends[i] - sizes[i])
        for i, shard in enumerate(shards)
    ]
    df = create_small_table(
        spark, reversed(list(enumerate(sizes))), "doc_id long, size long"
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        assert_same_rows(assign_shards(df, n_shards, "size"), expected)


def test_duplicate_rows_are_distributed_across_partitions_and_shards(spark):
    with settings(spark, MANY_PARTITIONS_CONF):
        sharded_df = assign_shards(
            documents(spark, ["abc"] * 120, [1] * 120), 4, stored_size("text")
        )
        assert_same_rows(
            sharded_df.select("shard", "slot"), [divmod(i, 30) for i in range(120)]
        )
        assert sharded_df.select(F.spark_partition_id()).distinct().count() > 3


def test_edge_case_rows_are_written_intact(spark, tmp_path):
    df = with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS, [*range(len(EDGE_CASE_TEXTS) - 1), None])
    )
    sharded_df = assign_shards(
        df.withColumn("Shard", F.lit("old")), 8, stored_size("text")
    )
    assert sharded_df.columns == [*df.columns, "shard", "slot", "byte_offset"]
    assert sharded_df.where("doc_id IS NULL").first().byte_offset == 0
    slots_by_shard = sharded_df.groupBy("shard").agg(F.collect_list("slot")).collect()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in slots_by_shard)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).drop(
            "shard", "slot", "byte_offset"
        ),
        df,
    )
    assert assign_shards(documents(spark, []), 8, stored_size("text")).collect() == []


def test_balanced_shards(spark, larger_dir):
    manifest_df = queries.balanced_shards(spark, larger_dir)
    assert_matches_sql(
        manifest_df.select("doc_id", "size", "shard", "slot"),
        larger_dir,
        queries_sql.BALANCED_SHARDS,
    )
    expected = [
        (row["doc_id"], crc32(row["text"].encode()), "bytes", None)
        for row in load(larger_dir, "documents")
    ]
    assert_same_rows(
        manifest_df.select("doc_id", "text_crc32", "law", "grown_shard"), expected
    )
