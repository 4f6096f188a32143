"""Tests for operators on small tables, with size limits lowered to exercise the large-data code paths."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendsort.operators import ordering, quantiles, splits
from spendsort.operators.batches import BatchTerms
from spendsort.operators.lookup import lookup, measure_table, create_small_table
from spendsort.operators.matrix import (
    align_bags,
    to_long_format,
    to_wide_format,
    build_count_matrix,
    collect_ordered_terms,
    wide_to_bags,
)
from spendsort.operators.sketches import approx_frequent_terms
from spendsort.operators.vocabulary import fit_vocabulary
from tests.support import assert_same_rows, physical_plan, settings

TRAINING = "steel bolt mm|steel bolt nut|paper paper a|the caf inkjet|the inkjet||gasket|index index".split(
    "|"
)


def documents(spark, texts):
    return create_small_table(
        spark, enumerate(map(str.split, texts)), "id long, terms array<string>"
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcasts")


@pytest.fixture
def skewed(spark):
    """Return a fact table where a third of the rows share one hot key and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 500)
    return spark.range(30_000).select(key.alias("key"), "id")


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(300).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    assert_same_rows(
        lookup(skewed, measure_table(lookup_df), ["key"], how),
        skewed.join(lookup_df, "key", how),
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_lookup_distributes_hot_keys_across_partitions(spark, skewed):
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        joined_df = lookup(skewed, measure_table(spark.range(300).toDF("key")), ["key"])
        partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
        assert "SortMergeJoin" in physical_plan(joined_df)
    assert max(size for _, size in partition_sizes) < 30_000 / 7


def test_global_and_group_row_numbers_across_partitions(spark, skewed):
    df = skewed.withColumn("id", F.col("id") * F.col("id") * F.col("id") - 10**9)
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "13"},
    ):
        numbered = ordering.number_rows(df, ["id"])
        result = ordering.number_in_groups(
            numbered.rows, ["key"], ["id"], "own_no", total="size"
        ).toArrow()

    sorted_rows = sorted(df.collect(), key=lambda row: row.id)
    group_sizes = Counter(row.key for row in sorted_rows)
    running_counts = Counter()
    expected = []
    for row_number, row in enumerate(sorted_rows, start=1):
        running_counts[row.key] += 1
        expected.append(
            (row.id, row_number, running_counts[row.key], group_sizes[row.key])
        )
    assert numbered.n_rows == len(expected)
    assert_same_rows(result.select(["id", "row_no", "own_no", "size"]), expected)


def test_number_rows_handles_empty_input(spark):
    numbered = ordering.number_rows(spark.range(0), ["id"])
    assert (numbered.n_rows, numbered.rows.collect()) == (0, [])


def test_zip_rows_logs_or_raises_on_length_mismatch(spark, caplog):
    left = spark.range(3).toDF("a")
    right = spark.range(10, 12).toDF("b")
    assert_same_rows(
        ordering.zip_rows(left, right, "a", "b"), [(1, 0, 10), (2, 1, 11), (3, 2, None)]
    )
    assert "differ in length" in caplog.text
    with pytest.raises(ValueError, match="differ in length"):
        ordering.zip_rows(left, right, "a", "b", strict=True)


@pytest.mark.parametrize(
    ("n_rows", "share", "n_test"),
    [
        (0, 0.1, 0),
        (9, 0.1, 1),
        (30, 0.1, 3),
        (506, 0.25, 127),
        (5, 1, 5),
        (20_000, 0.1, 2_000),
    ],
)
def test_exact_holdout_size_is_independent_of_partitioning(
    spark, monkeypatch, n_rows, share, n_test
):
    monkeypatch.setattr(splits, "MAX_SORTED_ROWS", 3)
    df = spark.range(n_rows).withColumn(
        "name", F.concat(F.lit("file"), F.col("id") % 3)
    )
    holdout_ids = []
    for input_df in (df, df.repartition(5)):
        holdout = splits.exact_holdout(input_df, ["name", "id"], share)
        holdout_ids.append(
            {row.id for row in input_df.where(holdout.is_test).collect()}
        )
        assert (holdout.n_train, holdout.n_test, len(holdout_ids[-1])) == (
            n_rows - n_test,
            n_test,
            n_test,
        )
    assert holdout_ids[0] == holdout_ids[1]


def test_holdouts_are_uniform_across_ids_and_depend_on_seed(spark):
    df = spark.range(100_000)
    for is_test in (
        splits.exact_holdout(df, ["id"]).is_test,
        splits.stable_holdout(["id"]),
    ):
        decile_counts = (
            df.groupBy(F.floor(F.col("id") / 10_000)).agg(F.count_if(is_test)).collect()
        )
        assert all(abs(count - 1_000) < 150 for _, count in decile_counts)
    assert (
        df.where(
            splits.stable_holdout(["id"], seed=1)
            & splits.stable_holdout(["id"], seed=2)
        ).count()
        < 1_200
    )


@pytest.mark.parametrize("n_rows", [1, 2, 999, 1_000])
@pytest.mark.parametrize("n_distinct", [2, 10**9])
def test_exact_median(spark, monkeypatch, n_rows, n_distinct):
    monkeypatch.setattr(quantiles, "MAX_SORTED_ROWS", 20)
    monkeypatch.setattr(quantiles, "_SKETCH_ACCURACY", 30)
    values = [float(index * 7919 % n_distinct) ** 3 for index in range(n_rows)]
    df = create_small_table(spark, [(value,) for value in values], "value double")
    assert quantiles.exact_median(df, "value", n_rows) == statistics.median(values)


def test_frequent_terms_when_sketch_capacity_is_exceeded(spark):
    rng = random.Random(3)
    texts = [
        " ".join(f"t{int(rng.paretovariate(0.4))}" for _ in range(10))
        for _ in range(3_000)
    ]
    counts = Counter(" ".join(texts).split())
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        actual = {
            row.term: row.approx_count
            for row in approx_frequent_terms(documents(spark, texts), 0.02).collect()
        }
    assert {
        term for term, count in counts.items() if count >= 0.03 * 30_000
    } <= actual.keys()
    assert all(
        0 < counts[term] - estimate < 0.01 * 30_000 for term, estimate in actual.items()
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, "bolt index inkjet paper steel the"),
        ({"counted_by": "df"}, "bolt inkjet steel the"),
        ({"max_terms": 2}, "bolt index"),
        ({"min_count": 3}, ""),
    ],
)
def test_fit_vocabulary_options(spark, options, expected):
    assert (
        collect_ordered_terms(fit_vocabulary(documents(spark, TRAINING), **options))
        == expected.split()
    )


@pytest.mark.usefixtures("either_join")
def test_matrix_formats(spark):
    vocabulary = fit_vocabulary(documents(spark, TRAINING))
    df = documents(spark, ["steel bolt steel", "washer", ""])
    matrix = build_count_matrix(df, vocabulary)
    assert_same_rows(matrix, [(0, [0, 4], [1, 2]), (1, [], []), (2, [], [])])
    assert_same_rows(
        build_count_matrix(df, vocabulary, keep_empty=False).select("id"), [(0,), (1,)]
    )
    assert_same_rows(
        to_long_format(matrix, vocabulary).select("id", "term", "term_id", "tf"),
        [(0, "bolt", 0, 1), (0, "steel", 4, 2), (1, "", None, 0), (2, "", None, 0)],
    )

    wide_df = to_wide_format(matrix, collect_ordered_terms(vocabulary), last=["id"])
    assert wide_df.columns == "bolt index inkjet paper steel the id".split()
    assert_same_rows(wide_df, [(1, 0, 0, 0, 2, 0, 0), (*[0] * 6, 1), (*[0] * 6, 2)])
    assert_same_rows(align_bags(wide_to_bags(wide_df, last="id"), vocabulary), matrix)


def test_matrix_with_empty_vocabulary(spark):
    df = documents(spark, ["steel", ""])
    assert_same_rows(
        build_count_matrix(df, fit_vocabulary(df)), [(0, [], []), (1, [], [])]
    )


def test_wide_format_rejects_key_column_that_collides_with_term(spark):
    df = documents(spark, ["id id"])
    with pytest.raises(ValueError, match="also terms"):
        to_wide_format(build_count_matrix(df, fit_vocabulary(df)), ["id"], first=["id"])


@pytest.mark.parametrize(
    ("counted_by", "min_count", "expected"),
    [
        ("cf", 1, ["bolt steel", "steel washer washer", "steel", "bolt"]),
        ("cf", 2, ["steel", "steel washer washer", "steel", ""]),
        ("df", 2, ["steel", "steel", "steel", ""]),
        ("cf", 3, ["steel", "steel", "steel", ""]),
        ("cf", 4, ["", "", "", ""]),
    ],
)
def test_min_count_is_applied_per_batch(spark, counted_by, min_count, expected):
    df = documents(
        spark, ["steel bolt", "steel washer washer", "steel", "bolt"]
    ).withColumn("run", F.col("id") == 3)
    pruned_df = BatchTerms.count(df, "run", "id", counted_by, min_count).pruned(
        fit_vocabulary(df, min_count=1)
    )
    assert [
        " ".join(sorted(row.terms)) for row in pruned_df.orderBy("id").collect()
    ] == expected
