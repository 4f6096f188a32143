"""Quarter-end snapshots of datasets and models."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendsort.functions.times import utc_period_start
from spendsort.models.naive_bayes import NaiveBayes, merge_counts
from spendsort.models.text_model import TextModel
from spendsort.operators.lookup import create_small_table
from spendsort.plans.scoring import load_model
from spendsort.plans.training import MODEL, count_terms_by_category
from spendsort.session import map_concurrently, materialize
from spendsort.sources.tables import read_profile, read_spread, read_table
from spendsort.sources.workspace import Run

DATASET = "training"


def dataset_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one training dataset version per quarter, then read each back and compute its statistics.

    Each version writes only its own quarter's items and reuses the files of earlier versions.
    """
    run = Run.scratch(spark)
    datasets = run.workspace.datasets
    items = _with_quarter(read_table(spark, data_dir, "labelled_items"))
    quarters = _collect_quarters(spark, data_dir)
    for quarter in quarters:
        new_items = items.where(F.col("quarter") == quarter).drop("quarter")
        datasets.draft(DATASET).append("rows", new_items).publish(
            {**run.tags, "quarter": quarter.isoformat()}
        )

    def summarize_version(version_no: int) -> DataFrame:
        version = datasets.version(DATASET, version_no)
        return version.read().agg(
            F.lit(version_no),
            F.lit(date.fromisoformat(version.tags["quarter"])),
            F.count("*"),
            F.count("item_description"),
            F.count_distinct("category_l4"),
            F.sum(F.coalesce(F.octet_length("item_description"), F.lit(0))),
            F.lit(version_no == datasets.version(DATASET).number),
        )

    schema = (
        "version_no int, quarter_start date, n_items long, n_described long, n_categories long, n_bytes long, "
        "is_default boolean"
    )
    return _union_tables(
        spark,
        [summarize_version(version_no) for version_no in range(1, len(quarters) + 1)],
        schema,
    )


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a naive Bayes model as of each quarter, then reload each version and count predictions per category.

    Items and lines are each preprocessed once, regardless of the number of versions.
    """
    run = Run.scratch(spark)
    profile = read_profile(spark, data_dir)
    items = _with_quarter(read_spread(spark, data_dir, "labelled_items"))
    term_counts = materialize(count_terms_by_category(items, profile, by=["quarter"]))

    def fit(quarter: date) -> NaiveBayes:
        return NaiveBayes.from_tallies(
            merge_counts(term_counts.where(F.col("quarter") <= quarter))
        )

    quarters = _collect_quarters(spark, data_dir)
    for quarter, classifier in zip(
        quarters, map_concurrently(spark, fit, quarters), strict=True
    ):
        tags = {**run.tags, "quarter": quarter.isoformat()}
        TextModel(profile, classifier).publish(run.workspace.models.draft(MODEL), tags)

    lines = read_spread(spark, data_dir, "scoring_items").select(
        "line_id", "item_description"
    )
    # All versions reuse this shuffle, so their per-line aggregations need no further exchange.
    documents = profile.documents(lines).repartition("line_id")

    def count_predictions(version_no: int) -> DataFrame:
        classifier = load_model(run.workspace, MODEL, version_no).classifier
        counts = (
            classifier.predict(documents)
            .groupBy("predicted")
            .count()
            .where(F.lit(classifier.n_examples > 0))
        )
        size_cols = (F.lit(classifier.vocabulary.n_rows), F.lit(classifier.n_examples))
        return counts.select(F.lit(version_no), "predicted", "count", *size_cols)

    schema = "version_no int, category_l4 string, n_lines long, n_features long, n_examples long"
    return _union_tables(
        spark,
        [count_predictions(version_no) for version_no in range(1, len(quarters) + 1)],
        schema,
    )


def _with_quarter(items: DataFrame) -> DataFrame:
    return items.withColumn("quarter", utc_period_start("added_at", "quarter"))


def _collect_quarters(spark: SparkSession, data_dir: str) -> list[date]:
    quarters = (
        _with_quarter(read_table(spark, data_dir, "labelled_items"))
        .select("quarter")
        .distinct()
    )
    return sorted(quarter for (quarter,) in quarters.collect())


def _union_tables(
    spark: SparkSession, tables: list[DataFrame], schema: str
) -> DataFrame:
    """Union the tables by position, using the column names in ``schema``."""
    return reduce(
        lambda acc, df: acc.union(df), tables, create_small_table(spark, [], schema)
    )
