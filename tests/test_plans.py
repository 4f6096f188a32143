"""Tests for physical plans and other properties that only matter on a cluster."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendsort.operators.documents import TextProfile, term_counts
from spendsort.operators.matrix import build_count_matrix
from spendsort.operators.vocabulary import fit_vocabulary
from spendsort.plans.scoring import predict_batches, predict_lines
from spendsort.plans.training import fit_naive_bayes
from spendsort.queries import files, matrices, runs
from spendsort.session import materialize, shared_folder, repartition_small_scan
from spendsort.sources.landed import get_current_files
from spendsort.sources.tables import read_table
from spendsort.sources.workspace import Workspace
from tests.support import physical_plan, settings


@pytest.mark.parametrize(
    "query",
    [
        files.changed_files,
        matrices.count_vectors,
        matrices.row_index,
        runs.model_lineage,
        runs.number_steps,
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(spark, odd_dir, query):
    plan = physical_plan(query(spark, odd_dir))
    assert not [
        pattern
        for pattern in ("SinglePartition", "Cartesian", "NestedLoop", "Python")
        if pattern in plan
    ]


def test_counting_and_vectorizing_clean_text_once_without_shuffle(spark, odd_dir):
    documents = TextProfile.of("whitespace", ["the"]).documents(
        read_table(spark, odd_dir, "labelled_items")
    )
    for df in (
        term_counts(documents),
        build_count_matrix(documents, fit_vocabulary(documents), keep_empty=False),
    ):
        plan = physical_plan(df)
        assert "Exchange" not in plan
        assert plan.count("lower(") == 1


def test_scoring_cleans_text_once_without_shuffle_when_model_fits_in_memory(
    spark, odd_dir
):
    profile = TextProfile.of("whitespace", ["the"])
    items = read_table(spark, odd_dir, "scoring_items")
    model = fit_naive_bayes(read_table(spark, odd_dir, "labelled_items"), profile)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        line_plan = physical_plan(predict_lines(model, items))
        batch_plan = physical_plan(predict_batches(model, items))
    assert (
        "Exchange" not in line_plan
        and "_all_weights" not in line_plan
        and line_plan.count("lower(") == 1
    )
    # Batch scoring reuses the terms materialized during counting.
    assert "Exchange hash" not in batch_plan and "lower(" not in batch_plan


def test_file_contents_are_not_shuffled(spark, odd_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange hash" not in physical_plan(
            get_current_files(read_table(spark, odd_dir, "landed_files"))
        )


@pytest.mark.usefixtures("without_broadcasts")
def test_hot_term_detection_does_not_scan_documents(spark, odd_dir):
    documents = TextProfile.of("whitespace", []).documents(
        read_table(spark, odd_dir, "labelled_items")
    )
    build_count_matrix(
        documents.where(F.raise_error("read too early").isNull()),
        fit_vocabulary(documents),
    )


def test_step_failure_summary_applies_window_group_limit_before_shuffle(spark, odd_dir):
    plan = physical_plan(runs.step_failure_summary(spark, odd_dir))
    assert [
        line
        for line in plan.splitlines()
        if "WindowGroupLimit" in line and line.endswith("Partial")
    ]


def test_file_filters_are_pushed_down_and_contents_are_read_once(spark, odd_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(files.ingest_step_details(spark, odd_dir))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert all("StringStartsWith(file_path,steps/)" in scan for scan in scans)
    assert sum("file_bytes" in scan for scan in scans) == 1


@pytest.mark.parametrize(
    ("rows_per_group", "is_shuffled"), [(100_000, True), (1_000, False)]
)
def test_scan_is_repartitioned_only_if_cores_would_be_idle(
    spark, tmp_path, rows_per_group, is_shuffled
):
    pq.write_table(
        pa.table({"id": range(100_000)}),
        tmp_path / "ids.parquet",
        row_group_size=rows_per_group,
    )
    with settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        df = repartition_small_scan(
            spark.read.parquet(str(tmp_path / "ids.parquet")), "id"
        )
        assert ("Exchange" in physical_plan(df)) == is_shuffled
        assert (
            df.select(F.spark_partition_id()).distinct().count()
            >= spark.sparkContext.defaultParallelism
        )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoint_file = (
        materialize(spark.range(3))
        ._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get()
    )
    assert checkpoint_dir in checkpoint_file and Workspace.scratch(
        spark
    ).root.startswith(checkpoint_dir)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
