"""File ingestion and change detection queries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendsort.plans import ingestion
from spendsort.plans.reports import detect_changes
from spendsort.session import map_concurrently
from spendsort.sources import landed
from spendsort.sources.records import rejects
from spendsort.sources.tables import read_profile, read_spread, read_table
from spendsort.sources.tabular import describe_columns
from spendsort.sources.workspace import Run


def ingest_training_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the records of the current labelled CSV files as the training dataset, and read it back."""
    return _register_and_read(spark, data_dir, "training", "Tabular", "training/")


def ingest_scoring_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the records of the current transaction CSV files as the scoring dataset, and read it back."""
    return _register_and_read(spark, data_dir, "scoring", "Tabular", "scoring/")


def rejected_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current CSV files (``record_no`` 0) and records that ingestion rejects, with the reason for each."""
    files = landed.get_current_files(read_spread(spark, data_dir, "landed_files"))
    training, scoring = (
        rejects(landed.parse_csv_files(files, folder))
        for folder in landed.REQUIRED_COLUMNS
    )
    return training.union(scoring)


def register_file_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all current files without parsing them, and return each stored file's size and checksum."""
    return _register_and_read(spark, data_dir, "files", "File").select(
        "file_path",
        "file_id",
        "modified_at",
        F.octet_length("file_bytes").cast("long").alias("size_bytes"),
        F.sha2("file_bytes", 256).alias("sha256"),
        "n_versions",
    )


def register_tabular_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register three sets of CSV files as typed tables with all their columns, and describe each stored column."""
    run = Run.scratch(spark)
    current_files = landed.get_current_files(
        read_spread(spark, data_dir, "landed_files")
    )
    matrices = read_spread(spark, data_dir, "matrix_files").withColumn(
        "file_encoding", F.lit("utf8")
    )
    sources = {
        "training": (current_files, "training/"),
        "scoring": (current_files, "scoring/"),
        "matrix": (matrices, "training/"),
    }

    def register_and_describe(name: str) -> DataFrame:
        ingestion.register_table(
            run, name, landed.filter_by_folder(*sources[name], ".csv")
        )
        df = ingestion.read_registered_table(run.workspace.datasets.version(name))
        return describe_columns(df).select(F.lit(name).alias("dataset"), "*")

    return reduce(
        DataFrame.union, map_concurrently(spark, register_and_describe, sources)
    )


def audit_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the encoding, header and records of every landed CSV file, including superseded versions."""
    files = read_spread(spark, data_dir, "landed_files")
    training, scoring = (
        landed.audit(landed.parse_csv_files(files, folder))
        for folder in landed.REQUIRED_COLUMNS
    )
    return training.union(scoring)


def ingest_step_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the current JSON detail files of step runs into a typed table, flagging invalid files."""
    files = landed.filter_by_folder(
        read_table(spark, data_dir, "landed_files"), "steps/", ".json"
    )
    return landed.parse_step_details(landed.get_current_files(files))


def files_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw CSV files to a saved model and predictions; read the predictions back."""
    files = read_spread(spark, data_dir, "landed_files")
    return ingestion.files_to_predictions(
        Run.scratch(spark), files, read_profile(spark, data_dir)
    ).read()


def changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files added or modified at each poll of a watched folder; these changes require a rerun."""
    return detect_changes(
        Run.scratch(spark), read_table(spark, data_dir, "folder_listings")
    )


def _register_and_read(
    spark: SparkSession, data_dir: str, name: str, kind: str, folder: str = ""
) -> DataFrame:
    run = Run.scratch(spark)
    ingestion.register_dataset(
        run, name, read_spread(spark, data_dir, "landed_files"), kind, folder
    )
    return run.workspace.datasets.version(name).read()
