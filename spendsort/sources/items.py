"""Read labelled items and transaction lines from a user-supplied CSV or Parquet file or folder."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendsort.functions.arrays import string_array
from spendsort.session import materialize, repartition_small_scan
from spendsort.sources.csv_scan import CsvScan, split_fields
from spendsort.sources.delimited import CSV_FILES, DEFAULT_ENCODING
from spendsort.sources.filesystem import FileSystem
from spendsort.sources.listing import visible_files
from spendsort.sources.records import (
    MISSING_COLUMN,
    NO_HEADER,
    REPEATED_COLUMN,
    WRONG_FIELD_COUNT,
)
from spendsort.sources.workspace import Run

logger = logging.getLogger(__name__)

# Quarantine dataset. Each run that rejects records publishes a new version.
REJECTED_RECORDS = "rejected_records"

_ITEM_COLUMNS = ("item_id", "item_description", "category_l4")
_LINE_COLUMNS = ("line_id", "run_id", "transaction_id", "item_description")
_PARQUET_FILES = "*.parquet"
_TOP_LEVEL_CSV_PATTERN = r"\A[^/]*\.(csv|CSV|csv\.gz)\z"
_MAX_FILES_IN_ERROR = 5


class UnreadableInputError(ValueError):
    """Raised when some input files are unreadable, so that a run doesn't train on or score partial input."""


def read_items(run: Run, path: str, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Rows with ``Item Description`` and ``Category L4``, given an ``item_id`` if they have none."""
    return _read_input(run, path, encoding, _ITEM_COLUMNS)


def read_lines(run: Run, path: str, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Rows with ``Transaction ID`` and ``Item Description``, given a ``line_id`` if they have none.

    Unless they name their own runs, they form one batch under this run's id.
    """
    lines_df = _read_input(run, path, encoding, _LINE_COLUMNS)
    return (
        lines_df
        if "run_id" in lines_df.columns
        else lines_df.withColumn("run_id", F.lit(run.id))
    )


def with_key(df: DataFrame, key_column: str) -> DataFrame:
    """Add a unique surrogate key if ``key_column`` is missing, and repartition small scans by the key."""
    if key_column not in df.columns:
        # Materialize the generated ids immediately so that a task retry can't change them.
        df = materialize(df.withColumn(key_column, F.monotonically_increasing_id()))
    return repartition_small_scan(df, key_column)


def _read_input(
    run: Run, path: str, encoding: str, expected_columns: tuple[str, ...]
) -> DataFrame:
    """Read a file, or only the CSV and Parquet files in a folder, keeping the columns common to both formats.

    Column names are lowercased, with spaces replaced by underscores. The first of ``expected_columns`` is the key.
    """
    spark, key_column, dfs = run.workspace.spark, expected_columns[0], []
    filesystem = FileSystem(spark, path)
    if filesystem.holds(path, _PARQUET_FILES):
        dfs.append(spark.read.option("pathGlobFilter", _PARQUET_FILES).parquet(path))
    elif path.endswith(".parquet"):
        dfs.append(spark.read.parquet(path))
    if filesystem.holds(path, CSV_FILES) or (filesystem.is_file(path) and not dfs):
        listing_df = visible_files(spark, path, encoding)
        listing_df = (
            listing_df
            if filesystem.is_file(path)
            else listing_df.where(F.col("file_path").rlike(_TOP_LEVEL_CSV_PATTERN))
        )
        records_df = _select_csv_records(run, CsvScan.of(listing_df), expected_columns)
        if not dfs and key_column not in records_df.columns:
            return repartition_small_scan(
                records_df.withColumnRenamed("position", key_column), key_column
            )
        dfs.append(records_df.drop("position"))
    if not dfs:
        raise FileNotFoundError(f"{path} holds no .csv or .parquet file.")

    dfs = [
        df.toDF(*(name.lower().replace(" ", "_") for name in df.columns)) for df in dfs
    ]
    common_columns = set.intersection(*(set(df.columns) for df in dfs))
    return with_key(
        reduce(
            DataFrame.unionByName,
            (df.drop(*(set(df.columns) - common_columns)) for df in dfs),
        ),
        key_column,
    )


def _select_csv_records(
    run: Run, scan: CsvScan, expected_columns: tuple[str, ...]
) -> DataFrame:
    """Select the ``expected_columns`` present in the files, in any header order. Empty fields become null.

    ``position`` numbers the records across files in path order. It is deterministic on any cluster, so
    splits derived from it are reproducible. Malformed records are quarantined with a rejection reason.
    """
    scan = scan.refusing(F.when(F.size("header") == 0, NO_HEADER))
    names = _resolve_common_columns(scan, expected_columns)
    indices = F.transform(
        string_array(names),
        lambda name: F.array_position(_normalize_header(), name).cast("int") - 1,
    )
    records_df = scan.positioned().records(indices.alias("places"), "n_earlier")
    parsed_df = records_df.withColumn("fields", split_fields(F.col("text")))

    is_valid = F.size("fields") == F.col("width")
    fields = (F.get("fields", F.col("places")[i]) for i in range(len(names)))
    values = (
        F.nullif(field, F.lit("")).alias(name)
        for field, name in zip(fields, names, strict=True)
    )
    malformed_record = F.when(
        ~is_valid, F.struct("file_path", "record_no", F.col("text").alias("record"))
    ).alias("misfit")
    flagged_df = materialize(
        parsed_df.select(
            (F.col("n_earlier") + F.col("record_no")).alias("position"),
            *values,
            malformed_record,
        )
    )

    rejected_df = flagged_df.where(F.isnotnull("misfit")).select(
        "misfit.*", F.lit(WRONG_FIELD_COUNT).alias("problem")
    )
    if n_rejected := rejected_df.count():
        version = (
            run.workspace.datasets.draft(REJECTED_RECORDS)
            .write("rows", rejected_df)
            .publish(run.tags)
        )
        logger.warning(
            "%d malformed records were set aside in %s.", n_rejected, version.paths()[0]
        )
    return flagged_df.where(F.isnull("misfit")).drop("misfit")


def _resolve_common_columns(
    scan: CsvScan, expected_columns: tuple[str, ...]
) -> list[str]:
    """Return the ``expected_columns`` found in any header. Every non-blank file must contain each exactly once."""
    files_df = scan.files.rows.where(~F.col("problem").eqNullSafe(NO_HEADER))
    files_df = files_df.withColumn(
        "names",
        F.filter(_normalize_header(), lambda name: name.isin(*expected_columns)),
    )
    found_columns = {
        name for (name,) in files_df.select(F.explode("names")).distinct().collect()
    }

    n_distinct = F.size(F.array_distinct("names"))
    header_problem = F.when(n_distinct < F.size("names"), REPEATED_COLUMN).when(
        n_distinct < max(len(found_columns), 1), MISSING_COLUMN
    )
    invalid_df = (
        files_df.select("file_path", F.coalesce("problem", header_problem))
        .dropna()
        .orderBy("file_path")
    )
    if errors := invalid_df.take(_MAX_FILES_IN_ERROR):
        raise UnreadableInputError(
            "Can't read " + ", ".join(f"{path} ({problem})" for path, problem in errors)
        )
    return [
        name for name in expected_columns if name in found_columns or not found_columns
    ]


def _normalize_header() -> Column:
    return F.transform("header", lambda name: F.translate(F.lower(name), " ", "_"))
