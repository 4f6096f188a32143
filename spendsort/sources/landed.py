"""Parse raw files stored as rows: ``file_id, file_path, modified_at, file_encoding, file_bytes``.

Spark's file readers can't scan a binary column, so tasks decode the bytes with Python's standard codecs and
then parse them. These functions also accept a listing of files in storage, which Spark scans in splits.
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spendsort.functions.times import parse_instant
from spendsort.operators.lookup import lookup, materialize_and_measure
from spendsort.operators.steps import error_text
from spendsort.sources import records
from spendsort.sources.csv_scan import CsvScan
from spendsort.sources.listing import is_listing, list_files, visible_files

# Required CSV header names, by folder.
REQUIRED_COLUMNS = {
    "training/": ("Item_Description", "Category_L4"),
    "scoring/": ("Transaction_ID", "Item_Description"),
}

STEP_DETAILS_SCHEMA = "runId string, status string, startTimeUtc string, endTimeUtc string, error struct<error: struct<message: string>>"

_RECORDS_PER_BATCH = 10_000
# Below this many characters, the Arrow reader's startup overhead outweighs its speedup.
_MIN_ARROW_CHARS = 1 << 13


def read_files(
    spark: SparkSession, folder: str, encoding: str | None = None
) -> DataFrame:
    """Return the unparsed files under a folder, with relative paths. Content is read only when it is used.

    As usual in Spark, files whose names start with a period or an underscore are skipped.
    """
    return visible_files(spark, folder, encoding, with_bytes=True)


def poll_folder(spark: SparkSession, folder: str, polled_at: datetime) -> DataFrame:
    """List a folder's current files in the ``folder_listings`` schema, without reading their content."""
    return list_files(spark, folder).select(
        F.lit(folder).alias("folder"),
        F.lit(polled_at).alias("polled_at"),
        F.col("file_path").alias("file_name"),
        "modified_at",
        "size_bytes",
    )


def filter_by_folder(files: DataFrame, folder: str, extension: str = "") -> DataFrame:
    """Return the files whose path starts with ``folder`` and ends with ``extension``."""
    return files.where(
        F.col("file_path").startswith(folder) & F.col("file_path").endswith(extension)
    )


def get_latest_writes(files: DataFrame) -> DataFrame:
    """Return each path's latest ``file_id`` and ``modified_at`` (highest id breaks ties), and its ``n_versions``."""
    latest = F.max(F.struct("modified_at", "file_id"))
    return files.groupBy("file_path").agg(
        latest["file_id"].alias("file_id"),
        latest["modified_at"].alias("modified_at"),
        F.count("*").alias("n_versions"),
    )


def get_current_files(files: DataFrame) -> DataFrame:
    """Deduplicate files to the latest version of each path and add ``n_versions``.

    Only paths with multiple versions are joined, so file content isn't shuffled as long as they can be broadcast.
    """
    rewritten_df = get_latest_writes(files).where(F.col("n_versions") > 1)
    latest = materialize_and_measure(
        rewritten_df.select(
            "file_path", F.col("file_id").alias("_current"), "n_versions"
        )
    )
    joined_df = lookup(
        files,
        latest,
        ["file_path"],
        uses=latest.rows.withColumnRenamed("n_versions", "count"),
    )
    current_df = joined_df.where(F.coalesce("_current", "file_id") == F.col("file_id"))
    return current_df.select(
        *files.columns, F.coalesce("n_versions", F.lit(1)).alias("n_versions")
    )


def parse_csv_files(files: DataFrame, folder: str) -> DataFrame:
    """Validate and parse a folder's CSV files into one row per file (``record_no`` 0) and one per record (from 1).

    Required columns are matched by name, treating spaces as underscores, and returned with lowercase names.
    Empty fields become null. For a rejected file or record, ``problem`` holds the reason and ``fields``
    holds the raw fields. Rejected files produce no records, and empty lines are skipped.
    """
    required = REQUIRED_COLUMNS[folder]
    if is_listing(files):
        return _parse_scan(
            CsvScan.of(filter_by_folder(files, folder, ".csv")), required
        )
    schema = pa.schema(
        {
            "file_id": pa.int64(),
            "file_path": pa.string(),
            "record_no": pa.int64(),
            "problem": pa.string(),
            "fields": pa.list_(pa.string()),
            **{name.lower(): pa.string() for name in required},
        }
    )
    raw_df = filter_by_folder(files, folder, ".csv").select(
        "file_id", "file_path", "file_encoding", "file_bytes"
    )
    return raw_df.mapInArrow(
        partial(_parse_batches, required=required, schema=schema),
        from_arrow_schema(schema),
    )


def audit(parsed_df: DataFrame) -> DataFrame:
    """Return one ``verdict`` per parsed file, with record counts for valid files."""
    is_record = F.col("record_no") > 0
    is_valid = F.col("problem").isNull()
    # A rejected file has no records, so all rows of a file share one verdict.
    verdict = (
        F.when(is_record | is_valid, "ok").otherwise(F.col("problem")).alias("verdict")
    )
    count_conditions = {
        "n_records": is_record,
        "n_malformed": is_record & ~is_valid,
        "n_undescribed": is_record & is_valid & F.col("item_description").isNull(),
    }
    counts_df = parsed_df.groupBy("file_id", "file_path", verdict).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    return counts_df.withColumns(
        {
            name: F.when(F.col("verdict") == "ok", F.col(name))
            for name in count_conditions
        }
    )


def parse_step_details(files: DataFrame) -> DataFrame:
    """Parse each JSON detail file into a typed row. A valid file contains exactly one UTF-8 JSON object."""
    text = F.try_validate_utf8(F.col("file_bytes").cast("string"))
    # Spark's JSON parsers stop after the first value. To detect trailing content, wrap the text in an
    # array and check that the second element is the sentinel.
    sentinel = F.md5("file_bytes")
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    is_valid = text.rlike(r"\A\s*\{") & (
        F.try_variant_get(wrapped_json, "$[1]", "string") == sentinel
    )
    validated_df = files.select(
        "file_path",
        text.alias("text"),
        F.coalesce(is_valid, F.lit(False)).alias("is_valid"),
    )
    details_df = validated_df.withColumn(
        "details",
        F.from_json(F.when(F.col("is_valid"), F.col("text")), STEP_DETAILS_SCHEMA),
    )
    return details_df.select(
        "file_path",
        "is_valid",
        F.col("details.runId").alias("step_run_id"),
        "details.status",
        parse_instant(F.col("details.startTimeUtc")).alias("start_time"),
        parse_instant(F.col("details.endTimeUtc")).alias("end_time"),
        F.when(F.col("is_valid"), error_text(F.col("details.error"))).alias(
            "error_text"
        ),
    )


def _parse_scan(scan: CsvScan, required: Sequence[str]) -> DataFrame:
    names = F.transform("header", lambda name: F.translate(name, " ", "_"))
    indices = F.array(
        *(F.array_position(names, name).cast("int") - 1 for name in required)
    )
    scan = scan.refusing(F.when(F.array_min(indices) < 0, records.MISSING_COLUMN))
    is_valid = F.isnull("problem")
    values = (
        F.when(
            is_valid, F.nullif(F.get("fields", F.col("places")[i]), F.lit(""))
        ).alias(name.lower())
        for i, name in enumerate(required)
    )
    files = scan.file_rows()
    parsed_df = files.unionByName(
        scan.split_records(indices.alias("places")).select(*files.columns, *values),
        True,
    )
    return parsed_df.withColumn("fields", F.when(~is_valid, F.col("fields")))


def _parse_batches(
    batches: Iterable[pa.RecordBatch], required: Sequence[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Parse large, well-formed files with Arrow's CSV reader, and buffer other files' records into shared batches."""
    buffer, null_values = [], (None,) * len(required)
    for file in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        file_key = file["file_id"], file["file_path"]
        try:
            text = records.decoded(file["file_bytes"], file["file_encoding"])
            reader = records.parse_csv_records(text)
            header = next(reader, [])
            columns = _find_columns(header, required)
        except records.UnusableFileError as error:
            buffer.append((*file_key, 0, error.problem, error.header, *null_values))
            continue
        buffer.append((*file_key, 0, None, None, *null_values))

        if (table := _read_if_regular(text, len(header), columns)) is not None:
            values = {
                name.lower(): column.combine_chunks()
                for name, column in zip(required, table.columns, strict=True)
            }
            yield records.to_record_batch(
                file, {"record_no": 1 + np.arange(len(table)), **values}, schema
            )
            reader = ()
        for record_no, fields in enumerate(reader, start=1):
            if len(fields) == len(header):
                buffer.append(
                    (
                        *file_key,
                        record_no,
                        None,
                        None,
                        *[fields[column] or None for column in columns],
                    )
                )
            else:
                buffer.append(
                    (
                        *file_key,
                        record_no,
                        records.WRONG_FIELD_COUNT,
                        fields,
                        *null_values,
                    )
                )
            if len(buffer) >= _RECORDS_PER_BATCH:
                yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)
                buffer = []
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)


def _find_columns(header: list[str], required: Sequence[str]) -> list[int]:
    names = [name.replace(" ", "_") for name in header]
    if not set(required) <= set(names):
        raise records.UnusableFileError(records.MISSING_COLUMN, header)
    return [names.index(name) for name in required]


def _read_if_regular(text: str, width: int, columns: Sequence[int]) -> pa.Table | None:
    """Read ``columns`` with Arrow. Return None for a small file, a wrong field count or a bare carriage return."""
    if len(text) < _MIN_ARROW_CHARS or text.count("\r") != text.count("\r\n"):
        return None
    names = [str(column) for column in range(width)]
    convert_options = csv.ConvertOptions(
        include_columns=[names[column] for column in columns],
        column_types=dict.fromkeys(names, pa.string()),
        null_values=[""],
        strings_can_be_null=True,
    )
    reader_options = csv.ReadOptions(
        use_threads=False, column_names=names
    ), csv.ParseOptions(newlines_in_values=True)
    try:
        return csv.read_csv(
            pa.BufferReader(text.encode()), *reader_options, convert_options
        ).slice(1)
    except pa.ArrowInvalid:
        return None
