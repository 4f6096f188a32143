"""Parse input files into records inside a task, and define the rejection reasons.

A *parsed* table has one row per file, with ``record_no`` 0, and one per record, numbered from 1. Every row has
``file_id`` and ``file_path``. For rejected rows, ``problem`` holds the reason and ``fields`` holds the raw fields.
"""

import csv
import io
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spendsort.sources.delimited import DEFAULT_ENCODING, ENCODINGS

UNKNOWN_ENCODING, UNDECODABLE, NO_HEADER = (
    "unknown_encoding",
    "undecodable",
    "no_header",
)
MISSING_COLUMN, REPEATED_COLUMN = "missing_column", "repeated_column"
WRONG_FIELD_COUNT, BAD_COUNT = "wrong_field_count", "bad_count"

FIELDS_TYPE = pa.list_(pa.string())
FIELDS_PER_CHUNK = 1 << 19

_MAX_FIELD_SIZE = 2**31 - 1
# Python's CSV reader treats a bare carriage return as a line ending. During parsing, replace it with
# a lone surrogate, which can't occur in decoded text.
_BARE_CR_PLACEHOLDER = "\ud800"


class UnusableFileError(Exception):
    """Raised to reject an entire file, with the reason in ``problem``."""

    def __init__(self, problem: str, header: list[str] | None = None):
        super().__init__(problem)
        self.problem, self.header = problem, header


class Chunk(NamedTuple):
    """A batch of records in file order: their record ``numbers`` and parsed ``fields``."""

    numbers: np.ndarray
    fields: pa.Array

    def where(self, mask: np.ndarray) -> "Chunk":
        return Chunk(self.numbers[mask], self.fields.filter(mask))

    def rejected(self, problem: str) -> dict:
        return {
            "record_no": self.numbers,
            "problem": [problem] * len(self.numbers),
            "fields": self.fields,
        }


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records of a parsed table."""
    return parsed_df.where(F.col("problem").isNull() & (F.col("record_no") > 0)).drop(
        "problem", "fields"
    )


def filter_valid_files(parsed_df: DataFrame) -> DataFrame:
    """Return the file-level rows for the valid files in a parsed table."""
    return parsed_df.where(F.col("problem").isNull() & (F.col("record_no") == 0))


def rejects(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected files and records of a parsed table, with their rejection reasons."""
    return parsed_df.where(F.col("problem").isNotNull()).select(
        "file_id", "file_path", "record_no", "problem", "fields"
    )


def parse_files(
    files_df: DataFrame,
    parser: Callable[[dict], Iterable[Mapping]],
    extra_columns: Mapping[str, pa.DataType],
) -> DataFrame:
    """Build a parsed table with ``extra_columns`` by applying ``parser`` to each file.

    ``parser`` yields mappings from column name to array. Omitted columns are filled with nulls.
    """
    schema = build_parsed_schema(extra_columns)

    def parse_or_reject(file: dict) -> Iterator[Mapping]:
        try:
            yield from parser(file)
        except UnusableFileError as error:
            yield {
                "record_no": [0],
                "problem": [error.problem],
                "fields": [error.header],
            }

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            yield from (
                to_record_batch(file, arrays, schema)
                for arrays in parse_or_reject(file)
                if len(arrays["record_no"])
            )

    return files_df.mapInArrow(parse_batches, from_arrow_schema(schema))


def build_parsed_schema(extra_columns: Mapping[str, pa.DataType]) -> pa.Schema:
    key_columns = {
        "file_id": pa.int64(),
        "file_path": pa.string(),
        "record_no": pa.int64(),
    }
    return pa.schema(
        {**key_columns, "problem": pa.string(), "fields": FIELDS_TYPE, **extra_columns}
    )


def to_record_batch(
    file: Mapping, arrays: Mapping, schema: pa.Schema
) -> pa.RecordBatch:
    n_rows = len(arrays["record_no"])
    provided = {
        name: pa.repeat(file[name], n_rows) for name in ("file_id", "file_path")
    } | dict(arrays)
    columns = [
        provided[field.name] if field.name in provided else pa.nulls(n_rows, field.type)
        for field in schema
    ]
    return pa.record_batch(columns, schema=schema)


def decoded(content: bytes, encoding: str | None) -> str:
    """Decode a file's content and strip the byte-order mark."""
    codec = ENCODINGS.get(DEFAULT_ENCODING if encoding is None else encoding)
    if codec is None:
        raise UnusableFileError(UNKNOWN_ENCODING)
    try:
        return content.decode(codec).removeprefix("\ufeff")
    except UnicodeDecodeError as error:
        raise UnusableFileError(UNDECODABLE) from error


def parse_csv_records(lines: str | Iterable[str]) -> Iterator[list[str]]:
    """Yield the fields of each RFC 4180 record. Lines end in LF or CRLF, and empty lines are skipped."""
    csv.field_size_limit(_MAX_FIELD_SIZE)
    is_masked = False

    def mask_bare_cr(line: str) -> str:
        nonlocal is_masked
        is_masked = True
        return line.replace("\r", _BARE_CR_PLACEHOLDER).replace(
            _BARE_CR_PLACEHOLDER + "\n", "\r\n"
        )

    lines = io.StringIO(lines, newline="\n") if isinstance(lines, str) else lines
    for fields in csv.reader(
        mask_bare_cr(line) if "\r" in line.removesuffix("\r\n") else line
        for line in lines
    ):
        if fields:
            yield (
                [field.replace(_BARE_CR_PLACEHOLDER, "\r") for field in fields]
                if is_masked
                else fields
            )


def validate_header(header: list[str]) -> list[str]:
    """Return the header, raising ``UnusableFileError`` if it is empty or has duplicate column names."""
    if not header or len(set(header)) < len(header):
        raise UnusableFileError(REPEATED_COLUMN if header else NO_HEADER, header)
    return header


def chunk_records(
    records: Iterator[list[str]], n_fields: int
) -> Iterator[tuple[Chunk, Chunk]]:
    """Yield size-limited ``(valid, malformed)`` chunk pairs. Valid records have exactly ``n_fields`` fields."""
    first_record_no = 1
    while batch := list(islice(records, FIELDS_PER_CHUNK // n_fields + 1)):
        chunk = Chunk(
            first_record_no + np.arange(len(batch)), pa.array(batch, FIELDS_TYPE)
        )
        is_valid = chunk.fields.value_lengths().to_numpy() == n_fields
        yield chunk.where(is_valid), chunk.where(~is_valid)
        first_record_no += len(batch)
