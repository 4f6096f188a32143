"""Union CSV files with arbitrary columns by name into one typed table.

Records are read in two passes: one to infer the schema and one to cast the values. Only one row
per column is collected to the driver, which is the minimum needed to declare the schema.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from spendsort.functions.arrays import string_array
from spendsort.operators.lookup import create_small_table
from spendsort.session import materialize
from spendsort.sources import records
from spendsort.sources.csv_scan import CsvScan
from spendsort.sources.listing import is_listing

# Ordered from narrowest to widest. Numbers with a leading zero stay strings, as they are likely IDs.
_TYPES = (pa.int64(), pa.float64(), pa.string())
_INTEGER = r"-?(0|[1-9][0-9]{0,17})"
_PATTERNS = rf"\A{_INTEGER}\z", rf"\A{_INTEGER}\.[0-9]+\z"
_IS_INTEGER, _IS_NUMBER = (
    re.compile(pattern).fullmatch for pattern in (_INTEGER, rf"{_INTEGER}(\.[0-9]+)?")
)
_NULL_TYPE_INDEX = -1


@dataclass(frozen=True)
class CsvTable:
    """Parsed CSV data: column ``types`` in order of first appearance, valid ``rows`` and ``rejects``.

    ``rows`` contains ``file_path`` and ``record_no``, followed by all data columns. Empty or missing values are null.
    """

    types: Mapping[str, pa.DataType]
    rows: DataFrame
    rejects: DataFrame

    @classmethod
    def read(cls, files: DataFrame, infer_types: bool = True) -> "CsvTable":
        """Read CSV files, inferring each column as the narrowest of long, double and string that fits all its values.

        Columns with no values are strings. Files that can't be decoded, lack a header or have duplicate
        column names are rejected, as are records whose field count differs from the header's.
        """
        return (cls._of_listing if is_listing(files) else cls._of_bytes)(
            files, infer_types
        )

    @classmethod
    def _of_listing(cls, files: DataFrame, infer_types: bool) -> "CsvTable":
        scan = CsvScan.of(files).with_distinct_names()
        headers = scan.file_rows()
        parsed = scan.split_records()
        names = F.posexplode("fields").alias("pos", "name")
        columns = records.filter_valid_files(headers).select(
            "file_id", "file_path", names
        )
        if infer_types:
            value = F.col("col")
            type_index = (
                F.when(value.rlike(_PATTERNS[0]), 0)
                .when(value.rlike(_PATTERNS[1]), 1)
                .otherwise(2)
            )
            values = (
                parsed.where(F.isnull("problem"))
                .select("file_id", F.posexplode_outer("fields"))
                .where(value != "")
            )
            inferred_types = values.groupBy("file_id", "pos").agg(
                F.max(type_index).alias("type_no")
            )
            columns = columns.join(inferred_types, ["file_id", "pos"], "left").fillna(
                _NULL_TYPE_INDEX
            )
        types = _resolve_column_types(columns, infer_types)

        positions = F.transform(
            string_array(types),
            lambda name: F.array_position("header", name).cast("int") - 1,
        )
        values = (
            f"CAST(nullif(get(fields, places[{index}]), '') AS {from_arrow_type(dtype).simpleString()})"
            for index, dtype in enumerate(types.values())
        )
        valid_records = scan.split_records(positions.alias("places")).where(
            F.isnull("problem")
        )
        rows = valid_records.selectExpr("file_path", "record_no", *values).toDF(
            "file_path", "record_no", *types
        )
        return cls(types, rows, records.rejects(headers).union(records.rejects(parsed)))

    @classmethod
    def _of_bytes(cls, files: DataFrame, infer_types: bool) -> "CsvTable":
        files = files.select("file_id", "file_path", "file_encoding", "file_bytes")
        inspected = materialize(
            records.parse_files(
                files, _inspect_file, {"type_nos": pa.list_(pa.int64())}
            )
        )
        exploded = records.filter_valid_files(inspected).select(
            "file_path", F.posexplode(F.arrays_zip("fields", "type_nos"))
        )
        columns = exploded.select("file_path", "pos", "col.*").toDF(
            "file_path", "pos", "name", "type_no"
        )
        types = _resolve_column_types(columns, infer_types)

        # Return each record as one list per type, since every Arrow column adds per-batch overhead in Python and the JVM.
        names_by_type = {
            dtype: [name for name in types if types[name] == dtype]
            for dtype in dict.fromkeys(types.values())
        }
        list_types = {f"{dtype}_values": pa.list_(dtype) for dtype in names_by_type}
        converted = records.parse_files(
            files, lambda file: _convert_file(file, names_by_type), list_types
        )
        exprs = {
            name: f"get({dtype}_values, {i})"
            for dtype, names in names_by_type.items()
            for i, name in enumerate(names)
        }
        rows = records.filter_valid_records(converted).selectExpr(
            "file_path", "record_no", *map(exprs.get, types)
        )
        rows = rows.toDF("file_path", "record_no", *types)
        return cls(types, rows, records.rejects(inspected))


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile each numeric or string column: type, row count, non-null count and sum of values or byte lengths."""
    names, types = ([column[i] for column in df.dtypes] for i in range(2))
    amount_exprs = (
        f"octet_length(c{i})" if dtype == "string" else f"c{i}"
        for i, dtype in enumerate(types)
    )
    amounts = df.toDF(*(f"c{i}" for i in range(len(names)))).selectExpr(
        f"CAST(array({', '.join(amount_exprs)}) AS array<double>) AS amounts",
        "1 AS is_row",
    )
    placeholder_row = create_small_table(
        df.sparkSession, [([None] * len(names), 0)], "amounts array<double>, is_row int"
    )
    # Whole-stage codegen only fuses the explode and aggregation for narrow rows, so the array is built first.
    # A non-outer explode would evaluate the array a second time to filter out empty ones.
    cells = amounts.union(placeholder_row).select(
        F.posexplode_outer("amounts").alias("place", "amount"), "is_row"
    )
    by_column = cells.where(F.col("place").isNotNull()).groupBy("place")
    return by_column.agg(
        string_array(names)[F.col("place")].alias("column_name"),
        string_array(types)[F.col("place")].alias("column_type"),
        F.sum("is_row").alias("n_rows"),
        F.count("amount").alias("n_filled"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total"),
    ).drop("place")


def _resolve_column_types(
    columns: DataFrame, infer_types: bool
) -> dict[str, pa.DataType]:
    """Resolve each column to its widest type, based on its ``type_no`` in each file."""
    type_index = F.max("type_no") if infer_types else F.lit(_NULL_TYPE_INDEX)
    merged_columns = (
        columns.groupBy("name")
        .agg(type_index, F.min(F.struct("file_path", "pos")))
        .collect()
    )
    return {
        name: _TYPES[widest_index]
        for name, widest_index, _ in sorted(
            merged_columns, key=lambda column: column[2]
        )
    }


def _open(file: Mapping) -> tuple[list[str], Iterator[list[str]]]:
    reader = records.parse_csv_records(
        records.decoded(file["file_bytes"], file["file_encoding"])
    )
    return records.validate_header(next(reader, [])), reader


def _inspect_file(file: Mapping) -> Iterator[Mapping]:
    header, reader = _open(file)
    n_columns = len(header)
    numbered_records = enumerate(reader, start=1)
    type_indices = [_NULL_TYPE_INDEX] * n_columns
    while chunk := dict(
        islice(numbered_records, records.FIELDS_PER_CHUNK // n_columns + 1)
    ):
        malformed = {
            record_no: fields
            for record_no, fields in chunk.items()
            if len(fields) != n_columns
        }
        errors = [records.WRONG_FIELD_COUNT] * len(malformed)
        yield {
            "record_no": list(malformed),
            "problem": errors,
            "fields": list(malformed.values()),
        }
        columns = zip(
            *(fields for fields in chunk.values() if len(fields) == n_columns),
            strict=True,
        )
        for pos, values in enumerate(columns):
            type_indices[pos] = max(type_indices[pos], _infer_type_index(values))
    yield {"record_no": [0], "fields": [header], "type_nos": [type_indices]}


def _infer_type_index(values: Iterable[str]) -> int:
    """Return the index of the narrowest type that fits all values, stopping at the first non-numeric value."""
    if not (non_empty := set(values) - {""}):
        return _NULL_TYPE_INDEX
    return (
        0
        if all(map(_IS_INTEGER, non_empty))
        else 1 if all(map(_IS_NUMBER, non_empty)) else 2
    )


def _convert_file(
    file: Mapping, names_by_type: Mapping[pa.DataType, list[str]]
) -> Iterator[Mapping]:
    """Yield batches of valid records, each record holding one list of values per type in ``names_by_type``."""
    header, reader = _open(file)
    position_by_name = {name: pos for pos, name in enumerate(header)}
    positions = {
        dtype: np.array([position_by_name.get(name, -1) for name in names])
        for dtype, names in names_by_type.items()
    }
    # Size batches by the merged schema, which may have far more columns than this file.
    batch_size = records.FIELDS_PER_CHUNK // sum(map(len, names_by_type.values())) + 1
    for chunk, _ in records.chunk_records(reader, len(header)):
        for start in range(0, len(chunk.numbers), batch_size):
            values = chunk.fields.slice(start, batch_size).flatten()
            lists = {
                f"{dtype}_values": _group_values_by_record(
                    values, len(header), positions[dtype], dtype
                )
                for dtype in names_by_type
            }
            yield {"record_no": chunk.numbers[start : start + batch_size], **lists}


def _group_values_by_record(
    values: pa.Array, n_columns: int, positions: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    """Return a typed list of the fields at ``positions`` for each record of ``n_columns`` consecutive values.

    Empty strings and position -1 produce null.
    """
    indices = np.arange(0, len(values), n_columns)[:, None] + positions
    is_null = (pc.binary_length(values).to_numpy() == 0)[indices] | (positions < 0)
    typed_values = values.take(pa.array(indices.ravel(), mask=is_null.ravel())).cast(
        dtype
    )
    return pa.ListArray.from_arrays(
        np.arange(0, indices.size + 1, len(positions)), typed_values
    )
