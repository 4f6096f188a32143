"""Tests that wide tables are converted and profiled without per-column processing."""

import re

import pyarrow as pa
import pytest

from spendsort.operators.lookup import create_small_table
from spendsort.sources import records
from spendsort.sources.tabular import CsvTable, describe_columns
from tests.support import assert_same_rows, physical_plan, settings


def read(spark, *texts):
    files = [
        (file_id, f"{file_id}.csv", "utf8", text.encode())
        for file_id, text in enumerate(texts)
    ]
    schema = "file_id long, file_path string, file_encoding string, file_bytes binary"
    return CsvTable.read(create_small_table(spark, files, schema))


def describe_data_columns(table):
    return describe_columns(table.rows.drop("file_path", "record_no"))


def make_wide_csv(n_columns):
    return (
        ",".join(f"c{n}" for n in range(n_columns))
        + "\n"
        + ",".join(map(str, range(n_columns)))
        + "\n"
    )


def test_map_in_arrow_outputs_narrow_schema(spark):
    table = read(spark, make_wide_csv(150))
    (map_in_arrow_line,) = (
        line for line in physical_plan(table.rows).splitlines() if "MapInArrow" in line
    )
    assert "more fields" not in map_in_arrow_line
    assert_same_rows(table.rows, [("0.csv", 1, *range(150))])


def test_explode_and_partial_sum_share_one_codegen_stage(spark):
    table = read(spark, make_wide_csv(150))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = physical_plan(describe_data_columns(table))
    assert re.search(
        r"\*\((\d+)\) HashAggregate.*partial_sum.*\n(.*\*\(\1\) .*\n)*.*\*\(\1\) Generate",
        plan,
    )
    assert plan.count("cast(array(") == 1


def test_handles_empty_missing_duplicate_and_malformed_values(spark):
    # Synthetic data, including an empty file, a duplicate column name and records with the wrong field count.
    csv_with_duplicates = 'n,x,id,none\n1,2,007,\n1,2,007,\n\n,-0.5,"é,\n",\n9\n'
    table = read(
        spark,
        csv_with_duplicates,
        "id,n\n,-3\n1,2,3\n",
        "",
        "n,n\na,b\n",
        "late\n",
        'm\n"4\n"\n',
    )
    assert list(table.types) == ["n", "x", "id", "none", "late", "m"]
    duplicate_row = (1, 2.0, "007", None, None, None)
    nulls = (None,) * 5
    expected = [
        ("0.csv", 1, *duplicate_row),
        ("0.csv", 2, *duplicate_row),
        ("0.csv", 3, None, -0.5, "é,\n", None, None, None),
    ]
    assert_same_rows(
        table.rows, [*expected, ("1.csv", 1, -3, *nulls), ("5.csv", 1, *nulls, "4\n")]
    )
    field_count_rejects = [
        (0, 4, records.WRONG_FIELD_COUNT, ["9"]),
        (1, 2, records.WRONG_FIELD_COUNT, ["1", "2", "3"]),
    ]
    header_rejects = [
        (2, 0, records.NO_HEADER, []),
        (3, 0, records.REPEATED_COLUMN, ["n", "n"]),
    ]
    assert_same_rows(
        table.rejects.drop("file_path"), field_count_rejects + header_rejects
    )
    numeric_stats = [("n", "bigint", 5, 3, -1.0), ("x", "double", 5, 3, 3.5)]
    string_stats = [("id", 3, 10.0), ("none", 0, 0.0), ("late", 0, 0.0), ("m", 1, 2.0)]
    assert_same_rows(
        describe_data_columns(table),
        numeric_stats + [(name, "string", 5, *stats) for name, *stats in string_stats],
    )


@pytest.mark.parametrize(
    ("text", "expected"), [("", []), ("a\n", [("a", "string", 0, 0, 0.0)])]
)
def test_describes_tables_without_columns_or_records(spark, text, expected):
    assert_same_rows(describe_data_columns(read(spark, text)), expected)


def test_inferred_types_and_record_numbers_are_consistent_across_chunks(spark):
    n_records = records.FIELDS_PER_CHUNK // 2 + 10
    multi_chunk_csv = (
        "no,amount\n"
        + "".join(f"{record_no},1\n" for record_no in range(1, n_records))
        + f"{n_records},0.5\nshort\n"
    )
    table = read(spark, multi_chunk_csv, make_wide_csv(3))
    assert (table.types["no"], table.types["amount"]) == (pa.int64(), pa.float64())
    assert table.rows.where("no = record_no").count() == n_records
    assert [row.record_no for row in table.rejects.collect()] == [n_records + 1]
