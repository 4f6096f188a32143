"""Test that a run's CSV input is read in splits, matched by column name and numbered consistently on any cluster."""

import csv
import gzip
import math

import pytest

from spendsort.sources import csv_scan
from spendsort.sources.items import (
    REJECTED_RECORDS,
    UnreadableInputError,
    read_items,
    read_lines,
)
from tests.support import assert_same_rows, settings

ITEM_COLUMNS = ["item_id", "item_description", "category_l4"]


@pytest.mark.parametrize("split_bytes", [1_500, 128 << 20])
def test_multiline_record_numbering_is_independent_of_split_size(
    spark, run, tmp_path, monkeypatch, split_bytes
):
    original_read_lines = csv_scan.read_lines
    scans = []

    def spy_read_lines(files):
        scans.append(original_read_lines(files))
        return scans[-1]

    monkeypatch.setattr(csv_scan, "read_lines", spy_read_lines)
    rows = [
        (f'bolt {n},\n"zinc"\n' * (n % 4), f"class {n % 3}", "stray")[
            : 2 + (n % 97 == 0)
        ]
        for n in range(1, 401)
    ]
    with open(tmp_path / "items.txt", "w", newline="") as file:
        csv.writer(file).writerows([("Item Description", "Category L4"), *rows])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        items_df = read_items(run, str(tmp_path / "items.txt"))
        assert scans[0].rdd.getNumPartitions() == math.ceil(
            (tmp_path / "items.txt").stat().st_size / split_bytes
        )

    expected = [
        (record_no, row[0] or None, row[1])
        for record_no, row in enumerate(rows, 1)
        if len(row) == 2
    ]
    assert_same_rows(items_df.select(ITEM_COLUMNS), expected)
    rejects_df = run.workspace.datasets.version(REJECTED_RECORDS).read()
    assert_same_rows(
        rejects_df.select("file_path", "record_no"),
        [("items.txt", n) for n in (97, 194, 291, 388)],
    )


def test_files_are_matched_by_column_name_and_numbered_by_path(run, tmp_path):
    (tmp_path / "in" / "old").mkdir(parents=True)
    contents = {
        "a.csv": "Item Description,Category L4\nbolt,Fasteners\nbolt,Fasteners\n".encode(
            "cp1252"
        ),
        "b.csv": b"\n",
        "c.CSV": b"Item_Description,Category_L4\n",
        "d.csv.gz": gzip.compress(
            "CATEGORY_L4,Site,Item_Description\r\nCafé,north,5€ cups\r\n".encode(
                "cp1252"
            )
        ),
        "old/e.csv": b"Item Description,Category L4\nnut,Fasteners\n",
    }
    for name, content in contents.items():
        (tmp_path / "in" / name).write_bytes(content)
    expected = [
        (1, "bolt", "Fasteners"),
        (2, "bolt", "Fasteners"),
        (3, "5€ cups", "Café"),
    ]
    assert_same_rows(
        read_items(run, str(tmp_path / "in"), "windows1252").select(ITEM_COLUMNS),
        expected,
    )


def test_read_lines_preserves_source_keys_and_run_ids(run, tmp_path):
    (tmp_path / "in.csv").write_text(
        "Run ID,Line ID,Transaction ID,Item Description\nr,70,007,pen\n", "utf-16"
    )
    assert_same_rows(
        read_lines(run, str(tmp_path / "in.csv"), "utf16"), [("70", "r", "007", "pen")]
    )


def test_empty_file_returns_no_lines(run, tmp_path):
    (tmp_path / "in.csv").touch()
    assert (
        read_lines(run, str(tmp_path / "in.csv"))
        .select("line_id", "item_description")
        .collect()
        == []
    )


# The corrupted bytes are synthetic test data.
@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (b"Transaction ID,Item Description\n2,caf\xe9\n", "undecodable"),
        (b"Item Description\nnut\n", "missing_column"),
        (
            b"Transaction ID,Item Description,item_description\n2,nut,pen\n",
            "repeated_column",
        ),
    ],
)
def test_invalid_file_raises_error_with_file_name(run, tmp_path, content, problem):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("Transaction ID,Item Description\n1,bolt\n")
    (tmp_path / "in" / "b.csv").write_bytes(content)
    with pytest.raises(UnreadableInputError, match=rf"read b\.csv \({problem}\)$"):
        read_lines(run, str(tmp_path / "in"), "utf8")
