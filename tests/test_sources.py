"""Tests for readers, writers and versioned storage."""

import csv
import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from spendsort.operators.lookup import create_small_table
from spendsort.sources import incremental, landed
from spendsort.sources.catalog import NotStoredError
from spendsort.sources.delimited import read_delimited
from spendsort.sources.filesystem import FileSystem
from spendsort.sources.incremental import MergedTable, RunHistory
from spendsort.sources.items import REJECTED_RECORDS, read_lines
from spendsort.sources.landed import parse_csv_files, read_files
from spendsort.sources.tables import read_table
from tests.support import assert_same_rows, at


@pytest.mark.parametrize(
    ("encoding", "codec", "text"),
    [
        ("utf8", "utf-8", "café ボルト"),
        ("utf8bom", "utf-8-sig", "café"),
        ("iso88591", "latin-1", "café"),
        ("latin1", "latin-1", "café"),
        ("ascii", "ascii", "cafe"),
        ("utf16", "utf-16", "café ボルト"),
        ("utf32", "utf-32", "café ボルト"),
        ("windows1252", "cp1252", "café “5€”"),
    ],
)
def test_read_delimited_decodes_supported_encodings(
    spark, tmp_path, encoding, codec, text
):
    (tmp_path / "in.csv").write_bytes(
        f'Transaction ID,Text\r\n007,"{text}, ""x""\ny"\r\n'.encode(codec)
    )
    df = read_delimited(spark, str(tmp_path), encoding)
    assert df.columns == ["Transaction ID", "Text"]
    assert_same_rows(df, [("007", f'{text}, "x"\ny')])


def test_read_delimited_rejects_mismatched_headers_and_unsupported_encoding(
    spark, tmp_path
):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_delimited(spark, str(tmp_path)).collect()
    with pytest.raises(ValueError, match="encoding"):
        read_delimited(spark, str(tmp_path), "oem850")


def test_mixed_format_read_skips_temp_files_and_quarantines_malformed_records(
    spark, run, tmp_path
):
    input_dir = tmp_path / "inbox"
    create_small_table(
        spark,
        [(7, "5", "pen")],
        "line_id long, transaction_id string, item_description string",
    ).write.parquet(str(input_dir))
    (input_dir / "a.csv").write_text(
        "Transaction ID,Item Description\n1,bolt, steel, 10mm\n2,nut\n3\n4,\n"
    )
    (input_dir / "a.csv.tmp").write_text("Transaction ID,Item Description\n9,half writ")
    lines_df = read_lines(run, str(input_dir))
    assert_same_rows(
        lines_df.select("transaction_id", "item_description"),
        [("2", "nut"), ("4", None), ("5", "pen")],
    )
    assert lines_df.select("line_id").dropna().distinct().count() == 3
    rejected_df = run.workspace.datasets.version(REJECTED_RECORDS).read()
    assert_same_rows(
        rejected_df.select(F.btrim("record", F.lit("\n")), "problem"),
        [("1,bolt, steel, 10mm", "wrong_field_count"), ("3", "wrong_field_count")],
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_delimited(spark, str(input_dir)).collect()


@pytest.mark.parametrize("folder", landed.REQUIRED_COLUMNS)
def test_both_csv_readers_return_same_records(spark, data_dir, monkeypatch, folder):
    results = []
    for threshold in (0, 2**40):
        monkeypatch.setattr(landed, "_MIN_ARROW_CHARS", threshold)
        results.append(
            parse_csv_files(
                read_table(spark, data_dir, "landed_files"), folder
            ).toArrow()
        )
    assert_same_rows(*results)


def test_read_files_preserves_bytes_and_relative_paths(spark, tmp_path):
    (tmp_path / "site a").mkdir()
    (tmp_path / "site a" / "month end.csv").write_bytes(b"\xff\r\n")
    os.utime(tmp_path / "site a" / "month end.csv", (0, 86_400))
    df = read_files(spark, str(tmp_path)).select(
        "file_path", "modified_at", "file_bytes"
    )
    assert_same_rows(
        df, [("site a/month end.csv", at("1970-01-02T00:00:00"), b"\xff\r\n")]
    )
    assert_same_rows(
        read_files(spark, str(tmp_path / "site a")).select("file_path"),
        [("month end.csv",)],
    )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_table_round_trip_is_lossless(spark, workspace, file_format):
    texts = [
        None,
        "",
        " ",
        " a ",
        "NULL",
        '"',
        '""',
        'a"b,c',
        "\\",
        '\\"',
        "#x",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "é\0",
    ]
    df = create_small_table(
        spark,
        [
            (text, 0.1 + i, at("2025-01-01T00:00:00.000001"), text)
            for i, text in enumerate(texts)
        ]
        + [(None, None, None, None)],
        "first string, number double, time timestamp, last string",
    )
    workspace.outputs.draft("out").write(
        "rows", df, format=file_format, titles={"time": "Time (UTC)"}
    ).publish()
    assert_same_rows(workspace.outputs.version("out").read(), df)


def test_each_write_creates_immutable_version(spark, workspace):
    for size in range(1, 7):
        workspace.datasets.draft("numbers").write("rows", spark.range(size)).publish(
            {"size": str(size)}
        )
        assert workspace.datasets.version("numbers").number == size
    third_version = workspace.datasets.version("numbers", 3)
    assert (third_version.read().count(), third_version.tags) == (3, {"size": "3"})


def test_incomplete_writes_are_invisible_and_do_not_block_later_writes(
    spark, workspace
):
    datasets = workspace.datasets
    datasets.draft("numbers").append("rows", spark.range(1)).publish()
    datasets.draft("numbers").append("rows", spark.range(100))
    with pytest.raises(Exception, match="gave up"):
        datasets.draft("numbers").append(
            "rows", spark.range(1).where(F.raise_error("gave up").isNull())
        )
    assert datasets.version("numbers").number == 1

    second_version = datasets.draft("numbers").append("rows", spark.range(2)).publish()
    assert (second_version.number, second_version.read().count()) == (2, 3)


def test_concurrent_write_conflict_rejects_second_publish(spark, workspace):
    first_draft, second_draft = (
        workspace.datasets.draft("numbers").write("rows", spark.range(size))
        for size in (1, 2)
    )
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert workspace.datasets.version("numbers").read().count() == 1


def test_invalid_names_and_versions_raise_descriptive_errors(workspace):
    workspace.datasets.draft("known").publish()
    with pytest.raises(
        NotStoredError, match="Nothing is stored under the name 'other'"
    ):
        workspace.datasets.version("other")
    with pytest.raises(NotStoredError, match="No version 2"):
        workspace.datasets.version("known", 2)
    with pytest.raises(ValueError, match="plain folder name"):
        workspace.datasets.draft("../elsewhere")


def test_merged_table_compaction_preserves_data(spark, workspace, monkeypatch):
    monkeypatch.setattr(incremental, "FOLD_EVERY", 3)
    table = MergedTable(
        "rows", lambda df: df.groupBy("key").agg(F.sum("amount").alias("amount"))
    )
    part_counts = []
    for batch_no in range(1, 13):
        batch_df = create_small_table(
            spark, [(0, batch_no), (batch_no, 1)], "key long, amount long"
        )
        version = table.add(workspace.outputs.draft("sums"), batch_df).publish()
        part_counts.append(len(version.paths()))
        assert_same_rows(
            table.read(version),
            [(0, sum(range(batch_no + 1))), *((key + 1, 1) for key in range(batch_no))],
        )
    assert part_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2]


def test_rerun_overwrites_only_its_own_history_even_if_run_date_changes(
    spark, workspace
):
    history = RunHistory(workspace.outputs, "log")
    run_date = date(2025, 3, 4)
    for rows in (
        [
            ("a", None, 1),
            ("a", None, 2),
            ("b", run_date, 3),
            ("c", date(2025, 4, 1), 4),
        ],
        [],
        [("a", run_date, 5)],
    ):
        history.draft(
            create_small_table(spark, rows, "run_id string, run_date date, value int")
        ).publish()
    assert_same_rows(history.read().select("value"), [(3,), (4,), (5,)])
    assert_same_rows(history.read(run_date=run_date).select("value"), [(3,), (5,)])
    assert_same_rows(history.read(run_id="a"), [("a", run_date, 5)])
    assert history.read(run_id="unknown").isEmpty()


def test_history_compaction_does_not_restore_superseded_rows(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(incremental, "FOLD_EVERY", 2)
    monkeypatch.setattr(incremental, "LARGEST_LOG_FOLD", 4)
    history = RunHistory(workspace.outputs, "log")
    latest_by_run = {}
    for month, run_id in enumerate("abacbddb", start=1):
        latest_by_run[run_id] = (run_id, date(2025, month, 1))
        version = history.draft(
            create_small_table(
                spark, [latest_by_run[run_id]], "run_id string, run_date date"
            )
        ).publish()
        assert_same_rows(history.read(), latest_by_run.values())
    assert len(version.paths()) == 2
    assert_same_rows(history.read(run_id="a"), [latest_by_run["a"]])
