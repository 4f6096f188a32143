"""Tests for reading directories with many small files."""

import gzip
from codecs import BOM_UTF8

from pyspark.sql import functions as F

from spendsort.sources import lines
from spendsort.sources.csv_scan import CsvScan
from spendsort.sources.delimited import ENCODINGS
from spendsort.sources.listing import list_files
from tests.support import assert_same_rows


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    for index in range(400):
        (tmp_path / f"{index}.csv").write_text(f"id\n{index}\n")
    lines_df = lines.read_lines(
        list_files(spark, str(tmp_path)).withColumn("codec", F.lit("utf-8"))
    )
    assert lines_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert_same_rows(
        lines_df.select("text"),
        [(text,) for index in range(400) for text in ("id", str(index))],
    )


def test_csv_records_are_independent_of_file_count_threshold(
    spark, tmp_path, monkeypatch
):
    # Synthetic test data; some of these bytes are deliberately invalid in some encodings.
    contents = [
        BOM_UTF8 + b"a,b\r\n1,2",
        b'a,b\n\n"x\r\ny",\xc3\xa9\n',
        b"a\n\x80\n",
        b"a\n\x81",
        b"\n",
        BOM_UTF8,
        b"",
    ]
    for encoding in {codec: name for name, codec in ENCODINGS.items()}.values():
        (tmp_path / encoding).mkdir()
        (tmp_path / encoding / "packed.csv.gz").write_bytes(gzip.compress(b"a\n1\n"))
        for index, content in enumerate(contents):
            (tmp_path / encoding / f"{index}.csv").write_bytes(content)
    listing = list_files(spark, str(tmp_path)).withColumn(
        "file_encoding", F.substring_index("file_path", "/", 1)
    )
    scans = []
    for threshold in (0, 1_000):
        monkeypatch.setattr(lines, "_FEW_FILES", threshold)
        scans.append(CsvScan.of(listing))
    assert_same_rows(*(scan.file_rows() for scan in scans))
    assert_same_rows(*(scan.split_records() for scan in scans))
