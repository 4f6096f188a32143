"""Read and decode text lines from files in splits, so that large files are processed in parallel.

Spark's text reader is used where possible. It skips hidden files and can't find line endings in UTF-16
or UTF-32, so tasks read those files by byte range with Arrow. Arrow is also used for large numbers of
small files, where Spark would need one task to list each file and another to read every few.
"""

import codecs
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendsort.operators.lookup import SizedTable, lookup, create_small_table
from spendsort.sources.delimited import repair_windows1252
from spendsort.sources.filesystem import FileSystem, literal_path, open_storage

RANGE_BYTES = 16 << 20

_LINES = "file_id long, piece long, line_no long, text string, n_bytes long"
# Splits and compressed files with more than 2 ** _PIECE_LINE_BITS lines are subdivided into several pieces.
_PIECE_LINE_BITS = 20
_PLACE_IN_PARTITION = (1 << 33) - 1
_UNIT_BYTES = {"utf-16": 2, "utf-32": 4}
_BIG_ENDIAN_MARKS = codecs.BOM_UTF16_BE, codecs.BOM_UTF32_BE
_NAME_THAT_SPARK_SKIPS = r"/([_.][^/]*|[^/]*:[^/]*)\z"
_SMALL_FILE_BYTES, _FEW_FILES = 1 << 20, 32
_SEARCH_BYTES, _TASK_BYTES = 1 << 16, 128 << 20


def read_lines(files: DataFrame) -> DataFrame:
    """Read LF-delimited lines from listed files with a standard ``codec`` name. ``text`` is null if undecodable.

    A file's line order is given by ``piece`` and ``line_no``, which is consecutive within a piece. ``n_bytes``
    sums to the bytes read. Pieces depend on cluster size, so materialize the result before reusing it.
    """
    spark = files.sparkSession
    readable_df = files.where(F.isnotnull("codec") & (F.col("size_bytes") > 0))
    needs_arrow = F.col("codec").isin(*_UNIT_BYTES) | F.col("location").rlike(
        _NAME_THAT_SPARK_SKIPS
    )
    needs_arrow &= ~F.col("location").endswith(".gz")
    # Collect the file list to the driver, where it is needed to plan any scan.
    listing = readable_df.select(
        "file_id", "codec", "location", "size_bytes", needs_arrow.alias("by_ranges")
    ).toArrow()
    use_arrow = pc.or_(listing["by_ranges"], _small_file_mask(listing))
    files_by_reader = {
        _read_lines_with_spark: listing.filter(pc.invert(use_arrow)),
        _read_lines_with_arrow: listing.filter(use_arrow),
    }
    line_dfs = [
        reader(spark, reader_files)
        for reader, reader_files in files_by_reader.items()
        if len(reader_files)
    ]
    return reduce(DataFrame.union, line_dfs or [create_small_table(spark, [], _LINES)])


def with_file_columns(scan_df: DataFrame, files: pa.Table) -> DataFrame:
    """Join file metadata to a scan on ``_uri`` (from ``_metadata.file_path``), then drop the join key."""
    locations = files["location"].to_pylist()
    filesystem = FileSystem(scan_df.sparkSession, locations[0])
    metadata = files.drop_columns("location").append_column(
        "_uri", [list(map(filesystem.uri, locations))]
    )
    lookup_table = SizedTable(
        scan_df.sparkSession.createDataFrame(metadata),
        len(metadata),
        2 * metadata.nbytes,
    )
    unlisted_error = F.raise_error(
        F.concat(F.lit("A file was read that is not listed: "), "_uri")
    )
    return (
        lookup(scan_df, lookup_table, ["_uri"])
        .withColumn("file_id", F.coalesce("file_id", unlisted_error))
        .drop("_uri")
    )


def _small_file_mask(files: pa.Table) -> pa.ChunkedArray | bool:
    """Return a mask of small, uncompressed files, or False if there are few or Arrow can't open their storage."""
    is_small = pc.and_not(
        pc.less(files["size_bytes"], _SMALL_FILE_BYTES),
        pc.ends_with(files["location"], ".gz"),
    )
    if len(small_files := files["location"].filter(is_small)) <= _FEW_FILES:
        return False
    try:
        open_storage(small_files[0].as_py())
    except (pa.ArrowException, OSError):
        return False
    return is_small


def _read_lines_with_spark(spark: SparkSession, files: pa.Table) -> DataFrame:
    scan_df = spark.read.text(
        list(map(literal_path, files["location"].to_pylist())), lineSep="\n"
    ).select(
        F.col("_metadata.file_path").alias("_uri"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id()
        .bitwiseAND(_PLACE_IN_PARTITION)
        .alias("line_no"),
        "value",
    )
    return with_file_columns(scan_df, files).select(
        "file_id",
        (F.col("start") + F.shiftright("line_no", _PIECE_LINE_BITS)).alias("piece"),
        "line_no",
        _decode_line(F.col("value"), F.col("codec")).alias("text"),
        (F.octet_length("value") + 1).cast("long").alias("n_bytes"),
    )


def _decode_line(raw: Column, codec: Column) -> Column:
    """Decode a line from Spark's text reader, which returns the raw bytes unchanged."""
    latin1 = F.decode(raw.cast("binary"), "ISO-8859-1")
    return (
        F.when(codec == "utf-8", F.try_validate_utf8(raw))
        .when(codec == "iso-8859-1", latin1)
        .when(F.octet_length(latin1) == F.octet_length(raw), raw)
        .when(
            (codec == "windows-1252") & ~latin1.rlike(r"[\x81\x8d\x8f\x90\x9d]"),
            repair_windows1252(latin1),
        )
    )


def _read_lines_with_arrow(spark: SparkSession, files: pa.Table) -> DataFrame:
    offsets = F.sequence(
        F.lit(0).cast("long"), F.col("size_bytes") - 1, F.lit(RANGE_BYTES)
    )
    ranges_df = spark.createDataFrame(files).select(
        "file_id", "location", "codec", F.explode(offsets).alias("start")
    )
    n_full_ranges = pc.sum(files["size_bytes"]).as_py() // RANGE_BYTES
    n_tasks = max(
        min(len(files) + n_full_ranges, spark.sparkContext.defaultParallelism),
        n_full_ranges * RANGE_BYTES // _TASK_BYTES,
    )
    partitioned_df = ranges_df.withColumn(
        "end", F.col("start") + RANGE_BYTES
    ).repartition(n_tasks, "file_id", "start")
    return partitioned_df.mapInArrow(_read_ranges, _LINES)


def _read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the lines that start within each byte range."""
    for file_id, location, codec, start, end in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        arrow_fs, path = open_storage(location)
        with arrow_fs.open_input_file(path) as file:
            if codec in _UNIT_BYTES:
                codec += (
                    "-be"
                    if file.read_at(_UNIT_BYTES[codec], 0) in _BIG_ENDIAN_MARKS
                    else "-le"
                )
            aligned_start, aligned_end = (
                _find_line_start(file, offset, "\n".encode(codec))
                for offset in (start, end)
            )
            content = file.read_at(aligned_end - aligned_start, aligned_start)
        if content:
            lines = _split(content, codec, opens_file=aligned_start == 0)
            line_numbers = np.arange(len(lines))
            key_columns = (
                np.full_like(line_numbers, file_id),
                np.full_like(line_numbers, start),
                line_numbers,
            )
            names = ["file_id", "piece", "line_no", "text", "n_bytes"]
            yield pa.record_batch(
                [*key_columns, lines, len(content) * (line_numbers == 0)], names
            )


def _find_line_start(file: pa.NativeFile, offset: int, line_feed: bytes) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return 0
    unit_bytes = len(line_feed)
    for position in range(offset - unit_bytes, file.size(), _SEARCH_BYTES):
        content = file.read_at(_SEARCH_BYTES, position)
        is_line_feed = np.frombuffer(
            content, f"u{unit_bytes}", len(content) // unit_bytes
        ) == np.frombuffer(line_feed, f"u{unit_bytes}")
        if is_line_feed.any():
            return position + unit_bytes * (int(is_line_feed.argmax()) + 1)
    return file.size()


def _split(content: bytes, codec: str, opens_file: bool) -> pa.Array:
    try:
        text = content.decode(codec).removeprefix("\ufeff" * opens_file)
    except UnicodeDecodeError:
        return pa.nulls(1, pa.string())
    return pc.split_pattern(pa.array([text.removesuffix("\n")]), "\n").flatten()
