"""CSV I/O using Spark's built-in reader and writer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from spendsort.sources.filesystem import FileSystem

# Supported input encodings, mapped to their canonical charset names.
ENCODINGS = {
    "utf8": "utf-8",
    "utf8bom": "utf-8",
    "iso88591": "iso-8859-1",
    "latin1": "iso-8859-1",
    "ascii": "us-ascii",
    "utf16": "utf-16",
    "utf32": "utf-32",
    "windows1252": "windows-1252",
}
DEFAULT_ENCODING = "iso88591"
CSV_FILES = "*.{csv,CSV,csv.gz}"

# RFC 4180, with values preserved exactly: no trimming, and "" stays distinct from null.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Setting nullValue to a sentinel that is never written stops the reader from parsing "" as null.
_UNUSED_NULL_MARKER = "\uffffnull"
# Spark has no reader for Windows-1252, which differs from Latin-1 only in bytes 0x80 to 0x9F.
_AS_READ, _AS_MEANT = (
    bytes(range(0x80, 0xA0)).decode(codec, "replace")
    for codec in ("iso-8859-1", "windows-1252")
)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files with headers to a new directory. Values round-trip through :func:`read_csv`."""
    df.write.options(**_LOSSLESS_CSV_OPTIONS, lineSep="\n").partitionBy(
        *partition_by
    ).csv(path)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str,
    **options: str,
) -> DataFrame:
    """Read files written by :func:`write_csv`. Values may contain line breaks, so each file is read by one task."""
    reader = spark.read.options(
        **_LOSSLESS_CSV_OPTIONS,
        multiLine=True,
        nullValue=_UNUSED_NULL_MARKER,
        **options,
    )
    return reader.schema(schema).csv(paths)


def read_delimited(
    spark: SparkSession,
    path: str,
    encoding: str = DEFAULT_ENCODING,
    schema: StructType | str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read an input file, or the CSV files in a directory, in one of the :data:`ENCODINGS`.

    Fails on a header mismatch or a record with the wrong field count, though Spark checks the count only when
    all columns are read. Without a ``schema``, all columns are strings, so IDs keep their leading zeros.
    Disable ``multi_line`` if no value contains a line break, so Spark can split large files across tasks.
    """
    if encoding not in ENCODINGS:
        raise ValueError(
            f"The encoding must be one of {sorted(ENCODINGS)}, not {encoding!r}."
        )
    is_windows1252 = encoding == "windows1252"
    reader = spark.read.options(
        header=True,
        enforceSchema=False,
        escape='"',
        encoding=ENCODINGS["latin1" if is_windows1252 else encoding],
        multiLine=multi_line or encoding in ("utf16", "utf32"),
    )
    paths = (
        path
        if FileSystem(spark, path).is_file(path)
        else f"{path.rstrip('/')}/{CSV_FILES}"
    )
    df = reader.csv(paths, schema, mode="FAILFAST")
    return _latin1_to_windows1252(df) if is_windows1252 else df


def repair_windows1252(latin1_text: Column) -> Column:
    """Repair Windows-1252 text that was incorrectly decoded as Latin-1."""
    return F.translate(latin1_text, _AS_READ, _AS_MEANT)


def _latin1_to_windows1252(df: DataFrame) -> DataFrame:
    string_cols = [
        column.name for column in df.schema if isinstance(column.dataType, StringType)
    ]
    repaired_df = df.withColumns(
        {name: repair_windows1252(F.col(f"`{name}`")) for name in string_cols}
    )
    return repaired_df.toDF(
        *(name.translate(str.maketrans(_AS_READ, _AS_MEANT)) for name in df.columns)
    )
