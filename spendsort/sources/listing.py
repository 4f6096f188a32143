"""List the files in a storage folder without reading their content.

A *listing* has one row per file: ``file_id``, the relative ``file_path``, ``modified_at``, the declared
``file_encoding``, ``size_bytes`` and the absolute ``location``. A file gets a new id whenever it is written.
"""

import logging
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spendsort.operators.lookup import create_small_table
from spendsort.session import materialize
from spendsort.sources.filesystem import FileSystem, open_storage

logger = logging.getLogger(__name__)

# After listing this many entries, a task stops recursing and defers the remaining folders to later tasks.
ENTRIES_PER_TASK = 20_000

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "modified_ns": pa.int64(),
        "size": pa.int64(),
    }
)


def list_files(
    spark: SparkSession, folder: str, encoding: str | None = None
) -> DataFrame:
    """List a single file or all files under a folder, including empty and hidden files.

    Tasks traverse the folders with Arrow. Falls back to :func:`visible_files` if Arrow can't access the storage.
    """
    filesystem = FileSystem(spark, folder)
    if not filesystem.exists(folder):
        raise FileNotFoundError(f"{folder} does not exist.")
    root = filesystem.qualify(folder).rstrip("/")
    try:
        open_storage(root)
    except (pa.ArrowException, OSError) as error:
        logger.warning(
            "Empty and hidden files in %s can't be listed: %s", folder, error
        )
        return visible_files(spark, folder, encoding)

    entry_dfs = []
    pending_df = create_small_table(spark, [("",)], "path string")
    n_pending = 1
    while n_pending:
        entry_dfs.append(
            materialize(
                pending_df.mapInArrow(
                    partial(_walk, root, ENTRIES_PER_TASK),
                    from_arrow_schema(_ENTRY_SCHEMA),
                )
            )
        )
        pending_df = entry_dfs[-1].where("is_folder").select("path")
        n_pending = pending_df.count()
        pending_df = pending_df.repartition(
            max(1, min(n_pending, 4 * spark.sparkContext.defaultParallelism)), "path"
        )

    location = F.concat(F.lit(root), "path")
    return (
        reduce(DataFrame.union, entry_dfs)
        .where("NOT is_folder")
        .select(
            F.xxhash64(location, "modified_ns", "size").alias("file_id"),
            _relative_path(location, root),
            F.timestamp_micros(F.expr("modified_ns div 1000")).alias("modified_at"),
            F.lit(encoding).cast("string").alias("file_encoding"),
            F.col("size").alias("size_bytes"),
            location.alias("location"),
        )
    )


def visible_files(
    spark: SparkSession,
    folder: str,
    encoding: str | None = None,
    with_bytes: bool = False,
) -> DataFrame:
    """List the files visible to Spark, which skips empty files and names starting with a period or underscore.

    If ``with_bytes`` is set, return ``file_bytes`` instead of ``location``.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files_df.select(
        F.xxhash64("path", "modificationTime", "length").alias("file_id"),
        _relative_path(
            F.col("path"), FileSystem(spark, folder).qualify(folder).rstrip("/")
        ),
        F.col("modificationTime").alias("modified_at"),
        F.lit(encoding).cast("string").alias("file_encoding"),
        F.col("length").alias("size_bytes"),
        (
            F.col("content").alias("file_bytes")
            if with_bytes
            else F.col("path").alias("location")
        ),
    )


def is_listing(files_df: DataFrame) -> bool:
    """Return whether the rows reference files by location rather than contain their bytes."""
    return "location" in files_df.columns


def _relative_path(location: Column, root: str) -> Column:
    subpath = F.substr(location, F.lit(len(root) + 2))
    return (
        F.when(subpath == "", F.substring_index(location, "/", -1))
        .otherwise(subpath)
        .alias("file_path")
    )


def _walk(
    root: str, budget: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrow_fs, base_path = open_storage(root)
    for batch in batches:
        entries = arrow_fs.get_file_info(
            [base_path + path for path in batch["path"].to_pylist()]
        )
        while entries:
            rows = []
            while entries and len(rows) < ENTRIES_PER_TASK:
                entry = entries.pop()
                if entry.type == fs.FileType.Directory and budget > 0:
                    children = arrow_fs.get_file_info(
                        fs.FileSelector(entry.path, allow_not_found=True)
                    )
                    entries += children
                    budget -= len(children)
                elif entry.type in (fs.FileType.Directory, fs.FileType.File):
                    rows.append(
                        (
                            entry.path[len(base_path) :],
                            not entry.is_file,
                            entry.mtime_ns,
                            entry.size,
                        )
                    )
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_ENTRY_SCHEMA))
            )
