"""A catalog of versioned tables, stored in plain Parquet or CSV directories.

Tables are written to new directories first. A small JSON manifest then commits them as the next version,
so publishing is atomic and earlier versions are immutable::

    NAME/versions/3.json
    NAME/TABLE/part=0000000003-9f1c.../

Concurrent writers to the same name are not supported. Old versions are retained until the storage owner deletes them.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from spendsort.operators.lookup import SizedTable
from spendsort.sources.delimited import read_csv, write_csv
from spendsort.sources.filesystem import FileSystem

PART = "part"


class NotStoredError(LookupError):
    """Raised when a name or version does not exist in the catalog."""


@dataclass
class StoredTable:
    """Storage metadata for one table in a version's manifest."""

    parts: list[str]
    format: str
    schema: dict | None = None
    titles: dict[str, str] = field(default_factory=dict)
    size: tuple[int, int] | None = None


class Catalog:
    """Named, versioned entries stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, root)

    def draft(self, name: str) -> "Draft":
        """Create a draft of the next version of ``name``."""
        return Draft(self, name, self.newest(name))

    def newest(self, name: str) -> "Version | None":
        """Return the latest version, or None if nothing was published under ``name``."""
        version_no = self._count_versions(name)
        return self.version(name, version_no) if version_no else None

    def newest_with(self, name: str, tag: str, value: str) -> "Version | None":
        """Return the latest version whose ``tag`` equals ``value``, or None."""
        versions = (
            self.version(name, version_no)
            for version_no in range(self._count_versions(name), 0, -1)
        )
        return next(
            (version for version in versions if version.tags.get(tag) == value), None
        )

    def version(self, name: str, number: int | None = None) -> "Version":
        """Load a version by number, defaulting to the latest."""
        version_no = self._count_versions(name) if number is None else number
        path = self.manifest_path(name, version_no)
        if not self.files.exists(path):
            error_prefix = "Nothing" if number is None else f"No version {number}"
            raise NotStoredError(
                f"{error_prefix} is stored under the name {name!r} in {self.root}."
            )
        manifest = json.loads(self.files.read_text(path))
        tables = {
            table: StoredTable(**entry) for table, entry in manifest["tables"].items()
        }
        return Version(
            self, name, version_no, tables, manifest["tags"], manifest["details"]
        )

    def manifest_path(self, name: str, number: int) -> str:
        return f"{self.folder(name, 'versions')}/{number}.json"

    def folder(self, name: str, table: str) -> str:
        if not name or "/" in name or name.startswith("."):
            raise ValueError(
                f"{name!r} can't be a name: it must be a plain folder name."
            )
        return f"{self.root}/{name}/{table}"

    def _count_versions(self, name: str) -> int:
        """Count versions by exponential search. Version numbers are contiguous, so no directory listing is needed."""
        low, high = 0, 1
        while self.files.exists(self.manifest_path(name, high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self.files.exists(self.manifest_path(name, mid)):
                low = mid
            else:
                high = mid
        return low


@dataclass(frozen=True)
class Version:
    """A published version with its tables, human-readable ``tags`` and machine-readable ``details``."""

    catalog: Catalog
    name: str
    number: int
    tables: Mapping[str, StoredTable]
    tags: Mapping[str, str] = field(default_factory=dict)
    details: Mapping[str, Any] = field(default_factory=dict)

    def paths(self, table: str = "rows") -> list[str]:
        """Return a table's data directories, for tools that read the files directly."""
        return [
            f"{self.catalog.folder(self.name, table)}/{PART}={part}"
            for part in self.tables[table].parts
        ]

    def read(self, table: str = "rows", with_part: bool = False) -> DataFrame:
        """Read a table with its original columns; ``with_part`` adds each row's part ID, which sorts in write order."""
        metadata = self.tables[table]
        table_schema = StructType.fromJson(metadata.schema)
        file_fields = [
            StructField(metadata.titles.get(col.name, col.name), col.dataType)
            for col in table_schema
        ]
        read_schema = StructType([*file_fields, StructField(PART, StringType())])
        spark = self.catalog.spark
        paths = self.paths(table)
        base_path = self.catalog.folder(self.name, table)
        if metadata.format == "csv":
            df = read_csv(spark, paths, read_schema, basePath=base_path)
        else:
            df = (
                spark.read.schema(read_schema)
                .option("basePath", base_path)
                .parquet(*paths)
            )
        part_cols = [PART] if with_part else []
        if df.columns != read_schema.names:
            # Restore the column order, since Spark moves partition columns to the end.
            df = df.select(
                *(f"`{name.replace('`', '``')}`" for name in read_schema.names)
            )
        return (df if with_part else df.drop(PART)).toDF(
            *table_schema.names, *part_cols
        )

    def read_sized(self, table: str) -> SizedTable:
        """Read a table that was written with size statistics, without recomputing them."""
        return SizedTable(self.read(table), *self.tables[table].size)


class Draft:
    """An uncommitted version, invisible to readers until :meth:`publish` is called."""

    def __init__(self, catalog: Catalog, name: str, previous: Version | None):
        self.catalog = catalog
        self.name = name
        self.previous = previous
        self.number = previous.number + 1 if previous else 1
        self._part = f"{self.number:010d}-{uuid.uuid4().hex}"
        self._tables: dict[str, StoredTable] = {}

    def write(
        self,
        table: str,
        rows: DataFrame | SizedTable,
        *,
        format: str = "parquet",
        titles: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
        after: Sequence[str] = (),
    ) -> "Draft":
        """Write a table as ``'parquet'`` or ``'csv'``; ``titles`` maps column names to the names used in the files.

        Existing parts listed in ``after`` are included in the table by reference, without copying their data.
        """
        size = None
        if isinstance(rows, SizedTable):
            rows, size = rows.rows, (rows.n_rows, rows.n_bytes)
        titles = dict(titles or {})
        renamed_df = rows.withColumnsRenamed(titles) if titles else rows
        if format == "csv":
            write_csv(renamed_df, self._path(table), partition_by)
        else:
            renamed_df.write.partitionBy(*partition_by).parquet(self._path(table))
        self._tables[table] = StoredTable(
            [*after, self._part], format, rows.schema.jsonValue(), titles, size
        )
        return self

    def append(self, table: str, rows: DataFrame, **write_options: Any) -> "Draft":
        """Write a table that appends ``rows`` to the previous version's data."""
        return self.write(table, rows, after=self.earlier_parts(table), **write_options)

    def earlier_parts(self, table: str) -> list[str]:
        """Return the table's part IDs from the previous version, oldest first."""
        return self.previous.tables[table].parts if self.previous else []

    def reserve(self, table: str, format: str) -> str:
        """Register a table and return its directory. The caller is responsible for writing and reading its files."""
        self._tables[table] = StoredTable([self._part], format)
        return self._path(table)

    def preview(self) -> Version:
        """Return a readable snapshot of the tables written so far, without publishing them."""
        return Version(self.catalog, self.name, self.number, dict(self._tables))

    def publish(
        self,
        tags: Mapping[str, str] | None = None,
        details: Mapping[str, Any] | None = None,
    ) -> Version:
        """Atomically commit the tables written so far as the latest version."""
        tags = dict(tags or {})
        details = dict(details or {})
        tables = {table: asdict(metadata) for table, metadata in self._tables.items()}
        manifest = json.dumps({"tables": tables, "tags": tags, "details": details})
        self.catalog.files.create_text(
            self.catalog.manifest_path(self.name, self.number), manifest
        )
        return Version(
            self.catalog, self.name, self.number, dict(self._tables), tags, details
        )

    def _path(self, table: str) -> str:
        return f"{self.catalog.folder(self.name, table)}/{PART}={self._part}"
