"""Small-file I/O on any Spark-supported storage, using the Hadoop FileSystem API."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import ArrowException, fs
from pyspark.sql import SparkSession


class FileSystem:
    """Hadoop file system client for ``root``. Creates and reads files, but deletes only its own temporary ones."""

    def __init__(self, spark: SparkSession, root: str):
        hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = hadoop.Path
        self._glob_filter = hadoop.GlobFilter
        self._client = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._client.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Convert an absolute path to the URI that Spark reports in ``_metadata.file_path``."""
        return self._path(path).toUri().toString()

    def exists(self, path: str) -> bool:
        return self._client.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._client.isFile(self._path(path))

    def holds(self, path: str, pattern: str) -> bool:
        """Return whether ``path`` is a file matching the glob pattern, or a folder containing a matching entry."""
        return (
            len(self._client.listStatus(self._path(path), self._glob_filter(pattern)))
            > 0
        )

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of the entries in a folder."""
        return sorted(
            status.getPath().getName()
            for status in self._client.listStatus(self._path(folder))
        )

    def read_text(self, path: str) -> str:
        stream = self._client.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self, path: str) -> None:
        """Create a folder, raising ``FileExistsError`` if the path already exists."""
        if self.exists(path):
            raise FileExistsError(f"{path} exists already.")
        self._client.mkdirs(self._path(path))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named temporary folder and delete it on exit."""
        folder = self.qualify(f"{parent}/temporary-{uuid.uuid4().hex}")
        self.create_folder(folder)
        try:
            yield folder
        finally:
            self._client.delete(self._path(folder), True)

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        folder, _, _ = path.rpartition("/")
        temp_path = f"{folder}/_pending-{uuid.uuid4().hex}"
        stream = self._client.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file, raising ``FileExistsError`` if the target exists or the rename fails."""
        if self.exists(target) or not self._client.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(
                f"Could not create {target}: another writer got there first."
            )


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def is_arrow_accessible(location: str) -> bool:
    """Return whether a qualified location is accessible through :func:`open_storage`."""
    try:
        arrow_fs, path = open_storage(location)
        arrow_fs.get_file_info(path)
    except (ArrowException, OSError):
        return False
    return True


def open_storage(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified location. Unlike Hadoop's, it works in Python tasks."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )
