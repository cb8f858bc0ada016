"""Small-file I/O through the Hadoop FileSystem API, supporting any location Spark can write to."""

import uuid
from collections.abc import Iterable
from datetime import UTC, datetime
from posixpath import basename
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


class RefusedInputError(ValueError):
    """An input file is missing, empty or malformed."""


class FileInfo(NamedTuple):
    """File metadata from a folder listing. Unlike Spark's readers, listings include empty files."""

    path: str
    size: int
    modified_millis: int


def new_folder_name() -> str:
    """Generate a unique folder name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class FileSystem:
    """File listing and small text file I/O. Paths are relative to ``root`` or are full URIs."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()
        root_path = self._path_class(str(root))
        self._hadoop = root_path.getFileSystem(self._configuration)
        self.uri = self._hadoop.makeQualified(root_path).toString().rstrip("/")

    def absolute(self, path: str) -> str:
        return path if ":/" in path else f"{self.uri}/{path}"

    def _path(self, path: str):
        return self._path_class(self.absolute(path))

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names(self, glob: str) -> list[str]:
        """Return the basenames of the paths matching ``glob``, sorted by path."""
        return [status.getPath().getName() for status in self._matches(glob)]

    def last_name(self, glob: str) -> str | None:
        """Return the last result of :meth:`names` without fetching the others."""
        matches = self._matches(glob)
        return matches[-1].getPath().getName() if len(matches) else None

    def files(self, suffix: str) -> list[FileInfo]:
        """List non-hidden files ending in ``suffix``, ignoring case. The root may be one file."""
        if not self.exists(self.uri):
            raise RefusedInputError(f"{self.uri} does not exist")
        files = (
            FileInfo(
                status.getPath().toString(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in self._hadoop.listStatus(self._path(self.uri))
            if status.isFile()
        )
        visible_files = (
            file for file in files if not basename(file.path).startswith((".", "_"))
        )
        return [file for file in visible_files if file.path.lower().endswith(suffix)]

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        self._hadoop.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"{self.absolute(target)} was written by another job")

    def _matches(self, glob: str):
        return self._hadoop.globStatus(self._path(glob)) or []

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        hadoop_path = self._path(path)
        return (
            hadoop_path.getFileSystem(self._configuration)
            .getContentSummary(hadoop_path)
            .getLength()
        )

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)


def list_files(spark: SparkSession, paths: Iterable[str], suffix: str) -> DataFrame:
    """List each matching file's ``path``, ``size`` and ``modified`` time, expanding folders."""
    records = [
        file._asdict()
        for path in paths
        for file in FileSystem(spark, path).files(suffix)
    ]
    schema = pa.schema(
        {"path": pa.string(), "size": pa.int64(), "modified_millis": pa.int64()}
    )
    files_df = spark.createDataFrame(pa.Table.from_pylist(records, schema)).distinct()
    return files_df.selectExpr(
        "path", "size", "timestamp_millis(modified_millis) AS modified"
    )
