"""Folders on any Spark-accessible file system, and the JSON commit logs that the lake stores in them."""

from __future__ import annotations

import json
import uuid
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import SparkSession

from millpond.errors import ConcurrentWriteError


class Folder:
    """A folder accessed through the Hadoop FileSystem API: local, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        if not path or not path.strip():
            raise ValueError("The name of a folder must not be empty")
        self.spark = spark
        self.path = path

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __repr__(self) -> str:
        return self.path

    def new_child(self) -> Folder:
        """Return a uniquely named subfolder that no other write uses."""
        return self / uuid.uuid4().hex

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of the immediate children, excluding hidden files and folders."""
        statuses = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_bytes(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        target_path = (self / name)._hadoop_path
        temp_path = (self / f".{uuid.uuid4().hex}.draft")._hadoop_path
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self / name} exists already")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a URI as returned by ``DataFrame.inputFiles``."""
    file = Folder(spark, unquote(uri))
    return file._file_system.getFileStatus(file._hadoop_path).getLen()


class CommitLog:
    """An append-only log of sequentially numbered JSON entries.

    Data is always staged in a new folder and becomes visible once an entry references it. A failed job therefore
    never exposes partial writes to readers, and no data has to be moved or deleted.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._count = 0
        self._known: dict[int, dict] = {}

    def __len__(self) -> int:
        """Return the number of entries, listing the folder only if the cached count is stale."""
        if (self.folder / self._file_name(self._count)).exists():
            self._count = len(self.folder.names())
        return self._count

    def entry(self, version: int) -> dict:
        if version not in self._known:
            self._known[version] = json.loads(
                self.folder.read_text(self._file_name(version))
            )
        return self._known[version]

    def entries(self) -> list[dict]:
        return [self.entry(version) for version in range(len(self))]

    def add(self, version: int, entry: dict) -> None:
        try:
            self.folder.create_text(self._file_name(version), json.dumps(entry))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Entry {version} of {self.folder} was written by another job"
            ) from error

    @staticmethod
    def _file_name(version: int) -> str:
        return f"{version:010d}.json"
