"""Partitioned datasets where reloading a batch replaces only that batch.

::

    <dataset>/data/lake_load=<id>/batch_id=<number>/part-*.parquet
    <dataset>/loads/<number>.json

A *load* writes its partitions to a new folder, then adds a commit log entry that supersedes their older versions.
Unlike an in-place overwrite, this deletes nothing, never exposes a partial partition, and works on object stores.
"""

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millpond.errors import NoDataError, SchemaMismatchError
from millpond.functions.columns import quoted
from millpond.functions.jsonlimits import PARSER_OPTIONS
from millpond.operators.frames import empty_frame
from millpond.storage.folders import Folder, CommitLog
from millpond.storage.scratch import unmarked_writer

LOAD_COLUMN = "lake_load"

Partitions = dict[tuple[int, ...], str]


def with_batch_columns(
    df: DataFrame, batch_id: Column | int, processed_at: datetime
) -> DataFrame:
    """Add ``batch_id`` and ``process_timestamp``. The timestamp is passed in to keep task retries deterministic."""
    return df.withColumns(
        {
            "batch_id": F.lit(batch_id).cast("int"),
            "process_timestamp": F.lit(processed_at),
        }
    )


class PartitionFolders:
    """Hive-style partition folders for the integer columns ``keys``, with a new parent folder for every write."""

    def __init__(
        self, folder: Folder, keys: Sequence[str], file_format: str = "parquet"
    ):
        self.folder = folder
        self.keys = keys
        self.file_format = file_format

    def write(self, df: DataFrame, split_by: Sequence[str] = ()) -> Partitions:
        """Write all partitions in a single pass and return their relative paths, keyed by partition values."""
        load_path = f"{LOAD_COLUMN}={uuid.uuid4().hex}"
        unmarked_writer(df).partitionBy(*self.keys, *split_by).save(
            (self.folder / load_path).path, self.file_format
        )
        partition_paths = {(): load_path}
        for key in self.keys:
            partition_paths = {
                (*values, int(name.removeprefix(f"{key}="))): f"{path}/{name}"
                for values, path in partition_paths.items()
                for name in (self.folder / path).names()
            }
        return partition_paths

    def scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        """Read the given partitions, including the partition columns, without listing or reading any other folder."""
        if not paths:
            return empty_frame(self.folder.spark, schema)
        reader = self.folder.spark.read.schema(
            StructType(list(schema)).add(LOAD_COLUMN, "string")
        )
        reader = reader.format(self.file_format).options(
            basePath=self.folder.path, **PARSER_OPTIONS
        )
        return reader.load([(self.folder / path).path for path in paths]).selectExpr(
            *map(quoted, schema.names)
        )


class PartitionedDataset:
    """A dataset partitioned by the integer columns ``keys``. The schema is stored, so reads skip schema inference."""

    def __init__(self, folder: Folder, keys: Sequence[str] = ("batch_id",)):
        self.folder = folder
        self._data = PartitionFolders(folder / "data", keys)
        self._loads = CommitLog(folder / "loads")

    def exists(self) -> bool:
        return len(self._loads) > 0

    @property
    def schema(self) -> StructType:
        if not self.exists():
            raise NoDataError(f"Nothing has been stored in {self.folder}")
        return StructType.fromJson(self._loads.entry(0)["schema"])

    def declare(self, schema: StructType) -> None:
        """Create an empty dataset with ``schema``, or verify that the existing schema matches it."""
        if not self.exists():
            self._loads.add(
                0, {"schema": schema.toNullable().jsonValue(), "partitions": []}
            )
        elif schema.simpleString() != self.schema.simpleString():
            raise SchemaMismatchError(
                f"{self.folder} holds {self.schema.simpleString()}, not {schema.simpleString()}"
            )

    def write(self, df: DataFrame) -> None:
        """Replace only the partitions present in ``df``, like a dynamic partition overwrite."""
        self.declare(df.schema)
        partition_paths = self._data.write(df)
        self._loads.add(len(self._loads), {"partitions": list(partition_paths.items())})

    def partitions(self) -> Partitions:
        return {
            tuple(values): path
            for load in self._loads.entries()
            for values, path in load["partitions"]
        }

    def read(self, partition_value: int | None = None) -> DataFrame:
        """Read all rows, or only those whose first partition column equals ``partition_value``."""
        paths = [
            path
            for values, path in self.partitions().items()
            if partition_value in (None, values[0])
        ]
        return self._data.scan(self.schema, paths)
