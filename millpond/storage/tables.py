"""Versioned tables: every write creates a new version, and earlier versions stay readable.

::

    <table>/data/<write id>/part-*.parquet
    <table>/history/<version>.json

A history entry holds the version's schema and data folders, so commits are atomic: a reader sees either the old
version or the new one. Data files are never modified or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millpond.errors import NoDataError, SchemaMismatchError, TableExistsError
from millpond.functions.columns import quoted, struct_of
from millpond.functions.times import to_micros, utc_text
from millpond.operators.frames import empty_frame
from millpond.operators.keyed import filter_by_keys
from millpond.operators.reshape import move_columns_to_front
from millpond.operators.runs import Run, filter_by_runs, list_runs
from millpond.storage.folders import Folder, CommitLog
from millpond.storage.scratch import unmarked_writer, workspace

WRITE_MODES = ("append", "overwrite", "ignore", "error")

_RUN_TIME_COLUMN = "table_moment"
_HISTORY_SCHEMA = """
    version bigint, timestamp bigint, operation string, mode string, note string, rows_written bigint,
    folders array<struct<path: string, superseded: array<string>>>"""
_DATA_FOLDER_PATTERN = rf"(data/\w+(?:/{_RUN_TIME_COLUMN}=[-\d]+)?)/[^/]+$"


@dataclass(frozen=True)
class DataFolder:
    """The output folder of one write. Totals exclude ``superseded`` files, whose rows an upsert has rewritten."""

    path: str
    size_bytes: int
    row_count: int
    superseded: Sequence[str] = ()

    def without(self, files: Iterable[Row]) -> DataFolder:
        folder_files = [file for file in files if file.folder == self.path]
        return DataFolder(
            self.path,
            self.size_bytes - sum(file.size_bytes for file in folder_files),
            self.row_count - sum(file.row_count for file in folder_files),
            (*self.superseded, *(file.name for file in folder_files)),
        )


@dataclass(frozen=True)
class Commit:
    """One version of a table. ``timestamp`` is its commit time in epoch milliseconds.

    A version written from a run records that run's label and a ``reason``: 'new' for its first write, 'grown' if it
    received late rows, or 'restored' if it is the latest run and was made current again after an older one.
    """

    version: int
    timestamp: int
    operation: str
    mode: str
    note: str | None
    run_label: str | None
    reason: str | None
    rows_written: int
    schema_json: str
    folders: tuple[DataFolder, ...]

    @classmethod
    def from_entry(cls, entry: dict) -> Commit:
        return cls(
            **{
                **entry,
                "folders": tuple(DataFolder(**folder) for folder in entry["folders"]),
            }
        )

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema_json))

    @property
    def run(self) -> Run | None:
        return Run.from_label(self.run_label) if self.run_label else None

    @property
    def row_count(self) -> int:
        return sum(folder.row_count for folder in self.folders)

    @property
    def size_bytes(self) -> int:
        return sum(folder.size_bytes for folder in self.folders)


class VersionedTable:
    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark
        self._history = CommitLog(folder / "history")

    def exists(self) -> bool:
        return len(self._history) > 0

    def versions(self) -> list[int]:
        """Return the version numbers, newest first."""
        return list(reversed(range(len(self._history))))

    def describe(self, version: int | None = None) -> Commit:
        """Return the schema, folders and commit details of a version (default: latest). Only metadata is read."""
        version_count = len(self._history)
        target_version = version_count - 1 if version is None else version
        if not 0 <= target_version < version_count:
            raise NoDataError(
                f"{self.folder} has no version {target_version}"
                if version_count
                else f"{self.folder} is no table"
            )
        return Commit.from_entry(self._history.entry(target_version))

    def published_runs(self) -> dict[datetime, Commit]:
        """Return the latest commit for each run, keyed by the run's ``fetched_at``."""
        commits = map(Commit.from_entry, self._history.entries())
        return {commit.run.fetched_at: commit for commit in commits if commit.run}

    def pending(self, runs: Iterable[Run]) -> list[Run]:
        """Return the runs, regardless of age, that have no version or have received more rows since their last one."""
        committed_counts = {
            fetched_at: commit.run.landed
            for fetched_at, commit in self.published_runs().items()
        }
        return [
            run for run in runs if run.landed > committed_counts.get(run.fetched_at, 0)
        ]

    def last_note(self) -> str | None:
        """Return the note of the latest commit. Jobs use it to track what they have published."""
        return self.describe().note if self.exists() else None

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version (default: latest)."""
        commit = self.describe(version)
        return self._scan(commit.schema, commit.folders)

    def history(self) -> DataFrame:
        """Return one row per version, newest first, with a formatted commit time. Only metadata is read."""
        entries_df = self._entries().withColumnsRenamed(
            {"note": "userMetadata", "rows_written": "row_count"}
        )
        history_df = entries_df.drop("folders").withColumn(
            "timestamp", utc_text(F.timestamp_millis("timestamp"))
        )
        return move_columns_to_front(
            history_df, ["timestamp", "version", "operation", "userMetadata"]
        ).orderBy(F.desc("version"))

    def files(self) -> DataFrame:
        """Return the size and row count of each non-empty data file per version. Only Parquet footers are read."""
        paths = {
            folder.path
            for version in self.versions()
            for folder in self.describe(version).folders
        }
        folders_df = (
            self._entries()
            .select("version", F.inline("folders"))
            .withColumnRenamed("path", "folder")
        )
        files_df = folders_df.join(self._measure(sorted(paths)), "folder").filter(
            "NOT array_contains(superseded, name)"
        )
        return files_df.select(
            "version",
            F.concat_ws("/", "folder", "name").alias("path"),
            "size_bytes",
            "row_count",
        )

    def write(
        self,
        df: DataFrame,
        mode: str = "overwrite",
        note: str | None = None,
        run: Run | None = None,
    ) -> Commit | None:
        """Write a new version. Every mode creates the table if it does not exist.

        For an existing table, ``overwrite`` replaces rows and schema, ``append`` adds rows, ``ignore`` does nothing
        and returns None, and ``error`` raises ``TableExistsError``. ``run`` records which run the rows belong to.
        """
        if not isinstance(df, DataFrame):
            raise TypeError(
                f"Only a DataFrame can be written to a table, not {type(df).__name__}"
            )
        if mode not in WRITE_MODES:
            raise ValueError(
                f"Unknown write mode {mode!r}; use one of {', '.join(WRITE_MODES)}"
            )
        head = self._head()
        if head and mode == "ignore":
            return None
        if head and mode == "error":
            raise TableExistsError(f"{self.folder} exists already")
        retained_folders = ()
        if head and mode == "append":
            df = self._aligned(df, head)
            retained_folders = head.folders
        return self._commit(
            head,
            df.schema,
            [self._write_folder(df)],
            kept=retained_folders,
            mode=mode,
            note=note,
            run=run,
        )

    def replay(
        self,
        df: DataFrame,
        run_time: Column,
        runs: Sequence[Run],
        drop: Sequence[str] = (),
        note: Callable[[Run], str | None] = lambda run: None,
    ) -> None:
        """Overwrite the table once per run, oldest first, with the rows whose ``run_time`` matches that run.

        Runs without rows get an empty version. Run timestamps become the commit times. All data is written in one pass.
        """
        if not runs:
            return
        path = self._new_path()
        runs_df = filter_by_runs(
            df.withColumn(_RUN_TIME_COLUMN, run_time), runs, _RUN_TIME_COLUMN
        ).drop(*drop)
        runs_df = runs_df.withColumn(_RUN_TIME_COLUMN, F.unix_micros(_RUN_TIME_COLUMN))
        unmarked_writer(runs_df).partitionBy(_RUN_TIME_COLUMN).parquet(
            (self.folder / path).path
        )
        row_counts = dict(
            self._read(runs_df.schema, [path])
            .groupBy(_RUN_TIME_COLUMN)
            .count()
            .collect()
        )

        head = self._head()
        schema = runs_df.drop(_RUN_TIME_COLUMN).schema
        for run in sorted(runs):
            micros = to_micros(run.fetched_at)
            new_folders = (
                [
                    self._data_folder(
                        f"{path}/{_RUN_TIME_COLUMN}={micros}", row_counts[micros]
                    )
                ]
                if micros in row_counts
                else []
            )
            head = self._commit(
                head,
                schema,
                new_folders,
                mode="overwrite",
                note=note(run),
                run=run,
                at=run.fetched_at,
            )

    def restore_newest(self, note: str | None = None) -> None:
        """If late rows have made an older run current, commit a version that references the latest run's folders."""
        commits_by_run = self.published_runs()
        head = self._head()
        if commits_by_run and head.run and head.run.fetched_at < max(commits_by_run):
            latest = commits_by_run[max(commits_by_run)]
            restored = replace(
                latest,
                version=head.version + 1,
                note=note or latest.note,
                reason="restored",
            )
            self._history.add(restored.version, asdict(restored))

    def catch_up(
        self, df: DataFrame, run_time: Column, note: str | None = None
    ) -> None:
        """Commit a version for each ``run_time`` that is new or has gained rows, leaving the latest run current."""
        pending_runs = self.pending(list_runs(df.select(run_time.alias("fetched_at"))))
        self.replay(df, run_time, pending_runs, note=lambda _: note)
        self.restore_newest()

    def upsert(
        self,
        updates_df: DataFrame,
        key_columns: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        note: str | None = None,
    ) -> Commit:
        """Insert new keys and update existing ones. ``updates_df`` must have one row per key; keys must not be null.

        An update replaces the existing row, unless ``combine`` is given, which receives both and returns one row per
        key. Only files containing an updated key are rewritten. Their unchanged rows are written to separate files, so
        cold rows end up in files that later merges skip.
        """
        head = self._head()
        if head is None:
            return self._commit(
                None,
                updates_df.schema,
                [self._write_folder(updates_df)],
                mode="upsert",
                note=note,
            )
        with workspace() as materialize:
            updates_df = materialize(self._aligned(updates_df, head))
            keys_df = updates_df.select(*key_columns)
            key_files_df = self._scan(head.schema, head.folders, located=True).select(
                *key_columns, "table_file"
            )
            matched_files_df = filter_by_keys(key_files_df, keys_df).select(
                F.concat_ws("/", "table_file.folder", "table_file.name")
            )
            affected_paths = [path for (path,) in matched_files_df.distinct().collect()]
            affected_df = self._read(head.schema, affected_paths)
            if combine:
                updates_df = combine(
                    affected_df.join(keys_df, list(key_columns), "semi").unionByName(
                        updates_df
                    )
                )
            merged_df = affected_df.join(
                keys_df, list(key_columns), "anti"
            ).unionByName(updates_df)
            new_folder = self._write_folder(self._aligned(merged_df, head))
        superseded = self._measure(affected_paths).collect()
        retained_folders = [
            remaining
            for folder in head.folders
            if (remaining := folder.without(superseded)).row_count
        ]
        return self._commit(
            head,
            head.schema,
            [new_folder],
            kept=retained_folders,
            mode="upsert",
            note=note,
        )

    def _head(self) -> Commit | None:
        return self.describe() if self.exists() else None

    def _aligned(self, df: DataFrame, head: Commit) -> DataFrame:
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in head.schema
        }
        if dict(df.dtypes) != expected_dtypes:
            raise SchemaMismatchError(
                f"{self.folder} has the columns {expected_dtypes}, not {dict(df.dtypes)}"
            )
        return df.selectExpr(*map(quoted, expected_dtypes))

    def _entries(self) -> DataFrame:
        if not self.exists():
            return empty_frame(self.spark, _HISTORY_SCHEMA)
        return self.spark.read.schema(_HISTORY_SCHEMA).json(self._history.folder.path)

    def _read(
        self, schema: StructType, paths: Sequence[str], located: bool = False
    ) -> DataFrame:
        """Read the given relative paths. If ``located``, add a ``table_file`` column with each row's source file."""
        if not paths:
            null_file = F.lit(None).cast(
                "struct<folder: string, name: string, size_bytes: bigint>"
            )
            return empty_frame(self.spark, schema).withColumns(
                {"table_file": null_file} if located else {}
            )
        df = self.spark.read.schema(schema).parquet(
            *[(self.folder / path).path for path in paths]
        )
        if not located:
            return df
        metadata = df.metadataColumn("_metadata")
        folder = F.regexp_extract(metadata["file_path"], _DATA_FOLDER_PATTERN, 1)
        return df.withColumn(
            "table_file",
            struct_of(
                folder=folder,
                name=metadata["file_name"],
                size_bytes=metadata["file_size"],
            ),
        )

    def _scan(
        self, schema: StructType, folders: Sequence[DataFolder], located: bool = False
    ) -> DataFrame:
        df = self._read(schema, [folder.path for folder in folders], located)
        superseded = [name for folder in folders for name in folder.superseded]
        return (
            df.filter(~df.metadataColumn("_metadata")["file_name"].isin(superseded))
            if superseded
            else df
        )

    def _measure(self, paths: Sequence[str]) -> DataFrame:
        """Return the ``folder``, ``name``, ``size_bytes`` and ``row_count`` of each file under the relative paths."""
        files_df = self._read(
            StructType().add(_RUN_TIME_COLUMN, "long"), paths, located=True
        ).select("table_file.*")
        return files_df.groupBy(*files_df.columns).agg(F.count("*").alias("row_count"))

    def _new_path(self) -> str:
        return f"data/{uuid.uuid4().hex}"

    def _write_folder(self, df: DataFrame) -> DataFolder:
        path = self._new_path()
        observation = Observation()
        unmarked_writer(df.observe(observation, F.count("*").alias("rows"))).parquet(
            (self.folder / path).path
        )
        return self._data_folder(path, observation.get["rows"])

    def _data_folder(self, path: str, row_count: int) -> DataFolder:
        return DataFolder(path, (self.folder / path).size_bytes(), row_count)

    def _commit(
        self,
        head: Commit | None,
        schema: StructType,
        new_folders: Sequence[DataFolder],
        *,
        mode: str,
        note: str | None,
        kept: Sequence[DataFolder] = (),
        run: Run | None = None,
        at: datetime | None = None,
    ) -> Commit:
        """Commit the version after ``head``. Raises if a concurrent writer has already committed that version."""
        commit = Commit(
            version=head.version + 1 if head else 0,
            timestamp=to_micros(at or datetime.now(timezone.utc)) // 1000,
            operation="MERGE" if mode == "upsert" else "WRITE",
            mode=mode,
            note=note,
            run_label=run and run.label,
            reason=run
            and ("grown" if run.fetched_at in self.published_runs() else "new"),
            rows_written=sum(folder.row_count for folder in new_folders),
            schema_json=schema.toNullable().json(),
            folders=(*kept, *new_folders),
        )
        self._history.add(commit.version, asdict(commit))
        return commit
