"""Timestamped snapshots: one immutable copy of a dataset per run.

::

    <dataset>/data/lake_load=<id>/lake_run=<epoch microseconds>/part-*.parquet
    <dataset>/loads/<number>.json

A *load* writes any number of runs in one Spark job. Its commit log entry makes them visible to readers, and is also
the durable record that a restarted job uses to determine which runs are still pending.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millpond.errors import NoDataError
from millpond.functions.columns import ColumnOrName, quoted
from millpond.functions.times import EPOCH, from_micros, stamp, to_micros
from millpond.operators.cells import (
    collect_keys_by_group,
    union_by_key,
    expand_discovered_keys,
)
from millpond.operators.runs import Run, filter_by_runs
from millpond.session import map_concurrently
from millpond.storage.folders import Folder, CommitLog
from millpond.storage.partitions import LOAD_COLUMN, PartitionFolders

Transform = Callable[[DataFrame], DataFrame]

_RUN_COLUMN = "lake_run"


def unchanged(frame: DataFrame) -> DataFrame:
    return frame


def snapshot_name(source_name: ColumnOrName) -> Column:
    """Build the snapshot's display name for each row's run: ``<source>_YYYYMMDD_HHMMSS``."""
    return F.concat(source_name, F.lit("_"), stamp("fetched_at")).alias("snapshot_name")


@dataclass(frozen=True)
class Snapshot:
    run: Run
    path: str | None
    schema_json: str
    note: str | None

    @property
    def is_empty(self) -> bool:
        return self.path is None


class SnapshotStore:
    """Snapshot storage for one dataset. ``run_column`` identifies each row's run and is stored in the partition path."""

    def __init__(
        self,
        folder: Folder,
        file_format: str = "parquet",
        run_column: str = "fetched_at",
    ):
        self.folder = folder
        self.run_column = run_column
        self._data = PartitionFolders(folder / "data", [_RUN_COLUMN], file_format)
        self._loads = CommitLog(folder / "loads")

    def exists(self) -> bool:
        return len(self._loads) > 0

    def snapshots(self) -> list[Snapshot]:
        """Return the committed snapshots, oldest run first. A run reloaded with late rows uses its latest load."""
        latest_by_run = {}
        for load in self._loads.entries():
            for micros, landed_count, path in load["runs"]:
                latest_by_run[micros] = Snapshot(
                    Run(from_micros(micros), landed_count),
                    path,
                    load["schema"],
                    load["note"],
                )
        return [latest_by_run[micros] for micros in sorted(latest_by_run)]

    def pending(self, runs: Iterable[Run]) -> list[Run]:
        """Return the runs that have no committed snapshot or have received more rows since their last one.

        A run whose row count has dropped because of landing zone cleanup keeps its existing snapshot.
        """
        committed_counts = {
            snapshot.run.fetched_at: snapshot.run.landed
            for snapshot in self.snapshots()
        }
        return [
            run for run in runs if run.landed > committed_counts.get(run.fetched_at, 0)
        ]

    def moments_with_rows(self) -> set[datetime]:
        """Return the ``fetched_at`` timestamp of every non-empty snapshot."""
        return {
            snapshot.run.fetched_at
            for snapshot in self.snapshots()
            if not snapshot.is_empty
        }

    def latest(
        self, as_of: datetime | None = None, skip_empty: bool = False
    ) -> Snapshot:
        """Return the snapshot of the latest run, optionally as of a given timestamp. Only metadata is read."""
        candidates = [
            snapshot
            for snapshot in self.snapshots()
            if (as_of is None or snapshot.run.fetched_at <= as_of)
            and not (skip_empty and snapshot.is_empty)
        ]
        if not candidates:
            raise NoDataError(
                f"{self.folder} has no snapshot" + (f" as of {as_of}" if as_of else "")
            )
        return candidates[-1]

    def write(
        self, frame: DataFrame, runs: Iterable[Run], note: str | None = None
    ) -> None:
        """Write a snapshot for each pending run, even if it has no rows. Up-to-date runs are skipped."""
        pending_runs = self.pending(runs)
        if pending_runs or not self.exists():
            self.commit(self.stage(frame, pending_runs, note))

    def write_widened(
        self, frame: DataFrame, runs: Iterable[Run], finish: Transform = unchanged
    ) -> None:
        """Expand ``cells`` into columns and write each run's snapshot with exactly the columns found in that run."""
        pending_runs = self.pending(runs)
        keys_by_run = collect_keys_by_group(
            filter_by_runs(frame, pending_runs, self.run_column),
            F.unix_micros(self.run_column),
        )

        def get_run_keys(run: Run) -> list[str]:
            return keys_by_run.get(to_micros(run.fetched_at), [])

        def expand_keys(df: DataFrame, keys: list[str]) -> DataFrame:
            return finish(
                expand_discovered_keys(df, keys).drop(LOAD_COLUMN, _RUN_COLUMN)
            )

        self.write_shaped(frame, pending_runs, get_run_keys, expand_keys)

    def write_shaped[Layout](
        self,
        frame: DataFrame,
        runs: Iterable[Run],
        get_layout: Callable[[Run], Layout],
        apply_layout: Callable[[DataFrame, Layout], DataFrame],
    ) -> None:
        """Write each pending run with its own layout. Consecutive runs with the same layout are written together."""
        layout_groups = [
            (layout, list(group))
            for layout, group in groupby(self.pending(runs), get_layout)
        ]
        if not layout_groups and not self.exists():
            layout_groups = [(get_layout(Run(EPOCH, 0)), [])]

        def stage_group(group: tuple[Layout, list[Run]]) -> dict:
            # Placeholder columns prevent source keys from colliding with the partition column names.
            reserved_df = frame.withColumns(
                {LOAD_COLUMN: F.lit(None), _RUN_COLUMN: F.lit(None)}
            )
            return self.stage(
                apply_layout(reserved_df, group[0]).drop(LOAD_COLUMN, _RUN_COLUMN),
                group[1],
            )

        for load in map_concurrently(frame.sparkSession, stage_group, layout_groups):
            self.commit(load)

    def stage(
        self,
        frame: DataFrame,
        runs: Sequence[Run],
        note: str | None = None,
        split_by: Sequence[str] = (),
    ) -> dict:
        """Write the runs' rows in one pass. They are not visible to readers until the returned load is committed."""
        runs_df = filter_by_runs(frame, runs, self.run_column).withColumn(
            _RUN_COLUMN, F.unix_micros(self.run_column)
        )
        paths = (
            self._data.write(runs_df.drop(self.run_column), split_by) if runs else {}
        )
        landed_counts = {to_micros(run.fetched_at): run.landed for run in runs}
        return {
            "note": note,
            "schema": frame.schema.toNullable().json(),
            "runs": [
                (micros, landed_counts[micros], paths.get((micros,)))
                for micros in landed_counts
            ],
        }

    def commit(self, load: dict) -> None:
        self._loads.add(len(self._loads), load)

    def read(
        self,
        snapshots: Iterable[Snapshot] | None = None,
        prepare: Transform = unchanged,
    ) -> DataFrame:
        """Read the given snapshots, or all of them by default. Only their partitions are listed and scanned.

        Snapshots with different schemas are unioned, keeping all their columns, after ``prepare`` has been applied.
        """
        if not self.exists():
            raise NoDataError(f"Nothing has been stored in {self.folder}")
        by_schema = defaultdict(list)
        for snapshot in self.snapshots() if snapshots is None else snapshots:
            by_schema[snapshot.schema_json].append(snapshot)
        by_schema = by_schema or {self._loads.entries()[-1]["schema"]: []}
        return union_by_key(
            [
                prepare(self._scan(schema_json, group))
                for schema_json, group in by_schema.items()
            ]
        )

    def _scan(self, schema_json: str, snapshots: Sequence[Snapshot]) -> DataFrame:
        schema = StructType.fromJson(json.loads(schema_json))
        storage_schema = StructType(
            [field for field in schema if field.name != self.run_column]
        ).add(_RUN_COLUMN, "long")
        df = self._data.scan(
            storage_schema,
            [snapshot.path for snapshot in snapshots if not snapshot.is_empty],
        )
        run_expr = f"timestamp_micros({_RUN_COLUMN}) AS {quoted(self.run_column)}"
        return df.selectExpr(
            *[
                run_expr if name == self.run_column else quoted(name)
                for name in schema.names
            ]
        )
