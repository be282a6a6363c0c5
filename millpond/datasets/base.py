"""Dataset base classes that load new runs into bronze, then publish silver from bronze.

Loads are incremental: a job decodes only the runs missing from the lake, once for all of its outputs. Every step
skips completed work, so a failed job is safe to rerun.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.operators.frames import compact_partitions, repartition_small_scan
from millpond.operators.runs import Run, filter_by_runs, list_runs
from millpond.session import map_concurrently
from millpond.sources.landing import LandingZone
from millpond.storage.lake import BRONZE, QUARANTINE, VIOLATIONS, Lake
from millpond.storage.scratch import Materializer, workspace
from millpond.storage.snapshots import Snapshot, SnapshotStore
from millpond.storage.summary import TableSummary
from millpond.storage.tables import VersionedTable


@dataclass(frozen=True)
class IngestResult:
    """Bronze rows and data quality findings keyed by zone. Every DataFrame has a ``fetched_at`` column."""

    bronze: DataFrame
    findings: dict[str, DataFrame]


class Dataset(ABC):
    """A source with a bronze layer.

    By default, data quality findings are recorded and the load continues. With ``fail_fast``, any violation or
    unreadable input excludes the entire run from bronze; other runs are not affected.
    """

    name: str
    fail_fast = False
    finding_zones = (VIOLATIONS, QUARANTINE)

    def __init__(self, landing: LandingZone, lake: Lake):
        self.landing = landing
        self.lake = lake
        self.findings = {
            zone: lake.snapshots(self.name, zone) for zone in self.finding_zones
        }

    @classmethod
    def run(
        cls, spark: SparkSession, landing_dir: str, lake_root: str | None = None
    ) -> Self:
        """Refresh the dataset and return it."""
        dataset = cls(LandingZone(spark, landing_dir), Lake(spark, lake_root))
        dataset.refresh()
        return dataset

    @abstractmethod
    def landed(self) -> DataFrame:
        """Return the source's landing zone rows, with their ID as the first column."""

    @abstractmethod
    def intake(self, runs: Sequence[Run], materializer: Materializer) -> IngestResult:
        """Decode and validate the given runs. Apply ``materializer`` to DataFrames shared by multiple outputs."""

    @cached_property
    def bronze(self) -> SnapshotStore:
        return self.lake.snapshots(self.name)

    def runs(self) -> list[Run]:
        return list_runs(self.landed())

    def rows_of(self, runs: Sequence[Run]) -> DataFrame:
        landing_df = filter_by_runs(self.landed(), runs)
        return repartition_small_scan(landing_df, "fetched_at", landing_df.columns[0])

    def store_bronze(self, df: DataFrame, runs: Sequence[Run]) -> None:
        self.bronze.write(df, runs)

    @property
    def gate_zones(self) -> tuple[str, ...]:
        """Zones that act as quality gates: any finding in them rejects the run."""
        return self.finding_zones if self.fail_fast else ()

    def refused(self, runs: Iterable[Run]) -> set[Run]:
        """Return the runs that failed a quality gate in their latest validation."""
        failed_timestamps = {
            ts
            for zone in self.gate_zones
            for ts in self.findings[zone].moments_with_rows()
        }
        return {run for run in runs if run.fetched_at in failed_timestamps}

    def is_newest_run_refused(self) -> bool:
        return self.fail_fast and bool(self.refused(self.runs()[-1:]))

    def pending_runs(self) -> list[Run]:
        """Return the landed runs with at least one output still to be written."""
        runs = self.runs()
        unvalidated_runs = {
            run for store in self.findings.values() for run in store.pending(runs)
        }
        return sorted(
            unvalidated_runs | (set(self.bronze.pending(runs)) - self.refused(runs))
        )

    def refresh(self) -> None:
        self.load_bronze()

    def load_bronze(self) -> None:
        runs = self.pending_runs()
        if not runs and self.bronze.exists():
            return
        with workspace() as materializer:
            result = self.intake(runs, materializer)

            def write_zone(zone: str) -> None:
                if zone == BRONZE:
                    self.store_bronze(
                        result.bronze, sorted(set(runs) - self.refused(runs))
                    )
                else:
                    self.findings[zone].write(
                        compact_partitions(result.findings[zone]), runs
                    )

            map_concurrently(self.lake.spark, write_zone, self.gate_zones)
            map_concurrently(
                self.lake.spark,
                write_zone,
                {BRONZE, *self.finding_zones}.difference(self.gate_zones),
            )
        for run in sorted(self.refused(runs)):
            self.lake.notify(
                f"Refused the {self.name} run {run.label}; see its {' and '.join(self.finding_zones)}"
            )


class SilverDataset(Dataset):
    """A source whose latest valid run is also published as a versioned silver table."""

    write_mode = "overwrite"

    @abstractmethod
    def to_silver(self, bronze_df: DataFrame) -> DataFrame:
        """Transform bronze rows to silver. The result may include ``fetched_at``, which is dropped on write."""

    @cached_property
    def silver(self) -> VersionedTable:
        return self.lake.table(self.name)

    def silver_rows(
        self, snapshot: Snapshot, materializer: Materializer
    ) -> DataFrame | None:
        """Return the silver rows for a snapshot, or None if it must not be published."""
        return self.to_silver(self.bronze.read([snapshot]))

    def refresh(self) -> None:
        self.load_bronze()
        self.publish_silver()

    def publish_silver(self) -> None:
        """Overwrite the silver data and schema from the latest publishable bronze snapshot.

        If late-arriving rows have invalidated the published run, this rolls back to the last valid one.
        """
        published_label = self.silver.last_note()
        snapshots = self.bronze.snapshots()
        rejected_runs = self.refused(snap.run for snap in snapshots)
        newest_first = (
            snap for snap in reversed(snapshots) if snap.run not in rejected_runs
        )
        for snapshot in takewhile(
            lambda snap: snap.run.label != published_label, newest_first
        ):
            with workspace() as materializer:
                if (silver_df := self.silver_rows(snapshot, materializer)) is None:
                    continue
                if self.silver.write(
                    silver_df.drop("fetched_at"),
                    self.write_mode,
                    snapshot.run.label,
                    snapshot.run,
                ):
                    self._announce()
                return

    def replay_silver(self) -> None:
        """Write a silver version for each snapshot that is new or has new rows, leaving the latest as current.

        All snapshots are processed in one pass, so use this only when ``to_silver`` transforms rows independently.
        """
        previous_versions = self.silver.versions()
        snapshots_by_run = {snap.run: snap for snap in self.bronze.snapshots()}
        if runs := self.silver.pending(snapshots_by_run):
            silver_df = self.to_silver(
                self.bronze.read([snapshots_by_run[run] for run in runs])
            )
            self.silver.replay(
                silver_df,
                F.col("fetched_at"),
                runs,
                drop=["fetched_at"],
                note=lambda run: run.label,
            )
        self.silver.restore_newest()
        if self.silver.versions() != previous_versions:
            self._announce()

    def _announce(self) -> None:
        self.lake.notify(TableSummary.of(self.name, self.silver.describe()).message)

    def read_silver(self) -> DataFrame:
        """Read the silver table, or return an empty DataFrame with its schema if nothing is published yet."""
        return (
            self.silver.read()
            if self.silver.exists()
            else self.to_silver(self.bronze.read([])).drop("fetched_at")
        )
