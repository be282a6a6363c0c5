"""The data lake: a root folder with one zone for each kind of data.

``bronze``      near-raw snapshots of each run
``silver``      versioned tables for downstream consumers
``mirror``      versioned, unvalidated copies of landing tables
``violations``  schema violations found in each run
``quarantine``  unreadable responses and files
``rejects``     individual records that failed conversion
``reports``     versioned tables written by data quality reports
``streams``     output and checkpoints of incremental jobs
"""

import logging
from collections.abc import Callable, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from millpond.storage.batches import BatchSet
from millpond.storage.folders import Folder
from millpond.storage.partitions import PartitionedDataset
from millpond.storage.scratch import create_scratch_folder
from millpond.storage.snapshots import SnapshotStore
from millpond.storage.tables import VersionedTable

BRONZE = "bronze"
SILVER = "silver"
MIRROR = "mirror"
VIOLATIONS = "violations"
QUARANTINE = "quarantine"
REJECTS = "rejects"
REPORTS = "reports"
STREAMS = "streams"

logger = logging.getLogger("millpond")


class Lake:
    """Factory for the stores under a lake root.

    If ``root`` is omitted, an empty lake is created in the cluster's checkpoint folder, which is useful for trial
    runs. ``notify`` receives user-facing messages, such as the summary of a published table, and defaults to logging.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        notify: Callable[[str], None] = logger.info,
    ):
        self.spark = spark
        self.root = (
            create_scratch_folder(spark, "lake")
            if root is None
            else Folder(spark, root)
        )
        self.notify = notify

    def folder(self, zone: str, name: str) -> Folder:
        return self.root / zone / _folder_name(name)

    def snapshots(
        self, name: str, zone: str = BRONZE, file_format: str = "parquet"
    ) -> SnapshotStore:
        return SnapshotStore(self.folder(zone, name), file_format)

    def batches(self, name: str, run_column: str = "fetched_at") -> BatchSet:
        return BatchSet(self.folder(BRONZE, name), run_column=run_column)

    def partitions(
        self, name: str, zone: str = BRONZE, keys: Sequence[str] = ("batch_id",)
    ) -> PartitionedDataset:
        return PartitionedDataset(self.folder(zone, name), keys)

    def table(self, name: str, zone: str = SILVER) -> VersionedTable:
        return VersionedTable(self.folder(zone, name))

    def table_names(self, zone: str = SILVER) -> list[str]:
        """Return the names of the versioned tables in a zone, discovered by listing storage."""
        names = [
            unquote(folder.removeprefix("=")) for folder in (self.root / zone).names()
        ]
        return sorted(name for name in names if self.table(name, zone).exists())


def _folder_name(name: str) -> str:
    """Escape a name that may come from input data, to prevent path traversal, glob expansion and hidden folders."""
    escaped = quote(name, safe="")
    return escaped if escaped[:1].isalnum() else f"={escaped}"
