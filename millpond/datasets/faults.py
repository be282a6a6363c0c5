"""Live power faults: a sheet with one row per incident, republished every few hours until power is restored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.datasets.base import IngestResult, SilverDataset
from millpond.functions.columns import ColumnOrName
from millpond.functions.text import whole_number
from millpond.operators.cells import expand_map
from millpond.operators.runs import Run
from millpond.sources.feeds import FAULT_HEADERS
from millpond.sources.files import ROW_ID, select_data_rows, select_unreadable_files
from millpond.sources.workbooks import read_sheet
from millpond.storage.lake import QUARANTINE, VIOLATIONS
from millpond.storage.scratch import Materializer

INCIDENT_ID_COLUMN = "incidentreference"


def filter_incidents(faults: DataFrame) -> DataFrame:
    return faults.filter(F.isnotnull(INCIDENT_ID_COLUMN))


def parse_customer_count() -> Column:
    """Parse the number of affected customers, returning null for values such as "unknown"."""
    return whole_number("nocustomeraffected")


def find_unknown_fault_headers(headers: ColumnOrName) -> Column:
    return F.array_except(headers, F.lit(FAULT_HEADERS))


class LiveFaults(SilverDataset):
    """Columns may be missing or reordered, but a run with data under an unknown header is rejected."""

    name = "live_faults"
    fail_fast = True

    def landed(self) -> DataFrame:
        return self.landing.files(self.name)

    def intake(self, runs: Sequence[Run], materialize: Materializer) -> IngestResult:
        sheets = materialize(read_sheet(self.rows_of(runs)))
        rows = select_data_rows(sheets)
        unknown_header = F.explode(find_unknown_fault_headers(F.map_keys("cells")))
        violations = rows.select(
            *ROW_ID, unknown_header.alias("loc"), F.lit("extra").alias("code")
        )
        return IngestResult(
            expand_map(rows, FAULT_HEADERS),
            {VIOLATIONS: violations, QUARANTINE: select_unreadable_files(sheets)},
        )

    def to_silver(self, bronze: DataFrame) -> DataFrame:
        return bronze


def live_faults_job(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Refresh the live power faults and return silver: the sheet rows of the latest accepted run."""
    return LiveFaults.run(spark, landing_dir, lake_root).read_silver()
