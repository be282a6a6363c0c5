"""Workbooks without a declared schema: renewable energy planning and heat networks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millpond.datasets.base import Dataset, IngestResult
from millpond.operators.cells import get_column_by_key, filled_cells
from millpond.operators.reshape import unpack_struct, pack_struct
from millpond.operators.runs import Run
from millpond.sources.files import ROW_ID, select_data_rows, select_unreadable_files
from millpond.sources.workbooks import read_sheet
from millpond.storage.lake import QUARANTINE
from millpond.storage.scratch import Materializer

# Maps heat network sheet headers to column names.
HEAT_NETWORK_COLUMN_RENAMES = {
    "Ref. No.": "ref_no",
    "Scheme Name": "scheme_name",
    "Heat Source": "heat_source",
    "Capacity (MWth)": "capacity",
    "Development Status": "status",
    "Cooling": "cooling",
}


class NamedSheet(Dataset):
    """A sheet without a declared schema. Each row is stored as one struct, ``items``, with a field per header."""

    sheet_name: str
    finding_zones = (QUARANTINE,)

    def landed(self) -> DataFrame:
        return self.landing.files(self.name)

    def intake(self, runs: Sequence[Run], materialize: Materializer) -> IngestResult:
        sheets = materialize(read_sheet(self.rows_of(runs), self.sheet_name))
        return IngestResult(
            select_data_rows(sheets), {QUARANTINE: select_unreadable_files(sheets)}
        )

    def store_bronze(self, df: DataFrame, runs: Sequence[Run]) -> None:
        self.bronze.write_widened(
            df, runs, finish=lambda wide_df: pack_struct(wide_df, "items", keep=ROW_ID)
        )

    def read_unwrapped(self) -> DataFrame:
        return self.bronze.read(
            prepare=lambda snapshot: unpack_struct(snapshot, "items")
        )


class RenewablePlanning(NamedSheet):
    name = "renewable_planning"
    sheet_name = "REPD"


class HeatNetworks(NamedSheet):
    name = "heat_networks"
    sheet_name = "Heat Networks"


def renewable_planning_bronze(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest renewable planning workbooks and return all snapshots in long format: one row per populated cell."""
    return filled_cells(
        RenewablePlanning.run(spark, landing_dir, lake_root).read_unwrapped()
    )


def heat_networks_bronze(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest heat network workbooks and return the schemes of all snapshots with normalized column names."""
    schemes = HeatNetworks.run(spark, landing_dir, lake_root).read_unwrapped()
    columns = [
        get_column_by_key(schemes, header).alias(name)
        for header, name in HEAT_NETWORK_COLUMN_RENAMES.items()
    ]
    return schemes.select(*ROW_ID, *columns)
