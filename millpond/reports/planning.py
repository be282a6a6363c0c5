"""Reports on renewable energy and heat network projects in the latest planning workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.datasets.sheets import HeatNetworks, NamedSheet, RenewablePlanning
from millpond.functions.text import decimal
from millpond.operators.frames import repartition_small_scan, union_by_name
from millpond.operators.keyed import last_per_key
from millpond.operators.runs import filter_latest_run
from millpond.sources.files import select_data_rows
from millpond.sources.landing import LandingZone
from millpond.sources.workbooks import read_sheet

# Each sheet's column headers for project reference, technology, capacity and status, in that order.
PROJECT_HEADERS = {
    RenewablePlanning: ("Ref ID", "Technology", "Capacity (MW)", "Development Status"),
    HeatNetworks: ("Ref. No.", "Heat Source", "Capacity (MWth)", "Development Status"),
}


def _read_project_rows(landing: LandingZone, sheet: type[NamedSheet]) -> DataFrame:
    rows = select_data_rows(
        read_sheet(
            repartition_small_scan(filter_latest_run(landing.files(sheet.name))),
            sheet.sheet_name,
        )
    )
    reference, technology, capacity, status = (
        F.col("cells")[header] for header in PROJECT_HEADERS[sheet]
    )
    return rows.filter(F.isnotnull(reference)).select(
        F.lit(sheet.name).alias("source_name"),
        reference.alias("reference"),
        "file_id",
        "row_no",
        F.lower(F.trim(technology)).alias("technology"),
        F.lower(F.trim(status)).alias("status"),
        decimal(capacity).alias("capacity"),
    )


def planning_capacity_by_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Aggregate project counts and capacity by source, technology and status, keeping the last row per project."""
    landing = LandingZone(spark, landing_dir)
    rows = union_by_name(
        _read_project_rows(landing, sheet) for sheet in PROJECT_HEADERS
    ).fillna("", ["technology", "status"])
    projects = last_per_key(rows, ["source_name", "reference"], ["file_id", "row_no"])
    return projects.groupBy("source_name", "technology", "status").agg(
        F.count("*").alias("projects"),
        F.count_if(F.isnull("capacity")).alias("without_capacity"),
        F.coalesce(F.sum("capacity"), F.lit(0.0)).alias("capacity_mw"),
    )
