"""Reports on the contents of landed workbooks and CSV extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.datasets.faults import LiveFaults, find_unknown_fault_headers
from millpond.functions.text import decimal, join_sorted, whole_number
from millpond.operators.frames import repartition_small_scan
from millpond.sources.csv_files import read_csv
from millpond.sources.feeds import FAULT_HEADERS
from millpond.sources.files import (
    WORKBOOK_SUFFIXES,
    select_file_reports,
    has_suffix,
    select_unreadable_files,
)
from millpond.sources.landing import LandingZone
from millpond.sources.workbooks import read_cells, read_sheet
from millpond.storage.lake import REPORTS, Lake
from millpond.storage.scratch import materialize


def workbook_cells(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return the non-empty cells of all landed workbooks and record unreadable workbooks in a report table."""
    workbooks = (
        LandingZone(spark, landing_dir)
        .table("landed_files")
        .filter(has_suffix(*WORKBOOK_SUFFIXES))
    )
    cells = materialize(read_cells(repartition_small_scan(workbooks)))
    Lake(spark, lake_root).table("unreadable_workbooks", REPORTS).write(
        select_unreadable_files(cells).hint("rebalance")
    )
    return cells.filter(F.isnull("problem")).select(
        "file_id", "sheet_no", "sheet_name", "row_no", "col_no", "cell_type", "value"
    )


def fault_sheet_header_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compare each fault workbook's headers with the expected headers to explain why a run was rejected."""
    sheets = select_file_reports(
        read_sheet(
            repartition_small_scan(
                LandingZone(spark, landing_dir).files(LiveFaults.name)
            )
        )
    )
    extra_headers = find_unknown_fault_headers("headers")
    violation_count = F.col("row_count") * F.array_size(extra_headers)
    status = (
        F.when(F.isnotnull("problem"), "unreadable")
        .when(violation_count > 0, "refused")
        .otherwise("ok")
    )
    return sheets.select(
        "file_id",
        status.alias("status"),
        F.col("row_count").alias("data_rows"),
        join_sorted(extra_headers).alias("extra_headers"),
        join_sorted(F.array_except(F.lit(FAULT_HEADERS), "headers")).alias(
            "missing_headers"
        ),
        violation_count.alias("violations"),
    )


def csv_file_scan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all landed CSV meter extracts as typed records, resolving columns by each file's header."""
    extracts = (
        LandingZone(spark, landing_dir).table("landed_files").filter(has_suffix(".csv"))
    )
    records = read_csv(extracts).filter(F.isnotnull("row_no"))
    cells = F.col("cells")
    return records.select(
        "file_id",
        F.col("row_no").alias("record_no"),
        cells["area_code"].alias("area_code"),
        cells["authority"].alias("authority"),
        whole_number(cells["total_meters"]).alias("total_meters"),
        whole_number(cells["smart_meters"]).alias("smart_meters"),
        decimal(cells["smart_share"]).alias("smart_share"),
        cells["quarter"].alias("quarter"),
        cells["comment"].alias("comment"),
        "ragged",
    )
