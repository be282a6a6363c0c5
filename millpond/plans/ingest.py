"""Generic bronze ingestion for downloaded files, driven by the feed registry instead of source-specific code."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.functions import jsonvalue as js
from millpond.functions.text import whole_number
from millpond.operators.cells import get_column_by_key
from millpond.operators.frames import (
    compact_partitions,
    empty_frame,
    repartition_small_scan,
    union_with_schema,
)
from millpond.operators.runs import Run, runs_by_source
from millpond.session import map_concurrently, register_pickle_by_value
from millpond.sources.csv_files import csv_rows
from millpond.sources.files import (
    FILE_ID,
    ROW_ID,
    TABULAR_SCHEMA,
    content_text,
    decode,
    file_format,
    select_file_reports,
    has_suffix,
)
from millpond.sources.json_files import explode_json_lists
from millpond.sources.landing import LandingZone
from millpond.sources.registry import Registry, Source
from millpond.sources.responses import explode_violations
from millpond.sources.workbooks import sheet_rows
from millpond.storage.lake import REPORTS, VIOLATIONS, Lake
from millpond.storage.scratch import Materializer, workspace
from millpond.storage.snapshots import Transform, unchanged
from millpond.validation import checks
from millpond.validation.shapes import INTEGER, STRING, Object, required

METER_EXTRACTS = "meter_extracts"
METER_TEXTS = ("area_code", "authority", "quarter")
METER_COUNTS = ("total_meters", "smart_meters")

_REPORT_SCHEMA = """
    file_id bigint, source_name string, fetched_at timestamp, format string, status string, row_count bigint,
    problem string"""


@dataclass(frozen=True)
class IngestRules:
    """Optional validation and transformation settings for one source.

    Each raw row is validated against the schema in ``shape``, and ``count_as`` names a column for its violation count.
    If ``check_mode`` (taken from the registry by default) is ``fail_fast``, any violation excludes the run from bronze.
    ``transform`` receives a run's rows with one column per field and must preserve ``fetched_at``.
    """

    shape: Object | None = None
    transform: Transform = unchanged
    count_as: str | None = None
    check_mode: str | None = None


def store_name(source_name: str) -> str:
    """Return the generic snapshot store name. It is separate from the source's own dataset, whose layout differs."""
    return f"{source_name}.files"


class _SourceIngest:
    """Writes to one source's stores. The file report is written last, so it also serves as a run's completion marker."""

    def __init__(self, source: Source, rules: IngestRules, lake: Lake, name: str):
        self.rules = rules
        self.fails_fast = (rules.check_mode or source.check_mode) == "fail_fast"
        self.bronze = lake.snapshots(name)
        self.violations = lake.snapshots(name, VIOLATIONS)
        self.reports = lake.snapshots(name, REPORTS)

    def store(
        self, decoded_df: DataFrame, runs: list[Run], materializer: Materializer
    ) -> None:
        rows_df = decoded_df.filter(F.isnotnull("row_no"))
        count_cols = []
        if self.rules.shape:
            # JSON rows retain their data types in ``record``. Spreadsheet and CSV values are validated as strings.
            record = F.when(F.col("format") == "json", F.col("record")).otherwise(
                js.parse(F.to_json("cells"))
            )
            violations = checks.violations(self.rules.shape, "record").alias(
                "violations"
            )
            rows_df = materializer(
                rows_df.withColumn("record", record).select(
                    *ROW_ID, "cells", violations
                )
            )
            self.violations.write(
                compact_partitions(explode_violations(rows_df, *ROW_ID)), runs
            )
            count_cols = (
                [F.size("violations").cast("bigint").alias(self.rules.count_as)]
                if self.rules.count_as
                else []
            )

        rejected_timestamps = (
            self.violations.moments_with_rows() if self.fails_fast else set()
        )
        accepted_runs = [
            run for run in runs if run.fetched_at not in rejected_timestamps
        ]
        self.bronze.write_widened(
            rows_df.select(*ROW_ID, *count_cols, "cells"),
            accepted_runs,
            self.rules.transform,
        )

        status = F.when(F.isnotnull("problem"), "unreadable").when(
            F.col("fetched_at").isin(rejected_timestamps), "refused"
        )
        report_df = select_file_reports(decoded_df).withColumn(
            "status", status.otherwise("loaded")
        )
        row_count_expr = "IF(status = 'loaded', row_count, 0) AS row_count"
        self.reports.write(
            report_df.selectExpr(
                *FILE_ID, "format", "status", row_count_expr, "problem"
            ),
            runs,
        )


def ingest_files(
    files_df: DataFrame,
    registry: Registry,
    lake: Lake,
    rules: Mapping[str, IngestRules] | None = None,
    stored_as: Callable[[str], str] = store_name,
) -> DataFrame:
    """Write one bronze snapshot per registered source and run, and return a report with one row per file.

    Only runs that are new or have new files are decoded. Zip archives are handled by a separate job. Unreadable files
    are reported and do not block other files.
    """
    files_df = files_df.filter(~has_suffix(".zip")).withColumn("format", file_format())
    runs = runs_by_source(files_df)
    if unknown_sources := sorted(set(runs) - set(registry)):
        lake.notify(
            f"Skipped files of sources that are not in the feed registry: {', '.join(unknown_sources)}"
        )
    ingestors = {
        name: _SourceIngest(
            registry[name],
            (rules or {}).get(name, IngestRules()),
            lake,
            stored_as(name),
        )
        for name in runs
        if name in registry
    }

    if pending_runs := {
        name: source_runs
        for name, ingestor in ingestors.items()
        if (source_runs := ingestor.reports.pending(runs[name]))
    }:
        pending_filters = [
            (F.col("source_name") == name)
            & F.col("fetched_at").isin([run.fetched_at for run in source_runs])
            for name, source_runs in pending_runs.items()
        ]
        with workspace() as materializer:
            pending_df = repartition_small_scan(
                files_df.filter(reduce(or_, pending_filters)),
                "source_name",
                "fetched_at",
                "file_id",
            )
            decoded_df = materializer(_decode(pending_df, registry))

            def ingest_source(name: str) -> None:
                ingestors[name].store(
                    decoded_df.filter(F.col("source_name") == name),
                    pending_runs[name],
                    materializer,
                )

            map_concurrently(lake.spark, ingest_source, pending_runs)

    skipped_df = files_df.filter(F.col("source_name").isin(unknown_sources)).selectExpr(
        *FILE_ID, "format", "'unknown_source' AS status", "0L AS row_count"
    )
    return union_with_schema(
        lake.spark,
        [*(ingestor.reports.read() for ingestor in ingestors.values()), skipped_df],
        _REPORT_SCHEMA,
    )


def _decode(files_df: DataFrame, registry: Registry) -> DataFrame:
    """Decode all file formats into rows in one scan. JSON passes through the Python readers as text, to be parsed later."""
    register_pickle_by_value(sheet_rows)
    register_pickle_by_value(csv_rows)

    def parse_rows(
        file_format: str, content: bytes | None, sheet_name: str | None
    ) -> Iterable[dict]:
        if file_format == "json":
            return [{}]
        return (
            csv_rows(content)
            if file_format == "csv"
            else sheet_rows(content, sheet_name)
        )

    sheets = {
        name: source.sheet_name
        for name, source in registry.items()
        if source.sheet_name is not None
    }
    sheet_name_map = F.map_from_arrays(
        F.lit(list(sheets)), F.lit(list(sheets.values()))
    ).cast("map<string, string>")
    is_json = F.col("format") == "json"
    routed_df = files_df.withColumns(
        {
            "sheet_name": sheet_name_map[F.col("source_name")],
            "json_text": F.when(is_json, content_text()),
            "content": F.when(~is_json, F.col("content")),
        }
    )
    passthrough_cols = [*FILE_ID, "format", "json_text"]
    decoded_df = decode(
        routed_df,
        parse_rows,
        ["format", "content", "sheet_name"],
        passthrough_cols,
        TABULAR_SCHEMA,
    )
    return explode_json_lists(decoded_df, is_json, "json_text")


def registry_driven_ingest(
    spark: SparkSession,
    landing_dir: str,
    lake_root: str | None = None,
    *,
    rules: Mapping[str, IngestRules] | None = None,
) -> DataFrame:
    """Ingest every downloaded file using the reader for its extension, and report each file's status.

    Python callers can pass ``rules`` to set a validation schema and a transform for any source.
    """
    landing = LandingZone(spark, landing_dir)
    report_df = ingest_files(
        landing.table("landed_files"), Registry(landing), Lake(spark, lake_root), rules
    )
    return report_df.select("file_id", "source_name", "format", "status", "row_count")


def typed_meter_counts(rows: DataFrame) -> DataFrame:
    """Select the meter extract fields, parse the counts as integers, and derive the non-smart meter count."""
    total_meters, smart_meters = (
        whole_number(get_column_by_key(rows, key)) for key in METER_COUNTS
    )
    return rows.select(
        "fetched_at",
        "file_id",
        F.col("row_no").alias("record_no"),
        *[get_column_by_key(rows, key).alias(key) for key in METER_TEXTS],
        total_meters.alias("total_meters"),
        smart_meters.alias("smart_meters"),
        (total_meters - smart_meters).alias("other_meters"),
        "violations",
    )


def meter_extracts_job(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Validate the CSV and JSON meter extracts in lenient mode, write typed snapshots, and return all snapshot rows."""
    landing = LandingZone(spark, landing_dir)
    lake = Lake(spark, lake_root)
    name = METER_EXTRACTS
    schema = Object.of(required(STRING, *METER_TEXTS), required(INTEGER, *METER_COUNTS))
    rules = IngestRules(
        schema, typed_meter_counts, count_as="violations", check_mode="lenient"
    )
    ingest_files(
        landing.files(name),
        Registry(landing),
        lake,
        {name: rules},
        stored_as=lambda _: name,
    )
    if lake.snapshots(name).exists():
        return lake.snapshots(name).read()
    return typed_meter_counts(
        empty_frame(
            spark, "fetched_at timestamp, file_id bigint, row_no int, violations bigint"
        )
    )
