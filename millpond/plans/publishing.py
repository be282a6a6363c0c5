"""Jobs that publish landed data as versioned tables and then query them."""

from dataclasses import astuple
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.datasets.schemaless import records_to_maps
from millpond.functions import jsonvalue as js
from millpond.functions.times import to_micros, week_start
from millpond.operators.cells import (
    collect_keys_by_group,
    collapse_to_map,
    expand_discovered_keys,
)
from millpond.operators.frames import empty_frame, create_frame, union_with_schema
from millpond.operators.runs import filter_by_runs, list_runs, runs_by_source
from millpond.session import map_concurrently
from millpond.sources.feeds import (
    SHARED_TABLE,
    SMART_METERS,
    TRADE_BARRIERS,
    get_shared_feed,
)
from millpond.sources.landing import FLAT_TABLES, LandingZone
from millpond.sources.responses import explode_records, read_records
from millpond.storage.lake import MIRROR, Lake
from millpond.storage.scratch import workspace
from millpond.storage.summary import TableSummary
from millpond.storage.tables import VersionedTable


def publish_weekly(landing: LandingZone, lake: Lake, table_name: str) -> VersionedTable:
    """Publish a landed table with one version per week of ``fetched_at``, each holding that week's rows."""
    table = lake.table(table_name, MIRROR)
    table.catch_up(landing.table(table_name), week_start("fetched_at"))
    return table


def get_records_table(lake: Lake, source_name: str) -> VersionedTable:
    return lake.table(f"{source_name}.records")


def publish_records(responses: DataFrame, lake: Lake, note: str | None = None) -> None:
    """Publish each shared feed run that is new or has new responses as a version of its source's records table.

    Previously loaded runs are identified from table history. Each source's latest run becomes the current version.
    """
    source_runs = runs_by_source(responses)

    def publish_source(source_name: str) -> None:
        table = get_records_table(lake, source_name)
        if pending_runs := table.pending(source_runs[source_name]):
            source_responses = filter_by_runs(
                responses.filter(F.col("source_name") == source_name), pending_runs
            ).drop("source_name")
            records = explode_records(
                source_responses, get_shared_feed(source_name)
            ).withColumn("record", js.to_json("record"))
            table.replay(
                records, F.col("fetched_at"), pending_runs, note=lambda _: note
            )
        table.restore_newest(note)

    map_concurrently(lake.spark, publish_source, source_runs)


def silver_summary(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish the flat landed tables unchanged and return each table's schema, row and column counts, and size."""
    landing = LandingZone(spark, landing_dir)
    lake = Lake(spark, lake_root)

    def publish_table(name: str) -> tuple:
        summary = TableSummary.of(
            name, lake.table(f"{name}.full", MIRROR).write(landing.table(name))
        )
        return *astuple(summary), summary.message

    return create_frame(
        spark,
        map_concurrently(spark, publish_table, FLAT_TABLES),
        "table_name string, row_count bigint, column_count int, schema_text string, size_mb double, message string",
    )


def table_time_travel(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish the gas rows as weekly versions and read the version before the latest."""
    landing = LandingZone(spark, landing_dir)
    table = publish_weekly(landing, Lake(spark, lake_root), "gas_flows")
    latest_version = max(table.versions(), default=0)
    previous_version = max(latest_version - 1, 0)
    rows = (
        table.read(previous_version)
        if table.exists()
        else empty_frame(spark, landing.schema("gas_flows"))
    )
    version_exprs = (
        f"{previous_version}L AS version",
        f"{latest_version}L AS latest_version",
    )
    return rows.selectExpr(
        *version_exprs,
        "line_id",
        "fetched_at",
        "flow_id",
        "point_key",
        "value_json",
        "flow_status",
    )


def table_file_inventory(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish the gas rows as weekly versions and list each version's data files with their sizes and row counts."""
    return publish_weekly(
        LandingZone(spark, landing_dir), Lake(spark, lake_root), "gas_flows"
    ).files()


def table_history(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish each trade export run as a version of one table, and return the table's history, newest first."""
    table = Lake(spark, lake_root).table(TRADE_BARRIERS.table, MIRROR)
    exports = LandingZone(spark, landing_dir).responses(TRADE_BARRIERS)
    table.catch_up(exports, F.col("fetched_at"), note=TRADE_BARRIERS.name)
    return table.history()


def lake_table_listing(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Mirror each feed as a table with one version per run, then list all tables in the mirror zone."""
    responses = LandingZone(spark, landing_dir).table(SHARED_TABLE)
    lake = Lake(spark, lake_root)

    def mirror_source(name: str) -> None:
        lake.table(name, MIRROR).catch_up(
            responses.filter(F.col("source_name") == name), F.col("fetched_at")
        )

    map_concurrently(
        spark,
        mirror_source,
        [
            row.source_name
            for row in responses.select("source_name").distinct().collect()
        ],
    )

    def describe_table(name: str) -> DataFrame:
        table = lake.table(name, MIRROR)
        commit, rows = table.describe(), table.read()
        fetched_at = F.max(
            "fetched_at"
            if "fetched_at" in rows.columns
            else F.lit(None).cast("timestamp")
        )
        return rows.agg(fetched_at.alias("fetched_at")).withColumns(
            {
                "table_name": F.lit(name),
                "latest_version": F.lit(commit.version),
                "row_count": F.lit(commit.row_count),
            }
        )

    summaries = [describe_table(name) for name in lake.table_names(MIRROR)]
    return union_with_schema(
        spark,
        summaries,
        "table_name string, latest_version bigint, row_count bigint, fetched_at timestamp",
    )


def table_schema_overwrite(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish each smart meter run with its own schema and count non-null values per version and column."""
    table = Lake(spark, lake_root).table(SMART_METERS.name)
    with workspace() as persist:
        records = read_records(LandingZone(spark, landing_dir), SMART_METERS)
        rows = persist(records_to_maps(records).select("fetched_at", "cells"))
        keys_by_run = collect_keys_by_group(rows, F.unix_micros("fetched_at"))
        for keys, runs in groupby(
            table.pending(list_runs(rows)),
            lambda run: keys_by_run.get(to_micros(run.fetched_at), []),
        ):
            table.replay(
                expand_discovered_keys(rows, keys),
                F.col("fetched_at"),
                list(runs),
                drop=["fetched_at"],
            )
    table.restore_newest()

    def count_non_null_values(version: int) -> DataFrame:
        cells = collapse_to_map(table.read(version)).select(
            F.explode("cells").alias("column_name", "value")
        )
        counts = cells.groupBy("column_name").agg(F.count("value").alias("non_null"))
        return counts.withColumns(
            {
                "version": F.lit(version),
                "row_count": F.lit(table.describe(version).row_count),
            }
        )

    counts = [count_non_null_values(version) for version in table.versions()]
    return union_with_schema(
        spark,
        counts,
        "version bigint, column_name string, row_count bigint, non_null bigint",
    )
