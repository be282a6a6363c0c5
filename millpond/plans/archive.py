"""Jobs that archive whole feeds in the lake without validation: raw snapshots, a resumable backfill and batch exports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.datasets.schemaless import records_to_maps
from millpond.errors import NoDataError
from millpond.functions import jsonvalue as js
from millpond.functions.times import utc
from millpond.operators.cells import get_column_by_key
from millpond.operators.frames import union_by_name, union_with_schema
from millpond.operators.runs import Run, filter_by_runs, list_runs, runs_by_source
from millpond.session import map_concurrently
from millpond.sources.feeds import (
    NATIONAL_CHARGE_POINTS,
    SHARED_TABLE,
    SMART_METERS,
    get_shared_feed,
)
from millpond.sources.json_files import read_json_lines, write_json_lines
from millpond.sources.landing import LandingZone
from millpond.sources.registry import Registry
from millpond.sources.responses import (
    RECORD_ID,
    explode_records,
    read_records,
    with_records,
)
from millpond.storage.lake import BRONZE, Lake
from millpond.storage.scratch import workspace
from millpond.storage.snapshots import SnapshotStore, snapshot_name

METER_FIELDS = "area_code authority local_authority total_meters smart_meters prepay_meters audited comment".split()


def get_record_store(lake: Lake, source_name: str) -> SnapshotStore:
    """Return a feed's backfill snapshot store, which holds one row per record as JSON."""
    return lake.snapshots(f"{source_name}.records")


def read_record_rows(
    landing: LandingZone, source_name: str, runs: list[Run]
) -> DataFrame:
    feed = get_shared_feed(source_name)
    records_df = explode_records(filter_by_runs(landing.responses(feed), runs), feed)
    return records_df.withColumn("record", js.to_json("record"))


def list_registered_runs(landing: LandingZone, lake: Lake) -> dict[str, list[Run]]:
    """List the landed runs of each registered feed in the shared table, and report unregistered sources."""
    registry = Registry(landing)
    runs = runs_by_source(landing.table(SHARED_TABLE))
    if unknown_sources := sorted(set(runs) - set(registry)):
        lake.notify(
            f"Skipped sources that are not in the feed registry: {', '.join(unknown_sources)}"
        )
    return {name: source_runs for name, source_runs in runs.items() if name in registry}


def backfill(
    landing: LandingZone,
    lake: Lake,
    before: datetime | None = None,
    note: str | None = None,
) -> int:
    """Load every run that has no completed snapshot, and return the number of runs loaded.

    Progress is read from the lake, so repeating the call resumes an interrupted backfill.
    """
    runs = list_registered_runs(landing, lake)

    def backfill_source(name: str) -> int:
        store = get_record_store(lake, name)
        pending_runs = store.pending(
            run for run in runs[name] if before is None or run.fetched_at < before
        )
        if pending_runs:
            store.write(
                read_record_rows(landing, name, pending_runs), pending_runs, note
            )
        return len(pending_runs)

    return sum(map_concurrently(lake.spark, backfill_source, runs))


def _read_latest_snapshot(
    store: SnapshotStore, as_of: datetime | None = None
) -> DataFrame:
    """Read the latest snapshot, or an empty DataFrame if none exists. Empty runs are marked complete but skipped here."""
    try:
        return store.read([store.latest(as_of, skip_empty=True)])
    except NoDataError:
        return store.read([])


def json_snapshot_latest(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the parseable responses of each feed and run as a raw JSON snapshot, then read each feed's latest."""
    landing = LandingZone(spark, landing_dir)
    lake = Lake(spark, lake_root)
    runs = runs_by_source(landing.table(SHARED_TABLE))

    def write_and_read_latest(name: str) -> DataFrame:
        feed = get_shared_feed(name)
        store = lake.snapshots(f"{name}.responses", file_format="json")
        parseable_df = with_records(
            landing.responses(feed), feed, spelling=False
        ).filter(F.isnotnull("records"))
        store.write(parseable_df.drop("records"), runs[name])
        return _read_latest_snapshot(store).withColumn("source_name", F.lit(name))

    latest_df = union_with_schema(
        spark,
        map_concurrently(spark, write_and_read_latest, runs),
        landing.schema(SHARED_TABLE),
    )
    return with_records(latest_df, spelling=False).select(
        "response_id",
        "source_name",
        snapshot_name("source_name"),
        F.array_size("records").cast("bigint").alias("record_count"),
        "body",
    )


def parquet_snapshot_latest(
    spark: SparkSession,
    landing_dir: str,
    lake_root: str | None = None,
    as_of: datetime = utc(2024, 10, 27, 12),
) -> DataFrame:
    """Write each gas run as a Parquet snapshot, then read the latest snapshot and the one current at ``as_of``."""
    flows_df = LandingZone(spark, landing_dir).table("gas_flows")
    store = Lake(spark, lake_root).snapshots("gas_flows.rows")
    store.write(flows_df, list_runs(flows_df))
    snapshot_dfs = {
        "latest": _read_latest_snapshot(store),
        "as_of": _read_latest_snapshot(store, as_of),
    }
    return union_by_name(
        df.withColumn("request", F.lit(name)) for name, df in snapshot_dfs.items()
    ).selectExpr(
        "request",
        "fetched_at AS snapshot_ts",
        "line_id",
        "flow_id",
        "point_key",
        "period_from",
        "value_json",
    )


def fixed_size_batches(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Export all gas rows in landing order as 2,000-row files, then read them back and summarise each batch."""
    flows_df = LandingZone(spark, landing_dir).table("gas_flows")
    runs = list_runs(flows_df)
    export_runs = (
        [Run(runs[-1].fetched_at, sum(run.landed for run in runs))] if runs else []
    )
    exported_at = F.lit(export_runs[0].fetched_at if export_runs else None).cast(
        "timestamp"
    )

    store = Lake(spark, lake_root).batches(
        "gas_flows.batches", run_column="exported_at"
    )
    # Duplicate rows share a line_id. Break ties by row index and file path so the order is deterministic across tasks.
    order_by = [
        F.col("line_id"),
        F.col("_metadata.row_index"),
        F.xxhash64("_metadata.file_path"),
    ]
    store.write_batches(
        flows_df.withColumn("exported_at", exported_at), export_runs, order_by
    )
    exported_df = store.read_batches(export_runs) if export_runs else store.read([])
    return exported_df.groupBy("batch_number").agg(
        F.count("*").alias("row_count"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )


def batch_concat_ragged(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write each smart meter run with its own schema, then read all runs as one table, merging columns by name."""
    landing = LandingZone(spark, landing_dir)
    store = Lake(spark, lake_root).snapshots(f"{SMART_METERS.name}.batches")
    with workspace() as materializer:
        records_df = materializer(records_to_maps(read_records(landing, SMART_METERS)))
        store.write_widened(records_df, list_runs(landing.responses(SMART_METERS)))
    meters_df = store.read()
    return meters_df.select(
        *RECORD_ID,
        "fetched_at",
        *[get_column_by_key(meters_df, key).alias(key) for key in METER_FIELDS],
    )


def json_lines_split(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Split the charge point register's large pages into JSON Lines, and summarise each device from those files."""
    folder = (
        Lake(spark, lake_root)
        .folder(BRONZE, f"{NATIONAL_CHARGE_POINTS.name}.lines")
        .new_child()
    )
    write_json_lines(
        read_records(LandingZone(spark, landing_dir), NATIONAL_CHARGE_POINTS),
        folder.path,
    )
    devices_df = read_json_lines(spark, folder.path).select(
        "*",
        js.unpack(
            "record",
            "Connector",
            device_id="ChargeDeviceId",
            device_name="ChargeDeviceName",
        ),
    )
    return devices_df.select(
        *RECORD_ID,
        js.text_columns("device_id", "device_name"),
        F.size(js.keys("record")).alias("field_count"),
        F.size(js.elements("Connector")).alias("connector_count"),
    )
