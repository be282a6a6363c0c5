"""Incrementally updated tables: current gas records and SCD Type 2 device history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.functions import jsonvalue as js
from millpond.functions.times import iso_time
from millpond.operators.changes import extend_history
from millpond.operators.frames import compact_partitions, repartition_small_scan
from millpond.operators.keyed import last_per_key
from millpond.operators.runs import filter_by_runs, list_runs
from millpond.sources.feeds import NATIONAL_CHARGE_POINTS
from millpond.sources.landing import LandingZone
from millpond.sources.responses import RECORD_ID, explode_records
from millpond.storage.lake import REJECTS, Lake
from millpond.storage.snapshots import SnapshotStore
from millpond.storage.tables import VersionedTable


def _plan_merge_steps[Item](
    runs: list[Item], table: VersionedTable
) -> list[list[Item]]:
    """Split runs into merge batches. The latest run gets its own table version so its changes can be queried.

    If there are no runs and the table does not exist, return one empty batch to create it.
    """
    batches = [batch for batch in (runs[:-1], runs[-1:]) if batch]
    return batches if batches or table.exists() else [[]]


def current_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate gas records, keeping the latest version per ``flow_id``.

    Every column is a min or max aggregate, so merging is order-independent and idempotent.
    """
    latest_version = F.max(
        F.struct("updated_at", "fetched_at", "line_id", "value_json", "flow_status")
    )
    merged = versions.groupBy("flow_id").agg(
        latest_version.alias("winner"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )
    return merged.select("flow_id", "winner.*", "first_fetched_at", "last_fetched_at")


def merge_gas_rows(table: VersionedTable, flows: DataFrame) -> None:
    """Upsert landed gas rows with a non-null ``flow_id`` into the table of current records."""
    versions = flows.filter(F.isnotnull("flow_id")).withColumns(
        {
            "updated_at": iso_time("last_update_date_time"),
            "first_fetched_at": F.col("fetched_at"),
            "last_fetched_at": F.col("fetched_at"),
        }
    )
    table.upsert(current_versions(versions), ["flow_id"], combine=current_versions)


def gas_upsert(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Upsert pending gas runs and return the current version of each record."""
    flows = LandingZone(spark, landing_dir).table("gas_flows")
    lake = Lake(spark, lake_root)
    table = lake.table("gas_records")
    rejects = lake.snapshots("gas_records", REJECTS)
    # Null-key rows are written to rejects last, so their snapshot also marks the run as merged.
    pending_runs = rejects.pending(list_runs(flows))
    for batch in _plan_merge_steps(pending_runs, table):
        merge_gas_rows(table, filter_by_runs(flows, batch))
    rejects.write(compact_partitions(flows.filter(F.isnull("flow_id"))), pending_runs)
    return table.read().select(
        "flow_id",
        "line_id",
        "value_json",
        "flow_status",
        "updated_at",
        "first_fetched_at",
        "last_fetched_at",
    )


def extract_device_states(responses: DataFrame) -> DataFrame:
    """Extract each device's state from its last record in each run of the charge point register."""
    id_cols = ["fetched_at", *RECORD_ID]
    devices = explode_records(responses, NATIONAL_CHARGE_POINTS).select(
        *id_cols,
        js.unpack(
            "record",
            "DeviceController",
            "Connector",
            device_id="ChargeDeviceId",
            status="ChargeDeviceStatus",
        ),
    )
    states = devices.select(
        *id_cols,
        js.text_columns("device_id", "status"),
        js.text(js.field("DeviceController", "OrganisationName")).alias("controller"),
        F.size(js.elements("Connector")).alias("connector_count"),
    )
    return last_per_key(states, ["fetched_at", "device_id"], RECORD_ID).drop(*RECORD_ID)


def charge_device_history(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Apply pending charge point register runs to the device state history and return it.

    The history is built from persisted per-run snapshots, so it does not require landed responses to be retained. If
    responses arrive late for an already applied run, the history is rebuilt without reparsing the other runs.
    """
    responses = LandingZone(spark, landing_dir).responses(NATIONAL_CHARGE_POINTS)
    lake = Lake(spark, lake_root)
    snapshot_store = lake.snapshots("charge_device_states")
    history = lake.table("charge_device_history")
    pending_runs = snapshot_store.pending(list_runs(responses))
    snapshot_store.write(
        extract_device_states(
            repartition_small_scan(filter_by_runs(responses, pending_runs))
        ),
        pending_runs,
    )
    update_history(history, snapshot_store, "device_id")
    return history.read()


def update_history(
    history: VersionedTable, snapshot_store: SnapshotStore, key: str
) -> None:
    """Apply new snapshots to a history table, rebuilding it if a previously applied snapshot has changed."""
    snapshots = snapshot_store.snapshots()

    def format_progress_note(count: int) -> str:
        return f"{count} runs of {sum(snapshot.run.landed for snapshot in snapshots[:count])} landed rows applied"

    applied_count = {
        format_progress_note(count): count for count in range(len(snapshots) + 1)
    }.get(history.last_note(), 0)
    for batch in _plan_merge_steps(snapshots[applied_count:], history):
        rows = snapshot_store.read(batch)
        note = format_progress_note(applied_count + len(batch))
        if applied_count:
            open_rows = history.read().filter(F.isnull("valid_to"))
            history.upsert(
                extend_history(open_rows, rows, key), [key, "valid_from"], note=note
            )
        else:
            history.write(extend_history(None, rows, key), "overwrite", note=note)
        applied_count += len(batch)
