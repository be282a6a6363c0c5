"""Jobs that write landed tables as numbered partitions that can be read and reloaded independently."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.functions.times import day_start, utc
from millpond.operators.runs import Run, filter_by_runs, list_runs
from millpond.sources.landing import LandingZone
from millpond.storage.lake import Lake
from millpond.storage.partitions import with_batch_columns


def run_number(timestamp: Column, runs: list[Run]) -> Column:
    """Return the zero-based index of the run at ``timestamp``. An array lookup avoids a join and a shuffle."""
    run_timestamps = F.lit([run.fetched_at for run in runs]).cast("array<timestamp>")
    return (F.array_position(run_timestamps, timestamp) - 1).cast("int")


def partitioned_batch_write(
    spark: SparkSession,
    landing_dir: str,
    lake_root: str | None = None,
    loaded_at: datetime = utc(2024, 11, 5),
    reloaded_at: datetime = utc(2024, 11, 6),
) -> DataFrame:
    """Write each gas run as a partition, reload the latest one, and return all rows in batch order."""
    flows = LandingZone(spark, landing_dir).table("gas_flows")
    runs = list_runs(flows)
    batch_id = run_number(F.col("fetched_at"), runs)

    partition_store = Lake(spark, lake_root).partitions("gas_flows.partitions")
    partition_store.write(with_batch_columns(flows, batch_id, loaded_at))
    partition_store.write(
        with_batch_columns(filter_by_runs(flows, runs[-1:]), batch_id, reloaded_at)
    )
    rows = partition_store.read().select(
        "batch_id", "process_timestamp", "line_id", "flow_id", "value_json"
    )
    # Range partitioning cannot split equal sort keys, so sorting by batch_id alone would send each run to one task.
    return rows.orderBy("batch_id", "line_id")


def single_partition_read(
    spark: SparkSession,
    landing_dir: str,
    lake_root: str | None = None,
    batch_id: int = 3,
) -> DataFrame:
    """Write the fault rows partitioned by day and read back only the ``batch_id`` partition."""
    faults = LandingZone(spark, landing_dir).table("fault_rows")
    fetch_day = day_start("fetched_at")
    daily_runs = list_runs(faults.select(fetch_day.alias("fetched_at")))

    partition_store = Lake(spark, lake_root).partitions("fault_rows.partitions")
    partition_store.write(
        faults.withColumn("batch_id", run_number(fetch_day, daily_runs))
    )
    return partition_store.read(batch_id).select(
        "row_id",
        "batch_id",
        "fetched_at",
        "incidentreference",
        "powercuttype",
        "nocustomeraffected",
        "postcodesaffected",
    )
