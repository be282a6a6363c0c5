"""Streaming jobs for the live power fault sheet: a per-batch archive, and the current state of each incident."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.datasets.faults import (
    INCIDENT_ID_COLUMN,
    parse_customer_count,
    filter_incidents,
)
from millpond.functions.times import EPOCH, from_micros, iso_time
from millpond.sources.landing import LandingZone
from millpond.storage.lake import Lake
from millpond.storage.partitions import PartitionedDataset, with_batch_columns
from millpond.streaming.runner import Rollup, for_each_batch

_LATEST_ROW_COLUMNS = ("row_id", "powercuttype", "creationdatetime", "restoreddatetime")


def store_batch(
    archive: PartitionedDataset, batch_df: DataFrame, batch_id: int
) -> None:
    """Write a micro-batch to its own partition. Processing timestamps never decrease, even with clock skew."""
    processed_at = datetime.now(timezone.utc)
    if earlier_ids := [
        archived_id for (archived_id,) in archive.partitions() if archived_id < batch_id
    ]:
        previous_micros = (
            archive.read(max(earlier_ids))
            .select(F.unix_micros("process_timestamp"))
            .first()[0]
        )
        processed_at = max(processed_at, from_micros(previous_micros))
    archive.write(with_batch_columns(batch_df, batch_id, processed_at))


def stream_batch_sink(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Archive newly landed fault rows by micro-batch, and return all rows with their batch ID and processing time."""
    lake = Lake(spark, lake_root)
    stream_df = LandingZone(spark, landing_dir).stream("fault_rows")
    archive = lake.partitions("fault_rows.archive")
    archive.declare(with_batch_columns(stream_df, 0, EPOCH).schema)
    for_each_batch(
        stream_df,
        lake,
        "fault_archive",
        lambda batch_df, batch_id: store_batch(archive, batch_df, batch_id),
    )
    return archive.read().select(
        "row_id",
        "fetched_at",
        INCIDENT_ID_COLUMN,
        "powercuttype",
        "batch_id",
        "process_timestamp",
    )


def _extract_observations(faults: DataFrame) -> DataFrame:
    latest = F.struct(*_LATEST_ROW_COLUMNS)
    return filter_incidents(faults).select(
        INCIDENT_ID_COLUMN,
        "fetched_at",
        parse_customer_count().alias("customers"),
        latest.alias("latest"),
    )


def _aggregate_per_run(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(INCIDENT_ID_COLUMN, "fetched_at").agg(
        *[F.max(name).alias(name) for name in ("customers", "latest")]
    )


def _compute_incident_states(sightings: DataFrame) -> DataFrame:
    incidents_df = sightings.groupBy(INCIDENT_ID_COLUMN).agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count("*").alias("sightings"),
        F.max("customers").alias("peak_customers"),
        F.max_by("latest", "fetched_at").alias("latest"),
    )
    outage_micros = F.unix_micros(iso_time("latest.restoreddatetime")) - F.unix_micros(
        iso_time("latest.creationdatetime")
    )
    return incidents_df.withColumn("outage_micros", outage_micros).selectExpr(
        *incidents_df.drop("latest").columns,
        "latest.powercuttype AS state",
        "IF(outage_micros >= 0, outage_micros div 1000000, NULL) AS outage_seconds",
    )


INCIDENT_STATES = Rollup(
    "incident_states",
    extract=_extract_observations,
    detail_key=[INCIDENT_ID_COLUMN, "fetched_at"],
    reduce=_aggregate_per_run,
    group_key=[INCIDENT_ID_COLUMN],
    summarise=_compute_incident_states,
)


def stream_fault_state(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Update each incident's state from newly landed sheet rows, and return the table of current states."""
    # Column pruning inside foreachBatch is not pushed down to the stream's scan, so select the columns here.
    required_columns = (
        INCIDENT_ID_COLUMN,
        "fetched_at",
        "nocustomeraffected",
        *_LATEST_ROW_COLUMNS,
    )
    stream_df = (
        LandingZone(spark, landing_dir).stream("fault_rows").select(*required_columns)
    )
    return INCIDENT_STATES.run(stream_df, Lake(spark, lake_root))
