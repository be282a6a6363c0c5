"""Streaming jobs for energy data: a change feed of gas records, and daily carbon intensity per region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.datasets.carbon import with_first_reading
from millpond.functions import jsonvalue as js
from millpond.functions.columns import project_once
from millpond.functions.times import iso_time, utc_date
from millpond.operators.frames import repartition_small_scan
from millpond.operators.keyed import last_per_key
from millpond.sources.feeds import CARBON_INTENSITY
from millpond.sources.landing import LandingZone
from millpond.sources.responses import with_records
from millpond.storage.lake import STREAMS, Lake
from millpond.streaming.runner import Rollup, for_each_batch

GAS_VERSION_KEY = ["flow_id", "last_update_date_time", "value_json", "flow_status"]


def deduplicate_gas_versions(flows_df: DataFrame) -> DataFrame:
    """Emit each version of a gas record only in the first micro-batch that contains it. Requires update output mode.

    ``dropDuplicates`` would send all duplicates of a version to one task, whereas an aggregation combines them before
    the shuffle. In a stream, ``current_timestamp`` is the batch timestamp, even when a batch is replayed on restart.
    """
    observations_df = flows_df.filter(F.isnotnull("flow_id")).select(
        *GAS_VERSION_KEY, F.current_timestamp().alias("batch_time")
    )
    versions_df = observations_df.groupBy(*GAS_VERSION_KEY).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return versions_df.filter("is_new").select(*GAS_VERSION_KEY)


def stream_gas_revisions(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Append each version of a gas record to a change feed when it is first seen, and return the whole feed.

    Duplicates can arrive arbitrarily late, so the deduplication state never expires and is kept on disk.
    """
    lake = Lake(spark, lake_root)
    flows_df = LandingZone(spark, landing_dir).stream("gas_flows")
    versions_df = deduplicate_gas_versions(flows_df)
    change_feed = lake.partitions("gas_revisions", STREAMS)
    change_feed.declare(versions_df.withColumn("batch_id", F.lit(0)).schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        change_feed.write(batch_df.withColumn("batch_id", F.lit(batch_id)))

    for_each_batch(versions_df, lake, "gas_revisions", append_batch)
    return change_feed.read().select(*GAS_VERSION_KEY)


def _extract_half_hourly_forecasts(responses: DataFrame) -> DataFrame:
    """Extract the forecast from each response that has a valid region ID, period start and numeric forecast."""
    readings_df = with_first_reading(
        with_records(
            repartition_small_scan(responses), CARBON_INTENSITY, spelling=False
        )
    )
    fields_df = readings_df.select(
        "fetched_at", "response_id", "regionid", "forecast", js.text_columns("from")
    )
    typed_columns = project_once(
        region_id=js.parse_integer("regionid"),
        period_start=iso_time("from"),
        forecast=js.number("forecast"),
    )
    return (
        fields_df.select("fetched_at", "response_id", typed_columns)
        .dropna()
        .withColumn("period_date", utc_date("period_start"))
    )


def _get_latest_revisions(half_hours: DataFrame) -> DataFrame:
    return last_per_key(
        half_hours, ["region_id", "period_start"], ["fetched_at", "response_id"]
    )


def _aggregate_daily(half_hours: DataFrame) -> DataFrame:
    return half_hours.groupBy("region_id", "period_date").agg(
        F.count("*").alias("periods"),
        F.avg("forecast").alias("mean_forecast"),
        F.min("forecast").alias("min_forecast"),
        F.max("forecast").alias("max_forecast"),
    )


CARBON_DAILY = Rollup(
    "carbon_daily",
    extract=_extract_half_hourly_forecasts,
    detail_key=["region_id", "period_start"],
    reduce=_get_latest_revisions,
    group_key=["region_id", "period_date"],
    summarise=_aggregate_daily,
)


def stream_carbon_daily(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Update daily carbon intensity per region from newly landed responses, and return the daily table."""
    return CARBON_DAILY.run(
        LandingZone(spark, landing_dir).stream(CARBON_INTENSITY.table),
        Lake(spark, lake_root),
    )
