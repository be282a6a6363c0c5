"""Jobs that reshape landed data into flat, fully typed tables for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.operators.flatten import flatten_long, flatten_wide
from millpond.operators.frames import union_by_name
from millpond.operators.inference import infer_columns
from millpond.operators.reshape import fill_null_columns, count_non_nulls
from millpond.sources.feeds import (
    DATA_ROADMAP,
    GAS_FIELDS,
    SMART_METERS,
    TRADE_BARRIERS,
)
from millpond.sources.landing import LandingZone
from millpond.sources.responses import RECORD_ID, read_records
from millpond.storage.lake import Lake
from millpond.storage.scratch import materialize, workspace


def recursive_flatten_long(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Flatten trade barriers and roadmap tickets from all runs to one row per record and leaf path."""
    landing = LandingZone(spark, landing_dir)
    records = union_by_name(
        read_records(landing, feed).select(
            F.lit(feed.name).alias("source_name"), *RECORD_ID, "record"
        )
        for feed in (TRADE_BARRIERS, DATA_ROADMAP)
    )
    return flatten_long(records)


def recursive_flatten_wide(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Flatten trade barriers from all runs to one row per record and one string column per leaf path."""
    return flatten_wide(
        read_records(LandingZone(spark, landing_dir), TRADE_BARRIERS).select(
            *RECORD_ID, "record"
        )
    )


def smart_meters_typed(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish the latest smart meter run with column types inferred from all of its records."""
    records = read_records(
        LandingZone(spark, landing_dir), SMART_METERS, newest_only=True
    )
    table = Lake(spark, lake_root).table("smart_meters_typed")
    with workspace() as persist:
        table.write(infer_columns(persist(records.select(*RECORD_ID, "record"))))
    return table.read()


def null_column_repair(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the gas rows with each run's all-null columns filled with '', and report null counts before and after."""
    flows = LandingZone(spark, landing_dir).table("gas_flows")
    counts_before = materialize(
        count_non_nulls(flows, GAS_FIELDS, within=["fetched_at"])
    )
    table = Lake(spark, lake_root).table("gas_flows_repaired")
    table.write(
        fill_null_columns(flows, GAS_FIELDS, counts_before, within=["fetched_at"])
    )

    counts_after = count_non_nulls(table.read(), GAS_FIELDS, within=["fetched_at"])
    run_counts = counts_before.join(
        counts_after.toDF("fetched_at", "stored_rows", "stored_filled"), "fetched_at"
    )
    column_counts = F.inline(
        F.arrays_zip(F.lit(GAS_FIELDS), "filled", "stored_filled")
    ).alias("column_name", "had", "has")
    return run_counts.select("*", column_counts).selectExpr(
        "fetched_at",
        "column_name",
        "row_count",
        "row_count - had AS nulls_before",
        "stored_rows - has AS nulls_after",
        "had = 0 AS repaired",
    )
