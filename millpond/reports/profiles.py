"""Landing zone profiling: table previews, column profiles and source freshness."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.functions.times import SECONDS_PER_DAY, to_micros, utc, utc_date
from millpond.operators.frames import union_by_name
from millpond.operators.profile import (
    PREVIEW_ROWS,
    estimate_distinct_counts,
    find_frequent_values,
    missing_values,
    preview,
)
from millpond.sources.feeds import FEEDS, GAS_FIELDS, SHARED_TABLE
from millpond.sources.landing import FLAT_TABLES, LandingZone

# Maximum number of days allowed between fetches for each cadence.
CADENCE_DAYS = {"daily": 1, "weekly": 7, "monthly": 31}


def table_preview(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the first 100 gas flow rows, latest run first.

    A scan of ``fetched_at`` alone finds the cutoff timestamp, so the other columns are read only for the runs needed.
    """
    flows = LandingZone(spark, landing_dir).table("gas_flows")
    cutoff = (
        flows.select("fetched_at")
        .orderBy(F.desc("fetched_at"))
        .limit(PREVIEW_ROWS)
        .agg(F.min("fetched_at"))
    )
    return preview(
        flows.filter(F.col("fetched_at") >= cutoff.scalar()),
        [F.desc("fetched_at"), F.asc("line_id")],
    )


def missing_values_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report the columns with missing values in the flat landing tables."""
    landing = LandingZone(spark, landing_dir)
    return union_by_name(
        missing_values(landing.table(name)).select(F.lit(name).alias("table_name"), "*")
        for name in FLAT_TABLES
    )


def profile_distinct_approx(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each gas flow field."""
    return estimate_distinct_counts(
        LandingZone(spark, landing_dir).table("gas_flows").selectExpr(*GAS_FIELDS)
    )


def profile_frequent_values(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find values with a frequency of at least 2% in each gas flow field, such as placeholders and hot keys."""
    return find_frequent_values(
        LandingZone(spark, landing_dir).table("gas_flows").selectExpr(*GAS_FIELDS)
    )


def source_freshness(
    spark: SparkSession, landing_dir: str, as_of: datetime = utc(2024, 11, 5, 3)
) -> DataFrame:
    """Report each registered source's latest fetch up to ``as_of`` and whether it is overdue for its cadence."""
    landing = LandingZone(spark, landing_dir)
    dedicated_sources = {feed.table: F.lit(feed.name) for feed in FEEDS.values()} | {
        "gas_flows": F.lit("gas_flows")
    }
    source_by_table = dedicated_sources | dict.fromkeys(
        (SHARED_TABLE, "landed_files"), F.col("source_name")
    )
    fetches = union_by_name(
        landing.table(name).select(source.alias("source_name"), "fetched_at")
        for name, source in source_by_table.items()
    )
    fetch_stats = (
        fetches.filter(F.col("fetched_at") <= as_of)
        .groupBy("source_name")
        .agg(
            F.max("fetched_at").alias("last_fetched_at"),
            F.count_distinct(utc_date("fetched_at")).alias("days_landed"),
        )
    )

    age_in_days = (to_micros(as_of) - F.unix_micros("last_fetched_at")) / (
        SECONDS_PER_DAY * 1_000_000
    )
    max_age_days = F.coalesce(
        *[F.when(F.col("cadence") == name, days) for name, days in CADENCE_DAYS.items()]
    )
    is_overdue = F.isnotnull(max_age_days) & F.coalesce(
        age_in_days > max_age_days, F.lit(True)
    )
    return (
        landing.table("feed_registry")
        .join(fetch_stats, "source_name", "left")
        .fillna(0, ["days_landed"])
        .select(
            "source_name",
            "cadence",
            "last_fetched_at",
            "days_landed",
            is_overdue.alias("overdue"),
        )
    )
