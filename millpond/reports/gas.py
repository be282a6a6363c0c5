"""Data quality and analytics reports for gas flows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millpond.datasets import gas
from millpond.functions.columns import project_once
from millpond.functions.times import iso_time
from millpond.operators.keyed import last_per_key
from millpond.sources.landing import LandingZone

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of each approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def gas_value_kinds(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count deduplicated rows by run and by the JSON type of the flow value."""
    flows = LandingZone(spark, landing_dir).table("gas_flows")
    distinct_rows = flows.select(
        "line_id",
        "fetched_at",
        gas.get_value_json_type().alias("kind"),
        F.isnotnull(gas.parse_amount()).alias("has_amount"),
    ).distinct()
    return distinct_rows.groupBy(
        "fetched_at",
        "kind",
        F.col("kind").isin(*gas.ALLOWED_JSON_TYPES).alias("allowed"),
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if("has_amount").alias("with_amount"),
        F.min("line_id").alias("first_line_id"),
    )


def gas_request_filter(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count the rows in each run that match the daily request filter, and the excluded rows by reason."""
    landing = LandingZone(spark, landing_dir)
    flows = landing.table("gas_flows").select("*", project_once(age=gas.age_in_days()))
    outcome_if_watched = (
        F.when(~gas.is_daily_physical_flow(), "other_measure")
        .when(F.isnull("age"), "no_gas_day")
        .when(F.col("age") > gas.LOOKBACK_DAYS, "too_old")
        .when(F.col("age") < 0, "future")
        .otherwise("requested")
    )
    # Pre-aggregate so the join sees only a few rows per series and run, even for high-volume series.
    series_counts = flows.groupBy(
        "fetched_at",
        "point_key",
        gas.point_direction().alias("point_direction"),
        outcome_if_watched.alias("if_watched"),
    ).count()
    watchlist = (
        landing.table("gas_watchlist")
        .select("point_direction", F.lit(True).alias("is_watched"))
        .distinct()
    )
    outcome = F.expr(
        "IF(is_watched OR if_watched = 'other_measure', if_watched, 'not_watched')"
    )
    return (
        series_counts.join(watchlist, "point_direction", "left")
        .groupBy("fetched_at", outcome.alias("outcome"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("point_key").alias("points"),
        )
    )


def gas_daily_balance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute entry, exit and net flow per point and gas day, using the latest version of each record."""
    flows = gas.get_daily_flows(LandingZone(spark, landing_dir).table("gas_flows"))
    versions = (
        flows.filter(
            "operator_key IS NOT NULL AND point_key IS NOT NULL AND direction_key IN ('entry', 'exit')"
        )
        .withColumn("updated_at", iso_time("last_update_date_time"))
        .select(
            *gas.SERIES_KEY_COLUMNS,
            "gas_day",
            "updated_at",
            "fetched_at",
            "line_id",
            "amount",
        )
    )
    latest_flows = last_per_key(
        versions,
        [*gas.SERIES_KEY_COLUMNS, "gas_day"],
        ["updated_at", "fetched_at", "line_id"],
    )

    def sum_amount(direction: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("direction_key") == direction, F.col("amount"))),
            F.lit(0),
        )

    return latest_flows.groupBy("point_key", "gas_day").agg(
        sum_amount("entry").alias("entry_amount"),
        sum_amount("exit").alias("exit_amount"),
        (sum_amount("entry") - sum_amount("exit")).alias("net_amount"),
        F.count("*").alias("series_count"),
        F.count_if(F.isnull("amount")).alias("without_amount"),
    )


def gas_missing_days(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find date ranges with no amount in each watchlist series, excluding leading and trailing gaps."""
    landing = LandingZone(spark, landing_dir)
    flows = gas.get_daily_flows(landing.table("gas_flows"))
    days_with_amount = (
        flows.filter(F.isnotnull("amount"))
        .select(*gas.SERIES_KEY_COLUMNS, "gas_day")
        .distinct()
    )
    # After deduplication, each series has at most one row per calendar day.
    previous_day = F.lag("gas_day").over(
        Window.partitionBy(*gas.SERIES_KEY_COLUMNS).orderBy("gas_day")
    )
    lagged_days = gas.filter_by_watchlist(
        days_with_amount, landing.table("gas_watchlist")
    ).withColumn("previous_day", previous_day)
    gaps = lagged_days.selectExpr(
        *gas.SERIES_KEY_COLUMNS,
        "date_add(previous_day, 1) AS gap_start",
        "date_sub(gas_day, 1) AS gap_end",
        "datediff(gas_day, previous_day) - 1 AS gap_days",
    )
    return gaps.filter(F.col("gap_days") > 0)


def gas_quantiles_approx(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summarize the distribution of amounts per point and direction using mergeable quantile sketches."""
    flows = gas.get_daily_flows(LandingZone(spark, landing_dir).table("gas_flows"))
    quantiles = F.percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        flows.filter(
            "point_key IS NOT NULL AND direction_key IS NOT NULL AND amount IS NOT NULL"
        )
        .groupBy("point_key", "direction_key")
        .agg(
            F.count("*").alias("n"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
