"""Reports on schema violations and quarantined records from the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.datasets.built_up_areas import (
    BuiltUpAreas,
    convert_features,
    get_rejected_features,
)
from millpond.datasets.charge_points import parse_devices, get_rejected_devices
from millpond.datasets.trade import validate_exports, evaluate_runs, raise_if_run_failed
from millpond.errors import RunRefusedError
from millpond.functions.times import utc_text
from millpond.operators.frames import repartition_small_scan, union_by_name
from millpond.sources.feeds import (
    CARBON_INTENSITY,
    CATALOGUE,
    FLOOD_FORECAST,
    NATIONAL_CHARGE_POINTS,
    SHARED_TABLE,
    TRADE_BARRIERS,
    Feed,
    list_shared_feeds,
)
from millpond.sources.geopackages import read_features
from millpond.sources.landing import LandingZone
from millpond.sources.responses import (
    violation_value_kind,
    read_records,
    select_unreadable_responses,
    explode_violations,
    with_violations,
    with_records,
)
from millpond.storage.lake import REPORTS, Lake
from millpond.storage.scratch import workspace
from millpond.validation.checks import accepts
from millpond.validation.shapes import BOOLEAN, INTEGER, NUMBER, TIME


def publish_findings(
    lake: Lake, table_name: str, findings: DataFrame, *group_columns: str
) -> DataFrame:
    """Write findings to a report table, send counts per run and ``group_columns``, and return the stored rows."""
    table = lake.table(table_name, REPORTS)
    table.write(findings.hint("rebalance"))
    stored = table.read()
    for *group_values, count in sorted(
        stored.groupBy(utc_text("fetched_at"), *group_columns).count().collect()
    ):
        lake.notify(f"{table_name}: {count} in the run of {', '.join(group_values)}")
    return stored


def _validate_responses(landing: LandingZone, feed: Feed) -> DataFrame:
    return with_violations(
        repartition_small_scan(landing.responses(feed)), feed, spelling=False
    )


def _publish_violation_report(
    landing: LandingZone, lake: Lake, feed: Feed
) -> DataFrame:
    violations = explode_violations(
        _validate_responses(landing, feed), "fetched_at", "response_id"
    )
    return publish_findings(lake, f"{feed.name}_violations", violations).select(
        "response_id", "loc", "code"
    )


def catalogue_violations(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish all schema violations in the dataset catalogue, including those in individual tags and resources."""
    return _publish_violation_report(
        LandingZone(spark, landing_dir), Lake(spark, lake_root), CATALOGUE
    )


def charge_registry_violations(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish all schema violations in the national charge point registry's envelope and device records."""
    return _publish_violation_report(
        LandingZone(spark, landing_dir), Lake(spark, lake_root), NATIONAL_CHARGE_POINTS
    )


def forecast_violations(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish all schema violations in the flood statements, distinguishing missing fields from nulls."""
    return _publish_violation_report(
        LandingZone(spark, landing_dir), Lake(spark, lake_root), FLOOD_FORECAST
    )


def feed_violation_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count violations and affected responses per run and validation rule for the shared feeds."""
    landing = LandingZone(spark, landing_dir)
    violations = union_by_name(
        _validate_responses(landing, feed).select(
            F.lit(feed.name).alias("source_name"),
            "fetched_at",
            "response_id",
            F.inline("violations"),
        )
        for feed in list_shared_feeds()
        if feed.record
    )
    field_path = F.regexp_replace("loc", r"(?<![^.])\d+(?![^.])", "*")
    return violations.groupBy(
        "source_name", "fetched_at", field_path.alias("field_path"), "code"
    ).agg(
        F.count("*").alias("violations"),
        F.count_distinct("response_id").alias("responses"),
    )


def carbon_strict_vs_lax(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report carbon intensity values that fail strict validation and whether each would pass in lax mode."""
    validated = _validate_responses(LandingZone(spark, landing_dir), CARBON_INTENSITY)
    violations = validated.select("response_id", "poll_id", F.inline("violations"))
    coercible_shapes = (NUMBER, INTEGER, BOOLEAN, TIME)
    lax_checks = [
        F.when(F.col("expected") == shape.label, accepts(shape, "value"))
        for shape in coercible_shapes
    ]
    lax_ok = F.coalesce(*lax_checks, F.lit(False))
    return violations.select(
        "response_id",
        "poll_id",
        "loc",
        "code",
        violation_value_kind(),
        lax_ok.alias("lax_ok"),
    )


def trade_run_gate(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Determine whether each trade run can be published and which run is served to readers as a result."""
    landing = LandingZone(spark, landing_dir)
    lake = Lake(spark, lake_root)
    results_table = lake.table("trade_run_gate", REPORTS)
    with workspace() as materialize:
        validated = materialize(
            validate_exports(
                repartition_small_scan(landing.responses(TRADE_BARRIERS))
            ).drop("body")
        )
        time_violations = validated.selectExpr(
            "fetched_at", "response_id", "explode(bad_times) AS loc", "'time' AS code"
        )
        violations = union_by_name(
            [
                explode_violations(validated, "fetched_at", "response_id"),
                time_violations,
            ]
        )
        lake.table(f"{TRADE_BARRIERS.name}_violations", REPORTS).write(
            violations.hint("rebalance")
        )
        results_table.write(evaluate_runs(validated))
    for run_result in results_table.read().collect():
        try:
            raise_if_run_failed(run_result)
        except RunRefusedError as error:
            lake.notify(str(error))
    return results_table.read()


def charge_device_rejects(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Quarantine charge devices that cannot be flattened, recording the field that caused each failure."""
    devices = parse_devices(
        read_records(LandingZone(spark, landing_dir), NATIONAL_CHARGE_POINTS)
    )
    rejects = publish_findings(
        Lake(spark, lake_root),
        "charge_device_rejects",
        get_rejected_devices(devices),
        "reason",
    )
    return rejects.drop("record")


def built_up_area_rejects(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Quarantine built-up area features with an invalid geometry or size, recording the rejection reason."""
    features = convert_features(
        read_features(
            repartition_small_scan(
                LandingZone(spark, landing_dir).files(BuiltUpAreas.name)
            )
        )
    )
    return publish_findings(
        Lake(spark, lake_root),
        "built_up_area_rejects",
        get_rejected_features(features),
        "reason",
    )


def unreadable_responses(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Quarantine paginated feed responses that contain no record list and must be refetched."""
    landing = LandingZone(spark, landing_dir)
    feed_by_table = {SHARED_TABLE: None} | {
        feed.table: feed for feed in (NATIONAL_CHARGE_POINTS, CATALOGUE, TRADE_BARRIERS)
    }
    responses = union_by_name(
        with_records(
            repartition_small_scan(landing.table(name)), feed, spelling=False
        ).withColumn("table_name", F.lit(name))
        for name, feed in feed_by_table.items()
    )
    quarantine = Lake(spark, lake_root).table("unreadable_responses", REPORTS)
    quarantine.write(select_unreadable_responses(responses).hint("rebalance"))
    body_bytes = F.coalesce(F.octet_length("body"), F.lit(0)).cast("bigint")
    return quarantine.read().select(
        "table_name",
        "response_id",
        "fetched_at",
        "reason",
        body_bytes.alias("body_bytes"),
    )
