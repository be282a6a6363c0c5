"""EV charge point register reports: connectors, opening hours, capacity and device locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.datasets.charge_points import typed_connector
from millpond.datasets.faults import INCIDENT_ID_COLUMN, filter_incidents
from millpond.functions import jsonvalue as js
from millpond.functions.columns import project_once, let
from millpond.functions.geometry import is_valid_lat_lon
from millpond.functions.text import normalize_key, decimal
from millpond.operators.containment import points_in_polygons
from millpond.operators.keyed import join_lookup, last_per_key
from millpond.operators.proximity import nearest_within
from millpond.operators.runs import list_runs
from millpond.reports.faults import explode_sectors
from millpond.sources.feeds import (
    CITY_CHARGE_POINTS,
    FLOOD_AREAS,
    NATIONAL_CHARGE_POINTS,
    Feed,
)
from millpond.sources.landing import LandingZone
from millpond.sources.responses import RECORD_ID, read_records
from millpond.storage.scratch import materialize, workspace

SCHEDULES = {"regular": "RegularOpenings", "annual": "AnnualOpenings"}
FLOOD_RADIUS_KM = 2.0


def _read_devices(
    landing: LandingZone, *fields: str, newest_only: bool = False
) -> DataFrame:
    """Read national register records with their ``device_id`` and the given fields."""
    records = read_records(landing, NATIONAL_CHARGE_POINTS, newest_only)
    unpacked = records.select(
        *RECORD_ID, js.unpack("record", *fields, device_id="ChargeDeviceId")
    )
    return unpacked.select(*RECORD_ID, js.text_columns("device_id"), *fields)


def _with_position(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse ``lat`` and ``lon`` as numbers and keep only rows with valid coordinates."""
    parsed = df.select(
        *passthrough_cols,
        project_once(lat=decimal(js.text("lat")), lon=decimal(js.text("lon"))),
    )
    return parsed.filter(is_valid_lat_lon("lat", "lon"))


def _read_current_positions(landing: LandingZone) -> DataFrame:
    devices = _read_devices(landing, "ChargeDeviceLocation", newest_only=True)
    locations = devices.select(
        "*", js.unpack("ChargeDeviceLocation", lat="Latitude", lon="Longitude")
    )
    return _with_position(locations, *RECORD_ID, "device_id")


def charge_connectors(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return one typed row per device connector in each run of the national register."""
    connectors = _read_devices(LandingZone(spark, landing_dir), "Connector").select(
        *RECORD_ID,
        "device_id",
        F.posexplode(F.transform(js.elements("Connector"), typed_connector)).alias(
            "connector_pos", "typed"
        ),
    )
    return connectors.selectExpr(
        *RECORD_ID,
        "connector_pos",
        "coalesce(device_id, '') AS device_id",
        "typed.ConnectorId AS connector_id",
        "typed.ConnectorType AS connector_type",
        "typed.ChargePointStatus AS status",
        "typed.RatedOutputkW AS rated_kw",
        "typed.TetheredCable AS tethered",
        "typed.Validated AS validated",
    )


def charge_opening_hours(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return one row per regular or annual opening for devices whose ``DeviceAccess`` is a JSON object of schedules."""
    devices = _read_devices(LandingZone(spark, landing_dir), "DeviceAccess")
    entries = (
        devices.select(*RECORD_ID, "device_id", js.unpack("DeviceAccess", **SCHEDULES))
        .unpivot([*RECORD_ID, "device_id"], list(SCHEDULES), "schedule", "entries")
        .select("*", F.posexplode(js.elements("entries")).alias("entry_pos", "entry"))
        .select("*", js.unpack("entry", "Days", "Date", "Hours"))
        .select("*", js.unpack("Hours", opens="From", closes="To"))
        .withColumn("applies_to", F.expr("IF(schedule = 'regular', Days, Date)"))
    )
    return entries.select(
        *RECORD_ID,
        "schedule",
        "entry_pos",
        "device_id",
        js.text_columns("applies_to", "opens", "closes"),
    )


def charger_capacity_by_town(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Aggregate device counts, connector counts and rated power by town for the current register."""
    fields = ("ChargeDeviceLocation", "ChargeDeviceStatus", "Connector")
    records = _read_devices(
        LandingZone(spark, landing_dir), *fields, newest_only=True
    ).filter(F.isnotnull("device_id"))
    town = normalize_key(
        js.text(js.field("ChargeDeviceLocation", "Address", "PostTown"))
    )
    ratings_kw = F.transform(
        js.to_text_array(
            js.extract_element_fields("Connector", "RatedOutputkW")["RatedOutputkW"]
        ),
        decimal,
    )
    devices = records.select(
        *RECORD_ID,
        "device_id",
        F.coalesce(town, F.lit("")).alias("town"),
        (js.text("ChargeDeviceStatus") == "In service").alias("in_service"),
        ratings_kw.alias("powers"),
    )
    device_kw = F.aggregate(
        F.array_compact("powers"), F.lit(0.0), lambda total, power: total + power
    )
    return (
        last_per_key(devices, ["device_id"], RECORD_ID)
        .groupBy("town")
        .agg(
            F.count("*").alias("devices"),
            F.count_if("in_service").alias("in_service"),
            F.sum(F.size("powers")).alias("connectors"),
            F.sum(device_kw).alias("total_kw"),
            F.max(F.array_max("powers")).alias("max_kw"),
        )
    )


def charger_register_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Reconcile the current city and national registers by device reference and compare device statuses."""
    landing = LandingZone(spark, landing_dir)

    def summarize_register(prefix: str, feed: Feed, **fields: str) -> DataFrame:
        records = read_records(landing, feed, newest_only=True).select(
            *RECORD_ID, js.unpack("record", **fields)
        )
        devices = records.select(
            *RECORD_ID,
            project_once(
                device_ref=normalize_key(js.text("device_ref")),
                status=js.text("status"),
            ),
        )
        return (
            devices.filter(F.col("device_ref") != "")
            .groupBy("device_ref")
            .agg(
                F.count("*").alias(f"{prefix}_records"),
                F.max_by("status", F.struct(*RECORD_ID)).alias(f"{prefix}_status"),
            )
        )

    national = summarize_register(
        "national",
        NATIONAL_CHARGE_POINTS,
        device_ref="ChargeDeviceRef",
        status="ChargeDeviceStatus",
    )
    city = summarize_register(
        "city",
        CITY_CHARGE_POINTS,
        device_ref="chargedeviceref",
        status="chargedevicestatus",
    )
    outcome = (
        F.when(F.col("city_records") == 0, "national_only")
        .when(F.col("national_records") == 0, "city_only")
        .when(F.col("national_status").eqNullSafe(F.col("city_status")), "agree")
        .otherwise("differ")
    )
    return (
        national.join(city, "device_ref", "full")
        .fillna(0)
        .withColumn("outcome", outcome)
        .select(
            "device_ref",
            "outcome",
            "national_records",
            "city_records",
            "national_status",
            "city_status",
        )
    )


def chargers_in_built_up_areas(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Match devices in the current register to built-up areas with a point-in-polygon join."""
    landing = LandingZone(spark, landing_dir)
    areas = landing.table("area_features").select("feature_id", "gsscode", "geom")
    matches = points_in_polygons(
        _read_current_positions(landing), areas, "feature_id", "geom"
    )
    return matches.select(*RECORD_ID, "feature_id", "device_id", "gsscode")


def chargers_near_flood_areas(
    spark: SparkSession, landing_dir: str, radius_km: float = FLOOD_RADIUS_KM
) -> DataFrame:
    """Count the flood area centres within ``radius_km`` of each device in the current register and find the nearest."""
    landing = LandingZone(spark, landing_dir)
    records = read_records(landing, FLOOD_AREAS, newest_only=True)
    areas = records.select(
        *RECORD_ID, js.unpack("record", "lat", "lon", site="fwdcode")
    )
    areas_with_code = areas.select(
        *RECORD_ID, "lat", "lon", js.text_columns("site")
    ).filter(F.isnotnull("site"))
    centres = _with_position(last_per_key(areas_with_code, ["site"], RECORD_ID), "site")
    return nearest_within(
        _read_current_positions(landing), centres, radius_km
    ).selectExpr(
        *RECORD_ID,
        "device_id",
        "sites_within AS areas_within",
        "site AS fwdcode",
        "distance_km",
    )


def _read_devices_with_sector(landing: LandingZone) -> DataFrame:
    """Read device records from all register runs with their postcode ``sector``, service flag and connector count."""
    fields = {
        "device_id": "ChargeDeviceId",
        "status": "ChargeDeviceStatus",
        "location": "ChargeDeviceLocation",
    }
    unpacked = read_records(landing, NATIONAL_CHARGE_POINTS).select(
        "*", js.unpack("record", "Connector", **fields)
    )
    postcode = normalize_key(js.text(js.field("location", "Address", "PostCode")))
    return unpacked.select(
        "fetched_at",
        *RECORD_ID,
        js.text("device_id").alias("device_id"),
        let(postcode, lambda code: F.left(code, F.length(code) - 2)).alias("sector"),
        (js.text("status") == "In service").alias("in_service"),
        F.size(js.elements("Connector")).alias("connectors"),
    )


def charger_outage_exposure(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count chargers in each power incident's postcode sectors, using the register as of when it was first seen."""
    landing = LandingZone(spark, landing_dir)
    sector_rows = explode_sectors(
        filter_incidents(landing.table("fault_rows")), "fetched_at"
    )
    incident_sectors = materialize(
        sector_rows.groupBy(INCIDENT_ID_COLUMN, "sector").agg(
            F.min("fetched_at").alias("first_seen")
        )
    )

    with workspace() as persist:
        records = persist(_read_devices_with_sector(landing))
        run_timestamps = F.lit([run.fetched_at for run in list_runs(records)]).cast(
            "array<timestamp>"
        )
        register_run = F.array_max(
            F.filter(run_timestamps, lambda ts: ts <= F.col("first_seen"))
        ).alias("register_run")
        first_seen_by_incident = incident_sectors.groupBy(INCIDENT_ID_COLUMN).agg(
            F.min("first_seen").alias("first_seen")
        )
        incidents = first_seen_by_incident.select(INCIDENT_ID_COLUMN, register_run)

        devices = last_per_key(
            records.filter(F.isnotnull("device_id")),
            ["fetched_at", "device_id"],
            RECORD_ID,
        )
        sector_counts = devices.groupBy(
            F.col("fetched_at").alias("register_run"), "sector"
        ).agg(
            F.count("*").alias("devices"),
            F.count_if("in_service").alias("in_service"),
            F.sum("connectors").alias("connectors"),
        )
        exposure = join_lookup(
            join_lookup(incident_sectors, incidents, [INCIDENT_ID_COLUMN]),
            sector_counts,
            ["register_run", "sector"],
            "left",
        )
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("devices", "in_service", "connectors")
    ]
    return exposure.groupBy(INCIDENT_ID_COLUMN, "register_run").agg(*sum_exprs)
