"""Vehicle charge point datasets: a flat city feed and the deeply nested national register."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.datasets.base import IngestResult
from millpond.datasets.json_feeds import (
    FeedDataset,
    FlatFeedDataset,
    get_record_findings,
)
from millpond.functions import jsonvalue as js
from millpond.functions.arrays import first_non_null
from millpond.functions.columns import project_once, let, struct_of
from millpond.functions.text import decimal, is_one_of, strip, whole_number
from millpond.operators.runs import Run
from millpond.sources.feeds import CITY_CHARGE_POINTS, NATIONAL_CHARGE_POINTS
from millpond.sources.responses import RECORD_ID, validate_records
from millpond.storage.lake import REJECTS
from millpond.storage.scratch import Materializer
from millpond.validation.checks import FALSE_STRINGS

# Maps each flattened column to its (parent object, JSON key) in a device record, in output column order.
DEVICE_COLUMNS = {
    "ChargeDeviceRef": ("record", "ChargeDeviceRef"),
    "ChargeDeviceId": ("record", "ChargeDeviceId"),
    "ChargeDeviceName": ("record", "ChargeDeviceName"),
    "ChargeDeviceStatus": ("record", "ChargeDeviceStatus"),
    "ChargeDeviceManufacturer": ("record", "ChargeDeviceManufacturer"),
    "ChargeDeviceModel": ("record", "ChargeDeviceModel"),
    "Latitude": ("ChargeDeviceLocation", "Latitude"),
    "Longitude": ("ChargeDeviceLocation", "Longitude"),
    "LocationType": ("record", "LocationType"),
    "LocationDescription": ("ChargeDeviceLocation", "LocationLongDescription"),
    "BuildingName": ("Address", "BuildingName"),
    "BuildingNumber": ("Address", "BuildingNumber"),
    "Street": ("Address", "Street"),
    "Thoroughfare": ("Address", "Thoroughfare"),
    "PostTown": ("Address", "PostTown"),
    "County": ("Address", "County"),
    "PostCode": ("Address", "PostCode"),
    "Country": ("Address", "Country"),
    "ControllerName": ("DeviceController", "OrganisationName"),
    "ControllerContact": ("DeviceController", "TelephoneNo"),
    "ControllerWebsite": ("DeviceController", "Website"),
    "OwnerName": ("DeviceOwner", "OrganisationName"),
    "AccessRestrictionFlag": ("record", "AccessRestrictionFlag"),
    "AccessRestrictionDetails": ("record", "AccessRestrictionDetails"),
    "Accessible24Hours": ("record", "Accessible24Hours"),
    "PaymentRequiredFlag": ("record", "PaymentRequiredFlag"),
    "PaymentDetails": ("record", "PaymentDetails"),
    "ParkingFeesFlag": ("record", "ParkingFeesFlag"),
    "ParkingFeesDetails": ("record", "ParkingFeesDetails"),
    "DeviceNetworks": ("record", "DeviceNetworks"),
    "Attribution": ("record", "Attribution"),
    "PublishStatus": ("record", "PublishStatus"),
    "DeviceValidated": ("record", "DeviceValidated"),
    "DateCreated": ("record", "DateCreated"),
    "DateUpdated": ("record", "DateUpdated"),
    "DateDeleted": ("record", "DateDeleted"),
}
DEVICE_FLAGS = (
    "AccessRestrictionFlag",
    "Accessible24Hours",
    "PaymentRequiredFlag",
    "ParkingFeesFlag",
)

# Fields of the output connector struct.
CONNECTOR_FIELDS = """
    ConnectorId ConnectorType ChargeMethod ChargeMode ChargePointStatus
    RatedOutputkW RatedOutputVoltage RatedOutputCurrent TetheredCable Validated
""".split()
CONNECTOR_NUMERIC_FIELDS = ("RatedOutputkW", "TetheredCable", "Validated")


class CityChargePoints(FlatFeedDataset):
    feed = CITY_CHARGE_POINTS


class NationalChargePoints(FeedDataset):
    """One flat row per device. Devices that cannot be flattened go to the rejects zone with their raw record."""

    feed = NATIONAL_CHARGE_POINTS
    finding_zones = (*FeedDataset.finding_zones, REJECTS)

    def to_bronze(self, records: DataFrame) -> DataFrame:
        return parse_devices(records)

    def intake(self, runs: Sequence[Run], materializer: Materializer) -> IngestResult:
        validated_df = materializer(
            self.to_bronze(validate_records(self.rows_of(runs), self.feed))
        )
        devices = validated_df.filter(F.isnotnull("pos"))
        return IngestResult(
            flatten_valid_devices(devices),
            get_record_findings(validated_df)
            | {REJECTS: get_rejected_devices(devices)},
        )

    def to_silver(self, bronze_df: DataFrame) -> DataFrame:
        return bronze_df


def typed_connector(connector: Column) -> Column:
    """Parse a connector into a typed struct. Missing strings are ''; numbers are zero if absent and null if invalid."""

    def parse_field(key: str, text: Column) -> Column:
        if key not in CONNECTOR_NUMERIC_FIELDS:
            return F.coalesce(text, F.lit(""))
        numeric_text = F.coalesce(text, F.when(~js.has_key(connector, key), "0"))
        return (
            decimal(numeric_text)
            if key == "RatedOutputkW"
            else whole_number(numeric_text) != 0
        )

    def to_struct(text_values: Column) -> Column:
        return struct_of(
            **{
                key: parse_field(key, text_values[index])
                for index, key in enumerate(CONNECTOR_FIELDS)
            }
        )

    values = let(
        js.fields(connector, *CONNECTOR_FIELDS),
        lambda row: F.array(*[row[key] for key in CONNECTOR_FIELDS]),
    )
    return let(js.to_text_array(values), to_struct)


def _extract_device_fields(part: str, *inner_parts: str) -> Column:
    """Build a ``select`` expression that extracts the output columns and nested ``inner_parts`` from ``part``."""
    return js.unpack(
        part,
        *inner_parts,
        **{
            name: key
            for name, (parent, key) in DEVICE_COLUMNS.items()
            if parent == part
        }
    )


def parse_devices(records: DataFrame) -> DataFrame:
    """Unpack each device and add a reject ``reason``: the first field that is present but invalid, or null."""
    devices = (
        records.select(
            "*",
            _extract_device_fields(
                "record",
                "ChargeDeviceLocation",
                "DeviceController",
                "DeviceOwner",
                "Connector",
            ),
        )
        .select(
            "*",
            _extract_device_fields("ChargeDeviceLocation", "Address"),
            project_once(listed=js.elements("Connector")),
        )
        .select("*", project_once(Connectors=F.transform("listed", typed_connector)))
        .select("*", project_once(reason=_reject_reason()))
    )
    raw_if_rejected = F.when(F.isnotnull("reason"), js.to_json("record"))
    return devices.drop("ChargeDeviceLocation", "Connector", "listed").withColumn(
        "record", raw_if_rejected
    )


def _reject_reason() -> Column:
    def check_field(is_valid: Column, key: str, parent: str = "record") -> Column:
        return F.when(
            F.when(F.isnull(key), js.has_key(parent, key)).otherwise(~is_valid), key
        )

    def find_invalid_numeric_field(connector: Column) -> Column:
        return F.coalesce(
            *[F.when(F.isnull(connector[key]), key) for key in CONNECTOR_NUMERIC_FIELDS]
        )

    connectors_are_objects = F.forall(
        "listed", lambda connector: F.isnotnull(connector) & js.is_object(connector)
    )
    return F.coalesce(
        check_field(js.is_object("ChargeDeviceLocation"), "ChargeDeviceLocation"),
        check_field(js.is_object("Address"), "Address", parent="ChargeDeviceLocation"),
        check_field(js.is_object("DeviceController"), "DeviceController"),
        check_field(js.is_object("DeviceOwner"), "DeviceOwner"),
        check_field(js.is_list("Connector") & connectors_are_objects, "Connector"),
        first_non_null(F.transform("Connectors", find_invalid_numeric_field)),
    )


def get_rejected_devices(devices: DataFrame) -> DataFrame:
    device_ref = F.coalesce(js.text("ChargeDeviceRef"), F.lit("Unknown"))
    rejected_df = devices.filter(F.isnotnull("reason"))
    return rejected_df.select(
        *RECORD_ID, "fetched_at", device_ref.alias("device_ref"), "reason", "record"
    )


def _parse_flag(flag: str) -> Column:
    """Parse a flag, recognizing boolean strings. Any other value is true unless it is zero or empty."""
    return js.is_truthy(flag) & ~is_one_of(flag, map(js.tagged_key, FALSE_STRINGS))


def flatten_valid_devices(devices: DataFrame) -> DataFrame:
    """Flatten valid devices into string columns ('' if missing), boolean flags and an array of connectors."""
    unpacked_df = devices.filter(F.isnull("reason")).select(
        "*",
        *map(_extract_device_fields, ("Address", "DeviceController", "DeviceOwner"))
    )
    key_columns = ["fetched_at", *RECORD_ID]
    string_columns = js.text_columns(
        *[name for name in DEVICE_COLUMNS if name not in DEVICE_FLAGS], default=""
    )
    flattened_df = unpacked_df.select(
        *key_columns,
        string_columns,
        *[_parse_flag(flag).alias(flag) for flag in DEVICE_FLAGS],
        "Connectors"
    )
    trimmed_df = flattened_df.withColumn("ChargeDeviceName", strip("ChargeDeviceName"))
    return trimmed_df.selectExpr(*key_columns, *DEVICE_COLUMNS, "Connectors")


def city_charge_points_job(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Refresh the city charge points and return silver: all records in the latest run, with typed numeric columns."""
    return CityChargePoints.run(spark, landing_dir, lake_root).read_silver()


def national_charge_points_job(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Refresh the national register and return silver: one flat row per valid device in the latest run."""
    return NationalChargePoints.run(spark, landing_dir, lake_root).read_silver()
