"""Feed definitions and their expected schemas, using each publisher's field names."""

from dataclasses import dataclass

from millpond.validation.shapes import (
    ANY,
    BOOLEAN,
    INTEGER,
    NUMBER,
    STRING,
    TIME,
    ListOf,
    MapOf,
    Object,
    OneOf,
    optional,
    required,
)

SHARED_TABLE = "open_feeds"


@dataclass(frozen=True)
class Feed:
    """A source that returns JSON responses.

    ``record_key`` is the top-level key containing the records; if unset, the body itself is the record list.
    ``envelope`` is the schema of the other top-level keys. A ``single`` feed has one record object instead of a list.
    ``wrapped_as`` prefixes violation paths for a top-level list, as if the list were nested under that key.
    """

    name: str
    table: str = SHARED_TABLE
    record_key: str | None = None
    record: Object | None = None
    envelope: Object | None = None
    single: bool = False
    strict: bool = False
    wrapped_as: str | None = None


FLOOD_AREAS = Feed(
    "flood_areas",
    record_key="items",
    envelope=Object.of(required(STRING, "@context"), required(Object(), "meta")),
    record=Object.of(
        optional(
            STRING,
            "@id",
            "county",
            "description",
            "eaAreaName",
            "floodWatchArea",
            "fwdcode",
            "label",
        ),
        optional(NUMBER, "lat", "lon"),
        optional(STRING, "notation", "polygon", "quickDialNumber", "riverOrSea"),
    ),
)

FLOOD_AREAS_ARCHIVE = Feed("flood_areas_archive", record_key="items")

FORECAST_DAYS = ("day1", "day2", "day3", "day4", "day5")
FLOOD_SOURCES = ("coastal", "surface", "river", "ground")

_PUBLIC_FORECAST = Object.of(
    required(INTEGER, "id"),
    required(TIME, "published_at"),
    required(STRING, "england_forecast", "english_forecast"),
    required(
        STRING, "wales_forecast_english", "wales_forecast_welsh", "welsh_forecast"
    ),
)

FLOOD_FORECAST = Feed(
    "flood_forecast",
    table="flood_statements",
    record_key="statement",
    single=True,
    record=Object.of(
        required(INTEGER, "id"),
        required(STRING, "amendments", "headline", "future_forecast"),
        required(
            STRING,
            "area_of_concern_url",
            "detailed_csv_url",
            "pdf_url",
            "png_thumbnails_with_days_url",
        ),
        required(TIME, "issued_at", "last_modified_at", "next_issue_due_at"),
        required(Object.of(required(STRING, *FORECAST_DAYS)), "flood_risk_trend"),
        required(_PUBLIC_FORECAST, "public_forecast"),
        required(ListOf(Object.of(optional(STRING, *FLOOD_SOURCES))), "sources"),
        required(
            ListOf(Object.of(required(INTEGER, "id"), required(STRING, "title"))),
            "aoc_maps",
            may_be_null=True,
        ),
        required(
            ListOf(Object.of(required(INTEGER, "id", "statement_id"))),
            "risk_areas",
            may_be_null=True,
        ),
    ),
)

GREEN_BELT = Feed(
    "green_belt",
    record_key="entities",
    record=Object.of(
        optional(
            STRING,
            "dataset",
            "end-date",
            "entity",
            "entry-date",
            "geometry",
            "green-belt-core",
        ),
        optional(
            STRING,
            "local-authority-district",
            "name",
            "organisation-entity",
            "point",
            "prefix",
        ),
        optional(STRING, "reference", "start-date", "typology"),
    ),
)

_TRADING_BLOC = Object.of(
    required(STRING, "code", "name", "short_name"),
    required(ListOf(Object.of(required(STRING, "id", "name"))), "overseas_regions"),
)

TRADE_BARRIERS = Feed(
    "trade_barriers",
    table="trade_exports",
    record_key="barriers",
    envelope=Object(closed=True),
    record=Object.of(
        required(
            STRING,
            "id",
            "title",
            "summary",
            "location",
            "status_date",
            "last_published_on",
        ),
        optional(STRING, "reported_on"),
        required(BOOLEAN, "is_resolved"),
        optional(ANY, "caused_by_trading_bloc"),
        optional(STRING, "trading_bloc"),
        required(ListOf(Object()), "categories"),
        required(ListOf(Object.of(required(STRING, "name"))), "sectors"),
        required(
            Object.of(
                required(STRING, "name"), optional(_TRADING_BLOC, "trading_bloc")
            ),
            "country",
        ),
    ),
)

_CARBON_READING = Object.of(
    required(STRING, "from", "to"),
    required(
        Object.of(required(NUMBER, "forecast"), required(STRING, "index")), "intensity"
    ),
    required(
        ListOf(Object.of(required(STRING, "fuel"), required(NUMBER, "perc"))),
        "generationmix",
    ),
)

CARBON_INTENSITY = Feed(
    "carbon_intensity",
    table="carbon_responses",
    record_key="data",
    strict=True,
    record=Object.of(
        required(INTEGER, "regionid"),
        required(STRING, "dnoregion", "shortname"),
        required(ListOf(_CARBON_READING), "data"),
    ),
)

_CATALOGUE_RESOURCE = Object.of(
    required(STRING, "format", "title", "url"),
    optional(STRING, "description", "check_hash", "check_mimetype"),
    optional(INTEGER, "check_http_status", "check_size", "order"),
    optional(TIME, "check_timestamp"),
    optional(STRING, "london_release_date"),
    optional(ListOf(STRING), "london_res_geo"),
    optional(STRING, "searchDescription", "searchFilename", "searchTitle"),
    optional(STRING, "temporal_coverage_from", "temporal_coverage_to"),
)

CATALOGUE = Feed(
    "catalogue",
    table="catalogue_exports",
    wrapped_as="items",
    record=Object.of(
        required(STRING, "id", "title", "slug"),
        optional(
            STRING,
            "description",
            "author",
            "author_email",
            "maintainer",
            "maintainer_email",
        ),
        optional(
            STRING,
            "licence",
            "licence_notes",
            "update_frequency",
            "state",
            "sharing",
            "parent",
        ),
        optional(TIME, "createdAt", "updatedAt"),
        optional(ListOf(STRING), "tags", "topics"),
        optional(Object(), "shares"),
        optional(
            STRING,
            "london_smallest_geography",
            "london_bounding_box",
            "odi-certificate",
        ),
        required(MapOf(_CATALOGUE_RESOURCE), "resources"),
    ),
)

CITY_CHARGE_POINTS = Feed(
    "city_charge_points",
    record=Object.of(
        required(STRING, "chargedeviceref", "chargedevicename", "rated_output_kw"),
        optional(STRING, "connector_type"),
        required(STRING, "devicenetworks"),
        optional(STRING, "chargedevicemanufacturer", "chargedevicemodel"),
        required(INTEGER, "publishstatusid"),
        required(STRING, "datecreated", "dateupdated"),
        optional(STRING, "deviceaccess"),
        required(STRING, "chargedevicestatus", "publishstatus"),
        required(INTEGER, "devicevalidated"),
        required(STRING, "recordmoderated"),
        optional(STRING, "recordlastupdated", "recordlastupdatedby"),
        required(STRING, "paymentrequiredflag"),
        optional(STRING, "paymentdetails"),
        required(STRING, "subscriptionrequiredflag"),
        optional(STRING, "subscriptiondetails"),
        required(STRING, "parkingfeesflag"),
        optional(STRING, "parkingfeesdetails", "parkingfeesurl"),
        required(STRING, "accessrestrictionflag"),
        optional(STRING, "accessrestrictiondetails"),
        required(STRING, "physicalrestrictionflag"),
        optional(STRING, "physicalrestrictiontext"),
        required(STRING, "onstreetflag", "locationtype"),
        optional(STRING, "bearing"),
        required(STRING, "accessible24hours", "latitude", "longitude"),
        required(Object.of(required(NUMBER, "lon", "lat")), "geo_point"),
    ),
)

_ADDRESS = Object.of(
    optional(
        STRING,
        "SubBuildingName",
        "BuildingName",
        "BuildingNumber",
        "Thoroughfare",
        "Street",
    ),
    optional(
        STRING,
        "DoubleDependantLocality",
        "DependantLocality",
        "PostTown",
        "County",
        "PostCode",
    ),
    optional(STRING, "Country", "UPRN"),
)
_DEVICE_LOCATION = Object.of(
    required(NUMBER, "Latitude", "Longitude"),
    optional(STRING, "LocationShortDescription", "LocationLongDescription"),
    optional(_ADDRESS, "Address"),
)
_CONNECTOR = Object.of(
    optional(
        STRING,
        "ConnectorId",
        "ConnectorType",
        "ChargeMethod",
        "ChargeMode",
        "ChargePointStatus",
    ),
    optional(STRING, "RatedOutputkW", "RatedOutputVoltage", "RatedOutputCurrent"),
    optional(STRING, "TetheredCable", "Validated", "Information"),
)
_ORGANISATION = Object.of(
    optional(STRING, "OrganisationName", "SchemeCode", "TelephoneNo", "Website")
)
_SCHEME = Object.of(
    optional(STRING, "SchemeCode"),
    required(
        Object.of(optional(STRING, "OrganisationName", "Website", "TelephoneNo")),
        "SchemeData",
    ),
)

NATIONAL_CHARGE_POINTS = Feed(
    "national_charge_points",
    table="charge_registry",
    record_key="ChargeDevice",
    envelope=Object.of(required(_SCHEME, "Scheme"), closed=True),
    record=Object.of(
        optional(
            STRING,
            "ChargeDeviceId",
            "ChargeDeviceRef",
            "ChargeDeviceName",
            "ChargeDeviceText",
        ),
        optional(
            STRING,
            "ChargeDeviceStatus",
            "ChargeDeviceManufacturer",
            "ChargeDeviceModel",
        ),
        required(_DEVICE_LOCATION, "ChargeDeviceLocation"),
        required(ListOf(_CONNECTOR), "Connector"),
        required(_ORGANISATION, "DeviceController", "DeviceOwner"),
        optional(
            OneOf((ListOf(ANY), MapOf(ListOf(Object())))),
            "DeviceAccess",
            may_be_null=False,
        ),
        optional(
            BOOLEAN,
            "AccessRestrictionFlag",
            "Accessible24Hours",
            "OnStreetFlag",
            "ParkingFeesFlag",
        ),
        optional(
            BOOLEAN,
            "PaymentRequiredFlag",
            "PhysicalRestrictionFlag",
            "SubscriptionRequiredFlag",
        ),
        optional(STRING, "AccessRestrictionDetails", "Attribution", "Bearing"),
        optional(
            STRING,
            "DateCreated",
            "DateUpdated",
            "DateDeleted",
            "DeviceNetworks",
            "DeviceValidated",
        ),
        optional(
            STRING,
            "LocationType",
            "ParkingFeesDetails",
            "ParkingFeesUrl",
            "PaymentDetails",
        ),
        optional(STRING, "PhysicalRestrictionText", "PublishStatus", "PublishStatusID"),
        optional(
            STRING,
            "RecordLastUpdated",
            "RecordLastUpdatedBy",
            "RecordModerated",
            "SubscriptionDetails",
        ),
    ),
)

SMART_METERS = Feed("smart_meters")
DATA_ROADMAP = Feed("data_roadmap")

FEEDS = {
    feed.name: feed
    for feed in (
        FLOOD_AREAS,
        FLOOD_AREAS_ARCHIVE,
        FLOOD_FORECAST,
        GREEN_BELT,
        TRADE_BARRIERS,
        CARBON_INTENSITY,
        CATALOGUE,
        CITY_CHARGE_POINTS,
        NATIONAL_CHARGE_POINTS,
        SMART_METERS,
        DATA_ROADMAP,
    )
}

# The column headers of the live power fault sheet, in the publisher's order.
FAULT_HEADERS = """
    IncidentReference PowerCutType CreationDateTime NoCallsReported IncidentsCount NoCustomerAffected
    PostCodesAffected RestoredIncidents UnplannedIncidents PlannedIncidents
    IncidentTypeTBCEstimatedFriendlyDescription IncidentDescription FullPostcodeData
    IncidentCategoryCustomerFriendlyDescription IncidentCategory IncidentTypeName IncidentType IncidentPriority
    StatusId RestoredDateTime PlannedDate ReceivedDate NoPlannedCustomers PlannedIncidentReason Message MainMessage
    geopoint EstimatedRestorationDate PrimaryFeeder PrimaryName PrimaryAlias SecondaryFeeder SecondaryName
    SecondaryAlias DeadDeviceAlias
""".split()

# Maps landing zone column names to the publisher's JSON keys for gas transport records.
GAS_KEYS = {
    "flow_id": "id",
    "data_set": "dataSet",
    "indicator_name": "indicator",
    "period_type": "periodType",
    "period_from": "periodFrom",
    "period_to": "periodTo",
    "operator_key": "operatorKey",
    "tso_eic_code": "tsoEicCode",
    "operator_label": "operatorLabel",
    "point_key": "pointKey",
    "point_label": "pointLabel",
    "tso_item_identifier": "tsoItemIdentifier",
    "direction_key": "directionKey",
    "unit": "unit",
    "item_remarks": "itemRemarks",
    "general_remarks": "generalRemarks",
    "value_json": "value",
    "last_update_date_time": "lastUpdateDateTime",
    "is_unlimited": "isUnlimited",
    "flow_status": "flowStatus",
    "interruption_type": "interruptionType",
    "restoration_information": "restorationInformation",
    "capacity_type": "capacityType",
    "capacity_booking_status": "capacityBookingStatus",
    "is_cam_relevant": "isCamRelevant",
    "is_na": "isNA",
    "original_period_from": "originalPeriodFrom",
    "is_cmp_relevant": "isCmpRelevant",
    "booking_platform_key": "bookingPlatformKey",
    "booking_platform_label": "bookingPlatformLabel",
    "booking_platform_url": "bookingPlatformURL",
    "interruption_calculation_remark": "interruptionCalculationRemark",
    "point_type": "pointType",
    "id_point_type": "idPointType",
    "is_archived": "isArchived",
}
GAS_FIELDS = list(GAS_KEYS)

_UNTYPED_GAS_KEYS = (
    "dataSet",
    "isUnlimited",
    "isCamRelevant",
    "isNA",
    "isCmpRelevant",
    "idPointType",
    "isArchived",
)

GAS_RESPONSES = Feed(
    "gas_flows",
    table="gas_responses",
    record_key="operationalData",
    strict=True,
    record=Object.of(
        optional(
            STRING,
            *[
                key
                for key in GAS_KEYS.values()
                if key not in (*_UNTYPED_GAS_KEYS, "value")
            ]
        ),
        optional(ANY, *_UNTYPED_GAS_KEYS),
        optional(OneOf((INTEGER, STRING)), "value"),
    ),
)


def list_shared_feeds() -> list[Feed]:
    """Return the registered feeds stored in the shared landing table."""
    return [feed for feed in FEEDS.values() if feed.table == SHARED_TABLE]


def get_shared_feed(source_name: str) -> Feed:
    """Look up a shared feed by ``source_name``. Unknown sources default to a feed whose body is the record list."""
    return next(
        (feed for feed in list_shared_feeds() if feed.name == source_name),
        Feed(source_name),
    )
