"""Publisher schemas, declared independently of the library so that tests can catch errors in its definitions.

``f`` is an optional, nullable string. ``f!`` must be present and not null, ``f~`` must be present, and ``f^`` must not
be null. ``ALL!`` makes every field of an object ``!`` unless it is marked otherwise; ``?`` marks it optional again.
"""

import re
from collections import deque

from millpond.sources.feeds import Feed
from millpond.validation.shapes import (
    ANY,
    BOOLEAN,
    INTEGER,
    NUMBER,
    STRING,
    TIME,
    Field,
    ListOf,
    MapOf,
    Object,
    OneOf,
)

BODY_SCHEMAS = {
    "flood_areas": """
        {@context!, meta!{}, items![{@id, county, description, eaAreaName, floodWatchArea, fwdcode, label, lat:num,
        lon:num, notation, polygon, quickDialNumber, riverOrSea}]}""",
    "flood_forecast": """
        {statement!{ALL! id:int, amendments, headline, future_forecast, area_of_concern_url, detailed_csv_url,
        pdf_url, png_thumbnails_with_days_url, issued_at:time, last_modified_at:time, next_issue_due_at:time,
        flood_risk_trend{ALL! day1, day2, day3, day4, day5}, public_forecast{ALL! id:int, published_at:time,
        england_forecast, english_forecast, wales_forecast_english, wales_forecast_welsh, welsh_forecast},
        sources[{coastal, surface, river, ground}], aoc_maps~[{ALL! id:int, title}], risk_areas~[{ALL! id:int,
        statement_id:int}]}}""",
    "green_belt": """
        {entities![{dataset, end-date, entity, entry-date, geometry, green-belt-core, local-authority-district, name,
        organisation-entity, point, prefix, reference, start-date, typology}]}""",
    "trade_barriers": """
        {CLOSED barriers![{ALL! id, title, summary, location, status_date, last_published_on, reported_on?,
        is_resolved:bool, caused_by_trading_bloc?:any, trading_bloc?, categories[{}], sectors[{name!}], country{name!,
        trading_bloc{ALL! code, name, short_name, overseas_regions[{id!, name!}]}}}]}""",
    "carbon_intensity": """
        {data![{ALL! regionid:int, dnoregion, shortname, data[{ALL! from, to, intensity{ALL! forecast:num, index},
        generationmix[{ALL! fuel, perc:num}]}]}]}""",
    "catalogue": """
        [{id!, title!, slug!, description, author, author_email, maintainer, maintainer_email, licence, licence_notes,
        update_frequency, state, sharing, parent, createdAt:time, updatedAt:time, tags[string], topics[string],
        shares{}, london_smallest_geography, london_bounding_box, odi-certificate, resources!map{format!, title!,
        url!, description, check_hash, check_http_status:int, check_mimetype, check_size:int, check_timestamp:time,
        order:int, london_release_date, london_res_geo[string], searchDescription, searchFilename, searchTitle,
        temporal_coverage_from, temporal_coverage_to}}]""",
    "city_charge_points": """
        [{ALL! chargedeviceref, chargedevicename, rated_output_kw, connector_type?, devicenetworks,
        chargedevicemanufacturer?, chargedevicemodel?, publishstatusid:int, datecreated, dateupdated, deviceaccess?,
        chargedevicestatus, publishstatus, devicevalidated:int, recordmoderated, recordlastupdated?,
        recordlastupdatedby?, paymentrequiredflag, paymentdetails?, subscriptionrequiredflag, subscriptiondetails?,
        parkingfeesflag, parkingfeesdetails?, parkingfeesurl?, accessrestrictionflag, accessrestrictiondetails?,
        physicalrestrictionflag, physicalrestrictiontext?, onstreetflag, locationtype, bearing?, accessible24hours,
        latitude, longitude, geo_point{lon!:num, lat!:num}}]""",
    "national_charge_points": """
        {CLOSED Scheme!{SchemeCode, SchemeData!{OrganisationName, Website, TelephoneNo}},
        ChargeDevice![{ChargeDeviceId, ChargeDeviceRef, ChargeDeviceName, ChargeDeviceText, ChargeDeviceStatus,
        ChargeDeviceManufacturer, ChargeDeviceModel, ChargeDeviceLocation!{Latitude!:num, Longitude!:num,
        LocationShortDescription, LocationLongDescription, Address{SubBuildingName, BuildingName, BuildingNumber,
        Thoroughfare, Street, DoubleDependantLocality, DependantLocality, PostTown, County, PostCode, Country, UPRN}},
        Connector![{ConnectorId, ConnectorType, ChargeMethod, ChargeMode, ChargePointStatus, RatedOutputkW,
        RatedOutputVoltage, RatedOutputCurrent, TetheredCable, Validated, Information}],
        DeviceController!{OrganisationName, SchemeCode, TelephoneNo, Website}, DeviceOwner!{OrganisationName,
        SchemeCode, TelephoneNo, Website}, DeviceAccess^:access, AccessRestrictionFlag:bool, Accessible24Hours:bool,
        OnStreetFlag:bool, ParkingFeesFlag:bool, PaymentRequiredFlag:bool, PhysicalRestrictionFlag:bool,
        SubscriptionRequiredFlag:bool, AccessRestrictionDetails, Attribution, Bearing, DateCreated, DateUpdated,
        DateDeleted, DeviceNetworks, DeviceValidated, LocationType, ParkingFeesDetails, ParkingFeesUrl,
        PaymentDetails, PhysicalRestrictionText, PublishStatus, PublishStatusID, RecordLastUpdated,
        RecordLastUpdatedBy, RecordModerated, SubscriptionDetails}]}""",
    "gas_flows": """
        {operationalData![{id, dataSet:any, indicator, periodType, periodFrom, periodTo, operatorKey, tsoEicCode,
        operatorLabel, pointKey, pointLabel, tsoItemIdentifier, directionKey, unit, itemRemarks, generalRemarks,
        value:quantity, lastUpdateDateTime, isUnlimited:any, flowStatus, interruptionType, restorationInformation,
        capacityType, capacityBookingStatus, isCamRelevant:any, isNA:any, originalPeriodFrom, isCmpRelevant:any,
        bookingPlatformKey, bookingPlatformLabel, bookingPlatformURL, interruptionCalculationRemark, pointType,
        idPointType:any, isArchived:any}]}""",
}

FAULT_HEADERS = """
    IncidentReference PowerCutType CreationDateTime NoCallsReported IncidentsCount NoCustomerAffected
    PostCodesAffected RestoredIncidents UnplannedIncidents PlannedIncidents
    IncidentTypeTBCEstimatedFriendlyDescription IncidentDescription FullPostcodeData
    IncidentCategoryCustomerFriendlyDescription IncidentCategory IncidentTypeName IncidentType IncidentPriority
    StatusId RestoredDateTime PlannedDate ReceivedDate NoPlannedCustomers PlannedIncidentReason Message MainMessage
    geopoint EstimatedRestorationDate PrimaryFeeder PrimaryName PrimaryAlias SecondaryFeeder SecondaryName
    SecondaryAlias DeadDeviceAlias
""".split()

GAS_FIELDS = """
    flow_id data_set indicator_name period_type period_from period_to operator_key tso_eic_code operator_label
    point_key point_label tso_item_identifier direction_key unit item_remarks general_remarks value_json
    last_update_date_time is_unlimited flow_status interruption_type restoration_information capacity_type
    capacity_booking_status is_cam_relevant is_na original_period_from is_cmp_relevant booking_platform_key
    booking_platform_label booking_platform_url interruption_calculation_remark point_type id_point_type is_archived
""".split()

_NAMED_SHAPES = {
    "string": STRING,
    ":num": NUMBER,
    ":int": INTEGER,
    ":bool": BOOLEAN,
    ":time": TIME,
    ":any": ANY,
    ":access": OneOf((ListOf(ANY), MapOf(ListOf(Object())))),
    ":quantity": OneOf((INTEGER, STRING)),
}


def _accept_token(tokens, *expected):
    return tokens.popleft() if tokens[0] in expected else None


def _parse_shape(tokens):
    if _accept_token(tokens, "["):
        element = _parse_shape(tokens)
        _ = _accept_token(tokens, "]")
        return ListOf(element)
    if _accept_token(tokens, "map"):
        return MapOf(_parse_shape(tokens))
    if not _accept_token(tokens, "{"):
        return _NAMED_SHAPES[_accept_token(tokens, *_NAMED_SHAPES) or "string"]
    closed = bool(_accept_token(tokens, "CLOSED"))
    default_modifier = "!" if _accept_token(tokens, "ALL!") else "?"
    fields = []
    while not _accept_token(tokens, "}"):
        key = tokens.popleft()
        modifier = _accept_token(tokens, *"!~^?") or default_modifier
        fields.append(
            Field(
                key,
                _parse_shape(tokens),
                may_be_absent=modifier in "^?",
                may_be_null=modifier in "~?",
            )
        )
        _accept_token(tokens, ",")
    return Object(tuple(fields), closed)


def _build_feed(name, record_key=None, **options):
    body_shape = _parse_shape(
        deque(re.findall(r"ALL!|:?[\w@-]+|\S", BODY_SCHEMAS[name]))
    )
    if record_key is None:
        return Feed(name, record=body_shape.element, **options)
    (records_shape,) = (
        field.shape for field in body_shape.fields if field.key == record_key
    )
    envelope = Object(
        tuple(field for field in body_shape.fields if field.key != record_key),
        body_shape.closed,
    )
    return Feed(
        name,
        record_key=record_key,
        record=getattr(records_shape, "element", records_shape),
        envelope=envelope,
        **options
    )


GAS_RESPONSES = _build_feed(
    "gas_flows", "operationalData", table="gas_responses", strict=True
)
FEEDS = {
    feed.name: feed
    for feed in (
        _build_feed("flood_areas", "items"),
        Feed("flood_areas_archive", record_key="items"),
        _build_feed(
            "flood_forecast", "statement", table="flood_statements", single=True
        ),
        _build_feed("green_belt", "entities"),
        _build_feed("trade_barriers", "barriers", table="trade_exports"),
        _build_feed("carbon_intensity", "data", table="carbon_responses", strict=True),
        _build_feed("catalogue", table="catalogue_exports", wrapped_as="items"),
        _build_feed("city_charge_points"),
        _build_feed("national_charge_points", "ChargeDevice", table="charge_registry"),
        Feed("smart_meters"),
        Feed("data_roadmap"),
    )
}
