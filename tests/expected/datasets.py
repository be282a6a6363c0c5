"""Expected bronze and silver rows for each source, and expected reports for the multi-source refresh jobs."""

import math
import re
from collections import Counter
from datetime import date

from tests.support import files
from tests.support.declared import FAULT_HEADERS, FEEDS, GAS_FIELDS, GAS_RESPONSES
from tests.support.plain import (
    MISSING,
    BOOLEAN_STRINGS,
    Response,
    group_by_run,
    compact,
    decimal,
    elements,
    first,
    get,
    group_by,
    iso_time,
    kind,
    coerce_number,
    load,
    as_dict,
    get_latest_responses,
    number,
    records,
    responses,
    text,
    whole,
)

FUELS = (
    "biomass",
    "coal",
    "imports",
    "gas",
    "nuclear",
    "other",
    "hydro",
    "solar",
    "wind",
)
TRUE_STRINGS = ("true", "t", "yes", "y", "on", "1")
CONNECTOR_NUMERIC_FIELDS = ("RatedOutputkW", "TetheredCable", "Validated")
CONNECTOR_FIELDS = """
    ConnectorId ConnectorType ChargeMethod ChargeMode ChargePointStatus RatedOutputkW RatedOutputVoltage
    RatedOutputCurrent TetheredCable Validated
""".split()
DEVICE_COLUMNS = """
    ChargeDeviceRef ChargeDeviceId ChargeDeviceName ChargeDeviceStatus ChargeDeviceManufacturer ChargeDeviceModel
    Latitude Longitude LocationType LocationDescription BuildingName BuildingNumber Street Thoroughfare PostTown County
    PostCode Country ControllerName ControllerContact ControllerWebsite OwnerName AccessRestrictionFlag
    AccessRestrictionDetails Accessible24Hours PaymentRequiredFlag PaymentDetails ParkingFeesFlag ParkingFeesDetails
    DeviceNetworks Attribution PublishStatus DeviceValidated DateCreated DateUpdated DateDeleted
""".split()
# Source paths of the columns that do not map to a top-level device field of the same name.
DEVICE_PATHS = {
    "Latitude": "ChargeDeviceLocation.Latitude",
    "Longitude": "ChargeDeviceLocation.Longitude",
    "LocationDescription": "ChargeDeviceLocation.LocationLongDescription",
    **{name: f"ChargeDeviceLocation.Address.{name}" for name in DEVICE_COLUMNS[10:18]},
    "ControllerName": "DeviceController.OrganisationName",
    "ControllerContact": "DeviceController.TelephoneNo",
    "ControllerWebsite": "DeviceController.Website",
    "OwnerName": "DeviceOwner.OrganisationName",
}


def flood_areas_job(tables):
    keys = FEEDS["flood_areas"].record.keys
    for response, pos, area in records(
        get_latest_responses(responses(tables, "flood_areas"))
    ):
        yield response.id, pos, *(
            coerce_number(get(area, key)) if key in ("lat", "lon") else text(area, key)
            for key in keys
        )


def green_belt_job(tables):
    for response, pos, entity in records(
        get_latest_responses(responses(tables, "green_belt"))
    ):
        yield response.id, pos, *(
            text(entity, key) for key in FEEDS["green_belt"].record.keys
        )


def city_charge_points_job(tables):
    for response, pos, point in records(
        get_latest_responses(responses(tables, "city_charge_points"))
    ):
        raw_fields = {
            key: text(point, key)
            for key in FEEDS["city_charge_points"].record.keys
            if key != "geo_point"
        }
        fields = raw_fields | {
            key: whole(raw_fields[key])
            for key in ("publishstatusid", "devicevalidated")
        }
        yield response.id, pos, *fields.values(), *(
            coerce_number(get(point, "geo_point", key)) for key in ("lon", "lat")
        )


def get_latest_statement_ids(tables):
    non_empty = [
        response for response in responses(tables, "flood_forecast") if response.records
    ]
    return [
        response.id
        for response in sorted(
            non_empty, key=lambda response: (response.fetched_at, response.id)
        )[-1:]
    ]


def flood_forecast_job(tables):
    latest_ids = get_latest_statement_ids(tables)
    paths = [
        *(
            (key,)
            for key in (
                "area_of_concern_url",
                "headline",
                "pdf_url",
                "issued_at",
                "next_issue_due_at",
            )
        ),
        *(("flood_risk_trend", f"day{day}") for day in range(1, 6)),
        *(
            ("public_forecast", key)
            for key in ("england_forecast", "wales_forecast_english")
        ),
    ]
    for response, _, statement in records(responses(tables, "flood_forecast")):
        sources = elements(get(statement, "sources"))
        yield (
            response.id,
            *(text(statement, *path, default="") for path in paths),
            *(
                ["", *filter(None, (text(source, key) for source in sources))][-1]
                for key in ("coastal", "surface", "river", "ground")
            ),
            (
                text(statement, "risk_areas")
                if elements(get(statement, "risk_areas"))
                else ""
            ),
            response.id in latest_ids,
        )


def count_trade_quality_issues(run):
    timestamps = [
        get(barrier, key)
        for _, _, barrier in records(run)
        for key in ("last_published_on", "reported_on")
    ]
    return (
        sum(response.records is None for response in run),
        sum(len(response.violations()) for response in run),
        sum(
            isinstance(timestamp, str) and not iso_time(timestamp)
            for timestamp in timestamps
        ),
    )


def trade_barriers_job(tables):
    valid_runs = [
        [],
        *(
            run
            for run in group_by_run(responses(tables, "trade_barriers")).values()
            if not any(count_trade_quality_issues(run))
        ),
    ]
    for response, pos, barrier in records(valid_runs[-1]):
        bloc = barrier["country"].get("trading_bloc")
        is_resolved = (
            text(barrier, "is_resolved").lower() in TRUE_STRINGS
            or number(barrier["is_resolved"]) == 1
        )
        yield (
            response.id,
            pos,
            *(
                barrier[key]
                for key in ("id", "title", "summary", "location", "status_date")
            ),
            compact(is_resolved),
            *(
                text(barrier, key, default="N/A")
                for key in ("caused_by_trading_bloc", "trading_bloc")
            ),
            barrier["country"]["name"],
            compact([sector["name"] for sector in barrier["sectors"]]),
            *(text(bloc, key, default="N/A") for key in ("code", "name", "short_name")),
            *(
                (
                    compact([region[key] for region in bloc["overseas_regions"]])
                    if bloc
                    else "N/A"
                )
                for key in ("name", "id")
            ),
            *(
                iso_time(barrier.get(key))
                for key in ("last_published_on", "reported_on")
            ),
        )


def extract_carbon_reading(response):
    return first(get(first(response.records), "data"))


def extract_fuel_mix(reading):
    return {
        text(entry, "fuel"): number(get(entry, "perc"))
        for entry in elements(get(reading, "generationmix"))
    }


def get_carbon_polls(tables):
    """Return ``(fetched_at, poll_id, stored_responses)`` for each poll, oldest first."""
    polls = []
    for poll_id, poll in group_by(
        responses(tables, "carbon_intensity"), lambda response: response.row["poll_id"]
    ).items():
        is_valid = all(
            not response.violations()
            and extract_carbon_reading(response) is not MISSING
            for response in poll
        )
        polls.append(
            (
                max(response.fetched_at for response in poll),
                poll_id,
                poll if is_valid else [],
            )
        )
    return sorted(polls)


def carbon_intensity_job(tables):
    valid_polls = [
        (poll_id, poll) for _, poll_id, poll in get_carbon_polls(tables) if poll
    ]
    for poll_id, poll in valid_polls:
        for response in poll:
            region = response.records[0]
            reading = extract_carbon_reading(response)
            yield (
                *(
                    response.id,
                    poll_id,
                    int(text(region, "regionid")),
                    region["dnoregion"],
                    region["shortname"],
                ),
                *(
                    reading["from"],
                    reading["to"],
                    number(reading["intensity"]["forecast"]),
                    reading["intensity"]["index"],
                ),
                *map(extract_fuel_mix(reading).get, FUELS),
                poll_id == valid_polls[-1][0],
            )


def get_gas_runs(tables):
    """Yield ``(fetched_at, stored_rows)`` for each run, oldest first."""
    watchlist_keys = {row["point_direction"] for row in tables["gas_watchlist"]}

    def is_requested(row):
        series_key_parts = [
            row[key] for key in ("operator_key", "point_key", "direction_key")
        ]
        return (
            (row["indicator_name"], row["period_type"], row["data_set"])
            == ("Physical Flow", "day", "1")
            and None not in series_key_parts
            and "".join(series_key_parts) in watchlist_keys
            and iso_time(row["period_from"])
            and 0
            <= (
                row["fetched_at"].date() - date.fromisoformat(row["period_from"][:10])
            ).days
            <= 7
        )

    for fetched_at, run in sorted(
        group_by(tables["gas_flows"], lambda row: row["fetched_at"]).items()
    ):
        rows = list(filter(is_requested, run))
        json_types = {
            kind(load(row["value_json"]))
            for row in rows
            if row["value_json"] is not None
        }
        yield fetched_at, rows if json_types <= {"null", "integer", "string"} else []


def gas_flows_job(tables):
    latest_rows = [[], *(rows for _, rows in get_gas_runs(tables) if rows)][-1]
    rows = [row | {"value_json": text(load(row["value_json"]))} for row in latest_rows]
    all_null_columns = {
        name for name in GAS_FIELDS if all(row[name] is None for row in rows)
    }
    for row in rows:
        yield row["line_id"], *(
            "" if name in all_null_columns else row[name] for name in GAS_FIELDS
        )


def gas_response_landing(tables):
    gas_responses = sorted(
        (Response(row, GAS_RESPONSES) for row in tables["gas_responses"]),
        key=lambda response: response.id,
    )
    violation_counts = Counter(
        (response.id, int(loc.split(".")[1]))
        for response in gas_responses
        for loc, _, _ in response.violations()
    )
    for line_id, (response, pos, record) in enumerate(records(gas_responses), start=1):
        fields = {key: text(record, key) for key in GAS_RESPONSES.record.keys}
        if fields["value"] is not None:
            fields["value"] = compact(record["value"])
        yield response.id, pos, line_id, response.fetched_at, *fields.values(), violation_counts[
            response.id, pos
        ]


def catalogue_job(tables):
    def parse_date(raw_timestamp):
        timestamp = re.fullmatch(
            r".{10}T..:..:..(\.\d+)?Z", raw_timestamp
        ) and iso_time(raw_timestamp)
        return timestamp.date() if timestamp else None

    leading_keys = "id title description author author_email maintainer maintainer_email licence licence_notes".split()
    resource_keys = (
        "title format url description check_hash check_size check_timestamp".split()
    )
    for response, pos, dataset in records(
        get_latest_responses(responses(tables, "catalogue"))
    ):
        dataset_values = (
            *(
                text(dataset, key, default="")
                for key in (*leading_keys, "update_frequency", "slug", "state")
            ),
            *(
                parse_date(text(dataset, key, default=""))
                for key in ("createdAt", "updatedAt")
            ),
            text(dataset, "london_smallest_geography", default=""),
            *(
                ", ".join(
                    text(tag) for tag in elements(get(dataset, key)) if tag is not None
                )
                for key in ("tags", "topics")
            ),
            text(dataset, "shares", default=""),
        )
        resources = [
            (name, *(text(resource, key, default="") for key in resource_keys))
            for name, resource in as_dict(get(dataset, "resources")).items()
        ]
        for resource in resources or [(None,) * 8]:
            yield response.id, pos, *dataset_values, *resource


def parse_connector_numbers(connector):
    """Return ``(rated_power, tethered, validated)``, with None for fields that are present but cannot be parsed."""
    power, *flags = (
        "0" if get(connector, key) is MISSING else text(connector, key)
        for key in CONNECTOR_NUMERIC_FIELDS
    )
    return decimal(power), *(
        None if whole(flag) is None else whole(flag) != 0 for flag in flags
    )


def get_reject_reason(device):
    for path in (
        ("ChargeDeviceLocation",),
        ("ChargeDeviceLocation", "Address"),
        ("DeviceController",),
        ("DeviceOwner",),
    ):
        if kind(get(device, *path)) not in ("absent", "object"):
            return path[-1]
    connectors = get(device, "Connector")
    if kind(connectors) not in ("absent", "array") or any(
        kind(entry) != "object" for entry in elements(connectors)
    ):
        return "Connector"
    for connector in elements(connectors):
        for key, parsed_value in zip(
            CONNECTOR_NUMERIC_FIELDS, parse_connector_numbers(connector)
        ):
            if parsed_value is None:
                return key
    return None


def national_charge_points_job(tables):
    def extract_field(device, name):
        value = get(device, *DEVICE_PATHS.get(name, name).split("."))
        if name.endswith(("Flag", "Hours")):
            if isinstance(value, str) and value.lower() in BOOLEAN_STRINGS:
                return value.lower() in TRUE_STRINGS
            return value is not MISSING and bool(value) and number(value) != 0
        return (
            text(value, default="").strip()
            if name == "ChargeDeviceName"
            else text(value, default="")
        )

    for response, pos, device in records(
        get_latest_responses(responses(tables, "national_charge_points"))
    ):
        if not get_reject_reason(device):
            connectors = [
                {key: text(connector, key, default="") for key in CONNECTOR_FIELDS}
                | dict(
                    zip(CONNECTOR_NUMERIC_FIELDS, parse_connector_numbers(connector))
                )
                for connector in elements(get(device, "Connector"))
            ]
            yield response.id, pos, *(
                extract_field(device, name) for name in DEVICE_COLUMNS
            ), connectors


def get_source_files(tables, source):
    return sorted(
        (row for row in tables["landed_files"] if row["source_name"] == source),
        key=lambda row: row["file_id"],
    )


def live_faults_job(tables):
    latest_valid_sheets = {}
    for _, run in sorted(
        group_by(
            get_source_files(tables, "live_faults"), lambda file: file["fetched_at"]
        ).items()
    ):
        sheets = {file["file_id"]: files.read_sheet(file["content"]) for file in run}
        if all(
            sheet and (not sheet[1] or set(sheet[0]) <= set(FAULT_HEADERS))
            for sheet in sheets.values()
        ):
            latest_valid_sheets = sheets
    for file_id, (_, rows) in latest_valid_sheets.items():
        for row_no, cells in rows.items():
            yield file_id, row_no, *map(cells.get, FAULT_HEADERS)


def iter_sheet_rows(tables, source, sheet_name):
    for file in get_source_files(tables, source):
        _, rows = files.read_sheet(file["content"], sheet_name) or (None, {})
        for row_no, cells in rows.items():
            yield (file["fetched_at"], file["file_id"], row_no), cells


def renewable_planning_bronze(tables):
    return [
        (*row_key, *cell)
        for row_key, cells in iter_sheet_rows(tables, "renewable_planning", "REPD")
        for cell in cells.items()
    ]


def heat_networks_bronze(tables):
    headers = (
        "Ref. No.",
        "Scheme Name",
        "Heat Source",
        "Capacity (MWth)",
        "Development Status",
        "Cooling",
    )
    return [
        (*row_key, *map(cells.get, headers))
        for row_key, cells in iter_sheet_rows(tables, "heat_networks", "Heat Networks")
    ]


def area_features(tables):
    """Yield ``(file, feature, sizes, wkt)`` for each feature, with None for an invalid size or geometry."""
    for file in get_source_files(tables, "built_up_areas"):
        for feature in files.read_geopackage(file["content"]):
            raw_sizes = [
                feature.get(name, 0) for name in ("areahectares", "geometry_area_m")
            ]
            sizes = [
                float(size) if isinstance(size, (int, float)) else decimal(size)
                for size in raw_sizes
            ]
            yield file, feature, sizes, files.to_wkt(files.read_wkb(feature["wkb"]))


def built_up_areas_job(tables):
    valid_features = [
        entry for entry in area_features(tables) if entry[3] and None not in entry[2]
    ]
    for run in group_by(valid_features, lambda entry: entry[0]["fetched_at"]).values():
        for index, (file, feature, sizes, wkt) in enumerate(run):
            names = [
                feature.get(key) or ""
                for key in "gsscode name1_text name1_language name2_text name2_language".split()
            ]
            yield file["file_id"], feature[
                "fid"
            ], index // 2000 + 1, *names, *sizes, wkt


def built_up_area_rejects(tables):
    for file, feature, (hectares, square_metres), wkt in area_features(tables):
        values_by_reason = {
            "geometry is missing": feature["wkb"],
            "geometry is no complete polygon": wkt,
            "areahectares is no number": hectares,
            "geometry_area_m is no number": square_metres,
        }
        for reason in [
            reason for reason, value in values_by_reason.items() if value is None
        ][:1]:
            yield file["fetched_at"], file["file_id"], feature["fid"], feature.get(
                "gsscode"
            ) or "", reason


def geometry_to_wkt(tables):
    for feature in tables["area_features"]:
        wkt = files.to_wkt(files.read_wkb(feature["geom"]))
        status = (
            "missing" if feature["geom"] is None else "ok" if wkt else "undecodable"
        )
        yield feature["feature_id"], status, wkt, wkt and wkt.count(".") // 2


def get_registered_records(tables, source):
    is_registered = any(row["source_name"] == source for row in tables["feed_registry"])
    return records(responses(tables, source)) if is_registered else []


def smart_meters_bronze(tables):
    for response, pos, record in get_registered_records(tables, "smart_meters"):
        for key, value in as_dict(record).items():
            if value is not None:
                yield response.fetched_at, response.id, pos, key, text(value)


def data_roadmap_bronze(tables):
    keys = "ticket dataset_title stage votes reviewed_on labels plan".split()
    for response, pos, ticket in get_registered_records(tables, "data_roadmap"):
        yield f"data_roadmap_{response.fetched_at:%Y%m%d_%H%M%S}", response.id, pos, *(
            text(ticket, key) for key in keys
        )


def infer_typed_values(place):
    """Yield ``(record_id, pointer, type, value)`` per non-null leaf of one field's ``(record_id, pointer, value)`` rows."""
    place = [entry for entry in place if entry[2] is not None]
    json_types = {kind(value) for _, _, value in place}
    if "array" in json_types:
        arrays = [
            (record_id, path, value if kind(value) == "array" else [value])
            for record_id, path, value in place
        ]
        yield from infer_typed_values(
            (record_id, f"{path}/{i}", item)
            for record_id, path, values in arrays
            for i, item in enumerate(values)
        )
    elif json_types == {"object"}:
        for key in {key for _, _, value in place for key in value}:
            escaped_key = key.replace("~", "~0").replace("/", "~1")
            yield from infer_typed_values(
                (record_id, f"{path}/{escaped_key}", value.get(key))
                for record_id, path, value in place
            )
    else:
        numbers = [
            value for _, _, value in place if kind(value) in ("integer", "float")
        ]
        integers = [int(text(value)) for value in numbers if kind(value) == "integer"]
        in_range = all(-(2**63) <= n < 2**63 for n in integers) and all(
            map(math.isfinite, map(number, numbers))
        )
        data_type, convert = (
            ("boolean", bool) if json_types == {"boolean"} else ("string", text)
        )
        if in_range and len(numbers) == len(place):
            data_type, convert = (
                ("double", number)
                if "float" in json_types
                else ("bigint", lambda value: int(text(value)))
            )
        yield from (
            (record_id, path, data_type, convert(value))
            for record_id, path, value in place
        )


def data_roadmap_typed(tables):
    for fetched_at, run in group_by_run(responses(tables, "data_roadmap")).items():
        tickets = [
            ((page.id, pos), "", record)
            for page, pos, record in records(run)
            if kind(record) == "object"
        ]
        for record_id, path, data_type, value in infer_typed_values(tickets):
            values = [
                value if data_type == column else None
                for column in ("bigint", "double", "boolean", "string")
            ]
            yield fetched_at, *record_id, path, data_type, *values


def environment_daily_run(tables):
    silver_ids_by_source = {
        "flood_areas": [
            response.id
            for response in get_latest_responses(responses(tables, "flood_areas"))
        ],
        "flood_forecast": get_latest_statement_ids(tables),
    }
    for source, silver_ids in silver_ids_by_source.items():
        for day, day_responses in group_by(
            responses(tables, source), lambda response: response.fetched_at.date()
        ).items():
            yield (
                *(
                    source,
                    day,
                    len(day_responses),
                    sum(response.records is None for response in day_responses),
                ),
                sum(len(response.violations()) for response in day_responses),
                len(records(day_responses)),
                sum(
                    response.id in silver_ids
                    for response, _, _ in records(day_responses)
                ),
            )


def energy_daily_run(tables):
    runs_by_source = {
        "carbon_intensity": get_carbon_polls(tables),
        "gas_flows": list(get_gas_runs(tables)),
    }
    for source, runs in runs_by_source.items():
        for day, day_runs in group_by(runs, lambda run: run[0].date()).items():
            yield source, day, len(day_runs), sum(not run[-1] for run in day_runs), sum(
                len(run[-1]) for run in day_runs
            )


def infrastructure_weekly_run(tables):
    for source in ("city_charge_points", "national_charge_points"):
        for version, (fetched_at, run) in enumerate(
            group_by_run(responses(tables, source)).items()
        ):
            record_count = len(records(run))
            violation_count = sum(len(response.violations()) for response in run)
            reject_count = sum(
                source != "city_charge_points" and bool(get_reject_reason(device))
                for _, _, device in records(run)
            )
            yield source, fetched_at, version, record_count, violation_count, reject_count, record_count - reject_count
