"""Expected results for the data quality reports and analyses of JSON feeds and downloaded files."""

import math
import re
from collections import Counter
from datetime import timedelta
from itertools import pairwise

from tests.expected.datasets import (
    TRUE_STRINGS,
    parse_connector_numbers,
    get_source_files,
    get_reject_reason,
    iter_sheet_rows,
    count_trade_quality_issues,
)
from tests.support import files
from tests.support.declared import FAULT_HEADERS, FEEDS
from tests.support.plain import (
    MISSING,
    group_by_run,
    group_by_source,
    decimal,
    elements,
    get,
    group_by,
    iso_time,
    kind,
    get_last_record_per_key,
    as_dict,
    get_latest_responses,
    records,
    responses,
    text,
    whole,
)

SMALL_FEEDS = ("flood_areas", "green_belt", "city_charge_points")
PAGED_FEEDS = ("national_charge_points", "catalogue", "trade_barriers")


def get_violations(tables, source):
    return [
        (response.id, loc, code)
        for response in responses(tables, source)
        for loc, code, _ in response.violations()
    ]


def catalogue_violations(tables):
    return get_violations(tables, "catalogue")


def charge_registry_violations(tables):
    return get_violations(tables, "national_charge_points")


def forecast_violations(tables):
    return get_violations(tables, "flood_forecast")


def feed_violation_summary(tables):
    violations = [
        ((source, response.fetched_at, re.sub(r"\b\d+\b", "*", loc), code), response.id)
        for source in SMALL_FEEDS
        for response in responses(tables, source)
        for loc, code, _ in response.violations()
    ]
    return [
        (*key, len(group), len(set(group)))
        for key, group in group_by(violations, lambda entry: entry[0]).items()
    ]


def carbon_strict_vs_lax(tables):
    for response in responses(tables, "carbon_intensity"):
        lax_violation_paths = {loc for loc, _, _ in response.violations(strict=False)}
        for loc, code, value in response.violations():
            yield response.id, response.row["poll_id"], loc, code, kind(
                value
            ), loc not in lax_violation_paths


def trade_run_gate(tables):
    last_valid_ts = None
    for run_ts, run in group_by_run(responses(tables, "trade_barriers")).items():
        unreadable, violations, invalid_timestamps = issue_counts = (
            count_trade_quality_issues(run)
        )
        last_valid_ts = last_valid_ts if any(issue_counts) else run_ts
        yield run_ts, len(run), unreadable, len(
            records(run)
        ), violations, invalid_timestamps, not any(issue_counts), last_valid_ts


def charge_device_rejects(tables):
    for response, pos, device in records(responses(tables, "national_charge_points")):
        if reason := get_reject_reason(device):
            yield response.id, pos, response.fetched_at, text(
                device, "ChargeDeviceRef", default="Unknown"
            ), reason


def unreadable_responses(tables):
    for source in (None, *PAGED_FEEDS):
        for response in responses(tables, source):
            if response.records is None:
                body = response.body or ""
                reason = (
                    "empty"
                    if not body.strip(" \t\r\n")
                    else "not_json" if response.value is MISSING else "no_records"
                )
                yield response.feed.table, response.id, response.fetched_at, reason, len(
                    body.encode()
                )


def group_values_by_field(found):
    """Map each top-level field in the responses' records to its ``(1-based record number, value)`` pairs."""
    values_by_field = {}
    for record_no, (_, _, record) in enumerate(records(found), start=1):
        for key, value in as_dict(record).items():
            values_by_field.setdefault(key, []).append((record_no, value))
    return values_by_field


def format_json_types(occurrences, without=()):
    return ",".join(sorted({kind(value) for _, value in occurrences} - set(without)))


def field_presence_census(tables):
    for source, source_responses in group_by_source(responses(tables)).items():
        total = len(records(source_responses))
        for key, occurrences in group_values_by_field(source_responses).items():
            null_count = sum(value is None for _, value in occurrences)
            empty_count = sum(value in ("", [], {}) for _, value in occurrences)
            yield source, key, total, total - len(
                occurrences
            ), null_count, empty_count, len(occurrences) - null_count - empty_count


def unknown_field_report(tables):
    for source in SMALL_FEEDS + PAGED_FEEDS:
        observed_fields = [
            (key, response.fetched_at)
            for response, _, record in records(responses(tables, source))
            for key in as_dict(record)
        ]
        for key, occurrences in group_by(
            observed_fields, lambda entry: entry[0]
        ).items():
            if key not in FEEDS[source].record.keys:
                yield source, key, len(occurrences), min(occurrences)[1], max(
                    occurrences
                )[1]


def schema_inference_depth(tables):
    for source, source_responses in group_by_source(responses(tables)).items():
        for run_ts, run in group_by_run(source_responses).items():
            for key, occurrences in group_values_by_field(run).items():
                sample_types = format_json_types(
                    entry for entry in occurrences if entry[0] <= 100
                )
                all_types = format_json_types(occurrences)
                yield source, run_ts, key, sample_types, all_types, occurrences[0][
                    0
                ], sample_types == all_types


def diff_dicts(old, new, changed_label):
    for key in old.keys() | new.keys():
        if old.get(key) != new.get(key):
            yield key, (
                "added"
                if key not in old
                else "removed" if key not in new else changed_label
            )


def schema_drift(tables):
    for source, source_responses in group_by_source(responses(tables)).items():
        schemas = [
            (
                run_ts,
                {
                    key: format_json_types(occurrences, without=["null"])
                    for key, occurrences in group_values_by_field(run).items()
                },
            )
            for run_ts, run in group_by_run(source_responses).items()
            if records(run)
        ]
        for (previous_ts, old), (run_ts, new) in pairwise(schemas):
            for key, change in diff_dicts(old, new, "retyped"):
                yield source, run_ts, key, previous_ts, change, old.get(key), new.get(
                    key
                )


def table_ddl_mapping(tables):
    sql_types = {
        "integer": "BIGINT",
        "float": "DOUBLE",
        "float,integer": "DOUBLE",
        "boolean": "BOOLEAN",
        "string": "VARCHAR",
    }
    sql_types |= dict.fromkeys(("array", "object", "array,object"), "JSON")
    for source, source_responses in group_by_source(responses(tables)).items():
        columns = {
            key: sql_types.get(format_json_types(occurrences, without=["null"]))
            for key, occurrences in group_values_by_field(source_responses).items()
        }
        if records(source_responses):
            for name, sql_type in (
                columns | {"batch_id": "INTEGER", "process_timestamp": "TIMESTAMP"}
            ).items():
                yield source, name, sql_type or "VARCHAR", sql_type is None


def workbook_cells(tables):
    for file in tables["landed_files"]:
        if file["file_name"].lower().endswith((".xlsx", ".xls", ".xlsm")):
            for sheet_no, (name, cells) in enumerate(
                (files.read_workbook(file["content"]) or {}).items(), start=1
            ):
                yield from (
                    (file["file_id"], sheet_no, name, *address, *cell)
                    for address, cell in cells.items()
                )


def fault_sheet_header_check(tables):
    for file in get_source_files(tables, "live_faults"):
        if sheet := files.read_sheet(file["content"]):
            headers, row_count = set(sheet[0]), len(sheet[1])
            extra = sorted(headers - set(FAULT_HEADERS))
            missing = sorted(set(FAULT_HEADERS) - headers)
            status = "refused" if row_count and extra else "ok"
            yield file["file_id"], status, row_count, ",".join(extra), ",".join(
                missing
            ), row_count * len(extra)
        else:
            yield file["file_id"], "unreadable", None, None, None, None


def csv_file_scan(tables):
    converters = {"total_meters": whole, "smart_meters": whole, "smart_share": decimal}
    columns = ("area_code", "authority", *converters, "quarter", "comment")
    for file in tables["landed_files"]:
        if file["file_name"].lower().endswith(".csv"):
            header, *rows = files.read_csv(file["content"]) or [[]]
            for record_no, row in enumerate(rows, start=1):
                cells = dict(reversed(list(zip(header, row))))
                typed_values = [
                    converters.get(name, lambda cell: cell or None)(cells.get(name))
                    for name in columns
                ]
                yield file["file_id"], record_no, *typed_values, len(row) != len(header)


def charge_connectors(tables):
    for response, pos, device in records(responses(tables, "national_charge_points")):
        for connector_pos, connector in enumerate(elements(get(device, "Connector"))):
            text_values = [
                text(connector, key, default="")
                for key in ("ConnectorId", "ConnectorType", "ChargePointStatus")
            ]
            yield response.id, pos, connector_pos, text(
                device, "ChargeDeviceId", default=""
            ), *text_values, *parse_connector_numbers(connector)


def charge_opening_hours(tables):
    for response, pos, device in records(responses(tables, "national_charge_points")):
        for schedule, key, day_key in (
            ("regular", "RegularOpenings", "Days"),
            ("annual", "AnnualOpenings", "Date"),
        ):
            for entry_pos, entry in enumerate(
                elements(get(device, "DeviceAccess", key))
            ):
                hours = (
                    text(entry, day_key),
                    text(entry, "Hours", "From"),
                    text(entry, "Hours", "To"),
                )
                yield response.id, pos, schedule, entry_pos, text(
                    device, "ChargeDeviceId"
                ), *hours


def get_normalized_text(record, *path):
    return text(record, *path, default="").strip(" ").upper()


def charger_capacity_by_town(tables):
    latest_devices = get_last_record_per_key(
        get_latest_responses(responses(tables, "national_charge_points")),
        "ChargeDeviceId",
    ).values()
    for town, devices in group_by(
        latest_devices,
        lambda device: get_normalized_text(
            device, "ChargeDeviceLocation", "Address", "PostTown"
        ),
    ).items():
        outputs_kw = [
            decimal(text(entry, "RatedOutputkW"))
            for device in devices
            for entry in elements(get(device, "Connector"))
        ]
        known_kw = [output_kw for output_kw in outputs_kw if output_kw is not None]
        in_service_count = sum(
            get(device, "ChargeDeviceStatus") == "In service" for device in devices
        )
        yield town, len(devices), in_service_count, len(outputs_kw), math.fsum(
            known_kw
        ), max(known_kw, default=None)


def charger_register_reconciliation(tables):
    def get_statuses_by_ref(source, ref_key, status_key):
        records_by_ref = group_by(
            records(get_latest_responses(responses(tables, source))),
            lambda entry: get_normalized_text(entry[2], ref_key),
        )
        return {
            ref: [text(entry[2], status_key) for entry in entries]
            for ref, entries in records_by_ref.items()
            if ref
        }

    national = get_statuses_by_ref(
        "national_charge_points", "ChargeDeviceRef", "ChargeDeviceStatus"
    )
    city = get_statuses_by_ref(
        "city_charge_points", "chargedeviceref", "chargedevicestatus"
    )
    for ref in national.keys() | city.keys():
        national_status = national.get(ref, [None])[-1]
        city_status = city.get(ref, [None])[-1]
        matched_outcome = "agree" if national_status == city_status else "differ"
        outcome = (
            "city_only"
            if ref not in national
            else "national_only" if ref not in city else matched_outcome
        )
        yield ref, outcome, len(national.get(ref, [])), len(
            city.get(ref, [])
        ), national_status, city_status


def parse_coordinates(record, lat_key, lon_key):
    lat = decimal(text(record, lat_key))
    lon = decimal(text(record, lon_key))
    return (
        (lat, lon)
        if None not in (lat, lon) and abs(lat) <= 90 and abs(lon) <= 180
        else None
    )


def iter_geolocated_devices(tables):
    for response, pos, device in records(
        get_latest_responses(responses(tables, "national_charge_points"))
    ):
        if coords := parse_coordinates(
            get(device, "ChargeDeviceLocation"), "Latitude", "Longitude"
        ):
            yield response.id, pos, text(device, "ChargeDeviceId"), coords


def is_point_in_ring(ring, x, y):
    edges = pairwise(ring + ring[:1])
    return (
        sum(
            (y1 > y) != (y2 > y) and x < x1 + (y - y1) / (y2 - y1) * (x2 - x1)
            for (x1, y1), (x2, y2) in edges
        )
        % 2
    )


def chargers_in_built_up_areas(tables):
    devices = list(iter_geolocated_devices(tables))
    for feature in tables["area_features"]:
        geometry_type, parts = files.read_wkb(feature["geom"]) or (None, [])
        polygons = [
            rings
            for rings in ([parts] if geometry_type == "POLYGON" else parts)
            if rings
        ]
        for response_id, pos, device_id, (y, x) in devices:
            if any(
                is_point_in_ring(outer, x, y)
                and not any(is_point_in_ring(hole, x, y) for hole in holes)
                for outer, *holes in polygons
            ):
                yield response_id, pos, feature["feature_id"], device_id, feature[
                    "gsscode"
                ]


def distance_km(start, end):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*start, *end))
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(math.sqrt(haversine), 1))


def nearest(place, sites, radius_km):
    """Return the count of ``(name, coords)`` sites within the radius, and the nearest match's name and distance."""
    matches = sorted(
        candidate
        for name, coords in sites
        if (candidate := (distance_km(place, coords), name))[0] <= radius_km
    )
    return len(matches), *(reversed(matches[0]) if matches else (None, None))


def chargers_near_flood_areas(tables):
    areas = get_last_record_per_key(
        get_latest_responses(responses(tables, "flood_areas")), "fwdcode"
    )
    centres = [
        (code, centre)
        for code, area in areas.items()
        if (centre := parse_coordinates(area, "lat", "lon"))
    ]
    return [
        (*device, *nearest(coords, centres, 2))
        for *device, coords in iter_geolocated_devices(tables)
    ]


def trade_barriers_by_sector(tables):
    for run_ts, run in group_by_run(responses(tables, "trade_barriers")).items():
        counts = Counter()
        for barrier in get_last_record_per_key(run, "id").values():
            is_resolved = (
                text(barrier, "is_resolved", default="").lower() in TRUE_STRINGS
            )
            for sector in {
                text(sector, "name") for sector in elements(get(barrier, "sectors"))
            } - {None} or {"N/A"}:
                counts[
                    text(barrier, "country", "name", default="N/A"), sector, is_resolved
                ] += 1
        for group_key in {key[:2] for key in counts}:
            yield run_ts, *group_key, counts[*group_key, False], counts[
                *group_key, True
            ]


def index_resources(run):
    datasets = get_last_record_per_key(run, "id")
    return {
        (dataset_id, resource_id): resource
        for dataset_id in datasets
        for resource_id, resource in as_dict(
            get(datasets[dataset_id], "resources")
        ).items()
    }


def catalogue_snapshot_diff(tables):
    tracked_fields = ("check_hash", "url", "title", "format", "check_size")
    snapshots = [
        (
            run_ts,
            {
                ids: [text(resource, key) for key in tracked_fields]
                for ids, resource in index_resources(run).items()
            },
        )
        for run_ts, run in group_by_run(responses(tables, "catalogue")).items()
        if records(run)
    ]
    for (_, old), (run_ts, new) in pairwise(snapshots):
        for ids, change in diff_dicts(old, new, "changed"):
            yield run_ts, *ids, change, old.get(ids, [None])[0], new.get(ids, [None])[0]


def catalogue_duplicate_resources(tables):
    resources = index_resources(get_latest_responses(responses(tables, "catalogue")))
    for digest, duplicates in group_by(
        resources, lambda ids: text(resources[ids], "check_hash")
    ).items():
        if digest and len(duplicates) > 1:
            datasets = {dataset for dataset, _ in duplicates}
            sizes = [
                size
                for ids in duplicates
                if (size := whole(text(resources[ids], "check_size"))) is not None
            ]
            yield digest, len(duplicates), len(datasets), min(datasets), sum(
                sizes
            ) - max(sizes, default=0)


def catalogue_lineage(tables):
    parents = {
        dataset_id: text(dataset, "parent")
        for dataset_id, dataset in get_last_record_per_key(
            get_latest_responses(responses(tables, "catalogue")), "id"
        ).items()
    }
    for dataset_id in parents:
        ancestor, depth = dataset_id, 0
        while (
            parents[ancestor] and parents[ancestor] in parents and depth <= len(parents)
        ):
            ancestor, depth = parents[ancestor], depth + 1
        if depth > len(parents):
            yield dataset_id, "cycle", None, None
        else:
            yield dataset_id, (
                "dangling" if parents[ancestor] else "rooted"
            ), ancestor, depth


def fault_clusters(tables):
    rows = [row for row in tables["fault_rows"] if row["incidentreference"] is not None]
    clusters = {row["incidentreference"]: {row["incidentreference"]} for row in rows}
    first_incident_by_key = {}
    for row in rows:
        for sector in {
            part.strip(" ").upper()
            for part in (row["postcodesaffected"] or "").split(";")
        } - {""}:
            linked_incident = first_incident_by_key.setdefault(
                (row["fetched_at"], sector), row["incidentreference"]
            )
            if linked_incident not in clusters[row["incidentreference"]]:
                merged = clusters[linked_incident] | clusters[row["incidentreference"]]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        (incident, min(cluster), len(cluster)) for incident, cluster in clusters.items()
    ]


def group_rows_by_incident(tables):
    """Group fault rows by incident reference, oldest first within each group."""
    rows = sorted(
        tables["fault_rows"], key=lambda row: (row["fetched_at"], row["row_id"])
    )
    return group_by(
        (row for row in rows if row["incidentreference"] is not None),
        lambda row: row["incidentreference"],
    )


def fault_customer_minutes(tables):
    outages = {}
    for rows in group_rows_by_incident(tables).values():
        start = iso_time(rows[-1]["creationdatetime"])
        end = iso_time(rows[-1]["restoreddatetime"]) or rows[-1]["fetched_at"]
        customers = max(0, *(whole(row["nocustomeraffected"]) or 0 for row in rows))
        while start and start < end:
            next_midnight = start.replace(
                hour=0, minute=0, second=0, microsecond=0
            ) + timedelta(days=1)
            daily_intervals = outages.setdefault(
                (rows[-1]["primaryname"] or "", start.date()), []
            )
            daily_intervals.append((start, min(end, next_midnight), customers))
            start = next_midnight
    for key, intervals in outages.items():
        customer_minutes = sum(
            customers * ((end - start) / timedelta(minutes=1))
            for start, end, customers in intervals
        )
        peak_customers = max(
            sum(customers for start, end, customers in intervals if start <= ts < end)
            for ts, _, _ in intervals
        )
        yield *key, len(intervals), customer_minutes, peak_customers


def charger_outage_exposure(tables):
    runs = group_by_run(responses(tables, "national_charge_points"))
    snapshots = {
        run_ts: group_by(
            get_last_record_per_key(run, "ChargeDeviceId").values(),
            lambda device: get_normalized_text(
                device, "ChargeDeviceLocation", "Address", "PostCode"
            )[:-2],
        )
        for run_ts, run in runs.items()
        if records(run)
    }
    for incident, rows in group_rows_by_incident(tables).items():
        sectors = {
            part.strip(" ").upper()
            for row in rows
            for part in (row["postcodesaffected"] or "").split(";")
        }
        snapshot_ts = max(
            (run_ts for run_ts in snapshots if run_ts <= rows[0]["fetched_at"]),
            default=None,
        )
        devices = [
            device
            for sector in sectors - {""}
            for device in snapshots.get(snapshot_ts, {}).get(sector, [])
        ]
        in_service_count = sum(
            text(device, "ChargeDeviceStatus") == "In service" for device in devices
        )
        yield incident, snapshot_ts, len(devices), in_service_count, sum(
            len(elements(get(device, "Connector"))) for device in devices
        )


def planning_capacity_by_status(tables):
    for source, sheet, ref_col, technology_col, capacity_col in (
        ("renewable_planning", "REPD", "Ref ID", "Technology", "Capacity (MW)"),
        (
            "heat_networks",
            "Heat Networks",
            "Ref. No.",
            "Heat Source",
            "Capacity (MWth)",
        ),
    ):
        latest_ts = max(
            (file["fetched_at"] for file in get_source_files(tables, source)),
            default=None,
        )
        rows = sorted(
            row
            for row in iter_sheet_rows(tables, source, sheet)
            if row[0][0] == latest_ts
        )
        projects = {
            cells[ref_col]: cells for _, cells in rows if ref_col in cells
        }.values()
        group_cols = (technology_col, "Development Status")
        groups = group_by(
            projects,
            lambda cells: tuple(
                cells.get(col, "").strip(" ").lower() for col in group_cols
            ),
        )
        for key, group in groups.items():
            capacities = [decimal(cells.get(capacity_col)) for cells in group]
            yield source, *key, len(group), capacities.count(None), sum(
                filter(None, capacities), 0.0
            )
