"""Expected results for the jobs that archive, publish, flatten and stream JSON feeds and downloaded files."""

from itertools import accumulate, groupby
from statistics import fmean

from millpond.functions.times import utc
from millpond.validation.shapes import INTEGER, STRING, Object, required
from tests.expected.datasets import get_source_files, extract_carbon_reading
from tests.expected.reports import group_values_by_field
from tests.support import files
from tests.support.plain import (
    group_by_run,
    group_by_source,
    iter_violations,
    elements,
    first,
    get,
    group_by,
    iso_time,
    kind,
    get_last_record_per_key,
    load,
    as_dict,
    get_latest_responses,
    number,
    records,
    responses,
    text,
    whole,
)


def format_timestamped_name(source, timestamp):
    return f"{source}_{timestamp:%Y%m%d_%H%M%S}"


def _parse_json_list(content):
    try:
        value = load(content.decode())
    except (AttributeError, UnicodeDecodeError):
        return None
    return value if isinstance(value, list) else None


def registry_driven_ingest(tables):
    sheets = {row["source_name"]: row["sheet_name"] for row in tables["feed_registry"]}
    for file in tables["landed_files"]:
        name = file["file_name"].lower()
        source = file["source_name"]
        content = file["content"]
        if name.endswith(".zip"):
            continue
        if name.endswith((".xlsx", ".xls", ".xlsm")):
            file_format = "workbook"
            rows = (files.read_sheet(content, sheets.get(source)) or (None, None))[1]
        elif name.endswith(".csv"):
            file_format = "csv"
            rows = files.read_csv(content) and files.read_csv(content)[1:]
        else:
            file_format = "json"
            rows = _parse_json_list(content)
        status = (
            "unknown_source"
            if source not in sheets
            else "unreadable" if rows is None else "loaded"
        )
        yield file["file_id"], source, file_format, status, (
            len(rows) if status == "loaded" else 0
        )


def _parse_csv_records(content):
    header, *rows = files.read_csv(content) or [[]]
    return [
        {name: row[header.index(name)] or None for name in header[: len(row)]}
        for row in rows
    ]


def meter_extracts_job(tables):
    text_fields = ("area_code", "authority", "quarter")
    count_fields = ("total_meters", "smart_meters")
    schema = Object.of(required(STRING, *text_fields), required(INTEGER, *count_fields))
    is_registered = any(
        row["source_name"] == "meter_extracts" for row in tables["feed_registry"]
    )
    for file in get_source_files(tables, "meter_extracts") if is_registered else []:
        parse = (
            _parse_csv_records
            if file["file_name"].lower().endswith(".csv")
            else _parse_json_list
        )
        for record_no, record in enumerate(parse(file["content"]) or [], start=1):
            total, smart = (whole(text(record, key)) for key in count_fields)
            metrics = (
                total,
                smart,
                None if None in (total, smart) else total - smart,
                len(list(iter_violations(schema, record))),
            )
            yield file["fetched_at"], file["file_id"], record_no, *(
                text(record, key) for key in text_fields
            ), *metrics


def late_arrival_catch_up(tables):
    for source, source_responses in group_by_source(responses(tables)).items():
        watermarks = accumulate(
            (response.fetched_at for response in source_responses), max
        )
        on_time = [
            response
            for response, watermark in zip(source_responses, watermarks)
            if response.fetched_at == watermark
        ]
        versions, loaded_runs = [], {}
        for load_no, runs in (
            (1, group_by_run(on_time)),
            (2, group_by_run(source_responses)),
        ):
            for run_ts, run in runs.items():
                if run != loaded_runs.get(run_ts):
                    versions.append(
                        (
                            load_no,
                            run_ts,
                            "grown" if run_ts in loaded_runs else "new",
                            len(records(run)),
                        )
                    )
            if versions[-1][1] != max(runs):
                versions.append(
                    (load_no, max(runs), "restored", len(records(runs[max(runs)])))
                )
            loaded_runs = runs
        yield from (
            (source, index, *version, index == len(versions) - 1)
            for index, version in enumerate(versions)
        )


def lake_backfill_resume(tables):
    registered_sources = {row["source_name"] for row in tables["feed_registry"]}
    for source, source_responses in group_by_source(responses(tables)).items():
        for run_ts, run in (
            group_by_run(source_responses).items()
            if source in registered_sources
            else ()
        ):
            yield source, run_ts, (
                1 if run_ts < utc(2024, 11, 1) else 2
            ), format_timestamped_name(source, run_ts), len(records(run))


def json_snapshot_latest(tables):
    for source, source_responses in group_by_source(
        response for response in responses(tables) if response.records is not None
    ).items():
        for response in get_latest_responses(source_responses):
            yield response.id, source, format_timestamped_name(
                source, response.fetched_at
            ), len(response.records), response.body


def batch_concat_ragged(tables):
    keys = "area_code authority local_authority total_meters smart_meters prepay_meters audited comment".split()
    for response, pos, record in records(responses(tables, "smart_meters")):
        yield response.id, pos, response.fetched_at, *(
            text(record, key) for key in keys
        )


def table_schema_overwrite(tables):
    for version, run in enumerate(
        filter(records, group_by_run(responses(tables, "smart_meters")).values())
    ):
        for key, occurrences in group_values_by_field(run).items():
            yield version, key, len(records(run)), sum(
                value is not None for _, value in occurrences
            )


def smart_meters_typed(tables):
    def infer_converter(values):
        json_types = {kind(value) for value in values} - {"null"}
        fits_bigint = all(
            abs(int(text(value))) < 2**63
            for value in values
            if kind(value) == "integer"
        )
        if fits_bigint and json_types <= {"integer", "float"}:
            return float if "float" in json_types else int
        return "true".__eq__ if json_types == {"boolean"} else str

    run = get_latest_responses(responses(tables, "smart_meters"))
    converters = {
        key: infer_converter([value for _, value in occurrences])
        for key, occurrences in sorted(group_values_by_field(run).items())
    }
    for response, pos, record in records(run):
        cells = {key: text(record, key) for key in converters}
        yield response.id, pos, *(
            cell if cell is None else converters[key](cell)
            for key, cell in cells.items()
        )


def json_lines_split(tables):
    for response, pos, device in records(responses(tables, "national_charge_points")):
        identifiers = text(device, "ChargeDeviceId"), text(device, "ChargeDeviceName")
        yield response.id, pos, *identifiers, len(as_dict(device)), len(
            elements(get(device, "Connector"))
        )


def flatten_json(value, path=(), in_list=False):
    if isinstance(value, dict):
        return [
            leaf
            for key, child in value.items()
            for leaf in flatten_json(child, (*path, key))
        ]
    if isinstance(value, list) and not in_list:
        return [
            leaf
            for index, child in enumerate(value)
            for leaf in flatten_json(child, (*path, str(index)), True)
        ]
    return [("_".join(path), text(value, default="No Data"))]


def recursive_flatten_long(tables):
    for source in ("trade_barriers", "data_roadmap"):
        for response, pos, record in records(responses(tables, source)):
            yield from (
                (source, response.id, pos, *leaf)
                for leaf in dict(flatten_json(as_dict(record))).items()
            )


def recursive_flatten_wide(tables):
    flat_records = [
        (response.id, pos, dict(flatten_json(as_dict(record))))
        for response, pos, record in records(responses(tables, "trade_barriers"))
    ]
    paths = sorted({path for _, _, fields in flat_records for path in fields})
    return [
        (response_id, pos, *(fields.get(path, "No Data") for path in paths))
        for response_id, pos, fields in flat_records
    ]


def charge_device_history(tables):
    def get_state(device):
        connector_count = len(elements(get(device, "Connector")))
        return device and (
            text(device, "ChargeDeviceStatus"),
            text(device, "DeviceController", "OrganisationName"),
            connector_count,
        )

    runs = group_by_run(responses(tables, "national_charge_points"))
    snapshots = {
        run_ts: get_last_record_per_key(run, "ChargeDeviceId")
        for run_ts, run in runs.items()
        if records(run)
    }
    for device_id in set().union(*snapshots.values()):
        state_changes = [
            (next(timestamps), state)
            for state, timestamps in groupby(
                snapshots, lambda run_ts: get_state(snapshots[run_ts].get(device_id))
            )
        ]
        for (valid_from, state), (valid_to, _) in zip(
            state_changes, [*state_changes[1:], (None, None)]
        ):
            if state:
                yield device_id, valid_from, valid_to, *state


def stream_landing_snapshots(tables):
    for source, source_responses in group_by_source(responses(tables)).items():
        for run_ts, run in group_by_run(source_responses).items():
            unreadable_count = sum(response.records is None for response in run)
            yield source, run_ts, len(run), unreadable_count, len(
                records(run)
            ), run_ts == max(group_by_run(source_responses))


def stream_validation_quarantine(tables):
    for response in responses(tables, "flood_forecast"):
        violation_paths = [loc for loc, _, _ in response.violations()]
        route = (
            ("flagged" if violation_paths else "clean", len(violation_paths))
            if response.records
            else ("quarantined", None)
        )
        yield response.id, response.fetched_at, *route, min(
            violation_paths, default=None
        )


def stream_carbon_daily(tables):
    forecasts = {}
    for response in sorted(
        responses(tables, "carbon_intensity"), key=lambda response: response.fetched_at
    ):
        region = get(first(response.records), "regionid")
        reading = extract_carbon_reading(response)
        start = iso_time(text(reading, "from"))
        forecast = number(get(reading, "intensity", "forecast"))
        if (
            kind(region) == "integer"
            and abs(int(text(region))) < 2**63
            and start
            and forecast is not None
        ):
            forecasts[int(text(region)), start] = forecast
    for region_day, periods in group_by(
        forecasts, lambda period: (period[0], period[1].date())
    ).items():
        values = [forecasts[period] for period in periods]
        yield *region_day, len(values), fmean(values), min(values), max(values)
