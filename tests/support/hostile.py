"""Generate a small landing zone with malformed and edge-case data for every source.

All data is synthetic, including the corrupted response bodies and files.
"""

import json
import math
import random
from datetime import timedelta
from itertools import count

from millpond.functions.times import utc
from millpond.sources.feeds import Feed
from millpond.validation.shapes import (
    ANY,
    INTEGER,
    STRING,
    ListOf,
    MapOf,
    Object,
    OneOf,
    optional,
)
from tests.support.declared import FAULT_HEADERS, FEEDS, GAS_FIELDS, GAS_RESPONSES
from tests.support.files import (
    build_geopackage_archive,
    build_multipolygon_wkb,
    build_polygon_wkb,
    build_workbook,
    build_zip,
)

ESCAPED_QUOTE = "\\" + "u0022"

EDGE_CASE_VALUES = [
    *(
        "null",
        "true",
        "false",
        "0",
        "1",
        "-0",
        "7",
        "7.0",
        "7.5",
        "1.50",
        "1e3",
        "2E-2",
        "0.00042",
        "123456789.25",
    ),
    *(
        "0.1234567890123456789",
        "12345678901234567890",
        '""',
        '" "',
        '"7"',
        '"+7.50"',
        '"1e3"',
        '" 7"',
        '"7\\n"',
        '"YES"',
    ),
    *(
        '"null"',
        '"2024-02-30"',
        '"2024-10-01 06:00"',
        '"2024-10-01T24:00:00Z"',
        '"2024-10-01T23:59:59.1234567-05:30"',
    ),
    *(
        json.dumps('say " hi" \\'),
        f'"a{ESCAPED_QUOTE} b"',
        json.dumps(ESCAPED_QUOTE),
        json.dumps("tab\t\u00e9\U0001f30a"),
    ),
    *(
        json.dumps('{"name":"x"}'),
        json.dumps("[1.50]"),
        "[]",
        "{}",
        "[null]",
        "[[], [1.0e1, {}]]",
        '["a", 2, null]',
    ),
    *(
        '[{"name": null}, 5]',
        '{"z": 1.10, "a": {"k": "\U0001f30a \\" \\\\uD83C"}}',
        '{"a_b": 1, "a": {"b": 2}}',
    ),
]

MALFORMED_BODIES = [
    *(
        None,
        "",
        " \t\r\n",
        "<html>502</html>",
        '{"error": "slow down"}',
        "null",
        "5",
        '"[]"',
        "[] []",
        "[],[]",
        "[]]",
    ),
    *(
        "[NaN]",
        "[01.50]",
        "{'items': []}",
        '{"items": [{"a": 1}',
        '{"items": []} x',
        '{"items": []},"x":2',
    ),
    *(
        '{"items": [], "items": 5}',
        '{"items": "[]"}',
        '{1.50: 2, "items": []}',
        '[{"a": "cut',
    ),
]

SCHEDULE_SHAPE = Object.of(
    optional(STRING, "Days", "Date"),
    optional(Object.of(optional(STRING, "From", "To")), "Hours"),
)
UNDECLARED_SHAPE = Object.of(
    optional(
        STRING,
        "area_code",
        "authority",
        "ticket",
        "comment",
        "Comment",
        "pos",
        "a.b`c",
        "",
        "it's ${x}",
    ),
    optional(INTEGER, "total_meters", "votes", "batch_id"),
    optional(ListOf(Object.of(optional(ANY, "name", "tasks"))), "plan", "labels"),
)

RUN_TIMESTAMPS = [
    utc(2024, 10, 7, 23),
    utc(2024, 10, 14),
    utc(2024, 10, 27, 1),
    utc(2024, 11, 3, 9),
    utc(2024, 11, 3, 9) + timedelta(microseconds=250),
]


class AdversarialDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.ids = count(1)

    def pick(self, *options):
        return self.random.choice(options)

    def some(self, max_count):
        return range(self.random.randint(0, max_count))

    def chance(self, probability):
        return self.random.random() < probability

    def degrees(self, centre):
        return round(centre + self.random.uniform(-0.03, 0.03), 5)

    def scalar(self, type_name, key):
        """Generate a valid value, keeping cardinality low so that IDs repeat and join keys match."""
        if key in ("Latitude", "Longitude", "lat", "lon"):
            coordinate = self.degrees(51.5 if key.lower().startswith("lat") else 0)
            return self.pick(coordinate, str(coordinate))
        values_by_key = {
            "from": (
                "2024-10-14T23:30Z",
                "2024-10-15T00:30+01:00",
                "2024-10-15T00:00Z",
                "2024-10-16",
                "soon",
            ),
            "fuel": ("gas", "wind", "coal", "Gas", "tidal"),
            "ChargeDeviceStatus": ("In service", "Planned"),
            "chargedevicestatus": ("In service", "Planned"),
            "PostTown": ("Ely", " ELY ", "Bath"),
            "RatedOutputkW": ("7.4", "22", "50.0"),
            "TetheredCable": ("0", "1"),
            "Validated": ("0", "2"),
            "ChargeDeviceName": ("Quay", "\t Quay \n"),
        }
        values_by_type = {
            "number": (12.5, 3, 0),
            "integer": (1, 2, 30),
            "boolean": (True, False, "Yes", 0),
            "time": (
                "2024-10-01T06:00:00Z",
                "2024-10-01T23:00:00.123Z",
                "2024-10-01T23:00:00-02:00",
            ),
        }
        if key in ("last_published_on", "reported_on"):
            type_name = "time"
        default_values = (*(f"k{number}" for number in range(12)), "K1", " k2 ", "")
        return self.pick(
            *values_by_key.get(key) or values_by_type.get(type_name, default_values)
        )

    def value(self, shape, error_rate, key=None):
        """Generate JSON text for a shape, corrupting each part with probability ``error_rate``."""
        if self.chance(error_rate) or shape == ANY:
            return self.pick(*EDGE_CASE_VALUES)
        if isinstance(shape, OneOf) and STRING in shape.options:
            return self.value(self.pick(*shape.options), error_rate)
        if isinstance(shape, OneOf):
            schedules = Object.of(
                optional(
                    ListOf(SCHEDULE_SHAPE), "RegularOpenings", "AnnualOpenings", "Other"
                )
            )
            return self.value(self.pick(schedules, schedules, ListOf(ANY)), error_rate)
        if isinstance(shape, ListOf):
            lengths = (1, 2) if key == "data" and not error_rate else (0, 1, 2, 3)
            return (
                "["
                + ", ".join(
                    self.value(shape.element, error_rate)
                    for _ in range(self.pick(*lengths))
                )
                + "]"
            )
        if isinstance(shape, MapOf):
            keys = [self.pick("r1", "r2", "r.3", 'r"4') for _ in self.some(3)]
            return self.object(
                [(name, self.value(shape.element, error_rate)) for name in keys]
            )
        if isinstance(shape, Object):
            return self.object(self.pairs(shape, error_rate))
        return json.dumps(self.scalar(shape.label, key))

    def pairs(self, shape, error_rate):
        fields = [
            field
            for field in shape.fields
            if not self.chance(0.2 if field.may_be_absent else error_rate)
        ]
        extra = (
            [(self.pick("surprise", "ID", "Id"), self.pick(*EDGE_CASE_VALUES))]
            if self.chance(error_rate * 3)
            else []
        )
        return [
            (field.key, self.value(field.shape, error_rate, field.key))
            for field in fields
        ] + extra

    def object(self, pairs):
        separator = self.pick(":", " :\n ")
        return (
            "{"
            + ",".join(json.dumps(key) + separator + value for key, value in pairs)
            + "}"
        )

    def record(self, shape, error_rate):
        if self.chance(error_rate):
            return self.pick(*EDGE_CASE_VALUES)
        pairs = self.pairs(shape, error_rate)
        duplicate_key_pairs = (
            [(pairs[0][0], self.pick(*EDGE_CASE_VALUES))]
            if pairs and self.chance(0.2)
            else []
        )
        return self.object(duplicate_key_pairs + pairs)

    def body(self, feed, error_rate):
        if self.chance(error_rate * 2):
            return self.pick(*MALFORMED_BODIES)
        shape = feed.record or UNDECLARED_SHAPE
        num_records = 1 if feed.strict and not error_rate else self.pick(0, 1, 6, 12)
        records_json = (
            "["
            + ",\n".join(self.record(shape, error_rate) for _ in range(num_records))
            + "]"
        )
        if not feed.record_key:
            return records_json
        envelope = self.pairs(feed.envelope or Object(), error_rate * 2)
        duplicate_key_pairs = (
            [(feed.record_key, self.pick("5", "[1]"))] if self.chance(0.2) else []
        )
        records_pair = (
            feed.record_key,
            self.record(shape, error_rate) if feed.single else records_json,
        )
        return (
            self.pick("", "\n ")
            + self.object([*duplicate_key_pairs, *envelope, records_pair])
            + self.pick("", " \n")
        )

    def responses(self, feed, error_rates_by_run, pages=5):
        rows = [
            {
                "source_name": feed.name,
                "fetched_at": run_ts,
                "body": self.body(feed, error_rate),
            }
            for run_ts, error_rate in zip(RUN_TIMESTAMPS, error_rates_by_run)
            for _ in range(pages)
        ]
        return self.numbered(rows, "response_id")

    def numbered(self, rows, id_column):
        """Shuffle rows in place and assign sequential IDs, since arrival order is independent of fetch time."""
        self.random.shuffle(rows)
        return [row | {id_column: next(self.ids)} for row in rows]

    def open_feeds(self):
        feeds = [feed for feed in FEEDS.values() if feed.table == "open_feeds"] + [
            Feed("../odd name*"),
            Feed("_hidden"),
        ]
        rows = [
            row
            for feed in feeds
            for row in self.responses(feed, [0.08] * (5 if feed.name in FEEDS else 1))
        ]
        malformed_rows = [
            {"source_name": name, "fetched_at": run_ts, "body": body}
            for name, run_ts in (
                ("flood_areas", RUN_TIMESTAMPS[0]),
                ("smart_meters", utc(2024, 11, 6)),
                ("silent", RUN_TIMESTAMPS[1]),
            )
            for body in MALFORMED_BODIES
        ]
        large_run_rows = [
            {
                "source_name": "data_roadmap",
                "fetched_at": RUN_TIMESTAMPS[0],
                "body": json.dumps([{"votes": 1}] * 45),
            }
        ] * 3
        return rows + self.numbered(malformed_rows + large_run_rows, "response_id")

    def trade_exports(self):
        rows = self.responses(FEEDS["trade_barriers"], [0.05, 0, 0, 0.05])
        barrier = json.loads(
            self.object(self.pairs(FEEDS["trade_barriers"].record, 0))
        ) | {"reported_on": "last week"}
        invalid_timestamp_row = {
            "fetched_at": RUN_TIMESTAMPS[-1],
            "body": json.dumps({"barriers": [barrier]}),
        }
        return rows + self.numbered([invalid_timestamp_row], "response_id")

    def carbon_responses(self):
        rows = [
            {
                "poll_id": poll_id,
                "fetched_at": RUN_TIMESTAMPS[poll_id % 4] + timedelta(hours=region),
                "body": self.body(
                    FEEDS["carbon_intensity"],
                    0.1 if poll_id % 3 == 0 or poll_id % 4 == 3 else 0,
                ),
            }
            for poll_id in range(24)
            for region in range(3)
        ]
        empty_response = {
            "poll_id": 22,
            "fetched_at": RUN_TIMESTAMPS[2],
            "body": '{"data": []}',
        }
        return self.numbered([*rows, empty_response], "response_id")

    def gas_row(self, run_ts, is_clean):
        day = (run_ts - timedelta(days=self.pick(-1, 0, 0, 1, 3, 7, 8, 20))).date()
        valid_values = (
            "5",
            "5",
            "-12",
            "0",
            '"7"',
            '""',
            '"n/a"',
            "null",
            None,
            "1234567890123456",
            ' "a\\"b" ',
        )
        return dict.fromkeys(GAS_FIELDS) | {
            "fetched_at": run_ts,
            "flow_id": self.pick(None, "", *(f"f{number}" for number in range(60))),
            "data_set": self.pick(*"1" * 9, "2", None),
            "indicator_name": self.pick(*["Physical Flow"] * 9, "physical flow"),
            "period_type": self.pick(*["day"] * 9, "hour"),
            "period_from": self.pick(
                *[f"{day}T00:30:00+02:00"] * 6,
                str(day),
                "2024-02-30T06:00:00+01:00",
                None,
            ),
            "operator_key": self.pick("A", "A", "AB", None),
            "point_key": self.pick("BHUB", "BHUB", "HUB", "P2", None),
            "direction_key": self.pick("entry", "entry", "exit", "Entry"),
            "value_json": self.pick(
                *valid_values,
                *() if is_clean else ("1.0", "[1]", "{}", "true", "", "007", "1 2"),
            ),
            "last_update_date_time": self.pick(
                "2024-10-27T02:30:00+02:00", "2024-10-27T02:00:00+01:00", "never", None
            ),
            "flow_status": self.pick("Provisional", "Confirmed", None),
            "item_remarks": (
                self.pick(None, "") if run_ts == RUN_TIMESTAMPS[0] else None
            ),
        }

    def gas_flows(self):
        rows = [
            self.gas_row(run_ts, is_clean=run_ts in RUN_TIMESTAMPS[1:3])
            for run_ts in RUN_TIMESTAMPS
            for _ in range(150)
        ]
        out_of_scope_row = self.gas_row(utc(2024, 11, 4), True) | {
            "period_type": "hour"
        }
        rows = self.numbered([*rows, out_of_scope_row], "line_id")
        return rows + rows[:40] + rows[300:301] * 3_300

    def fault_row(self):
        created_at = f"2024-10-{self.pick(20, 21, 25)}T08:00:00"
        sectors = [
            self.pick(
                f"ab{self.random.randrange(90)} 1",
                f" AB{self.random.randrange(90)} 1 ",
                "",
            )
            for _ in self.some(3)
        ]
        return dict.fromkeys(map(str.lower, FAULT_HEADERS)) | {
            "fetched_at": self.pick(
                *RUN_TIMESTAMPS, utc(2024, 10, 20, 23), utc(2024, 10, 21)
            ),
            "incidentreference": self.pick(
                None,
                "",
                "\uffee",
                "\U0001f30a",
                *(f"INC-{number}" for number in range(90)),
            ),
            "powercuttype": self.pick("Planned", "Restored", None),
            "creationdatetime": self.pick(
                created_at,
                created_at,
                created_at.replace("T", " ") + ".75",
                "20/10/2024 08:00",
                None,
            ),
            "restoreddatetime": self.pick(
                "2024-10-21T09:30:00", "2024-10-25T12:00:00+01:00", "later", None
            ),
            "nocustomeraffected": self.pick("12", "300", "-4", "unknown", "1.5", None),
            "postcodesaffected": self.pick(*[";".join(sectors)] * 9, None),
            "incidenttypename": self.pick("Planned", "Unplanned", "planned", None),
            "incidentcategory": self.pick("10", "11", None),
        }

    def outline(self, x, y, radius, num_vertices):
        angles = [2 * math.pi * index / num_vertices for index in range(num_vertices)]
        radii = [radius * self.random.uniform(0.6, 1) for _ in angles]
        ring = [
            (x + r * math.cos(angle), y + r * math.sin(angle))
            for angle, r in zip(angles, radii)
        ]
        return ring + ring[:1]

    def geometry(self):
        def generate_rings():
            x = self.degrees(0)
            y = self.degrees(51.5)
            radius = self.pick(0.004, 0.02, 0.06, 30)
            return [
                self.outline(x, y, radius, self.pick(3, 9, 200)),
                *(self.outline(x, y, radius / 4, 5) for _ in self.some(1)),
            ]

        wkb = build_polygon_wkb(generate_rings(), self.pick("<", ">"))
        invalid_wkbs = (
            None,
            b"",
            wkb[:-3],
            wkb + b"\x00",
            b"\x01\x01\x00\x00\x00" + bytes(16),
            wkb[:5] + b"\xff" * 12,
        )
        empty_wkbs = (
            build_polygon_wkb([]),
            build_multipolygon_wkb([]),
            build_polygon_wkb([[]]),
            build_multipolygon_wkb([[]]),
        )
        return self.pick(
            wkb,
            wkb,
            build_multipolygon_wkb([generate_rings(), generate_rings()], ">"),
            self.pick(*invalid_wkbs, *empty_wkbs),
        )

    def area_features(self):
        return [
            {
                "feature_id": next(self.ids),
                "gsscode": self.pick("E1", "E2", None),
                "areahectares": self.pick(1.5, math.nan, None),
                "geom": self.geometry(),
            }
            for _ in range(60)
        ]

    def sheet(self, headers):
        cells = ("a", " padded ", "<&>", "", None, None, 12, 1.5, True)
        return [
            headers,
            *(
                [self.pick(*cells) for _ in headers] if self.chance(0.8) else []
                for _ in self.some(5)
            ),
        ]

    def archive(self):
        columns = self.pick(
            ["gsscode", "name1_text", "areahectares", "geometry_area_m"],
            ["gsscode", "name2_text"],
        )
        area_values = (1.25, 1.25, 1.25, 3, 1e-7, "4.5", "large", None)
        features = [
            [
                (
                    self.pick(*area_values)
                    if "area" in column
                    else self.pick("E1", "", None)
                )
                for column in columns
            ]
            + [self.geometry()]
            for _ in range(15)
        ]
        return build_geopackage_archive(
            columns,
            features,
            self.pick("areas", "built up"),
            self.pick("geom", "shape"),
        )

    def landed_files(self):
        heat_headers = [
            "Ref. No.",
            "Scheme Name",
            None,
            "Capacity (MWth)",
            "Scheme Name",
            "scheme name",
            "row_no",
            2024,
        ]
        csv_header = "comment,area_code,total_meters,smart_share,area_code"
        csv_body = f'{csv_header}\r\n"a, ""b""\nc",M1,12,1.5,x\r\n\r\n,M2\n""\n x,M3,1.0,1e3,y,surplus'
        files = []
        for run_ts in RUN_TIMESTAMPS[:3]:
            unknown_headers = (
                ["Surprise", "incidentreference"] if run_ts == RUN_TIMESTAMPS[2] else []
            )
            for headers in (
                FAULT_HEADERS,
                self.random.sample(FAULT_HEADERS, 5) + unknown_headers,
            ):
                files.append(
                    (
                        "live_faults",
                        run_ts,
                        "f.xlsx",
                        build_workbook(
                            {"Now": [*self.sheet(headers), ["x"]], "Old": [["y"]]}
                        ),
                    )
                )
            files += [
                (
                    "live_faults",
                    run_ts,
                    "headers_only.XLSX",
                    build_workbook({"Now": [["Surprise"]]}),
                ),
                (
                    "renewable_planning",
                    run_ts,
                    "r.xlsm",
                    build_workbook(
                        {
                            "Notes": [["n"]],
                            "REPD": self.sheet([*heat_headers, str(run_ts)]),
                        }
                    ),
                ),
                (
                    "renewable_planning",
                    run_ts,
                    "r.xlsx",
                    build_workbook({"repd": self.sheet(heat_headers)}),
                ),
                (
                    "heat_networks",
                    run_ts,
                    "h.xlsx",
                    build_workbook(
                        {"Heat Networks": self.sheet(heat_headers[run_ts.day % 2 :])}
                    ),
                ),
                ("heat_networks", run_ts, "h.xls", b"not a workbook"),
                ("built_up_areas", run_ts, "a.zip", self.archive()),
                ("built_up_areas", run_ts, "b.ZIP", self.archive()),
                ("meter_extracts", run_ts, "m.CSV", csv_body.encode("utf-8-sig")),
                (
                    "meter_extracts",
                    run_ts,
                    "m",
                    (self.body(Feed("meters"), 0.05) or "[]").encode(),
                ),
            ]
        files += [
            (
                "live_faults",
                RUN_TIMESTAMPS[0],
                "cut.xlsx",
                build_workbook({"Now": [["Message"], ["x"]]})[:-30],
            ),
            ("heat_networks", RUN_TIMESTAMPS[3], "none.xlsx", None),
            *(
                ("built_up_areas", RUN_TIMESTAMPS[3], "c.zip", content)
                for content in (
                    None,
                    build_zip({"a": ""}),
                    build_zip({"a.gpkg": "x" * 200}),
                )
            ),
            *(
                ("meter_extracts", RUN_TIMESTAMPS[3], "m.csv", content)
                for content in (None, b"", b"a\n\xff\n", b"area_code\n")
            ),
            *(
                ("meter_extracts", RUN_TIMESTAMPS[3], "m.json", content)
                for content in (None, b"{}", b'["\xff"]', b"[1] 2", b"[null]")
            ),
            ("adhoc_upload", RUN_TIMESTAMPS[0], "m.csv", csv_body.encode()),
        ]
        return self.numbered(
            [
                dict(zip(("source_name", "fetched_at", "file_name", "content"), file))
                for file in files
            ],
            "file_id",
        )


def build_feed_registry():
    sheets = {"renewable_planning": "REPD", "heat_networks": "Heat Networks"}
    source_names = sorted(
        {
            *FEEDS,
            *sheets,
            "gas_flows",
            "live_faults",
            "meter_extracts",
            "silent",
            "idle",
        }
        - {"flood_areas_archive"}
    )
    return [
        {
            "source_name": name,
            "url": f"https://feeds.example/{name}",
            "asset_group": "test",
            "cadence": ("daily", "weekly", "monthly", "hourly", None)[index % 5],
            "check_mode": "fail_fast" if name == "live_faults" else "lenient",
            "sheet_name": sheets.get(name),
        }
        for index, name in enumerate(source_names)
    ]


def generate_adversarial_tables(seed):
    generator = AdversarialDataGenerator(seed)
    return {
        "open_feeds": generator.open_feeds(),
        "flood_statements": generator.responses(
            FEEDS["flood_forecast"], [0.08] * 4 + [0.5], pages=12
        ),
        "charge_registry": generator.responses(
            FEEDS["national_charge_points"], [0.05, 0.5, 0.01, 0.05, 0.05]
        ),
        "catalogue_exports": generator.responses(
            FEEDS["catalogue"], [0.05, 0.05, 0.5, 0.05, 0.05]
        ),
        "trade_exports": generator.trade_exports(),
        "carbon_responses": generator.carbon_responses(),
        "gas_flows": generator.gas_flows(),
        "gas_watchlist": [
            {"point_direction": key}
            for key in ("ABHUBentry", "ABHUBentry", "AP2exit", "ahubexit", "AP2entry ")
        ],
        "fault_rows": generator.numbered(
            [generator.fault_row() for _ in range(300)], "row_id"
        ),
        "area_features": generator.area_features(),
        "landed_files": generator.landed_files(),
        "gas_responses": generator.responses(GAS_RESPONSES, [0.08, 0, 0.3]),
        "feed_registry": build_feed_registry(),
    }
