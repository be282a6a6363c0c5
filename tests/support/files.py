"""Builders and minimal readers for the workbooks, GeoPackages and WKB used as test data."""

import csv
import io
import re
import sqlite3
import struct
import zipfile
from contextlib import closing
from decimal import ROUND_HALF_EVEN, Decimal
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

SHEET_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build_zip(parts, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def build_workbook(sheets):
    """Build an xlsx file from rows keyed by sheet name, cycling through shared, inline and rich text strings."""
    shared_strings = []

    def build_cell_xml(row_no, col_idx, value):
        address = (
            ("", "A", "B")[col_idx // 26] + chr(ord("A") + col_idx % 26) + str(row_no)
        )
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if not isinstance(value, str):
            return (
                f'<c r="{address}"/>'
                if value is None
                else f'<c r="{address}"><v>{value}</v></c>'
            )
        if (row_no + col_idx) % 3 == 0:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        rich_text = f"<r><t>{escape(value[:1])}</t></r><r><rPr><b/></rPr><t>{escape(value[1:])}</t></r>"
        shared_strings.append(
            f"<si>{rich_text if (row_no + col_idx) % 3 == 1 else f'<t>{escape(value)}</t>'}</si>"
        )
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    parts, sheets_xml = {}, ""
    rels_xml = f'<Relationship Id="text" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    for sheet_idx, (name, rows) in enumerate(sheets.items()):
        part = f"worksheets/sheet{len(sheets) - sheet_idx}.xml"
        rows_xml = "".join(
            f'<row r="{row_no}">'
            + "".join(build_cell_xml(row_no, *entry) for entry in enumerate(row))
            + "</row>"
            for row_no, row in enumerate(rows, start=1)
        )
        parts[f"xl/{part}"] = (
            f"<worksheet {SHEET_NS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheets_xml += f'<sheet name={quoteattr(name)} sheetId="{sheet_idx + 1}" r:id="s{sheet_idx}"/>'
        rels_xml += f'<Relationship Id="s{sheet_idx}" Type="{RELATIONSHIPS_NS}/worksheet" Target="{part}"/>'
    parts["xl/workbook.xml"] = (
        f'<workbook {SHEET_NS} xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    parts["xl/sharedStrings.xml"] = f"<sst {SHEET_NS}>{''.join(shared_strings)}</sst>"
    return build_zip(parts)


def read_workbook(content):
    """Return ``{(row, column): (type, text)}`` for each sheet name, or None if the content is not a workbook."""

    def get_inner_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    def read_elements(part, tag):
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    except (zipfile.BadZipFile, KeyError):
        return None
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        get_inner_text(item, "t")
        for item in read_elements("xl/sharedStrings.xml", "si")
    ]
    sheets = {}
    for sheet in read_elements("xl/workbook.xml", "sheet"):
        cells = sheets[sheet.getAttribute("name")] = {}
        for cell in read_elements("xl/" + targets[sheet.getAttribute("r:id")], "c"):
            letters, row_no = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            col_no = sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(letters))
            )
            raw = get_inner_text(cell, "v") or get_inner_text(cell, "t")
            cell_type = cell.getAttribute("t")
            value = (
                shared_strings[int(raw)]
                if cell_type == "s"
                else ["false", "true"][int(raw)] if cell_type == "b" else raw
            )
            if value:
                cells[int(row_no), col_no] = (
                    {"": "number", "b": "boolean"}.get(cell_type, "string"),
                    value,
                )
    return sheets


def read_sheet(content, sheet_name=None):
    """Return a sheet's headers and its data rows keyed by row number, or None if it cannot be read."""
    sheets = read_workbook(content) or {}
    cells = sheets.get(sheet_name or next(iter(sheets), None))
    if cells is None:
        return None
    columns = {
        value: col_no
        for (row_no, col_no), (_, value) in sorted(cells.items(), reverse=True)
        if row_no == 1
    }
    return list(columns), {
        row_no: {
            header: cells[row_no, col_no][1]
            for header, col_no in columns.items()
            if (row_no, col_no) in cells
        }
        for row_no in {row_no for row_no, _ in cells} - {1}
    }


def read_csv(content):
    """Return the non-empty records of a CSV file, or None if it cannot be read."""
    try:
        return [
            record
            for record in csv.reader(
                io.StringIO(content.decode("utf-8-sig"), newline="")
            )
            if record
        ]
    except (AttributeError, UnicodeDecodeError):
        return None


def build_polygon_wkb(rings, byte_order="<"):
    packed_rings = [
        struct.pack(f"{byte_order}I", len(ring))
        + b"".join(struct.pack(f"{byte_order}dd", *point) for point in ring)
        for ring in rings
    ]
    return struct.pack(f"{byte_order}BII", byte_order == "<", 3, len(rings)) + b"".join(
        packed_rings
    )


def build_multipolygon_wkb(polygons, byte_order="<"):
    """Build a WKB multipolygon whose members alternate in byte order."""
    members = [
        build_polygon_wkb(rings, "<>"[index % 2])
        for index, rings in enumerate(polygons)
    ]
    return struct.pack(
        f"{byte_order}BII", byte_order == "<", 6, len(polygons)
    ) + b"".join(members)


def read_wkb(wkb):
    """Parse WKB into ``("POLYGON", rings)`` or ``("MULTIPOLYGON", polygons)``; return None for anything else."""
    stream = io.BytesIO(wkb or b"")

    def read_geometry(allowed_types):
        byte_order = {b"\x00": ">", b"\x01": "<"}[stream.read(1)]
        type_code, count = struct.unpack(f"{byte_order}II", stream.read(8))
        if allowed_types[type_code] == "MULTIPOLYGON":
            return "MULTIPOLYGON", [
                read_geometry({3: "POLYGON"})[1] for _ in range(count)
            ]
        return "POLYGON", [
            [
                struct.unpack(f"{byte_order}dd", stream.read(16))
                for _ in range(*struct.unpack(f"{byte_order}I", stream.read(4)))
            ]
            for _ in range(count)
        ]

    try:
        geometry = read_geometry({3: "POLYGON", 6: "MULTIPOLYGON"})
    except (KeyError, struct.error):
        return None
    return None if stream.read() else geometry


def to_wkt(geometry):
    def format_coords(coords):
        if isinstance(coords, tuple):
            return " ".join(
                f"{Decimal(coord).quantize(Decimal('1e-16'), ROUND_HALF_EVEN):f}"
                for coord in coords
            )
        return "(" + ", ".join(map(format_coords, coords)) + ")" if coords else "EMPTY"

    return geometry and f"{geometry[0]} {format_coords(geometry[1])}"


def build_geopackage_archive(columns, features, layer="areas", geometry_column="geom"):
    """Build a zipped GeoPackage. Each feature is a sequence of property values followed by its WKB."""
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute(
            "CREATE TABLE gpkg_geometry_columns (table_name, column_name)"
        )
        connection.execute(
            "INSERT INTO gpkg_geometry_columns VALUES (?, ?)", (layer, geometry_column)
        )
        connection.execute(
            f'CREATE TABLE "{layer}" (fid INTEGER PRIMARY KEY, {", ".join([*columns, geometry_column])})'
        )
        for fid, (*properties, wkb) in enumerate(features, start=1):
            header = (
                b"GP\x00\x03" + bytes(4 + 32) if fid % 2 else b"GP\x00\x01" + bytes(4)
            )
            values = [fid, *properties, None if wkb is None else header + wkb]
            connection.execute(
                f'INSERT INTO "{layer}" VALUES ({", ".join("?" * len(values))})', values
            )
        connection.commit()
        return build_zip(
            {"readme.txt": "Test tile", "tile.gpkg": connection.serialize()}
        )


def read_geopackage(content):
    """Return the features as dicts with their WKB under ``wkb``, or an empty list if the archive cannot be read."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        with closing(sqlite3.connect(":memory:")) as connection:
            connection.deserialize(
                archive.read(
                    [name for name in archive.namelist() if name.endswith("gpkg")][0]
                )
            )
            connection.row_factory = sqlite3.Row
            layer, column = connection.execute(
                "SELECT table_name, column_name FROM gpkg_geometry_columns"
            ).fetchone()
            rows = [dict(row) for row in connection.execute(f'SELECT * FROM "{layer}"')]
    except (zipfile.BadZipFile, IndexError, sqlite3.Error):
        return []
    return [
        row | {"wkb": row[column] and row[column][40 if row[column][3] & 2 else 8 :]}
        for row in rows
    ]
