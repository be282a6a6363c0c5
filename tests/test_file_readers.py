"""Tests for reading workbooks and GeoPackages as third-party tools write them. The corrupt files are synthetic."""

import io
import tracemalloc
import zipfile

import pytest

from millpond.functions.times import utc
from millpond.operators.frames import create_frame
from millpond.plans.ingest import registry_driven_ingest
from millpond.sources.geopackages import read_features
from millpond.sources.landing import SCHEMAS
from millpond.sources.workbooks import read_cells, sheet_rows
from tests.support.files import (
    build_geopackage_archive,
    build_polygon_wkb,
    build_workbook,
    build_zip,
)
from tests.support.hostile import build_feed_registry
from tests.support.tables import assert_same_rows, rows_of


@pytest.fixture
def landed(spark):
    return lambda content: create_frame(
        spark, [(1, "test", utc(2024, 10, 1), "file", content)], SCHEMAS["landed_files"]
    )


def read_zip_entries(content):
    archive = zipfile.ZipFile(io.BytesIO(content))
    return {name: archive.read(name) for name in archive.namelist()}


def build_workbook_from_xml(rows_xml):
    sheet_xml = f'<x:worksheet xmlns:x="urn:any"><x:sheetData>{rows_xml}</x:sheetData></x:worksheet>'
    return build_zip(
        read_zip_entries(build_workbook({"Data": []}))
        | {"xl/worksheets/sheet1.xml": sheet_xml}
    )


def test_reads_implicit_cell_references_formulas_and_annotated_strings(landed):
    rows_xml = """
        <x:row><x:c><x:f>1+1</x:f><x:v>2</x:v></x:c><x:c t="e"><x:v>#N/A</x:v></x:c></x:row>
        <x:row r="5"><x:c r="AB5" t="str"><x:v>made</x:v></x:c>
            <x:c t="inlineStr"><x:is><x:t>a_x000D_b</x:t><x:rPh><x:t>hint</x:t></x:rPh></x:is></x:c></x:row>"""
    assert rows_of(
        read_cells(landed(build_workbook_from_xml(rows_xml))).select(
            "row_no", "col_no", "cell_type", "value"
        )
    ) == [
        (1, 1, "number", "2"),
        (1, 2, "string", "#N/A"),
        (5, 28, "string", "made"),
        (5, 29, "string", "a\rb"),
    ]


@pytest.mark.parametrize(
    "damage",
    [
        "<x:row>",
        '<x:row><x:c t="s"><x:v>9</x:v></x:c></x:row>',
        '<x:row r="9999999999"/>',
    ],
)
def test_corruption_after_valid_rows_returns_error_and_no_cells(landed, damage):
    (row,) = read_cells(
        landed(
            build_workbook_from_xml("<x:row><x:c><x:v>1</x:v></x:c></x:row>" + damage)
        )
    ).collect()
    assert row.problem.startswith("no intact workbook")


def test_reads_large_geopackage_saved_in_wal_mode(landed):
    wkb = build_polygon_wkb([[(0, 0), (1, 0), (0, 1), (0, 0)]])
    gpkg = bytearray(
        read_zip_entries(
            build_geopackage_archive(["size"], [(size, wkb) for size in range(12_000)])
        )["tile.gpkg"]
    )
    gpkg[18:20] = b"\x02\x02"
    features_df = read_features(landed(build_zip({"tile.gpkg": bytes(gpkg)})))
    assert rows_of(features_df.select("fid", "numbers.size", "wkb")) == [
        (size + 1, size, wkb) for size in range(12_000)
    ]


def test_corrupt_zip_entry_does_not_block_other_files_for_any_compression(
    spark, new_landing
):
    contents = []
    for method in (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    ):
        valid_zip = build_zip(
            {"a": "some text " * 99}
            | read_zip_entries(build_workbook({"Now": [["Message"], ["x"]]})),
            method,
        )
        contents += [valid_zip, valid_zip[:40] + b"\xff" * 6 + valid_zip[46:]]
    metadata = {
        "source_name": "live_faults",
        "fetched_at": utc(2024, 10, 1),
        "file_name": "f.xlsx",
    }
    files = [
        metadata | {"file_id": index, "content": content}
        for index, content in enumerate(contents)
    ]
    report_df = registry_driven_ingest(
        spark,
        new_landing.land(feed_registry=build_feed_registry(), landed_files=files).path,
    )
    assert_same_rows(
        report_df.select("file_id", "status"),
        list(enumerate(["loaded", "unreadable"] * 4)),
    )


def test_large_sheet_is_read_with_bounded_memory():
    content = build_workbook_from_xml(
        f'<x:row><x:c t="str"><x:v>{"x" * 1_000}</x:v></x:c></x:row>' * 25_000
    )
    tracemalloc.start()
    row_count = sum(1 for row in sheet_rows(content, None) if "row_no" in row)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert row_count == 24_999 and peak_bytes < 15 * 2**20
