"""Reader for xlsx cell values. Styles are ignored, and formula cells return their cached result."""

import posixpath
import re
from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.sources.files import (
    CORRUPT_FILE_ERRORS,
    FILE_ID,
    TABULAR_SCHEMA,
    decode,
    open_archive,
    iter_validated,
)

CELL_SCHEMA = "problem string, sheet_no int, sheet_name string, row_no int, col_no int, cell_type string, value string"

_LAST_ROW, _LAST_COLUMN = 2**20, 2**14
_CELL_TYPES = {"n": "number", "b": "boolean"}
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")

Cell = tuple[int, str, str]


def read_sheet(
    files_df: DataFrame, sheet_name: Column | str | None = None
) -> DataFrame:
    """Read one sheet of each workbook (the first by default) into ``files.TABULAR_SCHEMA``.

    Row 1 is the header row. Columns without a header are ignored, and duplicate headers resolve to the leftmost
    column. Every later row with a non-empty cell is a data row, and ``row_no`` is its row number in the sheet.
    """
    input_df = files_df.withColumn("sheet_name", F.lit(sheet_name).cast("string"))
    return decode(
        input_df, sheet_rows, ["content", "sheet_name"], FILE_ID, TABULAR_SCHEMA
    )


def read_cells(files_df: DataFrame) -> DataFrame:
    """Read every non-empty cell of every sheet. An unreadable workbook produces a single row with a ``problem``."""
    return decode(files_df, _iter_cells, ["content"], FILE_ID, CELL_SCHEMA)


def sheet_rows(content: bytes | None, sheet_name: str | None) -> Iterator[dict]:
    try:
        workbook = _Workbook(content)
        parts = [part for name, part in workbook.sheets if sheet_name in (None, name)]
        if not parts:
            yield {"problem": f"no sheet {sheet_name!r}"}
            return
        rows = iter_validated(lambda: workbook.rows(parts[0]))
    except CORRUPT_FILE_ERRORS as error:
        yield {"problem": f"no intact workbook: {error}"}
        return

    columns: dict[str, int] = {}
    row_count = 0
    for row_no, cells in rows:
        if row_no == 1:
            for col_no, _, header in sorted(cells):
                columns.setdefault(header, col_no)
        else:
            row_count += 1
            values = {col_no: text for col_no, _, text in cells}
            yield {
                "row_no": row_no,
                "cells": {
                    header: values.get(col_no) for header, col_no in columns.items()
                },
            }
    yield {"headers": list(columns), "row_count": row_count}


def _iter_cells(content: bytes | None) -> Iterator[dict]:
    def iter_rows() -> Iterator[tuple[dict, list[Cell]]]:
        for sheet_no, (name, part) in enumerate(workbook.sheets, start=1):
            for row_no, cells in workbook.rows(part):
                yield {
                    "sheet_no": sheet_no,
                    "sheet_name": name,
                    "row_no": row_no,
                }, cells

    try:
        workbook = _Workbook(content)
        rows = iter_validated(iter_rows)
    except CORRUPT_FILE_ERRORS as error:
        yield {"problem": f"no intact workbook: {error}"}
        return
    for row_key, cells in rows:
        yield from (
            row_key | {"col_no": col_no, "cell_type": dtype, "value": text}
            for col_no, dtype, text in cells
        )


class _Workbook:
    def __init__(self, content: bytes | None):
        self._archive = open_archive(content)
        relationships = [
            dict(rel.attrib)
            for rel in self._elements("xl/_rels/workbook.xml.rels", "Relationship")
        ]
        parts_by_id = {rel.get("Id"): _part_name(rel) for rel in relationships}
        # Sheet order comes from workbook.xml; the numbers in the sheet file names are arbitrary.
        self.sheets = [
            (
                sheet.get("name"),
                parts_by_id[
                    {_local_name(name): value for name, value in sheet.items()}["id"]
                ],
            )
            for sheet in self._elements("xl/workbook.xml", "sheet")
        ]
        self._shared_strings = [
            _parse_string_item(item)
            for rel in relationships
            if rel.get("Type", "").endswith("/sharedStrings")
            for item in self._elements(_part_name(rel), "si")
        ]

    def rows(self, part: str) -> Iterator[tuple[int, list[Cell]]]:
        """Yield the row number and non-empty cells of each non-empty row.

        A row or cell without an explicit address directly follows the previous one.
        """
        row_no = 0
        for row in self._elements(part, "row"):
            row_no, col_no, cells = int(row.get("r", row_no + 1)), 0, []
            for cell in row:
                col_no = _column_number(cell.get("r")) if cell.get("r") else col_no + 1
                if text := self._cell_text(cell):
                    cells.append(
                        (col_no, _CELL_TYPES.get(cell.get("t", "n"), "string"), text)
                    )
            if not 0 < row_no <= _LAST_ROW or any(
                not 0 < cell[0] <= _LAST_COLUMN for cell in cells
            ):
                raise ValueError(f"row {row_no} lies outside the sheet")
            if cells:
                yield row_no, cells

    def _cell_text(self, cell: ElementTree.Element) -> str | None:
        children = {_local_name(child.tag): child for child in cell}
        if "is" in children:
            return _parse_string_item(children["is"])
        raw_value = children["v"].text if "v" in children else None
        if raw_value and cell.get("t") == "s":
            return self._shared_strings[int(raw_value)]
        if raw_value and cell.get("t") == "b":
            return "true" if raw_value in ("1", "true") else "false"
        return raw_value

    def _elements(self, part: str, tag_name: str) -> Iterator[ElementTree.Element]:
        """Stream matching XML elements, clearing each after use so the whole part is never held in memory."""
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if _local_name(element.tag) == tag_name:
                    yield element
                    element.clear()


def _local_name(qualified_name: str) -> str:
    return qualified_name.rpartition("}")[2]


def _part_name(relationship: dict[str, str]) -> str:
    return posixpath.normpath(posixpath.join("/xl", relationship["Target"])).lstrip("/")


def _parse_string_item(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich text string item, excluding phonetic hints."""
    nodes = (
        node
        for child in item
        if _local_name(child.tag) != "rPh"
        for node in child.iter()
        if _local_name(node.tag) == "t"
    )
    return _ESCAPED_CHARACTER.sub(
        lambda match: chr(int(match[1], 16)), "".join(node.text or "" for node in nodes)
    )


def _column_number(address: str) -> int:
    col_no = 0
    for letter in address.rstrip("0123456789").upper():
        col_no = col_no * 26 + ord(letter) - ord("A") + 1
    return col_no
