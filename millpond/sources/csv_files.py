"""Reader for CSV files whose column order varies from file to file.

Spark's CSV reader matches columns by position and reads from paths, whereas these files are stored in a table column
and each has its own header.
"""

import csv
import io
from collections.abc import Iterator

from pyspark.sql import DataFrame

from millpond.sources.files import FILE_ID, TABULAR_SCHEMA, decode


def read_csv(files: DataFrame) -> DataFrame:
    """Parse UTF-8 CSV files into rows matching ``files.TABULAR_SCHEMA``.

    The first record is the header, and ``row_no`` numbers the data records from 1. Empty lines are skipped. A record
    with more or fewer cells than the header is flagged as ``ragged``. Extra cells are dropped, missing cells are
    omitted, and empty cells become null.
    """
    return decode(files, csv_rows, ["content"], FILE_ID, TABULAR_SCHEMA)


def csv_rows(content: bytes | None) -> Iterator[dict]:
    if content is None:
        yield {"problem": "no content"}
        return
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        yield {"problem": "not UTF-8"}
        return

    csv.field_size_limit(max(len(text), csv.field_size_limit()))
    records = filter(None, csv.reader(io.StringIO(text, newline="")))
    header = next(records, [])
    column_indexes: dict[str, int] = {}
    for index, name in enumerate(header):
        column_indexes.setdefault(name, index)

    row_no = 0
    for row_no, record in enumerate(records, start=1):
        cells = {
            name: record[index] or None
            for name, index in column_indexes.items()
            if index < len(record)
        }
        yield {"row_no": row_no, "cells": cells, "ragged": len(record) != len(header)}
    yield {"headers": list(column_indexes), "row_count": row_no}
