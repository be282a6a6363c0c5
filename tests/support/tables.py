"""Helpers for reading and writing landing zones and comparing DataFrames with expected rows."""

import math
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from millpond.sources.landing import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_column_types(table):
    return dict(column.split() for column in SCHEMAS[table].split(","))


class Landing(dict):
    """A landing zone directory. Indexing by table name returns the table's rows as dicts."""

    def __init__(self, path):
        super().__init__()
        self.path = str(path)

    def __missing__(self, table):
        self[table] = pq.read_table(f"{self.path}/{table}.parquet").to_pylist()
        return self[table]

    def land(self, **tables):
        """Append the given rows to each named table as a new Parquet file."""
        for table, rows in tables.items():
            table_dir = Path(self.path, f"{table}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            schema = pa.schema(
                [
                    (name, ARROW_TYPES[dtype])
                    for name, dtype in get_column_types(table).items()
                ]
            )
            pq.write_table(
                pa.Table.from_pylist(rows, schema),
                table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
            )
            self.pop(table, None)
        return self


def rows_of(df):
    """Collect a DataFrame's rows as tuples with timezone-aware timestamps."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual, expected):
    """Assert that rows and their duplicate counts match, ignoring order and comparing floats with a tolerance."""

    def group_floats_by_key(rows):
        floats_by_key = {}
        for row in rows:
            key = tuple(
                (
                    float
                    if isinstance(cell, float)
                    else repr(cell) if isinstance(cell, list) else cell
                )
                for cell in row
            )
            floats_by_key.setdefault(key, []).append(
                [cell for cell in row if isinstance(cell, float)]
            )
        return floats_by_key

    actual_groups = group_floats_by_key(
        actual if isinstance(actual, list) else rows_of(actual)
    )
    expected_groups = group_floats_by_key(expected)
    actual_counts, expected_counts = (
        Counter({key: len(group) for key, group in groups.items()})
        for groups in (actual_groups, expected_groups)
    )
    unexpected_rows = list(actual_counts - expected_counts)
    missing_rows = list(expected_counts - actual_counts)
    assert not unexpected_rows and not missing_rows, (
        f"{len(unexpected_rows)} unexpected rows, such as {sorted(unexpected_rows, key=str)[:2]}; "
        f"{len(missing_rows)} missing rows, such as {sorted(missing_rows, key=str)[:2]}"
    )
    for key in actual_groups:
        for left, right in zip(
            sorted(actual_groups[key]), sorted(expected_groups[key])
        ):
            assert all(
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                for a, b in zip(left, right)
            ), (key, left, right)
