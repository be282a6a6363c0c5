"""Compute a job's expected rows from its Python reference implementation or the SQL file next to the job."""

import re
from pathlib import Path

import duckdb
from pyarrow.types import is_timestamp

import millpond
from millpond.commands import COMMANDS
from millpond.sources.landing import SCHEMAS
from tests.expected import columns, datasets, plans, reports
from tests.support.tables import ARROW_TYPES

_FUNCTIONS = vars(datasets) | vars(plans) | vars(reports)

PYTHON_REFERENCES = {name: _FUNCTIONS[name] for name in COMMANDS if name in _FUNCTIONS}
SQL_REFERENCES = {
    path.stem: path for path in sorted(Path(millpond.__file__).parent.rglob("*.sql"))
}


def run_sql(job_name, landing):
    """Run a job's reference SQL in DuckDB and return the column names and rows. Timestamps are in UTC."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(landing.path, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*" if path.is_dir() else path)
                ).create_view(table)
        result = connection.sql(SQL_REFERENCES[job_name].read_text()).to_arrow_table()
    arrays = [
        array.cast(ARROW_TYPES["timestamp"]) if is_timestamp(array.type) else array
        for array in result.columns
    ]
    return result.column_names, list(zip(*(array.to_pylist() for array in arrays)))


def compute_expected_rows(job_name, landing):
    return (
        PYTHON_REFERENCES[job_name](landing)
        if job_name in PYTHON_REFERENCES
        else run_sql(job_name, landing)[1]
    )


def get_expected_columns(job_name, landing):
    """Return a job's expected output schema as ``(name, type)`` pairs."""
    schemas_by_job = dict(
        re.findall(
            r"^(\w+):\n((?: .*\n)+)",
            Path(columns.__file__).with_suffix(".txt").read_text(),
            re.M,
        )
    )
    if job_name not in schemas_by_job:
        return getattr(columns, job_name)(landing)
    return [tuple(column.split()) for column in schemas_by_job[job_name].split(",")]
