"""Helpers for listing and filtering runs. A run is all rows from one source that share a ``fetched_at``.

A source has one run per scheduled fetch regardless of data volume, so a list of runs is small metadata, comparable
to a list of table partitions.
"""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.functions.times import from_micros


@dataclass(frozen=True, order=True)
class Run:
    """A run and its landed row count. Late-arriving rows change the count, so the run is treated as unprocessed."""

    fetched_at: datetime
    landed: int

    @property
    def label(self) -> str:
        return f"{self.fetched_at.isoformat()} from {self.landed} landed rows"

    @classmethod
    def from_label(cls, label: str) -> Self:
        timestamp, _, row_count, *_ = label.split()
        return cls(datetime.fromisoformat(timestamp), int(row_count))


def list_runs(df: DataFrame, weight: str | None = None) -> list[Run]:
    """List one source's runs, oldest first. For pre-aggregated input, ``weight`` names the row count column."""
    counts = (
        df.groupBy(F.unix_micros("fetched_at")).agg(F.sum(weight or F.lit(1))).collect()
    )
    return sorted(Run(from_micros(micros), count) for micros, count in counts)


def runs_by_source(df: DataFrame, weight: str | None = None) -> dict[str, list[Run]]:
    """List the runs of each ``source_name``, as in ``list_runs``."""
    counts = (
        df.groupBy("source_name", F.unix_micros("fetched_at"))
        .agg(F.sum(weight or F.lit(1)))
        .collect()
    )
    runs = defaultdict(list)
    for source, micros, count in sorted(counts):
        runs[source].append(Run(from_micros(micros), count))
    return dict(runs)


def filter_by_runs(
    df: DataFrame, runs: Iterable[Run], run_column: str = "fetched_at"
) -> DataFrame:
    """Return the rows of the given runs. The predicate uses literals so that it is pushed down to the file scan."""
    return df.filter(F.col(run_column).isin([run.fetched_at for run in runs]))


def filter_latest_run(df: DataFrame) -> DataFrame:
    """Return the rows with the latest ``fetched_at``."""
    latest_micros = df.agg(F.unix_micros(F.max("fetched_at"))).first()[0]
    return (
        df
        if latest_micros is None
        else df.filter(F.col("fetched_at") == from_micros(latest_micros))
    )
