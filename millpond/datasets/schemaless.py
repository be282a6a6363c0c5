"""JSON feeds without a declared schema. Records are not validated, and each run's columns are inferred from its data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.datasets.base import Dataset, IngestResult
from millpond.datasets.json_feeds import drop_parsed_bodies
from millpond.functions import jsonvalue as js
from millpond.functions.times import to_micros
from millpond.operators.cells import get_column_by_key, filled_cells
from millpond.operators.inference import (
    as_json_records,
    infer_nested_types,
    typed_leaves,
    with_nested_types,
)
from millpond.operators.runs import Run
from millpond.sources.feeds import DATA_ROADMAP, SMART_METERS, Feed
from millpond.sources.registry import Registry
from millpond.sources.responses import (
    RECORD_ID,
    explode_validated_records,
    select_unreadable_responses,
    with_records,
)
from millpond.storage.lake import QUARANTINE
from millpond.storage.scratch import Materializer
from millpond.storage.snapshots import snapshot_name

ROADMAP_FIELDS = (
    "ticket",
    "dataset_title",
    "stage",
    "votes",
    "reviewed_on",
    "labels",
    "plan",
)


def records_to_maps(records: DataFrame) -> DataFrame:
    """Convert each record to a map from top-level key to string. Nested values are serialized as compact JSON."""
    return records.select(
        "fetched_at", *RECORD_ID, js.member_texts("record").alias("cells")
    )


class SchemalessFeed(Dataset):
    feed: Feed
    finding_zones = (QUARANTINE,)

    @property
    def name(self) -> str:
        return self.feed.name

    def landed(self) -> DataFrame:
        return self.landing.responses(self.feed)

    def runs(self) -> list[Run]:
        """Return the feed's runs, or an empty list if the feed is not registered."""
        if self.feed.name in Registry(self.landing):
            return super().runs()
        self.lake.notify(f"Skipped {self.name}: it is not in the feed registry")
        return []

    def to_bronze(self, records: DataFrame) -> DataFrame:
        return records_to_maps(records)

    def intake(self, runs: Sequence[Run], materialize: Materializer) -> IngestResult:
        responses = materialize(
            drop_parsed_bodies(with_records(self.rows_of(runs), self.feed))
        )
        return IngestResult(
            materialize(self.to_bronze(explode_validated_records(responses))),
            {QUARANTINE: select_unreadable_responses(responses)},
        )

    def store_bronze(self, df: DataFrame, runs: Sequence[Run]) -> None:
        self.bronze.write_widened(df, runs)


class SmartMeters(SchemalessFeed):
    feed = SMART_METERS


class DataRoadmap(SchemalessFeed):
    feed = DATA_ROADMAP


class TypedRoadmap(DataRoadmap):
    """Roadmap tickets with numeric, array and struct types. Each run's schema is inferred from all its records."""

    name = f"{DATA_ROADMAP.name}.typed"
    runs = Dataset.runs

    def to_bronze(self, records: DataFrame) -> DataFrame:
        return records.filter(js.is_object("record"))

    def store_bronze(self, df: DataFrame, runs: Sequence[Run]) -> None:
        types_by_run = infer_nested_types(df, F.unix_micros("fetched_at"))
        self.bronze.write_shaped(
            df,
            runs,
            lambda run: types_by_run.get(to_micros(run.fetched_at), {}),
            with_nested_types,
        )


def smart_meters_bronze(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest the smart meter counts and return all snapshots in long format: one row per record and populated field."""
    return SmartMeters.run(spark, landing_dir, lake_root).bronze.read(
        prepare=filled_cells
    )


def data_roadmap_bronze(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest the data roadmap and return the main fields of every ticket in every snapshot."""
    tickets = DataRoadmap.run(spark, landing_dir, lake_root).bronze.read()
    return tickets.select(
        snapshot_name(F.lit(DATA_ROADMAP.name)),
        *RECORD_ID,
        *[get_column_by_key(tickets, key).alias(key) for key in ROADMAP_FIELDS],
    )


def data_roadmap_typed(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Store the roadmap's tickets with inferred nested types, and return every stored value with its JSON Pointer."""
    return (
        TypedRoadmap.run(spark, landing_dir, lake_root)
        .bronze.read(prepare=as_json_records)
        .transform(typed_leaves)
    )
