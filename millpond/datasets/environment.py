"""Flood warning areas, the public flood forecast and green belt boundaries. All three are validated leniently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.datasets.json_feeds import FeedDataset, FlatFeedDataset
from millpond.functions import jsonvalue as js
from millpond.functions.arrays import last_non_empty
from millpond.functions.columns import let
from millpond.sources.feeds import (
    FLOOD_AREAS,
    FLOOD_FORECAST,
    FLOOD_SOURCES,
    FORECAST_DAYS,
    GREEN_BELT,
)
from millpond.storage.scratch import Materializer
from millpond.storage.snapshots import Snapshot

_STATEMENT_STRING_FIELDS = (
    "area_of_concern_url",
    "headline",
    "pdf_url",
    "issued_at",
    "next_issue_due_at",
)
_PUBLIC_FORECAST_FIELDS = ("england_forecast", "wales_forecast_english")


class FloodAreas(FlatFeedDataset):
    feed = FLOOD_AREAS


class GreenBelt(FlatFeedDataset):
    feed = GREEN_BELT


class FloodForecast(FeedDataset):
    """Bronze stores every statement as nested JSON. Silver holds only the current one, flattened to string columns."""

    feed = FLOOD_FORECAST

    def to_bronze(self, records: DataFrame) -> DataFrame:
        return records.select(
            "fetched_at", "response_id", js.to_json("record").alias("statement")
        )

    def silver_rows(
        self, snapshot: Snapshot, materialize: Materializer
    ) -> DataFrame | None:
        """Return the silver rows, or None for an empty snapshot so that the previous forecast is retained."""
        return None if snapshot.is_empty else super().silver_rows(snapshot, materialize)

    def to_silver(self, bronze: DataFrame) -> DataFrame:
        return flatten_statements(bronze.orderBy(F.desc("response_id")).limit(1))


def flatten_statements(bronze: DataFrame) -> DataFrame:
    """Flatten each statement into one row of string columns, filling missing values with ''."""
    day_aliases = {f"flood_risk_{day}": day for day in FORECAST_DAYS}
    parsed = let(js.tag("statement"), js.top_level_object)
    statement = js.unpack(
        parsed,
        *_STATEMENT_STRING_FIELDS,
        "flood_risk_trend",
        "public_forecast",
        "sources",
        "risk_areas",
    )
    unpacked = bronze.select("response_id", statement).select(
        "*",
        js.unpack("flood_risk_trend", **day_aliases),
        js.unpack("public_forecast", *_PUBLIC_FORECAST_FIELDS),
        # Each element of the list describes one kind of flooding.
        js.extract_element_fields("sources", *FLOOD_SOURCES).alias("risks"),
    )
    has_areas = js.is_list("risk_areas") & ~js.is_empty("risk_areas")
    return unpacked.select(
        "response_id",
        js.text_columns(
            *_STATEMENT_STRING_FIELDS,
            *day_aliases,
            *_PUBLIC_FORECAST_FIELDS,
            default="",
        ),
        *[
            last_non_empty(js.to_text_array(f"risks.{source}")).alias(f"{source}_risk")
            for source in FLOOD_SOURCES
        ],
        F.when(has_areas, js.text("risk_areas")).otherwise("").alias("risk_areas"),
    )


def flood_areas_job(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Refresh the flood areas and return silver: every record of the latest run, with numeric coordinates."""
    return FloodAreas.run(spark, landing_dir, lake_root).read_silver()


def green_belt_job(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Refresh the green belt and return silver: every entity of the latest run, with underscores in column names."""
    return GreenBelt.run(spark, landing_dir, lake_root).read_silver()


def flood_forecast_job(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Refresh the flood forecast and return all statements, flattened; ``is_current`` marks the one in silver."""
    forecast = FloodForecast.run(spark, landing_dir, lake_root)
    current_id = forecast.read_silver().select("response_id").scalar()
    return flatten_statements(forecast.bronze.read()).withColumn(
        "is_current", F.col("response_id").eqNullSafe(current_id)
    )
