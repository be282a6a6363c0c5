"""Ingest built-up area boundaries from zipped GeoPackages into batches of rows with WKT geometry."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.datasets.base import Dataset, IngestResult
from millpond.functions.geometry import wkb_to_wkt
from millpond.functions.text import decimal
from millpond.operators.runs import Run
from millpond.sources.files import select_unreadable_files
from millpond.sources.geopackages import read_features
from millpond.sources.landing import LandingZone
from millpond.storage.batches import BatchSet
from millpond.storage.lake import QUARANTINE, REJECTS
from millpond.storage.scratch import Materializer

NAME_PROPERTIES = (
    "gsscode",
    "name1_text",
    "name1_language",
    "name2_text",
    "name2_language",
)
SIZE_PROPERTIES = ("areahectares", "geometry_area_m")

_FEATURE_KEY_COLUMNS = ("file_id", "fid")
_FEATURE_COLUMNS = (*NAME_PROPERTIES, *SIZE_PROPERTIES, "geometry")


class BuiltUpAreas(Dataset):
    name = "built_up_areas"
    finding_zones = (QUARANTINE, REJECTS)

    @cached_property
    def bronze(self) -> BatchSet:
        return self.lake.batches(self.name)

    def landed(self) -> DataFrame:
        return self.landing.files(self.name)

    def intake(self, runs: Sequence[Run], materializer: Materializer) -> IngestResult:
        decoded_df = materializer(convert_features(read_features(self.rows_of(runs))))
        features = decoded_df.filter(F.isnull("problem"))
        return IngestResult(
            features.filter(F.isnull("reason")).select(
                "fetched_at", *_FEATURE_KEY_COLUMNS, *_FEATURE_COLUMNS
            ),
            {
                QUARANTINE: select_unreadable_files(decoded_df),
                REJECTS: get_rejected_features(features),
            },
        )

    def store_bronze(self, df: DataFrame, runs: Sequence[Run]) -> None:
        self.bronze.write_batches(
            df, runs, order=[F.col(name) for name in _FEATURE_KEY_COLUMNS]
        )


def _parse_size_property(name: str) -> Column:
    """Parse a size property, returning zero if the layer lacks it and null if it is not numeric."""
    value = F.coalesce(F.col("numbers")[name], decimal(F.col("texts")[name]))
    return F.when(F.map_contains_key("texts", name), value).otherwise(0.0)


def convert_features(features: DataFrame) -> DataFrame:
    """Convert features to typed columns and WKT geometry, with a reject ``reason`` for invalid ones."""
    converted_df = features.withColumns(
        {name: F.coalesce(F.col("texts")[name], F.lit("")) for name in NAME_PROPERTIES}
        | {name: _parse_size_property(name) for name in SIZE_PROPERTIES}
        | {"geometry": wkb_to_wkt("wkb")["wkt"]}
    )
    reject_reason = F.coalesce(
        F.when(F.isnull("wkb"), "geometry is missing"),
        F.when(F.isnull("geometry"), "geometry is no complete polygon"),
        *[F.when(F.isnull(name), f"{name} is no number") for name in SIZE_PROPERTIES],
    )
    return converted_df.withColumn("reason", reject_reason).drop(
        "texts", "numbers", "wkb"
    )


def get_rejected_features(converted_df: DataFrame) -> DataFrame:
    rejected_df = converted_df.filter(F.isnull("problem") & F.isnotnull("reason"))
    return rejected_df.select("fetched_at", *_FEATURE_KEY_COLUMNS, "gsscode", "reason")


def built_up_areas_job(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load built-up areas in batches of 2,000 and return all batches. Invalid features go to the rejects zone."""
    batches = BuiltUpAreas.run(spark, landing_dir, lake_root).bronze.read()
    return batches.select(
        *_FEATURE_KEY_COLUMNS, F.col("batch_number").cast("int"), *_FEATURE_COLUMNS
    )


def geometry_to_wkt(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the WKT geometry, point count and decoding status of each area feature."""
    features = LandingZone(spark, landing_dir).table("area_features")
    decoded_df = features.select(
        "feature_id",
        F.isnull("geom").alias("is_missing"),
        wkb_to_wkt("geom").alias("shape"),
    )
    status = (
        F.when(F.col("is_missing"), "missing")
        .when(F.isnull("shape.wkt"), "undecodable")
        .otherwise("ok")
    )
    return decoded_df.select(
        "feature_id", status.alias("status"), "shape.wkt", "shape.point_count"
    )
