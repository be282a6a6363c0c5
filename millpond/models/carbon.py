"""Predict carbon intensity from the fuel mix. Each fuel has its own emission factor, so the relationship is linear."""

import sys
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.datasets.carbon import (
    KNOWN_FUELS,
    build_fuel_share_map,
    with_first_reading,
)
from millpond.functions import jsonvalue as js
from millpond.functions.columns import project_once, let
from millpond.functions.times import iso_time, utc
from millpond.models.linear import fit, is_finite, report
from millpond.operators.frames import repartition_small_scan
from millpond.sources.feeds import CARBON_INTENSITY
from millpond.sources.landing import LandingZone
from millpond.sources.responses import with_records
from millpond.storage.lake import Lake
from millpond.storage.scratch import materialize


def extract_fuel_mix_readings(responses: DataFrame) -> DataFrame:
    """Extract the known fuels' ``shares`` and the ``actual`` intensity from readings with a start time and fuel mix."""
    readings = with_first_reading(
        with_records(responses, CARBON_INTENSITY, spelling=False)
    )
    fuels = F.lit(list(KNOWN_FUELS))
    shares = let(
        build_fuel_share_map(),
        lambda mix: F.transform(fuels, lambda fuel: F.coalesce(mix[fuel], F.lit(0.0))),
    )
    return (
        readings.filter(js.is_list("generationmix") & ~js.is_empty("generationmix"))
        .select("response_id", "forecast", "generationmix", js.text_columns("from"))
        .select(
            "response_id",
            project_once(
                start=iso_time("from"), actual=js.number("forecast"), shares=shares
            ),
        )
        .filter(F.isnotnull("start"))
    )


def carbon_intensity_model(
    spark: SparkSession,
    landing_dir: str,
    lake_root: str | None = None,
    split_at: datetime = utc(2024, 10, 15),
) -> DataFrame:
    """Train on readings before ``split_at``, predict intensity for the rest, and report error metrics."""
    readings = materialize(
        extract_fuel_mix_readings(
            repartition_small_scan(
                LandingZone(spark, landing_dir).responses(CARBON_INTENSITY)
            )
        )
    )
    is_valid = is_finite(F.col("actual")) & F.forall("shares", is_finite)
    model = fit(
        readings.filter((F.col("start") < split_at) & is_valid),
        F.col("shares"),
        F.col("actual"),
    )

    predicted = F.lit(None).cast("double")
    if model:
        predicted = F.least(
            F.greatest(model.predict(F.col("shares")), F.lit(0.0)),
            F.lit(sys.float_info.max),
        )
    test_df = readings.filter(F.col("start") >= split_at).select(
        "response_id", "actual", predicted.alias("predicted")
    )
    report(
        Lake(spark, lake_root),
        "carbon_model",
        model,
        KNOWN_FUELS,
        test_df.selectExpr("predicted - actual"),
    )
    return test_df
