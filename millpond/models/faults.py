"""Predict the duration of a power incident from its earliest record.

Cause and priority have multiplicative effects on duration, so the model is linear in log minutes. The
back-transformed prediction estimates the median, which minimizes absolute error.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.datasets.faults import (
    INCIDENT_ID_COLUMN,
    parse_customer_count,
    filter_incidents,
)
from millpond.functions.times import iso_time, utc
from millpond.models.additive import fit_additive
from millpond.models.linear import report
from millpond.sources.landing import LandingZone
from millpond.storage.lake import REPORTS, Lake
from millpond.storage.scratch import materialize

CATEGORIES = ("incidentcategory", "incidenttypename", "incidentpriority")

_MAX_LOG_MINUTES = 50.0


def compute_incident_durations(faults: DataFrame) -> DataFrame:
    """Return ``actual_minutes`` and the initial categories and ``customers`` per incident with a known ``start``."""
    order_columns = ("fetched_at", "row_id")
    first_and_last = (
        filter_incidents(faults)
        .groupBy(INCIDENT_ID_COLUMN)
        .agg(
            F.min(
                F.struct(
                    *order_columns,
                    "creationdatetime",
                    "nocustomeraffected",
                    *CATEGORIES,
                )
            ).alias("first"),
            F.max(F.struct(*order_columns, "restoreddatetime")).alias("last"),
        )
    )
    intervals = first_and_last.select(
        INCIDENT_ID_COLUMN,
        "first.*",
        iso_time("first.creationdatetime").alias("start"),
        iso_time("last.restoreddatetime").alias("end"),
    )
    minutes = (F.unix_micros("end") - F.unix_micros("start")) / 60_000_000
    return intervals.filter(F.isnotnull("start")).select(
        INCIDENT_ID_COLUMN,
        "start",
        *CATEGORIES,
        parse_customer_count().alias("customers"),
        F.when(minutes >= 0, minutes).alias("actual_minutes"),
    )


def fault_duration_model(
    spark: SparkSession,
    landing_dir: str,
    lake_root: str | None = None,
    split_at: datetime = utc(2024, 10, 24),
) -> DataFrame:
    """Train on incidents that start before ``split_at``, predict durations for the rest, and report error metrics."""
    incidents = materialize(
        compute_incident_durations(LandingZone(spark, landing_dir).table("fault_rows"))
    )
    train_df = incidents.filter(
        (F.col("start") < split_at) & F.isnotnull("actual_minutes")
    )
    features = F.array(F.log1p(F.greatest("customers", F.lit(0))))
    lake = Lake(spark, lake_root)
    test_df = incidents.filter(F.col("start") >= split_at).withColumn(
        "predicted_minutes", F.lit(None).cast("double")
    )

    if model := fit_additive(train_df, CATEGORIES, features, F.log1p("actual_minutes")):
        clipped_prediction = F.least(
            F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_MINUTES)
        )
        test_df = model.with_prediction(test_df, features).withColumn(
            "predicted_minutes", F.expm1(clipped_prediction)
        )
        lake.table("fault_model_effects", REPORTS).write(model.all_effects())

    errors = test_df.selectExpr("predicted_minutes - actual_minutes")
    report(lake, "fault_model", model and model.line, ["log of customers"], errors)
    return test_df.select(INCIDENT_ID_COLUMN, "actual_minutes", "predicted_minutes")
