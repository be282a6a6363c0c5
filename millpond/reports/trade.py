"""Reports on trade barriers over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.datasets.trade import NOT_AVAILABLE, is_resolved, extract_field_texts
from millpond.functions import jsonvalue as js
from millpond.operators.keyed import last_per_key
from millpond.sources.feeds import TRADE_BARRIERS
from millpond.sources.landing import LandingZone
from millpond.sources.responses import RECORD_ID, read_records


def trade_barriers_by_sector(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count open and resolved barriers per run, country and sector, including runs that failed validation."""
    id_columns = ["fetched_at", *RECORD_ID]
    records = read_records(LandingZone(spark, landing_dir), TRADE_BARRIERS)
    unpacked = records.select(
        *id_columns, js.unpack("record", "id", "country", "sectors", "is_resolved")
    )
    barriers = unpacked.filter(F.isnotnull("id")).select(
        *id_columns,
        js.text("id").alias("id"),
        js.text(js.field("country", "name")).alias("country"),
        F.array_distinct(F.array_compact(extract_field_texts("name", "sectors"))).alias(
            "sectors"
        ),
        is_resolved("is_resolved").alias("is_resolved"),
    )
    return (
        last_per_key(barriers, ["id", "fetched_at"], RECORD_ID)
        .withColumn("sector", F.explode_outer("sectors"))
        .fillna(NOT_AVAILABLE, ["country", "sector"])
        .groupBy("fetched_at", "country", "sector")
        .agg(
            F.count_if(~F.col("is_resolved")).alias("open_barriers"),
            F.count_if("is_resolved").alias("resolved_barriers"),
        )
    )
