"""Power incident reports by affected postcode sector and substation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.datasets.faults import (
    INCIDENT_ID_COLUMN,
    parse_customer_count,
    filter_incidents,
)
from millpond.functions.columns import project_once
from millpond.functions.text import normalize_key
from millpond.functions.times import SECONDS_PER_DAY, iso_time
from millpond.operators.graph import connected_components
from millpond.operators.keyed import join_lookup
from millpond.operators.numbering import with_offset
from millpond.sources.landing import LandingZone
from millpond.storage.scratch import materialize

_MICROS_PER_MINUTE = 60 * 10**6
_MICROS_PER_DAY = SECONDS_PER_DAY * 10**6


def explode_sectors(faults: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the postcode list to one row per entry. ``sector`` is null for an empty entry or a missing list."""
    exploded = faults.select(
        INCIDENT_ID_COLUMN,
        *passthrough_cols,
        F.explode_outer(F.split("postcodesaffected", ";")).alias("sector"),
    )
    return exploded.withColumn("sector", F.nullif(normalize_key("sector"), F.lit("")))


def fault_postcode_impact(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count incidents per postcode sector, allocating each incident's peak customer count evenly across its sectors."""
    faults = filter_incidents(
        LandingZone(spark, landing_dir).table("fault_rows")
    ).withColumns(
        {
            "peak": parse_customer_count(),
            "is_planned": F.col("incidenttypename") == "Planned",
        }
    )
    max_exprs = [F.max("peak").alias("peak"), F.max("is_planned").alias("is_planned")]
    incident_sectors = materialize(
        explode_sectors(faults, "peak", "is_planned")
        .groupBy(INCIDENT_ID_COLUMN, "sector")
        .agg(*max_exprs)
    )
    incidents = incident_sectors.groupBy(INCIDENT_ID_COLUMN).agg(
        *max_exprs, F.count("sector").alias("sectors")
    )
    return (
        join_lookup(
            incident_sectors.select(INCIDENT_ID_COLUMN, "sector").dropna(),
            incidents,
            [INCIDENT_ID_COLUMN],
        )
        .groupBy("sector")
        .agg(
            F.count("*").alias("incidents"),
            F.count_if("is_planned").alias("planned_incidents"),
            F.sum(F.coalesce("peak", F.lit(0)) / F.col("sectors")).alias("customers"),
        )
    )


def fault_clusters(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cluster incidents into wider outages: connected components of incidents that share a run and sector."""
    faults = filter_incidents(LandingZone(spark, landing_dir).table("fault_rows"))
    sector_rows = explode_sectors(faults, "fetched_at").filter(F.isnotnull("sector"))

    # Linking each incident to the minimum ID in its run and sector gives the same components as linking every pair.
    group_keys = ["fetched_at", "sector"]
    hubs = (
        sector_rows.groupBy(*group_keys)
        .agg(
            F.min(INCIDENT_ID_COLUMN).alias("hub"),
            F.max(INCIDENT_ID_COLUMN).alias("last"),
        )
        .filter("hub < last")
    )
    edges = (
        join_lookup(sector_rows, hubs.drop("last"), group_keys)
        .filter(F.col(INCIDENT_ID_COLUMN) != F.col("hub"))
        .select(INCIDENT_ID_COLUMN, "hub")
    )
    components = connected_components(edges.distinct()).toDF(
        INCIDENT_ID_COLUMN, "cluster_id"
    )

    incidents = (
        faults.select(INCIDENT_ID_COLUMN)
        .distinct()
        .join(components, INCIDENT_ID_COLUMN, "left")
    )
    clustered = incidents.withColumn(
        "cluster_id", F.coalesce("cluster_id", INCIDENT_ID_COLUMN)
    )
    clustered_with_counts = join_lookup(
        clustered, components.groupBy("cluster_id").count(), ["cluster_id"], "left"
    )
    return clustered_with_counts.select(
        INCIDENT_ID_COLUMN,
        "cluster_id",
        (F.coalesce("count", F.lit(0)) + 1).alias("cluster_size"),
    )


def _split_outages_by_day(faults: DataFrame) -> DataFrame:
    """Return one row per incident and active UTC ``day``, with ``start`` and ``end`` clipped to that day."""
    latest_record = F.max(
        F.struct(
            "fetched_at",
            "row_id",
            "primaryname",
            "creationdatetime",
            "restoreddatetime",
        )
    )
    incidents = faults.groupBy(INCIDENT_ID_COLUMN).agg(
        latest_record.alias("latest"), F.max(parse_customer_count()).alias("customers")
    )
    intervals = incidents.select(
        F.coalesce("latest.primaryname", F.lit("")).alias("substation"),
        F.greatest("customers", F.lit(0)).cast("decimal(18)").alias("customers"),
        project_once(
            start=F.unix_micros(iso_time("latest.creationdatetime")),
            end=F.unix_micros(
                F.coalesce(iso_time("latest.restoreddatetime"), "latest.fetched_at")
            ),
        ),
    )
    first_day, last_day = (
        f"{ts_expr} - pmod({ts_expr}, {_MICROS_PER_DAY})"
        for ts_expr in ("start", "end - 1")
    )
    days = F.expr(f"explode(sequence({first_day}, {last_day}, {_MICROS_PER_DAY}))")
    return (
        intervals.filter("start < end")
        .withColumn("day", days)
        .withColumns(
            {
                "start": F.greatest("start", "day"),
                "end": F.least("end", F.col("day") + _MICROS_PER_DAY),
            }
        )
    )


def fault_customer_minutes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report incidents, customer minutes lost and peak concurrent customers off supply per substation and day.

    Each outage adds its customers at its start and subtracts them at its end, netting to zero within the day. A global
    running total therefore gives the number off supply and avoids sorting a skewed substation in a single task.
    """
    outages = _split_outages_by_day(
        filter_incidents(LandingZone(spark, landing_dir).table("fault_rows"))
    )
    minutes_lost_expr = f"double(customers) * ((end - start) / {_MICROS_PER_MINUTE})"
    events_expr = f"stack(2, start, customers, 1L, {minutes_lost_expr}, end, -customers, 0L, 0D) AS (moment, change, incidents, lost)"
    sort_keys = ["substation", "day", "moment"]
    sum_exprs = [F.sum(name).alias(name) for name in ("change", "incidents", "lost")]
    timeline = with_offset(
        outages.selectExpr("substation", "day", events_expr)
        .groupBy(*sort_keys)
        .agg(*sum_exprs),
        "change",
        sort_keys,
    )
    outage_date = F.date_from_unix_date(
        F.expr(f"int(day div {_MICROS_PER_DAY})")
    ).alias("outage_date")
    return timeline.groupBy("substation", outage_date).agg(
        F.sum("incidents").alias("incidents"),
        F.sum("lost").alias("customer_minutes"),
        F.max("offset").try_cast("bigint").alias("peak_customers"),
    )
