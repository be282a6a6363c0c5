"""Spatial radius search: find each point's nearest site within a radius and count the sites in range.

Coordinates are indexed in a 3D grid, which needs no special handling for the poles or the date line. Each point is
compared with the sites in its neighbouring cells. In a dense cell that would amount to a cross join, so dense cells
are subdivided instead: subcells fully inside the radius are counted in bulk, those fully outside are pruned, and
only those that cross the boundary or may contain the nearest site are searched further.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millpond.functions.geometry import EARTH_RADIUS_KM, haversine_km
from millpond.operators.frames import union_by_name
from millpond.operators.keyed import join_lookup
from millpond.storage.scratch import Materializer, materialize, workspace

MAX_SITES_PER_CELL = 256

_AXES = ("x", "y", "z")
_SUBCELLS_PER_SIDE = 4
# Tolerance for cell-level checks, so that floating-point rounding never overrides the exact distance check.
_MARGIN_KM = 1e-9


def nearest_within(
    points_df: DataFrame,
    sites_df: DataFrame,
    radius_km: float,
    max_sites_per_cell: int = MAX_SITES_PER_CELL,
) -> DataFrame:
    """Add the ``sites_within`` count and the nearest ``site`` and its ``distance_km``. Ties go to the lowest ``site``.

    Both inputs need ``lat`` and ``lon``; ``sites_df`` also needs a ``site`` name. Duplicate positions are computed once.
    """
    points_df = materialize(points_df)
    with workspace() as materializer:
        joined_df = join_lookup(
            points_df,
            _aggregate_nearby_sites(
                points_df, sites_df, radius_km, max_sites_per_cell, materializer
            ),
            ["lat", "lon"],
            "left",
        )
    return joined_df.select(
        *points_df.columns,
        F.coalesce("sites", F.lit(0)).alias("sites_within"),
        "nearest.site",
        "nearest.distance_km",
    )


def _aggregate_nearby_sites(
    points_df: DataFrame,
    sites_df: DataFrame,
    radius_km: float,
    max_sites_per_cell: int,
    materializer: Materializer,
) -> DataFrame:
    """Return the site count and ``nearest`` site for each distinct point position with sites within the radius."""
    cell_size_km = 2 * (radius_km + _MARGIN_KM)
    positions_df = sites_df.groupBy("lat", "lon").agg(
        F.count("*").alias("sites"), F.min("site").alias("site")
    )
    sites_df = materializer(
        _with_cartesian_coords(positions_df).withColumn("cell", _cell_id(cell_size_km))
    )
    nearby_cell_ids = [
        _cell_id(cell_size_km, offsets)
        for offsets in product((-0.5, 0.5), repeat=len(_AXES))
    ]
    point_cells_df = _with_cartesian_coords(
        points_df.select("lat", "lon").distinct()
    ).withColumns(
        {
            "cell": F.explode(F.array_distinct(F.array(*nearby_cell_ids))),
            "counted": F.lit(False),
        }
    )

    partial_dfs = []
    while cell_size_km > _MARGIN_KM:
        dense_cells_df = (
            sites_df.groupBy("cell").count().filter(F.col("count") > max_sites_per_cell)
        )
        if dense_cells_df.isEmpty():
            break
        dense_cells_df = materializer(dense_cells_df)
        partial_dfs.append(
            _measure(
                point_cells_df, sites_df.join(dense_cells_df, "cell", "anti"), radius_km
            )
        )
        cell_size_km /= _SUBCELLS_PER_SIDE
        subdivided_df = sites_df.join(dense_cells_df, "cell", "semi").withColumns(
            {"parent": F.col("cell"), "cell": _cell_id(cell_size_km)}
        )
        sites_df = materializer(subdivided_df)
        subcells_df = materializer(
            _search_subcells(point_cells_df, sites_df, radius_km, materializer)
        )
        partial_dfs.append(subcells_df.select("lat", "lon", "sites"))
        point_cells_df = subcells_df.filter("opened").select(*point_cells_df.columns)
    partial_dfs.append(_measure(point_cells_df, sites_df, radius_km))
    return (
        union_by_name(partial_dfs)
        .groupBy("lat", "lon")
        .agg(F.sum("sites").alias("sites"), F.min("nearest").alias("nearest"))
    )


def _with_cartesian_coords(df: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return df.withColumns(
        {axis: EARTH_RADIUS_KM * value for axis, value in zip(_AXES, unit_vector)}
    )


def _cell_id(cell_size_km: float, offsets: tuple[float, ...] = (0, 0, 0)) -> Column:
    """Return the hashed grid cell id. A hash collision just merges two cells and does not affect the results."""
    index_exprs = (
        f"floor({axis} / {cell_size_km!r}D + {offset}D)"
        for axis, offset in zip(_AXES, offsets)
    )
    return F.expr(f"xxhash64({', '.join(index_exprs)})")


def _measure(
    point_cells_df: DataFrame, sites_df: DataFrame, radius_km: float
) -> DataFrame:
    """Join points to sites within the radius. Sites in already counted cells are only candidates for ``nearest``."""
    pairs_df = point_cells_df.join(
        sites_df.selectExpr(
            "cell", "lat AS site_lat", "lon AS site_lon", "site", "sites"
        ),
        "cell",
    )
    distances_df = pairs_df.withColumn(
        "distance_km", haversine_km("lat", "lon", "site_lat", "site_lon")
    )
    return distances_df.filter(F.col("distance_km") <= radius_km).selectExpr(
        "lat",
        "lon",
        "IF(counted, 0, sites) AS sites",
        "struct(distance_km, site) AS nearest",
    )


def _search_subcells(
    point_cells_df: DataFrame,
    sites_df: DataFrame,
    radius_km: float,
    materializer: Materializer,
) -> DataFrame:
    """Return each point's in-range subcells with the ``sites`` to count now; ``opened`` marks those to search further."""
    bounds = [
        F.expr(f"{bound}({axis}) AS {bound}_{axis}")
        for axis in _AXES
        for bound in ("min", "max")
    ]
    bounding_boxes_df = sites_df.groupBy("parent", "cell").agg(
        F.sum("sites").alias("sites"), *bounds
    )

    def euclidean_km(delta_template: str) -> Column:
        return F.expr(
            "sqrt("
            + " + ".join(f"pow({delta_template.format(axis)}, 2)" for axis in _AXES)
            + ")"
        )

    chord_km = (
        2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
    min_distance = (
        euclidean_km("greatest(min_{0} - {0}, {0} - max_{0}, 0)") - _MARGIN_KM
    )
    max_distance = euclidean_km("greatest({0} - min_{0}, max_{0} - {0})") + _MARGIN_KM
    is_inside = F.col("counted") | (max_distance <= chord_km)
    may_be_nearest = min_distance <= F.min(max_distance).over(
        Window.partitionBy("lat", "lon")
    )
    return (
        point_cells_df.withColumnRenamed("cell", "parent")
        .join(materializer(bounding_boxes_df), "parent")
        .filter(min_distance <= chord_km)
        .select(
            "lat",
            "lon",
            *_AXES,
            "cell",
            is_inside.alias("counted"),
            F.when(is_inside & ~F.col("counted"), F.col("sites"))
            .otherwise(0)
            .alias("sites"),
            (~is_inside | may_be_nearest).alias("opened"),
        )
    )
