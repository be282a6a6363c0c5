"""Point-in-polygon spatial join implemented with equi-joins. Degrees are treated as planar coordinates.

Ring sizes vary by orders of magnitude, so each ring is indexed at a grid level that matches its extent, and each
point is looked up once per level in use. Candidates are then tested only against the edges in one narrow horizontal
band of the ring. This avoids copying a large ring for each point and distributes its work over one join key per band.
Skewed grid cells are also salted to spread their points over several join keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.functions.geometry import wkb_to_rings
from millpond.operators.keyed import find_skewed_keys, replicate_for_salts, with_salt
from millpond.session import map_concurrently
from millpond.storage.scratch import materialize

POINTS_PER_KEY = 10_000

# The cells of grid level n are _GRID_STEP ** n degrees wide.
_GRID_STEP = 4
_FINEST_LEVEL = -8
_MIN_EDGES_PER_BAND = 8


def points_in_polygons(
    points_df: DataFrame,
    shapes_df: DataFrame,
    shape_id_col: str,
    wkb_col: str,
    points_per_key: int = POINTS_PER_KEY,
) -> DataFrame:
    """Return each point-shape pair where the point is inside a polygon's exterior ring and outside all its holes.

    ``points_df`` must have distinct rows with ``lon`` and ``lat``. The result has all input columns except ``wkb_col``.
    """
    ring_key = [shape_id_col, "polygon", "ring"]
    shape_cols = [name for name in shapes_df.columns if name != wkb_col]
    output_cols = [*points_df.columns, *shape_cols]
    rings_df = _with_ring_bounds(
        shapes_df.select(*shape_cols, F.inline(wkb_to_rings(wkb_col)))
    )
    points_df, rings_df = map_concurrently(
        points_df.sparkSession, materialize, [points_df, rings_df]
    )
    levels = [row.level for row in rings_df.select("level").distinct().collect()]

    cell_key = ["level", "cell_x", "cell_y"]
    point_cells_df = points_df.withColumn(
        "level", F.explode(F.lit(levels).cast("array<int>"))
    )
    point_cells_df = point_cells_df.withColumns(
        {"cell_x": _cell_index("lon"), "cell_y": _cell_index("lat")}
    )
    skewed_cells_df = materialize(
        find_skewed_keys(point_cells_df, cell_key, points_per_key)
    )

    in_bbox = F.expr("lon BETWEEN west AND east AND lat BETWEEN south AND north")
    candidates_df = (
        with_salt(point_cells_df, skewed_cells_df, *points_df.columns)
        .join(
            replicate_for_salts(_explode_ring_cells(rings_df), skewed_cells_df),
            [*cell_key, "part"],
        )
        .filter(in_bbox)
        .select(
            *output_cols, "polygon", "ring", _band_index(F.col("lat")).alias("band")
        )
    )

    # Ray casting: a point is inside a ring if an eastward ray from it crosses an odd number of edges.
    crosses_edge = F.expr(
        "(y1 > lat) != (y2 > lat) AND lon < x1 + try_divide((lat - y1) * (x2 - x1), y2 - y1)"
    )
    crossings_df = candidates_df.join(
        _explode_edges_by_band(rings_df, ring_key), [*ring_key, "band"]
    ).filter(crosses_edge)
    ring_matches_df = (
        crossings_df.groupBy(*output_cols, "polygon", "ring")
        .count()
        .filter(F.col("count") % 2 == 1)
    )
    polygon_matches_df = ring_matches_df.groupBy(*output_cols, "polygon").agg(
        F.max("ring").alias("last_ring")
    )
    return (
        polygon_matches_df.filter(F.col("last_ring") == 0)
        .select(*output_cols)
        .distinct()
    )


def _with_ring_bounds(rings_df: DataFrame) -> DataFrame:
    """Add each ring's bounding box (clamped to valid lon/lat), grid level and band count. Drop zero-area boxes."""
    bounds_df = rings_df.selectExpr(
        "*",
        "greatest(array_min(xs), -180) AS west",
        "least(array_max(xs), 180) AS east",
        "greatest(array_min(ys), -90) AS south",
        "least(array_max(ys), 90) AS north",
    ).filter("west < east AND south < north")
    extent = F.expr("greatest(east - west, north - south)")
    level = F.greatest(
        F.round(F.log(float(_GRID_STEP), extent)), F.lit(_FINEST_LEVEL)
    ).cast("int")
    # Edges are replicated to every band they span, so use fewer bands for rings with many tall edges.
    total_abs_dy = F.expr(
        "aggregate(transform(ys, (y, i) -> abs(y - ys[(i + 1) % size(ys)])), 0D, (total, dy) -> total + dy)"
    )
    edges_per_band = F.greatest(
        F.try_divide(total_abs_dy, F.expr("north - south")), F.lit(_MIN_EDGES_PER_BAND)
    )
    return bounds_df.withColumns(
        {"level": level, "bands": F.ceil(F.size("ys") / edges_per_band)}
    )


def _cell_index(coord_col: str) -> Column:
    return F.floor(F.col(coord_col) / F.pow(F.lit(_GRID_STEP), "level"))


def _band_index(y: Column) -> Column:
    normalized_y = F.try_divide(y - F.col("south"), F.col("north") - F.col("south"))
    return F.floor(
        F.least(F.greatest(normalized_y, F.lit(0.0)), F.lit(1.0)) * F.col("bands")
    )


def _explode_ring_cells(rings_df: DataFrame) -> DataFrame:
    return (
        rings_df.drop("xs", "ys")
        .withColumn(
            "cell_x", F.explode(F.sequence(_cell_index("west"), _cell_index("east")))
        )
        .withColumn(
            "cell_y", F.explode(F.sequence(_cell_index("south"), _cell_index("north")))
        )
    )


def _explode_edges_by_band(rings_df: DataFrame, ring_key: Sequence[str]) -> DataFrame:
    def rotate_left(name: str) -> Column:
        return F.expr(f"concat(slice({name}, 2, size({name})), slice({name}, 1, 1))")

    endpoints = F.arrays_zip("xs", "ys", rotate_left("xs"), rotate_left("ys"))
    edges_df = rings_df.select(
        *ring_key,
        "south",
        "north",
        "bands",
        F.inline(endpoints).alias("x1", "y1", "x2", "y2"),
    )
    spanned_bands = F.sequence(
        _band_index(F.least("y1", "y2")), _band_index(F.greatest("y1", "y2"))
    )
    return edges_df.select(
        *ring_key, "x1", "y1", "x2", "y2", F.explode(spanned_bands).alias("band")
    )
