"""Polygon decoding from well-known binary (WKB), and great-circle distances.

Spark has no built-in reader for WKB, so the two decoders run in Python on Arrow batches.
"""

import struct
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from millpond.functions.columns import ColumnOrName, as_column
from millpond.session import register_pickle_by_value

EARTH_RADIUS_KM = 6_371.0

_POLYGON, _MULTIPOLYGON = 3, 6
_BYTE_ORDERS = {0: ">", 1: "<"}
_POINT_FORMAT = "%.16f %.16f"

_WKT_TYPE = pa.struct([("wkt", pa.string()), ("point_count", pa.int32())])
_COORDINATES_TYPE = pa.list_(pa.float64())
_RING_TYPE = pa.struct(
    [
        ("polygon", pa.int32()),
        ("ring", pa.int32()),
        ("xs", _COORDINATES_TYPE),
        ("ys", _COORDINATES_TYPE),
    ]
)

Ring = tuple[float, ...]


def wkb_to_wkt(wkb: ColumnOrName) -> Column:
    """Decode WKB into a struct of ``wkt``, with 16 decimals per coordinate, and ``point_count``.

    Return null unless the bytes are exactly one complete 2D polygon or multipolygon.
    """
    return _apply_wkb_decoder(wkb, _polygons_to_wkt, _WKT_TYPE)


def wkb_to_rings(wkb: ColumnOrName) -> Column:
    """Decode WKB into an array of rings with ``xs`` and ``ys``. Ring 0 is a polygon's exterior; the rest are holes."""
    return _apply_wkb_decoder(wkb, _polygons_to_rings, pa.list_(_RING_TYPE))


def haversine_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Return the great-circle distance in km between two points given in degrees."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        sin_half_delta = F.sin(F.radians(as_column(end) - as_column(start)) / 2)
        return sin_half_delta * sin_half_delta

    hav_central_angle = haversine(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(
        F.radians(lat_b)
    ) * haversine(lon_a, lon_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(hav_central_angle), F.lit(1.0)))


def is_valid_lat_lon(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def _apply_wkb_decoder(
    wkb: ColumnOrName, convert: Callable, arrow_type: pa.DataType
) -> Column:
    register_pickle_by_value(_read)

    def decode_wkb(geometries: pa.Array) -> pa.Array:
        shapes = map(_read, geometries.to_pylist())
        return pa.array([shape and convert(*shape) for shape in shapes], arrow_type)

    # Mark the UDF non-deterministic so that Spark does not duplicate the call in downstream filters.
    return F.arrow_udf(decode_wkb, from_arrow_type(arrow_type)).asNondeterministic()(
        wkb
    )


def _read(wkb: bytes | None) -> tuple[int, list[list[Ring]]] | None:
    """Parse WKB into its geometry type and polygons. Each ring is a flat tuple ``x, y, x, y, ...``."""
    offset, byte_order = 0, "<"

    def read_values(count: int, format_char: str) -> tuple:
        nonlocal offset
        values = struct.unpack_from(f"{byte_order}{count}{format_char}", wkb, offset)
        offset += count * struct.calcsize(format_char)
        return values

    def read_header() -> tuple[int, int]:
        nonlocal byte_order
        byte_order = _BYTE_ORDERS[read_values(1, "B")[0]]
        return read_values(2, "I")

    def read_polygon(kind: int, ring_count: int) -> list[Ring]:
        if kind != _POLYGON:
            raise KeyError(kind)
        return [read_values(2 * read_values(1, "I")[0], "d") for _ in range(ring_count)]

    if wkb is None:
        return None
    try:
        kind, count = read_header()
        polygons = (
            [read_polygon(*read_header()) for _ in range(count)]
            if kind == _MULTIPOLYGON
            else [read_polygon(kind, count)]
        )
    except (struct.error, KeyError):
        return None
    return (kind, polygons) if offset == len(wkb) else None


def _polygons_to_wkt(kind: int, polygons: list[list[Ring]]) -> dict:
    def format_group(parts: list[str]) -> str:
        return f"({', '.join(parts)})" if parts else "EMPTY"

    polygon_texts = [
        format_group(
            [format_group([_POINT_FORMAT] * (len(ring) // 2)) % ring for ring in rings]
        )
        for rings in polygons
    ]
    return {
        "wkt": (
            f"MULTIPOLYGON {format_group(polygon_texts)}"
            if kind == _MULTIPOLYGON
            else f"POLYGON {polygon_texts[0]}"
        ),
        "point_count": sum(len(ring) // 2 for rings in polygons for ring in rings),
    }


def _polygons_to_rings(_: int, polygons: list[list[Ring]]) -> list[dict]:
    return [
        {
            "polygon": polygon_index,
            "ring": ring_index,
            "xs": ring[0::2],
            "ys": ring[1::2],
        }
        for polygon_index, rings in enumerate(polygons)
        for ring_index, ring in enumerate(rings)
    ]
