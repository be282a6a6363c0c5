"""Reader for the feature layer of zipped GeoPackages. Files are opened in memory, so tasks need no local disk."""

import sqlite3
from collections.abc import Iterable, Iterator
from contextlib import closing
from zipfile import ZipFile

from pyspark.sql import DataFrame

from millpond.sources.files import (
    CORRUPT_FILE_ERRORS,
    FILE_ID,
    decode,
    open_archive,
    iter_validated,
)

FEATURE_SCHEMA = "problem string, fid bigint, texts map<string, string>, numbers map<string, double>, wkb binary"

# A GeoPackage geometry is an 8-byte header, an envelope whose size depends on the header flags, and then WKB.
_HEADER_BYTES = 8
_ENVELOPE_BYTES = {0: 0, 1: 32, 2: 48, 3: 48, 4: 64}

_READ_BYTES = 2**20


def read_features(archives_df: DataFrame) -> DataFrame:
    """Return one row per feature, or a single row with a ``problem`` for an unreadable archive.

    ``texts`` contains every layer property as a string, and ``numbers`` contains those stored as numeric values.
    """
    return decode(
        archives_df, _read_archive_features, ["content"], FILE_ID, FEATURE_SCHEMA
    )


def _read_archive_features(content: bytes | None) -> Iterable[dict]:
    try:
        archive = open_archive(content)
        members = [name for name in archive.namelist() if name.endswith("gpkg")]
        if not members:
            return [{"problem": "no GeoPackage in the archive"}]
        return iter_validated(lambda: _iter_layer_rows(archive, members[0]))
    except (*CORRUPT_FILE_ERRORS, sqlite3.Error) as error:
        return [{"problem": f"no intact GeoPackage archive: {error}"}]


def _read_database_image(archive: ZipFile, member: str) -> bytearray:
    image = bytearray()
    with archive.open(member) as stream:
        while chunk := stream.read(_READ_BYTES):
            image += chunk
    # SQLite cannot open a WAL-mode database from memory, so patch the header to rollback journal mode.
    image[18:20] = b"\x01\x01"
    return image


def _iter_layer_rows(archive: ZipFile, member: str) -> Iterator[dict]:
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.deserialize(_read_database_image(archive, member))
        layers = connection.execute(
            "SELECT table_name, column_name FROM gpkg_geometry_columns"
        ).fetchall()
        layer, geometry_column = layers[0]
        cursor = connection.execute(
            'SELECT rowid, * FROM "{}"'.format(str(layer).replace('"', '""'))
        )
        column_names = [column[0] for column in cursor.description[1:]]
        for rowid, *values in cursor:
            properties = dict(zip(column_names, values))
            geometry, fid = properties.pop(geometry_column), properties.pop(
                "fid", rowid
            )
            yield {
                "fid": fid if isinstance(fid, int) else rowid,
                "texts": {
                    name: None if value is None else str(value)
                    for name, value in properties.items()
                },
                "numbers": {
                    name: float(value)
                    for name, value in properties.items()
                    if isinstance(value, (int, float))
                },
                "wkb": _strip_geometry_header(geometry),
            }


def _strip_geometry_header(geometry: object) -> bytes | None:
    """Extract the WKB from a GeoPackage geometry. Return empty bytes (invalid WKB) if the header is corrupt."""
    if geometry is None:
        return None
    if (
        not isinstance(geometry, bytes)
        or len(geometry) < _HEADER_BYTES
        or not geometry.startswith(b"GP")
    ):
        return b""
    envelope_size = _ENVELOPE_BYTES.get(geometry[3] >> 1 & 0b111, len(geometry))
    return geometry[_HEADER_BYTES + envelope_size :]
