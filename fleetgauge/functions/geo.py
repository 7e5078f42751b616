"""Well-known-text points without a geometry library."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A plain decimal number: optional minus sign, digits, optional fraction.
_NUMBER = r"(-?[0-9]+(?:\.[0-9]+)?)"
POINT_PATTERN = rf"^POINT \({_NUMBER} {_NUMBER}\)$"


def point_coordinates(wkt: str | Column) -> tuple[Column, Column]:
    """``(longitude, latitude)`` of ``POINT (lon lat)`` text, NULL otherwise.

    ``POINT EMPTY``, a missing coordinate, ``nan`` or any other shape gives
    NULL for both, never an error.
    """
    c = wkt if isinstance(wkt, Column) else F.col(wkt)
    ok = c.rlike(POINT_PATTERN)
    lon = F.when(ok, F.regexp_extract(c, POINT_PATTERN, 1).try_cast("double"))
    lat = F.when(ok, F.regexp_extract(c, POINT_PATTERN, 2).try_cast("double"))
    return lon, lat


def point_struct(lon: Column, lat: Column) -> Column:
    """A ``struct<longitude, latitude>`` point, NULL when either is NULL."""
    return F.when(lon.isNotNull() & lat.isNotNull(),
                  F.struct(lon.alias("longitude"), lat.alias("latitude")))
