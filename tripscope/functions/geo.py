"""Distances and grid keys as native Column expressions.

Coordinates are always passed by name: trips and centres carry (lon, lat),
restaurants and requests (lat, lon).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripscope.config import EARTH_RADIUS_KM

KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance: 2R * atan2(sqrt(a), sqrt(1 - a)).

    ``a`` is clamped to 1 with ``when`` (not ``least``) so a missing
    coordinate stays NULL.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(1.0 - a))


def manhattan_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM,
                 scale_lon: bool = True) -> Column:
    """Grid distance: R * (|dlat| + |dlon| * cos(mean latitude)), angles in radians.

    ``scale_lon=False`` gives the legacy form without the cosine factor.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlon = F.abs(F.radians(_col(lon2)) - F.radians(_col(lon1)))
    if scale_lon:
        dlon = dlon * F.cos((p1 + p2) / 2)
    return F.lit(radius_km) * (F.abs(p2 - p1) + dlon)


def grid_cell(value: str | Column, cell_deg: float) -> Column:
    """Cell index floor(value / cell) in double precision, as bigint."""
    return F.floor(_col(value) / F.lit(float(cell_deg))).cast("bigint")


def radius_in_degrees(radius_km: str | Column | float) -> Column:
    """Angular radius in degrees of a great-circle distance."""
    r = F.lit(radius_km) if isinstance(radius_km, (int, float)) else _col(radius_km)
    return r / F.lit(KM_PER_DEGREE)


def lon_half_width(lat: str | Column, delta_deg: Column) -> Column:
    """Largest longitude offset of any point within ``delta_deg`` of a point at ``lat``.

    For a spherical cap of angular radius d around latitude p the bound is
    asin(sin d / cos p); when the cap reaches a pole every longitude is in range.
    """
    p = F.radians(_col(lat))
    d = F.radians(delta_deg)
    ratio = F.sin(d) / F.cos(p)
    return F.when((F.abs(_col(lat)) + delta_deg >= 89.999) | (ratio >= 1.0), F.lit(180.0)).otherwise(
        F.degrees(F.asin(ratio))
    )
