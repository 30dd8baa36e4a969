"""Great-circle geometry as native Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for all distances, in kilometres.
EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _double(c) -> Column:
    return _col(c).cast("double")


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in km between two points given in decimal degrees.

    Inputs are widened to double first (aircraft positions are stored as float).
    The haversine term is clamped to 1 so rounding can never push ``asin`` to NaN
    (antipodal points give half the circumference); a null input gives null.
    """
    phi1 = F.radians(_double(lat1))
    phi2 = F.radians(_double(lat2))
    dphi = phi2 - phi1
    dlmb = F.radians(_double(lon2)) - F.radians(_double(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def in_box(lat1, lon1, lat2, lon2, degrees: float = 2.0) -> Column:
    """True when the two points lie within ``degrees`` on both axes (bounds
    inclusive, compared in double, no wrap at the antimeridian)."""
    return (F.abs(_double(lat2) - _double(lat1)) <= degrees) & (
        F.abs(_double(lon2) - _double(lon1)) <= degrees
    )


def grid_cell(value, cell_degrees: float) -> Column:
    """Integer cell index ``floor(value / cell_degrees)`` of a coordinate."""
    return F.floor(_double(value) / F.lit(cell_degrees)).cast("long")


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """(x, y, z) of a point on the unit sphere; chord length between two such
    vectors is monotone in great-circle distance, and it wraps at 180 degrees."""
    phi = F.radians(_double(lat))
    lmb = F.radians(_double(lon))
    return F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)


def chord_to_km(chord: float) -> float:
    """Great-circle distance in km for a chord length on the unit sphere."""
    if chord >= 2.0:
        return math.pi * EARTH_RADIUS_KM
    return 2.0 * math.asin(chord / 2.0) * EARTH_RADIUS_KM
