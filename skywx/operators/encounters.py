"""Pairs of airborne aircraft that came too close to each other.

Comparing all aircraft of a snapshot with each other would grow with the square
of the traffic.  Instead positions lie on the unit sphere in cubes a few times
as wide as the distance asked for, and in height bands.  One side of a pair
stays in its own cube; the other is copied to the few cubes and bands that its
reach touches.  Each pair thus meets exactly once, across the poles and the
180-degree meridian too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywx.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from skywx.operators.flights import positioned

SEPARATION_KM = 9.26  # five nautical miles
SEPARATION_M = 304.8  # a thousand feet
#: Width of a cube and of a height band in reaches: wide ones need few copies, narrow ones few comparisons.
CELL_REACHES = 4
CELL = ["snapshot_time", "cell_x", "cell_y", "cell_z", "band"]


def _reach(value: Column, reach: float) -> Column:
    """All cells that lie within reach of a value."""
    width = reach * CELL_REACHES
    return F.sequence(F.floor((value - reach) / width), F.floor((value + reach) / width))


def close_encounters(flights: DataFrame, max_km: float = SEPARATION_KM, max_m: float = SEPARATION_M) -> DataFrame:
    """One row per snapshot and pair of aircraft within ``max_km`` and ``max_m`` of each other, at their closest."""
    aloft = positioned(flights).where("icao24 IS NOT NULL AND geo_altitude IS NOT NULL AND on_ground = false")
    x, y, z = unit_vector("latitude", "longitude")
    rows = (
        aloft.select("snapshot_time", "icao24", "latitude", "longitude", F.col("geo_altitude").cast("double").alias("height"))
        .distinct()
        .withColumns({"cell_x": x, "cell_y": y, "cell_z": z, "band": F.col("height")})
    )
    # A hair more than asked for, so that rounding loses no pair on the limit.
    chord = 2 * math.sin(min(max_km / EARTH_RADIUS_KM, math.pi) / 2) * 1.000001 + 1e-9
    reaches = {"cell_x": chord, "cell_y": chord, "cell_z": chord, "band": max_m * 1.000001 + 1e-3}
    own = rows.withColumns({name: F.floor(F.col(name) / (reach * CELL_REACHES)) for name, reach in reaches.items()})
    near = rows
    for name, reach in reaches.items():
        near = near.withColumn(name, F.explode(_reach(F.col(name), reach)))
    distance = haversine_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")
    pairs = (
        own.alias("a")
        .join(near.alias("b"), CELL)
        .where(F.col("a.icao24") < F.col("b.icao24"))
        .select("snapshot_time", F.col("a.icao24").alias("icao24_a"), F.col("b.icao24").alias("icao24_b"), distance.alias("km"), F.abs(F.col("a.height") - F.col("b.height")).alias("m"))
        .where((F.col("km") <= max_km) & (F.col("m") <= max_m))
    )
    closest = F.min(F.struct(F.round("km", 9), "m", "km"))
    found = pairs.groupBy("snapshot_time", "icao24_a", "icao24_b").agg(closest.alias("closest"))
    return found.select("snapshot_time", "icao24_a", "icao24_b", F.col("closest.km").alias("distance_km"), F.col("closest.m").alias("altitude_diff_m"))
