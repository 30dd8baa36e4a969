"""Exact nearest station with no search box (wraps across the antimeridian and poles).

Comparing every position with every station of its hour would be a cross
product.  Instead positions and stations are placed on the unit sphere, where
great-circle order equals straight-line (chord) order, and searched level by
level on 3-D grids of cubes, with growing reach:

* each station is copied to the cubes within the level's reach of it; a position is
  compared with the stations of its cube, so it sees every station within reach;
* a best candidate closer than the reach is the true nearest and the position is
  settled; the others go on to the next, farther level;
* positions that no level settles lie far from every station.  For these the
  occupied cubes of positions and stations are compared first: a cube of
  stations is kept only if its nearest corner may be closer than the farthest
  corner of some other one.  The stations of the kept cubes hold the nearest.

Each level's settled answers are checkpointed to cut the lineage, and the
search stops once no position is pending; most positions settle at the first level.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywx.functions.geo import chord_to_km, haversine_km, unit_vector
from skywx.operators.flights import positioned
from skywx.operators.nearest_spots import nearest_in_tiles
from skywx.session import checkpoint_root
from skywx.operators.ranking import materialized, top_per_group
from skywx.operators.spatial import HourMap, first_at_spot, nearest_order, stations_of
from skywx.operators.weather import with_run_hour

# Reach of each level in unit-sphere chord units, nearest first, and the cubes' edge length in reaches.
LEVELS = (0.05, 0.25)
CUBE_REACHES = 4
# Cube edge lengths for positions and stations that are far apart.
FAR_POSITIONS, FAR_STATIONS = 0.1, 0.25
POSITION_KEYS = ["station_hour", "latitude", "longitude"]
CUBE = ["station_hour", "_cx", "_cy", "_cz"]
_MARGIN_KM = 1e-6


def _cube(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def _with_xyz(df: DataFrame, lat: str, lon: str) -> DataFrame:
    x, y, z = unit_vector(lat, lon)
    return df.withColumn("_x", x).withColumn("_y", y).withColumn("_z", z)


def _best_at_level(positions: DataFrame, stations: DataFrame, reach: float) -> DataFrame:
    size, margin = CUBE_REACHES * reach, reach * 1.000001
    p, s = positions, stations.select("station_hour", "lat", "lon", "_x", "_y", "_z")
    for axis, cube in zip(("_x", "_y", "_z"), CUBE[1:]):
        p = p.withColumn(cube, _cube(F.col(axis), size))
        s = s.withColumn(cube, F.explode(F.sequence(_cube(F.col(axis) - margin, size), _cube(F.col(axis) + margin, size))))
    spots = nearest_in_tiles(p.drop("_x", "_y", "_z"), s.drop("_x", "_y", "_z"), CUBE, math.inf)
    pairs = spots.join(stations.drop("_x", "_y", "_z"), ["station_hour", "lat", "lon"]).withColumn(
        "distance_km", haversine_km("latitude", "longitude", "lat", "lon")
    )
    best = top_per_group(pairs, POSITION_KEYS, nearest_order(), 1)
    return best.withColumn("_settled", F.col("distance_km") < F.lit(chord_to_km(reach) - _MARGIN_KM))


def _in_cubes(df: DataFrame, size: float, name: str) -> DataFrame:
    return df.withColumn(name, F.struct(*[_cube(F.col(axis), size).alias(axis) for axis in ("_x", "_y", "_z")]))


def _best_far(positions: DataFrame, stations: DataFrame) -> DataFrame:
    """The nearest station of positions that may be any distance away."""
    p = _in_cubes(positions, FAR_POSITIONS, "_near_cube")
    s = _in_cubes(stations, FAR_STATIONS, "_far_cube")
    cubes = p.select("station_hour", "_near_cube").distinct().join(s.select("station_hour", "_far_cube").distinct(), "station_hour")
    least = most = F.lit(0.0)
    reach = (FAR_POSITIONS + FAR_STATIONS) / 2
    for axis in ("_x", "_y", "_z"):
        apart = F.abs((F.col(f"_near_cube.{axis}") + 0.5) * FAR_POSITIONS - (F.col(f"_far_cube.{axis}") + 0.5) * FAR_STATIONS)
        least = least + F.pow(F.greatest(apart - reach, F.lit(0.0)), F.lit(2.0))
        most = most + F.pow(apart + reach, F.lit(2.0))
    bounds = cubes.withColumn("_least", least).withColumn("_most", most)
    nearest = bounds.groupBy("station_hour", "_near_cube").agg(F.min("_most").alias("_bound"))
    kept = bounds.join(nearest, ["station_hour", "_near_cube"]).where(F.col("_least") <= F.col("_bound") + 1e-9)
    pairs = (
        p.join(kept.select("station_hour", "_near_cube", "_far_cube"), ["station_hour", "_near_cube"])
        .join(s.drop("_x", "_y", "_z"), ["station_hour", "_far_cube"])
        .withColumn("distance_km", haversine_km("latitude", "longitude", "lat", "lon"))
    )
    return top_per_group(pairs, POSITION_KEYS, nearest_order(), 1).drop("_near_cube", "_far_cube", "_x", "_y", "_z")


def nearest_station_any_distance(flights: DataFrame, weather: DataFrame, levels=LEVELS) -> DataFrame:
    """Nearest station of the flight's weather hour for every positioned flight
    row group (icao24, snapshot_time), over all stations of that hour."""
    checkpoint_root(flights.sparkSession)
    stations = stations_of(weather)
    hours = HourMap(with_run_hour(weather))
    f = hours.attach(positioned(flights))
    positions = _with_xyz(materialized(f.select(*POSITION_KEYS).distinct()), "latitude", "longitude")
    st = _with_xyz(first_at_spot(hours.used_stations(stations), 1), "lat", "lon").select(
        "station_hour", "city", "country", "lat", "lon", "weather", "timestamp_sil", "_x", "_y", "_z"
    )
    pending = positions.checkpoint(eager=True)
    settled = []
    for reach in levels:
        best = _best_at_level(pending, st, reach).checkpoint(eager=True)
        done = best.where(F.col("_settled"))
        settled.append(done.drop("_settled"))
        pending = pending.join(done.select(*POSITION_KEYS), POSITION_KEYS, "left_anti")
        if pending.isEmpty():
            break
    else:
        settled.append(_best_far(pending, st))
    per_position = settled[0]
    for more in settled[1:]:
        per_position = per_position.unionByName(more)
    rows = f.select("icao24", "snapshot_time", *POSITION_KEYS).distinct().join(per_position, POSITION_KEYS)
    best_rows = top_per_group(rows, ["icao24", "snapshot_time"], nearest_order(), 1)
    return best_rows.select("icao24", "snapshot_time", "latitude", "longitude", "city", "country", "lat", "lon", "distance_km")
