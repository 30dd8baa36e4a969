"""Where the nearest stations of each position stand, without listing every pair in the box.

Around a busy place a box holds thousands of positions and hundreds of stations, so their pairs
grow with the product of both.  Positions and stations are therefore dealt to tiles of one hour,
each station also to the tiles that its box reaches.  A task sees one tile at a time.  It takes
the tile's positions in small groups of neighbours and compares them only with the stations that
can be nearest to one of the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywx.functions.geo import grid_cell

TILE_DEGREES = 8.0
TILE = ["station_hour", "_tile_lat", "_tile_lon"]
SPOT_SCHEMA = "station_hour long, latitude float, longitude float, lat double, lon double"

NEIGHBOURS = 256
STRIP_DEGREES = 0.5
MOST_DISTANCES = 500_000
#: Chords closer than this (0.06 mm) may be equal distances; the caller compares those exactly.
SAME_CHORD = 1e-11


def nearest_spots(positions: DataFrame, stations: DataFrame, degrees: float, k: int = 1) -> DataFrame:
    """The coordinates (lat, lon) of the ``k`` nearest stations within ``degrees`` on both axes.

    ``positions``: station_hour, latitude, longitude; ``stations``: station_hour, lat, lon.  Repeats
    count once on both sides.  Further stations at the same distance as the last one are returned too.
    """
    p = positions.select("station_hour", "latitude", "longitude", *_tile_of("latitude", "longitude"))
    reach = degrees * 1.000001
    s = (
        stations.select("station_hour", "lat", "lon")
        .withColumn("_tile_lat", _tiles_within("lat", reach))
        .withColumn("_tile_lon", _tiles_within("lon", reach))
    )
    return nearest_in_tiles(p, s, TILE, degrees, k)


def nearest_in_tiles(positions: DataFrame, stations: DataFrame, tile: list[str], degrees: float, k: int = 1) -> DataFrame:
    """:func:`nearest_spots` among the stations that share a position's ``tile`` columns; ``degrees`` may be infinite."""

    def search(tile_positions: pa.Table, tile_stations: pa.Table) -> pa.Table:
        spot = [tile_positions[name].to_numpy().astype("float64") for name in ("latitude", "longitude")]
        station = [tile_stations[name].to_numpy() for name in ("lat", "lon")]
        pairs = list(_nearest_pairs(np.array(spot), np.array(station), degrees, k))
        at, to = np.concatenate(pairs, axis=1) if pairs else np.empty((2, 0), "int64")
        found = tile_positions.select(["station_hour", "latitude", "longitude"]).take(pa.array(at))
        return found.append_column("lat", pa.array(station[0][to])).append_column("lon", pa.array(station[1][to]))

    # Dealt by tile first, so that repeats are dropped where the tile is searched.
    by_tile = [df.repartition(*tile).distinct().groupBy(*tile) for df in (positions, stations)]
    return by_tile[0].cogroup(by_tile[1]).applyInArrow(search, SPOT_SCHEMA)


def _tile_of(lat: str, lon: str) -> list[Column]:
    return [grid_cell(lat, TILE_DEGREES).alias("_tile_lat"), grid_cell(lon, TILE_DEGREES).alias("_tile_lon")]


def _tiles_within(axis: str, reach: float) -> Column:
    return F.explode(F.sequence(grid_cell(F.col(axis) - reach, TILE_DEGREES), grid_cell(F.col(axis) + reach, TILE_DEGREES)))


def _on_sphere(points: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(points)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def _nearest_pairs(spots: np.ndarray, stations: np.ndarray, degrees: float, k: int) -> Iterator[np.ndarray]:
    """Index pairs (position, station) of the ``k`` nearest stations in the box of each position.

    Both arrays hold a row of latitudes and a row of longitudes.
    """
    if not stations.shape[1]:
        return
    spot_at, station_at = _on_sphere(spots), _on_sphere(stations)
    order = np.lexsort((spots[1], np.floor(spots[0] / STRIP_DEGREES)))
    order = order[np.isfinite(spots[:, order]).all(axis=0)]
    for start in range(0, order.size, NEIGHBOURS):
        group = order[start : start + NEIGHBOURS]
        near = _possible_stations(spots[:, group], spot_at[group], stations, station_at, degrees, k)
        if not near.size:
            continue
        for rows in np.array_split(group, 1 + group.size * near.size // MOST_DISTANCES):
            apart = np.sqrt(sum((spot_at[rows, None, i] - station_at[None, near, i]) ** 2 for i in range(3)))
            boxed = (np.abs(stations[:, None, near] - spots[:, rows, None]) <= degrees).all(axis=0)
            apart = np.where(boxed, apart, np.inf)
            last = min(k, near.size) - 1
            limit = np.partition(apart, last, axis=1)[:, last, None]
            at, to = np.nonzero(boxed & (apart <= limit + SAME_CHORD))
            yield np.stack([rows[at], near[to]])


def _possible_stations(spots, spot_at, stations, station_at, degrees, k) -> np.ndarray:
    """Stations that may be among the ``k`` nearest in the box of some position of a group."""
    low, high = spots.min(axis=1)[:, None], spots.max(axis=1)[:, None]
    near = np.flatnonzero(((stations >= low - degrees * 1.000001) & (stations <= high + degrees * 1.000001)).all(axis=0))
    middle = spot_at.mean(axis=0)
    radius = np.sqrt(((spot_at - middle) ** 2).sum(axis=1)).max()
    away = np.sqrt(((station_at[near] - middle) ** 2).sum(axis=1))
    # Stations in the box of every position: the k-th of them limits how far any k-th nearest can be.
    shared = ((np.abs(stations[:, near] - low) <= degrees) & (np.abs(stations[:, near] - high) <= degrees)).all(axis=0)
    if shared.sum() < k:
        return near
    limit = np.partition(away[shared], k - 1)[k - 1] + 2 * radius
    return near[away <= limit + SAME_CHORD]
