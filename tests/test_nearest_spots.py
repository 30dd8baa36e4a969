"""The search for the nearest stations against the list of all pairs in the box.  All rows are made up for the test."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from skywx.functions.geo import haversine_km
from skywx.operators import spatial
from skywx.operators.nearest_spots import nearest_in_tiles
from test_edge_cases import _flights, _station

KEYS = ("icao24", "snapshot_time")


def _around(rng: random.Random, lat: float, lon: float, spread: float) -> tuple[float, float]:
    return round(rng.gauss(lat, spread), 3), round(rng.gauss(lon, spread), 3)


@pytest.fixture(scope="module")
def busy(spark):
    """Positions and stations around a busy place, a pole, the antimeridian and tile borders; some stations share a place."""
    rng = random.Random(5)
    places = [(31.0, 121.0, 0.7), (88.5, 10.0, 1.5), (0.0, 179.5, 0.8), (8.0, 16.0, 1.5)]
    flights = [(f"a{i}", *_around(rng, *places[i % 4])) for i in range(1200)]
    stations = [(f"S{i}", "X", *_around(rng, *places[i % 4])) for i in range(400)]
    stations += [(f"T{i}", "X", *stations[i][2:]) for i in range(0, 400, 10)]
    return _flights(spark, flights), _station(spark, stations)


@pytest.mark.parametrize("k", [1, 3])
def test_nearest_pairs_rank_like_all_pairs(busy, k):
    columns = ["icao24", "rank", "city", F.round("distance_km", 9)]
    found = spatial.rank_candidates(spatial.nearest_pairs(*busy, k), KEYS, k).select(*columns)
    every = spatial.rank_candidates(spatial.box_pairs(*busy), KEYS, k).select(*columns)
    assert sorted(found.collect()) == sorted(every.collect())


def test_nearest_pairs_do_not_grow_with_the_stations_in_the_box(busy):
    flights, weather = busy
    assert spatial.box_pairs(flights, weather).count() > 30 * flights.count()
    assert spatial.nearest_pairs(flights, weather).count() < 1.5 * flights.count()


@pytest.mark.parametrize("k", [1, 3])
def test_places_reported_many_times_do_not_repeat_positions(busy, k):
    flights, weather = busy
    often = weather.crossJoin(weather.sparkSession.range(20).select("id"))
    often = often.withColumn("city", F.concat_ws("-", "city", F.lpad("id", 2, "0"))).drop("id")
    pairs = spatial.nearest_pairs(flights, often, k)
    assert pairs.count() < 1.5 * k * k * flights.count()
    columns = ["icao24", "rank", "city", F.round("distance_km", 9)]
    every = spatial.rank_candidates(spatial.box_pairs(flights, often), KEYS, k).select(*columns)
    assert sorted(spatial.rank_candidates(pairs, KEYS, k).select(*columns).collect()) == sorted(every.collect())


def test_one_tile_without_a_box_gives_the_nearest_station_alone(busy):
    flights, weather = busy
    positions = flights.where("abs(latitude) < 80").select(F.lit(0).cast("long").alias("station_hour"), "latitude", "longitude").distinct()
    stations = weather.select(F.lit(0).cast("long").alias("station_hour"), "lat", "lon").distinct()
    found = nearest_in_tiles(positions, stations, ["station_hour"], math.inf)
    pairs = positions.join(stations, "station_hour").withColumn("km", haversine_km("latitude", "longitude", "lat", "lon"))
    nearest = pairs.groupBy("latitude", "longitude").agg(F.min_by(F.struct("lat", "lon"), "km").alias("spot")).select("latitude", "longitude", "spot.*")
    assert sorted(found.drop("station_hour").collect()) == sorted(nearest.collect())
