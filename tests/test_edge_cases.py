"""Edge cases of typing, distances and the nearest-city join on small built rows.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skywx.functions.geo import haversine_km
from skywx.functions.parse import strict_bigint, strict_boolean, strict_float, strip_unicode_space
from skywx.operators import spatial
from skywx.operators.flights import silver_flights

AS_OF = 1756666800  # 2025-08-31 19:00:00 UTC


def _dist(spark, a, b):
    df = spark.createDataFrame([tuple(float(v) for v in (*a, *b))], "la double, lo double, lb double, lob double")
    return df.select(haversine_km("la", "lo", "lb", "lob").alias("d")).first()["d"]


def test_unit_and_antipodal_distances(spark):
    assert _dist(spark, (0, 0), (0, 1)) == pytest.approx(111.195, abs=1e-3)
    assert _dist(spark, (0, 0), (0, 180)) == pytest.approx(20015.087, abs=1e-3)
    assert _dist(spark, (0, 0), (2, 2)) == pytest.approx(314.475, abs=1e-3)


def test_null_coordinate_gives_null_distance(spark):
    df = spark.createDataFrame([(None, 0.0, 1.0, 1.0)], "la double, lo double, lb double, lob double")
    assert df.select(haversine_km("la", "lo", "lb", "lob").alias("d")).first()["d"] is None


def test_strict_typing(spark):
    rows = [("12",), ("1.5",), ("abc",), (" 7",), ("NaN",), ("-3",), (None,), ("true",), ("1e3",)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(
        strict_bigint("t").alias("i"), strict_float("t").alias("f"), strict_boolean("t").alias("b")
    ).collect()
    assert [r["i"] for r in got] == [12, None, None, None, None, -3, None, None, None]
    assert [r["f"] for r in got][:6] == [12.0, 1.5, None, None, None, -3.0]
    assert got[8]["f"] == 1000.0
    assert [r["b"] for r in got][6:8] == [None, True]


def test_strip_unicode_space(spark):
    df = spark.createDataFrame([("\tMelcor\r",), ("  Oslo  ",), ("   ",), ("São  Paulo",)], "line string")
    got = [r["c"] for r in df.select(strip_unicode_space("line").alias("c")).collect()]
    assert got == ["Melcor", "Oslo", "", "São  Paulo"]


STATION = (
    "city string, country string, lat double, lon double, weather string, description string, temp double, "
    "humidity bigint, wind_speed double, observed_time bigint, source_file string, timestamp_sil timestamp"
)
FILE = "weather/feed/reports_20250831_180010.json"
SNAP = 1756663200  # 18:00 UTC, the hour of FILE


def _station(spark, rows):
    full = [(c, k, la, lo, "Rain", "moderate rain", 280.0, 50, 1.0, SNAP, FILE, None) for c, k, la, lo in rows]
    return spark.createDataFrame(full, STATION)


def _state(icao, lat, lon):
    text = lambda v: None if v is None else repr(float(v))
    return [icao, "CALL1   ", "Nowhere", str(SNAP), str(SNAP), text(lon), text(lat), "1000.0", "false",
            "200.0", "90.0", "0", None, "1000.0", "0421", "false", "0"]


def _flights(spark, rows):
    states = spark.createDataFrame(
        [("flights/feed/doc.json", SNAP, None, _state(i, la, lo)) for i, la, lo in rows],
        "doc_name string, doc_time bigint, landed_at timestamp, state array<string>",
    )
    return silver_flights(states, AS_OF)


def _pairs(spark, flights, stations):
    return {
        (r["icao24"], r["city"]) for r in spatial.box_pairs(_flights(spark, flights), _station(spark, stations)).collect()
    }


def test_box_bounds_are_inclusive_and_do_not_wrap(spark):
    got = _pairs(
        spark,
        [("a", 0.0, 0.0), ("b", 0.0, 179.5), ("c", -0.5, -0.5), ("d", -1e-17, 0.0)],
        [("Corner", "X", 2.0, 2.0), ("Out", "X", 0.0, 2.01), ("West", "X", 0.0, -179.5), ("Neg", "X", 1.5, 1.5), ("Edge", "X", 2.0, 0.0)],
    )
    assert ("a", "Corner") in got and ("a", "Out") not in got
    assert ("b", "West") not in got
    assert ("c", "Neg") in got
    assert ("d", "Edge") in got


def _nearest(spark, flights, stations):
    e = spatial.enrich(_flights(spark, flights), _station(spark, stations), AS_OF)
    return {r["icao24"]: r["city"] for r in e.collect()}


def test_box_hides_a_closer_station(spark):
    assert _nearest(spark, [("a", 70.0, 0.0)], [("A", "X", 70.0, 3.0), ("B", "X", 71.5, 0.0)]) == {"a": "B"}


def test_distance_tie_goes_to_least_city(spark):
    assert _nearest(spark, [("a", 0.0, 0.0)], [("B", "X", 0.0, -1.0), ("A", "X", 0.0, 1.0)]) == {"a": "A"}


def test_unmatched_and_unpositioned_rows_are_dropped(spark):
    got = _nearest(spark, [("a", 0.0, 0.0), ("far", 40.0, 40.0), ("nopos", None, 0.0)], [("A", "X", 0.5, 0.5)])
    assert got == {"a": "A"}


def test_repeated_rows_give_one_row_per_aircraft_and_snapshot(spark):
    flights = [("ffffff", 0.0, 0.0)] * 50 + [("ffffff", 0.2, 0.2)] * 50
    e = spatial.enrich(_flights(spark, flights), _station(spark, [("A", "X", 0.25, 0.25)]), AS_OF)
    rows = e.collect()
    assert len(rows) == 1 and rows[0]["latitude"] == pytest.approx(0.2)


def test_processing_partitions_follow_the_run_date(spark):
    e = spatial.enrich(_flights(spark, [("a", 0.0, 0.0)]), _station(spark, [("A", "X", 0.5, 0.5)]), AS_OF).first()
    assert (str(e["processing_date"]), e["year"], e["month"], e["rank"]) == ("2025-08-31", 2025, 8, 1)


def _nearest_anywhere(spark, flights, stations):
    from skywx.operators.nearest_any import nearest_station_any_distance

    rows = nearest_station_any_distance(_flights(spark, flights), _station(spark, stations)).collect()
    return {r["icao24"]: (r["city"], round(r["distance_km"], 3)) for r in rows}


def _brute_nearest(flight, stations):
    import math

    def dist(a, b):
        p1, p2 = math.radians(a[0]), math.radians(b[0])
        x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, x)))

    return min(stations, key=lambda s: dist(flight, (s[2], s[3])))[0]


def test_unbounded_nearest_wraps_and_reaches_far_cities(spark):
    flights = [("wrap", 0.0, 179.5), ("far", -60.0, -100.0), ("pole", 89.9, 10.0), ("south", -89.0, 0.0)]
    stations = [("East", "X", 0.0, -179.5), ("North", "X", 60.0, 120.0), ("Mid", "X", 10.0, 10.0)]
    got = _nearest_anywhere(spark, flights, stations)
    assert got["wrap"] == ("East", 111.195)
    for icao, lat, lon in flights:
        assert got[icao][0] == _brute_nearest((lat, lon), stations)


def test_unbounded_nearest_is_never_farther_than_the_box_match(spark):
    flights = [(f"a{i}", -5.0 + i * 0.7, 3.0 - i * 0.4) for i in range(15)]
    stations = [("A", "X", 0.0, 0.0), ("B", "Y", -3.0, 1.0), ("C", "X", 4.0, -2.0), ("D", "Z", 40.0, 40.0)]
    anywhere = _nearest_anywhere(spark, flights, stations)
    boxed = spatial.enrich(_flights(spark, flights), _station(spark, stations), AS_OF).collect()
    for r in boxed:
        assert anywhere[r["icao24"]][1] <= round(r["distance_km"], 3) + 1e-9
