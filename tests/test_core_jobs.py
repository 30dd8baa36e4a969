"""The silver, enrichment and gold jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_frame
from skywx import duckdb_sql as q
from skywx import jobs

FLIGHT_COLS = [
    "icao24", "callsign", "origin_country", "time_position", "last_contact", "longitude", "latitude",
    "baro_altitude", "on_ground", "velocity", "true_track", "vertical_rate", "sensors", "geo_altitude",
    "squawk", "spi", "position_source", "snapshot_time", "source_doc", "processed_timestamp", "year",
    "month", "day",
]

CASES = [
    ("silver_flight_rows", q.SILVER_FLIGHTS, FLIGHT_COLS),
    ("box_join_pairs", q.BOX_PAIRS,
     ["icao24", "snapshot_time", "latitude", "longitude", "city", "country", "lat", "lon", "source_file", "distance_km"]),
    ("silver_enrich_per_snapshot", q.ENRICHED_PER_SNAPSHOT,
     ["icao24", "snapshot_time", "latitude", "longitude", "city", "country", "lat", "lon", "weather", "description",
      "temp", "humidity", "wind_speed", "observed_time", "source_file", "distance_km", "processing_date"]),
    ("silver_enrich_per_aircraft", q.ENRICHED_PER_AIRCRAFT,
     ["icao24", "snapshot_time", "latitude", "longitude", "city", "country", "lat", "lon", "weather", "description",
      "distance_km"]),
    ("gold_storm_impact", q.STORM_IMPACT, ["date", "country", "city", "count", "flights_in_storm"]),
    ("storm_hotspots", q.STORM_HOTSPOTS, ["normal_date", "country", "city", "total_flights", "storm"]),
    ("gold_flight_weather", q.FLIGHT_WEATHER,
     ["icao24", "snapshot_time", "origin_country", "time_position", "latitude", "longitude", "geo_altitude",
      "velocity", "weather_nearest_city", "weather", "description", "temp", "humidity", "wind_speed",
      "distance_km", "timestamp_ist"]),
    ("gold_city_weather_history", q.CITY_HISTORY,
     ["country", "city", "lat", "lon", "average_temp", "max_wind", "average_humidity"]),
    ("unmatched_aircraft", q.UNMATCHED,
     ["icao24", "snapshot_time", "source_doc", "latitude", "longitude", "on_ground"]),
    ("rank_candidate_stations", q.RANK_CANDIDATES,
     ["icao24", "snapshot_time", "rank", "latitude", "longitude", "city", "country", "weather", "distance_km"]),
    ("nearest_k_stations", q.NEAREST_K,
     ["icao24", "snapshot_time", "rank", "city", "country", "lat", "lon", "weather", "distance_km"]),
    ("nearest_station_unbounded", q.NEAREST_UNBOUNDED,
     ["icao24", "snapshot_time", "latitude", "longitude", "city", "country", "lat", "lon", "distance_km"]),
]


@pytest.mark.parametrize("name,sql,cols", CASES, ids=[c[0] for c in CASES])
def test_core_job_matches_sql_sf001(spark, sf001, name, sql, cols):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duckdb_frame(sf001, sql), cols)


@pytest.mark.parametrize("name,sql,cols", CASES, ids=[c[0] for c in CASES])
def test_core_job_matches_sql_odd_rows(spark, odd, name, sql, cols):
    assert_same_rows(getattr(jobs, name)(spark, odd), duckdb_frame(odd, sql), cols)
