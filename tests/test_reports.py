"""Reports against their DuckDB statements, on regular and odd-row tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_frame
from skywx import duckdb_sql as q
from skywx import report_jobs as R

CASES = {
    "aircraft_per_country_snapshot": q.AIRCRAFT_PER_COUNTRY_SNAPSHOT,
    "aircraft_density_grid": q.AIRCRAFT_DENSITY_GRID,
    "repeated_addresses_per_snapshot": q.REPEATED_ADDRESSES,
    "stale_positions": q.STALE_POSITIONS,
    "position_latency_per_snapshot": q.POSITION_LATENCY,
    "frequent_addresses": q.FREQUENT_ADDRESSES,
    "aircraft_track_distance": q.AIRCRAFT_TRACK_DISTANCE,
    "flight_slot_quality": q.FLIGHT_SLOT_QUALITY,
    "late_documents": q.LATE_DOCUMENTS,
    "city_weather_extremes": q.CITY_WEATHER_EXTREMES,
    "city_weather_daily": q.CITY_WEATHER_DAILY,
    "storm_hours_per_city": q.STORM_HOURS_PER_CITY,
    "condition_transitions": q.CONDITION_TRANSITIONS,
    "condition_mix_per_run": q.CONDITION_MIX,
    "shared_city_names": q.SHARED_CITY_NAMES,
    "stale_observations": q.STALE_OBSERVATIONS,
    "weather_report_quality": q.WEATHER_REPORT_QUALITY,
    "location_list": q.LOCATION_LIST,
    "response_routing": q.RESPONSE_ROUTING,
    "weather_fetch_landing": q.WEATHER_FETCH_LANDING,
    "location_failures": q.LOCATION_FAILURES,
    "location_coverage_per_run": q.LOCATION_COVERAGE,
    "distinct_aircraft_per_city_day": q.DISTINCT_AIRCRAFT_PER_CITY_DAY,
    "storm_exposure_per_aircraft": q.STORM_EXPOSURE_PER_AIRCRAFT,
    "hourly_storm_share": q.HOURLY_STORM_SHARE,
    "airborne_storm_exposure": q.AIRBORNE_STORM_EXPOSURE,
    "aircraft_storm_entries": q.AIRCRAFT_STORM_ENTRIES,
    "close_encounters": q.CLOSE_ENCOUNTERS,
    "flight_efficiency": q.FLIGHT_EFFICIENCY,
    "route_storm_impact": q.ROUTE_STORM_IMPACT,
    "city_traffic_weather": q.CITY_TRAFFIC_WEATHER,
    "country_temperature_trends": q.COUNTRY_TEMPERATURE_TRENDS,
    "hourly_run_health": q.HOURLY_RUN_HEALTH,
    "storm_ahead_warnings": q.STORM_AHEAD_WARNINGS,
}


@pytest.mark.parametrize("name", list(CASES))
def test_report_matches_sql(spark, sf001, name):
    got = getattr(R, name)(spark, sf001)
    assert_same_rows(got, duckdb_frame(sf001, CASES[name]), got.columns)


@pytest.mark.parametrize("name", list(CASES))
def test_report_matches_sql_odd_rows(spark, odd, name):
    got = getattr(R, name)(spark, odd)
    assert_same_rows(got, duckdb_frame(odd, CASES[name]), got.columns)
