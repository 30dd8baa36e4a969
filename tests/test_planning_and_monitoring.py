"""Storm warnings, new weather cities, trends and feed health on small rows with known results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skywx import jobs, report_jobs
from skywx.functions.parse import resolve_types
from skywx.operators import city_plan, run_health, trends

HOUR = 1761912000  # 2025-10-31 12:00 UTC
WEATHER = "country string, city string, lat double, lon double, temp double, description string, source_file string"


def file_at(hours: int) -> str:
    return f"weather/feed/{dt.datetime.fromtimestamp(HOUR + 3600 * hours, dt.timezone.utc):%Y%m%d_%H%M%S}.json"


def plan_by_hand(positions, k: int):
    """Tries every place for every position."""
    open_, chosen = set(positions), []
    while len(chosen) < k:
        gains = {}
        for position in open_:
            for lat in range(-90, 91):
                if abs(lat - position[2]) <= 2:
                    for lon in range(-180, 180):
                        if abs(lon - position[3]) <= 2:
                            gains.setdefault((lat, lon), set()).add(position)
        if not gains:
            break
        place = min(gains, key=lambda at: (-len(gains[at]), at))
        open_ -= gains[place]
        chosen.append((len(chosen) + 1, *place, len(gains[place]), len(open_)))
    return chosen


def test_new_cities_go_where_most_positions_lack_weather(spark, sf0001):
    rows = jobs.unmatched_aircraft(spark, sf0001).select("icao24", "snapshot_time", "latitude", "longitude")
    edges = [("a", 1, 90.0, 179.5), ("a", 1, 90.0, 179.5), (None, 1, -90.0, -180.0), ("b", 2, 12.0, 13.0), ("b", 2, 99.0, 0.0), ("c", 3, 10.0, 13.0)]
    for given in (rows, spark.createDataFrame(edges, rows.schema)):
        found = [tuple(row) for row in city_plan.weather_city_plan(given, 12).collect()]
        assert found == plan_by_hand({tuple(row) for row in given.collect()}, 12) and found
    assert city_plan.weather_city_plan(rows.limit(0)).count() == 0


def test_a_city_that_reports_at_times_does_not_bend_the_trend(spark):
    rows = [("A", "cold", 1.0, 1.0, 270.0 + hour / 24, "", file_at(hour)) for hour in range(48)]
    rows += [("A", "hot", 2.0, 2.0, 300.0 + hour / 24, "", file_at(hour)) for hour in (40, 44)]
    rows += [("", "once", 2.0, 2.0, 280.0, "", file_at(1)), (None, "null", 2.0, 2.0, None, "", file_at(1))]
    found = {row.country: row for row in trends.country_temperature_trends(spark.createDataFrame(rows, WEATHER)).collect()}
    assert set(found) == {"A", ""} and found["A"].cities == 2
    assert found["A"].trend_per_day == pytest.approx(1.0) and found[""].trend_per_day is None


def test_hours_without_data_raise_every_alert(spark, sf0001):
    good = ["1"] * 8 + ["true"] + ["1"] * 6 + ["true", "1"]
    landed = dt.datetime.fromtimestamp(HOUR + 60, dt.timezone.utc)
    states = spark.createDataFrame([("f/a/1", HOUR, landed, good)] * 2, "doc_name string, doc_time long, landed_at timestamp, state array<string>")
    responses = spark.createDataFrame([(1, file_at(3), "a", '{"name": "a"}')], "request_id long, run_name string, requested_city string, payload string")
    found = run_health.hourly_run_health(states, responses).orderBy("hour_start").collect()
    assert [(row.documents, row.good_states, row.responses) for row in found] == [(1, 2, 0), (0, 0, 0), (0, 0, 0), (0, 0, 1)]
    assert [(row.late, row.flights_failing, row.weather_failing) for row in found] == [(False, False, True), (True,) * 3, (True,) * 3, (True, True, False)]
    folder = f"{jobs.new_work_dir(spark, 'health-test')}"
    report = report_jobs.hourly_run_health(spark, sf0001, folder)
    assert spark.read.parquet(f"{folder}/alerts").count() == report.where(F.expr("late OR flights_failing OR weather_failing")).count()


def test_nested_text_gets_the_listed_types(spark):
    schema = "id int, `a b` struct<x:string,y:string,deep:struct<z:string>>, list array<struct<n:string,t:string>>, scores array<string>"
    rows = [(1, ("5", "7", ("1.5",)), [("3", "x"), ("n/a", None)], ["1", " 2"]), (2, None, None, None), (3, (None, None, None), [None], [])]
    found = resolve_types(spark.createDataFrame(rows, schema), {"a b.x": "double", "a b.deep.z": "double", "list.n": "int", "scores": "int", "id": "bigint"})
    assert found.schema.simpleString() == (
        "struct<id:bigint,a b:struct<x:double,y:string,deep:struct<z:double>>,list:array<struct<n:int,t:string>>,scores:array<int>>"
    )
    assert [tuple(row) for row in found.collect()] == [(1, (5.0, "7", (1.5,)), [(3, "x"), (None, None)], [1, None]), (2, None, None, None), (3, (None, None, None), [None], [])]
    with pytest.raises(ValueError):
        resolve_types(found, {"a b.missing": "int"})
