"""Layers keep every row and text, gold tables are replaced by name, and the layers add up."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from skywx import jobs, report_jobs
from skywx.operators import flight_stats, gold
from skywx.plans import incremental, layers
from skywx.sources import landed


def folder() -> str:
    return tempfile.mkdtemp(prefix="skywx-tables-")


def test_text_folders_keep_empty_text_null_and_digits(spark):
    rows = {("", 1), (None, 2), ("=", 3), ("NA", 4), ("12", 5), ("=x", 6)}
    path = f"{folder()}/layer"
    layers.append_layer(spark.createDataFrame(list(rows), "country string, n int"), path, ["country"])
    assert {(row.country, row.n) for row in layers.read_layer(spark, path).collect()} == rows


def test_layer_without_rows_reads_as_empty(spark):
    path = f"{folder()}/layer"
    layers.overwrite_partitions(spark.createDataFrame([], "year int, name string"), path, ["year"])
    found = layers.read_layer(spark, path)
    assert found.count() == 0 and set(found.columns) == {"year", "name"}


def test_early_run_instant_drops_no_row(spark, sf0001):
    early = dt.datetime(2025, 10, 30)
    states = landed.read_state_rows(spark, sf0001).where(F.col("state").isNotNull()).count()
    assert jobs.silver_flights_ingest(spark, sf0001, as_of=early).count() == states
    assert jobs.silver_weather_ingest(spark, sf0001, as_of=early).count() == jobs.silver_weather_ingest(spark, sf0001).count()


def test_a_run_reads_only_what_landed_since_the_last_one(spark, sf0001):
    states, root = landed.read_state_rows(spark, sf0001), folder()
    last = jobs.flight_run_instant(spark, sf0001)
    incremental.ingest_flights(states, f"{root}/s", f"{root}/p", last - 7200)
    log = incremental.ProgressLog(spark, f"{root}/p")
    assert log.last_before(last) == last - 7200 and log.last_before(last - 7200) is None
    new = states.where(incremental.landed_since(F.col("landed_at"), last - 7200, last))
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(landed_at" in plan and 0 < new.count() < states.count()


def test_landed_responses_come_back_whole(spark, sf0001):
    found = report_jobs.weather_fetch_to_silver(spark, sf0001)
    outcomes = report_jobs.weather_stats.response_outcomes(landed.read_weather_responses(spark, sf0001)).where("outcome = 'ok'")
    path = f"{folder()}/landing"
    landed.land_payloads(outcomes.unionByName(outcomes.limit(1).withColumn("payload", F.lit('{\n "name": "A",\n "main": "oops"}'))), path)
    back = landed.read_landed_payloads(spark, path)
    assert back.count() == outcomes.count() + 1
    assert back.where("name = 'A' AND main = 'oops'").count() == 1
    assert found.groupBy("source_file", "city", "country", "weather").count().where("count > 1").count() == 0


def test_overtaken_documents_counted_by_hand(spark):
    hour = 3600
    rows = [  # document, snapshot and landing in seconds
        ("f/a/1.json", 0 * hour, 5 * hour + 60),
        ("f/a/2.json", 1 * hour, 1 * hour + 5),
        ("f/a/3.json", 2 * hour, 5 * hour + 30),
        ("f/a/4.json", 100, 5 * hour + 50),
        ("f/b/5.json", 9 * hour, 10),
    ]
    states = spark.createDataFrame([(n, t, dt.datetime.fromtimestamp(at, dt.timezone.utc), None) for n, t, at in rows for _ in range(2)], "doc_name string, doc_time long, landed_at timestamp, state array<string>")
    found = {row.doc_name: (row.delay_seconds, row.overtaken_by) for row in flight_stats.late_documents(states).collect()}
    assert found == {"f/a/1.json": (5 * hour + 60, 3), "f/a/4.json": (5 * hour - 50, 2), }


def test_storm_systems_cover_all_storm_regions(spark, sf0001):
    days = report_jobs.storm_hours_by_region_day(spark, sf0001)
    clusters = report_jobs.storm_region_clusters(spark, sf0001)
    assert days.agg(F.sum("station_hours")).first()[0] == clusters.count()
