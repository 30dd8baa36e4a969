"""Layers stay readable by name, and late weather is carried through to the gold tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from skywx import jobs
from skywx.operators import gold, spatial
from skywx.operators.weather import with_run_hour
from skywx.plans import catalog, corrections, layers

RUNS = ("2025-10-31 12:00:00", "2025-11-03 00:00:00")


def test_partitions_added_later_appear_after_registering_again(spark):
    path, name = jobs.new_work_dir(spark, "catalog-test"), "test_db.cities"
    for country, expected in (("NA", {"NA"}), (None, {"NA", None}), ("", {"NA", None, "="})):
        layers.append_layer(spark.createDataFrame([(country, 1)], "country string, n int"), path, ["country"])
        catalog.register_table(spark, name, path, ["country"])
        assert {row.country for row in spark.newSession().table(name).collect()} == expected
    counts = catalog.rows_per_partition(spark, name, ["country"]).collect()
    assert {(row.country, row.rows) for row in counts} == {("NA", 1), (None, 2)}
    other = jobs.new_work_dir(spark, "catalog-test")
    layers.append_layer(spark.createDataFrame([("A", 1)], "country string, n int"), other, ["country"])
    catalog.register_table(spark, name, other, ["country"])
    assert spark.table(name).count() == 1 and layers.read_layer(spark, path).agg(F.sum("n")).first()[0] == 3


def test_stopped_correction_run_again_gives_the_tables_of_a_full_run(spark, sf0001, monkeypatch):
    run = jobs.flight_run_instant(spark, sf0001)
    flights, weather = jobs.silver_flight_rows(spark, sf0001, run), jobs.silver_weather_rows(spark, sf0001, run)
    hours = sorted(row.run_hour for row in with_run_hour(weather).select("run_hour").distinct().collect())
    late = hours[6:12]
    tables = corrections.CorrectableTables(spark, jobs.new_work_dir(spark, "correction-test"))
    on_time = with_run_hour(weather).where(~F.col("run_hour").isin(late)).drop("run_hour")
    tables.write(flights, on_time, corrections.snapshot_hours(flights), run)
    affected = corrections.affected_hours(flights, weather, late)

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(tables.impact_shares, "write_hours", stop)
        with pytest.raises(RuntimeError):
            tables.write(flights, weather, affected, run)
    full = spatial.enrich(flights, weather, run)
    for _ in range(2):  # the second time, nothing is left to correct
        tables.write(flights, weather, affected, run)
        impact, expected = tables.storm_impact(), gold.storm_impact(full, run).drop("timestamp")
        assert impact.exceptAll(expected).isEmpty() and expected.exceptAll(impact).isEmpty()
        history = tables.flight_weather.read().drop("snap_hour", "version")
        assert history.exceptAll(gold.flight_weather(full, run)).isEmpty() and history.count() == full.count()
