"""Repeated transponder addresses on built rows.  All rows are made up for the test."""

from __future__ import annotations

from skywx.operators import flight_stats


def test_only_repeated_addresses_are_looked_into(spark):
    rows = [
        ("a", 1, 0.5, 0.5, "X1"), ("a", 1, 0.5, 0.5, "X1"), ("a", 1, None, 0.5, None),
        ("a", 2, 0.5, 0.5, "X1"), ("b", 1, 1.5, 0.5, "X2"), (None, 1, 0.5, 0.5, "X3"), (None, 1, 0.5, 0.5, "X3"),
    ]
    flights = spark.createDataFrame(rows, "icao24 string, snapshot_time long, latitude float, longitude float, callsign string")
    assert flight_stats.rows_of_repeated_addresses(flights).select("icao24", "snapshot_time").distinct().collect() == [("a", 1)]
    (found,) = flight_stats.repeated_addresses_per_snapshot(flights).collect()
    assert found.asDict() == {"snapshot_time": 1, "icao24": "a", "rows": 3, "distinct_positions": 1, "callsigns": 1}
