"""Close encounters, flights, routes and merged files on rows that the tests make up."""

from __future__ import annotations

import math
import random
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from skywx.operators.encounters import close_encounters
from skywx.operators.routes import city_traffic_weather, flight_efficiency, route_storm_impact
from skywx.plans import incremental, layers
from skywx.plans.compaction import CompactedLayer

ALOFT = "snapshot_time long, icao24 string, latitude float, longitude float, geo_altitude float, on_ground boolean"


def km(a, b):
    (lat1, lon1), (lat2, lon2) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def test_encounters_equal_all_pairs_at_poles_and_meridian(spark):
    draw, rows = random.Random(6), []
    for lat, lon, spread in ((89.98, 0, 180), (-89.97, 0, 180), (10, 180, 0.15), (45, 7, 0.15)):
        for n in range(60):
            east = (lon + draw.uniform(-spread, spread) + 180) % 360 - 180
            rows.append((draw.randint(1, 2), f"a{n % 40}", min(90.0, lat + draw.uniform(-0.1, 0.02)), east, draw.choice([900.0, 1100.0, 1204.8, 5000.0]), False))
    frame = spark.createDataFrame(rows + rows[:50] + [(1, "a1", 45.0, 7.0, 1000.0, True), (1, None, 45.0, 7.0, 1000.0, False)], ALOFT)
    best = {}
    seen = frame.where("icao24 IS NOT NULL AND NOT on_ground").collect()  # coordinates as floats
    for a in seen:
        for b in seen:
            if a.snapshot_time == b.snapshot_time and a.icao24 < b.icao24:
                apart = km((a.latitude, a.longitude), (b.latitude, b.longitude)), abs(a.geo_altitude - b.geo_altitude)
                if apart[0] <= 9.26 and apart[1] <= 304.8:
                    key = a.snapshot_time, a.icao24, b.icao24
                    best[key] = min(best.get(key, (99, 99)), (round(apart[0], 9), apart[1]))
    found = {(r.snapshot_time, r.icao24_a, r.icao24_b): (r.distance_km, r.altitude_diff_m) for r in close_encounters(frame).collect()}
    assert found.keys() == best.keys() and len(best) > 100
    assert all(found[key] == pytest.approx(best[key], abs=1e-6) for key in best)


def track(icao24, *steps):
    """Snapshots 1, 2, ... of an aircraft along the equator; None for one that lacks it, G on the ground."""
    return [(at, icao24, 0.0, float(str(x).strip("G")), 0.0, str(x).startswith("G")) for at, x in enumerate(steps, 1) if x is not None]


def test_flights_end_on_the_ground(spark):
    rows = track("aa", "G0", 0, 1, None, 3, "G3", "G3", 3, 2, "G2", 5) + track("bb", 4) + track("cc", 1, 2) + [(2, "cc", 0.0, 9.0, 0.0, False)] + track("dd", 6, 6)
    found = {(row.icao24, row.start_time): row for row in flight_efficiency(spark.createDataFrame(rows + rows[:3], ALOFT)).collect()}
    degree = km((0, 0), (0, 1))
    assert {key: (row.end_time, row.snapshots) for key, row in found.items()} == {("aa", 2): (5, 3), ("aa", 8): (9, 2), ("dd", 1): (2, 2)}
    assert found["aa", 2].track_km == pytest.approx(3 * degree) and found["aa", 2].efficiency == pytest.approx(1)
    assert found["dd", 1].efficiency is None


def test_routes_take_matches_between_start_and_end(spark):
    flown = spark.createDataFrame([("aa", 10, 13, 0.9), ("aa", 20, 22, 0.5), ("bb", 10, 12, 0.7), ("cc", 1, 2, None)], "icao24 string, start_time long, end_time long, efficiency double")
    matches = [("aa", 10, None, "X"), ("aa", 12, "IN", "R"), ("aa", 13, "IN", "Y"), ("aa", 15, "IN", "R"), ("aa", 20, None, "X"), ("aa", 22, "IN", "Y"), ("bb", 10, "IN", "Y")]
    matches += [("cc", 1, "IN", "Z"), ("cc", 2, "IN", "Z"), ("dd", 1, "IN", "R")]
    enriched = spark.createDataFrame(matches, "icao24 string, snapshot_time long, country string, city string")
    enriched = enriched.withColumn("description", F.when(F.col("city") == "R", "moderate rain"))
    found = {tuple(row) for row in route_storm_impact(flown, enriched).collect()}
    assert found == {(None, "X", "IN", "Y", 2, 1, 0.9, 0.5), ("IN", "Z", "IN", "Z", 1, 0, None, None)}


def test_correlation_counts_hours_without_aircraft(spark):
    weather = [(f"w/reports_20251031_0{hour}0000.json", "IN", "X", float(hour), 50, None, "moderate rain" if hour == 1 else None) for hour in range(4)]
    weather = spark.createDataFrame(weather, "source_file string, country string, city string, temp double, humidity long, wind_speed double, description string")
    start = 1_761_868_800
    near = spark.createDataFrame([(start + 3600 * hour, "IN", "X") for hour in (1, 2, 2, 3, 3, 3, 9)], "snapshot_time long, country string, city string")
    spot = {"lat": F.lit(1.5), "lon": F.lit(None).cast("double")}
    row = city_traffic_weather(weather.withColumns(spot), near.withColumns(spot)).collect()
    assert [tuple(r)[4:] for r in row] == [(4, 1.0, None, None, 1.0, pytest.approx(5 / 3))]


def test_merged_files_hold_every_row_once(spark, sf0001, monkeypatch):
    states = spark.read.parquet(f"{sf0001}/state_vectors.parquet")
    first, last = states.agg(F.unix_seconds(F.min("landed_at")), F.unix_seconds(F.max("landed_at"))).first()
    path = tempfile.mkdtemp(prefix="skywx-merge-")
    steps = [first + (last - first) * n // 5 for n in range(1, 5)]
    for run in steps:
        incremental.ingest_flights(states, f"{path}/table", f"{path}/progress", run)
    table = CompactedLayer(spark, f"{path}/table")

    def rows():
        whole = table.read()
        return sorted(map(str, whole.select(sorted(whole.columns)).collect()))

    def files():
        return {(row.year, row.month): row["count"] for row in table.files().groupBy("year", "month").count().collect()}

    before, many = rows(), files()

    def stop(*_args, **_options):
        raise RuntimeError("stopped")

    # The first attempt stops after the rows are written and before the manifest is.
    with monkeypatch.context() as patch:
        patch.setattr(type(states), "coalesce", stop)
        with pytest.raises(RuntimeError):
            table.compact()
    assert rows() == before and files() == many
    assert table.compact() and rows() == before
    assert max(many.values()) > 1 and set(files().values()) == {1}
    assert not table.compact()
    incremental.ingest_flights(states, f"{path}/table", f"{path}/progress", last)
    assert len(rows()) == states.where("state IS NOT NULL").count() == layers.read_layer(spark, f"{path}/table").count()
    assert table.compact() and set(files().values()) == {1} and len(rows()) == states.where("state IS NOT NULL").count()


def test_merged_files_are_written_without_sorting_their_rows(spark, tmp_path, monkeypatch):
    path, setting = f"{tmp_path}/table", "spark.sql.maxConcurrentOutputFileWriters"
    for run in (1, 2):
        rows = spark.range(10).selectExpr("id", "2025 AS year", "id % 2 AS month", f"{run} AS run")
        layers.append_layer(rows, path, ["year", "month", "run"])
    open_files = {}
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, to, *rest: open_files.update({to: spark.conf.get(setting, "0")}) or write(self, to, *rest))
    table = CompactedLayer(spark, path)
    assert table.compact() and table.read().count() == 20
    # Spark sorts by partition unless a task may write several files at once.
    assert int(open_files[table.merged_path]) > 1
    assert spark.conf.get(setting, "0") == "0"
