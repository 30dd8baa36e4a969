"""Storm regions against a brute-force union-find, storm models on rows with a
built signal, and the error bounds of the sketch-based reports."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duckdb_frame
from skywx import duckdb_sql as q
from skywx import jobs
from skywx import report_jobs as R
from skywx.operators.storm_models import storm_condition_scores, storm_nowcast

STORMS = ["very heavy rain", "heavy intensity rain", "moderate rain"]


def _expected_regions(weather):
    w = weather[weather.description.isin(STORMS) & weather.lat.notna() & weather.lon.notna()].copy()
    w["hour"] = w.source_file.str.extract(r"(\d{8}_\d{6})")[0].str.slice(0, 11)
    st = w[["hour", "country", "city", "lat", "lon"]].drop_duplicates().reset_index(drop=True)
    expected = {}
    for hour, g in st.groupby("hour"):
        g = g.reset_index(drop=True)
        parent = list(range(len(g)))

        def find(i):
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        for i in range(len(g)):
            for j in range(i + 1, len(g)):
                if abs(g.lat[i] - g.lat[j]) <= 2 and abs(g.lon[i] - g.lon[j]) <= 2:
                    parent[find(i)] = find(j)
        comps = {}
        for i in range(len(g)):
            comps.setdefault(find(i), []).append(i)
        for members in comps.values():
            label = min((g.lat[i], g.lon[i]) for i in members)
            for i in members:
                expected[(hour, g.country[i], g.city[i], g.lat[i], g.lon[i])] = (label[0], label[1], len(members))
    return expected


def test_storm_regions_match_brute_force(spark, sf001):
    got = R.storm_region_clusters(spark, sf001).toPandas()
    expected = _expected_regions(duckdb_frame(sf001, q.SILVER_WEATHER))
    assert len(got) == len(expected)
    for r in got.itertuples():
        key = (r.hour_start.strftime("%Y%m%d_%H"), r.country, r.city, r.lat, r.lon)
        assert expected[key] == (r.cluster_lat, r.cluster_lon, r.cluster_size)


def test_region_exposure_counts_enriched_rows(spark, sf0001):
    exposure = R.storm_region_exposure(spark, sf0001).toPandas()
    regions = R.storm_region_clusters(spark, sf0001).toPandas()
    assert len(exposure) == len(regions.groupby(["hour_start", "cluster_lat", "cluster_lon"]))
    enriched = duckdb_frame(sf0001, q.ENRICHED_PER_SNAPSHOT)
    assert exposure.positions.sum() <= len(enriched)
    assert (exposure.aircraft <= exposure.positions).all()


def _signal_reports(spark, n=4000, seed=3):
    # Made-up reports: storms come with high humidity and strong wind.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        storm = rnd.random() < 0.25
        hum = rnd.gauss(90 if storm else 55, 6)
        wind = max(0.0, rnd.gauss(14 if storm else 4, 2))
        main = '{"temp": %.2f, "humidity": %d, "pressure": %d}' % (rnd.gauss(285, 8), int(hum), rnd.randint(990, 1030))
        desc = rnd.choice(STORMS) if storm else rnd.choice(["clear sky", "broken clouds", "light rain"])
        rows.append((f"weather/f/reports_2025110{i % 5}_120000.json", i, f"c{i % 50}", main, [(500, "Rain", desc, "10d")],
                     (wind, 10, None), (rnd.randint(0, 100),), ("XX", 0, 0)))
    schema = ("file_name string, id bigint, name string, main string, "
              "weather array<struct<id:bigint,main:string,description:string,icon:string>>, "
              "wind struct<speed:double,deg:bigint,gust:double>, clouds struct<all:bigint>, "
              "sys struct<country:string,sunrise:bigint,sunset:bigint>")
    return spark.createDataFrame(rows, schema)


def _auc(y, p):
    y = np.asarray(y, bool)
    p = np.asarray(p, float)
    ranks = np.empty(len(p))
    ranks[p.argsort()] = np.arange(1, len(p) + 1)
    pos = y.sum()
    return (ranks[y].sum() - pos * (pos + 1) / 2) / (pos * (len(y) - pos))


def test_storm_classifier_learns_a_real_signal(spark):
    scored = storm_condition_scores(_signal_reports(spark)).toPandas()
    test = scored[scored.split == "test"]
    assert len(scored) == 4000 and len(test) > 400
    assert _auc(test.is_storm, test.storm_probability) > 0.95
    assert scored.storm_probability.between(0, 1).all()


def test_storm_models_score_every_report_and_city(spark, sf001):
    reports = spark.read.parquet(f"{sf001}/weather_reports.parquet")
    scored = storm_condition_scores(reports)
    usable = reports.where(F.col("main").isNotNull() & (F.col("main") != "")).count()
    assert scored.count() == usable
    nowcast = storm_nowcast(jobs.silver_weather_rows(spark, sf001))
    cities = jobs.silver_weather_rows(spark, sf001).select("country", "city", "lat", "lon").distinct().count()
    assert nowcast.where("is_latest").count() == cities


def test_approximate_distinct_counts_within_bounds(spark, sf001):
    est = R.approx_distinct_aircraft_per_city_day(spark, sf001).toPandas()
    exact = R.distinct_aircraft_per_city_day(spark, sf001).toPandas()
    m = exact.merge(est, on=["date", "country", "city"], how="outer")
    assert len(m) == len(exact) == len(est)
    rel = (m.aircraft_estimate - m.aircraft).abs() / m.aircraft.clip(lower=1)
    assert (rel <= 0.10).all() and (rel <= 0.05).mean() >= 0.95
    assert (m[m.aircraft <= 10].aircraft_estimate == m[m.aircraft <= 10].aircraft).all()


def test_distance_quantiles_rank_bounds(spark, sf0001):
    got = R.distance_quantiles_per_city(spark, sf0001).toPandas()
    e = duckdb_frame(sf0001, q.ENRICHED_PER_SNAPSHOT)
    for r in got.itertuples():
        mask = (e.city == r.city) if r.city is not None else e.city.isna()
        mask &= (e.country == r.country) if r.country is not None else e.country.isna()
        d = np.sort(e[mask].distance_km.to_numpy())
        n = len(d)
        assert n == r.matched and r.median_km <= r.p90_km
        for value, target in ((r.median_km, 0.5 * n), (r.p90_km, 0.9 * n)):
            lo = np.searchsorted(d, value - 1e-9, "left") + 1
            hi = np.searchsorted(d, value + 1e-9, "right")
            slack = max(1.0, 0.01 * n)
            assert lo - slack <= target <= hi + slack


def test_frequent_addresses_bounds(spark, sf001):
    got = {r["icao24"]: r["rows_estimate"] for r in R.frequent_addresses(spark, sf001).collect()}
    flights = jobs.silver_flight_rows(spark, sf001)
    n = flights.count()
    counts = {r["icao24"]: r["count"] for r in flights.where("icao24 is not null").groupBy("icao24").count().collect()}
    for k, c in counts.items():
        if c > 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * n


def test_sample_is_reproducible_and_within_bounds(spark, sf0001):
    a = R.flight_weather_sample(spark, sf0001, fraction=0.2, seed=5)
    n = jobs.gold_flight_weather(spark, sf0001).count()
    rows = a.collect()
    assert abs(len(rows) - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8)
    assert len({(r["icao24"], r["snapshot_time"]) for r in rows}) == len(rows)


def test_preview_rows_come_from_the_table(spark, sf0001):
    table = {tuple(r) for r in jobs.gold_city_weather_history(spark, sf0001).collect()}
    preview = R.table_preview(spark, sf0001, n=5).collect()
    assert len(preview) == min(5, len(table)) and all(tuple(r) in table for r in preview)
