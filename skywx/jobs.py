"""Published jobs: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the landed tables (``state_vectors``,
``weather_reports``, ``weather_responses``, ``city_list`` as Parquet).  Every
job returns a DataFrame; jobs that maintain a layer write it under a fresh
folder of the session's shared checkpoint folder and return what they read back.

Run instant: jobs taking ``as_of`` default it to the instant by which all their
input had landed (the latest flight landing time, or the latest weather file
stamp for weather-only jobs), so a default run is reproducible.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.timefmt import name_stamp, to_epoch_seconds
from skywx.operators import gold, spatial
from skywx.operators.flights import SILVER_FLIGHT_COLUMNS, silver_flights
from skywx.operators.weather import SILVER_WEATHER_COLUMNS, silver_weather
from skywx.plans import incremental, layers
from skywx.session import checkpoint_root, ensure_utc, new_work_dir
from skywx.sources import landed


# --------------------------------------------------------------------------- inputs


def flight_run_instant(spark: SparkSession, tables_dir: str) -> int:
    """Latest landing instant of any flight document (epoch seconds)."""
    row = landed.read_state_rows(spark, tables_dir).agg(F.unix_seconds(F.max("landed_at")).alias("t")).first()
    return int(row["t"])


def weather_run_instant(spark: SparkSession, tables_dir: str) -> int:
    """Latest weather file stamp (epoch seconds)."""
    reports = landed.read_weather_reports(spark, tables_dir)
    files = reports.select("file_name").distinct()
    row = files.agg(F.unix_seconds(F.max(name_stamp("file_name"))).alias("t")).first()
    return int(row["t"])


def _as_of(spark, tables_dir, as_of, weather_only: bool = False) -> int:
    ensure_utc(spark)
    if as_of is not None:
        return to_epoch_seconds(as_of)
    return weather_run_instant(spark, tables_dir) if weather_only else flight_run_instant(spark, tables_dir)


def silver_flight_rows(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Silver flight rows of all landed documents (not written)."""
    t = _as_of(spark, tables_dir, as_of)
    return silver_flights(landed.read_state_rows(spark, tables_dir), t)


def silver_weather_rows(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Silver weather rows of all landed report files (not written)."""
    t = _as_of(spark, tables_dir, as_of)
    return silver_weather(landed.read_weather_reports(spark, tables_dir), t)


def enriched_rows(spark: SparkSession, tables_dir: str, as_of=None, keys=("icao24", "snapshot_time")) -> DataFrame:
    t = _as_of(spark, tables_dir, as_of)
    flights = silver_flights(landed.read_state_rows(spark, tables_dir), t)
    weather = silver_weather(landed.read_weather_reports(spark, tables_dir), t)
    return spatial.enrich(flights, weather, t, keys=keys)


# --------------------------------------------------------------------------- silver


def require_weather_for_snapshots(spark: SparkSession, tables_dir: str) -> None:
    """Fail the run (so it is retried later) when some snapshot precedes every
    weather run: its stations do not exist yet.  Two narrow aggregates only."""
    first_doc = landed.read_state_rows(spark, tables_dir).agg(F.min("doc_time").alias("t")).first()["t"]
    reports = landed.read_weather_reports(spark, tables_dir).select("file_name").distinct()
    first_run = reports.agg(F.unix_seconds(F.min(name_stamp("file_name"))).alias("t")).first()["t"]
    if first_doc is None:
        return
    if first_run is None or first_run // 3600 > first_doc // 3600:
        raise RuntimeError("a snapshot has no weather run at or before its hour; retry once weather has landed")


def silver_enrich_per_snapshot(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Nearest weather city within the 2-degree box per aircraft and snapshot.

    The rows are appended to the enriched layer by year and month and read back.
    Fails when a snapshot has no weather run at or before its hour, so the run
    is retried instead of silently dropping those aircraft.
    """
    require_weather_for_snapshots(spark, tables_dir)
    path = new_work_dir(spark, "silver-enriched")
    layers.append_layer(enriched_rows(spark, tables_dir, as_of), path, ["year", "month"])
    return layers.read_layer(spark, path).select(*spatial.ENRICHED_COLUMNS)


def silver_enrich_per_aircraft(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Nearest-city enrichment keyed by aircraft address alone (one row per icao24)."""
    e = enriched_rows(spark, tables_dir, as_of, keys=("icao24",))
    return e.select(
        "icao24", "snapshot_time", "latitude", "longitude", "time_position", "origin_country",
        "city", "country", "lat", "lon", "weather", "description", "timestamp_sil",
        "distance_km", "processing_date", "year", "month", "rank",
    )


def box_join_pairs(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every (position, city) pair within 2 degrees on both axes, with distance."""
    t = _as_of(spark, tables_dir, as_of)
    flights = silver_flights(landed.read_state_rows(spark, tables_dir), t)
    weather = silver_weather(landed.read_weather_reports(spark, tables_dir), t)
    return spatial.box_pairs(flights, weather).select(
        "icao24", "snapshot_time", "latitude", "longitude", "city", "country", "lat", "lon", "source_file", "distance_km"
    )


def _ranked(spark, tables_dir, as_of, k):
    t = _as_of(spark, tables_dir, as_of)
    flights = silver_flights(landed.read_state_rows(spark, tables_dir), t)
    weather = silver_weather(landed.read_weather_reports(spark, tables_dir), t)
    pairs = spatial.nearest_pairs(flights, weather, k) if k else spatial.box_pairs(flights, weather)
    pairs = pairs.select(
        "icao24", "snapshot_time", "latitude", "longitude", "city", "country", "lat", "lon", "weather", "timestamp_sil", "distance_km"
    )
    return spatial.rank_candidates(pairs, ("icao24", "snapshot_time"), k)


def rank_candidate_stations(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """All candidate cities of each position, numbered in nearest order."""
    return _ranked(spark, tables_dir, as_of, None).select(
        "icao24", "snapshot_time", F.col("rank").cast("int").alias("rank"), "latitude", "longitude", "city", "country", "weather", "distance_km"
    )


def nearest_k_stations(spark: SparkSession, tables_dir: str, as_of=None, k: int = 3) -> DataFrame:
    """The k nearest candidate cities of each position (all when fewer)."""
    return _ranked(spark, tables_dir, as_of, k).select(
        "icao24", "snapshot_time", F.col("rank").cast("int").alias("rank"), "city", "country", "lat", "lon", "weather", "distance_km"
    )


def unmatched_aircraft(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Positioned flight rows with no city inside the box (dropped by the enrichment)."""
    t = _as_of(spark, tables_dir, as_of)
    flights = silver_flights(landed.read_state_rows(spark, tables_dir), t)
    weather = silver_weather(landed.read_weather_reports(spark, tables_dir), t)
    return spatial.unmatched_positions(flights, weather).select(
        "icao24", "snapshot_time", "source_doc", "latitude", "longitude", "on_ground"
    )


# --------------------------------------------------------------------------- gold


def gold_storm_impact(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Storm impact per event date, country and city, published in full."""
    t = _as_of(spark, tables_dir, as_of)
    impact = gold.storm_impact(enriched_rows(spark, tables_dir, t), t)
    return layers.publish(impact, new_work_dir(spark, "gold-storm-impact"))


def gold_flight_weather(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Full history of matched positions with their city's weather, published in full."""
    t = _as_of(spark, tables_dir, as_of)
    table = gold.flight_weather(enriched_rows(spark, tables_dir, t), t)
    return layers.publish(table, new_work_dir(spark, "gold-flight-weather"))


def gold_city_weather_history(spark: SparkSession, tables_dir: str, as_of=None, folder: str | None = None) -> DataFrame:
    """Per-city weather summary over all runs, published partitioned by country.

    Each run replaces the table in ``folder``, by default a fixed one in the checkpoint folder.
    """
    history = gold.city_history(silver_weather_rows(spark, tables_dir, _as_of(spark, tables_dir, as_of, True)))
    out = layers.publish(history, folder or f"{checkpoint_root(spark)}/gold_city_history", ["country"])
    return out.select(*gold.CITY_KEYS, "average_temp", "max_wind", "average_humidity")


def storm_hotspots(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The hotspot report in SQL over the enriched layer registered as a table."""
    t = _as_of(spark, tables_dir, as_of)
    path = new_work_dir(spark, "silver-enriched")
    layers.append_layer(enriched_rows(spark, tables_dir, t), path, ["year", "month"])
    name = layers.register_layer(spark, "silver_enriched", path)
    return gold.storm_hotspots_sql(spark, name)


# --------------------------------------------------------------------------- incremental layers


def hourly_run_instants(spark: SparkSession, tables_dir: str) -> list[int]:
    """Run instants on every full hour, from the first one after the earliest
    landing up to the first one at or after the latest."""
    row = landed.read_state_rows(spark, tables_dir).agg(
        F.unix_seconds(F.min("landed_at")).alias("lo"), F.unix_seconds(F.max("landed_at")).alias("hi")
    ).first()
    first = (int(row["lo"]) // 3600 + 1) * 3600
    last = -(-int(row["hi"]) // 3600) * 3600
    return list(range(first, max(first, last) + 1, 3600))


def silver_flights_ingest(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One flight ingest run at ``as_of`` into an empty silver flights layer;
    returns the layer read back (partition columns year, month restored)."""
    t = _as_of(spark, tables_dir, as_of)
    root = new_work_dir(spark, "silver-flights")
    incremental.ingest_flights(landed.read_state_rows(spark, tables_dir), f"{root}/table", f"{root}/progress", t, landed_only=False)
    out = layers.read_layer(spark, f"{root}/table")
    return out.select(*SILVER_FLIGHT_COLUMNS)


def silver_weather_ingest(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One weather ingest run at ``as_of`` into an empty silver weather layer
    (partitioned by country); returns the layer read back."""
    t = _as_of(spark, tables_dir, as_of, weather_only=True)
    root = new_work_dir(spark, "silver-weather")
    incremental.ingest_weather(landed.read_weather_reports(spark, tables_dir), f"{root}/table", f"{root}/progress", t, landed_only=False)
    return layers.read_layer(spark, f"{root}/table").select(*SILVER_WEATHER_COLUMNS)


def partitioned_layer_readback(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The silver weather layer read back from its country folders."""
    return silver_weather_ingest(spark, tables_dir, as_of)


def flight_ingest_restart(spark: SparkSession, tables_dir: str, runs=None) -> DataFrame:
    """Scheduled flight ingest runs (hourly, or ``runs``) over
    newly landed documents; the silver flights layer after the last run."""
    ensure_utc(spark)
    runs = runs or hourly_run_instants(spark, tables_dir)
    root = new_work_dir(spark, "flight-ingest")
    states = landed.read_state_rows(spark, tables_dir)
    for r in runs:
        incremental.ingest_flights(states, f"{root}/table", f"{root}/progress", r)
    return layers.read_layer(spark, f"{root}/table").select(*SILVER_FLIGHT_COLUMNS)


def weather_ingest_restart(spark: SparkSession, tables_dir: str, runs=None) -> DataFrame:
    """Scheduled weather ingest runs (hourly, or ``runs``)
    over newly landed report files; the silver weather layer after the last run."""
    ensure_utc(spark)
    runs = runs or hourly_run_instants(spark, tables_dir)
    root = new_work_dir(spark, "weather-ingest")
    reports = landed.read_weather_reports(spark, tables_dir)
    for r in runs:
        incremental.ingest_weather(reports, f"{root}/table", f"{root}/progress", r)
    return layers.read_layer(spark, f"{root}/table").select(*SILVER_WEATHER_COLUMNS)


ENRICH_NEW_COLUMNS = [
    "icao24", "snapshot_time", "latitude", "longitude", "time_position", "city", "country", "lat", "lon",
    "weather", "description", "distance_km", "source_file", "processing_date", "year", "month", "day",
]


class HourlyLayers:
    """Folders of the incremental silver layers of one deployment."""

    def __init__(self, root: str):
        self.root = root
        self.flights = f"{root}/silver_flights"
        self.weather = f"{root}/silver_weather"
        self.enriched = f"{root}/silver_enriched"

    def progress(self, stage: str) -> str:
        return f"{self.root}/_progress/{stage}"

    def ingest(self, spark: SparkSession, tables_dir: str, r: int) -> bool:
        """Flight and weather ingest at ``r``, side by side; returns whether either had new rows."""
        states, reports = landed.read_state_rows(spark, tables_dir), landed.read_weather_reports(spark, tables_dir)
        with ThreadPoolExecutor(max_workers=2) as pool:
            flights = pool.submit(incremental.ingest_flights, states, self.flights, self.progress("flights"), r)
            weather = pool.submit(incremental.ingest_weather, reports, self.weather, self.progress("weather"), r)
            return any([flights.result(), weather.result()])

    def run(self, spark: SparkSession, tables_dir: str, r: int) -> None:
        """Both ingests, then the enrichment of new documents at ``r``."""
        self.ingest(spark, tables_dir, r)
        if incremental.path_exists(spark, self.flights) and incremental.path_exists(spark, self.weather):
            incremental.enrich_new(
                layers.read_layer(spark, self.flights),
                layers.read_layer(spark, self.weather).drop("run"),
                self.enriched,
                self.progress("enriched"),
                r,
            )


def enrich_new_flights(spark: SparkSession, tables_dir: str, runs=None) -> DataFrame:
    """Scheduled enrichment (hourly, or ``runs``) of the silver
    flight rows added since the last run; the enriched layer after the last run."""
    ensure_utc(spark)
    runs = runs or hourly_run_instants(spark, tables_dir)
    deploy = HourlyLayers(new_work_dir(spark, "hourly"))
    for r in runs:
        deploy.run(spark, tables_dir, r)
    return layers.read_layer(spark, deploy.enriched).select(*ENRICH_NEW_COLUMNS)


def nearest_station_unbounded(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Nearest weather city of every position among all cities of its hour (no box)."""
    from skywx.operators.nearest_any import nearest_station_any_distance

    t = _as_of(spark, tables_dir, as_of)
    flights = silver_flights(landed.read_state_rows(spark, tables_dir), t)
    weather = silver_weather(landed.read_weather_reports(spark, tables_dir), t)
    return nearest_station_any_distance(flights, weather)
