"""Published reports: one function per report, each taking ``(spark, tables_dir)``.

Reports read the landed tables of ``tables_dir`` through the same silver and
enrichment operators as the pipeline jobs (see :mod:`skywx.jobs`), so their
numbers agree with the published layers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx import jobs
from skywx.functions.timefmt import name_stamp, to_epoch_seconds
from skywx.operators import (
    city_plan,
    encounters,
    flight_stats,
    gold,
    impact_stats,
    regions,
    routes,
    run_health,
    storm_paths,
    trends,
    weather_stats,
)
from skywx.operators.weather import SILVER_WEATHER_COLUMNS
from skywx.plans import incremental, layers
from skywx.session import ensure_utc, new_work_dir
from skywx.sources import landed


def _flights(spark, tables_dir, as_of=None) -> DataFrame:
    return jobs.silver_flight_rows(spark, tables_dir, as_of)


def _weather(spark, tables_dir, as_of=None) -> DataFrame:
    return jobs.silver_weather_rows(spark, tables_dir, jobs._as_of(spark, tables_dir, as_of, weather_only=True))


def _enriched(spark, tables_dir, as_of=None) -> DataFrame:
    return jobs.enriched_rows(spark, tables_dir, as_of)


# --------------------------------------------------------------------------- flights


def aircraft_per_country_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct and airborne aircraft per registration country and snapshot."""
    return flight_stats.aircraft_per_country_snapshot(_flights(spark, tables_dir))


def aircraft_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct aircraft per one-degree cell and snapshot."""
    return flight_stats.aircraft_density_grid(_flights(spark, tables_dir))


def repeated_addresses_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses reported more than once in one snapshot."""
    return flight_stats.repeated_addresses_per_snapshot(_flights(spark, tables_dir))


def stale_positions(spark: SparkSession, tables_dir: str, max_age: int = 300) -> DataFrame:
    """States whose position fix is older than ``max_age`` seconds at the snapshot."""
    return flight_stats.stale_positions(_flights(spark, tables_dir), max_age)


def position_latency_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and maximum position-fix age per snapshot document."""
    return flight_stats.position_latency_per_snapshot(_flights(spark, tables_dir))


def frequent_addresses(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Addresses holding more than ``share`` of all flight rows."""
    return flight_stats.frequent_addresses(_flights(spark, tables_dir), share)


def aircraft_track_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance flown between consecutive snapshots per aircraft."""
    return flight_stats.aircraft_track_distance(_flights(spark, tables_dir))


def flight_slot_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed document: short, unreadable, unpositioned and repeated states.

    The short and unreadable states are also written aside, with their
    document name, to a quarantine folder.
    """
    states = landed.read_state_rows(spark, tables_dir)
    flight_stats.quarantined_states(states).write.mode("overwrite").parquet(new_work_dir(spark, "quarantine-states"))
    return flight_stats.flight_slot_quality(states)


def late_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that landed after a later snapshot of their feed."""
    return flight_stats.late_documents(landed.read_state_rows(spark, tables_dir))


# --------------------------------------------------------------------------- weather


def city_weather_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature and humidity extremes per city, with when they were observed."""
    return weather_stats.city_weather_extremes(_weather(spark, tables_dir))


def city_weather_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather statistics per city."""
    return weather_stats.city_weather_daily(_weather(spark, tables_dir))


def storm_hours_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stormy run hours and the longest stormy streak per city."""
    return weather_stats.storm_hours_per_city(_weather(spark, tables_dir))


def condition_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of each city's main condition between consecutive runs."""
    return weather_stats.condition_transitions(_weather(spark, tables_dir))


def condition_mix_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities per main condition and run hour."""
    return weather_stats.condition_mix_per_run(_weather(spark, tables_dir))


def shared_city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City names standing for several places."""
    return weather_stats.shared_city_names(landed.read_weather_reports(spark, tables_dir))


def stale_observations(spark: SparkSession, tables_dir: str, max_age: int = 3600) -> DataFrame:
    """Reports observed long before their file was written."""
    ensure_utc(spark)
    return weather_stats.stale_observations(landed.read_weather_reports(spark, tables_dir), max_age)


def weather_report_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed weather file: dropped, unreadable, condition-less and deduplicated reports.

    Dropped reports are also written aside, with their file name, to a
    quarantine folder.
    """
    reports = landed.read_weather_reports(spark, tables_dir)
    weather_stats.dropped_reports(reports).write.mode("overwrite").parquet(new_work_dir(spark, "quarantine-reports"))
    return weather_stats.weather_report_quality(reports)


# --------------------------------------------------------------------------- responses and lists


def location_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities to request from the location list lines."""
    return weather_stats.location_list(landed.read_city_list(spark, tables_dir))


def response_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses routed to success or failure; both outputs are written separately."""
    outcomes = weather_stats.response_outcomes(landed.read_weather_responses(spark, tables_dir))
    root = new_work_dir(spark, "responses")
    layers.replace_layer(outcomes.where(F.col("outcome") == "ok"), f"{root}/ok")
    layers.replace_layer(outcomes.where(F.col("outcome") == "failed"), f"{root}/failed")
    cols = ["request_id", "run_name", "outcome", "error", "city_in_payload"]
    return layers.read_layer(spark, f"{root}/ok").select(*cols).unionByName(
        layers.read_layer(spark, f"{root}/failed").select(*cols)
    )


def weather_fetch_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: land the successful payloads unchanged and report call counts.

    Payloads land under a folder per run name, where the weather ingest can read
    them; failed responses and runs without success land nothing.
    """
    outcomes = weather_stats.response_outcomes(landed.read_weather_responses(spark, tables_dir))
    landing = new_work_dir(spark, "landing")
    landed.land_payloads(outcomes.where(F.col("outcome") == "ok"), landing)
    return weather_stats.fetch_summary(outcomes)


def weather_fetch_to_silver(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Silver weather from responses: successful payloads land unchanged and are ingested from there.

    ``as_of`` defaults to the latest run among the responses.
    """
    ensure_utc(spark)
    outcomes = weather_stats.response_outcomes(landed.read_weather_responses(spark, tables_dir))
    root = new_work_dir(spark, "fetch-to-silver")
    landed.land_payloads(outcomes.where(F.col("outcome") == "ok"), f"{root}/landing")
    reports = landed.read_landed_payloads(spark, f"{root}/landing")
    if as_of is None:
        as_of = outcomes.agg(F.unix_seconds(F.max(name_stamp("run_name")))).first()[0]
    incremental.ingest_weather(reports, f"{root}/table", f"{root}/progress", to_epoch_seconds(as_of), landed_only=False)
    return layers.read_layer(spark, f"{root}/table").select(*SILVER_WEATHER_COLUMNS)


def location_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested locations that failed, how often, and the last error."""
    return weather_stats.location_failures(weather_stats.response_outcomes(landed.read_weather_responses(spark, tables_dir)))


def location_coverage_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested, answered and landed locations per run."""
    outcomes = weather_stats.response_outcomes(landed.read_weather_responses(spark, tables_dir))
    return weather_stats.location_coverage_per_run(outcomes, landed.read_weather_reports(spark, tables_dir))


# --------------------------------------------------------------------------- enriched


def distinct_aircraft_per_city_day(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Distinct aircraft matched to each city per day."""
    return impact_stats.distinct_aircraft_per_city_day(_enriched(spark, tables_dir, as_of))


def storm_exposure_per_aircraft(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Matched and stormy snapshots per aircraft."""
    return impact_stats.storm_exposure_per_aircraft(_enriched(spark, tables_dir, as_of))


def hourly_storm_share(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Share of matched positions near a storm, per snapshot hour."""
    return impact_stats.hourly_storm_share(_enriched(spark, tables_dir, as_of))


def airborne_storm_exposure(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Storm impact counted over airborne aircraft only."""
    return impact_stats.airborne_storm_exposure(_enriched(spark, tables_dir, as_of))


def approx_distinct_aircraft_per_city_day(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Estimated distinct aircraft per city and day, with bounded error."""
    return impact_stats.approx_distinct_aircraft_per_city_day(_enriched(spark, tables_dir, as_of))


def distance_quantiles_per_city(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Approximate median and 90th percentile of matched distances per city."""
    return impact_stats.distance_quantiles_per_city(_enriched(spark, tables_dir, as_of))


def flight_weather_sample(spark: SparkSession, tables_dir: str, as_of=None, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample of the gold flight/weather table."""
    t = jobs._as_of(spark, tables_dir, as_of)
    table = gold.flight_weather(_enriched(spark, tables_dir, t), t)
    published = layers.publish(table, new_work_dir(spark, "gold-flight-weather"))
    return published.sample(withReplacement=False, fraction=fraction, seed=seed).select(
        "icao24", "snapshot_time", "origin_country", "latitude", "longitude", "weather_nearest_city",
        "description", "distance_km", "timestamp_ist",
    )


def table_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """A handful of rows of the published city weather history, in no order."""
    return jobs.gold_city_weather_history(spark, tables_dir).limit(n)


# --------------------------------------------------------------------------- storm regions


def storm_region_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected regions of neighbouring stormy cities per run hour."""
    from skywx.operators.regions import storm_regions

    return storm_regions(_weather(spark, tables_dir))


def storm_region_exposure(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Matched positions and aircraft per storm region and hour."""
    from skywx.operators.regions import storm_region_exposure as exposure, storm_regions

    t = jobs._as_of(spark, tables_dir, as_of)
    return exposure(storm_regions(_weather(spark, tables_dir, t)), _enriched(spark, tables_dir, t))


# --------------------------------------------------------------------------- storm models


def storm_condition_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storm probability of every weather report from temperature, humidity,
    pressure, wind and cloud cover (logistic regression, held-out rows marked)."""
    from skywx.operators.storm_models import storm_condition_scores

    return storm_condition_scores(landed.read_weather_reports(spark, tables_dir))


def storm_nowcast_next_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and run hour, the probability that the next run reports a storm;
    rows with ``is_latest`` are the forecasts for each city's coming run."""
    from skywx.operators.storm_models import storm_nowcast

    return storm_nowcast(_weather(spark, tables_dir))


def aircraft_storm_entries(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Consecutive snapshots where an aircraft's nearest city turned from calm to storm."""
    return impact_stats.aircraft_storm_entries(_enriched(spark, tables_dir, as_of))


def storm_hours_by_region_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stormy hours per storm system and UTC day, with systems followed from hour to hour."""
    systems = regions.storm_systems(regions.stormy_stations(_weather(spark, tables_dir)))
    return regions.storm_hours_by_day(systems)


# --------------------------------------------------------------------------- tracks and routes


def close_encounters(spark: SparkSession, tables_dir: str, max_km: float = encounters.SEPARATION_KM, max_m: float = encounters.SEPARATION_M) -> DataFrame:
    """Pairs of airborne aircraft closer than the usual separation, per snapshot."""
    return encounters.close_encounters(_flights(spark, tables_dir), max_km, max_m)


def flight_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights cut at ground contact, with the distance flown against the direct one."""
    return routes.flight_efficiency(_flights(spark, tables_dir))


def route_storm_impact(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Flights per pair of cities, how many met a storm, and how direct they were."""
    return routes.route_storm_impact(routes.flight_efficiency(_flights(spark, tables_dir, as_of)), _enriched(spark, tables_dir, as_of))


def city_traffic_weather(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """How the air traffic near each city goes with its weather."""
    return routes.city_traffic_weather(jobs.silver_weather_rows(spark, tables_dir, as_of), _enriched(spark, tables_dir, as_of))


# --------------------------------------------------------------------------- planning and monitoring


def country_temperature_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast each country's cities warm or cool, and how far apart they lie."""
    return trends.country_temperature_trends(_weather(spark, tables_dir))


def weather_city_plan(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Places for new weather cities that would serve the most positions now without weather."""
    return city_plan.weather_city_plan(jobs.unmatched_aircraft(spark, tables_dir), k)


def storm_ahead_warnings(
    spark: SparkSession, tables_dir: str, minutes: float = storm_paths.MINUTES, max_km: float = storm_paths.MAX_KM
) -> DataFrame:
    """Stormy cities near the path that each airborne aircraft is about to fly."""
    t = jobs._as_of(spark, tables_dir, None)
    return storm_paths.storm_ahead_warnings(_flights(spark, tables_dir, t), jobs.silver_weather_rows(spark, tables_dir, t), minutes, max_km)


def hourly_run_health(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Per hour, how late and how complete the landed data was.

    The report is written to ``folder`` as ``hours``, and the hours to look at
    beside it as ``alerts``.
    """
    ensure_utc(spark)
    folder = folder or new_work_dir(spark, "run-health")
    health = run_health.hourly_run_health(landed.read_state_rows(spark, tables_dir), landed.read_weather_responses(spark, tables_dir))
    report = layers.publish(health, f"{folder}/hours")
    layers.replace_layer(run_health.alerts(report), f"{folder}/alerts")
    return report
