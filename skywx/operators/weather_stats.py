"""Reports over silver weather rows, landed reports and request responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skywx.functions.labels import STORM_DESCRIPTIONS, is_storm
from skywx.functions.parse import strip_unicode_space
from skywx.functions.timefmt import name_stamp, utc_date_of_epoch
from skywx.operators.ranking import asc, desc, top_per_group
from skywx.operators.weather import DEDUPE_KEYS, flatten_reports, has_measurements, parsed_main

CITY = ["country", "city", "lat", "lon"]


def run_hour_start(file_col: str = "source_file"):
    """Start of the UTC hour of a file's name stamp."""
    return F.date_trunc("hour", name_stamp(file_col))


def city_weather_extremes(weather: DataFrame) -> DataFrame:
    """Lowest/highest temperature and humidity per city, with when the temperature
    extremes were observed (the earliest observation holding each)."""
    with_temp = F.col("temp").isNotNull()
    return weather.groupBy(*CITY).agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.min("humidity").alias("min_humidity"),
        F.max("humidity").alias("max_humidity"),
        F.min_by("observed_time", F.when(with_temp, F.struct("temp", "observed_time"))).alias("min_temp_time"),
        F.min_by(
            "observed_time", F.when(with_temp, F.struct((-F.col("temp")).alias("t"), F.col("observed_time")))
        ).alias("max_temp_time"),
    )


def city_weather_daily(weather: DataFrame) -> DataFrame:
    """Daily (UTC date of the observation) weather per city; means are not rounded."""
    return weather.groupBy(*CITY, utc_date_of_epoch("observed_time").alias("day")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg("temp").alias("mean_temp"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.avg("humidity").alias("mean_humidity"),
        F.max("wind_speed").alias("max_wind"),
    )


def city_hours(weather: DataFrame, labels=STORM_DESCRIPTIONS) -> DataFrame:
    """One row per city and run hour with whether any report that hour was a storm."""
    return weather.groupBy(*CITY, F.unix_seconds(run_hour_start()).alias("hour")).agg(
        F.max(is_storm("description", labels).cast("int")).alias("stormy")
    )


def storm_hours_per_city(weather: DataFrame, labels=STORM_DESCRIPTIONS) -> DataFrame:
    """Run hours, stormy run hours and the longest run of consecutive stormy hours per city.

    Consecutive stormy hours form an island: ``hour - 3600 * row_number`` is
    constant along one.  Windows run per city over its hours only.
    """
    hours = city_hours(weather, labels)
    stormy = hours.where(F.col("stormy") == 1)
    w = Window.partitionBy(*CITY).orderBy("hour")
    islands = stormy.withColumn("island", F.col("hour") - F.row_number().over(w) * 3600)
    longest = (
        islands.groupBy(*CITY, "island")
        .agg(F.count(F.lit(1)).alias("len"))
        .groupBy(*CITY)
        .agg(F.max("len").alias("longest_storm"))
    )
    totals = hours.groupBy(*CITY).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("stormy").cast("long").alias("storm_hours")
    )
    return totals.join(longest, [totals[c].eqNullSafe(longest[c]) for c in CITY], "left").select(
        *[totals[c] for c in CITY], "hours", "storm_hours", F.coalesce("longest_storm", F.lit(0)).cast("long").alias("longest_storm")
    )


def condition_transitions(weather: DataFrame) -> DataFrame:
    """Changes of a city's main condition between its consecutive run hours."""
    per_hour = weather.withColumn("hour", run_hour_start())
    state = top_per_group(per_hour, CITY + ["hour"], [desc("observed_time"), asc("weather")], 1)
    w = Window.partitionBy(*CITY).orderBy("hour")
    steps = state.select(
        *CITY,
        F.lag("hour").over(w).alias("from_hour"),
        F.col("hour").alias("to_hour"),
        F.lag("weather").over(w).alias("from_weather"),
        F.col("weather").alias("to_weather"),
    )
    return steps.where(F.col("from_hour").isNotNull() & ~F.col("from_weather").eqNullSafe(F.col("to_weather")))


def condition_mix_per_run(weather: DataFrame) -> DataFrame:
    """Rows and distinct cities per run hour and main condition."""
    return weather.groupBy(run_hour_start().alias("hour_start"), "weather").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*CITY)).alias("cities")
    )


def shared_city_names(reports: DataFrame) -> DataFrame:
    """Names used by more than one city id, with their countries and places."""
    return (
        reports.groupBy("name")
        .agg(
            F.count_distinct("id").alias("ids"),
            F.count_distinct(F.struct(F.col("sys.country").alias("country"))).alias("countries"),
            F.count_distinct(F.struct(F.col("coord.lat").alias("lat"), F.col("coord.lon").alias("lon"))).alias("places"),
        )
        .where(F.col("ids") > 1)
    )


def stale_observations(reports: DataFrame, max_age: int = 3600) -> DataFrame:
    """Reports observed more than ``max_age`` seconds before their file's stamp."""
    age = F.unix_seconds(name_stamp("file_name")) - F.col("dt")
    return reports.where(age > max_age).select("file_name", "id", "name", "dt", age.alias("age"))


def weather_report_quality(reports: DataFrame) -> DataFrame:
    """Per landed file: reports, dropped (no measurements), unreadable
    measurements, missing conditions and rows removed by deduplication."""
    kept = has_measurements()
    temp = parsed_main()["temp"]
    base = reports.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(~kept).alias("dropped"),
        F.count_if(kept & temp.isNull()).alias("unreadable"),
        F.count_if(F.col("weather").isNull() | (F.size("weather") == 0)).alias("no_condition"),
    )
    flat = flatten_reports(reports, 0)
    dupes = (
        flat.groupBy(*DEDUPE_KEYS)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.col("source_file").alias("file_name"))
        .agg(F.sum(F.col("n") - 1).alias("deduplicated"))
    )
    return base.join(dupes, "file_name", "left").select(
        "file_name", "reports", "dropped", "unreadable", "no_condition",
        F.coalesce("deduplicated", F.lit(0)).cast("long").alias("deduplicated"),
    )


def dropped_reports(reports: DataFrame) -> DataFrame:
    """Reports dropped for missing measurements, kept aside with their file name."""
    return reports.where(~has_measurements())


# --------------------------------------------------------------------------- responses and lists


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Each response routed to ``ok`` or ``failed`` by a top-level ``error`` key.

    ``json_object_keys`` is null for text that is not a JSON object (cut-off
    payloads included), which routes it to failed.
    """
    keys = F.json_object_keys("payload")
    parsed = keys.isNotNull()
    has_error = F.coalesce(F.array_contains(keys, "error"), F.lit(False))
    ok = parsed & ~has_error
    return responses.select(
        "request_id",
        "run_name",
        "requested_city",
        "payload",
        F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("outcome"),
        F.when(parsed & has_error, F.get_json_object("payload", "$.error")).alias("error"),
        F.when(ok, F.get_json_object("payload", "$.name"))
        .when(parsed & has_error, F.get_json_object("payload", "$.city"))
        .alias("city_in_payload"),
    )


def fetch_summary(outcomes: DataFrame) -> DataFrame:
    """Successful and failed calls per run; output location when any succeeded."""
    return outcomes.groupBy("run_name").agg(
        F.count_if(F.col("outcome") == "ok").alias("successful_calls"),
        F.count_if(F.col("outcome") == "failed").alias("failed_calls"),
    ).withColumn("output_location", F.when(F.col("successful_calls") > 0, F.col("run_name")))


def location_failures(outcomes: DataFrame) -> DataFrame:
    """Requested locations with failures: counts and the latest error text."""
    failed = F.col("outcome") == "failed"
    return (
        outcomes.groupBy("requested_city")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(failed).alias("failures"),
            F.count_distinct(F.when(failed, F.col("run_name"))).alias("runs_failed"),
            F.max_by("error", F.when(failed, F.struct("run_name", "request_id"))).alias("last_error"),
        )
        .where(F.col("failures") > 0)
    )


def location_coverage_per_run(outcomes: DataFrame, reports: DataFrame) -> DataFrame:
    """Requested, answered and landed locations per run."""
    per_run = outcomes.groupBy("run_name").agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_distinct("requested_city").alias("distinct_requested"),
        F.count_if(F.col("outcome") == "ok").alias("succeeded"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
    )
    landed = reports.groupBy(F.col("file_name").alias("run_name")).agg(F.count(F.lit(1)).alias("landed"))
    return per_run.join(landed, "run_name", "left").select(
        "run_name", "requested", "distinct_requested", "succeeded", "failed",
        F.coalesce("landed", F.lit(0)).cast("long").alias("landed"),
    )


def location_list(lines: DataFrame) -> DataFrame:
    """Cities to request: lines stripped of Unicode white space, blanks dropped, repeats kept."""
    city = strip_unicode_space("line")
    return lines.select("list_name", "line_no", city.alias("city")).where(F.col("city") != "")



def report_file_census(reports: DataFrame) -> DataFrame:
    """Per landed weather file: reports, distinct city ids, reports without
    ``main`` and reports without a condition."""
    return reports.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("id").alias("distinct_city_ids"),
        F.count_if(F.col("main").isNull()).alias("missing_main"),
        F.count_if(F.col("weather").isNull() | (F.size("weather") == 0)).alias("no_condition"),
    )
