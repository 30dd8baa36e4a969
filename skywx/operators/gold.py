"""Gold tables: storm impact, flight/weather history, city weather history.

All three are single aggregations or projections; partial aggregation runs
map-side so only one row per group and task is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.labels import STORM_DESCRIPTIONS, is_storm
from skywx.functions.timefmt import IST_ZONE, instant, utc_date_of_epoch, wall_clock

STORM_IMPACT_KEYS = ["date", "country", "city"]
CITY_KEYS = ["country", "city", "lat", "lon"]


def event_date() -> Column:
    """UTC calendar date of the position fix (null when the fix time is null)."""
    return utc_date_of_epoch("time_position")


def storm_impact(enriched: DataFrame, as_of_epoch: int, labels: Sequence[str] = STORM_DESCRIPTIONS, zone: str = IST_ZONE) -> DataFrame:
    """Per event date, country and city: matched positions and those in a storm.

    Rows are counted, not distinct aircraft; groups without storms keep 0.
    """
    return (
        enriched.groupBy(event_date().alias("date"), "country", "city")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.count_if(is_storm("description", labels)).alias("flights_in_storm"),
        )
        .withColumn("timestamp", wall_clock(instant(as_of_epoch), zone))
    )


FLIGHT_WEATHER_COLUMNS = [
    "icao24",
    "snapshot_time",
    "origin_country",
    "time_position",
    "latitude",
    "longitude",
    "geo_altitude",
    "velocity",
    "weather_nearest_city",
    "weather",
    "description",
    "temp",
    "humidity",
    "wind_speed",
    "distance_km",
    "timestamp_ist",
]


def flight_weather(enriched: DataFrame, as_of_epoch: int, zone: str = IST_ZONE) -> DataFrame:
    """Flat gold projection of every matched position with its city's weather."""
    stamp = F.date_format(wall_clock(instant(as_of_epoch), zone), "yyyy-MM-dd HH:mm:ss")
    return enriched.select(
        "icao24",
        "snapshot_time",
        "origin_country",
        "time_position",
        "latitude",
        "longitude",
        "geo_altitude",
        "velocity",
        F.col("city").alias("weather_nearest_city"),
        "weather",
        "description",
        "temp",
        "humidity",
        "wind_speed",
        "distance_km",
        stamp.alias("timestamp_ist"),
    )


def exact_sum(values: str) -> Column:
    """Sum as a decimal, which does not depend on the order of the rows."""
    return F.sum(F.col(values).cast("decimal(20,10)"))


def rounded_mean(total: Column, count: Column) -> Column:
    """Mean of an exact sum, rounded half away from zero to 2 places; null without values."""
    return F.round(F.when(count > 0, total / count), 2).cast("double")


def city_history(weather: DataFrame) -> DataFrame:
    """Per city (country, city, lat, lon): mean temp and humidity to 2 places, strongest wind."""
    return weather.groupBy(*CITY_KEYS).agg(
        rounded_mean(exact_sum("temp"), F.count("temp")).alias("average_temp"),
        F.max("wind_speed").alias("max_wind"),
        rounded_mean(exact_sum("humidity"), F.count("humidity")).alias("average_humidity"),
    )


# The hotspot report as SQL over the registered enriched layer.
STORM_HOTSPOTS_SQL = """
SELECT date_from_unix_date(CAST(floor(time_position / 86400) AS INT)) AS normal_date,
       country,
       city,
       count(*) AS total_flights,
       count_if(description IN ('very heavy rain', 'heavy intensity rain', 'moderate rain')) AS storm
FROM {table}
GROUP BY 1, 2, 3
HAVING storm > 0
"""


def storm_hotspots_sql(spark: SparkSession, table: str) -> DataFrame:
    """The ad hoc storm hotspot report, answered in SQL over a registered table."""
    return spark.sql(STORM_HOTSPOTS_SQL.format(table=table))
