"""Temperature trends per country, from the hourly temperatures of its cities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywx.operators.gold import CITY_KEYS
from skywx.operators.weather import with_run_hour

SECONDS_PER_DAY = 86400


def country_temperature_trends(weather: DataFrame) -> DataFrame:
    """Per country: how fast its cities warm or cool, and how far apart they lie (silver weather rows).

    The trend is the common slope of one line per city.  Each city is measured
    against its own mean, so one that reports in some hours only doesn't bend the
    trend by lying higher or lower than the others.  The sums behind the slope
    add up over cities: only one row per city is shuffled to its country.
    A country has no trend if none of its cities reported in two hours.
    """
    hourly = (
        with_run_hour(weather.where("temp IS NOT NULL"))
        .groupBy(*CITY_KEYS, "run_hour")
        .agg(F.avg("temp").alias("temp"))
        .withColumn("day", F.col("run_hour") / SECONDS_PER_DAY)
    )
    cities = hourly.groupBy(*CITY_KEYS).agg(
        F.avg("temp").alias("level"),
        F.count("day").alias("hours"),
        F.regr_sxy("temp", "day").alias("sxy"),
        F.regr_sxx("temp", "day").alias("sxx"),
    )
    return cities.groupBy("country").agg(
        F.count(F.lit(1)).alias("cities"),
        F.avg("level").alias("mean_temp"),
        F.min("level").alias("coldest_city_temp"),
        F.max("level").alias("warmest_city_temp"),
        F.round(F.when(F.max("hours") > 1, F.try_divide(F.sum("sxy"), F.sum("sxx"))), 6).alias("trend_per_day"),
    )
