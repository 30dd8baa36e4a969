"""Health of the hourly feed: how late and how complete the landed data was."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skywx.functions.timefmt import epoch_hour, name_stamp
from skywx.operators.flight_stats import is_short, is_unreadable
from skywx.operators.weather_stats import response_outcomes

HOUR = 3600
#: An hour is late once a document took this long, and failing unless more than this share is good.
LATE_SECONDS = 3600
GOOD_PER_MILLE = 995

COUNTS = ["documents", "states", "good_states", "responses", "good_responses"]


def _every_hour(hours: DataFrame) -> DataFrame:
    """Adds the hours without data between the first and the last one."""
    following = F.lead("hour").over(Window.orderBy("hour"))  # one row for each hour of history
    upto = hours.withColumn("last", F.coalesce(following - HOUR, "hour"))
    filled = upto.withColumn("at", F.explode(F.sequence("hour", "last", F.lit(HOUR))))
    own = F.col("at") == F.col("hour")
    counts = [F.when(own, F.col(name)).otherwise(F.lit(0)).cast("long").alias(name) for name in COUNTS]
    return filled.select(F.col("at").alias("hour"), F.when(own, F.col("max_delay_seconds")).alias("max_delay_seconds"), *counts)


def hourly_run_health(states: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per UTC hour, from the first to the last with a flight document or a weather response.

    Documents belong to the hour of their snapshot, responses to that of the stamp
    in their run's name; a response without a stamp belongs to no hour.  Repeated
    rows count each time.  ``late``, ``flights_failing`` and ``weather_failing``
    are also true where nothing has arrived.
    """
    good = F.col("state").isNotNull() & ~is_short() & ~is_unreadable()
    flights = states.groupBy(epoch_hour("doc_time").alias("hour")).agg(
        F.count_distinct("doc_name").alias("documents"),
        F.max(F.unix_seconds("landed_at") - F.col("doc_time")).alias("max_delay_seconds"),
        F.count("state").alias("states"),
        F.count_if(good).alias("good_states"),
    )
    weather = response_outcomes(responses).groupBy(epoch_hour(F.unix_seconds(name_stamp("run_name"))).alias("hour")).agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(F.col("outcome") == "ok").alias("good_responses")
    )
    both = flights.unionByName(weather, allowMissingColumns=True).where("hour IS NOT NULL").groupBy("hour")
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNTS]
    hours = _every_hour(both.agg(F.max("max_delay_seconds").alias("max_delay_seconds"), *sums))

    def failing(good_count: str, count: str):
        return ~(F.col(good_count) * 1000 > F.col(count) * GOOD_PER_MILLE)

    return hours.select(
        F.timestamp_seconds("hour").alias("hour_start"),
        "documents", "max_delay_seconds", "states", "good_states", "responses", "good_responses",
        (~F.coalesce(F.col("max_delay_seconds") < LATE_SECONDS, F.lit(False))).alias("late"),
        failing("good_states", "states").alias("flights_failing"),
        failing("good_responses", "responses").alias("weather_failing"),
    )


def alerts(health: DataFrame) -> DataFrame:
    """The hours that someone should look at."""
    return health.where("late OR flights_failing OR weather_failing")
