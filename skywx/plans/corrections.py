"""Late weather carried through to the gold tables.

A weather file that arrives late changes which report the aircraft of some
snapshots are matched with.  The enriched rows and both gold tables are kept per
snapshot hour (see :class:`skywx.plans.upserts.VersionedHours`); storm impact as
each hour's share of the counts.  A correction therefore never adds to or takes
from a count: it replaces the hours that the late files affect, in one table
after the other.  One that stopped half-way is simply run again, and one that
runs twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.labels import is_storm
from skywx.functions.timefmt import epoch_hour
from skywx.operators import gold, spatial
from skywx.operators.weather import with_run_hour
from skywx.plans.upserts import VersionedHours

COUNTS = ["count", "flights_in_storm"]


class CorrectableTables:
    """The enriched rows, the flight/weather history and the storm impact of one folder, replaceable by snapshot hour."""

    def __init__(self, spark: SparkSession, root: str):
        self.enriched = VersionedHours(spark, f"{root}/enriched")
        self.flight_weather = VersionedHours(spark, f"{root}/flight_weather")
        self.impact_shares = VersionedHours(spark, f"{root}/storm_impact")

    def write(self, flights: DataFrame, weather: DataFrame, hours: DataFrame, run: int) -> None:
        """Match the flights of the listed snapshot hours (``snap_hour``) again, and replace these hours in all three tables."""
        taken = flights.withColumn("snap_hour", epoch_hour("snapshot_time")).join(F.broadcast(hours), "snap_hour", "left_semi").drop("snap_hour")
        rows = spatial.enrich(taken, weather, run).withColumn("snap_hour", epoch_hour("snapshot_time"))
        self.enriched.write_hours(rows, hours)
        rows = self.enriched.read().join(F.broadcast(hours), "snap_hour", "left_semi")
        self.flight_weather.write_hours(gold.flight_weather(rows, run).withColumn("snap_hour", epoch_hour("snapshot_time")), hours)
        shares = rows.groupBy("snap_hour", gold.event_date().alias("date"), "country", "city").agg(
            F.count(F.lit(1)).alias("count"), F.count_if(is_storm("description")).alias("flights_in_storm")
        )
        self.impact_shares.write_hours(shares, hours)

    def storm_impact(self, version: int | None = None) -> DataFrame:
        """Matched positions and those in a storm per date, country and city, as of a version (default: now)."""
        return self.impact_shares.read(version).groupBy(*gold.STORM_IMPACT_KEYS).agg(*[F.sum(name).alias(name) for name in COUNTS])


def snapshot_hours(flights: DataFrame) -> DataFrame:
    """The snapshot hours of flight rows, one row each."""
    return flights.select(epoch_hour("snapshot_time").alias("snap_hour")).distinct()


def affected_hours(flights: DataFrame, weather: DataFrame, late_hours: Sequence[int]) -> DataFrame:
    """Snapshot hours that are matched with weather of one of ``late_hours`` (epoch seconds), now that it is there.

    These are the late hours themselves, and the hours after them up to the next weather.
    """
    matched = spatial.HourMap(with_run_hour(weather)).attach(flights.select("snapshot_time").distinct())
    return matched.where(F.col("station_hour").isin(list(late_hours))).select("snap_hour").distinct()


def impact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups whose counts differ between two storm impact tables, with 0 where a table lacks the group."""
    both = before.withColumn("side", F.lit("old")).unionByName(after.withColumn("side", F.lit("new")))
    names = {"count": "count", "flights_in_storm": "storm"}
    sides = [
        F.coalesce(F.sum(F.when(F.col("side") == side, F.col(column))), F.lit(0)).cast("long").alias(f"{side}_{name}")
        for column, name in names.items()
        for side in ("old", "new")
    ]
    # Grouping matches null countries and cities with each other, as a join would not.
    changed = both.groupBy(*gold.STORM_IMPACT_KEYS).agg(*sides)
    return changed.where("old_count != new_count OR old_storm != new_storm")
