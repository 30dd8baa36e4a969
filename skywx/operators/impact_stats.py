"""Reports over enriched rows (aircraft positions matched to their nearest city)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywx.functions.labels import STORM_DESCRIPTIONS, is_storm
from skywx.functions.timefmt import hour_start
from skywx.operators.gold import event_date

DAY_CITY = ["date", "country", "city"]


def distinct_aircraft_per_city_day(enriched: DataFrame, labels: Sequence[str] = STORM_DESCRIPTIONS) -> DataFrame:
    """Distinct aircraft, and distinct aircraft seen in a storm, per event date and city."""
    storm = is_storm("description", labels)
    return enriched.groupBy(event_date().alias("date"), "country", "city").agg(
        F.count_distinct("icao24").alias("aircraft"),
        F.count_distinct(F.when(storm, F.col("icao24"))).alias("storm_aircraft"),
    )


def storm_exposure_per_aircraft(enriched: DataFrame, labels: Sequence[str] = STORM_DESCRIPTIONS) -> DataFrame:
    """Per aircraft: matched snapshots, stormy ones, the first storm and the storm cities."""
    storm = is_storm("description", labels)
    return enriched.groupBy("icao24").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if(storm).alias("storm_snapshots"),
        F.min(F.when(storm, F.col("snapshot_time"))).alias("first_storm_time"),
        F.count_distinct(F.when(storm, F.struct("country", "city"))).alias("storm_cities"),
    )


def hourly_storm_share(enriched: DataFrame, labels: Sequence[str] = STORM_DESCRIPTIONS) -> DataFrame:
    """Matched positions, those near a storm and their share, per snapshot hour."""
    storm = is_storm("description", labels)
    return (
        enriched.groupBy(hour_start("snapshot_time").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("matched"), F.count_if(storm).alias("in_storm"))
        .withColumn("storm_share", F.col("in_storm") / F.col("matched"))
    )


def airborne_storm_exposure(enriched: DataFrame, labels: Sequence[str] = STORM_DESCRIPTIONS) -> DataFrame:
    """Storm impact of airborne aircraft only (on_ground false)."""
    storm = is_storm("description", labels)
    return (
        enriched.where(F.col("on_ground") == F.lit(False))
        .groupBy(event_date().alias("date"), "country", "city")
        .agg(
            F.count(F.lit(1)).alias("airborne"),
            F.count_if(storm).alias("airborne_in_storm"),
            F.count_distinct(F.when(storm, F.col("icao24"))).alias("aircraft"),
        )
    )


# Groups whose estimate is at most this are counted exactly.
EXACT_BELOW = 64


def approx_distinct_aircraft_per_city_day(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct aircraft per event date and city, estimated with HyperLogLog++.

    The sketch keeps a fixed-size state per group (no shuffle of distinct
    values).  Groups whose estimate is small are recounted exactly on their own
    rows only, so small groups are exact while large ones keep the sketch; at
    ``rsd`` 0.01 an exact count of 10 cannot be estimated above the threshold.
    """
    keys = [event_date().alias("date"), "country", "city"]
    est = enriched.groupBy(*keys).agg(F.approx_count_distinct("icao24", rsd).alias("aircraft_estimate"))
    small = est.where(F.col("aircraft_estimate") <= EXACT_BELOW).select(*DAY_CITY)
    dated = enriched.withColumn("date", event_date())
    cond = [dated[c].eqNullSafe(small[c]) for c in DAY_CITY]
    small_rows = dated.join(small, cond, "left_semi")
    exact = small_rows.groupBy(*DAY_CITY).agg(F.count_distinct("icao24").alias("exact"))
    cond2 = [est[c].eqNullSafe(exact[c]) for c in DAY_CITY]
    return est.join(exact, cond2, "left").select(
        *[est[c] for c in DAY_CITY],
        F.coalesce(exact["exact"], est["aircraft_estimate"]).cast("long").alias("aircraft_estimate"),
    )


def distance_quantiles_per_city(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the matched distance per city
    (Greenwald-Khanna summaries merged map-side; rank error 1/accuracy)."""
    q = F.percentile_approx("distance_km", [0.5, 0.9], accuracy)
    return (
        enriched.groupBy("country", "city")
        .agg(F.count(F.lit(1)).alias("matched"), q.alias("q"))
        .select("country", "city", "matched", F.col("q")[0].alias("median_km"), F.col("q")[1].alias("p90_km"))
    )


def aircraft_storm_entries(enriched: DataFrame, labels: Sequence[str] = STORM_DESCRIPTIONS) -> DataFrame:
    """Moments an aircraft flew into a storm: consecutive matched snapshots of one
    aircraft where the nearest city changed from a non-storm to a storm report.

    Enriched rows are one per (aircraft, snapshot), so each aircraft's ordered
    window is bounded by its number of snapshots.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("icao24").orderBy("snapshot_time")
    storm = is_storm("description", labels)
    steps = enriched.where(F.col("icao24").isNotNull()).select(
        "icao24",
        F.lag("snapshot_time").over(w).alias("from_snapshot"),
        F.col("snapshot_time").alias("to_snapshot"),
        F.lag("country").over(w).alias("from_country"),
        F.lag("city").over(w).alias("from_city"),
        F.lag(storm).over(w).alias("_was_storm"),
        F.col("country").alias("to_country"),
        F.col("city").alias("to_city"),
        F.col("description").alias("to_description"),
        storm.alias("_is_storm"),
    )
    return steps.where(F.col("from_snapshot").isNotNull() & ~F.col("_was_storm") & F.col("_is_storm")).drop(
        "_was_storm", "_is_storm"
    )
