"""Flights cut out of aircraft tracks, the routes they serve, and how traffic goes with the weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skywx.functions.geo import haversine_km
from skywx.functions.labels import is_storm
from skywx.functions.timefmt import epoch_hour
from skywx.operators.flights import positioned
from skywx.operators.gold import CITY_KEYS, exact_sum
from skywx.operators.weather import with_run_hour


def flight_efficiency(flights: DataFrame) -> DataFrame:
    """Flights of at least two snapshots, with the distance flown and the direct one.

    A flight ends where the aircraft is on the ground; snapshots without it don't
    end it.  Aircraft with two positions in one snapshot are left out, as several
    vehicles share such an address.
    """
    spot = F.struct("latitude", "longitude")
    seen = (
        positioned(flights)
        .where("icao24 IS NOT NULL")
        .groupBy("icao24", "snapshot_time")
        .agg(F.min(spot).alias("spot"), F.max(spot).alias("other"), F.max(F.coalesce("on_ground", F.lit(False))).alias("grounded"))
    )
    aircraft = Window.partitionBy("icao24")
    so_far = aircraft.orderBy("snapshot_time")
    aloft = (
        seen.withColumn("several", F.max(F.col("spot") != F.col("other")).over(aircraft))
        .where(~F.col("several"))
        .withColumn("flight", F.count_if("grounded").over(so_far))
        .where(~F.col("grounded"))
    )
    before = F.lag("spot").over(Window.partitionBy("icao24", "flight").orderBy("snapshot_time"))
    legs = aloft.withColumn("before", before).withColumn(
        "leg_km", haversine_km("before.latitude", "before.longitude", "spot.latitude", "spot.longitude")
    )
    tracks = legs.groupBy("icao24", "flight").agg(
        F.min("snapshot_time").alias("start_time"),
        F.max("snapshot_time").alias("end_time"),
        F.count("*").alias("snapshots"),
        F.sum("leg_km").alias("track_km"),
        F.min_by("spot", "snapshot_time").alias("first"),
        F.max_by("spot", "snapshot_time").alias("last"),
    )
    direct = haversine_km("first.latitude", "first.longitude", "last.latitude", "last.longitude")
    return (
        tracks.where("snapshots > 1")
        .withColumn("direct_km", direct)
        .withColumn("efficiency", F.when(F.col("track_km") != 0, F.col("direct_km") / F.col("track_km")))
        .select("icao24", "start_time", "end_time", "snapshots", "track_km", "direct_km", "efficiency")
    )


def route_storm_impact(efficiency: DataFrame, enriched: DataFrame) -> DataFrame:
    """Flights per pair of cities, those that met a storm, and how direct both kinds were.

    Every match goes to the last flight of its aircraft that began at or before
    it, found in one pass over the aircraft's flights and matches by time.
    """
    flight = F.struct("start_time", "end_time", "efficiency")
    match = F.struct("country", "city", is_storm("description").alias("storm"))
    starts = efficiency.select("icao24", F.col("start_time").alias("time"), flight.alias("flight"))
    matches = enriched.where("icao24 IS NOT NULL").select("icao24", F.col("snapshot_time").alias("time"), match.alias("match"))
    events = starts.unionByName(matches, allowMissingColumns=True)
    # The default frame takes in all events of the same time.
    latest = F.last("flight", ignorenulls=True).over(Window.partitionBy("icao24").orderBy("time"))
    on_way = events.withColumn("flight", latest).where(F.col("match").isNotNull() & (F.col("time") <= F.col("flight.end_time")))

    def city_at(time: str) -> Column:
        return F.max(F.when(F.col("time") == F.col(f"flight.{time}"), F.struct("match.country", "match.city")))

    flown = on_way.groupBy("icao24", "flight").agg(
        city_at("start_time").alias("origin"), city_at("end_time").alias("destination"), F.max(F.coalesce("match.storm", F.lit(False))).alias("storm")
    )
    routes = flown.where("origin IS NOT NULL AND destination IS NOT NULL").select(
        *[F.col(f"{end}.{part}").alias(f"{end}_{part}") for end in ("origin", "destination") for part in ("country", "city")],
        "storm",
        F.col("flight.efficiency").alias("efficiency"),
    )
    return routes.groupBy("origin_country", "origin_city", "destination_country", "destination_city").agg(
        F.count("*").alias("flights"),
        F.count_if("storm").alias("storm_flights"),
        F.avg(F.when(F.col("storm"), F.col("efficiency"))).alias("storm_efficiency"),
        F.avg(F.when(~F.col("storm"), F.col("efficiency"))).alias("clear_efficiency"),
    )


MEASURES = {"temp": "temp", "humidity": "humidity", "wind": "wind_speed"}


def city_traffic_weather(weather: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per city, how its hourly number of matched aircraft goes with temperature, humidity and wind, and with storms.

    Every hour with a report counts, also without aircraft.  Reports and traffic
    meet in one aggregation, which also matches null keys with each other.
    """
    hourly = with_run_hour(weather).groupBy(*CITY_KEYS, F.col("run_hour").alias("hour")).agg(
        F.max(F.coalesce(is_storm("description"), F.lit(False))).alias("stormy"),
        *[F.try_divide(exact_sum(column), F.count(column)).cast("double").alias(name) for name, column in MEASURES.items()],
    )
    traffic = enriched.groupBy(*CITY_KEYS, epoch_hour("snapshot_time").alias("hour")).agg(F.count("*").alias("traffic"))
    both = hourly.unionByName(traffic, allowMissingColumns=True).groupBy(*CITY_KEYS, "hour")
    hours = both.agg(F.coalesce(F.max("traffic"), F.lit(0)).alias("traffic"), *[F.max(name).alias(name) for name in ("stormy", *MEASURES)])

    def correlation(name: str) -> Column:
        known = F.when(F.col(name).isNotNull(), F.col("traffic"))
        varied = (F.min(known) < F.max(known)) & (F.min(name) < F.max(name))
        spread = F.stddev_pop(known) * F.stddev_pop(name)
        return F.when(varied, F.round(F.try_divide(F.covar_pop("traffic", name), spread), 6)).alias(f"{name}_correlation")

    return hours.where("stormy IS NOT NULL").groupBy(*CITY_KEYS).agg(
        F.count("*").alias("hours"),
        *map(correlation, MEASURES),
        F.avg(F.when(F.col("stormy"), F.col("traffic"))).alias("storm_traffic"),
        F.avg(F.when(~F.col("stormy"), F.col("traffic"))).alias("clear_traffic"),
    )
