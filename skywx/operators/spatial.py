"""Nearest weather city per aircraft position.

Comparing every aircraft with every city and keeping the pairs within a +-2
degree box would be a cross product.  Here the box test becomes an equi-join on
grid cells:

* each position gets the cell ``(floor(lat / d), floor(lon / d))`` with ``d`` a
  hair above the box size, so a partner within the box is at most one cell away;
* each city is copied to its 3 x 3 neighbourhood of cells (cities are few,
  aircraft many, so the small side is the one replicated);
* the join key is ``(station_hour, cell_lat, cell_lon)`` and the exact box test
  stays as a residual filter.  A position lies in exactly one cell, so no pair
  is produced twice.

Cities are only matched to positions of their hour: a snapshot uses the weather
files of the latest run hour at or before the snapshot's hour.  The hour map is
built from the stations alone on the hour dimension (one row per hour of
history, independent of data volume) and broadcast; flights are scanned once.

The replicated city side is broadcast only after its row count was checked
against ``broadcast_max_rows``; beyond that the join runs as a shuffle join on
the cell key and adaptive execution splits hot cells (dense airports, a
placeholder address reported many times per snapshot).

Jobs that need only the nearest stations do not list all pairs: they join each
position with the stations that :mod:`skywx.operators.nearest_spots` finds for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skywx.functions.geo import grid_cell, haversine_km, in_box
from skywx.functions.timefmt import epoch_hour, instant, utc_date
from skywx.operators.flights import FLIGHT_COLUMNS, positioned
from skywx.operators.nearest_spots import nearest_spots
from skywx.operators.ranking import asc, desc, materialized, rank_spread, top_per_group
from skywx.operators.weather import SILVER_WEATHER_COLUMNS, with_run_hour
from skywx.session import checkpoint_root

BOX_DEGREES = 2.0
# Upper bound on replicated city-cell rows shipped to every task.
BROADCAST_MAX_ROWS = 500_000

STATION_COLUMNS = SILVER_WEATHER_COLUMNS


def station_order() -> list[Column]:
    """Order of stations at the same distance: least country, city, newest report stamp, least condition; nulls last."""
    return [asc("country"), asc("city"), desc("timestamp_sil"), asc("weather")]


def nearest_order(*extra: Column) -> list[Column]:
    """Candidate order: least distance (to 9 places), then :func:`station_order`, then ``extra``."""
    return [F.round(F.col("distance_km"), 9).asc_nulls_last(), *station_order(), *extra]


def stations_of(weather: DataFrame) -> DataFrame:
    """Silver weather rows usable as stations (both coordinates present), with run_hour."""
    return with_run_hour(weather.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()))


class HourMap:
    """snapshot hour -> station hour (the latest weather run hour at or before it).

    Built from the weather's run hours alone: one row per hour between the first and the
    last run hour (the hour dimension, bounded by the span of history, not by
    data volume), plus the rule that any later hour uses the last run.  Flights
    are therefore not scanned to build it.
    """

    def __init__(self, weather: DataFrame):
        stats = weather.agg(
            F.count(F.lit(1)).alias("rows"), F.min("run_hour").alias("lo"), F.max("run_hour").alias("hi")
        ).first()
        self.station_rows = int(stats["rows"])
        self.first_run = stats["lo"]
        self.last_run = stats["hi"]
        spark = weather.sparkSession
        if self.first_run is None:
            self.table = spark.createDataFrame([], "snap_hour long, station_hour long")
            return
        hours = spark.range(1).select(
            F.explode(F.sequence(F.lit(self.first_run), F.lit(self.last_run), F.lit(3600))).alias("hour")
        )
        runs = weather.select(F.col("run_hour").alias("hour")).distinct().withColumn("run", F.col("hour"))
        marks = hours.withColumn("run", F.lit(None).cast("long")).unionByName(runs)
        # The default RANGE frame includes the run of the same hour.
        w = Window.orderBy("hour")
        self.table = (
            marks.select(F.col("hour").alias("snap_hour"), F.max("run").over(w).alias("station_hour"))
            .distinct()
        )

    def attach(self, flights: DataFrame, how: str = "inner") -> DataFrame:
        """Flights with ``snap_hour`` and ``station_hour``; ``how='inner'`` drops
        flights whose hour has no weather at or before it."""
        f = flights.withColumn("snap_hour", epoch_hour("snapshot_time"))
        if self.last_run is None:
            return f.withColumn("station_hour", F.lit(None).cast("long")).where(F.lit(how != "inner"))
        joined = f.join(self.table, "snap_hour", "left").withColumn(
            "station_hour",
            F.coalesce(F.col("station_hour"), F.when(F.col("snap_hour") > F.lit(self.last_run), F.lit(self.last_run))),
        )
        return joined.where(F.col("station_hour").isNotNull()) if how == "inner" else joined

    def used_stations(self, stations: DataFrame) -> DataFrame:
        """Stations keyed by ``station_hour`` (every run hour can be used)."""
        return stations.withColumnRenamed("run_hour", "station_hour")


def _cell_size(degrees: float) -> float:
    # Slightly wider than the box so that points within the box are at most one
    # cell apart even when one sits exactly on a cell edge.
    return degrees * 1.000001


def replicate_to_neighbour_cells(stations: DataFrame, degrees: float) -> DataFrame:
    """Copy each station to the 3 x 3 cells around its own cell."""
    d = _cell_size(degrees)
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    return (
        stations.withColumn("_dlat", F.explode(offsets))
        .withColumn("_dlon", F.explode(offsets))
        .withColumn("_cell_lat", grid_cell("lat", d) + F.col("_dlat"))
        .withColumn("_cell_lon", grid_cell("lon", d) + F.col("_dlon"))
        .drop("_dlat", "_dlon")
    )


def sized_broadcast(df: DataFrame, rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its checked row count fits the bound."""
    return F.broadcast(df) if rows <= max_rows else df


def box_pairs(
    flights: DataFrame,
    weather: DataFrame,
    degrees: float = BOX_DEGREES,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    hours: HourMap | None = None,
) -> DataFrame:
    """All (flight row, station) pairs of the flight's weather hour within the box.

    ``flights``: silver flight rows; ``weather``: silver weather rows.  Output:
    the flight columns, ``snap_hour``/``station_hour``, the station columns and
    ``distance_km``.  Repeated flight rows give repeated pairs.
    """
    stations = stations_of(weather)
    hours = hours or HourMap(with_run_hour(weather))
    f = materialized(hours.attach(positioned(flights)))
    s = sized_broadcast(
        replicate_to_neighbour_cells(hours.used_stations(stations), degrees), hours.station_rows * 9, broadcast_max_rows
    )
    d = _cell_size(degrees)
    f = f.withColumn("_cell_lat", grid_cell("latitude", d)).withColumn("_cell_lon", grid_cell("longitude", d))
    pairs = f.join(s, ["station_hour", "_cell_lat", "_cell_lon"]).where(
        in_box("latitude", "longitude", "lat", "lon", degrees)
    )
    return pairs.drop("_cell_lat", "_cell_lon").withColumn(
        "distance_km", haversine_km("latitude", "longitude", "lat", "lon")
    )


def first_at_spot(stations: DataFrame, k: int) -> DataFrame:
    """The stations that can be among the first ``k`` in nearest order of any position.

    Reports of one hour and place are equally far from a position, so their order is the same for
    all of them.  Several feeds may report a place; the others would repeat every position near it.
    """
    return top_per_group(stations, ["station_hour", "lat", "lon"], station_order(), k)


def nearest_pairs(
    flights: DataFrame, weather: DataFrame, k: int = 1, degrees: float = BOX_DEGREES, hours: HourMap | None = None
) -> DataFrame:
    """The rows of :func:`box_pairs` that can be among the first ``k`` of a position in nearest order."""
    hours = hours or HourMap(with_run_hour(weather))
    stations = hours.used_stations(stations_of(weather))
    f = hours.attach(positioned(flights))
    spots = nearest_spots(f, stations, degrees, k)
    found = spots.join(first_at_spot(stations, k), ["station_hour", "lat", "lon"])
    return f.join(found, ["station_hour", "latitude", "longitude"]).withColumn(
        "distance_km", haversine_km("latitude", "longitude", "lat", "lon")
    )


def rank_candidates(pairs: DataFrame, keys: Sequence[str] = ("icao24", "snapshot_time"), k: int | None = None, *extra: Column) -> DataFrame:
    """Number each position's candidates in nearest order into ``rank``; keep
    the first ``k`` when given (top-k is cut map-side by ``WindowGroupLimit``)."""
    checkpoint_root(pairs.sparkSession)
    order = nearest_order(*extra)
    if k is None:
        # Every candidate is kept, so a hot position group cannot be cut down
        # map-side; rank it spread over tasks instead of in one window partition.
        return rank_spread(pairs, list(keys), order, "rank")
    return top_per_group(pairs, list(keys), order, k, rank_col="rank")


ENRICHED_COLUMNS = (
    [c for c in FLIGHT_COLUMNS]
    + ["snapshot_time", "source_doc", "processed_timestamp", "day"]
    + list(STATION_COLUMNS)
    + ["distance_km", "processing_date", "year", "month", "rank"]
)


def enrich(
    flights: DataFrame,
    weather: DataFrame,
    as_of_epoch: int,
    keys: Sequence[str] = ("icao24", "snapshot_time"),
    degrees: float = BOX_DEGREES,
    hours: HourMap | None = None,
) -> DataFrame:
    """Attach the nearest station within the box to each group of ``keys``.

    With the default keys this is one row per aircraft and snapshot; with
    ``keys=["icao24"]`` one row per aircraft over all snapshots (earliest
    snapshot wins remaining ties).  ``processing_date`` is the UTC date of the
    run and ``year``/``month`` are taken from it; the flight's ``day`` is kept.
    """
    pairs = nearest_pairs(flights, weather, 1, degrees, hours)
    extra = [] if "snapshot_time" in keys else [asc("snapshot_time")]
    best = rank_candidates(pairs, keys, 1, *extra)
    pdate = utc_date(as_of_epoch)
    return best.select(
        *FLIGHT_COLUMNS,
        "snapshot_time",
        "source_doc",
        "processed_timestamp",
        "day",
        *STATION_COLUMNS,
        "distance_km",
        pdate.alias("processing_date"),
        F.year(pdate).alias("year"),
        F.month(pdate).alias("month"),
        F.col("rank").cast("int").alias("rank"),
    )


def unmatched_positions(flights: DataFrame, weather: DataFrame, degrees: float = BOX_DEGREES) -> DataFrame:
    """Positioned flight rows with no station in the box (rows kept as they repeat).

    A row without weather for its hour has no candidate either, so it is listed.
    Candidates depend only on the snapshot and the position, so the matched set
    is taken over distinct (snapshot_time, latitude, longitude).
    """
    return positioned(flights).join(matched_spots(flights, weather, degrees), SPOT, "left_anti")


SPOT = ["snapshot_time", "latitude", "longitude"]


def matched_spots(flights: DataFrame, weather: DataFrame, degrees: float = BOX_DEGREES) -> DataFrame:
    """Distinct snapshot positions that have a station in the box."""
    hours = HourMap(with_run_hour(weather))
    f = hours.attach(positioned(flights).select(*SPOT))
    spots = nearest_spots(f, hours.used_stations(stations_of(weather)), degrees)
    return f.join(spots, ["station_hour", "latitude", "longitude"], "left_semi").select(*SPOT).distinct()


__all__ = [
    "BOX_DEGREES",
    "nearest_order",
    "stations_of",
    "HourMap",
    "replicate_to_neighbour_cells",
    "box_pairs",
    "nearest_pairs",
    "rank_candidates",
    "enrich",
    "unmatched_positions",
    "instant",
]
