"""Where to add weather cities, for the aircraft positions that find none."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywx.operators.spatial import BOX_DEGREES

#: Whole degrees at which a city can be placed.
LATITUDES, LONGITUDES = (-90, 90), (-180, 179)


def _first_and_last(value: str, degrees: float, bounds: tuple[int, int]) -> tuple[Column, Column]:
    """The first and last whole degree within ``degrees`` of a coordinate, inside ``bounds``."""
    x = F.greatest(F.least(F.col(value).cast("double"), F.lit(1000.0)), F.lit(-1000.0))  # no place is near either
    reach = int(degrees)

    def nearest(outer: Column, inward: int) -> Column:
        return F.when(F.abs(outer - x) <= degrees, outer).otherwise(outer + inward).cast("int")

    first, last = nearest(F.floor(x) - reach, 1), nearest(F.ceil(x) + reach, -1)
    return F.greatest(first, F.lit(bounds[0])), F.least(last, F.lit(bounds[1]))


def covering_places(positions: DataFrame, degrees: float = BOX_DEGREES) -> DataFrame:
    """How many positions can be covered from the same places: ``south``, ``north``, ``west``, ``east``, ``positions``.

    Nearby positions share their places, so there are at most two rows per whole
    degree of latitude and longitude each, about 260,000, however many positions.
    """
    south, north = _first_and_last("latitude", degrees, LATITUDES)
    west, east = _first_and_last("longitude", degrees, LONGITUDES)
    places = {"south": south, "north": north, "west": west, "east": east}
    return positions.withColumns(places).groupBy(*places).agg(F.count(F.lit(1)).alias("positions"))


def weather_city_plan(unmatched: DataFrame, k: int = 20, degrees: float = BOX_DEGREES) -> DataFrame:
    """Up to ``k`` places, each the one that covers the most positions still without weather.

    ``unmatched`` holds the positions without a city in reach (icao24,
    snapshot_time, latitude, longitude); repeated ones count once.  A place covers
    what lies within ``degrees``, a whole number, on both axes.  Ties go to the least latitude, then the
    least longitude.  Spark counts the positions; the choice then works on a summary whose size
    the globe bounds (see :func:`covering_places`).
    """
    distinct = unmatched.select("icao24", "snapshot_time", "latitude", "longitude").distinct()
    groups = covering_places(distinct, degrees).toPandas()
    still_open = int(groups["positions"].sum())
    groups = groups[(groups.south <= groups.north) & (groups.west <= groups.east)]
    south, north = (groups[side].to_numpy() - LATITUDES[0] for side in ("south", "north"))
    west, east = (groups[side].to_numpy() - LONGITUDES[0] for side in ("west", "east"))
    left = groups["positions"].to_numpy().copy()
    chosen = []
    while len(chosen) < k:
        # Corners of each group's rectangle of places; summed up along both axes they give every place's count.
        corners = np.zeros((LATITUDES[1] - LATITUDES[0] + 2, LONGITUDES[1] - LONGITUDES[0] + 2), dtype=np.int64)
        for row, column, sign in ((south, west, 1), (north + 1, west, -1), (south, east + 1, -1), (north + 1, east + 1, 1)):
            np.add.at(corners, (row, column), sign * left)
        covered = corners.cumsum(0).cumsum(1)
        lat, lon = np.unravel_index(covered.argmax(), covered.shape)
        gain = int(covered[lat, lon])
        if gain == 0:
            break
        still_open -= gain
        left[(south <= lat) & (lat <= north) & (west <= lon) & (lon <= east)] = 0
        chosen.append((len(chosen) + 1, int(lat) + LATITUDES[0], int(lon) + LONGITUDES[0], gain, still_open))
    return unmatched.sparkSession.createDataFrame(chosen, "place int, lat int, lon int, new_positions long, open_positions long")
