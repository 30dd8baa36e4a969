"""Column -> Column helpers; all are built-in Spark expressions (no Python UDFs)."""

from skywx.functions.geo import EARTH_RADIUS_KM, haversine_km, in_box, grid_cell
from skywx.functions.labels import STORM_DESCRIPTIONS, is_storm
from skywx.functions.parse import (
    strict_bigint,
    strict_int,
    strict_float,
    strict_boolean,
    strip_unicode_space,
)
from skywx.functions.timefmt import (
    IST_ZONE,
    wall_clock,
    name_stamp,
    hour_start,
    epoch_hour,
    utc_date_of_epoch,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "haversine_km",
    "in_box",
    "grid_cell",
    "STORM_DESCRIPTIONS",
    "is_storm",
    "strict_bigint",
    "strict_int",
    "strict_float",
    "strict_boolean",
    "strip_unicode_space",
    "IST_ZONE",
    "wall_clock",
    "name_stamp",
    "hour_start",
    "epoch_hour",
    "utc_date_of_epoch",
]
