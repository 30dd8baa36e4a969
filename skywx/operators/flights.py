"""Silver flights: landed state vectors to typed, stamped aircraft rows.

A state vector is a positional array of JSON tokens.  Decoding is one narrow
``select`` of ``get(state, i)`` typed strictly, so the whole job stays inside
whole-stage code generation with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywx.functions.parse import strict_typed
from skywx.functions.timefmt import IST_ZONE, instant, wall_clock

# The state-vector slots, in order (slot i holds the i-th name), with their silver types.
STATE_SLOTS = (
    ("icao24", "string"),
    ("callsign", "string"),
    ("origin_country", "string"),
    ("time_position", "bigint"),
    ("last_contact", "bigint"),
    ("longitude", "float"),
    ("latitude", "float"),
    ("baro_altitude", "float"),
    ("on_ground", "boolean"),
    ("velocity", "float"),
    ("true_track", "float"),
    ("vertical_rate", "float"),
    ("sensors", "string"),
    ("geo_altitude", "float"),
    ("squawk", "string"),
    ("spi", "boolean"),
    ("position_source", "int"),
)

FLIGHT_COLUMNS = [name for name, _ in STATE_SLOTS]
SILVER_FLIGHT_COLUMNS = FLIGHT_COLUMNS + [
    "snapshot_time",
    "source_doc",
    "processed_timestamp",
    "year",
    "month",
    "day",
]


def slot_text(state_col: str, index: int):
    """Token text of a slot; a missing slot or JSON null gives null."""
    return F.get(F.col(state_col), index)


def decode_slots(state_col: str = "state") -> list:
    """Typed flight columns decoded from a positional state array."""
    return [strict_typed(slot_text(state_col, i), t).alias(n) for i, (n, t) in enumerate(STATE_SLOTS)]


def processing_stamp_columns(as_of_epoch: int, zone: str = IST_ZONE) -> list:
    """processed_timestamp (as_of as wall-clock time of ``zone``) and its calendar parts."""
    stamp = wall_clock(instant(as_of_epoch), zone)
    return [
        stamp.alias("processed_timestamp"),
        F.year(stamp).alias("year"),
        F.month(stamp).alias("month"),
        F.dayofmonth(stamp).alias("day"),
    ]


def silver_flights(states: DataFrame, as_of_epoch: int, zone: str = IST_ZONE) -> DataFrame:
    """Typed silver flight rows from landed state rows (doc_name, doc_time, state).

    One row per non-null state, repeats kept.  ``snapshot_time`` is the
    document's time and ``source_doc`` its name.
    """
    return states.where(F.col("state").isNotNull()).select(
        *decode_slots("state"),
        F.col("doc_time").cast("long").alias("snapshot_time"),
        F.col("doc_name").alias("source_doc"),
        *processing_stamp_columns(as_of_epoch, zone),
    )


def positioned(flights: DataFrame) -> DataFrame:
    """Flight rows that carry both coordinates."""
    return flights.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def decode_choice_states(choice_states: DataFrame, state_col: str = "state") -> DataFrame:
    """Typed flight columns from states whose slots arrive as choice structs.

    Each slot is unwrapped to text first, so typing follows exactly the same
    strict rules as text tokens.
    """
    from skywx.functions.parse import unwrap_choice

    text = F.transform(F.col(state_col), lambda slot: unwrap_choice(slot))
    return choice_states.select(text.alias("_text")).select(*decode_slots("_text"))
