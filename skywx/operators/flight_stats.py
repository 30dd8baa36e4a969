"""Reports over silver flight rows and landed documents.

Each report is one aggregation with map-side partial aggregation; distinct
counts are planned by Spark as a two-level aggregation on (group, value), so a
hot group (a placeholder address in every snapshot) is spread over tasks by its
values before the final count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skywx.functions.geo import haversine_km
from skywx.functions.timefmt import epoch_hour
from skywx.operators.flights import STATE_SLOTS, decode_slots, positioned, slot_text


def aircraft_per_country_snapshot(flights: DataFrame) -> DataFrame:
    """Distinct aircraft, airborne aircraft and states per snapshot and registration country."""
    return flights.groupBy("snapshot_time", "origin_country").agg(
        F.count_distinct("icao24").alias("aircraft"),
        F.count_distinct(F.when(F.col("on_ground") == F.lit(False), F.col("icao24"))).alias("airborne"),
        F.count(F.lit(1)).alias("states"),
    )


def aircraft_density_grid(flights: DataFrame) -> DataFrame:
    """Distinct aircraft and positions per one-degree cell and snapshot."""
    p = positioned(flights)
    return p.groupBy(
        "snapshot_time",
        F.floor(F.col("latitude").cast("double")).cast("int").alias("cell_lat"),
        F.floor(F.col("longitude").cast("double")).cast("int").alias("cell_lon"),
    ).agg(F.count_distinct("icao24").alias("aircraft"), F.count(F.lit(1)).alias("positions"))


def rows_of_repeated_addresses(flights: DataFrame) -> DataFrame:
    """The rows of addresses reported more than once in their snapshot, with the number of ``rows``."""
    keys = ["snapshot_time", "icao24"]
    counts = flights.where(F.col("icao24").isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return flights.join(counts.where(F.col("rows") > 1), keys)


def repeated_addresses_per_snapshot(flights: DataFrame) -> DataFrame:
    """Addresses reported more than once in one snapshot.

    Most addresses are reported once, so their positions and callsigns are never gathered.
    """
    pos = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.struct("latitude", "longitude"))
    return (
        rows_of_repeated_addresses(flights)
        .groupBy("snapshot_time", "icao24", "rows")
        .agg(F.count_distinct(pos).alias("distinct_positions"), F.count_distinct("callsign").alias("callsigns"))
    )


def stale_positions(flights: DataFrame, max_age: int = 300) -> DataFrame:
    """States whose position fix is more than ``max_age`` seconds older than the snapshot."""
    age = F.col("snapshot_time") - F.col("time_position")
    return flights.where(F.col("time_position").isNotNull() & (age > max_age)).select(
        "icao24", "snapshot_time", "time_position", age.alias("age"), "source_doc"
    )


def position_latency_per_snapshot(flights: DataFrame) -> DataFrame:
    """Mean and maximum age of the position fixes of each document."""
    age = F.col("snapshot_time") - F.col("time_position")
    return (
        flights.where(F.col("time_position").isNotNull())
        .groupBy("source_doc")
        .agg(F.min("snapshot_time").alias("snapshot_time"), F.count(F.lit(1)).alias("fixes"), F.avg(age).alias("mean_age"), F.max(age).alias("max_age"))
    )


def frequent_addresses(flights: DataFrame, share: float = 0.01) -> DataFrame:
    """Addresses holding more than ``share`` of all rows, with their row counts.

    Counts are exact: a partial/final count per address shuffles one row per
    address and task, which stays small however hot an address is.
    """
    total = flights.count()
    counts = flights.where(F.col("icao24").isNotNull()).groupBy("icao24").agg(F.count(F.lit(1)).alias("rows_estimate"))
    return counts.where(F.col("rows_estimate") > F.lit(share * total))


def aircraft_track_distance(flights: DataFrame) -> DataFrame:
    """Distance flown between consecutive snapshots, per aircraft with one position per snapshot.

    Positions are first reduced to distinct (icao24, snapshot, lat, lon); an
    aircraft qualifies when no snapshot holds two positions.  The ordered legs
    are a ``lag`` over each aircraft's snapshots, whose count is bounded by the
    number of snapshots, not by the data volume.
    """
    p = (
        flights.where(F.col("icao24").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("icao24", "snapshot_time", "latitude", "longitude")
        .distinct()
    )
    per_snapshot = p.groupBy("icao24", "snapshot_time").agg(
        F.count(F.lit(1)).alias("n"), F.first("latitude").alias("latitude"), F.first("longitude").alias("longitude")
    )
    bad = per_snapshot.where(F.col("n") > 1).select("icao24").distinct()
    good = per_snapshot.join(bad, "icao24", "left_anti")
    w = Window.partitionBy("icao24").orderBy("snapshot_time")
    legs = good.withColumn(
        "leg_km",
        haversine_km(F.lag("latitude").over(w), F.lag("longitude").over(w), F.col("latitude"), F.col("longitude")),
    )
    return legs.groupBy("icao24").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count("leg_km").alias("legs"),
        F.coalesce(F.sum("leg_km"), F.lit(0.0)).alias("track_km"),
        F.max("leg_km").alias("max_leg_km"),
    )


# --------------------------------------------------------------------------- landed documents


def flight_slot_quality(states: DataFrame) -> DataFrame:
    """Per landed document: states, short states, unreadable slots, states
    without a position and exact repeats (landed state rows as input)."""
    typed = decode_slots("state")
    bad_terms = [
        (slot_text("state", i).isNotNull() & typed[i].isNull()).cast("int")
        for i, (_, kind) in enumerate(STATE_SLOTS)
        if kind != "string"
    ]
    bad = bad_terms[0]
    for term in bad_terms[1:]:
        bad = bad + term
    lat, lon = typed[6], typed[5]
    s = states.where(F.col("state").isNotNull())
    per_state = s.groupBy("doc_name", "state").agg(F.count(F.lit(1)).alias("copies"))
    repeats = per_state.groupBy("doc_name").agg(F.sum(F.col("copies") - 1).alias("repeated_states"))
    base = states.groupBy("doc_name").agg(
        F.count("state").alias("states"),
        F.count_if(F.col("state").isNotNull() & (F.size("state") < 17)).alias("short_states"),
        F.coalesce(F.sum(F.when(F.col("state").isNotNull(), bad)), F.lit(0)).cast("long").alias("bad_values"),
        F.count_if(F.col("state").isNotNull() & (lat.isNull() | lon.isNull())).alias("no_position"),
    )
    return base.join(repeats, "doc_name", "left").select(
        "doc_name",
        "states",
        "short_states",
        "bad_values",
        "no_position",
        F.coalesce("repeated_states", F.lit(0)).cast("long").alias("repeated_states"),
    )


def is_short() -> Column:
    """Whether a state has fewer slots than it should."""
    return F.size("state") < len(STATE_SLOTS)


def is_unreadable() -> Column:
    """Whether a state holds a value that is not of its slot's type."""
    typed, unreadable = decode_slots("state"), F.lit(False)
    for i, (_, kind) in enumerate(STATE_SLOTS):
        if kind != "string":
            unreadable = unreadable | (slot_text("state", i).isNotNull() & typed[i].isNull())
    return unreadable


def quarantined_states(states: DataFrame) -> DataFrame:
    """Short or unreadable states with their document name and the reason."""
    return states.where(F.col("state").isNotNull() & (is_short() | is_unreadable())).select(
        "doc_name", "state", F.when(is_short(), F.lit("short")).otherwise(F.lit("unreadable")).alias("reason")
    )


def feed_of(doc_name_col: str = "doc_name"):
    """Folder part of a landed name: between its first and last slash."""
    return F.regexp_extract(F.col(doc_name_col), r"^[^/]*/(.*)/[^/]*$", 1)


def late_documents(states: DataFrame) -> DataFrame:
    """Documents that landed after a document of a later snapshot of the same feed.

    Documents are counted on a grid of snapshot hour by landing hour.  Whole
    cells of later snapshots and earlier landings add their counts, so the cells
    compared grow with the hours of history alone.  Single documents are compared
    only where they share the snapshot hour or the landing hour.
    """
    docs = states.select("doc_name", "doc_time", "landed_at").distinct()
    docs = docs.withColumns(
        {"feed": feed_of(), "snapshot_hour": epoch_hour("doc_time"), "landing_hour": epoch_hour(F.unix_seconds("landed_at"))}
    )
    cell = ["feed", "snapshot_hour", "landing_hour"]
    cells = docs.groupBy(*cell).agg(F.count(F.lit(1)).alias("documents"))
    later = cells.toDF("feed", "later_snapshot", "earlier_landing", "overtaken_by")
    whole = cells.join(later, "feed").where("later_snapshot > snapshot_hour AND earlier_landing < landing_hour")
    overtaking = docs.toDF("other_name", "other_time", "other_landed", "feed", "snapshot_hour", "landing_hour")
    same_snapshot = docs.join(overtaking.drop("landing_hour"), ["feed", "snapshot_hour"]).where(
        "other_time > doc_time AND other_landed < landed_at"
    )
    same_landing = docs.join(overtaking.withColumnRenamed("snapshot_hour", "other_hour"), ["feed", "landing_hour"]).where(
        "other_hour > snapshot_hour AND other_landed < landed_at"
    )
    key = ["doc_name", "doc_time", "landed_at"]
    counts = [
        docs.join(whole.groupBy(*cell).agg(F.sum("overtaken_by").alias("overtaken_by")), cell).select(*key, "overtaken_by"),
        *[pairs.groupBy(*key).agg(F.count(F.lit(1)).alias("overtaken_by")) for pairs in (same_snapshot, same_landing)],
    ]
    return (
        counts[0].union(counts[1]).union(counts[2])
        .groupBy(*key)
        .agg(F.sum("overtaken_by").alias("overtaken_by"))
        .select(*key, (F.unix_seconds("landed_at") - F.col("doc_time")).alias("delay_seconds"), "overtaken_by")
    )


def document_census(docs: DataFrame) -> DataFrame:
    """Per landed document (doc_name, time, states): states listed, short states
    and distinct addresses, computed on the document's arrays before decoding."""
    states = F.coalesce(F.col("states"), F.array())
    first_slots = F.filter(F.transform(states, lambda s: F.get(s, 0)), lambda a: a.isNotNull())
    return docs.select(
        "doc_name",
        "time",
        F.size(states).cast("long").alias("states_listed"),
        F.size(F.filter(states, lambda s: F.size(s) < 17)).cast("long").alias("short_states"),
        F.size(F.array_distinct(first_slots)).cast("long").alias("distinct_addresses"),
    )
