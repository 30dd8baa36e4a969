"""Declared schemas of landed inputs; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

# One landed flight document: the snapshot time and its positional state vectors,
# every JSON token kept as text (JSON null stays null).
SNAPSHOT_DOCUMENT = T.StructType(
    [
        T.StructField("time", T.LongType()),
        T.StructField("states", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)

_CONDITION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("main", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("icon", T.StringType()),
    ]
)

# One city report of the weather service in its nested form.  ``main`` is read
# as text: the reader keeps the raw JSON of the object, which is parsed later so
# that a malformed measurement block is detectable.
WEATHER_REPORT = T.StructType(
    [
        T.StructField("coord", T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])),
        T.StructField("weather", T.ArrayType(_CONDITION)),
        T.StructField("base", T.StringType()),
        T.StructField("main", T.StringType()),
        T.StructField("visibility", T.LongType()),
        T.StructField(
            "wind",
            T.StructType(
                [
                    T.StructField("speed", T.DoubleType()),
                    T.StructField("deg", T.LongType()),
                    T.StructField("gust", T.DoubleType()),
                ]
            ),
        ),
        T.StructField("clouds", T.StructType([T.StructField("all", T.LongType())])),
        T.StructField("dt", T.LongType()),
        T.StructField(
            "sys",
            T.StructType(
                [
                    T.StructField("country", T.StringType()),
                    T.StructField("sunrise", T.LongType()),
                    T.StructField("sunset", T.LongType()),
                ]
            ),
        ),
        T.StructField("timezone", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("cod", T.LongType()),
    ]
)

# Measurements parsed out of the ``main`` text.
MAIN_MEASUREMENTS = "temp double, humidity bigint"
