"""Silver weather: nested city reports to flat, stamped, per-file deduplicated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywx.functions.timefmt import IST_ZONE, instant, name_stamp, wall_clock
from skywx.operators.ranking import asc, desc, top_per_group
from skywx.sources.schemas import MAIN_MEASUREMENTS

SILVER_WEATHER_COLUMNS = [
    "city",
    "country",
    "lat",
    "lon",
    "weather",
    "description",
    "temp",
    "humidity",
    "wind_speed",
    "observed_time",
    "source_file",
    "timestamp_sil",
]

# One silver row per file, city, country and main condition.
DEDUPE_KEYS = ["source_file", "city", "country", "weather"]


def dedupe_order() -> list:
    """Among duplicates: newest observation, then the smallest values (nulls last)."""
    return [
        desc("observed_time"),
        asc("temp"),
        asc("lat"),
        asc("lon"),
        asc("description"),
        asc("humidity"),
        asc("wind_speed"),
    ]


def has_measurements(main_col: str = "main"):
    """A report is usable when its ``main`` text is present and not empty."""
    return F.col(main_col).isNotNull() & (F.col(main_col) != "")


def parsed_main(main_col: str = "main"):
    """temp/humidity struct parsed from the ``main`` JSON text; fields are null
    when missing or when the text is not a JSON object."""
    return F.from_json(F.col(main_col), MAIN_MEASUREMENTS)


def first_condition():
    return F.get(F.col("weather"), 0)


def flatten_reports(reports: DataFrame, as_of_epoch: int, zone: str = IST_ZONE) -> DataFrame:
    """Project one flat row per usable report (before deduplication)."""
    main = parsed_main()
    return reports.where(has_measurements()).select(
        F.col("name").alias("city"),
        F.col("sys.country").alias("country"),
        F.col("coord.lat").cast("double").alias("lat"),
        F.col("coord.lon").cast("double").alias("lon"),
        first_condition()["main"].alias("weather"),
        first_condition()["description"].alias("description"),
        main["temp"].alias("temp"),
        main["humidity"].alias("humidity"),
        F.col("wind.speed").cast("double").alias("wind_speed"),
        F.col("dt").cast("long").alias("observed_time"),
        F.col("file_name").alias("source_file"),
        wall_clock(instant(as_of_epoch), zone).alias("timestamp_sil"),
    )


def dedupe_within_file(flat: DataFrame) -> DataFrame:
    """Keep one row per (source_file, city, country, weather); never merges files."""
    return top_per_group(flat, DEDUPE_KEYS, dedupe_order(), k=1)


def silver_weather(reports: DataFrame, as_of_epoch: int, zone: str = IST_ZONE) -> DataFrame:
    """Silver weather rows from landed reports (file_name + nested report columns)."""
    return dedupe_within_file(flatten_reports(reports, as_of_epoch, zone)).select(*SILVER_WEATHER_COLUMNS)


def with_run_hour(weather: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Add ``run_hour``: epoch seconds of the UTC hour of the file's name stamp."""
    stamp = F.unix_seconds(name_stamp(F.col(file_col)))
    return weather.withColumn("run_hour", (F.floor(stamp / 3600) * 3600).cast("long"))
