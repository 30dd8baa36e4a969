"""Readers for landed inputs.

Two forms are supported for each feed:

* the landed *tables* (Parquet): ``state_vectors``, ``weather_reports``,
  ``weather_responses`` and ``city_list`` inside one folder;
* the landed *files*: single-line flight JSON documents, pretty-printed weather
  JSON arrays and plain-text location lists, read with declared schemas.

Both give the same column shapes, so every downstream operator works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.sources import schemas

TABLES = ("state_vectors", "weather_reports", "weather_responses", "city_list")

# A landed file is named by its last three path parts: <kind>/<feed>/<file>.
_LANDED_NAME = r"([^/]+/[^/]+/[^/]+)$"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table of ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def read_state_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed flight states: doc_name, doc_time, landed_at, state."""
    return read_table(spark, folder, "state_vectors")


def read_weather_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Landed weather reports: file_name plus the nested report columns."""
    return read_table(spark, folder, "weather_reports")


def read_weather_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_responses")


def read_city_list(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "city_list")


def landed_name(path_col="_metadata.file_path"):
    """Landed file name (``<kind>/<feed>/<file>``) of a scanned file path."""
    return F.regexp_extract(F.col(path_col), _LANDED_NAME, 1)


def read_snapshot_documents(spark: SparkSession, path: str) -> DataFrame:
    """Flight JSON documents under ``path`` (one single-line document per file):
    doc_name, time, states."""
    docs = (
        spark.read.schema(schemas.SNAPSHOT_DOCUMENT)
        .option("recursiveFileLookup", True)
        .option("mode", "PERMISSIVE")
        .json(path)
    )
    return docs.select(landed_name().alias("doc_name"), "time", "states")


def documents_to_state_rows(docs: DataFrame, landed_at=None) -> DataFrame:
    """Explode documents into landed state rows (doc_name, doc_time, landed_at,
    state); a document with no state keeps one row with a null state."""
    stamp = F.lit(None).cast("timestamp") if landed_at is None else landed_at
    return docs.select(
        "doc_name",
        F.col("time").alias("doc_time"),
        stamp.alias("landed_at"),
        F.explode_outer("states").alias("state"),
    )


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Weather files under ``path``, each one indented JSON array of reports:
    one row per report with ``file_name`` first."""
    reports = (
        spark.read.schema(schemas.WEATHER_REPORT)
        .option("multiLine", True)
        .option("recursiveFileLookup", True)
        .json(path)
    )
    return reports.select(landed_name().alias("file_name"), *[f.name for f in schemas.WEATHER_REPORT.fields])


#: Separates landed payloads; no JSON text may hold it, while a payload may span lines.
RECORD_SEPARATOR = "\x1e"


def land_payloads(payloads: DataFrame, path: str) -> None:
    """Land payloads (run_name, payload) unchanged in a folder per run."""
    rows = payloads.select("run_name", F.col("payload").alias("value")).hint("rebalance", "run_name")
    rows.write.mode("append").option("lineSep", RECORD_SEPARATOR).partitionBy("run_name").text(path)


def read_landed_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Landed payloads as weather reports, one row each, with the run as ``file_name``."""
    lines = spark.read.schema("value string, run_name string").option("lineSep", RECORD_SEPARATOR).text(path)
    report = F.from_json("value", schemas.WEATHER_REPORT)
    return lines.select(F.col("run_name").alias("file_name"), report.alias("report")).select("file_name", "report.*")


def read_location_files(spark: SparkSession, path: str) -> DataFrame:
    """Location list files under ``path``: list_name, line_no (1-based), line.

    Line numbers come from each file's own order; ``wholetext`` keeps a file in
    one row so numbering needs no global sort (list files are small text files).
    """
    files = spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(path)
    # A final newline ends the last line rather than starting an empty one.
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    lines = files.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)$", 1).alias("list_name"),
        F.posexplode(F.split(body, "\n")).alias("pos", "line"),
    )
    return lines.select("list_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")
