"""Declared schemas and readers for landed flight, weather and location inputs."""

from skywx.sources import schemas
from skywx.sources.landed import (
    TABLES,
    table_path,
    read_table,
    read_state_rows,
    read_weather_reports,
    read_weather_responses,
    read_city_list,
    read_snapshot_documents,
    documents_to_state_rows,
    read_report_files,
    read_location_files,
)

__all__ = [
    "schemas",
    "TABLES",
    "table_path",
    "read_table",
    "read_state_rows",
    "read_weather_reports",
    "read_weather_responses",
    "read_city_list",
    "read_snapshot_documents",
    "documents_to_state_rows",
    "read_report_files",
    "read_location_files",
]
