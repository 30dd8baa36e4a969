"""Layer-maintaining jobs (single and multi-run) against their DuckDB statements."""

from __future__ import annotations

import pytest
from skywx import jobs


def test_hotspot_report_runs_as_sql_over_the_registered_layer(spark, sf0001):
    df = jobs.storm_hotspots(spark, sf0001)
    assert spark.catalog.tableExists("silver_enriched")
    assert df.columns == ["normal_date", "country", "city", "total_flights", "storm"]


RUN_COLUMNS = {"processing_date", "year", "month", "day", "timestamp", "timestamp_ist"}
