"""Incremental runs: reruns, replays after a stop, and late documents."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from skywx.functions.timefmt import name_stamp
from skywx.plans import incremental
from skywx.sources import landed


def _silver_count(spark, path):
    return spark.read.parquet(path).count()


def test_rerun_and_replay_write_each_document_once(spark, sf0001):
    states = landed.read_state_rows(spark, sf0001)
    root = tempfile.mkdtemp(prefix="skywx-inc-")
    silver, progress = f"{root}/silver", f"{root}/progress"
    last = states.agg(F.unix_seconds(F.max("landed_at"))).first()[0]
    first_run = last - 24 * 3600
    assert incremental.ingest_flights(states, silver, progress, first_run)
    n1 = _silver_count(spark, silver)
    # The same run again (a replay after a stop) rewrites its own partitions.
    incremental.ingest_flights(states, silver, progress, first_run)
    assert _silver_count(spark, silver) == n1
    # The next run takes only what landed in between, late documents included.
    incremental.ingest_flights(states, silver, progress, last)
    expected = states.where(F.col("state").isNotNull()).count()
    assert _silver_count(spark, silver) == expected
    # A run with nothing new writes nothing.
    assert incremental.ingest_flights(states, silver, progress, last + 3600) is False
    assert _silver_count(spark, silver) == expected


def test_stop_between_write_and_progress_leaves_no_duplicates(spark, sf0001):
    states = landed.read_state_rows(spark, sf0001)
    root = tempfile.mkdtemp(prefix="skywx-inc-")
    silver, progress = f"{root}/silver", f"{root}/progress"
    run = states.agg(F.unix_seconds(F.max("landed_at"))).first()[0]
    from skywx.operators.flights import silver_flights
    from skywx.plans import layers

    batch = silver_flights(states, run).withColumn("run", F.lit(run).cast("long"))
    layers.overwrite_partitions(batch, silver, ["year", "month", "run"])  # the run stops here, before its progress
    incremental.ingest_flights(states, silver, progress, run)  # restarted with the same instant
    assert _silver_count(spark, silver) == states.where(F.col("state").isNotNull()).count()


def test_late_document_is_stamped_by_the_run_after_its_landing(spark, sf0001):
    states = landed.read_state_rows(spark, sf0001)
    docs = states.select("doc_name", "doc_time", F.unix_seconds("landed_at").alias("landed")).distinct()
    late = docs.where(F.col("landed") - F.col("doc_time") > 3 * 3600).orderBy("doc_name").first()
    if late is None:
        return
    root = tempfile.mkdtemp(prefix="skywx-inc-")
    before = late["landed"] - 1
    incremental.ingest_flights(states, f"{root}/s", f"{root}/p", before)
    taken_early = spark.read.parquet(f"{root}/s").where(F.col("source_doc") == late["doc_name"]).count()
    incremental.ingest_flights(states, f"{root}/s", f"{root}/p", late["landed"] + 1)
    rows = spark.read.parquet(f"{root}/s").where(F.col("source_doc") == late["doc_name"])
    assert taken_early == 0 and rows.select("run").distinct().first()["run"] == late["landed"] + 1


def test_weather_file_written_after_the_run_of_its_hour_is_read_by_the_next(spark, sf0001):
    reports = landed.read_weather_reports(spark, sf0001)
    names = sorted(row[0] for row in reports.select("file_name").distinct().collect())[:3]
    stamps = [spark.range(1).select(F.unix_seconds(name_stamp(F.lit(name)))).first()[0] for name in names]
    root = tempfile.mkdtemp(prefix="skywx-inc-")
    silver, progress = f"{root}/silver", f"{root}/progress"
    present = reports.where(F.col("file_name").isin(names[0], names[2]))
    assert incremental.ingest_weather(present, silver, progress, stamps[2])
    present = reports.where(F.col("file_name").isin(names))
    for _ in range(2):  # the second time as after a stop
        assert incremental.ingest_weather(present, silver, progress, stamps[2] + 60)
    assert incremental.ingest_weather(present, silver, progress, stamps[2] + 120) is False
    found = {tuple(row) for row in spark.read.parquet(silver).select("source_file", "run").distinct().collect()}
    assert found == {(names[0], stamps[2]), (names[2], stamps[2]), (names[1], stamps[2] + 60)}


def _listing(root):
    import os

    out = {}
    for dirpath, _, names in os.walk(root):
        for n in names:
            p = os.path.join(dirpath, n)
            out[p] = os.path.getmtime(p)
    return out


def _two_feeds(spark, landed_apart=3600):
    """Made-up rows: one snapshot that two feeds send, the second an hour after the first, and a city nearby."""
    states = [[f"abc{i:03d}", "X", "IN", None, None, str(77.0 + i / 100), "28.6", "100", "false", "1"] + [None] * 7 for i in range(18)]
    start = 1_761_900_000 // 3600 * 3600
    rows = [(f"flights/{feed}/a.json", start, start + delay, state) for feed, delay in (("one", 60), ("two", 60 + landed_apart)) for state in states]
    # The second feed also lists an aircraft that the first one had without a position.
    rows += [("flights/one/a.json", start, start + 60, ["ffe001", *[None] * 16]), ("flights/two/a.json", start, start + 60 + landed_apart, ["ffe001", *states[0][1:]])]
    frame = spark.createDataFrame(rows, "doc_name string, doc_time long, landed long, state array<string>")
    weather = spark.createDataFrame(
        [("weather/one/reports_20251031_080000.json", "Delhi", "IN", 28.6, 77.1, "Rain", "moderate rain")],
        "source_file string, city string, country string, lat double, lon double, weather string, description string",
    )
    stamp = {"temp": "double", "humidity": "bigint", "wind_speed": "double", "observed_time": "bigint", "timestamp_sil": "timestamp"}
    return frame.withColumn("landed_at", F.timestamp_seconds("landed")).drop("landed"), weather.withColumns({n: F.lit(None).cast(t) for n, t in stamp.items()}), start


def test_a_snapshot_in_two_runs_is_enriched_once(spark):
    from skywx.plans import layers

    states, weather, start = _two_feeds(spark)
    root = tempfile.mkdtemp(prefix="skywx-feeds-")
    for run in (start + 3600, start + 7200, start + 7200):  # the last one is a replay
        incremental.ingest_flights(states, f"{root}/silver", f"{root}/p", run)
        incremental.enrich_new(layers.read_layer(spark, f"{root}/silver"), weather, f"{root}/enriched", f"{root}/q", run)
    rows = layers.read_layer(spark, f"{root}/enriched").collect()
    assert len(rows) == len({(row.icao24, row.snapshot_time) for row in rows}) == 19
    assert {row.run for row in rows if row.icao24 != "ffe001"} == {start + 3600}
    assert {row.run for row in rows if row.icao24 == "ffe001"} == {start + 7200}


def test_weather_runs_name_new_files_in_the_scan(spark, sf0001):
    reports = landed.read_weather_reports(spark, sf0001)
    progress = incremental.ProgressLog(spark, tempfile.mkdtemp(prefix="skywx-files-"))
    stamps = [row[0] for row in reports.select(F.unix_seconds(name_stamp("file_name"))).distinct().orderBy(F.lit(1)).collect()]
    stamps.sort()
    progress.add_files(incremental.new_reports(reports, progress, stamps[-2]), stamps[-2])
    new = incremental.new_reports(reports, progress, stamps[-1])
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "file_name" in plan.split("PushedFilters: [")[1].split("]")[0]
    assert {row[0] for row in new.select(F.unix_seconds(name_stamp("file_name"))).distinct().collect()} == {stamps[-1]}
