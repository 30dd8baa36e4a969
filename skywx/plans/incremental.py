"""Incremental runs over newly landed inputs, with durable progress.

Every stage keeps a *progress log*: a folder that lists the runs it completed.
Flight documents carry the instant they landed at, so all that had landed by the
last run are done.  Weather files carry only the stamp in their name and may be
written later than that, so the log also lists the files that were read.  A run
at instant ``r``

1. takes what landed after the last completed run before ``r``, up to ``r``, or
   the weather files stamped up to ``r`` that no earlier run read,
2. writes its output into leaf partitions ``.../run=<r>`` with dynamic
   partition overwrite, and only then
3. adds itself to the progress log.

A run therefore reads the new inputs only, however long the history is.  What
it takes depends on the inputs and on earlier runs alone, so a run that stopped
anywhere -- before, during or after its write -- and is started again with the
same ``r`` takes the same set and rewrites the same leaf partitions: nothing is
lost and nothing is written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.timefmt import instant, name_stamp
from skywx.operators import spatial
from skywx.operators.flights import silver_flights
from skywx.operators.weather import silver_weather, with_run_hour
from skywx.plans import layers
from skywx.plans.layers import path_exists


#: New weather files that a run names one by one in the filter of its scan.
NAMED_FILES = 1000


class ProgressLog:
    """The runs that a stage completed, as one folder ``run=<r>`` each, and a number that each run left.

    ``files/run=<r>`` holds the names of the files that a run read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._files = self._at("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def _names(self, folder: str) -> list[str]:
        if not self._files.exists(self._at(folder)):
            return []
        return [status.getPath().getName() for status in self._files.listStatus(self._at(folder))]

    def last_before(self, run: int) -> int | None:
        """The latest completed run before ``run``."""
        runs = [int(name[4:]) for name in self._names("") if name.startswith("run=")]
        return max((done for done in runs if done < run), default=None)

    def note_of(self, run: int) -> int:
        """The number that a completed run left for the next one."""
        return max(int(name) for name in self._names(f"run={run}") if name.lstrip("-").isdigit())

    def complete(self, run: int, note: int = 0) -> None:
        self._files.create(self._at(f"run={run}/{note}"), True).close()

    def files_before(self, run: int) -> DataFrame | None:
        """Names (``file_name``) of the files that runs before ``run`` read; None if there were no such runs."""
        if not self._names("files"):
            return None
        return self._spark.read.schema("file_name string, run long").parquet(f"{self.path}/files").where(F.col("run") < run).select("file_name")

    def add_files(self, taken: DataFrame, run: int) -> None:
        """Notes the files of ``taken`` as read; call it once their rows are written."""
        names = taken.select("file_name").distinct().withColumn("run", F.lit(run).cast("long"))
        layers.overwrite_partitions(names, f"{self.path}/files", ["run"])


def landed_since(landed: Column, last: int | None, run: int) -> Column:
    """What landed after the last completed run, up to this one."""
    upto = landed <= instant(run)
    return upto if last is None else upto & (landed > instant(last))


def write_run(taken: DataFrame, build: Callable[[DataFrame], DataFrame], out_path: str, partition_by: list[str], run: int) -> bool:
    """Write ``build(taken)`` into the run's own leaf partitions; without input nothing is written."""
    if taken.isEmpty():
        return False
    layers.overwrite_partitions(build(taken).withColumn("run", F.lit(run).cast("long")), out_path, partition_by + ["run"])
    return True


# --------------------------------------------------------------------------- flights


def ingest_flights(states: DataFrame, silver_path: str, progress_path: str, run: int, landed_only: bool = True) -> bool:
    """One flight ingest run: append silver rows of newly landed documents
    (partitioned by year, month and run).

    With ``landed_only`` false, ``run`` only stamps the rows and all are taken.
    """
    progress = ProgressLog(states.sparkSession, progress_path)
    if landed_only:
        states = states.where(landed_since(F.col("landed_at"), progress.last_before(run), run))
    found = write_run(states, lambda rows: silver_flights(rows, run), silver_path, ["year", "month"], run)
    progress.complete(run)
    return found


# --------------------------------------------------------------------------- weather


def new_reports(reports: DataFrame, progress: ProgressLog, run: int) -> DataFrame:
    """Reports of files stamped up to ``run`` that no earlier run read, however late they were written.

    The names alone tell which files are new.  An hourly run names its few files
    in the filter, which reaches the scan and skips all others; a first run over
    a long history joins with the names.
    """
    names, done = reports.select("file_name").distinct().where(name_stamp("file_name") <= instant(run)), progress.files_before(run)
    if done is not None:
        names = names.join(done, "file_name", "left_anti")
    new = [row["file_name"] for row in names.limit(NAMED_FILES + 1).collect()]
    if len(new) > NAMED_FILES:
        return reports.join(names, "file_name", "left_semi").select(*reports.columns)
    return reports.where(F.col("file_name").isin(new))


def ingest_weather(reports: DataFrame, silver_path: str, progress_path: str, run: int, landed_only: bool = True) -> bool:
    """One weather ingest run: append deduplicated silver rows of new files
    (partitioned by country and run).

    With ``landed_only`` false, ``run`` only stamps the rows and all are taken.
    """
    progress = ProgressLog(reports.sparkSession, progress_path)
    taken = new_reports(reports, progress, run) if landed_only else reports
    found = write_run(taken, lambda rows: silver_weather(rows, run), silver_path, ["country"], run)
    if found:
        progress.add_files(taken, run)
    progress.complete(run)
    return found


# --------------------------------------------------------------------------- enrichment


def not_enriched(flights: DataFrame, enriched_path: str, run: int) -> DataFrame:
    """Flight rows whose aircraft and snapshot no run before ``run`` has enriched.

    A snapshot can arrive in several documents that land hours apart.  Only the
    enriched rows between the first and last snapshot of ``flights`` are read.
    """
    spark = flights.sparkSession
    first, last = flights.agg(F.min("snapshot_time"), F.max("snapshot_time")).first()
    if first is None or not path_exists(spark, enriched_path):
        return flights
    done = layers.read_layer(spark, enriched_path).where((F.col("run") < run) & F.col("snapshot_time").between(first, last))
    done = done.select(F.col("icao24").alias("done_icao24"), F.col("snapshot_time").alias("done_snapshot"))
    same = F.col("icao24").eqNullSafe(F.col("done_icao24")) & (F.col("snapshot_time") == F.col("done_snapshot"))
    return flights.join(done, same, "left_anti")


def stations_needed(weather: DataFrame, hours: spatial.HourMap, flights: DataFrame) -> DataFrame:
    """The weather rows of the hours that the flights' snapshots are matched with."""
    snapshots = hours.attach(flights.select("snapshot_time").distinct())
    needed = [row["station_hour"] for row in snapshots.select("station_hour").distinct().collect()]  # hours, so few
    return with_run_hour(weather).where(F.col("run_hour").isin(needed)).drop("run_hour")


def enrich_new(
    silver_flights_df: DataFrame,
    silver_weather_df: DataFrame,
    out_path: str,
    progress_path: str,
    run: int,
) -> bool:
    """One enrichment run over the silver flights written since the last one.

    ``silver_flights_df`` has the ingest's ``run`` column, which limits the scan
    to new partitions.  Weather is limited to files landed by ``run``.  Snapshots
    before the first weather hour wait: each run notes that hour, and if earlier
    weather has landed since, the next one takes up what it allows to match.
    An aircraft's snapshot is enriched once, by the first run that can match it.
    Output is partitioned by year, month and run.
    """
    progress = ProgressLog(silver_flights_df.sparkSession, progress_path)
    last = progress.last_before(run)
    weather = silver_weather_df.where(name_stamp("source_file") <= instant(run))
    hours = spatial.HourMap(with_run_hour(weather))
    if hours.first_run is None:
        return False
    ready = F.col("snapshot_time") >= hours.first_run
    pending = silver_flights_df.where(F.col("run") <= run)
    if last is not None:
        waited_until = progress.note_of(last)
        new = F.col("run") > last
        pending = pending.where(new | (F.col("snapshot_time") < waited_until) if hours.first_run < waited_until else new)
    taken = not_enriched(pending.where(ready).drop("run"), out_path, run)
    near = stations_needed(weather, hours, taken)

    def build(rows: DataFrame) -> DataFrame:
        return spatial.enrich(rows, near, run, hours=spatial.HourMap(with_run_hour(near)))

    found = write_run(taken, build, out_path, ["year", "month"], run)
    progress.complete(run, hours.first_run)
    return found
