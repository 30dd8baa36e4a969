"""Merging the small files that frequent runs append to a layer.

The runs of a layer write leaf partitions ``run=<r>`` and go on doing so.  A
compaction writes the rows of a partition anew, as the next version, into few
files beside the layer.  Only then does a manifest name that version and the
last run that it holds.  Readers take the version that the manifest names and
the runs after it, so a compaction that stops anywhere changes nothing, and its
restart writes the same version again.  Nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.plans import layers
from skywx.plans.layers import path_exists

TARGET_BYTES = 256 << 20
#: A task merges few partitions.  With several files open at once it need not sort its rows by partition first,
#: which would hold a whole merged file in memory.
OPEN_FILES, OPEN_FILES_CONF = 8, "spark.sql.maxConcurrentOutputFileWriters"


class CompactedLayer:
    """A layer partitioned by ``partition_by`` and run, read with its merged files in place of the small ones."""

    def __init__(self, spark: SparkSession, path: str, partition_by: Sequence[str] = ("year", "month")):
        self.spark, self.path, self.partition_by = spark, path, list(partition_by)
        self.merged_path, self.manifest_path = f"{path}-merged/rows", f"{path}-merged/manifest"

    def _manifest(self) -> DataFrame | None:
        """The version in force for each merged partition, and the last run in it."""
        if not path_exists(self.spark, self.manifest_path):
            return None
        newest = F.max(F.struct("version", "upto")).alias("newest")
        found = self.spark.read.parquet(self.manifest_path).groupBy(*self.partition_by).agg(newest)
        return found.select(*self.partition_by, "newest.version", "newest.upto")

    def _in_force(self, appended: DataFrame, merged: DataFrame | None) -> DataFrame:
        manifest = self._manifest()
        if manifest is None:
            return appended
        # One row for each partition, far below any limit of a broadcast.
        later = appended.join(F.broadcast(manifest.drop("version")), self.partition_by, "left").where("upto IS NULL OR run > upto").drop("upto")
        current = merged.join(F.broadcast(manifest.drop("upto")), [*self.partition_by, "version"], "left_semi").drop("version")
        return later.unionByName(current)

    def read(self) -> DataFrame:
        """All rows with their ``run``."""
        merged = layers.read_layer(self.spark, self.merged_path).withColumnRenamed("of_run", "run") if path_exists(self.spark, self.manifest_path) else None
        return self._in_force(layers.read_layer(self.spark, self.path), merged)

    def files(self) -> DataFrame:
        """The data files in force: partition, path and length.  Only the folders are listed."""

        def listed(path: str) -> DataFrame:
            return self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)

        columns = [*self.partition_by, "path", "length"]
        merged = listed(self.merged_path).select(*columns, "version", F.lit(0).alias("run")) if path_exists(self.spark, self.manifest_path) else None
        return self._in_force(listed(self.path).select(*columns, "run"), merged).drop("run")

    @contextmanager
    def _several_files_open(self) -> Iterator[None]:
        conf = self.spark.conf
        former = conf.get(OPEN_FILES_CONF, None)
        conf.set(OPEN_FILES_CONF, str(OPEN_FILES))
        try:
            yield
        finally:
            if former is None:
                conf.unset(OPEN_FILES_CONF)
            else:
                conf.set(OPEN_FILES_CONF, former)

    def compact(self, target_bytes: int = TARGET_BYTES) -> bool:
        """Merges the files of each partition that needs fewer for its size; returns whether there was one."""
        sizes = self.files().groupBy(*self.partition_by).agg(F.count("*").alias("before"), F.sum("length").alias("bytes"))
        wanted = sizes.withColumn("wanted", F.ceil(F.col("bytes") / target_bytes)).where("wanted < before")
        plan = wanted.select(*self.partition_by, "wanted").collect()  # one row for each partition
        if not plan:
            return False
        wanted = F.broadcast(self.spark.createDataFrame(plan, wanted.select(*self.partition_by, "wanted").schema))
        rows = self.read().join(wanted, self.partition_by)
        upto = rows.agg(F.max("run")).first()[0]
        version = 1
        if path_exists(self.spark, self.manifest_path):
            version += self.spark.read.parquet(self.manifest_path).agg(F.max("version")).first()[0]
        part = F.pmod(F.monotonically_increasing_id(), F.col("wanted"))
        dealt = rows.withColumn("part", part).repartition(sum(row["wanted"] for row in plan), *self.partition_by, "part")
        merged = dealt.drop("part", "wanted").withColumnRenamed("run", "of_run").withColumn("version", F.lit(version).cast("long"))
        with self._several_files_open():
            (
                merged.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*self.partition_by, "version")
                .parquet(self.merged_path)
            )
        done = wanted.select(*self.partition_by, F.lit(upto).cast("long").alias("upto"), F.lit(version).cast("long").alias("version"))
        done.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(self.manifest_path)
        return True
