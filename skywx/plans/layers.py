"""Layer storage: partitioned Parquet appends, full replacements, SQL registration.

Silver layers are append-only Parquet folders partitioned by time or country;
gold tables are replaced in full.  Before a partitioned write the rows are
clustered by the partition columns (a ``rebalance`` hint, as one value may
dominate) so each task writes few files.  Partition columns come back from
folder names on read.  Spark's folder for null would also take empty text, so
empty text gets a folder of its own and comes back as it was.

A layer keeps its schema beside its rows.  A layer without rows can thus be
read, and text in folder names stays text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMA_FOLDER = "_schema"
#: Starts the folder value of empty text, and of text that starts with it.
MARK = "="


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _text_folders(df: DataFrame, partition_by: Sequence[str]) -> list[str]:
    return [name for name in partition_by if isinstance(df.schema[name].dataType, T.StringType)]


def _for_folders(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    for name in _text_folders(df, partition_by):
        marked = F.when((F.col(name) == "") | F.col(name).startswith(MARK), F.concat(F.lit(MARK), name))
        df = df.withColumn(name, marked.otherwise(F.col(name)))
    return df


def folder_text(name: str) -> Column:
    """The text that a folder value stands for."""
    return F.when(F.col(name).startswith(MARK), F.substr(name, F.lit(2))).otherwise(F.col(name))


def _keep_schema(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    if not path_exists(df.sparkSession, f"{path}/{SCHEMA_FOLDER}"):
        rows = df.sparkSession.createDataFrame([], df.schema)
        for name in _text_folders(df, partition_by):
            rows = rows.withMetadata(name, {"text_folder": True})
        rows.write.mode("overwrite").parquet(f"{path}/{SCHEMA_FOLDER}")


def _clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    # Rebalance keeps partitions near the advisory size even when one key is
    # hot (one month holds most rows), unlike a plain hash repartition.
    return df.hint("rebalance", *partition_by) if partition_by else df


def append_layer(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet layer partitioned by ``partition_by``."""
    writer = _clustered(_for_folders(df, partition_by), partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _keep_schema(df, path, partition_by)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df`` (others stay untouched).

    Used for idempotent replays: a re-run of the same batch rewrites the same
    leaf partitions instead of adding a second copy.
    """
    (
        _clustered(_for_folders(df, partition_by), partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")  # without rows nothing is written
        .partitionBy(*partition_by)
        .parquet(path)
    )
    _keep_schema(df, path, partition_by)


def replace_layer(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a whole table folder; write errors propagate to the caller."""
    writer = _clustered(_for_folders(df, partition_by), partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _keep_schema(df, path, partition_by)


def read_layer(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a layer with partition discovery (partition columns restored)."""
    if schema is None and path_exists(spark, f"{path}/{SCHEMA_FOLDER}"):
        schema = spark.read.parquet(f"{path}/{SCHEMA_FOLDER}").schema
    rows = (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    for field in (schema or rows.schema).fields:
        if field.metadata.get("text_folder"):
            rows = rows.withColumn(field.name, folder_text(field.name))
    return rows


def register_layer(spark: SparkSession, name: str, path: str) -> str:
    """Make a layer folder queryable by SQL with partition pruning.

    The layer becomes a temporary view over a partition-discovering scan, so a
    WHERE on partition columns prunes folders (``PartitionFilters`` in the plan).
    """
    read_layer(spark, path).createOrReplaceTempView(name)
    return name


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace a gold table and return a reader over what was written."""
    replace_layer(df, path, partition_by)
    return read_layer(df.sparkSession, path)
