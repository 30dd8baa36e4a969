"""Partitioned layer folders as lasting named tables.

A named table is an external table over a layer's folder: it belongs to the
catalog, not to one session, and dropping it leaves the files alone.  The
catalog keeps the list of partitions, so a query that names one doesn't list the
others.  Partitions that later runs add become visible by registering the layer again.

Partition columns hold the folder values: empty text shows as ``=``, apart from null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skywx.plans import layers


def _location(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE FORMATTED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def register_table(spark: SparkSession, name: str, path: str, partition_by: Sequence[str]) -> None:
    """Name the layer at ``path`` as ``database.table``, or bring its partitions up to date.

    A table of that name over another folder is replaced; the other folder stays.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.partition('.')[0]}")
    known, wanted = _location(spark, name), spark._jvm.org.apache.hadoop.fs.Path(path).toUri().getPath()
    if known is None or spark._jvm.org.apache.hadoop.fs.Path(known).toUri().getPath() != wanted:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        schema = spark.read.parquet(f"{path}/{layers.SCHEMA_FOLDER}").schema
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema.fields)
        keys = ", ".join(f"`{key}`" for key in partition_by)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({keys}) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def rows_per_partition(spark: SparkSession, name: str, keys: Sequence[str]) -> DataFrame:
    """Rows of a named table by the partition columns ``keys``; empty text counts as null."""
    texts = {field.name for field in spark.table(name).schema.fields if isinstance(field.dataType, T.StringType)}
    values = [F.nullif(layers.folder_text(key), F.lit("")).alias(key) if key in texts else F.col(key) for key in keys]
    return spark.table(name).groupBy(*values).agg(F.count(F.lit(1)).alias("rows"))
