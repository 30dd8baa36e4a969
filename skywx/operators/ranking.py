"""Ordered ranking and top-k per group.

``top_per_group`` numbers rows with ``row_number`` and keeps the first k; Spark
plans the filter as a ``WindowGroupLimit`` on both sides of the shuffle, so each
map task forwards at most k rows per key.  A hot key (a placeholder aircraft
address holding a large share of rows) is therefore cut down before it is
shuffled instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def desc(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... per group of ``keys`` in ``order`` (nulls group together)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``; ``rank_col`` keeps the number."""
    name = rank_col or "__rank"
    ranked = rank_within(df, keys, order, name).where(F.col(name) <= k)
    return ranked if rank_col else ranked.drop(name)


def materialized(df: DataFrame) -> DataFrame:
    """Evaluate every column of ``df`` once per row before it meets a 1:N join.

    Whole-stage code generation evaluates the streamed side's columns of a hash
    join lazily, where the joined row is emitted -- once per *match*.  Columns
    computed by expressions (typed slot decoding, JSON parsing) then cost once
    per candidate pair instead of once per row.  ``coalesce`` to at least the
    current number of partitions keeps the partitioning and adds no shuffle,
    but it runs outside code generation, so rows cross it fully computed.
    """
    return df.coalesce(1 << 30)


def rank_spread(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... per group of ``keys`` in ``order`` without gathering
    a group in one task.

    A window partitioned by the group key sends a hot group (a third of all rows
    under one key) to a single task.  Here the rows are range-partitioned and
    sorted on (keys, order), which spreads a hot group over as many tasks as its
    size needs; every row gets its position in that global order from its
    partition's offset plus its place in the partition; a group's first
    position comes from a partial/final ``min`` per key; the rank is the
    difference.  Rows tied on every ordering column get consecutive ranks in
    either order.  The numbered rows are checkpointed so every branch sees the
    same numbering.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(k).asc_nulls_last() for k in keys] + list(order)
    numbered = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_rid"), 33))
        .withColumn("_local", F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1)))
        .checkpoint(eager=True)
    )
    # One row per partition: the prefix sum over partitions is tiny.
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset")
    ).fillna(0, ["_offset"])
    positioned = numbered.join(F.broadcast(offsets), "_part").withColumn("_pos", F.col("_offset") + F.col("_local"))
    starts = positioned.groupBy(*keys).agg(F.min("_pos").alias("_start"))
    cond = [positioned[k].eqNullSafe(starts[k]) for k in keys]
    joined = positioned.join(starts, cond).select(positioned["*"], starts["_start"])
    return joined.withColumn(rank_col, (F.col("_pos") - F.col("_start") + 1).cast("int")).drop(
        "_rid", "_part", "_local", "_offset", "_pos", "_start"
    )
