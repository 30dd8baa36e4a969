"""Dealing documents to contiguous shards of equal size in bytes.

Rows are put in one order over the whole corpus: by a group, such as a hash of
the text, then by id.  Each partition of that order adds up its bytes, the
totals are summed from the first partition on, and so every row knows how many
bytes stand before it.  Cutting that sum at equal steps gives the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skywx.llm.storage import stored

#: A group up to this share of a shard's bytes is not cut.
WHOLE_SHARE = 0.05
#: ``monotonically_increasing_id`` counts rows in the low bits and partitions above them.
ROW_BITS = 33


def text_bytes(text: Column, overhead: int = 8) -> Column:
    """Bytes of a text in UTF-8 (none for a null) and of its length field."""
    return (F.coalesce(F.octet_length(text.cast("string")), F.lit(0)) + overhead).cast("long")


def _in_order(docs: DataFrame, size: Column, group: Column, document: str) -> DataFrame:
    """Every row (a struct) with the number of rows and bytes before it in the order of groups and ids."""
    rows = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"),
        F.greatest(F.coalesce(size.cast("long"), F.lit(0)), F.lit(0)).alias("size"),
        group.alias("group"),
        F.col(f"`{document}`").alias("id"),
        F.monotonically_increasing_id().alias("number"),  # lets equal rows go to several partitions
    )
    order = ("group", "id", "number")
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    ordered = stored(ordered.drop("id", "number").withColumn("part", F.shiftright("place", ROW_BITS)), "shard-order")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ordered.groupBy("part").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    before = totals.select("part", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in ("rows", "bytes")])
    so_far = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ordered.withColumn("start", F.coalesce(F.sum("size").over(so_far), F.lit(0)))
        .join(F.broadcast(before), "part")  # one row for each partition
        .select(
            "row",
            "size",
            "group",
            (F.col("rows_before") + F.col("place").bitwiseAND((1 << ROW_BITS) - 1)).alias("rank"),
            (F.col("bytes_before") + F.col("start")).alias("start"),
        )
    )


def assign_shards(docs: DataFrame, shards: int, size: Column, group: Column, document: str = "doc_id") -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (the place in the shard, without gaps) to every row.

    ``size`` is a row's bytes; null counts as 0.  Rows of one ``group`` stand
    together, those without one first, and a group of up to 5 % of a shard lies
    in one shard.  A larger group is cut where the shard is full, and so is a
    group of repeated rows.  A shard's size is off the mean by at most that
    share and a row at either end.  Without bytes all rows go to shard 0.
    Existing columns named ``shard`` and ``slot`` are replaced.
    """
    placed = stored(_in_order(docs, size, group, document), "shard-places")
    total = placed.agg(F.sum("size")).first()[0] or 1

    def shard_at(place: Column) -> Column:
        return F.least(F.floor(place * shards / total), F.lit(shards - 1)).cast("int")

    # At most one group stands across each cut, so these rows are fewer than the shards.
    cut = placed.where(shard_at(F.col("start")) != shard_at(F.col("start") + F.col("size"))).select(F.col("group").alias("whole"))
    across = placed.join(F.broadcast(cut.distinct()), F.col("group").eqNullSafe(F.col("whole")))
    across = across.groupBy("whole").agg(F.min("start").alias("first"), F.max(F.col("start") + F.col("size")).alias("last"))
    small = (F.col("last") - F.col("first")) * shards <= total * WHOLE_SHARE
    whole = across.where(small).select("whole", shard_at((F.col("first") + F.col("last")) / 2).alias("own"))
    dealt = placed.join(F.broadcast(whole), F.col("group").eqNullSafe(F.col("whole")), "left").select(
        "row", "rank", F.coalesce("own", shard_at(F.col("start") + F.col("size") / 2)).alias("shard")
    )
    firsts = dealt.groupBy("shard").agg(F.min("rank").alias("first"))
    kept = [F.col(f"row.`{name}`") for name in docs.columns if name.lower() not in ("shard", "slot")]
    return dealt.join(F.broadcast(firsts), "shard").select(*kept, "shard", (F.col("rank") - F.col("first")).alias("slot"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Writes each shard to a folder ``shard=<number>``, its rows in order of their slots over the folder's sorted files."""
    order = ("shard", "slot")
    assigned.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("shard").parquet(path)
