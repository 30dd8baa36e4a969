"""Mixing the sources of a corpus to target weights by systematic sampling.

Every document of a source is due the same expected number of copies: the
source's target divided by its size.  The documents stand in order of size,
their expected copies are summed from the start of the source, a random offset
is added, and a document is emitted once for each whole number that its share
of the sum crosses.  Long and short documents are thus taken evenly, and a
source comes within about one of its longest documents of its target.

The running sum needs each document's place in its source.  Places come from
one range-partitioned sort of narrow rows, which spreads a source over many
tasks however large it is, and from the row counts of the partitions.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skywx.llm.storage import join_ids, stored, whole_rows
from skywx.llm.words import word_count

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: ``monotonically_increasing_id`` counts rows in the low bits and partitions above them.
ROW_BITS = 33


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the sum of all sizes.  No target exceeds ``max_repeats`` times the source's
    size; what is cut goes to the others by weight.  That is one common level,
    times the weight, for every source under its limit: the sources fill up in
    order of limit per weight, and the level is the highest reached on the way.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    limited = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn)).withColumn(
        "limit", F.col("source_size") * max_repeats
    )
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    levels = limited.withColumn("level", left / F.sum("weight").over(onward))
    level = F.max("level").over(Window.orderBy("weight").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select(
        "source",
        "source_size",
        F.least(F.col("limit").cast("double"), level * F.col("weight")).alias("target"),
    )


def plan_copies(
    docs: DataFrame,
    size: Column | None = None,
    document: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 17,
    row: tuple[str, ...] = (),
) -> DataFrame:
    """How often the mix takes each document: document, source, size, source_size, target, copies.

    ``size`` defaults to the words of the text, 0 for a null.  Null sources are
    one source.  Documents of size 0 count as documents but never change a sum.
    Repeated rows are separate documents; the columns named in ``row`` tell rows
    of one id apart and are returned too.  The offset is drawn from the
    whole unit interval, so each document can be taken with some seed.
    """
    sized = docs.select(
        F.col(f"`{document}`").alias("document"),
        F.col(f"`{source}`").cast("string").alias("source"),
        (word_count(F.col(f"`{text}`")) if size is None else F.coalesce(size, F.lit(0)).cast("long")).alias("size"),
        *row,
    )
    order = ("source", "size", "document", *row)
    slots = stored(
        sized.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("slot", F.monotonically_increasing_id()),
        "mix-order",
    )
    partition = F.shiftright("slot", ROW_BITS)
    counts = slots.groupBy(partition.alias("part")).agg(F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))

    def place(slot: str) -> Column:
        return F.col("offset") + F.col(slot).bitwiseAND((1 << ROW_BITS) - 1)

    totals = slots.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("slot").alias("first_slot"))
    firsts = totals.withColumn("part", F.shiftright("first_slot", ROW_BITS)).join(offsets, "part")
    firsts = firsts.select(F.col("source").alias("of"), place("first_slot").alias("first"))
    rates = source_targets(totals.select("source", "source_size"), weights, max_repeats)
    rates = rates.join(firsts, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumnRenamed("source", "of")

    offset = random.Random(seed).random()
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rank = place("slot") - F.col("first")
    copies = F.floor((rank + 1) * rate + offset) - F.floor(rank * rate + offset)
    return (
        slots.withColumn("part", partition)
        .join(offsets, "part")
        .join(rates, F.col("source").eqNullSafe(F.col("of")))
        .select("document", "source", "size", "source_size", "target", F.least(copies, F.lit(max_repeats)).alias("copies"), *row)
    )


def mix_documents(docs: DataFrame, document: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it, with the columns it came with.

    Ids may be null or repeated, as each row gets a number of its own.  The
    numbers are stored with the rows, since another read could number them anew.
    They decide only between rows of the same id and text.
    """
    numbered = stored(docs.select(whole_rows(docs), F.monotonically_increasing_id().alias("number")), "mix-rows")
    value = F.col(f"row.`{text}`")
    hashed = numbered.select("number", F.col(f"row.`{document}`").alias("document"), F.col(f"row.`{source}`").alias("source"), value.alias("text"), F.xxhash64(value).alias("hash"))
    copies = plan_copies(hashed, document="document", text="text", source="source", row=("hash", "number"), **options).where("copies > 0")
    wanted = stored(copies.select("number", F.col("copies").cast("int").alias("copies")), "mix-copies")
    return join_ids(numbered, wanted, "number").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
