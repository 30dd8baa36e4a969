"""Tables in the cluster's shared folder, and joins with a small side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywx.session import new_work_dir

#: A side of up to this many rows of a few numbers (about 50 MB) is sent to every executor.
BROADCAST_ROWS = 1_000_000
#: The same for numbers in lists.
LIST_NUMBERS = 6_000_000


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Writes a frame as Parquet under the session's checkpoint folder and reads it back.

    Later stages then depend on no executor.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def whole_rows(docs: DataFrame) -> Column:
    """All columns of a frame as one, ``row``, so that no added column can clash with them."""
    return F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")


def growing(frame: DataFrame) -> DataFrame:
    """A side of a join that grows with the texts, so that it's never gathered on the driver for a broadcast.

    Files of packed numbers look small enough for that, but take many times their size in memory.
    """
    return frame.hint("merge")


def join_ids(docs: DataFrame, ids: DataFrame, on: str = "doc_id", how: str = "inner") -> DataFrame:
    """Joins texts with rows of ids and numbers, which spares the texts a shuffle where the rows are few."""
    few = ids.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return docs.join(F.broadcast(ids) if few else ids, on, how)


def join_lists(docs: DataFrame, lists: DataFrame, on: str, column: str, how: str = "inner") -> DataFrame:
    """The same with rows of an id and a list of numbers, whose total length decides."""
    numbers = lists.agg(F.sum(F.size(column) + 2)).first()[0] or 0
    return docs.join(F.broadcast(lists) if numbers <= LIST_NUMBERS else lists, on, how)
