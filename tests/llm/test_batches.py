"""Columns derived from a text column in worker processes.  The texts are made up for the test."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skywx.llm.batches import with_columns

ROWS = [(1, "one two", 7), (2, None, 8), (3, "", 9)]


@pytest.mark.parametrize("column, columns", [("text", 3), ("n", 4)])
def test_texts_go_to_the_workers_once(spark, monkeypatch, column, columns):
    def lengths(texts: pa.Array) -> list:
        return [pa.array([len(value or "") for value in texts.to_pylist()], pa.int64())]

    docs = spark.createDataFrame(ROWS, "id long, text string, n long")
    sent = []
    work = type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, *rest: sent.append(len(self.columns)) or work(self, *rest))
    found = with_columns(docs, column, pa.schema([("length", pa.int64())]), lengths)
    assert sent == [columns]
    length = F.coalesce(F.length(F.col(column).cast("string")), F.lit(0)).cast("long")
    assert sorted(found.collect()) == sorted(docs.withColumn("length", length).collect())
