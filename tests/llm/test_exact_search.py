"""Results equal a brute-force search, over several shards and blocks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from skywx.llm import exact_search
from skywx.llm.exact_search import nearest_by_product, quantized


@pytest.mark.parametrize("rows_per_shard", [16_384, 40])
def test_equal_to_brute_force(spark, monkeypatch, rows_per_shard):
    monkeypatch.setattr(exact_search, "SHARD_ROWS", rows_per_shard)
    monkeypatch.setattr(exact_search, "BLOCK_ROWS", 7)
    draw = random.Random(3)
    rows = [(i, [float(draw.randint(-3, 3)) for _ in range(6)]) for i in range(300)]  # few values, so many ties
    rows += [(1000 + i, [1.0, 2.0]) for i in range(3)]  # another length
    frame = spark.createDataFrame([*rows, (2000, None), (None, [1.0] * 6)], "id long, vector array<double>")
    expected = set()
    for i, query in rows:
        if i % 20 == 0:
            scores = [(-sum(a * b for a, b in zip(query, other)), j) for j, other in rows if j != i and len(other) == len(query)]
            expected |= {(i, rank, j, int(-score)) for rank, (score, j) in enumerate(sorted(scores)[:5], 1)}
    found = nearest_by_product(frame, frame.where("id % 20 = 0"))
    assert {tuple(row) for row in found.collect()} == expected


def test_odd_components_take_no_part(spark):
    rows = [(1, [0.5, -0.001]), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, [float("inf"), 1.0]), (5, None), (6, [])]
    frame = spark.createDataFrame(rows, "id long, vector array<float>").select("id", quantized(F.col("vector")).alias("vector"))
    assert {row.id: row.vector for row in frame.collect()} == {1: [128.0, -1.0], 2: None, 3: None, 4: None, 5: None, 6: []}
    assert nearest_by_product(frame, frame).collect() == []
    assert nearest_by_product(frame.limit(0), frame.limit(0)).collect() == []
