"""Shards are balanced, keep small groups whole and number their rows without gaps."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from skywx.llm.byte_shards import assign_shards, text_bytes, write_shards


def shard(frame, shards):
    return assign_shards(frame, shards, text_bytes(F.col("text")), F.xxhash64("text"))


def by_shard(rows):
    found = {}
    for row in rows:
        found.setdefault(row.shard, []).append(row)
    return found


def size(row):
    return len((row.text or "").encode()) + 8


@pytest.mark.parametrize("shards", [1, 7])
def test_balanced_without_gaps(documents, words, shards):
    draw = random.Random(1)
    texts = [" ".join(words(draw.randint(1, 60))) + "é" for _ in range(800)]
    rows = shard(documents([*texts, *texts[:100], None, None, ""]), shards).collect()
    assert len(rows) == 903
    dealt = by_shard(rows)
    assert sorted(dealt) == list(range(shards))
    mean = sum(map(size, rows)) / shards
    for own in dealt.values():
        assert sorted(row.slot for row in own) == list(range(len(own)))
        assert abs(sum(map(size, own)) - mean) <= 0.05 * mean + 2 * max(map(size, rows))
    homes = {}
    for row in rows:
        homes.setdefault(row.text, set()).add(row.shard)
    assert all(len(found) == 1 for found in homes.values())


def test_a_third_of_all_rows_alike_is_cut_evenly(spark, documents, words):
    same = " ".join(words(30))
    rows = documents([same] * 300 + [" ".join(words(30)) for _ in range(600)])
    repeated = spark.createDataFrame([(None, same, "en", "a", 1)] * 300, rows.schema)  # rows that nothing tells apart
    dealt = by_shard(shard(rows.union(repeated), 6).collect())
    sizes = [sum(map(size, own)) for own in dealt.values()]
    assert len(sizes) == 6 and max(sizes) < 1.1 * min(sizes)


def test_few_rows_and_other_columns(spark, documents, tmp_path):
    assert shard(documents([]), 3).collect() == []
    assert {row.shard for row in shard(documents(["one long text"]), 3).collect()} <= {0, 1, 2}
    odd = documents(["a", "b", "c", "d"]).select("doc_id", "text", F.lit(9).alias("shard"), F.lit("x").alias("rank"), F.lit("y").alias("row"), F.lit(1).alias("part"))
    found = shard(odd, 2)
    assert found.columns == ["doc_id", "text", "rank", "row", "part", "shard", "slot"]
    assert {(row["rank"], row["row"], row["part"]) for row in found.collect()} == {("x", "y", 1)}
    write_shards(found, str(tmp_path / "shards"))
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "shards")).select(*found.columns).collect())) == sorted(map(tuple, found.collect()))
