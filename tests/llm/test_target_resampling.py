"""Weights, scores and ranks equal those of a plain version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from skywx.llm import target_resampling
from skywx.llm.target_resampling import draw_like_target, rank_by_target, rank_rows, run_buckets
from skywx.llm.terms import term_blocks

TERM = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {code: code + 32 for code in range(65, 91)}


def plain_buckets(text):
    terms = TERM.findall((text or "").translate(LOWER))
    runs = [" ".join(terms[at : at + size]) for size in (1, 2, 3) for at in range(len(terms) - size + 1)]
    return len(terms), [zlib.crc32(run.encode()) % 10000 for run in runs]


def plain_ranks(texts, target, percent):
    found = {i: plain_buckets(text) for i, text in texts.items()}
    own = Counter(bucket for _, buckets in found.values() for bucket in buckets)
    wanted = Counter(bucket for text in target for bucket in plain_buckets(text)[1])
    rows = {}
    for i, (terms, buckets) in found.items():
        gains = [
            math.floor(1000 * math.log((wanted[b] + 1) * (own.total() + 10000) / ((own[b] + 1) * (wanted.total() + 10000)))) for b in buckets
        ]
        drawn = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = sum(gains) + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
        rows[i] = [terms, len(buckets), sum(gains), score, None]
    able = sorted((i for i, row in rows.items() if row[0] >= 20), key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(able[: percent * len(able) // 100], 1):
        rows[i][4] = rank
    return {(i, *row) for i, row in rows.items()}


def test_equal_to_plain_version(spark, documents, words):
    draw = random.Random(5)
    texts = [" ".join(words(draw.randint(15, 60))).title() for _ in range(150)]
    odd = [None, "", "...", "one", "Two_words", "É" * 200 + " 12x " + "ab" * 400, "a b " * 3000]
    docs = documents([*texts, *texts[:20], *odd])
    target = [*texts[:5], None, "x y z"]
    found = rank_by_target(docs, documents(target), percent=30).select("doc_id", "n_terms", "n_features", "weight", "score", "rank")
    assert {tuple(row) for row in found.collect()} == plain_ranks({row.doc_id: row.text for row in docs.collect()}, target, 30)


def test_long_texts_are_read_in_blocks(monkeypatch, words):
    text = " ".join(words(500))
    whole = [list(buckets) for buckets in run_buckets([text.encode(), b"a b", text.encode()])[0]]
    monkeypatch.setattr("skywx.llm.terms.BLOCK_BYTES", 10)
    assert len(list(term_blocks(text.encode()))) > 100
    assert [list(buckets) for buckets in run_buckets([text.encode(), b"a b", text.encode()])[0]] == whole


def test_ranks_of_ties_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(target_resampling, "SAMPLES", 3)
    draw = random.Random(2)
    rows = [(i, draw.randint(-3, 3)) for i in range(500)] + [(7, 1)] * 400 + [(None, 2), (-5, None), (None, None)]
    frame = spark.createDataFrame(rows, "id long, score long").repartition(9)
    found = sorted(rank_rows(frame, "score", "id").collect(), key=lambda row: row["rank"])
    assert [row["rank"] for row in found] == list(range(1, len(rows) + 1))
    lowest = -(1 << 63)
    order = sorted(rows, key=lambda row: (-(lowest if row[1] is None else row[1]), lowest if row[0] is None else row[0]))
    assert [(row.id, row.score) for row in found] == order


def test_drawn_rows_keep_their_columns(documents, words):
    docs = documents([" ".join(words(25)) for _ in range(40)] + [None]).withColumn("rank", F.lit("kept")).withColumn("row", F.col("doc_id"))
    drawn = draw_like_target(docs, documents(["a b c"]), percent=50)
    assert drawn.columns == docs.columns
    rows = drawn.collect()
    assert len(rows) == 20 and all(row["rank"] == "kept" and row["row"] == row.doc_id for row in rows)
    assert draw_like_target(docs.limit(0), documents(["a"])).collect() == []
    assert draw_like_target(docs, documents([]), percent=100).count() == 40
