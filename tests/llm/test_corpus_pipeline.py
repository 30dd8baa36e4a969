"""Each stage of the pipeline takes effect and keeps the rest as it came; the whole of it runs over written tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def corpus(spark, documents, words, tmp_path):
    """Made-up tables: 120 plain texts, then junk, a near copy, a shared passage, and texts that are null or empty."""
    known, draw = words(400), random.Random(2)
    plain = [" ".join(draw.choices(known, k=120)) for _ in range(120)]
    copy = plain[0].replace(plain[0].split()[60], "changed", 1)
    added = ["#$%& " * 90, copy, " ".join([*draw.choices(known, k=70), *plain[1].split()[20:90]]), None, ""]
    docs = documents(plain + added).withColumn("source", F.when(F.col("doc_id") % 3 == 0, "b").otherwise("a"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(1, 122).selectExpr("id AS doc_id", "int(id < 121) AS quality", "0 AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    return docs, str(tmp_path)


def ids(frame):
    return sorted(row.doc_id for row in frame.collect())


def test_stages_take_effect(spark, corpus):
    docs, tables = corpus
    found = STAGES["quality_classifier"](spark, docs, tables)
    assert found.columns == docs.columns and ids(found) == [i for i in range(1, 126) if i != 121]
    found = STAGES["near_copies"](spark, docs, tables)
    assert found.columns == docs.columns and set(range(1, 126)) - set(ids(found)) in ({122}, {122, 125})  # no text at all counts as one text
    found = STAGES["repeated_passages"](spark, docs, tables)
    assert found.columns == docs.columns
    texts = {row.doc_id: row for row in found.collect()}
    assert len(texts) == 125 and len(texts[123].text.split()) == 70 and texts[123].n_chars == len(texts[123].text)
    assert texts[124].text is None and texts[2] == docs.where("doc_id = 2").first()


def test_mix_repeats_rows_whole(spark, corpus):
    docs, tables = corpus
    found = STAGES["source_mix"](spark, docs, tables)
    assert found.columns == docs.columns
    rows = {row.doc_id: row for row in docs.collect()}
    mixed = found.collect()
    assert all(row == rows[row.doc_id] for row in mixed)
    share = sum(len((row.text or "").split()) for row in mixed if row.source == "a") / sum(len((row.text or "").split()) for row in mixed)
    assert abs(share - 5 / 7) < 0.05


def test_whole_pipeline(spark, corpus):
    _, tables = corpus
    rows = corpus_pipeline.run(spark, tables).collect()
    assert {row.doc_id for row in rows}.isdisjoint({121, 122}) and len({row.doc_id for row in rows}) > 60
    assert all(row.decodes and row.n_tokens == len(row.piece_ids) / 4 for row in rows)


def test_columns_of_any_name_come_back(spark, corpus):
    docs, tables = corpus
    names = ("row", "number", "document", "copies", "ranges", "bits", "key", "__row", "__source", "text_bits", "text_key", "place")
    named = docs.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in names])
    for stage in ("quality_classifier", "near_copies", "repeated_passages", "source_mix"):
        found = STAGES[stage](spark, named, tables)
        assert found.columns == named.columns
        assert all(row[name] == f"{name}{row.doc_id}" for row in found.collect() for name in names)
