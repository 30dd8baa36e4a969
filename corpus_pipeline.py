"""From raw documents to a tokenized training corpus, one stage after the other.

Each stage takes the session, the documents that the stage before it kept and
the folder of the other tables.  All but the last return documents with the
columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.llm import piece_codec, repeated_passages, shingle_join, source_mix, trusted_perplexity
from skywx.llm.jobs import PIECE_MODEL, read, trusted_documents
from skywx.llm.storage import stored


def drop_poor_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents whose perplexity under a model of the trusted ones is out of their language's range."""
    model = trusted_perplexity.train_trusted(docs, trusted_documents(spark, tables))
    return trusted_perplexity.keep_trusted_like(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of similar ones."""
    return shingle_join.keep_one_of_similar(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cuts passages of 50 words and more that earlier documents hold."""
    cut = repeated_passages.remove_repeated_passages(docs)
    length = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeats and leaves out documents so that the sources come to their target weights."""
    return source_mix.mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packed token ids of every document, and whether they decode to the same text."""
    model = piece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return piece_codec.encode_pieces(docs, model, decode=True).select(
        "doc_id",
        "source",
        "lang",
        (F.length("piece_ids") / 4).cast("long").alias("n_tokens"),
        "piece_ids",
        (F.col("decoded_text") == F.coalesce("text", F.lit(""))).alias("decodes"),
    )


STAGES = [
    ("quality_classifier", drop_poor_text),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents, each result written to the shared folder and read again."""
    docs = read(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"corpus-{name}")
    return docs
