"""Jobs over the corpus tables, each a function of the session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.llm import (
    byte_shards,
    exact_search,
    language_id,
    lexical_search,
    main_text,
    piece_codec,
    quality_rules,
    repeated_passages,
    shingle_join,
    source_mix,
    target_resampling,
    trusted_perplexity,
)

PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def _digest(value) -> F.Column:
    return F.sha2(value.cast("binary"), 256)


def tokenized_documents(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them.

    ``model_path`` is a sentencepiece model; it defaults to the 32k BPE model in ``TOKENIZER_DIR``.
    """
    model = piece_codec.read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return piece_codec.encode_pieces(read(spark, tables, "documents").select("doc_id", "text"), model, decode=True).select(
        "doc_id",
        (F.length("piece_ids") / 4).cast("long").alias("n_tokens"),
        _digest(F.col("piece_ids")).alias("ids_sha256"),
        _digest(F.col("decoded_text")).alias("decoded_sha256"),
    )


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of the sources to target weights takes."""
    copies = source_mix.plan_copies(read(spark, tables, "documents"))
    return copies.select(
        F.col("document").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def page_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every web page, without menus, adverts, forms and comments."""
    pages = main_text.extract_main_text(read(spark, tables, "pages").select("page_id", "url", "html")).drop("html")
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, tables: str, every: int = 50) -> DataFrame:
    """The 5 embeddings with the largest inner product for every 50th one, on components scaled to whole numbers."""
    rows = read(spark, tables, "embeddings")
    vectors = rows.select(F.col("vec_id").alias("id"), exact_search.quantized(F.col("embedding")).alias("vector"))
    found = exact_search.nearest_by_product(vectors, vectors.where(F.col("id") % every == 0), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    model = quality_rules.train_quality(docs, read(spark, tables, "labels"))
    return quality_rules.apply_quality_rules(docs, model).drop("text")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learnt from four fifths of those that name theirs."""
    docs = read(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language_id.train_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", F.col("language").alias("lang_pred"), F.col("language_score").alias("score"), "language_accepted")


def trusted_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Ids of the documents labelled good and not toxic."""
    return read(spark, tables, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def trusted_text_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Perplexity of every document under a model of the trusted ones, and whether it is in range."""
    docs = read(spark, tables, "documents").select("doc_id", "text", "lang")
    model = trusted_perplexity.train_trusted(docs, trusted_documents(spark, tables))
    return trusted_perplexity.score_documents(docs, model).select(
        "doc_id", "lang", "perplexity", "perplexity_limit", F.col("trusted_like").alias("kept")
    )


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of every document without the 50-word passages that earlier documents hold."""
    cut = repeated_passages.remove_repeated_passages(read(spark, tables, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", _digest(words).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to, and its number of links to different texts."""
    found = shingle_join.similar_texts(read(spark, tables, "documents"))
    return found.withColumnRenamed("document", "doc_id").withColumnRenamed("group_id", "class_id")


def sharded_documents(spark: SparkSession, tables: str, shards: int = 24) -> DataFrame:
    """The shard of every document and its place there; shards are contiguous and hold like numbers of bytes.

    Equal texts stand together.  ``grown_shard`` is null, as another number of shards moves every cut.
    """
    text = F.col("text")
    rows = read(spark, tables, "documents").select(
        "doc_id",
        byte_shards.text_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return byte_shards.assign_shards(rows, shards, F.col("size"), F.col("text_hash")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """How much every document looks like the benchmark texts, and the ranks of the twentieth drawn by that."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    ranked = target_resampling.rank_by_target(docs, read(spark, tables, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def documents_for_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    found = lexical_search.search_documents(read(spark, tables, "documents"), read(spark, tables, "benchmark"), query="item_id")
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
