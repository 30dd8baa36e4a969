"""Drawing the documents that look most like a target text collection.

Every run of one to three terms of a text falls into one of 10,000 buckets by
its checksum.  A bucket gains where the target uses it more often than the
documents do; the gains of a text's runs add up to its weight.  A random number
of the Gumbel distribution is added, so that the highest scores are a sample
without replacement, drawn in proportion to the exponential of the weights.

Exact ranks come from sorting by regular sampling.  Partitions sort their own
rows and give regular samples, which split the order into segments of like
size.  Rows move once, to the partition of their segment, and the row counts of
the segments before it turn a row's place there into its rank.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from skywx.llm.batches import slices, with_columns
from skywx.llm.storage import join_ids, stored, whole_rows
from skywx.llm.terms import term_values

BUCKETS = 10_000
LONGEST_RUN = 3
#: Terms whose checksums a worker process remembers during a task.
REMEMBERED = 150_000
#: Samples for each segment of the sorted order.
SAMPLES = 32
#: ``monotonically_increasing_id`` counts rows in the low bits and partitions above them.
ROW_BITS = 33


class _Checksums(dict):
    """The crc32 of each term in the low 32 bits, its length above them."""

    def __missing__(self, term: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[term] = len(term) << 32 | zlib.crc32(term)
        return value


_checksums = _Checksums()


def _look_up(tables: np.ndarray, checksums: np.ndarray, at: np.ndarray | int = 0) -> np.ndarray:
    """A linear map of checksums, given by what it makes of each value of their four bytes."""
    found = tables[0][(checksums & 255) + at]
    for byte in range(1, 4):
        found ^= tables[byte][(checksums >> 8 * byte & 255) + at]
    return found


@lru_cache(maxsize=1)
def _advances() -> tuple[np.ndarray, list[np.ndarray]]:
    """What 0 to 63 further bytes make of a checksum, and what 64, 128, 256 ... do."""
    alone = np.arange(256) << 8 * np.arange(4)[:, None]
    one = np.array([[zlib.crc32(b"\0", int(value)) ^ zlib.crc32(b"\0") for value in row] for row in alone])
    few = [alone]
    while len(few) <= 64:
        few.append(_look_up(one, few[-1]))
    many = [few.pop()]
    while len(many) < 34:
        many.append(_look_up(many[-1], many[-1]))
    return np.concatenate(few, axis=1), many


def _joined(first: np.ndarray, second: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """The checksum of two byte strings in a row from those of both and the length of the second."""
    few, many = _advances()
    moved = _look_up(few, first, (length & 63) << 8)
    left, power = np.broadcast_to(length >> 6, moved.shape), 0
    while left.any():
        rows = np.flatnonzero(left & 1)
        moved[rows] = _look_up(many[power], moved[rows])
        left, power = left >> 1, power + 1
    return moved ^ second


def run_buckets(texts: list[bytes | None]) -> tuple[list[np.ndarray], np.ndarray]:
    """The bucket of the run of one, two and three terms at each term, and where each text starts.

    Runs that go on into the next text have bucket -1.
    """
    packed, starts = term_values(texts, _checksums.__getitem__)
    own, length = packed & 0xFFFFFFFF, packed >> 32
    space = np.int64(zlib.crc32(b" "))
    runs, ends = own, np.repeat(starts[1:], np.diff(starts)) - np.arange(len(own))
    found = [own % BUCKETS]
    for size in range(2, LONGEST_RUN + 1):
        runs = _joined(_joined(runs[:-1], space, 1), own[size - 1 :], length[size - 1 :])
        buckets = np.full(len(own), -1)
        buckets[: len(runs)] = runs % BUCKETS
        found.append(np.where(ends >= size, buckets, -1))
    return found, starts


def count_buckets(texts: DataFrame, text: str = "text") -> DataFrame:
    """How many runs of terms of all texts fall into each bucket: bucket, count.  Every task sends its sums only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                for buckets in run_buckets(part.column("text").to_pylist())[0]:
                    counts += np.bincount(buckets + 1, minlength=BUCKETS + 1)
        _checksums.clear()
        seen = np.flatnonzero(counts[1:])
        yield pa.RecordBatch.from_pydict({"bucket": seen, "count": counts[1:][seen]})

    found = texts.select(F.col(f"`{text}`").cast("string").cast("binary").alias("text")).mapInArrow(run, "bucket long, count long")
    return found.groupBy("bucket").agg(F.sum("count").alias("count"))


def bucket_gains(docs: DataFrame, target: DataFrame, text: str = "text") -> np.ndarray:
    """For each bucket, 1000 times the logarithm of its share in the target over that in the documents, rounded down."""

    def counted(frame: DataFrame) -> list[int]:
        counts = {row["bucket"]: row["count"] for row in count_buckets(frame, text).collect()}  # at most one for each bucket
        return [counts.get(bucket, 0) for bucket in range(BUCKETS)]

    own, wanted = counted(docs), counted(target)
    all_own, all_wanted = sum(own) + BUCKETS, sum(wanted) + BUCKETS
    shares = [float(t + 1) * float(all_own) / (float(s + 1) * float(all_wanted)) for s, t in zip(own, wanted)]
    return np.array([math.floor(1000 * math.log(share)) for share in shares])


def weigh_documents(docs: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """Adds ``n_terms``, ``n_features`` (runs of one to three terms) and ``weight``, the sum of their gains.

    A null or empty text has none, and weight 0.  Columns already named so are replaced.
    """
    padded = np.append(gains, 0)  # the last one is that of bucket -1

    def compute(texts: pa.Array) -> list:
        found, starts = run_buckets([None if value is None else value.encode() for value in texts.to_pylist()])
        sums = np.append(0, np.cumsum(sum(padded[buckets] for buckets in found)))
        terms = np.diff(starts)
        features = sum(np.maximum(terms - shorter, 0) for shorter in range(LONGEST_RUN))
        return [pa.array(terms), pa.array(features), pa.array(sums[starts[1:]] - sums[starts[:-1]])]

    names = ("n_terms", "n_features", "weight")
    return with_columns(docs, text, pa.schema([(name, pa.int64()) for name in names]), compute, _checksums.clear)


def gumbel_noise(document: Column, seed: int = 42) -> Column:
    """1000 times a number of the Gumbel distribution, rounded down; the seed and the id decide it."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(document.cast("string"), F.lit(""))).cast("binary"), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(drawn)))


def _order_keys(table: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Byte strings that compare like score (highest first), id and place."""
    columns = [~table.column("score").to_numpy(), table.column("id").to_numpy(), table.column("place").to_numpy()]
    signed = np.stack(columns, axis=1) ^ np.int64(-1 << 63)
    return np.ascontiguousarray(signed.view(np.uint64).astype(">u8")).view("S24").ravel()


def rank_rows(rows: DataFrame, score: str, document: str) -> DataFrame:
    """Adds ``rank``: 1 for the highest score, equal scores in order of id; both are whole numbers.

    A null score stands behind all others, a null id before.  Equal rows get ranks in a row.
    An existing column ``rank`` is replaced.
    """
    spark = rows.sparkSession
    lowest = F.lit(-1 << 63)
    keyed = rows.select(
        F.struct(*[F.col(f"`{name}`") for name in rows.columns if name.lower() != "rank"]).alias("row"),
        F.coalesce(F.col(f"`{score}`").cast("long"), lowest).alias("score"),
        F.coalesce(F.col(f"`{document}`").cast("long"), lowest).alias("id"),
    )
    runs = stored(keyed.sortWithinPartitions(F.desc("score"), "id").withColumn("place", F.monotonically_increasing_id()), "sorted-runs")

    segments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    every = max(1, runs.count() // (segments * SAMPLES))
    phase = F.pmod(F.xxhash64(F.shiftright("place", ROW_BITS)), F.lit(every))
    sampled = runs.where((F.col("place").bitwiseAND((1 << ROW_BITS) - 1) + phase) % every == 0)
    samples = np.sort(_order_keys(sampled.select("score", "id", "place").toArrow()))
    splitters = samples[np.arange(1, segments) * len(samples) // segments] if len(samples) else samples

    def find_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.searchsorted(splitters, _order_keys(batch), side="right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int32())], names=[*batch.schema.names, "segment"])

    dealt = runs.mapInArrow(find_segment, StructType([*runs.schema, StructField("segment", IntegerType())])).repartitionById(segments, F.col("segment"))
    merged = dealt.sortWithinPartitions("segment", F.desc("score"), "id", "place").withColumn("at", F.monotonically_increasing_id())
    merged = stored(merged.select("row", "segment", "at"), "sorted-segments")
    counts = merged.groupBy("segment").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    before = F.coalesce(F.sum("rows").over(Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = merged.join(F.broadcast(counts.select("segment", "first", before.alias("before"))), "segment")
    return ranked.select("row.*", (F.col("before") + F.col("at") - F.col("first") + 1).alias("rank"))


def rank_by_target(
    docs: DataFrame, target: DataFrame, percent: int = 5, min_terms: int = 20, document: str = "doc_id", text: str = "text", seed: int = 42
) -> DataFrame:
    """Every row without its text, with ``n_terms``, ``n_features``, ``weight``, ``score`` and ``rank`` added.

    Of the rows with at least ``min_terms`` terms, ``percent`` in a hundred are
    drawn; the others have a null rank.  The id and the seed decide a row's
    random number, so rows of one id share it.  Columns already named so are replaced.
    """
    weighed = weigh_documents(docs, bucket_gains(docs, target, text), text).drop(text)
    score = F.col("weight") + gumbel_noise(F.col(f"`{document}`"), seed)
    scored = stored(weighed.drop("score", "rank").withColumn("score", score), "target-scores")
    able = F.col("n_terms") >= min_terms
    ranked = rank_rows(scored.where(able), "score", document)
    drawn = percent * ranked.count() // 100
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long")))


def draw_like_target(docs: DataFrame, target: DataFrame, document: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The drawn rows of ``docs`` with the columns they came with.

    Rows are stored with a number each, since another read could number them anew.
    """
    numbered = stored(docs.select(whole_rows(docs), F.monotonically_increasing_id().alias("number")), "target-rows")
    keyed = numbered.select("number", F.col(f"row.`{document}`").alias("document"), F.col(f"row.`{text}`").alias("text"))
    ranked = rank_by_target(keyed, target.select(F.col(f"`{text}`").alias("text")), document="document", text="text", **options)
    return join_ids(numbered, ranked.where("rank IS NOT NULL").select("number"), "number").select("row.*")
