"""Hashed n-grams of texts, and bounded samples of them to train small models on."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywx.llm.batches import slices

MIX = np.uint64(0x9E3779B97F4A7C15)


def buckets(codes: np.ndarray, bits: int) -> np.ndarray:
    """Spreads 64-bit codes over 2**bits buckets."""
    return ((codes * MIX) >> np.uint64(64 - bits)).astype(np.int64)


def byte_grams(data: bytes, size: int) -> np.ndarray:
    """A code for each run of ``size`` (up to 7) bytes; codes of different sizes differ."""
    values = np.frombuffer(data, np.uint8).astype(np.uint64)
    if len(values) < size:
        return np.empty(0, np.uint64)
    end = len(values) - size + 1
    codes = np.full(end, size, np.uint64)
    for at in range(size):
        codes = codes << np.uint64(8) | values[at : at + end]
    return codes


def sample_by_class(rows: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label, chosen by a hash of the key: the same ones in every run.

    The counts of the labels go through the driver; labels are classes, so they are few.
    """
    counts = {row[0]: row[1] for row in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == value, min(1.0, per_class / count)).otherwise(share)
    place: Column = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(place < share)


class Examples:
    """Sparse examples: bucket and weight of each feature, where each example starts, and its class."""

    def __init__(self, rows: list[tuple[bytes, bytes, int]]):
        found = [np.frombuffer(row[0], "<i4") for row in rows]
        self.columns = np.concatenate(found) if found else np.empty(0, np.int32)
        self.values = np.concatenate([np.frombuffer(row[1], "<f4") for row in rows]) if found else np.empty(0, np.float32)
        self.rows = np.repeat(np.arange(len(rows)), [len(columns) for columns in found])
        self.classes = np.array([row[2] for row in rows], np.int64)

    def of(self, chosen: np.ndarray) -> Examples:
        """The examples at the chosen places, renumbered."""
        part = Examples([])
        number = np.full(len(self.classes), -1)
        number[chosen] = np.arange(len(chosen))
        inside = number[self.rows] >= 0
        part.columns, part.values, part.rows = self.columns[inside], self.values[inside], number[self.rows[inside]]
        part.classes = self.classes[chosen]
        return part


def collect_examples(sample: DataFrame, text: str, number: str, features: Callable[[str], tuple[np.ndarray, np.ndarray]]) -> Examples:
    """Brings the features (buckets, weights) of a bounded sample to the driver, never its texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                made = [features(value or "") for value in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_pydict(
                    {
                        "columns": pa.array([columns.astype("<i4").tobytes() for columns, _ in made], pa.binary()),
                        "weights": pa.array([weights.astype("<f4").tobytes() for _, weights in made], pa.binary()),
                        "number": part.column("number"),
                        "key": part.column("key"),
                    }
                )

    rows = sample.select(F.col(text).alias("text"), F.col(number).cast("long").alias("number"), F.xxhash64(text).alias("key"))
    found = rows.mapInArrow(run, "columns binary, weights binary, number long, key long").toArrow().sort_by([("key", "ascending"), ("number", "ascending")])
    return Examples(list(zip(found["columns"].to_pylist(), found["weights"].to_pylist(), found["number"].to_pylist())))
