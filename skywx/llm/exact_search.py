"""Exact top-k search by inner product with a KD-tree per shard.

Vectors are dealt to shards of bounded size, and each shard's tree splits them
at the median of their widest dimension into nodes with tight bounding boxes.
A query visits nodes best first: the largest inner product that a node's box
allows is its bound, and the search ends once no bound reaches the kth score
found so far.  Queries travel in blocks.  Each block first searches one shard;
the kth scores found there go with it to all other shards, which then return
only what may still belong to the result.
"""

from __future__ import annotations

import heapq
import io
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skywx.llm.storage import stored

SHARD_ROWS = 16_384
BLOCK_ROWS = 2_048
LEAF_ROWS = 256


def quantized(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component, in double precision; null if a component is null or not finite."""
    values = vector.cast("array<double>")
    finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(values, lambda x: F.floor(x * scale).cast("double")))


def _pack(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _unpack(packed: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(packed)) as arrays:
        return dict(arrays)


def _read(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("id").to_numpy()
    vectors = table.column("vector").combine_chunks()
    return ids, vectors.flatten().to_numpy().reshape(len(ids), -1)


def build_tree(ids: np.ndarray, points: np.ndarray) -> dict[str, np.ndarray]:
    """A KD-tree: rows in leaf order, and per node its rows, its box and its first child (-1 for a leaf)."""
    order = np.arange(len(ids))
    nodes, low, high = [[0, len(ids), -1]], [], []
    for node in nodes:  # grows while it is read: parents come before their children
        start, end, _ = node
        rows = points[order[start:end]]
        low.append(rows.min(axis=0))
        high.append(rows.max(axis=0))
        if end - start > LEAF_ROWS:
            widest = int(np.argmax(high[-1] - low[-1]))
            middle = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(rows[:, widest], middle)]
            node[2] = len(nodes)
            nodes += [[start, start + middle, -1], [start + middle, end, -1]]
    return {"ids": ids[order], "points": points[order], "nodes": np.array(nodes), "low": np.array(low), "high": np.array(high)}


def search_tree(tree: dict[str, np.ndarray], query: np.ndarray, own: int, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the k best rows that score at least ``least``; smaller ids first among equals."""
    bounds = np.maximum(tree["low"] * query, tree["high"] * query).sum(axis=1)
    scores, ids = np.empty(0), np.empty(0, np.int64)
    ahead = [(-bounds[0], 0)]
    while ahead and -ahead[0][0] >= least:
        start, end, child = tree["nodes"][heapq.heappop(ahead)[1]]
        if child >= 0:
            for node in (child, child + 1):
                heapq.heappush(ahead, (-bounds[node], node))
            continue
        found = tree["points"][start:end] @ query
        near = (found >= least) & (tree["ids"][start:end] != own)
        if near.any():
            scores, ids = np.append(scores, found[near]), np.append(ids, tree["ids"][start:end][near])
            best = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[best], ids[best]
            if len(best) == k:
                least = max(least, scores[-1])
    return scores, ids


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the largest inner product for each query: query_id, rank, id, score.

    Both frames have ``id`` (long) and ``vector`` (array of doubles, whole
    numbers for exact scores up to 2**53).  Rows with a null id or vector take
    no part, and vectors of another length than the query's don't either.
    Equal scores rank by smaller id; a query's own id is left out.  Rows of the
    same id count as one, with their best score.
    """
    usable = "id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0"
    vectors = vectors.where(usable).withColumn("width", F.size("vector").cast("long"))
    queries = queries.where(usable).withColumn("width", F.size("vector").cast("long"))
    shards = max(1, math.ceil(vectors.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(queries.count() / BLOCK_ROWS))

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, points = _read(table)
        return pa.table({"width": [key[0].as_py()], "shard": [key[1].as_py()], "tree": [_pack(**build_tree(ids, points))]})

    def collect(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, points = _read(table)
        packed = _pack(ids=ids, points=points, least=np.full(len(ids), -np.inf))
        return pa.table({"width": [key[0].as_py()], "block": [key[1].as_py()], "queries": [packed]})

    def deal(frame: DataFrame, parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts))

    trees = stored(
        vectors.groupBy("width", deal(vectors, shards).alias("shard")).applyInArrow(build, "width long, shard long, tree binary"),
        "search-trees",
    )
    asked = queries.groupBy("width", deal(queries, blocks).alias("block")).applyInArrow(
        collect, "width long, block long, queries binary"
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                packed = batch.column("tree")[row].as_py()
                tree = _unpack(packed) if packed else None  # a shard may have no vector of this length
                asking = _unpack(batch.column("queries")[row].as_py())
                owners, scores, ids = [np.empty(0, np.int64)], [np.empty(0)], [np.empty(0, np.int64)]
                for at, own in enumerate(asking["ids"] if tree else []):
                    found = search_tree(tree, asking["points"][at], own, k, asking["least"][at])
                    if len(found[0]) == k:
                        asking["least"][at] = max(asking["least"][at], found[0][-1])
                    owners.append(np.full(len(found[0]), own))
                    scores.append(found[0])
                    ids.append(found[1])
                yield pa.RecordBatch.from_pydict(
                    {
                        "width": pa.array([batch.column("width")[row].as_py()], pa.int64()),
                        "block": pa.array([batch.column("block")[row].as_py()], pa.int64()),
                        "queries": pa.array([_pack(**asking)], pa.binary()),
                        "found": pa.array([_pack(owners=np.concatenate(owners), scores=np.concatenate(scores), ids=np.concatenate(ids))], pa.binary()),
                    }
                )

    def read_found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("found").to_pylist():
                found = _unpack(packed)
                yield pa.RecordBatch.from_pydict(
                    {"query_id": found["owners"].astype(np.int64), "id": found["ids"], "score": found["scores"].astype(np.int64)}
                )

    result = "width long, block long, queries binary, found binary"
    home = F.pmod("block", F.lit(shards))
    first = stored(asked.withColumn("shard", home).join(trees, ["width", "shard"], "left").mapInArrow(search, result), "search-first")
    others = F.explode(F.filter(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), lambda shard: shard != home))
    rest = first.select("width", "block", "queries", others.alias("shard")).join(trees, ["width", "shard"]).mapInArrow(search, result)
    found = first.select("found").union(rest.select("found")).mapInArrow(read_found, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
