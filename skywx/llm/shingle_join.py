"""Similarity join of texts on word shingles by chosen paths.

Texts with the same shingles are one text class from the start.  A class has a
signature, one smallest hash of its shingles for each of several hash functions;
two classes agree in about as many places as their Jaccard similarity says.

Every run sends each class down a few chosen paths: a step picks places of the
signature at random, the same for all classes on the path, and classes part
ways where they differ.  Buckets that are small enough are compared by brute
force, the others take another step.  One run finds a similar pair with a known
chance, so the runs are repeated until the target recall is met.  What may be
similar by signature is then compared on all of its shingles.

Buckets and groups beyond the size that one task compares are cut into blocks,
and every pair of blocks is a task of its own, so none is dropped or shortened.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywx.llm.batches import slices
from skywx.llm.repeated_passages import fingerprints, forget_words, join_texts
from skywx.llm.storage import growing, join_ids, stored

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
PLACES = 32
#: A pair at the similarity threshold agrees in fewer places in one case of 30,000.
CANDIDATE_PLACES = 15
#: Steps before a large bucket is cut into blocks.
STEPS = 3
BUCKET_ROWS = 2_000
GROUP_ROWS = 500
MULTIPLIERS = np.random.default_rng(11).integers(1 << 32, 1 << 63, PLACES, np.uint64) | np.uint64(1)


def shingles(texts: list[str | None], size: int = SHINGLE) -> list[np.ndarray]:
    """The different shingle hashes of each text; a text with fewer words is one shingle, one without words has none."""
    symbols, starts = join_texts(texts)
    places = np.arange(max(0, len(symbols) - size + 1))
    hashes = fingerprints(symbols, places, size)
    found = []
    for start, end in zip(starts[:-1], starts[1:] - 1):
        if end - start >= size:
            found.append(np.unique(hashes[start : end - size + 1]))
        else:
            words = symbols[start:end]
            found.append(np.array([xxhash.xxh3_64_intdigest(words.tobytes())] if len(words) else [], np.uint64))
    return found


def signatures(docs: DataFrame) -> DataFrame:
    """Digest, number and signature of the shingles of each text (id, text) that has any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = shingles(part.column("text").to_pylist())
                some = [at for at, values in enumerate(found) if len(values)]
                smallest = [
                    [int((found[at] * factor).min() >> np.uint64(32)) - (1 << 31) for factor in MULTIPLIERS] for at in some
                ]
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": part.column("id").take(pa.array(some, pa.int64())),
                        "digest": pa.array([xxhash.xxh3_128_digest(found[at].tobytes()) for at in some], pa.binary()),
                        "signature": pa.array(smallest, pa.list_(pa.int32())),
                    }
                )
        forget_words()

    return docs.mapInArrow(run, "id long, digest binary, signature array<int>")


def runs_for(recall: float, similarity: float = SIMILARITY, steps: int = STEPS) -> int:
    """Runs after which a pair at the threshold was together in a final bucket with the target chance.

    A step picks one over the similarity places on average, so a pair stays
    together on one path on average; the chance that some path survives follows
    step by step.
    """
    survives = 1.0
    for _ in range(steps):
        survives = 1 - math.exp(-survives)
    return math.ceil(math.log(1 - recall) / math.log(1 - survives))


def in_blocks(rows: DataFrame, key: str, most: int) -> DataFrame:
    """Adds the block pairs in which the rows of each key meet: ``pair`` and ``side`` (0, 1, or 2 for both).

    Each two rows of a key meet in one pair of blocks, with at most about ``most`` rows a block.
    """
    sizes = rows.groupBy(key).agg(F.ceil(F.count("*") / most).alias("blocks"))
    dealt = rows.join(growing(sizes), key).withColumn("block", F.pmod(F.xxhash64("id", F.lit("block")), F.col("blocks")))
    other = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return other.select(
        *rows.columns,
        F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other")).alias("pair"),
        F.when(F.col("block") == F.col("other"), 2).when(F.col("block") < F.col("other"), 0).otherwise(1).alias("side"),
    )


def map_pairs(rows: DataFrame, compare: Callable[[pa.Table, np.ndarray], dict], schema: str) -> DataFrame:
    """Runs ``compare`` on tables that hold all rows of each ``pair`` together, with the border of each pair's rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def whole(table: pa.Table) -> pa.RecordBatch:
            keys = table.column("pair").to_numpy()
            borders = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
            return pa.RecordBatch.from_pydict(compare(table.combine_chunks(), borders))

        for batch in batches:
            keys = batch.column("pair").to_numpy()
            other = np.flatnonzero(keys != keys[-1]) if len(keys) else []
            if held and len(keys) and held[0].column("pair")[0].as_py() != keys[0]:
                yield whole(pa.Table.from_batches(held))
                held = []
            if len(other):
                cut = int(other[-1]) + 1
                yield whole(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held, batch = [], batch.slice(cut)
            if batch.num_rows:
                held.append(batch)
        if held:
            yield whole(pa.Table.from_batches(held))

    return rows.repartition("pair").sortWithinPartitions("pair").mapInArrow(run, schema)


def local_roots(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest id that each row is linked to, directly or through others."""
    roots = ids.copy()
    while True:
        least = np.minimum(roots[left], roots[right])
        before = roots.copy()
        np.minimum.at(roots, left, least)
        np.minimum.at(roots, right, least)
        if (before == roots).all():
            return roots


def _similar_signatures(table: pa.Table, borders: np.ndarray) -> dict:
    ids, side = table.column("id").to_numpy(), table.column("side").to_numpy()
    signature = table.column("signature").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    ends = np.repeat(borders[1:], np.diff(borders))
    first, left, right = np.arange(len(ids)), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for step in count(1):  # each row against the one that many rows behind it
        first = first[first + step < ends[first]]
        if not len(first):
            break
        second = first + step
        near = (signature[first] == signature[second]).sum(axis=1) >= CANDIDATE_PLACES
        near &= (side[first] == 2) | (side[first] != side[second])
        left.append(first[near])
        right.append(second[near])
    roots = local_roots(ids, np.concatenate(left), np.concatenate(right))
    linked = roots != ids
    return {"id": ids[linked], "root": roots[linked]}


def _similar_shingles(table: pa.Table, borders: np.ndarray) -> dict:
    ids, side = table.column("id").to_numpy(), table.column("side").to_numpy()
    values = table.column("shingles").combine_chunks()
    values, starts = values.flatten().to_numpy(), values.offsets.to_numpy() - values.offsets[0].as_py()
    links, roots = np.zeros(len(ids), np.int64), ids.copy()
    for start, end in zip(borders[:-1], borders[1:]):
        rows = end - start
        sizes = np.diff(starts[start : end + 1])
        _, place, seen = np.unique(values[starts[start] : starts[end]], return_inverse=True, return_counts=True)
        row, common = np.repeat(np.arange(rows), sizes), seen[place] > 1
        numbers = np.cumsum(seen > 1) - 1
        row, column = row[common], numbers[place[common]]
        both = np.zeros((rows, rows), np.float32)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            some = slice(*np.searchsorted(column, [first, first + 4096]))
            holds = np.zeros((rows, 4096), np.float32)
            holds[row[some], column[some] - first] = 1
            both += holds @ holds.T
        union = sizes[:, None] + sizes[None, :] - both
        near = both >= SIMILARITY * union - 1e-6
        np.fill_diagonal(near, False)
        own = side[start:end]
        near &= (own[:, None] == 2) | (own[:, None] != own[None, :])
        links[start:end] = near.sum(axis=1)
        roots[start:end] = local_roots(ids[start:end], *np.nonzero(np.triu(near)))
    return {"id": ids, "root": roots, "links": links}


def components(edges: DataFrame) -> DataFrame:
    """The smallest id of each connected component: id, root; for ids that aren't their own.

    Large and small stars in turn: every id is linked to the smallest one that
    it or its neighbours know, until nothing changes.
    """
    edges = stored(edges.select(F.greatest("id", "root").alias("id"), F.least("id", "root").alias("root")).where("id != root").distinct(), "join-edges")
    state = None
    while True:
        both = edges.union(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.least(F.min("root"), F.col("id")).alias("least"))
        edges = both.join(growing(least), "id").where("root > id").select(F.col("root").alias("id"), F.col("least").alias("root")).distinct()
        least = edges.groupBy("id").agg(F.min("root").alias("least"))
        smaller = edges.join(growing(least), "id")
        edges = smaller.select("id", F.col("least").alias("root")).union(smaller.where("root != least").select(F.col("root").alias("id"), F.col("least").alias("root")))
        edges = stored(edges.distinct(), "join-edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "root"))).first()
        if now == state:
            return edges
        state = now


def _candidates(classes: DataFrame, recall: float, seed: int) -> DataFrame:
    """Edges (id, root) between classes whose signatures look similar."""
    chance = 1 / (SIMILARITY * PLACES)
    random_places = random.Random(seed)
    first = []
    for run in range(runs_for(recall)):
        places: list[int] = []
        while not places:  # a run without a first path would find nothing
            places = [place for place in range(PLACES) if random_places.random() < chance]
        first += [(run, place) for place in places]
    step = F.explode(F.array(*[F.struct(F.lit(run).alias("run"), F.lit(place).alias("place")) for run, place in first]))
    rows = classes.select("id", "signature", step.alias("step")).select(
        "id", F.xxhash64("step.run", "step.place", F.get("signature", F.col("step.place"))).alias("path")
    )
    found = None
    for taken in range(1, STEPS + 1):
        sizes = rows.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        rows = stored(rows.join(growing(sizes), "path"), "join-paths")
        last = taken == STEPS
        ready = rows if last else rows.where(F.col("size") <= BUCKET_ROWS)
        pairs = in_blocks(ready.select("path", "id"), "path", BUCKET_ROWS).join(growing(classes.select("id", "signature")), "id")
        edges = stored(map_pairs(pairs.select("pair", "side", "id", "signature"), _similar_signatures, "id long, root long").distinct(), "join-candidates")
        found = edges if found is None else found.union(edges)
        large = rows.where(F.col("size") > BUCKET_ROWS)
        if last or large.isEmpty():
            return found
        places = F.filter(
            F.sequence(F.lit(0), F.lit(PLACES - 1)),
            lambda place: F.pmod(F.xxhash64("path", place), F.lit(1 << 20)) < int(chance * (1 << 20)),
        )
        rows = (
            large.join(growing(classes.select("id", "signature")), "id")
            .select("id", "path", "signature", F.explode(places).alias("place"))
            .select("id", F.xxhash64("path", "place", F.get("signature", F.col("place"))).alias("path"))
        )
    return found


def _with_shingles(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [values.view(np.int64) for values in shingles(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_pydict({"id": part.column("id"), "shingles": pa.array(found, pa.list_(pa.int64()))})
        forget_words()

    return docs.select("id", "text").mapInArrow(run, "id long, shingles array<long>")


def similar_texts(docs: DataFrame, document: str = "doc_id", text: str = "text", recall: float = RECALL, seed: int = 3) -> DataFrame:
    """Groups texts that share 80 % of their five-word shingles: document, group_id, text_id, n_copies, n_links.

    One row per document with an id.  ``text_id`` is the smallest id with the
    same shingles, ``n_copies`` how many documents have them, ``n_links`` how
    many other text classes are similar, and ``group_id`` the smallest id that
    can be reached over links.  A text of fewer than five words is one shingle.
    Null texts and texts without words are alone.  Repeated rows of one id are
    copies of each other and give repeated rows.
    """
    rows = docs.select(F.col(f"`{document}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text")).where("id IS NOT NULL")
    signed = stored(signatures(rows), "join-signatures")
    classes = stored(
        signed.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("signature").alias("signature")),
        "join-classes",
    )
    reached = components(_candidates(classes, recall, seed))
    members = reached.select("id", F.col("root").alias("group")).union(reached.select(F.col("root").alias("id"), F.col("root").alias("group")).distinct())
    members = stored(members, "join-members")
    sets = stored(_with_shingles(join_ids(rows, members.select("id"), "id").dropDuplicates(["id"])), "join-shingles")
    pairs = in_blocks(members, "group", GROUP_ROWS).join(growing(sets), "id")
    compared = stored(map_pairs(pairs.select("pair", "side", "id", "shingles"), _similar_shingles, "id long, root long, links long"), "join-links")
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(compared.select("id", "root"))
    known = classes.join(growing(links), "id", "left").join(growing(groups), "id", "left").select("digest", F.col("id").alias("text_id"), "copies", "links", "root")
    result = signed.select("id", "digest").join(growing(known), "digest").drop("digest")
    alone = rows.select("id").join(growing(signed.select("id")), "id", "left_anti")
    return result.select(
        F.col("id").alias("document"),
        F.coalesce("root", "text_id").alias("group_id"),
        "text_id",
        F.col("copies").alias("n_copies"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
    ).union(alone.select("id", "id", "id", F.lit(1).cast("long"), F.lit(0).cast("long")))


def keep_one_of_similar(docs: DataFrame, document: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those whose group has a smaller id; rows without an id stay."""
    found = similar_texts(docs, document, text).where("document != group_id")
    return join_ids(docs, stored(found.select(F.col("document").alias(document)).distinct(), "join-dropped"), document, "left_anti")
