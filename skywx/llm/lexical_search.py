"""Ranked search for whole texts by the terms they share, with a tree of documents.

Only terms that some query holds can score, so each document is reduced to
these, most frequent first.  Documents that begin with the same terms then
share a path of a tree.  Each node knows, for the documents below it, how often
each term occurs at most and the smallest length factor.  That bounds every
score below it: a query goes depth first, best bound first, and leaves out all
nodes that can't reach the kth score found so far.

Documents never leave their task but for the best ones of each query.  Queries
come in blocks of a fixed number, and each block goes over all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skywx.llm.batches import slices
from skywx.llm.storage import stored
from skywx.llm.terms import term_blocks, term_values

#: Queries whose terms every task holds at once.
BLOCK_QUERIES = 1_000
#: Terms that the documents of one tree hold at most (a longer document is a tree of its own), and documents of a node that is not split.
TREE_TERMS = 1 << 20
LEAF_ROWS = 64
#: Terms by which the tree branches at most.
DEPTH = 16


def query_terms(queries: DataFrame, query: str, text: str) -> DataFrame:
    """The different terms of each query: query, term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [set().union(*term_blocks(value)) for value in part.column("text").to_pylist()]
                ids = np.repeat(part.column("query").to_numpy(), list(map(len, found)))
                yield pa.RecordBatch.from_pydict({"query": ids, "term": pa.array([term for own in found for term in own], pa.binary())})

    rows = queries.select(F.col(f"`{query}`").cast("long").alias("query"), F.col(f"`{text}`").cast("string").cast("binary").alias("text"))
    return rows.where("query IS NOT NULL").mapInArrow(run, "query long, term binary").distinct()


class _Places(dict):
    """The place of each known term, -1 for others."""

    def __missing__(self, term: bytes) -> int:
        return -1


def term_vectors(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """Length of each document (id, text) and how often it holds which of the terms: id, length, terms, counts."""
    places = _Places((term, place) for place, term in enumerate(terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values, starts = term_values(part.column("text").to_pylist(), places.__getitem__)
                rows = np.repeat(np.arange(part.num_rows), np.diff(starts))
                known = values >= 0
                pairs, counts = np.unique(rows[known] * len(places) + values[known], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(part.num_rows + 1) * len(places)).astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": part.column("id"),
                        "length": np.diff(starts),
                        "terms": pa.ListArray.from_arrays(ends, (pairs % max(1, len(places))).astype(np.int32)),
                        "counts": pa.ListArray.from_arrays(ends, counts.astype(np.int32)),
                    }
                )

    return docs.select("id", "text").mapInArrow(run, "id long, length long, terms array<int>, counts array<int>")


def shares(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """What a term that occurs so often adds to a score for each unit of its weight, given the document's length factor."""
    return 1_000_000_000 * counts // (1000 * counts + 20 * factors)


class DocumentTree(NamedTuple):
    """Documents in order of their paths, and the nodes over them; the first node is the root."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    shares: np.ndarray
    #: First and last document, and first and last child (none for a leaf); the last ones are exclusive.
    nodes: list[tuple[int, int, int, int]]
    #: The largest share that each term has below each node.
    limits: np.ndarray


def build_tree(ids: np.ndarray, factors: np.ndarray, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray, width: int) -> DocumentTree:
    """A tree over documents whose terms are numbers below ``width``, the most frequent first; ``starts`` tells where each begins."""
    sizes = np.diff(starts)
    rows = np.repeat(np.arange(len(ids)), sizes)
    order = np.lexsort((terms, rows))
    terms, counts = terms[order], counts[order]
    place = np.arange(len(terms)) - starts[rows]
    paths = np.full((len(ids), DEPTH), width)
    paths[rows[place < DEPTH], place[place < DEPTH]] = terms[place < DEPTH]

    order = np.lexsort(paths.T[::-1])
    ids, factors, paths, sizes = ids[order], factors[order], paths[order], sizes[order]
    ends = np.cumsum(sizes)
    moved = np.arange(len(terms)) + np.repeat(starts[order] - (ends - sizes), sizes)
    terms, counts = terms[moved], counts[moved]

    nodes, depths = [(0, len(ids), 0, 0)], [0]
    for at, depth in enumerate(depths):  # grows while it is read: parents come before their children
        start, end, _, _ = nodes[at]
        cuts = np.empty(0, np.int64)
        while end - start > LEAF_ROWS and depth < DEPTH and not len(cuts):
            cuts = np.flatnonzero(np.diff(paths[start:end, depth])) + start + 1
            depth += 1
        if len(cuts):
            first, begin = len(nodes), start
            for cut, following in zip(cuts, [*cuts[1:], end]):
                if following - begin > LEAF_ROWS:  # small neighbours share a node
                    nodes.append((begin, int(cut), 0, 0))
                    depths.append(depth)
                    begin = int(cut)
            nodes.append((begin, end, 0, 0))
            depths.append(depth)
            nodes[at] = start, end, first, len(nodes)

    leaves = [at for at, node in enumerate(nodes) if not node[2]]
    most, least = np.zeros((len(nodes), width), np.int64), np.full(len(nodes), np.iinfo(np.int64).max)
    leaf = np.empty(len(ids), np.int64)
    for at in leaves:
        leaf[nodes[at][0] : nodes[at][1]] = at
    np.maximum.at(most.reshape(-1), np.repeat(leaf, sizes) * width + terms, counts)
    np.minimum.at(least, leaf, factors)
    for at in reversed(range(len(nodes))):
        _, _, first, last = nodes[at]
        if first:
            most[at], least[at] = most[first:last].max(axis=0), least[first:last].min()
    return DocumentTree(ids, np.append(0, ends), terms, shares(counts, np.repeat(factors, sizes)), nodes, shares(most, least[:, None]))


def search_tree(tree: DocumentTree, terms: np.ndarray, weights: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the k best documents for a query of weighted terms, together with the ``best`` so far."""
    bounds = tree.limits[:, terms] @ weights
    weight_of = np.zeros(tree.limits.shape[1], np.int64)
    weight_of[terms] = weights
    scores, ids = best
    least = scores[-1] if len(scores) == k else 1
    ahead = [0]
    while ahead:
        at = ahead.pop()
        if bounds[at] < least:
            continue
        start, end, first, last = tree.nodes[at]
        if first:
            ahead += (first + np.argsort(bounds[first:last])).tolist()
            continue
        begin = tree.starts[start]
        inside = slice(begin, tree.starts[end])
        found = np.add.reduceat(weight_of[tree.terms[inside]] * tree.shares[inside], tree.starts[start:end] - begin)
        near = found >= least
        if near.any():
            scores, ids = np.append(scores, found[near]), np.append(ids, tree.ids[start:end][near])
            order = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[order], ids[order]
            if len(order) == k:
                least = scores[-1]
    return scores, ids


def _best_in(vectors: DataFrame, asked: dict[int, list[int]], documents: int, all_terms: int, k: int) -> DataFrame:
    """The best documents of each task for each query: query, id, score."""
    held = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # at most one row for each asked term
    frequent = sorted(held, key=lambda row: (-row["count"], row["term"]))
    place = np.zeros(max((row["term"] for row in held), default=0) + 1, np.int32)
    place[[row["term"] for row in frequent]] = np.arange(len(frequent))
    weights = np.array([math.floor(1000 * math.log((2.0 * documents + 2) / (2.0 * row["count"] + 1))) for row in frequent], np.int64)
    known = {row["term"] for row in held}
    queries = {query: np.sort(place[[term for term in terms if term in known]]) for query, terms in asked.items() if known.intersection(terms)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = dict.fromkeys(queries, (np.empty(0, np.int64), np.empty(0, np.int64)))
        for batch in batches:
            ends = batch.column("terms").offsets.to_numpy()
            tree_of = (ends[1:] - ends[0] - 1) // TREE_TERMS
            cuts = [0, *(np.flatnonzero(np.diff(tree_of)) + 1), batch.num_rows]
            for first, last in zip(cuts, cuts[1:]):
                part = batch.slice(first, last - first)
                terms, counts = part.column("terms").flatten().to_numpy(), part.column("counts").flatten().to_numpy().astype(np.int64)
                factors = 50 + 50 * part.column("length").to_numpy() * documents // all_terms
                starts = ends[first : last + 1] - ends[first]
                tree = build_tree(part.column("id").to_numpy(), factors, starts, place[terms], counts, len(weights))
                for query, own in queries.items():
                    best[query] = search_tree(tree, own, weights[own], k, best[query])
        scores, ids = (np.concatenate([np.empty(0, np.int64), *column]) for column in (zip(*best.values()) if best else ((), ())))
        asking = np.repeat(np.array([*best], np.int64), [len(found) for found, _ in best.values()])
        yield pa.RecordBatch.from_pydict({"query": asking, "id": ids, "score": scores})

    return vectors.where(F.size("terms") > 0).mapInArrow(run, "query long, id long, score long")


def search_documents(
    docs: DataFrame, queries: DataFrame, k: int = 50, document: str = "doc_id", text: str = "text", query: str = "query_id", query_text: str = "text"
) -> DataFrame:
    """The k best documents for each query: query, rank, id, score; fewer if fewer share a term of any weight.

    A rare term weighs more than a common one, and each further occurrence in a
    document adds less, the more so in a long document.  Equal scores rank by
    smaller id.  Rows without an id take no part, and null or empty texts match
    nothing.  Rows of one query id are one query; repeated documents are ranked one by one.
    """
    rows = docs.select(F.col(f"`{document}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").cast("binary").alias("text"))
    rows = rows.where("id IS NOT NULL")
    asked = stored(query_terms(queries, query, query_text), "query-terms")
    blocks = max(1, math.ceil(asked.select("query").distinct().count() / BLOCK_QUERIES))
    found = []
    for block in range(blocks):
        pairs = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).collect()
        terms = sorted({bytes(row["term"]) for row in pairs})
        number = {term: at for at, term in enumerate(terms)}
        wanted: dict[int, list[int]] = {}
        for row in pairs:
            wanted.setdefault(row["query"], []).append(number[bytes(row["term"])])
        vectors = stored(term_vectors(rows, terms), "term-vectors")
        documents, all_terms = vectors.where("length > 0").agg(F.count("*"), F.sum("length")).first()
        found.append(_best_in(vectors, wanted, documents, all_terms or 1, k))
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "rank", "id", "score")
