"""Results equal a plain scoring of every document, over several trees and blocks of queries."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from skywx.llm import lexical_search
from skywx.llm.lexical_search import build_tree, search_documents, search_tree

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {code: code + 32 for code in range(65, 91)}


def terms(text):
    return [term.translate(LOWER) for term in TERM.findall(text or "")]


def plain_search(docs, queries, k):
    held = [(i, Counter(terms(text))) for i, text in docs if i is not None]
    number = sum(1 for _, found in held if found)
    total = sum(found.total() for _, found in held)
    documents = Counter(term for _, found in held for term in found)
    result = set()
    for query, text in queries:
        scores = []
        for i, found in held:
            if wanted := set(terms(text)) & found.keys():
                factor = 50 + 50 * found.total() * number // total
                weights = {term: math.floor(1000 * math.log((2 * number + 2) / (2 * documents[term] + 1))) for term in wanted}
                score = sum(weights[term] * (10**9 * found[term] // (1000 * found[term] + 20 * factor)) for term in wanted)
                if score > 0:
                    scores.append((-score, i))
        result |= {(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return result


@pytest.mark.parametrize(("tree_terms", "block"), [(1 << 20, 1000), (500, 4)])
def test_equal_to_plain_search(spark, monkeypatch, words, tree_terms, block):
    monkeypatch.setattr(lexical_search, "TREE_TERMS", tree_terms)
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", block)
    draw = random.Random(8)
    known = words(60)
    texts = [" ".join(draw.choices(known, range(60, 0, -1), k=draw.randint(1, 80))).title() for _ in range(600)]
    texts += [texts[0]] * 200 + [None, "", "--", "É_é 12", " ".join(known * 300)]
    docs = [*enumerate(texts), (None, texts[1])]
    queries = [(i, " ".join(draw.choices(known, k=8))) for i in range(10)] + [(50, None), (51, "unheard"), (52, "é 12"), (53, texts[0])]
    found = search_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(queries, "query_id long, text string"), k=7
    )
    assert {tuple(row) for row in found.collect()} == plain_search(docs, queries, 7)


def test_nothing_to_find(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "query_id long, text string")
    assert search_documents(docs.limit(0), queries).collect() == []
    assert search_documents(docs, queries.limit(0)).collect() == []
    assert len(search_documents(docs, queries).collect()) == 1


def test_search_skips_most_nodes():
    draw = np.random.default_rng(1)
    rows = [np.unique(draw.geometric(0.15, 12).clip(max=40) - 1) for _ in range(3000)]
    starts = np.append(0, np.cumsum([len(row) for row in rows]))
    tree = build_tree(np.arange(3000), np.full(3000, 100), starts, np.concatenate(rows), np.ones(starts[-1], np.int64), 40)
    leaves = [node for node in tree.nodes if not node[2]]
    assert sum(end - start for start, end, _, _ in leaves) == 3000
    bounds = tree.limits[:, [0, 30]] @ np.array([1, 1000])
    best = search_tree(tree, np.array([0, 30]), np.array([1, 1000]), 5, (np.empty(0, np.int64), np.empty(0, np.int64)))
    assert sum(bound < best[0][-1] for bound, node in zip(bounds, tree.nodes) if not node[2]) > len(leaves) / 4
