"""Targets share the whole by weight under the limit, and the mix comes near them."""

from __future__ import annotations

import pytest

from skywx.llm.source_mix import mix_documents, plan_copies, source_targets


def expected_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Fills up one source after the other by hand."""
    names = sorted((name for name in sizes if name is not None)) + [None] * (None in sizes)
    weight = {name: weights[at % len(weights)] for at, name in enumerate(names)}
    left, free, targets = float(sum(sizes.values())), set(names), {}
    while free:
        total = sum(weight[name] for name in free)
        over = {name for name in free if left * weight[name] / total > most * sizes[name]}
        if not over:
            return targets | {name: left * weight[name] / total for name in free}
        targets |= {name: float(most * sizes[name]) for name in over}
        left -= sum(targets[name] for name in over)
        free -= over
    return targets


@pytest.mark.parametrize(
    "sizes", [{"a": 10, "b": 500, "c": 40, "d": 1, None: 900}, {"a": 7}, {"a": 0, "b": 5}, {"x": 100, "y": 100, "z": 100}, {"a": 0}]
)
def test_targets(spark, sizes):
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {row.source: row.target for row in found} == pytest.approx(expected_targets(sizes))


def test_mix_comes_near_the_targets_and_is_repeatable(spark):
    rows = [(n, "x " * (1 + n * 7 % 90), "en", "abc"[n % 10 % 3] if n % 11 else None, 1) for n in range(3000)]
    docs = spark.createDataFrame(rows + [(3000, None, None, "a", None), (3001, "", None, "a", 0)], "doc_id long, text string, lang string, source string, n_chars long")
    plan = plan_copies(docs)
    found = plan.collect()
    assert len(found) == 3002
    for source in ("a", "b", "c", None):
        own = [row for row in found if row.source == source]
        assert all(0 <= row.copies <= 3 for row in own)
        assert sum(row.copies * row.size for row in own) == pytest.approx(own[0].target, abs=2 * 90)
        assert sum(row.size for row in own) == own[0].source_size
    assert sorted(map(str, found)) == sorted(map(str, plan_copies(docs.repartition(7)).collect()))
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(row.copies for row in found)


def test_rows_with_repeated_and_missing_ids_are_taken_as_planned(documents):
    texts = [(7, "same words here")] * 40 + [(None, f"word {n}") for n in range(40)] + [(n, "x " * n) for n in range(100, 140)]
    docs = documents(texts)
    mixed = mix_documents(docs)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))  # one source stays as it is
    half = documents(texts[:80], source="b").union(documents([(n, "y " * 50) for n in range(200, 240)]))
    taken = mix_documents(half).collect()
    planned = {(row.document is None, row.source): 0 for row in plan_copies(half).collect()}
    for row in plan_copies(half).collect():
        planned[row.document is None, row.source] += row.copies
    found = {key: sum((row.doc_id is None, row.source) == key for row in taken) for key in planned}
    assert found == planned and found[True, "b"] > 0
    assert sorted(map(str, taken)) == sorted(map(str, mix_documents(half.repartition(5)).collect()))


def test_only_document_of_a_shrinking_source_can_be_taken(documents):
    docs = documents(["x " * 100], source="a").union(documents(["x " * 100], source="b")).union(documents(["x " * 1000], source="c"))
    taken = {seed: {row.source: row.copies for row in plan_copies(docs, max_repeats=100, seed=seed).collect()}["c"] for seed in (2, 17)}
    assert taken == {2: 1, 17: 0}  # due 0.15 copies


def test_empty_table(spark, documents):
    assert plan_copies(documents([])).collect() == []
    assert mix_documents(documents([])).collect() == []
