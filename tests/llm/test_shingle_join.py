"""Groups and link counts equal those of a comparison of all pairs."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import pytest

from skywx.llm import shingle_join
from skywx.llm.shingle_join import keep_one_of_similar, similar_texts


def plain_groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, int, int]]:
    sets = {}
    for i, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[i] = frozenset(tuple(found[at : at + 5]) for at in range(max(1, len(found) - 4))) if found else i
    classes: dict = {}
    for i in sorted(sets):
        classes.setdefault(sets[i], i)
    group, links, copies = {i: i for i in sets}, Counter(), Counter(sets.values())
    for a, b in combinations([s for s in classes if isinstance(s, frozenset)], 2):
        if 5 * len(a & b) >= 4 * len(a | b):
            links[a] += 1
            links[b] += 1
            old, new = sorted((group[classes[a]], group[classes[b]]), reverse=True)
            group = {i: new if to == old else to for i, to in group.items()}
    return {i: (group[classes[s]], classes[s], copies[s], links[s]) for i, s in sets.items()}


@pytest.mark.parametrize("rows_per_task", [500, 6])
def test_equal_to_all_pairs(spark, documents, words, monkeypatch, rows_per_task):
    monkeypatch.setattr(shingle_join, "GROUP_ROWS", rows_per_task)
    monkeypatch.setattr(shingle_join, "BUCKET_ROWS", rows_per_task)
    base, common = words(150), words(60)
    texts = [" ".join(base[:n] + [f"new{n}"] + base[n + 1 :]) for n in range(0, 150, 6)]  # each differs in one word
    texts += [" ".join(base), " ".join(base), " ".join(base[:110]), " ".join(base[30:] + words(10))]
    texts += [" ".join(common + words(80)) for _ in range(20)]  # one passage in common
    texts += ["too short", "too short", "too  short", "Too short", "", "  ", None, "one two three four five", "one two three four five"]
    rows = list(enumerate(texts, 1))
    found = similar_texts(documents(rows))
    assert {row.document: (row.group_id, row.text_id, row.n_copies, row.n_links) for row in found.collect()} == plain_groups(rows)


def test_one_document_of_each_group_stays(spark, documents, words):
    text = words(100)
    docs = documents([(4, " ".join(text)), (2, " ".join([*text, "end"])), (9, "other words"), (None, "other words"), (7, None)])
    assert sorted(str(row.doc_id) for row in keep_one_of_similar(docs).collect()) == ["2", "7", "9", "None"]
    assert keep_one_of_similar(documents([])).count() == 0
    repeated = similar_texts(documents([(1, "same row here"), (1, "same row here")])).collect()
    assert [tuple(row) for row in repeated] == [(1, 1, 1, 2, 0)] * 2


def test_tables_that_grow_are_not_broadcast(spark, documents, words, capsys):
    text = words(100)
    similar_texts(documents([" ".join(text), " ".join([*text, "end"]), "other words"])).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
