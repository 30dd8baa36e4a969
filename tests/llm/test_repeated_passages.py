"""Cuts equal those of a brute-force search over all windows."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from skywx.llm import repeated_passages
from skywx.llm.repeated_passages import WINDOW, cut_words, remove_repeated_passages, window_names


def plain_cuts(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, list[str]]]:
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    first: dict[tuple, int] = {}
    for i in sorted(texts):
        for at in range(len(texts[i]) - WINDOW + 1):
            first.setdefault(tuple(texts[i][at : at + WINDOW]), i)
    result = {}
    for i, found in texts.items():
        gone = {at + n for at in range(len(found) - WINDOW + 1) if first[tuple(found[at : at + WINDOW])] != i for n in range(WINDOW)}
        result[i] = len(found), [word for at, word in enumerate(found) if at not in gone]
    return result


def test_equal_to_brute_force(spark, documents, words):
    shared, other = words(120), words(55)
    rows = [
        (1, " ".join(words(30) + shared + words(20))),
        (2, "\n".join(shared)),
        (3, " ".join(words(5) + shared[:49] + ["x"] + shared[49:])),
        (4, " ".join(shared[10:70] + other + words(3))),
        (5, "  " + "\t ".join(other + shared[60:]) + " \n"),
        (6, "ha " * 200),
        (7, "ha " * 90 + "no"),
        (8, "a b " * 60),
        (9, "b a " * 60),
        (10, " ".join(shared[:50])),
        (11, None),
        (12, ""),
        (13, " ".join(words(60))),
    ]
    docs = documents(rows).selectExpr("*", "0 AS n_words", "'kept' AS names")
    found = remove_repeated_passages(docs)
    expected = plain_cuts(rows)
    assert found.count() == len(rows)
    for row in found.collect():
        number, kept = expected[row.doc_id]
        assert (row.n_words, row.n_removed) == (number, number - len(kept)), row.doc_id
        assert (row.text or "").split() == kept
        if row.n_removed == 0:
            assert row.text == dict(rows)[row.doc_id]
        assert row.names == "kept"


def test_rows_without_id_and_repeated_rows_stay(spark, documents, words):
    text = " ".join(words(80))
    found = remove_repeated_passages(documents([(None, text), (3, text), (3, text)])).collect()
    assert [row.n_removed for row in found] == [0, 0, 0]
    assert remove_repeated_passages(documents([])).count() == 0


def test_window_names_depend_on_the_window_alone():
    draw = np.random.default_rng(2)
    for letters in (2, 5, 1000):
        passage = draw.integers(0, letters, 90).astype(np.uint64)
        around = [np.concatenate([draw.integers(0, letters, before), passage, draw.integers(0, letters, 70)]).astype(np.uint64) for before in (0, 3, 40)]
        names = [window_names(text, np.arange(41) + before) for text, before in zip(around, (0, 3, 40))]
        assert (names[0] == names[1]).all() and (names[0] == names[2]).all()


def test_cut_keeps_white_space_around():
    assert cut_words("a\nb c\td", [1, 3]) == ("a\nd", 4, 2)
    assert cut_words("a é c", [0, 2, 2, 3]) == ("", 3, 3)


def test_shared_windows_are_not_broadcast(spark, documents, words, monkeypatch):
    shared = words(60)
    plans = []
    store = repeated_passages.stored
    monkeypatch.setattr(repeated_passages, "stored", lambda frame, name: plans.append(frame._jdf.queryExecution().toString()) or store(frame, name))
    found = repeated_passages.repeated_ranges(documents([" ".join(shared), " ".join(["new", *shared])])).collect()
    assert [(row.document, row.ranges) for row in found] == [(2, [1, 61])]
    joins = [plan for plan in plans if "SortMergeJoin" in plan]
    assert len(joins) == 2 and not any("BroadcastHashJoin" in plan for plan in joins)


def test_windows_are_named_in_small_slices(words, monkeypatch):
    sizes = []
    name = repeated_passages.window_names
    monkeypatch.setattr(repeated_passages, "window_names", lambda symbols, places: sizes.append(len(symbols)) or name(symbols, places))
    text = " ".join(words(60_000))
    batch = pa.RecordBatch.from_pydict({"id": [1, 2, 3, 4], "text": [text] * 4})

    class Docs:
        """Runs the function on one batch in this process."""

        def mapInArrow(self, run, schema):
            return list(run(iter([batch])))

    assert repeated_passages.symbol_names(Docs())
    assert len(sizes) == 2 and max(sizes) * 5 < 2 * repeated_passages.WINDOW_BYTES
