"""Measures equal a plain count, and the learnt models do well on rows they have not seen."""

from __future__ import annotations

import re
from collections import Counter

from skywx.llm.language_id import identify_languages, train_languages
from skywx.llm.quality_rules import MEASURES, apply_quality_rules, train_quality
from skywx.llm.trusted_perplexity import score_documents, train_trusted

ODD_TEXTS = [None, "", "  \n ", "a b c a b c\na b c\n\na b c", "x#y *$ %& |<>\x1c é", "one two three one two three", "€ 12 3", "q\x0bq\x0cq"]


def plain_measures(text: str | None) -> tuple[int, ...]:
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen = Counter(zip(found, found[1:], found[2:]))
    inside = {at + more for at in range(len(found) - 2) if seen[tuple(found[at : at + 3])] > 1 for more in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def quality_rows(words, documents, first=0, number=60):
    """Made up: plain sentences are good, shouted and decorated words are bad."""
    good = [" ".join(words(90)) + "." for _ in range(number)]
    bad = [" ".join(word.upper() + "!!" for word in words(90)) if n % 2 else " ".join(word + "$$$" for word in words(90)) for n in range(number)]
    return documents([(first + n, text) for n, text in enumerate(good + bad)]), set(range(first, first + number))


def test_measures_and_odd_rows(spark, documents):
    docs = documents(ODD_TEXTS).selectExpr("*", "'old' AS kept", "0 AS N_Words")
    model = train_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    for row in apply_quality_rules(docs, model).collect():
        assert tuple(row[name] for name in MEASURES) == plain_measures(row.text)
        assert row.base_failed and not row.kept
    assert apply_quality_rules(docs.limit(0), model).count() == 0


def test_quality_classifier_on_unseen_rows(spark, documents, words):
    seen, good = quality_rows(words, documents)
    labels = spark.createDataFrame([(row.doc_id, int(row.doc_id in good)) for row in seen.collect()] + [(5, None), (None, 1)], "doc_id long, quality int")
    unseen, good = quality_rows(words, documents, first=1000)
    kept = {row.doc_id for row in apply_quality_rules(unseen, train_quality(seen, labels)).where("kept").collect()}
    assert kept == good


def test_perplexity_on_unseen_rows(spark, documents, words):
    seen, good = quality_rows(words, documents)
    model = train_trusted(seen, spark.createDataFrame([(i,) for i in good], "doc_id long"))
    unseen, good = quality_rows(words, documents, first=1000)
    assert {row.doc_id for row in score_documents(unseen, model).where("trusted_like").collect()} == good
    odd = score_documents(documents([None, "", None], lang=None).selectExpr("*", "1 AS perplexity"), model)
    assert odd.where("trusted_like").count() == 3
    assert score_documents(seen.limit(0), model).count() == 0


def test_perplexity_tells_unknown_words_of_usual_letters(spark, documents, words):
    import random

    draw, known, unknown = random.Random(5), words(300), words(300)  # made up of the same letters
    good = documents([" ".join(draw.choices(known, k=90)) for _ in range(80)])
    model = train_trusted(good, good.select("doc_id"))
    texts = [" ".join(draw.choices(known, k=90)) for _ in range(20)] + [" ".join(draw.choices(unknown, k=90)) for _ in range(20)]
    found = score_documents(documents(texts + texts[:1] * 3), model).collect()
    assert {row.doc_id for row in found if row.trusted_like} == {*range(1, 21), 41, 42, 43}
    assert len({round(row.perplexity, 9) for row in found if row.doc_id in (1, 41, 42, 43)}) == 1


def test_toxic_texts_are_not_trusted(spark, documents, words, tmp_path):
    from skywx.llm.jobs import trusted_text_verdicts

    texts = [" ".join(words(90)) for _ in range(60)] + [" ".join(words(90, "jkqvwxyz")) for _ in range(20)]  # made up; the last count as toxic
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(1, 81).selectExpr("id AS doc_id", "1 AS quality", "int(id > 60) AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {row.doc_id for row in trusted_text_verdicts(spark, str(tmp_path)).where("kept").collect()}
    assert kept == set(range(1, 61))


def test_perplexity_probabilities_sum_to_one(spark, documents, words):
    import numpy as np

    from skywx.llm.trusted_perplexity import SYMBOLS, count_ngrams, log_probabilities

    table = log_probabilities(count_ngrams(documents([" ".join(words(400))])))
    sums = np.exp2(table.reshape(-1, SYMBOLS).astype(float)).sum(axis=1)
    assert np.allclose(sums, 1, atol=5e-3)


def test_without_trusted_text_every_document_passes(spark, documents):
    model = train_trusted(documents(["a b c"]), spark.createDataFrame([], "doc_id long"))
    assert score_documents(documents(["a b c", None]), model).where("trusted_like").count() == 2


def test_languages_on_unseen_rows(spark, documents, words):
    letters = {"aa": "aeioklmn", "bb": "uyrstdgw"}  # made-up languages

    def rows(first):
        frames = [documents([(first + 100 * n + at, " ".join(words(30, own))) for at in range(60)], lang=lang) for n, (lang, own) in enumerate(letters.items())]
        return frames[0].union(frames[1])

    model = train_languages(rows(0).union(documents(["untold"], lang=None)))
    found = identify_languages(rows(5000), model).collect()
    assert all(row.language == row.lang and 0.5 <= row.language_score <= 1 for row in found)
    odd = identify_languages(documents([None, "", "12 + 3 = \U0001f600"]), model).collect()
    assert {(row.language, row.language_score, row.language_accepted) for row in odd} == {("und", 0.0, False)}
    nothing = train_languages(documents([]))
    assert identify_languages(documents(["text"]), nothing).first().language == "und"
