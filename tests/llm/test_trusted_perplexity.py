"""The bits of a text equal those of a plain Kneser-Ney model of word pairs over the same spelling."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skywx.llm import trusted_perplexity
from skywx.llm.trusted_perplexity import count_ngrams, keep_trusted_like, learn_words, log_probabilities, ngrams, text_bits, train_trusted


def plain_steps(counts):
    once, twice, thrice, often = (max(1, sum(1 for count in counts if count == number)) for number in range(1, 5))
    base = once / (once + 2 * twice)
    steps = [1 - 2 * base * twice / once, 2 - 3 * base * thrice / twice, 3 - 4 * base * often / thrice]
    return lambda count: min(max(steps[min(count, 3) - 1], 0.05), min(count, 3) - 0.05)


def plain_bits(learnt, text, spelling):
    """Sums up the negative logarithm of each word's probability after the one before it; words end with a None."""
    pairs, totals = Counter(), Counter()
    for other in learnt:
        words = [*other.split(), None]
        pairs.update(zip([words[-1], *words[:-1]], words))
        totals.update(words)
    before = Counter(second for _, second in pairs)
    word_step, pair_step = plain_steps(before.values()), plain_steps(pairs.values())
    left = sum(map(word_step, before.values())) / before.total()
    taken = Counter()
    for (first, _), count in pairs.items():
        taken[first] += count - pair_step(count) if count >= 3 else 0

    def spelled(word):
        return -float(spelling[ngrams(word)[: len(word) + 1]].astype(float).sum()) if word else -float(spelling[ngrams("")].astype(float).sum())

    bits, words = 0.0, [*text.split(), None]
    for first, second in zip([words[-1], *words[:-1]], words):
        chance = left * 2 ** -(round(spelled(second) * 32) / 32)
        if totals[second] >= 3:
            chance += (before[second] - word_step(before[second])) / before.total()
        if totals[first] >= 3:
            chance *= 1 - taken[first] / totals[first]
        if pairs[first, second] >= 3:
            chance += (pairs[first, second] - pair_step(pairs[first, second])) / totals[first]
        bits -= math.log2(chance)
    return bits


@pytest.mark.parametrize("frequent", [1_000_000, 40])
def test_equal_to_plain_model(spark, documents, words, monkeypatch, frequent):
    monkeypatch.setattr(trusted_perplexity, "FREQUENT", frequent)
    draw, known = random.Random(3), words(80)
    texts = [" ".join(draw.choices(known, range(80, 0, -1), k=60)) for _ in range(80)]
    learnt, unseen = texts[:60], [*texts[60:], " ".join([*known[:10], "quite", "Other", "words"]), " ".join(known[:3] * 4000)]
    spelling = spark.sparkContext.broadcast(log_probabilities(count_ngrams(documents(learnt))))
    model = learn_words(documents(learnt), spelling)
    assert (model.others.count() > 0) == (frequent == 40)
    found = text_bits(documents(unseen).select("doc_id", "text"), model, "text").select("row.doc_id", "bits", "symbols").collect()
    assert len(found) == len(unseen)
    for row in found:
        text = unseen[row.doc_id - 1]
        assert row.symbols == len(text) + 2
        assert row.bits == pytest.approx(plain_bits(learnt, text, spelling.value), rel=0.005)


def test_kept_rows_are_unchanged(spark, documents, words):
    known = words(200)
    draw = random.Random(1)
    good = [" ".join(draw.choices(known, k=80)) for _ in range(150)]
    docs = documents([*good, "#$% " * 80, None, "", good[0]]).withColumn("bits", F.lit(1)).withColumn("row", F.lit("x")).withColumn("text_key", F.col("doc_id"))
    trusted = docs.where("doc_id <= 150").select("doc_id")
    kept = keep_trusted_like(docs.union(docs.where("doc_id = 3")), train_trusted(docs, trusted))
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert len(rows) == 154 and {(row.bits, row.row) for row in rows} == {(1, "x")}
    assert {row.doc_id for row in docs.collect()} - {row.doc_id for row in rows} == {151}
    assert all(row.text_key == row.doc_id for row in rows)
