"""Language identification with averaged embeddings of hashed subwords.

A text is the average of the embeddings of its subwords (runs of four bytes of
lower-case letters, word borders included), and a linear softmax over it gives
the language.  Both are trained together by stochastic gradient descent on a
bounded sample.  On examples left out of the training, the scores are
calibrated and the score is found below which a prediction is rejected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywx.llm.batches import with_columns
from skywx.llm.hashed_text import Examples, buckets, byte_grams, collect_examples, sample_by_class

BITS = 16
DIMENSIONS = 12
#: Documents of each language that the model is trained on, about.
EXAMPLES_PER_LANGUAGE = 1000
#: Share of the accepted predictions that should be right.
PRECISION = 0.99
UNDETERMINED = "und"
#: ASCII characters that are no letters become spaces.
LETTERS = bytes(byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256))


class LanguageModel(NamedTuple):
    """Languages, each subword's and the constant part of their scores, sharpness and the least accepted score."""

    languages: list[str]
    subwords: np.ndarray
    constant: np.ndarray
    sharpness: float
    least: float


def _subwords(text: str) -> np.ndarray:
    words = text.lower().encode().translate(LETTERS).split()
    return buckets(byte_grams(b" " + b" ".join(words) + b"  ", 4), BITS)


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    columns, counts = np.unique(_subwords(text), return_counts=True)
    return columns, counts / max(1, counts.sum())


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit(examples: Examples, languages: list[str], epochs: int = 8, rate: float = 1.0, seed: int = 5) -> LanguageModel:
    """Trains on four fifths of the examples and calibrates on the rest."""
    random = np.random.default_rng(seed)
    embeddings = random.uniform(-1, 1, (1 << BITS, DIMENSIONS)) / DIMENSIONS
    output, constant = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    total = len(examples.classes)
    borders = np.searchsorted(examples.rows, np.arange(total + 1))
    fitted, held = [at for at in range(total) if at % 5], [at for at in range(total) if at % 5 == 0]

    for step, at in enumerate(np.concatenate([random.permutation(fitted) for _ in range(epochs)]).astype(int)):
        part = slice(borders[at], borders[at + 1])
        columns, shares = examples.columns[part], examples.values[part]
        mean = shares @ embeddings[columns]
        error = _softmax(mean @ output + constant)
        error[examples.classes[at]] -= 1
        error *= rate * (1 - step / (epochs * len(fitted)))
        back = output @ error
        output -= np.outer(mean, error)
        constant -= 0.1 * error
        # A subword's share is small, so its own step is scaled up to the size of the text.
        embeddings[columns] -= np.outer(shares * min(len(columns), 100), back)

    subwords = embeddings @ output
    scores = np.array([examples.values[borders[at] : borders[at + 1]] @ subwords[examples.columns[borders[at] : borders[at + 1]]] + constant for at in held])
    truth = examples.classes[held]
    if not len(held):
        return LanguageModel(languages, subwords.astype(np.float32), constant, 1.0, 0.0)
    sharpness = min(2.0 ** np.arange(-4, 5), key=lambda s: -np.log(_softmax(s * scores)[np.arange(len(held)), truth] + 1e-12).sum())
    best = _softmax(sharpness * scores)
    order = np.argsort(-best.max(axis=1))
    precision = np.cumsum((best.argmax(axis=1) == truth)[order]) / np.arange(1, len(held) + 1)
    enough = np.flatnonzero(precision >= PRECISION)
    least = float(best.max(axis=1)[order][enough[-1]]) if len(enough) else 1.0
    return LanguageModel(languages, subwords.astype(np.float32), constant, float(sharpness), least)


def train_languages(docs: DataFrame, per_language: int = EXAMPLES_PER_LANGUAGE) -> LanguageModel:
    """Learns the values of ``lang`` from ``text``, on about ``per_language`` rows of each.

    Rows without a text or a language are no examples.
    """
    sample = sample_by_class(docs.select("doc_id", "text", "lang").dropna(), "doc_id", "lang", per_language)
    languages = sorted(row[0] for row in sample.select("lang").distinct().collect())
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1 if languages else F.lit(0)
    return fit(collect_examples(sample.withColumn("number", number), "text", "number", _features), languages)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``language``, ``language_score`` (0 to 1) and ``language_accepted`` to every row.

    A null and a text without letters are ``und`` with score 0, and so is every
    text if the model has learnt no language.  Columns already named so are replaced.
    """

    def predict(value: str | None) -> tuple[str, float]:
        if not value or not model.languages or not any(map(str.isalpha, value)):
            return UNDETERMINED, 0.0
        scores = _softmax(model.sharpness * (model.subwords[_subwords(value)].mean(axis=0) + model.constant))
        best = int(scores.argmax())
        return model.languages[best], float(scores[best])

    def compute(texts: pa.Array) -> list:
        found = [predict(value) for value in texts.to_pylist()]
        accepted = [language != UNDETERMINED and score >= model.least for language, score in found]
        return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()), pa.array(accepted, pa.bool_())]

    added = pa.schema([("language", pa.string()), ("language_score", pa.float64()), ("language_accepted", pa.bool_())])
    return with_columns(docs, text, added, compute)
