"""Quality rules for documents: text measures and a classifier learnt from labelled rows.

The classifier is a logistic regression on hashed n-grams: single words, word
pairs and runs of four bytes, each kind as shares of the text's n-grams.  Its
scores are calibrated to probabilities on examples it was not fitted on, and
documents are held against fixed thresholds in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skywx.llm.batches import with_columns
from skywx.llm.hashed_text import Examples, buckets, byte_grams, collect_examples, sample_by_class
from skywx.llm.storage import join_ids

BITS = 17
#: Labelled documents of each class that the classifier is fitted on, about.
EXAMPLES_PER_CLASS = 1500
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Only texts that are almost surely bad go.
MIN_PROBABILITY = 0.05
WHITE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CONTINUED = bytes(range(0x80, 0xC0))
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _numbered(data: bytes) -> tuple[list[bytes], np.ndarray]:
    """The different words of a text, and its words as places in that list."""
    places: dict[bytes, int] = {}
    words = np.array([places.setdefault(word, len(places)) for word in data.split()], np.int64)
    return list(places), words


def repeated_words(words: np.ndarray) -> int:
    """Words inside three-word windows that the text holds more than once."""
    if len(words) < 4:
        return 0
    base = int(words.max()) + 1
    pairs = np.unique(words[:-2] * base + words[1:-1], return_inverse=True)[1]
    _, window, counts = np.unique(pairs * base + words[2:], return_inverse=True, return_counts=True)
    again = counts[window] > 1
    inside = np.zeros(len(words), bool)
    for at in range(3):
        inside[at : at + len(again)] |= again
    return int(inside.sum())


def measures(data: bytes, words: np.ndarray) -> tuple[int, int, int, int, int]:
    """The values of ``MEASURES`` for a text in UTF-8."""
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(data.translate(None, WHITE + CONTINUED)),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def ngram_buckets(data: bytes, different: list[bytes], words: np.ndarray) -> Iterator[np.ndarray]:
    """Buckets of a text's words, word pairs and runs of four bytes."""
    hashes = np.array([crc32(word) for word in different], np.uint64)[words] if len(words) else np.empty(0, np.uint64)
    yield buckets(hashes, BITS)
    yield buckets(hashes[:-1] * np.uint64(3) + hashes[1:] * np.uint64(5) + np.uint64(1), BITS)
    yield buckets(byte_grams(data, 4), BITS)


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    data = text.encode()
    kinds = [kind for kind in ngram_buckets(data, *_numbered(data)) if len(kind)]
    if not kinds:
        return np.empty(0), np.empty(0)
    columns, inverse = np.unique(np.concatenate(kinds), return_inverse=True)
    return columns, np.bincount(inverse, np.concatenate([np.full(len(kind), 1 / len(kind)) for kind in kinds]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(examples: Examples, steps: int = 60, rate: float = 0.5) -> tuple[np.ndarray, float, float]:
    """Weights, scale and shift such that sigmoid(scale * score + shift) is the probability of good quality.

    Every fourth example is kept for the calibration.  Both classes count alike.
    """
    places = np.arange(len(examples.classes))
    fitted, held = examples.of(places[places % 4 != 0]), examples.of(places[places % 4 == 0])
    weights, squares = np.zeros(1 << BITS), np.full(1 << BITS, 1e-12)

    def balance(part: Examples) -> np.ndarray:
        share = np.bincount(part.classes, minlength=2) / max(1, len(part.classes))
        return 1 / np.maximum(share, 1e-9)[part.classes] / max(1, len(part.classes))

    def score(part: Examples) -> np.ndarray:
        return np.bincount(part.rows, part.values * weights[part.columns], len(part.classes))

    importance = balance(fitted)
    for _ in range(steps):  # gradient steps, each weight with a rate of its own
        error = (_sigmoid(score(fitted)) - fitted.classes) * importance
        slope = np.bincount(fitted.columns, fitted.values * error[fitted.rows], 1 << BITS)
        squares += slope**2
        weights -= rate * slope / np.sqrt(squares)
    scores, importance = score(held), balance(held)
    scale, shift = 1.0, 0.0
    for _ in range(30):  # Newton steps on the two calibration values, held back by a small penalty
        p = _sigmoid(scale * scores + shift)
        error, curve = (p - held.classes) * importance, np.maximum(p * (1 - p), 1e-6) * importance
        inputs = np.stack([scores, np.ones(len(scores))])
        slope = inputs @ error + 1e-3 * np.array([scale - 1, shift])
        step = np.linalg.solve((inputs * curve) @ inputs.T + 1e-3 * np.eye(2), slope)
        scale, shift = scale - float(np.clip(step[0], -1, 1)), shift - float(np.clip(step[1], -1, 1))
    return weights.astype(np.float32), scale, shift


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = EXAMPLES_PER_CLASS) -> tuple[np.ndarray, float, float]:
    """Fits the classifier on about ``per_class`` labelled documents of each class.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).
    Rows without a label, text or id are no examples.  Without examples of both
    classes every document gets a probability of one half or more.
    """
    chosen = sample_by_class(labels.select("doc_id", "quality").dropna(), "doc_id", "quality", per_class)
    rows = join_ids(docs.select("doc_id", "text").dropna(), chosen)
    examples = collect_examples(rows, "text", "quality", _features)
    if len(np.unique(examples.classes)) < 2:
        return np.zeros(1 << BITS, np.float32), 1.0, 0.0
    return fit(examples)


def apply_quality_rules(docs: DataFrame, model: tuple[np.ndarray, float, float], text: str = "text") -> DataFrame:
    """Adds the measures, ``base_failed``, ``quality_probability`` and ``kept`` to every row.

    A text fails the base rules with fewer than 50 words, or when more than half
    of its words lie in repeated three-word windows.  It is kept if it passes
    them and its probability of good quality is at least 0.05.  A null is a text
    without words.  Columns already named so are replaced.
    """
    weights, scale, shift = model

    def compute(texts: pa.Array) -> list:
        found, probabilities = [], []
        for value in texts.to_pylist():
            data = (value or "").encode()
            different, words = _numbered(data)
            found.append(measures(data, words))
            score = sum(float(weights[kind].mean()) for kind in ngram_buckets(data, different, words) if len(kind))
            probabilities.append(float(_sigmoid(np.float64(scale * score + shift))))
        table = np.array(found, np.int64).reshape(-1, len(MEASURES))
        failed = (table[:, 0] < MIN_WORDS) | (100 * table[:, 4] > MAX_REPEATED_PERCENT * table[:, 0])
        kept = ~failed & (np.array(probabilities) >= MIN_PROBABILITY)
        return [*(pa.array(column) for column in table.T), pa.array(failed), pa.array(probabilities, pa.float64()), pa.array(kept)]

    added = [(name, pa.int64()) for name in MEASURES]
    added += [("base_failed", pa.bool_()), ("quality_probability", pa.float64()), ("kept", pa.bool_())]
    return with_columns(docs, text, pa.schema(added), compute)
