"""Removal of long passages that earlier documents hold too, by recompression.

Rounds of recompression shorten each word sequence: runs of a symbol and then
pairs of neighbours become new symbols.  A symbol's name is a hash of what it
stands for, so every task gives the same name to the same words without asking
the others.  Equal passages thus turn into equal symbols, but for a few at their
ends, and which ones are certain follows from the passage alone.

Each window of words is known by the longest certain symbol inside it.  One
Spark round finds the symbols that several documents share.  A second one
fingerprints the windows around those and finds the first document of each.
Texts stay where they are; only names, fingerprints and ranges are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywx.llm.batches import release_memory, slices, with_columns
from skywx.llm.storage import growing, join_lists, stored, whole_rows

WINDOW = 50
ROUNDS = 4
#: Text bytes whose windows are named at once; the numbers beside them take about 20 times as much memory.
WINDOW_BYTES = 1 << 20
#: Words whose hashes a worker process remembers.
REMEMBERED = 150_000
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def forget_words() -> None:
    """Frees the word hashes at the end of a task, as worker processes live on."""
    _hashes.clear()
    release_memory()


def mix(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """A hash of two symbols in order."""
    mixed = (left ^ (left >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    mixed += np.asarray(right, np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def join_texts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts in one sequence, a separator behind each, and where each text starts."""
    parts, starts, at = [], [], 0
    for number, text in enumerate(texts):
        words = (text or "").encode().split()
        parts.append(np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words)))
        parts.append(mix(np.array([number], np.uint64), len(words)))
        starts.append(at)
        at += len(words) + 1
    return np.concatenate(parts), np.array([*starts, at])


def whole_windows(starts: np.ndarray, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Places of all windows that lie within one text, and the number of that text."""
    counts = np.maximum(np.diff(starts) - size, 0)  # a text's length holds its separator
    texts = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    return np.arange(len(texts)) - first[texts] + starts[texts], texts


def fingerprints(symbols: np.ndarray, places: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """A hash of the ``size`` symbols from each place on, from hashes of doubling lengths."""
    found, done, span, spans = None, 0, 1, symbols
    while span <= size:
        if size & span:
            part = spans[places + done]
            found = part if found is None else mix(found, part)
            done += span
        spans = mix(spans[: max(0, len(spans) - span)], spans[span:])
        span *= 2
    return found


def window_names(symbols: np.ndarray, places: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """The name of the longest symbol that is certain in each window after the rounds of recompression.

    ``first`` and ``last`` hold the range of certain symbols of each window (the
    latter exclusive).  A window without any, such as one word repeated, is named
    by its fingerprint.
    """
    names, lengths = symbols, np.ones(len(symbols), np.int64)
    first, last = places, places + size
    alive = np.ones(len(places), bool)

    def narrow(new_first: np.ndarray, new_last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        alive[new_first >= new_last] = False
        return np.where(alive, new_first, 0), np.where(alive, new_last, 1)

    for number in range(ROUNDS):
        # Runs: the first and the last run may go on outside the window.
        begins = np.append(True, names[1:] != names[:-1])
        block, at = np.cumsum(begins) - 1, np.flatnonzero(begins)
        run = np.diff(np.append(at, len(names)))
        first, last = narrow(block[first] + 1, block[last - 1])
        names = np.where(run > 1, mix(names[at], run), names[at])
        lengths = lengths[at] * run
        # Pairs of a left and a right symbol: a right one may have its partner before the window, a left one behind it.
        right = mix(names, number + 1) >> np.uint64(63) == 1
        first, last = narrow(first + right[first], last - ~right[last - 1])
        begins = np.append(True, ~right[1:] | right[:-1])
        block, at = np.cumsum(begins) - 1, np.flatnonzero(begins)
        second = np.minimum(at + 1, len(names) - 1)
        paired = np.diff(np.append(at, len(names))) > 1
        names, lengths = np.where(paired, mix(names[at], names[second]), names[at]), lengths[at] + np.where(paired, lengths[second], 0)
        first, last = narrow(block[first], block[last - 1] + 1)

    ranked = np.minimum(lengths, 255).astype(np.uint64) << np.uint64(56) | names >> np.uint64(8)
    best, span = np.zeros(len(places), np.uint64), 1
    while span <= size:  # the maximum of any range from those of two ranges of a power of two
        some = alive & (last - first >= span) & (last - first < 2 * span)
        best[some] = np.maximum(ranked[first[some]], ranked[last[some] - span])
        ranked = np.maximum(ranked[: max(0, len(ranked) - span)], ranked[span:])
        span *= 2
    if not alive.all():
        best[~alive] = fingerprints(symbols, places[~alive], size)
    return best


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def symbol_names(docs: DataFrame) -> DataFrame:
    """The different window names of each document (id, text): name, id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", WINDOW_BYTES):
                symbols, starts = join_texts(part.column("text").to_pylist())
                places, texts = whole_windows(starts)
                names = window_names(symbols, places)
                new = np.append(True, (names[1:] != names[:-1]) | (texts[1:] != texts[:-1]))[: len(names)]
                pairs = np.unique(np.stack([texts[new].astype(np.uint64), names[new]]), axis=1) if new.any() else np.empty((2, 0), np.uint64)
                ids = part.column("id").to_numpy()
                yield pa.RecordBatch.from_pydict({"name": _signed(pairs[1].copy()), "id": ids[pairs[0].astype(np.int64)]})
        forget_words()

    return docs.mapInArrow(run, "name long, id long")


def window_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of the windows that have one of the document's shared names (id, text, names): print, id, place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", WINDOW_BYTES):
                symbols, starts = join_texts(part.column("text").to_pylist())
                places, texts = whole_windows(starts)
                shared = np.unique(part.column("names").flatten().to_numpy())
                wanted = np.isin(_signed(window_names(symbols, places)), shared)
                places, texts = places[wanted], texts[wanted]
                prints = fingerprints(symbols, places)
                ids = part.column("id").to_numpy()
                yield pa.RecordBatch.from_pydict(
                    {"print": _signed(prints), "id": ids[texts], "place": (places - starts[texts]).astype(np.int32)}
                )
        forget_words()

    return docs.select("id", "text", "names").mapInArrow(run, "print long, id long, place int")


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """Keys that several documents have, with the smallest id."""
    return rows.groupBy(key).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id").drop("last_id")


def _ranges(places: Column) -> Column:
    """Word ranges (start, end, start, end, ...) that the windows at sorted places cover."""
    starts = F.filter(places, lambda p, i: (i == 0) | (p > F.get(places, i - 1) + WINDOW))
    ends = F.filter(places, lambda p, i: (i == F.size(places) - 1) | (F.get(places, i + 1) > p + WINDOW))
    return F.flatten(F.zip_with(starts, ends, lambda start, end: F.array(start, end + WINDOW)))


def repeated_ranges(docs: DataFrame, document: str = "doc_id", text: str = "text") -> DataFrame:
    """Word ranges of each document that windows of earlier documents cover: document, ranges (start, end, ...).

    A document is earlier if its id is smaller.  Documents without such words
    are not listed.  Null ids and texts take no part.
    """
    rows = docs.select(F.col(f"`{document}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text")).dropna()
    names = stored(symbol_names(rows), "passage-names")
    shared = names.join(growing(_shared(names, "name").select("name")), "name").groupBy("id").agg(F.collect_set("name").alias("names"))
    prints = stored(window_fingerprints(join_lists(rows, stored(shared, "passage-shared"), "id", "names")), "passage-prints")
    later = prints.join(growing(_shared(prints, "print")), "print").where("id > first_id")
    places = later.groupBy("id").agg(F.sort_array(F.collect_set("place")).alias("places"))
    return stored(places.select(F.col("id").alias("document"), _ranges(F.col("places")).alias("ranges")), "passage-ranges")


def cut_words(text: str, ranges: list[int]) -> tuple[str, int, int]:
    """The text without the words in the ranges, its former number of words and how many went.

    White space before a cut stays, that behind its last word goes with it.
    """
    data = text.encode()
    if not ranges:
        return text, len(data.split()), 0
    begins = [match.start() for match in WORD.finditer(data)]
    ends = [*begins, len(data)]
    kept, at, removed = [], 0, 0
    for start, end in zip(ranges[::2], ranges[1::2]):
        kept.append(data[at : begins[start]])
        at = ends[end]
        removed += end - start
    return b"".join([*kept, data[at:]]).decode(), len(begins), removed


def remove_repeated_passages(docs: DataFrame, document: str = "doc_id", text: str = "text") -> DataFrame:
    """Cuts from every text the windows of 50 words that a document with a smaller id holds too.

    The text column gets the remaining text (a null stays null); ``n_words`` and
    ``n_removed`` are added or replaced.  Texts without such windows stay as they
    are, and so do rows without an id.  Rows of one id don't count as copies of
    each other.
    """
    rows = docs.select(whole_rows(docs.drop(text)), F.col(f"`{document}`").cast("long").alias("document"), F.col(f"`{text}`").cast("string").alias("text"))
    joined = join_lists(rows, repeated_ranges(docs, document, text), "document", "ranges", "left")

    def compute(found: pa.Array) -> list:
        cuts = [(None, 0, 0) if row["text"] is None else cut_words(row["text"], row["ranges"] or []) for row in found.to_pylist()]
        texts, words, removed = zip(*cuts) if cuts else ((), (), ())
        return [pa.array(texts, pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())]

    added = pa.schema([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])
    cut = with_columns(joined.select("row", F.struct("text", "ranges").alias("text")), "text", added, compute)
    kept = [name for name in docs.columns if name not in ("n_words", "n_removed")]
    return cut.select(*[F.col("text").alias(text) if name == text else F.col(f"row.`{name}`") for name in kept], "n_words", "n_removed")
