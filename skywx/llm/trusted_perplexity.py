"""Quality by perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model of word pairs over the
trusted documents.  Below it stands a spelling model, which gives words that no
trusted document holds a probability by their letters: runs of four symbols,
where a symbol stands for a character or a group of them.

The word counts grow with the trusted text, so they stay in Spark.  The log
probability of a text is a sum over its words and pairs: its spelling, plus a
value for each word and each pair that was seen.  The values of the most frequent
words and pairs are sent to every task, in a table of fixed size, and are
added up where the text is read.  Only a text's other words and pairs are joined
with their values; a bitmap of fixed size keeps back those that have none.

A document is rejected if its perplexity lies above nearly all those of trusted
documents of its language that the model has not learnt from.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywx.llm.batches import slices, with_columns
from skywx.llm.repeated_passages import forget_words, join_texts
from skywx.llm.storage import join_ids, stored, whole_rows

ORDER = 4
BITS = 6
SYMBOLS = 1 << BITS
SPACE = 1
#: Stands behind the last word of a text, and so before the first: any number unlike the hash of a word.
END = 0x9E3779B97F
ALPHABET = " \nabcdefghijklmnopqrstuvwxyz.,;:!?'\"()-"
CAPITAL, DIGIT, MARK, OTHER = range(len(ALPHABET) + 1, len(ALPHABET) + 5)
LETTERS = range(OTHER + 1, OTHER + 17)
#: A text counts as if this many symbols of its language's median perplexity came with it.
PRIOR_SYMBOLS = 100
#: One in so many trusted documents is not learnt from, but shows which perplexities are usual.
HELD_OUT = 5
#: The quantile of their bits per symbol that sets a language's limit, and the room above it.
QUANTILE = 0.99
ROOM = 1.1
#: Words and pairs that occur less often in the trusted text count as unseen.
LEAST_COUNT = 3
#: Words are known by hashes of this many bits.
WORD_BITS = 40
WORD_MASK = (1 << WORD_BITS) - 1
#: Bits of a word's spelling are kept in steps of this size, up to 65535 of them.
SPELLING_STEP = 1 / 32
#: Values that every task holds (12 bytes each), and bits of the map of all other words and pairs (16 MB).
FREQUENT = 1_000_000
MAP_BITS = 27


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """The symbol of each character of the basic plane; 0 stands before the text."""
    table = np.full(1 << 16, OTHER, np.uint8)
    for code in range(1 << 16):
        kind = unicodedata.category(chr(code))
        if kind == "Lu":
            table[code] = CAPITAL
        elif kind[0] == "L":
            table[code] = LETTERS[code % len(LETTERS)]
        elif kind[0] == "N":
            table[code] = DIGIT
        elif kind[0] in "PS":
            table[code] = MARK
    for at, character in enumerate(ALPHABET, 1):
        table[ord(character)] = at
    return table


def ngrams(text: str | None) -> np.ndarray:
    """One code per character: its symbol in the lowest bits, the symbols before it in its word above.

    A space follows each word, and one more the last, so words are spelled alike wherever they stand.
    """
    spelled = b"".join(word + b" " for word in (text or "").encode("utf-8", "replace").split()) + b" "
    characters = np.frombuffer(spelled.decode().encode("utf-32-le"), "<u4")
    symbols = np.zeros(len(characters) + ORDER - 1, np.int32)
    symbols[ORDER - 2] = SPACE
    symbols[ORDER - 1 :] = _symbols()[np.minimum(characters, 0xFFFF)]
    codes = symbols[ORDER - 1 :].copy()
    inside = np.ones(len(characters), bool)
    for back in range(1, ORDER):
        before = symbols[ORDER - 1 - back : len(symbols) - back]
        codes |= np.where(inside, before, 0) << (BITS * back)
        inside &= before != SPACE
    return codes


def count_ngrams(texts: DataFrame) -> DataFrame:
    """How often each n-gram occurs in all texts: code, count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, counts = np.empty(0, np.int32), np.empty(0, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                codes, more = np.unique(np.concatenate([ngrams(value) for value in part.column("text").to_pylist()]), return_counts=True)
                seen, place = np.unique(np.concatenate([seen, codes]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, more])).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"code": seen, "count": counts})

    found = texts.select("text").mapInArrow(run, "code int, count long")
    return found.groupBy("code").agg(F.sum("count").alias("count"))


def discounts(once: int, twice: int, thrice: int, often: int) -> list[float]:
    """What is taken off counts of one, two and more, given how many n-grams were seen once, twice, three and four times."""
    once, twice, thrice, often = (max(1, number or 0) for number in (once, twice, thrice, often))
    base = once / (once + 2 * twice)
    steps = [1 - 2 * base * twice / once, 2 - 3 * base * thrice / twice, 3 - 4 * base * often / thrice]
    return [min(max(step, 0.05), number - 0.05) for number, step in enumerate(steps, 1)]


def discount(count: Column, steps: list[float]) -> Column:
    return F.when(count == 1, steps[0]).when(count == 2, steps[1]).otherwise(steps[2])


def numbers_seen(count: Column) -> list[Column]:
    """How many rows have a count of one, two, three and four."""
    return [F.count_if(count == number) for number in range(1, 5)]


def discounted(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One order of the model: each n-gram's discounted share of its context, and the weight left to shorter ones."""
    steps = discounts(*counts.agg(*numbers_seen(F.col("count"))).first())
    rows = counts.withColumn("context", F.shiftright("code", BITS)).withColumn("discount", discount(F.col("count"), steps))
    contexts = rows.groupBy("context").agg(F.sum("count").alias("total"), F.sum("discount").alias("taken"))
    shares = rows.join(contexts, "context").select("code", ((F.col("count") - F.col("discount")) / F.col("total")).alias("value"))
    return shares, contexts.select(F.col("context").alias("code"), (F.col("taken") / F.col("total")).alias("value"))


def _dense(rows: DataFrame, size: int, rest: float) -> np.ndarray:
    found = rows.select(F.col("code").cast("int").alias("code"), F.col("value").cast("float").alias("value")).toArrow()
    values = np.full(size, rest, np.float32)
    values[found["code"].to_numpy()] = found["value"].to_numpy()
    return values


def log_probabilities(counts: DataFrame) -> np.ndarray:
    """Base-2 logarithm of each n-gram's last symbol given those before it, for all n-grams, seen or not."""
    orders = [counts]
    for order in range(ORDER - 1, 0, -1):  # shorter n-grams count the different symbols seen before them
        shorter = F.col("code").bitwiseAND((1 << (BITS * order)) - 1)
        orders.append(orders[-1].groupBy(shorter.alias("code")).agg(F.count("*").alias("count")))
    probability = np.full(SYMBOLS, 1 / SYMBOLS, np.float32)
    for order, rows in enumerate(reversed(orders), 1):
        shares, left = discounted(rows)
        weights = _dense(left, 1 << (BITS * (order - 1)), 1.0)
        # The context without its first symbol is the row of the shorter order.
        longer = np.tile(probability.reshape(-1, SYMBOLS), (SYMBOLS if order > 1 else 1, 1))
        longer *= weights[:, None]
        probability = longer.reshape(-1)
        probability += _dense(shares, len(probability), 0.0)
    # Half precision keeps a sum over a text exact enough and halves the memory of every worker.
    return np.log2(np.maximum(probability, 1e-9)).astype(np.float16)


def _word_sequence(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word before each word, all words with END behind each text, and where each text starts."""
    words, starts = join_texts(texts)
    words = (words >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    words[starts[1:] - 1] = END
    return np.roll(words, 1), words, starts


def _spelling_bits(codes: np.ndarray, spelling: np.ndarray) -> np.ndarray:
    """The bits that spell each word, in steps.  The codes hold a space behind each word and text, as the words do."""
    starts = np.append(0, np.flatnonzero(codes & (SYMBOLS - 1) == SPACE)[:-1] + 1)
    bits = -np.add.reduceat(spelling[codes].astype(np.float64), starts)
    return np.minimum(np.rint(bits / SPELLING_STEP), 65535).astype(np.int64)


def count_pairs(texts: DataFrame, spelling: Broadcast) -> DataFrame:
    """How often each word follows another, and the bits that spell it: first, second, bits, count.

    A pair takes 12 bytes on its way: both words and the spelling in two numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = part.column("text").to_pylist()
                first, second, _ = _word_sequence(found)
                bits = _spelling_bits(np.concatenate([ngrams(text) for text in found]), spelling.value)
                low = ((second & 0xFFFF) << 16 | bits).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_pydict({"high": first << 24 | second >> 16, "low": low})
        forget_words()

    pairs = texts.select("text").mapInArrow(run, "high long, low int").groupBy("high", "low").agg(F.count("*").alias("count"))
    low = F.col("low").cast("long").bitwiseAND(0xFFFFFFFF)
    return pairs.select(
        F.shiftrightunsigned("high", 24).alias("first"),
        F.shiftleft(F.col("high").bitwiseAND(0xFFFFFF), 16).bitwiseOR(F.shiftright(low, 16)).alias("second"),
        (low.bitwiseAND(0xFFFF) * SPELLING_STEP).alias("bits"),
        "count",
    )


class WordModel(NamedTuple):
    """The spelling model, the bits that each word costs besides, and the values of seen words and pairs.

    ``frequent`` holds the codes and values that every task knows, ``others`` the
    rest (code, value), and ``known`` a bitmap of their codes.
    """

    spelling: Broadcast
    word_bits: float
    frequent: Broadcast
    others: DataFrame
    known: Broadcast


def word_values(texts: DataFrame, spelling: Broadcast) -> tuple[DataFrame, float]:
    """Values (code, value, count) that add up to the log probability of a text over that of its spelling.

    Also returns the share of all words that is left to unseen ones.
    """
    pair = F.struct(F.col("first"), F.col("second"), F.col("bits"), F.col("count"))
    word = F.struct(F.lit(None).cast("long").alias("first"), F.col("second"), F.col("bits"), F.col("count"))
    both = count_pairs(texts, spelling).select(F.explode(F.when(F.col("count") >= LEAST_COUNT, F.array(word, pair)).otherwise(F.array(word))).alias("n"))
    rows = both.select("n.*").groupBy("first", "second")
    seen = [number.alias(f"seen{at}") for at, number in enumerate(numbers_seen(F.col("count")))]
    # A row for each word, with the number of different words before it, and one for each frequent pair.
    counted = stored(rows.agg(F.max("bits").alias("bits"), F.count("*").alias("before"), F.sum("count").alias("count"), *seen), "word-counts")

    words = counted.where("first IS NULL")
    *numbers, total = words.agg(*numbers_seen(F.col("before")), F.sum("before")).first()
    steps, total = discounts(*numbers), total or 1
    left = (words.agg(F.sum(discount(F.col("before"), steps))).first()[0] or 1) / total
    pair_steps = discounts(*words.agg(*[F.sum(f"seen{at}") for at in range(4)]).first())
    alone = (F.col("before") - discount(F.col("before"), steps)) / total + left * F.pow(F.lit(2.0), -F.col("bits"))
    words = words.where(F.col("count") >= LEAST_COUNT).select("second", "bits", F.col("count").alias("total"), alone.alias("alone"))
    pairs = counted.where("first IS NOT NULL").select("first", "second", "count", (F.col("count") - discount(F.col("count"), pair_steps)).alias("taken"))

    follow = pairs.groupBy(F.col("first").alias("second")).agg(F.sum("taken").alias("taken"))
    rest = 1 - F.coalesce("taken", F.lit(0.0)) / F.col("total")
    words = stored(words.join(follow, "second", "left").select("second", "bits", "total", "alone", rest.alias("rest")), "word-shares")
    gain = F.log2("alone") + F.col("bits") - math.log2(left) + F.log2("rest")
    single = words.select(F.col("second").alias("code"), gain.alias("value"), F.col("total").alias("count"))
    before = words.select(F.col("second").alias("first"), "rest", "total")
    double = pairs.join(before, "first").join(words.select("second", "alone"), "second").select(
        F.shiftleft("first", 24).bitwiseXOR(F.col("second")).alias("code"),
        F.log2(1 + F.col("taken") / F.col("total") / (F.col("rest") * F.col("alone"))).alias("value"),
        "count",
    )
    return single.union(double).withColumn("value", F.col("value").cast("float")), left


def learn_words(texts: DataFrame, spelling: Broadcast) -> WordModel:
    """The word model of all texts."""
    send = texts.sparkSession.sparkContext.broadcast
    values, left = word_values(texts, spelling)
    values = stored(values.withColumn("level", F.floor(8 * F.log2("count"))), "word-values")
    held, lowest = 0, 1 << 10
    for level, number in sorted(values.groupBy("level").count().collect(), reverse=True):  # a few hundred levels at most
        held += number
        if held > FREQUENT:
            break
        lowest = level
    frequent = values.where(F.col("level") >= lowest).select("code", "value").toArrow().sort_by("code")
    others = values.where(F.col("level") < lowest).select("code", "value")
    # A pair's first word stands in the high bits of its code, its second word in the low ones: both decide the place.
    place = F.col("code").bitwiseXOR(F.shiftrightunsigned("code", MAP_BITS)).bitwiseAND((1 << MAP_BITS) - 1)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    bits = others.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
    known = np.zeros(1 << (MAP_BITS - 6), np.int64)
    known[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return WordModel(spelling, -math.log2(left), send((frequent["code"].to_numpy(), frequent["value"].to_numpy())), others, send(known))


def _found_values(codes: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each code, 0 for one that is not frequent, and whether it may be among the other known ones."""
    own, back = np.unique(codes, return_inverse=True)
    at = np.minimum(np.searchsorted(frequent[0], own), max(0, len(frequent[0]) - 1))
    here = frequent[0][at] == own if len(frequent[0]) else np.zeros(len(own), bool)
    values = np.where(here, frequent[1][at], 0) if len(frequent[0]) else np.zeros(len(own))
    place = (own ^ (own.view(np.uint64) >> np.uint64(MAP_BITS)).view(np.int64)) & ((1 << MAP_BITS) - 1)
    maybe = ~here & (known[place >> 6] >> (place & 63) & 1 == 1)
    return values[back], maybe[back]


def text_bits(docs: DataFrame, model: WordModel, text: str) -> DataFrame:
    """Per row of ``docs``: the row without its text as ``row``, ``bits`` and ``symbols``, both 0 for a text without words."""

    def compute(texts: pa.Array) -> list:
        found = texts.to_pylist()
        first, second, starts = _word_sequence(found)
        values, maybe = np.zeros(len(second)), []
        for codes in (second, first << 24 ^ second):
            value, other = _found_values(codes, frequent.value, known.value)
            values += value
            places = np.flatnonzero(other)
            maybe.append((places, codes[places]))
        places, codes = (np.concatenate(column) for column in zip(*maybe))
        order = np.argsort(places, kind="stable")
        cuts = np.searchsorted(places[order], starts).astype(np.int32)
        spelled = [ngrams(value) for value in found]
        bits = [-float(spelling.value[own].sum(dtype=np.float64)) for own in spelled]
        words = np.diff(starts)
        bits = np.array(bits) + words * word_bits - np.add.reduceat(values, starts[:-1])
        filled = words > 1
        return [
            pa.array(np.where(filled, bits, 0.0)),
            pa.array(np.where(filled, list(map(len, spelled)), 0)),
            pa.ListArray.from_arrays(cuts, codes[order]),
        ]

    spelling, word_bits, frequent, _, known = model
    kept = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != text], F.lit(0).alias("__end"))
    rows = docs.select(kept.alias("row"), F.col(f"`{text}`").cast("string").alias("text"))
    added = pa.schema([("bits", pa.float64()), ("symbols", pa.int64()), ("others", pa.list_(pa.int64()))])
    read = with_columns(rows, "text", added, compute, forget_words).drop("text").withColumn("number", F.monotonically_increasing_id())
    read = stored(read, "text-bits")
    codes = read.where("symbols > 0").select("number", F.explode("others").alias("code"))
    gains = codes.join(model.others, "code").groupBy("number").agg(F.sum("value").alias("gain"))
    return read.join(gains, "number", "left").select("row", (F.col("bits") - F.coalesce("gain", F.lit(0.0))).alias("bits"), "symbols")


class TrustedModel(NamedTuple):
    """The model of all trusted texts, and per language the median and highest accepted bits per symbol."""

    words: WordModel
    ranges: dict[str | None, tuple[float, float]]


def _of_language(language: Column, values: dict[str | None, float], unknown: float) -> Column:
    """A value for each language; the null key holds that of all others."""
    found = F.lit(float(values.get(None, unknown)))
    for name, value in values.items():
        if name is not None:
            found = F.when(language == name, float(value)).otherwise(found)
    return found


def _level(language: Column, middles: dict[str | None, float]) -> Column:
    """Bits per symbol, as if some more symbols of the language's median came with the text."""
    return (F.col("bits") + PRIOR_SYMBOLS * _of_language(language, middles, 0.0)) / (F.col("symbols") + PRIOR_SYMBOLS)


def train_trusted(docs: DataFrame, trusted: DataFrame) -> TrustedModel:
    """Learns from the documents (doc_id, text, lang) whose id is in ``trusted`` (doc_id).

    A fifth of them, chosen by a hash of the id, is held out: a model finds the
    texts that it has learnt too likely.  These give the medians and limits per
    language; the null key holds those over all of them.
    """
    texts = join_ids(docs.select("doc_id", "text", "lang").where("text IS NOT NULL"), trusted.select("doc_id").dropna().distinct())
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    learnt = texts.where(~held_out).select("text")
    spelling = docs.sparkSession.sparkContext.broadcast(log_probabilities(stored(count_ngrams(learnt), "perplexity-counts")))
    model = learn_words(learnt, spelling)
    scored = stored(text_bits(texts.where(held_out).select("lang", "text"), model, "text").select("row.lang", "bits", "symbols"), "held-out-bits")

    def levels(rows: DataFrame, value: Column, share: float) -> dict[str | None, float]:
        found = rows.cube("lang").agg(F.grouping("lang").alias("all"), F.percentile_approx(value, F.lit(share), F.lit(10_000)).alias("level"))
        return {row["lang"]: row["level"] for row in found.collect() if row["level"] and (row["all"] or row["lang"] is not None)}

    middles = levels(scored.where(F.col("symbols") > PRIOR_SYMBOLS), F.col("bits") / F.col("symbols"), 0.5)
    highest = levels(scored, _level(F.col("lang"), middles), QUANTILE)
    return TrustedModel(model, {lang: (middle, ROOM * highest[lang]) for lang, middle in middles.items()})


def score_documents(docs: DataFrame, model: TrustedModel, text: str = "text", language: str = "lang") -> DataFrame:
    """Every row without its text, with ``perplexity``, ``perplexity_limit`` and ``trusted_like`` added.

    Limits are those of the row's language, or over all languages where it is
    null or unknown.  Short texts say little, so the language's median counts as
    100 more symbols; a null or empty text has the median and passes.  Without
    trusted text every document passes.  Repeated rows get the same values.
    Columns already named so are replaced.
    """
    added = ("perplexity", "perplexity_limit", "trusted_like")
    kept = [name for name in docs.columns if name != text and name.lower() not in added]
    lang = F.col(f"row.`{language}`")
    level = _level(lang, {name: middle for name, (middle, _) in model.ranges.items()})
    limit = _of_language(lang, {name: highest for name, (_, highest) in model.ranges.items()}, float("inf"))
    return text_bits(docs, model.words, text).select(
        *[F.col(f"row.`{name}`") for name in kept],
        F.pow(F.lit(2.0), level).alias("perplexity"),
        F.pow(F.lit(2.0), limit).alias("perplexity_limit"),
        (level <= limit).alias("trusted_like"),
    )


def keep_trusted_like(docs: DataFrame, model: TrustedModel, text: str = "text", language: str = "lang") -> DataFrame:
    """The rows whose perplexity is in range, with all their columns.  Text and language alone decide."""
    key = F.xxhash64(F.col(f"`{text}`"), F.col(f"`{language}`"))
    texts = docs.select(key.alias("key"), F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").alias("lang"))
    rejected = stored(score_documents(texts, model).where("NOT trusted_like").select("key").distinct(), "rejected-texts")
    return join_ids(docs.select(whole_rows(docs), key.alias("key")), rejected, "key", "left_anti").select("row.*")
